"""Sums, means and percentages.

Monetary amounts are summed as decimals and only then cast to floating point, so results do not
depend on partitioning. Division by zero returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod, when

MONEY_SUM_TYPE = "decimal(38,2)"

# Precision is low enough that Spark never reduces the scale within rounded_percent.
_PERCENT_OPERAND_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def count_sum(counts: Column | str) -> Column:
    """Sum partial counts. Like `count`, return 0 rather than null for empty input."""
    return coalesce(F.sum(counts), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Return the exact sum of the non-null values divided by their count."""
    return ratio(F.sum(value), count(value))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage."""
    return ratio(part.cast("double") * 100, total)


def rounded_percent(part: Column, total: Column, places: int) -> Column:
    """Return a percentage of counts or monetary amounts, rounded half away from zero.

    Decimal division already rounds, so rounding its result can cause a double-rounding error.
    Subtracting the remainder first makes the division exact.
    """
    part = part.cast(_PERCENT_OPERAND_TYPE)
    total = total.cast(_PERCENT_OPERAND_TYPE)
    scale_factor = 10**places
    dividend = F.abs(part) * (200 * scale_factor) + F.abs(total)
    divisor = F.abs(total) * 2
    abs_scaled_pct = try_divide(dividend - try_mod(dividend, divisor), divisor)
    scaled_pct = when((part < 0) != (total < 0), -abs_scaled_pct).otherwise(
        abs_scaled_pct
    )
    return scaled_pct.cast("double") / scale_factor
