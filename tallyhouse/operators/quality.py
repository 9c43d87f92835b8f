"""Data quality metrics for raw string columns: profiles and parse failure counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from tallyhouse.functions.measures import count_sum
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.cleaning import Rewrite
from tallyhouse.operators.summaries import with_required_rows


def count_parse_failures(df: DataFrame, parsers: Mapping[str, Rewrite]) -> DataFrame:
    """Count the missing and unparseable values of each column in `parsers` in a single scan.

    Cleaning converts both to null, which would hide a change in an export's format. The result has
    one row per column, with the smallest unparseable value as its `example`.
    """

    def build_metrics(name: str, parse: Rewrite) -> Column:
        text = col(name)
        unparseable = when(~is_blank(text) & parse(text).isNull(), text)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(is_blank(text)).alias("n_missing"),
            count(unparseable).alias("n_unreadable"),
            F.min(unparseable).alias("example"),
        )

    metrics = array(*(build_metrics(name, parse) for name, parse in parsers.items()))
    return df.agg(metrics.alias("columns")).select(inline("columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column with null, empty, padded, non-ASCII and exact distinct counts.

    `n_distinct` and `top_value` exclude null and empty values; ties are broken lexicographically.
    The input is scanned once and aggregated first, so each distinct value is checked only once.
    """
    value, n = col("value"), col("count")
    conditions = {
        "n_rows": lit(True),
        "n_null": value.isNull(),
        "n_empty": value == "",
        "n_padded": value.startswith(" ") | value.endswith(" "),
        "n_non_ascii": octet_length(value) > length(value),
    }
    most_frequent = F.min(when(value != "", struct(-n, value)))
    profile = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", value)
        .count()
        .groupBy("column_name")
        .agg(
            *(
                count_sum(when(cond, n)).alias(name)
                for name, cond in conditions.items()
            ),
            count_if(value != "").alias("n_distinct"),
            most_frequent["value"].alias("top_value"),
            F.max(when(value != "", n)).alias("top_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    count_cols = [*conditions, "n_distinct", "top_count"]
    return with_required_rows(profile, ["column_name"], df.columns, count_cols)
