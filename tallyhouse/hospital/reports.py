"""Stay, cost and coverage reports. Encounter classes are grouped by raw value, including null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    lit,
    percentile_approx,
    when,
    year,
)

from tallyhouse.functions.dates import whole_hours_between
from tallyhouse.functions.measures import count_sum, exact_mean, money_sum, percent
from tallyhouse.hospital.cleaning import deduplicate_visits
from tallyhouse.operators.summaries import global_aggregate, with_required_rows

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def stay_hours() -> Column:
    """Return the visit duration in whole hours; negative if the stop precedes the start."""
    return whole_hours_between(col("start_ts"), col("stop_ts"))


def length_of_stay(visits: DataFrame) -> DataFrame:
    """Compute the mean length of stay in days per class, counting whole hours only."""
    mean_days = exact_mean(stay_hours()) / 24
    return visits.groupBy("encounter_class").agg(mean_days.alias("avg_stay_days"))


def average_cost(visits: DataFrame) -> DataFrame:
    """Compute the mean total claim cost per class."""
    return visits.groupBy("encounter_class").agg(
        exact_mean("total_claim_cost").alias("avg_cost")
    )


def compute_approx_percentiles(visits: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of claim cost and stay hours per class."""
    with_metrics = visits.withColumns(
        {
            "claim_cost": col("total_claim_cost").cast("double"),
            "stay_hours": stay_hours().cast("double"),
        }
    )
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = [
        col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return (
        deduplicate_visits(with_metrics, "encounter_class", "claim_cost", "stay_hours")
        .unpivot("encounter_class", ["claim_cost", "stay_hours"], "metric", "value")
        .groupBy("encounter_class", "metric")
        .agg(count("value").alias("n_values"), estimates.alias("estimates"))
        .filter(col("n_values") > 0)
        .select("encounter_class", "metric", "n_values", *percentile_cols)
    )


def compute_cost_coverage_trend(visits: DataFrame) -> DataFrame:
    """Aggregate claims and coverage by year and payer, with subtotal levels labeled by `grain`.

    Amounts are summed only where both are non-null, so the numerator and denominator of the
    percentage cover the same visits.
    """
    claim = col("total_claim_cost")
    coverage = col("payer_coverage")
    has_both_amounts = claim.isNotNull() & coverage.isNotNull()
    grain = lit(["year_payer", "year", "payer", "all"])[grouping_id()]
    measures = ["n_visits", "total_claim", "total_covered"]
    with_year = visits.withColumn("visit_year", year("start_ts"))
    trend = (
        deduplicate_visits(
            with_year, "visit_year", "payer_name", "total_claim_cost", "payer_coverage"
        )
        .groupBy("visit_year", "payer_name")
        .agg(
            count("*").alias("n_visits"),
            money_sum(when(has_both_amounts, claim)).alias("total_claim"),
            money_sum(when(has_both_amounts, coverage)).alias("total_covered"),
        )
        .cube("visit_year", "payer_name")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
    )
    key_cols = ["grain", "visit_year", "payer_name"]
    covered_pct = percent(col("total_covered"), col("total_claim")).alias("covered_pct")
    with_grand_total = with_required_rows(trend, key_cols, ["all"], ["n_visits"])
    return with_grand_total.select(*key_cols, *measures, covered_pct)


def _is_covered() -> Column:
    return col("payer_coverage") > 0


def _covered_amount() -> Column:
    return money_sum(when(_is_covered(), col("payer_coverage"))).alias("covered_amount")


def coverage_ratio(procedures: DataFrame) -> DataFrame:
    """Compute each procedure's share of total coverage and the inverse ratio, as percentages."""
    coverage = col("payer_coverage")
    total = col("total")
    return procedures.withColumn(
        "total", global_aggregate(procedures, F.sum(coverage))
    ).select(
        "encounter_id",
        "encounter_class",
        "payer_coverage",
        percent(total, coverage).alias("total_to_row_pct"),
        percent(coverage, total).alias("share_pct"),
    )


def covered_total(procedures: DataFrame) -> DataFrame:
    """Sum all positive coverage. A visit's coverage is counted once per procedure."""
    return procedures.agg(_covered_amount())


def procedure_coverage(procedures: DataFrame) -> DataFrame:
    """Count covered and uncovered procedures per class. Null or negative coverage is neither."""
    return procedures.groupBy("encounter_class").agg(
        count("*").alias("n_procedures"),
        count_if(_is_covered()).alias("n_covered"),
        count_if(col("payer_coverage") == 0).alias("n_uncovered"),
        percent(count_if(_is_covered()), count("*")).alias("covered_pct"),
    )


def build_class_summary(
    visits: DataFrame,
    procedures: DataFrame,
    readmissions: DataFrame,
    stays: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """Combine visit and procedure totals with the three visit reports into one row per class."""
    metrics = visits.groupBy("encounter_class").agg(count("*").alias("n_visits"))
    coverage_metrics = procedures.groupBy("encounter_class").agg(
        count("*").alias("n_procedures"),
        count_if(_is_covered()).alias("n_covered"),
        _covered_amount(),
    )
    for report in (readmissions, stays, costs, coverage_metrics):
        metrics = metrics.unionByName(report, allowMissingColumns=True)
    return metrics.groupBy("encounter_class").agg(
        count_sum("n_visits").alias("n_visits"),
        count_sum("readmission_count").alias("readmission_count"),
        F.max("avg_stay_days").alias("avg_stay_days"),
        F.max("avg_cost").alias("avg_cost"),
        count_sum("n_procedures").alias("n_procedures"),
        count_sum("n_covered").alias("n_covered"),
        F.max("covered_amount").alias("covered_amount"),
    )
