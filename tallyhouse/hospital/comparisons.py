"""Comparable metrics based on deduplicated records and standardized encounter classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    grouping,
    inline,
    lit,
    struct,
    when,
    year,
)

from tallyhouse.functions.measures import (
    count_sum,
    exact_mean,
    money_sum,
    percent,
    ratio,
)
from tallyhouse.functions.parsing import money
from tallyhouse.functions.text import normalize_label, null_if_spaces
from tallyhouse.hospital.cleaning import HOSPITAL_KEY, deduplicate_visits
from tallyhouse.hospital.readmissions import readmissions_by_class
from tallyhouse.hospital.reports import stay_hours
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.summaries import with_required_rows

AGE_BAND_YEARS = 10


def compute_class_metrics(distinct_visits: DataFrame) -> DataFrame:
    """Compute visit, patient and readmission counts, mean stay and mean claim cost per class."""
    metrics = distinct_visits.groupBy("encounter_class").agg(
        count("*").alias("n_visits"),
        count_distinct("patient_id").alias("n_patients"),
        lit(0).cast("long").alias("readmission_count"),
        (exact_mean(stay_hours()) / 24).alias("avg_stay_days"),
        exact_mean("total_claim_cost").alias("avg_cost"),
    )
    combined = metrics.unionByName(
        readmissions_by_class(distinct_visits), allowMissingColumns=True
    )
    return combined.groupBy("encounter_class").agg(
        *(F.max(c).alias(c) for c in metrics.columns[1:])
    )


def build_performance_scorecard(visits: DataFrame) -> DataFrame:
    """Compare each hospital's mean claim cost and length of stay with case-mix expectations.

    Takes clean visits with IDs. A visit's expected value is the mean of its peer group: visits
    across all hospitals with the same normalized class and ten-year age band. Visits are
    pre-aggregated per hospital, so the peer window only processes a few partial sums.
    """
    age = year("start_ts") - year("birth_date")
    enriched_visits = visits.withColumns(
        {
            "age_band": when(age >= 0, floor(age / AGE_BAND_YEARS)),
            "cost": col("total_claim_cost"),
            "hours": stay_hours(),
        }
    )
    group_keys = [*HOSPITAL_KEY, "age_band", "encounter_class"]
    group_totals = (
        deduplicate_visits(enriched_visits, *group_keys, "cost", "hours")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_visits"),
            *(F.sum(name).alias(name) for name in ("cost", "hours")),
            *(count(name).alias(f"n_{name}") for name in ("cost", "hours")),
        )
    )
    peer_window = Window.partitionBy("age_band", "real_class")

    def compute_expected_total(name: str) -> Column:
        return col(f"n_{name}") * ratio(
            F.sum(name).over(peer_window), F.sum(f"n_{name}").over(peer_window)
        )

    return (
        group_totals.withColumn(
            "real_class", normalize_label(null_if_spaces(col("encounter_class")))
        )
        .withColumns(
            {
                "peer_cost": compute_expected_total("cost"),
                "peer_hours": compute_expected_total("hours"),
            }
        )
        .groupBy(*HOSPITAL_KEY)
        .agg(
            F.sum("n_visits").alias("n_visits"),
            ratio(F.sum("cost"), F.sum("n_cost")).alias("avg_cost"),
            ratio(F.sum("peer_cost"), F.sum("n_cost")).alias("expected_cost"),
            ratio(F.sum("hours"), 24 * F.sum("n_hours")).alias("avg_stay_days"),
            ratio(F.sum("peer_hours"), 24 * F.sum("n_hours")).alias(
                "expected_stay_days"
            ),
        )
    )


def compute_deduplicated_coverage(
    procedures: DataFrame, patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute covered procedure counts and amounts from raw tables: overall, by class and by code.

    Unlike the standard reports, this deduplicates procedures and visits. Each visit's coverage is
    added once per output row, regardless of how many of its procedures fall in that group.
    """
    patient_keys = patients.select(col("id").alias("patient"))
    distinct_procedures = skew_join(
        procedures, patient_keys, ["patient"], "left_semi"
    ).distinct()
    grouped = distinct_procedures.groupingSets(
        [["encounter", "code"], ["encounter"]], "encounter", "code"
    )
    procedure_counts = grouped.agg(
        count("*").alias("n"), (grouping("code") == 0).alias("is_by_code")
    )
    visits = encounters.select(
        col("id").alias("encounter"), "encounter_class", "payer_coverage"
    )

    def build_group_key(grain: str, label: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), label.cast("string").alias("group_label")
        )

    group_keys = when(
        col("is_by_code"), array(build_group_key("procedure", col("code")))
    ).otherwise(
        array(
            build_group_key("class", col("encounter_class")),
            build_group_key("all", lit(None)),
        )
    )
    coverage = money(col("payer_coverage"))
    n_procedures = col("n")
    totals = (
        procedure_counts.join(visits.distinct(), "encounter")
        .select(n_procedures, "payer_coverage", inline(group_keys))
        .groupBy("grain", "group_label")
        .agg(
            F.sum(n_procedures).alias("n_procedures"),
            count("*").alias("n_visits"),
            count_sum(when(coverage > 0, n_procedures)).alias("n_covered"),
            count_sum(when(coverage == 0, n_procedures)).alias("n_uncovered"),
            percent(
                count_sum(when(coverage > 0, n_procedures)), F.sum(n_procedures)
            ).alias("covered_pct"),
            money_sum(when(coverage > 0, coverage)).alias("covered_amount"),
        )
    )
    count_columns = ["n_procedures", "n_visits", "n_covered", "n_uncovered"]
    return with_required_rows(totals, ["grain", "group_label"], ["all"], count_columns)
