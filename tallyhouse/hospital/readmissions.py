"""Readmission metrics computed from the clean visits.

A patient's visits, across all encounter classes, are ordered by start time and then by id. A visit
is a readmission if it starts at most `days` calendar days after the previous one started. Visits
without a start time are ignored.

Visits can be heavily skewed toward one patient id, such as a placeholder for unidentified people,
so they are pre-aggregated per patient and day. Every visit after the first of a day is a
readmission, which lets the window functions run over daily aggregates instead of individual visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, struct, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import money_sum
from tallyhouse.hospital.cleaning import deduplicate_visits
from tallyhouse.operators.sequences import with_previous_row

READMISSION_DAYS = 30


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a non-null start time and add its date as `visit_day`."""
    return visits.filter(col("start_ts").isNotNull()).withColumn(
        "visit_day", _visit_day()
    )


def visit_order() -> Column:
    """Return the sort key that orders visits within a patient's history."""
    return struct("start_ts", "encounter_id")


def readmissions_by_class(visits: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Count readmissions per class, omitting zeros. Each duplicate row counts as a readmission."""
    return (
        _count_daily_readmissions(visits, days, "encounter_class")
        .groupBy("encounter_class")
        .agg(F.sum("n_readmissions").alias("readmission_count"))
        .filter(col("readmission_count") > 0)
    )


def readmissions_by_patient(
    visits: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return each patient's visit and readmission counts, and first and last visit dates."""
    distinct_visits = deduplicate_visits(visits, "patient_id", "start_ts")
    return (
        _count_daily_readmissions(distinct_visits, days)
        .groupBy("patient_id")
        .agg(
            F.sum("n_visits").alias("n_visits"),
            F.sum("n_readmissions").alias("n_readmissions"),
            F.min("visit_day").alias("first_day"),
            F.max("visit_day").alias("last_day"),
        )
    )


def admissions_over_time(visits: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Count visits, readmissions and the distinct patients for each, per month and class."""
    distinct_visits = deduplicate_visits(
        visits, "patient_id", "encounter_class", "start_ts"
    )
    per_patient = (
        _count_daily_readmissions(distinct_visits, days, "encounter_class")
        .withColumn("visit_month", month_start(col("visit_day")))
        .groupBy("patient_id", "visit_month", "encounter_class")
        .agg(
            F.sum("n_visits").alias("visits"),
            F.sum("n_readmissions").alias("readmissions"),
        )
    )
    return per_patient.groupBy("visit_month", "encounter_class").agg(
        F.sum("visits").alias("n_visits"),
        count("*").alias("n_patients"),
        F.sum("readmissions").alias("n_readmissions"),
        count_if(col("readmissions") > 0).alias("n_readmitted_patients"),
    )


def care_episodes(visits: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Return one row per episode of care: an index admission and its consecutive readmissions."""
    patient_days = _aggregate_by_patient_day(
        deduplicate_visits(visits, "patient_id", "start_ts", "total_claim_cost"),
        first_visit=F.min(visit_order()),
        last_start_ts=F.max("start_ts"),
        claim=F.sum("total_claim_cost"),
    )
    cumulative_window = _patient_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    episode_number = F.sum("n_admissions").over(cumulative_window).cast("int")
    return (
        patient_days.withColumn("n_admissions", _n_admissions(days))
        .withColumn("episode_number", episode_number)
        .groupBy("patient_id", "episode_number")
        .agg(
            F.min("first_visit")["encounter_id"].alias("first_encounter_id"),
            F.min("first_start_ts").alias("first_start_ts"),
            F.max("last_start_ts").alias("last_start_ts"),
            F.sum("n_visits").alias("n_visits"),
            money_sum("claim").alias("total_claim"),
        )
    )


def with_previous_visit(distinct_visits: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the patient's `previous` visit and the `gap_days` since its start to each dated visit.

    `previous` is a struct of that visit's start time, id and `extra_cols`.
    """
    order_by = ["start_ts", "encounter_id", *extra_cols]
    with_previous = with_previous_row(
        filter_dated_visits(distinct_visits), "patient_id", order_by
    )
    return with_previous.withColumn(
        "gap_days", datediff("visit_day", "previous.start_ts")
    )


def _visit_day() -> Column:
    return col("start_ts").cast("date")


def _patient_history_window(*tiebreakers: str) -> WindowSpec:
    return Window.partitionBy("patient_id").orderBy("visit_day", *tiebreakers)


def _n_admissions(days: int, *tiebreakers: str) -> Column:
    """Return 0 if the first visit in a same-day group is a readmission, otherwise 1."""
    gap_days = datediff(
        "visit_day", lag("visit_day").over(_patient_history_window(*tiebreakers))
    )
    return when(gap_days <= days, 0).otherwise(1)


def _aggregate_by_patient_day(
    visits: DataFrame, *group_cols: str, **measures: Column
) -> DataFrame:
    """Compute `first_start_ts`, `n_visits` and `measures` per patient, day and `group_cols`.

    Undated visits are filtered out after aggregation. An earlier filter would be pushed down to
    the raw strings, causing every start time to be parsed twice.
    """
    patient_days = visits.groupBy(
        "patient_id", _visit_day().alias("visit_day"), *group_cols
    ).agg(
        F.min("start_ts").alias("first_start_ts"),
        count("*").alias("n_visits"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return patient_days.filter(col("first_start_ts").isNotNull())


def _count_daily_readmissions(
    visits: DataFrame, days: int, *group_cols: str
) -> DataFrame:
    """Compute `n_visits` and `n_readmissions` per patient, day and `group_cols`.

    Visit ids are only needed to break ties between groups with the same start time. They are
    omitted when there are no `group_cols`, because `min` on a string forces sort-based aggregation.
    """
    tiebreakers = {"first_visit": F.min(visit_order())} if group_cols else {}
    patient_days = _aggregate_by_patient_day(visits, *group_cols, **tiebreakers)
    return patient_days.withColumn(
        "n_readmissions", col("n_visits") - _n_admissions(days, *tiebreakers)
    )
