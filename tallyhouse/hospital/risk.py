"""Predict which visits are followed by a readmission."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    lower,
    rint,
    trim,
    unix_date,
    when,
)

from tallyhouse.hospital.cleaning import deduplicate_visits
from tallyhouse.hospital.readmissions import (
    READMISSION_DAYS,
    filter_dated_visits,
    visit_order,
)
from tallyhouse.hospital.reports import stay_hours
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.regression import fit_probability
from tallyhouse.sources.scratch import materialize

# The one-month gap ensures every training label is known before the scoring period starts.
TRAIN_BEFORE = date(2021, 12, 1)
SCORE_FROM = date(2022, 1, 1)

VISIT_CLASSES = (
    "ambulatory",
    "emergency",
    "inpatient",
    "outpatient",
    "urgentcare",
    "wellness",
)


def predict_readmission_risk(
    visits: DataFrame,
    train_before: date = TRAIN_BEFORE,
    score_from: date = SCORE_FROM,
    days: int = READMISSION_DAYS,
) -> DataFrame:
    """Fit a logistic regression on visits before `train_before`; score from `score_from` onward.

    `risk` is the predicted probability that the patient's next visit starts within `days` calendar
    days, and `readmitted` is the observed label. If the training set lacks positive or negative
    examples, `risk` falls back to the training base rate.
    """
    input_cols = (
        "encounter_class",
        "birth_date",
        "start_ts",
        "stop_ts",
        "total_claim_cost",
    )
    distinct_visits = materialize(
        filter_dated_visits(deduplicate_visits(visits, "patient_id", *input_cols))
    )
    patient_days = materialize(_build_patient_day_history(distinct_visits))

    def build_labeled_examples(in_period: Column) -> DataFrame:
        joined = skew_join(
            distinct_visits.filter(in_period),
            patient_days.filter(in_period),
            ["patient_id", "visit_day"],
        )
        is_readmitted = (visit_order() < col("last_of_day")) | (
            col("days_to_next") <= days
        )
        return joined.withColumn("readmitted", coalesce(is_readmitted, lit(False)))

    training_set = build_labeled_examples(col("visit_day") < train_before)
    risk = fit_probability(training_set, _build_features(days), col("readmitted"))
    scoring_set = build_labeled_examples(col("visit_day") >= score_from)
    return scoring_set.select(
        "encounter_id", "patient_id", "readmitted", risk.alias("risk")
    )


def _build_patient_day_history(distinct_visits: DataFrame) -> DataFrame:
    """Compute prior-visit statistics and days to the next visit, per patient and visit day.

    The windows run over daily aggregates rather than visits, so a hot patient key cannot
    overload a single task.
    """
    history_window = Window.partitionBy("patient_id").orderBy("day_number")
    prior_days_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    day = col("day_number")

    def count_recent_visit_days(lookback_days: int) -> Column:
        # Subtracting two running counts is O(1) per row; a sliding window rescans its whole frame.
        older_days_window = history_window.rangeBetween(
            Window.unboundedPreceding, -lookback_days - 1
        )
        return count("*").over(prior_days_window) - count("*").over(older_days_window)

    return (
        distinct_visits.groupBy("patient_id", "visit_day")
        .agg(
            F.min(visit_order()).alias("first_of_day"),
            F.max(visit_order()).alias("last_of_day"),
            count("*").alias("n_visits"),
        )
        .withColumn("day_number", unix_date("visit_day"))
        .withColumns(
            {
                "days_to_next": lead(day).over(history_window) - day,
                "days_since_last": day - lag(day).over(history_window),
                "days_since_first": day - F.min(day).over(prior_days_window),
                "earlier_visits": F.sum("n_visits").over(prior_days_window),
                "days_in_quarter": count_recent_visit_days(91),
                "days_in_year": count_recent_visit_days(365),
            }
        )
    )


def _build_features(days: int) -> dict[str, Column]:
    """Build bucketed features known at discharge. Later visits are excluded to avoid leakage."""

    def log_bucket(value: Column) -> Column:
        return rint(log1p(greatest(value.cast("double"), lit(0.0))))

    visit_class = lower(trim("encounter_class"))
    age_years = datediff("visit_day", "birth_date") / 365.25
    age_decades = when(age_years.between(0, 120), floor(age_years / 10))
    gap_days = when(visit_order() > col("first_of_day"), 0).otherwise(
        col("days_since_last")
    )
    visits_per_day = col("earlier_visits") / (col("days_since_first") + 365)
    return {
        **{f"is_{name}": visit_class == name for name in VISIT_CLASSES},
        "age_unknown": age_decades.isNull(),
        "age": age_decades,
        "age_over_50": greatest(age_decades - 5, lit(0)),
        "stay": log_bucket(stay_hours()),
        "claim": log_bucket(col("total_claim_cost")),
        "is_first_visit": gap_days.isNull(),
        "is_readmission": gap_days <= days,
        "gap": log_bucket(gap_days),
        "recent_visit_days": log_bucket(col("days_in_quarter")),
        "yearly_visit_days": log_bucket(col("days_in_year")),
        "visit_rate": log_bucket(visits_per_day * 365),
        "chance_at_visit_rate": rint(10 * (1 - exp(-visits_per_day * days))),
    }
