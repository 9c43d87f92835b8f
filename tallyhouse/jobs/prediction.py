"""Model applicant counts from posting features.

Each feature (experience level, company, pay, a skill and so on) has a multiplicative effect on the
applicant count. A ridge regression on the log count estimates a factor for every feature, however
rare; rarer features are shrunk more strongly toward 1.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    desc,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    transform,
    when,
)

from tallyhouse.functions.text import split_distinct, normalize_label
from tallyhouse.jobs.insights import with_optional_pay
from tallyhouse.jobs.reports import SKILL_SEPARATOR
from tallyhouse.operators.ridge import AdditiveModel, fit_ridge

PREDICT_FROM = date(2024, 10, 1)

FEATURE_COLUMNS = (
    "job_title",
    "company",
    "job_location",
    "experience_level",
    "remote",
    "easy_apply",
)

# Salaries are rounded down to a multiple of this width, giving one feature per currency and band.
PAY_BAND_WIDTH = 10_000

# Regularization strength: each factor is shrunk toward 1 as if this many postings showed no effect.
PRIOR_POSTINGS = 5

MAX_APPLICANT_COUNT = 2**31 - 1


def fit_applicant_model(jobs: DataFrame) -> AdditiveModel:
    """Fit a ridge model of log1p(applicants) on the cleaned postings with an applicant count."""
    train_df = with_features(jobs.filter(col("applicants").isNotNull()))
    log_count = log1p(greatest("applicants", lit(0)))
    return fit_ridge(train_df, col("traits"), log_count, PRIOR_POSTINGS)


def predict_applicants(jobs: DataFrame, predict_from: date = PREDICT_FROM) -> DataFrame:
    """Predict median applicants for postings from `predict_from` on, training on earlier ones."""
    model = fit_applicant_model(jobs.filter(col("date_posted") < predict_from))
    scoring_df = with_features(jobs.filter(col("date_posted") >= predict_from))
    log_count = least(
        greatest("prediction", lit(0.0)), lit(math.log(MAX_APPLICANT_COUNT))
    )
    predicted = expm1(log_count).alias("predicted_applicants")
    return model.predict(scoring_df, "traits").select(*jobs.columns, predicted)


def compute_applicant_factors(jobs: DataFrame) -> DataFrame:
    """Estimate each feature's multiplicative effect on applicants, holding the others constant.

    `n_postings` is the sample size for each factor.
    """
    factors = fit_applicant_model(jobs).effects.select(
        col("feature").alias("trait"),
        exp("effect").alias("factor"),
        col("n_examples").alias("n_postings"),
    )
    return factors.orderBy(desc("factor"), "trait")


def with_features(jobs: DataFrame) -> DataFrame:
    """Add `traits`, such as 'remote=yes', 'salary=£40000+' and 'skill=sql'.

    Case, accents and outer spaces do not count, and a blank value is no trait.
    """
    pay_band = concat(
        "currency", (floor(col("pay") / PAY_BAND_WIDTH) * PAY_BAND_WIDTH), lit("+")
    )
    feature_values = {name: col(f"folded_{name}") for name in FEATURE_COLUMNS} | {
        "salary": pay_band
    }
    scalar_features = [
        when(x != "", concat(lit(f"{name}="), x)) for name, x in feature_values.items()
    ]
    skill_features = transform(
        split_distinct(col("folded_required_skills"), SKILL_SEPARATOR),
        lambda skill: concat(lit("skill="), skill),
    )
    features = concat(
        array_compact(array(*scalar_features)), coalesce(skill_features, array())
    )
    normalized_cols = {
        f"folded_{x}": normalize_label(col(x))
        for x in (*FEATURE_COLUMNS, "required_skills")
    }
    return (
        with_optional_pay(jobs)
        .withColumns(normalized_cols)
        .select(*jobs.columns, features.alias("traits"))
    )
