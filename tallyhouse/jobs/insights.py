"""Statistical analyses of pay and skills in the cleaned postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    first,
    grouping,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    replace,
    size,
    sqrt,
    struct,
    substr,
    substring_index,
    var_pop,
    when,
)

from tallyhouse.functions.dates import epoch_day
from tallyhouse.functions.measures import exact_mean, percent, ratio
from tallyhouse.functions.text import split_distinct, matches_fully
from tallyhouse.jobs.reports import SKILL_SEPARATOR
from tallyhouse.operators.baskets import frequent_item_sets
from tallyhouse.operators.labels import apply_standard_spellings
from tallyhouse.operators.summaries import global_aggregate
from tallyhouse.sources.scratch import materialize

# Commas, spaces and non-breaking spaces are stripped before parsing. A valid salary is then a
# single amount, or a hyphenated range of two amounts in the same currency.
SALARY_STRIP_PATTERN = r"[, \xA0]"
SALARY_PATTERN = r"([£€$])[0-9]{1,9}[kK]?(?:-\1[0-9]{1,9}[kK]?)?"


def skill_set() -> Column:
    """Return a posting's distinct non-empty skills, or null if `required_skills` is null."""
    return split_distinct(col("required_skills"), SKILL_SEPARATOR)


def with_optional_pay(jobs: DataFrame) -> DataFrame:
    """Add `currency` and `pay` (the range midpoint). Both are null if the salary is unparseable."""
    salary_text = col("quote")

    def parse_amount(part_index: int) -> Column:
        amount_text = substr(substring_index(salary_text, "-", part_index), lit(2))
        return replace(lower(amount_text), lit("k"), lit("000")).try_cast("bigint")

    midpoint = ((parse_amount(1) + parse_amount(-1)) / 2).cast("decimal(14,1)")
    return (
        jobs.withColumn("quote", regexp_replace("salary", SALARY_STRIP_PATTERN, ""))
        .withColumn(
            "quote", when(matches_fully(salary_text, SALARY_PATTERN), salary_text)
        )
        .withColumns({"currency": salary_text.substr(1, 1), "pay": midpoint})
        .drop("quote")
    )


def filter_valid_pay(jobs: DataFrame) -> DataFrame:
    """Return the postings with a parseable salary, adding `currency` and `pay`."""
    return with_optional_pay(jobs).filter(col("currency").isNotNull())


def compute_salary_levels(jobs: DataFrame) -> DataFrame:
    """Compute mean pay per currency (no conversion): overall, by location and by remote flag."""
    grain = (
        when(grouping("job_location") == 0, "location")
        .when(grouping("remote") == 0, "remote")
        .otherwise("all")
    )
    grouping_sets = [["currency"], ["currency", "job_location"], ["currency", "remote"]]
    salary_levels = (
        filter_valid_pay(jobs)
        .groupingSets(grouping_sets, "currency", "job_location", "remote")
        .agg(
            grain.alias("grain"),
            count("*").alias("n_postings"),
            exact_mean("pay").alias("avg_salary"),
        )
    )
    group_label = coalesce("job_location", "remote").alias("group_label")
    return salary_levels.select(
        "currency", "grain", group_label, "n_postings", "avg_salary"
    )


def compute_pay_by_skill(jobs: DataFrame) -> DataFrame:
    """Compute mean pay per currency and skill, and its percent premium over the currency mean."""
    measures = [count("*").alias("n_postings"), exact_mean("pay").alias("avg_salary")]
    skill_stats, totals = _aggregate_by_skill_and_overall(
        filter_valid_pay(jobs), measures, "currency"
    )
    currency_means = global_aggregate(
        totals, map_from_entries(collect_list(struct("currency", "avg_salary")))
    )
    premium = percent(col("avg_salary"), currency_means[col("currency")]) - 100
    return skill_stats.withColumn("premium_pct", premium)


def compute_competition_by(jobs: DataFrame, label_col: str) -> DataFrame:
    """Compute the posting count and the total and mean applicants for each value of `label_col`.

    Unlike in the standard reports, variants that differ only in case, accents or surrounding spaces
    are grouped under the most frequent spelling. The mean excludes null applicant counts.
    """
    standardized = apply_standard_spellings(
        jobs.select(label_col, "applicants"), [label_col]
    )
    label_stats = standardized.groupBy(label_col).agg(
        count("*").alias("n_postings"),
        F.sum("applicants").alias("applicants"),
        exact_mean("applicants").alias("applicants_per_posting"),
    )
    return label_stats.orderBy(desc("applicants"))


def compute_skill_applicant_correlation(jobs: DataFrame) -> DataFrame:
    """Compute mean applicants with and without each skill, and its correlation with applicants.

    Postings without an applicant count are excluded. The Pearson correlation is between the 0/1
    skill indicator and the applicant count; it is null if either is constant.
    """
    share = col("share")
    mean_diff = col("avg_with") - col("avg_without")
    correlation = ratio(mean_diff * sqrt(share * (1 - share)), sqrt("variance"))
    return _contrast_by_skill(jobs, col("applicants")).select(
        "skill",
        "n_postings",
        "avg_with",
        "avg_without",
        correlation.alias("correlation"),
    )


def compute_skill_trends(jobs: DataFrame) -> DataFrame:
    """Rank skills by the growth in their share of dated postings, to identify emerging skills.

    `points_per_year` is the least-squares slope, in percentage points, of the 0/1 skill indicator
    against the posting date. It is null if all postings have the same date.
    """
    share = col("share")
    mean_diff = coalesce(col("avg_with") - col("avg_without"), lit(0.0))
    slope = percent(365 * mean_diff * share * (1 - share), col("variance"))
    trends = _contrast_by_skill(jobs, epoch_day(col("date_posted"))).select(
        "skill",
        "n_postings",
        (100 * share).alias("share_pct"),
        slope.alias("points_per_year"),
    )
    return trends.orderBy(desc("points_per_year"))


def _aggregate_by_skill_and_overall(
    jobs: DataFrame, measures: list[Column], *group_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-skill and overall aggregates of `measures`, both grouped by `group_cols`.

    A null skill is appended to every posting so that a single scan produces both results.
    """
    skill = col("skill")
    skills_and_null = array_append(skill_set(), lit(None).cast("string"))
    mentions = jobs.withColumn("skill", explode_outer(skills_and_null))
    aggregates = materialize(mentions.groupBy(*group_cols, skill).agg(*measures))
    return aggregates.filter(skill.isNotNull()), aggregates.filter(skill.isNull())


def _contrast_by_skill(jobs: DataFrame, measure: Column) -> DataFrame:
    """Compare `measure` between postings with and without each skill, excluding null values.

    Returns `skill`, `n_postings`, their `share` of the total, the means `avg_with` and
    `avg_without`, and the measure's overall `variance` (null if it is constant). To avoid
    enumerating the postings without a skill, their count and sum are derived by subtracting the
    skill's values from the overall totals.
    """
    value = col("value")
    observations = jobs.withColumn("value", measure).filter(value.isNotNull())
    count_and_sum = [count("*").alias("n_postings"), F.sum(value).alias("value")]
    variance = when(F.min(value) < F.max(value), var_pop(value)).alias("variance")
    skill_stats, totals = _aggregate_by_skill_and_overall(
        observations, [*count_and_sum, variance]
    )
    total = global_aggregate(totals, first(struct("n_postings", "value", "variance")))
    n_with = col("n_postings")
    n_total = col("total.n_postings")
    return skill_stats.withColumn("total", total).select(
        "skill",
        "n_postings",
        ratio(n_with, n_total).alias("share"),
        ratio(value, n_with).alias("avg_with"),
        ratio(col("total.value") - value, n_total - n_with).alias("avg_without"),
        "total.variance",
    )


def find_frequent_skill_sets(
    jobs: DataFrame, min_support: float = 0.01, max_size: int = 4
) -> DataFrame:
    """Find sets of two to `max_size` skills that occur in at least `min_support` of postings."""
    return frequent_item_sets(jobs, skill_set(), min_support, max_size).select(
        array_join("items", SKILL_SEPARATOR).alias("skill_set"),
        size("items").alias("n_skills"),
        col("n_rows").alias("n_postings"),
        "support",
    )
