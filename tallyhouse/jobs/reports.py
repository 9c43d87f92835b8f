"""Standard job-market reports. Each takes the cleaned postings.

Labels are grouped without normalization, and nulls form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    desc,
    lit,
    when,
)

from tallyhouse.functions import dates
from tallyhouse.functions.measures import exact_mean, rounded_percent
from tallyhouse.functions.text import equals_ignoring_case
from tallyhouse.operators.lists import explode_delimited
from tallyhouse.operators.summaries import top_k

# Delimiters for skill lists and salary ranges.
SKILL_SEPARATOR = ", "
SALARY_SEPARATOR = "- "


def explode_skills(jobs: DataFrame) -> DataFrame:
    """Explode each posting's skill list into one row per item, in the column `skill`."""
    return explode_delimited(jobs, "required_skills", SKILL_SEPARATOR, "skill")


def compute_skill_demand(jobs: DataFrame, *group_cols: Column) -> DataFrame:
    """Count mentions and sum applicants per skill. Each mention adds the posting's full count."""
    grouped = explode_skills(jobs).groupBy(*group_cols, "skill")
    return grouped.agg(count("*").alias("demand_count"), _total_applicants())


def _total_applicants() -> Column:
    return F.sum("applicants").alias("applicants")


def _n_postings() -> Column:
    return count("*").alias("n_postings")


def _count_salary_tokens(jobs: DataFrame, group_col: str) -> DataFrame:
    tokens = explode_delimited(jobs, "salary", SALARY_SEPARATOR, "salary_token")
    return tokens.groupBy("salary_token", group_col).agg(
        count("*").alias("salary_count")
    )


def _is_weekend_or_undated() -> Column:
    return coalesce(dates.is_weekend(col("date_posted")), lit(True))


def applicants_by_company(jobs: DataFrame) -> DataFrame:
    """Rank companies by total applicants."""
    return jobs.groupBy("company").agg(_total_applicants()).orderBy(desc("applicants"))


def applicants_by_experience(jobs: DataFrame) -> DataFrame:
    """Rank experience levels by total applicants."""
    return (
        jobs.groupBy("experience_level")
        .agg(_total_applicants())
        .orderBy(desc("applicants"))
    )


def postings_by_location(jobs: DataFrame) -> DataFrame:
    """Rank locations by posting count."""
    return jobs.groupBy("job_location").agg(_n_postings()).orderBy(desc("n_postings"))


def posting_popularity(jobs: DataFrame) -> DataFrame:
    """Rank combinations of company, location, salary and remote flag by total applicants."""
    grouped = jobs.groupBy("company", "job_location", "salary", "remote")
    return grouped.agg(_total_applicants(), _n_postings()).orderBy(desc("applicants"))


def remote_share(jobs: DataFrame) -> DataFrame:
    """Return integer percentages of all postings that are remote and on-site.

    The two may not sum to 100.
    """

    def percent_matching(flag_value: str) -> Column:
        n_matching = count_if(equals_ignoring_case(col("remote"), flag_value))
        return rounded_percent(n_matching, count("*"), places=0).cast("int")

    return jobs.agg(
        percent_matching("Yes").alias("percent_remote"),
        percent_matching("No").alias("percent_onsite"),
    )


def top_skills(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequently mentioned skills."""
    return top_k(
        compute_skill_demand(jobs).drop("applicants"), "demand_count", "skill", k
    )


def skill_applicants(jobs: DataFrame) -> DataFrame:
    """Return the mention count and total applicants per skill, sorted by mentions descending."""
    return compute_skill_demand(jobs).orderBy(desc("demand_count"))


def get_skills_for_title(
    jobs: DataFrame, title: str = "Online Data Analyst"
) -> DataFrame:
    """Return the distinct skill lists for a job title, matched case-insensitively."""
    matching_jobs = jobs.filter(equals_ignoring_case(col("job_title"), title))
    return matching_jobs.select("job_title", "required_skills").distinct()


def salary_tokens_by_location(jobs: DataFrame) -> DataFrame:
    """Count occurrences of each salary token (an unparsed range bound) by location."""
    return _count_salary_tokens(jobs, "job_location").orderBy(desc("salary_count"))


def salary_token_frequency(jobs: DataFrame) -> DataFrame:
    """Compute the mean salary token frequency per remote flag. This is not mean pay."""
    counts = _count_salary_tokens(jobs, "remote")
    return counts.groupBy("remote").agg(
        exact_mean("salary_count").alias("average_salary_count")
    )


def weekend_split(jobs: DataFrame) -> DataFrame:
    """Sum applicants for weekday and weekend postings. Null dates count as weekend."""
    day_type = when(_is_weekend_or_undated(), "WEEKEND").otherwise("WEEKDAY")
    return jobs.groupBy(day_type.alias("day_type")).agg(_total_applicants())


def weekend_applicants(jobs: DataFrame) -> DataFrame:
    """Break down the weekend total of `weekend_split` by Saturday, Sunday and undated (null)."""
    day = dates.day_name(dayofweek("date_posted")).alias("day_name")
    return jobs.filter(_is_weekend_or_undated()).groupBy(day).agg(_total_applicants())
