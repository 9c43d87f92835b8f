"""Job-market queries. Each takes a Spark session and a data directory, and publishes no tables.

If the directory holds raw tables, the postings are cleaned on read. If it is the output directory
of a refresh, the stored cleaned table is used. Audits and previews require the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import audits, cleaning, insights, prediction, reports
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.schemas import JOB_POSTINGS
from tallyhouse.sources.warehouse import CLEAN_POSTINGS, JOBS, Warehouse


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with salaries repaired and applicant counts and dates parsed."""
    return Warehouse(spark, data_dir, JOBS).stored_or(
        CLEAN_POSTINGS,
        [JOB_POSTINGS],
        lambda: cleaning.clean_jobs(read_raw(spark, data_dir, JOB_POSTINGS)),
    )


def salary_repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the currency symbol repair for each raw salary string."""
    return audits.preview_salary_repair(read_raw(spark, data_dir, JOB_POSTINGS))


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label variant to its standard spelling."""
    return cleaning.standardize_labels(read_raw(spark, data_dir, JOB_POSTINGS))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that are duplicates after cleaning."""
    return audits.surplus_postings(read_raw(spark, data_dir, JOB_POSTINGS))


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values among the raw applicant counts and dates."""
    return audits.count_conversion_failures(read_raw(spark, data_dir, JOB_POSTINGS))


def applicants_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by total applicants."""
    return reports.applicants_by_company(clean_postings(spark, data_dir))


def applicants_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank experience levels by total applicants."""
    return reports.applicants_by_experience(clean_postings(spark, data_dir))


def postings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by posting count."""
    return reports.postings_by_location(clean_postings(spark, data_dir))


def posting_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of company, location, salary and remote flag by total applicants."""
    return reports.posting_popularity(clean_postings(spark, data_dir))


def remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of remote and on-site postings."""
    return reports.remote_share(clean_postings(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently mentioned skills."""
    return reports.top_skills(clean_postings(spark, data_dir))


def skill_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count and total applicants for each skill."""
    return reports.skill_applicants(clean_postings(spark, data_dir))


def skills_for_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct skill lists for Online Data Analyst postings."""
    return reports.get_skills_for_title(clean_postings(spark, data_dir))


def salary_tokens_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each salary token by location."""
    return reports.salary_tokens_by_location(clean_postings(spark, data_dir))


def salary_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary token frequency for remote and on-site postings."""
    return reports.salary_token_frequency(clean_postings(spark, data_dir))


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total applicants for weekday and weekend postings."""
    return reports.weekend_split(clean_postings(spark, data_dir))


def weekend_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum applicants for weekend postings by day of week."""
    return reports.weekend_applicants(clean_postings(spark, data_dir))


def salary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pay overall, by location and by remote flag."""
    return insights.compute_salary_levels(clean_postings(spark, data_dir))


def skill_applicant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each skill and the applicant count."""
    return insights.compute_skill_applicant_correlation(clean_postings(spark, data_dir))


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by the growth in their share of postings."""
    return insights.compute_skill_trends(clean_postings(spark, data_dir))


def skill_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pay and pay premium for each skill."""
    return insights.compute_pay_by_skill(clean_postings(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of skills that frequently co-occur."""
    return insights.find_frequent_skill_sets(clean_postings(spark, data_dir))


def applicant_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the applicant count for each recent posting."""
    return prediction.predict_applicants(clean_postings(spark, data_dir))


def applicant_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each posting feature on the applicant count."""
    return prediction.compute_applicant_factors(clean_postings(spark, data_dir))


def competition_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-posting applicants by standardized company name."""
    return insights.compute_competition_by(clean_postings(spark, data_dir), "company")


def competition_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-posting applicants by standardized experience level."""
    return insights.compute_competition_by(
        clean_postings(spark, data_dir), "experience_level"
    )
