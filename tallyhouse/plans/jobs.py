"""Job market pipelines: clean postings and build reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import UnreadableValueError
from tallyhouse.jobs import audits, cleaning, demand, reports
from tallyhouse.plans import steps
from tallyhouse.sources.schemas import JOB_POSTINGS
from tallyhouse.sources.warehouse import CLEAN_POSTINGS, JOBS, Warehouse

STAGED = "jobs_staged"
DATED = "jobs_dated"
UNREADABLE_DATES = "jobs_unreadable_dates"

AUDITS = {
    UNREADABLE_DATES: audits.unreadable_dates,
    "jobs_duplicate_audit": audits.surplus_postings,
}

REPORTS = {
    "jobs_applicants_by_company": reports.applicants_by_company,
    "jobs_postings_by_location": reports.postings_by_location,
    "jobs_remote_share": reports.remote_share,
    "jobs_top_skills": reports.top_skills,
    "jobs_salary_tokens_by_location": reports.salary_tokens_by_location,
    "jobs_salary_token_frequency": reports.salary_token_frequency,
    "jobs_posting_popularity": reports.posting_popularity,
    "jobs_skill_applicants": reports.skill_applicants,
    "jobs_applicants_by_experience": reports.applicants_by_experience,
    "jobs_weekend_applicants": reports.weekend_applicants,
    "jobs_weekend_split": reports.weekend_split,
}
CONTROL_TOTALS = {
    "applicants_total": ["applicants"],
    "count_total": ["n_postings", "demand_count", "salary_count"],
}

log = logging.getLogger(__name__)


def store_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    note: Mapping[str, Any] | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Stage, audit and clean the postings; return the stored clean table.

    Unreadable dates and surplus copies are stored for review. With `strict_dates`, an unreadable
    date ends the run before anything is written. `note` is published together with the clean table.
    """
    [postings] = steps.read_validated(spark, data_dir, [JOB_POSTINGS])
    if strict_dates and (invalid_row := audits.unreadable_dates(postings).first()):
        raise UnreadableValueError(
            f"Unreadable posting date: {invalid_row.date_posted!r}"
        )
    warehouse = Warehouse(spark, output_dir, JOBS)
    staged = warehouse.table(STAGED).replace(postings)
    clean = partial(cleaning.clean_jobs, strict_dates=strict_dates)
    return steps.audit_and_publish(
        warehouse, CLEAN_POSTINGS, staged, clean, AUDITS, note=note
    )


def run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table and its eleven reports; return per-report row counts and totals.

    All reports read the same snapshot of the clean postings, so their results are consistent.
    Control totals are computed from the persisted reports for reconciliation.
    """
    warehouse = Warehouse(spark, output_dir, JOBS)
    jobs = store_clean(spark, data_dir, warehouse.output_dir)
    return steps.control_totals(
        steps.store_reports(warehouse, (jobs, REPORTS)), CONTROL_TOTALS
    )


def run_standardized_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write standardized location, title and skill labels; return their persisted ranking.

    The regular reports match labels exactly, which splits a skill's demand across its spellings.
    """
    [postings] = steps.read_validated(spark, data_dir, [JOB_POSTINGS])
    warehouse = Warehouse(spark, output_dir, JOBS)
    spellings = demand.aggregate_label_variants(cleaning.clean_jobs(postings))
    stored_spellings = warehouse.table("jobs_spellings").replace(spellings)
    return warehouse.report("jobs_standardized").replace(
        demand.rank_labels(stored_spellings)
    )


def check_posted_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the unreadable posting dates; only if there are none, publish a date-typed table.

    The usual cleaning turns such dates into null. This is for readers who must not lose any date:
    the conversion is refused as a whole, and the staged postings stay as they came.
    """
    [postings] = steps.read_validated(spark, data_dir, [JOB_POSTINGS])
    warehouse = Warehouse(spark, output_dir, JOBS)
    staged = warehouse.table(STAGED).replace(postings)
    invalid_rows = warehouse.table(UNREADABLE_DATES).replace(
        audits.unreadable_dates(staged)
    )
    if invalid_rows.isEmpty():
        warehouse.table(DATED).replace(cleaning.parse_posted_date(staged, strict=True))
    else:
        log.warning(
            "%s was not published; see %s for the dates at fault",
            DATED,
            UNREADABLE_DATES,
        )
    return invalid_rows
