"""Clean the scraped postings. All rows are preserved, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import parsing
from tallyhouse.operators import cleaning
from tallyhouse.operators.labels import build_spelling_map

LABEL_COLUMNS = ("job_title", "company", "job_location", "experience_level")


def clean_jobs(postings: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Repair currency symbols and parse the applicant count and posting date.

    Counts such as 'Over 200' become null. So do unparseable dates, unless `strict_dates` is set,
    in which case they fail the job.
    """
    return (
        postings.transform(cleaning.repair_currency_text, "salary")
        .transform(cleaning.rewrite, ["applicants"], parsing.whole_number)
        .transform(parse_posted_date, strict_dates)
    )


def parse_posted_date(postings: DataFrame, strict: bool = True) -> DataFrame:
    """Parse `date_posted` as a date. If `strict`, an unparseable value fails the job."""
    return cleaning.parse_dates(postings, ["date_posted"], strict)


def standardize_labels(postings: DataFrame) -> DataFrame:
    """Build the standard spelling map for titles, companies, locations and experience levels."""
    return build_spelling_map(postings, LABEL_COLUMNS).withColumnRenamed(
        "n_rows", "n_postings"
    )
