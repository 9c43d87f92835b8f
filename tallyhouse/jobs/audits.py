"""Read-only data quality checks and cleaning previews for the raw postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions import parsing
from tallyhouse.jobs.cleaning import clean_jobs
from tallyhouse.operators import cleaning, quality
from tallyhouse.operators.duplicates import duplicate_audit


def unreadable_dates(postings: DataFrame) -> DataFrame:
    """Count postings for each non-null `date_posted` value that is not a valid yyyy-MM-dd date."""
    date_posted = col("date_posted")
    invalid_postings = postings.filter(
        date_posted.isNotNull() & parsing.iso_date(date_posted).isNull()
    )
    return invalid_postings.groupBy("date_posted").agg(count("*").alias("n_postings"))


def surplus_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that are duplicates after cleaning, with their `copy_number`."""
    return duplicate_audit(clean_jobs(postings))


def preview_salary_repair(postings: DataFrame) -> DataFrame:
    """Return each distinct raw salary string with its repaired value and posting count."""
    salaries = postings.groupBy("salary").agg(count("*").alias("n_postings"))
    is_changed = ~col("salary").eqNullSafe(col("salary_new"))
    return cleaning.preview_changes(
        salaries, {"salary": cleaning.repaired_currency}
    ).select("salary", "salary_new", is_changed.alias("is_changed"), "n_postings")


def count_conversion_failures(postings: DataFrame) -> DataFrame:
    """Count missing and unparseable values in the raw `applicants` and `date_posted` columns."""
    parsers = {"applicants": parsing.whole_number, "date_posted": parsing.iso_date}
    return quality.count_parse_failures(postings, parsers)
