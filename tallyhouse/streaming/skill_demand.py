"""Weekly demand for each skill, updated incrementally from a stream of job postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import week_start
from tallyhouse.jobs.cleaning import clean_jobs
from tallyhouse.jobs.reports import compute_skill_demand
from tallyhouse.sources.schemas import JOB_POSTINGS
from tallyhouse.sources.warehouse import JOBS, Warehouse
from tallyhouse.streaming.arrivals import replay_as_stream
from tallyhouse.streaming.running import upsert_streaming_totals

KEY = ("week_start", "skill")


def weekly_skill_demand(postings: DataFrame) -> DataFrame:
    """Aggregate mentions and applications by week and skill from raw batch or streaming postings."""
    return compute_skill_demand(
        clean_jobs(postings), week_start(col("date_posted")).alias("week_start")
    )


def maintain_skill_demand(
    postings: DataFrame, output_dir: str | None = None, poll: str | None = None
) -> DataFrame:
    """Feed a stream of raw postings into the stored weekly totals, and return them."""
    warehouse = Warehouse(postings.sparkSession, output_dir, JOBS)
    totals_df = weekly_skill_demand(postings)
    return upsert_streaming_totals(
        totals_df, KEY, warehouse, "jobs_weekly_skill_demand", poll
    )


def replay_skill_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all postings in `data_dir` as a stream and return the demand per week and skill.

    This reproduces the live stream's output for a historical period. Rerunning with the same
    `output_dir` resumes an interrupted replay from its next micro-batch. The directory must not
    be shared with the live stream.
    """
    warehouse = Warehouse(spark, output_dir, JOBS)
    return maintain_skill_demand(
        replay_as_stream(warehouse, data_dir, JOB_POSTINGS), warehouse.output_dir
    )
