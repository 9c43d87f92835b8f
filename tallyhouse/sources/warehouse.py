"""Storage layout for each domain's tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import child_path
from tallyhouse.sources.raw import fingerprint, has_tables
from tallyhouse.sources.schemas import RawTable
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.tables import Table

SALES = "sales"
HOSPITAL = "hospital"
JOBS = "jobs"
DOMAINS = (SALES, HOSPITAL, JOBS)

# Tables written by a refresh, which a domain's queries can use as input.
MERGED_SALES = "sales_merged"
CLEAN_SALES = "sales_clean"
CLEAN_ENCOUNTERS = "hospital_clean_encounters"
CLEAN_PROCEDURES = "hospital_clean_procedures"
CLEAN_POSTINGS = "jobs_clean"


class Warehouse:
    """The directory `<output_dir>/<domain>`, with one subdirectory per table.

    Without `output_dir`, tables are kept in a scratch directory for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, domain: str):
        self.spark = spark
        self.output_dir = output_dir or scratch_folder(spark)
        self.path = child_path(self.output_dir, domain)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, child_path(self.path, name))

    def stored_or(
        self, name: str, inputs: Sequence[RawTable], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the named table, falling back to `compute()` if it is missing or stale.

        Staleness is checked by fingerprint, and only if all raw `inputs` are also in `output_dir`.
        """
        table = self.table(name)
        if not table.exists():
            return compute()
        if has_tables(self.spark, self.output_dir, inputs):
            stored_fingerprint = table.current().note.get("inputs")
            if stored_fingerprint != fingerprint(self.spark, self.output_dir, inputs):
                return compute()
        return table.read()

    def report(self, name: str) -> Table:
        """Return the table that stores the named report."""
        return self.table(child_path("reports", name))

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to the named table."""
        return child_path(self.path, "stream_checkpoints", name)
