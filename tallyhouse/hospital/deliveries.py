"""Process files of late-arriving and corrected visits delivered after the main export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from tallyhouse.sources import csv_text
from tallyhouse.sources.schemas import ENCOUNTERS

# Required header for every delivery file (case-insensitive).
DELIVERY_HEADER = (
    "Id",
    "Start",
    "Stop",
    "Patient",
    "Organization",
    "Payer",
    "EncounterClass",
    "Code",
    "Description",
    "Base_Encounter_Cost",
    "Total_Claim_Cost",
    "Payer_Coverage",
    "ReasonCode",
    "ReasonDescription",
)

VISIT_FIELDS = ("encounter_id", *ENCOUNTERS.columns[1:])

# Provenance columns of a visit version. Compared in this order, the highest value is the latest.
PROVENANCE = {"received_at": "timestamp_ntz", "file_id": "bigint", "line_number": "int"}


def validate_delivery_lines(files: DataFrame) -> DataFrame:
    """Return every line of the files with its provenance and rejection `reason`, if any."""
    file_contents = files.select("file_id", "received_at", "csv_text")
    return csv_text.split_numbered_lines(file_contents, "csv_text", DELIVERY_HEADER)


def delivered_visits(lines: DataFrame) -> DataFrame:
    """Parse the valid lines from `validate_delivery_lines` into raw visits with provenance."""
    return csv_text.records(lines, VISIT_FIELDS)


def build_baseline_versions(encounters: DataFrame) -> DataFrame:
    """Deduplicate exported visits and assign null provenance, so any delivery supersedes them."""
    visits = encounters.select(*ENCOUNTERS.columns).toDF(*VISIT_FIELDS).distinct()
    null_provenance = {
        name: lit(None).cast(data_type) for name, data_type in PROVENANCE.items()
    }
    return visits.withColumns({**null_provenance, "change_kind": lit("kept")})


def newer_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert: each visit's latest change, if newer than its `stored` version.

    `change_kind` records whether the visit was in the export ('updated') or not ('inserted'), so
    the result does not depend on how the changes are ordered or batched.
    """
    provenance = struct(*PROVENANCE)
    latest_changes = (
        changes.filter(col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(max_by(struct(*VISIT_FIELDS[1:], *PROVENANCE), provenance).alias("change"))
        .select("encounter_id", "change.*")
    )
    stored_versions = stored.select(
        "encounter_id",
        provenance.alias("held"),
        (col("change_kind") != "inserted").alias("was_exported"),
    )
    change_kind = when(col("was_exported"), "updated").otherwise("inserted")
    return (
        latest_changes.join(stored_versions, "encounter_id", "left")
        .filter(col("held.file_id").isNull() | (provenance > col("held")))
        .select(*VISIT_FIELDS, *PROVENANCE, change_kind.alias("change_kind"))
    )
