"""Hospital pipelines: clean visits and procedures, build reports and apply corrections."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.hospital import (
    audits,
    cleaning,
    comparisons,
    deliveries,
    readmissions,
    reports,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.labels import standardize_labels
from tallyhouse.plans import steps
from tallyhouse.sources.csv_text import rejected_lines
from tallyhouse.sources.keyed_tables import KeyedTable
from tallyhouse.sources.schemas import (
    ENCOUNTER_FILES,
    ENCOUNTERS,
    PROCEDURE_INPUTS,
    VISIT_INPUTS,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import (
    CLEAN_ENCOUNTERS,
    CLEAN_PROCEDURES,
    HOSPITAL,
    Warehouse,
)

VISIT_AUDITS = {"hospital_duplicate_audit": audits.joined_duplicates}
VISIT_REPORTS = {
    "hospital_readmissions": readmissions.readmissions_by_class,
    "hospital_length_of_stay": reports.length_of_stay,
    "hospital_average_cost": reports.average_cost,
}
PROCEDURE_REPORTS = {
    "hospital_coverage_ratio": reports.coverage_ratio,
    "hospital_covered_total": reports.covered_total,
    "hospital_procedure_coverage": reports.procedure_coverage,
}

DELIVERED_VISITS = "delivered_visits"
CURRENT_VISITS = "encounters_current"

# Maps each target table to the function that selects its rows from a delivered file's lines.
DELIVERY_TABLES = {
    DELIVERED_VISITS: deliveries.delivered_visits,
    "delivery_rejects": rejected_lines,
}


def store_clean_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    note: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Join, stage, audit and clean the visits; return the stored clean table.

    The joined table keeps the raw text, so a value that cleaning turns into null can be looked up.
    Visits exported more than twice are listed for review, but stay. `note` is published together
    with the clean table.
    """
    raw = steps.read_validated(spark, data_dir, VISIT_INPUTS)
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    staged = steps.stage_snapshot(
        warehouse, "encounters_joined", cleaning.build_encounter_facts(*raw)
    )
    return steps.audit_and_publish(
        warehouse,
        CLEAN_ENCOUNTERS,
        staged,
        cleaning.type_encounters,
        VISIT_AUDITS,
        note=note,
    )


def store_clean_procedures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    note: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Join, stage and clean the procedures; return the persisted clean table.

    Each procedure is enriched with its visit's class and coverage for the insurance reports. The
    joined table retains the raw strings. `note` is published as metadata with the clean table.
    """
    raw = steps.read_validated(spark, data_dir, PROCEDURE_INPUTS)
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    staged = steps.stage_snapshot(
        warehouse, "procedures_joined", cleaning.build_procedure_facts(*raw)
    )
    return warehouse.table(CLEAN_PROCEDURES).replace(
        cleaning.parse_procedure_columns(staged), note=note
    )


def run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both clean tables, their six reports and a per-class summary; return the summary.

    The reports cover readmissions, length of stay, costs and insurance. They all read the same
    snapshot of the clean tables, so their results are consistent.
    """
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    builders = (store_clean_encounters, store_clean_procedures)
    visits, procedures = steps.run_concurrently(
        spark,
        [partial(build, spark, data_dir, warehouse.output_dir) for build in builders],
    )
    stored_reports = steps.store_reports(
        warehouse, (visits, VISIT_REPORTS), (procedures, PROCEDURE_REPORTS)
    )
    summary = reports.build_class_summary(
        visits,
        procedures,
        readmissions=stored_reports["hospital_readmissions"],
        stays=stored_reports["hospital_length_of_stay"],
        costs=stored_reports["hospital_average_cost"],
    )
    return warehouse.report("hospital_class_summary").replace(summary)


def run_standardized_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated visits with standardized classes; return the persisted class metrics.

    The regular reports include duplicates and match classes exactly. Here, duplicates never count
    as readmissions, each class uses its most frequent spelling, and blank classes become null.
    """
    raw = steps.read_validated(spark, data_dir, VISIT_INPUTS)
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    deduplicated = materialize(cleaning.clean_encounters(*raw).distinct())
    standardized = standardize_labels(deduplicated, ["encounter_class"])
    visits = warehouse.table("visits_standardized").replace(standardized)
    return warehouse.report("hospital_standardized").replace(
        comparisons.compute_class_metrics(visits)
    )


def ingest_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest newly delivered CSV files; return all visits delivered so far as raw strings.

    Files with an invalid header and lines that do not have exactly the visit fields are written to
    `delivery_rejects` with a reason, so the sender can be asked to resend them.
    """
    [files] = steps.read_validated(spark, data_dir, [ENCOUNTER_FILES])
    visits = load_files(Warehouse(spark, output_dir, HOSPITAL), files)
    return visits.select("file_id", "line_number", *deliveries.VISIT_FIELDS)


def load_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append the valid and rejected lines of each new file; return all valid lines loaded so far.

    A file counts as new until the final step records it in `delivered_files`. Retrying an
    interrupted load is idempotent, because each target table skips files it already contains.
    """

    def exclude_loaded(name: str, candidates: DataFrame) -> DataFrame:
        table = warehouse.table(name)
        if not table.exists():
            return candidates
        loaded_ids = table.read().select("file_id").distinct()
        return skew_join(candidates, loaded_ids, ["file_id"], "left_anti")

    new_files = exclude_loaded("delivered_files", files)
    lines = materialize(deliveries.validate_delivery_lines(new_files))

    def load_lines(name: str) -> None:
        warehouse.table(name).append(DELIVERY_TABLES[name](exclude_loaded(name, lines)))

    steps.run_concurrently(
        warehouse.spark, [partial(load_lines, name) for name in DELIVERY_TABLES]
    )
    warehouse.table("delivered_files").append(new_files.drop("csv_text"))
    return warehouse.table(DELIVERED_VISITS).read()


def upsert_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered visits into the current table; return the latest version of each visit.

    The first run initializes the table from the export, and each run applies only the deliveries
    since the previous one. Visits without an ID cannot be upserted and go to a quarantine table.
    """
    encounters, files = steps.read_validated(
        spark, data_dir, [ENCOUNTERS, ENCOUNTER_FILES]
    )
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    current = KeyedTable(warehouse.table(CURRENT_VISITS), ["encounter_id"])
    delivered = warehouse.table(DELIVERED_VISITS)
    quarantine = warehouse.table(f"{DELIVERED_VISITS}_without_id")

    def init_from_export() -> None:
        if not current.exists():
            current.replace(deliveries.build_baseline_versions(encounters))

    def apply_changes() -> None:
        changes, latest = delivered.added_since(current.note().get("applied", 0))
        current.upsert(
            deliveries.newer_versions(current.read(), changes), {"applied": latest}
        )

    def quarantine_null_ids() -> None:
        changes, latest = delivered.added_since(
            quarantine.current().note.get("applied", 0)
        )
        quarantine.append(
            changes.filter(col("encounter_id").isNull()), note={"applied": latest}
        )

    steps.run_concurrently(
        spark, [partial(load_files, warehouse, files), init_from_export]
    )
    steps.run_concurrently(spark, [apply_changes, quarantine_null_ids])
    return current.read().select(*deliveries.VISIT_FIELDS, "file_id", "change_kind")
