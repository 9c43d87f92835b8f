"""Restate each payer's monthly claim totals to reflect delivered corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import money_sum
from tallyhouse.hospital.cleaning import clean_encounters_with_ids
from tallyhouse.plans import steps
from tallyhouse.plans.hospital import DELIVERED_VISITS, upsert_encounters
from tallyhouse.sources.keyed_tables import KeyedTable
from tallyhouse.sources.schemas import VISIT_INPUTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import HOSPITAL, Warehouse

KEY = ("visit_month", "payer_id")
MEASURES = ("visits", "claim", "covered")
SIDES = ("before", "after")


def restate_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new deliveries into the clean visits; return the original and restated totals.

    A delivery can insert a visit, update its amounts, move it to another month or payer, or delete
    it by referencing an unknown dimension key. Only visits in new files are reprocessed. Totals are
    then recomputed from the persisted visits, so an interrupted run is safe to retry.
    """
    encounters, *dimensions = steps.read_validated(spark, data_dir, VISIT_INPUTS)
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    visits = KeyedTable(warehouse.table("restated_visits"), ["encounter_id"])
    before, after = (warehouse.table(f"claim_totals_{side}") for side in SIDES)

    def init_from_export() -> None:
        if not before.exists():
            visits.replace(
                clean_encounters_with_ids(encounters, *dimensions).distinct()
            )
            before.replace(claim_totals(visits.read()))

    raw_versions, _ = steps.run_concurrently(
        spark,
        [
            lambda: upsert_encounters(spark, data_dir, warehouse.output_dir),
            init_from_export,
        ],
    )
    changes, latest = warehouse.table(DELIVERED_VISITS).added_since(
        visits.note().get("applied", 0)
    )
    changed_ids = materialize(changes.select("encounter_id").dropna().distinct())
    changed_visits = materialize(
        raw_versions.join(changed_ids, "encounter_id", "left_semi")
    )
    cleaned = materialize(clean_encounters_with_ids(changed_visits, *dimensions))
    deleted_ids = changed_ids.join(cleaned, "encounter_id", "left_anti")
    visits.upsert(cleaned, {"applied": latest}, removed_keys=deleted_ids)
    return _compare_totals(before.read(), after.replace(claim_totals(visits.read())))


def claim_totals(visits: DataFrame) -> DataFrame:
    """Aggregate visit counts, claim costs and coverage by month and payer."""
    return visits.groupBy(
        month_start(col("start_ts")).alias("visit_month"), "payer_id"
    ).agg(
        count("*").alias("visits"),
        money_sum("total_claim_cost").alias("claim"),
        money_sum("payer_coverage").alias("covered"),
    )


def _compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    before, after = (
        totals.withColumnsRenamed({name: f"{name}_{side}" for name in MEASURES})
        for totals, side in zip((before, after), SIDES)
    )
    columns = [f"{name}_{side}" for name in MEASURES for side in SIDES]
    unioned = before.unionByName(after, allowMissingColumns=True)
    return unioned.groupBy(*KEY).agg(
        *(coalesce(F.sum(c), lit(0)).alias(c) for c in columns)
    )
