"""Check, as visits and procedures arrive, that each claim covers its base cost and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit

from tallyhouse.functions.measures import MONEY_SUM_TYPE
from tallyhouse.functions.parsing import money
from tallyhouse.operators.duplicates import first_copies
from tallyhouse.sources.schemas import ENCOUNTERS, PROCEDURES
from tallyhouse.sources.warehouse import HOSPITAL, Warehouse
from tallyhouse.streaming.arrivals import replay_as_stream
from tallyhouse.streaming.running import upsert_streaming_totals

KEY = ("encounter_id",)


def claim_checks(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Reconcile claims against costs, returning one row per visit with procedures.

    `other_cost` is the claim minus base and procedure costs; `is_short` flags a negative result.

    Accepts raw batch or streaming DataFrames and ignores duplicate rows. The inputs are unioned
    and aggregated per visit instead of joined, so procedures that arrive before their visit are
    held in state as one running total, and skewed keys are partially aggregated before the shuffle.
    """
    visits = encounters.select(
        col("id").alias("encounter_id"),
        lit(True).alias("is_visit"),
        money(col("base_encounter_cost")).alias("base_encounter_cost"),
        money(col("total_claim_cost")).alias("total_claim_cost"),
    )
    line_items = (
        procedures.filter(col("encounter").isNotNull())
        .transform(first_copies, "encounter", "base_cost")
        .select(
            col("encounter").alias("encounter_id"),
            lit(False).alias("is_visit"),
            money(col("base_cost")).alias("item_cost"),
        )
    )
    # Duplicate visit rows are identical, so max() returns each amount without double counting.
    totals = (
        visits.unionByName(line_items, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            bool_or("is_visit").alias("has_visit"),
            count_if(~col("is_visit")).alias("n_procedures"),
            coalesce(F.sum("item_cost"), lit(0)).alias("procedure_cost"),
            F.max("base_encounter_cost").alias("base_encounter_cost"),
            F.max("total_claim_cost").alias("total_claim_cost"),
        )
    )
    other_cost = (
        col("total_claim_cost") - col("base_encounter_cost") - col("procedure_cost")
    )
    return totals.filter(col("has_visit") & (col("n_procedures") > 0)).select(
        *KEY,
        "n_procedures",
        col("procedure_cost").cast(MONEY_SUM_TYPE),
        "total_claim_cost",
        other_cost.cast(MONEY_SUM_TYPE).alias("other_cost"),
        coalesce(other_cost < 0, lit(False)).alias("is_short"),
    )


def maintain_claim_checks(
    encounters: DataFrame,
    procedures: DataFrame,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Upsert claim checks from raw visit and procedure streams and return the stored results."""
    warehouse = Warehouse(encounters.sparkSession, output_dir, HOSPITAL)
    checks = claim_checks(encounters, procedures)
    return upsert_streaming_totals(
        checks, KEY, warehouse, "hospital_claim_checks", poll
    )


def replay_claim_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the visits and procedures in `data_dir` as streams and return the claim checks.

    This reproduces the live stream's output for historical data. Rerunning with the same
    `output_dir` resumes from the next micro-batch. Do not use the live stream's `output_dir`.
    """
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    streams = [
        replay_as_stream(warehouse, data_dir, table)
        for table in (ENCOUNTERS, PROCEDURES)
    ]
    return maintain_claim_checks(*streams, warehouse.output_dir)
