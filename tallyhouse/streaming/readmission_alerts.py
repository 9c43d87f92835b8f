"""Flag readmissions in a stream of visits and correct the alerts for late-arriving data.

A late visit can fall anywhere in a patient's history, and one history can be too large for a single
task's state. Visits are therefore stored in a table, and each micro-batch reprocesses only the
weeks around its own visits. A new visit can only shorten the gap before another, so alerts are
inserted or updated but never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, floor, lit, sequence
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import epoch_day
from tallyhouse.hospital.cleaning import clean_encounters
from tallyhouse.hospital.readmissions import READMISSION_DAYS, with_previous_visit
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.keyed_tables import KeyedTable
from tallyhouse.sources.raw import check_columns, read_raw_tables
from tallyhouse.sources.schemas import ENCOUNTERS, ORGANIZATIONS, PATIENTS, PAYERS
from tallyhouse.sources.warehouse import HOSPITAL, Warehouse
from tallyhouse.streaming.arrivals import replay_as_stream
from tallyhouse.streaming.running import run_batches

ALERTS = "hospital_readmission_alerts"
ALERT_COLUMNS = (
    "encounter_id string, patient_id string, encounter_class string, start_ts timestamp_ntz, "
    "previous_encounter_id string, gap_days int"
)
STATIC_INPUTS = (PATIENTS, ORGANIZATIONS, PAYERS)

# Each micro-batch adds a directory to the visit history. Compaction runs once there are this many
# and they account for at least half of all batches, so it gets less frequent as the history grows.
MAX_HISTORY_FOLDERS = 64


def maintain_alerts(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Upsert readmission alerts from a stream of raw visits and return the stored alerts.

    The other three inputs are static. A micro-batch that is retried after a restart appends its
    visits again, which is safe because visits are deduplicated when alerts are computed.
    """
    warehouse = Warehouse(encounters.sparkSession, output_dir, HOSPITAL)
    history = warehouse.table(f"{ALERTS}_visits")
    alerts = KeyedTable(warehouse.table(ALERTS), ["encounter_id"])
    if not alerts.exists():
        alerts.start_empty(StructType.fromDDL(ALERT_COLUMNS))

    def process_batch(batch_df: DataFrame) -> None:
        visits = _to_visit_history(
            clean_encounters(batch_df, patients, organizations, payers)
        )
        if not history.exists():
            history.start_empty(visits.schema)
        staged = history.prepare(visits)
        alerts.upsert(changed_alerts(history.read(), history.rows_of(staged)))
        history.append_prepared(staged)
        if len(history.current().folders) >= max(
            MAX_HISTORY_FOLDERS, staged.number / 2
        ):
            compacted_df = (
                history.read().distinct().repartitionByRange("start_ts", "encounter_id")
            )
            history.replace(compacted_df.sortWithinPartitions("period"))

    run_batches(encounters, process_batch, warehouse.stream_checkpoint(ALERTS), poll)
    return alerts.read()


def changed_alerts(history_df: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Return the alerts in which a new visit is either the readmission or the preceding visit.

    A period is longer than the readmission window, so the other visit in such an alert falls in the
    same or an adjacent period. The collected list of periods is bounded by the date range and
    enables data skipping on the rest of the history.
    """
    period = col("period")
    lookup_keys = new_visits.select(
        "patient_id", explode(sequence(period - 1, period + 1)).alias("period")
    ).distinct()
    batch_periods = new_visits.select(period).distinct().collect()
    periods = sorted(
        {row.period + offset for row in batch_periods for offset in (-1, 0, 1)}
    )
    matched_visits = skew_join(
        history_df.filter(period.isin(periods)),
        lookup_keys,
        lookup_keys.columns,
        "left_semi",
    )
    candidates = (
        matched_visits.withColumn("is_new", lit(False))
        .unionByName(new_visits.withColumn("is_new", lit(True)))
        .groupBy(*new_visits.columns)
        .agg(bool_or("is_new").alias("is_new"))
    )
    return (
        with_previous_visit(candidates, "is_new")
        .filter(col("gap_days") <= READMISSION_DAYS)
        .filter(col("is_new") | col("previous.is_new"))
        .withColumn("previous_encounter_id", col("previous.encounter_id"))
        .select(*StructType.fromDDL(ALERT_COLUMNS).names)
    )


def replay_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the visits in `data_dir` and return each readmission with its preceding visit.

    This reproduces the live stream's output for historical data. Rerunning with the same
    `output_dir` resumes from the next micro-batch. Do not use the live stream's `output_dir`.
    """
    for table in STATIC_INPUTS:
        check_columns(spark, data_dir, table)
    warehouse = Warehouse(spark, output_dir, HOSPITAL)
    static_dfs = read_raw_tables(spark, data_dir, STATIC_INPUTS)
    return maintain_alerts(
        replay_as_stream(warehouse, data_dir, ENCOUNTERS),
        *static_dfs,
        warehouse.output_dir,
    )


def _to_visit_history(visits: DataFrame) -> DataFrame:
    """Select the columns alerts need from dated visits, sorted by `period` within partitions."""
    period = floor(epoch_day(col("start_ts")) / (READMISSION_DAYS + 1))
    return (
        visits.filter(col("start_ts").isNotNull())
        .select(
            "encounter_id",
            "patient_id",
            "encounter_class",
            "start_ts",
            period.alias("period"),
        )
        .sortWithinPartitions("period")
    )
