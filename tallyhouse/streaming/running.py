"""Run streaming queries and write their output to warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.keyed_tables import KeyedTable
from tallyhouse.sources.scratch import is_local, scratch_scope
from tallyhouse.sources.warehouse import Warehouse

# Without a watermark, state grows with the data, so it is kept on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

log = logging.getLogger(__name__)


def upsert_streaming_totals(
    totals_df: DataFrame,
    key_columns: Sequence[str],
    warehouse: Warehouse,
    table_name: str,
    poll: str | None,
) -> DataFrame:
    """Upsert updates from a streaming aggregation into `table_name` and return the table.

    Each upsert writes full totals rather than deltas, so reprocessing a micro-batch after a
    restart is idempotent.
    """
    table = KeyedTable(warehouse.table(table_name), key_columns)
    if not table.exists():
        table.start_empty(totals_df.schema)
    run_batches(totals_df, table.upsert, warehouse.stream_checkpoint(table_name), poll)
    return table.read()


def run_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_dir: str,
    poll: str | None,
) -> None:
    """Pass each micro-batch to `batch_handler`. The last batch may be replayed after a restart.

    Without `poll`, return once all available data is processed. With a trigger interval such as
    '1 minute', keep polling for new files until the query is stopped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df)
        log.info("Finished batch %d of %s", batch_id, checkpoint_dir)

    trigger = {"processingTime": poll} if poll else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _state_defaults(stream_df.sparkSession):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup.

    Adaptive query execution cannot coalesce state partitions, so a local session uses one per
    core. On a cluster, where the core count varies, the partition count is left unchanged.
    """
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
