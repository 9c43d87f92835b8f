"""Equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.operators.summaries import global_aggregate

# A key is hot if it has more than this many rows and would fill half an average shuffle partition.
# The session config overrides the default.
HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 50

# Salt buckets are hash-partitioned, so they must be small to balance the load across tasks.
PIECES_PER_TASK = 8

# Only the hottest keys are salted. Any other key holds under 0.1% of the rows and is joined
# without salting.
MAX_SALTED_KEYS = 1_000


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    other_repeats: bool = False,
) -> DataFrame:
    """Run a skew-aware `rows.join(other, on, how)` for inner, left, semi and anti joins.

    If `other` is within the broadcast threshold, Spark broadcasts it and skew is not a concern.
    Otherwise, hot keys are salted across several tasks and their matching rows are replicated for
    each salt. The join keys must have the same types on both sides.

    `keys_from` is a cheaper DataFrame with the same keys as `rows`, used to detect hot keys.
    Set `other_repeats` if `other` may also be skewed. This is only supported for inner joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        other_repeats and how != "inner"
    ):
        raise ValueError(f"Cannot spread the hot keys of this {how} join")
    join_keys = list(on)
    if fits_broadcast(other):
        return rows.join(other, join_keys, how)

    left_hot_keys = find_hot_keys(rows if keys_from is None else keys_from, join_keys)
    right_hot_keys = find_hot_keys(other, join_keys) if other_repeats else {}
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("salt_of_rows")
        rows, other = _add_salt(rows, other, join_keys, left_hot_keys, salt_cols[-1])
    if right_hot_keys:
        salt_cols.append("salt_of_other")
        other, rows = _add_salt(other, rows, join_keys, right_hot_keys, salt_cols[-1])
    return rows.join(other, join_keys + salt_cols, how).drop(*salt_cols)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within spark.sql.autoBroadcastJoinThreshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    Counts are estimated from a sample, which affects partitioning but never the join result.
    Buckets are proportional to a key's share of rows, so their total depends only on task count.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    n_tasks = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sampled = rows.select(*keys).sample(fraction, seed=0)
    counts = sampled.groupBy(_key_hash(keys).alias("key_hash")).count()
    tasks_per_key = try_divide(
        col("count") * n_tasks, global_aggregate(counts, F.sum("count"))
    )
    hot_keys = (
        counts.filter(col("count") > min_rows * fraction)
        .select("key_hash", ceil(tasks_per_key * PIECES_PER_TASK).alias("n_pieces"))
        .filter(col("n_pieces") > PIECES_PER_TASK / 2)
    )
    return dict(hot_keys.orderBy(desc("n_pieces")).take(MAX_SALTED_KEYS))


def _add_salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `skewed` and replicate matching rows in `other` for every salt."""
    key_hash = _key_hash(keys)
    bucket_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    n_salts = when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)
    row_salt = pmod(_deterministic_row_id(skewed), n_salts).cast("int")
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return skewed.withColumn(name, row_salt), other.withColumn(name, all_salts)


def _deterministic_row_id(rows: DataFrame) -> Column:
    """Return an ID for salting identical rows that is stable across task retries.

    Rows read directly from a scan have a deterministic position. After a shuffle only the partition
    ID is deterministic, but the shuffle has also redistributed any contiguous runs of a hot key.
    """
    if re.search(r"\bExchange\b", rows._jdf.queryExecution().executedPlan().toString()):
        return spark_partition_id()
    return xxhash64(monotonically_increasing_id())


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)
