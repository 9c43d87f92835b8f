import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators import joins
from tests.support import collect_multiset, get_executed_plan, session_settings

N_ROWS = 6_000


def create_skewed_df(spark, n_rows, hot_key):
    """Create a DataFrame in which a third of the rows are duplicates with the given hot key."""
    is_hot = col("id") % 3 == 0
    return spark.range(n_rows, numPartitions=32).select(
        when(is_hot, hot_key).otherwise(col("id") % 1000).alias("key"),
        when(~is_hot, col("id")).alias("value"),
    )


@pytest.fixture
def lookup(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("detail")
    )


def largest_task_share(df):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(df.sparkSession, settings):
        partition_ids = (
            df.select("*", spark_partition_id().alias("task")).toPandas().task
        )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", [7, 950, None], ids=["matched", "unmatched", "null"]
)
def test_salted_join_matches_unsalted_join(spark, as_if_large, lookup, how, hot_key):
    df = create_skewed_df(spark, N_ROWS, hot_key)
    assert collect_multiset(
        joins.skew_join(df, lookup, ["key"], how)
    ) == collect_multiset(df.join(lookup, "key", how))


def test_skew_join_handles_hot_key_on_both_sides(spark, as_if_large):
    left = create_skewed_df(spark, 300, 7)
    right = create_skewed_df(spark, 240, 7).toDF("key", "detail")
    joined = joins.skew_join(left, right, ["key"], other_repeats=True)
    assert collect_multiset(joined) == collect_multiset(left.join(right, "key"))


def test_hot_keys_beyond_salting_limit_are_still_joined(
    spark, as_if_large, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    df = spark.range(500).select((col("id") % 5).alias("key"))
    assert collect_multiset(joins.skew_join(df, lookup, ["key"])) == collect_multiset(
        df.join(lookup, "key")
    )


def test_salting_reduces_skew_on_either_side(spark, as_if_large, lookup):
    df = create_skewed_df(spark, N_ROWS, 7)
    assert largest_task_share(df.join(lookup, "key")) > 1 / 3
    assert largest_task_share(joins.skew_join(df, lookup, ["key"])) < 1 / 5
    assert (
        largest_task_share(joins.skew_join(lookup, df, ["key"], other_repeats=True))
        < 1 / 5
    )


def test_salting_distributes_hot_key_from_single_input_partition(
    spark, as_if_large, lookup
):
    key = when(col("id") < N_ROWS / 3, 7).otherwise(col("id") % 1000)
    df = spark.range(N_ROWS, numPartitions=3).select(key.alias("key"))
    assert largest_task_share(joins.skew_join(df, lookup, ["key"])) < 1 / 5


def test_salt_does_not_depend_on_row_order_after_shuffle(spark, as_if_large, lookup):
    df = create_skewed_df(spark, N_ROWS, 7).repartition(8, "value")
    assert "monotonically" not in get_executed_plan(
        joins.skew_join(df, lookup, ["key"])
    )


def test_lookup_is_broadcast_only_below_threshold(spark, lookup):
    df = create_skewed_df(spark, N_ROWS, 7)
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.skew_join(df, lookup, ["key"])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(
            joins.skew_join(df, lookup, ["key"])
        )


def test_skew_join_rejects_joins_incompatible_with_salting(lookup):
    with pytest.raises(ValueError):
        joins.skew_join(lookup, lookup, ["key"], "full")
    with pytest.raises(ValueError):
        joins.skew_join(lookup, lookup, ["key"], "left", other_repeats=True)


def test_salt_bucket_count_is_proportional_to_key_frequency(spark, as_if_large):
    key = when(col("id") < 500, -1).when(col("id") < 750, -2).otherwise(col("id") % 10)
    df = spark.range(1000).select(key.alias("key"))
    assert sorted(joins.find_hot_keys(df, ["key"]).values()) == [16, 32]
