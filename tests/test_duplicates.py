from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.errors import ColumnMismatchError
from tallyhouse.operators import duplicates
from tests.support import collect_multiset, create_df, session_settings

SCHEMA = "a string, b string"


def test_merge_deduplicates_within_and_across_extracts(spark):
    january_df = create_df(spark, [("1", None), ("1", None), ("1", "")], SCHEMA)
    february_df = create_df(spark, [(None, "1"), ("x", "1 ")], "b string, a string")
    expected = Counter([("1", None), ("1", ""), ("1 ", "x")])
    assert (
        collect_multiset(
            duplicates.merge_extracts([january_df, february_df, january_df])
        )
        == expected
    )


@pytest.mark.parametrize(
    "other", ["a string", "a string, b int", "a string, b string, c string"]
)
def test_merge_rejects_schema_mismatch(spark, other):
    with pytest.raises(ColumnMismatchError, match="Extract 2"):
        duplicates.merge_extracts(
            [create_df(spark, [], SCHEMA), create_df(spark, [], other)]
        )


def test_find_new_rows_distinguishes_null_from_empty_string(spark):
    existing_df = create_df(spark, [("1", None), (None, None)], SCHEMA)
    incoming = [
        ("1", None, 1),
        (None, None, 1),
        ("1", "", 3),
        ("1", "", 2),
        (None, "1", 3),
    ]
    new_df = duplicates.find_new_rows(
        create_df(spark, incoming, f"{SCHEMA}, load int"), existing_df, "load"
    )
    assert collect_multiset(new_df) == Counter([("1", "", 2), (None, "1", 3)])


@pytest.mark.parametrize(
    ("allowed", "expected"),
    [
        (1, [("twice", None, 2), (None, None, 2), (None, None, 3)]),
        (2, [(None, None, 3)]),
        (3, []),
    ],
)
def test_audit_numbers_duplicates_above_allowed_count(spark, allowed, expected):
    df = create_df(
        spark, [("once", None)] + [("twice", None)] * 2 + [(None, None)] * 3, SCHEMA
    )
    assert collect_multiset(duplicates.duplicate_audit(df, allowed=allowed)) == Counter(
        expected
    )


@pytest.mark.parametrize(("broadcast_limit", "n_candidates"), [("10m", 3), ("-1", 4)])
def test_hash_prefilter_collisions_do_not_affect_audit(
    spark, broadcast_limit, n_candidates
):
    # The last two rows differ but have the same hash, because hashing skips nulls.
    df = create_df(spark, [("x", "y"), ("1", None), ("1", None), (None, "1")], SCHEMA)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        candidates_df = duplicates.find_duplicate_candidates(df)
    assert candidates_df.count() == n_candidates
    assert collect_multiset(duplicates.duplicate_audit(candidates_df)) == Counter(
        [("1", None, 2)]
    )


def test_large_duplicate_group_is_numbered_without_partition_skew(spark):
    n_copies = 100_003
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    duplicates_df = duplicates.find_duplicates(
        spark.range(n_copies).select(lit("same").alias("a"))
    )
    exploded_df = duplicates.explode_duplicates(duplicates_df, allowed=1)
    copies_pdf = exploded_df.select(
        "copy_number", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(copies_pdf.copy_number) == list(range(2, n_copies + 1))
    assert copies_pdf.task.value_counts().max() < 3 * n_copies / n_partitions
