"""Row keys and join helpers for document tables.

Operators read only `doc_id` and `text`, so other columns may have any name. The row key combines
the id with a hash of the text, so rows with duplicate ids are each evaluated on their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    struct,
)

from tallyhouse.llm.tasks import broadcast_if_small

ROW_KEY = ["doc_id", "text_key"]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ROW_KEY columns and `text`."""
    return docs.select(*_row_key(), "text")


def join_on_row_key(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `annotations_df` on ROW_KEY (null-safe), nesting each in a `row` struct."""
    nested_docs = docs.select(
        struct("*").alias("row"), struct(*_row_key()).alias("row_key")
    )
    join_condition = [
        nested_docs["row_key"][name].eqNullSafe(annotations_df[name])
        for name in ROW_KEY
    ]
    return nested_docs.join(annotations_df, join_condition, how).drop(
        "row_key", *ROW_KEY
    )


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id`, `label` and `text` for documents with a non-null `label_col` in `labels`.

    If a document has multiple labels, the maximum is used.
    """
    non_null_labels = labels.filter(col(label_col).isNotNull())
    label_by_id = non_null_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    joined = docs.select("doc_id", "text").join(
        broadcast_if_small(label_by_id), "doc_id"
    )
    return joined.select("doc_id", "label", "text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host, without user info or port. Return null if there is none."""
    pattern = (
        r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
    )
    host = rtrim(regexp_extract(lower(url), pattern, 1), lit("."))
    return nullif(host, lit(""))


def _row_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_key"),
    ]
