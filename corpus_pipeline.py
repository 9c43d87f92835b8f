"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
regardless of their names. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyhouse.llm.decontamination import drop_contaminated, find_leaks
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import load_vocabulary, fit_quality_model, read
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.tasks import store
from tallyhouse.llm.token_codec import encode


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or rejected by the quality model.

    Null and empty texts count as too short. Duplicates and null IDs get no special handling.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents match at 80% Jaccard similarity of their five-word shingles. One copy of each
    duplicate row is kept. Rows with no words or a null ID never match.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document, dropping texts left empty.

    Rows sharing an ID are not deduplicated against each other. Rows with a null text or ID are
    unchanged.
    """
    return remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as `doc_id`, its token `ids` (none for a null text) and `n_tokens`."""
    return encode(docs, load_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
