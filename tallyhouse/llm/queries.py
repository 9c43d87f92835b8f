"""Queries that run each operator with production parameters on a data directory's full tables."""

from __future__ import annotations

import hashlib
import os
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, size

from tallyhouse.llm import token_codec
from tallyhouse.llm.arrays import from_lists
from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.decontamination import find_leaks, flag_contaminated
from tallyhouse.llm.documents import in_fold, join_labels
from tallyhouse.llm.jaccard import similarity_groups
from tallyhouse.llm.language import fit_text_model, identify_languages
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.quality import fit_log_ratios, evaluate_quality
from tallyhouse.llm.repeats import cut_repeated_spans
from tallyhouse.llm.style_tree import extract_main_text
from tallyhouse.llm.tasks import apply_arrow_udf
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_counts import token_count
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.sources.folders import child_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table from Parquet."""
    return spark.read.parquet(child_path(data_dir, f"{table}.parquet"))


def get_default_tokenizer_path() -> str:
    """Return the path to TOKENIZER_FILE in $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from `path`, or from the default tokenizer if no path is given."""
    return Vocabulary.load(path or get_default_tokenizer_path())


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit n-gram log ratios between the documents labelled high-quality and the full corpus."""
    return fit_log_ratios(
        docs, join_labels(docs, labels, "quality").filter("label = 1")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language with a model trained on the documents' language labels."""
    model = fit_text_model(read(spark, data_dir, "documents"))
    return identify_languages(read(spark, data_dir, "pages"), model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    docs = read(spark, data_dir, "documents")
    return flag_contaminated(docs, find_leaks(docs, read(spark, data_dir, "benchmark")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    return extract_main_text(read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, n_folds=3)
    model = fit_toxicity(
        join_labels(docs, read(spark, data_dir, "labels").filter(~held_out), "toxic")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_quality_model(docs, read(spark, data_dir, "labels"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = read(spark, data_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", load_vocabulary(tokenizer)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Compute SHA-256 checksums of each document's token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer)
    return token_codec.encode(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        apply_arrow_udf(_ids_sha256, "string", "ids").alias("ids_sha256"),
        sha2(token_codec.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster.

    Two documents are linked if their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    docs = read(spark, data_dir, "documents")
    groups = similarity_groups(docs, shingle_words=3, min_similarity=Fraction(9, 10))
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model, holding out a seventh of them from training."""
    return score_documents(read(spark, data_dir, "documents"), in_fold(2, n_folds=7))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates an earlier one, and checksum the rest."""
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long")
    return cut_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _ids_sha256(lists: pa.ListArray) -> pa.Array:
    ids, offsets = from_lists(lists)
    packed = Texts(ids.to_numpy().astype("<u4").tobytes(), 4 * offsets)
    return pa.array([hashlib.sha256(row).hexdigest() for row in packed], pa.string())
