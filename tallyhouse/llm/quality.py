"""Filter low-quality text by its likelihood ratio between a trusted-text model and a corpus model.

Both models are multinomials over hashed word unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). Nothing is resampled here: the
log-likelihood ratio of each document is normalized by its length and compared with a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import apply_arrow_udf, sum_over_slices
from tallyhouse.llm.texts import (
    CONTINUATION_BYTES,
    PUNCTUATION,
    WHITE_SPACE,
    Texts,
    Words,
    byte_classes,
)

FEATURE_BITS = 18

# In nats per n-gram. Text similar to the trusted set scores about 0 or higher.
MIN_LOG_RATIO = -0.4

# Pseudocount added to each feature's observed and expected trusted counts to smooth rare features.
PRIOR_COUNT = 2.0

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_WORD_AND_PUNCTUATION_CLASSES = byte_classes(WHITE_SPACE, PUNCTUATION)
_LINE_CLASSES = byte_classes(b"\n")
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _COUNT_FIELDS), "log_ratio double"]
)


def fit_log_ratios(docs: DataFrame, trusted_docs: DataFrame) -> np.ndarray:
    """Return the log ratio of each hashed n-gram's relative frequency in `trusted_docs` vs. `docs`.

    Both DataFrames are counted in full. If either has no text, all log ratios are 0.
    """
    corpus_counts = _count_features(docs)
    trusted_counts = _count_features(trusted_docs)
    if not corpus_counts.any():
        return corpus_counts
    expected_counts = corpus_counts * (trusted_counts.sum() / corpus_counts.sum())
    return np.log((trusted_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return quality metrics and a `kept` flag for every document, one row per input row.

    Words are whitespace-delimited. `word_chars` counts their code points, `n_symbols` counts
    occurrences of SYMBOLS, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by 5-grams that occur more than once in the text.
    `base_failed` flags texts that are too short or too repetitive; any other text is kept if its
    `log_ratio` is at least `min_log_ratio`. A null or empty text has all-zero metrics and fails.
    """
    metrics_df = docs.select(
        "doc_id", _compute_metrics(docs, log_ratios).alias("measures")
    )
    return metrics_df.select(
        "doc_id",
        *(col("measures")[name].alias(name) for name in _COUNT_FIELDS),
        _fails_base_rules(col("measures")).alias("base_failed"),
        _passes_quality_filter(col("measures"), min_log_ratio).alias("kept"),
        "measures.log_ratio",
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns. Requires no shuffle."""
    return docs.filter(
        _passes_quality_filter(_compute_metrics(docs, log_ratios), min_log_ratio)
    )


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _passes_quality_filter(metrics: Column, min_log_ratio: float) -> Column:
    return ~_fails_base_rules(metrics) & (metrics["log_ratio"] >= min_log_ratio)


def _compute_metrics(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_batch_metrics(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        words = texts.words()
        word_bytes = arrays.row_sums(words.ends - words.starts, words.offsets)
        return arrays.to_structs(
            n_words=np.diff(words.offsets),
            word_chars=word_bytes - texts.count(CONTINUATION_BYTES),
            n_symbols=texts.count(SYMBOLS),
            n_dup_lines=_count_repeated_lines(texts, words),
            n_repeat_words=_count_repeated_words(words),
            log_ratio=_mean_log_ratio(texts, log_ratios_bc.value),
        )

    return apply_arrow_udf(compute_batch_metrics, _METRICS_SCHEMA, "text")


def _extract_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed unigrams, then bigrams, with row offsets. A punctuation run counts as a word."""
    words = texts.words(_WORD_AND_PUNCTUATION_CLASSES)
    for ngram_size in (1, 2):
        hashes, _, offsets = words.ngrams(ngram_size)
        yield (hashes >> (64 - FEATURE_BITS)).view(np.int64), offsets


def _count_features(docs: DataFrame) -> np.ndarray:
    def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for features, _ in _extract_features(Texts.of(batch["text"])):
            np.add.at(total, features, 1.0)

    return sum_over_slices(docs.select("text"), accumulate_counts, (1 << FEATURE_BITS,))


def _mean_log_ratio(texts: Texts, log_ratios: np.ndarray) -> np.ndarray:
    total = np.zeros(len(texts))
    n_features = np.zeros(len(texts))
    for features, offsets in _extract_features(texts):
        total += arrays.row_sums(log_ratios[features], offsets)
        n_features += np.diff(offsets)
    return total / np.maximum(n_features, 1)


def _count_repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(_LINE_CLASSES)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    row_indices = arrays.offsets_to_row_indices(lines.offsets)[has_word]
    hashes = lines.hashes[has_word]
    order = np.lexsort((hashes, row_indices))
    is_first = arrays.is_run_start(hashes[order]) | arrays.is_run_start(row_indices)
    return np.bincount(row_indices[~is_first], minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, ngram_starts, offsets = words.ngrams(REPEAT_WINDOW)
    row_ngram_keys = hashes + arrays.offsets_to_row_indices(offsets).view(np.uint64)
    order = np.argsort(row_ngram_keys)
    dup_indices = np.flatnonzero(~arrays.is_run_start(row_ngram_keys[order]))
    dup_starts = ngram_starts[order[np.concatenate([dup_indices - 1, dup_indices])]]
    is_covered = arrays.coverage_mask(
        dup_starts, dup_starts + REPEAT_WINDOW, len(words.hashes)
    )
    return arrays.row_sums(is_covered, words.offsets)
