"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that
scores are probabilities. Features indicate n-gram presence rather than frequency, so an insult
has the same weight in a long text as in a short one.

N-grams are counted in a DataFrame. The model has a fixed number of hash slots, but each matches
only one n-gram. Otherwise a very long text would activate toxic features through collisions alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, shiftright, sqrt, struct, when

from tallyhouse.functions.measures import count_sum
from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import SLICE_SIZE, apply_arrow_udf, map_slices, store
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.scratch import scratch_scope

NGRAM_WIDTHS = (4, 5, 6)
SLOT_BITS = 20

# Smoothing pseudocount for every n-gram, split between the classes in proportion to their sizes.
PRIOR_COUNT = 2.0

# An n-gram's ratio is set to 0 unless it passes a G-test at the 0.1% level and is at least twice
# as frequent in one class. With many examples, nearly every n-gram would pass the G-test alone.
MIN_G_STATISTIC = 10.83
MIN_LOG_RATIO = math.log(2)

# L2 regularization strength. Divided by the number of examples, so it only affects small datasets.
PENALTY = 10.0

# An n-gram's hash and its text's index in the batch are packed into one integer sort key.
_HASH_BITS, _TEXT_BITS = 43, 20
_SLOT_SHIFT = _HASH_BITS - SLOT_BITS
_CLASSES = ("harmless", "toxic")


@dataclass(frozen=True)
class Features:
    """A hash table with one n-gram hash and one value per slot. Unused slots have value 0."""

    ngrams: np.ndarray
    values: np.ndarray

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct feature slots each text matches, plus per-text offsets."""
        is_used, keys = self.values != 0, []
        for hashes, offsets in texts.character_ngrams(NGRAM_WIDTHS, _HASH_BITS):
            slots = hashes >> _SLOT_SHIFT
            matches = np.flatnonzero(is_used[slots])
            matches = matches[self.ngrams[slots[matches]] == hashes[matches]]
            keys.append(
                arrays.offsets_to_row_indices(matches.searchsorted(offsets))
                << SLOT_BITS
                | slots[matches]
            )
        distinct_keys = arrays.sorted_unique(np.concatenate(keys))
        offsets = distinct_keys.searchsorted(np.arange(len(texts) + 1) << SLOT_BITS)
        return distinct_keys & ((1 << SLOT_BITS) - 1), offsets


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: per-n-gram weights and an intercept, both in log-odds."""

    weights: Features
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the intercept."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def sum_weights(column: pa.Array) -> pa.Array:
            slots, offsets = broadcast_weights.value.find(Texts.of(column))
            return pa.array(
                arrays.row_sums(broadcast_weights.value.values[slots], offsets)
            )

        return 1 / (
            1 + exp(-self.intercept - apply_arrow_udf(sum_weights, "double", text))
        )


@scratch_scope()
def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Fit the classifier on all rows of `text` and `label` (1 for toxic, 0 for harmless).

    Rows with a null or other label are ignored, and null text is treated as empty. Class weights
    are balanced. If a class is missing or no n-gram is discriminative, every text is scored with
    the smoothed proportion of toxic examples, which is 0.5 when there are no examples.
    """
    has_valid_label = col("label").isin(0, 1)
    label = col("label").cast("int")
    examples = store(examples.filter(has_valid_label).select(label, "text"))
    label_counts = dict(examples.groupBy("label").count().collect())
    n_harmless = label_counts.get(0, 0)
    n_toxic = label_counts.get(1, 0)
    ratios = _select_discriminative_ngrams(examples)
    if not ratios.values.any():
        return ToxicityModel(ratios, math.log((n_toxic + 1) / (n_harmless + 1)))

    class_weight = when(label == 1, n_harmless / n_toxic).otherwise(1.0)
    training_df = store(
        examples.select(
            "label", class_weight.alias("weight"), _to_sparse_vectors(ratios)
        )
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=PENALTY / (2 * n_harmless),
        standardization=False,
        maxIter=40,
    ).fit(training_df)
    weights = ratios.values.copy()
    weights[weights != 0] *= model.coefficients.toArray()
    return ToxicityModel(Features(ratios.ngrams, weights), model.intercept)


def log_count_ratios(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio of toxic (row 1) to harmless (row 0).

    Features that miss the significance or effect size threshold get 0.
    """
    class_proportions = class_totals[:, None] / class_totals.sum()
    expected = class_proportions * counts.sum(axis=0)
    g_statistics = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    harmless, toxic = counts / class_proportions + PRIOR_COUNT
    ratios = np.log(toxic / harmless)
    return np.where(
        (g_statistics > MIN_G_STATISTIC) & (abs(ratios) >= MIN_LOG_RATIO), ratios, 0.0
    )


def _select_discriminative_ngrams(examples: DataFrame) -> Features:
    """Select the most discriminative n-gram for each slot and compute its log-count ratio."""
    features = Features(np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS))
    sum_exprs = [count_sum(name).alias(name) for name in _CLASSES]
    schema = "ngram long, harmless long, toxic long"
    partial_counts = map_slices(examples, _count_ngrams, schema, 2 * SLICE_SIZE)
    counts = store(partial_counts.groupBy("ngram").agg(*sum_exprs))
    totals = np.array(counts.agg(*sum_exprs).first())
    if not totals.all():
        return features

    n_texts = col("harmless") + col("toxic")
    scaled_residual = F.abs(
        col("toxic") - n_texts * float(totals[1] / totals.sum())
    ) / sqrt(n_texts)
    best_ngram = F.max(struct(scaled_residual, "ngram", *_CLASSES)).alias("owner")
    best_per_slot = (
        counts.groupBy(shiftright("ngram", _SLOT_SHIFT))
        .agg(best_ngram)
        .select("owner.*")
    )
    ngrams, *class_counts = (
        x.to_numpy() for x in best_per_slot.select("ngram", *_CLASSES).toArrow().columns
    )
    features.ngrams[ngrams >> _SLOT_SHIFT] = ngrams
    features.values[ngrams >> _SLOT_SHIFT] = log_count_ratios(
        np.array(class_counts), totals
    )
    return features


def _count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the `harmless` and `toxic` texts in a batch that contain each `ngram`."""
    ngrams_by_width = Texts.of(batch["text"]).character_ngrams(NGRAM_WIDTHS, _HASH_BITS)
    keys = [
        hashes << _TEXT_BITS | arrays.offsets_to_row_indices(offsets)
        for hashes, offsets in ngrams_by_width
    ]
    distinct_keys = arrays.sorted_unique(np.concatenate(keys))
    ngrams = distinct_keys >> _TEXT_BITS
    text_indices = distinct_keys & ((1 << _TEXT_BITS) - 1)
    offsets = np.append(np.flatnonzero(arrays.is_run_start(ngrams)), len(ngrams))
    toxic = arrays.row_sums(batch["label"].to_numpy()[text_indices], offsets)
    harmless = np.diff(offsets) - toxic
    return pa.record_batch(
        {"ngram": ngrams[offsets[:-1]], "harmless": harmless, "toxic": toxic}
    )


def _to_sparse_vectors(ratios: Features) -> Column:
    """Convert `text` to sparse feature vectors with one dimension per used slot."""
    broadcast_features = SparkSession.active().sparkContext.broadcast(
        (ratios, np.flatnonzero(ratios.values))
    )

    def vectorize(column: pa.Array) -> pa.Array:
        features, used_slots = broadcast_features.value
        slots, offsets = features.find(Texts.of(column))
        return arrays.to_structs(
            type=np.zeros(len(column), np.int8),
            size=np.full(len(column), len(used_slots), np.int32),
            indices=arrays.to_lists(
                used_slots.searchsorted(slots).astype(np.int32), offsets
            ),
            values=arrays.to_lists(features.values[slots], offsets),
        )

    return apply_arrow_udf(vectorize, VectorUDT(), "text").alias("features")
