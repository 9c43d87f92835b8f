"""Score texts with a hidden Markov language model trained on the corpus using Baum-Welch.

A token is a whitespace-delimited, ASCII-lowercased word or the end-of-text marker. States emit
*symbols*: each frequent token has a dedicated symbol, and the others are hashed into suffix buckets
by their last three bytes. Within a symbol, a token's probability is proportional to its count plus
one, and all unseen tokens are treated as a single token. This keeps the model size fixed, while the
exact counts for an arbitrarily large vocabulary stay in a DataFrame.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.hmm import HiddenMarkovModel, split_counts
from tallyhouse.llm.tasks import (
    SLICE_SIZE,
    apply_arrow_udf,
    map_slices,
    store,
    sum_over_slices,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.joins import skew_join

N_STATES = 16

# Symbols below N_SUFFIX_BUCKETS are suffix buckets. The rest are dedicated to tokens that occur at
# least MIN_DEDICATED_SYMBOL_COUNT times.
N_SYMBOLS = 1 << 15
N_SUFFIX_BUCKETS = 1 << 11
MIN_DEDICATED_SYMBOL_COUNT = 5

# Maximum number of frequent tokens whose counts are broadcast. The rest are looked up with a join.
MAX_BROADCAST_TOKENS = 1 << 18

# The first pass splits the corpus into this many mini-batches and updates the model after each.
# Later passes update it once.
N_WARM_UP_PARTS = 8
N_PASSES = 3

# Training splits texts into chunks of this many tokens to bound the backward pass's memory.
TRAINING_SEQUENCE_LENGTH = 512

_END_OF_TEXT = 0


@dataclass(frozen=True)
class _Lexicon:
    """Training vocabulary statistics: token totals, most frequent tokens and symbol weights."""

    n_tokens: int
    n_different: int
    common: pd.Index
    common_counts: np.ndarray
    n_own_symbols: int
    symbol_weights: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_states: int = N_STATES,
    n_passes: int = N_PASSES,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Train on the documents that are not `held_out` and return one scored row per input row.

    `score` is the exact log10 probability of the whole text, and `perplexity` is per token.
    `base_score` is the log10 probability under a unigram baseline with add-one smoothing.
    `n_known` counts how many of the `n_tokens` were seen in training, and `train_tokens` is the
    size of the training set. A null or empty text has only the end-of-text token. With no training
    data, every token has probability 1 under the baseline and that of a random suffix bucket under
    the model.
    """
    df = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    token_counts = _count_tokens(df.where("NOT held_out"))
    lexicon = _build_lexicon(token_counts, max_broadcast_tokens)
    row_id = monotonically_increasing_id().alias("row_number")
    encoded = store(df.select(row_id, "doc_id", "held_out", _encode_text(df, lexicon)))
    encoded = encoded.select("*", "encoded.*")
    model = _train(
        encoded.where("NOT held_out"), lexicon.symbol_weights, n_states, n_passes
    )

    rare_tokens = encoded.select("row_number", explode("uncommon").alias("token"))
    rare_token_stats = (
        skew_join(rare_tokens, token_counts, ["token"])
        .groupBy("row_number")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") + 1)).alias("found_weight"),
        )
    )
    scored = encoded.withColumn("symbol_score", _score_symbols(encoded, model, lexicon))
    n_tokens = col("n_tokens")
    log_weight = col("common_weight") + coalesce("found_weight", lit(0.0))
    log_total = math.log10(lexicon.n_tokens + lexicon.n_different + 1)
    score = log_weight + col("symbol_score")
    return scored.join(rare_token_stats, "row_number", "left").select(
        "doc_id",
        "held_out",
        n_tokens,
        (col("n_common") + coalesce("n_found", lit(0))).alias("n_known"),
        lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        (log_weight - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and row offsets. A hash modulo N_SUFFIX_BUCKETS is its suffix bucket."""
    texts = Texts.of(column).ascii_lower()
    words = texts.words()
    suffix_buckets = (
        texts.hashes(np.maximum(words.starts, words.ends - 3), words.ends)
        % N_SUFFIX_BUCKETS
    )
    tokens = (words.hashes * N_SUFFIX_BUCKETS + suffix_buckets).view(np.int64)
    terminated_tokens = np.insert(tokens, words.offsets[1:], _END_OF_TEXT)
    return terminated_tokens, words.offsets + np.arange(len(texts) + 1)


def _count_tokens(df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        return pa.record_batch({"token": tokens, "count": counts})

    partial_counts = map_slices(
        df.select("text"), count_batch, "token long, count long", 4 * SLICE_SIZE
    )
    return store(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))


def _build_lexicon(counts: DataFrame, max_common: int) -> _Lexicon:
    suffix_bucket = pmod("token", lit(N_SUFFIX_BUCKETS))
    weights = np.ones(N_SYMBOLS)
    n_tokens = 0
    n_distinct = 0
    for symbol, total, size in (
        counts.groupBy(suffix_bucket).agg(F.sum("count"), count("*")).collect()
    ):
        weights[symbol] += total + size
        n_tokens = n_tokens + total
        n_distinct = n_distinct + size

    common = _select_frequent_tokens(counts, max_common).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = common["token"].to_numpy()
    common_counts = common["count"].to_numpy()
    n_dedicated = min(
        np.count_nonzero(common_counts >= MIN_DEDICATED_SYMBOL_COUNT),
        N_SYMBOLS - N_SUFFIX_BUCKETS,
    )
    weights = weights[: N_SUFFIX_BUCKETS + n_dedicated]
    weights[N_SUFFIX_BUCKETS:] = common_counts[:n_dedicated] + 1
    np.subtract.at(
        weights,
        tokens[:n_dedicated] % N_SUFFIX_BUCKETS,
        common_counts[:n_dedicated] + 1,
    )
    return _Lexicon(
        n_tokens, n_distinct, pd.Index(tokens), common_counts, n_dedicated, weights
    )


def _select_frequent_tokens(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` of the most frequent tokens. A log-count histogram avoids a sort."""
    log_bin = floor(8 * log2("count"))
    cumulative_size = 0
    for bin_id, bin_size in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        cumulative_size += bin_size
        if cumulative_size > limit:
            return counts.where(log_bin > bin_id)
    return counts


def _encode_text(df: DataFrame, lexicon: _Lexicon) -> Column:
    """Encode each text as a struct of its symbols, common-token log weight and rare tokens."""
    lexicon_bc = df.sparkSession.sparkContext.broadcast(lexicon)

    def encode_batch(column: pa.Array) -> pa.Array:
        tokens, offsets = _hash_tokens(column)
        ranks = lexicon_bc.value.common.get_indexer(tokens)
        common_indices = np.flatnonzero(ranks >= 0)
        rare_indices = np.flatnonzero(ranks < 0)
        is_dedicated = (ranks >= 0) & (ranks < lexicon_bc.value.n_own_symbols)
        symbols = np.where(
            is_dedicated, N_SUFFIX_BUCKETS + ranks, tokens % N_SUFFIX_BUCKETS
        ).astype(np.uint16)
        log_weights = np.log10(
            lexicon_bc.value.common_counts[ranks[common_indices]] + 1
        )
        return arrays.to_structs(
            n_tokens=np.diff(offsets),
            n_common=np.diff(common_indices.searchsorted(offsets)),
            common_weight=arrays.row_sums(
                log_weights, common_indices.searchsorted(offsets)
            ),
            uncommon=arrays.to_lists(
                tokens[rare_indices], rare_indices.searchsorted(offsets)
            ),
            symbols=Texts(symbols.tobytes(), 2 * offsets).to_arrow(),
        )

    schema = "n_tokens long, n_common long, common_weight double, uncommon array<long>"
    return apply_arrow_udf(encode_batch, f"{schema}, symbols binary", "text").alias(
        "encoded"
    )


def _unpack_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    return np.frombuffer(packed.data, np.uint16), packed.offsets // 2


def _train(
    train_df: DataFrame, symbol_weights: np.ndarray, n_states: int, n_passes: int
) -> HiddenMarkovModel:
    # Initialize randomly but with strong self-transitions, so states first learn document types.
    shape = 1 + n_states + len(symbol_weights), n_states
    counts = np.random.default_rng(0).exponential(size=shape)
    split_counts(counts)[1][:] = 4 * n_states * np.eye(n_states) + 1
    model = _reestimate(counts, symbol_weights)
    mini_batch = pmod(xxhash64("doc_id"), lit(N_WARM_UP_PARTS))
    for batch_id in range(N_WARM_UP_PARTS):
        counts = counts / 4 + _compute_expected_counts(
            train_df.where(mini_batch == batch_id), model
        )
        model = _reestimate(counts, symbol_weights)
    for _ in range(n_passes - 1):
        model = _reestimate(_compute_expected_counts(train_df, model), symbol_weights)
    return model


def _compute_expected_counts(df: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        symbols, offsets = _unpack_sequences(batch["symbols"])
        n_chunks = -(-np.diff(offsets) // TRAINING_SEQUENCE_LENGTH)
        starts = offsets[:-1].repeat(
            n_chunks
        ) + TRAINING_SEQUENCE_LENGTH * arrays.concat_ranges(0, n_chunks)
        chunk_offsets = np.append(starts, len(symbols))
        for group_start in range(0, len(starts), TRAINING_SEQUENCE_LENGTH):
            group_offsets = chunk_offsets[
                group_start : group_start + TRAINING_SEQUENCE_LENGTH + 1
            ]
            model_bc.value.add_expected_counts(total, symbols, group_offsets)

    counts = sum_over_slices(
        df.select("symbols"), accumulate_counts, model.counts_shape, 8 * SLICE_SIZE
    )
    model_bc.destroy()
    return counts


def _reestimate(counts: np.ndarray, symbol_weights: np.ndarray) -> HiddenMarkovModel:
    """Run the M-step, distributing each symbol's known weight across the states."""

    def normalize(values: np.ndarray, axis: int = -1) -> np.ndarray:
        return values / values.sum(axis=axis, keepdims=True)

    starts, transitions, emissions = split_counts(counts)
    prior = normalize(emissions.sum(axis=0) + 1)
    joint = normalize(emissions + prior) * symbol_weights[:, None]
    return HiddenMarkovModel(
        normalize(starts + prior),
        normalize(transitions + prior),
        normalize(joint, axis=0),
    )


def _score_symbols(
    df: DataFrame, model: HiddenMarkovModel, lexicon: _Lexicon
) -> Column:
    """Return the log10 likelihood of each text's symbols minus the sum of their log10 weights."""
    params_bc = df.sparkSession.sparkContext.broadcast(
        (model, np.log10(lexicon.symbol_weights))
    )

    def score_batch(column: pa.Array) -> pa.Array:
        trained_model, log_weights = params_bc.value
        symbols, offsets = _unpack_sequences(column)
        log_likelihoods = trained_model.log10_likelihoods(symbols, offsets)
        return pa.array(
            log_likelihoods - arrays.row_sums(log_weights[symbols], offsets)
        )

    return apply_arrow_udf(score_batch, "double", "symbols", slice_size=4 * SLICE_SIZE)
