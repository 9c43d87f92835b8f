"""Count BPE tokens, skipping merges for pre-tokens known to encode to a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tallyhouse.llm.arrays import row_sums
from tallyhouse.llm.bpe import Vocabulary, extract_pre_tokens
from tallyhouse.llm.tasks import SLICE_SIZE, apply_arrow_udf
from tallyhouse.llm.texts import Texts


def find_single_token_strings(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Return the vocabulary strings that encode to one token in isolation, as marked text.

    Vocabulary membership is not enough, since the merge rules may tokenize a string differently.
    Every string is therefore encoded once, before any document is read.
    """
    pre_tokens = vocabulary.spellings[1::2].unique()
    _, offsets = vocabulary.merge(pre_tokens)
    return pre_tokens.filter(np.diff(offsets) == 1)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, returning 0 if it is null or empty.

    A special token string counts as one token. No special tokens are added.
    """
    broadcast_lookups = SparkSession.active().sparkContext.broadcast(
        (vocabulary, find_single_token_strings(vocabulary))
    )

    def count_batch_tokens(column: pa.Array) -> pa.Array:
        return pa.array(_count_tokens(Texts.of(column), *broadcast_lookups.value))

    return apply_arrow_udf(count_batch_tokens, "long", text, slice_size=4 * SLICE_SIZE)


def _count_tokens(
    texts: Texts, vocabulary: Vocabulary, single_token_strings: pa.BinaryArray
) -> np.ndarray:
    pre_tokens, offsets = extract_pre_tokens(vocabulary.splitter.mark(texts))
    distinct_pre_tokens = pre_tokens.dictionary
    needs_merging = ~pc.is_in(distinct_pre_tokens, single_token_strings).to_numpy(
        zero_copy_only=False
    )
    n_tokens = np.ones(len(distinct_pre_tokens), np.int64)
    n_tokens[needs_merging] = np.diff(
        vocabulary.merge(distinct_pre_tokens.filter(needs_merging))[1]
    )
    return row_sums(n_tokens[pre_tokens.indices.to_numpy()], offsets)
