"""Encode texts to BPE token ids by tree concatenation, and decode ids back to text.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded in
parallel tasks. Adjacent leaves are then concatenated pairwise: a window of tokens around the
boundary is re-encoded, and widened until re-encoding leaves its first and last tokens unchanged.
The result is exact, because a sequence is a valid BPE encoding if every adjacent token pair is
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, md5, octet_length, sequence

from tallyhouse.llm import arrays
from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.pretokens import END, SPECIAL
from tallyhouse.llm.tasks import SLICE_SIZE, apply_arrow_udf, map_slices
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.spreading import repartition_by_hash

LEAF_BYTES = 1 << 15

# BPE merges run once per distinct word in a slice, so larger slices avoid more repeated work.
_MERGE_SLICE_SIZE = 4 * SLICE_SIZE


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Tokenize each text in full, returning one row of `doc_id` and token `ids` per input row.

    A null or empty text has no ids. Special token strings encode to their tokens, but no special
    tokens are added. A text of up to `leaf_bytes` is a single leaf and needs no shuffle.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = broadcast_vocab.value.encode(
            broadcast_vocab.value.splitter.mark(Texts.of(batch["text"]))
        )
        return batch.select(["doc_id"]).append_column(
            "ids", arrays.to_lists(tokens // 2, offsets)
        )

    texts = docs.select(col("doc_id").cast("long"), "text")
    is_long = (octet_length("text") > leaf_bytes).eqNullSafe(True)
    # A column UDF here would be re-evaluated inside every downstream UDF that reads the ids.
    schema = "doc_id long, ids array<int>"
    encoded_short = map_slices(
        texts.filter(~is_long), encode_batch, schema, _MERGE_SLICE_SIZE
    )
    return encoded_short.union(
        _encode_trees(texts.filter(is_long), broadcast_vocab, leaf_bytes)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of ids to text with the tokenizer file's decoder, keeping special tokens.

    Without a decoder, the vocabulary strings are joined with spaces. Null and out-of-vocabulary
    ids are skipped, and a null array is treated as empty.
    """
    if vocabulary.decoder not in (None, "ByteLevel"):
        raise ValueError(f"The decoder {vocabulary.decoder} is not supported")
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    return apply_arrow_udf(
        lambda id_lists: _decode(id_lists, broadcast_vocab.value), "string", ids
    )


def split_into_leaves(marked: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively split marked text into leaves, never inside a special token or just before END."""
    middle = len(marked) // 2
    if marked.rfind(SPECIAL, 0, middle) > marked.rfind(END, 0, middle):
        middle = marked.index(END, middle)
    middle += marked.startswith(END, middle)
    if len(marked) <= leaf_bytes or middle in (0, len(marked)):
        return [marked]
    return split_into_leaves(marked[:middle], leaf_bytes) + split_into_leaves(
        marked[middle:], leaf_bytes
    )


def concatenate(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Concatenate the tokens of two adjacent text spans, re-encoding around their boundary."""
    n_left = n_right = 1
    while True:
        window = np.concatenate([left[-n_left:], right[:n_right]])
        reencoded, _ = vocabulary.encode(Texts.joining([vocabulary.spell(window)]))
        left_stable = n_left >= len(left) or reencoded[0] == window[0]
        right_stable = n_right >= len(right) or reencoded[-1] == window[-1]
        if left_stable and right_stable:
            return np.concatenate([left[:-n_left], reencoded, right[n_right:]])
        n_left *= 1 if left_stable else 2
        n_right *= 1 if right_stable else 2


def _encode_trees(
    texts: DataFrame, broadcast_vocab: Broadcast[Vocabulary], leaf_bytes: int
) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        marked = broadcast_vocab.value.splitter.mark(Texts.of(batch["text"]))
        leaves, offsets = arrays.from_lists(
            pa.array([split_into_leaves(text, leaf_bytes) for text in marked])
        )
        key_rows = batch.drop_columns("text").take(
            arrays.offsets_to_row_indices(offsets)
        )
        leaf_positions = pa.array(arrays.concat_ranges(0, np.diff(offsets)))
        return key_rows.append_column("place", leaf_positions).append_column(
            "leaf", leaves
        )

    def encode_leaves(leaves: pa.Array) -> pa.Array:
        return arrays.to_lists(*broadcast_vocab.value.encode(Texts.of(leaves)))

    def concatenate_leaves(tree: pa.Table) -> pa.Table:
        level = [leaf.values.to_numpy() for leaf in tree.sort_by("place")["tokens"]]
        while len(level) > 1:
            level = [
                reduce(partial(concatenate, broadcast_vocab.value), pair)
                for pair in batched(level, 2)
            ]
        return tree.select(["doc_id", "count"])[:1].append_column(
            "ids", pa.array([level[0] // 2])
        )

    tree_key = ["doc_id", "count", "digest"]
    distinct_texts = (
        texts.groupBy("doc_id", "text").count().withColumn("digest", md5("text"))
    )
    leaves = map_slices(
        distinct_texts.select(*tree_key, "text"),
        split_batch,
        "doc_id long, count long, digest string, place long, leaf binary",
    )
    tokens = apply_arrow_udf(
        encode_leaves, "array<int>", "leaf", slice_size=_MERGE_SLICE_SIZE
    )
    return (
        repartition_by_hash(leaves, *tree_key, "place")
        .select(*tree_key, "place", tokens.alias("tokens"))
        .groupBy(*tree_key)
        .applyInArrow(concatenate_leaves, "doc_id long, count long, ids array<int>")
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select("doc_id", "ids")
    )


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids, offsets = arrays.from_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    valid_indices = np.flatnonzero((ids >= 0) & (ids < len(vocabulary.names)))
    ids = ids[valid_indices]
    offsets = valid_indices.searchsorted(offsets)
    if vocabulary.decoder is None:
        return pc.binary_join(arrays.to_lists(vocabulary.names.take(ids), offsets), " ")
    token_texts = Texts.of(vocabulary.spellings.take(2 * ids))
    texts = Texts(token_texts.data, token_texts.offsets[offsets])
    return pa.array(
        [text.replace(SPECIAL, b"").decode(errors="replace") for text in texts]
    )
