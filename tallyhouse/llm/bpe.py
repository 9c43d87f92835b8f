"""Byte-pair encoding (BPE) vocabulary with vectorized merging of pre-tokens."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays
from tallyhouse.llm.pretokens import END, SPECIAL, PreTokenizer, token_bytes
from tallyhouse.llm.texts import Texts

# Vectorized merging takes one pass per merge, so longer pre-tokens are merged individually
# using a heap.
MAX_VECTORIZED_MERGE_BYTES = 64

_NO_MERGE = 1 << 30


class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library.

    Encoded text is an array of *tokens*, each stored as `2 * id`, plus 1 if the token ends its
    pre-token. This allows tokens to be decoded back to the original marked text.
    """

    def __init__(self, spec: Mapping[str, Any]):
        model = spec["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError("Only plain byte-level BPE models are supported")
        self.splitter = PreTokenizer(spec)
        self.decoder = spec["decoder"] and spec["decoder"]["type"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}

        name_by_id = {token_id: name for name, token_id in (ids | specials).items()}
        names = [name_by_id[token_id] for token_id in range(len(name_by_id))]
        decoded_tokens = [
            (
                SPECIAL + name.encode()
                if name in specials
                else token_bytes(name.removesuffix(suffix))
            )
            for name in names
        ]
        self.names = pa.array(names)
        self.spellings = pa.array(
            [text + end for text in decoded_tokens for end in (b"", END)]
        )

        byte_tokens = sorted((name for name in ids if len(name) == 1), key=token_bytes)
        if len(byte_tokens) != 256:
            raise ValueError("The vocabulary must have a token for every byte")
        self._byte_ids = np.array(
            [[ids[name], ids[name + suffix]] for name in byte_tokens]
        )
        self._special_ids = np.array(list(specials.values()), np.int64)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index([ids[left] << 32 | ids[right] for left, right in merges])
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a local tokenizer file. Executors receive a broadcast and do not need the file."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, marked_texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode marked texts as tokens and offsets, merging each distinct pre-token only once."""
        pre_tokens, offsets = extract_pre_tokens(marked_texts)
        merged = arrays.to_lists(*self.merge(pre_tokens.dictionary))
        tokens, token_offsets = arrays.from_lists(merged.take(pre_tokens.indices))
        return tokens.to_numpy(), token_offsets[offsets]

    def spell(self, tokens: np.ndarray) -> bytes:
        """Decode tokens back to marked text."""
        return Texts.of(self.spellings.take(tokens)).data

    def merge(self, pre_tokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to marked pre-tokens and return the tokens and their offsets.

        A truncated pre-token has no END marker.
        """
        ids, lengths = self._unmerged(pre_tokens)
        offsets = arrays.lengths_to_offsets(lengths)
        is_long = lengths > MAX_VECTORIZED_MERGE_BYTES
        self._merge_in_step(ids, offsets[:-1][~is_long], lengths[~is_long])
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            ids[start:end] = self._merge_with_heap(ids[start:end].tolist())
        remaining = np.flatnonzero(ids >= 0)
        tokens = (2 * ids[remaining]).astype(np.int32)
        offsets = remaining.searchsorted(offsets)
        tokens[offsets[1:] - 1] += pc.ends_with(pre_tokens, END).to_numpy(
            zero_copy_only=False
        )
        return tokens, offsets

    def _unmerged(self, pre_tokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial ids (one per byte or special token) and their count per pre-token."""
        texts = Texts.of(pre_tokens)
        data = texts.to_numpy()
        is_symbol = data != END[0]
        ids = self._byte_ids[data, np.roll(~is_symbol, -1).view(np.uint8)]
        special_indices = pc.index_in(
            pre_tokens, self.spellings.take(2 * self._special_ids + 1)
        )
        special_rows = pc.indices_nonzero(special_indices.is_valid()).to_numpy()
        starts = texts.offsets[special_rows]
        ids[starts] = self._special_ids[special_indices.drop_null().to_numpy()]
        is_symbol[
            arrays.concat_ranges(
                starts + 1, texts.offsets[special_rows + 1] - starts - 1
            )
        ] = False
        return ids[is_symbol], arrays.row_sums(is_symbol, texts.offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _merge_in_step(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply each pre-token's lowest-rank merge per pass, in place. Removed ids become -1."""
        positions = arrays.concat_ranges(starts, lengths)
        ranks = self._ranks(ids[positions], ids[np.roll(positions, -1)])
        while len(lengths):
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            ids[positions[left]] = self._merged_ids[ranks[left]]
            ids[positions[left + 1]] = -1
            next_index = np.minimum(left + 2, len(positions) - 1)
            ranks[left - 1] = self._ranks(
                ids[positions[left - 1]], ids[positions[left]]
            )
            ranks[left] = self._ranks(ids[positions[left]], ids[positions[next_index]])
            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_with_heap(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single pre-token in O(n log n) time. Removed ids become -1."""
        size = len(ids)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        heap: list[tuple[int, int, int]] = []

        def get_pair_key(left: int) -> int:
            return (
                ids[left] << 32 | ids[next_index[left]]
                if left >= 0 and next_index[left] < size
                else -1
            )

        def push_candidate(left: int) -> None:
            if (pair := get_pair_key(left)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, pair))

        for position in range(size):
            push_candidate(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if get_pair_key(left) == pair:
                right = next_index[left]
                ids[left], ids[right] = int(self._merged_ids[rank]), -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return ids


def extract_pre_tokens(marked_texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split marked texts into dictionary-encoded pre-tokens, with offsets for each text."""
    is_boundary = np.append(True, marked_texts.to_numpy() == END[0])
    is_boundary[marked_texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = Texts(marked_texts.data, boundaries).to_arrow()
    return pre_tokens.dictionary_encode(), boundaries.searchsorted(marked_texts.offsets)
