"""Store a batch of texts in one contiguous byte buffer and hash its words and n-grams.

Words and word n-grams are compared by 64-bit hashes throughout the package.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def byte_classes(separators: bytes, punctuation: bytes = b"") -> bytes:
    """Build a byte class lookup table for `Texts.words`.

    A word is a run of punctuation bytes, or of bytes that are neither punctuation nor separators.
    """
    return bytes(
        0 if byte in separators else 2 if byte in punctuation else 1
        for byte in range(256)
    )


WHITE_SPACE_BYTE_CLASSES = byte_classes(WHITE_SPACE)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WORD_DELIMITERS = WHITE_SPACE + b'.,;:()"'
_DELIMITERS_TO_SPACES = bytes.maketrans(_WORD_DELIMITERS, b" " * len(_WORD_DELIMITERS))


@dataclass(frozen=True)
class Words:
    """Word hashes and byte ranges for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's hash and first word index, plus per-text offsets.

        N-grams never cross text boundaries.
        """
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        start_indices = concat_ranges(self.offsets[:-1], counts)
        return (
            window_hashes(self.hashes, width)[start_indices],
            start_indices,
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer, where text i is `data[offsets[i]:offsets[i+1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @classmethod
    def joining(cls, texts: Iterable[bytes]) -> Texts:
        """Build a batch by concatenating byte strings."""
        texts = list(texts)
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def strings(self) -> Iterator[str]:
        """Decode each text as UTF-8. Invalid bytes become the replacement character."""
        return (text.decode(errors="replace") for text in self)

    def to_arrow(self) -> pa.BinaryArray:
        """Return the texts as an Arrow binary array."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_numpy(self) -> np.ndarray:
        """Return a uint8 view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def ascii_lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_values`."""
        table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_values`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.is_among(byte_values)), self.offsets)
        )

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def words(self, classes: bytes = WHITE_SPACE_BYTE_CLASSES) -> Words:
        """Split the texts into words using a lookup table from `byte_classes`."""
        class_ids = np.frombuffer(self.data.translate(classes), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        return Words(
            self.hashes(starts, ends),
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the bytes in each range. All ranges must be non-empty."""
        n_blocks = (ends - starts + 7) // 8
        positions = np.repeat(starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
        bytes_left = np.repeat(ends, n_blocks) - positions
        blocks = (
            self.eight_bytes()[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        blocks += bytes_left.view(np.uint64) * GOLDEN_RATIO_64
        return np.add.reduceat(mix64(blocks), lengths_to_offsets(n_blocks)[:-1])

    def character_ngrams(
        self, widths: Sequence[int], bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `bits`-bit character n-gram hashes and per-text offsets for each width.

        Texts are lowercased, and whitespace and sentence punctuation are replaced with spaces.
        Non-empty texts are padded with a space at each end.
        """
        normalized = Texts(self.data.translate(_DELIMITERS_TO_SPACES), self.offsets)
        padded = [f" {text.lower()} " if text else "" for text in normalized.strings()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points), np.uint64)
        is_valid_start = np.ones(len(code_points), bool)
        for width in range(1, max(widths) + 1):
            shifted = code_points[width - 1 :]
            hashes[: len(shifted)] += shifted
            hashes *= GOLDEN_RATIO_64
            counts = np.maximum(np.diff(offsets) - width + 1, 0)
            if width in widths:
                yield (hashes[is_valid_start] >> (64 - bits)).view(
                    np.int64
                ), lengths_to_offsets(counts)
            is_valid_start[offsets[1:][counts > 0] - width] = False
