"""Build a generalized suffix array over many short strings using two-stage sorting.

Based on Itoh and Tanaka, "An Efficient Method for In Memory Construction of Suffix Arrays" (1999).
Only suffixes that are smaller than their successors (S-type) are sorted by comparison. Every other
suffix (L-type) is one byte followed by a smaller suffix, so a single ascending scan of the buckets
reaches that smaller suffix first and can induce the position of the longer one.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import is_run_start


class SuffixArray:
    """Suffix array over the first `n_starts[i]` start positions in each row of a byte matrix.

    Rows are treated as zero-padded. `rows` and `columns` locate the suffixes in ascending order.
    """

    def __init__(self, strings: np.ndarray, n_starts: np.ndarray):
        self._width = strings.shape[1]
        padded = np.pad(strings, ((0, 0), (0, self._width + 1)))
        self._bytes = padded.ravel()
        n_starts = np.ascontiguousarray(n_starts)
        s_suffixes, is_induced = _classify_suffixes(padded, self._width, n_starts)
        order = self._induce(self._sort_directly(s_suffixes), is_induced)
        rows, columns = np.divmod(order, padded.shape[1])
        is_requested = columns < n_starts[rows]
        self._order = order[is_requested]
        self.rows = rows[is_requested]
        self.columns = columns[is_requested]

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return each suffix's common prefix length (LCP) with the previous one, up to `limit`."""
        prefixes = sliding_window_view(self._bytes, limit)[self._order]
        is_mismatch = np.ones((len(prefixes), limit + 1), bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :limit])
        return is_mismatch.argmax(axis=1)

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        contents = sliding_window_view(self._bytes, self._width)[suffixes]
        return suffixes[np.argsort(contents.view(f"S{self._width}").ravel())]

    def _induce(
        self, sorted_s_suffixes: np.ndarray, is_induced: np.ndarray
    ) -> np.ndarray:
        """Run the induced sort. Within each bucket, L-type suffixes precede S-type suffixes."""
        bounds = self._bytes[sorted_s_suffixes].searchsorted(np.arange(257))
        induced = [[sorted_s_suffixes[:0]] for _ in range(256)]
        order = []
        for byte in range(256):
            bucket = [np.concatenate(induced[byte])]
            while len(bucket[-1]):
                predecessors = bucket[-1] - 1
                bucket.append(
                    predecessors[
                        is_induced[predecessors] & (self._bytes[predecessors] == byte)
                    ]
                )
            bucket.append(sorted_s_suffixes[bounds[byte] : bounds[byte + 1]])
            order.append(np.concatenate(bucket))

            predecessors = order[-1] - 1
            predecessors = predecessors[
                is_induced[predecessors] & (self._bytes[predecessors] > byte)
            ]
            if len(predecessors):
                predecessors = predecessors[
                    np.argsort(self._bytes[predecessors], kind="stable")
                ]
                for group in np.split(
                    predecessors,
                    np.flatnonzero(is_run_start(self._bytes[predecessors]))[1:],
                ):
                    induced[self._bytes[group[0]]].append(group)
        return np.concatenate(order)


def _classify_suffixes(
    padded: np.ndarray, width: int, n_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the S-type suffixes to sort directly and a mask of the L-type suffixes to induce.

    A suffix equal to its successor counts as S-type. A requested L-type suffix is induced from its
    successor, so the successor must be included too.
    """
    by_column = np.ascontiguousarray(padded[:, : width + 1].T)
    is_s_type = np.ones(by_column.shape, bool)
    for column in reversed(range(width)):
        current = by_column[column]
        following = by_column[column + 1]
        is_s_type[column] = (current < following) | (current == following) & is_s_type[
            column + 1
        ]
    s_suffixes = []
    is_induced = np.zeros(padded.shape, bool)
    is_needed = np.ones(len(padded), bool)
    for column in range(width + 1):
        s_suffixes.append(
            np.flatnonzero(is_needed & is_s_type[column]) * padded.shape[1] + column
        )
        is_induced[:, column] = needs_successor = is_needed & ~is_s_type[column]
        is_needed = needs_successor | (column + 1 < n_starts)
        if not is_needed.any():
            break
    return np.concatenate(s_suffixes), is_induced.ravel()
