"""Greedy string tiling with running Karp-Rabin matching.

From Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS, _BASE = 2**61 - 1, 1_000_003


class Tile(NamedTuple):
    """A pair of matching token spans, one in the pattern and one in the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Find tiles of at least `min_length` by repeatedly marking the longest unmarked match.

    Tiles never overlap on either side. Ties are broken by the earliest position in the pattern,
    then in the text. None represents a token that is already marked.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(len(pattern), min_length)
    while len(pattern) - pattern.count(None) >= min_length:
        queue = sorted(_maximal_matches(pattern, text, search_length))
        while queue:
            negated_length, pattern_start, text_start = heapq.heappop(queue)
            match = Tile(pattern_start, text_start, -negated_length)
            for segment in _unmarked_segments(pattern, text, match):
                if segment == match:
                    tiles.append(match)
                    pattern[pattern_start : pattern_start + match.length] = [
                        None
                    ] * match.length
                    text[text_start : text_start + match.length] = [None] * match.length
                elif segment.length >= search_length:
                    heapq.heappush(
                        queue,
                        (-segment.length, segment.pattern_start, segment.text_start),
                    )
        if search_length == min_length:
            break
        search_length = max(search_length // 2, min_length)
    return tiles


def _rolling_hashes(tokens: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of `length` unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    window_hash = run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[index - length] if run_length > length else 0
        window_hash = (
            window_hash * _BASE + token - outgoing_token * outgoing_weight
        ) % _MODULUS
        if run_length >= length:
            yield index - length + 1, window_hash


def _maximal_matches(
    pattern: list[int | None], text: list[int | None], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, pattern_start, text_start)` for each match that cannot be extended."""

    def tokens_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] is not None
            and pattern[pattern_pos] == text[text_pos]
        )

    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(pattern_start)
    for text_start, window_hash in _rolling_hashes(text, min_length):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if tokens_match(pattern_start - 1, text_start - 1):
                continue
            length = 0
            while tokens_match(pattern_start + length, text_start + length):
                length += 1
            if length >= min_length:
                yield -length, pattern_start, text_start


def _unmarked_segments(
    pattern: list[int | None], text: list[int | None], match: Tile
) -> list[Tile]:
    """Return the segments of a match not covered by tiles added since it was found."""

    def is_unmarked(offset: int) -> bool:
        return None not in (
            pattern[match.pattern_start + offset],
            text[match.text_start + offset],
        )

    runs = [
        list(offsets)
        for unmarked, offsets in groupby(range(match.length), is_unmarked)
        if unmarked
    ]
    return [
        Tile(match.pattern_start + run[0], match.text_start + run[0], len(run))
        for run in runs
    ]
