"""Test greedy string tiling and contamination detection against brute-force references."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.tiling import greedy_tiles
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        matches = [
            (-length, pattern_pos, text_pos)
            for pattern_pos in range(len(pattern))
            for text_pos in range(len(text))
            for length in range(min_length, len(pattern) - pattern_pos + 1)
            if pattern[pattern_pos : pattern_pos + length]
            == text[text_pos : text_pos + length]
        ]
        if not matches:
            return tiles
        neg_length, pattern_pos, text_pos = min(matches)
        tiles.append((pattern_pos, text_pos, -neg_length))
        (
            pattern[pattern_pos : pattern_pos - neg_length],
            text[text_pos : text_pos - neg_length],
        ) = ("p" * -neg_length, "t" * -neg_length)


def brute_force_contamination(docs, items, min_length=4):
    def hash_words(text):
        return [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]

    def extract_ngrams(words):
        return set(zip(*(words[offset:] for offset in range(min_length))))

    patterns = [
        (item_id, words := hash_words(text), extract_ngrams(words))
        for item_id, text in items
    ]
    for doc_id, text in docs:
        doc_ngrams = extract_ngrams(words := hash_words(text))
        for item_id, pattern, item_ngrams in patterns:
            tiles = (
                greedy_tiles(pattern, words, min_length)
                if doc_ngrams & item_ngrams
                else []
            )
            if tiles and 2 * sum(tile.length for tile in tiles) >= len(pattern):
                yield doc_id, item_id, tiles


def collect_contamination(spark, docs, items):
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, docs), create_df(spark, items, ITEM_SCHEMA)
    )
    return sorted(collect_tuples(leaks_df.select("doc_id", "item_id", "tiles")))


@given(*[st.lists(st.integers(0, 2), max_size=20)] * 2, st.integers(1, 4))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == brute_force_tiles(
        pattern, text, min_length
    )


def test_contamination_flags_match_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    contaminated_ids = {row[0] for row in brute_force_contamination(docs, items)}
    flags_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and sorted(collect_tuples(flags_df)) == sorted(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in docs
    )


def test_flags_reordered_passages_but_not_repeated_phrase(spark):
    first = random_text(1, 6)
    second = random_text(2, 6)
    third = random_text(3, 12)
    docs = [
        (1, f"«{second.upper()}» {random_text(4, 50)} — {first.replace(' ', ', ')}!"),
        (2, f"{first} " * 50),
        (3, f"{first} {second.rsplit(' ', 1)[0]}"),
    ]
    item = (7, f"{first} {second} {third}")
    assert collect_contamination(spark, docs, [item]) == [
        (1, 7, [(0, 56, 6), (6, 0, 6)])
    ]


def test_finds_all_leaks_with_shared_templates_and_saturated_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    rng = random.Random(0)
    template = random_text("template", 9)
    items = [(n, f"{template} {random_text(n, 2 + n)}") for n in range(30)]
    fragments = [template, *(random_text(n, rng.randint(3, 12)) for n in range(30))]
    docs = [
        (n, " ".join(rng.choices(fragments, k=4) + [template] * (n % 2)))
        for n in range(100)
    ]
    assert collect_contamination(spark, docs, items) == sorted(
        brute_force_contamination(docs, items)
    )


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    flags = queries.benchmark_contamination(spark, odd_corpus).collect()
    assert len(flags) == len(edge_case_documents())
    assert [tuple(row) for row in flags if row.contaminated] == [
        (6, True, 1, None, 1.0)
    ]
    assert queries.benchmark_contamination(spark, empty_corpus).isEmpty()
