"""Test suffix arrays against sorted suffixes, and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, repeats
from tallyhouse.llm.suffix_array import SuffixArray
from tests.llm.support import create_documents_df, random_text, read_sample_rows
from tests.support import collect_multiset, create_df, collect_tuples

NINE_BYTE_TEXTS = st.text("\0ab\x7f", min_size=9, max_size=9)


def brute_force_repeats(rows, window_size):
    """Yield (doc_id, original bytes, repeated spans, remaining bytes) for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, data, spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(NINE_BYTE_TEXTS, st.integers(1, 9)), min_size=1))
def test_suffix_array_matches_sorted_suffixes(rows):
    matrix = np.array([list(text.encode()) for text, _ in rows], np.uint8)
    array = SuffixArray(matrix, np.array([n_starts for _, n_starts in rows]))
    suffixes = [
        rows[row][0][column:].ljust(9, "\0")
        for row, column in zip(array.rows, array.columns)
    ]
    assert suffixes == sorted(
        text[start:].ljust(9, "\0") for text, n in rows for start in range(n)
    )
    assert len(set(zip(array.rows, array.columns))) == len(suffixes)
    lcp_lengths = [
        sum(a[:n] == b[:n] for n in range(1, 5)) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert array.common_prefixes(4).tolist() == [0, *lcp_lengths]


def test_query_matches_brute_force(spark, corpus):
    rows = brute_force_repeats(
        read_sample_rows(corpus, "documents", "doc_id", "text"), 50
    )
    assert collect_multiset(queries.repeated_passages(spark, corpus)) == Counter(
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, data, spans, remaining in rows
    )


@pytest.mark.parametrize(
    ("length", "crowded_above"), [(8, 3), (21, 10**6), (50, 2), (50, 20)]
)
def test_spans_are_exact_regardless_of_anchor_salting(spark, length, crowded_above):
    rng = random.Random(length)
    base_texts = [
        random_text(0, 30),
        random_text(1, 9),
        "\0" * 70,
        "é" * 60,
        "ab" * 50,
        "abc\0",
    ]
    fragments = [text[rng.randrange(9) : rng.randrange(200)] for text in base_texts * 9]
    rows = [
        (rng.randrange(300), "".join(rng.choices(fragments, k=n % 5)))
        for n in range(300)
    ]
    actual = repeats.cut_repeated_spans(
        create_documents_df(spark, rows), length, crowded_above
    ).collect()
    assert Counter(
        (x.row.doc_id, tuple(x.spans), bytes(x.kept)) for x in actual
    ) == Counter(
        (doc_id, spans, remaining)
        for doc_id, _, spans, remaining in brute_force_repeats(rows, length)
    )


@pytest.mark.parametrize(
    "n_texts", [1, 600], ids=["one_row_repeated", "one_id_repeated"]
)
def test_hot_doc_id_does_not_skew_document_buckets(spark, monkeypatch, n_texts):
    passage = random_text("shared", 30)
    calls = []
    map_buckets = repeats.map_buckets
    rows = [(n, f"{n} {passage}") for n in range(600)]
    rows += [(600, f"{passage} {n % n_texts}") for n in range(600)]

    def spy_map_buckets(batches_df, record_dtype, *args):
        calls.append((batches_df, record_dtype))
        return map_buckets(batches_df, record_dtype, *args)

    monkeypatch.setattr(repeats, "map_buckets", spy_map_buckets)
    actual = repeats.cut_repeated_spans(create_documents_df(spark, rows)).collect()
    assert Counter((x.row.doc_id, bytes(x.kept)) for x in actual) == Counter(
        (doc_id, remaining) for doc_id, _, _, remaining in brute_force_repeats(rows, 50)
    )
    document_batches_df, record_dtype = calls[1]
    bucket_sizes = Counter()
    for bucket, records in document_batches_df.collect():
        bucket_sizes[bucket] += (
            len(zstandard.decompress(records)) // record_dtype.itemsize
        )
    assert max(bucket_sizes.values()) < bucket_sizes.total() / 4


def test_remove_repeats_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = random_text(1, 20)
    # The characters around the passage share one of their two UTF-8 bytes with those in the first text.
    texts = [f"é{passage}é", f"<ĩ{passage}è>", f" {passage}\n", None]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts, start=1)]
    deduped_df = repeats.remove_repeats(
        create_df(spark, rows, "doc_id int, text string, n_chars int")
    )
    assert sorted(collect_tuples(deduped_df)) == [rows[0], (2, "<>", 2), rows[3]]
    assert deduped_df.dtypes == [
        ("doc_id", "int"),
        ("text", "string"),
        ("n_chars", "int"),
    ]
