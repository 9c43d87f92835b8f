"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.linking import find_connected_components
from tests.llm.support import (
    create_documents_df,
    split_lowercase_words,
    random_text,
    read_sample_rows,
)
from tests.support import collect_multiset, create_df, collect_tuples


def brute_force_clusters(rows, width, threshold):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(split_lowercase_words(text)) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    eligible_indices = [
        index
        for index, row in enumerate(rows)
        if shingle_sets[index] and row[0] is not None
    ]
    for a, b in combinations(
        sorted(eligible_indices, key=lambda index: len(shingle_sets[index])), 2
    ):
        if len(shingle_sets[a]) >= 0.4 * len(shingle_sets[b]) and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if (
                Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
                >= threshold
            ):
                for index in (merged := clusters[a] | clusters[b]):
                    clusters[index] = merged
    return Counter(
        (doc_id, len(shingles), min(rows[index][0] for index in cluster))
        for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters)
    )


def test_near_duplicate_clusters_match_brute_force(spark, corpus):
    expected = brute_force_clusters(
        read_sample_rows(corpus, "documents", "doc_id", "text"), 3, Fraction(9, 10)
    )
    assert collect_multiset(queries.near_duplicate_groups(spark, corpus)) == expected


@pytest.mark.parametrize(("width", "threshold"), [(1, "1/2"), (3, "9/10"), (5, "4/5")])
def test_clusters_of_mutated_copies_match_brute_force(
    spark, as_if_large, width, threshold
):
    rng = random.Random(width)
    vocabulary = random_text(0, 60).split()
    texts = [rng.choices(vocabulary, k=length) for length in (3, 6, 9, 12, 40, 90, 700)]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3 + len(words) // 30)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(words)
    rows = list(zip(rng.sample(range(9999), len(texts)), map(" ".join, texts)))
    clusters_df = jaccard.similarity_groups(
        create_documents_df(spark, rows), width, Fraction(threshold), 8
    )
    assert collect_multiset(clusters_df.drop("text_key")) == brute_force_clusters(
        rows, width, Fraction(threshold)
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = random_text(1, 14).split()
    full_text, at_threshold, below_threshold = (
        " ".join(words[:length]) for length in (14, 12, 10)
    )
    rows = [
        (3, full_text),
        *[(2, at_threshold)] * 2,
        (9, below_threshold),
        (None, full_text),
        (4, ""),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert collect_multiset(deduplicated_df.select("doc_id")) == Counter(
        [(2,), (9,), (None,), (4,), (5,)]
    )


def test_chain_across_partitions_forms_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges_df = create_df(
        spark, list(zip(nodes, nodes[1:])), "a long, b long"
    ).repartition(6)
    assert sorted(
        collect_tuples(find_connected_components(edges_df, links_per_task=20))
    ) == [(n, 0) for n in range(60)]
