"""Test multi-row operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, sequence

from tallyhouse.operators import baskets, components, sequences, summaries
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    session_settings,
    collect_tuples,
)


def test_rankings_put_null_lowest_and_break_ties_by_label(spark):
    scores = [("b", 5), ("B", 5), (None, 5), ("a", None), ("c", -1)]
    df = create_df(spark, scores, "name string, n int")
    assert collect_tuples(summaries.top_k(df, "n", "name", 2)) == [(None, 5), ("B", 5)]
    assert collect_tuples(summaries.bottom_k(df, "n", "name", 2)) == [
        ("a", None),
        ("c", -1),
    ]


def test_required_rows_are_added_only_when_missing(spark):
    df = create_df(spark, [("a", 3, -1.5)], "name string, n bigint, mean double")
    actual = summaries.with_required_rows(df, ["name"], ["a", "b"], counts=["n"])
    assert collect_multiset(actual) == Counter([("a", 3, -1.5), ("b", 0, None)])


def test_previous_row_across_partition_boundaries(spark):
    rng = random.Random(2)
    events = [
        (rng.choice(["hot", "b", None]), rng.randrange(400), n) for n in range(400)
    ]
    events += [("hot", 200, n) for n in range(400, 800)]
    expected, previous_by_entity = [], {}
    for entity, time, number in sorted(events, key=lambda event: event[1:]):
        expected.append((entity, time, number, previous_by_entity.get(entity)))
        previous_by_entity[entity] = (time, number)
    df = create_df(spark, events, "entity string, time int, number int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sequences.with_previous_row(df, "entity", ["time", "number"])
        assert len(actual.inputFiles()) == 8
        assert collect_multiset(actual) == Counter(expected)


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return Counter((node, root) for node, root in labels.items() if node != root)


def shuffled_chain(length):
    nodes = random.Random(3).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


def make_random_edges(seed):
    rng = random.Random(seed)
    return [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 1)],
        [(n, n + 1) for n in range(200)],
        shuffled_chain(200),
        make_random_edges(4),
    ],
    ids=["none", "loop", "sorted_chain", "shuffled_chain", "random"],
)
def test_connected_components(spark, edges):
    actual = components.connected_components(create_df(spark, edges, "a int, b int"))
    assert collect_multiset(actual) == reference_connected_components(edges)


def test_connected_components_with_high_degree_node(spark, as_if_large):
    edges = [(75, node) for node in range(20, 130)] + make_random_edges(5)
    actual = components.connected_components(create_df(spark, edges, "a int, b int"))
    assert collect_multiset(actual) == reference_connected_components(edges)


@pytest.fixture
def order_lines():
    rng = random.Random(6)
    order_ids = [None, 0, 0, 0, *range(25)]
    return [
        (rng.choice(order_ids), rng.choice([None, "", "a", "A", "b", "c"]))
        for _ in range(150)
    ]


def reference_line_pairs(lines):
    non_null = [line for line in lines if None not in line]
    return [
        (x[0], x[1], y[1])
        for x, y in permutations(non_null, 2)
        if x[0] == y[0] and x != y
    ]


def test_cooccurrence_counts_match_self_join(spark, order_lines):
    pairs = reference_line_pairs(order_lines)
    expected = Counter(y for _, x, y in pairs if x.lower() == "a" and y.lower() != "a")
    df = create_df(spark, order_lines, "basket int, thing string")
    actual = baskets.count_cooccurrences(df, "basket", "thing", lower("thing") == "a")
    assert dict(collect_tuples(actual)) == expected


@pytest.mark.parametrize("items_per_task", [2, baskets.ITEMS_PER_TASK])
def test_association_rules_match_self_join(
    spark, order_lines, monkeypatch, items_per_task
):
    monkeypatch.setattr(baskets, "ITEMS_PER_TASK", items_per_task)
    orders_by_item = defaultdict(set)
    for order, item in order_lines:
        if None not in (order, item):
            orders_by_item[item].add(order)
    n_orders = len(set().union(*orders_by_item.values()))
    expected = []
    for (x, y), n_pairs in Counter(
        pair[1:] for pair in reference_line_pairs(order_lines)
    ).items():
        n_both = len(orders_by_item[x] & orders_by_item[y])
        confidence = n_both / len(orders_by_item[x])
        expected.append(
            (
                x,
                y,
                n_both,
                n_pairs,
                confidence,
                confidence * n_orders / len(orders_by_item[y]),
            )
        )
    df = create_df(spark, order_lines, "basket int, thing string")
    assert_same_rows(
        collect_tuples(baskets.association_rules(df, "basket", "thing")), expected
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(7)
    transactions = [rng.sample("abcdefghij", rng.randrange(7)) for _ in range(86)]
    transactions += [["x", "y"]] * 7 + [["x", "z"]] * 6 + [None]
    subset_counts = Counter(
        subset
        for items in transactions
        for size in (2, 3, 4)
        for subset in combinations(sorted(items or []), size)
    )
    expected = [
        (list(subset), n, n / 100) for subset, n in subset_counts.items() if n >= 7
    ]
    df = create_df(spark, [(items,) for items in transactions], "things array<string>")
    actual = collect_tuples(
        baskets.frequent_item_sets(df, col("things"), 0.07, max_size=4)
    )
    assert (["x", "y"], 7, 0.07) in actual
    assert_same_rows(actual, expected)


def test_frequent_itemsets_respect_max_size_for_large_baskets(spark):
    df = spark.range(1000).select(sequence(lit(1), lit(60)).alias("things"))
    actual = baskets.frequent_item_sets(df, col("things"), 0.5, max_size=3)
    assert dict(collect_tuples(actual.groupBy(F.size("items")).count())) == {
        2: 1770,
        3: 34220,
    }
