"""Market basket analysis: co-occurrence counts, association rules and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.measures import ratio
from tallyhouse.operators.spreading import repartition_by_hash
from tallyhouse.operators.summaries import global_aggregate
from tallyhouse.sources.scratch import materialize

# Large baskets are split across tasks in chunks of this many items.
ITEMS_PER_TASK = 32


def count_cooccurrences(
    lines: DataFrame, basket: str, item: str, is_anchor: Column
) -> DataFrame:
    """Count same-basket pairs of an anchor line and each non-anchor item's lines as `line_pairs`.

    `is_anchor` is a condition on the item column. The pairs are never materialized: a basket with
    m anchor lines and n lines of an item contributes m * n.
    """
    anchor_lines = F.sum(when(is_anchor, col("n_lines"))).over(
        Window.partitionBy(basket)
    )
    return (
        _count_basket_items(lines, basket, item)
        .withColumn("anchor_lines", anchor_lines)
        .filter(~is_anchor & col("anchor_lines").isNotNull())
        .groupBy(item)
        .agg(F.sum(col("anchor_lines") * col("n_lines")).alias("line_pairs"))
    )


def association_rules(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Compute association rules for every ordered pair of distinct items that share a basket.

    The columns are `item`, `partner`, `n_baskets`, `line_pairs`, `confidence` and `lift`. There is
    no self-join of lines or baskets. Each basket is aggregated to a line count per item, so its
    size is bounded by the catalogue. Identical baskets are then deduplicated and weighted before
    being exploded into pairs, with large baskets split across tasks.
    """
    distinct_baskets = materialize(
        _count_basket_items(lines, basket, item)
        .repartition(basket)
        .groupBy(basket)
        .agg(collect_list(struct(col(item).alias("name"), "n_lines")).alias("contents"))
        .transform(_count_distinct_baskets, col("contents"))
    )
    baskets_per_item = (
        distinct_baskets.select(inline("remaining"), "weight")
        .groupBy("name")
        .agg(F.sum("weight"))
    )
    line_pairs = col("weight") * col("one.n_lines") * col("other.n_lines")
    pairs = (
        _extend_candidates(_seed_candidates(distinct_baskets, "one"), "other")
        .groupBy(col("one.name").alias("item"), col("other.name").alias("partner"))
        .agg(F.sum("weight").alias("n_baskets"), F.sum(line_pairs).alias("line_pairs"))
    )
    reversed_pairs = pairs.withColumns({"item": col("partner"), "partner": col("item")})
    confidence = ratio(col("n_baskets"), col("item_baskets"))
    partner_support = ratio(
        col("partner_baskets"), global_aggregate(distinct_baskets, F.sum("weight"))
    )
    return (
        pairs.unionByName(reversed_pairs)
        .join(baskets_per_item.toDF("item", "item_baskets"), "item")
        .join(baskets_per_item.toDF("partner", "partner_baskets"), "partner")
        .select(
            "item",
            "partner",
            "n_baskets",
            "line_pairs",
            confidence.alias("confidence"),
            (confidence / partner_support).alias("lift"),
        )
    )


def frequent_item_sets(
    rows: DataFrame, items: Column, min_support: float, max_size: int
) -> DataFrame:
    """Find the itemsets of 2 to `max_size` items with a support of at least `min_support`.

    `items` is each row's array of distinct items. The columns are `items` (sorted), `n_rows` and
    `support`. Uses the level-wise Apriori search of Agrawal and Srikant (1994): infrequent items
    are pruned, identical baskets are merged, and only frequent itemsets are extended. Spark's
    FPGrowth has no size limit, so it would enumerate every subset of a large, frequent basket.
    """
    if not 0 < min_support <= 1 or max_size < 2:
        raise ValueError(
            "min_support must lie in (0, 1] and max_size must be at least 2"
        )
    n_rows = rows.count()
    is_frequent = col("n_rows") >= math.ceil(Fraction(str(min_support)) * n_rows)

    # At most (mean basket size / min_support) items are frequent, regardless of the row count.
    item_counts = rows.select(explode(items).alias("item")).groupBy("item").count()
    frequent_items = global_aggregate(
        item_counts.toDF("item", "n_rows").filter(is_frequent), collect_list("item")
    )
    distinct_baskets = _count_distinct_baskets(
        rows, array_intersect(frequent_items, items)
    )
    baskets = materialize(distinct_baskets).filter(F.size("remaining") > 1)

    levels = []
    candidates = _seed_candidates(baskets, "item_1")
    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        candidates = _extend_candidates(candidates, item_cols[-1])
        support_counts = candidates.groupBy(*item_cols).agg(
            F.sum("weight").alias("n_rows")
        )
        frequent = support_counts.filter(is_frequent)
        if size < max_size:
            frequent = materialize(frequent)
            candidates = candidates.join(frequent, item_cols, "left_semi")
        levels.append(frequent.select(array(*item_cols).alias("items"), "n_rows"))
    itemsets = reduce(DataFrame.union, levels)
    return itemsets.withColumn("support", ratio(col("n_rows"), lit(n_rows)))


def _count_basket_items(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Count lines per basket and item, excluding lines where either is null."""
    is_complete = col(basket).isNotNull() & col(item).isNotNull()
    line_counts = lines.groupBy(basket, item).agg(
        count_if(is_complete).alias("n_lines")
    )
    return line_counts.filter(col("n_lines") > 0)


def _count_distinct_baskets(rows: DataFrame, items: Column) -> DataFrame:
    """Deduplicate baskets into a sorted array, `remaining`, and an occurrence count, `weight`."""
    return rows.groupBy(sort_array(items).alias("remaining")).agg(
        count("*").alias("weight")
    )


def _seed_candidates(baskets: DataFrame, item_col: str) -> DataFrame:
    """Create a one-item candidate for each basket item, splitting large baskets across tasks."""
    starts = sequence(lit(1), F.size("remaining"), lit(ITEMS_PER_TASK))
    chunks = repartition_by_hash(
        baskets.withColumn("start", explode(starts)), "start", "remaining"
    )
    suffixes = chunks.withColumn(
        "remaining", F.slice("remaining", "start", F.size("remaining"))
    )
    return _extend_candidates(
        suffixes.drop("start"), item_col, F.slice("remaining", 1, ITEMS_PER_TASK)
    )


def _extend_candidates(
    candidates: DataFrame, item_col: str, choices: Column | str = "remaining"
) -> DataFrame:
    """Extend each candidate itemset with each basket item that sorts after its last item.

    `choices` can restrict those items to a prefix of `remaining`.
    """
    extended = candidates.select("*", posexplode(choices).alias("index", item_col))
    remaining_items = F.slice("remaining", col("index") + 2, F.size("remaining"))
    return extended.withColumn("remaining", remaining_items).drop("index")
