"""Extract the main text of web pages with a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). Each
host's pages are merged into one tree, stored as a table with one row per node so that no task has
to load a whole site. A node with the same content and layout across pages is part of the template.

Entropy cannot detect ads whose text changes on every page, and gives no signal for single-page
hosts. Link text and elements marked up as boilerplate are therefore also treated as unimportant.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    log,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.documents import extract_host
from tallyhouse.llm.markup import Node, Page, parse
from tallyhouse.llm.tasks import apply_arrow_udf, store
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.joins import skew_join

# A subtree is pruned if its importance is below this fraction of the main node's importance.
MIN_RELATIVE_IMPORTANCE = 0.5

# With n distinct layouts, a node's presentation entropy is weighted by 1 - ATTENUATION ** n.
ATTENUATION = 0.9

# Score multiplier for a node containing the headline, used when selecting the main node.
HEADLINE_WEIGHT = 3

# Broadcast the trees up to this total node count (about 20 MB). Above it, use a shuffle join.
MAX_BROADCAST_NODES = 100_000

# The (repetition, variety) of each node in a site, keyed by path hash.
Entropies = Mapping[int, tuple[float, float]]

_NODE_KEY = ["host", "path"]
_OUTLINE_SCHEMA = "array<struct<path: long, style: long, blocks: array<struct<block: long, size: long>>>>"


def extract_main_text(
    pages: DataFrame,
    min_relative_importance: float = MIN_RELATIVE_IMPORTANCE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for each row of `pages`.

    The text contains the retained blocks in page order, one per line. It is empty if `html` is
    null, empty or all boilerplate. Duplicate pages on the same host are counted once, and a page
    whose URL is null or has no host is treated as a single-page site.
    """
    pages = _with_page_hash(pages)
    page_nodes = _extract_page_nodes(pages)
    trees = _build_style_trees(page_nodes)
    if trees.count() <= max_broadcast_nodes:
        pruned = _extract_text_with_broadcast(pages, trees, min_relative_importance)
    else:
        pruned = _extract_text_with_join(
            pages, page_nodes, trees, min_relative_importance
        )
    return pruned.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def extract_page_text(
    page: Page, entropies: Entropies, min_relative_importance: float
) -> str:
    """Extract one page's main text, given the repetition and variety of its site's shared nodes.

    After pruning, keep the text from the headline to the end of the subtree containing the main
    node. This excludes unmarked reader comments, which follow the article and vary just as much.
    """
    nodes = page.nodes
    node_scores, subtree_scores = _compute_importances(nodes, entropies)
    candidates = [
        index
        for index, node in enumerate(nodes)
        if node.n_chars and not node.is_furniture
    ]
    if not candidates:
        return ""

    def rank_key(index: int) -> tuple[bool, float, int]:
        node = nodes[index]
        weight = HEADLINE_WEIGHT if node.holds_headline else 1
        return (
            node.in_article,
            weight * node_scores[index] * node.n_chars,
            node.n_chars - node.n_link_chars,
        )

    main_index = max(candidates, key=rank_key)
    threshold = min_relative_importance * node_scores[main_index]
    path_to_root = [main_index]
    while path_to_root[-1]:
        path_to_root.append(nodes[path_to_root[-1]].parent)
    unpruned = _find_reachable_nodes(
        nodes,
        path_to_root,
        lambda i: subtree_scores[i] >= threshold and not nodes[i].is_furniture,
    )
    blocks = [
        block
        for block in page.blocks
        if block.node in unpruned and node_scores[block.node] >= threshold
    ]

    article_nodes = _find_reachable_nodes(
        nodes, [_find_article_root(nodes, path_to_root, blocks)], lambda i: True
    )
    article_indices = [
        i for i, block in enumerate(blocks) if block.node in article_nodes
    ]
    headline_indices = [
        i for i in range(article_indices[-1] + 1) if blocks[i].is_headline
    ]
    start = min([article_indices[0], *headline_indices[-1:]])
    return "\n".join(block.text for block in blocks[start : article_indices[-1] + 1])


def _compute_importances(
    nodes: list[Node], entropies: Entropies
) -> tuple[list[float], list[float]]:
    """Return the importance of each node's own text and the composite importance of its subtree."""
    node_scores = [0.0] * len(nodes)
    subtree_scores = [0.0] * len(nodes)
    n_chars = [0] * len(nodes)
    important_chars = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        if node.is_furniture:
            continue
        repetition, variety = entropies.get(_hash(node.path), (0.0, 0.0))
        non_link_chars = max(node.n_chars - node.n_link_chars, 0)
        weighted_chars = non_link_chars * (1 - repetition * (1 - variety))
        node_scores[index] = weighted_chars / max(node.n_chars, 1)
        n_chars[index] += node.n_chars
        important_chars[index] += weighted_chars
        content_score = important_chars[index] / max(n_chars[index], 1)
        subtree_scores[index] = content_score + (1 - content_score) * variety
        n_chars[node.parent] += n_chars[index]
        important_chars[node.parent] += important_chars[index]
    return node_scores, subtree_scores


def _find_reachable_nodes(
    nodes: list[Node], roots: list[int], should_visit: Callable[[int], bool]
) -> set[int]:
    visited = set(roots)
    for index, node in enumerate(nodes):
        if node.parent in visited and should_visit(index):
            visited.add(index)
    return visited


def _find_article_root(
    nodes: list[Node], path_to_root: list[int], blocks: list[Block]
) -> int:
    """Return the first `<article>` on `path_to_root`, falling back to the first standalone node."""
    for index in path_to_root:
        if nodes[index].element.tag == "article":
            return index
    body_text_nodes = {block.node for block in blocks if not block.is_headline}
    for index in path_to_root[:-1]:
        node = nodes[index]
        label = nodes[index].element.label
        is_column = node.holds_headline and label in ("div", "td")
        is_section = nodes[node.parent].style.count(label) > 1 and not is_column
        if not is_section and node.parent not in body_text_nodes:
            return index
    return path_to_root[-1]


def _extract_text_with_broadcast(
    pages: DataFrame, trees: DataFrame, threshold: float
) -> DataFrame:
    entropies_by_host = defaultdict(dict)
    for node in trees.toArrow().to_pylist():
        entropies_by_host[node["host"]][node["path"]] = (
            node["repetition"],
            node["variety"],
        )
    entropies_bc = pages.sparkSession.sparkContext.broadcast(entropies_by_host)

    def extract_text(html: pa.Array, hosts: pa.Array) -> pa.Array:
        return _extract_main_text(
            html,
            (entropies_bc.value.get(host, {}) for host in hosts.to_pylist()),
            threshold,
        )

    return pages.withColumn(
        "text", apply_arrow_udf(extract_text, "string", "html", "host")
    )


def _extract_text_with_join(
    pages: DataFrame, page_nodes: DataFrame, trees: DataFrame, threshold: float
) -> DataFrame:
    def extract_text(html: pa.Array, node_lists: pa.Array) -> pa.Array:
        entropies = (
            {
                node["path"]: (node["repetition"], node["variety"])
                for node in nodes or ()
            }
            for nodes in node_lists.to_pylist()
        )
        return _extract_main_text(html, entropies, threshold)

    page_entropies = skew_join(page_nodes.select("page", *_NODE_KEY), trees, _NODE_KEY)
    nodes = collect_list(struct("path", "repetition", "variety")).alias("nodes")
    joined = skew_join(
        pages, store(page_entropies.groupBy("page").agg(nodes)), ["page"], "left"
    )
    return joined.withColumn(
        "text", apply_arrow_udf(extract_text, "string", "html", "nodes")
    )


def _extract_main_text(
    html: pa.Array, entropies: Iterable[Entropies], threshold: float
) -> pa.Array:
    pages = map(parse, Texts.of(html).strings())
    return pa.array(
        [extract_page_text(*pair, threshold) for pair in zip(pages, entropies)],
        pa.string(),
    )


def _with_page_hash(pages: DataFrame) -> DataFrame:
    rows = pages.select(
        "page_id", "url", "html", extract_host(col("url")).alias("host")
    )
    return rows.withColumn("page", xxhash64("host", "html"))


def _extract_page_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page and node, with the node's hashed `style` and `blocks`."""

    def hash_nodes(page: Page) -> list[tuple[int, int, list[tuple[int, int]]]]:
        styles, blocks = {}, {}
        for node in page.nodes:
            styles.setdefault(node.path, []).extend(node.style)
        for node, text, _ in page.blocks:
            blocks.setdefault(page.nodes[node].path, {})[_hash(text)] = len(text)
        return [
            (_hash(path), _hash(" ".join(style)), list(blocks.get(path, {}).items()))
            for path, style in styles.items()
        ]

    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    def extract_nodes(column: pa.Array) -> pa.Array:
        return pa.array(
            [hash_nodes(parse(html)) for html in Texts.of(column).strings()], arrow_type
        )

    nodes = pages.where(col("host").isNotNull()).select(
        "host", "page", inline(apply_arrow_udf(extract_nodes, _OUTLINE_SCHEMA, "html"))
    )
    return store(nodes.distinct())


def _build_style_trees(page_nodes: DataFrame) -> DataFrame:
    """Build each site's style tree: one row per node found on multiple pages, with two entropies.

    Both use the node's page count as the log base. `repetition` is the entropy of a block's
    distribution over pages, averaged over the node's text: 1 if every block is on every page, 0 if
    each is on only one. `variety` is the weighted layout entropy: 0 if all pages share one layout.
    """
    n = col("count")
    layout_stats = (
        page_nodes.groupBy(*_NODE_KEY, "style")
        .count()
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum(n).alias("n_pages"),
            count("*").alias("n_styles"),
            _weighted_mean_log(n, n, "of_style"),
        )
    )
    content_stats = (
        page_nodes.select(*_NODE_KEY, inline("blocks"))
        .groupBy(*_NODE_KEY, "block", "size")
        .count()
        .groupBy(*_NODE_KEY)
        .agg(_weighted_mean_log(n, n * col("size"), "of_block"))
    )
    log_pages = log("n_pages")
    variety = (1 - col("of_style") / log_pages) * (1 - F.pow(ATTENUATION, "n_styles"))
    repetition = coalesce(col("of_block") / log_pages, lit(0.0))
    shared_nodes = layout_stats.where(col("n_pages") > 1).join(
        content_stats, _NODE_KEY, "left"
    )
    # Round so that floating-point summation order cannot change the result of a comparison.
    entropies = {"repetition": F.round(repetition, 9), "variety": F.round(variety, 9)}
    return store(shared_nodes.withColumns(entropies).select(*_NODE_KEY, *entropies))


def _weighted_mean_log(value: Column, weight: Column, name: str) -> Column:
    return (F.sum(weight * log(value)) / F.sum(weight)).alias(name)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
