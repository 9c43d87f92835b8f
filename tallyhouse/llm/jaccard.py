"""Cluster near-duplicates with an exact, vertically partitioned Jaccard join on word shingles.

Shingles are sorted by hash and range-partitioned into fragments, as in Rong et al., "Fast and
Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017). The overlap of two
documents is counted in each fragment separately, and the partial counts are summed per pair.

Candidates are pruned before overlaps are counted. None of these steps affects the result:

1. Identical shingle sets are deduplicated.
2. A set is dropped if its leading fragments already contain too many shingles unique to it.
3. Two sets must share one of their rarest shingles, early enough in both (prefix and position
   filters), and the Hamming distance of their bitmaps must not exceed the allowed number of
   differing shingles.
4. Each set is first compared with one leader per rare shingle. After that, only pairs that are not
   yet connected are checked, so large clusters are connected without enumerating all their pairs.

The two joins over all shingles and all documents are salted. The later, smaller joins materialize
both sides so that adaptive query execution can split partitions skewed by a hot shingle or leader.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import ROW_KEY, select_keyed_text, join_on_row_key
from tallyhouse.llm.linking import find_connected_components
from tallyhouse.llm.tasks import (
    broadcast_if_small,
    apply_arrow_udf,
    keeps_only_result,
    store,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.spreading import repartition_by_hash

SHINGLE_WORDS = 5
MIN_SIMILARITY = Fraction(4, 5)

N_FRAGMENTS = 16

# The fragments probed for unshared shingles cover the fraction that a matching set may leave
# unshared (1 - threshold), plus this margin.
PROBE_MARGIN = Fraction(3, 20)

BITMAP_WORDS = 8

# Posting lists are compared in blocks of roughly this many sets, which can run in separate tasks.
BLOCK_SIZE = 1024

_FRAGMENT_STARTS = np.arange(N_FRAGMENTS) * (2**63 // N_FRAGMENTS)


@keeps_only_result
def similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: Fraction | float = MIN_SIMILARITY,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the row key, `n_shingles` and `component_id` for every input row.

    Text is split on whitespace, with ASCII letters lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Two rows match if the Jaccard similarity of their
    shingle sets is at least `min_similarity`, and `component_id` is the smallest `doc_id` in the
    connected component. A row with no words or a null id never matches and is its own component.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    rows = select_keyed_text(docs)
    summaries = store(
        rows.select(
            *ROW_KEY, _summarize_shingle_set(shingle_words, threshold).alias("set")
        )
    )
    doc_sets = summaries.select(*ROW_KEY, "set.*")
    is_eligible = (col("size") > 0) & col("doc_id").isNotNull()
    sets = _deduplicate_sets(doc_sets.filter(is_eligible))
    candidate_sets = _fetch_fragments(
        rows, _filter_candidate_sets(sets, doc_sets, threshold), shingle_words
    )
    groups = _cluster_similar_sets(candidate_sets, threshold, block_size)

    grouped_sets = store(
        sets.join(groups, "set_id").select("digest", "doc_id", "group")
    )
    min_doc_ids = store(
        grouped_sets.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    components = grouped_sets.join(min_doc_ids, "group").select(
        "digest", "component_id"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    component_by_digest = store(
        sets.join(components, "digest", "left").select("digest", component_id)
    )
    columns = [*ROW_KEY, col("size").alias("n_shingles")]
    grouped_docs = skew_join(
        doc_sets.filter(is_eligible), component_by_digest, ["digest"]
    )
    ineligible_docs = doc_sets.filter(~is_eligible).select(
        *columns, col("doc_id").alias("component_id")
    )
    return grouped_docs.select(*columns, "component_id").union(ineligible_docs)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: Fraction | float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `similarity_groups`, with all its columns.

    Duplicates of that row are reduced to one copy. All rows with a null id are kept.
    """
    groups = similarity_groups(docs, shingle_words, min_similarity)
    representatives = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    retained_keys = store(
        representatives.groupBy(*ROW_KEY).agg(
            (F.count("doc_id") > 1).alias("is_repeated")
        )
    )
    unique_docs = join_on_row_key(
        docs, broadcast_if_small(retained_keys.filter("NOT is_repeated")), "left_semi"
    )
    duplicate_docs = join_on_row_key(
        docs, broadcast_if_small(retained_keys.filter("is_repeated")), "left_semi"
    )
    return unique_docs.select("row.*").union(
        duplicate_docs.select("row.*").dropDuplicates(["doc_id", "text"])
    )


def _hash_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 63-bit hashes."""
    words = Texts.of(column).ascii_lower().words()
    shingles = arrays.window_hashes(words.hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            doc_shingles = shingles[start : end - width + 1]
        else:
            doc_shingles = arrays.window_hashes(
                words.hashes[start:end], max(end - start, 1)
            )
        yield arrays.sorted_unique((doc_shingles >> 1).view(np.int64))


def _summarize_shingle_set(width: int, threshold: Fraction) -> Column:
    """Compute the `digest`, `size` and `probe` (leading fragments) of each text's shingle set."""
    n_probed = min(
        math.ceil((1 - threshold + PROBE_MARGIN) * N_FRAGMENTS), N_FRAGMENTS - 1
    )

    def summarize(column: pa.Array) -> pa.Array:
        sets = list(_hash_shingles(column, width))
        return arrays.to_structs(
            digest=pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            size=pa.array([len(shingles) for shingles in sets]),
            probe=pa.array(
                [shingles[shingles < _FRAGMENT_STARTS[n_probed]] for shingles in sets]
            ),
        )

    return apply_arrow_udf(
        summarize, "digest binary, size long, probe array<long>", "text"
    )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a `set_id` and its smallest document row key."""
    sets = doc_sets.groupBy("digest", "size").agg(
        F.min(struct(*ROW_KEY)).alias("first")
    )
    set_id = monotonically_increasing_id().alias("set_id")
    return store(sets.select(set_id, "digest", "size", "first.*"))


def _filter_candidate_sets(
    sets: DataFrame, doc_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets whose probes contain too many unshared shingles to reach the threshold."""
    representatives = broadcast_if_small(sets.select("set_id", *ROW_KEY))
    probes = doc_sets.join(representatives, ROW_KEY).select(
        "set_id", explode("probe").alias("shingle")
    )
    min_set_id = F.min("set_id").alias("set_id")
    shingle_counts = probes.groupBy("shingle").agg(F.count("*").alias("n"), min_set_id)
    unshared_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_unshared"))
    )
    max_overlap = col("size") - coalesce("n_unshared", lit(0))
    is_candidate = _ratio_at_least(max_overlap, threshold, col("size"))
    return store(
        sets.join(unshared_counts, "set_id", "left")
        .filter(is_candidate)
        .select("set_id", *ROW_KEY)
    )


def _fetch_fragments(rows: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Compute each set's `size`, `fragments` and parity `bitmap` (each shingle flips one bit)."""

    def build_bitmap(shingles: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            shingles % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
        )
        return np.packbits(counts & 1).view(np.int64)

    def partition_shingles(column: pa.Array) -> pa.Array:
        shingle_sets = list(_hash_shingles(column, width))
        sizes = [
            np.diff(shingles.searchsorted(_FRAGMENT_STARTS), append=len(shingles))
            for shingles in shingle_sets
        ]
        fragments = arrays.to_lists(
            np.concatenate(shingle_sets),
            arrays.lengths_to_offsets(np.concatenate(sizes)),
        )
        return arrays.to_structs(
            size=pa.array([len(shingles) for shingles in shingle_sets]),
            fragments=arrays.to_lists(
                fragments, np.arange(len(shingle_sets) + 1) * N_FRAGMENTS
            ),
            bitmap=pa.array([build_bitmap(shingles) for shingles in shingle_sets]),
        )

    schema = "size long, fragments array<array<long>>, bitmap array<long>"
    texts = (
        rows.join(broadcast_if_small(sets), ROW_KEY).select("set_id", "text").distinct()
    )
    partitioned_sets = store(
        texts.select(
            "set_id", apply_arrow_udf(partition_shingles, schema, "text").alias("set")
        )
    )
    return partitioned_sets.select("set_id", "set.*")


def _cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the connected component (`group`) of each `set_id` that matches another set."""
    postings = _build_prefix_postings(sets, threshold)
    leader_pairs = postings.select(
        col("entry").alias("left"), col("leader").alias("right")
    )
    groups = find_connected_components(
        _verify_candidate_pairs(leader_pairs, sets, threshold)
    ).toDF("set_id", "group")
    cross_group_edges = _verify_candidate_pairs(
        _generate_candidate_pairs(postings, groups, block_size), sets, threshold
    )
    return find_connected_components(groups.union(cross_group_edges)).toDF(
        "set_id", "group"
    )


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index for prefix filtering.

    A set gets an `entry` for each `shingle` that could be the rarest one it shares with a match.
    `n_left` counts the set's shared shingles from this one onward, an upper bound on that overlap.
    The `leader` of a posting list is the entry with the fewest preceding shingles.
    """
    set_shingles = sets.select(
        "set_id", "size", explode(flatten("fragments")).alias("shingle")
    )
    frequencies = store(set_shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    entry = struct(
        (col("size") - col("n_left")).alias("n_passed"),
        "set_id",
        "size",
        "n_left",
        "bitmap",
    )
    postings = store(
        skew_join(set_shingles, frequencies, ["shingle"])
        .withColumn("n_left", row_number().over(frequency_window).cast("long"))
        .filter(_ratio_at_least(col("n_left"), threshold, col("size")))
        .join(sets.select("set_id", "bitmap"), "set_id")
        .select("shingle", entry.alias("entry"))
    )
    posting_stats = postings.groupBy("shingle").agg(
        F.min("entry").alias("leader"),
        F.min("entry.size").alias("least"),
        F.count("*").alias("n"),
    )
    with_leaders = postings.join(store(posting_stats.filter("n > 1")), "shingle")
    can_match = _meets_jaccard_threshold(
        col("entry.n_left"), col("entry.size") + col("least"), threshold
    )
    return store(with_leaders.filter(can_match).select("shingle", "entry", "leader"))


def _generate_candidate_pairs(
    postings: DataFrame, groups: DataFrame, block_size: int
) -> DataFrame:
    """Pair the entries outside each posting list's largest group with those of its other groups."""
    entries = postings.select("shingle", "entry", "entry.set_id").join(
        groups, "set_id", "left"
    )
    entries = store(
        entries.withColumn("group", coalesce("group", "set_id")).drop("set_id")
    )
    group_counts = entries.groupBy("shingle", "group").count()
    posting_stats = group_counts.groupBy("shingle").agg(
        max_by("group", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("n_left_blocks"),
        ceil(F.sum("count") / block_size).alias("n_right_blocks"),
    )
    multi_group_entries = store(
        entries.join(store(posting_stats.filter("n_left_blocks > 0")), "shingle")
    )
    join_keys = ["shingle", "left_block", "right_block"]

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Rank the largest group above all others so that each pair appears in only one order.
        rank = when(col("group") == col("largest"), 2**63 - 1).otherwise(col("group"))
        replicated = df.select(
            "shingle",
            col("entry").alias(side),
            rank.alias(f"{side}_rank"),
            pmod(xxhash64("entry.set_id"), f"n_{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"n_{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return repartition_by_hash(replicated, *join_keys)

    minority_entries = multi_group_entries.filter(col("group") != col("largest"))
    pairs = build_join_side(minority_entries, "left", "right").join(
        build_join_side(multi_group_entries, "right", "left"), join_keys
    )
    return pairs.filter(col("left_rank") < col("right_rank"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the set id pairs whose overlap, summed over fragments, meets the Jaccard threshold."""
    left, right = col("left"), col("right")
    size_sum = left["size"] + right["size"]
    hamming_distance = sum(
        bit_count(left["bitmap"][word].bitwiseXOR(right["bitmap"][word]))
        for word in range(BITMAP_WORDS)
    )
    bitmap_bound = shiftright(size_sum - hamming_distance, 1)
    max_overlap = least(left["n_left"], right["n_left"], bitmap_bound)
    ids = left["set_id"], right["set_id"]
    candidates = (
        pairs.filter(
            (ids[0] != ids[1])
            & _meets_jaccard_threshold(max_overlap, size_sum, threshold)
        )
        .select(least(*ids), greatest(*ids), size_sum)
        .toDF("low", "high", "both")
        .distinct()
    )
    fragment_index = explode(sequence(lit(0), lit(N_FRAGMENTS - 1)))
    pair_fragments = store(candidates).withColumn("fragment", fragment_index)
    for side in ("low", "high"):
        set_fragments = sets.select(
            col("set_id").alias(side),
            posexplode("fragments").alias("fragment", f"of_{side}"),
        )
        pair_fragments = pair_fragments.join(set_fragments, [side, "fragment"])
    partial_overlap = size(array_intersect("of_low", "of_high"))
    overlaps = pair_fragments.groupBy("low", "high", "both").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    matches = overlaps.filter(
        _meets_jaccard_threshold(col("overlap"), col("both"), threshold)
    )
    return matches.select("low", "high")


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return _ratio_at_least(overlap, threshold, size_sum - overlap)


def _ratio_at_least(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator
