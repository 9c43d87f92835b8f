"""Detect documents containing a benchmark item, even if its passages are reordered or scattered.

Documents and items are joined on *seeds*: word n-grams of the minimum tile length. Pairs that share
enough seeds are matched with greedy string tiling and reported as leaks if the tiles cover enough
of the item. Words are runs of letters and digits; case and punctuation are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import ROW_KEY, select_keyed_text, join_on_row_key
from tallyhouse.llm.tasks import (
    broadcast_if_small,
    apply_arrow_udf,
    keeps_only_result,
    map_slices,
    store,
)
from tallyhouse.llm.texts import Texts, Words, byte_classes
from tallyhouse.llm.tiling import greedy_tiles
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.spreading import repartition_by_hash

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

# Seeds that occur in more than this many items are treated as part of a question template.
TEMPLATE_ITEMS = 8

# Caps the seed Bloom filter at 16 MB. As it saturates, more false positives reach the join.
MAX_FILTER_WORDS = 1 << 21

_LETTERS_AND_DIGITS = byte_classes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"
_TILE = pa.struct(
    {"item_word": pa.int64(), "doc_word": pa.int64(), "n_words": pa.int64()}
)


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the row key, `item_id`, `coverage` and `tiles` of each leaking document-item pair.

    `benchmark` must have `item_id` and `text` columns. `coverage` is the fraction of the item's
    words covered by tiles. Each tile holds its zero-based starting word index in the item and in
    the document, and its length. Null texts and texts with fewer than `min_tile_words` words never
    match. Duplicate rows in either input are counted once.
    """
    items = _prepare_benchmark_items(benchmark, min_tile_words)
    candidate_docs = _find_candidates(
        select_keyed_text(docs), _build_bloom_filter(items), min_tile_words
    )
    excerpts = store(
        candidate_docs.select("excerpt", "words", "places", "seeds").distinct()
    )

    seeds = excerpts.select("excerpt", explode(array_distinct("seeds")).alias("seed"))
    seed_matches = skew_join(
        seeds, _select_join_seeds(items, min_tile_words, min_coverage), ["seed"]
    )
    candidate_pairs = store(
        seed_matches.groupBy("excerpt", "item", "n_words", "n_template_words")
        .agg(
            (count("*") * min_tile_words + col("n_template_words")).alias(
                "most_covered"
            )
        )
        .where(col("most_covered") / col("n_words") >= min_coverage)
        .select("excerpt", "item")
    )
    patterns = items.select("item", "item_id", col("words").alias("pattern"))
    pairs = skew_join(candidate_pairs, excerpts.drop("seeds"), ["excerpt"])
    pairs = repartition_by_hash(
        skew_join(pairs, patterns, ["item"], keys_from=candidate_pairs),
        "excerpt",
        "item",
    )
    tiled = pairs.withColumn("tiles", _match_tiles(min_tile_words))
    n_covered = aggregate("tiles", lit(0.0), lambda acc, tile: acc + tile["n_words"])
    coverage = (n_covered / size("pattern")).alias("coverage")
    scored_pairs = store(tiled.select("excerpt", "item_id", coverage, "tiles"))
    doc_excerpts = candidate_docs.select(*ROW_KEY, "excerpt").distinct()
    leaks = scored_pairs.where(col("coverage") >= min_coverage)
    return skew_join(doc_excerpts, leaks, ["excerpt"], keys_from=candidate_docs).drop(
        "excerpt"
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated` and the `find_leaks` match count `n_items` per input row.

    `item_id` and `coverage` describe the item with the highest coverage, with ties broken by the
    largest id. Both are null for clean documents.
    """
    best_match = F.max(struct("coverage", "item_id")).alias("best")
    leak_summary = store(
        leaks.groupBy(*ROW_KEY).agg(count("*").alias("n_items"), best_match)
    )
    return join_on_row_key(
        docs.select("doc_id", "text"), broadcast_if_small(leak_summary)
    ).select(
        "row.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents reported by `find_leaks`, preserving all input columns."""
    contaminated_keys = broadcast_if_small(store(leaks.select(*ROW_KEY).distinct()))
    return join_on_row_key(docs, contaminated_keys, "left_anti").select("row.*")


def _tokenize_words(column: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), _OTHER_SEPARATORS, " "
    )
    return Texts.of(normalized).words(_LETTERS_AND_DIGITS)


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate items, assign the surrogate key `item`, and hash their `words` and `seeds`."""

    def hash_words_and_seeds(column: pa.Array) -> pa.Array:
        words = _tokenize_words(column)
        seeds, _, offsets = words.ngrams(seed_words)
        return arrays.to_structs(
            words=arrays.to_lists(words.hashes.view(np.int64), words.offsets),
            seeds=arrays.to_lists(seeds.view(np.int64), offsets),
        )

    hashes = apply_arrow_udf(
        hash_words_and_seeds,
        "words array<long>, seeds array<long>",
        make_valid_utf8("text"),
    )
    distinct_items = benchmark.select("item_id", "text").distinct()
    item_key = monotonically_increasing_id().alias("item")
    items = store(distinct_items.select(item_key, "item_id", hashes.alias("hashes")))
    return items.select("item", "item_id", "hashes.*")


def _select_join_seeds(
    items: DataFrame, seed_words: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys, with one row per position in an item.

    Template seeds would pair every item with every document containing the phrase, so they are
    excluded unless they can reach `min_coverage` on their own. `n_template_words` is the number
    of words they could cover.
    """
    seeds = items.select(
        "item",
        size("words").alias("n_words"),
        posexplode("seeds").alias("place", "seed"),
    )
    item_counts = seeds.select("seed", "item").distinct().groupBy("seed").count()
    template_seeds = store(item_counts.where(col("count") > TEMPLATE_ITEMS))
    is_template = col("count").isNotNull()
    position_window = Window.partitionBy("item", is_template).orderBy("place")
    gap = col("place") - lag("place").over(position_window)
    newly_covered = when(is_template, least(gap, lit(seed_words))).otherwise(0)
    return store(
        skew_join(seeds, template_seeds, ["seed"], "left")
        .withColumn("newly_covered", newly_covered)
        .withColumn(
            "n_template_words", F.sum("newly_covered").over(Window.partitionBy("item"))
        )
        .where(
            ~is_template | (col("n_template_words") / col("n_words") >= min_coverage)
        )
        .select("seed", "item", "n_words", "n_template_words")
    )


def _bloom_filter_bits(
    seeds: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter slot and the mask of its three bits in that slot."""
    bits = 1 << (seeds & 63) | 1 << (seeds >> 6 & 63) | 1 << (seeds >> 12 & 63)
    return seeds >> 18 & (n_slots - 1), bits


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    n_seeds = items.agg(F.sum(size("seeds"))).first()[0] or 0
    n_slots = min(8 << n_seeds.bit_length(), MAX_FILTER_WORDS)

    def compute_bitmasks(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots, bits = _bloom_filter_bits(batch["seeds"].flatten().to_numpy(), n_slots)
        return pa.record_batch({"slot": slots, "bits": bits})

    seed_masks = map_slices(
        items.select("seeds"), compute_bitmasks, "slot long, bits long"
    )
    slot_masks = seed_masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_slots, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter


def _find_candidates(
    rows: DataFrame, bloom_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Extract each document's `seeds` that pass the Bloom filter and the `words` they cover.

    No other words can be part of a tile. `places` holds the word positions, and `excerpt` is a
    digest used to deduplicate excerpts so that each is tiled only once.
    """
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_words(batch["text"])
        seeds, seed_starts, seed_offsets = words.ngrams(seed_words)
        slots, bits = _bloom_filter_bits(
            seeds.view(np.int64), len(broadcast_filter.value)
        )
        hits = np.flatnonzero(broadcast_filter.value[slots] & bits == bits)
        covered = arrays.sorted_unique(
            (seed_starts[hits, None] + np.arange(seed_words)).ravel()
        )
        offsets = covered.searchsorted(words.offsets)
        excerpts = {
            "words": arrays.to_lists(words.hashes[covered].view(np.int64), offsets),
            "places": arrays.to_lists(
                covered - words.offsets[arrays.offsets_to_row_indices(offsets)], offsets
            ),
            "seeds": arrays.to_lists(
                seeds[hits].view(np.int64), hits.searchsorted(seed_offsets)
            ),
        }
        keys = {name: batch[name] for name in ROW_KEY}
        return pa.record_batch(keys | excerpts).filter(np.diff(offsets) > 0)

    schema = "doc_id long, text_key int, words array<long>, places array<long>, seeds array<long>"
    candidate_docs = map_slices(
        rows.withColumn("text", make_valid_utf8("text")), extract_excerpts, schema
    )
    return store(
        candidate_docs.withColumn("excerpt", md5(to_json(struct("words", "places"))))
    )


def _match_tiles(min_words: int) -> Column:
    """Run greedy string tiling of each `pattern` against the excerpt in `words` and `places`."""

    def tile_pair(
        words: list[int], positions: list[int], pattern: list[int]
    ) -> list[tuple[int, ...]]:
        text, doc_positions = [], []
        for word, position in zip(words, positions):
            if doc_positions and doc_positions[-1] != position - 1:
                text.append(None)
                doc_positions.append(position - 1)
            text.append(word)
            doc_positions.append(position)
        tiles = greedy_tiles(pattern, text, min_words)
        return [
            (tile.pattern_start, doc_positions[tile.text_start], tile.length)
            for tile in tiles
        ]

    def tile_batch(*columns: pa.Array) -> pa.Array:
        tiles = map(tile_pair, *(column.to_pylist() for column in columns))
        return pa.array(list(tiles), pa.list_(_TILE))

    return apply_arrow_udf(
        tile_batch, from_arrow_type(pa.list_(_TILE)), "words", "places", "pattern"
    )
