"""Remove substrings that already occur in an earlier document, using partitioned suffix arrays.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the smallest hash among
its substrings of about half that length, so equal windows have equal anchors. Adjacent windows
usually share an anchor and are shuffled together as a *segment*. The suffixes of the corpus are
partitioned by anchor, and each partition builds a suffix array in which equal windows are adjacent.

Two optimizations reduce shuffle size and skew without changing the result. First, anchors are
shuffled without their text, so text is only shuffled when another document has the same anchor.
Second, skewed anchors are salted across several partitions; the first occurrences from each of
those are then compared in a second pass of suffix arrays, partitioned by full window content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.recfunctions import repack_fields
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    inline,
    octet_length,
    size,
    when,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import ROW_KEY, select_keyed_text, join_on_row_key
from tallyhouse.llm.suffix_array import SuffixArray
from tallyhouse.llm.tasks import (
    PARCEL_SCHEMA,
    SLICE_SIZE,
    apply_arrow_udf,
    keeps_only_result,
    map_buckets,
    map_slices,
    pack_by_bucket,
    store,
)
from tallyhouse.llm.texts import CONTINUATION_BYTES, Texts
from tallyhouse.operators.spreading import get_num_partitions

MIN_BYTES = 50

# An anchor whose segment count, estimated from a sample, exceeds this threshold is salted into
# groups of this size. Only the most frequent anchors are salted, which bounds the broadcast size;
# any other anchor accounts for less than a millionth of all segments.
CROWDED_ABOVE = 5_000
SAMPLED_PER_CROWDED_ANCHOR = 25
MAX_CROWDED_ANCHORS = 1_000_000

# Bound worker memory: the anchors or spans for this much text, or this many segments to sort.
TEXT_BYTES_PER_BUCKET = 8 << 20
SEGMENTS_PER_SUFFIX_ARRAY = 30_000

_HASHED_AT_ONCE = 1 << 15

# Dtypes of the shuffled records. A segment's `route` is its partition key.
_ROW = [("doc_id", "i8"), ("text_key", "i4")]
_PLACE = np.dtype(
    [("start", "i4"), ("n_windows", "i2"), ("route", "u4"), ("is_salted", "?")]
)
_SEGMENT = np.dtype([*_ROW, *_PLACE.descr])
_SPAN = np.dtype([*_ROW, ("start", "i4"), ("end", "i4")])


@keeps_only_result
def repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowded_above: int = CROWDED_ABOVE
) -> DataFrame:
    """Return the row key and repeated `spans` of each document that repeats earlier text.

    A byte is in a span if it is covered by a `min_bytes` substring that also occurs in a document
    with a smaller `doc_id`. Spans are maximal, sorted, half-open ranges of zero-based UTF-8 byte
    offsets. Repeats within a document, or between rows with the same id, are ignored. Null text is
    treated as empty, and rows with a null id are excluded from the comparison.
    """
    segmenter = _WindowSegmenter(min_bytes)
    rows = select_keyed_text(docs).where(col("doc_id").isNotNull())
    n_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // TEXT_BYTES_PER_BUCKET, get_num_partitions(docs.sparkSession)
    )
    shared_segments = _find_shared_segments(rows, segmenter, n_buckets, crowded_above)
    spans = _shuffle_and_find_spans(rows, shared_segments, segmenter, n_buckets)
    schema = "doc_id long, text_key int, spans array<struct<start: long, end: long>>"
    return map_buckets(spans, _SPAN, _merge_spans, schema)


def cut_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_above: int = CROWDED_ABOVE,
    whole_characters: bool = False,
) -> DataFrame:
    """Return each input row as the struct `row`, with its repeated `spans` and `kept` bytes.

    With `whole_characters`, partially covered characters are also removed, so UTF-8 stays valid.
    """

    def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(Texts.of(column), spans, whole_characters)

    rows = join_on_row_key(docs, repeated_spans(docs, min_bytes, crowded_above))
    rows = rows.withColumn("spans", coalesce("spans", array()))
    return rows.withColumn(
        "kept", apply_arrow_udf(remove_spans, "binary", "row.text", "spans")
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated spans from `text` and update `n_chars` if that column exists.

    Documents reduced to only whitespace are dropped. Documents without repeats are unchanged.
    """
    is_unchanged = size("spans") == 0
    deduped_text = col("kept").cast("string")
    updated_row = col("row").withField("text", deduped_text)
    if "n_chars" in docs.columns:
        n_chars = F.length(deduped_text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    output_rows = when(is_unchanged, array("row")).when(
        deduped_text.rlike(r"\S"), array(updated_row)
    )
    return cut_repeated_spans(docs, min_bytes, whole_characters=True).select(
        inline(output_rows)
    )


@dataclass(frozen=True)
class _WindowSegmenter:
    """Splits texts into segments for a given window length."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 1024:
            raise ValueError("min_bytes must be between 8 and 1024")

    @property
    def anchor_blocks(self) -> int:
        """The anchor length in 8-byte blocks."""
        return max(self.length // 16, 1)

    @property
    def per_segment(self) -> int:
        """The maximum windows per segment, equal to the number of anchor positions per window."""
        return self.length - 8 * self.anchor_blocks + 1

    @property
    def with_content(self) -> np.dtype:
        """The dtype of a segment record that includes its zero-padded bytes."""
        return np.dtype(
            [*_SEGMENT.descr, ("content", "u1", (self.length + self.per_segment - 1,))]
        )

    def runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's start offset and anchor. A run starts at each new text or anchor.

        Bytes are hashed in chunks that fit in the CPU cache.
        """
        blocks = texts.eight_bytes()
        n_windows = len(texts.data) - self.length + 1
        is_text_start = np.zeros(len(blocks) + 1, bool)
        is_text_start[texts.offsets] = True
        starts = [texts.offsets[:0]]
        anchors = [blocks[:0]]
        for start in range(0, n_windows, _HASHED_AT_ONCE):
            end = min(start + _HASHED_AT_ONCE, n_windows)
            chunk = blocks[start : end + self.length - 8].copy()
            hashes = arrays.window_hashes(chunk, self.anchor_blocks, step=8)
            minima = arrays.window_minima(hashes, self.per_segment)
            is_new_anchor = arrays.is_run_start(minima)
            is_new_anchor[0] = minima[0] not in anchors[-1][-1:]
            boundaries = np.flatnonzero(is_new_anchor | is_text_start[start:end])
            starts.append(start + boundaries)
            anchors.append(minima[boundaries])
        return np.concatenate(starts), arrays.mix64(np.concatenate(anchors))

    def segments(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments of a batch of documents and their 64-bit anchors."""
        texts = Texts.of(batch["text"])
        run_starts, anchors = self.runs(texts)
        row_indices = arrays.offsets_to_row_indices(
            run_starts.searchsorted(texts.offsets)
        )
        last_window = texts.offsets[row_indices + 1] - self.length
        run_ends = np.minimum(
            np.append(run_starts, len(texts.data))[1:], last_window + 1
        )

        n_segments = np.maximum(-((run_starts - run_ends) // self.per_segment), 0)
        starts = np.repeat(
            run_starts, n_segments
        ) + self.per_segment * arrays.concat_ranges(0, n_segments)
        row_indices = np.repeat(row_indices, n_segments)
        anchors = np.repeat(anchors, n_segments)
        segments = np.zeros(len(starts), _SEGMENT)
        for name in ROW_KEY:
            segments[name] = batch[name].to_numpy()[row_indices]
        segments["start"] = starts - texts.offsets[row_indices]
        segments["n_windows"] = np.minimum(
            np.repeat(run_ends, n_segments) - starts, self.per_segment
        )
        segments["route"] = anchors >> 32
        return segments, anchors.view(np.int64)

    def contents(
        self, texts: Texts, starts: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        """Return the zero-padded bytes of the segments starting at the given batch offsets."""
        (width,) = self.with_content["content"].shape
        matrix = sliding_window_view(np.pad(texts.to_numpy(), (0, width)), width)[
            starts
        ]
        matrix *= np.tri(width, dtype=np.uint8).take(
            n_windows + (self.length - 2), axis=0
        )
        return matrix


def _find_skewed_anchors(
    rows: DataFrame, segmenter: _WindowSegmenter, threshold: int
) -> pd.Series:
    """Return the number of salt values to use for each skewed anchor."""

    def extract_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"anchor": segmenter.segments(batch)[1]})

    fraction = min(1.0, SAMPLED_PER_CROWDED_ANCHOR / threshold)
    sampled = map_slices(rows.sample(fraction, seed=0), extract_anchors, "anchor long")
    n_salts = ceil(count("*") / (threshold * fraction)).alias("n_pieces")
    skewed = sampled.groupBy("anchor").agg(n_salts).where("n_pieces > 1")
    top_anchors = skewed.orderBy(desc("n_pieces")).limit(MAX_CROWDED_ANCHORS).toArrow()
    return pd.Series(
        top_anchors["n_pieces"].to_numpy(), top_anchors["anchor"].to_numpy()
    )


def _find_shared_segments(
    rows: DataFrame, segmenter: _WindowSegmenter, n_buckets: int, crowded_above: int
) -> DataFrame:
    """Return per-document `places` of segments whose anchor is skewed or in another document."""
    n_salts = _find_skewed_anchors(rows, segmenter, crowded_above)
    n_salts_bc = rows.sparkSession.sparkContext.broadcast(n_salts)

    def pack_by_anchor(batch: pa.RecordBatch) -> pa.RecordBatch:
        segments, anchors = segmenter.segments(_deduplicate_rows(batch))
        lookup_indices = n_salts_bc.value.index.get_indexer(anchors)
        salted = np.flatnonzero(lookup_indices >= 0)
        salts = _bucket_by_document(
            segments[salted], n_salts_bc.value.to_numpy()[lookup_indices[salted]]
        )
        anchors[salted] = arrays.mix64((anchors[salted] + salts).view(np.uint64))
        segments["route"][salted], segments["is_salted"][salted] = (
            anchors[salted] >> 32,
            True,
        )
        return pack_by_bucket(segments, anchors % n_buckets)

    def filter_candidates(segments: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(segments["route"])
        is_group_start = arrays.is_run_start(segments["route"][order])
        group_ids = np.cumsum(is_group_start)
        is_shared = np.zeros(len(order) + 1, bool)
        is_shared[
            group_ids[arrays.is_run_start(segments["doc_id"][order]) & ~is_group_start]
        ] = True
        is_candidate = segments["is_salted"].copy()
        is_candidate[order[is_shared[group_ids]]] = True
        candidates = segments.compress(is_candidate)
        return pack_by_bucket(candidates, _bucket_by_document(candidates, n_buckets))

    def collect_locations(segments: np.ndarray) -> pa.RecordBatch:
        positions, keys = _pack_positions(segments)
        order = np.argsort(positions)
        unique_indices = order[arrays.is_run_start(positions[order])]
        locations = repack_fields(
            segments.take(unique_indices)[list(_PLACE.names)]
        ).tobytes()
        offsets = _row_offsets(positions[unique_indices], len(keys)) * _PLACE.itemsize
        return keys.append_column("places", Texts(locations, offsets).to_arrow())

    by_anchor = map_slices(rows, pack_by_anchor, PARCEL_SCHEMA, 4 * SLICE_SIZE)
    by_document = map_buckets(by_anchor, _SEGMENT, filter_candidates, PARCEL_SCHEMA)
    schema = "doc_id long, text_key int, places binary"
    return store(map_buckets(by_document, _SEGMENT, collect_locations, schema))


def _shuffle_and_find_spans(
    rows: DataFrame,
    shared_segments: DataFrame,
    segmenter: _WindowSegmenter,
    n_buckets: int,
) -> DataFrame:
    """Shuffle the text of the shared segments and return the repeated spans, packed by bucket."""
    n_segments = (
        shared_segments.agg(F.sum(octet_length("places"))).first()[0] or 0
    ) // _PLACE.itemsize
    n_partitions = max(
        n_segments // SEGMENTS_PER_SUFFIX_ARRAY, get_num_partitions(rows.sparkSession)
    )

    def pack_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = _deduplicate_rows(batch)
        texts = Texts.of(batch["text"])
        locations = Texts.of(batch["places"])
        row_indices = arrays.offsets_to_row_indices(
            locations.offsets // _PLACE.itemsize
        )
        segments = np.empty(len(row_indices), segmenter.with_content)
        for name in ROW_KEY:
            segments[name] = batch[name].to_numpy()[row_indices]
        segments[list(_PLACE.names)] = np.frombuffer(locations.data, _PLACE)
        starts = texts.offsets[row_indices] + segments["start"]
        segments["content"] = segmenter.contents(texts, starts, segments["n_windows"])
        return pack_by_bucket(
            segments, segments["route"].astype(np.int64) % n_partitions
        )

    def find_spans(segments: np.ndarray) -> pa.RecordBatch:
        is_repeat = _find_repeats(segments, segmenter.length)
        spans = _repeats_to_spans(segments, is_repeat, segmenter.length)
        unresolved = _get_salted_first_occurrences(
            segments, is_repeat, segmenter.length
        )
        packed_spans = pack_by_bucket(spans, _bucket_by_document(spans, n_buckets))
        packed_unresolved = pack_by_bucket(
            unresolved, unresolved["route"].astype(np.int64) % n_partitions
        )
        holds_spans = np.arange(len(packed_spans) + len(packed_unresolved)) < len(
            packed_spans
        )
        combined = pa.concat_batches([packed_spans, packed_unresolved])
        return combined.append_column("holds_spans", pa.array(holds_spans))

    candidate_docs = rows.join(shared_segments, ROW_KEY).select(
        *ROW_KEY, "places", "text"
    )
    packed_segments = map_slices(
        candidate_docs, pack_segments, PARCEL_SCHEMA, 6 * SLICE_SIZE
    )
    schema = f"{PARCEL_SCHEMA}, holds_spans boolean"
    first_pass = store(
        map_buckets(packed_segments, segmenter.with_content, find_spans, schema)
    )
    second_pass = map_buckets(
        first_pass.where("NOT holds_spans"), segmenter.with_content, find_spans, schema
    )
    return first_pass.where("holds_spans").union(second_pass)


def _find_repeats(segments: np.ndarray, length: int) -> np.ndarray:
    """Flag windows that occur in an earlier document, using a suffix array of distinct segments."""
    contents = repack_fields(segments[["n_windows", "content"]])
    serialized = Texts(
        contents.tobytes(), np.arange(len(contents) + 1) * contents.itemsize
    )
    content_ids = serialized.to_arrow().dictionary_encode().indices.to_numpy()
    order = np.lexsort((segments["doc_id"], content_ids))
    distinct = segments.take(order[arrays.is_run_start(content_ids[order])])

    suffixes = SuffixArray(distinct["content"], distinct["n_windows"])
    is_group_start = suffixes.common_prefixes(length) < length
    min_doc_ids = np.minimum.reduceat(
        distinct["doc_id"][suffixes.rows], np.flatnonzero(is_group_start)
    )
    first_seen = np.full(
        (len(distinct), distinct["n_windows"].max()), np.iinfo(np.int64).max
    )
    first_seen[suffixes.rows, suffixes.columns] = min_doc_ids[
        np.cumsum(is_group_start) - 1
    ]
    return first_seen.take(content_ids, axis=0) < segments["doc_id"][:, None]


def _repeats_to_spans(
    segments: np.ndarray, is_repeat: np.ndarray, length: int
) -> np.ndarray:
    """Combine each segment's repeated windows into a single span, since they all overlap."""
    matched = np.flatnonzero(is_repeat.any(axis=1))
    spans = np.empty(len(matched), _SPAN)
    is_repeat = is_repeat.take(matched, axis=0)
    for name in (*ROW_KEY, "start"):
        spans[name] = segments[name][matched]
    spans["end"] = (
        spans["start"]
        + is_repeat.shape[1]
        - 1
        - is_repeat[:, ::-1].argmax(axis=1)
        + length
    )
    spans["start"] += is_repeat.argmax(axis=1)
    return spans


def _get_salted_first_occurrences(
    segments: np.ndarray, is_repeat: np.ndarray, length: int
) -> np.ndarray:
    """Return salted windows that could still match in another partition, one segment each."""
    segments, is_repeat = (
        segments[segments["is_salted"]],
        is_repeat[segments["is_salted"]],
    )
    is_window = np.arange(is_repeat.shape[1]) < segments["n_windows"][:, None]
    rows, window_offsets = np.nonzero(is_window & ~is_repeat)
    contents = sliding_window_view(segments["content"], length, axis=1)[
        rows, window_offsets
    ]
    starts = np.arange(len(rows) + 1) * length
    unresolved = np.zeros(len(rows), segments.dtype)
    for name in ROW_KEY:
        unresolved[name] = segments[name][rows]
    unresolved["start"], unresolved["n_windows"] = (
        segments["start"][rows] + window_offsets,
        1,
    )
    unresolved["route"] = (
        Texts(contents.tobytes(), starts).hashes(starts[:-1], starts[1:]) >> 32
    )
    unresolved["content"][:, :length] = contents
    return unresolved


def _merge_spans(spans: np.ndarray) -> pa.RecordBatch:
    """Sort each document's spans and merge those that are overlapping or adjacent."""
    positions, keys = _pack_positions(spans)
    starts = np.sort(positions)
    ends = np.sort(positions + (spans["end"] - spans["start"]))
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    merged = arrays.to_structs(start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF)
    return keys.append_column(
        "spans", arrays.to_lists(merged, _row_offsets(starts, len(keys)))
    )


def _bucket_by_document(records: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Assign buckets by hashing the full row key, so texts sharing a hot id do not cause skew."""
    row_keys = arrays.mix64(records["doc_id"].astype(np.uint64)) + records[
        "text_key"
    ].astype("u4")
    return arrays.mix64(row_keys).view(np.int64) % n_buckets


def _deduplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate by row key, since duplicates would send the same segments to the same buckets."""
    is_duplicate = batch.select(ROW_KEY).to_pandas().duplicated().to_numpy()
    return batch.filter(~is_duplicate) if is_duplicate.any() else batch


def _pack_positions(records: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each record's position packed as `row_index << 32 | start`, and the row keys."""
    packed_keys = pd.factorize(records["doc_id"])[0] << 32 | records["text_key"].astype(
        np.uint32
    )
    row_indices, unique_keys = pd.factorize(packed_keys)
    record_indices = np.empty(len(unique_keys), np.int64)
    record_indices[row_indices] = np.arange(len(records))
    keys = pa.record_batch({name: records[name][record_indices] for name in ROW_KEY})
    return row_indices << 32 | records["start"], keys


def _row_offsets(sorted_positions: np.ndarray, n_rows: int) -> np.ndarray:
    return sorted_positions.searchsorted(np.arange(n_rows + 1) << 32)


def _remove_spans(
    texts: Texts, span_lists: pa.ListArray, whole_characters: bool
) -> pa.Array:
    spans, offsets = arrays.from_lists(span_lists)
    text_starts = texts.offsets[arrays.offsets_to_row_indices(offsets)]
    starts, ends = (
        text_starts + spans.field(name).to_numpy() for name in ("start", "end")
    )
    if whole_characters:
        is_continuation_byte = np.append(texts.is_among(CONTINUATION_BYTES), False)
        is_continuation_byte[texts.offsets] = False
        for _ in range(3):
            starts -= is_continuation_byte[starts]
            ends += is_continuation_byte[ends]
    keep_mask = ~arrays.coverage_mask(starts, ends, len(texts.data))
    lengths = arrays.row_sums(keep_mask, texts.offsets)
    return Texts(
        texts.to_numpy()[keep_mask].tobytes(), arrays.lengths_to_offsets(lengths)
    ).to_arrow()
