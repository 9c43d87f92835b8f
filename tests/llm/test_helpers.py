"""Test vectorized helpers against per-text results, and the handling of intermediate tables."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import tasks
from tallyhouse.llm.texts import Texts
from tests.llm.support import split_words
from tests.support import get_executed_plan, collect_tuples

TEXT_BATCHES = st.lists(st.none() | st.text("aA é\n\0🙂", max_size=25), max_size=6)


def rows_of(values, offsets):
    return [values[start:end].tolist() for start, end in pairwise(offsets)]


@given(TEXT_BATCHES)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    words = Texts.of(pa.array(["before", *batch], pa.string())[1:]).words()
    expected = [split_words(text) for text in batch]
    assert np.diff(words.offsets).tolist() == [
        len(text_words) for text_words in expected
    ]
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXT_BATCHES)
def test_character_ngrams_are_independent_of_batching(batch):
    def extract_ngrams(texts):
        ngrams_by_width = Texts.of(pa.array(texts, pa.string())).character_ngrams(
            (2, 5), 40
        )
        return list(zip(*(rows_of(*ngrams) for ngrams in ngrams_by_width)))

    assert extract_ngrams(batch) == [extract_ngrams([text])[0] for text in batch]


def test_arrow_udf_batches_respect_byte_limit(spark):
    def get_batch_bytes(column):
        return pa.array([column.nbytes] * len(column))

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    batch_sizes = collect_tuples(
        texts_df.select(
            tasks.apply_arrow_udf(get_batch_bytes, "long", "text", slice_size=1 << 30)
        )
    )
    assert max(batch_sizes)[0] < 1.1 * tasks.ARROW_BATCH_BYTES


def test_operator_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @tasks.keeps_only_result
    def double_ids(df):
        intermediate_df = tasks.store(df)
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in intermediate_df.inputFiles()
        )
        assert all(file.exists() for file in intermediate_files)
        return intermediate_df.selectExpr("2 * id AS id")

    assert sorted(collect_tuples(double_ids(spark.range(2)))) == [(0,), (2,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_broadcasts_only_within_row_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_ROWS", 3)
    joined_dfs = (
        spark.range(9).join(tasks.broadcast_if_small(spark.range(n)), "id")
        for n in (3, 4)
    )
    assert ["Broadcast" in get_executed_plan(df) for df in joined_dfs] == [True, False]
