import zlib

import numpy as np
import pytest

from tallyhouse.llm import queries, toxicity
from tests.llm.conftest import write_tables
from tests.llm.support import random_text, read_sample_rows
from tests.support import create_df, collect_tuples


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_every_row_has_a_valid_probability(spark, request, kind):
    corpus = request.getfixturevalue(f"{kind}_corpus")
    scored_rows = queries.toxicity_scores(spark, corpus).collect()
    assert len(scored_rows) == len(read_sample_rows(corpus, "documents", "doc_id"))
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == is_held_out(row.doc_id)


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    predictions = dict(
        collect_tuples(scored_df.filter("held_out").select("doc_id", "predicted"))
    )
    labels = [
        x
        for x in read_sample_rows(sample_dir, "labels", "doc_id", "toxic")
        if is_held_out(x[0])
    ]
    assert np.mean([predictions[doc_id] for doc_id, toxic in labels if toxic]) > 0.7
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in labels if not toxic]) < 0.03
    )


def test_held_out_labels_do_not_leak_and_long_text_is_not_truncated(spark, tmp_path):
    # "Zyxqwv" is a synthetic toxic term. The held-out labels are inverted to detect leakage.
    docs = [(n, random_text(n, 20) + " Zyxqwv!" * (n % 4 == 0)) for n in range(400)]
    labels = [(n, None, int((n % 4 == 0) != is_held_out(n))) for n in range(400)]
    docs += [
        (400, random_text(0, 100_000) + " zyxqwv"),
        (401, random_text(0, 100_000)),
        (402, None),
    ]
    scored_df = queries.toxicity_scores(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    )
    assert [
        row for row in scored_df.collect() if row.predicted != (row.doc_id % 4 == 0)
    ] == []


def test_log_count_ratios_normalize_by_class_and_ignore_noise():
    counts = np.array([[0.0, 3, 297], [50, 1, 49]])
    expected = [np.log(202 / 2), 0, np.log((49 * 4 + 2) / (297 / 0.75 + 2))]
    assert toxicity.log_count_ratios(counts, counts.sum(axis=1)) == pytest.approx(
        expected
    )


def test_single_class_model_predicts_smoothed_prior(spark):
    train_df = create_df(
        spark, [(0, "calm words"), (0, None), (None, "x")], "label int, text string"
    )
    score = toxicity.fit_toxicity(train_df).score("text")
    assert collect_tuples(train_df.select(score)) == [(pytest.approx(0.25),)] * 3
