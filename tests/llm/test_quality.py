import numpy as np
import pytest

from tallyhouse.llm import quality, queries, sql
from tests.llm.support import create_documents_df, random_text, read_sample_rows
from tests.support import assert_matches_sql, collect_tuples


def test_base_metrics_match_sql(spark, corpus):
    quality_df = queries.quality_verdicts(spark, corpus)
    assert_matches_sql(
        quality_df.drop("log_ratio", "kept"), corpus, sql.QUALITY_MEASURES
    )
    assert quality_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_separates_low_and_high_quality_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    log_ratios = queries.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    quality_df = quality.evaluate_quality(docs_df.filter("doc_id % 2 = 1"), log_ratios)
    kept_by_id = dict(
        collect_tuples(quality_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    kept_by_label = {0: [], 1: []}
    for doc_id, label in read_sample_rows(sample_dir, "labels", "doc_id", "quality"):
        kept_by_label[label] += [kept_by_id[doc_id]] if doc_id in kept_by_id else []
    assert np.mean(kept_by_label[0]) < 0.05 and np.mean(kept_by_label[1]) > 0.99


def test_per_ngram_log_ratio_matches_manual_calculation(spark):
    docs_df = create_documents_df(spark, [(1, "good")] * 6 + [(2, "spam")] * 18)
    log_ratios = quality.fit_log_ratios(docs_df, docs_df.filter("doc_id = 1"))
    good_log_ratio = np.log((6 + 2) / (1.5 + 2))
    spam_log_ratio = np.log(2 / (4.5 + 2))
    quality_df = quality.evaluate_quality(
        create_documents_df(spark, [(1, "good spam"), (2, None)]), log_ratios
    )
    assert [row.log_ratio for row in quality_df.collect()] == pytest.approx(
        [(good_log_ratio + spam_log_ratio) / 3, 0]
    )


def test_falls_back_to_base_rule_thresholds_without_trusted_documents(spark):
    phrase = random_text(0, 5)
    texts = [
        random_text(1, 9),
        random_text(1, 10),
        *(f"{phrase} {random_text(2, n)} {phrase}" for n in (39, 40)),
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    filtered_df = quality.drop_low_quality(
        docs_df, quality.fit_log_ratios(docs_df, docs_df.limit(0))
    )
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 3]
