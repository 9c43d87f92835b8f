import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import lm_scoring, queries, sql
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.documents import in_fold
from tallyhouse.llm.hmm import HiddenMarkovModel, split_counts
from tests.llm.support import create_documents_df
from tests.support import assert_matches_sql


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[1, 3], [0, 2, 2, 1, 3], [2], [3, 0, 0, 1, 1]]
    log_likelihoods = []
    expected_counts = np.zeros(model.counts_shape)
    for symbols in sequences:
        weighted_counts = np.zeros(model.counts_shape)
        starts, transitions, emissions = split_counts(weighted_counts)
        for path in product(range(3), repeat=len(symbols)):
            transition_prob = np.prod(
                [model.transitions[state_pair] for state_pair in pairwise(path)]
            )
            joint_prob = (
                model.start[path[0]]
                * transition_prob
                * model.emissions[symbols, path].prod()
            )
            starts[path[0]] += joint_prob
            np.add.at(emissions, (symbols, path), joint_prob)
            for state_pair in pairwise(path):
                transitions[state_pair] += joint_prob
        log_likelihoods.append(np.log10(starts.sum()))
        expected_counts += weighted_counts / starts.sum()

    packed_sequences = np.concatenate(sequences), lengths_to_offsets(
        [len(symbols) for symbols in sequences]
    )
    counts = np.zeros(model.counts_shape)
    model.add_expected_counts(counts, *packed_sequences)
    assert model.log10_likelihoods(*packed_sequences) == pytest.approx(log_likelihoods)
    assert counts == pytest.approx(expected_counts, rel=1e-5)


def test_baseline_matches_sql_and_hmm_outperforms_it(spark, corpus, sample_corpus):
    scores_df = queries.language_model_scores(spark, corpus)
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), corpus, sql.UNIGRAM_SCORES
    )
    scores_pdf = scores_df.toPandas()
    assert (np.isfinite(scores_pdf.score) & (scores_pdf.score < 0)).all()
    if corpus == sample_corpus:
        assert (scores_pdf.score > scores_pdf.base_score)[
            scores_pdf.held_out
        ].mean() > 0.9


def test_tokens_beyond_broadcast_limit_fall_back_to_join(
    spark, as_if_large, sample_dir
):
    docs_df = queries.read(spark, sample_dir, "documents")
    scores_df = lm_scoring.score_documents(
        docs_df, in_fold(2, 7), 1, 1, max_broadcast_tokens=50
    )
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), sample_dir, sql.UNIGRAM_SCORES
    )
    # A single-state HMM is a unigram model, differing from the baseline only in unseen token count.
    scores_pdf = scores_df.toPandas()
    assert (
        np.ptp((scores_pdf.score - scores_pdf.base_score) / scores_pdf.n_tokens) < 1e-9
    )


def test_hmm_captures_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)
    topics = ["a b c d".split(), "w x y z".split()]
    rows = [(n, " ".join(rng.choices(topics[n % 2], k=40))) for n in range(200)]
    rows += [(-1, "a b c d w x y z"), (-2, "a w b x c y d z")]
    scores_df = lm_scoring.score_documents(
        create_documents_df(spark, rows), col("doc_id") < 0
    )
    interleaved, ordered = scores_df.where("held_out").orderBy("doc_id").collect()
    assert (
        ordered.base_score == pytest.approx(interleaved.base_score)
        and ordered.score > interleaved.score + 3
    )
