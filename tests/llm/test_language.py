"""Tests for language identification. All sites are synthetic."""

import re

import numpy as np
import pytest

from tallyhouse.llm import language, queries
from tests.llm.support import PAGES, read_sample_rows
from tests.support import create_df, collect_tuples

ENGLISH = "the weather is with them today"
GERMAN = "das wetter ist nicht schön heute"


@pytest.fixture(scope="module")
def identified(spark):
    """Return predictions for named pages with little or no text; other pages supply the priors."""
    training_rows = [("en", ENGLISH), ("de", GERMAN), (None, "x")]
    model = language.fit_text_model(
        create_df(spark, training_rows, "lang string, text string")
    )
    background_pages = [
        (f"http://s{n}.example.com", f"<html lang=en>{ENGLISH}") for n in range(200)
    ]
    background_pages += [
        (f"http://s{n}.co.at", f"<html lang=de-AT>{GERMAN}") for n in range(30)
    ]
    background_pages += [("http://www.haus.com", GERMAN)] * 60 + [
        ("http://en.haus.com", ENGLISH)
    ] * 20
    pages_by_case = {
        "nothing": (None, None),
        "suffix": ("http://new.co.at", ""),
        "domain": ("http://new.haus.com", ""),
        "host": ("http://en.haus.com", ""),
        "declared": ("http://new.org", "<html LANG='DE'>"),
        "unknown declaration": ("http://new.org", "<html lang=fi>"),
        "text": (
            "http://en.haus.com",
            f"<html lang=en><nav>{ENGLISH * 9}</nav>{GERMAN}",
        ),
    }
    rows = [
        (n, *page)
        for n, page in enumerate([*pages_by_case.values(), *background_pages])
    ]
    predictions_df = language.identify_languages(create_df(spark, rows, PAGES), model)
    return dict(zip(pages_by_case, sorted(predictions_df.collect())))


@pytest.mark.parametrize(
    ("deciding", "expected"),
    [
        ("nothing", "en"),
        ("suffix", "de"),
        ("domain", "de"),
        ("host", "en"),
        ("declared", "de"),
        ("text", "de"),
    ],
)
def test_each_signal_can_determine_language(identified, deciding, expected):
    assert identified[deciding].lang == expected


def test_falls_back_to_smoothed_corpus_prior_without_signals(identified):
    expected_prior = pytest.approx((220 + 5) / (311 + 10), abs=1e-6)
    assert (
        identified["nothing"].confidence == expected_prior
        and identified["nothing"].text_lang is None
    )
    assert identified["unknown declaration"].confidence == expected_prior


def test_identifies_sample_page_languages_without_lang_attribute(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "html")
    expected_langs = {
        page_id: re.search('lang="(..)"', html)[1] for page_id, html in pages
    }
    unlabeled_df = create_df(
        spark, [(n, None, re.sub('lang=".."', "", html)) for n, html in pages], PAGES
    )
    training_df = queries.read(
        spark, sample_dir.replace("sf0.01", "sf0.001"), "documents"
    )
    predictions_df = language.identify_languages(
        unlabeled_df, language.fit_text_model(training_df)
    )
    assert (
        np.mean(
            [
                row.lang == expected_langs[row.page_id]
                for row in predictions_df.collect()
            ]
        )
        > 0.95
    )


def test_assigns_language_to_every_page(spark, corpus):
    predictions = collect_tuples(
        queries.page_languages(spark, corpus).select("lang", "confidence")
    )
    assert len(predictions) == len(read_sample_rows(corpus, "pages", "page_id"))
    assert all(lang and 0 < confidence <= 1 for lang, confidence in predictions)


def test_language_is_undetermined_without_training_examples(spark):
    model = language.fit_text_model(
        create_df(spark, [("en", None)], "lang string, text string")
    )
    [page] = language.identify_languages(
        create_df(spark, [(1, None, ENGLISH)], PAGES), model
    ).collect()
    assert page.lang == "und"
