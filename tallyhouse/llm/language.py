"""Identify the language of web pages by combining evidence from the text, markup and URL.

    P(language | page)  is proportional to
        P(text | language) * P(declared language | language) * P(language | host)

The prior is smoothed hierarchically: host toward domain, domain toward domain suffix, and suffix
toward the whole corpus. These distributions and the reliability of declared languages are estimated
from the text-only predictions for all pages, excluding each page's own prediction (leave-one-out).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    regexp_extract,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import extract_host
from tallyhouse.llm.markup import parse
from tallyhouse.llm.tasks import apply_arrow_udf, store, sum_over_slices
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.joins import skew_join

UNDETERMINED = "und"

NGRAM_WIDTHS = (2, 4)
FEATURE_BITS = 16

# Limits the size of the broadcast text model, which takes 0.5 MB per language.
MAX_LANGUAGES = 250

# Each character appears in this many n-grams, so log-likelihoods are divided by it to compensate.
TEXT_TEMPERATURE = sum(NGRAM_WIDTHS)

# Fraction of a language's n-grams assumed to be foreign, such as names and quotations.
FOREIGN_SHARE = 0.02

# Weight of the parent level as a pseudo-count of pages, and prior accuracy of declared languages.
PRIOR_PAGES = 10.0
PRIOR_DECLARATION_ACCURACY = 0.9

# Second-level labels under which country-code TLDs register domains, as in co.uk.
SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_SUFFIX_PATTERN = rf"(?:(?:{'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[^.]+)$"
_DOMAIN_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed character n-grams.

    `log_chances[language, n-gram]` holds the log-probabilities.
    """

    languages: Sequence[str]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: Texts) -> np.ndarray:
        """Return temperature-scaled log-likelihoods with shape (texts, languages)."""
        total = np.zeros((len(self.languages), len(texts)))
        for features, offsets in texts.character_ngrams(NGRAM_WIDTHS, FEATURE_BITS):
            total += [
                arrays.row_sums(log_probs[features], offsets)
                for log_probs in self.log_chances
            ]
        return total.T / TEXT_TEMPERATURE


def fit_text_model(examples: DataFrame) -> TextModel:
    """Fit the model on n-gram counts from all rows with a non-empty `lang` and `text`.

    If there are no such rows, the model's only language is "und".
    """
    labeled = examples.select("lang", "text").filter(
        (col("lang") != "") & (col("text") != "")
    )
    languages = sorted(
        row.lang for row in labeled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels")
    if not languages:
        return TextModel([UNDETERMINED], np.zeros((1, 1 << FEATURE_BITS)))

    def count_ngrams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        row_starts = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy() << FEATURE_BITS
        )
        texts = Texts.of(batch["text"])
        for features, offsets in texts.character_ngrams(NGRAM_WIDTHS, FEATURE_BITS):
            np.add.at(
                acc.ravel(), features + np.repeat(row_starts, np.diff(offsets)), 1.0
            )

    counts = sum_over_slices(labeled, count_ngrams, (len(languages), 1 << FEATURE_BITS))
    ngram_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = ngram_probs.mean(axis=0) + 2.0**-FEATURE_BITS
    return TextModel(languages, np.log(ngram_probs + FOREIGN_SHARE * background_probs))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return `page_id`, `url`, the most likely `lang` and its `confidence` for each input row.

    `text_lang` is the text-only prediction and `declared_lang` is the language declared in the
    markup; each is null if unavailable. Missing evidence is ignored: a page with null `html` is
    classified by its URL, and if `url` is also null it gets the most common language in the corpus.
    Declared languages unknown to the model are ignored. Ties are broken alphabetically.
    """
    n_languages = len(model.languages)
    host = extract_host(col("url")).alias("host")
    evidence = store(
        pages.select(
            "page_id", "url", host, _extract_page_evidence(pages, model).alias("read")
        )
    )
    evidence = evidence.select("page_id", "url", "host", "read.*")

    position = array_position(lit(list(model.languages)), col("declared_lang"))
    declared_index = coalesce(position, lit(0))
    evidence = evidence.withColumn("declared", declared_index)
    votes_by_declaration = np.zeros((1 + n_languages, n_languages))
    for row in _sum_votes(evidence, "declared", "votes", n_languages).collect():
        votes_by_declaration[row.declared] = row.declared_votes

    with_domain_votes = skew_join(
        evidence,
        _aggregate_votes_by_domain_level(evidence, n_languages),
        ["host"],
        "left",
    )
    predictions = with_domain_votes.withColumn(
        "fused", _compute_posterior(model.languages, votes_by_declaration)
    )
    return predictions.select("page_id", "url", "fused.*", "text_lang", "declared_lang")


def _extract_page_evidence(pages: DataFrame, model: TextModel) -> Column:
    """Extract each page's declared language, text-only prediction, log-likelihoods and votes.

    `votes` is the softmax of the log-likelihoods, or all zeros if the page has no text.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_evidence(column: pa.Array) -> pa.Array:
        parsed = [parse(html) for html in Texts.of(column).strings()]
        texts = Texts.joining(page.visible_text().encode() for page in parsed)
        has_text = np.diff(texts.offsets) > 0
        log_likelihoods = broadcast_model.value.log_likelihoods(texts)
        best_index = pa.array(log_likelihoods.argmax(axis=1), mask=~has_text)
        return arrays.to_structs(
            declared_lang=pa.array(
                [page.language or None for page in parsed], pa.string()
            ),
            text_lang=pa.array(broadcast_model.value.languages).take(best_index),
            likelihoods=pa.array(list(log_likelihoods)),
            votes=pa.array(list(_softmax(log_likelihoods) * has_text[:, None])),
        )

    language_fields = "declared_lang string, text_lang string"
    return apply_arrow_udf(
        extract_evidence,
        f"{language_fields}, likelihoods array<double>, votes array<double>",
        "html",
    )


def _sum_votes(df: DataFrame, key: str, votes_col: str, n_languages: int) -> DataFrame:
    sums = array(*(F.sum(col(votes_col)[language]) for language in range(n_languages)))
    return df.groupBy(key).agg(sums.alias(f"{key}_votes"))


def _aggregate_votes_by_domain_level(
    evidence: DataFrame, n_languages: int
) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    hosts = _sum_votes(
        evidence.filter(col("host").isNotNull()), "host", "votes", n_languages
    )
    levels = {
        "domain": regexp_extract(
            "host", rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX_PATTERN})", 1
        ),
        "suffix": regexp_extract("host", rf"(?:^|\.)({_SUFFIX_PATTERN})", 1),
    }
    joined = hosts = store(hosts.withColumns(levels))
    for level in levels:
        totals = store(_sum_votes(hosts, level, "host_votes", n_languages))
        joined = skew_join(joined, totals, [level], keys_from=hosts)
    return store(joined.drop(*levels))


def _compute_posterior(
    languages: Sequence[str], votes_by_declaration: np.ndarray
) -> Column:
    """Compute the most likely language and its posterior probability.

    Row 0 of `votes_by_declaration` holds the votes of pages with no recognized declared language.
    """
    n_languages = len(languages)
    corpus_votes = votes_by_declaration.sum(axis=0)
    declaration_totals = votes_by_declaration[1:].sum(axis=0)
    declaration_prior = PRIOR_DECLARATION_ACCURACY * np.eye(
        1 + n_languages, n_languages, -1
    )
    declaration_prior += (1 - PRIOR_DECLARATION_ACCURACY) / n_languages

    def predict_language(*columns: pa.Array) -> pa.Array:
        log_likelihoods, page_votes, *level_votes = (
            column.fill_null([0.0] * n_languages)
            .flatten()
            .to_numpy()
            .reshape(-1, n_languages)
            for column in columns[:-1]
        )
        prior = 1 / n_languages
        for votes in (corpus_votes, *level_votes):
            other_votes = np.maximum(votes - page_votes, 0)
            prior = _smooth_counts(
                other_votes, other_votes.sum(axis=1, keepdims=True), prior
            )
        declared_index = columns[-1].to_numpy()
        same_declaration_votes = votes_by_declaration[declared_index] - page_votes
        declaration_probs = _smooth_counts(
            same_declaration_votes,
            declaration_totals - page_votes,
            declaration_prior[declared_index],
        )
        declaration_probs[declared_index == 0] = 1
        posterior = _softmax(
            log_likelihoods + np.log(prior) + np.log(declaration_probs)
        )
        predicted_lang = pa.array(languages).take(posterior.argmax(axis=1))
        return arrays.to_structs(lang=predicted_lang, confidence=posterior.max(axis=1))

    level_vote_cols = [f"{level}_votes" for level in _DOMAIN_LEVELS]
    schema = "lang string, confidence double"
    return apply_arrow_udf(
        predict_language, schema, "likelihoods", "votes", *level_vote_cols, "declared"
    )


def _smooth_counts(
    counts: np.ndarray, total: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    return (counts + PRIOR_PAGES * prior) / (total + PRIOR_PAGES)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
