"""Test label standardization against a brute-force Python reference implementation."""

import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from tallyhouse.jobs import queries, sql
from tallyhouse.jobs.cleaning import LABEL_COLUMNS
from tallyhouse.operators import labels
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    run_sql,
    collect_tuples,
)


def normalize_label(label):
    decomposed = unicodedata.normalize("NFD", label.strip(" "))
    return "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F).lower()


def spellings(values):
    """Return (spelling, standard spelling, count, number of variants) tuples."""
    counts = Counter(x for x in values if x and x.strip(" "))
    variants = defaultdict(list)
    for spelling in sorted(counts, key=lambda x: (-counts[x], x)):
        variants[normalize_label(spelling)].append(spelling)
    return [
        (x, group[0], counts[x], len(group))
        for group in variants.values()
        for x in group
    ]


def reference_standardized_labels(values):
    spelling_map = dict(row[:2] for row in spellings(values))
    return [spelling_map.get(value, value) for value in values]


def test_standardization_ignores_case_accents_and_surrounding_spaces_per_column(
    spark, as_if_large
):
    values = [
        "Café",
        "Café",
        "cafe",
        " CAFE ",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "Ca fe",
        "cafe\t",
    ]
    values += ["İs", "is", "Straße", "STRASSE", "ΟΔΟΣ", "οδός", "Ø", "o", "", "  "] + [
        None
    ] * 50
    df = create_df(spark, [(value, "cafe") for value in values], "a string, b string")
    expected = [("a", *row) for row in spellings(values)] + [
        ("b", "cafe", "cafe", len(values), 1)
    ]
    assert ("a", " CAFE ", "Café", 1, 4) in expected
    assert_same_rows(
        collect_tuples(labels.build_spelling_map(df, ["a", "b"])), expected
    )
    standardized_df = labels.apply_standard_spellings(df, ["a", "b"])
    assert collect_multiset(standardized_df) == Counter(
        (value, "cafe") for value in reference_standardized_labels(values)
    )


def test_standardized_posting_labels_match_reference(spark, data_dir):
    expected = []
    for column in LABEL_COLUMNS:
        _, rows = run_sql(data_dir, f"SELECT {column} FROM job_postings")
        expected += [(column, *row) for row in spellings(value for (value,) in rows)]
    assert_same_rows(
        collect_tuples(queries.standardize_labels(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.competition_by_company, "company"),
        (queries.competition_by_experience, "experience_level"),
    ],
)
def test_competition_matches_reference(spark, data_dir, query, column):
    _, rows = run_sql(
        data_dir, f"SELECT {column}, applicants FROM ({sql.CLEAN_POSTINGS})"
    )
    groups, expected = defaultdict(list), []
    for label, (_, applicants) in zip(
        reference_standardized_labels([row[0] for row in rows]), rows
    ):
        groups[label].append(applicants)
    for label, counts in groups.items():
        non_null = [count for count in counts if count is not None]
        aggregates = (
            (sum(non_null), statistics.fmean(non_null)) if non_null else (None, None)
        )
        expected.append((label, len(counts), *aggregates))
    assert_same_rows(collect_tuples(query(spark, data_dir)), expected)
