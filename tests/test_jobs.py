"""Test job-market reports on hand-computed cases and check sort order. Malformed text is synthetic."""

import statistics

import pytest

from tallyhouse.jobs import cleaning, insights, queries, reports
from tallyhouse.sources.schemas import JOB_POSTINGS
from tests.support import assert_same_rows, create_df, collect_tuples


@pytest.fixture
def jobs(spark):
    """Return a factory that builds cleaned postings from per-column lists of raw values."""

    def make_postings(**columns):
        rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
        return cleaning.clean_jobs(create_df(spark, rows, JOB_POSTINGS.schema))

    return make_postings


def test_remote_share_uses_all_postings_as_denominator(jobs):
    assert collect_tuples(reports.remote_share(jobs(remote=["yes", "No", None]))) == [
        (33, 33)
    ]
    assert collect_tuples(reports.remote_share(jobs(remote=["Yes"] + ["No "] * 7))) == [
        (13, 0)
    ]
    assert collect_tuples(reports.remote_share(jobs())) == [(None, None)]


def test_top_skills_counts_duplicate_mentions(jobs):
    postings = jobs(required_skills=["SQL, SQL, R", "SQL,R", "", None])
    assert collect_tuples(reports.top_skills(postings)) == [
        ("SQL", 2),
        ("", 1),
        ("R", 1),
        ("SQL,R", 1),
    ]


def test_salary_tokens(jobs):
    postings = jobs(salary=["Â£1 - Â£2", "£2- £3"])
    tokens = reports.salary_tokens_by_location(postings).drop("job_location")
    assert dict(collect_tuples(tokens)) == {"£1": 1, "£2": 2, "£3": 1}
    assert collect_tuples(reports.salary_token_frequency(postings)) == [(None, 4 / 3)]


def test_undated_postings_are_classified_as_weekend(jobs):
    postings = jobs(
        date_posted=["2024-03-01", "2024-03-02", "soon"], applicants=["1", "2", "4"]
    )
    assert dict(collect_tuples(reports.weekend_split(postings))) == {
        "WEEKDAY": 1,
        "WEEKEND": 6,
    }
    assert dict(collect_tuples(reports.weekend_applicants(postings))) == {
        "Saturday": 2,
        None: 4,
    }


def test_pay_is_midpoint_of_single_currency_range(jobs):
    valid = {"$40k - $55K": 47_500, "£40,000-£55,001": 47_500.5, "€9": 9}
    invalid = [
        "$40k - £55k",
        "$40k -",
        "Up to $40k",
        "$20/hr",
        "40k",
        "$1234567890",
        "",
        None,
    ]
    pay_df = insights.filter_valid_pay(jobs(salary=[*valid, *invalid]))
    assert dict(collect_tuples(pay_df.select("salary", "pay"))) == valid


def test_skill_applicant_correlation_matches_pearson(jobs):
    applicants = [10, 40, 25, 5]
    postings = jobs(
        required_skills=["A, B, A", "B", "B, A", "B, ", "C"],
        applicants=[*map(str, applicants), "Over 200"],
    )
    correlation = statistics.correlation([1, 0, 1, 0], applicants)
    assert_same_rows(
        collect_tuples(insights.compute_skill_applicant_correlation(postings)),
        [("A", 2, 17.5, 22.5, correlation), ("B", 4, 20.0, None, None)],
    )


def test_competition_groups_spelling_variants(jobs):
    postings = jobs(
        company=["Café", "Café", " CAFE", None], applicants=["1", None, "8", "2"]
    )
    actual = insights.compute_competition_by(postings, "company")
    assert collect_tuples(actual) == [("Café", 3, 9, 4.5), (None, 1, 2, 2.0)]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.applicants_by_company, "applicants"),
        (queries.applicants_by_experience, "applicants"),
        (queries.competition_by_company, "applicants"),
        (queries.competition_by_experience, "applicants"),
        (queries.posting_popularity, "applicants"),
        (queries.postings_by_location, "n_postings"),
        (queries.top_skills, "demand_count"),
        (queries.skill_applicants, "demand_count"),
        (queries.salary_tokens_by_location, "salary_count"),
    ],
)
def test_rankings_sort_descending_with_nulls_last(spark, awkward_dir, query, column):
    sort_keys = [
        (row[column] is not None, row[column])
        for row in query(spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_skill_trend_matches_linear_regression_slope(jobs):
    days = [1, 2, 10, 25, 31]
    skill_lists = ["Old, All", "All, Old", "All", "New, New, All", "All, New"]
    postings = jobs(
        required_skills=skill_lists, date_posted=[f"2024-01-{day:02d}" for day in days]
    )
    slopes = {
        skill: 36500
        * statistics.linear_regression(days, [skill in x for x in skill_lists]).slope
        for skill in ("New", "All", "Old")
    }
    actual = dict(
        collect_tuples(
            insights.compute_skill_trends(postings).select("skill", "points_per_year")
        )
    )
    assert list(actual) == list(slopes) and actual == pytest.approx(slopes)


def test_pay_premium_is_computed_per_currency(jobs):
    postings = jobs(
        salary=["$50k - $70k", "$20k", "£10k"], required_skills=["R, R", None, "R"]
    )
    expected = [("$", "R", 1, 60000.0, 50.0), ("£", "R", 1, 10000.0, 0.0)]
    assert_same_rows(collect_tuples(insights.compute_pay_by_skill(postings)), expected)
