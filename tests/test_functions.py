"""Test column expressions against hand-computed values. The malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions import dates, measures, parsing, text
from tests.support import create_df, session_settings, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def check(spark, request):
    """Assert that an expression maps each key of a dict to its value."""

    def check_cases(build_expr, cases, data_type="string"):
        df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
        # Force a shuffle so Spark evaluates the expression with codegen instead of interpreting it.
        actual = (
            df.repartition(2).sort("value").select("value", build_expr(col("value")))
        )
        assert dict(collect_tuples(actual)) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def expected_null_cases(*invalid_inputs):
    return dict.fromkeys((None, "", *invalid_inputs))


def test_integer_parsing(check):
    valid = {"7": 7, " 007 ": 7, "+3": 3, "-2": -2, "2147483647": 2**31 - 1}
    invalid = expected_null_cases(
        "2147483648", "1.0", "1e3", "25 applicants", "\t4", "4\n", "５", "- 1"
    )
    check(parsing.whole_number, valid | invalid)


def test_money_parsing(check):
    valid = {"600": "600", " 1.005": "1.01", "-1.005": "-1.01", "1.0049999": "1"}
    invalid = expected_null_cases("2.", ".5", "$4", "1,50", "1e2", "9999999999.995")
    check(
        parsing.money, {raw: Decimal(value) for raw, value in valid.items()} | invalid
    )


def test_iso_date_parsing(check):
    invalid = expected_null_cases(
        "1981-02-29", "1980-2-9", "1980-02", " 1980-02-09", "0000-01-01"
    )
    check(parsing.iso_date, {"1980-02-29": date(1980, 2, 29)} | invalid)


def test_iso_timestamp_parsing(check):
    valid = {
        "2020-01-02T03:04:05Z": datetime(2020, 1, 2, 3, 4, 5),
        "2020-01-02T03:04Z": datetime(2020, 1, 2, 3, 4),
        "2018-11-04T00:30": datetime(2018, 11, 4, 0, 30),
    }
    invalid = expected_null_cases(
        "2020-01-02T24:00Z",
        "2020-01-02T03:04:60",
        "2020-01-02T03:04+01:00",
        "2020-01-02 03:04",
    )
    check(parsing.iso_time, valid | invalid)


def test_month_first_timestamp_parsing(check):
    valid = {
        "03/07/19 09:05": datetime(2019, 3, 7, 9, 5),
        "12/31/69 23:59": datetime(2069, 12, 31, 23, 59),
        "01/01/70 00:00": datetime(1970, 1, 1),
        "02/29/00 00:00": datetime(2000, 2, 29),
    }
    invalid = expected_null_cases(
        "13/45/19 09:05", "02/29/19 09:05", "03/07/19 24:00", "3/7/19 9:05"
    )
    check(parsing.month_first_time, valid | invalid)


def test_month_and_day_names_propagate_null(check):
    check(dates.month_name, {1: "January", 12: "December", None: None}, "int")
    check(dates.day_name, {1: "Sunday", 7: "Saturday", None: None}, "int")


def test_weeks_start_on_monday(check):
    monday = date(2024, 12, 30)
    check(
        dates.week_start, {monday: monday, date(2025, 1, 5): monday, None: None}, "date"
    )


def test_whole_hours_truncate_toward_zero_and_ignore_dst(check):
    start = expr("TIMESTAMP_NTZ '2018-11-03 23:30:00'")
    cases = {
        datetime(2018, 11, 4, 0, 29): 0,
        datetime(2018, 11, 4, 0, 30): 1,
        datetime(2018, 11, 3, 22, 31): 0,
        datetime(2018, 11, 3, 22, 29): -1,
        None: None,
    }
    check(lambda stop: dates.whole_hours_between(start, stop), cases, "timestamp_ntz")


def test_case_folding_is_ascii_only(check):
    cases = {
        "ski": True,
        "SKI": True,
        "S\N{KELVIN SIGN}I": False,
        "SKİ": False,
        None: None,
    }
    check(
        lambda value: text.equals_ignoring_case(value, "Ski"), cases | {"ski\n": False}
    )
    check(
        lambda value: text.lowercase_for_search(value).contains("ski"),
        cases | {"Ä SKIRT": True},
    )
    check(text.ascii_lower, {"ÉVA": "Éva"})


def test_split_distinct(check):
    cases = {"B,  A , B, , A,C": ["B", "A", "A,C"], "": [], None: None}
    check(lambda value: text.split_distinct(value, ", "), cases)


def test_rounded_percent_is_exact(spark):
    rng = random.Random(1)
    cents = [
        (1, 8),
        (-1, 8),
        (1, -800),
        (201, 20000),
        (0, -5),
        (1234499996, 10**10),
        (10**20, 3),
    ]
    cents += [
        (rng.randint(-(10**6), 10**6), rng.choice([8000, -40000, 7]))
        for _ in range(300)
    ]
    amounts = [(Decimal(part) / 100, Decimal(total) / 100) for part, total in cents]
    df = create_df(spark, amounts, "part decimal(38,2), whole decimal(38,2)")
    actual = df.select(
        "*", measures.rounded_percent(col("part"), col("whole"), places=2)
    )
    for part, total, percentage in collect_tuples(actual):
        basis_points = 10_000 * Fraction(part) / Fraction(total)
        rounded = math.floor(abs(basis_points) + Fraction(1, 2))
        assert percentage == math.copysign(rounded, basis_points) / 100


def test_division_by_zero_returns_null(check):
    check(
        lambda total: measures.rounded_percent(lit(1), total, 0),
        {0: None, 8: 13.0},
        "int",
    )
    check(lambda total: measures.percent(lit(1), total), {0: None, 8: 12.5}, "int")
