"""Test row-level cleaning operators. The corrupted text is synthetic."""

from datetime import date, datetime

import pytest

from tallyhouse.functions.parsing import MONTH_FIRST_TIMESTAMP_PATTERN
from tallyhouse.functions.text import without_digits
from tallyhouse.operators import cleaning
from tallyhouse.operators.columns import normalize_headers
from tallyhouse.operators.lists import explode_delimited
from tallyhouse.sales.cleaning import PRODUCT_CATEGORY_RULES
from tests.support import create_df, collect_tuples


@pytest.fixture
def texts(spark):
    return lambda *values: create_df(
        spark, [(value,) for value in values], "value string"
    )


def collect_last_column(df):
    return [row[-1] for row in df.collect()]


def test_normalize_headers_strips_bom_and_renames_columns(spark):
    headers = ["ï»¿Id", "\N{ZERO WIDTH NO-BREAK SPACE}Other", "PAY NAME"]
    df = spark.sql("SELECT 1, 2, 3").toDF(*headers)
    renamed_df = normalize_headers(df, {"id": "payer_id", "pay_name": "payer_name"})
    assert renamed_df.columns == ["payer_id", "Other", "payer_name"]


def test_drops_only_fully_blank_rows(spark):
    rows = [(None, None), ("", ""), (None, ""), (None, "0"), (" ", "")]
    assert (
        collect_tuples(
            cleaning.drop_blank_rows(create_df(spark, rows, "a string, b string"))
        )
        == rows[3:]
    )


def test_format_violations_and_drop_malformed_are_complementary(texts):
    df = texts("Order Date", "3/7/19 9:05", "13/45/19 09:05", None)
    violations_df = cleaning.format_violations(
        df, "value", MONTH_FIRST_TIMESTAMP_PATTERN
    )
    valid_df = cleaning.drop_malformed(df, "value", MONTH_FIRST_TIMESTAMP_PATTERN)
    assert collect_last_column(violations_df) == ["Order Date", "3/7/19 9:05"]
    assert collect_last_column(valid_df) == ["13/45/19 09:05", None]


def test_exclusion_filters_keep_nulls(spark, texts):
    labels_df = texts("a", "b", None)
    assert collect_last_column(cleaning.exclude_values(labels_df, "value", ["a"])) == [
        "b",
        None,
    ]
    assert collect_last_column(cleaning.exclude_values(labels_df, "value", [])) == [
        "a",
        "b",
        None,
    ]
    timestamps = [
        datetime(2020, 1, 1),
        datetime(2019, 12, 31, 23, 59),
        datetime(2021, 1, 1),
        None,
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], "time timestamp_ntz")
    assert (
        collect_last_column(cleaning.exclude_year(df, "time", 2020)) == timestamps[1:]
    )


def test_extracts_city_from_address(texts):
    df = texts("1 A St, Rome, XX 1", " nocomma", "a,", None)
    assert collect_tuples(cleaning.extract_city(df, "value")) == [
        ("Rome",),
        ("nocomma",),
        ("",),
        (None,),
    ]
    assert (
        collect_last_column(cleaning.extract_city(df, "value", trim=False))[0]
        == " Rome"
    )


def test_categorizes_products(texts):
    expected = {
        "AA BATTERIES (8-pack)": "Batteries",
        "Monitor Stand": "Stand",
        "Batteries for Monitor arm": "arm",
        "Phone batteries": "Batteries",
        "iPhone": "iPhone",
        "usb cable": "cable",
        "Laptop ": "",
        "Desk Lamp": None,
        None: None,
    }
    result_df = cleaning.categorize_products(
        texts(*expected), "value", PRODUCT_CATEGORY_RULES, into="new"
    )
    assert dict(collect_tuples(result_df)) == expected


def test_strips_ascii_digits_at_any_position(texts):
    stripped_df = cleaning.strip_digits(
        texts("Ana123", "A1b2", "Jo１ 2", None), ["value"]
    )
    assert collect_last_column(stripped_df) == ["Ana", "Ab", "Jo１ ", None]


def test_missing_dates_are_labelled(texts):
    labelled_df = cleaning.label_missing_dates(
        texts("1980-02-29", "", None, " ", "x"), ["value"]
    )
    assert labelled_df.columns == ["value", "value_label"]
    assert collect_last_column(labelled_df) == [
        "1980-02-29",
        "NOT GIVEN",
        "NOT GIVEN",
        None,
        None,
    ]


def test_repairs_currency_mojibake(texts):
    df = texts("Â£30k - Â£40k", "â‚¬50k", "€5", None)
    repaired_df = cleaning.repair_currency_text(df, "value")
    assert collect_last_column(repaired_df) == ["£30k - £40k", "£50k", "€5", None]
    assert (
        collect_last_column(cleaning.repair_currency_text(df, "value", [("â‚¬", "€")]))[
            1
        ]
        == "€50k"
    )


def test_strict_parsing_accepts_null_and_raises_on_invalid_date(texts):
    parsed_df = cleaning.parse_dates(texts("2024-02-29", None), ["value"], strict=True)
    assert collect_last_column(parsed_df) == [date(2024, 2, 29), None]
    with pytest.raises(Exception, match="Unreadable date or time: '2024-02-30'"):
        cleaning.parse_dates(texts("2024-02-30"), ["value"], strict=True).collect()


def test_preview_inserts_transformed_column_after_original(spark):
    df = create_df(spark, [("a1", "b2")], "a string, b string")
    preview_df = cleaning.preview_changes(df, {"a": without_digits})
    assert (preview_df.columns, collect_tuples(preview_df)) == (
        ["a", "a_new", "b"],
        [("a1", "a", "b2")],
    )


def test_explode_delimited_keeps_empty_and_duplicate_items(texts):
    df = texts("SQL,  SQL , R", "SQL,R", "", None, 'a"b\\, ')
    items_df = explode_delimited(df, "value", ", ", "item")
    assert collect_last_column(items_df) == [
        "SQL",
        "SQL",
        "R",
        "SQL,R",
        "",
        'a"b\\',
        "",
    ]
