"""Tests for sales cleaning, reports and sort order, with hand-computed expected results.

All orders and addresses are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.functions.dates import DAY_NAMES, MONTH_NAMES
from tallyhouse.sales import audits, cleaning, customers, insights, queries, reports
from tallyhouse.sources.schemas import SALES_EXTRACTS
from tallyhouse.sources.scratch import materialize
from tests.support import create_df, collect_tuples

CLEAN_SCHEMA = (
    "order_id bigint, product string, quantity int, price_each decimal(12,2), "
    "order_ts timestamp_ntz, city string"
)


@pytest.fixture
def sales(spark):
    defaults = {
        "order_id": 1,
        "product": "TV",
        "quantity": 1,
        "price_each": Decimal(10),
        "city": "A",
    }
    return lambda *lines: create_df(
        spark, [defaults | line for line in lines], CLEAN_SCHEMA
    )


@pytest.fixture(scope="module")
def awkward_sales(spark, awkward_dir):
    return materialize(queries.clean_lines(spark, awkward_dir))


def make_order_line(hour, minute, **overrides):
    return {"order_ts": datetime(2019, 3, 4, hour, minute), **overrides}


def test_lines_identical_only_after_cleaning_are_not_deduplicated(spark):
    common_fields = ("2", "1.5", "03/07/19 09:05", "1 A St, Rome, XX 1")
    extracts = [
        ("1", "USB Cable", *common_fields, "2019-03"),
        ("1", "USB Cable", *common_fields, "2019-04"),
        ("1", "Audio Cable", *common_fields, "2019-03"),
        ("2", "USB Cable", "1", "1", "01/28/19 14:15", "", "2019-01"),
    ]
    clean_df = cleaning.clean_sales(create_df(spark, extracts, SALES_EXTRACTS.schema))
    assert clean_df.dtypes == create_df(spark, [], CLEAN_SCHEMA).dtypes
    expected_line = (1, "Cable", 2, Decimal("1.5"), datetime(2019, 3, 7, 9, 5), "Rome")
    assert collect_tuples(clean_df) == [expected_line, expected_line]


def test_evening_and_morning_ranges_include_end_hour(sales):
    evening_df = sales(
        make_order_line(16, 59),
        make_order_line(17, 0),
        make_order_line(21, 59, quantity=None),
        make_order_line(22, 0),
    )
    assert sorted(collect_tuples(reports.evening_by_city(evening_df))) == [
        ("A", 17, 1),
        ("A", 21, 0),
    ]
    morning_df = sales(
        make_order_line(7, 59),
        make_order_line(8, 0, quantity=2),
        make_order_line(12, 59, quantity=5),
        make_order_line(13, 0),
    )
    assert collect_tuples(reports.morning_avg_quantity(morning_df)) == [(3.5,)]


def test_co_purchases_are_counted_per_line_pair(sales):
    order_df = sales(
        {"product": "Cable"}, {"product": "cable"}, *[{"product": "Batteries"}] * 3
    )
    assert collect_tuples(reports.top_companion(order_df)) == [
        ("Cable", "Batteries", 6)
    ]


def test_null_timestamps_count_as_weekday_sales(sales):
    sales_df = sales({}, {"order_ts": datetime(2019, 3, 3), "quantity": 2})
    assert collect_tuples(reports.weekend_split(sales_df)) == [
        ("Weekday", 10),
        ("Weekend", 20),
    ]


def test_shares_are_null_when_net_revenue_is_zero(sales):
    sales_df = sales({}, {"product": "Cable", "city": "B", "quantity": -1})
    assert {row.revenue_pct for row in reports.product_share(sales_df).collect()} == {
        None
    }
    assert collect_tuples(reports.top_city_share(sales_df)) == [
        ("A", None),
        ("B", None),
    ]


def test_tie_breaking_for_months_and_revenue_drivers(sales):
    days = [datetime(2019, 3, 1), datetime(2019, 4, 1)]
    sales_df = sales(
        *({"order_ts": day, "city": city} for day in days for city in ("A", None))
    )
    assert collect_tuples(reports.best_month(sales_df)) == [("April", 20)]
    assert sorted(collect_tuples(insights.month_drivers(sales_df))) == [
        (extreme, *revenue_driver)
        for extreme in ("best", "worst")
        for revenue_driver in [("city", 3, 20, None, 10), ("product", 3, 20, "TV", 20)]
    ]


def test_constant_price_has_zero_variance_and_null_correlation(sales):
    sales_df = sales(
        *({"price_each": Decimal("0.1"), "quantity": n} for n in range(99))
    )
    stats_df = insights.price_quantity_stats(sales_df.repartition(7)).drop(
        "is_total", "product"
    )
    assert collect_tuples(stats_df) == [(99, 49.0, 0.0, None)] * 2


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (reports.order_totals, "revenue", True),
        (reports.order_totals_max_quantity, "revenue", True),
        (reports.product_share, "revenue_pct", True),
        (reports.top_city_share, "revenue_pct", True),
        (reports.by_hour, "order_hour", True),
        (reports.lines_by_month, "n_lines", True),
        (insights.orders_by_product, "n_orders", True),
        (reports.by_day_of_month, "day_of_month", False),
        (reports.month_product_city, "revenue", False),
    ],
)
def test_reports_are_sorted_with_null_lowest(awkward_sales, report, column, descending):
    sort_keys = [
        (row[column] is not None, row[column])
        for row in report(awkward_sales).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_days_and_months_are_in_calendar_order(awkward_sales):
    assert [row[0] for row in reports.by_weekday(awkward_sales).collect()] == [
        None,
        *DAY_NAMES,
    ]
    assert [row[0] for row in reports.by_month(awkward_sales).collect()] == [
        None,
        *MONTH_NAMES,
    ]


def test_padding_and_case_variants_are_near_duplicates(spark):
    common_fields = ("2", "1.25", "03/07/19 09:05", None, "2019-03")
    names = ["USB Cable", "USB Cable", " usb cable", "USB Cable ", "USB  Cable"]
    extracts_df = create_df(
        spark, [("1", name, *common_fields) for name in names], SALES_EXTRACTS.schema
    )
    audit_df = audits.near_duplicates(cleaning.merge_lines(extracts_df))
    assert collect_tuples(audit_df.select("product", "n_forms", "surplus_revenue")) == [
        ("usb cable", 3, 5)
    ]


def test_late_arrivals_use_first_occurrence_of_each_line(spark):
    arrivals = [("1", "2019-12"), ("1", "2020-01"), ("2", "2020-02"), ("3", "by hand")]
    lines = [
        (order_id, "TV", "1", "10", "12/31/19 23:59", None, month)
        for order_id, month in arrivals
    ]
    audit_df = audits.late_arrivals(create_df(spark, lines, SALES_EXTRACTS.schema))
    assert collect_tuples(audit_df) == [
        (date(2019, 12, 1), months_late, 1, 10) for months_late in (None, 0, 2)
    ]


def test_missing_and_unparseable_values_are_counted_separately(spark):
    prices = [{"price_each": text} for text in [None, "", "$4", " ", "4.5"]]
    failures_df = audits.conversion_losses(
        create_df(spark, prices, SALES_EXTRACTS.schema)
    )
    assert ("price_each", 5, 2, 2, " ") in collect_tuples(failures_df)


def test_buyer_cohort_is_month_of_first_order(spark):
    orders = [("a", 1), ("a", 1), ("b", 1), ("a", 3), ("c", 3), ("", 3), (None, 1)]
    lines = [(address, datetime(2019, month, 15)) for address, month in orders]
    typed_df = create_df(
        spark, lines, "purchase_address string, order_ts timestamp_ntz"
    )
    january = date(2019, 1, 1)
    march = date(2019, 3, 1)
    assert collect_tuples(customers.cohort_retention(typed_df)) == [
        (january, 0, 2, 100),
        (january, 2, 1, 50),
        (march, 0, 1, 100),
    ]


def test_near_duplicates_exclude_variants_dropped_by_cleaning(spark):
    line = ("1", "TV", "1", "100", "03/07/19 09:05", "1 A St")
    padded_date = (*line[:4], " 03/07/19 09:05", line[5])
    padded_name = ("1", "tv ", *line[2:])

    def audit_near_duplicates(*lines):
        merged_df = cleaning.merge_lines(create_df(spark, lines, SALES_EXTRACTS.schema))
        return collect_tuples(
            audits.near_duplicates(merged_df).select("n_forms", "surplus_revenue")
        )

    assert audit_near_duplicates(line, padded_date) == []
    assert audit_near_duplicates(line, padded_date, padded_name) == [(2, 100)]


def test_city_profile_counts_orders_and_picks_earliest_peak_hour(sales):
    sales_df = sales(
        make_order_line(9, 0, order_id=1),
        make_order_line(9, 30, order_id=1, product="Cable", quantity=2),
        make_order_line(18, 0, order_id=2, product=None, price_each=None),
        {"order_id": 3, "quantity": 3},
        make_order_line(18, 0, order_id=None),
        {"order_id": 4, "city": None, "quantity": None},
    )
    assert set(collect_tuples(insights.city_profile(sales_df))) == {
        ("A", 3, 20.0, 30.0, 1, 9, 2),
        (None, 1, None, None, 0, None, 1),
    }


def test_underperforming_products_are_strictly_below_both_medians(sales):
    product_sales = {
        "weak": (1, 1),
        "dear": (1, 90),
        "tied": (4, 1),
        "big": (9, 9),
        "usual": (4, 5),
    }
    lines = [
        {"product": product, "quantity": quantity, "price_each": Decimal(price)}
        for product, (quantity, price) in product_sales.items()
    ]
    lines_with_nulls = [
        {"product": None, "quantity": 0},
        {"product": "unpriced", "price_each": None},
    ]
    assert collect_tuples(
        insights.underperforming_products(sales(*lines, *lines_with_nulls))
    ) == [("weak", 1, 1, 4.0, 20.0)]


def test_buyers_are_identified_by_exact_address(sales):
    def make_order(order_id, address, month, **overrides):
        return {
            "order_id": order_id,
            "city": address,
            "order_ts": datetime(2019, month, 1),
            **overrides,
        }

    typed_df = sales(
        make_order(1, "a", 1),
        make_order(1, "a", 1),
        make_order(2, "a", 3),
        make_order(3, "A", 3, price_each=None),
        make_order(4, "", 3),
        make_order(5, None, 1),
        make_order(None, "b", 3),
        make_order(None, "b", 1, order_ts=datetime(1970, 1, 1)),
    ).withColumnRenamed("city", "purchase_address")
    assert collect_tuples(customers.buyer_value(typed_df)) == [(2, 1, 15.0, 10.0)]
    assert collect_tuples(customers.monthly_buyers(typed_df)) == [
        (date(2019, 1, 1), 1, 1, 0),
        (date(2019, 3, 1), 3, 2, 1),
    ]
