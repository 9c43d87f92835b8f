"""Test hospital cleaning and reports against hand-computed results. Patient data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.hospital import (
    audits,
    cleaning,
    comparisons,
    linkage,
    readmissions,
    reports,
    stays,
)
from tallyhouse.sources import schemas
from tests.support import assert_same_rows, create_df, collect_tuples

VISIT_SCHEMA = (
    "encounter_id string, patient_id string, encounter_class string, start_ts timestamp_ntz, "
    "stop_ts timestamp_ntz, total_claim_cost decimal(12,2), organization_id string, org_name string"
)


@pytest.fixture
def visits(spark):
    return lambda *rows: create_df(spark, rows, VISIT_SCHEMA)


def test_joins_drop_unmatched_keys_and_fan_out_on_duplicates(spark):
    def create_raw_df(table, *rows):
        return create_df(spark, rows, table.schema)

    matched = {
        "id": "e1",
        "patient": "p",
        "organization": "o",
        "payer": "y",
        "payer_coverage": "100",
    }
    encounters = create_raw_df(
        schemas.ENCOUNTERS, matched, matched, matched | {"id": "e2", "payer": "Y"}
    )
    patients = create_raw_df(schemas.PATIENTS, {"id": "p", "first_name": "A1na2"})
    cleaned_df = cleaning.clean_encounters(
        encounters,
        patients,
        create_raw_df(schemas.ORGANIZATIONS, ("o",)),
        create_raw_df(schemas.PAYERS, ("y",)),
    )
    assert (
        collect_tuples(cleaned_df.select("encounter_id", "first_name"))
        == [("e1", "Ana")] * 2
    )

    visit_ids = ["e1", "e2", "e3", None]
    raw_procedures = create_raw_df(
        schemas.PROCEDURES, *({"patient": "p", "encounter": x} for x in visit_ids)
    )
    procedures = cleaning.clean_procedures(raw_procedures, patients, encounters)
    assert sorted(row.encounter_id for row in procedures.collect()) == [
        "e1",
        "e1",
        "e2",
    ]
    assert collect_tuples(reports.covered_total(procedures)) == [(300,)]


def test_readmission_window_uses_calendar_days(visits):
    history = visits(
        ("a", "p", "x", datetime(2021, 1, 1, 0, 1), None, Decimal(1)),
        ("b", "p", "x", datetime(2021, 1, 31, 23, 58), None, Decimal(2)),
        ("c", "p", "x", datetime(2021, 1, 31, 23, 59)),
        ("d", "p", "x", datetime(2021, 3, 3)),
        ("e", "p", "x", None),
    )
    assert collect_tuples(readmissions.readmissions_by_class(history)) == [("x", 2)]
    assert collect_tuples(readmissions.readmissions_by_class(history, days=31)) == [
        ("x", 3)
    ]
    assert sorted(collect_tuples(readmissions.care_episodes(history))) == [
        ("p", 1, "a", datetime(2021, 1, 1, 0, 1), datetime(2021, 1, 31, 23, 59), 3, 3),
        ("p", 2, "d", datetime(2021, 3, 3), datetime(2021, 3, 3), 1, None),
    ]


def test_readmissions_break_timestamp_ties_by_encounter_id(visits):
    noon = datetime(2021, 1, 1, 12)
    history = visits(("b", "p", "emergency", noon), ("B", "p", "wellness", noon))
    assert collect_tuples(readmissions.readmissions_by_class(history)) == [
        ("emergency", 1)
    ]


def test_length_of_stay_truncates_to_whole_hours(visits):
    start = datetime(2021, 1, 1, 10, 50)
    stops = [start + timedelta(minutes=59), start + timedelta(hours=36), None]
    df = visits(*(("e", "p", "x", start, stop) for stop in stops))
    assert collect_tuples(reports.length_of_stay(df)) == [("x", 0.75)]


def test_coverage_ratio_and_its_inverse(spark):
    rows = [("e", "x", Decimal(amount)) for amount in (75, 25, 0)]
    schema = "encounter_id string, encounter_class string, payer_coverage decimal(12,2)"
    ratios = reports.coverage_ratio(create_df(spark, rows, schema))
    actual = [row[2:] for row in collect_tuples(ratios)]
    assert sorted(actual) == [
        (0, None, 0.0),
        (25, 400.0, 25.0),
        (75, pytest.approx(400 / 3), 75.0),
    ]


def test_records_are_linked_across_address_and_name_changes(spark):
    records = [
        ("4", "1980-01-01", "Éva1", "Lee", "1 A St"),
        ("2", "1980-01-01", " ÉVA", "LEE22", "2 B St"),
        ("3", "1980-01-01", "Éva", "Roe", "2 b st "),
        ("1", "1980-01-01", "Éva", "Roe", None),
        ("5", "1980-01-01", "éva", "Roe", None),
        ("6", "1980-01-01", "Éva", "7", ""),
        ("7", "1980-01-01", "Éva", "8", ""),
        ("8", "", "Éva", "Roe", "1 A St"),
    ]
    schema = "id string, birth_date string, first_name string, last_name string, address string"
    expected = [(x, "1", 4) for x in "1234"] + [(x, x, 1) for x in "5678"]
    assert_same_rows(
        collect_tuples(linkage.link_patients(create_df(spark, records, schema))),
        expected,
    )


def make_visit(
    encounter_id,
    start_day,
    stop_day,
    hospital="North",
    patient="p",
    visit_class="inpatient",
):
    """Build a visit row from 1-based days of 2021. All hospitals share the same org_name."""
    start, stop = (
        datetime(2020, 12, 31, 12) + timedelta(day) for day in (start_day, stop_day)
    )
    return encounter_id, patient, visit_class, start, stop, None, hospital, "General"


def test_daily_census_counts_stays_active_at_midnight(visits):
    long_stay = make_visit("long", 1, 4)
    excluded = make_visit("backward", 3, 2), make_visit(
        "check-up", 2, 2, visit_class="wellness"
    )
    df = visits(
        long_stay,
        long_stay,
        make_visit("night", 3, 4),
        make_visit("brief", 9, 9),
        *excluded
    )
    census = sorted(
        (day.day, *counts)
        for _, _, day, *counts in collect_tuples(stays.compute_daily_census(df))
    )
    assert census == [
        (1, 1, 0, 1),
        (2, 0, 0, 1),
        (3, 1, 0, 2),
        (4, 0, 2, 0),
        (9, 1, 1, 0),
    ]


def test_daily_census_separates_hospitals_with_same_name(visits):
    census = stays.compute_daily_census(
        visits(make_visit("a", 1, 1, "North"), make_visit("b", 1, 1, "South"))
    )
    assert sorted(collect_tuples(census.select("organization_id", "n_admitted"))) == [
        ("North", 1),
        ("South", 1),
    ]


def test_daily_census_distributes_very_long_stay_across_partitions(visits):
    df = visits(
        ("a", "p", "inpatient", datetime(2021, 1, 1), datetime(9999, 12, 31), None, "o")
    )
    partition_ids = stays.compute_daily_census(df).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == (date(9999, 12, 31) - date(2020, 12, 31)).days
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_readmission_is_attributed_to_discharging_hospital(visits):
    df = visits(
        make_visit("first", 1, 50, "North"),
        make_visit("back on day 30", 80, 81, "South", visit_class=" Inpatient"),
        make_visit("transferred", 81, 82, "East"),
        make_visit("check-up", 90, 90, "East", visit_class="wellness"),
        make_visit("someone else", 90, 91, "East", patient="q"),
        make_visit("back on day 31", 113, 114, "North"),
    )
    expected = [("North", 2, 1, 50.0), ("South", 1, 0, 0.0), ("East", 2, 0, 0.0)]
    assert_same_rows(
        collect_tuples(stays.count_post_discharge_readmissions(df).drop("org_name")),
        expected,
    )


def test_readmission_is_detected_after_resolving_patient_ids(spark, visits):
    df = visits(
        make_visit("a", 1, 1, patient="old"), make_visit("b", 9, 9, patient="new")
    )
    id_mapping = create_df(
        spark, [("new", "new"), ("old", "new")], "patient_id string, person_id string"
    )
    assert collect_tuples(readmissions.readmissions_by_class(df)) == []
    resolved_df = linkage.resolve_patient_ids(df, id_mapping)
    assert collect_tuples(readmissions.readmissions_by_class(resolved_df)) == [
        ("inpatient", 1)
    ]


def test_integrity_audit_counts_rows_not_keys(spark):
    def create_raw_df(table, *rows):
        return create_df(spark, rows, table.schema)

    valid = {"id": "e1", "patient": "p", "organization": "o", "payer": "y"}
    reversed_times = {
        "id": "e2",
        "start_time": "2021-01-02T00:00",
        "stop_time": "2021-01-01T00:00",
    }
    audit = audits.audit_integrity(
        create_raw_df(
            schemas.ENCOUNTERS,
            valid,
            reversed_times,
            reversed_times,
            valid | {"id": "e3", "payer": "Y"},
        ),
        create_raw_df(schemas.PATIENTS, ("p",), ("q",)),
        create_raw_df(schemas.ORGANIZATIONS, ("o",)),
        create_raw_df(schemas.PAYERS, ("y",)),
        create_raw_df(
            schemas.PROCEDURES,
            {"patient": "q", "encounter": "e1"},
            {"patient": "q", "encounter": "e2"},
            {"patient": None, "encounter": "gone"},
        ),
    )
    assert {
        name: (checked, failed) for name, checked, failed in collect_tuples(audit)
    } == {
        "encounter_patient": (4, 2),
        "encounter_organization": (4, 2),
        "encounter_payer": (4, 3),
        "encounter_stop_before_start": (4, 2),
        "procedure_patient": (3, 1),
        "procedure_encounter": (3, 1),
        "procedure_patient_mismatch": (3, 1),
    }


def test_admissions_count_distinct_visits_and_patients_per_month(visits):
    df = visits(
        make_visit("a", 20, 20),
        make_visit("a", 20, 20),
        make_visit("b", 32, 32),
        make_visit("c", 32, 32),
        make_visit("d", 40, 40, patient="q"),
        make_visit("e", 41, 41, patient="q", visit_class=None),
        ("undated", "q", "inpatient"),
    )
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    expected = [
        (january, "inpatient", 1, 1, 0, 0),
        (february, "inpatient", 3, 2, 2, 1),
        (february, None, 1, 1, 1, 1),
    ]
    assert_same_rows(collect_tuples(readmissions.admissions_over_time(df)), expected)


def test_coverage_trend_sums_only_visits_with_cost_and_coverage(spark):
    schema = (
        "encounter_id string, start_ts timestamp_ntz, payer_name string, "
        "total_claim_cost decimal(12,2), payer_coverage decimal(12,2)"
    )
    covered = ("a", datetime(2021, 5, 1), "Fund", Decimal(100), Decimal(80))
    rows = [
        covered,
        covered,
        ("b", *covered[1:4]),
        ("c", None, "Fund", Decimal(300), Decimal(0)),
    ]
    expected = [
        ("year_payer", 2021, "Fund", 2, 100, 80, 80.0),
        ("year_payer", None, "Fund", 1, 300, 0, 0.0),
        ("year", 2021, None, 2, 100, 80, 80.0),
        ("year", None, None, 1, 300, 0, 0.0),
        ("payer", None, "Fund", 3, 400, 80, 20.0),
        ("all", None, None, 3, 400, 80, 20.0),
    ]
    assert set(
        collect_tuples(
            reports.compute_cost_coverage_trend(create_df(spark, rows, schema))
        )
    ) == set(expected)


def test_null_and_negative_coverage_are_neither_covered_nor_uncovered(spark):
    rows = [
        ("x", Decimal(5)),
        ("x", Decimal(0)),
        ("x", Decimal(-1)),
        ("x", None),
        (None, None),
    ]
    procedures = create_df(
        spark, rows, "encounter_class string, payer_coverage decimal(12,2)"
    )
    expected = [("x", 4, 1, 1, 25.0), (None, 1, 0, 0, 0.0)]
    assert_same_rows(collect_tuples(reports.procedure_coverage(procedures)), expected)


def test_deduplicated_coverage_counts_each_procedure_and_visit_once(spark):
    covered = {"id": "e1", "encounter_class": "x", "payer_coverage": "100"}
    encounters = [
        covered,
        covered,
        {"id": "e2", "encounter_class": "x", "payer_coverage": "0"},
    ]
    scan = {"patient": "p", "encounter": "e1", "code": "scan"}
    procedures = [
        scan,
        scan,
        scan | {"base_cost": "1"},
        scan | {"encounter": "e2", "code": None},
    ]
    actual = comparisons.compute_deduplicated_coverage(
        create_df(
            spark,
            [*procedures, scan | {"patient": "unknown"}],
            schemas.PROCEDURES.schema,
        ),
        create_df(spark, [("p",)], schemas.PATIENTS.schema),
        create_df(spark, encounters, schemas.ENCOUNTERS.schema),
    )
    assert set(collect_tuples(actual.drop("covered_pct"))) == {
        ("all", None, 3, 2, 2, 1, 100),
        ("class", "x", 3, 2, 2, 1, 100),
        ("procedure", "scan", 2, 1, 2, 0, 100),
        ("procedure", None, 1, 1, 0, 1, None),
    }


def test_scorecard_benchmarks_hospitals_by_visit_class_and_age_group(visits):
    start = datetime(2021, 1, 1)
    df = visits(
        ("a", "1990", "Inpatient ", start, start + timedelta(1), Decimal(100), "North"),
        ("b", "1982", "inpatient", start, start + timedelta(3), Decimal(300), "South"),
        ("c", "1981", "inpatient", start, None, Decimal(900), "South"),
    ).withColumn("birth_date", col("patient_id").cast("date"))
    expected = [
        ("North", 1, 100.0, 200.0, 1.0, 2.0),
        ("South", 2, 600.0, 550.0, 3.0, 2.0),
    ]
    assert_same_rows(
        collect_tuples(comparisons.build_performance_scorecard(df).drop("org_name")),
        expected,
    )
