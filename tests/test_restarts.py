"""Tests for pipeline idempotency, failure recovery and input validation."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.errors import ColumnMismatchError, UnreadableValueError
from tallyhouse.hospital import deliveries
from tallyhouse.hospital import queries as hospital_queries
from tallyhouse.hospital import sql as hospital_sql
from tallyhouse.jobs import queries as jobs_queries
from tallyhouse.jobs import sql as jobs_sql
from tallyhouse.plans import hospital, jobs, restatement, sales, sales_loads
from tallyhouse.plans import sql as plans_sql
from tallyhouse.plans.refresh import CLEAN_TABLES, refresh_domains
from tallyhouse.sales import queries as sales_queries
from tallyhouse.sales import sql as sales_sql
from tallyhouse.sources import schemas
from tallyhouse.sources.keyed_tables import read_table
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table
from tests.awkward_data import rows_of
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    stopped_before_publishing,
    collect_tuples,
    write_raw_table,
    write_parquet,
)


@pytest.fixture
def inputs(awkward_dir, tmp_path):
    """Copy the edge-case tables to a directory that the test can modify."""
    return str(shutil.copytree(awkward_dir, tmp_path / "inputs"))


@pytest.fixture
def stored(spark, output_dir):
    return lambda name: Table(spark, f"{output_dir}/{name}")


@pytest.mark.parametrize(
    ("plan", "tables"),
    [
        (
            sales.store_clean,
            {
                "sales/sales_merged": sales_sql.MERGED_LINES,
                "sales/sales_merged_staged": sales_sql.MERGED_LINES,
                "sales/sales_staged_duplicates": f"{sales_sql.DUPLICATE_AUDIT} AND false",
                "sales/sales_date_format_violations": sales_sql.DATE_FORMAT_VIOLATIONS,
                "sales/sales_clean": sales_sql.CLEAN_LINES,
            },
        ),
        (sales.store_merged, {"sales/sales_merged_staged": sales_sql.MERGED_LINES}),
        (
            hospital.run_reports,
            {
                "hospital/hospital_duplicate_audit": hospital_sql.DUPLICATE_AUDIT,
                "hospital/hospital_clean_encounters": hospital_sql.CLEAN_VISITS,
                "hospital/hospital_clean_procedures": hospital_sql.CLEAN_PROCEDURES,
                "hospital/reports/hospital_class_summary": hospital_sql.CLASS_SUMMARY,
            },
        ),
        (
            jobs.run_reports,
            {
                "jobs/jobs_unreadable_dates": jobs_sql.UNREADABLE_DATES,
                "jobs/jobs_duplicate_audit": jobs_sql.DUPLICATE_AUDIT,
                "jobs/jobs_clean": jobs_sql.CLEAN_POSTINGS,
                "jobs/reports/jobs_top_skills": jobs_sql.TOP_SKILLS,
            },
        ),
    ],
    ids=["sales", "merge", "hospital", "jobs"],
)
def test_rerun_is_idempotent(spark, inputs, output_dir, stored, plan, tables):
    source_bytes = {path: path.read_bytes() for path in Path(inputs).iterdir()}
    assert collect_multiset(plan(spark, inputs, output_dir)) == collect_multiset(
        plan(spark, inputs, output_dir)
    )
    for name, statement in tables.items():
        assert_matches_sql(stored(name).read(), inputs, statement)
    assert source_bytes == {path: path.read_bytes() for path in Path(inputs).iterdir()}


def test_refresh_rebuilds_only_incomplete_or_stale_tables(
    spark, inputs, output_dir, stored
):
    def get_versions():
        return [
            stored(f"{table.domain}/{table.name}").current().number
            for table in CLEAN_TABLES
        ]

    with stopped_before_publishing("hospital_duplicate_audit"):
        refresh_domains(spark, inputs, output_dir)
    assert get_versions() == [1, 0, 1, 1]
    summary_df = refresh_domains(spark, inputs, output_dir)
    assert_matches_sql(summary_df, inputs, plans_sql.REFRESH_SUMMARY)
    assert get_versions() == [1, 1, 1, 1]

    write_raw_table(inputs, schemas.PAYERS, rows_of(schemas.PAYERS)[:1])
    summary_df = refresh_domains(spark, inputs, output_dir)
    assert_matches_sql(summary_df, inputs, plans_sql.REFRESH_SUMMARY)
    assert get_versions() == [1, 2, 1, 1]
    assert refresh_domains(spark, inputs, output_dir, ["jobs"], force=True).count() == 1
    assert get_versions() == [1, 2, 1, 2]


def test_refresh_validates_all_inputs_before_writing(spark, inputs, output_dir):
    write_raw_table(inputs, schemas.RawTable("job_postings", ("job_title",)), [])
    with pytest.raises(ColumnMismatchError, match="job_postings"):
        refresh_domains(spark, inputs, output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("missing", [None, "product"])
def test_every_extract_must_have_all_columns(spark, tmp_path, output_dir, missing):
    for month, omitted_column in {
        "2019-01": None,
        "2019 02": missing,
        "2019-03": None,
    }.items():
        columns = tuple(
            name for name in schemas.SALES_LINE_COLUMNS if name != omitted_column
        )
        path = (
            tmp_path / "sales_extracts.parquet" / f"extract_month={month}" / "0.parquet"
        )
        write_parquet(path, schemas.RawTable("extract", columns), [(month,)])
    if missing:
        with pytest.raises(ColumnMismatchError, match="2019 02"):
            sales.store_merged(spark, tmp_path, output_dir)
    else:
        assert sales.store_merged(spark, tmp_path, output_dir).count() == 3


@pytest.mark.parametrize(
    ("plan", "table", "missing"),
    [
        (sales.store_merged, schemas.SALES_EXTRACTS, "price_each"),
        (refresh_domains, schemas.JOB_POSTINGS, "company"),
        (hospital.ingest_deliveries, schemas.ENCOUNTER_FILES, "file_id"),
        (hospital.ingest_deliveries, schemas.ENCOUNTER_FILES, "received_at"),
    ],
)
def test_every_file_must_have_all_columns(
    spark, inputs, output_dir, plan, table, missing
):
    table_path = Path(inputs) / f"{table.name}.parquet"
    table_path.unlink()
    partial_table = replace(
        table, columns=tuple(name for name in table.columns if name != missing)
    )
    write_parquet(table_path / "first.parquet", table, rows_of(table))
    write_parquet(
        table_path / "second.parquet", partial_table, [{"extract_month": "2019-01"}]
    )
    with pytest.raises(ColumnMismatchError, match="second.parquet"):
        plan(spark, inputs, output_dir)
    assert not Path(output_dir).exists()


def test_failed_extract_preserves_earlier_loads(spark, inputs, stored):
    error_expr = raise_error(lit("bad extract"))
    product = when(col("extract_month") == "2019-03", error_expr).otherwise(
        col("product")
    )
    extracts_df = read_raw(spark, inputs, schemas.SALES_EXTRACTS).withColumn(
        "product", product
    )
    with pytest.raises(Exception, match="bad extract"):
        sales_loads.load_extracts(stored("loaded"), extracts_df)
    log_df = sales_loads.read_load_log(stored("loaded"))
    assert sorted(row.extract_month for row in log_df.collect()) == [
        "2019-01",
        "2019-02",
    ]


def test_incremental_load_resumes_at_first_uncommitted_extract(
    spark, inputs, output_dir, stored
):
    table = stored(f"sales/{sales_loads.LOADED}")
    with stopped_before_publishing(sales_loads.LOADED, version=4):
        sales_loads.load_incrementally(spark, inputs, output_dir)
    committed_rows = {
        row[:-1] for row in rows_of(schemas.SALES_EXTRACTS) if row[-1] <= "2019-02"
    }
    assert collect_multiset(table.read()) == dict.fromkeys(committed_rows, 1)

    for _ in range(2):
        log_df = sales_loads.load_incrementally(spark, inputs, output_dir)
        assert_matches_sql(log_df, inputs, sales_sql.LOAD_LOG)
        assert_matches_sql(table.read(), inputs, sales_sql.MERGED_LINES)
        assert table.current().number == 5


@pytest.mark.parametrize(("kind", "extracts_per_pass"), [("awkward", 1), ("sample", 5)])
def test_load_result_is_independent_of_batch_size(
    spark, request, stored, kind, extracts_per_pass
):
    data_dir = request.getfixturevalue(f"{kind}_dir")
    table = stored("loaded")
    extracts_df = read_raw(spark, data_dir, schemas.SALES_EXTRACTS)
    log_df = sales_loads.load_extracts(table, extracts_df, extracts_per_pass)
    assert_matches_sql(log_df, data_dir, sales_sql.LOAD_LOG)
    assert_matches_sql(table.read(), data_dir, sales_sql.MERGED_LINES)


def test_extract_with_only_duplicates_is_logged(spark, inputs, output_dir):
    line = ("1", "TV", "1", "5", "01/02/19 10:00", None)
    write_raw_table(
        inputs, schemas.SALES_EXTRACTS, [(*line, ""), (*line, "a/b"), (*line, "a/b")]
    )
    log_df = sales_loads.load_incrementally(spark, inputs, output_dir)
    assert sorted(collect_tuples(log_df)) == [("", 1, 1, 0, 1), ("a/b", 2, 0, 2, 1)]


def test_interrupted_purge_preserves_all_rows(spark, inputs, output_dir, stored):
    with stopped_before_publishing("sales_in_scope", version=2):
        sales.purge_year(spark, inputs, output_dir)
    assert_matches_sql(
        stored("sales/sales_in_scope").read(), inputs, sales_sql.CLEAN_LINES
    )
    sales.purge_year(spark, inputs, output_dir)
    assert_matches_sql(
        stored("sales/sales_in_scope").read(), inputs, sales_sql.IN_SCOPE_LINES
    )


@pytest.mark.parametrize("input_changes", [False, True])
def test_rerun_does_not_restore_purged_year(
    spark, inputs, output_dir, stored, input_changes
):
    table = stored("sales/sales_in_scope")
    sales.purge_year(spark, inputs, output_dir)
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "table_part=2020"
    ]
    if input_changes:
        write_raw_table(
            inputs, schemas.SALES_EXTRACTS, rows_of(schemas.SALES_EXTRACTS)[10:]
        )
    with stopped_before_publishing("sales_in_scope", version=3 + input_changes):
        sales.purge_year(spark, inputs, output_dir)
    assert_matches_sql(table.read(), inputs, sales_sql.IN_SCOPE_LINES)


def test_audit_detects_duplicates_in_merged_table(spark, inputs, output_dir, stored):
    merged_df = sales.store_merged(spark, inputs, output_dir)
    stored("sales/sales_merged").append(merged_df.limit(2))
    with pytest.raises(ValueError, match="2 surplus copies"):
        sales.audit_duplicates(spark, inputs, output_dir)


def test_dropped_lines_are_stored_with_their_outcome(spark, inputs, output_dir, stored):
    totals = dict(collect_tuples(sales.reconcile_cleaning(spark, inputs, output_dir)))
    dropped_df = stored("sales/sales_dropped_lines").read()
    counts_by_outcome = dict(
        collect_tuples(dropped_df.groupBy("outcome").sum("n_rows"))
    )
    assert counts_by_outcome == {
        name: n for name, n in totals.items() if not name.startswith("kept")
    }
    assert sum(totals.values()) == len(rows_of(schemas.SALES_EXTRACTS))
    excluded_df = dropped_df.filter(col("outcome") == "excluded_time")
    assert {row.order_date for row in excluded_df.collect()} == {"01/28/19 14:15"}


@pytest.mark.parametrize(
    "table", ["delivered_visits", "delivery_rejects", "delivered_files"]
)
def test_files_are_ingested_exactly_once_across_restarts(
    spark, inputs, output_dir, stored, table
):
    with stopped_before_publishing(table):
        hospital.ingest_deliveries(spark, inputs, output_dir)
    for _ in range(2):
        visits_df = hospital.ingest_deliveries(spark, inputs, output_dir)
        assert_matches_sql(visits_df, inputs, hospital_sql.DELIVERED_VISITS)
    rejects = collect_multiset(stored("hospital/delivery_rejects").read())
    assert set(rejects.values()) == {1}
    reasons = {"empty_file", "bad_header", "wrong_field_count", "stray_quote"}
    assert {row[-1] for row in rejects} == reasons


@pytest.mark.parametrize("newest_first", [True, False])
def test_upsert_is_independent_of_file_order(
    spark, inputs, awkward_dir, output_dir, newest_first
):
    files = sorted(
        rows_of(schemas.ENCOUNTER_FILES), key=lambda x: x[2], reverse=newest_first
    )
    for batch in (files[:15], files[10:30], files[30:]):
        write_raw_table(inputs, schemas.ENCOUNTER_FILES, batch)
        current_df = hospital.upsert_encounters(spark, inputs, output_dir)
    assert_matches_sql(current_df, awkward_dir, hospital_sql.CURRENT_VISITS)
    quarantined_df = read_table(
        spark, f"{output_dir}/hospital/delivered_visits_without_id"
    )
    statement = (
        f"SELECT * FROM ({hospital_sql.DELIVERED_VISITS}) WHERE encounter_id IS NULL"
    )
    assert_matches_sql(quarantined_df.drop("received_at"), awkward_dir, statement)


def make_file_row(file_id, *lines):
    text = "\n".join([",".join(deliveries.DELIVERY_HEADER), *lines])
    return file_id, f"{file_id}.csv", datetime(2024, 1, file_id), text


def test_subsequent_upsert_processes_only_new_files(
    spark, inputs, output_dir, monkeypatch
):
    file_ids_per_run = []
    original_newer_versions = deliveries.newer_versions

    def newer_versions_spy(target_df, changes_df):
        file_ids_per_run.append([row.file_id for row in changes_df.collect()])
        return original_newer_versions(target_df, changes_df)

    monkeypatch.setattr(deliveries, "newer_versions", newer_versions_spy)
    files = [make_file_row(1, "a" + "," * 13), make_file_row(2, "b" + "," * 13)]
    for n_files in (1, 2, 2):
        write_raw_table(inputs, schemas.ENCOUNTER_FILES, files[:n_files])
        hospital.upsert_encounters(spark, inputs, output_dir)
    assert file_ids_per_run == [[1], [2], []]


def test_restatement_moves_adds_and_drops_claims_across_restarts(
    spark, inputs, output_dir
):
    def make_visit(encounter_id, month, payer, claim_cost):
        return (
            f"{encounter_id},2021-{month}-05T10:00Z,,p1,o1,{payer},,,,,{claim_cost},1,,"
        )

    def run_restatement(*files):
        write_raw_table(inputs, schemas.ENCOUNTER_FILES, files)
        return sorted(
            collect_tuples(restatement.restate_claims(spark, inputs, output_dir))
        )

    january = date(2021, 1, 1)
    march = date(2021, 3, 1)
    export_lines = [
        make_visit("a", "01", "y1", 10),
        make_visit("a", "01", "y1", 10),
        make_visit("b", "01", "y1", 5),
    ]
    write_raw_table(
        inputs, schemas.ENCOUNTERS, [line.split(",") for line in export_lines]
    )
    assert run_restatement() == [(january, "y1", 2, 2, 15, 15, 2, 2)]

    first_file = make_file_row(
        1, make_visit("a", "03", "y1", 20), make_visit("b", "01", "unknown", 5)
    )
    with stopped_before_publishing("claim_totals_after"):
        run_restatement(first_file)
    assert run_restatement(first_file) == [
        (january, "y1", 2, 0, 15, 0, 2, 0),
        (march, "y1", 0, 1, 0, 20, 0, 1),
    ]
    second_file = make_file_row(
        2, make_visit("b", "01", "y1", 7), make_visit("c", "01", "y1", "")
    )
    assert run_restatement(first_file, second_file)[0] == (
        january,
        "y1",
        2,
        2,
        15,
        7,
        2,
        2,
    )


def test_interrupted_upsert_preserves_previous_version(spark, inputs, output_dir):
    with stopped_before_publishing("encounters_current", version=2):
        hospital.upsert_encounters(spark, inputs, output_dir)
    previous_df = read_table(spark, f"{output_dir}/hospital/encounters_current")
    assert collect_multiset(previous_df.select("change_kind")) == {
        ("kept",): len(set(rows_of(schemas.ENCOUNTERS)))
    }
    current_df = hospital.upsert_encounters(spark, inputs, output_dir)
    assert_matches_sql(current_df, inputs, hospital_sql.CURRENT_VISITS)


def test_unparseable_dates_fail_strict_conversion(spark, inputs, output_dir, stored):
    with pytest.raises(UnreadableValueError):
        jobs.store_clean(spark, inputs, output_dir, strict_dates=True)
    assert not Path(output_dir).exists()
    assert not jobs.check_posted_dates(spark, inputs, output_dir).isEmpty()
    assert not stored("jobs/jobs_dated").exists()
    assert_matches_sql(
        stored("jobs/jobs_staged").read(), inputs, "SELECT * FROM job_postings"
    )


def test_valid_dates_pass_strict_conversion(spark, inputs, output_dir, stored):
    write_raw_table(inputs, schemas.JOB_POSTINGS, [{"date_posted": "2024-02-29"}, {}])
    assert jobs.store_clean(spark, inputs, output_dir, strict_dates=True).count() == 2
    assert jobs.check_posted_dates(spark, inputs, output_dir).isEmpty()
    parsed_df = stored("jobs/jobs_dated").read()
    assert parsed_df.count() == 2 and ("date_posted", "date") in parsed_df.dtypes


def test_queries_read_from_refreshed_tables(spark, inputs, output_dir):
    refresh_domains(spark, inputs, output_dir)
    for query, statement in {
        sales_queries.by_month: sales_sql.BY_MONTH,
        sales_queries.monthly_buyers: sales_sql.MONTHLY_BUYERS,
        hospital_queries.care_episodes: hospital_sql.CARE_EPISODES,
        hospital_queries.covered_total: hospital_sql.COVERED_TOTAL,
        jobs_queries.top_skills: jobs_sql.TOP_SKILLS,
    }.items():
        assert_matches_sql(query(spark, output_dir), inputs, statement)


def test_queries_detect_raw_data_changes_after_refresh(spark, inputs):
    refresh_domains(spark, inputs, inputs, ["jobs"])
    assert all(
        "/jobs_clean/" in x
        for x in jobs_queries.clean_postings(spark, inputs).inputFiles()
    )
    write_raw_table(
        inputs, schemas.JOB_POSTINGS, [{"company": "Newcomer", "applicants": "3"}]
    )
    assert collect_tuples(jobs_queries.applicants_by_company(spark, inputs)) == [
        ("Newcomer", 3)
    ]
