"""Tests for streaming jobs with out-of-order data, arbitrary batch boundaries and restarts."""

import logging
import random
import shutil

import pytest

from tallyhouse.cli import STREAMING_JOBS
from tallyhouse.errors import InputChangedError
from tallyhouse.operators.duplicates import first_copies
from tallyhouse.sources import schemas
from tallyhouse.sources.raw import read_raw_tables
from tallyhouse.sources.warehouse import JOBS, Warehouse
from tallyhouse.streaming import (
    claim_check,
    daily_revenue,
    readmission_alerts,
    skill_demand,
    sql,
)
from tallyhouse.streaming.arrivals import (
    BATCH_BYTES_SETTING,
    read_file_stream,
    replay_as_stream,
)
from tallyhouse.streaming.running import STATE_SETTINGS, run_batches
from tests.awkward_data import rows_of
from tests.support import (
    assert_matches_sql,
    session_settings,
    stopped_before_publishing,
    collect_tuples,
    write_raw_table,
    write_parquet,
)


class FileStreamHarness:
    """Writes files to landing directories and runs a streaming job over them."""

    def __init__(self, spark, base_dir, static_dir, job_name):
        self.spark = spark
        self.data_dir = base_dir / "in"
        self.output_dir = str(base_dir / "out")
        self.maintain, self.arriving, self.static = STREAMING_JOBS[job_name]
        for table in self.arriving:
            self.folder_of(table).mkdir(parents=True)
        for table in self.static:
            shutil.copy(f"{static_dir}/{table.name}.parquet", self.data_dir)

    def folder_of(self, table):
        return self.data_dir / f"{table.name}.parquet"

    def deliver(self, table, rows):
        file_index = len(list(self.folder_of(table).iterdir()))
        write_parquet(self.folder_of(table) / f"{file_index}.parquet", table, rows)

    def run(self):
        stream_dfs = [
            read_file_stream(self.spark, self.folder_of(x), x, 1) for x in self.arriving
        ]
        static_dfs = read_raw_tables(self.spark, self.data_dir, self.static)
        return self.maintain(*stream_dfs, *static_dfs, self.output_dir)


@pytest.mark.parametrize(
    ("stream", "table_name", "statement"),
    [
        ("daily-revenue", "sales_daily_revenue", sql.DAILY_REVENUE),
        ("skill-demand", "jobs_weekly_skill_demand", sql.WEEKLY_SKILL_DEMAND),
        ("claim-checks", "hospital_claim_checks", sql.CLAIM_CHECKS),
        ("readmission-alerts", "hospital_readmission_alerts", sql.READMISSION_ALERTS),
    ],
    ids=["revenue", "skills", "claims", "alerts"],
)
def test_exactly_once_across_restarts(
    spark, tmp_path, awkward_dir, stream, table_name, statement
):
    harness = FileStreamHarness(spark, tmp_path, awkward_dir, stream)

    def write_batch(batch_index):
        for table in harness.arriving:
            rows = rows_of(table)
            random.Random(9).shuffle(rows)
            harness.deliver(table, rows[batch_index::4])

    write_batch(0)
    write_batch(1)
    with stopped_before_publishing(table_name, version=3):
        harness.run()
    assert_matches_sql(harness.run(), harness.data_dir, statement)

    # Delete the checkpoint commit file so Spark replays a batch already written to the table.
    for commit_file in tmp_path.glob(
        f"out/*/stream_checkpoints/{table_name}/commits/*"
    ):
        if commit_file.name in ("1", ".1.crc"):
            commit_file.unlink()
    write_batch(2)
    write_batch(3)
    assert_matches_sql(harness.run(), harness.data_dir, statement)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_late_visit_updates_alert_for_next_visit(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(readmission_alerts, "MAX_HISTORY_FOLDERS", 2)
    harness = FileStreamHarness(spark, tmp_path, awkward_dir, "readmission-alerts")

    def ingest_and_get_alerts(**visit_dates):
        visits = [
            (encounter_id, f"{day}T10:00Z", None, "p1", "o1", "y1")
            for encounter_id, day in visit_dates.items()
        ]
        harness.deliver(schemas.ENCOUNTERS, visits)
        alerts_df = harness.run().select(
            "encounter_id", "previous_encounter_id", "gap_days"
        )
        return sorted(collect_tuples(alerts_df))

    assert ingest_and_get_alerts(a="2021-01-01", d="2021-03-02") == []
    assert ingest_and_get_alerts(b="2021-01-31") == [("b", "a", 30), ("d", "b", 30)]
    assert ingest_and_get_alerts(c="2021-03-01", a="2021-01-01") == [
        ("b", "a", 30),
        ("c", "b", 29),
        ("d", "c", 1),
    ]


def test_procedures_are_buffered_until_visit_arrives(spark, tmp_path, awkward_dir):
    harness = FileStreamHarness(spark, tmp_path, awkward_dir, "claim-checks")
    procedure_a = {"encounter": "e", "base_cost": "60"}
    procedure_b = {"encounter": "e", "base_cost": "30.01"}
    visit = {"id": "e", "base_encounter_cost": "10", "total_claim_cost": "100"}
    harness.deliver(schemas.PROCEDURES, [procedure_a])
    assert collect_tuples(harness.run()) == []
    harness.deliver(schemas.ENCOUNTERS, [visit, visit])
    assert collect_tuples(harness.run()) == [("e", 1, 60, 100, 30, False)]
    harness.deliver(schemas.PROCEDURES, [procedure_a, procedure_b])
    assert collect_tuples(harness.run().select("n_procedures", "is_short")) == [
        (2, True)
    ]


@pytest.mark.parametrize(
    ("run", "table_name", "statement"),
    [
        (
            daily_revenue.replay_daily_revenue,
            "sales_daily_revenue_lines",
            sql.DAILY_REVENUE,
        ),
        (
            skill_demand.replay_skill_demand,
            "jobs_weekly_skill_demand",
            sql.WEEKLY_SKILL_DEMAND,
        ),
        (claim_check.replay_claim_checks, "hospital_claim_checks", sql.CLAIM_CHECKS),
        (
            readmission_alerts.replay_alerts,
            "hospital_readmission_alerts",
            sql.READMISSION_ALERTS,
        ),
    ],
    ids=["revenue", "skills", "claims", "alerts"],
)
def test_interrupted_single_file_replay_resumes_at_next_batch(
    spark, awkward_dir, output_dir, caplog, run, table_name, statement
):
    with stopped_before_publishing(table_name, version=3):
        run(spark, awkward_dir, output_dir)
    caplog.clear()
    with caplog.at_level(logging.INFO, "tallyhouse.streaming.running"):
        assert_matches_sql(run(spark, awkward_dir, output_dir), awkward_dir, statement)
    assert [x.args[0] for x in caplog.records if x.name.endswith(".running")] == [1, 2]


def get_batch_sizes(spark, data_dir, output_dir):
    sizes = []
    warehouse = Warehouse(spark, output_dir, JOBS)
    stream_df = replay_as_stream(warehouse, data_dir, schemas.JOB_POSTINGS)
    run_batches(
        stream_df,
        lambda df: sizes.append(df.count()),
        warehouse.stream_checkpoint("x"),
        None,
    )
    return sizes


def test_replay_emits_all_rows_in_bounded_batches(spark, tmp_path):
    rows = rows_of(schemas.JOB_POSTINGS)
    for file_index in range(6):
        path = tmp_path / "job_postings.parquet" / f"{file_index}.parquet"
        write_parquet(path, schemas.JOB_POSTINGS, rows[file_index::6])
    sizes = get_batch_sizes(spark, tmp_path, tmp_path / "usual")
    assert len(sizes) >= 3 and sum(sizes) == len(rows)
    settings = {BATCH_BYTES_SETTING: "1", "spark.sql.files.minPartitionNum": "6"}
    with session_settings(spark, settings):
        sizes = get_batch_sizes(spark, tmp_path, tmp_path / "small")
    assert len(sizes) == 6 and sum(sizes) == len(rows)


def test_replay_rejects_changed_input_on_resume(spark, tmp_path, output_dir):
    write_raw_table(tmp_path, schemas.JOB_POSTINGS, [{}] * 3)
    assert get_batch_sizes(spark, tmp_path, output_dir) == [1, 1, 1]
    write_raw_table(tmp_path, schemas.JOB_POSTINGS, [{}] * 4)
    with pytest.raises(InputChangedError):
        get_batch_sizes(spark, tmp_path, output_dir)


def test_stream_is_deduplicated_by_row_hash_in_jvm(spark, tmp_path):
    rows = [("same", None)] * 5000 + [("same", ""), (None, "same"), (None, None)]
    for file_index in range(2):
        write_parquet(tmp_path / "in" / f"{file_index}.parquet", schemas.PAYERS, rows)
    output_rows = []
    stream_df = first_copies(
        read_file_stream(spark, tmp_path / "in", schemas.PAYERS, 1), "id"
    )
    run_batches(
        stream_df,
        lambda df: output_rows.extend(collect_tuples(df)),
        str(tmp_path / "progress"),
        None,
    )
    assert sorted(output_rows, key=str) == [("same",), ("same",), (None,), (None,)]
