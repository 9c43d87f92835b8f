"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.hospital import queries as hospital
from tallyhouse.hospital import readmissions
from tallyhouse.jobs import queries as jobs
from tallyhouse.plans import sales as sales_plans
from tallyhouse.sales import queries as sales
from tests.support import get_executed_plan
from tests.test_against_sql import QUERIES


def walk_plan(node):
    """Yield (type, node) for each operator in an executed plan, including stages and subqueries."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from walk_plan(node.plan())
    else:
        yield node_type, node
        for subplans in (node.children(), node.subqueries()):
            for index in range(subplans.size()):
                yield from walk_plan(subplans.apply(index))


def find_executed_nodes(df, target_type):
    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [node for node_type, node in nodes if node_type == target_type]


@pytest.mark.parametrize(
    "query", [pytest.param(case.values[0], id=case.id) for case in QUERIES]
)
def test_no_cross_join_forced_broadcast_or_python_udf(
    spark, awkward_dir, as_if_large, query
):
    plan = query(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas", plan)
    assert not re.search(r"Window .*\n.*(Sort .*\n.*)?Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        sales.product_share,
        sales.top_city_share,
        sales.top_companion,
        sales.city_profile,
        sales.price_quantity_stats,
        sales.underperforming_products,
        sales.month_drivers,
        sales.approx_customers,
        sales.demand_forecast,
        jobs.remote_share,
        jobs.salary_levels,
        jobs.standardize_labels,
    ],
)
def test_input_is_scanned_once(spark, awkward_dir, query):
    assert (
        len(find_executed_nodes(query(spark, awkward_dir), "FileSourceScanExec")) == 1
    )


@pytest.mark.parametrize(
    ("query", "n_shuffles"), [(sales.clean_lines, 1), (jobs.clean_postings, 0)]
)
def test_cleaning_shuffles_only_to_deduplicate(spark, awkward_dir, query, n_shuffles):
    assert (
        len(find_executed_nodes(query(spark, awkward_dir), "ShuffleExchangeExec"))
        == n_shuffles
    )


@pytest.mark.parametrize(
    ("job", "table", "n_scans"),
    [
        (sales_plans.run_reports, "/sales_clean/", 5),
        (sales_plans.audit_duplicates, "/sales_extracts.parquet", 1),
        (hospital.coverage_ratio, "/patient_procedures.parquet", 1),
        (jobs.skill_pay, "/job_postings.parquet", 1),
        (jobs.skill_trends, "/job_postings.parquet", 1),
        (jobs.skill_applicant_correlation, "/job_postings.parquet", 1),
    ],
)
def test_job_steps_share_scans(spark, awkward_dir, monkeypatch, job, table, n_scans):
    output_dfs = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        output_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    output_dfs.append(job(spark, awkward_dir))
    dependent_dfs = [
        df for df in output_dfs if any(table in path for path in df.inputFiles())
    ]
    scans = [
        scan
        for df in dependent_dfs
        for scan in find_executed_nodes(df, "FileSourceScanExec")
    ]
    assert sum(table in scan.relation().inputFiles()[0] for scan in scans) == n_scans


def test_readmissions_by_patient_avoids_sort_aggregate(spark, awkward_dir):
    assert not find_executed_nodes(
        hospital.readmissions_by_patient(spark, awkward_dir), "SortAggregateExec"
    )


def test_month_filter_is_pushed_down(spark, awkward_dir):
    [scan] = find_executed_nodes(
        sales.in_month(spark, awkward_dir), "FileSourceScanExec"
    )
    assert "StringStartsWith(order_date,12/)" in scan.metadata().apply("PushedFilters")


def test_unused_columns_are_pruned(spark, awkward_dir, as_if_large):
    scans = find_executed_nodes(
        hospital.average_cost(spark, awkward_dir), "FileSourceScanExec"
    )
    columns = sorted(list(scan.requiredSchema().fieldNames()) for scan in scans)
    visit_columns = [
        "patient",
        "organization",
        "payer",
        "encounter_class",
        "total_claim_cost",
    ]
    assert columns == [["id"], ["id"], ["id"], visit_columns]
    assert "struct<required_skills:string>" in get_executed_plan(
        jobs.top_skills(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "report",
    [
        readmissions.readmissions_by_class,
        readmissions.readmissions_by_patient,
        readmissions.admissions_over_time,
        readmissions.care_episodes,
    ],
)
def test_skewed_patients_are_aggregated_by_day_before_patient_shuffle(spark, report):
    visits_df = spark.range(50_000).selectExpr(
        "string(id) AS encounter_id",
        "if(id % 3 = 0, 'hot', 'hotter') AS patient_id",
        "'emergency' AS encounter_class",
        "TIMESTAMP_NTZ '2021-01-01 00:00:00' + id * INTERVAL 15 SECONDS AS start_ts",
        "1.00 AS total_claim_cost",
    )
    [patient_shuffle] = [
        shuffle
        for shuffle in find_executed_nodes(report(visits_df), "ShuffleExchangeExec")
        if re.search(r"\(patient_id#\d+, \d", shuffle.outputPartitioning().toString())
    ]
    assert patient_shuffle.metrics().apply("shuffleRecordsWritten").value() == 2 * 9
