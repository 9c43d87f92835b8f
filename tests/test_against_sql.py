"""Test every query with an exact result against its DuckDB reference SQL on each kind of input."""

import pytest

from tallyhouse.cli import QUERY_MODULES, discover_queries
from tallyhouse.hospital import queries as hospital
from tallyhouse.hospital import sql as hospital_sql
from tallyhouse.jobs import queries as jobs
from tallyhouse.jobs import sql as jobs_sql
from tallyhouse.plans import hospital as hospital_plans
from tallyhouse.plans import jobs as jobs_plans
from tallyhouse.plans import sales as sales_plans
from tallyhouse.plans import sql as plans_sql
from tallyhouse.plans.profile import profile_raw_tables
from tallyhouse.plans.refresh import refresh_domains
from tallyhouse.plans.restatement import restate_claims
from tallyhouse.plans.sales_loads import load_incrementally
from tallyhouse.sales import queries as sales
from tallyhouse.sales import sql as sales_sql
from tallyhouse.sources.warehouse import HOSPITAL, JOBS, SALES, Warehouse
from tallyhouse.streaming import (
    claim_check,
    daily_revenue,
    readmission_alerts,
    skill_demand,
)
from tallyhouse.streaming import sql as streaming_sql
from tests.support import assert_matches_sql


def get_queries_with_sql(query_module, sql_module):
    """Return a pytest param for each query that has a SQL statement of the same name."""
    return [
        pytest.param(
            query,
            getattr(sql_module, name.upper()),
            id=f"{query_module.__package__}.{name}",
        )
        for name, query in discover_queries(query_module).items()
        if hasattr(sql_module, name.upper())
    ]


HOSPITAL_QUERIES = get_queries_with_sql(hospital, hospital_sql)
QUERIES = (
    get_queries_with_sql(sales, sales_sql)
    + HOSPITAL_QUERIES
    + get_queries_with_sql(jobs, jobs_sql)
)

# These cannot be expressed in SQL. They are covered by test_estimates.py and test_labels.py.
QUERIES_WITHOUT_SQL = {
    sales.approx_customers,
    sales.customer_segments,
    sales.demand_forecast,
    hospital.approx_percentiles,
    hospital.readmission_risk,
    jobs.applicant_factors,
    jobs.applicant_prediction,
    jobs.competition_by_company,
    jobs.competition_by_experience,
    jobs.standardize_labels,
}

STORED_RESULTS = {
    sales_plans.store_clean: sales_sql.CLEAN_LINES,
    sales_plans.store_merged: sales_sql.MERGED_LINES,
    load_incrementally: sales_sql.LOAD_LOG,
    sales_plans.purge_year: sales_sql.IN_SCOPE_LINES,
    sales_plans.audit_duplicates: sales_sql.DUPLICATE_AUDIT,
    sales_plans.reconcile_cleaning: sales_sql.CLEANING_OUTCOMES,
    hospital_plans.store_clean_encounters: hospital_sql.CLEAN_VISITS,
    hospital_plans.store_clean_procedures: hospital_sql.CLEAN_PROCEDURES,
    hospital_plans.ingest_deliveries: hospital_sql.DELIVERED_VISITS,
    hospital_plans.upsert_encounters: hospital_sql.CURRENT_VISITS,
    jobs_plans.store_clean: jobs_sql.CLEAN_POSTINGS,
    jobs_plans.check_posted_dates: jobs_sql.UNREADABLE_DATES,
    sales_plans.run_standardized_report: sales_sql.STANDARDIZED_TOTALS,
    hospital_plans.run_standardized_report: hospital_sql.STANDARDIZED_CLASSES,
    jobs_plans.run_standardized_report: jobs_sql.RANKED_LABELS,
    restate_claims: hospital_sql.RESTATED_CLAIMS,
    profile_raw_tables: plans_sql.COLUMN_PROFILES,
    refresh_domains: plans_sql.REFRESH_SUMMARY,
    daily_revenue.replay_daily_revenue: streaming_sql.DAILY_REVENUE,
    skill_demand.replay_skill_demand: streaming_sql.WEEKLY_SKILL_DEMAND,
    claim_check.replay_claim_checks: streaming_sql.CLAIM_CHECKS,
    readmission_alerts.replay_alerts: streaming_sql.READMISSION_ALERTS,
}


def test_all_queries_are_covered():
    all_queries = {
        query for x in QUERY_MODULES.values() for query in discover_queries(x).values()
    }
    assert all_queries - {case.values[0] for case in QUERIES} == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(("query", "statement"), QUERIES)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(("query", "statement"), HOSPITAL_QUERIES)
def test_query_with_salted_joins_matches_sql(
    spark, awkward_dir, as_if_large, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)


@pytest.mark.parametrize(
    "plan", STORED_RESULTS, ids=lambda x: f"{x.__module__}.{x.__name__}"
)
def test_stored_result_matches_sql(spark, data_dir, plan):
    assert_matches_sql(plan(spark, data_dir), data_dir, STORED_RESULTS[plan])


REPORT_RUNS = {
    SALES: (
        sales_plans.run_reports,
        sales_sql.CONTROL_TOTALS,
        sales_sql.STORED_REPORTS,
    ),
    HOSPITAL: (
        hospital_plans.run_reports,
        hospital_sql.CLASS_SUMMARY,
        hospital_sql.STORED_REPORTS,
    ),
    JOBS: (jobs_plans.run_reports, jobs_sql.CONTROL_TOTALS, jobs_sql.STORED_REPORTS),
}


@pytest.mark.parametrize("domain", REPORT_RUNS)
def test_run_summary_and_stored_reports_match_sql(spark, data_dir, output_dir, domain):
    run_reports, summary_sql, sql_by_report = REPORT_RUNS[domain]
    assert_matches_sql(run_reports(spark, data_dir, output_dir), data_dir, summary_sql)
    warehouse = Warehouse(spark, output_dir, domain)
    for name, statement in sql_by_report.items():
        assert_matches_sql(warehouse.report(name).read(), data_dir, statement)
