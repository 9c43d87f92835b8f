"""Hospital query entry points. Each takes a session and a data directory and publishes nothing.

Given a directory of raw tables, a query joins and cleans them first. Given the output directory of
a refresh, it reads the stored clean tables instead. Audits, previews, linkage and queries that
need a hospital id or a procedure code always read the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.hospital import (
    audits,
    cleaning,
    comparisons,
    linkage,
    readmissions,
    reports,
    risk,
    stays,
)
from tallyhouse.sources.raw import read_raw_tables, read_raw
from tallyhouse.sources.schemas import (
    ENCOUNTERS,
    PATIENTS,
    PROCEDURE_INPUTS,
    PROCEDURES,
    VISIT_INPUTS,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import (
    CLEAN_ENCOUNTERS,
    CLEAN_PROCEDURES,
    HOSPITAL,
    Warehouse,
)


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined and typed visits."""
    return Warehouse(spark, data_dir, HOSPITAL).stored_or(
        CLEAN_ENCOUNTERS,
        VISIT_INPUTS,
        lambda: cleaning.clean_encounters(
            *read_raw_tables(spark, data_dir, VISIT_INPUTS)
        ),
    )


def clean_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined and typed procedures."""
    return Warehouse(spark, data_dir, HOSPITAL).stored_or(
        CLEAN_PROCEDURES,
        PROCEDURE_INPUTS,
        lambda: cleaning.clean_procedures(
            *read_raw_tables(spark, data_dir, PROCEDURE_INPUTS)
        ),
    )


def missing_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display labels for the patient's birth and death dates on each visit."""
    raw_tables = read_raw_tables(spark, data_dir, VISIT_INPUTS)
    return cleaning.label_missing_dates(cleaning.build_encounter_facts(*raw_tables))


def name_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview names with digits stripped for each patient who has a visit."""
    return cleaning.preview_name_cleaning(
        cleaning.build_encounter_facts(*read_raw_tables(spark, data_dir, VISIT_INPUTS))
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that were exported more than twice."""
    return audits.find_duplicate_visits(*read_raw_tables(spark, data_dir, VISIT_INPUTS))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with unmatched join keys or inconsistent values."""
    return audits.audit_integrity(
        *read_raw_tables(spark, data_dir, [*VISIT_INPUTS, PROCEDURES])
    )


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable timestamps, amounts and dates in the raw tables."""
    return audits.count_conversion_failures(
        *read_raw_tables(spark, data_dir, [ENCOUNTERS, PROCEDURES, PATIENTS])
    )


def readmissions_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 30-day readmissions per encounter class."""
    return readmissions.readmissions_by_class(clean_visits(spark, data_dir))


def readmissions_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 30-day readmissions per patient."""
    return readmissions.readmissions_by_patient(clean_visits(spark, data_dir))


def admissions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admitted and readmitted patients per month and encounter class."""
    return readmissions.admissions_over_time(clean_visits(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visits into episodes of care and compute the cost of each."""
    return readmissions.care_episodes(clean_visits(spark, data_dir))


def readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of readmission after each recent visit."""
    return risk.predict_readmission_risk(clean_visits(spark, data_dir))


def returns_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's inpatient discharges followed by a readmission within 30 days."""
    return stays.count_post_discharge_readmissions(
        _load_visits_with_ids(spark, data_dir)
    )


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds per hospital and night."""
    return stays.compute_daily_census(_load_visits_with_ids(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average length of stay per encounter class."""
    return reports.length_of_stay(clean_visits(spark, data_dir))


def average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average visit cost per encounter class."""
    return reports.average_cost(clean_visits(spark, data_dir))


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of length of stay and claim cost."""
    return reports.compute_approx_percentiles(clean_visits(spark, data_dir))


def cost_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covered share of claim costs per payer and year."""
    return reports.compute_cost_coverage_trend(clean_visits(spark, data_dir))


def coverage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each procedure's coverage with the total coverage."""
    required_cols = ["encounter_id", "encounter_class", "payer_coverage"]
    return reports.coverage_ratio(
        materialize(clean_procedures(spark, data_dir).select(*required_cols))
    )


def covered_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payer coverage across all covered procedures."""
    return reports.covered_total(clean_procedures(spark, data_dir))


def procedure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count procedures covered by insurance per encounter class."""
    return reports.procedure_coverage(clean_procedures(spark, data_dir))


def coverage_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covered procedure counts and amounts after deduplication."""
    return comparisons.compute_deduplicated_coverage(
        *read_raw_tables(spark, data_dir, PROCEDURE_INPUTS)
    )


def performance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's cost and length of stay with those expected for its case mix."""
    return comparisons.build_performance_scorecard(
        _load_visits_with_ids(spark, data_dir)
    )


def patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link patient records that refer to the same person."""
    return linkage.link_patients(read_raw(spark, data_dir, PATIENTS))


def readmissions_across_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmissions per encounter class after linking each person's patient records."""
    visits = linkage.resolve_patient_ids(
        clean_visits(spark, data_dir), patient_linkage(spark, data_dir)
    )
    return readmissions.readmissions_by_class(visits)


def _load_visits_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_encounters_with_ids(
        *read_raw_tables(spark, data_dir, VISIT_INPUTS)
    )
