"""Data quality checks that report issues in the raw hospital tables without modifying them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.functions.measures import count_sum
from tallyhouse.functions.parsing import iso_date, iso_time, money
from tallyhouse.hospital.cleaning import (
    DEMOGRAPHIC_COLUMNS,
    PATIENT_DATE_COLUMNS,
    VISIT_COST_COLUMNS,
    VISIT_KEY_RENAMES,
    VISIT_TIME_COLUMNS,
    join_dimensions,
)
from tallyhouse.operators import quality
from tallyhouse.operators.cleaning import Rewrite
from tallyhouse.operators.duplicates import (
    duplicate_audit,
    explode_duplicates,
    find_duplicates,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.schemas import ENCOUNTERS, PATIENTS, PROCEDURES, RawTable

# A visit may be exported twice without being flagged as a duplicate.
ALLOWED_COPIES = 2

AUDITED_COLUMNS = (
    "encounter_id",
    "patient_id",
    *DEMOGRAPHIC_COLUMNS,
    "org_name",
    "payer_name",
    *VISIT_TIME_COLUMNS,
    *VISIT_COST_COLUMNS,
)


def joined_duplicates(facts: DataFrame, allowed: int = ALLOWED_COPIES) -> DataFrame:
    """Return duplicate joined raw visits beyond the first `allowed`, with their `copy_number`."""
    return duplicate_audit(facts, AUDITED_COLUMNS, allowed)


def find_duplicate_visits(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
    allowed: int = ALLOWED_COPIES,
) -> DataFrame:
    """Return the same rows as `joined_duplicates`, starting from the unjoined tables.

    Duplicates share the same dimension attributes, so they are counted first and only the small
    set of duplicated visits is joined.
    """
    duplicates = find_duplicates(
        encounters,
        [*VISIT_KEY_RENAMES, *VISIT_TIME_COLUMNS, *VISIT_COST_COLUMNS],
        allowed,
    )
    joined = join_dimensions(duplicates, patients, organizations, payers)
    return explode_duplicates(joined.select(*AUDITED_COLUMNS, "n_copies"), allowed)


def count_conversion_failures(
    encounters: DataFrame, procedures: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count missing and unparseable timestamps, amounts and dates in each raw table."""

    def count_failures(
        table: RawTable, df: DataFrame, parsers: Mapping[str, Rewrite]
    ) -> DataFrame:
        failure_counts = quality.count_parse_failures(df, parsers)
        return failure_counts.select(lit(table.name).alias("table_name"), "*")

    time_parsers = dict.fromkeys(VISIT_TIME_COLUMNS, iso_time)
    return (
        count_failures(
            ENCOUNTERS,
            encounters,
            time_parsers | dict.fromkeys(VISIT_COST_COLUMNS, money),
        )
        .union(
            count_failures(PROCEDURES, procedures, time_parsers | {"base_cost": money})
        )
        .union(
            count_failures(
                PATIENTS, patients, dict.fromkeys(PATIENT_DATE_COLUMNS, iso_date)
            )
        )
    )


def audit_integrity(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
    procedures: DataFrame,
) -> DataFrame:
    """Count visits and procedures that fail referential integrity or consistency checks.

    Return one row per check, with the number of rows checked and the number that failed.
    """
    visits = encounters
    for key, dimension in {"organization": organizations, "payer": payers}.items():
        visits = skew_join(
            visits,
            _build_key_lookup(dimension, key),
            [key],
            "left",
            keys_from=encounters,
        )
    visit_checks = {
        "organization": col("known_organization").isNull(),
        "payer": col("known_payer").isNull(),
        "stop_before_start": iso_time(col("stop_time")) < iso_time(col("start_time")),
    }

    visit_patients = _build_key_lookup(
        encounters, "encounter", col("patient").alias("visit_patient")
    )
    joined_procedures = skew_join(
        procedures, visit_patients.distinct(), ["encounter"], "left"
    )
    procedure_checks = {
        "encounter": col("known_encounter").isNull(),
        "patient_mismatch": col("patient") != col("visit_patient"),
    }
    return _count_check_failures(
        "encounter", visits, visit_checks, patients
    ).unionByName(
        _count_check_failures(
            "procedure", joined_procedures, procedure_checks, patients
        )
    )


def _build_key_lookup(df: DataFrame, key: str, *extra_columns: Column) -> DataFrame:
    """Select `id` as `key`, with a marker that is null for unmatched rows after a left join."""
    return df.select(
        col("id").alias(key), lit(True).alias(f"known_{key}"), *extra_columns
    )


def _count_check_failures(
    prefix: str, df: DataFrame, checks: Mapping[str, Column], patients: DataFrame
) -> DataFrame:
    """Count the failures of each check and the rows with no matching patient.

    Rows are pre-aggregated by patient before the join, so a skewed patient key is looked up once.
    """
    patient_counts = df.groupBy("patient").agg(
        count("*").alias("n_rows"),
        *(count_if(is_failure).alias(name) for name, is_failure in checks.items()),
    )
    unmatched_count = when(col("known_patient").isNull(), col("n_rows"))
    totals = patient_counts.join(
        _build_key_lookup(patients, "patient"), "patient", "left"
    ).agg(
        count_sum("n_rows").alias("n_checked"),
        count_sum(unmatched_count).alias(f"{prefix}_patient"),
        *(count_sum(name).alias(f"{prefix}_{name}") for name in checks),
    )
    results = totals.unpivot("n_checked", None, "check_name", "n_failed")
    return results.select("check_name", "n_checked", "n_failed")
