"""Build the clean visit and procedure tables from the five raw tables.

Join keys must match exactly. The joins drop rows with null or unmatched keys and preserve
duplicates; `audits.audit_integrity` reports how many rows are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.text import without_digits
from tallyhouse.operators import cleaning
from tallyhouse.operators.columns import normalize_headers
from tallyhouse.operators.joins import skew_join

NAME_COLUMNS = ("first_name", "last_name")
PATIENT_DATE_COLUMNS = ("birth_date", "death_date")
DEMOGRAPHIC_COLUMNS = (
    *NAME_COLUMNS,
    *PATIENT_DATE_COLUMNS,
    "race",
    "gender",
    "state_name",
    "county",
)
VISIT_TIME_COLUMNS = ("start_time", "stop_time")
VISIT_COST_COLUMNS = ("base_encounter_cost", "total_claim_cost", "payer_coverage")
PROCEDURE_TIME_COLUMNS = ("procedure_start", "procedure_stop")
HOSPITAL_KEY = ("organization_id", "org_name")
FACT_COLUMNS = (
    "encounter_id",
    "patient_id",
    *DEMOGRAPHIC_COLUMNS,
    "org_name",
    "payer_name",
    "encounter_class",
    *VISIT_TIME_COLUMNS,
    *VISIT_COST_COLUMNS,
)

# Every raw table names its key `id`. These renames disambiguate and align the join keys.
VISIT_KEY_RENAMES = {
    "id": "encounter_id",
    "patient": "patient_id",
    "organization": "organization_id",
    "payer": "payer_id",
}
PROCEDURE_COLUMN_RENAMES = {
    "encounter": "encounter_id",
    "patient": "patient_id",
    "start_time": "procedure_start",
    "stop_time": "procedure_stop",
}

# Names of the timestamp columns after parsing.
TYPED_COLUMN_RENAMES = {
    "start_time": "start_ts",
    "stop_time": "stop_ts",
    "procedure_start": "start_ts",
    "procedure_stop": "stop_ts",
}


def clean_encounters(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
) -> DataFrame:
    """Return one typed row per exported visit, joined to its patient, hospital and payer.

    The result matches `type_encounters`, but columns are parsed before the joins, so each patient
    is cleaned once rather than once per visit, and narrower rows are shuffled.
    """
    typed_visits = _parse_visit_columns(encounters)
    typed_patients = _parse_patient_columns(patients)
    return build_encounter_facts(
        typed_visits, typed_patients, organizations, payers
    ).withColumnsRenamed(TYPED_COLUMN_RENAMES)


def clean_encounters_with_ids(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
) -> DataFrame:
    """Return clean visits with `organization_id` and `payer_id`, since names may not be unique."""
    joined = join_dimensions(
        _parse_visit_columns(encounters),
        _parse_patient_columns(patients),
        organizations,
        payers,
    )
    return joined.select(
        *FACT_COLUMNS, "organization_id", "payer_id"
    ).withColumnsRenamed(TYPED_COLUMN_RENAMES)


def build_encounter_facts(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
) -> DataFrame:
    """Join each visit to its patient, hospital and payer, leaving values unchanged."""
    return join_dimensions(encounters, patients, organizations, payers).select(
        *FACT_COLUMNS
    )


def join_dimensions(
    encounters: DataFrame,
    patients: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
) -> DataFrame:
    """Add demographics, `org_name` and `payer_name` to any DataFrame with the raw visit keys."""
    visits = normalize_headers(encounters, VISIT_KEY_RENAMES)
    # Join the small dimensions first so their keys are not carried through the large join.
    dimensions = {
        "organization_id": organizations.select("id", "org_name"),
        "payer_id": payers.select("id", payers["pay_name"].alias("payer_name")),
        "patient_id": patients.select("id", *DEMOGRAPHIC_COLUMNS),
    }
    joined = visits
    for key, dimension in dimensions.items():
        joined = skew_join(
            joined, dimension.withColumnRenamed("id", key), [key], keys_from=visits
        )
    return joined


def type_encounters(facts: DataFrame) -> DataFrame:
    """Strip digits from names and parse dates, timestamps and costs in raw encounter facts."""
    return _parse_visit_columns(_parse_patient_columns(facts)).withColumnsRenamed(
        TYPED_COLUMN_RENAMES
    )


def _parse_patient_columns(df: DataFrame) -> DataFrame:
    return cleaning.parse_dates(
        cleaning.strip_digits(df, NAME_COLUMNS), PATIENT_DATE_COLUMNS
    )


def _parse_visit_columns(df: DataFrame) -> DataFrame:
    return cleaning.parse_amounts(
        cleaning.parse_iso_times(df, VISIT_TIME_COLUMNS), VISIT_COST_COLUMNS
    )


def deduplicate_visits(visits: DataFrame, *columns: str) -> DataFrame:
    """Select `encounter_id` and the given columns, dropping duplicate visits.

    Rows with the same ID are exact duplicates, so only the required columns need to be shuffled.
    """
    return visits.select("encounter_id", *columns).distinct()


def clean_procedures(
    procedures: DataFrame, patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return typed procedures with patient attributes, encounter class and payer coverage."""
    return parse_procedure_columns(
        build_procedure_facts(procedures, patients, encounters)
    )


def build_procedure_facts(
    procedures: DataFrame, patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Join each procedure to its patient and visit, leaving values as raw strings.

    Duplicate visits fan out, so a procedure appears once per matching visit row. The procedure's
    own patient key is used and is not validated against the visit's.
    """
    renamed_procedures = normalize_headers(procedures, PROCEDURE_COLUMN_RENAMES)
    patient_lookup = patients.select(
        patients["id"].alias("patient_id"), *NAME_COLUMNS, "gender", "county"
    )
    visits = encounters.select(
        encounters["id"].alias("encounter_id"), "encounter_class", "payer_coverage"
    )
    joined = skew_join(renamed_procedures, patient_lookup, ["patient_id"])
    joined = skew_join(
        joined,
        visits,
        ["encounter_id"],
        keys_from=renamed_procedures,
        other_repeats=True,
    )
    return joined.select(
        "encounter_id",
        *patient_lookup.columns,
        "encounter_class",
        *PROCEDURE_TIME_COLUMNS,
        "base_cost",
        "payer_coverage",
    )


def parse_procedure_columns(facts: DataFrame) -> DataFrame:
    """Strip digits from names and parse timestamps and costs in raw procedure facts."""
    return (
        facts.transform(cleaning.strip_digits, NAME_COLUMNS)
        .transform(cleaning.parse_iso_times, PROCEDURE_TIME_COLUMNS)
        .transform(cleaning.parse_amounts, ["base_cost", "payer_coverage"])
        .withColumnsRenamed(TYPED_COLUMN_RENAMES)
    )


def preview_name_cleaning(facts: DataFrame) -> DataFrame:
    """Return each patient's raw names, cleaned names and row count from the encounter facts."""
    patients = (
        facts.groupBy("patient_id", *NAME_COLUMNS)
        .count()
        .withColumnRenamed("count", "n_rows")
    )
    return cleaning.preview_changes(
        patients, dict.fromkeys(NAME_COLUMNS, without_digits)
    )


def label_missing_dates(facts: DataFrame) -> DataFrame:
    """Return the raw birth and death dates from the encounter facts with their display labels."""
    dates = facts.select("encounter_id", "patient_id", *PATIENT_DATE_COLUMNS)
    return cleaning.label_missing_dates(dates, PATIENT_DATE_COLUMNS)
