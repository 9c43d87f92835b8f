"""Raw table schemas. Exports are read as strings so that no data is lost before cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class RawTable:
    """The name and columns of a raw input table.

    `headers` maps CSV headers to column names where they differ by more than case, spaces and
    underscores. `extract_column` identifies each row's source extract; if it is missing from a CSV
    export, it is populated from the file name.
    """

    name: str
    columns: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, DataType] = field(default_factory=dict)
    extract_column: str | None = None

    @property
    def schema(self) -> StructType:
        """The declared schema. Columns are nullable strings unless overridden in `types`."""
        return StructType(
            [
                StructField(name, self.types.get(name, StringType()))
                for name in self.columns
            ]
        )


SALES_LINE_COLUMNS = (
    "order_id",
    "product",
    "quantity_ordered",
    "price_each",
    "order_date",
    "purchase_address",
)

SALES_EXTRACTS = RawTable(
    "sales_extracts",
    (*SALES_LINE_COLUMNS, "extract_month"),
    extract_column="extract_month",
)

ENCOUNTERS = RawTable(
    "encounters",
    (
        "id",
        "start_time",
        "stop_time",
        "patient",
        "organization",
        "payer",
        "encounter_class",
        "code",
        "description",
        "base_encounter_cost",
        "total_claim_cost",
        "payer_coverage",
        "reason_code",
        "reason_description",
    ),
    headers={"Start": "start_time", "Stop": "stop_time"},
)

PROCEDURES = RawTable(
    "patient_procedures",
    (
        "start_time",
        "stop_time",
        "patient",
        "encounter",
        "code",
        "description",
        "base_cost",
        "reason_code",
        "reason_description",
    ),
    headers={"Start": "start_time", "Stop": "stop_time"},
)

PATIENTS = RawTable(
    "patients",
    (
        "id",
        "birth_date",
        "death_date",
        "name_prefix",
        "first_name",
        "middle_name",
        "last_name",
        "name_suffix",
        "maiden_name",
        "marital",
        "race",
        "ethnicity",
        "gender",
        "birthplace",
        "address",
        "city",
        "state_name",
        "county",
        "fips_county_code",
        "zip",
        "lat",
        "lon",
    ),
    headers={
        "Prefix": "name_prefix",
        "First": "first_name",
        "Middle": "middle_name",
        "Last": "last_name",
        "Suffix": "name_suffix",
        "Maiden": "maiden_name",
        "State": "state_name",
    },
)

ORGANIZATIONS = RawTable(
    "organizations",
    ("id", "org_name", "address", "city", "state_code", "zip", "lat", "lon"),
    headers={"Name": "org_name", "State": "state_code"},
)

PAYERS = RawTable(
    "payers",
    ("id", "pay_name", "address", "city", "state_headquartered", "zip", "phone"),
    headers={"Name": "pay_name"},
)

ENCOUNTER_FILES = RawTable(
    "encounter_files",
    ("file_id", "file_name", "received_at", "csv_text"),
    types={"file_id": LongType(), "received_at": TimestampNTZType()},
)

JOB_POSTINGS = RawTable(
    "job_postings",
    (
        "job_title",
        "company",
        "job_location",
        "experience_level",
        "salary",
        "required_skills",
        "remote",
        "easy_apply",
        "applicants",
        "date_posted",
    ),
    headers={"Location": "job_location"},
)

# Inputs of the two cleaned hospital tables, with the primary source first.
VISIT_INPUTS = (ENCOUNTERS, PATIENTS, ORGANIZATIONS, PAYERS)
PROCEDURE_INPUTS = (PROCEDURES, PATIENTS, ENCOUNTERS)
