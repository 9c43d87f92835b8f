"""Reference DuckDB queries over the raw tables for the cross-domain plans.

The tests compare each plan's output with the result of its query.
"""

from __future__ import annotations

from tallyhouse.hospital.sql import CLEAN_PROCEDURES, CLEAN_VISITS
from tallyhouse.jobs.sql import CLEAN_POSTINGS
from tallyhouse.plans.profile import PROFILED_TABLES
from tallyhouse.sales.sql import CLEAN_LINES

REFRESH_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {source}) AS raw_rows,
        count(*) AS clean_rows, count(*) - count({time_col}) AS undated_rows,
        CAST(min({time_col}) AS DATE) AS first_day, CAST(max({time_col}) AS DATE) AS last_day
    FROM ({query})"""
    for name, source, query, time_col in [
        ("sales_clean", "sales_extracts", CLEAN_LINES, "order_ts"),
        ("hospital_clean_encounters", "encounters", CLEAN_VISITS, "start_ts"),
        (
            "hospital_clean_procedures",
            "patient_procedures",
            CLEAN_PROCEDURES,
            "start_ts",
        ),
        ("jobs_clean", "job_postings", CLEAN_POSTINGS, "date_posted"),
    ]
)

COLUMN_PROFILES = " UNION ALL ".join(
    rf"""(WITH cells AS (SELECT {column} AS value FROM {table.name}),
        commonest AS (
            SELECT value, count(*) AS n FROM cells WHERE value <> ''
            GROUP BY value ORDER BY n DESC, value LIMIT 1)
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (value = '') AS n_empty,
        count(*) FILTER (value <> trim(value, ' ')) AS n_padded,
        count(*) FILTER (regexp_matches(value, '[^\x00-\x7f]')) AS n_non_ascii,
        count(DISTINCT nullif(value, '')) AS n_distinct,
        (SELECT value FROM commonest) AS top_value,
        coalesce((SELECT n FROM commonest), 0) AS top_count,
        CAST(max(length(value)) AS INTEGER) AS max_length
    FROM cells)""" for table in PROFILED_TABLES for column in table.columns
)
