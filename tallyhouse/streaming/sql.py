"""DuckDB reference queries over the raw tables for each stream's expected final output.

The tests compare each stream's table with its reference query after all rows are processed.
"""

from __future__ import annotations

from tallyhouse.functions import sql
from tallyhouse.hospital.sql import VISIT_HISTORIES
from tallyhouse.jobs.sql import SKILL_MENTIONS
from tallyhouse.sales.sql import CLEAN_LINES

DAILY_REVENUE = f"""
    SELECT CAST(order_ts AS DATE) AS order_day, product, count(*) AS n_lines,
        {sql.money_sum("quantity * CAST(price_each AS DECIMAL(24, 2))")} AS revenue
    FROM ({CLEAN_LINES}) GROUP BY ALL"""

WEEKLY_SKILL_DEMAND = f"""
    SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week_start, skill,
        count(*) AS demand_count, CAST(sum(applicants) AS BIGINT) AS applicants
    FROM ({SKILL_MENTIONS}) GROUP BY ALL"""

READMISSION_ALERTS = f"""
    SELECT encounter_id, patient_id, encounter_class, start_ts,
        previous_id AS previous_encounter_id, CAST(gap_days AS INTEGER) AS gap_days
    FROM ({VISIT_HISTORIES}) WHERE gap_days <= 30"""

CLAIM_CHECKS = f"""
    WITH visits AS (
        SELECT DISTINCT id AS encounter_id, {sql.parse_money("total_claim_cost")} AS claim,
            {sql.parse_money("base_encounter_cost")} AS base
        FROM encounters),
    items AS (
        SELECT encounter AS encounter_id, count(*) AS n_procedures,
            {sql.money_sum(f"coalesce({sql.parse_money('base_cost')}, 0)")} AS procedure_cost
        FROM (SELECT DISTINCT * FROM patient_procedures) GROUP BY encounter)
    SELECT encounter_id, n_procedures, procedure_cost, claim AS total_claim_cost,
        claim - base - procedure_cost AS other_cost, coalesce(other_cost < 0, false) AS is_short
    FROM visits JOIN items USING (encounter_id)"""
