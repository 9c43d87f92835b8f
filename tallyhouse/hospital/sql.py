"""What the hospital queries compute, stated as DuckDB SQL over the raw tables.

The statements favour plainness over speed. The tests compare each query with its statement.
"""

from __future__ import annotations

from tallyhouse.functions import sql
from tallyhouse.hospital.deliveries import DELIVERY_HEADER, VISIT_FIELDS

_NAMES = f"""{sql.strip_digits("first_name")} AS first_name,
    {sql.strip_digits("last_name")} AS last_name"""
_HISTORY = "(PARTITION BY patient_id ORDER BY start_ts, encounter_id)"
_GAP_DAYS = f"CAST(start_ts AS DATE) - CAST(lag(start_ts) OVER {_HISTORY} AS DATE)"

_VISITS = f"""
    WITH joined AS (
        SELECT e.id AS encounter_id, p.id AS patient_id, first_name, last_name, birth_date,
            death_date, race, gender, state_name, county, org_name, pay_name AS payer_name,
            encounter_class, start_time, stop_time, base_encounter_cost, total_claim_cost,
            payer_coverage
        FROM encounters e
        JOIN patients p ON p.id = e.patient
        JOIN organizations o ON o.id = e.organization
        JOIN payers y ON y.id = e.payer),
    visits AS (
        SELECT encounter_id, patient_id, {_NAMES},
            {sql.parse_iso_date("birth_date")} AS birth_date, {sql.parse_iso_date("death_date")} AS death_date,
            race, gender, state_name, county, org_name, payer_name, encounter_class,
            {sql.parse_iso_timestamp("start_time")} AS start_ts, {sql.parse_iso_timestamp("stop_time")} AS stop_ts,
            {sql.parse_money("base_encounter_cost")} AS base_encounter_cost,
            {sql.parse_money("total_claim_cost")} AS total_claim_cost,
            {sql.parse_money("payer_coverage")} AS payer_coverage
        FROM joined),
    distinct_visits AS (SELECT DISTINCT * FROM visits),
    histories AS (
        SELECT *, {_GAP_DAYS} AS gap_days, lag(encounter_id) OVER {_HISTORY} AS previous_id
        FROM distinct_visits WHERE start_ts IS NOT NULL)
"""

_PROCEDURES = f"""
    WITH procedures AS (
        SELECT e.id AS encounter_id, p.id AS patient_id, {_NAMES}, gender, county, encounter_class,
            {sql.parse_iso_timestamp("x.start_time")} AS start_ts, {sql.parse_iso_timestamp("x.stop_time")} AS stop_ts,
            {sql.parse_money("base_cost")} AS base_cost, {sql.parse_money("payer_coverage")} AS payer_coverage
        FROM patient_procedures x
        JOIN encounters e ON e.id = x.encounter
        JOIN patients p ON p.id = x.patient)
"""

CLEAN_VISITS = f"{_VISITS} SELECT * FROM visits"
CLEAN_PROCEDURES = f"{_PROCEDURES} SELECT * FROM procedures"
VISIT_HISTORIES = f"{_VISITS} SELECT * FROM histories"


def _date_with_label(date: str) -> str:
    return f"""{date}, if(coalesce({date}, '') = '', 'NOT GIVEN',
        CAST({sql.parse_iso_date(date)} AS VARCHAR)) AS {date}_label"""


MISSING_DATE_LABELS = f"""{_VISITS}
    SELECT encounter_id, patient_id, {_date_with_label("birth_date")}, {_date_with_label("death_date")}
    FROM joined"""

DUPLICATE_AUDIT = _VISITS + sql.select_excess_duplicates(
    "joined",
    """encounter_id, patient_id, first_name, last_name, birth_date, death_date, race, gender,
    state_name, county, org_name, payer_name, start_time, stop_time, base_encounter_cost,
    total_claim_cost, payer_coverage""",
    allowed=2,
)


def _build_check_query(name: str, table: str, fails: str) -> str:
    return f"""SELECT '{name}' AS check_name, (SELECT count(*) FROM {table}) AS n_checked,
        (SELECT count(*) FROM {table} t WHERE {fails}) AS n_failed"""


def _is_orphan_key(key: str, table: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {table} k WHERE k.id = t.{key})"


INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _build_check_query(
            "encounter_patient", "encounters", _is_orphan_key("patient", "patients")
        ),
        _build_check_query(
            "encounter_organization",
            "encounters",
            _is_orphan_key("organization", "organizations"),
        ),
        _build_check_query(
            "encounter_payer", "encounters", _is_orphan_key("payer", "payers")
        ),
        _build_check_query(
            "encounter_stop_before_start",
            "encounters",
            f"{sql.parse_iso_timestamp('stop_time')} < {sql.parse_iso_timestamp('start_time')}",
        ),
        _build_check_query(
            "procedure_patient",
            "patient_procedures",
            _is_orphan_key("patient", "patients"),
        ),
        _build_check_query(
            "procedure_encounter",
            "patient_procedures",
            _is_orphan_key("encounter", "encounters"),
        ),
        _build_check_query(
            "procedure_patient_mismatch",
            "patient_procedures",
            "EXISTS (FROM encounters e WHERE e.id = t.encounter AND e.patient <> t.patient)",
        ),
    ]
)

_TIMES = {name: sql.parse_iso_timestamp(name) for name in ("start_time", "stop_time")}
_COSTS = ("base_encounter_cost", "total_claim_cost", "payer_coverage")

CONVERSION_LOSSES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({sql.count_conversion_failures(table, converted)})"
    for table, converted in {
        "encounters": _TIMES | {name: sql.parse_money(name) for name in _COSTS},
        "patient_procedures": _TIMES | {"base_cost": sql.parse_money("base_cost")},
        "patients": {
            name: sql.parse_iso_date(name) for name in ("birth_date", "death_date")
        },
    }.items()
)

READMISSIONS_BY_CLASS = f"""{_VISITS}
    SELECT encounter_class, count(*) AS readmission_count
    FROM (SELECT encounter_class FROM visits WHERE start_ts IS NOT NULL QUALIFY {_GAP_DAYS} <= 30)
    GROUP BY encounter_class"""

READMISSIONS_BY_PATIENT = f"""{_VISITS}
    SELECT patient_id, count(*) AS n_visits, count(*) FILTER (gap_days <= 30) AS n_readmissions,
        CAST(min(start_ts) AS DATE) AS first_day, CAST(max(start_ts) AS DATE) AS last_day
    FROM histories GROUP BY patient_id"""

ADMISSIONS_OVER_TIME = f"""{_VISITS}
    SELECT CAST(date_trunc('month', start_ts) AS DATE) AS visit_month, encounter_class,
        count(*) AS n_visits, count(DISTINCT patient_id) AS n_patients,
        count(*) FILTER (gap_days <= 30) AS n_readmissions,
        count(DISTINCT patient_id) FILTER (gap_days <= 30) AS n_readmitted_patients
    FROM histories GROUP BY ALL"""

CARE_EPISODES = f"""{_VISITS},
    numbered AS (
        SELECT *, CAST(sum(if(gap_days <= 30, 0, 1)) OVER {_HISTORY} AS INTEGER) AS episode_number
        FROM histories)
    SELECT patient_id, episode_number,
        first(encounter_id ORDER BY start_ts, encounter_id) AS first_encounter_id,
        min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts, count(*) AS n_visits,
        {sql.money_sum("total_claim_cost")} AS total_claim
    FROM numbered GROUP BY ALL"""

_IDENTIFIED = f"""{_VISITS},
    identified AS (
        SELECT DISTINCT v.*, e.organization AS organization_id, e.payer AS payer_id
        FROM distinct_visits v JOIN encounters e ON e.id = v.encounter_id)
"""

_STAYS = f"""{_IDENTIFIED},
    stays AS (
        SELECT patient_id, organization_id, org_name, CAST(start_ts AS DATE) AS first_day,
            CAST(stop_ts AS DATE) AS last_day
        FROM identified
        WHERE start_ts <= stop_ts
            AND {sql.ascii_lower(sql.trim_spaces("encounter_class"))} = 'inpatient')
"""

DAILY_CENSUS = f"""{_STAYS},
    days AS (
        SELECT *, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS census_day
        FROM stays)
    SELECT organization_id, org_name, census_day,
        count(*) FILTER (census_day = first_day) AS n_admitted,
        count(*) FILTER (census_day = last_day) AS n_discharged,
        count(*) FILTER (census_day < last_day) AS n_present
    FROM days GROUP BY ALL"""

RETURNS_AFTER_DISCHARGE = f"""{_STAYS},
    discharges AS (
        SELECT organization_id, org_name, EXISTS (
            FROM stays later WHERE later.patient_id = stay.patient_id
                AND later.first_day - stay.last_day BETWEEN 1 AND 30) AS returned
        FROM stays stay)
    SELECT organization_id, org_name, count(*) AS n_discharges,
        count(*) FILTER (returned) AS n_returns, 100 * n_returns / n_discharges AS return_pct
    FROM discharges GROUP BY organization_id, org_name"""

PERFORMANCE_SCORECARD = f"""{_IDENTIFIED},
    compared AS (
        SELECT *, avg(cost) OVER peers AS peer_cost, avg(stay) OVER peers AS peer_stay
        FROM (
            SELECT *, total_claim_cost AS cost, date_sub('hour', start_ts, stop_ts) / 24 AS stay,
                year(start_ts) - year(birth_date) AS age
            FROM identified)
        WINDOW peers AS (
            PARTITION BY if(age >= 0, age // 10, NULL), {sql.normalize_label("encounter_class")}))
    SELECT organization_id, org_name, count(*) AS n_visits,
        avg(cost) AS avg_cost, avg(peer_cost) FILTER (cost IS NOT NULL) AS expected_cost,
        avg(stay) AS avg_stay_days, avg(peer_stay) FILTER (stay IS NOT NULL) AS expected_stay_days
    FROM compared GROUP BY organization_id, org_name"""

STANDARDIZED_CLASSES = f"""{_VISITS},
    standardized AS ({sql.standardize_labels("distinct_visits", "encounter_class")})
    SELECT s.encounter_class, count(*) AS n_visits, count(DISTINCT s.patient_id) AS n_patients,
        count(*) FILTER (gap_days <= 30) AS readmission_count,
        avg(date_sub('hour', s.start_ts, s.stop_ts)) / 24 AS avg_stay_days,
        avg(s.total_claim_cost) AS avg_cost
    FROM standardized s LEFT JOIN histories USING (encounter_id) GROUP BY s.encounter_class"""

NAME_PREVIEW = f"""{_VISITS}
    SELECT patient_id, first_name, {sql.strip_digits("first_name")} AS first_name_new,
        last_name, {sql.strip_digits("last_name")} AS last_name_new, count(*) AS n_rows
    FROM joined GROUP BY ALL"""

COVERAGE_WITHOUT_COPIES = f"""
    WITH performed AS (
        SELECT e.id, e.encounter_class, x.code, {sql.parse_money("payer_coverage")} AS coverage
        FROM (SELECT DISTINCT * FROM patient_procedures) x
        JOIN (SELECT DISTINCT * FROM encounters) e ON e.id = x.encounter
        JOIN patients p ON p.id = x.patient),
    grouped AS (
        SELECT unnest(['all', 'class', 'procedure']) AS grain,
            unnest([NULL, encounter_class, code]) AS group_label, id, coverage
        FROM performed
        UNION ALL SELECT 'all', NULL, NULL, NULL),
    per_visit AS (SELECT *, count(id) AS n FROM grouped GROUP BY ALL)
    SELECT grain, group_label, CAST(sum(n) AS BIGINT) AS n_procedures, count(id) AS n_visits,
        CAST(sum(if(coverage > 0, n, 0)) AS BIGINT) AS n_covered,
        CAST(sum(if(coverage = 0, n, 0)) AS BIGINT) AS n_uncovered,
        {sql.ratio("100 * n_covered", "n_procedures")} AS covered_pct,
        {sql.money_sum("if(coverage > 0, coverage, NULL)")} AS covered_amount
    FROM per_visit GROUP BY grain, group_label"""

LENGTH_OF_STAY = f"""{_VISITS}
    SELECT encounter_class, avg(date_sub('hour', start_ts, stop_ts)) / 24 AS avg_stay_days
    FROM visits GROUP BY encounter_class"""

AVERAGE_COST = f"""{_VISITS}
    SELECT encounter_class, avg(total_claim_cost) AS avg_cost FROM visits GROUP BY ALL"""

COST_COVERAGE_TREND = f"""{_VISITS},
    amounts AS (
        SELECT CAST(year(start_ts) AS INTEGER) AS visit_year, payer_name,
            if(payer_coverage IS NULL, NULL, total_claim_cost) AS claim,
            if(total_claim_cost IS NULL, NULL, payer_coverage) AS covered
        FROM distinct_visits)
    SELECT CASE grouping(visit_year, payer_name)
            WHEN 0 THEN 'year_payer' WHEN 1 THEN 'year' WHEN 2 THEN 'payer' ELSE 'all' END AS grain,
        visit_year, payer_name, count(*) AS n_visits,
        {sql.money_sum("claim")} AS total_claim, {sql.money_sum("covered")} AS total_covered,
        {sql.ratio("100 * sum(covered)", "sum(claim)")} AS covered_pct
    FROM amounts GROUP BY CUBE (visit_year, payer_name)"""

COVERAGE_RATIO = f"""{_PROCEDURES}
    SELECT encounter_id, encounter_class, payer_coverage,
        {sql.ratio("100 * sum(payer_coverage) OVER ()", "payer_coverage")} AS total_to_row_pct,
        {sql.ratio("100 * payer_coverage", "sum(payer_coverage) OVER ()")} AS share_pct
    FROM procedures"""

COVERED_TOTAL = f"""{_PROCEDURES}
    SELECT {sql.money_sum("payer_coverage")} AS covered_amount
    FROM procedures WHERE payer_coverage > 0"""

PROCEDURE_COVERAGE = f"""{_PROCEDURES}
    SELECT encounter_class, count(*) AS n_procedures,
        count(*) FILTER (payer_coverage > 0) AS n_covered,
        count(*) FILTER (payer_coverage = 0) AS n_uncovered,
        100 * n_covered / n_procedures AS covered_pct
    FROM procedures GROUP BY encounter_class"""

STORED_REPORTS = {
    "hospital_readmissions": READMISSIONS_BY_CLASS,
    "hospital_length_of_stay": LENGTH_OF_STAY,
    "hospital_average_cost": AVERAGE_COST,
    "hospital_coverage_ratio": COVERAGE_RATIO,
    "hospital_covered_total": COVERED_TOTAL,
    "hospital_procedure_coverage": PROCEDURE_COVERAGE,
}


def _class_metric_subquery(figure: str, relation: str) -> str:
    return f"""(SELECT {figure} FROM {relation} r
        WHERE r.encounter_class IS NOT DISTINCT FROM classes.encounter_class)"""


CLASS_SUMMARY = f"""
    WITH all_visits AS ({CLEAN_VISITS}), all_procedures AS ({CLEAN_PROCEDURES}),
    covered AS (SELECT * FROM all_procedures WHERE payer_coverage > 0),
    returns AS ({READMISSIONS_BY_CLASS}), stays AS ({LENGTH_OF_STAY}), costs AS ({AVERAGE_COST}),
    classes AS (
        SELECT encounter_class FROM all_visits UNION SELECT encounter_class FROM all_procedures)
    SELECT encounter_class, {_class_metric_subquery("count(*)", "all_visits")} AS n_visits,
        coalesce({_class_metric_subquery("readmission_count", "returns")}, 0) AS readmission_count,
        {_class_metric_subquery("avg_stay_days", "stays")} AS avg_stay_days,
        {_class_metric_subquery("avg_cost", "costs")} AS avg_cost,
        {_class_metric_subquery("count(*)", "all_procedures")} AS n_procedures,
        {_class_metric_subquery("count(*)", "covered")} AS n_covered,
        {_class_metric_subquery(sql.money_sum("payer_coverage"), "covered")} AS covered_amount
    FROM classes"""


def _normalize_text(text: str) -> str:
    return f"nullif({sql.ascii_lower(sql.trim_spaces(text))}, '')"


PATIENT_LINKAGE = f"""
    WITH RECURSIVE records AS (
        SELECT id, nullif(birth_date, '') AS born, {_normalize_text("address")} AS home,
            {_normalize_text(sql.strip_digits("first_name"))} AS given_name,
            {_normalize_text(sql.strip_digits("last_name"))} AS family_name
        FROM patients),
    links AS (
        SELECT a.id, b.id AS other FROM records a JOIN records b USING (born, given_name)
        WHERE a.family_name = b.family_name OR a.home = b.home),
    reachable(id, other) AS (
        SELECT id, id FROM records
        UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other)
    SELECT id AS patient_id, min(other) AS person_id, count(*) AS n_records
    FROM reachable GROUP BY id"""

READMISSIONS_ACROSS_RECORDS = f"""
    WITH merged AS (
        SELECT encounter_id, person_id AS patient_id, encounter_class, start_ts
        FROM ({CLEAN_VISITS}) JOIN ({PATIENT_LINKAGE}) USING (patient_id))
    SELECT encounter_class, count(*) AS readmission_count
    FROM (SELECT encounter_class FROM merged WHERE start_ts IS NOT NULL QUALIFY {_GAP_DAYS} <= 30)
    GROUP BY encounter_class"""

_HEADER = f"'{','.join(DELIVERY_HEADER).lower()}'"
_FIELD_LIST = ", ".join(VISIT_FIELDS)
_RECORD = "'^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(VISIT_FIELDS)) + "$'"
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '')
    AS {name}""" for name in VISIT_FIELDS
)

DELIVERED_VISITS = f"""
    WITH files AS (
        SELECT file_id, string_split(replace(
            regexp_replace(csv_text, '^(' || chr(65279) || '|ï»¿)', ''),
            chr(13) || chr(10), chr(10)), chr(10)) AS lines
        FROM encounter_files),
    numbered AS (
        SELECT file_id, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
        FROM files WHERE {sql.ascii_lower("lines[1]")} = {_HEADER}),
    good AS (
        SELECT *, regexp_extract(line, {_RECORD}, {list(VISIT_FIELDS)}) AS f FROM numbered
        WHERE regexp_matches(line, {_RECORD}) AND {sql.ascii_lower("line")} <> {_HEADER})
    SELECT file_id, CAST(line_number AS INTEGER) AS line_number, {_UNQUOTED_FIELDS} FROM good"""

CURRENT_VISITS = f"""
    WITH winners AS (
        SELECT {_FIELD_LIST}, file_id FROM ({DELIVERED_VISITS}) JOIN encounter_files USING (file_id)
        WHERE encounter_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY encounter_id
            ORDER BY received_at DESC, file_id DESC, line_number DESC) = 1),
    exported AS (SELECT DISTINCT * RENAME (id AS encounter_id) FROM encounters)
    SELECT *, if(encounter_id IN (SELECT id FROM encounters), 'updated', 'inserted') AS change_kind
    FROM winners
    UNION ALL
    SELECT {_FIELD_LIST}, NULL, 'kept' FROM exported ANTI JOIN winners USING (encounter_id)"""

_CLAIMS = f"""{_IDENTIFIED}
    SELECT CAST(date_trunc('month', start_ts) AS DATE) AS visit_month, payer_id,
        coalesce(total_claim_cost, 0) AS claim, coalesce(payer_coverage, 0) AS covered
    FROM identified"""

RESTATED_CLAIMS = f"""
    WITH corrected AS (SELECT * RENAME (encounter_id AS id) FROM ({CURRENT_VISITS})),
    claims AS (
        SELECT *, true AS old FROM ({_CLAIMS})
        UNION ALL SELECT *, false FROM ({_CLAIMS.replace("encounters e", "corrected e")}))
    SELECT visit_month, payer_id,
        count(*) FILTER (old) AS visits_before, count(*) FILTER (NOT old) AS visits_after,
        {sql.money_sum("if(old, claim, 0)")} AS claim_before,
        {sql.money_sum("if(old, 0, claim)")} AS claim_after,
        {sql.money_sum("if(old, covered, 0)")} AS covered_before,
        {sql.money_sum("if(old, 0, covered)")} AS covered_after
    FROM claims GROUP BY ALL"""
