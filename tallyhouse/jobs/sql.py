"""Reference DuckDB SQL for the job-market queries, over the raw `job_postings` table.

The statements favour readability over speed. Tests compare each query with its reference SQL.
"""

from __future__ import annotations

from tallyhouse.functions import sql

_COLUMNS = """job_title, company, job_location, experience_level, salary, required_skills, remote,
    easy_apply, applicants, date_posted"""
_REPAIRED_SALARY = "replace(replace(salary, 'â‚¬', '£'), 'Â', '')"
_APPLICANTS = "CAST(sum(applicants) AS BIGINT) AS applicants"

_TABLES = f"""
    WITH jobs AS (
        SELECT * REPLACE ({_REPAIRED_SALARY} AS salary,
            {sql.parse_integer("applicants")} AS applicants,
            {sql.parse_iso_date("date_posted")} AS date_posted)
        FROM (SELECT {_COLUMNS} FROM job_postings)),
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS posting FROM jobs),
    mentions AS (
        SELECT *, {sql.trim_spaces("unnest(string_split(required_skills, ', '))")} AS skill
        FROM numbered),
    skills AS (SELECT DISTINCT posting, skill, applicants FROM mentions WHERE skill <> ''),
    tokens AS (
        SELECT *, {sql.trim_spaces("unnest(string_split(salary, '- '))")} AS salary_token FROM jobs)
"""

CLEAN_POSTINGS = f"{_TABLES} SELECT * FROM jobs"
SKILL_MENTIONS = f"{_TABLES} SELECT * FROM mentions"
DUPLICATE_AUDIT = _TABLES + sql.select_excess_duplicates("jobs", _COLUMNS, allowed=1)

UNREADABLE_DATES = f"""
    SELECT date_posted, count(*) AS n_postings FROM job_postings
    WHERE date_posted IS NOT NULL AND {sql.parse_iso_date("date_posted")} IS NULL GROUP BY date_posted"""

CONVERSION_LOSSES = sql.count_conversion_failures(
    "job_postings",
    {
        "applicants": sql.parse_integer("applicants"),
        "date_posted": sql.parse_iso_date("date_posted"),
    },
)

SALARY_REPAIR_PREVIEW = f"""
    SELECT salary, {_REPAIRED_SALARY} AS salary_new,
        salary IS DISTINCT FROM salary_new AS is_changed, count(*) AS n_postings
    FROM job_postings GROUP BY salary"""

APPLICANTS_BY_COMPANY = (
    f"{_TABLES} SELECT company, {_APPLICANTS} FROM jobs GROUP BY ALL"
)

APPLICANTS_BY_EXPERIENCE = f"""{_TABLES}
    SELECT experience_level, {_APPLICANTS} FROM jobs GROUP BY ALL"""

POSTINGS_BY_LOCATION = f"""{_TABLES}
    SELECT job_location, count(*) AS n_postings FROM jobs GROUP BY ALL"""

POSTING_POPULARITY = f"""{_TABLES}
    SELECT company, job_location, salary, remote, {_APPLICANTS}, count(*) AS n_postings
    FROM jobs GROUP BY ALL"""


def _integer_percent(flag_value: str) -> str:
    n_matching = f"count(*) FILTER ({sql.ascii_lower('remote')} = '{flag_value}')"
    return (
        f"CAST((200 * {n_matching} + count(*)) // nullif(2 * count(*), 0) AS INTEGER)"
    )


REMOTE_SHARE = f"""{_TABLES}
    SELECT {_integer_percent("yes")} AS percent_remote, {_integer_percent("no")} AS percent_onsite
    FROM jobs"""

TOP_SKILLS = f"""{_TABLES}
    SELECT skill, count(*) AS demand_count FROM mentions GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10"""

SKILL_APPLICANTS = f"""{_TABLES}
    SELECT skill, count(*) AS demand_count, {_APPLICANTS} FROM mentions GROUP BY ALL"""

SKILLS_FOR_TITLE = f"""
    SELECT DISTINCT job_title, required_skills FROM job_postings
    WHERE {sql.ascii_lower("job_title")} = 'online data analyst'"""

SALARY_TOKENS_BY_LOCATION = f"""{_TABLES}
    SELECT salary_token, job_location, count(*) AS salary_count FROM tokens GROUP BY ALL"""

SALARY_TOKEN_FREQUENCY = f"""{_TABLES}
    SELECT remote, count(*) / count(DISTINCT salary_token) AS average_salary_count
    FROM tokens GROUP BY remote"""

WEEKEND_SPLIT = f"""{_TABLES}
    SELECT if(isodow(date_posted) <= 5, 'WEEKDAY', 'WEEKEND') AS day_type, {_APPLICANTS}
    FROM jobs GROUP BY ALL"""

WEEKEND_APPLICANTS = f"""{_TABLES}
    SELECT dayname(date_posted) AS day_name, {_APPLICANTS}
    FROM jobs WHERE date_posted IS NULL OR isodow(date_posted) > 5 GROUP BY ALL"""

_PAID = f"""{_TABLES},
    quoted AS (
        SELECT *, string_split(translate(salary, ', ' || chr(160), ''), '-') AS ends
        FROM numbered),
    paid AS (
        SELECT *, left(ends[1], 1) AS currency, list_avg([
            TRY_CAST(regexp_extract(x, '[0-9]+') AS DOUBLE) * if(x ILIKE '%k', 1000, 1)
            FOR x IN ends]) AS pay
        FROM quoted
        WHERE len(ends) <= 2 AND left(ends[1], 1) = left(ends[-1], 1)
            AND list_bool_and([regexp_full_match(x, '[£€$][0-9]{{1,9}}[kK]?') FOR x IN ends]))
"""

SALARY_LEVELS = _PAID + " UNION ALL ".join(
    f"""SELECT currency, '{grain}' AS grain, {label} AS group_label, count(*) AS n_postings,
        avg(pay) AS avg_salary FROM paid GROUP BY currency, group_label"""
    for grain, label in {
        "location": "job_location",
        "remote": "remote",
        "all": "NULL",
    }.items()
)

SKILL_PAY = f"""{_PAID},
    means AS (SELECT currency, avg(pay) AS mean FROM paid GROUP BY currency)
    SELECT currency, skill, count(*) AS n_postings, avg(pay) AS avg_salary,
        100 * avg_salary / max(mean) - 100 AS premium_pct
    FROM paid JOIN skills USING (posting) JOIN means USING (currency) GROUP BY currency, skill"""

SKILL_TRENDS = f"""{_TABLES},
    dated AS (
        SELECT posting, CAST(date_posted - DATE '1970-01-01' AS HUGEINT) AS day
        FROM numbered WHERE date_posted IS NOT NULL),
    sums AS (
        SELECT skill, count(*) AS n_with, sum(day) AS sum_with, (SELECT count(*) FROM dated) AS n,
            (SELECT sum(day) FROM dated) AS total, (SELECT sum(day * day) FROM dated) AS squares
        FROM skills JOIN dated USING (posting) GROUP BY skill)
    SELECT skill, n_with AS n_postings, 100 * n_with / n AS share_pct,
        36500 * {sql.ratio("n * sum_with - n_with * total", "n * squares - total * total")}
            AS points_per_year
    FROM sums"""

SKILL_APPLICANT_CORRELATION = f"""{_TABLES},
    sums AS (
        SELECT skill, count(*) AS n_with, sum(applicants) AS sum_with,
            (SELECT count(applicants) FROM jobs) AS n,
            (SELECT sum(applicants) FROM jobs) AS total,
            (SELECT sum(CAST(applicants AS HUGEINT) * applicants) FROM jobs) AS squares
        FROM skills WHERE applicants IS NOT NULL GROUP BY skill)
    SELECT skill, n_with AS n_postings, sum_with / n_with AS avg_with,
        {sql.ratio("total - sum_with", "n - n_with")} AS avg_without,
        (n * sum_with - n_with * total)
            / nullif(sqrt(n_with * (n - n_with)) * sqrt(n * squares - total * total), 0)
            AS correlation
    FROM sums"""

FREQUENT_SKILL_SETS = f"""{_TABLES},
    common AS (
        SELECT posting, skill FROM skills
        QUALIFY 100 * count(*) OVER (PARTITION BY skill) >= (SELECT count(*) FROM jobs)),
    subsets AS (
        WITH RECURSIVE grown(posting, members) AS (
            SELECT posting, [skill] FROM common
            UNION ALL
            SELECT posting, list_append(members, skill) FROM grown JOIN common USING (posting)
            WHERE len(members) < 4 AND skill > members[-1])
        SELECT * FROM grown WHERE len(members) >= 2)
    SELECT array_to_string(members, ', ') AS skill_set, CAST(len(members) AS INTEGER) AS n_skills,
        count(*) AS n_postings, count(*) / (SELECT count(*) FROM jobs) AS support
    FROM subsets GROUP BY members HAVING 100 * count(*) >= (SELECT count(*) FROM jobs)"""

# Maps each stored report to its SQL and the source columns for `applicants_total` and `count_total`.
_REPORTS = {
    "jobs_applicants_by_company": (APPLICANTS_BY_COMPANY, "applicants", "NULL"),
    "jobs_postings_by_location": (POSTINGS_BY_LOCATION, "NULL", "n_postings"),
    "jobs_remote_share": (REMOTE_SHARE, "NULL", "NULL"),
    "jobs_top_skills": (TOP_SKILLS, "NULL", "demand_count"),
    "jobs_salary_tokens_by_location": (
        SALARY_TOKENS_BY_LOCATION,
        "NULL",
        "salary_count",
    ),
    "jobs_salary_token_frequency": (SALARY_TOKEN_FREQUENCY, "NULL", "NULL"),
    "jobs_posting_popularity": (POSTING_POPULARITY, "applicants", "n_postings"),
    "jobs_skill_applicants": (SKILL_APPLICANTS, "applicants", "demand_count"),
    "jobs_applicants_by_experience": (APPLICANTS_BY_EXPERIENCE, "applicants", "NULL"),
    "jobs_weekend_applicants": (WEEKEND_APPLICANTS, "applicants", "NULL"),
    "jobs_weekend_split": (WEEKEND_SPLIT, "applicants", "NULL"),
}
STORED_REPORTS = {name: statement for name, (statement, _, _) in _REPORTS.items()}

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS n_rows,
        CAST(sum({applicants_col}) AS BIGINT) AS applicants_total,
        CAST(sum({count_col}) AS BIGINT) AS count_total FROM ({statement})"""
    for name, (statement, applicants_col, count_col) in _REPORTS.items()
)

RANKED_LABELS = f"""{_TABLES},
    labels AS (
        SELECT 'job_location' AS field_name, job_location AS label, applicants FROM jobs
        UNION ALL SELECT 'job_title', job_title, applicants FROM jobs
        UNION ALL SELECT 'skill', skill, applicants FROM mentions)
    SELECT field_name, label, count(*) AS demand_count, {_APPLICANTS},
        if(label IS NULL, NULL,
            rank() OVER (PARTITION BY field_name, label IS NULL ORDER BY count(*) DESC)
        ) AS demand_rank
    FROM ({sql.standardize_labels("labels", "label", within="field_name")}) GROUP BY field_name, label"""
