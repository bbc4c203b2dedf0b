"""DuckDB reference queries that produce the expected results for the customer feed tests."""

from tablewright.plans.duckdb_sql import strip_sql


def _age(as_of: str) -> str:
    def month_day_time_sql(timestamp: str) -> str:
        return f"(month({timestamp}), day({timestamp}), {timestamp}::TIME)"

    is_before_birthday = (
        f"{month_day_time_sql(as_of)} < {month_day_time_sql('dob_date')}"
    )
    return f"(year({as_of}) - year(dob_date) - ({is_before_birthday})::INT)"


def _mean_sql(age_expr: str) -> str:
    return f"(((20 * sum({age_expr}) + count(*)) // (2 * count(*)))::INT * 0.1)::DECIMAL(5,1)"


_SEVEN_FIELDS_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 7)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z"

_VALIDATED_LINES = f"""
    SELECT *, CASE
        WHEN coalesce(text, '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(text, '{_SEVEN_FIELDS_PATTERN}') THEN 'field_count'
        WHEN list_contains(f, '') THEN 'empty_field'
        WHEN NOT regexp_full_match(f[5], '{_TIMESTAMP_PATTERN}') OR f[5] LIKE '0000%'
            OR NOT coalesce(try_cast(f[5] AS TIMESTAMP) <= run_at, false) THEN 'dob_date'
        WHEN NOT regexp_full_match(f[6], '[0-9]{{1,3}}') THEN 'dob_age' END AS reason
    FROM (
        SELECT *, list_transform(
            [{", ".join(f"regexp_extract(text, '^{_SEVEN_FIELDS_PATTERN}$', {n})" for n in range(1, 8))}],
            lambda raw: IF(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)) AS f
        FROM (SELECT *, {strip_sql("csv_line")} AS text FROM crm_feed WHERE line_no <> 0))"""

REJECTED_LINES = f"""
    SELECT file_id, line_no, run_at, reason, csv_line FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"""

PEOPLE = f"""
    SELECT file_id, line_no, run_at, f[1] AS gender, f[2] AS name_title, f[3] AS name_first,
        f[4] AS name_last, try_cast(f[5] AS TIMESTAMP) AS dob_date,
        try_cast(f[6] AS INT) AS dob_age, f[7] AS nat
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

LOADED_CUSTOMERS = f"""
    SELECT row_number() OVER (ORDER BY run_at, file_id, line_no) AS id, * EXCLUDE (run_at),
        run_at AS created_at
    FROM ({PEOPLE})"""

AGE_TREND = f"""
    WITH people AS MATERIALIZED (SELECT run_at, dob_date FROM ({PEOPLE})),
    means AS (
        SELECT created_at, {_mean_sql(_age("created_at"))} AS mean_age
        FROM (SELECT DISTINCT run_at AS created_at FROM people) JOIN people ON run_at <= created_at
        GROUP BY created_at)
    SELECT *, IF(current_avg_age > previous_avg_age,
        'User age is increasing!', 'User age is decreasing!') AS alert
    FROM (
        SELECT row_number() OVER w AS id, created_at, mean_age,
            round(mean_age)::INT AS current_avg_age,
            lag(round(mean_age)::INT, 1, 0) OVER w AS previous_avg_age
        FROM means WINDOW w AS (ORDER BY created_at))"""

CUSTOMER_AGES = f"""
    SELECT file_id, line_no, nat, gender, dob_age, {_age("run_at")}::INT AS age_on_arrival,
        {_age("last_run")}::INT AS age
    FROM ({PEOPLE}), (SELECT max(run_at) AS last_run FROM crm_feed)"""

AGE_BY_NATIONALITY = f"""
    SELECT nat, gender, count(*) AS person_count, min(age) AS min_age, max(age) AS max_age,
        {_mean_sql("age")} AS mean_age, count(*) FILTER (dob_age <> age_on_arrival) AS misstated_count
    FROM ({CUSTOMER_AGES}) GROUP BY nat, gender"""

AVERAGE_AGE = f"""
    SELECT count(*) AS person_count, {_mean_sql("age")} AS mean_age
    FROM ({CUSTOMER_AGES}) HAVING count(*) > 0"""

REPEATED_PEOPLE = f"""
    SELECT lower(trim(name_first, ' ')) AS name_first, lower(trim(name_last, ' ')) AS name_last,
        dob_date, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
        min(run_at) AS first_run_at, max(run_at) AS last_run_at
    FROM ({PEOPLE}) GROUP BY 1, 2, 3 HAVING count(*) > 1"""

RUNS_WITH_CUSTOMERS = f"""
    SELECT t.* EXCLUDE (mean_age), c.* EXCLUDE (created_at)
    FROM ({AGE_TREND}) t JOIN (
        SELECT created_at, count(*) AS new_customers, min(id) AS first_customer_id,
            max(id) AS last_customer_id, sum(length(name_first || name_last))::BIGINT AS name_length
        FROM ({LOADED_CUSTOMERS}) GROUP BY created_at
    ) c USING (created_at)"""
