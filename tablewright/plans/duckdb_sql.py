"""DuckDB SQL builders shared by the per-package ``duckdb_sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence


def strip_sql(expr: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build a percentage rounded to one decimal, half away from zero, using integer arithmetic."""
    numerator, denominator = (
        f"(({expr})::DECIMAL(30,2) * 100)::HUGEINT" for expr in (numerator, denominator)
    )
    tenths = f"(2000 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({tenths}))::DECIMAL(30,0) * 0.1)::DECIMAL(22,1)"


def times(*dates: str) -> str:
    """Build a query with one row per date, as a midnight timestamp in column ``t``."""
    return " UNION ALL ".join(f"SELECT TIMESTAMP '{date}' AS t" for date in dates)


def entries(table: str, key_col: str, value_cols: str, start: str = "-infinity") -> str:
    """Build a changelog query: the table's rows as inserts at ``start``, plus deduplicated edits."""
    return f"""
        SELECT {key_col}, {value_cols}, TIMESTAMP '{start}' AS edited_at, NULL::BIGINT AS edit_id,
            'insert' AS op
        FROM {table}
        UNION ALL
        SELECT DISTINCT {key_col}, {value_cols}, edited_at, edit_id, op
        FROM source_edits WHERE {key_col} IS NOT NULL"""


def snapshots_sql(table: str, key_col: str, value_cols: str, as_of_query: str) -> str:
    """Build a query for the table's snapshot as of each timestamp ``t`` in ``as_of_query``."""
    return f"""
        SELECT t, {key_col}, {value_cols} FROM ({entries(table, key_col, value_cols)}) JOIN ({as_of_query}) ON edited_at <= t
        QUALIFY op <> 'delete' AND row_number() OVER (
            PARTITION BY t, {key_col} ORDER BY edited_at DESC, edit_id DESC NULLS LAST) = 1"""


def versions(snapshots_query: str, key_col: str, tracked_cols: Sequence[str]) -> str:
    """Build an SCD Type 2 history query from snapshots taken at timestamps ``t``.

    If a key is missing from a snapshot, its current version stays open.
    """
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in tracked_cols
    )
    return f"""
        SELECT * EXCLUDE (t), t AS updated_at, t AS valid_from,
            lead(t) OVER (PARTITION BY {key_col} ORDER BY t) AS valid_to
        FROM (
            SELECT * FROM ({exclude_duplicate_keys_sql(snapshots_query, key_col)})
            WINDOW w AS (PARTITION BY {key_col} ORDER BY t)
            QUALIFY row_number() OVER w = 1 OR {has_changed})"""


def exclude_duplicate_keys_sql(snapshots_query: str, key_col: str) -> str:
    """Build a query that drops all rows whose key is duplicated within the snapshot at ``t``."""
    return f"SELECT * FROM ({snapshots_query}) QUALIFY count(*) OVER (PARTITION BY t, {key_col}) = 1"


def aggregate_per_column_sql(
    table: str, columns: Sequence[str], agg_template: str
) -> str:
    """Build a query with one row per column, substituting its name for ``{c}`` in the template."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {column_no} AS column_no, {agg_template.format(c=name)} "
        f"FROM {table}"
        for column_no, name in enumerate(columns, start=1)
    )
