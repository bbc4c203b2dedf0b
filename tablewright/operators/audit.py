"""Not-null, unique-key and foreign-key checks, since Parquet tables don't enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

Tables = Mapping[str, DataFrame]


class RuleViolation(ValueError):
    """Raised when data violates a data quality rule that a load depends on."""


@dataclass(frozen=True)
class NotNull:
    """Count each null in ``column``, given as ``table.column``, as a violation."""

    column: str

    def audit(self, tables: Tables) -> DataFrame:
        values = _select_values(tables, self.column)
        return _summarize_violations(
            values, "not_null", self.column, "count(*)", "count_if(value IS NULL)"
        )


@dataclass(frozen=True)
class Unique:
    """Count each duplicate after a value's first occurrence as a violation. Nulls pass."""

    column: str

    def audit(self, tables: Tables) -> DataFrame:
        values = _select_values(tables, self.column)
        duplicate_count_sql = "count(value) - count(DISTINCT value)"
        return _summarize_violations(
            values, "unique", self.column, "count(*)", duplicate_count_sql
        )


@dataclass(frozen=True)
class ForeignKey:
    """Count each row with no match in the ``parent`` column as a violation. Nulls pass."""

    column: str
    parent: str

    def audit(self, tables: Tables) -> DataFrame:
        # Reduce both sides to distinct values first, so that a hot key can't skew the join.
        child_counts = (
            _select_values(tables, self.column)
            .groupBy("value")
            .agg(count("*").alias("uses"))
        )
        parent_keys = (
            _select_values(tables, self.parent)
            .distinct()
            .withColumn("found", lit(True))
        )
        orphan_count_sql = (
            "sum(uses) FILTER (WHERE value IS NOT NULL AND found IS NULL)"
        )
        joined = child_counts.join(parent_keys, "value", "left")
        return _summarize_violations(
            joined, "foreign_key", self.column, "sum(uses)", orphan_count_sql
        )


Rule = NotNull | Unique | ForeignKey


def audit(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: its kind, column, ``checked_rows``, ``violations`` and ``passed``."""
    report = reduce(DataFrame.union, (rule.audit(tables) for rule in rules))
    return report.withColumn("passed", col("violations") == 0)


def enforce_rules(
    tables: Tables, rules: Sequence[Rule], expected_rows: int | None = None
) -> None:
    """Raise :class:`RuleViolation` if a rule fails or its row count isn't ``expected_rows``."""
    errors = []
    for kind, column, checked_rows, violations, passed in audit(
        tables, rules
    ).collect():
        if not passed:
            errors.append(f"{violations} rows break the {kind} rule on {column}")
        if expected_rows not in (None, checked_rows):
            errors.append(
                f"{column} has {checked_rows} rows instead of {expected_rows}"
            )
    if errors:
        raise RuleViolation("; ".join(errors))


def _select_values(tables: Tables, column: str) -> DataFrame:
    table_name, column_name = column.split(".")
    return tables[table_name].select(col(column_name).alias("value"))


def _summarize_violations(
    df: DataFrame, kind: str, column: str, checked_sql: str, violations_sql: str
) -> DataFrame:
    return df.agg(
        lit(kind).alias("rule_kind"),
        lit(column).alias("column_name"),
        expr(f"coalesce({checked_sql}, 0) AS checked_rows"),
        expr(f"coalesce({violations_sql}, 0) AS violations"),
    )
