"""Exact arithmetic on amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

MONEY_TOTAL_TYPE = "decimal(22,2)"

INCREASING = "increasing"
DECREASING = "decreasing"


def percent_of_sql(part: str, total: str) -> str:
    """Build SQL for ``part`` as a percentage of ``total``; see :func:`percent_of`."""
    part = f"CAST({part} AS DECIMAL(22,2))"
    total = f"nullif(CAST({total} AS DECIMAL(22,2)), 0)"
    # Avoid double rounding: decimal division could turn 0.0499999 into 0.05, which rounds to 0.1.
    # Subtracting the remainder first gives the exact number of whole basis points.
    scaled = f"({part} * 10000)"
    return f"CAST(round(({scaled} - {scaled} % {total}) / {total} * 0.01, 1) AS DECIMAL(22,1))"


def percent_of(part: str, total: str) -> Column:
    """Return ``100 * part / total``, rounded half away from zero to one decimal place.

    Both arguments name integer columns or decimal columns with a scale of at most 2. The result is
    null if ``total`` is 0.
    """
    return expr(percent_of_sql(part, total))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def direction(current: Column, previous: Column) -> Column:
    """Return ``increasing`` if the value rose, otherwise ``decreasing`` (even if unchanged)."""
    return when(current > previous, INCREASING).otherwise(DECREASING)


def double_literal_sql(value: float) -> str:
    """Format a double as a full-precision SQL literal, including NaN and infinity."""
    return f"double('{float(value)!r}')"
