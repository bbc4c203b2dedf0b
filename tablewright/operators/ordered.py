"""Skew-tolerant window operations for groups of any size.

A window function sorts each group in a single task, which does not scale when one group holds a
third of a large table, or when the whole table is one sequence. :class:`OrderedRows`
range-partitions such groups into slices of consecutive rows, using sampled split points. Windows
then run within each slice, and a one-row aggregate per slice carries its contribution over to the
other slices. The sample only affects load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tablewright.operators.joins import join_null_safe

# Spark config key for the maximum number of rows a group can have before it is split into slices.
MAX_UNSPLIT_GROUP_ROWS_KEY = "spark.tablewright.maxWholeGroupRows"

_DEFAULT_MAX_UNSPLIT_GROUP_ROWS = "32768"
_MAX_SLICE_ROWS = 4_000_000
_MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class _SumScan:
    value: Column
    whole_group: bool

    def within_slice(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        end = Window.unboundedFollowing if self.whole_group else Window.currentRow
        return F.sum(self.value).over(_window_frame(window, order_by, end))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def from_other_slices(self, summary: Column, group_window: WindowSpec) -> Column:
        return (
            replace(self, value=summary).within_slice(group_window, [_SLICE_COLUMN])
            - summary
        )

    def merge(self, local: Column, carry: Column) -> Column:
        return local + coalesce(carry, lit(0))


@dataclass(frozen=True)
class _NearestNonNullScan:
    value: Column
    ahead: bool
    end: int

    def within_slice(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        # Look ahead by reversing the sort order, because Spark re-evaluates a frame that extends
        # to the end of the partition for every row.
        return last(self.value, ignorenulls=True).over(
            _window_frame(window, order_by, self.end, self.ahead)
        )

    def summary(self, sort_key: Column) -> Column:
        agg_fn = min_by if self.ahead else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), sort_key))

    def from_other_slices(self, summary: Column, group_window: WindowSpec) -> Column:
        return replace(self, value=summary, end=-1).within_slice(
            group_window, [_SLICE_COLUMN]
        )

    def merge(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


Scan = _SumScan | _NearestNonNullScan


def running_sum(value: Column) -> Scan:
    """Sum ``value`` up to and including the current row. ``value`` must not be null."""
    return _SumScan(value, whole_group=False)


def group_sum(value: Column) -> Scan:
    """Sum ``value`` over the current row's entire group. ``value`` must not be null."""
    return _SumScan(value, whole_group=True)


def last_non_null(value: Column) -> Scan:
    """Find the nearest non-null value at or before the current row."""
    return _NearestNonNullScan(value, ahead=False, end=0)


def next_non_null(value: Column) -> Scan:
    """Find the nearest non-null value at or after the current row."""
    return _NearestNonNullScan(value, ahead=True, end=0)


def previous(value: Column) -> Scan:
    """Find the nearest non-null value strictly before the current row."""
    return _NearestNonNullScan(value, ahead=False, end=-1)


def lead_non_null(value: Column) -> Scan:
    """Find the nearest non-null value strictly after the current row."""
    return _NearestNonNullScan(value, ahead=True, end=-1)


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``by`` and sorted ascending by ``order_by``, to which scans add columns::

        OrderedRows.of(orders, ["entered_at", "orderid"], by=["customerid"]).add(
            spent=running_sum(F.col("amount")), last_amount=previous(F.col("amount"))
        ).rows

    ``order_by`` should be unique within a group, since tied rows stay in the same slice. The input
    is read several times, a few columns at a time, so checkpoint it if it is expensive to compute.
    """

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _is_sliced: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        by: Sequence[str] = (),
        max_unsplit_rows: int | None = None,
    ) -> OrderedRows:
        """Slice groups larger than ``max_unsplit_rows``, which defaults to the session config."""
        conf = df.sparkSession.conf
        max_rows = max_unsplit_rows or int(
            conf.get(MAX_UNSPLIT_GROUP_ROWS_KEY, _DEFAULT_MAX_UNSPLIT_GROUP_ROWS)
        )
        group_hash = xxhash64(*by) if by else lit(0)
        sort_key = struct(group_hash.alias("_group"), *order_by)
        points_by_group = _choose_split_points(df, sort_key, max_rows)
        if not points_by_group:
            return cls(df, by, order_by, None)
        is_sliced = group_hash.isin(list(points_by_group))
        split_points = [
            point for group_points in points_by_group.values() for point in group_points
        ]
        return cls(
            _assign_slices(df, when(is_sliced, sort_key), split_points),
            by,
            order_by,
            is_sliced,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column | str) -> OrderedRows:
        return replace(self, _rows=self._rows.where(condition))

    def add(self, /, **scans: Scan) -> OrderedRows:
        """Add or replace a column for each scan."""
        partition_keys = (
            self._by if self._is_sliced is None else [*self._by, _SLICE_COLUMN]
        )
        slice_window = Window.partitionBy(*partition_keys)
        df = self._rows.withColumns(
            {
                name: scan.within_slice(slice_window, self._order)
                for name, scan in scans.items()
            }
        )
        if self._is_sliced is not None:
            carry_columns = {name: f"_carried_{name}" for name in scans}
            # Safe to broadcast: one row per slice, at most 2 * _MAX_SLICES for any input size.
            carry_df = broadcast(self._carry(scans).withColumnsRenamed(carry_columns))
            merged = {
                name: scans[name].merge(col(name), col(carry_columns[name]))
                for name in scans
            }
            df = join_null_safe(df, carry_df, partition_keys, "left").withColumns(
                merged
            )
            df = df.drop(*carry_columns.values())
        return replace(self, _rows=df)

    def _carry(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the values each slice carries over from the other slices of its group."""
        sort_key = struct(*self._order) if len(self._order) > 1 else col(self._order[0])
        group_window = Window.partitionBy(*self._by)
        return (
            self._rows.where(self._is_sliced)
            .groupBy(*self._by, _SLICE_COLUMN)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
            .withColumns(
                {
                    name: scan.from_other_slices(col(name), group_window)
                    for name, scan in scans.items()
                }
            )
        )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, beginning at ``start``."""
    numbered = (
        OrderedRows.of(df, order_by).add(**{output_column: running_sum(lit(1))}).rows
    )
    return numbered.withColumn(output_column, col(output_column) + (start - 1))


def join_as_of(
    facts: DataFrame,
    states: DataFrame,
    key: str,
    fact_time: str,
    state_time: str,
    fact_id: str,
    state_id: str,
) -> DataFrame:
    """Join each fact to the attributes of its key's latest state at or before the fact's time.

    The attributes are null if no state matches. A state with a null time sorts before all others,
    and the highest ``state_id`` breaks ties between states. Both ids are integers; ``fact_id`` lets
    many facts with the same timestamp be spread across tasks.

    Facts and states are unioned and sorted into one sequence. A range join on key and period would
    instead compare each fact with every state of its key, which is quadratic for a hot key.
    """
    attributes = [
        name for name in states.columns if name not in (key, state_time, state_id)
    ]
    state_changes = states.dropna(subset=[key]).select(
        key,
        col(state_time).alias(fact_time),
        col(state_id).alias(fact_id),
        lit(False).alias("_is_fact"),
        struct(*attributes).alias("_state"),
    )
    events = facts.withColumn("_is_fact", lit(True)).unionByName(state_changes, True)
    ordered = OrderedRows.of(events, [fact_time, "_is_fact", fact_id], by=[key])
    filled = ordered.add(_state=last_non_null(col("_state"))).rows
    return filled.where("_is_fact").select(*facts.columns, "_state.*")


def _window_frame(
    window: WindowSpec, order_by: Sequence[str], end: int, reverse: bool = False
) -> WindowSpec:
    ordered = window.orderBy(*map(desc if reverse else asc, order_by))
    return ordered.rowsBetween(Window.unboundedPreceding, end)


def _choose_split_points(
    df: DataFrame, sort_key: Column, max_unsplit_rows: int
) -> dict[int, list[str]]:
    """Return ascending split points, as JSON, for each group that is too large for one task."""
    conf = df.sparkSession.conf
    min_slice_rows = max(max_unsplit_rows // 32, 1)
    row_count = df.count()
    if row_count <= max_unsplit_rows:
        return {}
    target_slices = _SLICES_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    slice_rows = max(
        min_slice_rows,
        min(row_count / target_slices, _MAX_SLICE_ROWS),
        row_count / _MAX_SLICES,
    )
    stride = min(_SAMPLES_PER_SLICE, int(slice_rows))
    fraction = stride / slice_rows
    sample = (
        df.select(sort_key.alias("place"))
        .sample(fraction, seed=0)
        # Limit in hash order to downsample uniformly; sort key order would drop the highest keys.
        .orderBy(xxhash64("place"))
        .limit(_MAX_SLICES * stride)
        .orderBy("place")
        .select("place._group", to_json("place"))
        .collect()
    )
    points_by_group = {}
    for group_hash, group_rows in groupby(sample, key=lambda row: row[0]):
        points = [point for _, point in group_rows]
        if len(points) > max(stride, max_unsplit_rows * fraction):
            points_by_group[group_hash] = points[stride::stride]
    return points_by_group


def _assign_slices(
    df: DataFrame, sort_key: Column, split_points: Sequence[str]
) -> DataFrame:
    """Add the slice index: the number of ascending split points <= ``sort_key``, or 0 for null.

    Uses a binary search with one projection per step, which keeps it in generated code.
    """
    df = df.withColumns({"_place": sort_key, _SLICE_COLUMN: lit(0)})
    points_array = from_json(
        lit(f"[{','.join(split_points)}]"), ArrayType(df.schema["_place"].dataType)
    )
    df = df.withColumn("_cuts", points_array)
    for bit in reversed(range(len(split_points).bit_length())):
        candidate = f"{_SLICE_COLUMN} + {1 << bit}"
        step_sql = (
            f"IF(_place >= get(_cuts, {candidate} - 1), {candidate}, {_SLICE_COLUMN})"
        )
        df = df.withColumn(_SLICE_COLUMN, expr(step_sql))
    return df.drop("_place", "_cuts")
