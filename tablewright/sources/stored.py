"""Schema-enforced Parquet tables with atomic loads, so that a job can be stopped and retried.

Plain Parquet has neither transactions nor MERGE. Here each load writes a new directory, adds a
manifest listing the directories that make up each partition, and then writes a commit marker.
Readers start from the latest committed manifest. Nothing is ever overwritten or deleted, so an
interrupted load leaves the table unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tablewright.operators.joins import join_null_safe
from tablewright.sources.folders import HadoopFolder

TOMBSTONE_COLUMN = "_removed"
ROWS_PER_FILE = 500_000
KEY_BUCKETS = 16
# Partition expression for rows that have no date column of their own.
LOAD_DATE_PARTITION = "current_date()"

_POSITION = "_position"
_PARTITION = "part"
_WHOLE = "all"
_CONTENTS = "_contents.json"
_COMMITTED = "_COMMITTED"
_ROWS, _COMPACTED = "rows", "compacted"
_LOADS_PER_FOLDER = 256

DataQualityCheck = Callable[[DataFrame], None]


def key_bucket(column: str, num_buckets: int = KEY_BUCKETS) -> str:
    """Return a hash-bucket partition expression for a table with lookups by ``column``."""
    return f"pmod(xxhash64(bigint(`{column}`)), {num_buckets})"


class _LoadId(NamedTuple):
    """The parts of a load's directory name. ``number`` is the latest caller-supplied number."""

    position: int = 0
    kind: str = _ROWS
    number: int | None = None
    attempt: str = ""

    @classmethod
    def of_folder(cls, name: str) -> _LoadId:
        _, position, kind, number, attempt = name.split("_")
        return cls(int(position), kind, int(number) if number else None, attempt)

    @property
    def folder(self) -> str:
        number = "" if self.number is None else self.number
        name = f"load_{self.position:08}_{self.kind}_{number}_{self.attempt}"
        return f"{self.position // _LOADS_PER_FOLDER:06}/{name}"


class _Manifest(NamedTuple):
    """Table state after a load: each partition's directories, oldest first, and job metadata."""

    partition_by: str | None
    folders: dict[str, list[str]]
    notes: dict[str, int]


class StoredTable:
    """A table that supports append and overwrite loads. It is created by its first load.

    Rows are cast to ``schema``, and a null in a ``NOT NULL`` column fails the load. Loads are
    idempotent if the caller gives them increasing numbers, such as micro-batch IDs.

    ``partition_by`` is a date or numeric SQL expression. Partitions can be read individually, and
    each is compacted independently once it spans more than ``compact_every`` directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        compact_every: int = 24,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._partition_by = partition_by
        self._compact_every = compact_every

    def exists(self) -> bool:
        return self.load_count() > 0

    def load_count(self) -> int:
        return self._last_load().position

    def has_load(self, load: int) -> bool:
        return self._last_load(before_load=load + 1).number == load

    def notes(self) -> dict[str, int]:
        """Return the latest value of each metadata entry passed to :meth:`append`."""
        return self._contents().notes

    def partitions(self, before_load: int | None = None) -> list[str]:
        return sorted(self._contents(before_load).folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of ``df`` map to."""
        if not self._partition_by:
            return [_WHOLE]
        return [name for (name,) in df.select(self._partition()).distinct().collect()]

    def read(
        self, before_load: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally from the snapshot before a numbered load.

        A missing table reads as empty.
        """
        return self._rows(self._paths(before_load, partitions))

    def append(
        self,
        df: DataFrame,
        load: int | None = None,
        check: DataQualityCheck | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Append rows. ``check`` validates them as written, and can raise to abort the commit."""
        self._commit(self._typed(df), load, check, notes=notes)

    def without_stored(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not already in the table."""
        return df.join(self.read(), list(key), "left_anti")

    def replace(
        self,
        df: DataFrame,
        load: int | None = None,
        check: DataQualityCheck | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table, or only ``partitions``. ``check`` works as in :meth:`append`."""
        df = self._typed(df)
        if partitions is None:
            self._commit(df, load, check, replaces=self.partitions())
        else:
            self._commit(
                df.where(self._partition().isin([*partitions])), load, check, partitions
            )

    def refresh(self, df: DataFrame, check: DataQualityCheck) -> None:
        """Overwrite the table with ``df``, writing only the partitions that changed.

        ``check`` validates the whole resulting table, and can raise to abort the commit.
        """
        changed_partitions = self._differing_partitions(df) if self.exists() else None
        unchanged_df = self.read(
            partitions=set(self.partitions()).difference(changed_partitions or ())
        )
        self.replace(
            df,
            check=lambda new_df: check(new_df.union(unchanged_df)),
            partitions=changed_partitions,
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact each partition that has changed since its last compaction.

        Files have at most ``rows_per_file`` rows; a partition gets up to twice the files it needs.
        """
        folders = self._contents().folders
        changed_partitions = [
            name
            for name, (base_folder, *delta_folders) in folders.items()
            if delta_folders or _LoadId.of_folder(base_folder).kind != _COMPACTED
        ]
        self._compact(changed_partitions, rows_per_file)

    def unused_folders(self) -> list[str]:
        """List unreferenced partition directories. They may be deleted between complete runs."""
        referenced = {
            (name, f)
            for name, folders in self._contents().folders.items()
            for f in folders
        }
        return [
            f"{self._folder.path}/{load.folder}/{_PARTITION}={name}"
            for load in map(_LoadId.of_folder, self._folder.find("*/load_*"))
            for name in self._partitions_in(load)
            if (name, load.folder) not in referenced
        ]

    def _typed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.selectExpr(*map(_cast_column_expr, self.schema), *extra_columns)

    def _partition(self) -> Column:
        value = F.expr(self._partition_by) if self._partition_by else lit(_WHOLE)
        return coalesce(value.cast("string"), lit("none")).alias(_PARTITION)

    def _differing_partitions(self, df: DataFrame) -> list[str]:
        """Return the partitions whose sum of row hashes differs between ``df`` and the table."""
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = xxhash64(*self.schema.names, *map(isnull, self.schema.names))
        new_df, old_df = (
            side_df.select(
                self._partition(),
                (sign * row_hash.cast("decimal(20,0)")).alias("digest"),
            )
            for sign, side_df in ((1, self._typed(df)), (-1, self.read()))
        )
        checksum_diffs_df = new_df.union(old_df).groupBy(_PARTITION).sum("digest")
        return [name for name, difference in checksum_diffs_df.collect() if difference]

    def _commit(
        self,
        df: DataFrame,
        load_number: int | None,
        check: DataQualityCheck | None,
        replaces: Collection[str] = (),
        notes: Mapping[str, int] | None = None,
    ) -> None:
        last_number = self._last_load().number
        if None not in (load_number, last_number) and load_number <= last_number:
            if self.has_load(load_number):
                return
            raise ValueError(
                f"Load {load_number} is older than the last load of {self._folder.path}."
            )
        if self._partition_by:
            df = df.select("*", self._partition())
        if self._partition_by not in (None, LOAD_DATE_PARTITION):
            # Rebalance so that tasks don't each write a small file into every partition.
            df = df.hint("rebalance", _PARTITION)
        folders = self._write(df, _ROWS, load_number, check, replaces, notes)
        self._compact(
            [name for name in folders if len(folders[name]) > self._compact_every]
        )

    def _compact(
        self, partitions: Sequence[str], rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        if not partitions:
            return
        df = self.read(partitions=partitions).select("*", self._partition())
        # One row per compacted partition, so this is small enough to broadcast.
        file_counts_df = df.groupBy(_PARTITION).agg(
            ceil(count("*") / rows_per_file).alias("_files")
        )
        file_bucket = pmod(xxhash64(*self.schema.names), "_files")
        bucketed_df = df.join(broadcast(file_counts_df), _PARTITION).repartition(
            _PARTITION, file_bucket
        )
        self._write(
            bucketed_df.drop("_files"),
            _COMPACTED,
            None,
            None,
            partitions,
            None,
            rows_per_file,
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        load_number: int | None,
        check: DataQualityCheck | None,
        replaces: Collection[str],
        notes: Mapping[str, int] | None,
        rows_per_file: int = 0,
    ) -> dict[str, list[str]]:
        """Commit a load that overwrites the partitions in ``replaces``.

        Returns the directories of every partition after the commit.
        """
        last_load = self._last_load()
        old_manifest = self._contents_after(last_load)
        load_number = last_load.number if load_number is None else load_number
        load = _LoadId(
            last_load.position + 1, kind, load_number, attempt=uuid.uuid4().hex[:12]
        )
        path = f"{self._folder.path}/{load.folder}"
        df = df.selectExpr("*", f"{load.position}L AS {_POSITION}")
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        if self._partition_by:
            writer.parquet(path, partitionBy=_PARTITION)
        else:
            writer.parquet(f"{path}/{_PARTITION}={_WHOLE}")
        written_partitions = self._partitions_in(load)
        if check:
            check(
                self._scan(
                    [f"{path}/{_PARTITION}={name}" for name in written_partitions],
                    self.schema,
                )
            )
        folders = {
            name: dirs
            for name, dirs in old_manifest.folders.items()
            if name not in replaces
        }
        folders |= {
            name: [*folders.get(name, ()), load.folder] for name in written_partitions
        }
        new_manifest = _Manifest(
            self._partition_by, folders, {**old_manifest.notes, **(notes or {})}
        )
        self._folder.write_text(
            f"{load.folder}/{_CONTENTS}", json.dumps(new_manifest._asdict())
        )
        self._folder.touch(f"{load.folder}/{_COMMITTED}")
        return folders

    def _partitions_in(self, load: _LoadId) -> list[str]:
        partition_dirs = self._folder.find(f"{load.folder}/{_PARTITION}=*")
        return [name.removeprefix(f"{_PARTITION}=") for name in partition_dirs]

    def _newest_first(self) -> Iterator[_LoadId]:
        """Yield committed loads, newest first, listing older directories lazily."""
        for parent_dir in reversed(self._folder.find("[0-9]*")):
            for load in map(
                _LoadId.of_folder, reversed(self._folder.find(f"{parent_dir}/load_*"))
            ):
                if self._folder.holds(f"{load.folder}/{_COMMITTED}"):
                    yield load

    def _last_load(self, before_load: int | None = None) -> _LoadId:
        for load in self._newest_first():
            if None in (before_load, load.number) or load.number < before_load:
                return load
        return _LoadId()

    def _contents(self, before_load: int | None = None) -> _Manifest:
        return self._contents_after(self._last_load(before_load))

    def _contents_after(self, load: _LoadId) -> _Manifest:
        if not load.position:
            return _Manifest(self._partition_by, {}, {})
        manifest = _Manifest(
            **json.loads(self._folder.read_text(f"{load.folder}/{_CONTENTS}"))
        )
        if manifest.partition_by != self._partition_by:
            raise ValueError(
                f"{self._folder.path} is partitioned by {manifest.partition_by}."
            )
        return manifest

    def _paths(
        self, before_load: int | None, partitions: Collection[str] | None
    ) -> list[list[str]]:
        """Return the paths of each requested partition that exists, from oldest to newest."""
        folders = self._contents(before_load).folders
        root = self._folder.path
        selected = (
            folders if partitions is None else sorted(folders.keys() & set(partitions))
        )
        return [
            [f"{root}/{load}/{_PARTITION}={name}" for load in folders[name]]
            for name in selected
        ]

    def _rows(self, partitions: list[list[str]]) -> DataFrame:
        return self._scan([path for paths in partitions for path in paths], self.schema)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if paths:
            return self._spark.read.schema(schema).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        )
        return self._spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A merge writes only the changed rows, and reads apply these deltas to each partition's base
    (oldest) directory. The key may contain nulls and must determine the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        partition_by: str | None = None,
        compact_every: int = 24,
    ):
        super().__init__(spark, path, schema, partition_by, compact_every)
        self.key = list(key)

    def look_up(self, keys_df: DataFrame, before_load: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns must be a subset of the key.

        Other partitions are pruned, and rows are filtered before deltas are applied.
        """
        partitions = self.partitions_of(keys_df) if self.exists() else ()
        return self._rows(self._paths(before_load, partitions), keys_df)

    def append(
        self,
        df: DataFrame,
        load: int | None = None,
        check: DataQualityCheck | None = None,
    ) -> None:
        self.merge(df, load, check)

    def merge(
        self,
        changes_df: DataFrame,
        load: int | None = None,
        check: DataQualityCheck | None = None,
    ) -> None:
        """Upsert one row per key, or delete it where ``TOMBSTONE_COLUMN`` is true."""
        tombstone_expr = (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in changes_df.columns
            else f"false AS {TOMBSTONE_COLUMN}"
        )
        self._commit(self._typed(changes_df, tombstone_expr), load, check)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, load: int | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        before_df, after_df = (
            self._typed(df).select(*self.key, struct(*self.schema.names).alias(name))
            for df, name in ((old_df, "_old"), (new_df, "_new"))
        )
        changes_df = (
            join_null_safe(before_df, after_df, self.key, "full")
            .where("NOT _old <=> _new")
            .selectExpr(
                "coalesce(_new, _old) AS row", f"_new IS NULL AS {TOMBSTONE_COLUMN}"
            )
        )
        self.merge(changes_df.select("row.*", TOMBSTONE_COLUMN), load)

    def _rows(
        self, partitions: list[list[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        def scan(paths: Sequence[str]) -> DataFrame:
            file_schema = (
                StructType(list(self.schema))
                .add(TOMBSTONE_COLUMN, "boolean")
                .add(_POSITION, "long")
            )
            df = self._scan(paths, file_schema)
            return (
                df
                if keys_df is None
                else join_null_safe(df, keys_df, keys_df.columns, "left_semi")
            )

        df = scan([base_path for base_path, *_ in partitions])
        max_folders = max(map(len, partitions), default=0)
        if max_folders > 1:
            changes_df = scan(
                [path for _, *delta_paths in partitions for path in delta_paths]
            )
            unchanged_df = join_null_safe(
                df, changes_df.select(self.key), self.key, "left_anti"
            )
            if max_folders > 2:
                # A key has at most one row per load, so these windows are small.
                recency_rank = row_number().over(
                    Window.partitionBy(self.key).orderBy(desc(_POSITION))
                )
                changes_df = (
                    changes_df.withColumn("_age", recency_rank)
                    .where("_age = 1")
                    .drop("_age")
                )
            df = unchanged_df.unionByName(changes_df)
        return df.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE").select(self.schema.names)


def _cast_column_expr(field: StructField) -> str:
    expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
    if not field.nullable:
        expr = f"coalesce({expr}, raise_error('Column {field.name} must not be null.'))"
    return f"{expr} AS `{field.name}`"
