"""Readers and writers for directories of CSV, JSON and Parquet files."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.folders import HadoopFolder

logger = logging.getLogger(__name__)

# Standard CSV escapes a quote by doubling it, and preserves leading and trailing whitespace.
_CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark reads both an empty field and "" as null. With a null marker that never occurs
# in the data, the former stays null and the latter is read as an empty string.
_NULL_MARKER = "\x00null\x00"

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def csv_read_options(header: bool, multiline: bool) -> dict[str, str | bool]:
    """Return reader options that round-trip the values written by :func:`write_csv`.

    Only NUL characters may be lost.
    """
    return {
        **_CSV_DIALECT,
        "header": header,
        "multiLine": multiline,
        "nullValue": _NULL_MARKER,
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    header: bool = True,
    multiline: bool = False,
    padded: bool = False,
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position.

    A field that can't be parsed as its type is null. Lines may end in LF, CR LF or a bare CR. Set
    ``multiline`` if values contain line breaks; each file is then read by a single task, which
    ``read_csv_records`` avoids. Set ``padded`` if a space follows each comma.
    """
    reader = spark.read.options(**csv_read_options(header, multiline))
    return reader.csv(path, schema, ignoreLeadingWhiteSpace=padded)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV files, overwriting any previous output. Nulls are written as empty fields."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.options(**_CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS).csv(
        path, mode="overwrite", header=header
    )


def write_json(df: DataFrame, path: str, route_by: Sequence[str] = ()) -> None:
    """Write JSON Lines files, overwriting any previous output.

    The output is partitioned into ``column=value`` subdirectories by the ``route_by`` columns.
    """
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.partitionBy(*route_by).options(**_TIMESTAMP_FORMAT_OPTIONS).json(
        path, mode="overwrite"
    )


def read_json(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read JSON Lines files with an explicit schema."""
    return spark.read.schema(schema).json(path)


def write_report(
    spark: SparkSession, output_dir: str, name: str, metrics: object
) -> None:
    """Log a job's summary metrics and write them to ``<name>.json``."""
    logger.info("%s: %s", name, metrics)
    HadoopFolder(spark, output_dir).write_text(
        f"{name}.json", json.dumps(metrics, indent=2)
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but previous output, to guard against mistyped paths."""
    unexpected_names = [
        name
        for name in HadoopFolder(spark, path).find("*")
        if not (name.startswith(("part-", "_", ".")) or "=" in name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_names[0]}."
        )
