"""Helpers for reading corpus tables and joining per-document decisions back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tablewright.sources.tables import source_path

_REPEAT_BATCH_SIZE = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, name))


def row_hash(docs: DataFrame) -> Column:
    """Hash all columns. With ``doc_id``, this identifies a row even if ids repeat or are null."""
    other_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    return xxhash64("text", isnull("text"), to_json(struct(*other_cols))).alias(
        "row_hash"
    )


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept`` in ``decisions_df``.

    Decisions are keyed by ``doc_id`` and ``row_hash``, and must keep at most one of any set of
    identical rows.
    """
    return _join_documents(
        decisions_df.where("kept").select(_key(), "row_hash"), docs
    ).select("row.*")


def replicate_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by the sum of its ``copies`` in ``decisions_df``."""
    grouped = decisions_df.where("copies > 0").groupBy(_key(), "row_hash")
    selected_df = _join_documents(grouped.agg(F.sum("copies").alias("copies")), docs)
    return repeat_rows(selected_df, "copies").select("row.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, adding a zero-based ``repeat`` index.

    A row's first batch of copies is generated in its current partition. Any further batches are
    repartitioned to avoid skew, so that no single task generates all copies of a high-count row.
    """
    last_index = col(count_col) - 1
    step = lit(_REPEAT_BATCH_SIZE).cast("long")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    overflow_df = df.where(last_index >= step).withColumn(
        "start", explode(sequence(step, last_index, step))
    )
    batches_df = df.withColumn("start", lit(0)).union(
        overflow_df.repartition(num_partitions)
    )
    indices = sequence("start", least(col("start") + step - 1, last_index))
    return batches_df.withColumn("repeat", explode(indices)).drop("start", count_col)


def _key() -> Column:
    return coalesce("doc_id", lit(0)).alias("key")


def _join_documents(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join in each document as a ``row`` struct, deduplicating before the only shuffle of text."""
    keyed_docs = docs.select(_key(), row_hash(docs), struct("*").alias("row"))
    return keyed_docs.dropDuplicates(["key", "row_hash"]).join(
        keys_df, ["key", "row_hash"]
    )
