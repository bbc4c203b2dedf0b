"""Exact deduplication using a three-stage salted aggregation.

1. A map-side partial aggregation combines identical texts within each partition before the shuffle.
2. The partial results are aggregated by digest and salt. Only hot digests are salted, which spreads
   a text that appears in every partition across many tasks.
3. The per-salt results are aggregated again by digest. Unsalted digests are already final, so most
   texts are shuffled only once.

Every stage groups by the full text as well as its digest, so a hash collision cannot merge
different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from tablewright.llm.documents import filter_kept_documents, row_hash
from tablewright.llm.expressions import null_to_empty
from tablewright.operators.joins import hot_key_condition, join_group_aggregates
from tablewright.session import checkpoint

NUM_SALTS = 64

# Matches any whitespace run except a single space, which is the common case and needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}|[\x09-\x0D]"
_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "digest", "row_hash")


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = NUM_SALTS
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace runs to one space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's lowest id),
    ``group_size``, ``kept``, the ``digest`` of the normalised text, and ``row_hash``.

    Null text is treated as empty, and null ids sort last. Exactly one row per group is kept, even
    when ids tie or entire rows are duplicated. Texts are compared in full, regardless of length.
    """
    content = regexp_replace(null_to_empty("text"), _IRREGULAR_WHITESPACE_PATTERN, " ")
    texts_df = docs.select("doc_id", row_hash(docs), content.alias("content"))
    texts_df = texts_df.withColumn("digest", digest(col("content")))
    members_df = checkpoint(
        texts_df.drop("content").withColumn("row", monotonically_increasing_id())
    )
    digest_stats_df = checkpoint(
        members_df.groupBy("digest").agg(
            count("*").alias("digest_rows"),
            min_by("row", struct(isnull("doc_id"), "doc_id", "row_hash")).alias(
                "kept_row"
            ),
        )
    )
    hot_keys_df = digest_stats_df.where(
        hot_key_condition(digest_stats_df, "digest_rows")
    ).select("digest")
    groups_df = checkpoint(
        _group_by_content(texts_df, hot_keys_df, salts)
        .drop("content")
        .join(digest_stats_df, "digest")
    )

    # If all rows with a digest have the same text, the digest alone is a sufficient join key.
    has_collision = col("group_size") != col("digest_rows")
    flagged_df = join_group_aggregates(
        members_df, groups_df.where(~has_collision), ["digest"], "group_size"
    )
    flagged_df = flagged_df.withColumn("kept", col("row") == col("kept_row")).select(
        *_RESULT_COLUMNS
    )
    if groups_df.where(has_collision).isEmpty():
        return flagged_df
    collisions_df = texts_df.join(groups_df.where(has_collision), "digest", "left_semi")
    return flagged_df.unionByName(
        _flag_kept_by_content(
            collisions_df, _group_by_content(collisions_df, hot_keys_df, salts)
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by :func:`find_exact_duplicates` unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _group_by_content(
    texts_df: DataFrame, hot_keys_df: DataFrame, salts: int
) -> DataFrame:
    """Return ``digest``, ``content``, ``keep_id`` and ``group_size`` for each distinct text."""
    flagged_df = texts_df.join(
        broadcast(hot_keys_df.withColumn("salted", lit(True))), "digest", "left"
    )
    # Salt by partition id so that partial aggregation collapses a partition's duplicates to one row.
    salt = when(col("salted"), spark_partition_id() % salts)
    per_salt_df = (
        flagged_df.withColumn("salt", salt)
        .groupBy("digest", "content", "salt")
        .agg(
            F.min("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            (count("salted") > 0).alias("salted"),
        )
    )
    hot_groups_df = (
        per_salt_df.where("salted")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    return hot_groups_df.unionByName(
        per_salt_df.where("NOT salted").select(*hot_groups_df.columns)
    )


def _flag_kept_by_content(texts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    tiebreak_window = Window.partitionBy("digest", "content", "doc_id").orderBy(
        "row_hash"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(tiebreak_window) == 1
    )
    return (
        texts_df.join(groups_df, ["digest", "content"])
        .withColumn("kept", is_kept)
        .select(*_RESULT_COLUMNS)
    )
