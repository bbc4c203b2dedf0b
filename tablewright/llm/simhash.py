"""Near-duplicate detection with SimHash (Charikar, 2002) and a deletion-variant index.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. Each segment value is indexed once per bit, with that bit as a
wildcard, and an equi-join on these variants finds the values at Hamming distance 1. Fingerprints
with equal or neighbouring segment values are then verified on all bits.

Three things keep large duplicate groups cheap. Only distinct fingerprints are searched. Only
distinct segment values are indexed, so a variant matches at most two of them. And fingerprints are
verified in bounded-size blocks, which emit a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tablewright.llm.documents import filter_kept_documents, row_hash
from tablewright.llm.expressions import ascii_lower, word_shingles, extract_words
from tablewright.operators.components import connected_components
from tablewright.operators.joins import join_group_aggregates
from tablewright.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512

_FINGERPRINT_BITS = 64


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` (the
    smallest id in the component), ``component_size``, ``kept`` and ``row_hash``.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Null ids sort
    last. Exactly one row per component is kept, even with duplicate ids or fully duplicated rows.
    All shingles are used, regardless of text length.
    """
    fingerprints = fingerprint_documents(docs, shingle_words)
    fingerprints = checkpoint(
        fingerprints.withColumn("row", monotonically_increasing_id())
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "row_hash", "row")
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )
    labels = connected_components(
        build_fingerprint_edges(distinct, max_distance, block_size)
    )
    labelled = checkpoint(
        distinct.join(labels.toDF("fingerprint", "label"), "fingerprint", "left")
    )
    connected = labelled.where("label IS NOT NULL")
    isolated = labelled.where("label IS NULL")
    components = connected.groupBy("label").agg(
        count("*").alias("prints"),
        F.sum("copies").alias("component_size"),
        F.min("first").alias("first"),
    )
    connected = join_group_aggregates(
        connected.drop("first"), checkpoint(components), ["label"], "prints"
    )
    groups = connected.drop("prints").unionByName(
        isolated.withColumn("component_size", col("copies"))
    )
    return join_group_aggregates(
        fingerprints, checkpoint(groups), ["fingerprint"], "copies"
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("row") == col("first.row")).alias("kept"),
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one row per :func:`find_near_duplicates` component."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and the SimHash ``fingerprint`` of each document.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Shingles are
    ASCII-lowercased word n-grams, hashed with XXH64 and seed 42.
    """
    shingles = word_shingles(extract_words(ascii_lower("text")), shingle_words)
    hashes = transform(shingles, lambda shingle: xxhash64(shingle)).alias("hashes")
    hashed = docs.select(col("doc_id").cast("long"), row_hash(docs), hashes)

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(_majority_bits(batch["hashes"]))
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    return hashed.mapInArrow(
        compute_fingerprints, "doc_id bigint, row_hash bigint, fingerprint bigint"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {_FINGERPRINT_BITS - 1} bits."
        )
    segments = np.array_split(np.arange(_FINGERPRINT_BITS), max_distance // 2 + 1)
    masks = [int(np.bitwise_or.reduce(np.int64(1) << bits)) for bits in segments]
    masked = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    exploded = fingerprints.select(
        "fingerprint", posexplode(masked).alias("segment", "value")
    )
    value_counts = checkpoint(
        exploded.groupBy("segment", "value").agg(count("*").alias("holders"))
    )
    value_counts = value_counts.withColumn("blocks", ceil(col("holders") / block_size))
    blocks = checkpoint(
        join_group_aggregates(exploded, value_counts, ["segment", "value"], "holders")
        .groupBy(
            "segment", "value", pmod(xxhash64("fingerprint"), "blocks").alias("block")
        )
        .agg(collect_list("fingerprint"))
    )

    block_pairs = _match_segment_values(
        value_counts, [bits.tolist() for bits in segments]
    )
    for side in ("left", "right"):
        join_keys = ["segment", f"{side}_value", f"{side}_block"]
        block_id = explode(sequence(lit(0), col(f"{side}_blocks") - 1))
        block_pairs = block_pairs.withColumn(join_keys[-1], block_id).join(
            blocks.toDF(*join_keys, side), join_keys
        )
    block_pairs = block_pairs.where(
        "left_value <> right_value OR left_block <= right_block"
    )

    def is_near(a: Column, b: Column) -> Column:
        return bit_count(a.bitwiseXOR(b)).between(1, max_distance)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            forests = [
                _spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                for left, right in zip(batch["left"], batch["right"])
            ]
            yield pa.record_batch(list(np.hstack(forests)), ["a", "b"])

    has_edge = exists("left", lambda a: exists("right", lambda b: is_near(a, b)))
    return (
        block_pairs.where(has_edge)
        .select("left", "right")
        .mapInArrow(verify_pairs, "a bigint, b bigint")
    )


def _match_segment_values(
    value_counts: DataFrame, segments: list[list[int]]
) -> DataFrame:
    """Return pairs of segment values one bit apart, plus a self-pair for each shared value."""
    positions = array(*map(lit, segments))[col("segment")]
    wildcard_mask = expr("shiftleft(1L, wildcard)")
    variants = value_counts.withColumn("wildcard", explode(positions)).withColumn(
        "variant", col("value").bitwiseAND(bitwise_not(wildcard_mask))
    )
    bit_unset = variants.where("value = variant").selectExpr(
        "wildcard", "variant", "segment", "blocks AS left_blocks"
    )
    bit_set = variants.where("value <> variant").selectExpr(
        "wildcard", "variant", "blocks AS right_blocks"
    )
    neighbours = bit_unset.join(bit_set, ["wildcard", "variant"]).select(
        "segment",
        col("variant").alias("left_value"),
        "left_blocks",
        col("variant").bitwiseOR(wildcard_mask).alias("right_value"),
        "right_blocks",
    )
    self_pairs = value_counts.where("holders > 1").select(
        "segment", "value", "blocks", "value", "blocks"
    )
    return neighbours.union(self_pairs)


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return, for each list, the bits that are set in more than half of its values."""
    lengths = hashes.value_lengths().to_numpy().astype(np.int64)
    non_empty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[non_empty]
    octets = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    majority = np.zeros(len(lengths), np.int64)
    for position in range(_FINGERPRINT_BITS):
        if position % 8 == 0:
            octet = np.ascontiguousarray(octets[:, position // 8])
        bit_counts = np.add.reduceat(
            (octet >> position % 8) & 1, starts, dtype=np.int32
        )
        majority[non_empty] |= (bit_counts > lengths[non_empty] // 2).astype(
            np.int64
        ) << position
    return majority


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Connect each fingerprint in a block pair to the minimum of its component within that pair.

    Returns the edge endpoints as an array of shape (2, num_edges).
    """
    left_idx, right_idx = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view("u8")) <= max_distance
    )
    nodes, src = np.unique(
        np.concatenate([left[left_idx], right[right_idx]]), return_inverse=True
    )
    dst = np.roll(src, len(left_idx))
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return np.stack([nodes, nodes[labels]])[:, nodes != nodes[labels]]
