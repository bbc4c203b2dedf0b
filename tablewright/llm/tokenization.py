"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Training on varying segmentations regularises a model (Kudo, 2018). Each segmentation is an exact
sample from all those possible, using forward filtering and backward sampling on the piece lattice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from tablewright.llm.batches import (
    SLICE_BYTES,
    chunk_by_size,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    split_text_batches,
)
from tablewright.llm.lattice import Lattice
from tablewright.llm.pieces import Vocabulary, split_words

ALPHA = 0.5


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = ALPHA,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Encode each text, sampling a segmentation in proportion to ``probability ** alpha``.

    An ``alpha`` of 0 samples uniformly, and a large one picks the most likely segmentation.
    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so vary the seed per epoch.

    Returns one row per input row: ``doc_id`` and ``piece_ids``. With ``verify``, the ids are also
    decoded, and ``round_trip`` indicates whether the result matches the original text.

    Null text encodes to null and empty text to an empty array. Duplicate rows get the same pieces,
    and a null id is a valid key. Texts are not normalised or truncated, and there is no shuffle.
    Long runs without a space get a forced piece boundary every 4,096 characters.
    """
    log_weights = alpha * vocabulary.log_probabilities

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"]
            piece_ids = _sample_pieces(
                vocabulary, log_weights, texts, batch["key"].to_numpy()
            )
            columns = {"doc_id": batch["doc_id"], "piece_ids": piece_ids}
            if verify:
                matches = pc.equal(
                    _concat_pieces(vocabulary, piece_ids), texts.cast(pa.large_binary())
                )
                columns["round_trip"] = matches.fill_null(True)
            yield pa.record_batch(columns)

    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    keyed = docs.select(doc_id, xxhash64(lit(seed), doc_id).alias("key"), text)
    schema = "doc_id bigint, piece_ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return keyed.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A null array decodes to null. Control pieces and null or unknown ids are skipped. Invalid UTF-8
    bytes, which never result from encoding a text, become replacement characters.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = batch["piece_ids"].value_lengths().fill_null(0).to_numpy()
            for chunk in (
                batch[rows] for rows in chunk_by_size(piece_counts, SLICE_BYTES)
            ):
                text = _concat_pieces(vocabulary, chunk["piece_ids"]).cast(pa.binary())
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

    projected = encoded.select(col("doc_id").cast("long"), "piece_ids")
    decoded = projected.mapInArrow(decode, "doc_id bigint, text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _sample_pieces(
    vocabulary: Vocabulary, log_weights: np.ndarray, texts: pa.Array, keys: np.ndarray
) -> pa.ListArray:
    chunks = [np.empty(0, np.int32)]
    piece_counts = np.zeros(len(texts), np.int64)
    for words in split_words(texts):
        lattice = Lattice(vocabulary, words.distinct)
        pieces, pieces_per_word = lattice.sample(
            log_weights, words.index, keys[words.text] + words.offset
        )
        chunks.append(pieces)
        np.add.at(piece_counts, words.text, pieces_per_word)
    offsets = pa.array(lengths_to_offsets(piece_counts), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(chunks), mask=texts.is_null()
    )


def _concat_pieces(
    vocabulary: Vocabulary, piece_ids: pa.ListArray
) -> pa.LargeBinaryArray:
    """Concatenate each list's piece bytes and strip the leading space added during encoding."""
    flat_ids = piece_ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    data, offsets = flatten_bytes(vocabulary.surfaces.take(valid_ids))
    joined = unflatten_bytes(
        data,
        offsets[lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())],
    )
    stripped = pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined
    )
    return pc.if_else(piece_ids.is_valid(), stripped, None)
