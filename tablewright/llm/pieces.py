"""Array-backed SentencePiece vocabulary with vectorised piece matching."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tablewright.llm.batches import (
    SLICE_BYTES,
    chunk_by_size,
    unflatten_bytes,
    flatten_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_PIECE = -1
MAX_WORD_CHARACTERS = 4096

_SPACE = ord(" ")
_CONTINUATION_BITS = 0b10
_ZIPF_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id and matched as bytes, with the word boundary marker stored as a space.

    Literal marker characters in the input therefore use byte fallback and don't decode to spaces.
    """

    # Surface bytes and byte length of each piece. Control pieces have an empty surface.
    surfaces: pa.LargeBinaryArray
    lengths: np.ndarray
    log_probabilities: np.ndarray
    # Fallback piece id for each byte value.
    byte_pieces: np.ndarray
    # Suffix link: the longest piece that is a proper suffix of this one.
    shorter: np.ndarray
    # A 16-ary trie over the nibbles of the byte-reversed pieces: each node's slot in its parent's
    # row of the child table, and the id of the piece that terminates at that node.
    trie_slots: np.ndarray
    trie_pieces: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

        Only the calling process needs the file. Unigram scores are used directly as log
        probabilities. BPE models only provide ranks, so probabilities are derived from Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        pieces, fallbacks = {}, {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                fallbacks[bytes.fromhex(piece[3:5])] = piece_id
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                pieces[piece.replace("▁", " ").encode()] = piece_id
        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        if (scores == scores.round()).all():
            ranks = np.full(len(model), len(pieces))
            ranks[list(pieces.values())] = np.arange(len(pieces))
            zipf = 1 / (ranks + _ZIPF_OFFSET)
            scores = np.log(zipf / zipf.sum())
        return cls.of(pieces, fallbacks, scores)

    @classmethod
    def of(
        cls,
        pieces: Mapping[bytes, int],
        fallbacks: Mapping[bytes, int],
        scores: np.ndarray,
    ) -> Vocabulary:
        """Build a vocabulary from regular and fallback piece ids and per-id log probabilities."""
        if len(fallbacks) != 256:
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        if any(re.search(b"[^ ] ", surface) for surface in pieces):
            raise ValueError("Pieces must not reach from one word into the next.")
        surfaces = [b""] * len(scores)
        for surface, piece_id in [*pieces.items(), *fallbacks.items()]:
            surfaces[piece_id] = surface
        suffix_links = np.full(len(scores), NO_PIECE, np.int32)
        nodes: dict[int, int] = {}
        terminals = {}
        for surface, piece_id in pieces.items():
            if len(surface.decode()) > 1:
                suffixes = (surface[start:] for start in range(1, len(surface)))
                suffix_ids = (pieces[suffix] for suffix in suffixes if suffix in pieces)
                suffix_links[piece_id] = next(suffix_ids, fallbacks[surface[-1:]])
            node = 0
            for nibble in surface[::-1].hex():
                node = nodes.setdefault(16 * node + int(nibble, 16), len(nodes) + 1)
            terminals[node] = piece_id
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            lengths=np.array([len(surface) for surface in surfaces]),
            log_probabilities=scores,
            byte_pieces=np.array([fallbacks[bytes([byte])] for byte in range(256)]),
            shorter=suffix_links,
            trie_slots=np.array(list(nodes), np.int32),
            trie_pieces=np.array(
                [terminals.get(n, NO_PIECE) for n in range(len(nodes) + 1)], "i4"
            ),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte of the words delimited by ``offsets``."""
        # An extra sink node represents a mismatch and transitions only to itself.
        sink = len(self.trie_pieces)
        children = np.full(16 * (sink + 1), sink, np.int32)
        children[self.trie_slots] = np.arange(1, sink)
        terminals = np.append(self.trie_pieces, NO_PIECE)
        can_extend = np.ones(len(data), bool)
        can_extend[offsets[:-1]] = False

        longest = self.byte_pieces[data]
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        while len(positions):
            byte = data[positions]
            nodes = children[16 * children[16 * nodes + (byte >> 4)] + (byte & 15)]
            pieces = terminals[nodes]
            matches = np.flatnonzero(pieces != NO_PIECE)
            longest[positions[matches] + depth] = pieces[matches]
            active = np.flatnonzero((nodes != sink) & can_extend[positions])
            positions = positions[active] - 1
            nodes = nodes[active]
            depth = depth + 1
        return longest


@dataclass(frozen=True)
class WordBatch:
    """A dictionary-encoded batch of consecutive words from one or more texts.

    Each word includes its leading spaces, so no piece spans two words.
    """

    distinct: pa.LargeBinaryArray
    # Per word: its index into ``distinct``, the index of its text, and its byte offset in that text.
    index: np.ndarray
    text: np.ndarray
    offset: np.ndarray


def split_words(texts: pa.Array) -> Iterator[WordBatch]:
    """Split texts into size-bounded word batches, prefixing each text's first word with a space.

    Words longer than ``MAX_WORD_CHARACTERS`` are split, so a text without spaces needs no more
    memory and little more time than any other.
    """
    texts = texts.cast(pa.large_binary())
    prefixed = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
    )
    data, text_offsets = flatten_bytes(prefixed)
    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    for word_idx in np.flatnonzero(np.diff(offsets) > MAX_WORD_CHARACTERS):
        start, end = offsets[word_idx : word_idx + 2]
        char_starts = np.flatnonzero(data[start:end] >> 6 != _CONTINUATION_BITS)
        is_boundary[start + char_starts[::MAX_WORD_CHARACTERS]] = True
    offsets = np.flatnonzero(is_boundary)
    words = unflatten_bytes(data, offsets)
    for chunk in chunk_by_size(np.diff(offsets), SLICE_BYTES + SLICE_BYTES // 2):
        encoded = words[chunk].dictionary_encode()
        text_idx = np.searchsorted(text_offsets, offsets[chunk], "right") - 1
        indices = encoded.indices.to_numpy().astype(np.intp)
        yield WordBatch(
            encoded.dictionary,
            indices,
            text_idx,
            offsets[chunk] - text_offsets[text_idx],
        )
