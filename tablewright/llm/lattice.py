"""Subword segmentation lattice with marginalisation and sampling (Kudo, 2018).

Words are concatenated, and position ``p`` is the boundary after ``p`` bytes. Positions that no
piece crosses split the lattice into independent spans. Operations are vectorised across spans, one
byte per step, so the number of Python loop iterations is bounded by the longest span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import flatten_bytes, lengths_to_offsets
from tablewright.llm.pieces import NO_PIECE, Vocabulary


class Lattice:
    """All possible segmentations of a batch of non-empty words."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self._offsets = flatten_bytes(words)
        longest = vocabulary.longest_pieces(data, self._offsets)
        positions = np.arange(len(data))
        min_starts = np.minimum.accumulate(
            (positions + 1 - vocabulary.lengths[longest])[::-1]
        )[::-1]
        self._vocabulary = vocabulary
        self._longest = np.concatenate([[NO_PIECE], longest])
        self._cuts = np.append(np.flatnonzero(min_starts == positions), len(data))
        self._first_spans = np.searchsorted(self._cuts, self._offsets)

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log marginal likelihood for each column of piece weights."""
        return np.add.reduceat(
            self._forward(log_weights)[self._cuts[1:]], self._first_spans[:-1]
        )

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        log_alpha = self._forward(log_weights)
        node_counts = np.zeros(len(log_alpha))
        node_counts[self._cuts[1:]] = np.repeat(word_counts, np.diff(self._first_spans))
        piece_counts = np.zeros(len(log_weights))
        for starts, ends, pieces in self._edges(backward=True):
            edge_counts = node_counts[ends] * np.exp(
                log_alpha[starts] + log_weights[pieces] - log_alpha[ends]
            )
            node_counts[starts] += edge_counts
            np.add.at(piece_counts, pieces, edge_counts)
        return piece_counts

    def sample(
        self, log_weights: np.ndarray, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation for each of ``words``, weighted by the product of piece weights.

        Returns the piece ids in order and the number of pieces per word. The piece ending at byte
        ``b`` of a word is sampled using that word's seed plus ``b`` as the RNG counter.
        """
        lengths = self._vocabulary.lengths
        shorter = self._vocabulary.shorter
        log_alpha_in = self._forward(log_weights)
        log_alpha_out = log_alpha_in.copy()
        log_alpha_out[self._cuts] = 0

        span_counts = np.diff(self._first_spans)[words]
        span_offsets = lengths_to_offsets(span_counts)
        spans = np.repeat(self._first_spans[words] - span_offsets[:-1], span_counts)
        spans += np.arange(len(spans))
        positions = self._cuts[spans + 1]
        remaining = np.diff(self._cuts)[spans]
        seeds = np.repeat(seeds - self._offsets[words], span_counts)
        out_offsets = lengths_to_offsets(remaining)
        word_offsets = out_offsets[span_offsets]
        sampled = np.full(out_offsets[-1], NO_PIECE, np.int32)
        out_offsets = out_offsets[:-1] - 1

        while len(positions):
            pieces = self._longest[positions]
            pending = np.arange(len(positions))
            ends = positions
            candidates = pieces
            residual = _splitmix64_uniform(seeds + positions)
            while len(pending):
                path_scores = (
                    log_alpha_out[ends - lengths[candidates]] + log_weights[candidates]
                )
                residual -= np.exp(path_scores - log_alpha_in[ends])
                candidates = shorter[candidates]
                active = np.flatnonzero((residual >= 0) & (candidates != NO_PIECE))
                pending = pending[active]
                ends = ends[active]
                candidates = candidates[active]
                residual = residual[active]
                pieces[pending] = candidates
            sampled[out_offsets + remaining] = pieces
            positions = positions - lengths[pieces]
            remaining = remaining - lengths[pieces]
            active = np.flatnonzero(remaining)
            positions = positions[active]
            remaining = remaining[active]
            out_offsets = out_offsets[active]
            seeds = seeds[active]
        filled_idx = np.flatnonzero(sampled != NO_PIECE)
        return sampled[filled_idx], np.diff(np.searchsorted(filled_idx, word_offsets))

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log total weight of all paths to each position from the start of its span."""
        log_alpha = np.full((len(self._longest), *log_weights.shape[1:]), -np.inf)
        log_alpha[0] = 0
        for starts, ends, pieces in self._edges():
            path_scores = log_alpha.take(starts, axis=0) + log_weights.take(
                pieces, axis=0
            )
            log_alpha[ends] = np.logaddexp(log_alpha.take(ends, axis=0), path_scores)
        return log_alpha

    def _edges(
        self, backward: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield edges as (starts, ends, pieces) in topological order, one per span at a time.

        Position 0 represents the start of every span, to distinguish it from the end of the
        previous span.
        """
        lengths = self._vocabulary.lengths
        shorter = self._vocabulary.shorter
        order = np.argsort(np.diff(self._cuts), kind="stable")
        span_starts = self._cuts[order]
        span_lengths = np.diff(self._cuts)[order]
        depths = range(1, span_lengths.max(initial=0) + 1)
        for depth in reversed(depths) if backward else depths:
            ends = span_starts[np.searchsorted(span_lengths, depth) :] + depth
            pieces = self._longest[ends]
            while len(ends):
                piece_lengths = lengths[pieces]
                yield (ends - piece_lengths) * (piece_lengths < depth), ends, pieces
                pieces = shorter[pieces]
                active = pieces != NO_PIECE
                ends, pieces = ends[active], pieces[active]


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output for each counter as a uniform value in [0, 1)."""
    state = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> 31)) >> 11).view(np.int64) * 2.0**-53
