"""Probability of words under all their segmentations into vocabulary pieces.

A word is a lattice: every vocabulary piece found in it is an arc between two of
its byte positions. The forward recursion sums the probabilities of all paths in
log space. It runs over many words at once, one byte position after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from larder.llm.texts import Texts, span_hashes


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a SentencePiece model as bytes, and their first weights.

    A leading space marks the start of a word. All 256 single bytes are pieces, so
    every word has a segmentation. Pieces with capitals are left out, as texts are
    lower-cased. The file ranks its pieces, most useful first; a piece weighs in
    inverse proportion to its rank, and single bytes weigh least."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranks = {bytes([byte]): float(model.get_piece_size()) for byte in range(256)}
    for number in range(model.get_piece_size()):
        if model.is_control(number) or model.is_unknown(number) or model.is_byte(number):
            continue
        piece = model.id_to_piece(number).replace("▁", " ").encode()
        if b" " not in piece[1:] and not any(65 <= byte <= 90 for byte in piece):
            ranks[piece] = min(ranks.get(piece, np.inf), 10 - model.get_score(number))
    weights = 1 / np.array(list(ranks.values()))
    return list(ranks), weights / weights.sum()


@dataclass
class Arcs:
    """The arcs of many words' lattices. Node numbers run through all words."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    start_place: np.ndarray
    end_place: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Lattice:
    """Finds the vocabulary's pieces in words and sums over their segmentations."""

    def __init__(self, pieces: list[bytes]):
        lengths = np.array([len(p) for p in pieces])
        texts = Texts(np.frombuffer(b"".join(pieces), np.uint8), np.append(0, np.cumsum(lengths)))
        hashes = span_hashes(texts.prefix_hashes(), texts.bounds[:-1], texts.bounds[1:])
        self.n_pieces = len(pieces)
        self.by_length = {}
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            order = own[np.argsort(hashes[own])]
            self.by_length[int(length)] = (hashes[order], order)

    def arcs(self, words: pa.Array) -> Arcs:
        """All arcs of the words; each word is read with a space before it."""
        plain = Texts.of(words)
        bounds = plain.bounds + np.arange(len(plain) + 1)
        data = np.insert(plain.data, plain.bounds[:-1], 32)
        texts = Texts(data, bounds)
        sums = texts.prefix_hashes()
        owner = np.repeat(np.arange(len(texts)), texts.lengths)
        room = bounds[1:][owner] - np.arange(len(data))
        at = np.arange(len(data))
        found = []
        for length, (hashes, pieces) in self.by_length.items():
            at = at[room[at] >= length]
            keys = span_hashes(sums, at, at + length)
            spot = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            match = hashes[spot] == keys
            found.append((at[match], np.full(match.sum(), length), pieces[spot[match]]))
        start, length, piece = (np.concatenate(x) for x in zip(*found))
        own = owner[start]
        place = start - bounds[own]
        return Arcs(
            start + own, start + length + own, piece, place, place + length,
            bounds[:-1] + np.arange(len(texts)), bounds[1:] + np.arange(len(texts)),
        )

    @staticmethod
    def _sums(
        into: np.ndarray, out_of: np.ndarray, place: np.ndarray, weights: np.ndarray, ready: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Log sums over all paths from the ``ready`` nodes; arcs in rising ``place``."""
        total = np.full(n_nodes, -np.inf)
        total[ready] = 0
        order = np.lexsort((into, place))
        into, out_of, weights, place = into[order], out_of[order], weights[order], place[order]
        fresh = np.append(True, into[1:] != into[:-1]) if len(into) else np.zeros(0, bool)
        steps = np.append(np.flatnonzero(np.diff(place, prepend=-1 << 40)), len(place))
        for low, high in zip(steps, steps[1:]):
            heads = np.flatnonzero(fresh[low:high])
            total[into[low:high][heads]] = np.logaddexp.reduceat(total[out_of[low:high]] + weights[low:high], heads)
        return total

    def log_probabilities(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """The natural log probability of each word, over all segmentations."""
        arcs = self.arcs(words)
        if not len(arcs.first):
            return np.zeros(0)
        forward = self._sums(arcs.end, arcs.start, arcs.end_place, log_weights[arcs.piece], arcs.first, arcs.last[-1] + 1)
        return forward[arcs.last]

    def expected_counts(self, words: pa.Array, times: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected, if each word occurs so many ``times``."""
        arcs = self.arcs(words)
        if not len(arcs.first):
            return np.zeros(self.n_pieces)
        weights, n_nodes = log_weights[arcs.piece], arcs.last[-1] + 1
        forward = self._sums(arcs.end, arcs.start, arcs.end_place, weights, arcs.first, n_nodes)
        backward = self._sums(arcs.start, arcs.end, -arcs.start_place, weights, arcs.last, n_nodes)
        own = np.searchsorted(arcs.first, arcs.start, "right") - 1
        share = np.exp(forward[arcs.start] + weights + backward[arcs.end] - forward[arcs.last][own])
        return np.bincount(arcs.piece, share * times[own], self.n_pieces)


def word_batches(batches: Iterator[pa.RecordBatch], size: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``size`` words, those of similar length together."""
    for batch in batches:
        lengths = np.diff(Texts.of(batch.column("word")).bounds)
        batch = batch.take(pa.array(np.argsort(lengths, kind="stable")))
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)
