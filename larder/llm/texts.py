"""Vectorised text handling inside Spark tasks.

The texts of an Arrow batch lie end to end in one byte array, so words, lines
and hashes of thousands of documents come from a few numpy passes instead of a
Python loop per document. Batches are cut into pieces of bounded size first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once (a longer document is handled alone).
PIECE_BYTES = 1 << 20

# A hash joins the remainders of one polynomial by the two largest primes below
# 2**31. Sums that merely overflow 64 bits would be equal for some regular texts.
_PRIMES = (2147483647, 2147483629)
_BASES = (1315423911, 982451653)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7) >> np.uint64(34)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes that separate words: space and the controls from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(base: int, prime: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo the prime."""
    have = _powers.get((base, prime), np.ones(1, np.uint64))
    if len(have) < n:
        while len(have) < max(n, 2 * PIECE_BYTES):
            have = np.append(have, have * np.uint64(pow(base, len(have), prime)) % np.uint64(prime))
        if n <= 4 * PIECE_BYTES:
            _powers[base, prime] = have
    return have[:n]


@dataclass
class Texts:
    """Texts laid end to end: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """The UTF-8 bytes of a string column; a null is an empty text."""
        if column.null_count:
            column = column.fill_null("")
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        if data is None or not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        return cls(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position (ascending) belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds)))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.bounds))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of marked bytes; a run never
        crosses from one text into the next."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.lengths > 0
        heads, tails = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines; every text has at least one."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        return starts, ends

    def prefix_hashes(self, lower: bool = False) -> np.ndarray:
        """Sums from which span_hashes derives the hash of any stretch, a row for each prime."""
        values = (_BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES)[self.data]
        sums = np.zeros((len(_PRIMES), len(values) + 1), np.uint64)
        for row, base, prime in zip(sums, _BASES, _PRIMES):
            np.cumsum(values * _power(base, prime, len(values)) % np.uint64(prime), out=row[1:])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end): equal bytes, equal hashes."""
    joined = np.zeros(len(starts), np.uint64)
    for row, base, prime in zip(sums, _BASES, _PRIMES):
        shift = _power(pow(base, -1, prime), prime, len(row))[starts]
        joined = joined << np.uint64(31) | (row[ends] - row[starts]) % np.uint64(prime) * shift % np.uint64(prime)
    return mix(joined)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n consecutive word hashes, by first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(n, dtype=np.uint64), 3) | np.uint64(1)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * factors[i]
    return mix(total)


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices holding about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = Texts.of(batch.column(column)).lengths + 64
        group = (np.cumsum(lengths) - lengths) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
