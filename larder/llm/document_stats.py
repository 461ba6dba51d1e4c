"""Counts that describe how a document is written, from its whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import IS_SPACE, Texts, gram_hashes, mix, pieces, span_hashes

# Words repeated within a text are looked for in windows of this many words.
REPEAT_WINDOW = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_upper",
    "n_digits",
    "n_pipes",
    "n_shouts",
    "n_stops",
)


def _byte_set(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOLS = _byte_set("#*$%&|<>")
_UPPER = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _byte_set("0123456789")
_PIPES = _byte_set("|")
_SHOUTS = _byte_set("!")
_STOPS = _byte_set(".?")
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # later bytes of a UTF-8 character


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: whether its text holds it at least twice, and whether an earlier
    place holds it already."""
    _, first, place, count = np.unique(
        keys ^ mix(owner.astype(np.uint64), 5), return_index=True, return_inverse=True, return_counts=True
    )
    return count[place] > 1, first[place] != np.arange(len(keys))


def count_texts(texts: Texts) -> np.ndarray:
    """One row per text, one column per name in COUNTS."""
    data, n = texts.data, len(texts)
    spaces = IS_SPACE[data]
    starts, ends = texts.runs(~spaces)
    owner = texts.owner(starts)
    sums = texts.prefix_hashes()
    words = span_hashes(sums, starts, ends)

    grams = gram_hashes(words, REPEAT_WINDOW)
    inside = owner[: len(grams)] == owner[REPEAT_WINDOW - 1 :] if len(grams) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    again, _ = _repeats(grams[at], owner[at])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WINDOW, -1)
    echo = np.zeros(len(words), bool)
    echo[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])

    line_starts, line_ends = texts.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = np.repeat(np.arange(n), texts.count(data == 10) + 1)
    keys = span_hashes(sums, line_starts[filled], line_ends[filled])
    _, copied = _repeats(keys, line_owner[filled])

    def per_text(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=n)

    columns = [
        per_text(owner),
        texts.count(~spaces & ~_CONTINUES[data]),
        texts.count(_SYMBOLS[data]),
        per_text(line_owner[filled][copied]),
        per_text(owner[np.cumsum(cover[:-1]) > 0]),
        per_text(line_owner),
        per_text(owner[echo]),
        *(texts.count(kind[data]) for kind in (_UPPER, _DIGITS, _PIPES, _SHOUTS, _STOPS)),
    ]
    return np.stack(columns, axis=1) if n else np.zeros((0, len(COUNTS)), np.int64)


def document_stats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the COUNTS of each document, one row per input row.

    Words are runs without white space (space, tab to carriage return).
    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` lie in a window of five words that the text holds twice or
    more; ``n_echo_words`` equal the word before. A null text counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            counts = count_texts(Texts.of(piece.column("text")))
            columns = [piece.column("doc_id"), *(pa.array(c) for c in counts.T.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS])

    schema = ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


# Shares computed from the counts, for classifiers. More of any is worse text,
# but for the first three.
FEATURES = (
    "log_words",
    "word_length",
    "stop_share",
    "symbol_share",
    "repeat_share",
    "dup_line_share",
    "echo_share",
    "upper_share",
    "pipe_share",
    "shout_share",
    "digit_share",
)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per document, one column per name in FEATURES."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_stops"] / words,
            counts["n_symbols"] / chars,
            counts["n_repeat_words"] / words,
            counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            counts["n_echo_words"] / words,
            counts["n_upper"] / chars,
            counts["n_pipes"] / words,
            counts["n_shouts"] / words,
            counts["n_digits"] / chars,
        ],
        axis=1,
    )
