"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over byte embeddings; the strongest response of
each filter within a window feeds a softmax. The network is trained here with
numpy, and a document is judged by all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.labels import held_out, sample_texts, short_texts
from larder.llm.texts import Texts, pieces

WINDOW = 128  # bytes judged at once
WIDTHS = (2, 3, 4)  # bytes a filter spans
PLACES = WINDOW - max(WIDTHS) + 1  # where a filter can lie
BATCH_WINDOWS = 2048


def windows(data: np.ndarray) -> np.ndarray:
    """All bytes of a text as rows of WINDOW bytes, the last one padded with zeros."""
    padded = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    embed: np.ndarray  # (256, size)
    filters: list[np.ndarray]  # per width: (width * size, n)
    biases: list[np.ndarray]
    weights: np.ndarray  # (all filters, classes)
    bias: np.ndarray

    @classmethod
    def start(cls, classes: int, size: int = 8, n: int = 16, seed: int = 0) -> "ByteNetwork":
        draw = np.random.default_rng(seed)
        return cls(
            draw.normal(0, 0.5, (256, size)).astype(np.float32),
            [draw.normal(0, (w * size) ** -0.5, (w * size, n)).astype(np.float32) for w in WIDTHS],
            [np.zeros(n, np.float32) for _ in WIDTHS],
            draw.normal(0, 0.1, (n * len(WIDTHS), classes)).astype(np.float32),
            np.zeros(classes, np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, *self.filters, *self.biases, self.weights, self.bias]

    def spans(self, found: np.ndarray, width: int) -> np.ndarray:
        """Embeddings of each ``width`` neighbouring bytes, side by side."""
        return np.concatenate([found[:, i : i + PLACES] for i in range(width)], axis=2)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What any two neighbouring bytes add to each filter: as its first two
        bytes, and as the ones after those (for filters wider than two). A
        response is then the sum of two table rows."""
        first, rest = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            one = [self.embed @ part for part in np.split(filters, width)] + [np.zeros((256, 1), np.float32)] * 2
            first.append((one[0] + bias)[:, None] + one[1])
            if width > 2:
                rest.append(one[2][:, None] + one[3])
        return tuple(np.concatenate(t, axis=2).reshape(1 << 16, -1) for t in (first, rest))

    def log_chances(self, rows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Log-probability of each class for rows of WINDOW bytes. All windows
        move on by one byte at a time, keeping each filter's strongest response."""
        pairs = rows.T.astype(np.intp)
        pairs = (pairs[:-1] << 8) | pairs[1:]
        first, rest = tables
        peaks = np.zeros((len(rows), first.shape[1]), np.float32)
        head, tail = np.empty_like(peaks), np.empty((len(rows), rest.shape[1]), np.float32)
        for at in range(PLACES):
            np.take(first, pairs[at], axis=0, out=head, mode="clip")
            np.take(rest, pairs[at + 2], axis=0, out=tail, mode="clip")
            head[:, -tail.shape[1] :] += tail
            np.maximum(peaks, head, out=peaks)
        logits = peaks @ self.weights + self.bias
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of ``parameters``."""
        found = self.embed[rows]
        spans = [self.spans(found, w) for w in WIDTHS]
        responses = [s @ f + b for s, f, b in zip(spans, self.filters, self.biases)]
        at = [r.argmax(1) for r in responses]
        peaks = np.concatenate([np.take_along_axis(r, i[:, None], 1)[:, 0] for r, i in zip(responses, at)], axis=1)
        hidden = np.maximum(peaks, 0)
        logits = hidden @ self.weights + self.bias
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = np.split((error @ self.weights.T) * (peaks > 0), len(WIDTHS), axis=1)
        d_embed, d_filters = np.zeros_like(self.embed), []
        row = np.arange(len(rows))[:, None]
        for width, filters, span, place, slope in zip(WIDTHS, self.filters, spans, at, back):
            d_filters.append(np.einsum("rfe,rf->ef", span[row, place], slope))
            parts = (slope[:, :, None] * filters.T).reshape(*slope.shape, width, -1)
            for i in range(width):
                np.add.at(d_embed, rows[row, place + i], parts[:, :, i])
        return [d_embed, *d_filters, *(b.sum(0) for b in back), hidden.T @ error, error.sum(0)]


def train(rows: np.ndarray, labels: np.ndarray, classes: int, steps: int = 600, size: int = 64) -> ByteNetwork:
    """Adam on random batches that draw every class equally often; the seed is fixed,
    so reruns agree."""
    order, counts = np.argsort(labels, kind="stable"), np.bincount(labels, minlength=classes)
    starts = np.cumsum(counts) - counts
    network, draw = ByteNetwork.start(classes), np.random.default_rng(1)
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    for step in range(1, steps + 1):
        drawn = draw.integers(0, classes, size)
        chosen = order[starts[drawn] + draw.integers(0, counts[drawn])]
        rate = 0.01 * (1 - step / (steps + 1))
        for p, g, m, s in zip(
            network.parameters(), network.gradients(rows[chosen], labels[chosen]), means, squares
        ):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return network


def training_windows(docs: DataFrame, max_documents: int, max_bytes: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows of labelled documents with their language, and the languages.

    Reads at most ``max_documents`` different texts no longer than ``max_bytes``, so
    that the driver holds a bounded sample. Each language has an equal share of them;
    one with fewer texts gives all it has."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    labels = known.groupBy(F.col("doc_id").cast("long")).agg(F.max("lang").alias("label"))
    share = max(1, max_documents // max(1, known.select("lang").distinct().count()))
    sample = sample_texts(short_texts(known, max_bytes), labels, F.lit(share)).toPandas()
    sample = sample.sort_values(["draw", "text"])
    languages = sorted(sample["label"].unique())
    found = [windows(np.frombuffer(text.encode(), np.uint8)) for text in sample["text"]]
    index = {name: i for i, name in enumerate(languages)}
    owners = np.repeat([index[name] for name in sample["label"]], [len(f) for f in found])
    return (np.concatenate(found) if found else np.zeros((0, WINDOW), np.uint8)), owners, languages


def predict_language(docs: DataFrame, max_documents: int = 3_000, max_bytes: int = 10_000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, one row per input row.

    The network learns from the text and ``lang`` of a bounded sample (see
    ``training_windows``) and judges every window of every text. ``score`` is the
    mean probability of the predicted language over a document's windows. Null
    texts, texts without a letter, and all texts when no language is known are
    ``und`` with score 0.
    """
    rows, owners, languages = training_windows(docs, max_documents, max_bytes)
    network = train(rows, owners, len(languages)) if len(rows) else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables()
        for piece in pieces(batches):
            texts = Texts.of(piece.column("text"))
            counts = -(-texts.lengths // WINDOW)
            ends = np.cumsum(counts)
            padded = np.zeros(counts.sum() * WINDOW, np.uint8)
            shift = (ends - counts) * WINDOW - texts.bounds[:-1]
            padded[np.arange(len(texts.data)) + np.repeat(shift, texts.lengths)] = texts.data
            rows = padded.reshape(-1, WINDOW)
            chances = np.zeros((len(rows) + 1, len(languages)))
            for start in range(0, len(rows), BATCH_WINDOWS):
                part = rows[start : start + BATCH_WINDOWS]
                chances[start + 1 : start + 1 + len(part)] = np.exp(network.log_chances(part, tables))
            totals = np.cumsum(chances, axis=0)
            means = (totals[ends] - totals[ends - counts]) / np.maximum(counts, 1)[:, None]
            names = pa.array(languages).take(pa.array(means.argmax(1)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("lettered"), names, pa.array(np.clip(means.max(1), 0, 1))],
                names=["doc_id", "lettered", "lang", "chance"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    read = docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered"))
    if network is None:
        judged = read.select("doc_id", F.lit(False).alias("lettered"), F.lit("").alias("lang"), F.lit(0.0).alias("chance"))
    else:
        judged = read.mapInArrow(judge, "doc_id long, lettered boolean, lang string, chance double")
    return judged.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.when(F.col("lettered"), F.col("lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("chance")).otherwise(0.0).alias("score"),
    )
