"""Document quality by regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed document statistics. Its covariance is
shrunk towards the pooled one and towards a diagonal, which keeps it invertible
when a class is small or a statistic constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.document_stats import COUNTS, FEATURES, document_stats, features
from larder.llm.labels import held_out, training_labels
from larder.llm.work import stored

# Shares are compared on a log scale above this value.
FLOOR = 0.01


def transform(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics on scales where good documents look Gaussian."""
    found = features(counts)
    found[:, 1:] = np.log(found[:, 1:] + FLOOR)
    return found


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls,
        n: np.ndarray,
        sums: np.ndarray,
        products: np.ndarray,
        to_pooled: float = 0.1,
        to_diagonal: float = 0.05,
    ) -> "Discriminant":
        """From per-class counts, sums and sums of outer products. A class
        without rows takes the pooled mean and covariance."""
        total = max(n.sum(), 1)
        pooled_mean = sums.sum(0) / total
        pooled = products.sum(0) / total - np.outer(pooled_mean, pooled_mean)
        means, whiten, offsets = [], [], []
        for k in range(2):
            mean = sums[k] / n[k] if n[k] else pooled_mean
            own = products[k] / n[k] - np.outer(mean, mean) if n[k] else pooled
            own = (1 - to_pooled) * own + to_pooled * pooled
            spread = np.diag(np.diag(own) + 1e-3)
            factor = np.linalg.cholesky((1 - to_diagonal) * own + to_diagonal * spread + 1e-4 * np.eye(len(mean)))
            means.append(mean)
            whiten.append(np.linalg.inv(factor))
            offsets.append(np.log((n[k] + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiten), np.array(offsets))

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """Log-density of class 1 over class 0, within 50 either way."""
        density = [
            offset - 0.5 * np.square((rows - mean) @ whiten.T).sum(1)
            for mean, whiten, offset in zip(self.means, self.whiten, self.offsets)
        ]
        return np.clip(density[1] - density[0], -50, 50)


def fit_scale(evidence: np.ndarray, label: np.ndarray, n: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and shift that turn evidence into log-odds: a logistic regression
    on counted rows, as correlated statistics overstate the evidence."""
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    scale = np.array([0.2, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ scale, -50, 50)))
        slope = x.T @ (n * (label - chance)) - ridge * (scale - [0.2, 0.0])
        bend = (x * (n * chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(2)
        step = np.linalg.solve(bend, slope)
        scale = scale + np.clip(step, -0.5, 0.5)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(scale[0]), 0.01), float(scale[1])


def _transformed(stats: DataFrame) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = transform({c: batch.column(c).to_numpy() for c in COUNTS})
            columns = [batch.column("doc_id"), *(pa.array(c) for c in rows.T)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *FEATURES])

    return stats.mapInArrow(apply, ", ".join(["doc_id long", *(f"{f} double" for f in FEATURES)]))


def fit_discriminant(rows: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all labelled rows: Spark sums the statistics and their products
    per class, so only two rows of sums reach the driver."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    found = (
        rows.join(labels, "doc_id")
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(f) for f in FEATURES]).alias("sums"),
            F.array(*[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]).alias("products"),
        )
        .collect()
    )
    n, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in found:
        n[row.label], sums[row.label] = row.n, row.sums
        for (i, j), value in zip(pairs, row.products):
            products[row.label, i, j] = products[row.label, j, i] = value
    return Discriminant.fit(n, sums, products)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted``, one row per input row.

    ``score`` is the probability that ``labels.quality`` is 1. Empty and null
    texts are scored by their zero counts. Without labels every document gets the same score.
    """
    rows = stored(_transformed(document_stats(docs)))
    known = training_labels(labels, "quality")
    model = fit_discriminant(rows, known)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.evidence(np.stack([batch.column(f).to_numpy() for f in FEATURES], axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "evidence"])

    weighed = rows.mapInArrow(weigh, "doc_id long, evidence double")
    # At most 402 rows: half steps of evidence from -50 to 50, by label.
    steps = (
        weighed.join(known, "doc_id")
        .groupBy((F.round(F.col("evidence") * 2) / 2).alias("evidence"), "label")
        .count()
        .toPandas()
    )
    slope, shift = fit_scale(*(steps[c].to_numpy(float) for c in ("evidence", "label", "count")))
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + shift)))
    return weighed.withColumn("score", score).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
