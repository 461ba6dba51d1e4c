"""Quality rules learned by gradient-boosted trees over document statistics.

The trees are small and flattened into node arrays, so a batch is scored with a
few indexing passes. Chosen statistics are monotonic: more symbols or repeats
never raise a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.document_stats import COUNTS, FEATURES, document_stats, features
from larder.llm.labels import lowest_draws, training_labels
from larder.llm.work import stored

# -1: the score may only fall as the statistic rises.
MONOTONIC = {
    "symbol_share": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "echo_share": -1,
    "pipe_share": -1,
    "shout_share": -1,
}


@dataclass
class Trees:
    """All trees in one set of node arrays. A leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_high = rows[at_row, self.feature[node]] > self.threshold[node]
                node = np.where(goes_high, self.high[node], self.low[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    signs: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
    bins: int = 64,
    ridge: float = 5.0,
    min_gain: float = 1.0,
) -> Trees:
    """Fit to 0/1 labels by second-order boosting on binned statistics.

    A split on a monotonic statistic is taken only if its two sides are in
    order. Their midpoint then bounds every value further down on either side,
    so the order holds for the whole tree."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    mean = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(mean / (1 - mean)))
    total = np.full(len(labels), base)
    feature, threshold, low, high, value, roots = [], [], [], [], [], []

    def weight(g, h):
        return g / (h + ridge)

    def grow(members: np.ndarray, level: int, least: float, most: float) -> int:
        node = len(feature)
        slope, bend = gradient[members], curve[members]
        own = float(np.clip(weight(slope.sum(), bend.sum()), least, most))
        for column, entry in ((feature, 0), (threshold, np.inf), (low, node), (high, node), (value, rate * own)):
            column.append(entry)
        best = (min_gain, 0, 0, 0.0, 0.0)
        for f in range(rows.shape[1]) if level < depth else ():
            if not len(edges[f]):
                continue
            n = len(edges[f]) + 1
            g = np.cumsum(np.bincount(binned[members, f], slope, n))
            h = np.cumsum(np.bincount(binned[members, f], bend, n))
            left = np.clip(weight(g[:-1], h[:-1]), least, most)
            right = np.clip(weight(g[-1] - g[:-1], h[-1] - h[:-1]), least, most)

            def gain(w, g, h):
                return g * w - 0.5 * (h + ridge) * w * w

            gains = gain(left, g[:-1], h[:-1]) + gain(right, g[-1] - g[:-1], h[-1] - h[:-1])
            gains -= gain(own, g[-1], h[-1])
            gains[signs[f] * (right - left) < 0] = -np.inf
            cut = int(np.argmax(gains))
            if gains[cut] > best[0]:
                best = (gains[cut], f, cut, left[cut], right[cut])
        gained, f, cut, left, right = best
        if gained > min_gain:
            middle = (left + right) / 2
            below = binned[members, f] <= cut
            bounds = {-1: ((middle, most), (least, middle)), 0: ((least, most),) * 2, 1: ((least, middle), (middle, most))}
            below_bounds, above_bounds = bounds[int(signs[f])]
            feature[node], threshold[node] = f, edges[f][cut]
            low[node] = grow(members[below], level + 1, *below_bounds)
            high[node] = grow(members[~below], level + 1, *above_bounds)
        else:
            total[members] += value[node]
        return node

    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curve = labels - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(labels)), 0, -np.inf, np.inf))
    arrays = [np.array(x) for x in (roots, feature, threshold, low, high, value)]
    return Trees(*arrays, depth=depth, base=base)


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Document counts with a verdict, one row per input row.

    ``base_failed`` marks documents of fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` of them in repeated windows. ``kept`` is
    false for those, else whether the trees' ``score`` reaches ``threshold``.

    The trees learn from at most ``max_training_rows`` labelled documents, those
    whose ids hash lowest. Without labels every score is 0.5 and passes.
    """
    stats = stored(document_stats(docs))
    known = stats.join(training_labels(labels, "quality"), "doc_id").withColumn("draw", F.xxhash64("doc_id"))
    sample = lowest_draws(known, max_training_rows).toPandas()
    signs = np.array([MONOTONIC.get(f, 0) for f in FEATURES])
    rows = features({c: sample[c].to_numpy() for c in COUNTS})
    trees = fit_trees(rows, sample["label"].to_numpy(float), signs) if len(sample) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features({c: batch.column(c).to_numpy() for c in COUNTS})
            scores = trees.score(found) if trees else np.full(len(found), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    schema = ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS), "score double"])
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    )
    return (
        stats.mapInArrow(score, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
