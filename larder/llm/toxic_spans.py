"""Find toxic spans with a linear-chain conditional random field.

Each word is tagged clean or toxic from its own features and its neighbours'
tags. Documents carry labels, words do not: a word counts as a toxic example when
it stands in a toxic document and has a feature that clean documents hardly ever
show. Tag probabilities come from forward and backward passes; a document's score
and its offending spans follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.labels import held_out, sample_texts, short_texts, training_labels
from larder.llm.texts import Texts, mix, pieces, span_hashes

# Word starts of these lengths are features besides the word itself: insults are
# often inflected or joined to other words.
PREFIX_BYTES = (4, 5, 6)

# Bytes of the training sample handled at once, on the driver.
SAMPLE_BYTES = 1 << 18

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and per word a row of feature hashes (0: none)."""
    starts, ends = texts.runs(IS_WORD[texts.data])
    sums = texts.prefix_hashes(lower=True)
    found = [span_hashes(sums, starts, ends)]
    for n in PREFIX_BYTES:
        longer = ends - starts > n
        found.append(np.where(longer, mix(span_hashes(sums, starts, np.minimum(starts + n, ends)), n), 0))
    return starts, ends, np.stack(found, axis=1)


def scan(steps: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t - 1] @ steps[:, :, t], each scaled to sum 1.

    The chain is cut into about sqrt(n) blocks. Matrix products run through all
    blocks at once, and one short pass then carries the vector from block to block."""
    n = steps.shape[2]
    length = int(n**0.5) + 1
    blocks = -(-n // length)
    padded = np.repeat(np.eye(2)[:, :, None], blocks * length, axis=2)
    padded[:, :, :n] = steps
    grid = np.ascontiguousarray(padded.reshape(2, 2, blocks, length).transpose(3, 0, 1, 2))
    for t in range(1, length):
        left, right = grid[t - 1], grid[t]
        product = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        grid[t] = product / product.sum((0, 1))
    carried, v = [], (0.5, 0.5)
    for (a, b), (c, d) in grid[-1].transpose(2, 0, 1).tolist():
        carried.append(v)
        x, y = v[0] * a + v[1] * c, v[0] * b + v[1] * d
        v = (x / (x + y), y / (x + y))
    first, second = np.array(carried).T
    found = first * grid[:, 0] + second * grid[:, 1]
    found /= found.sum(1, keepdims=True)
    return found.transpose(1, 2, 0).reshape(2, -1)[:, :n]


@dataclass
class Tagger:
    """Feature hashes in ascending order with their weights for the toxic tag."""

    known: np.ndarray
    weights: np.ndarray
    bias: float
    start: np.ndarray
    moves: np.ndarray

    def places(self, features: np.ndarray) -> np.ndarray:
        """Index of each feature, or len(known) for one that carries no weight."""
        listed = np.zeros(1 << 20, bool)
        listed[self.known >> np.uint64(44)] = True
        places = np.full(features.shape, len(self.known))
        maybe = listed[features >> np.uint64(44)]
        at = np.searchsorted(self.known, features[maybe])
        at[at == len(self.known)] = 0
        places[maybe] = np.where(self.known[at] == features[maybe], at, len(self.known)) if len(self.known) else 0
        return places

    def passes(self, places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Step matrices and the forward and backward vectors of the chain.
        ``first`` marks the first word of each text, where the chain starts anew."""
        toxic = np.exp(np.clip(self.bias + np.append(self.weights, 0.0)[places].sum(1), -30, 30))
        emit = np.stack([1 / (1 + toxic), toxic / (1 + toxic)])
        steps = self.moves[:, :, None] * emit
        steps[:, :, first] = (self.start[:, None] * emit[:, first])[None]
        forward = scan(steps)
        later = np.concatenate([np.ones((2, 2, 1)), steps[:, :, :0:-1]], axis=2)
        backward = scan(later.transpose(1, 0, 2))[:, ::-1]
        return steps, forward, backward

    def chances(self, places: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per word, the probability of the toxic tag."""
        if not len(places):
            return np.zeros(0)
        _, forward, backward = self.passes(places, first)
        both = forward * backward
        return both[1] / both.sum(0)


def fit_tagger(known: np.ndarray, features: np.ndarray, first: np.ndarray, toxic: np.ndarray, steps: int = 40) -> Tagger:
    """Maximise the regularised likelihood of the word tags by gradient ascent:
    the gradient is what the tags show less what the model expects."""
    tagger = Tagger(known, np.full(len(known), 1.0), -3.0, np.array([0.9, 0.1]), np.array([[0.9, 0.1], [0.5, 0.5]]))
    places = tagger.places(features)
    tags = toxic.astype(int)
    inner = np.flatnonzero(~first)
    seen_moves = np.bincount(tags[inner - 1] * 2 + tags[inner], minlength=4).reshape(2, 2)
    # Transitions are free of features, so smoothed counts of the tags are their fit.
    tagger.moves = (seen_moves + 1) / (seen_moves + 1).sum(1, keepdims=True)
    seen_start = np.bincount(tags[first], minlength=2) + 1
    tagger.start = seen_start / seen_start.sum()
    squares, bias_square = np.full(len(known), 1e-3), 1e-3
    for _ in range(steps):
        error = toxic - tagger.chances(places, first)
        slope = np.bincount(places.ravel(), np.repeat(error, places.shape[1]), len(known) + 1)[:-1]
        slope -= 0.02 * tagger.weights
        squares += slope**2
        tagger.weights = tagger.weights + 1.0 * slope / np.sqrt(squares)
        bias_slope = error.sum() - 0.02 * tagger.bias
        bias_square += bias_slope**2
        tagger.bias += 0.5 * bias_slope / np.sqrt(bias_square)
    return tagger


def counted(names: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names, and with how many different kinds each occurs."""
    pairs, at = np.unique(names ^ mix(kinds, 11), return_index=True)
    return np.unique(names[at], return_counts=True)


def read_words(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of the words of some texts, and the text each word is in, in
    pieces of bounded size."""
    n = 0
    for piece in pieces([pa.record_batch({"text": pa.array(texts, pa.string())})], limit=SAMPLE_BYTES):
        found = Texts.of(piece.column("text"))
        starts, _, features = word_features(found)
        yield features, found.owner(starts) + n
        n += len(found)


def joined(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    empty = (np.zeros((0, len(PREFIX_BYTES) + 1), np.uint64), np.zeros(0, np.int64))
    return tuple(np.concatenate(x) for x in zip(empty, *parts))


def telling_features(toxic: pd.Series, clean: pd.Series, purity: float, chance: float) -> np.ndarray:
    """Features that mark toxic texts, and hardly ever clean ones.

    A feature must stand in so many toxic texts, and between so many different
    pairs of words, that fewer than ``chance`` features would reach the number if
    toxic texts were drawn at random. Passages copied between texts thus count
    once. Toxic texts must also make up ``purity`` of all texts showing the
    feature, with either kind weighted as equally common.
    """
    features, owner = joined(read_words(toxic))
    words = np.concatenate([[np.uint64(0)], features[:, 0], [np.uint64(0)]])
    context = mix(words[:-2]) + words[2:]
    width = features.shape[1]
    names, hits = counted(features.ravel(), np.repeat(owner, width).astype(np.uint64))
    _, places = counted(features.ravel(), np.repeat(context, width))
    share = np.clip(len(toxic) / max(len(toxic) + len(clean), 1), 0.01, 0.9)
    enough = (names > 0) & (np.minimum(hits, places) >= np.log((len(names) + 1) / chance) / -np.log(share))
    names, hits = names[enough], hits[enough]
    if not len(names):
        return names
    rivals = np.zeros(len(names))
    for features, owner in read_words(clean):
        at = np.minimum(np.searchsorted(names, features), len(names) - 1)
        word, column = np.nonzero(names[at] == features)
        found = np.unique(np.stack([at[word, column], owner[word]]), axis=1)
        rivals += np.bincount(found[0], minlength=len(names))
    return names[hits >= purity * (hits + rivals * len(toxic) / max(len(clean), 1))]


def train_tagger(
    sample: pd.DataFrame, purity: float = 0.95, chance: float = 0.01, max_chains: int = 300
) -> Tagger:
    """From texts with a 0/1 label. The field itself is fitted on at most
    ``max_chains`` texts of each label."""
    sample = sample.sort_values(["draw", "text"], ignore_index=True)
    toxic, clean = (sample["text"][sample["label"] == k] for k in (1, 0))
    known = telling_features(toxic, clean, purity, chance)
    features, owner = joined(read_words(pd.concat([toxic[:max_chains], clean[:max_chains]])))
    first = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
    tags = (owner < min(len(toxic), max_chains)) & np.isin(features, known).any(1)
    return fit_tagger(known, features, first, tags)


def training_texts(docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int) -> pd.DataFrame:
    """At most ``max_documents`` different toxic texts and three times as many clean
    ones: those that hash lowest among the labelled texts of 1 to ``max_bytes`` bytes."""
    limit = F.when(F.col("label") == 1, max_documents).otherwise(3 * max_documents)
    return sample_texts(short_texts(docs, max_bytes), training_labels(labels, "toxic"), limit).toPandas()


def find_toxic_spans(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    max_documents: int = 1_500,
    max_bytes: int = 8_000,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """``doc_id, score, spans`` and the columns named in ``extra``, one row per
    input row.

    ``spans`` are runs of words whose toxic probability reaches ``threshold``, as
    character offsets ``start`` and ``end``. ``score`` is the probability that a
    document has a toxic word: over its spans, or, when there are none, of its
    most suspicious word. Texts without words score 0, as do all texts when no
    labels are given. The model learns from a bounded sample, see
    ``training_texts``.
    """
    sample = training_texts(docs, labels, max_documents, max_bytes)
    tagger = train_tagger(sample) if len(sample) else None
    kept = [name for name in ("doc_id", *extra)]
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = Texts.of(piece.column("text"))
            n = len(texts)
            starts, ends, features = word_features(texts)
            owner = texts.owner(starts)
            first = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
            chance = tagger.chances(tagger.places(features), first) if tagger else np.zeros(len(owner))
            hit = chance >= threshold
            clean = np.bincount(owner[hit], np.log1p(-np.minimum(chance[hit], 1 - 1e-9)), n)
            highest = np.zeros(n)
            np.maximum.at(highest, owner, chance)
            score = np.where(highest >= threshold, 1 - np.exp(clean), highest)

            at = np.flatnonzero(hit)
            opens = np.ones(len(at), bool)
            opens[1:] = (np.diff(at) > 1) | first[at[1:]]
            closes = np.append(opens[1:], True)[: len(at)]
            chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            heads, tails, owners = starts[at[opens]], ends[at[closes]], owner[at[opens]]
            base = chars[texts.bounds[owners]]
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(chars[heads] - base), pa.array(chars[tails] - base)], ["start", "end"]),
            ).cast(span_type)
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in kept), pa.array(score), spans], names=[*kept, "score", "spans"]
            )

    read = docs.select(F.col("doc_id").cast("long"), "text", *extra)
    types = dict(read.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), "score double, spans array<struct<start: long, end: long>>"])
    return read.mapInArrow(tag, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted, spans``: see ``find_toxic_spans``."""
    return find_toxic_spans(docs, labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "spans",
    )
