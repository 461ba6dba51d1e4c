"""Score documents by a word model and by a subword model of the same corpus.

Words are counted over all training documents. The subword model gives each word
the probability of all its segmentations into pieces of an existing vocabulary.
No piece reaches from one word into the next, so a document's probability is the
product over its words, and each different word is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.subword_lattice import Lattice, read_pieces, word_batches
from larder.llm.texts import IS_SPACE, Texts, pieces
from larder.llm.work import stored

# Bytes of text whose words are told apart at once.
WORD_BYTES = 4 << 20

# How much the vocabulary's own weights count, in pieces, against those found.
PRIOR = 1000


def words_of(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words in order, A-Z lower-cased, and how many each text has."""
    inside = ~IS_SPACE[texts.data]
    starts, ends = texts.runs(inside)
    letters = texts.data[inside]
    letters[(letters >= 65) & (letters <= 90)] += 32
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, texts.bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n, n_training``: occurrences in all documents and in those with
    ``training`` true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=WORD_BYTES):
            words, n_words = words_of(Texts.of(piece.column("text")))
            codes, n = words.indices.to_numpy(), len(words.dictionary)
            training = np.repeat(piece.column("training").to_numpy(zero_copy_only=False), n_words)
            counts = [np.bincount(c, minlength=n) for c in (codes, codes[training])]
            yield pa.RecordBatch.from_arrays(
                [words.dictionary.cast(pa.string()), *map(pa.array, counts)], names=["word", "n", "n_training"]
            )

    counted = docs.select("text", "training").mapInArrow(run, "word string, n long, n_training long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_training").alias("n_training"))


def learn_pieces(
    words: DataFrame, n_documents: int, vocabulary: tuple[list[bytes], np.ndarray], rounds: int
) -> tuple[np.ndarray, float]:
    """Natural log weights of the vocabulary's pieces, and that of a text's end.

    Each round splits every training word over its segmentations, as the weights so
    far have it, and counts the pieces. Only one number a piece reaches the driver."""
    names, first = vocabulary
    # Before anything is counted, one piece in a hundred is taken to end a text.
    weights, end = first * 0.99, 0.01
    for _ in range(rounds):
        log_weights = np.log(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(names), np.zeros(len(names))
            for batch in word_batches(batches):
                total += lattice.expected_counts(batch.column("word"), batch.column("n_training").to_numpy(), log_weights)
            piece = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece])], names=["piece", "total"])

        expected = words.where("n_training > 0").select("word", "n_training").mapInArrow(run, "piece long, total double")
        found = expected.groupBy("piece").agg(F.sum("total").alias("total")).toPandas()
        counts = np.zeros(len(names))
        counts[found["piece"].to_numpy(int)] = found["total"]
        whole = counts.sum() + n_documents + PRIOR
        weights, end = (counts + PRIOR * first * 0.99) / whole, (n_documents + PRIOR * 0.01) / whole
    return np.log(weights), float(np.log(end))


def word_scores(words: DataFrame, names: list[bytes], log_weights: np.ndarray) -> DataFrame:
    """Add ``log_word``, the log10 probability of each word over all segmentations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(names)
        for batch in word_batches(batches):
            found = lattice.log_probabilities(batch.column("word"), log_weights) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "log_word"])

    return words.select("word", "n", "n_training").mapInArrow(
        run, "word string, n long, n_training long, log_word double"
    )


def frequent_words(words: DataFrame, at_most: int) -> tuple[Column, DataFrame]:
    """A condition that holds for the most frequent words, ``at_most`` of them, and
    these words. The limit falls between two steps of a scale of counts."""
    step = F.floor(F.log2("n") * 8)
    sizes = {row.step: row["count"] for row in words.groupBy(step.alias("step")).count().collect()}
    lowest, held = max(sizes, default=0) + 1, 0
    for at in sorted(sizes, reverse=True):
        held += sizes[at]
        if held > at_most:
            break
        lowest = at
    return step >= lowest, words.where(step >= lowest)


def score_documents(
    docs: DataFrame,
    training: Column,
    model_file: str,
    rounds: int = 2,
    frequent: int = 1 << 18,
) -> DataFrame:
    """``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``, one
    row per input row.

    Tokens are the lower-cased words of a text and its end; a null text is empty.
    The rows where ``training`` holds (null counts as false) are learned from.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, for c the
    token's count in training, N all and V the different tokens there; ``n_known``
    tokens have c > 0, and ``train_tokens`` is N. ``score`` is the log10 probability
    of the text by the subword model. Its vocabulary is read from ``model_file``,
    and ``rounds`` passes over the counted words learn how likely each piece is.
    Without any training rows the vocabulary's own ranks decide.

    The ``frequent`` most frequent words go to every task with their scores. Rare
    words are looked up by a join, so no task holds the whole vocabulary.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    words = stored(count_words(rows))
    n_documents = rows.where("training").count()
    n_words, different = words.agg(
        F.coalesce(F.sum("n_training"), F.lit(0)), F.count(F.when(F.col("n_training") > 0, 1))
    ).first()
    n_tokens = n_words + n_documents
    per_token = -np.log10(n_tokens + different + (n_documents > 0) + 1)

    vocabulary = read_pieces(model_file)
    log_weights, log_end = learn_pieces(words, n_documents, vocabulary, rounds)
    words = stored(word_scores(words, vocabulary[0], log_weights))
    is_frequent, common = frequent_words(words, frequent)
    common = common.select("word", "n_training", "log_word").toArrow().combine_chunks()
    names = pa.array(common["word"].to_pylist(), pa.large_string())
    counts, log_words = common["n_training"].to_numpy(), common["log_word"].to_numpy()
    end = (int(n_documents > 0), np.log10(n_documents + 1) + per_token, log_end / np.log(10))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for piece in pieces(batches, limit=WORD_BYTES):
            found, n_own = words_of(Texts.of(piece.column("text")))
            codes, n = found.indices.to_numpy(), piece.num_rows
            owner = np.repeat(np.arange(n), n_own)
            at = pc.index_in(found.dictionary, names).fill_null(-1).to_numpy()
            # Words that are not at hand count nothing here.
            known = np.append(counts > 0, False)[at]
            base = np.append(np.log10(counts + 1) + per_token, 0)[at]
            score = np.append(log_words, 0)[at]
            sums = [np.bincount(owner, x[codes], n) for x in (known, base, score)]
            rare = np.flatnonzero(at[codes] < 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner[rare], np.arange(n + 1)), pa.int32()),
                found.dictionary.take(pa.array(codes[rare])).cast(pa.string()),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + n)),
                    piece.column("doc_id"),
                    piece.column("training"),
                    pa.array(n_own + 1),
                    pa.array(sums[0].astype(np.int64) + end[0]),
                    pa.array(sums[1] + end[1]),
                    pa.array(sums[2] + end[2]),
                    lists,
                ],
                names=["row", "doc_id", "training", "n_tokens", "n_known", "base_score", "score", "rare"],
            )
            row += n

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(
        rows.mapInArrow(
            run,
            f"row long, doc_id {kind}, training boolean, n_tokens long, n_known long, "
            "base_score double, score double, rare array<string>",
        )
    )
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words.where(~is_frequent), "word")
        .select(
            "row",
            F.lit(None).cast(kind).alias("doc_id"),
            F.lit(None).cast("boolean").alias("training"),
            F.lit(0).alias("n_tokens"),
            (F.col("n_training") > 0).cast("long").alias("n_known"),
            (F.log10(F.col("n_training") + 1) + F.lit(float(per_token))).alias("base_score"),
            F.col("log_word").alias("score"),
        )
    )
    summed = ("n_tokens", "n_known", "base_score", "score")
    whole = scored.drop("rare").unionByName(rest).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("training").alias("training"), *[F.sum(c).alias(c) for c in summed]
    )
    return whole.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
