"""Rank documents for many queries with the Best Position Algorithm.

The corpus is indexed in blocks of documents. In each block a term has an impact
list: its documents, those it weighs most in first. A query reads the lists of its
terms side by side. Each document met is scored in full by looking it up in the
other lists, which marks its places there as seen. The best position of a list is
the end of its unbroken run of seen places; the impacts there bound every document
not met so far, and reading stops once the bound is below the results at hand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.phrase_index import term_hashes
from larder.llm.texts import Texts, pieces
from larder.llm.work import NO_ID, stored, stored_parts

# Documents in one block of the index.
BLOCK_DOCS = 1024

# Blocks in one file of the stored index. A block takes one to a few megabytes.
FILE_BLOCKS = 8

INDEX_SCHEMA = (
    "doc_ids array<long>, sizes array<int>, terms array<long>, n_docs array<int>, docs array<int>, times array<int>"
)


def build_index(docs: DataFrame) -> DataFrame:
    """One row per block: its documents with their sizes in terms, and for each term
    how many documents hold it, which ones, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=4 << 20):
            for start in range(0, piece.num_rows, BLOCK_DOCS):
                block = piece.slice(start, BLOCK_DOCS)
                hashes, sizes = term_hashes(Texts.of(block.column("text")))
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                fresh = np.ones(len(hashes), bool)
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(fresh)
                times = np.diff(np.append(at, len(hashes)))
                terms, n_docs = np.unique(hashes[at], return_counts=True)
                row = [block.column("doc_id").to_numpy(), sizes, terms, n_docs, owner[at], times]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                lists = [
                    pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(k)) for v, k in zip(row, kinds)
                ]
                yield pa.RecordBatch.from_arrays(lists, names=["doc_ids", "sizes", "terms", "n_docs", "docs", "times"])

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return keyed.mapInArrow(run, INDEX_SCHEMA)


def lists_of(batch: pa.RecordBatch, row: int) -> dict[str, np.ndarray]:
    return {c: batch.column(c)[row].values.to_numpy() for c in batch.schema.names}


def document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``terms`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block = lists_of(batch, row)
                _, ours, theirs = np.intersect1d(terms, block["terms"], True, True)
                total[ours] += block["n_docs"][theirs]
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "n"])

    found = index.select("terms", "n_docs").mapInArrow(run, "term long, n long")
    counts = np.zeros(len(terms), np.int64)
    for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return counts


class Block:
    """Impact lists of the queries' terms in one block of documents."""

    def __init__(self, lists: dict[str, np.ndarray], terms: np.ndarray, n_all: int, length_all: int):
        self.doc_ids = lists["doc_ids"]
        n_docs = lists["n_docs"].astype(np.int64)
        held, ours, theirs = np.intersect1d(terms, lists["terms"], True, True)
        # The rows of the tables below, by term; terms that the block lacks have none.
        self.row = np.full(len(terms), -1)
        self.row[ours] = np.arange(len(held))
        widths = n_docs[theirs]
        starts = (np.cumsum(n_docs) - n_docs)[theirs]
        at = np.repeat(starts - (np.cumsum(widths) - widths), widths) + np.arange(widths.sum())
        term, doc = np.repeat(np.arange(len(held)), widths), lists["docs"][at]
        times = lists["times"][at].astype(np.int64)
        length = 50 + 50 * lists["sizes"].astype(np.int64) * n_all // max(length_all, 1)
        impact = 1_000_000_000 * times // (1000 * times + 20 * length[doc])
        order = np.lexsort((doc, -impact, term))
        self.docs, self.sorted = doc[order], impact[order]
        self.ends = np.cumsum(widths)
        self.widths = widths
        # Direct access: the impact and the place in the list, by term and document.
        self.impact = np.zeros((len(held), len(self.doc_ids)), np.int64)
        self.impact[term, doc] = impact
        self.place = np.full((len(held), len(self.doc_ids)), -1, np.int32)
        self.place[term[order], self.docs] = np.arange(len(order)) - (self.ends - widths)[term[order]]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are all of the ``k`` best of the block
        that reach ``least``. ``weights`` belong to the query's ``terms``."""
        rows = self.row[terms]
        weights, rows = weights[rows >= 0], rows[rows >= 0]
        if not len(rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        firsts, widths = (self.ends - self.widths)[rows], self.widths[rows]
        impact, place = self.impact[rows], self.place[rows]
        longest = widths.max()
        # One place beyond each list is never seen, so that a run has an end.
        seen = np.zeros((len(rows), longest + 1), bool)
        met = np.zeros(len(self.doc_ids), bool)
        docs, scores = [], np.zeros(0, np.int64)
        depth, step = 0, 8
        while depth < longest:
            reach = np.minimum(depth + step, widths) - np.minimum(depth, widths)
            at = np.repeat(firsts + depth - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
            fresh = np.unique(self.docs[at])
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            docs.append(fresh)
            scores = np.append(scores, weights @ impact[:, fresh])
            row, column = np.nonzero(place[:, fresh] >= 0)
            seen[row, place[row, fresh[column]]] = True
            best = seen.argmin(1)  # places before it are all seen
            bound = (weights * np.where(best < widths, self.sorted[firsts + np.maximum(best - 1, 0)], 0)).sum()
            if len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
            if bound < least:
                break
            depth, step = depth + step, 2 * step
        docs = np.concatenate(docs)
        good = scores >= max(least, 1)
        return self.doc_ids[docs[good]], scores[good]


def search_index(
    index: DataFrame, items: list[tuple[str | None, np.ndarray]], n_all: int, length_all: int, k: int
) -> DataFrame:
    """``item_id, doc_id, score``: from each task the ``k`` best documents of each
    item. A task keeps its results from block to block, and searches the next one
    only for better documents."""
    terms = np.unique(np.concatenate([own for _, own in items]))
    queries = [np.searchsorted(terms, own) for _, own in items]
    counts = document_counts(index, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_all + 2) / (2 * int(n) + 1))) for n in counts])
    names = pa.array([name for name, _ in items], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(lists_of(batch, row), terms, n_all, length_all)
                for item, own in enumerate(queries):
                    docs, scores = best[item]
                    found, values = block.search(own, weights[own], scores[-1] if len(scores) == k else 0, k)
                    if len(found):
                        docs, scores = np.append(docs, found), np.append(scores, values)
                        order = np.lexsort((docs, -scores))[:k]
                        best[item] = docs[order], scores[order]
        owner = np.repeat(np.arange(len(queries)), [len(docs) for docs, _ in best])
        docs, scores = (np.concatenate([b[side] for b in best]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(owner)), pa.array(docs), pa.array(scores)], names=["item_id", "doc_id", "score"]
        )

    return index.mapInArrow(run, "item_id string, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_items: int = 1000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each item.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. A
    document scores by how often it holds the item's terms, against its length, and
    by how rare they are. Equal scores go to the smaller id, rows without an id
    first; documents that hold no term of an item are not ranked. Rows of ``items``
    with the same id, or without one, are one item with the terms of them all. Null
    texts have no terms, and items without terms have no rows.

    Items are read in blocks of ``block_items``, one after the other, so the driver
    and the tasks never hold them all.
    """
    index = stored(build_index(docs), FILE_BLOCKS)
    totals = index.select(
        F.expr("size(filter(sizes, s -> s > 0))").alias("n"),
        F.expr("aggregate(sizes, 0L, (sum, s) -> sum + s)").alias("length"),
    )
    n_all, length_all = (int(x or 0) for x in totals.agg(F.sum("n"), F.sum("length")).first())
    whole = items.groupBy(F.col("item_id").cast("string").alias("item_id")).agg(
        F.concat_ws("\n", F.collect_list("text")).alias("text")
    )

    def blocks() -> Iterator[DataFrame]:
        block = []
        for row in whole.toLocalIterator():
            own = np.unique(term_hashes(Texts.of(pa.array([row.text])))[0])
            if len(own):
                block.append((row.item_id, own))
            if len(block) == block_items:
                yield search_index(index, block, n_all, length_all, k)
                block = []
        if block:
            yield search_index(index, block, n_all, length_all, k)

    found = stored_parts(docs.sparkSession, blocks(), "item_id string, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
