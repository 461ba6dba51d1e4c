"""Find benchmark passages in a corpus with a positional inverted index.

The index is cut by documents: each segment covers about a megabyte of text and
lists, per term, the places where it stands. A phrase is found by intersecting
its terms' lists, shifted by their offsets, from the rarest term on; segments
that lack any term are passed over at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import Texts, pieces, span_hashes
from larder.llm.work import stored, stored_parts, with_keys

# Letters, digits and all characters beyond ASCII; A-Z count as a-z.
IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, text_keys array<long>, n_words array<long>, "
    "terms array<long>, n_places array<int>, places array<int>"
)


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts in order, as hashes, and how many each text has."""
    starts, ends = texts.runs(IS_TERM[texts.data])
    hashes = span_hashes(texts.prefix_hashes(lower=True), starts, ends).view(np.int64)
    return hashes, np.diff(np.searchsorted(starts, texts.bounds))


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """One row per segment: its documents with their word counts, and the places
    of each term, counted in words from the segment's start. With a
    ``vocabulary`` (sorted term hashes) only those terms are listed."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for piece in pieces(batches):
            hashes, n_words = term_hashes(Texts.of(piece.column("text")))
            places = np.arange(len(hashes))
            if vocabulary is not None:
                places = places[np.isin(hashes, vocabulary)]
            places = places[np.argsort(hashes[places], kind="stable")]
            terms, counts = np.unique(hashes[places], return_counts=True)
            row = [number, *(piece.column(c) for c in ("id_key", "text_key")), n_words, terms, counts, places]
            number += 1
            types = [pa.int64(), *[pa.list_(pa.int64())] * 4, *[pa.list_(pa.int32())] * 2]
            arrays = [
                pa.array([v], t)
                if t == pa.int64()
                else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(t.value_type))
                for v, t in zip(row, types)
            ]
            names = ["segment", "doc_ids", "text_keys", "n_words", "terms", "n_places", "places"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return with_keys(docs).select("id_key", "text_key", "text").mapInArrow(segments, INDEX_SCHEMA)


class Phrases:
    """All windows of ``size`` terms of the given items; an item with fewer terms
    is one window."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        hashes, counts = term_hashes(Texts.of(pa.array([text for _, text in items], pa.string())))
        self.terms, ids = np.unique(hashes, return_inverse=True)
        rows, self.items = [], []
        for item, start, n in zip((name for name, _ in items), np.cumsum(counts) - counts, counts):
            for at in range(max(n - size + 1, min(n, 1))):
                rows.append(ids[start + at : start + min(at + size, n)])
                self.items.append(item)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.rows = np.full((len(rows), size), len(self.terms))
        for at, row in enumerate(rows):
            self.rows[at, : len(row)] = row

    def find(self, terms: np.ndarray, n_places: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple]:
        """Per window with matches in a segment: its number, the starts of exact
        matches, and the places of its rarest term that have all other terms
        within the window's length and ``slack`` words."""
        ends = np.append(np.cumsum(n_places), 0)
        at = np.searchsorted(terms, self.terms)
        at[at == len(terms)] = len(terms) - 1
        have = terms[at] == self.terms if len(terms) else np.zeros(len(self.terms), bool)
        counts = np.append(np.where(have, n_places[at], 0) if len(terms) else np.zeros(len(at), int), 1 << 40)
        per_window = counts[self.rows]
        for window in np.flatnonzero(per_window.min(1) > 0):
            length = self.lengths[window]
            rarest = np.argsort(per_window[window, :length], kind="stable")
            lists = [places[ends[at[t]] - counts[t] : ends[at[t]]] for t in self.rows[window, :length]]
            starts = lists[rarest[0]] - rarest[0]
            near = lists[rarest[0]]
            for offset in rarest[1:]:
                listed = lists[offset]
                spot = np.minimum(np.searchsorted(listed, starts + offset), len(listed) - 1)
                starts = starts[listed[spot] == starts + offset]
                after = np.searchsorted(listed, near)
                gap = np.minimum(
                    np.abs(listed[np.minimum(after, len(listed) - 1)] - near),
                    np.abs(listed[np.maximum(after - 1, 0)] - near),
                )
                near = near[gap < length + slack]
                if not len(near):
                    break
            if len(near):
                yield window, starts, near


# Segments in one file of a stored index of all terms. A segment takes about a megabyte or more.
FILE_SEGMENTS = 8

MATCH_SCHEMA = (
    "segment long, place int, id_key long, text_key long, n_words long, "
    "hits array<struct<start: int, end: int>>, items array<string>, near_items array<string>"
)


def search_index(index: DataFrame, phrases: Phrases, slack: int = 5) -> DataFrame:
    """Exact and proximity matches, one row per indexed document: ``hits`` are
    the stretches of words inside exact matches, ``items`` the items with an exact
    match, ``near_items`` those with at least a proximity match."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                column = {c: batch.column(c)[row] for c in batch.schema.names}
                lists = {c: v.values.to_numpy() for c, v in column.items() if c != "segment"}
                n_words = lists["n_words"]
                bounds = np.append(0, np.cumsum(n_words))
                cover = np.zeros(bounds[-1] + 1, np.int64)
                exact, close = [set() for _ in n_words], [set() for _ in n_words]
                for window, starts, near in phrases.find(lists["terms"], lists["n_places"], lists["places"].astype(np.int64), slack):
                    length, item = phrases.lengths[window], phrases.items[window]
                    owner = np.searchsorted(bounds, starts, "right") - 1
                    whole = (starts >= 0) & (starts + length <= bounds[np.minimum(owner, len(n_words) - 1) + 1])
                    np.add.at(cover, starts[whole], 1)
                    np.add.at(cover, starts[whole] + length, -1)
                    for doc in np.unique(owner[whole]):
                        exact[doc].add(item)
                    for doc in np.unique(np.searchsorted(bounds, near, "right") - 1):
                        close[doc].add(item)
                hit = np.cumsum(cover[:-1]) > 0
                words = Texts(hit.view(np.uint8), bounds)
                starts, ends = words.runs(hit)
                owner = words.owner(starts)
                spans = pa.StructArray.from_arrays(
                    [pa.array((x - bounds[owner]).astype(np.int32)) for x in (starts, ends)], ["start", "end"]
                )
                n = len(n_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, column["segment"].as_py())),
                        pa.array(np.arange(n, dtype=np.int32)),
                        pa.array(lists["doc_ids"]),
                        pa.array(lists["text_keys"]),
                        pa.array(n_words),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), spans),
                        pa.array([sorted(s - {None}) for s in exact], pa.list_(pa.string())),
                        pa.array([sorted(s - {None}) for s in close], pa.list_(pa.string())),
                    ],
                    names=["segment", "place", "id_key", "text_key", "n_words", "hits", "items", "near_items"],
                )

    return index.mapInArrow(search, MATCH_SCHEMA)


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of about ``block_bytes``, read one after the other."""
    block, held = [], 0
    for row in items.toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text.encode())
        if held >= block_bytes:
            yield block
            block, held = [], 0
    yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 13,
    min_percent: int = 5,
    slack: int = 5,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """How much of each document is benchmark text, one row per input row.

    A document word is hit if it lies inside any occurrence of ``size``
    consecutive words of an item. Returns ``id_key, text_key`` (see
    ``with_keys``), ``n_words``, ``n_hit``, the ``items`` found, sorted as
    strings, ``near_items`` whose words lie close together in any order, and
    ``contaminated``: at least ``min_percent`` of the words are hit. Null texts
    have no words, and neither they nor items without words match anything. Items
    without an id are searched for, but have no name to list.

    Benchmark items travel to the executors in blocks of about ``block_bytes``, one
    after the other, so the driver holds a single block, whose windows take about 20
    times its size. If one block is all, the index is limited to its terms; otherwise
    every term is indexed once and each block searches the same index.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if total < block_bytes:
        phrases = Phrases(next(item_blocks(items, block_bytes)), size)
        found = search_index(stored(build_index(docs, phrases.terms)), phrases, slack)
    else:
        index = stored(build_index(docs), FILE_SEGMENTS)
        # The first search returns every document, later ones those with matches.
        searches = (
            search_index(index, Phrases(block, size), slack).where("size(near_items) > 0 or size(hits) > 0" if n else "true")
            for n, block in enumerate(item_blocks(items, block_bytes))
        )
        every = stored_parts(docs.sparkSession, searches, MATCH_SCHEMA)
        found = every.groupBy("segment", "place", "id_key", "text_key", "n_words").agg(
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items", "near_items")]
        )
    # Stretches from different blocks may overlap: sum what each adds, in order.
    n_hit = F.expr(
        """aggregate(array_sort(hits), struct(0L as reached, 0L as n), (sum, hit) -> struct(
             greatest(sum.reached, hit.end) as reached,
             sum.n + greatest(0L, hit.end - greatest(sum.reached, hit.start)) as n)).n"""
    )
    return found.select(
        "id_key",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
        F.array_sort(F.array_distinct("near_items")).alias("near_items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent))
