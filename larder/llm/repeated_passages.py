"""Remove passages that occur more than once anywhere in a corpus.

A passage of ``length`` bytes is repeated if the longest factor that its place
shares with another place is at least that long. Suffix order shows this: among
equal prefixes, the previous smaller position is an earlier copy, the next larger
one a later copy.

A suffix array of a whole corpus fits no machine, so it is cut first. Every window
of ``length`` bytes is filed under its anchor, the piece of a third of its length
with the smallest hash. Equal windows have equal anchors, so suffixes need sorting
only among windows that share one. Neighbouring windows with the same anchor
travel together as a run, and equal runs count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import Texts, pieces, span_hashes
from larder.llm.work import NO_ID, stored, with_keys

# Different runs under one anchor that are sorted together; beyond this number
# their windows are counted one by one.
CROWD = 4096

# Bytes of runs whose suffixes are sorted at once.
SORT_BYTES = 1 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :])


def anchored_runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: the text of each run, its
    first window, its number of windows, and hashes of its anchor and its bytes."""
    piece = max(length // 3, 1)
    width = length - piece + 1
    n = len(texts.data) - length + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64))
    sums = texts.prefix_hashes()
    at = np.arange(len(texts.data) - piece + 1)
    hashes = span_hashes(sums, at, at + piece)
    # The low bits hold the position, so of equal hashes the leftmost is taken.
    bits = np.uint64(max(len(at).bit_length(), 21))
    low = sliding_minimum((hashes >> bits << bits) | at.astype(np.uint64), width)
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), texts.lengths)[:n]
    anchor[np.arange(n) + length > texts.bounds[owner + 1]] = -1  # runs past the end of its text
    change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])) + 1
    first = np.append(0, change)
    count = np.diff(np.append(first, n))
    whole = anchor[first] >= 0
    first, count = first[whole], count[whole]
    owner = owner[first]
    runs = span_hashes(sums, first, first + count - 1 + length)
    return owner, first - texts.bounds[owner], count, hashes[anchor[first]], runs


def dense_ranks(keys: np.ndarray, top: int) -> np.ndarray:
    """The rank of each key from 0 to ``top`` among the distinct ones."""
    bits = len(keys).bit_length()
    if top.bit_length() + bits > 63:
        return np.unique(keys, return_inverse=True)[1]
    # With its place in the low bits, a key is sorted directly, not through an index.
    order = np.sort(keys << bits | np.arange(len(keys)))
    place, order = order & ((1 << bits) - 1), order >> bits
    ranks = np.empty(len(keys), np.int64)
    ranks[place] = np.append(0, np.cumsum(order[1:] != order[:-1]))[: len(keys)]
    return ranks


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix by its first ``length`` bytes, equal ones alike.
    Ranks of short prefixes are combined in pairs until the length is reached."""
    padded = np.append(data.astype(np.int64), np.zeros(length, np.int64))
    rank, have = padded, 1
    while have < min(length, 5):  # as many bytes as leave room for a place
        rank = rank[:-1] * 256 + padded[have:]
        have += 1
    rank = dense_ranks(rank, 256**have)
    while have < length:
        step = min(have, length - have)
        size = int(rank.max()) + 1
        rank = dense_ranks(rank[:-step] * size + rank[step:], size * size)
        have += step
    return rank[: len(data)]


def copies(data: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows at ascending positions: whether an earlier and whether a later
    window holds the same ``length`` bytes."""
    rank = prefix_ranks(data, length)[windows]
    order = np.argsort(rank, kind="stable")  # suffix order, equal prefixes by position
    same = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(len(windows), bool), np.zeros(len(windows), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


RUN_SCHEMA = "id_key long, text_key long, at int, n int, anchor long, run long"
SPAN_SCHEMA = "id_key long, text_key long, at int, n int"


def find_runs(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            owner, at, count, anchor, runs = anchored_runs(Texts.of(piece.column("text")), length)
            columns = [piece.column(c).take(pa.array(owner)) for c in ("id_key", "text_key")]
            columns += [pa.array(x.astype(np.int32)) for x in (at, count)]
            columns += [pa.array(x.view(np.int64)) for x in (anchor, runs)]
            yield pa.RecordBatch.from_arrays(columns, names=["id_key", "text_key", "at", "n", "anchor", "run"])

    return texts.mapInArrow(run, RUN_SCHEMA)


def sort_runs(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Windows repeated within the runs of one anchor, as spans of window starts.
    ``runs`` has the bytes of each run in ``body``."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([(c, "ascending") for c in ("id_key", "text_key", "at")]).combine_chunks()
        count = table.column("n").to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(table.column("body").to_pylist()), np.uint8)
        ends = np.cumsum(count + length - 1)
        first = np.cumsum(count) - count
        shift = ends - (count + length - 1) - first
        windows = np.arange(count.sum()) + np.repeat(shift, count)
        earlier, later = copies(data, windows, length)
        found = Texts(np.zeros(len(windows), np.uint8), np.append(first, count.sum()))
        starts, stops = found.runs(earlier if keep_first else earlier | later)
        owner = found.owner(starts)
        at = table.column("at").to_numpy()[owner] + starts - first[owner]
        columns = [table.column(c).combine_chunks().take(pa.array(owner)) for c in ("id_key", "text_key")]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        columns += [pa.array(x.astype(np.int32)) for x in (at, stops - starts)]
        return pa.RecordBatch.from_arrays(columns, names=["id_key", "text_key", "at", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(anchors)) + 1, batch.num_rows)
            if waiting and batch.num_rows and waiting[-1].column("anchor")[-1].as_py() != anchors[0]:
                cuts = np.append(0, cuts)
            start = 0
            for cut in cuts:  # the group before each cut but the last is complete
                part = batch.slice(start, cut - start)
                waiting.append(part)
                size += int(part.column("n").to_numpy().sum()) + length * part.num_rows
                start = cut
                if size >= SORT_BYTES and cut < batch.num_rows:
                    yield judge(pa.Table.from_batches([w for w in waiting if w.num_rows]))
                    waiting, size = [], 0
            waiting = [w for w in waiting if w.num_rows]
        if waiting:
            yield judge(pa.Table.from_batches(waiting))

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPAN_SCHEMA)


def repeats(rows: DataFrame, key: list[str], keep_first: bool) -> DataFrame:
    """The rows whose key occurs again, with ``keep_first`` all but those at the
    first place. A key found everywhere is no burden on a single task: counts are
    stored before rows are joined to them, which lets Spark split such a key."""
    place = F.struct("id_key", "text_key", "at")
    first = [F.min(place).alias("first")] if keep_first else []
    known = stored(rows.groupBy(*key).agg(F.count("*").alias("copies"), *first).where("copies > 1"))
    found = rows.join(known, key)
    return found.where(place != F.col("first")) if keep_first else found


def count_windows(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """As sort_runs, for anchors with very many runs: each window is looked up by
    its own hash, which spreads them over all tasks."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column("n").to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(batch.column("body").to_pylist()), np.uint8)
            texts = Texts(data, np.array([0, len(data)]))
            first = np.cumsum(count) - count
            place = np.arange(count.sum()) - np.repeat(first, count)
            starts = place + np.repeat(np.cumsum(count + length - 1) - (count + length - 1), count)
            hashes = span_hashes(texts.prefix_hashes(), starts, starts + length)
            owner = pa.array(np.repeat(np.arange(len(count)), count))
            columns = [batch.column(c).take(owner) for c in ("id_key", "text_key")]
            at = np.repeat(batch.column("at").to_numpy(), count) + place
            columns += [pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id_key", "text_key", "at", "window"])

    windows = runs.mapInArrow(split, "id_key long, text_key long, at int, window long")
    return repeats(windows, ["window"], keep_first).select("id_key", "text_key", "at", F.lit(1).alias("n"))


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, keep_first: bool = True, crowd: int = CROWD
) -> DataFrame:
    """Cut every byte covered by a passage of ``length`` bytes that occurs again,
    in the same document or another. Passages are judged on the texts as given,
    byte by byte; they never run from one document into the next.

    With ``keep_first`` the first copy stays, in order of id and place; otherwise
    all copies go. Returns ``doc_id``, ``kept`` (the remaining bytes; a cut may
    fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``, one row
    per input row. Null and empty texts have no bytes. Repeated rows with the same
    id and text count as copies, but ``keep_first`` treats them as one row.
    """
    texts = with_keys(docs).select("id_key", "text_key", "text")
    runs = stored(find_runs(texts, length))
    # Most anchors occur once and are done with.
    shared = stored(repeats(runs, ["anchor"], keep_first=False).drop("copies"))
    whole = repeats(shared, ["anchor", "run"], keep_first).select("id_key", "text_key", "at", "n")
    # One run of each kind meets the other runs of its anchor.
    kinds = stored(shared.groupBy("anchor", "run").agg(F.min(F.struct("id_key", "text_key", "at", "n")).alias("first")))
    mixed = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n_runs")).where("n_runs > 1"))
    single = kinds.join(mixed, "anchor").select("first.*", "anchor", "n_runs")
    wanted = single.groupBy("id_key", "text_key").agg(
        F.collect_list(F.struct("at", "n", "anchor", (F.col("n_runs") > crowd).alias("crowded"))).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = Texts.of(piece.column("text"))
            lists = piece.column("runs")
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
            at, n, anchor, crowded = lists.flatten().flatten()
            starts = texts.bounds[owner] + at.to_numpy()
            ends = starts + n.to_numpy() + length - 1
            raw = texts.data.tobytes()
            body = pa.array([raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())], pa.binary())
            keys = [piece.column(c).take(pa.array(owner)) for c in ("id_key", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*keys, at, n, anchor, crowded, body], names=["id_key", "text_key", "at", "n", "anchor", "crowded", "body"]
            )

    schema = "id_key long, text_key long, at int, n int, anchor long, crowded boolean, body binary"
    bodies = stored(texts.join(wanted, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"]).mapInArrow(cut, schema))
    spans = (
        whole.union(sort_runs(bodies.where("not crowded").drop("crowded"), length, keep_first))
        .union(count_windows(bodies.where("crowded").drop("crowded"), length, keep_first))
        .groupBy("id_key", "text_key")
        .agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = Texts.of(piece.column("text"))
            lists = piece.column("spans").fill_null([])
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
            at, n = (x.to_numpy() for x in lists.flatten().flatten())
            edges = np.zeros(len(texts.data) + 1, np.int32)
            starts = texts.bounds[owner] + at
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + n + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            n_spans = np.diff(np.searchsorted(texts.runs(gone)[0], texts.bounds))
            n_gone = texts.count(gone)
            offsets = np.append(0, np.cumsum(texts.lengths - n_gone))
            kept = pa.Array.from_buffers(
                pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[~gone])]
            ).cast(pa.binary())
            columns = [piece.column("id_key"), kept, *(pa.array(x) for x in (texts.lengths, n_gone, n_spans))]
            yield pa.RecordBatch.from_arrays(columns, names=["id_key", "kept", "n_bytes", "n_removed", "n_spans"])

    return (
        texts.join(spans, ["id_key", "text_key"], "left")
        .mapInArrow(remove, "id_key long, kept binary, n_bytes long, n_removed long, n_spans long")
        .select(F.nullif("id_key", F.lit(NO_ID)).alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")
    )
