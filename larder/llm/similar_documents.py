"""Link documents whose word shingles overlap, and group those that links join.

Documents with equal shingle sets stand for one another. Signatures then bring
together all sets that could be similar, and each such family is joined with a
token-group matrix: sets are laid in groups of similar ones, the matrix holds the
union of every group's shingles, and a set is compared only with groups that share
enough shingles with it. In a large family, sets that link with its centre are
joined first, as they need no comparison with one another, and the others are parted
by their rarest shingles, so that pages of one template meet only if they are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.texts import IS_SPACE, Texts, gram_hashes, mix, pieces, span_hashes
from larder.llm.work import NO_ID, stored, with_keys
from larder.operators.graph import components

# Two sets share a signature if four of their minima agree. With 32 signatures, a
# pair of similarity 0.85 shares none with a chance of 6 in 100 billion, and one of
# 0.80 with a chance of 5 in 100 million.
BANDS, ROWS = 32, 4

# A task compares about twice this many sets at most; larger families are split.
BLOCK_SETS = 4096

# Sets in one group of the token-group matrix.
GROUP_SETS = 32


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, end to end, and how many each has. A
    text of fewer than ``size`` words has one shingle of all its words."""
    starts, ends = texts.runs(~IS_SPACE[texts.data])
    owner = texts.owner(starts)
    words = span_hashes(texts.prefix_hashes(lower=True), starts, ends)
    n_words = np.bincount(owner, minlength=len(texts))
    found, owners = [], []
    for n in range(1, size + 1):
        grams = gram_hashes(words, n)
        of = owner[: len(grams)]
        whole = of == owner[n - 1 :] if len(grams) else np.zeros(0, bool)
        if n < size:
            whole &= n_words[of] == n
        found.append(mix(grams[whole], n))
        owners.append(of[whole])
    hashes, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(texts))


def signatures(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key of each set, and its BANDS signatures; all zero for an empty set."""
    filled = counts > 0
    keys, bands = np.zeros(len(counts), np.uint64), np.zeros((len(counts), BANDS), np.uint64)
    if filled.any():
        starts = (np.cumsum(counts) - counts)[filled]
        keys[filled] = mix(np.add.reduceat(mix(hashes, 1), starts) + counts[filled].astype(np.uint64))
        seeds = mix(np.arange(BANDS * ROWS, dtype=np.uint64), 2) | np.uint64(1)
        for band in range(BANDS):
            key = np.full(filled.sum(), band, np.uint64)
            for seed in seeds[band * ROWS : (band + 1) * ROWS]:
                key = mix(key + np.minimum.reduceat((hashes ^ seed) * seed, starts))
            bands[filled, band] = key
    return keys, bands


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document: how many shingles it has, the key of its set and the signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, counts = shingle_sets(Texts.of(piece.column("text")), size)
            keys, bands = signatures(hashes, counts)
            columns = [
                piece.column("id_key"),
                piece.column("text_key"),
                pa.array(counts),
                pa.array(keys.view(np.int64)),
                _lists(bands.ravel(), np.full(len(counts), BANDS)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id_key", "text_key", "n_shingles", "set_key", "bands"])

    schema = "id_key long, text_key long, n_shingles long, set_key long, bands array<long>"
    return with_keys(docs).select("id_key", "text_key", "text").mapInArrow(run, schema)


def link_sets(tokens: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component. Sets link when ``percent`` of
    their union is shared. ``tokens`` holds the sets end to end; similar sets
    should lie near each other."""
    n = len(counts)
    ends = np.cumsum(counts)
    starts = ends - counts
    names, tokens = np.unique(tokens, return_inverse=True)
    n_groups = -(-n // GROUP_SETS)
    # The matrix, row by row: for each token, the groups whose union holds it.
    cells = np.unique(tokens * n_groups + np.repeat(np.arange(n) // GROUP_SETS, counts))
    groups = cells % n_groups
    rows = np.searchsorted(cells // n_groups, np.arange(len(names) + 1))
    root = np.arange(n)
    asked = np.zeros(len(names), np.int64)
    for q in range(n):
        own = tokens[starts[q] : ends[q]]
        if n_groups > 1:
            widths = rows[own + 1] - rows[own]
            at = np.repeat(rows[own] - (np.cumsum(widths) - widths), widths) + np.arange(widths.sum())
            shared = np.bincount(groups[at], minlength=n_groups)
            qualifying = np.flatnonzero(shared[: q // GROUP_SETS + 1] * 100 >= percent * len(own))
        else:
            qualifying = (0,)
        asked[own] = 1
        for group in qualifying:
            first, last = group * GROUP_SETS, min((group + 1) * GROUP_SETS, q)
            if first >= last or (root[first:last] == root[q]).all():
                continue
            both = np.add.reduceat(asked[tokens[starts[first] : ends[last - 1]]], starts[first:last] - starts[first])
            linked = both * 100 >= percent * (counts[first:last] + counts[q] - both)
            for other in np.unique(root[first:last][linked]):
                low, high = sorted((root[q], other))
                root[root == high] = low
        asked[own] = 0
    return root


def near_centres(texts: DataFrame, families: DataFrame, percent: int, size: int, block_sets: int) -> DataFrame:
    """``set_key, centre`` of the sets that link with the centre of their family,
    for families of more than ``block_sets`` sets. The centre is one of the sets,
    and links with itself."""
    large = stored(
        families.groupBy("family")
        .agg(F.count("*").alias("n"), F.min(F.struct("set_key", "id_key", "text_key")).alias("first"))
        .where(F.col("n") > block_sets)
        .select("family", F.col("first.set_key").alias("centre"), "first.id_key", "first.text_key")
    )
    if large.isEmpty():
        return large.select(F.col("centre").alias("set_key"), "centre")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, counts = shingle_sets(Texts.of(piece.column("text")), size)
            owner = np.repeat(np.arange(len(counts)), counts)
            centres = piece.column("centre_text").dictionary_encode()
            at = centres.indices.to_numpy(zero_copy_only=False)
            wanted, widths = shingle_sets(Texts.of(centres.dictionary), size)
            both = np.zeros(len(counts))
            for code, own in enumerate(np.split(wanted, np.cumsum(widths)[:-1])):
                rows = (at == code)[owner]
                both += np.bincount(owner[rows], np.isin(hashes[rows], own), len(counts))
            linked = pa.array(both * 100 >= percent * (counts + widths[at] - both))
            yield piece.select(["set_key", "centre"]).filter(linked)

    centres = large.join(texts, ["id_key", "text_key"]).dropDuplicates(["family"]).select("family", "centre", F.col("text").alias("centre_text"))
    members = families.select("id_key", "text_key", "set_key", "family").join(centres.select("family"), "family", "left_semi")
    read = texts.join(members, ["id_key", "text_key"]).join(centres, "family").select("text", "set_key", "centre", "centre_text")
    return stored(read.mapInArrow(compare, "set_key long, centre long").distinct())


def part_by_rare_shingles(
    texts: DataFrame, families: DataFrame, percent: int, size: int, block_sets: int
) -> DataFrame:
    """Part families of more than ``block_sets`` sets, if some of these do not link
    with the ``centre``; other families stay as they are.

    Take the shingles of two linked sets from the rarest in the family to the most
    frequent: among the first ``100 - percent`` percent of each, and one more, at least
    one is shared. Sets that share none there part. Pages with a common template and
    enough text of their own begin with shingles that no other page has, so they are
    left out here, and no task compares them."""
    sizes = families.groupBy("family").agg(F.count("*").alias("n"), F.count("centre").alias("n_near"))
    large = stored(sizes.where((F.col("n") > block_sets) & (F.col("n_near") < F.col("n"))).select("family"))
    if large.isEmpty():
        return families
    members = stored(families.join(F.broadcast(large), "family", "left_semi"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, counts = shingle_sets(Texts.of(piece.column("text")), size)
            columns = [piece.column("set_key"), pa.array(counts), _lists(hashes, counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["set_key", "n", "shingles"])

    read = texts.join(members.select("id_key", "text_key", "set_key"), ["id_key", "text_key"]).dropDuplicates(["set_key"])
    lists = read.select("text", "set_key").mapInArrow(shingle, "set_key long, n long, shingles array<long>")
    held = stored(lists.select("set_key", "n", F.explode("shingles").alias("shingle")))
    # A shingle that one set alone holds meets nothing, but takes up a place.
    common = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    alone = F.col("n") - F.count("*").over(Window.partitionBy("set_key"))
    place = F.row_number().over(Window.partitionBy("set_key").orderBy("holders", "shingle"))
    first = held.join(common, "shingle").withColumns({"alone": alone, "place": place})
    first = stored(first.where(F.col("alone") + F.col("place") <= F.floor(F.col("n") * (100 - percent) / 100) + 1))
    shared = first.groupBy("shingle").agg(F.min("set_key").alias("pivot"))
    parts = components(first.join(shared, "shingle").select("set_key", "pivot"), stored, "set_key", "pivot")
    parted = members.drop("family").join(parts.withColumnsRenamed({"node": "set_key", "root": "family"}), "set_key")
    return families.join(F.broadcast(large), "family", "left_anti").unionByName(parted)


def in_blocks(families: DataFrame, block_sets: int) -> DataFrame:
    """Add ``low`` and ``high``, the two blocks that a task compares; a set has a
    row for each of its tasks.

    Blocks are drawn by ``set_key``, so that similar sets spread evenly. Sets with
    a ``centre`` are linked already and have blocks of their own, the first ones;
    no task compares two of these."""
    sizes = families.groupBy("family").agg(
        F.ceil(F.count("centre") / block_sets).cast("int").alias("n_near"),
        F.ceil((F.count("*") - F.count("centre")) / block_sets).cast("int").alias("n_loose"),
    )
    near, loose = "cast(pmod(set_key, n_near) as int)", "cast(n_near + pmod(set_key, n_loose) as int)"
    # A block is compared within itself wherever it meets another one.
    tasks = "filter(sequence(0, n_near + n_loose - 1), k -> greatest(k, block) >= n_near and (k <> block or n_near + n_loose = 1))"
    return (
        families.join(sizes.where("n_loose > 0"), "family")
        .withColumn("block", F.expr(f"case when centre is null then {loose} else {near} end"))
        .withColumn("other", F.explode(F.expr(tasks)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("n_near", "n_loose", "block", "other")
    )


def link_similar_documents(
    docs: DataFrame, percent: int = 85, size: int = 4, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """``id_key, text_key`` (see ``with_keys``), ``component_key, doc_id,
    n_shingles`` and ``component_id``, one row per input row.

    Documents link when the shingles of ``size`` words they share make up at least
    ``percent`` of all they have together, for ``percent`` of 80 or more.
    Linked documents share a ``component_key``; ``component_id`` is the smallest id
    that links reach. Texts without words link with nothing. Rows without an id
    take part, but give no component its name.

    In a family of more than ``block_sets`` different sets, all are first compared
    with one of them, its centre. If some do not link with it, the family is parted by
    rare shingles. What is still too large is cut into blocks: every two blocks are
    compared in a task of their own, unless all their sets link with the centre.
    """
    if percent < 80:
        raise ValueError("the signatures find all pairs only from 80 percent on")
    rows = stored(sketch(docs, size))
    sets = stored(
        rows.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct("id_key", "text_key")).alias("first"), F.first("bands").alias("bands"))
    )
    signed = sets.select("set_key", F.explode("bands").alias("band"))
    shared = signed.groupBy("band").agg(F.min("set_key").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    families = stored(
        components(signed.join(shared, "band").where("set_key <> pivot"), stored, "set_key", "pivot")
        .withColumnsRenamed({"node": "set_key", "root": "family"})
        .join(sets, "set_key")
        .select("set_key", "family", "first.*", F.col("bands")[0].alias("place"))
    )
    texts = with_keys(docs).select("id_key", "text_key", "text")
    near = near_centres(texts, families, percent, size, block_sets)
    families = part_by_rare_shingles(texts, families.join(near, "set_key", "left"), percent, size, block_sets)
    placed = in_blocks(families, block_sets)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, counts = shingle_sets(Texts.of(piece.column("text")), size)
            columns = [*(piece.column(c) for c in ("set_key", "family", "place", "low", "high")), _lists(hashes, counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["set_key", "family", "place", "low", "high", "shingles"])

    def link(family: pa.Table) -> pa.Table:
        family = family.sort_by([("place", "ascending"), ("set_key", "ascending")]).combine_chunks()
        keys = family.column("set_key").to_numpy()
        lists = family.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        root = link_sets(lists.flatten().to_numpy(), counts, percent)
        moved = root != np.arange(len(root))
        return pa.table({"left": keys[moved], "right": keys[root[moved]]})

    links = (
        texts.join(placed, ["id_key", "text_key"])
        .select("text", "set_key", "family", "place", "low", "high")
        .mapInArrow(shingle, "set_key long, family long, place long, low int, high int, shingles array<long>")
        .groupBy("family", "low", "high")
        .applyInArrow(link, "left long, right long")
    )
    roots = components(links.union(near), stored).withColumnsRenamed({"node": "set_key"})
    grouped = rows.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    doc_id = F.when(F.col("id_key") != NO_ID, F.col("id_key"))
    # Stored, so that Spark can split a large component in the join that follows.
    names = stored(grouped.where("n_shingles > 0").groupBy("root").agg(F.min(doc_id).alias("component_id")))
    return grouped.join(names, "root", "left").select(
        "id_key",
        "text_key",
        F.col("root").alias("component_key"),
        doc_id.alias("doc_id"),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(doc_id).alias("component_id"),
    )


def first_of_each_component(linked: DataFrame) -> DataFrame:
    """``id_key, text_key`` of one row per component, the one with the smallest id,
    and of every row without words."""
    first = linked.where("n_shingles > 0").groupBy("component_key").agg(F.min(F.struct("id_key", "text_key")).alias("first"))
    return first.select("first.*").union(linked.where("n_shingles = 0").select("id_key", "text_key"))
