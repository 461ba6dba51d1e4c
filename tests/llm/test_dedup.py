"""Repeated passages, repeated lines and similar documents against brute force."""

import re
from collections import Counter, defaultdict

import pytest
from conftest import prose
from pyspark.sql import functions as F

from larder.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.similar_documents import in_blocks, link_similar_documents, part_by_rare_shingles, sketch
from larder.llm.work import NO_ID

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def passages_left(rows, length, keep_first):
    texts = [(r.doc_id if r.doc_id is not None else NO_ID, (r.text or "").encode()) for r in rows]
    places = defaultdict(list)
    for at, (doc_id, data) in enumerate(texts):
        for start in range(len(data) - length + 1):
            places[data[start : start + length]].append((doc_id, start, at))
    gone = defaultdict(set)
    for found in places.values():
        found.sort()
        for _, start, at in found[1 if keep_first else 0 :] if len(found) > 1 else ():
            gone[at].update(range(start, start + length))
    return [(d, bytes(b for i, b in enumerate(data) if i not in gone[at])) for at, (d, data) in enumerate(texts)]


@pytest.mark.parametrize("crowd", [4096, 0])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages(docs, keep_first, crowd):
    # Without repeated rows, whose first copy is not told from the others.
    plain = docs.dropDuplicates(["doc_id", "text"])
    found = remove_repeated_passages(plain, 30, keep_first, crowd).collect()
    expected = passages_left(plain.collect(), 30, keep_first)
    got = [(r.doc_id if r.doc_id is not None else NO_ID, bytes(r.kept)) for r in found]
    assert sorted(got) == sorted(expected)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)


def test_repeated_rows_count_as_copies(docs):
    found = remove_repeated_passages(docs, 30, keep_first=False).collect()
    expected = passages_left(docs.collect(), 30, False)
    assert sorted(len(r.kept) for r in found) == sorted(len(kept) for _, kept in expected)


def test_repeated_rows_keep_their_first_copy(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1))]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 30)
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in found.collect())
    assert kept == [(1, prose(1)), (1, prose(1)), (2, "")]


def test_repeated_lines(docs):
    found = drop_repeated_lines(docs, min_chars=40, min_docs=5).collect()
    holders = defaultdict(set)
    rows = docs.collect()

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    for row in rows:
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(row.doc_id if row.doc_id is not None else NO_ID)
    expected = Counter()
    for row in rows:
        lines = (row.text or "").split("\n")
        own = row.doc_id if row.doc_id is not None else NO_ID
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or own == max(holders[key(x)])]
        expected[(row.doc_id, "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found) == expected
    assert sum(r.n_dropped for r in found) >= 6


def test_repeated_lines_far_into_a_text(spark):
    menu = "a line made up for the test, long enough to be compared"
    lines = [f"{i}" for i in range(400)]
    for at in (0, 63, 64, 255, 399):
        lines[at] = menu
    rows = [(1, "\n".join(lines)), *[(i, menu) for i in range(2, 6)]]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text.split("\n") == [x for x in lines if x != menu]
    assert (found[1].n_lines, found[1].n_dropped, len(found[1].keep)) == (400, 5, 7)
    assert [found[i].text for i in range(2, 6)] == ["", "", "", menu]


def test_lines_are_ranged_once(docs):
    """Only counts move on from the sorted lines, not the lines again."""
    plan = keep_bitmaps(docs)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
    assert "partial_count" in plan and "PushedFilters: [IsNotNull(is_first), EqualTo(is_first,true)" in plan


@pytest.mark.parametrize("block_sets", [4096, 2])
def test_similar_documents(docs, block_sets):
    found = link_similar_documents(docs, 85, 4, block_sets).collect()
    rows = docs.collect()
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))})
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 85 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    names = defaultdict(list)
    for row, g in zip(rows, group):
        names[g].append(row.doc_id)
    smallest = {g: min((i for i in ids if i is not None), default=None) for g, ids in names.items()}
    expected = Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def variants(spark, n, changes):
    """Texts made up for the tests: one template of 300 words, each text with some
    of them changed; ``changes`` are the numbers of changed words, taken in turn."""
    words = prose(7, 300).split(" ")
    rows = []
    for i in range(n):
        changed = changes[i % len(changes)]
        places = {(i * 37 + k * 300 // changed) % 300 for k in range(changed)}
        rows.append((i, " ".join(f"new{i}" if at in places else word for at, word in enumerate(words))))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_blocks_of_a_template_family_are_even(spark):
    sets = sketch(variants(spark, 400, [1]), 4)
    family = sets.select("set_key", F.lit(1).alias("family"), F.col("bands")[0].alias("place"), F.lit(None).cast("long").alias("centre"))
    tasks = in_blocks(family, 50).groupBy("low", "high").count().collect()
    assert len(tasks) == 8 * 7 / 2
    assert max(task["count"] for task in tasks) < 1.5 * 2 * 50


def test_family_larger_than_a_block(spark):
    # Texts with one changed word link with each other and with those with four.
    # Texts with eight link with none.
    found = link_similar_documents(variants(spark, 60, [1, 4, 8]), block_sets=10).collect()
    assert len({row.component_id for row in found if row.doc_id % 3 < 2}) == 1
    assert all(row.component_id == row.doc_id for row in found if row.doc_id % 3 == 2)


def test_empty_tables(empty):
    assert remove_repeated_passages(empty, 30).count() == 0
    assert drop_repeated_lines(empty).count() == 0
    assert link_similar_documents(empty).count() == 0


def template_pages(spark, n, own):
    """Pages made up for the test: 200 words that all share, and some of their own."""
    rows = [(i, f"{prose(7, 200)} {' '.join(f'own{i}x{k}' for k in range(own))}") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_pages_of_one_template_do_not_meet(spark):
    docs = template_pages(spark, 300, 60)
    texts = docs.selectExpr("doc_id as id_key", "0L as text_key", "text")
    sets = sketch(docs, 4).select("set_key", "id_key", F.lit(0).cast("long").alias("text_key"))
    families = sets.withColumns({"family": F.lit(1).cast("long"), "place": F.lit(0).cast("long"), "centre": F.lit(None).cast("long")})
    assert part_by_rare_shingles(texts, families, 80, 4, 50).count() == 0
    assert part_by_rare_shingles(texts, families, 80, 4, 300).count() == 300
    found = link_similar_documents(docs, 80, 4, block_sets=50).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 300


@pytest.mark.parametrize("percent", [80, 85])
def test_recall_in_large_families(spark, percent):
    # Copies made up for the test: a pair shares just the least that links it.
    words = prose(7, 200).split(" ")
    rows = []
    for pair in range(40):
        base = words + [f"own{pair}x{k}" for k in range(200)]
        rows.append((2 * pair, " ".join(base)))
        grown = int((len(base) - 3) * (100 / percent - 1))
        rows.append((2 * pair + 1, " ".join(base + [f"more{pair}x{k}" for k in range(grown)])))
    found = link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent, 4, block_sets=10).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(80)}
