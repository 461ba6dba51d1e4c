"""Ranked search against a plain version that scores every document."""

import math
import re
from collections import Counter

import pytest
from conftest import prose

from larder.llm import lexical_search
from larder.llm.lexical_search import search_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(rows, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    n_all = sum(1 for _, own in counted if own)
    length = sum(sum(own.values()) for _, own in counted)
    holding = Counter(t for _, own in counted for t in own)
    found = []
    for item, text in items:
        scores = []
        for doc_id, own in counted:
            m = 50 + (50 * sum(own.values()) * n_all) // max(length, 1)
            score = 0
            for term in set(terms(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * n_all + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, named, doc_id) in enumerate(sorted(scores)[:k], 1):
            found.append((item, rank, doc_id if named else None, -score))
    return found


def check(spark, docs, items, k, **more):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    queries = spark.createDataFrame(items, "item_id string, text string")
    found = [tuple(r) for r in search_documents(docs, queries, k, **more).collect()]
    merged = {}
    for item, text in items:
        merged[item] = merged.get(item, "") + "\n" + (text or "")
    order = lambda row: (row[0] or "", row[1])
    assert sorted(found, key=order) == sorted(plain_search(rows, merged.items(), k), key=order)
    return found


@pytest.mark.parametrize("block_docs", [1024, 4])
def test_search_on_odd_documents(spark, docs, monkeypatch, block_docs):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block_docs)
    items = [("a", prose(1)), ("b", "SAME menu é"), ("c", None), ("d", "!!"), ("e", "unheard"), ("a", "two words"), (None, "one")]
    assert check(spark, docs, items, 3, block_items=2)


@pytest.mark.parametrize("k", [1, 20])
def test_search_stops_early_without_missing_results(spark, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 100)
    rows = [(i, " ".join([prose(i % 170, 5 + i % 40), prose(i % 7, 3)])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    items = [(f"item {i}", prose(i, 12)) for i in range(12)]
    assert len(check(spark, docs, items, k)) == 12 * k


def test_tasks_read_few_blocks_at_once(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 1)
    stored, kept = lexical_search.stored, []
    monkeypatch.setattr(lexical_search, "stored", lambda *args: kept.append(stored(*args)) or kept[-1])
    docs = spark.createDataFrame([(i, prose(i, 5)) for i in range(50)], "doc_id long, text string").coalesce(1)
    check(spark, docs, [("a", prose(1, 5))], 3)
    per_file = [r["count"] for r in kept[0].groupBy("_metadata.file_path").count().collect()]
    assert sum(per_file) == 50 and max(per_file) <= lexical_search.FILE_BLOCKS


def test_empty_tables(spark, docs, empty):
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert search_documents(empty, items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
