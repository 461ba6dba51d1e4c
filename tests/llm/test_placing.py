"""Benchmark phrases, source mixes and shards on small odd tables."""

import re
from collections import Counter, defaultdict

import pytest
from conftest import prose

from larder.llm.mixing import mix_sources
from larder.llm.phrase_index import find_contamination
from larder.llm.sharding import shard_by_bytes
from larder.llm.work import NO_ID

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("block_bytes", [1 << 24, 100])
def test_benchmark_phrases(spark, docs, block_bytes):
    texts = [prose(1, 30).upper().replace("É", "é"), "two WORDS", prose(77), None, "", prose(3)[:80]]
    items = [(f"i{n}", t, 0) for n, t in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id string, text string, n_words int")
    found = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    expected = Counter()
    for row in docs.collect():
        words, hit, names = WORDS.findall((row.text or "").lower()), set(), set()
        for name, text, _ in items:
            item = WORDS.findall((text or "").lower())
            for i in range(max(len(item) - 12, min(len(item), 1))):
                window = item[i : i + 13]
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        names.add(name)
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        expected[(row.doc_id if row.doc_id is not None else NO_ID, len(words), len(hit), tuple(sorted(names)), bad)] += 1
    assert Counter((r.id_key, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found) == expected
    assert all(set(r["items"]) <= set(r.near_items) for r in found)


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        by_source[row.source].append(row)
    total = sum(r["size"] for r in rows)
    assert sum(found[0].target for found in by_source.values()) == pytest.approx(1.5 * total)
    for found in by_source.values():
        assert found[0].source_size == sum(r["size"] for r in found)
        assert found[0].target <= 2 * found[0].source_size
        assert abs(sum(r.taken for r in found) - found[0].target) <= 1
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mix_sources(docs.repartition(5)).collect()))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, prose(i % 150, 5 + i % 40)) for i in range(600)] + [(None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shard_by_bytes(docs, 6).collect()
    assert len(found) == len(rows)
    shards, copies = defaultdict(list), defaultdict(set)
    for row in found:
        shards[row.shard].append(row)
        copies[row.text_crc32].add(row.shard)
    sizes = [sum(r["size"] for r in shards[s]) for s in range(6)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found) * 4
    weights = Counter()
    for row in found:
        weights[row.text_crc32] += row["size"]
    largest = max(r["size"] for r in found)
    assert all(len(held) == 1 for text, held in copies.items() if weights[text] <= largest)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())


def test_empty_tables(spark, empty):
    assert mix_sources(empty).count() == 0
    assert shard_by_bytes(empty).count() == 0
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert find_contamination(empty, benchmark).count() == 0
