"""Classifiers: held-out accuracy on the tables, and odd rows."""

from collections import Counter

import numpy as np
import pytest
from conftest import prose
from pyspark.sql import functions as F

from larder.llm.boosted_rules import fit_trees, quality_verdicts
from larder.llm.discriminant import score_quality
from larder.llm.labels import sample_texts, short_texts
from larder.llm.language_cnn import predict_language
from larder.llm.toxic_spans import scan, score_toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def held_out_share_right(found, labels, name):
    both = found.where("held_out").join(labels, "doc_id")
    return both.agg(F.avg((F.col("predicted") == F.col(name)).cast("int"))).first()[0]


def test_quality_on_held_out_documents(tables):
    docs, labels = tables
    assert held_out_share_right(score_quality(docs, labels), labels, "quality") > 0.95


def test_toxicity_on_held_out_documents(tables):
    docs, labels = tables
    assert held_out_share_right(score_toxicity(docs, labels), labels, "toxic") > 0.95


def test_language_on_held_out_documents(tables):
    docs, _ = tables
    found = predict_language(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_toxic_documents_are_found_and_clean_ones_left(spark, data_root):
    # The smaller tables label too few toxic texts to learn every language's words.
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    found = score_toxicity(docs, labels).where("held_out").join(labels, "doc_id")
    marked = dict(found.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert marked[1] > 0.9 and marked[0] < 0.02


def test_rare_language_is_recognised(spark):
    greek = str.maketrans("abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψωάέ")
    rows = [(i, prose(i), "xx") for i in range(2000)]
    rows += [(2000 + i, prose(i).translate(greek), "el") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_language(docs, max_documents=200).join(docs, "doc_id")
    assert found.where("lang_pred <> lang").count() == 0


def test_copies_count_once_in_a_sample(spark):
    rows = [(i, "a copied text" if i < 900 else f"text {i}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    found = sample_texts(short_texts(docs, 100), labels, F.when(F.col("label") == 1, 20).otherwise(80)).collect()
    assert Counter(r.label for r in found) == {1: 20, 0: 50}
    assert len({r.text for r in found}) == 70
    everything = sample_texts(short_texts(docs, 100), labels, F.lit(100)).collect()
    assert [r.label for r in everything if r.text == "a copied text"] == [1]


def test_rules_drop_bad_documents(tables):
    docs, labels = tables
    found = quality_verdicts(docs, labels).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(found.collect())
    assert kept[1] > 0.9 and kept[0] < 0.1


def test_trees_keep_the_order_asked_for():
    draw = np.random.default_rng(0)
    rows = draw.random((2000, 3))
    labels = ((rows[:, 0] - rows[:, 1] + draw.normal(0, 0.3, 2000)) > 0).astype(float)
    trees = fit_trees(rows, labels, np.array([1, -1, 0]))
    line = np.linspace(0, 1, 200)
    for fixed in draw.random((20, 3)):
        for column, sign in ((0, 1), (1, -1)):
            probe = np.repeat(fixed[None], 200, axis=0)
            probe[:, column] = line
            assert (np.diff(trees.score(probe)) * sign >= -1e-12).all()
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.8


def test_scan_equals_a_plain_loop():
    steps = np.random.default_rng(0).random((2, 2, 50)) + 0.01
    v, expected = np.array([0.5, 0.5]), []
    for t in range(50):
        v = v @ steps[:, :, t]
        v = v / v.sum()
        expected.append(v)
    assert np.allclose(scan(steps), np.array(expected).T)


def test_odd_and_empty_tables(docs, empty, tables, no_labels):
    _, labels = tables
    for judge in (score_quality, score_toxicity, quality_verdicts):
        assert judge(docs, labels).count() == docs.count()
        assert judge(docs, no_labels).count() == docs.count()
        assert judge(empty, no_labels).count() == 0
    found = predict_language(docs).collect()
    assert len(found) == docs.count()
    assert {r.lang_pred for r in found if r.doc_id in (0, 1, 2, 15)} == {"und"}
    assert predict_language(empty).count() == 0
