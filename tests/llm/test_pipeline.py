"""The corpus pipeline end to end."""

from conftest import prose
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_the_odd_table(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "shard", "slot"]
    shards = found.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots"))
    assert all(r.n == r.slots == r.last + 1 for r in shards.collect())
    assert found.count() > 0.5 * docs.count()


def test_near_copies_are_dropped_from_80_percent_on(spark):
    # Texts made up for the test. With 66 words added a copy shares 82% of its runs
    # of five words with the first text, with 90 added 77%.
    base = prose(1, 300)
    rows = [(1, base), (2, f"{base} {prose(2, 66)}"), (3, f"{base} {prose(3, 90)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_similar(spark, docs, "")
    assert sorted(row.doc_id for row in found.collect()) == [1, 3]


def test_filters_keep_columns_and_clean_rows(spark, docs, data_root):
    folder = f"{data_root}/sf0.001"
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_similar, corpus_pipeline.drop_contaminated):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert found.where("doc_id = 9").count() == 1
