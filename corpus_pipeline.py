"""Prepare a document corpus for training, in five stages.

Each stage takes a session, the documents that the stage before kept, and the
folder holding the tables ``labels`` and ``benchmark``. ``run`` applies them in
order and stores each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.mixing import mix_sources
from larder.llm.phrase_index import find_contamination
from larder.llm.sharding import shard_by_bytes
from larder.llm.similar_documents import first_of_each_component, link_similar_documents
from larder.llm.toxic_spans import find_toxic_spans
from larder.llm.work import attach, stored, stored_alone, with_keys


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not. Null texts count as
    empty and stay; repeated rows are judged alike."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    whole = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return find_toxic_spans(whole, labels, extra=("row",)).where("score < 0.5").select("row.*")


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest id.
    Similar documents share at least 80% of their runs of five words. Texts without
    words are similar to none."""
    linked = link_similar_documents(docs, percent=80, size=5)
    return attach(docs, first_of_each_component(linked)).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which at least 5% is benchmark text. Null texts hold none
    and stay; repeated rows are judged alike."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    # Stored, so that Spark knows how few they are and need not shuffle the texts.
    dropped = stored(found.where("contaminated").select("id_key", "text_key"))
    whole = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return with_keys(whole, "row").join(dropped, ["id_key", "text_key"], "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their targets.
    Texts without words are left out."""
    taken = mix_sources(with_keys(docs, "source"), whole_documents=True, extra=("id_key", "text_key"))
    copies = taken.where("taken > 0").select("id_key", "text_key", (F.col("taken") / F.col("size")).cast("int").alias("n"))
    return attach(docs, copies).select("row", F.explode(F.sequence(F.lit(1), "n"))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard`` (0 to 23) and ``slot``, the place within the shard; columns
    of those names are replaced."""
    placed = shard_by_bytes(with_keys(docs), 24, extra=("id_key", "text_key"))
    found = attach(docs, placed.select("id_key", "text_key", "shard", "slot"))
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_similar", drop_similar),
    ("drop_contaminated", drop_contaminated),
    ("mix", mix),
    ("assign_shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The finished corpus: the columns of ``documents`` with ``shard`` and ``slot``.

    Each stage's result is stored before the next one reads it, and deleted with all
    other intermediate tables once that next one is stored."""

    def after(n_stages: int) -> DataFrame:
        if not n_stages:
            return spark.read.parquet(f"{folder}/documents.parquet")
        _, stage = STAGES[n_stages - 1]
        return stored_alone(lambda: stage(spark, after(n_stages - 1), folder))

    return after(len(STAGES))
