"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each function takes a session and the folder that holds the tables as Parquet.
Most return one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    boosted_rules,
    discriminant,
    language_cnn,
    language_model,
    lexical_search,
    line_dedup,
    mixing,
    phrase_index,
    repeated_passages,
    sharding,
    similar_documents,
    toxic_spans,
    vector_clusters,
)
from larder.llm.work import NO_ID


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each text when lines of 40 characters or more that at
    least 5 documents share stay only in the last of them."""
    found = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"), "keep"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that sources meet weights 3, 1, 2 in
    turn at one and a half times the corpus size, none read more than twice."""
    return mixing.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(table(spark, folder, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, by its statistics."""
    return discriminant.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop each document by fixed rules and learned ones."""
    return boosted_rules.quality_verdicts(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold 13-word stretches of benchmark items, and how much of
    each document they cover."""
    found = phrase_index.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return found.select(
        F.nullif("id_key", F.lit(NO_ID)).alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, with the offending spans."""
    return toxic_spans.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by its bytes."""
    return language_cnn.predict_language(table(spark, folder, "documents"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles
    with another member."""
    return similar_documents.link_similar_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each text without any passage of 200 bytes that occurs
    more than once."""
    found = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), 200, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    found = lexical_search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 50)
    return found.select("item_id", "rank", "doc_id", "score")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by the words of the corpus and by their pieces.
    The piece vocabulary is in the folder that TOKENIZER_DIR names."""
    number = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = language_model.score_documents(table(spark, folder, "documents"), number % 7 != 2, vocabulary)
    return found.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 40 clusters."""
    return vector_clusters.cluster_vectors(table(spark, folder, "embeddings"))
