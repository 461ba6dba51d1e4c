"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.work import stored


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents kept for evaluation: those whose
    CRC-32 of the id, written as text, is divisible by 5. A missing id counts as
    an empty text."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % 5 == 0


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the rows to learn from; an id with
    several labels takes the largest."""
    return (
        labels.select("doc_id", F.col(name).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def lowest_draws(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``draw``, a 64-bit hash.

    Draws are spread evenly, so a bound on them first leaves about a quarter more
    than ``n`` rows; otherwise every task would send its own ``n`` lowest to one."""
    share = 1.25 * n / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.col("draw") < int((share - 0.5) * (1 << 64)))
    return rows.orderBy("draw").limit(n)


def short_texts(docs: DataFrame, max_bytes: int) -> DataFrame:
    """``doc_id``, ``text`` and its hash ``draw``, for texts of 1 to ``max_bytes`` bytes."""
    short = docs.where(F.octet_length("text").between(1, max_bytes))
    return short.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("draw"))


def sample_texts(texts: DataFrame, labels: DataFrame, limit: Column) -> DataFrame:
    """Up to ``limit`` different texts of each label: those that hash lowest.

    ``texts`` comes from ``short_texts``, and ``labels`` gives ``doc_id`` and ``label``,
    on which ``limit`` may depend. A text counts once however often it is repeated, with
    its largest label, so neither copies nor frequent labels crowd out the rest. Returns
    ``text, label, draw``.
    """
    different = stored(
        texts.select("doc_id", "draw")
        .join(labels, "doc_id")
        .groupBy("draw")
        .agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id"))
    )
    sizes = different.groupBy("label").agg(F.count("*").alias("n"))
    # Draws are spread evenly, so this bound leaves few rows to sort for each label.
    reach = (limit + 6 * F.sqrt(limit) + 20) / F.col("n")
    near = different.join(F.broadcast(sizes), "label").where(F.col("draw") / F.lit(2.0**64) + 0.5 <= reach)
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    chosen = near.withColumn("place", place).where(F.col("place") <= limit).select("doc_id", "draw", "label")
    return texts.join(F.broadcast(chosen), ["doc_id", "draw"]).select("text", "label", "draw").distinct()
