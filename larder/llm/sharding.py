"""Cut a corpus into contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.work import running_totals, stored


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int = 24,
    overhead: int = 8,
    group_share: float = 0.01,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Assign every document a shard and a slot in it.

    A document weighs its UTF-8 bytes (null: none) plus ``overhead``. Documents
    are laid out by text hash, and the running byte total is cut at equal
    targets. Equal texts lie side by side. Those that together weigh no more than
    the largest document, or than ``group_share`` of a shard, are never parted by a
    cut, so sizes differ by little more than that; larger groups may be parted.

    Returns ``doc_id, size, text_crc32, shard, slot`` and the columns named in
    ``extra``, one row per input row. Slots run from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        *extra,
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.lit(1).alias("row"),
    )
    placed = stored(running_totals(sized, ["group", "text_crc32", "doc_id"], ["size", "row"]))
    groups = placed.groupBy("group", "text_crc32").agg(
        F.min("before_size").alias("group_start"), F.sum("size").alias("group_size"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    target = F.col("total") / n_shards
    middle = F.when(
        F.col("group_size") <= F.greatest("largest", target * group_share), F.col("group_start") + F.col("group_size") / 2
    ).otherwise(F.col("before_size") + F.col("size") / 2)
    cut = (
        placed.join(groups, ["group", "text_crc32"], "left")
        .crossJoin(F.broadcast(placed.agg(F.sum("size").alias("total"), F.max("size").alias("largest"))))
        .withColumn("shard", F.least(F.floor(middle / target), F.lit(n_shards - 1)).cast("int"))
    )
    cut = stored(cut)
    firsts = cut.groupBy("shard").agg(F.min("before_row").alias("first_row"))
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", *extra, "size", "text_crc32", "shard", (F.col("before_row") - F.col("first_row")).alias("slot")
    )
