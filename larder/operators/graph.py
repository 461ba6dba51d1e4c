"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(
    links: DataFrame, stored: Callable[[DataFrame], DataFrame], left: str = "left", right: str = "right"
) -> DataFrame:
    """``node, root`` for every node of a link (two columns of one type), where
    ``root`` is the smallest node that links reach.

    Each pass hangs the neighbours of every node on the smallest among them, first
    the larger ones and then the smaller ones, until all links lead straight to a
    root. The number of passes grows with the logarithm of the longest chain.
    ``stored`` writes a table to shared storage and reads it back.
    """
    now = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .where("node <> root")
        .distinct()
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("root", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("low"))
        hung = both.join(least, "node").select(
            F.col("next").alias("node"), F.least("node", "low").alias("root"), F.col("node").alias("via")
        )
        hung = hung.where("node > via").select("node", "root").where("node <> root").distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("low"))
        now = stored(
            hung.join(least, "node")
            .select(F.explode(F.array(F.struct(F.col("root").alias("node"), "low"), F.struct("node", "low"))).alias("x"))
            .select(F.col("x.node").alias("node"), F.col("x.low").alias("root"))
            .where("node <> root")
            .distinct()
        )
    return now.union(now.select("root", "root")).distinct()
