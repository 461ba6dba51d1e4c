"""Histories of rows by key and time: versions, and runs.

A key may hold a large share of all rows. Rows are therefore compared within a key's
days first; at most two rows per key and day are then compared across days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.operators.relational import filter_not_null


def version_history(
    staged: DataFrame, key: str, at: str, columns: Sequence[str], ranked_by: Sequence[str] | None = None
) -> DataFrame:
    """One row per version of each key: ``columns`` with ``valid_from`` and ``valid_to``.

    A version is an unbroken run of a key's rows with equal ``columns``; content that
    returns later is a new version. Of several rows with the same time the greatest
    in ``ranked_by`` (``columns`` by default) counts (NULL least, text by bytes).
    ``valid_to`` is where the next version starts, NULL for the last one. Rows without
    a key are left out.
    """
    best = F.max(F.struct(*(ranked_by or columns))).alias("best")
    moments = filter_not_null(staged, key).groupBy(key, F.col(at).alias("valid_from")).agg(best)
    content = F.struct(*[F.col(f"best.{c}") for c in columns]).alias("content")
    moments = moments.select(key, "valid_from", content, F.to_date("valid_from").alias("_day"))

    # Runs of equal content within a day. The first one may go on from an earlier day.
    day = Window.partitionBy(key, "_day").orderBy("valid_from")
    runs = moments.withColumn("_before", F.lag("content").over(day)).where("_before is null or not (content <=> _before)")
    runs = runs.select(
        key, "content", "valid_from", F.col("_before").isNull().alias("_first"), F.lead("valid_from").over(day).alias("valid_to")
    )

    # Only a day's first and last run depend on other days.
    inside = "not _first and valid_to is not null"
    order = Window.partitionBy(key).orderBy("valid_from")
    edges = runs.where(f"not ({inside})").withColumn("_before", F.lag("content").over(order))
    edges = edges.withColumn("_starts", F.expr("not _first or _before is null or not (content <=> _before)"))
    # Where the next version starts, seen from the row before: here, or later this day.
    edges = edges.withColumn("_reached", F.when(F.col("_starts"), F.col("valid_from")).otherwise(F.col("valid_to")))
    later = Window.partitionBy(key).orderBy(F.desc("valid_from")).rowsBetween(Window.unboundedPreceding, -1)
    follows = F.coalesce("valid_to", F.last("_reached", ignorenulls=True).over(later))
    edges = edges.withColumn("valid_to", follows).where("_starts")
    found = [rows.select(key, "content.*", "valid_from", "valid_to") for rows in (edges, runs.where(inside))]
    return found[0].union(found[1])


def known_at(moment: Column) -> Column:
    """True for the version that held just before ``moment``."""
    return (F.col("valid_from") < moment) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment))


def joined_runs(rows: DataFrame, by: Sequence[str], gap: str, sums: Sequence[str]) -> DataFrame:
    """Join rows of ``started_at`` to ``ended_at`` that follow each other by less than
    ``gap`` (such as ``"30 minutes"``) into one, adding up ``sums``."""
    order = Window.partitionBy(*by).orderBy("started_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("started_at") >= reached + F.expr(f"interval {gap}")).cast("int"), F.lit(0))
    runs = rows.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(order))
    ends = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")]
    return runs.groupBy(*by, "_run").agg(*ends, *[F.sum(c).alias(c) for c in sums]).drop("_run")
