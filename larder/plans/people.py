"""Customers stored under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lake import Lake
from larder.operators.graph import components
from larder.plans.staging import stage_customers
from larder.sources.raw import read_raw
from larder.sources.tables import remove_own_folder


def name_links(customers: DataFrame) -> DataFrame:
    """``left, right``: ids that a chain of links must join, since they share a name
    or have names that differ by one character.

    Names that differ in one place become equal when that place is cut out of both.
    A name with one more character becomes the other name itself. So each name is
    cut at every place, and equal results meet: all names of such a group differ by
    one character at most, and are linked to one of them without comparing pairs.
    """
    clean = F.regexp_replace(F.trim(F.lower("customer_name")), " +", " ").alias("name")
    named = customers.where("customer_id is not null").select("customer_id", clean).where("name <> ''").distinct()
    holders = named.groupBy("name").agg(F.min("customer_id").alias("pivot"))
    same = named.join(holders, "name").select("customer_id", "pivot")

    def marks(text: str) -> list:
        """Two hashes stand for a text, which may be long."""
        return [F.xxhash64(F.lit(seed), F.expr(text)).alias(f"mark_{seed}") for seed in (0, 1)]

    places = holders.select("name", "pivot", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place"))
    cut = places.select("pivot", "place", *marks("concat(left(name, place - 1), substring(name, place + 1))"))
    group = ["place", "mark_0", "mark_1"]
    met = cut.groupBy(group).agg(F.min("pivot").alias("first"), F.max("pivot").alias("last")).where("first <> last")
    replaced = cut.join(met, group).select("pivot", "first")
    whole = holders.select(F.col("pivot").alias("other"), *marks("name"))
    added = cut.join(whole, ["mark_0", "mark_1"]).select("pivot", "other")
    return same.union(replaced).union(added).toDF("left", "right").where("left <> right")


def group_customers(customers: DataFrame, lake: Lake) -> DataFrame:
    """``customer_id, person_id, n_ids``, one row per id: ids with nearly the same name
    form a person, named after the smallest id.

    Names are compared in lower case and without extra spaces; those that are equal
    or differ by one character added, removed or replaced link their ids. Missing and
    blank names link nothing.
    """
    spark = customers.sparkSession
    steps: list[str] = []

    def stored(frame: DataFrame) -> DataFrame:
        steps.append(lake.work("customers"))
        frame.write.parquet(steps[-1])
        return spark.read.schema(frame.schema).parquet(steps[-1])

    roots = components(name_links(customers), stored)
    for folder in steps[:-1]:
        remove_own_folder(spark, folder)
    ids = customers.where("customer_id is not null").select("customer_id").distinct()
    grouped = ids.join(roots, ids["customer_id"] == roots["node"], "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id")
    )
    sizes = grouped.groupBy("person_id").agg(F.count("*").alias("n_ids"))
    return grouped.join(sizes, "person_id").select("customer_id", "person_id", "n_ids")


def match_duplicate_customers(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """``group_customers`` over all snapshots of the raw layer in ``folder``."""
    return group_customers(stage_customers(read_raw(spark, folder, "raw_customers")), lake or Lake.from_session(spark))
