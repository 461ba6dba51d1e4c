"""When stores are busy and how many customers they serve."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.lake import Lake
from larder.operators.history import joined_runs
from larder.operators.relational import filter_not_null
from larder.plans.dashboards import latest_orders
from larder.plans.models import store
from larder.plans.sales import REPORTING_DB

# Sketches of 2^15 cells err by about 0.6%, so that five times that is still below 3%.
SKETCH_SIZE = 15


def busy_periods(orders: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Runs of a store's orders that follow each other by less than ``gap``:
    ``store_id, started_at, ended_at, orders, order_total`` (cents).

    A store's days are searched on their own, and the runs found are joined across
    midnight, so a busy store is spread over many tasks. Orders without a store or a
    time are left out.
    """
    placed = filter_not_null(filter_not_null(orders, "store_id"), "ordered_at")
    sums = ("orders", "order_total")
    moments = placed.groupBy("store_id", F.col("ordered_at").alias("started_at")).agg(
        F.count("*").alias("orders"), F.sum("order_total").alias("order_total")
    )
    moments = moments.withColumns({"ended_at": F.col("started_at"), "day": F.to_date("started_at")})
    daily = joined_runs(moments, ["store_id", "day"], gap, sums)
    return joined_runs(daily, ["store_id"], gap, sums)


def store_busy_periods(spark: SparkSession, folder: str) -> DataFrame:
    """``busy_periods`` over the raw layer in ``folder``."""
    return busy_periods(latest_orders(spark, folder))


def customer_sketches(orders: DataFrame) -> DataFrame:
    """A sketch of the different customers per ``order_day`` and ``store_id``, and per
    day over all stores (``store_id`` NULL). Orders without a customer, store or time
    are left out."""
    placed = orders.where("customer_id is not null and store_id is not null and ordered_at is not null")
    daily = placed.groupBy(F.to_date("ordered_at").alias("order_day"), "store_id").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")
    )
    chain = daily.groupBy("order_day").agg(F.hll_union_agg("customers").alias("customers"))
    return daily.unionByName(chain.select("order_day", F.lit(None).cast("string").alias("store_id"), "customers"))


def customers_between(sketches: DataFrame, start: datetime.date, end: datetime.date) -> DataFrame:
    """``store_id, customers``: different customers from ``start`` to ``end``, both
    included, estimated from stored daily sketches."""
    within = sketches.where(F.col("order_day").between(F.lit(start), F.lit(end)))
    return within.groupBy("store_id").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))


def customers_by_period(sketches: DataFrame, days: int = 30) -> DataFrame:
    """``period_end, store_id, customers``: different customers in the ``days`` days
    that end with each date, up to the last date with an order. Stores without an
    order in a period have no row."""
    last = sketches.agg(F.max("order_day")).scalar()
    reach = F.explode(F.sequence("order_day", F.date_add("order_day", days - 1)))
    ends = sketches.select("store_id", reach.alias("period_end")).distinct().where(F.col("period_end") <= last)
    same = ends["store_id"].eqNullSafe(sketches["store_id"]) & (ends["period_end"] == sketches["order_day"])
    every = ends.join(sketches, same, "left").select(ends["store_id"], "period_end", "customers")
    period = Window.partitionBy("store_id").orderBy(F.unix_date("period_end")).rangeBetween(1 - days, 0)
    counted = F.hll_sketch_estimate(F.hll_union_agg("customers").over(period))
    return every.select("period_end", "store_id", counted.cast("double").alias("customers"))


def active_customers(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store the daily sketches, and count from them the customers of the 30 days up
    to each date."""
    sketches = store(customer_sketches(latest_orders(spark, folder)), REPORTING_DB, "daily_customers", lake)
    return customers_by_period(sketches)
