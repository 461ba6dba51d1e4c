"""Forecast what each store will sell per day in the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lake import Lake
from larder.plans.dashboards import latest_items, latest_orders
from larder.plans.models import store
from larder.plans.sales import REPORTING_DB

PAIR = ["store_id", "sku"]


def daily_store_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items sold per ``store_id``, ``sku`` and ``order_day``. Items without a SKU, or
    whose order has no store or time, are left out."""
    placed = orders.where("store_id is not null and ordered_at is not null").select(
        F.col("id").alias("order_id"), "store_id", F.to_date("ordered_at").alias("order_day")
    )
    sold = items.where("sku is not null").join(placed, "order_id")
    return sold.groupBy(*PAIR, "order_day").agg(F.count("*").alias("items"))


def weekly_guesses(daily: DataFrame, trials: int, recent_weeks: int) -> DataFrame:
    """Three guesses per pair and day for the coming week, the test week and the
    ``trials`` weeks before it, each from the days before that week only.

    ``plain`` is the pair's average per day. ``pooled`` multiplies the store's average
    with the product's share of all sales, which is steadier for pairs that sell
    rarely. ``seasonal`` scales it by what the store sold on that day of the week in
    the last ``recent_weeks`` weeks. ``age`` counts weeks back from the test week.
    """
    span = daily.agg(F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day"))
    weeks = (
        span.withColumn("age", F.explode(F.sequence(F.lit(-1), F.lit(trials))))
        .withColumn("week", F.date_sub("last_day", F.col("age") * 7 + 6))
        .select("age", "week", F.date_sub("last_day", 6).alias("test_week"), F.datediff("week", "first_day").alias("days"))
        .where("days > 0")
    )
    seen = daily.join(F.broadcast(weeks), daily["order_day"] < weeks["week"])
    pairs = seen.groupBy("age", "week", "test_week", "days", *PAIR).agg(
        F.sum("items").alias("sold"), F.min("order_day").alias("first_sold")
    )
    by_store = pairs.groupBy("age", "store_id").agg(F.sum("sold").alias("store_sold"))
    by_sku = pairs.groupBy("age", "sku").agg(F.sum("sold").alias("sku_sold"))
    total = by_store.groupBy("age").agg(F.sum("store_sold").alias("all_sold"))
    lately = (
        seen.where(F.col("order_day") >= F.date_sub("week", 7 * recent_weeks))
        .groupBy("age", "store_id", F.weekday("order_day").alias("weekday"))
        .agg(F.sum("items").alias("lately"))
    )
    pooled = F.col("store_sold") / F.col("all_sold") * F.col("sku_sold") / F.col("days")
    of_day = F.coalesce("lately", F.lit(0)) / F.least(F.lit(float(recent_weeks)), F.col("days") / 7)
    return (
        pairs.where("first_sold < test_week")
        .join(by_store, ["age", "store_id"])
        .join(by_sku, ["age", "sku"])
        .join(F.broadcast(total), "age")
        .withColumn("order_day", F.explode(F.sequence("week", F.date_add("week", 6))))
        .withColumn("weekday", F.weekday("order_day"))
        .join(lately, ["age", "store_id", "weekday"], "left")
        .select(
            "age",
            *PAIR,
            "order_day",
            (F.col("sold") / F.col("days")).alias("plain"),
            pooled.alias("pooled"),
            (pooled * of_day / (F.col("store_sold") / F.col("days"))).alias("seasonal"),
        )
    )


def share(gain: Column, size: Column) -> Column:
    """The least-squares share of a correction to apply, from none to all of it; none
    when nothing could be tried."""
    return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), gain / size))).otherwise(0.0)


def forecast_demand(daily: DataFrame, trials: int = 4, recent_weeks: int = 8) -> DataFrame:
    """``store_id, sku, order_day, forecast_items, actual_items`` for the last seven days
    with sales (the test week) and the seven days after them, where ``actual_items`` is
    NULL. Pairs of store and SKU first sold in the test week are left out.

    The forecast moves from the pair's average towards the pooled guess and then the
    seasonal one (see ``weekly_guesses``), each as far as it would have lowered the
    squared error in the ``trials`` weeks before the test week. Where sales have no
    such pattern, the average stays.
    """
    guesses = weekly_guesses(daily, trials, recent_weeks).join(daily, [*PAIR, "order_day"], "left")
    actual = F.coalesce("items", F.lit(0))
    tried = guesses.where("age > 0").select(
        (F.col("pooled") - F.col("plain")).alias("p"),
        (F.col("seasonal") - F.col("plain")).alias("s"),
        (actual - F.col("plain")).alias("miss"),
    )
    products = {"pp": ("p", "p"), "ps": ("p", "s"), "ss": ("s", "s"), "pm": ("p", "miss"), "sm": ("s", "miss")}
    sums = tried.agg(*[F.sum(F.col(a) * F.col(b)).alias(name) for name, (a, b) in products.items()])
    # The second step starts where the first one ends, at plain + to_pooled * p.
    shares = sums.withColumn("to_pooled", share(F.col("pm"), F.col("pp"))).select(
        "to_pooled",
        share(
            F.expr("sm - to_pooled * (ps + pm) + to_pooled * to_pooled * pp"),
            F.expr("ss - 2 * to_pooled * ps + to_pooled * to_pooled * pp"),
        ).alias("to_seasonal"),
    )
    steady = F.expr("(1 - to_pooled) * plain + to_pooled * pooled")
    return guesses.where("age <= 0").crossJoin(F.broadcast(shares)).select(
        *PAIR,
        "order_day",
        ((1 - F.col("to_seasonal")) * steady + F.col("to_seasonal") * F.col("seasonal")).alias("forecast_items"),
        F.when(F.col("age") == 0, actual).alias("actual_items"),
    )


def forecast_product_demand(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store the daily sales per store and product, and forecast from them."""
    daily = daily_store_products(latest_items(spark, folder), latest_orders(spark, folder))
    return forecast_demand(store(daily, REPORTING_DB, "daily_store_products", lake))
