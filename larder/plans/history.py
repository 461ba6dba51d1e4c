"""What was known when: item versions, and sales as each day closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lake import Lake
from larder.operators.history import known_at, version_history
from larder.plans.models import store
from larder.plans.staging import stage_items, stage_orders
from larder.sources.raw import read_messages

HISTORY_DB = "history"
PUBLISHED = "pubsub_event_timestamp"


def item_version_history(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store every version of each item with the time it was valid: ``id, order_id,
    sku, valid_from, valid_to``. The rows without ``valid_to`` are the items now."""
    staged = stage_items(read_messages(spark, folder, "raw_item_messages"))
    return store(version_history(staged, "id", PUBLISHED, ["order_id", "sku"]), HISTORY_DB, "item_versions", lake)


def restated_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items sold per order day and SKU, as known when the day closed and now.

    Both inputs are version histories: items with ``order_id`` and ``sku``, orders
    with ``ordered_at``. An order's version counts at the close of its own day if it
    held then, and so does an item's.
    """
    close = F.timestamp_add("DAY", F.lit(1), F.date_trunc("day", "ordered_at"))
    placed = orders.where("ordered_at is not null").select(
        F.col("id").alias("order_id"),
        F.to_date("ordered_at").alias("order_day"),
        close.alias("close"),
        known_at(close).alias("held"),
        F.col("valid_to").isNull().alias("now"),
    )
    sold = items.where("order_id is not null").select("order_id", "sku", "valid_from", "valid_to")
    both = sold.join(placed.where("held or now"), "order_id")
    counts = both.groupBy("order_day", "sku").agg(
        F.count_if(F.col("held") & known_at(F.col("close"))).alias("items_at_close"),
        F.count_if(F.col("now") & F.col("valid_to").isNull()).alias("items_now"),
    )
    return counts.where("items_at_close > 0 or items_now > 0")


def restated_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """``restated_sales`` over the raw layer in ``folder``."""
    items = stage_items(read_messages(spark, folder, "raw_item_messages"))
    orders = stage_orders(read_messages(spark, folder, "raw_order_messages"))
    rest = ["customer_id", "store_id", "ordered_at", "subtotal", "tax_paid", "order_total"]
    return restated_sales(
        version_history(items, "id", PUBLISHED, ["order_id", "sku"]),
        version_history(orders, "id", PUBLISHED, ["ordered_at"], ranked_by=rest),
    )
