"""Extracts that feed the reporting dashboards.

``daily_store_sales`` (per order day and store), ``daily_product_sales`` (per
order day and SKU) and ``customer_order_summary`` (per customer) all read the
latest version of every order and item, so redeliveries, retries and
corrected copies count once. Where a store or customer may hold a large share
of rows, rows are summed before they are joined to its snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.merge import collapse_versions, latest_by_key
from larder.plans.staging import stage_items, stage_orders
from larder.sources.raw import read_messages, read_raw


def latest_messages(staged: DataFrame) -> DataFrame:
    """One row per id of staged orders or items, the latest message winning."""
    cols = ["id"] + [c for c in staged.columns if c != "id"]
    return latest_by_key(staged, "id", "pubsub_event_timestamp", cols)


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id, the latest message winning."""
    return latest_messages(stage_orders(read_messages(spark, folder, "raw_order_messages")))


def latest_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item id, the latest message winning."""
    return latest_messages(stage_items(read_messages(spark, folder, "raw_item_messages")))


def items_per_order(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order id: items, and items whose SKU no product row carries. An item
    without a SKU isn't counted among the latter."""
    known_skus = products.select(F.col("sku").alias("known_sku")).distinct()
    # The product list is small enough to be sent to every task, so items are
    # looked up where they are and only counts per order are shuffled.
    flagged = items.where("order_id is not null").join(known_skus, items["sku"] == known_skus["known_sku"], "left")
    unknown = F.col("sku").isNotNull() & F.col("known_sku").isNull()
    return flagged.groupBy("order_id").agg(
        F.count("*").alias("n_items"), F.count_if(unknown).alias("n_unknown_sku_items")
    )


def store_sales(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """One row per order day (UTC) and store id, from the latest orders and items
    and the raw snapshots.

    Columns: order_date, store_id, store_name (NULL for a store the stores
    table lacks), n_orders, n_customers (distinct), n_unknown_customer_orders,
    n_items, n_unknown_sku_items, subtotal, tax_paid, order_total (cents) and
    avg_order_total. Orders with no readable ``ordered_at`` have no day and
    are left out. Orders without a customer and items without a SKU don't count
    as unknown.
    """
    sums = ("n_orders", "n_items", "n_unknown_sku_items", "subtotal", "tax_paid", "order_total", "n_totals")
    dated = orders.where(F.col("ordered_at").isNotNull())
    # The latest orders come out of an aggregate by order id, so this join reuses
    # that partitioning.
    counted = dated.join(items_per_order(items, products), dated["id"] == F.col("order_id"), "left")
    # Customers are looked up once per day and store, however often they order.
    per_customer = (
        counted.withColumn("n_orders", F.lit(1))
        .withColumn("n_totals", F.when(F.col("order_total").isNotNull(), 1))
        .groupBy(F.to_date("ordered_at").alias("order_date"), "store_id", "customer_id")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    known = customers.select(F.col("string_field_0").alias("known_customer")).distinct()
    looked_up = per_customer.join(known, per_customer["customer_id"] == known["known_customer"], "left")
    unknown = F.col("customer_id").isNotNull() & F.col("known_customer").isNull()
    daily = looked_up.groupBy("order_date", "store_id").agg(
        F.count("customer_id").alias("n_customers"),
        F.sum(F.when(unknown, F.col("n_orders")).otherwise(0)).alias("n_unknown_customer_orders"),
        *[F.sum(c).alias(c) for c in sums],
    )
    names = collapse_versions(stores, ["id"]).select(F.col("id").alias("store_key"), F.col("name").alias("store_name"))
    return daily.join(names, daily["store_id"] == names["store_key"], "left").select(
        "order_date",
        "store_id",
        "store_name",
        "n_orders",
        "n_customers",
        "n_unknown_customer_orders",
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("n_unknown_sku_items", F.lit(0)).alias("n_unknown_sku_items"),
        "subtotal",
        "tax_paid",
        "order_total",
        (F.col("order_total") / F.col("n_totals")).alias("avg_order_total"),
    )


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """``store_sales`` over the raw layer in ``folder``."""
    snapshots = (read_raw(spark, folder, f"raw_{name}") for name in ("customers", "products", "stores"))
    return store_sales(latest_orders(spark, folder), latest_items(spark, folder), *snapshots)


def product_unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU: supply cost of one unit (the sum over the supplies it uses,
    each supply counted once) and whether any of them is perishable."""
    supplies = collapse_versions(
        read_raw(spark, folder, "raw_supplies").select("id", "sku", "name", "cost", "perishable"),
        ["id", "sku"],
    )
    return supplies.groupBy("sku").agg(
        F.sum("cost").alias("unit_supply_cost"),
        F.max(F.coalesce(F.col("perishable"), F.lit(False))).alias("has_perishable_supply"),
    )


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order day (UTC) and SKU, over the latest version of every
    item and order.

    Columns: order_date, sku, product_family (the product type in lower
    case), unit_price, n_items, n_orders, revenue (n_items x unit_price) and
    supply_cost (n_items x unit supply cost), all in cents; product columns
    are NULL for a SKU no product row carries. Items whose order is unknown
    or has no readable ``ordered_at`` have no day and are left out. A SKU
    with two prices across snapshots takes one of them.
    """
    items = latest_items(spark, folder).where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    orders = latest_orders(spark, folder).where(F.col("ordered_at").isNotNull()).select(
        F.col("id").alias("order_key"), F.to_date("ordered_at").alias("order_date")
    )
    dated = items.join(orders, items["order_id"] == orders["order_key"])
    per_day = dated.groupBy("order_date", "sku").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    products = collapse_versions(read_raw(spark, folder, "raw_products"), ["sku"]).select(
        F.col("sku").alias("product_sku"),
        F.lower(F.trim(F.col("type"))).alias("product_family"),
        F.col("price").alias("unit_price"),
    )
    costs = product_unit_costs(spark, folder).withColumnRenamed("sku", "cost_sku")
    out = per_day.join(products, per_day["sku"] == products["product_sku"], "left").join(
        costs, per_day["sku"] == costs["cost_sku"], "left"
    )
    return out.select(
        "order_date",
        "sku",
        "product_family",
        "unit_price",
        F.col("n_items").cast("bigint"),
        F.col("n_orders").cast("bigint"),
        (F.col("n_items") * F.col("unit_price")).cast("bigint").alias("revenue"),
        (F.col("n_items") * F.col("unit_supply_cost")).cast("bigint").alias("supply_cost"),
    )


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id found on orders, over the latest version of
    every order: customer_name (one of the names the customers table holds,
    NULL when it lacks the id), is_known_customer, n_orders, n_stores,
    first_order_at, last_order_at and lifetime_total (cents)."""
    orders = latest_orders(spark, folder).where(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("store_id").alias("n_stores"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
        F.sum("order_total").alias("lifetime_total"),
    )
    names = (
        read_raw(spark, folder, "raw_customers")
        .groupBy(F.col("string_field_0").alias("known_id"))
        .agg(F.min("string_field_1").alias("customer_name"))
    )
    out = per_customer.join(names, per_customer["customer_id"] == names["known_id"], "left")
    return out.select(
        "customer_id",
        "customer_name",
        F.col("known_id").isNotNull().alias("is_known_customer"),
        F.col("n_orders").cast("bigint"),
        F.col("n_stores").cast("bigint"),
        "first_order_at",
        "last_order_at",
        F.col("lifetime_total").cast("bigint"),
    )
