"""Sales analysis over the latest orders and items: the wide item table, supplies
used, products bought together and how customers come back.

Each analysis is a function of DataFrames, so it can read stored tables, and has
a variant that reads the raw layer in a folder. Days and months are in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.lake import Lake
from larder.operators.merge import collapse_versions
from larder.plans.dashboards import latest_items, latest_orders
from larder.plans.models import store
from larder.sources.raw import read_raw

REPORTING_DB = "reporting"


def enrich_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """One row per item with its order, store, customer and product. Columns of
    rows that are missing are NULL; of several versions of a product, store or
    customer, one is used."""
    orders = orders.select(F.col("id").alias("order_id"), "ordered_at", "store_id", "customer_id")
    products = collapse_versions(products, ["sku"]).select(
        "sku", F.col("name").alias("product_name"), F.col("type").alias("product_type"), "price"
    )
    stores = collapse_versions(stores, ["id"]).select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    customers = collapse_versions(customers, ["string_field_0"]).select(
        F.col("string_field_0").alias("customer_id"), F.col("string_field_1").alias("customer_name")
    )
    wide = items.withColumnRenamed("id", "item_id").join(orders, "order_id", "left").join(products, "sku", "left")
    return wide.join(stores, "store_id", "left").join(customers, "customer_id", "left").select(
        "item_id", "order_id", "sku", "ordered_at", "store_id", "customer_id",
        "product_name", "product_type", F.col("price").cast("bigint"), "store_name", "customer_name",
    )


def enriched_order_items(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store the wide item table, replacing it in full."""
    snapshots = (read_raw(spark, folder, f"raw_{name}") for name in ("products", "stores", "customers"))
    wide = enrich_items(latest_items(spark, folder), latest_orders(spark, folder), *snapshots)
    return store(wide, REPORTING_DB, "enriched_order_items", lake)


def supply_usage(items: DataFrame, orders: DataFrame, supplies: DataFrame) -> DataFrame:
    """Units of each supply that a store used on a day. An item uses one unit of
    every supply listed for its SKU; items of unknown orders count nowhere.
    Orders without a time or a store count under a NULL day or store."""
    placed = orders.select(F.col("id").alias("order_id"), F.to_date("ordered_at").alias("order_day"), "store_id")
    sold = items.join(placed, "order_id").groupBy("order_day", "store_id", "sku").agg(F.count("*").alias("sold"))
    uses = supplies.select(F.col("id").alias("supply_id"), "sku").distinct()
    used = sold.join(uses, "sku").groupBy("order_day", "store_id", "supply_id").agg(F.sum("sold").alias("units"))
    named = supplies.groupBy(F.col("id").alias("supply_id")).agg(F.min(F.struct("name", "perishable")).alias("supply"))
    return used.join(named, "supply_id").select(
        "order_day", "store_id", "supply_id", F.col("supply.name").alias("supply_name"), "supply.perishable", "units"
    )


def daily_supply_usage(spark: SparkSession, folder: str) -> DataFrame:
    """``supply_usage`` over the raw layer in ``folder``."""
    return supply_usage(latest_items(spark, folder), latest_orders(spark, folder), read_raw(spark, folder, "raw_supplies"))


def product_pairs(items: DataFrame) -> DataFrame:
    """Pairs of SKUs found in one order, with the number of orders that hold both
    and either, and the lift: how much more often they meet than by chance.

    A basket is the set of SKUs of an order. Equal baskets are counted first and
    paired once.
    """
    lines = items.where("order_id is not null and sku is not null").select("order_id", "sku").distinct()
    # Two hashes and the size tell baskets apart without gathering their SKUs.
    size = F.count("*").alias("size")
    marks = [F.sum(F.xxhash64(F.lit(i), "sku").cast("decimal(20,0)")).alias(f"mark_{i}") for i in (0, 1)]
    baskets = lines.groupBy("order_id").agg(size, *marks)
    kinds = baskets.groupBy("size", "mark_0", "mark_1").agg(F.count("*").alias("n"), F.min("order_id").alias("order_id"))
    kinds = lines.join(kinds.select("order_id", "n", "size"), "order_id")
    holding = kinds.groupBy("sku").agg(F.sum("n").alias("baskets"))
    several = kinds.where("size > 1")
    a = several.select("order_id", "n", F.col("sku").alias("sku_a"))
    b = several.select("order_id", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.sum("n").alias("baskets_both"))
    for side in ("a", "b"):
        pairs = pairs.join(holding.toDF(f"sku_{side}", f"baskets_{side}"), f"sku_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets_both").cast("double") * baskets.agg(F.count("*")).scalar() / by_chance
    return pairs.select("sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """``product_pairs`` over the raw layer in ``folder``."""
    return product_pairs(latest_items(spark, folder))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many customers of that
    cohort ordered, how often and for how much (cents). Orders without a customer
    or a time are left out."""
    monthly = (
        orders.where("customer_id is not null and ordered_at is not null")
        .groupBy("customer_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("order_total"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"),
        F.sum("orders").alias("orders"),
        F.sum("order_total").alias("order_total"),
    )
    members = F.max("active_customers").over(Window.partitionBy("cohort_month"))  # all are active in the first month
    return cohorts.select(
        "cohort_month", "months_since", members.alias("cohort_customers"), "active_customers", "orders", "order_total"
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """``cohort_retention`` over the raw layer in ``folder``."""
    return cohort_retention(latest_orders(spark, folder))


def subtotals(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items, orders and customers by order day, store and product type, with every
    subtotal.

    ``all_days``, ``all_stores`` and ``all_types`` tell a subtotal from rows whose
    value is unknown; both have NULL there. Of several types of a SKU the smallest
    counts. Items of unknown orders are left out.

    Items are first counted per order and type. Each order then has one row per
    type, and one in all for the subtotals over types, so orders are counted and
    never compared.
    """
    types = products.groupBy("sku").agg(F.min(F.lower("type")).alias("product_type"))
    placed = orders.select(F.col("id").alias("order_id"), F.to_date("ordered_at").alias("order_day"), "store_id", "customer_id")
    lines = items.where("order_id is not null").groupBy("order_id", "sku").agg(F.count("*").alias("items"))
    typed = lines.join(types, "sku", "left").groupBy("order_id", "product_type").agg(F.sum("items").alias("items"))
    by_type = typed.join(placed, "order_id")
    by_order = by_type.groupBy("order_id", "order_day", "store_id", "customer_id").agg(F.sum("items").alias("items"))

    def summed(rows: DataFrame, *kept: str) -> DataFrame:
        day, place = F.col("order_day"), F.col("store_id")
        kinds = [F.col(c) for c in kept]
        sets = [[day, place, *kinds], [day, *kinds], [place, *kinds], kinds]
        return rows.groupingSets(sets, day, place, *kinds).agg(
            F.grouping("order_day").cast("boolean").alias("all_days"),
            F.grouping("store_id").cast("boolean").alias("all_stores"),
            F.sum("items").alias("items"),
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )

    parts = (
        summed(by_type, "product_type").withColumn("all_types", F.lit(False)),
        summed(by_order).withColumns({"product_type": F.lit(None).cast("string"), "all_types": F.lit(True)}),
    )
    columns = ["order_day", "store_id", "product_type", "all_days", "all_stores", "all_types", "items", "orders", "customers"]
    return parts[0].select(columns).union(parts[1].select(columns))


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """``subtotals`` over the raw layer in ``folder``."""
    return subtotals(latest_items(spark, folder), latest_orders(spark, folder), read_raw(spark, folder, "raw_products"))
