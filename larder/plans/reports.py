"""Read-only reports over the raw layer: checks, duplicates, orphans,
collapsed snapshots, profiles and quick looks.

Every function takes a session and the folder holding the raw-table exports
(see ``larder.sources.raw``) and returns a lazy DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.messages import ITEM_FIELDS, bytes_to_text, encode_messages, epoch_millis_to_timestamp
from larder.operators.checks import NOT_NULL, UNIQUE, Check, check_not_null, check_unique, run_checks
from larder.operators.duplicates import distinct_rows, duplicate_rows, repeated_values
from larder.operators.merge import collapse_versions
from larder.operators.orphans import orphan_keys
from larder.operators.profile import (
    approx_distinct_keys,
    approx_profile_columns,
    profile_columns,
    table_shape,
)
from larder.operators.relational import preview
from larder.plans.dashboards import latest_orders
from larder.plans.staging import (
    STAGED_CUSTOMERS,
    STAGED_ITEMS,
    STAGED_ORDERS,
    message_keys,
    stage_customers,
    stage_items,
    stage_orders,
)
from larder.sources.raw import read_all_raw, read_messages, read_raw


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return stage_items(read_messages(spark, folder, "raw_item_messages"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return stage_orders(read_messages(spark, folder, "raw_order_messages"))


def _item_keys(spark: SparkSession, folder: str, field: str) -> DataFrame:
    return message_keys(read_messages(spark, folder, "raw_item_messages"), field)


def _order_keys(spark: SparkSession, folder: str, field: str) -> DataFrame:
    return message_keys(read_messages(spark, folder, "raw_order_messages"), field)


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return stage_customers(read_raw(spark, folder, "raw_customers"))


# Uniqueness checks ---------------------------------------------------------


def check_unique_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded item ids held by more than one envelope, with their counts."""
    return check_unique(_item_keys(spark, folder, "id"), "id")


def check_unique_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order ids held by more than one envelope, with their counts."""
    return check_unique(_order_keys(spark, folder, "id"), "id")


def check_unique_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer ids held by more than one row, with their counts."""
    return check_unique(_customers(spark, folder).select("customer_id"), "customer_id")


def check_unique_product_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Product SKUs held by more than one raw product row."""
    return check_unique(read_raw(spark, folder, "raw_products").select("sku"), "sku")


def check_unique_store_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store ids held by more than one raw store row."""
    return check_unique(read_raw(spark, folder, "raw_stores").select("id"), "id")


def check_unique_supply_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(supply id, SKU) pairs held by more than one raw supply row; the id
    alone repeats by design."""
    return check_unique(read_raw(spark, folder, "raw_supplies").select("id", "sku"), ["id", "sku"])


def check_unique_item_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Item payloads stored more than once, with how many publish times they
    carry: one means redelivery or reload, more means a retry."""
    return repeated_values(read_raw(spark, folder, "raw_item_messages"), "message", "timestamp")


def duplicate_item_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Item envelopes stored more than once with the same bytes and time."""
    return duplicate_rows(read_raw(spark, folder, "raw_item_messages").select("message", "timestamp"))


# Not-null checks and reports -----------------------------------------------


def check_not_null_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded item rows with no id."""
    return check_not_null(_items(spark, folder), "id")


def check_not_null_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer rows with no name."""
    return check_not_null(_customers(spark, folder), "customer_name")


# Checks declared on the raw tables' key columns.
RAW_LAYER_CHECKS = (
    Check("raw_customers", "string_field_0", UNIQUE),
    Check("raw_customers", "string_field_0", NOT_NULL),
    Check("raw_products", "sku", UNIQUE),
    Check("raw_products", "sku", NOT_NULL),
    Check("raw_stores", "id", UNIQUE),
    Check("raw_stores", "id", NOT_NULL),
    Check("raw_supplies", "id", NOT_NULL),
    Check("raw_supplies", "sku", NOT_NULL),
    Check("raw_item_messages", "message", NOT_NULL),
    Check("raw_item_messages", "timestamp", NOT_NULL),
    Check("raw_order_messages", "message", NOT_NULL),
    Check("raw_order_messages", "timestamp", NOT_NULL),
)

# Checks declared on the staged models' keys.
STAGED_CHECKS = (
    Check(STAGED_CUSTOMERS, "customer_id", UNIQUE),
    Check(STAGED_CUSTOMERS, "customer_id", NOT_NULL),
    Check(STAGED_ITEMS, "id", UNIQUE),
    Check(STAGED_ITEMS, "id", NOT_NULL),
    Check(STAGED_ORDERS, "id", UNIQUE),
    Check(STAGED_ORDERS, "id", NOT_NULL),
)


def check_report_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Failures and pass or fail of every check declared on the raw tables."""
    return run_checks(read_all_raw(spark, folder), RAW_LAYER_CHECKS)


def check_report_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Failures and pass or fail of the checks on the staged models' keys."""
    models = {
        STAGED_CUSTOMERS: _customers(spark, folder).select("customer_id"),
        STAGED_ITEMS: _item_keys(spark, folder, "id"),
        STAGED_ORDERS: _order_keys(spark, folder, "id"),
    }
    return run_checks(models, STAGED_CHECKS)


# Repeats and snapshot versions ----------------------------------------------


def distinct_staged_items(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded items with exact repeats collapsed to one row."""
    return distinct_rows(_items(spark, folder))


def merge_products(spark: SparkSession, folder: str) -> DataFrame:
    """One row per SKU from the appended product snapshots, with the number
    of different versions seen."""
    return collapse_versions(read_raw(spark, folder, "raw_products"), ["sku"])


def merge_stores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per store id from the appended store snapshots, with the number
    of different versions seen."""
    return collapse_versions(read_raw(spark, folder, "raw_stores"), ["id"])


def merge_supplies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (supply id, SKU) from the appended supply snapshots, with
    the number of different versions seen."""
    df = read_raw(spark, folder, "raw_supplies").select("id", "sku", "name", "cost", "perishable")
    return collapse_versions(df, ["id", "sku"])


# References without a parent ------------------------------------------------


def orphan_item_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids named by items that no order message carries."""
    return orphan_keys(
        _item_keys(spark, folder, "order_id"), "order_id",
        _order_keys(spark, folder, "id"), "id", "n_items",
    )


def orphan_item_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs named by items that no product row carries."""
    return orphan_keys(
        _item_keys(spark, folder, "sku"), "sku",
        read_raw(spark, folder, "raw_products"), "sku", "n_items",
    )


def orphan_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids named by orders that the customers table lacks."""
    return orphan_keys(
        _order_keys(spark, folder, "customer_id"), "customer_id",
        read_raw(spark, folder, "raw_customers"), "string_field_0", "n_orders",
    )


def orphan_order_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store ids named by orders that the stores table lacks."""
    return orphan_keys(
        _order_keys(spark, folder, "store_id"), "store_id",
        read_raw(spark, folder, "raw_stores"), "id", "n_orders",
    )


def orphan_supply_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs named by supply rows that no product row carries."""
    return orphan_keys(
        read_raw(spark, folder, "raw_supplies"), "sku",
        read_raw(spark, folder, "raw_products"), "sku", "n_rows",
    )


def customer_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every (customer id, name) pair for ids seen with more than one
    non-NULL name across the appended snapshots, with n_names, the number of
    distinct names of the id. One row per pair, so no id's names are
    gathered into a list."""
    names = (
        _customers(spark, folder)
        .where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
        .distinct()
    )
    changed = (
        names.groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_names"))
        .where(F.col("n_names") > 1)
    )
    return names.join(changed, "customer_id")


def orders_before_store_opening(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with orders placed before the store's opening time: store_id,
    opened_at, n_orders (latest order versions) and first_order_at. A store
    seen with several opening times is judged by its earliest."""
    stores = (
        read_raw(spark, folder, "raw_stores")
        .where(F.col("id").isNotNull() & F.col("opened_at").isNotNull())
        .groupBy(F.col("id").alias("store_id"))
        .agg(F.min("opened_at").alias("opened_at"))
    )
    orders = latest_orders(spark, folder).where(F.col("store_id").isNotNull() & F.col("ordered_at").isNotNull())
    early = orders.join(stores, "store_id").where(F.col("ordered_at") < F.col("opened_at"))
    return early.groupBy("store_id", "opened_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.min("ordered_at").alias("first_order_at"),
    )


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Latest order versions whose order_total is not subtotal plus tax_paid
    (all three present): id, subtotal, tax_paid, order_total and the
    difference in cents."""
    orders = latest_orders(spark, folder).where(
        F.col("subtotal").isNotNull() & F.col("tax_paid").isNotNull() & F.col("order_total").isNotNull()
    )
    diff = F.col("order_total") - F.col("subtotal") - F.col("tax_paid")
    return orders.where(diff != 0).select(
        "id", "subtotal", "tax_paid", "order_total", diff.alias("difference")
    )


# Arrival delays ---------------------------------------------------------------


def late_order_messages(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per order day (UTC): order messages, how many were published more than
    ``late_after_seconds`` after the order time, how many before it, and the
    largest and 99th-percentile (approximate) delay in seconds.

    Every message counts, repeats included, since each arrival is one event
    for the stream; messages with no readable order time are left out.
    """
    orders = _orders(spark, folder).where(F.col("ordered_at").isNotNull())
    delay = (F.unix_millis("pubsub_event_timestamp") - F.unix_millis("ordered_at")) / 1000
    timed = orders.select(F.to_date("ordered_at").alias("order_date"), delay.alias("delay"))
    return timed.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_messages"),
        F.count_if(F.col("delay") > late_after_seconds).cast("bigint").alias("n_late"),
        F.count_if(F.col("delay") < 0).cast("bigint").alias("n_before_order"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
        F.percentile_approx("delay", 0.99, 1000).cast("double").alias("p99_delay_seconds"),
    )


# Profiles and quick looks ---------------------------------------------------


def raw_layer_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return table_shape(read_all_raw(spark, folder))


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every raw column."""
    return profile_columns(read_all_raw(spark, folder))


def approx_profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and NULLs, estimated distinct values, of every raw column."""
    return approx_profile_columns(read_all_raw(spark, folder))


def approx_distinct_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes, envelopes with no id, and estimated distinct item ids."""
    return approx_distinct_keys(_item_keys(spark, folder, "id"), "id")


def approx_distinct_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes, envelopes with no id, and estimated distinct order ids."""
    return approx_distinct_keys(_order_keys(spark, folder, "id"), "id")


def preview_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first product rows in a repeatable order."""
    df = read_raw(spark, folder, "raw_products")
    return preview(df, n, ["sku", "price", "name", "type", "description"])


def order_message_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each order envelope's publish time as a timestamp."""
    df = read_raw(spark, folder, "raw_order_messages")
    return df.select("timestamp", epoch_millis_to_timestamp("timestamp").alias("event_time"))


def decode_order_payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each order envelope's payload as UTF-8 text; bytes that are not UTF-8
    fail the job."""
    df = read_raw(spark, folder, "raw_order_messages")
    return df.select("timestamp", bytes_to_text("message").alias("payload"))


def encode_item_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded items turned back into envelopes with JSON payloads."""
    return encode_messages(_items(spark, folder), ITEM_FIELDS, "pubsub_event_timestamp")



# Expected results in SQL ---------------------------------------------------------
# The same results stated in SQL over the raw tables, each registered as a view
# under its export name; tests compare the reports with them.

UNIQUE_CUSTOMER_IDS_SQL = """
SELECT string_field_0 AS customer_id, count(*) AS n_rows
FROM raw_customers WHERE string_field_0 IS NOT NULL
GROUP BY string_field_0 HAVING count(*) > 1
"""

CUSTOMER_NAME_CHANGES_SQL = """
WITH names AS (
    SELECT DISTINCT string_field_0 AS customer_id, string_field_1 AS customer_name
    FROM raw_customers WHERE string_field_0 IS NOT NULL AND string_field_1 IS NOT NULL
)
SELECT n.customer_id, n.customer_name, c.n_names
FROM names n
JOIN (SELECT customer_id, count(*) AS n_names FROM names GROUP BY customer_id HAVING count(*) > 1) c
  ON n.customer_id = c.customer_id
"""

UNIQUE_PRODUCT_SKUS_SQL = """
SELECT sku, count(*) AS n_rows FROM raw_products WHERE sku IS NOT NULL
GROUP BY sku HAVING count(*) > 1
"""

UNIQUE_STORE_IDS_SQL = """
SELECT id, count(*) AS n_rows FROM raw_stores WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""

UNIQUE_SUPPLY_PAIRS_SQL = """
SELECT id, sku, count(*) AS n_rows FROM raw_supplies
WHERE id IS NOT NULL AND sku IS NOT NULL
GROUP BY id, sku HAVING count(*) > 1
"""

REPEATED_ITEM_PAYLOADS_SQL = """
SELECT message, count(*) AS n_rows, count(DISTINCT timestamp) AS n_timestamps
FROM raw_item_messages GROUP BY message HAVING count(*) > 1
"""

DUPLICATE_ITEM_ENVELOPES_SQL = """
SELECT message, timestamp, count(*) AS n_rows
FROM raw_item_messages GROUP BY message, timestamp HAVING count(*) > 1
"""

NULL_CUSTOMER_NAMES_SQL = """
SELECT string_field_0 AS customer_id, string_field_1 AS customer_name
FROM raw_customers WHERE string_field_1 IS NULL
"""

ORPHAN_SUPPLY_SKUS_SQL = """
SELECT s.sku, count(*) AS n_rows FROM raw_supplies s
WHERE s.sku IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.sku = s.sku)
GROUP BY s.sku
"""

PREVIEW_PRODUCTS_SQL = """
SELECT sku, name, type, price, description FROM raw_products
ORDER BY sku NULLS FIRST, price NULLS FIRST, name NULLS FIRST,
         type NULLS FIRST, description NULLS FIRST
LIMIT 5
"""

ORDER_EVENT_TIMES_SQL = """
SELECT timestamp, make_timestamp(timestamp * 1000) AS event_time
FROM raw_order_messages
"""

ORDER_PAYLOAD_TEXT_SQL = """
SELECT timestamp, decode(message) AS payload FROM raw_order_messages
"""

RAW_LAYER_SHAPE_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS n_rows, 2::BIGINT AS n_columns FROM raw_customers
UNION ALL SELECT 'raw_products', count(*), 5 FROM raw_products
UNION ALL SELECT 'raw_stores', count(*), 4 FROM raw_stores
UNION ALL SELECT 'raw_supplies', count(*), 5 FROM raw_supplies
UNION ALL SELECT 'raw_item_messages', count(*), 2 FROM raw_item_messages
UNION ALL SELECT 'raw_order_messages', count(*), 2 FROM raw_order_messages
"""


def _profile_sql(table: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) - count({c}) AS n_nulls, count(DISTINCT {c}) AS n_distinct FROM {table}"
        for c in columns
    )


# Columns of each raw table, in order.
RAW_COLUMNS = {
    "raw_customers": ("string_field_0", "string_field_1"),
    "raw_products": ("sku", "name", "type", "price", "description"),
    "raw_stores": ("id", "name", "opened_at", "tax_rate"),
    "raw_supplies": ("id", "name", "cost", "perishable", "sku"),
    "raw_item_messages": ("message", "timestamp"),
    "raw_order_messages": ("message", "timestamp"),
}

PROFILE_RAW_COLUMNS_SQL = "\nUNION ALL ".join(_profile_sql(t, c) for t, c in RAW_COLUMNS.items())


def _check_sql(model: str, column: str, check: str) -> str:
    if check == UNIQUE:
        failures = (
            f"(SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1))"
        )
    else:
        failures = f"(SELECT count(*) FROM {model} WHERE {column} IS NULL)"
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name, "
        f"{failures} AS failures, {failures} = 0 AS passed"
    )


CHECK_REPORT_RAW_LAYER_SQL = "\nUNION ALL ".join(
    _check_sql(c.model, c.column, c.check) for c in RAW_LAYER_CHECKS
)
