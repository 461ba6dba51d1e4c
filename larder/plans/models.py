"""Jobs that build stored tables from the raw layer: staged models, merged
entities and quarantines, plus the model build of the whole project.

Tables are external Parquet tables in the lake (``Lake.from_session`` unless
a lake is given); each rebuild writes a new version and repoints the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.lake import Lake
from larder.operators.merge import collapse_names
from larder.operators.quarantine import classify_items, classify_orders, quarantined, usable
from larder.plans.staging import (
    FIRST_MODEL,
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    SECOND_MODEL,
    STAGED_CUSTOMERS,
    STAGED_ITEMS,
    STAGED_ORDERS,
    first_model,
    merged_columns,
    stage_customers,
    stage_items,
    stage_orders,
)
from larder.sources.raw import read_messages, read_raw
from larder.sources.tables import materialize_table, materialize_view, remove_own_folder
from larder.streaming.jobs import merge_into_table

STAGING_DB = "staging"
QUARANTINE_DB = "quarantine"
MERGED_CUSTOMERS = "customers"
MERGED_ITEMS = "items"
MERGED_ORDERS = "orders"
MERGED_DB = "merged"


def _name(db: str, table: str) -> str:
    return f"{db}.{table}"


def store(df: DataFrame, db: str, table: str, lake: Lake | None = None) -> DataFrame:
    """Store ``df`` as ``db.table`` in the lake, replacing it in full."""
    lake = lake or Lake.from_session(df.sparkSession)
    name = _name(db, table)
    return materialize_table(df, name, lake.table_location(name))


def build_staged_items(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Decode every archived item envelope and store the staged items table."""
    return store(stage_items(read_messages(spark, folder, "raw_item_messages")), STAGING_DB, STAGED_ITEMS, lake)


def build_staged_orders(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Decode every archived order envelope and store the staged orders table."""
    return store(stage_orders(read_messages(spark, folder, "raw_order_messages")), STAGING_DB, STAGED_ORDERS, lake)


def build_staged_customers(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Rename the positional customer columns and store the staged table."""
    return store(stage_customers(read_raw(spark, folder, "raw_customers")), STAGING_DB, STAGED_CUSTOMERS, lake)


def merge_staged_customers(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """One row per customer id from all appended snapshots, with the number of
    different names seen; stored as the merged customers table."""
    merged = collapse_names(stage_customers(read_raw(spark, folder, "raw_customers")), "customer_id", "customer_name")
    return store(merged, MERGED_DB, MERGED_CUSTOMERS, lake)


def _merge(spark: SparkSession, rows: DataFrame, table: str, columns: tuple, lake: Lake | None) -> DataFrame:
    """Upsert staged rows into ``merged.<table>`` by id, latest message winning."""
    lake = lake or Lake.from_session(spark)
    name = _name(MERGED_DB, table)
    return merge_into_table(
        spark, rows, name, "id", "pubsub_event_timestamp", merged_columns(columns), lake.table_location(name)
    )


def merge_staged_items(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Upsert decoded item messages into the merged items table by item id;
    the latest message for an id wins."""
    rows = stage_items(read_messages(spark, folder, "raw_item_messages"))
    return _merge(spark, rows, MERGED_ITEMS, ITEM_COLUMNS, lake)


def merge_staged_orders(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Upsert decoded order messages into the merged orders table by order id;
    the latest message for an id wins."""
    rows = stage_orders(read_messages(spark, folder, "raw_order_messages"))
    return _merge(spark, rows, MERGED_ORDERS, ORDER_COLUMNS, lake)


def split_quarantine(
    classified: DataFrame, columns: tuple, staged_table: str, quarantine_table: str, lake: Lake | None = None
) -> DataFrame:
    """Store classified envelopes: rows with a reason in the quarantine table,
    the others in the staged table. Returns the quarantined rows.

    The payloads are decoded once: the classified rows are written to a work
    folder of this run, both tables are built from it, and the folder is
    removed. (Filtering the classification directly would make Spark push
    the filter into the decoding and repeat it.)
    """
    spark = classified.sparkSession
    lake = lake or Lake.from_session(spark)
    work = lake.work(quarantine_table)
    classified.write.parquet(work)
    try:
        rows = spark.read.parquet(work)
        store(usable(rows, columns), STAGING_DB, staged_table, lake)
        return store(quarantined(rows), QUARANTINE_DB, quarantine_table, lake)
    finally:
        remove_own_folder(spark, work)


def quarantine_item_messages(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store item envelopes that cannot be staged, with a reason, in the
    quarantine table and the others in the staged items table; returns the
    quarantined rows."""
    classified = classify_items(read_messages(spark, folder, "raw_item_messages"))
    return split_quarantine(classified, ITEM_COLUMNS, STAGED_ITEMS, "items", lake)


def quarantine_order_messages(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store order envelopes that cannot be staged cleanly, with a reason, in
    the quarantine table and the others in the staged orders table; returns
    the quarantined rows."""
    classified = classify_orders(read_messages(spark, folder, "raw_order_messages"))
    return split_quarantine(classified, ORDER_COLUMNS, STAGED_ORDERS, "orders", lake)


_BUILD_REPORT = StructType(
    [
        StructField("model", StringType()),
        StructField("materialized", StringType()),
        StructField("n_rows", LongType()),
    ]
)


def build_all_models(
    spark: SparkSession,
    lake: Lake | None = None,
    raw_customers: str = "raw_batch.customers",
    raw_items: str = "raw_streaming.items",
) -> DataFrame:
    """Build the project's four models one at a time, in dependency order,
    and report how each is stored and how many rows it holds.

    The staged customers and items are tables over the raw tables; the first
    starter model is a table of constant rows and the second a view over it.
    """
    lake = lake or Lake.from_session(spark)
    built = []
    for db, model, build in (
        (STAGING_DB, STAGED_CUSTOMERS, lambda: stage_customers(spark.table(raw_customers))),
        (STAGING_DB, STAGED_ITEMS, lambda: stage_items(spark.table(raw_items))),
        (STAGING_DB, FIRST_MODEL, lambda: first_model(spark)),
    ):
        table = store(build(), db, model, lake)
        built.append((model, "table", table.count()))
    first = _name(STAGING_DB, FIRST_MODEL)
    view = materialize_view(spark, f"SELECT * FROM {first} WHERE id = 1", _name(STAGING_DB, SECOND_MODEL))
    built.append((SECOND_MODEL, "view", view.count()))
    return spark.createDataFrame(built, _BUILD_REPORT)
