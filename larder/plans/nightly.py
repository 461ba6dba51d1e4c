"""Orders kept by day, and the nightly merge that rewrites only the days it changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lake import Lake
from larder.operators.merge import latest_by_key, upsert_latest
from larder.plans.staging import ORDER_COLUMNS, merged_columns, stage_orders
from larder.sources.raw import read_messages
from larder.sources.tables import ensure_database, table_exists

ORDERS_BY_DAY = "merged.orders_by_day"
PUBLISHED = "pubsub_event_timestamp"
COLUMNS = merged_columns(ORDER_COLUMNS)

# The partition of orders without a time.
NO_DAY = "none"


def _with_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("day", F.coalesce(F.date_format("ordered_at", "yyyy-MM-dd"), F.lit(NO_DAY)))


def _point_days(spark: SparkSession, table: str, folder: str, days: list[str]) -> None:
    """Let the table read these days from ``folder``; readers see a day's old rows or
    its new ones."""
    held = {row.partition.removeprefix("day=") for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    place = lambda day: f"PARTITION (day = '{day}')"
    for day in held.intersection(days):
        spark.sql(f"ALTER TABLE {table} {place(day)} SET LOCATION '{folder}/day={day}'")
    if fresh := [f"{place(day)} LOCATION '{folder}/day={day}'" for day in days if day not in held]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(fresh)}")


def _write_days(orders: DataFrame, location: str) -> str:
    folder = f"{location}/v-{uuid.uuid4().hex}"
    # Small days share a task and busy ones are split.
    orders.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    return folder


def create_orders_by_day(orders: DataFrame, table: str, location: str) -> None:
    """Store merged orders as a table with one partition per order day."""
    spark = orders.sparkSession
    ensure_database(spark, table)
    dated = _with_day(orders.select(*COLUMNS))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dated.schema)
    folder = _write_days(dated, location)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (day) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def merge_orders_by_day(spark: SparkSession, incoming: DataFrame, table: str, location: str) -> DataFrame:
    """Merge staged order messages into the stored orders, the latest message of an id
    winning, and report ``order_day, added, removed, changed`` for each changed day.

    Only days that hold an incoming order, before or after, are read in full, and
    only those that change get new files. An order whose date was corrected is
    removed from one day and added to another. Merging the same messages again
    changes nothing.
    """
    fresh = _with_day(latest_by_key(incoming, "id", PUBLISHED, COLUMNS))
    stored = spark.table(table)
    held = stored.select("id", "day").join(fresh.select("id"), "id", "left_semi").select("day")
    touched = [r.day for r in held.union(fresh.select("day")).distinct().collect()]
    before = stored.where(F.col("day").isin(touched))
    folder = _write_days(_with_day(upsert_latest(before, fresh, "id", PUBLISHED, COLUMNS)), location)
    after = spark.read.schema(stored.schema).parquet(folder)

    version = F.struct(*COLUMNS)
    old, new = (side.select("day", "id", version.alias(name)) for side, name in ((before, "old"), (after, "new")))
    counts = (
        old.join(new, ["day", "id"], "full_outer")
        .groupBy("day")
        .agg(
            F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("new").isNull()).alias("removed"),
            F.count_if(F.col("old") != F.col("new")).alias("changed"),
            F.count("new").alias("left"),
        )
        .where("added + removed + changed > 0")
        .collect()
    )
    _point_days(spark, table, folder, [r.day for r in counts if r.left])
    for row in counts:
        if not row.left:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = '{row.day}')")
    report = spark.createDataFrame(
        [(None if r.day == NO_DAY else r.day, r.added, r.removed, r.changed) for r in counts],
        "order_day string, added long, removed long, changed long",
    )
    return report.withColumn("order_day", F.to_date("order_day"))


def nightly_order_merge(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Merge the order messages of the newest day on which any was published into
    the orders kept by day. The table is first built from the earlier messages when
    it is absent."""
    location = (lake or Lake.from_session(spark)).table_location(ORDERS_BY_DAY)
    envelopes = read_messages(spark, folder, "raw_order_messages")
    published = F.to_date(F.timestamp_millis("timestamp"))
    newest = F.lit(envelopes.agg(F.max(published)).first()[0])
    if not table_exists(spark, ORDERS_BY_DAY):
        earlier = stage_orders(envelopes.where(published < newest))
        create_orders_by_day(latest_by_key(earlier, "id", PUBLISHED, COLUMNS), ORDERS_BY_DAY, location)
    return merge_orders_by_day(spark, stage_orders(envelopes.where(published == newest)), ORDERS_BY_DAY, location)
