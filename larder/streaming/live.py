"""Live tables over the order and item streams: matches, hourly sales, overdue orders.

Messages arrive in any order, repeated and corrected, so a result may have to be
changed after it was given out. Each job therefore turns its streams into changes
that can be added up or reduced in parts; the table that readers see is a view over
them (see ``reduce_stream``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.plans.staging import ORDER_COLUMNS, merged_columns, stage_items, stage_orders
from larder.sources.tables import append_once, materialize_view, prepare_for_streams
from larder.streaming.jobs import AVAILABLE_NOW, reduce_stream, run_batches

# Matches ---------------------------------------------------------------------------


def sold_and_placed(items: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages of two streams of envelopes that can match: items with an id and
    an order, and orders with an id."""
    sold = stage_items(items).select(
        F.col("id").alias("item_id"), "order_id", "sku", F.col("pubsub_event_timestamp").alias("item_at")
    )
    placed = stage_orders(orders).select(
        F.col("id").alias("placed_id"), "store_id", F.col("pubsub_event_timestamp").alias("order_at")
    )
    return sold.where("item_id is not null and order_id is not null"), placed.where("placed_id is not null")


def messages_of_both(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item and order messages below each other, with the columns of
    ``matched_messages``. Order messages have no ``item_id``."""
    sold, placed = sold_and_placed(items, orders)
    return sold.unionByName(placed.withColumnRenamed("placed_id", "order_id"), allowMissingColumns=True)


def matched_messages(items: DataFrame, orders: DataFrame, within: str) -> DataFrame:
    """Every item message with every order message of its order that was published at
    most ``within`` (such as ``"2 hours"``) before or after, exact repeats once.

    Older messages leave the state as newer ones arrive; messages later than that are
    left out.
    """
    sold, placed = sold_and_placed(items, orders)
    sold = sold.withWatermark("item_at", within).dropDuplicates(sold.columns)
    placed = placed.withWatermark("order_at", within).dropDuplicates(placed.columns)
    limit = F.expr(f"interval {within}")
    near = F.col("item_at").between(F.col("order_at") - limit, F.col("order_at") + limit)
    return sold.join(placed, (F.col("order_id") == F.col("placed_id")) & near).drop("placed_id")


# The earliest message, and of several the one with the greatest value.
_FIRST = "max(struct(-unix_millis({at}) as age, {value}))"


def first_messages(matches: DataFrame) -> DataFrame:
    """One row per item and order: what their earliest messages say. Messages of orders
    alone give one row per order."""
    first = matches.groupBy("item_id", "order_id").agg(
        F.expr(_FIRST.format(at="item_at", value="sku")).alias("item"),
        F.expr(_FIRST.format(at="order_at", value="store_id")).alias("placed"),
    )
    return first.select(
        "item_id", "order_id", "item.sku", F.expr("timestamp_millis(-item.age)").alias("item_at"),
        "placed.store_id", F.expr("timestamp_millis(-placed.age)").alias("order_at"),
    )


def matches_sql(source: str, joined: bool) -> str:
    """The matches as a query over ``matched_messages``, or with ``joined`` over
    ``messages_of_both``."""
    item, placed = _FIRST.format(at="item_at", value="sku"), _FIRST.format(at="order_at", value="store_id")
    if joined:
        matches = (
            f"(SELECT item_id, order_id, {item} AS item FROM {source} WHERE item_id IS NOT NULL GROUP BY item_id, order_id) "
            f"JOIN (SELECT order_id, {placed} AS placed FROM {source} WHERE item_id IS NULL GROUP BY order_id) USING (order_id)"
        )
    else:
        matches = f"(SELECT item_id, order_id, {item} AS item, {placed} AS placed FROM {source} GROUP BY item_id, order_id)"
    return (
        "SELECT item_id, order_id, item.sku, placed.store_id, "
        f"timestamp_millis(greatest(-item.age, -placed.age)) AS matched_at FROM {matches}"
    )


def match_items_to_orders(
    items: DataFrame,
    orders: DataFrame,
    table: str,
    checkpoint: str,
    location: str,
    trigger: str = AVAILABLE_NOW,
    within: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` up to date: ``item_id, order_id, sku, store_id, matched_at``,
    one row per item and order once a message of each has arrived.

    ``sku`` and ``store_id`` are those of the earliest messages, and ``matched_at`` is
    the time by which both were published. Items and orders match however far apart
    they are published; see ``matched_messages`` for ``within``, which limits that.
    """
    rows = matched_messages(items, orders, within) if within else messages_of_both(items, orders)
    view = matches_sql(f"{table}_changes", joined=not within)
    return reduce_stream(rows, table, first_messages, view, checkpoint, location, trigger)


# Hourly sales ------------------------------------------------------------------------

_PUBLISHED = "pubsub_event_timestamp"
_VERSION = [_PUBLISHED, *(c for c in merged_columns(ORDER_COLUMNS) if c not in ("id", _PUBLISHED))]
_SUMS = ("orders", "total", "totals", "late_orders")


def order_states(orders: DataFrame) -> DataFrame:
    """One row per order id: its latest ``version`` and when its first message was
    published. Rows that are such states already are merged."""
    if "version" not in orders.columns:
        orders = orders.select("id", F.struct(*_VERSION).alias("version"), F.col(_PUBLISHED).alias("first_at"))
    kept = orders.where("id is not null").groupBy("id")
    return kept.agg(F.max("version").alias("version"), F.min("first_at").alias("first_at"))


def sales_of(states: DataFrame, sign: int) -> DataFrame:
    """What each order adds to the sums of its hour and store, or takes away."""
    hour = F.date_trunc("hour", "version.ordered_at")
    total = F.col("version.order_total")
    late = F.col("first_at") > hour + F.expr("interval 2 hours")
    values = (F.lit(1), F.coalesce(total, F.lit(0)), total.isNotNull(), late)
    return states.where("version.ordered_at is not null").select(
        hour.alias("hour_start"),
        F.col("version.store_id").alias("store_id"),
        *[(sign * v.cast("long")).alias(c) for v, c in zip(values, _SUMS)],
    )


def sales_changes(former: DataFrame, fresh: DataFrame) -> DataFrame:
    """How new order states change the hourly sums, given the states before."""
    held = order_states(former.join(fresh.select("id"), "id", "left_semi"))
    changes = sales_of(held, -1).union(sales_of(order_states(held.unionByName(fresh)), 1))
    summed = changes.groupBy("hour_start", "store_id").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return summed.where(" or ".join(f"{c} <> 0" for c in _SUMS))


def hourly_store_sales(
    orders: DataFrame, table: str, checkpoint: str, location: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep ``table`` up to date: ``hour_start, store_id, orders, order_total,
    late_orders`` for each hour (UTC) and store with orders.

    Each order counts once, by its latest message; a correction moves it to its new
    hour, store and total. An order is late if its first message was published more
    than an hour after the end of its hour.

    A micro-batch looks up what is stored of its own orders in ``<table>_orders``, and
    appends what it changes in the hourly sums to ``<table>_changes``. Both loads are
    named after the micro-batch, and the changes come first: a replay after a stop
    between the two finds the orders as they were.
    """
    spark = orders.sparkSession
    staged = stage_orders(orders)
    states, changes = f"{table}_orders", f"{table}_changes"
    empty = order_states(spark.createDataFrame([], staged.schema))
    prepare_for_streams(spark, states, empty.schema, f"{location}/orders")
    prepare_for_streams(spark, changes, sales_changes(empty, empty).schema, f"{location}/changes")
    view = (
        "SELECT hour_start, store_id, sum(orders) AS orders, if(sum(totals) > 0, sum(total), NULL) AS order_total, "
        f"sum(late_orders) AS late_orders FROM {changes} GROUP BY hour_start, store_id HAVING sum(orders) > 0"
    )
    materialize_view(spark, view, table)

    def update(batch: DataFrame, load: str) -> None:
        fresh = order_states(batch).persist()
        append_once(sales_changes(batch.sparkSession.table(states), fresh), changes, load)
        append_once(fresh, states, load)
        fresh.unpersist()
        for name in (states, changes):
            spark.catalog.refreshTable(name)

    return run_batches(staged, update, checkpoint, trigger)


# Overdue orders ------------------------------------------------------------------------


def earliest_times(times: DataFrame) -> DataFrame:
    """``order_id, order_at, item_at, clock``: the first order and item message of each
    order, and in a row without an order id the latest message of all."""
    return times.groupBy("order_id").agg(
        F.min("order_at").alias("order_at"), F.min("item_at").alias("item_at"), F.max("clock").alias("clock")
    )


def order_times(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Publish times of two streams of envelopes, by order. Messages without an order
    id still move the clock."""
    none, at = F.lit(None).cast("timestamp"), F.col(_PUBLISHED)
    placed = stage_orders(orders).select(F.col("id").alias("order_id"), at.alias("order_at"), none.alias("item_at"), at.alias("clock"))
    return placed.union(stage_items(items).select("order_id", none, at, at))


def overdue_orders(
    items: DataFrame,
    orders: DataFrame,
    table: str,
    checkpoint: str,
    location: str,
    trigger: str = AVAILABLE_NOW,
    wait: str = "1 hour",
) -> StreamingQuery:
    """Keep ``table`` up to date: ``order_id, published_at, due_at`` of orders none of
    whose items was published within ``wait`` of the order's first message.

    An order is reported once some message of either stream was published after
    ``due_at``. A report that a message read later disproves is withdrawn.
    """
    changes = f"{table}_changes"
    view = (
        f"SELECT order_id, order_at AS published_at, order_at + interval {wait} AS due_at FROM "
        f"(SELECT order_id, min(order_at) AS order_at, min(item_at) AS item_at FROM {changes} "
        "WHERE order_id IS NOT NULL GROUP BY order_id) "
        f"WHERE (item_at IS NULL OR item_at > order_at + interval {wait}) "
        f"AND order_at + interval {wait} < (SELECT max(clock) FROM {changes})"
    )
    return reduce_stream(order_times(items, orders), table, earliest_times, view, checkpoint, location, trigger)
