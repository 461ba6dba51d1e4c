"""Live tables against plain Python over the same messages."""

import datetime
import json
import os

import pytest
from helpers import bag
from larder.plans.staging import stage_items, stage_orders
from larder.sources.raw import read_raw
from larder.streaming import live
from larder.streaming.jobs import ingest_micro_batches

HOUR = datetime.timedelta(hours=1)


def write_files(spark, rows, dest, n):
    rows.repartition(n).write.mode("append").parquet(dest)


@pytest.fixture(scope="module")
def streams(spark, data_root, tmp_path_factory):
    """Both message tables as files in no order, and their staged rows."""
    root = str(tmp_path_factory.mktemp("streams"))
    folder = os.path.join(data_root, "odd")
    found = [root]
    for name, stage in (("raw_item_messages", stage_items), ("raw_order_messages", stage_orders)):
        raw = read_raw(spark, folder, name)
        write_files(spark, raw, f"{root}/{name}", 3)
        found.append(stage(raw).collect())
    return found


def run(spark, job, name, root, scratch, tables, **more):
    """The live table after reading the streams one file at a time, with a restart."""
    table = f"live.{name}"
    spark.sql(f"DROP VIEW IF EXISTS {table}")
    for part in ("changes", "orders"):
        spark.sql(f"DROP TABLE IF EXISTS {table}_{part}")
    for _ in range(2):
        inputs = [ingest_micro_batches(spark, f"{root}/{t}", 1) for t in tables]
        job(*inputs, table, f"{scratch}/checkpoint", f"{scratch}/table", **more)
    return spark.table(table).collect()


BOTH = ("raw_item_messages", "raw_order_messages")


def text_rank(value):
    return (value is not None, (value or "").encode())


def first(messages, field):
    """The earliest message; of several, the one with the greatest value."""
    at = min(m.pubsub_event_timestamp for m in messages)
    return at, max((m[field] for m in messages if m.pubsub_event_timestamp == at), key=text_rank)


def grouped(rows, *keys):
    groups = {}
    for row in rows:
        if all(row[k] is not None for k in keys):
            groups.setdefault(tuple(row[k] for k in keys), []).append(row)
    return groups


def test_items_match_orders_whichever_comes_first(spark, streams, scratch):
    root, items, orders = streams
    placed = {key: first(rows, "store_id") for (key,), rows in grouped(orders, "id").items()}
    expected = []
    for (item_id, order_id), rows in grouped(items, "id", "order_id").items():
        if order_id in placed:
            (sold_at, sku), (placed_at, store_id) = first(rows, "sku"), placed[order_id]
            expected.append((item_id, order_id, sku, store_id, max(sold_at, placed_at)))
    assert len(expected) > 100
    assert bag(run(spark, live.match_items_to_orders, "matches", root, scratch, BOTH)) == bag(expected)


def test_hourly_sales_follow_corrections(spark, streams, scratch):
    root, _, orders = streams
    hours = {}
    for rows in grouped(orders, "id").values():
        numbers = lambda r: tuple((v is not None, v or 0) for v in (r.subtotal, r.tax_paid, r.order_total))
        placed = lambda r: (r.ordered_at is not None, r.ordered_at or datetime.datetime.min)
        last = max(
            rows,
            key=lambda r: (r.pubsub_event_timestamp, text_rank(r.customer_id), text_rank(r.store_id), placed(r), numbers(r)),
        )
        if last.ordered_at is not None:
            hour = last.ordered_at.replace(minute=0, second=0, microsecond=0)
            late = min(r.pubsub_event_timestamp for r in rows) > hour + 2 * HOUR
            hours.setdefault((hour, last.store_id), []).append((last.order_total, late))
    expected = []
    for key, sales in hours.items():
        totals = [t for t, _ in sales if t is not None]
        expected.append((*key, len(sales), sum(totals) if totals else None, sum(late for _, late in sales)))
    assert any(row[4] for row in expected)
    assert bag(run(spark, live.hourly_store_sales, "hourly", root, scratch, BOTH[1:])) == bag(expected)


def test_overdue_orders_are_reported_once(spark, streams, scratch):
    root, items, orders = streams
    clock = max(r.pubsub_event_timestamp for r in items + orders)
    arrived = {key: first(rows, "sku")[0] for (key,), rows in grouped(items, "order_id").items()}
    expected = []
    for (order_id,), rows in grouped(orders, "id").items():
        published = first(rows, "store_id")[0]
        due = published + HOUR
        if due < clock and not (order_id in arrived and arrived[order_id] <= due):
            expected.append((order_id, published, due))
    assert expected
    assert bag(run(spark, live.overdue_orders, "overdue", root, scratch, BOTH)) == bag(expected)


def messages(spark, rows):
    """Envelopes made up for the test, from (payload, minutes after midnight)."""
    start = 1_700_006_400_000
    return spark.createDataFrame(
        [(bytearray(json.dumps(payload).encode()), start + minutes * 60_000) for payload, minutes in rows],
        "message binary, timestamp bigint",
    )


def test_reports_wait_for_the_clock_and_are_withdrawn(spark, scratch):
    table = "live.overdue_steps"
    spark.sql(f"DROP TABLE IF EXISTS {table}_changes")
    steps = [
        ([({"id": "a"}, 0), ({"id": "b"}, 30)], [], []),
        ([], [({"order_id": "other"}, 60)], []),  # a's hour ends, and may still hold a message
        ([], [({"sku": "no order"}, 61)], ["a"]),
        ([], [({"order_id": "b"}, 91)], ["a", "b"]),  # too late for b, and after its hour
        ([({"id": "a"}, 5)], [({"order_id": "b"}, 80)], ["a"]),  # an item of b was in time after all
        ([], [({"order_id": "a"}, 10)], []),
    ]
    for folder in ("items", "orders"):
        messages(spark, []).write.parquet(f"{scratch}/{folder}")
    for orders, items, expected in steps:
        for folder, rows in (("items", items), ("orders", orders)):
            if rows:
                write_files(spark, messages(spark, rows), f"{scratch}/{folder}", 1)
        inputs = [ingest_micro_batches(spark, f"{scratch}/{folder}") for folder in ("items", "orders")]
        live.overdue_orders(*inputs, table, f"{scratch}/checkpoint", f"{scratch}/table")
        assert sorted(r.order_id for r in spark.table(table).collect()) == expected


def test_unlimited_matches_keep_no_messages_in_state(spark, scratch):
    table = "live.matches_any_time"
    spark.sql(f"DROP TABLE IF EXISTS {table}_changes")
    steps = [("orders", {"id": "a", "store_id": "s"}, 0), ("items", {"id": "1", "order_id": "a", "sku": "x"}, 90_000)]
    for folder in ("items", "orders"):
        messages(spark, []).write.parquet(f"{scratch}/{folder}")
    for n_matches, (folder, payload, minutes) in enumerate(steps):
        write_files(spark, messages(spark, [(payload, minutes)]), f"{scratch}/{folder}", 1)
        inputs = [ingest_micro_batches(spark, f"{scratch}/{name}") for name in ("items", "orders")]
        query = live.match_items_to_orders(*inputs, table, f"{scratch}/checkpoint", f"{scratch}/table")
        assert not query.lastProgress["stateOperators"]
        assert spark.table(table).count() == n_matches


def test_limited_matches_free_their_state(spark, scratch):
    table = "live.matches_within"
    spark.sql(f"DROP TABLE IF EXISTS {table}_changes")
    kept = []
    for step in range(4):
        rows = [({"id": f"{step}-{i}", "order_id": f"{step}-{i}", "sku": "s"}, 600 * step + i % 30) for i in range(50)]
        for folder in ("items", "orders"):
            write_files(spark, messages(spark, rows), f"{scratch}/{folder}", 1)
        inputs = [ingest_micro_batches(spark, f"{scratch}/{folder}") for folder in ("items", "orders")]
        query = live.match_items_to_orders(*inputs, table, f"{scratch}/checkpoint", f"{scratch}/table", within="2 hours")
        kept.append(sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]))
    assert spark.table(table).count() == 200
    assert max(kept) <= 2 * kept[0]


def test_live_jobs_on_empty_streams(spark, scratch):
    for folder in BOTH:
        messages(spark, []).write.parquet(f"{scratch}/{folder}")
    for name, job, tables in (
        ("matches", live.match_items_to_orders, BOTH),
        ("hourly", live.hourly_store_sales, BOTH[1:]),
        ("overdue", live.overdue_orders, BOTH),
    ):
        assert run(spark, job, f"empty_{name}", scratch, f"{scratch}/{name}", tables) == []
