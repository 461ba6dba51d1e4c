"""Streaming jobs: bounded micro-batches, restarts, and equality with the
batch results."""

import os

from helpers import bag
from larder.lake import Lake
from larder.operators.merge import latest_by_key
from larder.plans import flows
from larder.plans.models import store
from larder.plans.raw_layer import load_avro_append
from larder.plans.staging import stage_items, stage_orders
from larder.sources.avro import scan_avro_glob, write_avro
from larder.sources.raw import read_raw
from larder.sources.tables import append_once, prepare_for_streams
from larder.streaming.jobs import append_stream_to_table, ingest_micro_batches, merge_stream


def envelope_files(spark, data_root, dest, n=3):
    src = read_raw(spark, os.path.join(data_root, "odd"), "raw_item_messages")
    src.repartition(n).write.parquet(dest)
    return src


def test_three_files_three_batches_then_nothing(spark, data_root, scratch):
    src = envelope_files(spark, data_root, f"{scratch}/in")
    lake = Lake(scratch)
    q = append_stream_to_table(ingest_micro_batches(spark, f"{scratch}/in", 1), "raw_streaming.ingest_test", lake.checkpoint("i"), f"{scratch}/t")
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3
    q = append_stream_to_table(ingest_micro_batches(spark, f"{scratch}/in", 1), "raw_streaming.ingest_test", lake.checkpoint("i"), f"{scratch}/t")
    assert sum(p["numInputRows"] for p in q.recentProgress) == 0
    assert bag(spark.table("raw_streaming.ingest_test").collect()) == bag(src.collect())


def test_archive_restart_and_stream_staging(spark, data_root, scratch):
    src = envelope_files(spark, data_root, f"{scratch}/in")
    lake = Lake(scratch)
    for _ in range(2):
        flows.archive_messages(spark, "items", f"{scratch}/in", lake, max_files=1)
    assert bag(scan_avro_glob(spark, lake.archive("items")).collect()) == bag(src.collect())
    spark.sql("DROP TABLE IF EXISTS staging.base_raw_streaming__items")
    for _ in range(2):
        flows.stage_message_stream(spark, "items", f"{scratch}/in", lake, max_files=2)
    batch = stage_items(src)
    assert bag(spark.table("staging.base_raw_streaming__items").collect()) == bag(batch.collect())


def test_dedupe_and_merge_streams_equal_batch(spark, data_root, scratch):
    src = envelope_files(spark, data_root, f"{scratch}/in")
    lake = Lake(scratch)
    spark.sql("DROP TABLE IF EXISTS staging.base_raw_streaming__items")
    spark.sql("DROP TABLE IF EXISTS merged.items_live_changes")
    for _ in range(2):
        flows.dedupe_item_stream(spark, f"{scratch}/in", lake, max_files=1)
        flows.merge_message_stream(spark, "items", ingest_micro_batches(spark, f"{scratch}/in", 1), lake)
    batch = stage_items(src)
    assert bag(spark.table("staging.base_raw_streaming__items").collect()) == bag(batch.distinct().collect())
    cols = ["id", "order_id", "sku", "pubsub_event_timestamp"]
    want = latest_by_key(batch, "id", "pubsub_event_timestamp", cols)
    assert bag(spark.table("merged.items_live").collect()) == bag(want.collect())


def test_incremental_load_takes_each_file_once(spark, data_root, scratch):
    src = read_raw(spark, os.path.join(data_root, "odd"), "raw_item_messages")
    first, second = src.randomSplit([0.5, 0.5], seed=3)
    lake = Lake(scratch)
    spark.sql("DROP TABLE IF EXISTS raw_streaming.items")
    write_avro(first.repartition(2), lake.archive("items"), mode="append")
    flows.incremental_load_items(spark, lake)
    flows.incremental_load_items(spark, lake)
    assert spark.table("raw_streaming.items").count() == first.count()
    write_avro(second.repartition(2), lake.archive("items"), mode="append")
    flows.incremental_load_items(spark, lake)
    assert bag(spark.table("raw_streaming.items").collect()) == bag(src.collect())


def test_dedupe_stream_with_a_hot_group_of_copies(spark, scratch):
    # Made-up envelopes: one payload copied thousands of times, a few others,
    # and empty messages that decode to all-NULL rows.
    hot = [(bytearray(b"{'id': 'i1', 'order_id': 'o1', 'sku': 'S'}"), 7)] * 3000
    others = [(bytearray(b"{'id': 'i%d'}" % i), i) for i in range(5)]
    empty = [(bytearray(b""), 9)] * 10
    df = spark.createDataFrame(hot + others + empty, "message binary, timestamp bigint")
    df.repartition(3).write.parquet(f"{scratch}/in")
    spark.sql("DROP TABLE IF EXISTS staging.base_raw_streaming__items")
    flows.dedupe_item_stream(spark, f"{scratch}/in", Lake(scratch), max_files=1)
    got = spark.table("staging.base_raw_streaming__items")
    assert bag(got.collect()) == bag(stage_items(df).distinct().collect())
    assert got.count() == 1 + 5 + 1


def test_batch_loads_and_streams_share_a_table(spark, data_root, scratch):
    src = envelope_files(spark, data_root, f"{scratch}/in")
    n = src.count()
    lake = Lake(scratch)
    raw, staged = "raw_streaming.items", "staging.base_raw_streaming__items"
    for name in (raw, staged):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    write_avro(src, f"{scratch}/batch")
    write_avro(src, lake.archive("items"))

    assert load_avro_append(spark, f"{scratch}/batch", raw, lake.table_location(raw)) == n
    for _ in range(2):  # the second run finds nothing new
        flows.incremental_load_items(spark, lake)
        assert spark.table(raw).count() == 2 * n
    assert load_avro_append(spark, f"{scratch}/batch", raw) == n
    assert spark.table(raw).count() == 3 * n
    assert bag(spark.table(raw).distinct().collect()) == bag(src.distinct().collect())

    store(stage_items(src), "staging", "base_raw_streaming__items", lake)
    for _ in range(2):
        flows.stage_message_stream(spark, "items", f"{scratch}/in", lake, max_files=2)
        assert spark.table(staged).count() == 2 * n


def test_a_replayed_load_is_appended_once(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS staging.replayed")
    rows = spark.range(5)
    prepare_for_streams(spark, "staging.replayed", rows.schema, f"{scratch}/t")
    for load in ("a-0", "a-0", "b-0"):
        append_once(rows, "staging.replayed", load)
    assert spark.table("staging.replayed").count() == 10


def test_merged_stream_is_rewritten_on_schedule(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS merged.numbers_changes")
    for i in range(7):
        spark.range(10).selectExpr("id % 4 as id", f"id + {i} as at", "id as v").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long, at long, v long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    merge_stream(stream, lambda df: df, "merged.numbers", "id", "at", ["id", "at", "v"], f"{scratch}/state", f"{scratch}/t", rewrite_every=2)
    assert {tuple(r) for r in spark.table("merged.numbers").collect()} == {(0, 14, 8), (1, 15, 9), (2, 12, 6), (3, 13, 7)}
    assert spark.table("merged.numbers_changes").count() == 8  # a rewrite and one more batch
    assert len([f for f in os.listdir(f"{scratch}/t") if f.startswith("v-")]) == 2


def test_stream_dedupe_keeps_late_years_and_repeated_hours(spark, scratch):
    # Made-up times: past the year 2262, and in the hour that New York repeats in autumn.
    times = [10_000_000_000_000, 1_730_613_600_000, 1_730_610_000_000]
    rows = [(bytearray(b'{"id": "a"}'), t) for t in times * 2]
    df = spark.createDataFrame(rows, "message binary, timestamp bigint")
    df.write.parquet(f"{scratch}/in")
    spark.sql("DROP TABLE IF EXISTS staging.base_raw_streaming__items")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        flows.dedupe_item_stream(spark, f"{scratch}/in", Lake(scratch))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = spark.table("staging.base_raw_streaming__items").selectExpr("unix_millis(pubsub_event_timestamp)")
    assert sorted(r[0] for r in got.collect()) == sorted(times)


def test_orders_flow_equals_the_batch_merge(spark, data_root, scratch):
    src = read_raw(spark, os.path.join(data_root, "odd"), "raw_order_messages")
    src.repartition(3).write.parquet(f"{scratch}/in")
    lake = Lake(scratch)
    for name in ("raw_streaming.orders", "merged.orders_live_changes"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    for _ in range(2):
        merged = flows.order_messages_to_merged(spark, f"{scratch}/in", lake, max_files=1)
    want = latest_by_key(stage_orders(src), "id", "pubsub_event_timestamp", merged.columns)
    assert bag(merged.collect()) == bag(want.collect())
    assert bag(spark.table("raw_streaming.orders").collect()) == bag(src.collect())
