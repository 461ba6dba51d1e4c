"""Plan shapes that matter on large inputs: pruned scans, pushed filters,
aggregation before shuffles, no Python in the decoding."""

import os
import re

from larder.operators.merge import latest_by_key
from larder.plans import reports
from larder.plans.dashboards import items_per_order
from larder.plans.staging import stage_items
from larder.sources.raw import read_raw


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_reads_two_columns_and_stays_in_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    p = plan(stage_items(read_raw(spark, folder, "raw_item_messages")))
    assert re.search(r"ReadSchema: struct<message:binary,timestamp:bigint>", p)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_filters_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    p = plan(reports.check_unique_product_skus(spark, folder))
    assert "PushedFilters: [IsNotNull(sku)]" in p
    assert "ReadSchema: struct<sku:string>" in p


def test_orphan_counts_are_partial_before_the_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.orphan_item_skus(spark, folder)
        p = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # partial aggregate of the item counts sits below the join, not above it
    assert "LeftAnti" not in p
    assert p.index("SortMergeJoin") < p.index("partial_count")


def test_latest_by_key_uses_no_window(spark):
    df = spark.createDataFrame([("a", 1, "x")], "id string, ts bigint, v string")
    p = plan(latest_by_key(df, "id", "ts", ["id", "ts", "v"]))
    assert "Window" not in p
    assert "partial_max" in p


def test_items_are_shuffled_once_to_count_them_per_order(spark):
    # Made-up items: a known, an unknown and a missing SKU, and one without an order.
    items = spark.createDataFrame([("o1", "A"), ("o1", "B"), ("o2", None), (None, "A")], "order_id string, sku string")
    counted = items_per_order(items, spark.createDataFrame([("A",), ("A",)], "sku string"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        assert plan(counted).count("Exchange hashpartitioning(order_id") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {tuple(r) for r in counted.collect()} == {("o1", 2, 1), ("o2", 1, 0)}


def test_upsert_reads_the_current_table_bucketed(spark, scratch):
    from larder.operators.merge import upsert_latest
    from larder.streaming.jobs import merge_into_table

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame([(str(i), i % 5, "x") for i in range(50)], "id string, ts bigint, v string")
        merge_into_table(spark, df, "merged.bucket_test", "id", "ts", ["id", "ts", "v"], f"{scratch}/t")
        merged = upsert_latest(spark.table("merged.bucket_test"), df, "id", "ts", ["id", "ts", "v"])
        p = plan(merged)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in p
    assert p.count("Exchange hashpartitioning") == 1
