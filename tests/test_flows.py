"""End-to-end flows: reruns and restarts."""

import os

from helpers import bag
from larder.lake import Lake
from larder.plans import flows
from larder.plans.staging import stage_items
from larder.sources.raw import read_raw
from larder.sources.tables import drop_table_entry


def test_customers_flow_twice_doubles_the_rows(spark, scratch):
    drop_table_entry(spark, "raw_batch.customers")
    src = os.path.join(scratch, "customers.csv")
    with open(src, "w", encoding="utf-8", newline="") as f:
        # Made-up customers: an edge space, a quoted comma, a missing name.
        f.write('id,name\r\nc1, Ann\r\nc2,"Lee, Bo"\r\nc3,\r\n')
    lake = Lake(os.path.join(scratch, "lake"))
    once = flows.customers_snapshot_to_staged(spark, src, lake).collect()
    assert sorted(tuple(r) for r in once) == [("c1", " Ann"), ("c2", "Lee, Bo"), ("c3", None)]
    twice = flows.customers_snapshot_to_staged(spark, src, lake).collect()
    assert bag(twice) == bag(once + once)


def test_item_flow_with_archive_restart(spark, data_root, scratch):
    drop_table_entry(spark, "raw_streaming.items")
    src = read_raw(spark, os.path.join(data_root, "odd"), "raw_item_messages")
    src.repartition(3).write.parquet(os.path.join(scratch, "in"))
    lake = Lake(os.path.join(scratch, "lake"))
    flows.archive_messages(spark, "items", os.path.join(scratch, "in"), lake, max_files=1)
    staged = flows.item_messages_to_staged(spark, os.path.join(scratch, "in"), lake, max_files=1)
    assert bag(staged.collect()) == bag(stage_items(src).collect())
