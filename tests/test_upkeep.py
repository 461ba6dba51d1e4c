"""Merges by day, duplicate customers, landing and old table versions."""

import datetime
import os
from collections import defaultdict

import pytest
from helpers import bag
from larder.lake import Lake
from larder.plans import nightly, people
from larder.plans.dashboards import latest_orders
from larder.plans.models import store
from larder.plans.staging import stage_orders
from larder.sources import csv as landing
from larder.sources.raw import read_raw
from larder.sources.tables import remove_old_versions


def by_day(rows):
    days = defaultdict(dict)
    for row in rows:
        days[row.ordered_at.date() if row.ordered_at else None][row.id] = tuple(row)
    return days


def test_nightly_merge_rewrites_only_changed_days(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    staged = stage_orders(read_raw(spark, folder, "raw_order_messages"))
    newest = max(r.pubsub_event_timestamp.date() for r in staged.select("pubsub_event_timestamp").collect())
    latest = lambda rows: nightly.latest_by_key(rows, "id", nightly.PUBLISHED, nightly.COLUMNS).collect()
    before = by_day(latest(staged.where(f"date(pubsub_event_timestamp) < date'{newest}'")))
    after = by_day(latest(staged))
    expected = []
    for day in before.keys() | after.keys():
        old, new = before[day], after[day]
        counts = (len(new.keys() - old), len(old.keys() - new), sum(old[i] != new[i] for i in old.keys() & new))
        if any(counts):
            expected.append((day, *counts))
    spark.sql(f"DROP TABLE IF EXISTS {nightly.ORDERS_BY_DAY}")
    found = nightly.nightly_order_merge(spark, folder, Lake(scratch))
    assert bag(found.collect()) == bag(expected) and expected
    table = spark.table(nightly.ORDERS_BY_DAY)
    assert bag(table.drop("day").collect()) == bag(latest_orders(spark, folder).select(*nightly.COLUMNS).collect())
    # Days without a change still read the files they had.
    versions = defaultdict(set)
    for row in table.selectExpr("day", "_metadata.file_path as path").distinct().collect():
        versions[row.path.split("/v-")[1].split("/")[0]].add(row.day)
    changed = {str(row[0]) if row[0] else nightly.NO_DAY for row in expected}
    assert len(versions) == 2 and changed in versions.values()
    assert nightly.nightly_order_merge(spark, folder, Lake(scratch)).count() == 0


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_duplicate_customers(spark, scratch):
    # Names made up for the test.
    names = ["Ana Ruiz", " ana  ruiz ", "Ana Ruis", "Anna Ruiz", "Hanna Ruiz", "Bob", "Bo", "B", "X", None, "", "  ", "Žofie", "Žofia", "aab", "ab", "ba", "Ruiz Ana", "Ana Ru"]
    rows = [(f"c{i:02d}", name) for i, name in enumerate(names)] + [("c05", "Bob"), ("c17", "Zed"), ("c18", "Zedd"), (None, "Bob")]
    clean = [(i, " ".join(filter(None, (n or "").lower().split(" ")))) for i, n in rows if i]
    group = {i: i for i, _ in clean}
    for _ in rows:
        for i, a in clean:
            for j, b in clean:
                if a and b and within_one_edit(a, b):
                    group[i] = group[j] = min(group[i], group[j])
    sizes = [*group.values()]
    found = people.group_customers(spark.createDataFrame(rows, "customer_id string, customer_name string"), Lake(scratch))
    assert bag(found.collect()) == bag((i, g, sizes.count(g)) for i, g in group.items())


def test_failed_landing_keeps_the_old_snapshot(spark, scratch, monkeypatch):
    for name, rows in (("old", [("1", "a")]), ("new", [("2", "b"), ("3", "c")])):
        landing.write_csv(spark.createDataFrame(rows, "id string, name string"), f"{scratch}/{name}.csv")
    dest = f"{scratch}/raw/batch/raw_customers.csv"
    assert landing.land_snapshot(spark, f"{scratch}/old.csv", dest) == 1
    whole = landing.move

    def fail(spark, source, target):
        if "_landing" in source:
            raise OSError("storage is gone")
        whole(spark, source, target)

    monkeypatch.setattr(landing, "move", fail)
    with pytest.raises(OSError, match="storage is gone"):
        landing.land_snapshot(spark, f"{scratch}/new.csv", dest)
    assert [r.id for r in landing.scan_csv_strings(spark, dest).collect()] == ["1"]
    monkeypatch.undo()
    assert landing.land_snapshot(spark, f"{scratch}/new.csv", dest) == 2
    assert {r.id for r in landing.scan_csv_strings(spark, dest).collect()} == {"2", "3"}


def test_old_versions_are_removed_when_unused(spark, scratch):
    for n in (1, 2, 3):
        store(spark.range(n), "staging", "versions_test", Lake(scratch))
    assert remove_old_versions(spark, datetime.timedelta(hours=1)).where("table_name = 'staging.versions_test'").count() == 0
    removed = remove_old_versions(spark, datetime.timedelta(0)).where("table_name = 'staging.versions_test'").collect()
    assert len(removed) == 2 and all(r.n_bytes > 0 and not os.path.exists(r.path) for r in removed)
    assert spark.table("staging.versions_test").count() == 3
