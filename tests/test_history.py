"""Histories, periods and subtotals against plain Python over the same messages."""

import datetime
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
from helpers import bag
from larder.lake import Lake
from larder.plans import activity, history, sales
from larder.plans.dashboards import latest_items, latest_orders
from larder.plans.staging import stage_items, stage_orders
from larder.sources.raw import read_raw

DAY = datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def messages(spark, folder):
    staged = (stage_items(read_raw(spark, folder, "raw_item_messages")), stage_orders(read_raw(spark, folder, "raw_order_messages")))
    return [rows.collect() for rows in staged]


@pytest.fixture(scope="module")
def latest(spark, folder):
    return latest_items(spark, folder).collect(), latest_orders(spark, folder).collect()


def rank(row):
    """Order of a row's values: missing ones least, text by bytes."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in row)


def versions(rows, columns):
    """(id, content, from, to) of every version."""
    moments = defaultdict(dict)
    for row in rows:
        if row.id is not None:
            own, at = tuple(row[c] for c in columns), row.pubsub_event_timestamp
            moments[row.id][at] = max(own, moments[row.id].get(at, own), key=rank)
    found = []
    for key, times in moments.items():
        runs = [next(run) for _, run in itertools.groupby(sorted(times.items()), key=lambda x: x[1])]
        ends = [at for at, _ in runs[1:]] + [None]
        found += [(key, content, at, end) for (at, content), end in zip(runs, ends)]
    return found


def test_item_versions(spark, folder, messages, scratch):
    found = history.item_version_history(spark, folder, Lake(scratch)).collect()
    expected = [(key, *content, start, end) for key, content, start, end in versions(messages[0], ("order_id", "sku"))]
    assert any(row[4] for row in expected)
    assert bag(found) == bag(expected)


def test_versions_of_one_busy_key_over_days(spark):
    start = datetime.datetime(2025, 1, 1, 22)
    rows = [("a", "xxyxx"[i // 4 % 5], start + i * datetime.timedelta(hours=3)) for i in range(60)]
    staged = spark.createDataFrame(rows, "id string, v string, t timestamp")
    found = sorted(tuple(r) for r in history.version_history(staged, "id", "t", ["v"]).collect())
    expected = []
    for value, run in itertools.groupby(rows, key=lambda r: r[1]):
        expected.append(["a", value, next(run)[2], None])
        if len(expected) > 1:
            expected[-2][3] = expected[-1][2]
    assert found == sorted(map(tuple, expected), key=lambda r: r[:3])


def test_versions_that_change_within_days_and_across_them(spark):
    draw = random.Random(5)
    start = datetime.datetime(2025, 1, 1)
    rows = [
        (f"k{draw.randrange(60)}", draw.choice(["x", "y", None]), start + draw.randrange(20) * datetime.timedelta(hours=6))
        for _ in range(900)
    ]
    staged = spark.createDataFrame(rows, "id string, v string, pubsub_event_timestamp timestamp")
    found = history.version_history(staged, "id", "pubsub_event_timestamp", ["v"])
    expected = [(key, *content, *times) for key, content, *times in versions(staged.collect(), ("v",))]
    assert bag(found.collect()) == bag(expected)
    # Rows are dealt out by key and then compared in place, not joined to themselves.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_versions_of_some_columns_ranked_by_others(spark):
    times = [datetime.datetime(2025, 1, day) for day in (1, 2, 3)]
    rows = [("a", 1, "x", times[0]), ("a", 2, "w", times[0]), ("a", 3, "w", times[1]), ("a", 1, "x", times[2])]
    staged = spark.createDataFrame(rows, "id string, n int, v string, t timestamp")
    found = history.version_history(staged, "id", "t", ["v"], ranked_by=["n", "v"]).collect()
    assert bag(found) == bag([("a", "w", times[0], times[2]), ("a", "x", times[2], None)])


def test_restated_sales(spark, folder, messages):
    items, orders = messages
    fields = ("customer_id", "store_id", "ordered_at", "subtotal", "tax_paid", "order_total")
    closes = {datetime.datetime.combine(r.ordered_at.date(), datetime.time()) + DAY for r in orders if r.ordered_at}

    def known(rows, moment):
        last = {}
        for row in rows:
            if row.id is not None and (moment is None or row.pubsub_event_timestamp < moment):
                names = ("order_id", "sku") if "sku" in row else fields
                version = (row.pubsub_event_timestamp, *(row[c] for c in names))
                last[row.id] = max(version, last.get(row.id, version), key=lambda v: (v[0], tuple(
                    (x is not None, x.encode() if isinstance(x, str) else x if x is not None else 0) for x in v[1:])))
        return last

    def sold(moment):
        days = {key: v[3].date() for key, v in known(orders, moment).items() if v[3]}
        return Counter((days[v[1]], v[2]) for v in known(items, moment).values() if v[1] in days)

    now, at_close = sold(None), Counter()
    # A few days suffice for the slow version.
    some = sorted(closes)[:: max(len(closes) // 12, 1)]
    for close in some:
        at_close.update({k: n for k, n in sold(close).items() if k[0] == (close - DAY).date()})
    days = {(close - DAY).date() for close in some}
    found = [r for r in history.restated_product_sales(spark, folder).collect() if r.order_day in days]
    keys = {k for k in (*now, *at_close) if k[0] in days}
    assert bag(found) == bag((*k, at_close[k], now[k]) for k in keys)
    assert any(r.items_at_close != r.items_now for r in history.restated_product_sales(spark, folder).collect())


def test_busy_periods(spark, folder, latest):
    placed = [(r.store_id, r.ordered_at, r.order_total) for r in latest[1] if r.store_id is not None and r.ordered_at]
    placed.sort(key=lambda r: r[:2])
    runs = []
    for store_id, at, total in placed:
        if not runs or runs[-1][0] != store_id or at - runs[-1][2] >= datetime.timedelta(minutes=30):
            runs.append([store_id, at, at, 0, None])
        runs[-1][2], runs[-1][3] = at, runs[-1][3] + 1
        if total is not None:
            runs[-1][4] = (runs[-1][4] or 0) + total
    assert bag(activity.store_busy_periods(spark, folder).collect()) == bag(runs)


def test_busy_periods_over_midnight_and_at_the_limit(spark):
    start = datetime.datetime(2025, 1, 1, 23)
    minutes = [0, 29, 58, 80, 110, 139, 139, 170]
    rows = [("s", start + datetime.timedelta(minutes=m), None if m == 170 else 5) for m in minutes]
    rows += [(None, start, 5), ("s", None, 5)]
    found = activity.busy_periods(spark.createDataFrame(rows, "store_id string, ordered_at timestamp, order_total long"))
    got = sorted(((r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60, r.orders, r.order_total) for r in found.collect())
    assert got == [(0, 80, 4, 20), (110, 139, 3, 15), (170, 170, 1, None)]


def test_active_customers(spark, folder, latest, scratch):
    served = defaultdict(set)
    for r in latest[1]:
        if r.customer_id is not None and r.store_id is not None and r.ordered_at:
            for store_id in (r.store_id, None):
                served[store_id, r.ordered_at.date()].add(r.customer_id)
    last = max(day for _, day in served)
    expected = defaultdict(set)
    for (store_id, day), customers in served.items():
        for i in range(30):
            if day + i * DAY <= last:
                expected[day + i * DAY, store_id] |= customers
    found = {(r.period_end, r.store_id): r.customers for r in activity.active_customers(spark, folder, Lake(scratch)).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - len(own)) <= 0.03 * len(own) for k, own in expected.items())
    # The stored sketches answer other periods too.
    sketches = spark.table("reporting.daily_customers")
    whole = {r.store_id: r.customers for r in activity.customers_between(sketches, last - 100 * DAY, last).collect()}
    exact = set().union(*(own for (s, day), own in served.items() if s is None and day >= last - 100 * DAY))
    assert whole[None] == pytest.approx(len(exact), rel=0.03)


def test_subtotals(spark, folder, latest):
    items, orders = latest
    types = defaultdict(set)
    for r in read_raw(spark, folder, "raw_products").collect():
        if r.type is not None:
            types[r.sku].add(r.type.lower())
    placed = {r.id: r for r in orders}
    expected = defaultdict(lambda: [0, set(), set()])
    for item in items:
        if order := placed.get(item.order_id):
            day = order.ordered_at.date() if order.ordered_at else None
            values = (day, order.store_id, min(types[item.sku], default=None) if item.sku in types else None)
            for taken in itertools.product((False, True), repeat=3):
                own = expected[(*(None if t else v for t, v in zip(taken, values)), *taken)]
                own[0] += 1
                own[1].add(order.id)
                own[2] |= {order.customer_id} - {None}
    found = sales.sales_subtotals(spark, folder).collect()
    assert bag(found) == bag((*k, n, len(o), len(c)) for k, (n, o, c) in expected.items())
