"""Sales analyses against plain Python over made-up rows, odd ones included."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from helpers import bag
from larder.plans.dashboards import store_sales
from larder.plans.sales import cohort_retention, enrich_items, product_pairs, supply_usage

SKUS = ["A", "a", "A ", "é", "Z", None]


@pytest.fixture(scope="module")
def sales(spark):
    """Latest items and orders: (id, order_id, sku) and (id, customer, store, time, total)."""
    rng = random.Random(5)
    items = [(f"i{n}", rng.choice([f"o{n % 40}", "o1", None]), rng.choice(SKUS)) for n in range(300)]
    day = dt.datetime(2024, 1, 30, 23, 30)
    orders = [
        (f"o{n}", rng.choice(["c1", "c2", "c3", None]), rng.choice(["s1", "s2", None]),
         rng.choice([day + dt.timedelta(days=9 * n % 100), day, None]), rng.choice([100, 250, None]))
        for n in range(35)
    ]
    frames = (
        spark.createDataFrame(items, "id string, order_id string, sku string"),
        spark.createDataFrame(orders, "id string, customer_id string, store_id string, ordered_at timestamp, order_total long")
        .selectExpr("*", "order_total as subtotal", "0L as tax_paid"),
    )
    return items, orders, *frames


@pytest.fixture(scope="module")
def snapshots(spark):
    return {
        "products": spark.createDataFrame([("A", "Pie", "food", 5), ("A", "Pie", "food", 5), ("é", "Tea", "drink", 2)], "sku string, name string, type string, price long"),
        "stores": spark.createDataFrame([("s1", "Main"), ("s1", "Main")], "id string, name string"),
        "customers": spark.createDataFrame([("c1", "Ann"), ("c2", None), ("c1", "Ann")], "string_field_0 string, string_field_1 string"),
    }


def test_wide_items_keep_every_item_once(sales, snapshots):
    items, orders, item_rows, order_rows = sales
    by_id = {o[0]: o for o in orders}
    product = {"A": ("Pie", "food", 5), "é": ("Tea", "drink", 2)}
    want = []
    for item, order, sku in items:
        _, customer, store, at, _ = by_id.get(order, (None,) * 5)
        want.append((item, order, sku, at, store, customer, *product.get(sku, (None,) * 3), {"s1": "Main"}.get(store), {"c1": "Ann"}.get(customer)))
    got = enrich_items(item_rows, order_rows, snapshots["products"], snapshots["stores"], snapshots["customers"])
    assert bag(got.collect()) == bag(want)


def test_supplies_used(spark, sales):
    items, orders, item_rows, order_rows = sales
    supplies = [("cup", "cup", False, "A"), ("cup", "cup", False, "A"), ("cup", "cup", False, "é"), ("milk", "milk", True, "A")]
    rows = spark.createDataFrame(supplies, "id string, name string, perishable boolean, sku string")
    by_id = {o[0]: o for o in orders}
    want = Counter()
    for _, order, sku in items:
        if order in by_id:
            _, _, store, at, _ = by_id[order]
            for supply, name, perishable, _ in {s for s in supplies if s[3] == sku}:
                want[(at and at.date(), store, supply, name, perishable)] += 1
    assert {tuple(r)[:5]: r.units for r in supply_usage(item_rows, order_rows, rows).collect()} == want


def test_pairs_in_one_order(sales):
    items, _, item_rows, _ = sales
    baskets = defaultdict(set)
    for _, order, sku in items:
        if order and sku:
            baskets[order].add(sku)
    single, both = Counter(), Counter()
    for basket in baskets.values():
        single.update(basket)
        both.update(itertools.combinations(sorted(basket), 2))
    want = {(a, b): (n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in both.items()}
    got = {(r[0], r[1]): tuple(r)[2:] for r in product_pairs(item_rows).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_cohorts(sales):
    _, orders, _, rows = sales
    used = [(c, at.year * 12 + at.month, total) for _, c, _, at, total in orders if c and at]
    first = {c: min(m for d, m, _ in used if d == c) for c, _, _ in used}
    groups = defaultdict(list)
    for c, month, total in used:
        groups[first[c], month - first[c]].append((c, total))
    want = {}
    for (cohort, since), found in groups.items():
        totals = [t for _, t in found if t is not None]
        want[cohort, since] = (sum(m == cohort for m in first.values()), len({c for c, _ in found}), len(found), sum(totals) if totals else None)
    got = {(r[0].year * 12 + r[0].month, r[1]): tuple(r)[2:] for r in cohort_retention(rows).collect()}
    assert got == want


def test_store_sales_columns(sales, snapshots):
    items, orders, item_rows, order_rows = sales
    groups = defaultdict(list)
    for order in orders:
        if order[3]:
            groups[order[3].date(), order[2]].append(order)
    want = set()
    for (day, store), found in groups.items():
        ids = {o[0] for o in found}
        skus = [sku for _, order, sku in items if order in ids]
        totals = [o[4] for o in found if o[4] is not None]
        total = sum(totals) if totals else None
        want.add((
            day, store, {"s1": "Main"}.get(store), len(found), len({o[1] for o in found if o[1]}), sum(o[1] == "c3" for o in found),
            len(skus), sum(s not in ("A", "é", None) for s in skus), total, 0, total, total / len(totals) if totals else None,
        ))
    got = store_sales(order_rows, item_rows, snapshots["customers"], snapshots["products"], snapshots["stores"])
    assert {tuple(r) for r in got.collect()} == want


def test_each_analysis_runs_on_empty_tables(sales, snapshots, spark):
    _, _, items, orders = sales
    none, no_orders = items.where("false"), orders.where("false")
    assert not product_pairs(none).collect() and not cohort_retention(no_orders).collect()
    assert enrich_items(items, no_orders, snapshots["products"], snapshots["stores"], snapshots["customers"]).count() == items.count()
