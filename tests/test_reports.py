"""Reports over the raw exports, against SQL or a plain Python version,
on the small tables and on the copy with NULLs and repeated keys."""

import collections
import math
import os

import pytest

from helpers import bag, duckdb_rows, staged_item, staged_order
from larder.plans import dashboards, reports, staging
from larder.plans.staging import stage_items, stage_orders
from larder.sources.raw import read_raw

FOLDERS = ("odd", "sf0.001")

SQL_REPORTS = {
    "check_unique_customer_ids": reports.UNIQUE_CUSTOMER_IDS_SQL,
    "check_unique_product_skus": reports.UNIQUE_PRODUCT_SKUS_SQL,
    "check_unique_store_ids": reports.UNIQUE_STORE_IDS_SQL,
    "check_unique_supply_pairs": reports.UNIQUE_SUPPLY_PAIRS_SQL,
    "check_unique_item_payloads": reports.REPEATED_ITEM_PAYLOADS_SQL,
    "duplicate_item_envelopes": reports.DUPLICATE_ITEM_ENVELOPES_SQL,
    "check_not_null_customer_names": reports.NULL_CUSTOMER_NAMES_SQL,
    "orphan_supply_skus": reports.ORPHAN_SUPPLY_SKUS_SQL,
    "preview_products": reports.PREVIEW_PRODUCTS_SQL,
    "order_message_event_times": reports.ORDER_EVENT_TIMES_SQL,
    "decode_order_payload_text": reports.ORDER_PAYLOAD_TEXT_SQL,
    "raw_layer_shape": reports.RAW_LAYER_SHAPE_SQL,
    "profile_raw_columns": reports.PROFILE_RAW_COLUMNS_SQL,
    "check_report_raw_layer": reports.CHECK_REPORT_RAW_LAYER_SQL,
    "customer_name_changes": reports.CUSTOMER_NAME_CHANGES_SQL,
}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(SQL_REPORTS))
def test_report_matches_sql(spark, folder, name):
    got = getattr(reports, name)(spark, folder).collect()
    assert bag(got) == bag(duckdb_rows(folder, SQL_REPORTS[name]))


def test_staged_customers_match_sql(spark, folder):
    got = staging.stage_customers(read_raw(spark, folder, "raw_customers")).collect()
    assert bag(got) == bag(duckdb_rows(folder, staging.STAGED_CUSTOMERS_SQL))


@pytest.fixture(scope="module")
def decoded(spark, folder):
    items = [staged_item(m, t) for m, t in read_raw(spark, folder, "raw_item_messages").collect()]
    orders = [staged_order(m, t) for m, t in read_raw(spark, folder, "raw_order_messages").collect()]
    return items, orders


def test_stage_items_and_orders_match_python(spark, folder, decoded):
    items, orders = decoded
    assert bag(stage_items(read_raw(spark, folder, "raw_item_messages")).collect()) == bag(items)
    assert bag(stage_orders(read_raw(spark, folder, "raw_order_messages")).collect()) == bag(orders)


def _repeats(values):
    c = collections.Counter(v for v in values if v is not None)
    return {(v, n) for v, n in c.items() if n > 1}


def test_decoded_checks(spark, folder, decoded):
    items, orders = decoded
    assert set(map(tuple, reports.check_unique_item_ids(spark, folder).collect())) == _repeats(r[1] for r in items)
    assert set(map(tuple, reports.check_unique_order_ids(spark, folder).collect())) == _repeats(r[1] for r in orders)
    assert bag(reports.check_not_null_item_ids(spark, folder).collect()) == bag(r for r in items if r[1] is None)
    assert bag(reports.distinct_staged_items(spark, folder).collect()) == bag(set(items))
    report = {(r.model, r.check_name): (r.failures, r.passed) for r in reports.check_report_staged(spark, folder).collect()}
    n_unique = len(_repeats(r[1] for r in items))
    assert report[("base_raw_streaming__items", "unique")] == (n_unique, n_unique == 0)
    n_null = sum(r[1] is None for r in orders)
    assert report[("base_raw_streaming__orders", "not_null")] == (n_null, n_null == 0)


def test_orphans_match_python(spark, folder, decoded):
    items, orders = decoded
    order_ids = {r[1] for r in orders if r[1] is not None}
    want = collections.Counter(r[2] for r in items if r[2] is not None and r[2] not in order_ids)
    assert dict(map(tuple, reports.orphan_item_orders(spark, folder).collect())) == dict(want)
    skus = {r.sku for r in read_raw(spark, folder, "raw_products").collect()}
    want = collections.Counter(r[3] for r in items if r[3] is not None and r[3] not in skus)
    assert dict(map(tuple, reports.orphan_item_skus(spark, folder).collect())) == dict(want)
    stores = {r.id for r in read_raw(spark, folder, "raw_stores").collect()}
    want = collections.Counter(r[3] for r in orders if r[3] is not None and r[3] not in stores)
    assert dict(map(tuple, reports.orphan_order_stores(spark, folder).collect())) == dict(want)
    customers = {r.string_field_0 for r in read_raw(spark, folder, "raw_customers").collect()}
    want = collections.Counter(r[2] for r in orders if r[2] is not None and r[2] not in customers)
    assert dict(map(tuple, reports.orphan_order_customers(spark, folder).collect())) == dict(want)


@pytest.mark.parametrize(
    "name,table,keys",
    [("merge_products", "raw_products", ["sku"]), ("merge_stores", "raw_stores", ["id"]),
     ("merge_supplies", "raw_supplies", ["id", "sku"])],
)
def test_collapsed_snapshots(spark, folder, name, table, keys):
    raw = [r.asDict() for r in read_raw(spark, folder, table).collect()]
    versions = collections.defaultdict(set)
    for r in raw:
        k = tuple(r[c] for c in keys)
        if None not in k:
            versions[k].add(tuple(sorted(r.items())))
    got = [r.asDict() for r in getattr(reports, name)(spark, folder).collect()]
    assert len(got) == len(versions)
    for r in got:
        n = r.pop("n_versions")
        k = tuple(r[c] for c in keys)
        assert n == len(versions[k])
        assert tuple(sorted(r.items())) in versions[k]


def test_approx_distinct_within_five_percent(spark, folder, decoded):
    items, _ = decoded
    row = reports.approx_distinct_item_ids(spark, folder).collect()[0]
    exact = len({r[1] for r in items if r[1] is not None})
    assert row.n_rows == len(items)
    assert row.n_null_ids == sum(r[1] is None for r in items)
    assert abs(row.approx_distinct_ids - exact) <= 0.05 * exact
    exact_profile = {(r.table_name, r.column_name): r for r in reports.profile_raw_columns(spark, folder).collect()}
    for r in reports.approx_profile_raw_columns(spark, folder).collect():
        e = exact_profile[(r.table_name, r.column_name)]
        assert (r.n_rows, r.n_nulls) == (e.n_rows, e.n_nulls)
        assert abs(r.approx_distinct - e.n_distinct) <= 0.05 * e.n_distinct


def _null_least(values):
    return tuple((v is not None, v) if v is not None else (False, 0) for v in values)


def test_daily_store_sales_totals(spark, folder, decoded):
    _, orders = decoded
    latest = {}
    for r in orders:
        if r[1] is not None:
            key = (r[0], r[2], r[3], r[4], r[5], r[6], r[7])
            if r[1] not in latest or _null_least(key) > _null_least(latest[r[1]]):
                latest[r[1]] = key
    dated = [v for v in latest.values() if v[3] is not None]
    rows = dashboards.daily_store_sales(spark, folder).collect()
    assert sum(r.n_orders for r in rows) == len(dated)
    assert sum(r.order_total or 0 for r in rows) == sum(v[6] or 0 for v in dated)


def _latest(rows, key_index=1):
    latest = {}
    for r in rows:
        k = r[key_index]
        if k is None:
            continue
        rest = (r[0],) + tuple(v for i, v in enumerate(r) if i not in (0, key_index))
        if k not in latest or _null_least(rest) > _null_least(latest[k][0]):
            latest[k] = (rest, r)
    return {k: v[1] for k, v in latest.items()}


def test_product_sales_and_customer_summary(spark, folder, decoded):
    items, orders = decoded
    latest_orders = _latest(orders)
    latest_items = _latest(items)
    day_of = {k: r[4].date() for k, r in latest_orders.items() if r[4] is not None}
    want = collections.Counter()
    for r in latest_items.values():
        if r[2] is not None and r[3] is not None and r[2] in day_of:
            want[(day_of[r[2]], r[3])] += 1
    got = {(r.order_date, r.sku): r.n_items for r in dashboards.daily_product_sales(spark, folder).collect()}
    assert got == dict(want)
    per_customer = collections.defaultdict(list)
    for r in latest_orders.values():
        if r[2] is not None:
            per_customer[r[2]].append(r)
    got = {r.customer_id: r for r in dashboards.customer_order_summary(spark, folder).collect()}
    assert set(got) == set(per_customer)
    for cid, rs in per_customer.items():
        assert got[cid].n_orders == len(rs)
        assert got[cid].lifetime_total == (sum(r[7] for r in rs if r[7] is not None) if any(r[7] is not None for r in rs) else None)


def _item_reason(message):
    try:
        bytes(message).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    from helpers import field_text, parse_payload

    record = parse_payload(message)
    if record is None:
        return "not_a_record"
    if field_text(record, "id") is None:
        return "missing_id"
    return None


def test_item_quarantine_matches_python(spark, folder, decoded):
    from larder.operators.quarantine import classify_items, quarantined, usable
    from larder.plans.staging import ITEM_COLUMNS

    raw = read_raw(spark, folder, "raw_item_messages")
    classified = classify_items(raw)
    want = [(bytes(m), t, _item_reason(m)) for m, t in raw.collect()]
    assert bag(quarantined(classified).collect()) == bag(w for w in want if w[2] is not None)
    items, _ = decoded
    kept = [staged_item(m, t) for m, t, reason in want if reason is None]
    assert bag(usable(classified, ITEM_COLUMNS).collect()) == bag(kept)


def _order_reason(message, timestamp):
    reason = _item_reason(message)
    if reason is not None:
        return reason
    from helpers import parse_payload

    record, typed = parse_payload(message), staged_order(message, timestamp)
    names = ("ordered_at", "subtotal", "tax_paid", "order_total")
    bad = any(record.get(name) is not None and value is None for name, value in zip(names, typed[4:]))
    return "bad_value" if bad else None


def test_order_quarantine_matches_python(spark, folder):
    from larder.operators.quarantine import classify_orders, quarantined, usable
    from larder.plans.staging import ORDER_COLUMNS

    raw = read_raw(spark, folder, "raw_order_messages")
    classified = classify_orders(raw)
    want = [(bytes(m), t, _order_reason(m, t)) for m, t in raw.collect()]
    assert bag(quarantined(classified).collect()) == bag(w for w in want if w[2] is not None)
    kept = [staged_order(m, t) for m, t, reason in want if reason is None]
    assert bag(usable(classified, ORDER_COLUMNS).collect()) == bag(kept)


def test_merged_orders_match_python(spark, folder, decoded, tmp_path):
    from larder.lake import Lake
    from larder.plans.models import MERGED_DB, MERGED_ORDERS, merge_staged_orders

    spark.sql(f"DROP TABLE IF EXISTS {MERGED_DB}.{MERGED_ORDERS}")  # else the rows of an earlier folder stay
    got = merge_staged_orders(spark, folder, Lake(str(tmp_path))).select(*staging.ORDER_COLUMNS)
    assert bag(got.collect()) == bag(_latest(decoded[1]).values())


def test_late_order_messages(spark, folder, decoded):
    _, orders = decoded
    want = collections.Counter()
    late = collections.Counter()
    early = collections.Counter()
    delays = collections.defaultdict(list)
    for r in orders:
        if r[4] is None:
            continue
        d = (r[0] - r[4]).total_seconds()
        want[r[4].date()] += 1
        delays[r[4].date()].append(d)
        late[r[4].date()] += d > 3600
        early[r[4].date()] += d < 0
    got = {r.order_date: r for r in reports.late_order_messages(spark, folder).collect()}
    assert {k: v.n_messages for k, v in got.items()} == dict(want)
    assert {k: v.n_late for k, v in got.items()} == {k: late[k] for k in want}
    assert {k: v.n_before_order for k, v in got.items()} == {k: early[k] for k in want}
    for day, found in delays.items():
        found.sort()
        assert got[day].max_delay_seconds == pytest.approx(found[-1])
        assert got[day].p99_delay_seconds == pytest.approx(found[math.ceil(0.99 * len(found)) - 1])


def test_store_opening_and_total_checks(spark, folder, decoded):
    _, orders = decoded
    latest = _latest(orders)
    opened = {}
    for r in read_raw(spark, folder, "raw_stores").collect():
        if r.id is not None and r.opened_at is not None:
            t = r.opened_at.replace(tzinfo=None) if r.opened_at.tzinfo else r.opened_at
            opened[r.id] = min(opened.get(r.id, t), t)
    want = collections.Counter(
        r[3] for r in latest.values() if r[3] in opened and r[4] is not None and r[4] < opened[r[3]]
    )
    got = {r.store_id: r.n_orders for r in reports.orders_before_store_opening(spark, folder).collect()}
    assert got == dict(want)
    want = {
        r[1]: r[7] - r[5] - r[6]
        for r in latest.values()
        if None not in (r[5], r[6], r[7]) and r[7] != r[5] + r[6]
    }
    got = {r.id: r.difference for r in reports.order_total_mismatches(spark, folder).collect()}
    assert got == want


def test_encode_round_trip_on_the_tables(spark, folder):
    raw = read_raw(spark, folder, "raw_item_messages")
    encoded = reports.encode_item_messages(spark, folder)
    assert bag(stage_items(encoded).collect()) == bag(stage_items(raw).collect())
    assert bag(encoded.select("timestamp").collect()) == bag(raw.select("timestamp").collect())
