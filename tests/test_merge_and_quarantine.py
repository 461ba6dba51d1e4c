"""Latest-wins merges, collapsed snapshots and the quarantine split."""

import datetime

from larder.lake import Lake
from larder.operators.merge import collapse_names, collapse_versions, latest_by_key, upsert_latest
from larder.operators.quarantine import classify_items, classify_orders, quarantined, usable
from larder.plans.staging import ITEM_COLUMNS
from larder.streaming.jobs import merge_into_table

COLS = ["id", "order_id", "sku", "ts"]
T = datetime.datetime(2024, 1, 1)
LATER = datetime.datetime(2024, 1, 2)


def rows(spark, data):
    return spark.createDataFrame(data, "id string, order_id string, sku string, ts timestamp")


DATA = [
    ("a", "o1", "X", T),
    ("a", "o1", "Y", LATER),  # a corrected copy published later wins
    ("b", None, "Z", T),
    ("b", "o2", None, T),  # tie on time: NULL counts least, so order_id o2 wins
    ("c", "o3", "b", T),
    ("c", "o3", "B", T),  # tie: bytes compare, 'b' > 'B'
    (None, "o4", "Q", LATER),
]
WANT = {("a", "o1", "Y", LATER), ("b", "o2", None, T), ("c", "o3", "b", T)}


def test_latest_by_key(spark):
    assert {tuple(r) for r in latest_by_key(rows(spark, DATA), "id", "ts", COLS).collect()} == WANT


def test_upsert_any_split_and_rerun(spark, scratch):
    first, second = rows(spark, DATA[3:]), rows(spark, DATA[:3])
    merged = upsert_latest(upsert_latest(None, first, "id", "ts", COLS), second, "id", "ts", COLS)
    assert {tuple(r) for r in merged.collect()} == WANT
    table, loc = "merged.upsert_test", Lake(scratch).table_location("merged.upsert_test")
    for part in (first, second, first, rows(spark, DATA)):
        out = merge_into_table(spark, part, table, "id", "ts", COLS, loc)
    assert {tuple(r) for r in out.collect()} == WANT


def test_collapse_versions_and_names(spark):
    df = spark.createDataFrame(
        [("s1", "n", 1), ("s1", "n", 1), ("s1", "n", None), ("s2", None, None), (None, "x", 1)],
        "sku string, name string, price bigint",
    )
    got = {r.sku: r.n_versions for r in collapse_versions(df, ["sku"]).collect()}
    assert got == {"s1": 2, "s2": 1}
    names = spark.createDataFrame([("c", "Ann"), ("c", "ANN"), ("c", None), ("d", None)], "customer_id string, customer_name string")
    got = {tuple(r) for r in collapse_names(names, "customer_id", "customer_name").collect()}
    assert got == {("c", "ANN", 2), ("d", None, 0)}


def test_quarantine_reasons_split_the_input(spark):
    # Made-up envelopes, some deliberately broken.
    payloads = [
        b"{'id': 'i1', 'order_id': None, 'sku': 'S'}",
        b"\xff\xfe",
        b"",
        b"{'id': 'i2', 'sku",
        b"{'order_id': 'o'}",
        b"{'id': None}",
        b'{"id": 5}',
    ]
    env = spark.createDataFrame([(bytearray(p), i) for i, p in enumerate(payloads)], "message binary, timestamp bigint")
    classified = classify_items(env)
    reasons = {r.timestamp: r.reason for r in quarantined(classified).collect()}
    assert reasons == {1: "not_utf8", 2: "not_a_record", 3: "not_a_record", 4: "missing_id", 5: "missing_id"}
    staged = usable(classified, ITEM_COLUMNS).collect()
    assert sorted(r.id for r in staged) == ["5", "i1"]
    assert len(staged) + len(reasons) == len(payloads)


def test_order_bad_values(spark):
    payloads = [
        b"{'id': 'o1', 'ordered_at': '2025-01-01T00:00:00', 'subtotal': '10'}",
        b"{'id': 'o2', 'subtotal': ''}",
        b"{'id': 'o3', 'ordered_at': 'yesterday'}",
        b"{'id': 'o4', 'subtotal': None}",
        b"{'id': 'o5', 'tax_paid': '1.5'}",
    ]
    env = spark.createDataFrame([(bytearray(p), i) for i, p in enumerate(payloads)], "message binary, timestamp bigint")
    reasons = {r.timestamp: r.reason for r in quarantined(classify_orders(env)).collect()}
    assert reasons == {1: "bad_value", 2: "bad_value", 4: "bad_value"}
