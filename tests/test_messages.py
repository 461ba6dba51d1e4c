"""Envelope decoding and encoding on hand-written payloads."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions import messages
from larder.functions.messages import ITEM_FIELDS, encode_messages
from larder.plans.staging import stage_items, stage_orders

ENVELOPE = "message binary, timestamp bigint"


def envelopes(spark, payloads, ts=0):
    rows = [(None if p is None else bytearray(p if isinstance(p, bytes) else p.encode("utf-8")), ts) for p in payloads]
    return spark.createDataFrame(rows, ENVELOPE)


def ids(spark, payloads, field="id"):
    return [r[field] for r in stage_items(envelopes(spark, payloads)).collect()]


def test_epoch_millis_keep_milliseconds(spark):
    df = spark.createDataFrame([(bytearray(b"{}"), 1700000000123), (bytearray(b"{}"), -1)], ENVELOPE)
    got = [r.pubsub_event_timestamp for r in stage_items(df).collect()]
    assert got == [
        datetime.datetime(2023, 11, 14, 22, 13, 20, 123000),
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999000),
    ]


def test_invalid_utf8_fails(spark):
    with pytest.raises(Exception, match="UTF8|UTF-8"):
        stage_items(envelopes(spark, [b"{'id': '\xff'}"])).collect()


def test_invalid_utf8_is_null_when_lenient(spark):
    rows = stage_items(envelopes(spark, [b"\xff"]), strict=False).collect()
    assert rows[0]["id"] is None


def test_json_and_python_records(spark):
    payloads = [
        '{"id": "a"}',
        "{'id': 'a'}",
        "{'id': \"o'b\"}",
        "{'id': 'o\\'b'}",
        '{"id": 7}',
        '{"id": "{x}"}',
        "{'id': True}",
        "{'id': 'None of it', 'sku': None}",
        "{'id': 'a', 'order_id': 'b', 'sku': 'c', None: ['1']}",
        "{'id': 'caf\\xe9'}",
        '{"id": " A b "}',
        "{'id': 'Ünïcødé 汉字'}",
        '{"id": "\\"quoted\\""}',
        '{"id": "{\\"a\\": 1}"}',
        '{"id": "[1]", "sku": [1]}',
    ]
    assert ids(spark, payloads) == [
        "a", "a", "o'b", "o'b", "7", "{x}", "true", "None of it", "a", "café", " A b ",
        "Ünïcødé 汉字", '"quoted"', '{"a": 1}', "[1]",
    ]


def test_unusable_values_and_texts_give_null(spark):
    # Deliberately broken payloads, made up for the test.
    payloads = [
        '{"x": 1}',
        '{"id": null}',
        "{'id': None}",
        '{"id": {"a": 1}}',
        '{"id": []}',
        "junk",
        "",
        "{'id': 'abc', 'order_id': 'de",
        '{"id": "a"} trailing',
        "[1, 2]",
        None,
    ]
    got = stage_items(envelopes(spark, payloads)).collect()
    assert len(got) == len(payloads)
    assert [r["id"] for r in got] == [None] * len(payloads)


def test_truncated_record_gives_null_for_every_field(spark):
    row = stage_items(envelopes(spark, ["{'id': 'abc', 'order_id': 'de"])).collect()[0]
    assert (row["id"], row["order_id"], row["sku"]) == (None, None, None)


def test_order_fields_are_typed(spark):
    payloads = [
        "{'id': 'o1', 'ordered_at': '2025-01-31T12:04:55', 'subtotal': '1350', 'tax_paid': '84', 'order_total': '1434'}",
        '{"id": "o2", "ordered_at": "2025-01-31 12:04:55", "subtotal": 1350, "tax_paid": -3, "order_total": 1.5}',
        "{'id': 'o3', 'ordered_at': '2025-02-30T00:00:00', 'subtotal': '', 'tax_paid': None, 'order_total': ' 7'}",
        "{'id': 'o4', 'ordered_at': '2025-01-31T12:04:55Z', 'subtotal': '99999999999999999999'}",
    ]
    rows = stage_orders(envelopes(spark, payloads)).collect()
    t = datetime.datetime(2025, 1, 31, 12, 4, 55)
    assert [(r.ordered_at, r.subtotal, r.tax_paid, r.order_total) for r in rows] == [
        (t, 1350, 84, 1434),
        (t, 1350, -3, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_encode_writes_null_keys(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2023, 11, 14, 22, 13, 20, 123000), "a", None, "s")],
        "pubsub_event_timestamp timestamp, id string, order_id string, sku string",
    )
    row = encode_messages(df, ITEM_FIELDS, "pubsub_event_timestamp").collect()[0]
    assert bytes(row.message).decode() == '{"id":"a","order_id":null,"sku":"s"}'
    assert row.timestamp == 1700000000123


texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts, st.integers(-(2**40), 2**41)), min_size=1, max_size=8))
def test_encode_then_decode_round_trip(spark, rows):
    source = spark.createDataFrame(
        [(i, o, s, ms) for i, o, s, ms in rows], "id string, order_id string, sku string, ms bigint"
    ).select(F.timestamp_millis("ms").alias("pubsub_event_timestamp"), "id", "order_id", "sku")
    back = stage_items(encode_messages(source, ITEM_FIELDS, "pubsub_event_timestamp"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)


def test_extract_json_scalars_on_text(spark):
    from larder.functions.messages import extract_json_scalars

    df = spark.createDataFrame([("{'k': 69, 'j': [1]}",), ('{"k": "x"}',), ("junk",)], "props string")
    got = [tuple(r) for r in extract_json_scalars(df, "props", ["k", "j"]).collect()]
    assert got == [("{'k': 69, 'j': [1]}", "69", None), ('{"k": "x"}', "x", None), ("junk", None, None)]


def _decoded(spark, payloads):
    """Ids read from payloads made up for the test, in order."""
    rows = spark.createDataFrame(list(enumerate(payloads)), "at int, payload string")
    found = messages.extract_json_scalars(rows, "payload", ["id"]).orderBy("at").collect()
    return [row.id for row in found]


def test_long_strings_beside_python_literals_decode(spark):
    long = "x" * 1_000_000
    escapes = "\\'" * 100_000
    payloads = [f"{{'id': '{long}', 'sku': None}}", f"{{'id': 'a', 'sku': '{escapes}', 'n': None}}"]
    assert _decoded(spark, payloads) == [long, "a"]


def test_text_that_is_not_one_record_gives_no_fields(spark):
    payloads = [
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"} junk}',
        '{id: "a"}',
        '{"id":"a"}],[{"x":1}',
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"}, "x": {"b": 1}',
        '{"id":"a"',
        "",
    ]
    assert _decoded(spark, payloads) == [None] * len(payloads)


def test_python_forms_under_other_keys_are_ignored(spark):
    payloads = [
        "{'id': 'a', 'pair': (1, 'b')}",
        "{'id': 'a', 'one': ('b',), }",
        "{None: [1, 2], 'id': 'a'}",
        "{1: 'x', 'id': 'a'}",
        "{-1.5: 'x', 1e+20: 'y', 'id': 'a'}",
        '{"id": "a", "rows": [[{"b": 1}], [{"b": 2}]]}',
        "{'id': 'a (b), }', 'x': 'None:'}",
    ]
    assert _decoded(spark, payloads) == ["a"] * 6 + ["a (b), }"]


def test_long_escapes_give_the_character(spark):
    values = ["a\U000e0001b", "\U0010ffff\\U000e0001", "\\", "\xa0\U000f0000'"]
    assert _decoded(spark, [repr({"id": v}) for v in values]) == values


def test_whole_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string")
    found = row.select(messages.whole_number(F.col("a")), messages.whole_number(F.col("b"))).first()
    assert tuple(found) == (None, 12)


def test_rare_python_forms_under_other_keys_are_ignored(spark):
    values = [
        {"x", "y's"}, {1, 2}, {("a", (1, "b")), None}, b"x", b'q"', float("nan"), float("-inf"), 3 + 4j, 2j, [{"x"}], {"d": {7}},
        "a (b: {c}) nan b'x' 1_000 {'",
    ]
    payloads = [repr({"id": "a", "other": value}) for value in values]
    payloads += [repr({"other": value, "id": "a"}) for value in values]
    payloads += [repr({key: 1, "id": "a"}) for key in [(1, "b"), ("x", (2, 3)), b"k", float("inf"), 1j]]
    payloads += ["{'id': 'a', 'n': 1_000}", "{'id': 'a', 's': 'one\ttwo'}", "{'id': 'a', None: {'x'}, 't': (1,)}"]
    assert _decoded(spark, payloads) == ["a"] * len(payloads)


def test_values_beside_rare_forms_stay_as_written(spark):
    values = ["nan", "{'x'}", "b'x'", "(1+2j)", "1_000", "one\ttwo", "(1, 2): inf"]
    assert _decoded(spark, [repr({"id": v, "t": {"x"}}) for v in values]) == values


def test_rare_forms_do_not_make_records_of_broken_text(spark):
    # Deliberately broken payloads, made up for the test.
    payloads = ["{'id': 'a', 't': {'x'}", "{'id': 'a' b'x'}", "{'x', 'y'}", "{'id': 'a', 't': {'x'}} more }", "{nan}"]
    assert _decoded(spark, payloads) == [None] * len(payloads)


def test_numbers_keep_their_digits(spark):
    numbers = ["1e5", "1.50", "12345678901234.123456789012", "-0.10", "12345678901234567890123", "7", "1E400"]
    payloads = [f'{{"id": {n}, "list": [1.5, 2], "sku": "2.50"}}' for n in numbers]
    assert _decoded(spark, payloads) == numbers
    assert _decoded(spark, ['{"id": "1.50"}', '{"id": [1.5]}', "{'id': '1.0 x', 'n': 2.5}"]) == ["1.50", None, "1.0 x"]


def test_only_the_fields_asked_for_are_parsed(spark):
    from larder.plans.staging import message_keys

    plan = message_keys(envelopes(spark, ["{'id': 'a'}"]), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "id" in plan and "customer_id" not in plan and "sku" not in plan
