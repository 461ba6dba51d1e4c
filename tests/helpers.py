"""Shared helpers: bag comparison, DuckDB over the raw exports, and a plain
Python decoder of message payloads that tests use as a brute-force check."""

from __future__ import annotations

import ast
import collections
import datetime
import json
import re

import duckdb

RAW = (
    "raw_customers", "raw_products", "raw_stores", "raw_supplies",
    "raw_item_messages", "raw_order_messages",
)


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def parse_payload(message):
    """The record a payload holds, or None when it holds none."""
    if message is None:
        return None
    text = bytes(message).decode("utf-8")
    try:
        record = json.loads(text)
    except ValueError:
        try:
            record = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
    return record if isinstance(record, dict) else None


def field_text(record, key):
    if record is None or key not in record:
        return None
    v = record[key]
    if v is None or isinstance(v, (dict, list, tuple, set)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def epoch_ms(ms):
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def whole(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    n = int(text)
    return n if -(2**63) <= n < 2**63 else None


def iso_utc(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.datetime.fromisoformat(text.replace(" ", "T"))
    except ValueError:
        return None


def staged_item(message, timestamp):
    r = parse_payload(message)
    return (epoch_ms(timestamp), field_text(r, "id"), field_text(r, "order_id"), field_text(r, "sku"))


def staged_order(message, timestamp):
    r = parse_payload(message)
    return (
        epoch_ms(timestamp),
        field_text(r, "id"),
        field_text(r, "customer_id"),
        field_text(r, "store_id"),
        iso_utc(field_text(r, "ordered_at")),
        whole(field_text(r, "subtotal")),
        whole(field_text(r, "tax_paid")),
        whole(field_text(r, "order_total")),
    )
