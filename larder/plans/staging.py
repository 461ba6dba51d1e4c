"""Staging models: raw tables renamed, decoded and typed.

Each model is a ``DataFrame -> DataFrame`` function over one raw relation.
All of them are narrow projections, so Spark runs them in a single stage with
no shuffle, and predicates on their outputs still reach the raw scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.relational import cte_select_all, filter_equals, literal_rows, union_all
from larder.functions.messages import (
    ITEM_FIELDS,
    ORDER_FIELDS,
    decoded_fields,
    epoch_millis_to_timestamp,
    iso_utc_timestamp,
    whole_number,
)

STAGED_CUSTOMERS = "base_raw_batch__customers"
STAGED_ITEMS = "base_raw_streaming__items"
STAGED_ORDERS = "base_raw_streaming__orders"
FIRST_MODEL = "my_first_dbt_model"
SECOND_MODEL = "my_second_dbt_model"

ITEM_COLUMNS = ("pubsub_event_timestamp",) + ITEM_FIELDS
ORDER_COLUMNS = ("pubsub_event_timestamp",) + ORDER_FIELDS
_AMOUNTS = ("subtotal", "tax_paid", "order_total")


def merged_columns(staged_columns: tuple[str, ...]) -> tuple[str, ...]:
    """Column order of a merged table: the id, the payload fields, then the
    event time of the winning message."""
    fields = tuple(c for c in staged_columns if c not in ("id", "pubsub_event_timestamp"))
    return ("id",) + fields + ("pubsub_event_timestamp",)


def stage_customers(raw: DataFrame) -> DataFrame:
    """Positional customer columns under their real names; nothing else."""
    return raw.select(
        F.col("string_field_0").alias("customer_id"),
        F.col("string_field_1").alias("customer_name"),
    )


def stage_items(envelopes: DataFrame, strict: bool = True) -> DataFrame:
    """Decode item envelopes: one row per envelope, repeats kept.

    Works on batch and streaming DataFrames alike. With ``strict`` a payload
    that is not UTF-8 fails the job.
    """
    d = decoded_fields(envelopes, ITEM_FIELDS, strict=strict, keep=("timestamp",))
    return d.select(*stage_items_columns())


def message_keys(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Only the named text fields of item or order envelopes, one row per envelope.
    The other fields are not parsed."""
    return decoded_fields(envelopes, fields).select(*[F.col(f"_s_{f}").alias(f) for f in fields])


def stage_items_columns() -> list[Column]:
    """Staged item columns over rows decoded by ``decoded_fields``."""
    return [
        epoch_millis_to_timestamp("timestamp").alias("pubsub_event_timestamp"),
        *[F.col(f"_s_{f}").alias(f) for f in ITEM_FIELDS],
    ]


def typed_order_fields(d: DataFrame) -> DataFrame:
    """Decoded order rows (see ``decoded_fields``) with ``ordered_at`` and the
    amounts typed, in columns ``_t_<field>``."""
    return d.select(
        "*",
        iso_utc_timestamp(F.col("_s_ordered_at")).alias("_t_ordered_at"),
        *[whole_number(F.col(f"_s_{a}")).alias(f"_t_{a}") for a in _AMOUNTS],
    )


def order_columns() -> list[Column]:
    """Staged order columns over rows typed by ``typed_order_fields``."""
    return [
        epoch_millis_to_timestamp("timestamp").alias("pubsub_event_timestamp"),
        F.col("_s_id").alias("id"),
        F.col("_s_customer_id").alias("customer_id"),
        F.col("_s_store_id").alias("store_id"),
        F.col("_t_ordered_at").alias("ordered_at"),
        *[F.col(f"_t_{a}").alias(a) for a in _AMOUNTS],
    ]


def stage_orders(envelopes: DataFrame, strict: bool = True) -> DataFrame:
    """Decode order envelopes into typed columns: one row per envelope.

    ``ordered_at`` is ISO text read as UTC; amounts are whole numbers of cents.
    Values that do not parse are NULL.
    """
    d = decoded_fields(envelopes, ORDER_FIELDS, strict=strict, keep=("timestamp",))
    return typed_order_fields(d).select(*order_columns())


def order_bad_value() -> Column:
    """Over ``typed_order_fields`` rows: true when ordered_at or an amount
    holds a value that does not parse; a missing key or null is fine."""
    bad = F.lit(False)
    for name in ("ordered_at",) + _AMOUNTS:
        bad = bad | (F.col(f"_r_{name}").isNotNull() & F.col(f"_t_{name}").isNull())
    return bad


def first_model(spark: SparkSession) -> DataFrame:
    """Starter model: two constant rows, ``1`` and NULL, as ``id BIGINT``.
    Its NULL row is kept (no not-NULL filter), so a not_null check on it
    fails by one row."""
    return cte_select_all(
        union_all(literal_rows(spark, "id bigint", {"id": 1}), literal_rows(spark, "id bigint", {"id": None}))
    )


def second_model(first: DataFrame) -> DataFrame:
    """Starter model over the first: keeps the row with id 1."""
    return filter_equals(first, "id", 1)


# The staged customers stated in SQL over the raw export, for tests.
STAGED_CUSTOMERS_SQL = """
SELECT string_field_0 AS customer_id, string_field_1 AS customer_name FROM raw_customers
"""
