"""Routing envelopes that cannot be staged into a quarantine, with a reason.

Every envelope gets at most one reason, the first that applies, so the
quarantined rows and the staged rows together are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.messages import ITEM_FIELDS, ORDER_FIELDS, decoded_fields
from larder.plans.staging import order_columns, order_bad_value, stage_items_columns, typed_order_fields

NOT_UTF8, NOT_A_RECORD, MISSING_ID, BAD_VALUE = "not_utf8", "not_a_record", "missing_id", "bad_value"


def _base_reason() -> Column:
    return (
        F.when(F.col("message").isNotNull() & F.col("_text").isNull(), F.lit(NOT_UTF8))
        .when(~F.col("_is_record"), F.lit(NOT_A_RECORD))
        .when(F.col("_s_id").isNull(), F.lit(MISSING_ID))
    )


def classify_items(envelopes: DataFrame) -> DataFrame:
    """Item envelopes with ``reason`` (NULL when the row can be staged) and
    the staged item columns."""
    d = decoded_fields(envelopes, ITEM_FIELDS, strict=False, keep=("message", "timestamp"))
    return d.select("message", "timestamp", _base_reason().alias("reason"), *stage_items_columns())


def classify_orders(envelopes: DataFrame) -> DataFrame:
    """Order envelopes with ``reason`` (NULL when the row can be staged
    cleanly) and the staged order columns."""
    d = typed_order_fields(
        decoded_fields(envelopes, ORDER_FIELDS, strict=False, keep=("message", "timestamp"))
    )
    reason = _base_reason().when(order_bad_value(), F.lit(BAD_VALUE))
    return d.select("message", "timestamp", reason.alias("reason"), *order_columns())


def quarantined(classified: DataFrame) -> DataFrame:
    """The rows that cannot be staged: message, timestamp, reason."""
    return classified.where(F.col("reason").isNotNull()).select("message", "timestamp", "reason")


def usable(classified: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows that can be staged, as staged columns."""
    return classified.where(F.col("reason").isNull()).select(*columns)
