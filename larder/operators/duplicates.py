"""Repeated rows: redeliveries, reloads and retries in the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, count_name: str = "n_rows") -> DataFrame:
    """Each distinct row held more than once, with its count; bytes and text
    compare exactly and NULL matches NULL."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def repeated_values(df: DataFrame, value: str, time_col: str) -> DataFrame:
    """Each ``value`` held by more than one row, with n_rows and n_timestamps,
    the distinct ``time_col`` values among those rows (1 means the same
    message stored again; more means it was published again)."""
    return (
        df.groupBy(value)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct(time_col).cast("bigint").alias("n_timestamps"),
        )
        .where(F.col("n_rows") > 1)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL matching NULL)."""
    return df.distinct()
