"""Table and column profiles: size, gaps and distinct values.

Each table is profiled in one aggregation. Exact distinct counts shuffle the
distinct values (after per-partition deduplication); the approximate profile
keeps a HyperLogLog sketch per column instead, which merges without
shuffling the values and fits any table size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch. About 1%, so an
# estimate is within a few percent of the exact count.
APPROX_RSD = 0.01

# Binary logarithm of the sketch's registers: a standard error below 1%.
SKETCH_BITS = 14


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n_rows (repeats included), n_columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("bigint"),
            F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _stack_columns(df: DataFrame, name: str, metrics: dict[str, callable]) -> DataFrame:
    """Aggregate ``metrics`` for every column in one pass, then give one row
    per column."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(df.columns):
        for m, fn in metrics.items():
            aggs.append(fn(F.col(c)).alias(f"{m}_{i}"))
    row = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"{m}_{i}").alias(m) for m in metrics],
                )
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return row.select(F.lit(name).alias("table_name"), "n_rows", per_column.alias("c"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: n_rows, n_nulls and exact n_distinct (non-NULL
    values; text and bytes compared by their bytes)."""
    metrics = {"n_nonnull": F.count, "n_distinct": F.count_distinct}
    parts = [
        _stack_columns(df, name, metrics).select(
            "table_name",
            F.col("c.column_name"),
            F.col("n_rows").cast("bigint"),
            (F.col("n_rows") - F.col("c.n_nonnull")).cast("bigint").alias("n_nulls"),
            F.col("c.n_distinct").cast("bigint").alias("n_distinct"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: exact n_rows and n_nulls, and approx_distinct, an
    estimate of distinct non-NULL values (0 for an all-NULL column).

    Every column has one sketch, filled in the same pass over the table. Values
    are hashed first, so that the empty text counts as a value.
    """

    def distinct(column: Column) -> Column:
        hashed = F.when(column.isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(SKETCH_BITS)))

    parts = [
        _stack_columns(df, name, {"n_nonnull": F.count, "approx": distinct}).select(
            "table_name",
            F.col("c.column_name"),
            F.col("n_rows").cast("bigint"),
            (F.col("n_rows") - F.col("c.n_nonnull")).cast("bigint").alias("n_nulls"),
            F.coalesce(F.col("c.approx"), F.lit(0)).cast("double").alias("approx_distinct"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_keys(df: DataFrame, key: str, rsd: float = APPROX_RSD) -> DataFrame:
    """One row: n_rows, n_null_ids (rows whose key is NULL) and
    approx_distinct_ids, an estimate of distinct non-NULL keys."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("n_null_ids"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct_ids"),
    )
