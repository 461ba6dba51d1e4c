"""Small relational building blocks used by the models and reports."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession, schema: str, *rows: dict[str, Any]) -> DataFrame:
    """Constant rows (NULL allowed) with the given DDL schema, e.g.
    ``literal_rows(spark, "id BIGINT", {"id": 1}, {"id": None})``."""
    return spark.createDataFrame([tuple(r.get(f) for f in _names(schema)) for r in rows], schema)


def _names(schema: str) -> list[str]:
    return [part.strip().split()[0] for part in schema.split(",")]


def cte_select_all(df: DataFrame) -> DataFrame:
    """All columns of a named subquery, in order."""
    return df.select("*")


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose column equals ``value``; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is not NULL."""
    return df.where(F.col(column).isNotNull())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by position, keeping repeats."""
    return reduce(DataFrame.union, dfs)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` (ascending, NULL first, text by
    bytes) the same rows on every run. Spark keeps a running top-``n`` per
    partition, so no full sort of the table happens."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
