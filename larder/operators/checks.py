"""Column checks: ``unique`` and ``not_null``, as violation rows or a report.

A check passes when it returns no rows. Uniqueness is a grouped count, which
Spark pre-aggregates on each partition before the shuffle, so a value held
by a large share of rows costs one partial count per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIQUE, NOT_NULL = "unique", "not_null"


def check_unique(df: DataFrame, columns: str | Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Each combination of non-NULL values held by more than one row, with
    its row count. Values are compared exactly (bytes for text)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (
        df.where(filled)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


@dataclass(frozen=True)
class Check:
    """A declared check on one column of a model."""

    model: str
    column: str
    check: str


def _rows(*items: tuple[str, str, Column]) -> Column:
    """One output row per (column_name, check_name, failures) item."""
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(check).alias("check_name"),
                    failures.cast("bigint").alias("failures"),
                )
                for column, check, failures in items
            ]
        )
    )


def _model_checks(df: DataFrame, kinds_by_column: dict[str, set[str]]) -> list[DataFrame]:
    """(column_name, check_name, failures) rows of one model's checks.

    All ``not_null``-only columns share one scan. A column with a ``unique``
    check is counted per value once (partial counts per partition, then one
    shuffle), and the NULL group of that count answers its ``not_null``
    check too.
    """
    parts = []
    nn_only = [c for c, kinds in kinds_by_column.items() if UNIQUE not in kinds]
    if nn_only:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(nn_only)])
        items = [(c, NOT_NULL, F.col(f"n{i}")) for i, c in enumerate(nn_only)]
        parts.append(counts.select(_rows(*items).alias("r")))
    for column, kinds in kinds_by_column.items():
        if UNIQUE not in kinds:
            continue
        c = F.col(column)
        per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        summary = per_value.agg(
            F.coalesce(F.sum(F.when(c.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count_if(c.isNotNull() & (F.col("n") > 1)).alias("repeated"),
        )
        items = [(column, UNIQUE, F.col("repeated"))]
        if NOT_NULL in kinds:
            items.append((column, NOT_NULL, F.col("nulls")))
        parts.append(summary.select(_rows(*items).alias("r")))
    return parts


def run_checks(models: dict[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One report row per check: model, column_name, check_name, failures and
    passed. ``unique`` fails by the number of repeated values, ``not_null`` by
    the number of NULL rows; an empty model passes every check."""
    checks = list(checks)
    wanted: dict[str, dict[str, set[str]]] = {}
    for c in checks:
        if c.check not in (UNIQUE, NOT_NULL):
            raise ValueError(f"unknown check {c.check!r}")
        if c.model not in models:
            raise ValueError(f"check names unknown model {c.model!r}")
        wanted.setdefault(c.model, {}).setdefault(c.column, set()).add(c.check)
    parts = []
    for model, kinds_by_column in wanted.items():
        for part in _model_checks(models[model], kinds_by_column):
            parts.append(
                part.select(
                    F.lit(model).alias("model"),
                    F.col("r.column_name"),
                    F.col("r.check_name"),
                    F.col("r.failures"),
                    (F.col("r.failures") == 0).alias("passed"),
                )
            )
    return reduce(DataFrame.unionByName, parts)
