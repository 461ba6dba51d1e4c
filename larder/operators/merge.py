"""Collapsing appended snapshots and upserting message streams by key.

The raw layer keeps every load, so an entity appears once per load. These
operators reduce rows to one per key with grouped aggregates only: a
``max``/``min`` over a struct is combined on each partition before the
shuffle, so a key held by a third of all rows still costs one partial value
per partition, and no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def collapse_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the other columns together from one of the
    key's rows, and n_versions, the distinct rows of the key over all columns
    (NULL matching NULL).

    The row chosen is the least in column order, so reruns agree.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    out = (
        df.where(_not_null(keys))
        .groupBy(*keys)
        .agg(F.min(row).alias("_row"), F.count_distinct(row).alias("n_versions"))
    )
    return out.select(
        *keys,
        *[F.col(f"_row.{c}").alias(c) for c in rest],
        F.col("n_versions").cast("bigint"),
    )


def collapse_names(df: DataFrame, key: str, name: str, count_name: str = "n_names") -> DataFrame:
    """One row per non-NULL key: one of its non-NULL names (NULL only when all
    are NULL) and the number of distinct non-NULL names seen with it."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(name).alias(name), F.count_distinct(name).cast("bigint").alias(count_name))
    )


def latest_by_key(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """One row per non-NULL ``key``: the row with the latest ``time_col``; ties
    go to the row greatest in the remaining ``columns`` taken in order (NULL
    least, text by bytes). Rows with a NULL key are left out.

    The result does not depend on row order or on how the input is split, so
    applying it to any union of batches gives the same table.
    """
    rest = [c for c in columns if c not in (key, time_col)]
    version = F.struct(F.col(time_col).alias(time_col), *[F.col(c) for c in rest])
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(version).alias("_v"))
    return out.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])


def latest_by_key_sql(source: str, key: str, time_col: str, columns: Sequence[str]) -> str:
    """``latest_by_key`` over a table as a query, for a view."""
    rest = [c for c in columns if c not in (key, time_col)]
    version = ", ".join([time_col, *rest])
    picked = ", ".join(c if c == key else f"latest.{c}" for c in columns)
    return (
        f"SELECT {picked} FROM (SELECT {key}, max(struct({version})) AS latest "
        f"FROM {source} WHERE {key} IS NOT NULL GROUP BY {key})"
    )


def upsert_latest(
    current: DataFrame | None,
    incoming: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """The table after merging ``incoming`` rows into ``current`` by key, the
    latest version winning as in ``latest_by_key``.

    Only the incoming rows are reduced by key; the current table holds one row
    per key already and meets them in a full outer join on the key, so a
    table bucketed by the key is not shuffled again.
    """
    fresh = latest_by_key(incoming, key, time_col, columns)
    if current is None:
        return fresh
    rest = [c for c in columns if c not in (key, time_col)]

    def version(alias: str) -> Column:
        return F.when(
            F.col(f"{alias}.{key}").isNotNull(),
            F.struct(
                F.col(f"{alias}.{time_col}").alias(time_col),
                *[F.col(f"{alias}.{c}").alias(c) for c in rest],
            ),
        )

    joined = current.select(*columns).alias("cur").join(
        fresh.alias("new"), F.col(f"cur.{key}") == F.col(f"new.{key}"), "full_outer"
    )
    winner = F.greatest(version("cur"), version("new"))
    merged = joined.select(
        F.coalesce(F.col(f"new.{key}"), F.col(f"cur.{key}")).alias(key), winner.alias("_v")
    )
    return merged.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])
