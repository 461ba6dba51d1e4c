"""Raw-layer exports: one Parquet dataset per raw table in a folder.

``<folder>/raw_customers.parquet`` and so on, as the raw layer is unloaded
for batch jobs. Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six raw tables, by the name each is exported under.
RAW_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_stores",
    "raw_supplies",
    "raw_item_messages",
    "raw_order_messages",
)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from an export folder."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the cluster's default parallelism.

    Decoding messages costs far more CPU than moving their bytes, so an
    input that arrives as fewer splits than there are cores (a few large
    unsplittable files) is spread round-robin, which balances rows even when
    many of them are identical. Inputs with enough splits are left as they
    are, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A message table from an export folder, spread for decoding."""
    return spread(read_raw(spark, folder, name))


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six raw tables from an export folder, by name."""
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}
