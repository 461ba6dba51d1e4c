"""Intermediate tables and sums shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.session import checkpoint_dir


# Folders of the tables stored while stored_alone runs.
_stored_on_the_way: ContextVar[list[str] | None] = ContextVar("stored_on_the_way", default=None)


def _path(spark: SparkSession, folder: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def work_folder(spark: SparkSession) -> str:
    """A new folder below the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``). It is removed when the session's process ends. A
    local session without that setting gets a temporary one."""
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        root = spark.sparkContext.getCheckpointDir()
    folder = f"{root.rstrip('/')}/work-{uuid.uuid4().hex}"
    files, path = _path(spark, folder)
    files.mkdirs(path)
    files.deleteOnExit(path)  # does nothing for a folder that is not there yet
    made = _stored_on_the_way.get()
    if made is not None:
        made.append(folder)
    return folder


def stored(frame: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write a table to shared storage and read it back, so that later steps
    neither recompute it nor depend on the executors that made it.

    Spark reads thousands of rows of a file at once. Set ``rows_per_file`` for rows of
    a megabyte or more, so that a task never holds more than those of one file."""
    folder = f"{work_folder(frame.sparkSession)}/table"
    frame.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def stored_parts(spark: SparkSession, frames: Iterable[DataFrame], schema: str) -> DataFrame:
    """Write tables of one schema to shared storage, each before the next is asked
    for, and read them as one."""
    folder = f"{work_folder(spark)}/table"
    spark.createDataFrame([], schema).write.parquet(folder)
    for frame in frames:
        frame.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def stored_alone(make: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``make`` returns, and delete those stored on the way."""
    outside = _stored_on_the_way.get()
    made: list[str] = []
    _stored_on_the_way.set(made)
    try:
        frame = make()
        _stored_on_the_way.set(outside)
        result = stored(frame)
    finally:
        _stored_on_the_way.set(outside)
    for folder in made:
        files, path = _path(result.sparkSession, folder)
        files.delete(path, True)
    return result


# Stands for a missing document id in keys.
NO_ID = -(1 << 63)


def with_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` and the named columns, with a non-null key for each
    different row: ``id_key`` (a missing id sorts first) and ``text_key``."""
    return docs.select("doc_id", "text", *columns).withColumns(
        {
            "id_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
            "text_key": F.xxhash64("text"),
        }
    )


def attach(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Join results keyed by ``id_key`` and ``text_key`` back to their documents.

    Returns the whole documents in a struct ``row``, so that no column names
    clash, and the columns of ``found``. Documents without a result are left out.
    Repeated rows are paired with their results one to one."""
    same = Window.partitionBy("id_key", "text_key").orderBy("id_key")
    whole = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (
        with_keys(whole, "row")
        .drop("doc_id", "text")
        .withColumn("copy", F.row_number().over(same))
        .join(found.withColumn("copy", F.row_number().over(same)), ["id_key", "text_key", "copy"])
        .drop("copy")
    )


def running_totals(rows: DataFrame, order: list[str | Column], values: list[str]) -> DataFrame:
    """Add ``before_<value>``: the sum of a value over all rows that come
    earlier in ``order``, across the whole table.

    The rows are range-partitioned by the order, so one frequent key spreads
    over many partitions. Each partition is summed on its own and shifted by the
    total of the partitions before it; only one row per partition is broadcast.
    Rows equal in ``order`` come in any sequence.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("stretch", F.spark_partition_id()))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    shifts = (
        ranged.groupBy("stretch")
        .agg(*[F.sum(v).alias(v) for v in values])
        .select("stretch", *[F.coalesce(F.sum(v).over(earlier), zero).alias(f"shift_{v}") for v in values])
    )
    return (
        ranged.join(F.broadcast(shifts), "stretch")
        .withColumns(
            {f"before_{v}": F.coalesce(F.sum(v).over(inside), zero) + F.col(f"shift_{v}") for v in values}
        )
        .drop("stretch", *[f"shift_{v}" for v in values])
    )
