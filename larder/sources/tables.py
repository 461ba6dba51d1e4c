"""Catalog tables and views: the raw layer and the models built on it."""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Tables are mostly ids as text, which take about half the space in this format.
COMPRESSION = {"compression": "zstd"}


class SchemaMismatch(RuntimeError):
    """Rows do not fit the table they are appended to."""


def ensure_database(spark: SparkSession, qualified_name: str) -> None:
    """Create the database part of ``db.table`` when it is absent."""
    if "." in qualified_name:
        db = qualified_name.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A raw table or model by its qualified name."""
    return spark.table(name)


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r.col_name: r.data_type for r in rows}


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the table's files now."""
    return _details(spark, name)["Location"]


def _bucket_spec(spark: SparkSession, name: str) -> tuple[int, list[str]] | None:
    info = _details(spark, name)
    if "Num Buckets" not in info:
        return None
    cols = [c.strip(" `") for c in info["Bucket Columns"].strip("[]").split(",")]
    return int(info["Num Buckets"]), cols


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    """Whether names and types agree; a stored table has no NOT NULL columns."""
    return a.schema.simpleString() == b.schema.simpleString()


def materialize_table(
    df: DataFrame,
    name: str,
    location: str,
    bucket_by: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store a model's result as a table, replacing it in full on each run.

    Each run writes a new version folder below ``location`` and then points
    the table at it, so readers see the old rows or the new rows, never a
    mix, and a model may even read the table it replaces. The table is dropped
    and created again only when its columns or buckets change. Old versions stay
    until ``remove_old_versions`` is called.

    With ``bucket_by`` the table is stored in ``buckets`` hash buckets of that
    column, so a later join or aggregate on it (such as the next upsert) reads
    it already partitioned and shuffles only the other side.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    _versions.append(TableVersion(name, path, datetime.datetime.now(datetime.timezone.utc)))
    exists = table_exists(spark, name)
    if bucket_by is None:
        df.write.mode("errorifexists").options(**COMPRESSION).parquet(path)
        if exists and _same_columns(spark.table(name), df) and _bucket_spec(spark, name) is None:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        return spark.table(name)
    db, table = name.rsplit(".", 1) if "." in name else ("default", name)
    version = f"{db}.{table}__v_{uuid.uuid4().hex}"
    (
        df.write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, bucket_by)
        .sortBy(bucket_by)
        .options(**COMPRESSION, path=path)
        .saveAsTable(version)
    )
    same = exists and _same_columns(spark.table(name), df) and _bucket_spec(spark, name) == (buckets, [bucket_by])
    if same:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE {version}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {version} RENAME TO {name}")
    return spark.table(name)


def _file_system(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist."""
    files, source_path = _file_system(spark, source)
    if path_exists(spark, target) or not files.rename(source_path, _file_system(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@dataclass
class TableVersion:
    """A table's files as one rebuild of this run wrote them."""

    table: str
    path: str
    written_at: datetime.datetime


# Versions written by this process and not yet removed.
_versions: list[TableVersion] = []


def remove_old_versions(spark: SparkSession, older_than: datetime.timedelta) -> DataFrame:
    """Delete replaced table versions of this run; return ``table_name, written_at,
    path, n_bytes`` of each.

    A version goes once it is older than ``older_than``, so that readers that still
    have it open can finish, and if no table in the catalog uses it. Versions that
    other runs wrote are never touched.
    """
    limit = datetime.datetime.now(datetime.timezone.utc) - older_than
    databases = [db.name for db in spark.catalog.listDatabases()]
    names = [f"{db}.{t.name}" for db in databases for t in spark.catalog.listTables(db) if t.tableType in ("EXTERNAL", "MANAGED")]
    used = {_plain(table_location(spark, name)) for name in names}
    removed = []
    for version in list(_versions):
        if version.written_at < limit and _plain(version.path) not in used:
            files, path = _file_system(spark, version.path)
            if files.exists(path):
                removed.append((version.table, version.written_at, version.path, files.getContentSummary(path).getLength()))
                files.delete(path, True)
            _versions.remove(version)
    return spark.createDataFrame(removed, "table_name string, written_at timestamp, path string, n_bytes long")


def _plain(path: str) -> str:
    """A path without the ways to write a local one."""
    return path.removeprefix("file:").replace("//", "/").rstrip("/")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created for intermediate results."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def drop_table_entry(spark: SparkSession, name: str) -> None:
    """Forget an external table in the catalog; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def materialize_view(spark: SparkSession, sql: str, name: str) -> DataFrame:
    """A model stored as a view: it follows its inputs on every read."""
    ensure_database(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def append_table(df: DataFrame, name: str, location: str | None = None) -> int:
    """Append ``df`` to a table, creating it when absent; return rows appended.

    An existing table must have the same column names and types; a mismatch
    fails before anything is written. Rows are never deduplicated. The row
    count is gathered while writing, so the input is read once.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    if table_exists(spark, name):
        target = spark.table(name).schema
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in target.fields]
        if got != want:
            raise SchemaMismatch(f"{name}: rows {got} do not fit table {want}")
    seen = Observation(f"append_{name}_{uuid.uuid4().hex}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("n_rows")).write.mode("append").format("parquet").options(**COMPRESSION)
    if location and not table_exists(spark, name):
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return int(seen.get["n_rows"])


def prepare_for_streams(
    spark: SparkSession, name: str, schema: StructType, location: str | None = None
) -> None:
    """Make a table that batch loads and streams can both append to, creating it
    when absent. Streams add one folder per micro-batch, so the table reads the
    folders below its own as well."""
    ensure_database(spark, name)
    if not table_exists(spark, name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    elif spark.table(name).schema.simpleString() != schema.simpleString():
        raise SchemaMismatch(f"{name}: rows {schema.simpleString()} do not fit the table")
    spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")


def append_once(df: DataFrame, name: str, load: str) -> None:
    """Append ``df`` to a table under the name ``load``; if a load of that name is
    already there, the table stays as it is.

    Rows are written to a folder that readers skip, which is then renamed, so
    they appear together or not at all. ``df`` is always computed in full, as
    stateful streams need.
    """
    spark = df.sparkSession
    root = table_location(spark, name)
    written, final = f"{root}/_writing-{uuid.uuid4().hex}", f"{root}/load-{load}"
    df.write.options(**COMPRESSION).parquet(written)
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (written, final))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        remove_own_folder(spark, written)
    elif not files.rename(source, target):
        raise OSError(f"could not move {written} to {final}")
    spark.catalog.refreshTable(name)
