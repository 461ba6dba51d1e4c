"""CSV snapshots: landing, and the three ways the raw layer reads them.

Options are fixed here so that every reader and writer agrees on quoting
(a quote inside a value is doubled), keeps edge spaces, reads NULL from an
empty field, and writes instants as ISO text in UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from larder.sources.tables import move, path_exists

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timeZone": "UTC",
}
# Spark's writer trims edge spaces unless told otherwise.
WRITE_OPTIONS = {
    **_COMMON,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
READ_OPTIONS = {
    **_COMMON,
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SourceUnreadable(RuntimeError):
    """A source file could not be read as CSV with a header."""


def _reader(spark: SparkSession, multi_line: bool):
    # multiLine lets quoted values span lines but stops Spark splitting a file.
    return spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())


def header_columns(spark: SparkSession, path: str, multi_line: bool = False) -> list[str]:
    """Column names from the header line; only the first line is parsed."""
    cols = _reader(spark, multi_line).csv(path).columns
    if not cols:
        raise SourceUnreadable(f"no header row in {path}")
    return cols


def scan_csv_strings(
    spark: SparkSession, path: str, fill_empty: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read a CSV by header name with every value as text.

    With ``fill_empty`` an empty field reads as ``''`` rather than NULL.
    """
    cols = header_columns(spark, path, multi_line)
    schema = StructType([StructField(c, StringType()) for c in cols])
    df = _reader(spark, multi_line).schema(schema).csv(path)
    return df.na.fill("") if fill_empty else df


def _widen(df: DataFrame) -> DataFrame:
    """Whole-number columns become BIGINT, so later loads cannot overflow."""
    return df.select(
        *[
            F.col(f.name).cast(LongType()) if isinstance(f.dataType, IntegerType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def infer_schema(spark: SparkSession, path: str, multi_line: bool = False) -> StructType:
    """Detect column types from the whole file: text, BIGINT, DOUBLE, BOOLEAN
    (``True``/``False``) or TIMESTAMP (ISO text read as UTC)."""
    df = _reader(spark, multi_line).option("inferSchema", "true").csv(path)
    return _widen(df).schema


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV with one header row and detected (or given) column types.

    With ``schema`` the header must name exactly its columns, in order, and
    every value must fit its column's type; otherwise the read fails.
    """
    if schema is None:
        schema = infer_schema(spark, path, multi_line)
    else:
        cols = header_columns(spark, path, multi_line)
        if cols != schema.fieldNames():
            raise SourceUnreadable(
                f"header {cols} does not match columns {schema.fieldNames()}"
            )
    return _reader(spark, multi_line).option("enforceSchema", "true").schema(schema).csv(path)


def positional_names(n: int) -> list[str]:
    """``string_field_0`` ... ``string_field_<n-1>``."""
    return [f"string_field_{i}" for i in range(n)]


def scan_csv_positional(
    spark: SparkSession, path: str, n_columns: int | None = None, multi_line: bool = False
) -> DataFrame:
    """Skip the header line and name the text columns by position.

    With ``n_columns`` the file must have exactly that many columns.
    """
    cols = header_columns(spark, path, multi_line)
    if n_columns is not None and len(cols) != n_columns:
        raise SourceUnreadable(f"{path} has {len(cols)} columns, expected {n_columns}")
    schema = StructType([StructField(c, StringType()) for c in positional_names(len(cols))])
    return _reader(spark, multi_line).option("enforceSchema", "true").schema(schema).csv(path)


def write_csv(df: DataFrame, dest: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV dataset (part files, each with the header)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(dest)


def land_snapshot(spark: SparkSession, src: str, dest: str, multi_line: bool = False) -> int:
    """Put the source snapshot's values at the landing path; return the rows.

    The source is read once, in full, into a new CSV folder beside the landing path.
    Only then do the two change places, so a source that cannot be read, or a write
    that fails, leaves the landed snapshot as it was. The replaced snapshot stays
    beside the new one, in a folder whose name starts with ``_replaced``.
    """
    df = scan_csv_strings(spark, src, fill_empty=False, multi_line=multi_line)
    parent, name = dest.rstrip("/").rsplit("/", 1)
    run = uuid.uuid4().hex
    fresh, replaced = f"{parent}/_landing-{run}-{name}", f"{parent}/_replaced-{run}-{name}"
    landed = Observation(f"landed_{run}")
    write_csv(df.observe(landed, F.count(F.lit(1)).alias("n_rows")), fresh, "errorifexists")
    former = path_exists(spark, dest)
    if former:
        move(spark, dest, replaced)
    try:
        move(spark, fresh, dest)
    except Exception:
        if former:
            move(spark, replaced, dest)
        raise
    return int(landed.get["n_rows"])
