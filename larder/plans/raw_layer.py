"""Loading the raw layer: landed CSV snapshots and Avro archives appended to
raw tables, with the rows loaded reported per table.

Every load appends; nothing is deduplicated, so loading a source twice holds
its rows twice. Each load reads its source once and counts rows as it writes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.lake import BATCH_ENTITIES, Lake
from larder.operators.profile import table_shape
from larder.sources.avro import scan_avro_glob
from larder.sources.csv import (
    SourceUnreadable,
    land_snapshot,
    scan_csv_inferred,
    scan_csv_positional,
)
from larder.sources.tables import SchemaMismatch, append_table, table_exists

# Raw table of each entity, as the raw layer names them.
RAW_TABLE_OF = {
    "customers": "raw_batch.customers",
    "products": "raw_batch.products",
    "stores": "raw_batch.stores",
    "supplies": "raw_batch.supplies",
    "items": "raw_streaming.items",
    "orders": "raw_streaming.orders",
}
# Formats a source can be loaded from.
CSV_POSITIONAL, CSV_DETECTED, AVRO_ARCHIVE = "csv_positional", "csv", "avro"


@dataclass(frozen=True)
class RawSource:
    """One source of the raw layer: where it is, how it is read, its table."""

    table: str
    path: str
    kind: str


def load_csv_append(
    spark: SparkSession,
    path: str,
    table: str,
    positional: bool = False,
    location: str | None = None,
) -> int:
    """Append a landed CSV to a raw table; return the rows appended.

    ``positional`` skips the header and names the columns ``string_field_<i>``
    (for files whose header cannot be told from data); otherwise types are
    detected on the first load. Once the table exists the file is read with
    the table's schema, so an extra column or a value that does not fit
    (``2.7`` for a BIGINT) fails and the table is left unchanged.
    """
    if table_exists(spark, table):
        schema = spark.table(table).schema
        try:
            if positional:
                df = scan_csv_positional(spark, path, n_columns=len(schema.fields))
            else:
                df = scan_csv_inferred(spark, path, schema=schema)
        except SourceUnreadable as err:
            raise SchemaMismatch(f"{table}: {err}") from err
    else:
        df = scan_csv_positional(spark, path) if positional else scan_csv_inferred(spark, path)
    return append_table(df, table, location)


def load_avro_append(
    spark: SparkSession, glob: str, table: str, location: str | None = None
) -> int:
    """Append every Avro file matched by ``glob`` to a raw table; return the
    rows appended. The whole match is read on every load."""
    return append_table(scan_avro_glob(spark, glob), table, location)


def load_source(spark: SparkSession, source: RawSource, lake: Lake | None = None) -> int:
    location = lake.table_location(source.table) if lake else None
    if source.kind == AVRO_ARCHIVE:
        return load_avro_append(spark, source.path, source.table, location)
    if source.kind in (CSV_POSITIONAL, CSV_DETECTED):
        return load_csv_append(
            spark, source.path, source.table, source.kind == CSV_POSITIONAL, location
        )
    raise ValueError(f"unknown source kind {source.kind!r}")


def lake_sources(lake: Lake) -> list[RawSource]:
    """The six sources of the raw layer at their lake paths: four landed CSV
    snapshots (customers by position) and two Avro archives."""
    return [
        RawSource(RAW_TABLE_OF["customers"], lake.landing("customers"), CSV_POSITIONAL),
        RawSource(RAW_TABLE_OF["stores"], lake.landing("stores"), CSV_DETECTED),
        RawSource(RAW_TABLE_OF["products"], lake.landing("products"), CSV_DETECTED),
        RawSource(RAW_TABLE_OF["supplies"], lake.landing("supplies"), CSV_DETECTED),
        RawSource(RAW_TABLE_OF["items"], lake.archive("items"), AVRO_ARCHIVE),
        RawSource(RAW_TABLE_OF["orders"], lake.archive("orders"), AVRO_ARCHIVE),
    ]


_REPORT = StructType(
    [StructField("table_name", StringType()), StructField("rows_loaded", LongType())]
)


def sync_raw_layer(
    spark: SparkSession, sources: Iterable[RawSource], lake: Lake | None = None
) -> DataFrame:
    """Append each source to its raw table and report rows appended per table.

    Sources load independently: each is its own Spark job, and the jobs are
    submitted together so the cluster runs them side by side. The report is
    one small row per table.
    """
    by_table: dict[str, list[RawSource]] = {}
    for source in sources:
        by_table.setdefault(source.table, []).append(source)

    def load_all(group: list[RawSource]) -> tuple[str, int]:
        # Sources of one table append one after the other.
        return group[0].table, sum(load_source(spark, s, lake) for s in group)

    with ThreadPoolExecutor(max_workers=max(1, len(by_table))) as pool:
        counts = list(pool.map(load_all, by_table.values()))
    return spark.createDataFrame(counts, _REPORT)


def land_all_batch_snapshots(
    spark: SparkSession, sources: Mapping[str, str], lake: Lake
) -> DataFrame:
    """Land each batch snapshot at its fixed path; report rows landed per entity.

    ``sources`` maps an entity (customers, products, stores, supplies) to its
    source CSV. A failing source fails the run.
    """
    unknown = set(sources) - set(BATCH_ENTITIES)
    if unknown:
        raise ValueError(f"not a batch entity: {sorted(unknown)}")
    rows = [
        (entity, land_snapshot(spark, sources[entity], lake.landing(entity)))
        for entity in BATCH_ENTITIES
        if entity in sources
    ]
    schema = StructType(
        [StructField("entity", StringType()), StructField("n_rows", LongType())]
    )
    return spark.createDataFrame(rows, schema)


def build_raw_layer(
    spark: SparkSession,
    batch_sources: Mapping[str, str],
    lake: Lake,
) -> DataFrame:
    """Land the batch snapshots at their fixed paths, then append all six
    sources (the landed CSVs and the two stream archives in the lake) to the
    raw tables. Reports ``rows_loaded`` by this run and ``rows_total`` per table."""
    land_all_batch_snapshots(spark, batch_sources, lake)
    loaded = sync_raw_layer(spark, lake_sources(lake), lake)
    totals = table_shape({name: spark.table(name) for name in RAW_TABLE_OF.values()})
    return loaded.join(totals.select("table_name", F.col("n_rows").alias("rows_total")), "table_name")
