"""End-to-end flows: snapshot to staged table, and message stream to staged
table, plus the streaming jobs of the raw and staging layers.

Each flow takes its input locations and a ``Lake``; all it writes goes below
the lake root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.lake import STREAM_ENTITIES, Lake
from larder.plans.models import MERGED_DB, STAGING_DB, store
from larder.plans.raw_layer import RAW_TABLE_OF, load_avro_append, load_csv_append
from larder.plans.staging import (
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    STAGED_CUSTOMERS,
    STAGED_ITEMS,
    STAGED_ORDERS,
    merged_columns,
    stage_customers,
    stage_items,
    stage_orders,
)
from larder.sources.avro import AVRO
from larder.sources.csv import land_snapshot
from larder.streaming.jobs import (
    AVAILABLE_NOW,
    archive_stream,
    dedupe_stream,
    incremental_load_archive,
    ingest_micro_batches,
    merge_stream,
    stage_stream,
)

_DECODERS = {"items": stage_items, "orders": stage_orders}
_COLUMNS = {"items": ITEM_COLUMNS, "orders": ORDER_COLUMNS}
_STAGED_TABLE = {"items": STAGED_ITEMS, "orders": STAGED_ORDERS}


def _entity(entity: str) -> str:
    if entity not in STREAM_ENTITIES:
        raise ValueError(f"not a message stream: {entity!r}")
    return entity


def customers_snapshot_to_staged(spark: SparkSession, source_csv: str, lake: Lake) -> DataFrame:
    """Land the customers snapshot, append it to the raw table by position and
    rebuild the staged customers table; returns the staged table."""
    landing = lake.landing("customers")
    land_snapshot(spark, source_csv, landing)
    raw = RAW_TABLE_OF["customers"]
    load_csv_append(spark, landing, raw, positional=True, location=lake.table_location(raw))
    return store(stage_customers(spark.table(raw)), STAGING_DB, STAGED_CUSTOMERS, lake)


def archive_messages(
    spark: SparkSession,
    entity: str,
    envelope_dir: str,
    lake: Lake,
    max_files: int | None = None,
    trigger: str = AVAILABLE_NOW,
):
    """Archive a message stream as Avro envelope files in the lake, with a
    checkpoint so that restarts store each message once."""
    entity = _entity(entity)
    stream = ingest_micro_batches(spark, envelope_dir, max_files)
    return archive_stream(stream, lake.archive(entity), lake.checkpoint(f"archive_{entity}"), trigger)


def item_messages_to_staged(
    spark: SparkSession, envelope_dir: str, lake: Lake, max_files: int | None = None
) -> DataFrame:
    """Archive the item stream, append the archive to the raw table and
    rebuild the staged items table; returns the staged table.

    The archive is read through its commit log, so only committed files load.
    """
    archive_messages(spark, "items", envelope_dir, lake, max_files)
    raw = RAW_TABLE_OF["items"]
    load_avro_append(spark, lake.archive("items"), raw, lake.table_location(raw))
    return store(stage_items(spark.table(raw)), STAGING_DB, STAGED_ITEMS, lake)


def stage_message_stream(
    spark: SparkSession,
    entity: str,
    envelope_dir: str,
    lake: Lake,
    max_files: int | None = None,
    trigger: str = AVAILABLE_NOW,
    table: str | None = None,
):
    """Decode envelopes as they arrive and append them to the staged table of
    the stream (items or orders), or to ``table``."""
    entity = _entity(entity)
    name = table or f"{STAGING_DB}.{_STAGED_TABLE[entity]}"
    return stage_stream(
        ingest_micro_batches(spark, envelope_dir, max_files),
        _DECODERS[entity],
        name,
        lake.checkpoint(f"stage_{entity}_stream"),
        lake.table_location(name) + "/stream",
        trigger,
    )


def dedupe_item_stream(
    spark: SparkSession,
    envelope_dir: str,
    lake: Lake,
    max_files: int | None = None,
    trigger: str = AVAILABLE_NOW,
    table: str | None = None,
):
    """Stage the item stream into the staged items table (or ``table``),
    keeping each distinct decoded row once."""
    name = table or f"{STAGING_DB}.{STAGED_ITEMS}"
    return dedupe_stream(
        ingest_micro_batches(spark, envelope_dir, max_files),
        stage_items,
        name,
        lake.checkpoint("dedupe_items_stream"),
        lake.table_location(name) + "/distinct-stream",
        trigger,
    )


def live_table(entity: str) -> str:
    """The name under which a merged stream is read; ``merged.<entity>`` is the
    table that batch merges write."""
    return f"{MERGED_DB}.{_entity(entity)}_live"


def merge_message_stream(
    spark: SparkSession,
    entity: str,
    envelopes: DataFrame,
    lake: Lake,
    trigger: str = AVAILABLE_NOW,
):
    """Upsert a stream of envelopes (items or orders) by id into its live table."""
    name = live_table(entity)
    return merge_stream(
        envelopes,
        _DECODERS[entity],
        name,
        "id",
        "pubsub_event_timestamp",
        merged_columns(_COLUMNS[entity]),
        lake.checkpoint(f"merge_{entity}_stream"),
        lake.table_location(name),
        trigger,
    )


def order_messages_to_merged(
    spark: SparkSession, envelope_dir: str, lake: Lake, max_files: int | None = None
) -> DataFrame:
    """Archive the order stream, load each archived file once into the raw table
    and merge it by order id; returns the live orders, one row per id.

    All three steps keep a checkpoint, so a rerun after a stop goes on where
    each of them was.
    """
    archive_messages(spark, "orders", envelope_dir, lake, max_files)
    incremental_load_stream_archive(spark, "orders", lake)
    archived = ingest_micro_batches(spark, lake.archive("orders"), max_files, file_format=AVRO)
    merge_message_stream(spark, "orders", archived, lake)
    return spark.table(live_table("orders"))


def incremental_load_items(spark: SparkSession, lake: Lake, trigger: str = AVAILABLE_NOW):
    """Append to the raw items table only the archive files not loaded
    before."""
    return incremental_load_stream_archive(spark, "items", lake, trigger)


def incremental_load_stream_archive(
    spark: SparkSession, entity: str, lake: Lake, trigger: str = AVAILABLE_NOW
):
    """Append to the raw table of a stream (items or orders) only the archive
    files not loaded before."""
    entity = _entity(entity)
    raw = RAW_TABLE_OF[entity]
    return incremental_load_archive(
        spark,
        lake.archive(entity),
        raw,
        lake.checkpoint(f"incremental_load_{entity}"),
        lake.table_location(raw),
        trigger,
    )
