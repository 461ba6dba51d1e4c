"""Streaming jobs over message envelopes.

Sources are folders of envelope files read with Structured Streaming's file
source, which records the files it has taken in the checkpoint. Archives are
written by a file sink (exactly-once through its commit log), tables by
``foreachBatch`` loads that a replay does not repeat. Every job can run continuously with a processing
time trigger, or with ``available_now`` to consume what is there and stop.
A stopped job restarts from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from larder.functions.messages import ENVELOPE_SCHEMA
from larder.operators.merge import latest_by_key, latest_by_key_sql, upsert_latest
from larder.sources.avro import AVRO, AVRO_COMPRESSION
from larder.sources.tables import (
    append_once,
    materialize_table,
    materialize_view,
    prepare_for_streams,
    remove_own_folder,
    table_exists,
    table_location,
)

AVAILABLE_NOW = "available_now"

# Spark skips files much older than the newest one it took. A restored or copied
# archive keeps old dates, so no file counts as too old here.
ANY_AGE = {"maxFileAge": "36500d"}


def ingest_micro_batches(
    spark: SparkSession,
    path: str,
    max_files: int | None = None,
    schema: StructType = ENVELOPE_SCHEMA,
    file_format: str = "parquet",
) -> DataFrame:
    """Envelopes arriving as files in ``path``, as a stream.

    Each micro-batch takes at most ``max_files`` files not taken before.
    """
    if max_files is not None and max_files < 1:
        raise ValueError("max_files must be a positive whole number")
    reader = spark.readStream.schema(schema).format(file_format).options(**ANY_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(path)


def _trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _finish(query: StreamingQuery, trigger: str) -> StreamingQuery:
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def archive_stream(
    stream: DataFrame, dest: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Write envelopes, unparsed, as Avro files under ``dest``.

    The file sink commits each micro-batch once, so restarts from
    ``checkpoint`` neither lose nor repeat envelopes; a run with no new input
    adds nothing.
    """
    writer = (
        stream.select("message", "timestamp")
        .writeStream.format(AVRO)
        .options(**AVRO_COMPRESSION)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _finish(_trigger(writer, trigger).start(dest), trigger)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps for a stream in its checkpoint, the same after restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]


def append_stream_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    location: str | None = None,
    trigger: str = AVAILABLE_NOW,
    each: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    after: Callable[[int], None] = lambda batch_id: None,
) -> StreamingQuery:
    """Append a stream's rows to a table, each micro-batch exactly once; the table
    is created at ``location`` when absent.

    Batch loads and other streams may append to the same table: every
    micro-batch is a load of its own, named by stream and batch number, and a
    replay finds it in place. ``each`` is applied to a micro-batch before it is
    written, and ``after`` is called once it is.
    """
    spark = stream.sparkSession
    prepare_for_streams(spark, table, stream.schema, location)

    def append(batch: DataFrame, load: str) -> None:
        append_once(each(batch), table, load)
        spark.catalog.refreshTable(table)  # micro-batches have a session of their own
        after(int(load.rsplit("-", 1)[1]))

    return run_batches(stream, append, checkpoint, trigger)


def run_batches(
    stream: DataFrame, run: Callable[[DataFrame, str], None], checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Call ``run`` with each micro-batch and its name, the same when it is replayed:
    the stream's id and the batch number."""
    stream_id = None

    def named(batch: DataFrame, batch_id: int) -> None:
        nonlocal stream_id
        stream_id = stream_id or _stream_id(batch.sparkSession, checkpoint)
        run(batch, f"{stream_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(named).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, trigger).start(), trigger)


def stage_stream(
    stream: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    location: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Decode envelopes as they arrive and append them to a staged table."""
    return append_stream_to_table(decode(stream), table, checkpoint, location, trigger)


def dedupe_stream(
    stream: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    location: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Decode envelopes and append each distinct decoded row once.

    Rows seen so far are kept as streaming state in the checkpoint, keyed by
    the whole row, so a repeat is dropped however late it arrives; the state
    store shards the keys over the shuffle partitions. State grows with the
    number of distinct rows: run with the RocksDB state store for large
    streams.

    Spark's streaming deduplication has no map-side combine, so copies are
    first dropped within each Arrow batch of each partition; a row repeated
    many times then reaches the stateful step about once per batch instead
    of once per copy.
    """

    def drop_batch_duplicates(batches):
        # Nested, so it ships to the Python workers by value and needs no
        # import of this package there.
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.group_by(batch.schema.names, use_threads=False).aggregate([]).to_batches()

    decoded = decode(stream)
    local = decoded.mapInArrow(drop_batch_duplicates, decoded.schema)
    return append_stream_to_table(
        local.dropDuplicates(decoded.columns), table, checkpoint, location, trigger
    )


def reduce_stream(
    rows: DataFrame,
    table: str,
    reduce: Callable[[DataFrame], DataFrame],
    view_sql: str,
    checkpoint: str,
    location: str,
    trigger: str = AVAILABLE_NOW,
    rewrite_every: int = 100,
) -> StreamingQuery:
    """Keep ``table`` up to date with a stream whose rows can be reduced in parts.

    ``reduce`` merges rows with the same key and keeps their columns, so reducing
    reduced parts equals reducing all rows at once. Each micro-batch is reduced and
    appended to ``<table>_changes``, and ``table`` is the view ``view_sql`` over it.
    After every ``rewrite_every`` micro-batches the changes are reduced together,
    which keeps reads fast. Older rewrites of this run are removed, except the last
    but one, which readers may still have open.
    """
    spark = rows.sparkSession
    changes = f"{table}_changes"
    rewritten: list[str] = []

    def rewrite(batch_id: int) -> None:
        if (batch_id + 1) % rewrite_every:
            return
        materialize_table(reduce(spark.table(changes)), changes, location)
        rewritten.append(table_location(spark, changes))
        if len(rewritten) > 2:
            remove_own_folder(spark, rewritten.pop(0))

    prepare_for_streams(spark, changes, rows.schema, f"{location}/first")
    materialize_view(spark, view_sql, table)
    return append_stream_to_table(rows, changes, checkpoint, None, trigger, reduce, rewrite)


def merge_stream(
    stream: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    table: str,
    key: str,
    time_col: str,
    columns: Sequence[str],
    checkpoint: str,
    location: str,
    trigger: str = AVAILABLE_NOW,
    rewrite_every: int = 100,
) -> StreamingQuery:
    """Upsert each micro-batch into ``table`` by ``key``, the latest version
    winning (see ``latest_by_key`` and ``reduce_stream``).

    The result ignores arrival order and repeats, so a replayed micro-batch
    changes nothing and a late row with an older time never replaces a newer one.
    """

    def latest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, key, time_col, columns)

    view = latest_by_key_sql(f"{table}_changes", key, time_col, columns)
    rows = decode(stream).select(*columns)
    return reduce_stream(rows, table, latest, view, checkpoint, location, trigger, rewrite_every)


def merge_into_table(
    spark: SparkSession,
    incoming: DataFrame,
    table: str,
    key: str,
    time_col: str,
    columns: Sequence[str],
    location: str,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``table`` by key, latest version winning; new
    keys are inserted, changed keys updated, and the same input again changes
    nothing.

    The merged rows are written as a new version of the table (see
    ``materialize_table``), since a Parquet table cannot be rewritten in place
    while it is read. Versions are stored in ``buckets`` hash buckets of the
    key (the session's shuffle partitions by default), so the next merge
    reads the current table already partitioned by key and shuffles only the
    incoming rows.
    """
    current = spark.table(table) if table_exists(spark, table) else None
    merged = upsert_latest(current, incoming, key, time_col, list(columns))
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize_table(merged, table, location, bucket_by=key, buckets=buckets)


def incremental_load_archive(
    spark: SparkSession,
    archive: str,
    table: str,
    checkpoint: str,
    location: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append to ``table`` only the archive files no earlier run loaded.

    The file source lists ``archive`` and records every file it takes in the
    checkpoint, so reruns load each file once, a run with no new files
    appends nothing, and a run stopped midway resumes without skipping or
    repeating a file. The schema comes from the Avro files themselves.
    """
    schema = spark.read.format(AVRO).load(archive).schema
    stream = spark.readStream.schema(schema).format(AVRO).options(**ANY_AGE).load(archive)
    return append_stream_to_table(stream, table, checkpoint, location, trigger)
