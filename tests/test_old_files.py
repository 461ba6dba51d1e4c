"""Streams take files of any age, once."""

import os
import time

from larder.streaming.jobs import ingest_micro_batches


def test_a_file_dated_weeks_back_is_loaded_once(spark, scratch):
    source, sink, state = (f"{scratch}/{name}" for name in ("in", "out", "state"))

    def add(n, days_old):
        part = f"{scratch}/part-{n}"
        rows = spark.range(n).selectExpr("cast(cast(id as string) as binary) as message", "id as timestamp")
        rows.coalesce(1).write.parquet(part)
        os.makedirs(source, exist_ok=True)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.link(f"{part}/{name}", f"{source}/{n}-{name}")
        then = time.time() - days_old * 86_400
        os.utime(f"{source}/{n}-{name}", (then, then))

    def load():
        stream = ingest_micro_batches(spark, source).writeStream.option("checkpointLocation", state)
        stream.format("parquet").trigger(availableNow=True).start(sink).awaitTermination()
        return spark.read.parquet(sink).count()

    add(10, 0)
    assert load() == 10
    add(5, 30)
    assert load() == 15
    assert load() == 15
