"""Spark session defaults and shared storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: instants are shown and parsed in UTC, and
# adaptive execution re-plans joins and partition counts from runtime sizes.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Keeps streaming state (seen rows, latest versions) off the JVM heap.
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, app_name: str = "larder", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the library's defaults; ``conf`` (Spark settings by
    their full names) overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, as every job expects."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir
    (or that the application set), or None when there is none."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
