"""Folder layout of the lake: landed snapshots, stream archives, raw tables.

Every path is below one root, which should be shared storage that all
executors reach (an object-store prefix or a distributed file system).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from larder.session import checkpoint_dir

# Session setting that names the lake root; without it the lake lives in the
# shared checkpoint folder, or else in the warehouse folder.
LAKE_ROOT_CONF = "larder.lake.root"

# Batch entities landed as CSV snapshots and stream entities archived as Avro.
BATCH_ENTITIES = ("customers", "products", "stores", "supplies")
STREAM_ENTITIES = ("items", "orders")


@dataclass(frozen=True)
class Lake:
    root: str

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Lake":
        """The lake named by the session (``larder.lake.root``), else a
        ``lake`` folder in the shared checkpoint folder, else in the
        warehouse folder."""
        root = spark.conf.get(LAKE_ROOT_CONF, None)
        if not root:
            shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
            root = shared.rstrip("/") + "/lake"
        return cls(root)

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def landing(self, entity: str) -> str:
        """Fixed landing path of a batch snapshot."""
        return self._join("raw", "batch", f"raw_{entity}.csv")

    def archive(self, entity: str) -> str:
        """Folder of Avro envelope files for a message stream."""
        return self._join("raw", "streaming", entity, "output")

    def archive_glob(self, entity: str) -> str:
        return self.archive(entity) + "/*"

    def table_location(self, qualified_name: str) -> str:
        """Storage folder of a raw table or model."""
        return self._join("warehouse", *qualified_name.split("."))

    def checkpoint(self, job: str) -> str:
        """Checkpoint folder of a streaming job."""
        return self._join("_checkpoints", job)

    def work(self, job: str) -> str:
        """A new folder for intermediate results of one run of a job."""
        return self._join("_work", f"{job}-{uuid.uuid4().hex}")
