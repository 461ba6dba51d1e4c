"""Intermediate tables go when they are no longer needed."""

import os
import subprocess
import sys

from larder.llm.work import stored, stored_alone


def folders(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {name for name in os.listdir(root) if name.startswith("work-")}


def test_tables_stored_on_the_way_are_deleted(spark):
    before = folders(spark)
    kept = stored_alone(lambda: stored(stored_alone(lambda: stored(spark.range(5))).where("id > 1")))
    assert kept.count() == 3
    assert len(folders(spark) - before) == 1


def test_no_table_outlives_the_session(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from larder.llm.work import stored
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext.setCheckpointDir({str(tmp_path)!r})
assert stored(spark.range(3)).count() == 3
spark.stop()
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    subprocess.run([sys.executable, "-c", script], check=True, env=os.environ | {"PYTHONPATH": path}, timeout=300)
    assert not [name for _, names, _ in os.walk(tmp_path) for name in names if name.startswith("work-")]
