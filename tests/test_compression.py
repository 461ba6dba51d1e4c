"""Tables and archives are stored compactly."""

import glob

from larder.sources.avro import write_avro
from larder.sources.tables import append_once, append_table, materialize_table, prepare_for_streams


def test_archives_are_compact_and_split_by_rows(spark, scratch):
    rows = spark.range(10).selectExpr("cast('a' as binary) as message", "id as timestamp").coalesce(1)
    write_avro(rows, f"{scratch}/archive", rows_per_file=4)
    files = glob.glob(f"{scratch}/archive/*.avro")
    assert len(files) == 3
    assert all(b"zstandard" in open(name, "rb").read(500) for name in files)


def test_tables_are_compact(spark, scratch):
    rows = spark.range(10)
    for name in ("replaced", "bucketed", "appended", "streamed"):
        spark.sql(f"DROP TABLE IF EXISTS compact_{name}")
    materialize_table(rows, "compact_replaced", f"{scratch}/replaced")
    materialize_table(rows, "compact_bucketed", f"{scratch}/bucketed", bucket_by="id", buckets=2)
    append_table(rows, "compact_appended", f"{scratch}/appended")
    prepare_for_streams(spark, "compact_streamed", rows.schema, f"{scratch}/streamed")
    append_once(rows, "compact_streamed", "load")
    for name in ("replaced", "bucketed", "appended", "streamed"):
        files = glob.glob(f"{scratch}/{name}/**/*.parquet", recursive=True)
        assert files and all(".zstd." in path for path in files)
