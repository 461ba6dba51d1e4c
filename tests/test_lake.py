"""Lake layout and the session's choice of lake root."""

from larder.lake import LAKE_ROOT_CONF, Lake


def test_paths():
    lake = Lake("s3a://bucket/retail/")
    assert lake.landing("stores") == "s3a://bucket/retail/raw/batch/raw_stores.csv"
    assert lake.archive("items") == "s3a://bucket/retail/raw/streaming/items/output"
    assert lake.table_location("raw_batch.customers") == "s3a://bucket/retail/warehouse/raw_batch/customers"
    assert lake.checkpoint("archive_items") == "s3a://bucket/retail/_checkpoints/archive_items"
    assert lake.work("q") != lake.work("q")


def test_root_from_session(spark):
    spark.conf.set(LAKE_ROOT_CONF, "/lakes/one")
    try:
        assert Lake.from_session(spark).root == "/lakes/one"
    finally:
        spark.conf.unset(LAKE_ROOT_CONF)
    assert Lake.from_session(spark).root.endswith("/lake")
    assert Lake.from_session(spark).root.startswith(spark.sparkContext.getCheckpointDir())
