"""Avro archives of message envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Avro is an external module; its short name is not registered in every
# deployment, while the class name always resolves when the module is present.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Messages are mostly ids as text, which take about half the space in this format.
AVRO_COMPRESSION = {"compression": "zstandard"}


def scan_avro_glob(spark: SparkSession, glob: str) -> DataFrame:
    """Every Avro file matched by ``glob``, with the schema stored in the files.

    Files without a ``.avro`` extension are read too. A pattern that matches no
    file raises an error instead of giving an empty result.
    """
    return spark.read.format(AVRO).option("ignoreExtension", "true").load(glob)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 0) -> None:
    """Write ``df`` as Avro files under ``path``, of at most ``rows_per_file`` rows if given."""
    df.write.format(AVRO).mode(mode).options(**AVRO_COMPRESSION, maxRecordsPerFile=rows_per_file).save(path)
