"""Drop lines that many documents repeat, such as menus and legal notices.

Only DataFrame functions run here. Lines travel as 128-bit hashes, range-partitioned
and sorted by hash, document and position. One pass in that order marks where each
document first holds a line. The result is a bitmap per document, so texts are read
only where a caller applies it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.work import stored, with_keys

SPACES = " \t\n\x0b\x0c\r"

# A number of a keep bitmap that drops none of its 64 lines.
ALL_KEPT = -1


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines to keep, for documents that lose any.

    Lines are compared without surrounding white space and with A-Z in lower
    case. A line of at least ``min_chars`` characters found under at least
    ``min_docs`` different ids stays only in the document with the largest id.

    Returns ``id_key, text_key, n_dropped, keep``. ``keep`` holds 64 lines in each
    number, the first in the lowest bit; a set bit keeps the line. It ends with the
    last number that drops one. Repeated rows share one result.
    """
    in_document = Window.partitionBy("hash", "more_hash", "id_key").orderBy("at")
    line = F.translate(
        F.btrim("line", F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase
    )
    lines = stored(
        with_keys(docs)
        .select("id_key", "text_key", F.posexplode(text_lines(F.col("text"))).alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .select("id_key", "text_key", "at", line.alias("line"))
        .where(F.length("line") >= min_chars)
        .select(
            F.xxhash64("line").alias("hash"),
            F.xxhash64(F.lit(1), "line").alias("more_hash"),
            "id_key",
            "text_key",
            "at",
        )
        .repartitionByRange("hash", "more_hash", "id_key")
        .withColumn("is_first", F.row_number().over(in_document) == 1)
    )
    # A frequent line spans several ranges; each sends one partial count on.
    repeated = (
        lines.where("is_first")
        .groupBy("hash", "more_hash")
        .agg(F.count("*").alias("n_docs"), F.max("id_key").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped = (
        lines.join(repeated, ["hash", "more_hash"])
        .where("id_key <> keeper")
        .groupBy("id_key", "text_key", F.expr("int(at div 64)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, at % 64))").alias("gone"))
    )
    before = F.lag("word", 1, -1).over(Window.partitionBy("id_key", "text_key").orderBy("word"))
    filled = F.transform(
        F.array_sort(F.collect_list(F.struct("word", "n_whole", "gone"))),
        lambda w: F.concat(F.array_repeat(F.lit(ALL_KEPT).cast("long"), w["n_whole"]), F.array(F.bitwise_not(w["gone"]))),
    )
    return (
        dropped.withColumn("n_whole", F.col("word") - before - 1)
        .groupBy("id_key", "text_key")
        .agg(F.sum(F.bit_count("gone")).alias("n_dropped"), F.flatten(filled).alias("keep"))
    )


def kept_text(text: Column, keep: Column) -> Column:
    """Apply a bitmap: the kept lines, joined by line breaks."""
    def stays(_: Column, at: Column) -> Column:
        return F.getbit(F.coalesce(F.get(keep, (at / 64).cast("int")), F.lit(ALL_KEPT)), at % 64) == 1

    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(text_lines(text), stays), "\n")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_lines`` before dropping,
    ``n_dropped`` and the ``keep`` bitmap (null: all lines stay), one row per
    input row. See ``keep_bitmaps`` for the rule."""
    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    return (
        with_keys(docs)
        .join(bitmaps, ["id_key", "text_key"], "left")
        .select(
            "doc_id",
            kept_text(F.col("text"), F.col("keep")).alias("text"),
            F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
            "keep",
        )
    )
