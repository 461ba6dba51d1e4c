"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key whose rate is its quality weight
(Efraimidis and Spirakis); a source's documents with the smallest keys are its
weighted sample. A source is read in whole epochs first, and the sample fills
what is left of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.work import running_totals, stored

# White space between words, as a Java character class.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def clean_share(text: Column) -> Column:
    """Quality weight from 0.1 to 1: falls with the share of symbols in a text."""
    clean = F.length(F.translate(text, "#*$%&|<>!", "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.pow(clean, F.lit(4.0)), F.lit(0.1)), F.lit(0.1))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float
) -> DataFrame:
    """Targets per source from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    ``total_share`` of all sizes by weight. No target exceeds ``max_epochs``
    times its source's size; what is cut off is shared again.

    With the sources sorted by cap over weight, the fill level (target per unit
    of weight) rises while sources are capped and falls after, so its maximum
    over all sources is the final level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(
        sources.withColumn("one", F.lit(1)), [F.asc_nulls_last("source")], ["one", "source_size"]
    )
    turn = F.array(*[F.lit(float(w)) for w in weights])
    capped = ranked.select(
        "source",
        "source_size",
        F.col("before_one").alias("source_rank"),
        F.col("before_source_size").alias("source_start"),
        turn[(F.col("before_one") % len(weights)).cast("int")].alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    )
    capped = running_totals(capped, [F.col("cap") / F.col("weight"), F.col("source_rank")], ["cap", "weight"])
    capped = stored(capped)
    whole = capped.agg(
        (F.sum("source_size") * total_share).alias("all_target"), F.sum("weight").alias("all_weight")
    )
    level = capped.crossJoin(F.broadcast(whole)).agg(
        F.max(
            (F.col("all_target") - F.col("before_cap")) / (F.col("all_weight") - F.col("before_weight"))
        ).alias("level")
    )
    return capped.crossJoin(F.broadcast(level)).select(
        "source",
        "source_size",
        "source_rank",
        "source_start",
        F.least("cap", F.col("level") * F.col("weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_epochs: float = 2,
    whole_documents: bool = False,
    seed: int = 0,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document a mix takes.

    Returns ``doc_id, source, size, source_size, target, taken``, one row per
    input row, and the columns named in ``extra``. ``taken`` counts repeats. The
    last sampled document of a source is cut to meet its target exactly; with
    ``whole_documents`` it is taken whole if at least half of it fits. Documents
    without words are taken 0 times. The draw depends on id, text and ``seed``
    only, so reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            *extra,
            word_count(F.col("text")).alias("size"),
            (-F.log(uniform) / clean_share(F.col("text"))).alias("draw"),
        )
    )
    targets = stored(source_targets(sized, weights, total_share, max_epochs))
    planned = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = running_totals(planned.drop("name"), ["source_rank", "draw", "doc_id"], ["size"])
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    room = (
        F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
        - (F.col("before_size") - F.col("source_start"))
    )
    if whole_documents:
        sampled = F.when((room > 0) & (room * 2 >= F.col("size")), F.col("size")).otherwise(0)
    else:
        sampled = F.greatest(F.least(room, "size"), F.lit(0))
    return placed.select(
        "doc_id",
        "source",
        *extra,
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + sampled).cast("long").alias("taken"),
    )
