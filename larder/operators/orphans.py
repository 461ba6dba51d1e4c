"""Keys that point at nothing: references with no matching parent row.

The referencing side is counted per key first (a partial aggregate, so a
key held by many rows shrinks to one row per partition before any shuffle),
and the parent side is reduced to its distinct keys. Both results are
partitioned by the key, so the join that follows needs no further shuffle; when either side turns out small at run time, adaptive execution
broadcasts it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_keys(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    count_name: str,
) -> DataFrame:
    """Each distinct non-NULL ``child_key`` equal to no ``parent_key``, with the
    number of child rows holding it. Keys match exactly (case, spaces,
    Unicode)."""
    counts = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    )
    known = (
        parent.select(F.col(parent_key).alias("_known"))
        .where(F.col("_known").isNotNull())
        .distinct()
    )
    # A left join with a NULL test rather than an anti join: Spark would push
    # an anti join below the count and shuffle every referencing row.
    joined = counts.join(known, counts[child_key] == known["_known"], "left")
    return joined.where(F.col("_known").isNull()).select(child_key, count_name)
