"""Connected components of a graph held as a table of links.

Each round makes every node point its larger neighbours, then its smaller
ones, at the smallest node it knows (alternating large and small stars). The
links always keep the graph connected as it was, their number never grows, and
a chain of n nodes collapses to a star in about log n rounds. A node with very
many neighbours is a grouped ``min`` followed by a join, never a collected
list, and each round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(``id``, ``component``) for every node that has a link to another node;
    ``component`` is the smallest node reachable. NULL ends and self-links are
    ignored, repeated links count once, so nodes without links have no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col(left).cast("bigint"), F.col(right).cast("bigint")
    # Every link is kept once, from its larger node u to its smaller node v.
    links = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _summary(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (
            both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(roots, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
            .checkpoint()
        )
        after = _summary(small)
        links = small
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
