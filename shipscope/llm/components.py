"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipscope.llm.common import durable


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one type that can be ordered. Large-star and small-star steps alternate: every
    node ties its larger, then its smaller neighbours to the least node it sees, until the graph is
    one star for each component. The table never holds more than the links it began with and one row
    for each node; each pass is stored, so a lost executor costs one pass.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = durable(ordered.where("a <> b").distinct())
    state = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")
        )
        stars = durable(small.where("a <> b").distinct())
        previous, state = state, _fingerprint(stars)
        if state == previous:
            break
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
