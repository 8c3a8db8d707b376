"""Remoteness: mean great-circle distance from each customer to its k nearest other customers.

Customers share their zip's point, so the work runs over distinct places weighted by their number of
customer rows. A place with more than k rows has all its neighbours at distance 0. For the others, an
exact search uses cubes around unit vectors on the sphere (no pole or date-line cases), whose sides are
halved from level to level:

* of the cubes that a place lies in, the smallest with more than k rows is found from the rows per cube.
  All k neighbours then lie nearer than twice its side, since its diagonal is shorter;
* the place meets only those in the 27 cubes of twice that side around it. So it is compared with a few
  places in a city as in the country, however many there are in all;
* these, plus ``w - 1`` copies of the place itself at distance 0, are ranked by distance and the k smallest
  summed with a running weight.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.functions.delivery import haversine_km
from shipscope.session import ensure_checkpoint_dir
from shipscope.sources.tables import Tables

# Side of the smallest cubes, about 200 m on the ground.
SMALLEST = 2.0**-15
_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _unit_vectors(df: DataFrame) -> DataFrame:
    lat = F.radians("latitude")
    lng = F.radians("longitude")
    return df.withColumns(
        {"__x": F.cos(lat) * F.cos(lng), "__y": F.cos(lat) * F.sin(lng), "__z": F.sin(lat)}
    )


def _cells(df: DataFrame) -> DataFrame:
    """The cube of each point at its ``level``; sides are 2 at level 0 and half as long at each next one."""
    side = F.pow(F.lit(2.0), 1 - F.col("level"))
    return df.withColumns({f"__c{a}": F.floor(F.col(f"__{a}") / side) for a in "xyz"})


def places_around(base: DataFrame, k: int, start_side: float | None = None) -> DataFrame:
    """Each place of up to k copies (``q_latitude``, ``q_longitude``) with others, among them all that its k
    nearest copies lie at, with their weight ``wt`` and distance ``d`` in km."""
    finest = math.ceil(math.log2(2 / (start_side or SMALLEST)))
    place, cube = ["latitude", "longitude"], ["level", "__cx", "__cy", "__cz"]

    def at_levels(df: DataFrame, first: int, last: int) -> DataFrame:
        return _cells(df.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last)))))

    alone = base.where(F.col("w") <= k)
    full = at_levels(base, 0, finest).groupBy(*cube).agg(F.sum("w").alias("__n")).where(F.col("__n") > k)
    smallest = at_levels(alone, 0, finest).join(full, cube).groupBy(*place).agg(F.max("level").alias("level"))
    # At level -1 the cubes around a place hold all others.
    level = (F.coalesce("level", F.lit(0)) - 1).alias("level")
    searched = _cells(alone.join(smallest, place, "left").select(*place, "__x", "__y", "__z", level))
    around = F.array(*[F.struct(*((F.col(f"__c{a}") + d).alias(f"__c{a}") for a, d in zip("xyz", o))) for o in _OFFSETS])
    q = searched.select("level", *(F.col(c).alias(f"q_{c}") for c in (*place, "__x", "__y", "__z")), F.inline(around))
    gap = sum(F.pow(F.col(f"__{a}") - F.col(f"q___{a}"), 2) for a in "xyz")
    other = (F.col("latitude") != F.col("q_latitude")) | (F.col("longitude") != F.col("q_longitude"))
    pairs = q.join(at_levels(base, -1, finest - 1), cube).where(other & (gap <= F.pow(F.lit(4.0), 1 - F.col("level"))))
    return pairs.select(
        "q_latitude",
        "q_longitude",
        F.col("w").alias("wt"),
        haversine_km(F.col("q_latitude"), F.col("q_longitude"), F.col("latitude"), F.col("longitude")).alias("d"),
    )


def weighted_knn_mean(places: DataFrame, k: int, start_side: float | None = None) -> DataFrame:
    """For weighted places (``latitude``, ``longitude``, ``w``), each given once: the mean distance in km from
    one copy of the place to its k nearest other copies (copies of the same place are at distance 0).
    Returns (``latitude``, ``longitude``, ``remoteness``). ``start_side`` is the side of the smallest cubes."""
    ensure_checkpoint_dir(places.sparkSession)
    base = _unit_vectors(places).checkpoint()
    pairs = places_around(base, k, start_side)
    selves = base.where(F.col("w").between(2, k)).select(
        F.col("latitude").alias("q_latitude"), F.col("longitude").alias("q_longitude"), (F.col("w") - 1).alias("wt"), F.lit(0.0).alias("d")
    )
    order = Window.partitionBy("q_latitude", "q_longitude").orderBy("d", "wt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.unionByName(selves).withColumn("__prev", F.sum("wt").over(order) - F.col("wt"))
    take = F.least(F.col("wt"), F.lit(k) - F.col("__prev"))
    found = ranked.where(F.col("__prev") < k).groupBy(F.col("q_latitude").alias("latitude"), F.col("q_longitude").alias("longitude"))
    crowded = base.where(F.col("w") > k).select("latitude", "longitude", F.lit(0.0).alias("remoteness"))
    return found.agg((F.sum(take * F.col("d")) / k).alias("remoteness")).unionByName(crowded)


def neighbor_remoteness(spark: SparkSession, path: str, k: int = 20, start_side: float | None = None) -> DataFrame:
    """For every customer id with a zip point: the mean haversine km to its ``k`` nearest other
    customer rows (rows at the same zip count at distance 0). Fails when ``k`` or fewer rows
    have a point."""
    t = Tables.at(spark, path)
    cust = t.customers.select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip"))
    points = t.zip_points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = points.select(F.col("zip_code_prefix").alias("zip"), "latitude", "longitude")
    rows = cust.join(pts, "zip")
    weights = rows.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w"))
    total = weights.agg(F.sum("w")).first()[0] or 0
    if total <= k:
        raise ValueError(f"neighbor_remoteness needs more than k={k} customer rows with a point, found {total}")
    scores = weighted_knn_mean(weights, k, start_side)
    return rows.join(scores, ["latitude", "longitude"]).select(
        "customer_id", "customer_unique_id", "latitude", "longitude", "remoteness"
    )
