"""Exact positions in a shuffled or sorted order without sorting a whole group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(*columns: str | Column, seed: int = 0) -> Column:
    """A number from 0 to below 1 that the values and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def positions(rows: DataFrame, group: str, at: str, order: list[str], size: str | None = None) -> DataFrame:
    """``rows`` with each row's place in its group, ordered by ``at`` and then by ``order``.

    ``group`` holds no nulls and ``at`` lies from 0 to below 1, spread evenly. The range of ``at``
    is cut into as many cells as the square root of the row count, so that neither the rows of a
    cell nor the cells of a group are many, even if one group has most rows. Adds ``place`` (from
    0) and ``group_rows``; with ``size`` also ``size_before`` and ``group_size``, its sums over the
    rows ahead and over the group. ``rows`` is read twice and should be stored.
    """
    cells = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("cell", F.least(F.floor(F.col(at) * cells), F.lit(cells - 1)).cast("long"))
    weight = F.col(size).cast("long") if size else F.lit(0).cast("long")
    ahead = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_sums = rows.groupBy(group, "cell").agg(F.count("*").alias("n"), F.sum(weight).alias("s"))
    offsets = cell_sums.select(
        group,
        "cell",
        F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("rows_ahead"),
        F.coalesce(F.sum("s").over(ahead), F.lit(0)).alias("size_ahead"),
        F.sum("n").over(Window.partitionBy(group)).alias("group_rows"),
        F.sum("s").over(Window.partitionBy(group)).alias("group_size"),
    )
    inside = Window.partitionBy(group, "cell").orderBy(at, *order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    out = (
        rows.withColumn("place", F.row_number().over(inside).cast("long") - 1)
        .withColumn("size_before", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        .join(offsets, [group, "cell"])
        .withColumn("place", F.col("place") + F.col("rows_ahead"))
        .withColumn("size_before", F.col("size_before") + F.col("size_ahead"))
        .drop("cell", "rows_ahead", "size_ahead")
    )
    return out if size else out.drop("size_before", "group_size")
