"""Reusable statistics over DataFrames: rates per group, buckets, histograms, quantiles,
summaries, correlations, kernel densities and running shares.

Each is one or two aggregates; only bounded results (quantile edges, a min and max) ever reach
the driver, and they come back as broadcast literals in the next plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipscope.session import ensure_checkpoint_dir
from shipscope.sources.tables import broadcast_if_bounded


def rate_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    condition: Column,
    rows: str = "rows",
    hits: str = "on_time",
    rate: str = "otd",
    more_than: int | None = None,
    at_least: int | None = None,
) -> DataFrame:
    """Rows, matching rows and their percentage per group; groups kept when rows > more_than
    (or >= at_least). The shape of every on-time-delivery query."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows),
        F.count_if(F.coalesce(condition, F.lit(False))).alias(hits),
    )
    if more_than is not None:
        out = out.where(F.col(rows) > more_than)
    if at_least is not None:
        out = out.where(F.col(rows) >= at_least)
    return out.withColumn(rate, (F.lit(100.0) * F.col(hits) / F.col(rows)).cast("double"))


def right_closed_bucket(col: str | Column, edges: Sequence[float]) -> Column:
    """Upper edge of the right-closed bucket (e_i, e_i+1] holding the value; NULL outside."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(hi)) if expr is None else expr.when(cond, F.lit(hi))
    return expr


def left_closed_label(col: str | Column, edges: Sequence[float], labels: Sequence[str], last_closed: bool = True) -> Column:
    """Label of the left-closed bucket [e_i, e_i+1); the last bucket also holds its upper edge
    when ``last_closed``; NULL outside."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    n = len(edges) - 1
    for i, (lo, hi, label) in enumerate(zip(edges[:-1], edges[1:], labels)):
        upper = (c <= hi) if (last_closed and i == n - 1) else (c < hi)
        cond = (c >= lo) & upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def equal_width_histogram(df: DataFrame, col: str, bins: int, series: Column | str | None = None) -> DataFrame:
    """Equal-width counts from the minimum to the maximum of ``col`` per series, every bin
    present (empty ones with 0). Bins are [lower, upper) except the last, which holds the
    maximum; when min = max everything is in bin 0.

    Two aggregates: min and max per series, then counts per (series, bin); the bin grid is
    generated from the small per-series table with ``sequence``.
    """
    s = F.lit("all") if series is None else (F.col(series) if isinstance(series, str) else series)
    vals = df.select(s.alias("series"), F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = vals.groupBy("series").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    # Multiplying first keeps inner edges exact where they are whole numbers.
    span = F.col("hi") - F.col("lo")
    edge = lambda i: F.col("lo") + i * span / bins
    idx = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) * bins / span), F.lit(bins - 1))
    )
    ensure_checkpoint_dir(df.sparkSession)
    bounds = bounds.checkpoint()
    counts = vals.join(broadcast_if_bounded(bounds), "series").groupBy("series", idx.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = bounds.select("series", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["series", "bin"], "left")
    return out.select(
        "series",
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def summarize(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """The figures of a box plot per group: ``n``, ``mean``, ``stddev`` (of a sample), ``min``, ``q1``,
    ``median``, ``q3``, ``max``, ``whisker_low``, ``whisker_high`` and ``outliers``.

    Quartiles are interpolated. A whisker ends at the last value within 1.5 times the box beyond it;
    ``outliers`` counts the values further out. NULLs are left out, and a NULL group is one of its own.
    ``df`` is read several times and should be stored.
    """
    keys = [f"__k{i}" for i in range(len(by))] or ["__k0"]
    groups = [F.col(c).alias(k) for c, k in zip(by, keys)] or [F.lit(0).alias("__k0")]
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("__v"))
    quartile = lambda p: F.max(F.when(F.col("p") == p, F.col("quantile")))
    box = exact_quantiles(rows, "__v", [0.25, 0.5, 0.75], keys).groupBy(*keys).agg(
        quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3")
    )
    v, b = rows.alias("v"), broadcast_if_bounded(box.checkpoint(), 10_000).alias("b")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"v.{k}").eqNullSafe(F.col(f"b.{k}"))
    x, reach = F.col("__v"), (F.col("q3") - F.col("q1")) * 1.5
    low, high = F.col("q1") - reach, F.col("q3") + reach
    return (
        v.join(b, same)
        .select("v.*", "q1", "median", "q3")
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.count("*").alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            F.least(F.min(F.when(x >= low, x)), "q1").alias("whisker_low"),
            F.greatest(F.max(F.when(x <= high, x)), "q3").alias("whisker_high"),
            F.count_if(~x.between(low, high)).alias("outliers"),
        )
        .select(
            *(F.col(k).alias(c) for c, k in zip(by, keys)),
            *("n", "mean", "stddev", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high", "outliers"),
        )
    )


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over pairwise complete rows; NULL with fewer than two rows or a
    constant input (instead of raising or giving NaN)."""
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    denom = F.stddev_samp(xx) * F.stddev_samp(yy)
    return F.when((F.count(xx) >= 2) & (denom > 0), F.covar_samp(xx, yy) / denom)


def share_and_cdf(df: DataFrame, partition: Sequence[str], order: str, count_col: str, share: str, cdf: str) -> DataFrame:
    """Each row's share of its partition's ``count_col`` and the running share up to it; NULL where the
    partition counts nothing.

    Meant for aggregated rows (one per value), where a partition holds few rows."""
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    running = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(share, F.try_divide(count_col, total)).withColumn(
        cdf, F.try_divide(F.sum(count_col).over(running), total)
    )


def gaussian_kde(df: DataFrame, value: str, group: Sequence[str], points: int = 200, reach: float = 13.0) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = sd × n^(-1/5), on ``points`` evenly
    spaced grid values from the group's minimum to its maximum.

    Values are first collapsed to (group, value, count). Each distinct value then only meets the grid
    points within ``reach`` bandwidths: further out a kernel is below 1e-36 of its height. The more
    values there are, the narrower the kernels, so the rows per value fall as the table grows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    x, low, high, h = F.col("__x"), F.col("__lo"), F.col("__hi"), F.col("__h")
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("__x"))
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("__x").alias("__sd"), F.min("__x").alias("__lo"), F.max("__x").alias("__hi")
    )
    stats = (
        stats.where((F.col("__n") >= 2) & (F.col("__sd") > 0))
        .select(*group, "__n", "__lo", "__hi", (F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2)).alias("__h"))
        .checkpoint()
    )
    place = lambda at: (at - low) * (points - 1) / (high - low)
    near = F.sequence(
        F.greatest(F.ceil(place(x - reach * h)), F.lit(0)), F.least(F.floor(place(x + reach * h)), F.lit(points - 1))
    )
    grid_value = low + (high - low) * F.col("grid_index") / F.lit(points - 1)
    z = (grid_value - x) / h
    # A value between two grid points that are both out of reach meets none.
    met = F.when(F.ceil(place(x - reach * h)) <= F.floor(place(x + reach * h)), near)
    sums = (
        vals.groupBy(*group, "__x")
        .agg(F.count(F.lit(1)).alias("__w"))
        .join(broadcast_if_bounded(stats, 10_000), list(group))
        .select("*", F.explode(met).alias("grid_index"))
        .groupBy(*group, "grid_index")
        .agg(F.sum(F.col("__w") * F.exp(-z * z / 2)).alias("__k"))
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(points - 1).cast("long"))).alias("grid_index"))
    return grid.join(sums, [*group, "grid_index"], "left").select(
        *group,
        F.col("grid_index").cast("int").alias("grid_index"),
        grid_value.alias("x"),
        (F.coalesce("__k", F.lit(0.0)) / (F.col("__n") * h * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def interpolate_by_position(df: DataFrame, order: str, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Fill NULLs of each column linearly between the nearest present values, by row position
    in ``order`` (not by the order value), within each group of ``by``. Leading NULLs stay NULL;
    trailing NULLs repeat the last present value. A NULL in ``by`` is a group of its own.

    Rows are sorted over many partitions. Gaps are filled within a partition, and one that reaches
    beyond it takes the nearest value from a small table with a row per group and partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.repartitionByRange(*by, order).withColumn("__part", F.spark_partition_id()).checkpoint()
    rows = rows.withColumn("__pos", F.row_number().over(Window.partitionBy(*by, "__part").orderBy(order)))
    # Looking ahead is looking back in reverse order: frames that end with the partition cost a pass per row.
    inside, groups = Window.partitionBy(*by, "__part"), Window.partitionBy(*by)
    until, onward = (inside.orderBy(o).rowsBetween(Window.unboundedPreceding, 0) for o in ("__pos", F.desc("__pos")))
    before, after = (groups.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in ("__part", F.desc("__part")))
    present = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col("__pos").alias("pos"), F.col(c).cast("double").alias("value")))
    ends = rows.groupBy(*by, "__part").agg(
        F.count("*").alias("__n"),
        *(F.min_by(present(c), F.when(F.col(c).isNotNull(), F.col("__pos"))).alias(f"__first{i}") for i, c in enumerate(cols)),
        *(F.max_by(present(c), F.when(F.col(c).isNotNull(), F.col("__pos"))).alias(f"__last{i}") for i, c in enumerate(cols)),
    )
    ends = ends.withColumn("__ahead", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    shifted = lambda c: F.when(F.col(c).isNotNull(), F.struct((F.col("__ahead") + F.col(c)["pos"]).alias("pos"), F.col(c)["value"].alias("value")))
    carried = ends.select(
        *(F.col(c).alias(f"__by{i}") for i, c in enumerate(by)),
        F.col("__part").alias("__of"),
        "__ahead",
        *(F.last(shifted(f"__last{i}"), ignorenulls=True).over(before).alias(f"__before{i}") for i in range(len(cols))),
        *(F.last(shifted(f"__first{i}"), ignorenulls=True).over(after).alias(f"__after{i}") for i in range(len(cols))),
    )
    same = F.col("__part") == F.col("__of")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"__by{i}"))
    here = F.col("__ahead") + F.col("__pos")
    out = rows.withColumns(
        {f"__until{i}": F.last(present(c), ignorenulls=True).over(until) for i, c in enumerate(cols)}
        | {f"__onward{i}": F.last(present(c), ignorenulls=True).over(onward) for i, c in enumerate(cols)}
    ).join(carried, same)
    filled = {}
    for i, c in enumerate(cols):
        left = F.coalesce(shifted(f"__until{i}"), F.col(f"__before{i}"))
        right = F.coalesce(shifted(f"__onward{i}"), F.col(f"__after{i}"))
        step = (right["value"] - left["value"]) * (here - left["pos"]) / (right["pos"] - left["pos"])
        value = F.when(F.col(c).isNotNull(), F.col(c).cast("double")).when(right.isNull(), left["value"])
        filled[c] = value.otherwise(left["value"] + step).alias(c)
    return out.select(*(c for c in df.columns if c not in cols), *(filled[c] for c in cols))


def quantile_edges(df: DataFrame, value: str, q: int, group: Sequence[str] = ()) -> DataFrame:
    """Per group, ``edges``: the exact quantiles that cut ``value`` into ``q`` buckets of equal counts,
    equal ones merged. ``df`` is read several times and should be stored."""
    found = exact_quantiles(df, value, [i / q for i in range(q + 1)], group)
    return found.groupBy(*group).agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))


def quantile_bucket(value: str | Column, edges: str | Column = "edges") -> Column:
    """The bucket (from 0) of a value between ``quantile_edges``: right-closed, the minimum in the first."""
    value, edges = (F.col(c) if isinstance(c, str) else c for c in (value, edges))
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.when(value.isNotNull(), F.size(F.filter(inner, lambda edge: edge < value)))


def exact_quantiles(
    df: DataFrame, value: str | Column, probs: Sequence[float], group: Sequence[str] = (), buckets: int = 1 << 16
) -> DataFrame:
    """Exact linearly interpolated quantiles (position p × (n - 1) among the non-NULL values, as
    ``percentile``) per group, in long form: the group columns, ``p`` and ``quantile``.

    Unlike ``percentile``, no task holds a whole group: values are counted per (group, bucket)
    over ``buckets`` ranges between the group's minimum and maximum (partial
    aggregation before the shuffle), running counts over that small table locate the bucket of
    each needed rank, and only the few buckets holding a needed rank are read again, as
    (value, count) pairs, to pick the exact values. A group holding a third of all rows costs
    one row per bucket and one pass over its target buckets. NULL group keys form a group.
    """
    keys = [f"__g{i}" for i in range(len(group))] or ["__g0"]
    v = value if isinstance(value, Column) else F.col(value)
    key_cols = [F.col(g).alias(k) for g, k in zip(group, keys)] if group else [F.lit(0).alias("__g0")]
    vals = df.select(*key_cols, v.cast("double").alias("__v")).where(F.col("__v").isNotNull())

    def on(a: DataFrame, b: DataFrame, extra: Sequence[str] = ()) -> Column:
        cond = None
        for k in list(keys) + list(extra):
            c = a[k].eqNullSafe(b[k])
            cond = c if cond is None else cond & c
        return cond

    # Approximate quantiles cut a group into segments of about equal counts, and each segment is cut
    # into equal widths: an extreme value only squeezes its own segment. All passes must see the same
    # cuts, so they are stored.
    segments = 32
    ensure_checkpoint_dir(df.sparkSession)
    cuts = F.percentile_approx("__v", [i / segments for i in range(segments + 1)], 1000)
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__lo"), F.max("__v").alias("__hi"), cuts.alias("__cuts")
    )
    stats = broadcast_if_bounded(stats.checkpoint(), 10_000)
    x_a, s_a = vals.alias("x"), stats.alias("s")
    placed = x_a.join(s_a, on(x_a, s_a)).select(
        *[F.col(f"x.{k}").alias(k) for k in keys], "x.__v", "s.__lo", "s.__hi", "s.__cuts"
    )
    below = F.size(F.filter(F.slice("__cuts", 2, segments - 1), lambda cut: cut <= F.col("__v")))
    placed = placed.withColumn("__s", below)
    low = F.when(F.col("__s") == 0, F.col("__lo")).otherwise(F.get("__cuts", F.col("__s")))
    high = F.when(F.col("__s") == segments - 1, F.col("__hi")).otherwise(F.get("__cuts", F.col("__s") + 1))
    width, inside_segment = high - low, buckets // segments
    step = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("__v") - low) / width * inside_segment), F.lit(inside_segment - 1))
    )
    bucket = (F.col("__s") * inside_segment + step).cast("int")
    placed = placed.select(*keys, "__v", bucket.alias("__b"))
    counts = placed.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("__upto", F.sum("__c").over(running)).withColumn("__from", F.col("__upto") - F.col("__c"))

    # Needed 1-based ranks: floor and ceil of p × (n - 1), plus the interpolation fraction.
    need_structs = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        for which, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            need_structs.append(
                F.struct(
                    F.lit(float(p)).alias("p"),
                    F.lit(which).alias("__which"),
                    (rank + 1).cast("long").alias("__rank"),
                    (pos - F.floor(pos)).alias("__frac"),
                )
            )
    need = stats.select(*keys, F.inline(F.array(*need_structs)))
    n_a, c_a = need.alias("n"), cum.alias("c")
    located = n_a.join(
        c_a, on(n_a, c_a) & (F.col("n.__rank") > F.col("c.__from")) & (F.col("n.__rank") <= F.col("c.__upto"))
    ).select(
        *[F.col(f"n.{k}").alias(k) for k in keys],
        "n.p",
        "n.__which",
        "n.__frac",
        "c.__b",
        (F.col("n.__rank") - F.col("c.__from")).alias("__k"),
    )
    targets = located.select(*keys, "__b").distinct()
    p_a, t_a = placed.alias("pl"), targets.alias("t")
    inside = p_a.join(t_a, on(p_a, t_a, ["__b"]), "left_semi")
    pairs = inside.groupBy(*keys, "__b", "__v").agg(F.count(F.lit(1)).alias("__vc"))
    within = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = pairs.withColumn("__vupto", F.sum("__vc").over(within)).withColumn("__vfrom", F.col("__vupto") - F.col("__vc"))
    l_a, r_a = located.alias("l"), ranged.alias("r")
    picked = l_a.join(
        r_a, on(l_a, r_a, ["__b"]) & (F.col("l.__k") > F.col("r.__vfrom")) & (F.col("l.__k") <= F.col("r.__vupto"))
    ).select(*[F.col(f"l.{k}").alias(k) for k in keys], "l.p", "l.__which", "l.__frac", "r.__v")
    out = picked.groupBy(*keys, "p").agg(
        F.max(F.when(F.col("__which") == "lo", F.col("__v"))).alias("__vl"),
        F.max(F.when(F.col("__which") == "hi", F.col("__v"))).alias("__vh"),
        F.max("__frac").alias("__f"),
    )
    q = F.when(F.col("__vl") == F.col("__vh"), F.col("__vl")).otherwise(
        (F.lit(1.0) - F.col("__f")) * F.col("__vl") + F.col("__f") * F.col("__vh")
    )
    names = [F.col(k).alias(g) for k, g in zip(keys, group)]
    return out.select(*names, "p", q.alias("quantile"))
