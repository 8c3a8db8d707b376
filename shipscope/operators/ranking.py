"""Per-key sequence numbers and as-of lookups that never put a whole key into one task.

A plain ``row_number().over(Window.partitionBy(key).orderBy(ts))`` sorts every row of a key in
one task. One seller holds a tenth of all item rows and a heavy buyer dozens of orders, and
nothing stops one key from holding far more, so these helpers split each key by clock hour
(a "slot": days since 1970 × 24 + hour of day, read from the TIMESTAMP_NTZ value itself):

1. count rows per (key, slot) — a partial aggregate, shuffled by (key, slot);
2. turn the counts into per-slot offsets with a window over the small per-(key, slot) table,
   which has at most one row per hour for any key (under 9,000 a year);
3. number rows within (key, slot) and add the offset.

Keys are compared null-safely, so a NULL key is one group, as in SQL ``PARTITION BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLOT = "__slot"
_NULL_LAST_SLOT = 2**31 - 1


def _slot(ts: Column) -> Column:
    """Clock-hour number of a TIMESTAMP_NTZ value; NULL for NULL."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def _slot_of(ts: str) -> Column:
    # NULL times sort after every real time, as ORDER BY ... ASC NULLS LAST does.
    return F.coalesce(_slot(F.col(ts)), F.lit(_NULL_LAST_SLOT))


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie_breakers: Sequence[str],
    out: str,
) -> DataFrame:
    """Add ``out`` = row_number() over (partition by keys order by ts asc nulls last, ties asc).

    Exact and deterministic when ``(keys, ts, tie_breakers)`` is unique.
    """
    keys = list(keys)
    base = df.withColumn(_SLOT, _slot_of(ts))
    per_slot = base.groupBy(*keys, _SLOT).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_slot.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy(*keys).orderBy(_SLOT).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__n")
    o = offsets.alias("o")
    b = base.alias("b")
    joined = b.join(o, _null_safe_on("b", "o", keys + [_SLOT]), "inner").select(
        "b.*", F.col("o.__offset")
    )
    order = [F.col(ts).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    within = Window.partitionBy(*keys, _SLOT).orderBy(*order)
    return joined.withColumn(out, (F.row_number().over(within) + F.col("__offset")).cast("int")).drop(
        _SLOT, "__offset"
    )


def next_event_time(
    points: DataFrame,
    events: DataFrame,
    key: str,
    point_ts: str,
    event_ts: str,
    out: str,
) -> DataFrame:
    """For each row of ``points``, the earliest ``event_ts`` of the same ``key`` strictly after
    ``point_ts`` (a forward as-of join); NULL if none or if the key is NULL.

    The points and events are unioned and scanned in time order within (key, hour slot); the
    first event of a later slot comes from a window over the per-(key, slot) minimum, which holds
    at most one row per hour for any key. No pairs of rows are formed.
    """
    p_cols = points.columns
    pts = points.select(
        *[F.col(c) for c in p_cols],
        F.col(key).alias("__key"),
        F.col(point_ts).alias("__t"),
        F.lit(0).alias("__kind"),
    )
    ev = events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull()).select(
        *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in p_cols],
        F.col(key).alias("__key"),
        F.col(event_ts).alias("__t"),
        F.lit(1).alias("__kind"),
    )
    both = pts.unionByName(ev).withColumn(_SLOT, _slot(F.col("__t")))
    # Same slot: running minimum of event times from the latest row back to this one; on equal
    # times the point comes first, so an event at the same instant does not count.
    same_slot = Window.partitionBy("__key", _SLOT).orderBy(F.col("__t").desc(), F.col("__kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = both.withColumn("__same", F.min(F.when(F.col("__kind") == 1, F.col("__t"))).over(same_slot))
    # Later slots: first event of any later slot with events.
    per_slot = both.where(F.col("__key").isNotNull() & F.col(_SLOT).isNotNull()).groupBy("__key", _SLOT).agg(
        F.min(F.when(F.col("__kind") == 1, F.col("__t"))).alias("__slot_min")
    )
    later = per_slot.withColumn(
        "__later",
        F.min("__slot_min").over(
            Window.partitionBy("__key").orderBy(F.col(_SLOT).desc()).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("__slot_min")
    result = (
        scanned.where(F.col("__kind") == 0)
        .join(later, ["__key", _SLOT], "left")
        .withColumn(
            out,
            F.when(F.col("__key").isNotNull() & F.col("__t").isNotNull(), F.coalesce("__same", "__later")),
        )
    )
    return result.select(*p_cols, out)


def prefix_totals(
    points: DataFrame,
    events: DataFrame,
    key: str,
    point_ts: str,
    event_ts: str,
    values: dict[str, str],
    inclusive: bool,
) -> DataFrame:
    """For each row of ``points``, the sums of each event column in ``values`` (mapped to its
    output column) over events of the same ``key`` at times before ``point_ts`` (``<=`` when
    ``inclusive``, else ``<``); 0 when none, NULL for NULL keys or times.

    Computed as a per-slot prefix sum plus a running sum within the point's own hour slot, so range
    sums over a key need no pairwise join. All value columns share one scan.
    """
    p_cols = points.columns
    names = list(values)
    types = {v: events.schema[v].dataType for v in names}
    vals = [f"__v{i}" for i in range(len(names))]
    pts = points.select(
        *[F.col(c) for c in p_cols],
        F.col(key).alias("__key"),
        F.col(point_ts).alias("__t"),
        *[F.lit(None).cast(types[v]).alias(a) for v, a in zip(names, vals)],
        F.lit(0).alias("__kind"),
    )
    ev = events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull()).select(
        *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in p_cols],
        F.col(key).alias("__key"),
        F.col(event_ts).alias("__t"),
        *[F.col(v).alias(a) for v, a in zip(names, vals)],
        F.lit(1).alias("__kind"),
    )
    both = pts.unionByName(ev).withColumn(_SLOT, _slot(F.col("__t")))
    # Events sort before points at equal times when inclusive, after them otherwise.
    tie = F.col("__kind").desc() if inclusive else F.col("__kind").asc()
    within = Window.partitionBy("__key", _SLOT).orderBy(F.col("__t").asc(), tie).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = both.select("*", *[F.sum(a).over(within).alias(f"{a}_run") for a in vals])
    per_slot = both.where(F.col("__key").isNotNull() & F.col(_SLOT).isNotNull()).groupBy("__key", _SLOT).agg(
        *[F.sum(a).alias(f"{a}_slot") for a in vals]
    )
    before = Window.partitionBy("__key").orderBy(F.col(_SLOT).asc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_slot.select(
        "__key", _SLOT, *[F.sum(f"{a}_slot").over(before).alias(f"{a}_before") for a in vals]
    )
    known = F.col("__key").isNotNull() & F.col("__t").isNotNull()
    outs = []
    for v, a in zip(names, vals):
        zero = F.lit(0).cast(types[v])
        total = F.coalesce(f"{a}_before", zero) + F.coalesce(f"{a}_run", zero)
        outs.append(F.when(known, total).alias(values[v]))
    result = scanned.where(F.col("__kind") == 0).join(earlier, ["__key", _SLOT], "left")
    return result.select(*p_cols, *outs)
