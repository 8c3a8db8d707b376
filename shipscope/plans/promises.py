"""Promise adjustment: how many late deliveries a longer promise would prevent among high-risk
items, and how many a shorter one would create among low-risk items.

Rows are first collapsed to counts per (days late, late flag[, promised days]), then each count
row is expanded over the grid of shifts with ``sequence`` (a generator, not a join), and one
aggregate per shift gives the figures. The work is linear in the rows and the grid size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.plans.models import late_classifier


def _on_grid(spark, out: DataFrame, key: str, values: range, zero_cols: list[str]) -> DataFrame:
    """Every grid value appears once, with zero counts where no row fell."""
    grid = spark.range(values.start, values.stop, values.step).select(F.col("id").cast("int").alias(key))
    joined = F.broadcast(grid).join(out.withColumn(key, F.col(key).cast("int")), key, "left")
    return joined.fillna(0, zero_cols)


def extension_sweep_frame(scored: DataFrame, days: range = range(51), above: float = 0.9) -> DataFrame:
    rows = scored.where(F.col("probability_late") > above)
    counts = rows.groupBy("delay_time", "late").agg(F.count(F.lit(1)).alias("__n"))
    grid = counts.withColumn("shift_days", F.explode(F.sequence(F.lit(days.start), F.lit(days.stop - 1), F.lit(days.step))))
    out = grid.groupBy("shift_days").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("late") == 1, F.col("__n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("delay_time") - F.col("shift_days") > 0, F.col("__n"))), F.lit(0)).cast("bigint").alias("still_late"),
    )
    out = _on_grid(scored.sparkSession, out, "shift_days", days, ["rows", "late_rows", "still_late"])
    return out.select(
        F.col("shift_days").cast("int"),
        "rows",
        "late_rows",
        "still_late",
        F.try_divide(F.lit(100.0) * (F.col("late_rows") - F.col("still_late")), F.col("late_rows")).alias("prevented_pct"),
    )


def promise_extension_sweep(spark: SparkSession, path: str, above: float = 0.9) -> DataFrame:
    """Per extension of 0 to 50 days among items with late probability above ``above``: late
    rows, rows still at least a day late, and the share of late rows prevented."""
    return extension_sweep_frame(late_classifier(spark, path), above=above)


def extension_by_percent_frame(scored: DataFrame, pcts: range = range(0, 200, 5), above: float = 0.9) -> DataFrame:
    rows = scored.where(F.col("probability_late") > above)
    counts = rows.groupBy("delay_time", "late", "estimate_length").agg(F.count(F.lit(1)).alias("__n"))
    grid = counts.withColumn("pct", F.explode(F.sequence(F.lit(pcts.start), F.lit(pcts.stop - 1), F.lit(pcts.step))))
    shift = F.col("estimate_length") * F.col("pct") / 100.0
    out = grid.groupBy("pct").agg(
        F.coalesce(F.sum(F.when(F.col("late") == 1, F.col("__n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("delay_time") - shift > 0, F.col("__n"))), F.lit(0)).cast("bigint").alias("still_late"),
        F.try_divide(F.sum(shift * F.col("__n")), F.sum(F.when(shift.isNotNull(), F.col("__n")))).alias("mean_shift"),
    )
    out = _on_grid(scored.sparkSession, out, "pct", pcts, ["late_rows", "still_late"])
    # The median shift scales with the median promise, since every shift is length × pct / 100.
    median_len = rows.select(F.percentile(F.col("estimate_length").cast("double"), 0.5)).scalar()
    return out.select(
        F.col("pct").cast("int"),
        "late_rows",
        "still_late",
        F.try_divide(F.lit(100.0) * (F.col("late_rows") - F.col("still_late")), F.col("late_rows")).alias("prevented_pct"),
        "mean_shift",
        (median_len * F.col("pct") / 100.0).cast("double").alias("median_shift"),
    )


def promise_extension_by_percent(spark: SparkSession, path: str, above: float = 0.9) -> DataFrame:
    """Per extension of 0 to 195 percent of each item's own promised days, among high-risk
    items: late rows, rows still late, share prevented, and the mean and median shift."""
    return extension_by_percent_frame(late_classifier(spark, path), above=above)


def shortening_sweep_frame(scored: DataFrame, days: range = range(20), below: float = 0.01) -> DataFrame:
    rows = scored.where(F.col("probability_late") < below)
    counts = rows.groupBy("delay_time", "late").agg(F.count(F.lit(1)).alias("__n"))
    grid = counts.withColumn("cut_days", F.explode(F.sequence(F.lit(days.start), F.lit(days.stop - 1), F.lit(days.step))))
    out = grid.groupBy("cut_days").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("late") == 1, F.col("__n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("delay_time") + F.col("cut_days") > 0, F.col("__n"))), F.lit(0)).cast("bigint").alias("late_after"),
    )
    out = _on_grid(scored.sparkSession, out, "cut_days", days, ["rows", "late_rows", "late_after"])
    return out.select(
        F.col("cut_days").cast("int"),
        "rows",
        "late_rows",
        "late_after",
        F.try_divide(F.lit(100.0) * (F.col("late_after") - F.col("late_rows")), F.col("rows")).alias("added_late_pct"),
    )


def promise_shortening_sweep(spark: SparkSession, path: str, below: float = 0.01) -> DataFrame:
    """Per cut of 0 to 19 days among items with late probability below ``below``: rows, late
    rows, rows that would be late after the cut, and the added share."""
    return shortening_sweep_frame(late_classifier(spark, path), below=below)
