"""Operators over the forecast and actuals logs of the recurring cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.scalar import DEFAULT_THRESHOLD, nan_to_null


def newest_logged(log: DataFrame) -> DataFrame:
    """Per name, the newest logged forecast: newest run, then latest time, then largest value."""
    order = F.struct("run_ts", "ts", nan_to_null(F.col("value")).alias("v"))
    pick = F.max_by(F.struct("run_ts", "ts", "value"), order)
    return log.groupBy("name").agg(pick.alias("_p")).select("name", "_p.run_ts", "_p.ts", "_p.value")


def logged_breaches(log: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Series whose newest logged forecast is at or above the threshold; NaN is not."""
    return newest_logged(log).where((F.col("value") >= F.lit(threshold)) & ~F.isnan("value"))


def missed_runs(log: DataFrame, period: int = 600) -> DataFrame:
    """Gaps of more than 1.5 periods between consecutive logged run times.

    Consecutive pairs are found inside day partitions; the pair that crosses a
    day boundary comes from the per-day first and last run, a table of one row
    per day. ``missed = round(gap / period) - 1``, rounding half up.
    """
    runs = log.select("run_ts").distinct().withColumn("_day", F.to_date("run_ts"))
    w_day = Window.partitionBy("_day").orderBy("run_ts")
    inner = (runs.withColumn("gap_start", F.lag("run_ts").over(w_day))
             .select("gap_start", F.col("run_ts").alias("gap_end")))
    days = runs.groupBy("_day").agg(F.min("run_ts").alias("_first"), F.max("run_ts").alias("_last"))
    across = (days.withColumn("gap_start", F.lag("_last").over(Window.orderBy("_day")))
              .select("gap_start", F.col("_first").alias("gap_end")))
    pairs = inner.unionByName(across).where(F.col("gap_start").isNotNull())
    secs = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (pairs.where(secs > F.lit(1.5 * period * 1_000_000))
            .select("gap_start", "gap_end",
                    (F.round(secs / F.lit(period * 1_000_000.0)) - 1).cast("long").alias("missed")))
