"""Operators over the utilisation store (``clock timestamp, value double, name string``).

The store is append-only: every ingest run appends its rows, so one hour of one
series can hold several rows (partial hours of overlapping runs, 5-minute backfill
rows, exact repeats). Consolidation collapses them into one regular hourly series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.scalar import epoch_to_ts
from capsight.operators.series import explode_steps
from capsight.session import checkpoint_root


def _hour(clock: F.Column, step: int) -> F.Column:
    s = F.unix_seconds(clock)
    return s - F.pmod(s, F.lit(step))


def consolidate(store: DataFrame, step: int = 3600, keys=("name",)) -> DataFrame:
    """One regular series per key: unweighted step means of non-null stored values.

    One row per key and every step from the step of its first stored row to that
    of its last, with no gap. A step without non-null values carries the closest
    earlier value; steps before the first non-null value stay NULL. The mean of
    already-averaged rows differs from resampling raw samples, on purpose.
    Output: ``keys..., clock, value``.
    """
    keys = list(keys)
    b = (store.select(*keys, _hour(F.col("clock"), step).alias("bucket"), "value")
         .groupBy(*keys, "bucket").agg(F.avg("value").alias("mean")))
    w = Window.partitionBy(*keys).orderBy("bucket")
    carry = F.last("mean", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.coalesce(F.lead("bucket").over(w) - F.lit(step), F.col("bucket"))
    g = explode_steps(b.withColumns({"_carry": carry, "_last": last}), "bucket", "_last", step, "_clock")
    return g.select(*keys, epoch_to_ts(F.col("_clock")).alias("clock"), F.col("_carry").alias("value"))


def store_profile(store: DataFrame, step: int = 3600) -> DataFrame:
    """Per series: rows, repeats, nulls, sub-hourly rows, extent, covered and missing hours."""
    # Distinct rows, then hours, then series: each step aggregates partially before it
    # shuffles, so a series with a large share of the store is never one task's input.
    exact = (store.groupBy("name", "clock", "value").agg(F.count(F.lit(1)).alias("k"))
             .withColumn("bucket", _hour(F.col("clock"), step)))
    per_hour = exact.groupBy("name", "bucket").agg(
        F.sum("k").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("k")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.unix_micros("clock") % (step * 1_000_000) != 0, F.col("k"))
              .otherwise(0)).alias("subhour_rows"),
        F.min("clock").alias("first_clock"), F.max("clock").alias("last_clock"))
    per = per_hour.groupBy("name").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("_distinct"),
        F.sum("null_rows").alias("null_rows"),
        F.sum("subhour_rows").alias("subhour_rows"),
        F.min("first_clock").alias("first_clock"),
        F.max("last_clock").alias("last_clock"),
        F.count(F.lit(1)).alias("hours_with_rows"),
        F.min("bucket").alias("_b0"), F.max("bucket").alias("_b1"),
        F.max("rows").alias("max_rows_per_hour"))
    return per.select(
        "name", "rows", (F.col("rows") - F.col("_distinct")).alias("repeats"),
        "null_rows", "subhour_rows", "first_clock", "last_clock", "hours_with_rows",
        ((F.col("_b1") - F.col("_b0")) / step + 1 - F.col("hours_with_rows")).cast("long")
        .alias("missing_hours"),
        "max_rows_per_hour")


def time_extent(store: DataFrame, pad_hours: int = 12) -> DataFrame:
    """Shared report range: earliest and latest stored clock, padded by ``pad_hours``."""
    pad = F.make_dt_interval(F.lit(0), F.lit(pad_hours))
    return store.agg((F.min("clock") - pad).alias("x_min"), (F.max("clock") + pad).alias("x_max"))


def series_ordinal(names: DataFrame, col: str = "name", out: str = "ordinal") -> DataFrame:
    """Position of every distinct name, from 0, in code-point order.

    A distributed ranking: the distinct names are range-partitioned and ranked
    within their partition, and each partition's offset is the count of all
    earlier partitions (one small row per partition). Spark compares strings by
    UTF-8 bytes, which orders exactly as Unicode code points.
    """
    checkpoint_root(names.sparkSession)
    d = (names.select(col).distinct().repartitionByRange(col)
         .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = d.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(col)))
    counts = d.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
                            .alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(col, (F.col("_off") + F.col("_r") - 1).cast("int").alias(out)))


def latest_point(df: DataFrame, keys, ts_col: str, value_col: str) -> DataFrame:
    """The row with the latest time per key: ``keys..., ts, value``."""
    keys = list(keys)
    latest = F.max_by(F.struct(F.col(ts_col).alias("ts"), F.col(value_col).alias("value")),
                      F.col(ts_col))
    return df.groupBy(*keys).agg(latest.alias("_p")).select(*keys, "_p.ts", "_p.value")
