"""Jobs over the utilisation store: consolidation, profiling, merges and the CSV form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.operators import consolidate as co
from capsight.plans.monitoring import utc
from capsight.session import prepare, work_dir
from capsight.sources import store as st
from capsight.sources import tables as tb


def _store(spark, data_dir) -> DataFrame:
    prepare(spark)
    return tb.ratio_store(spark, data_dir)


def consolidate_history(spark: SparkSession, data_dir: str, step: int = 3600) -> DataFrame:
    """The appended store collapsed into one regular hourly series per name."""
    return co.consolidate(_store(spark, data_dir), step)


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series validation of the store: coverage, gaps, crowding, nulls, sub-hourly rows."""
    return co.store_profile(_store(spark, data_dir))


def time_extent(spark: SparkSession, data_dir: str, pad_hours: int = 12) -> DataFrame:
    """Shared time range of the capacity report."""
    return co.time_extent(_store(spark, data_dir), pad_hours)


def series_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored series numbered in code-point order of their names."""
    return co.series_ordinal(_store(spark, data_dir))


def actuals_log(spark: SparkSession, data_dir: str, run_ts: dt.datetime = utc(2026, 8, 17),
                out: str | None = None) -> DataFrame:
    """Append the newest consolidated actual of every series to the actuals log."""
    latest = co.latest_point(consolidate_history(spark, data_dir), ["name"], "clock", "value")
    rows = latest.select(F.lit(run_ts).cast("timestamp").alias("run_ts"), "name", "ts", "value")
    out = out or work_dir(spark, "actuals_log")
    return st.write_run(rows, out, run_ts)


def store_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime = utc(2026, 8, 14),
                 out: str | None = None) -> DataFrame:
    """Merge newly consolidated hours into a consolidated store keyed by series and hour.

    The target holds the consolidation of rows before ``cut``; the update is the
    consolidation of rows from ``cut - 24 h``. The merge rewrites only the days the
    update touches and is run twice to show that a re-run changes nothing.
    """
    store = _store(spark, data_dir)
    out = out or work_dir(spark, "consolidated_store")
    day = F.to_date("clock").alias("day")
    target = co.consolidate(store.where(F.col("clock") < F.lit(cut)))
    update = co.consolidate(store.where(F.col("clock") >= F.lit(cut - dt.timedelta(hours=24))))
    target = target.select("name", "clock", "value", day)
    update = update.select("name", "clock", "value", day)
    target.write.partitionBy("day").parquet(out)
    for _ in range(2):
        st.upsert(spark, out, update, ["name", "clock"], "day")
    return spark.read.schema(target.schema).parquet(out).select("name", "clock", "value")


def store_csv_round_trip(spark: SparkSession, data_dir: str, split_at: dt.datetime = utc(2026, 8, 10),
                         out: str | None = None) -> DataFrame:
    """Write the store as header CSV in two appends and read it back with its schema."""
    store = _store(spark, data_dir)
    out = out or work_dir(spark, "csv_store")
    st.append_csv(store.where(F.col("clock") < F.lit(split_at)), out)
    st.append_csv(store.where(~(F.col("clock") < F.lit(split_at))), out)
    return st.read_csv(spark, out)
