"""Jobs over the whole fleet's reporting: silences, percentiles, changes, disk load and warnings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.functions.scalar import USED_METRIC
from capsight.operators import changes, disk_load, extract as ex, percentiles, reporting
from capsight.operators import series as se
from capsight.operators import storage as so
from capsight.operators import warning_quality as wq
from capsight.plans.monitoring import multi_host_utilisation, utc
from capsight.plans.storage_jobs import disk_read_rate, fleet_samples
from capsight.plans.store_jobs import consolidate_history
from capsight.session import prepare, work_dir
from capsight.sources import store as st
from capsight.sources import tables as tb

RUN_TS = utc(2026, 8, 17)


def reporting_periods(spark: SparkSession, data_dir: str, limit: int = 10800) -> DataFrame:
    """When each item reported, and how long it and its whole host were silent in between."""
    prepare(spark)
    return reporting.reporting_periods(tb.history_uint(spark, data_dir), tb.monitored_items(spark, data_dir), limit)


def warning_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many forecast alerts came true, and how many breaches were announced in time."""
    prepare(spark)
    return wq.warning_quality(tb.forecast_log(spark, data_dir), consolidate_history(spark, data_dir))


def breach_disk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each disk was while a volume of its host was over the threshold."""
    breaches = wq.breach_runs(multi_host_utilisation(spark, data_dir), ["hostid", "name"])
    return disk_load.breach_disk_load(breaches, fleet_samples(spark, data_dir, [so.DISK_READS]))


def period_percentiles(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
                       out: str | None = None) -> DataFrame:
    """Percentiles of each item per day and week, from hourly summaries stored under ``out``."""
    metrics = tb.metric_catalog(spark, data_dir).where(F.col("metric") != so.DISK_READS)
    samples = ex.extract_samples(tb.history_uint(spark, data_dir), tb.monitored_items(spark, data_dir), metrics, None)
    summaries = st.write_run(percentiles.hourly_summaries(samples), f"{out or work_dir(spark, 'percentiles')}/hourly",
                             run_ts)
    return percentiles.period_percentiles(summaries)


def behaviour_changes(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
                      out: str | None = None) -> DataFrame:
    """The phases of each disk's reads, pool's free space and volume's used space.

    Every phase after the first is a change in behaviour and is stored as a warning under ``out``.
    """
    key = ["metric", "itemid", "name"]
    means = se.bucket_means(fleet_samples(spark, data_dir, [USED_METRIC, so.POOL_FREE]), key, 3600).select(
        *key, F.timestamp_seconds("bucket").alias("clock"), "value")
    rates = disk_read_rate(spark, data_dir).select(
        F.lit(so.DISK_READS).alias("metric"), "itemid", "name", "clock", F.col("rate").alias("value"))
    out = out or work_dir(spark, "behaviour")
    phases = st.write_run(changes.behaviour_phases(means.unionByName(rates)), f"{out}/phases", run_ts)
    st.write_run(phases.where("jump is not null"), f"{out}/warnings", run_ts)
    return phases
