"""Jobs over the raw monitoring tables: extraction, regular series and observed alerts.

Each job takes a session and the folder holding the tables, plus parameters with
the defaults of the capacity cycle (host 10281, hourly steps, threshold 0.8).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.functions.scalar import DEFAULT_THRESHOLD, TOTAL_METRIC, USED_METRIC
from capsight.operators import alerts as al
from capsight.operators import extract as ex
from capsight.operators import series as se
from capsight.session import prepare, work_dir
from capsight.sources import store as st
from capsight.sources import tables as tb

DEFAULT_HOSTS = (10281,)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def epoch(ts: dt.datetime) -> int:
    return int(ts.timestamp())


def _extract(spark, data_dir, hosts=DEFAULT_HOSTS, clock_range=None, metrics=None):
    prepare(spark)
    return ex.extract_samples(tb.history_uint(spark, data_dir), tb.monitored_items(spark, data_dir),
                              tb.metric_catalog(spark, data_dir), hosts, clock_range, metrics)


def extract_metrics(spark: SparkSession, data_dir: str, hosts: Iterable[int] | None = DEFAULT_HOSTS,
                    clock_range: tuple[int, int] | None = None) -> DataFrame:
    """Raw samples of every catalog metric for the hosts and inclusive clock range."""
    prepare(spark)
    return ex.extract_metrics(tb.history_uint(spark, data_dir), tb.monitored_items(spark, data_dir),
                              tb.metric_catalog(spark, data_dir), hosts, clock_range)


def series_catalog(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS,
                   clock_range=None) -> DataFrame:
    """Distinct series per metric with item count, sample count and time extent."""
    return ex.series_catalog(extract_metrics(spark, data_dir, hosts, clock_range))


def resample_mean(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS,
                  step: int = 3600) -> DataFrame:
    """Bucket means of every catalog metric per item name and step."""
    return se.resample_mean(_extract(spark, data_dir, hosts), step)


def gap_fill(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS, step: int = 3600) -> DataFrame:
    """Gap-free bucket means per metric and item name, empty buckets forward-filled."""
    return se.gap_fill(_extract(spark, data_dir, hosts), step)


def utilisation_frame(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS, step: int = 3600,
                      decimals: int = 4, clock_range=None) -> DataFrame:
    """Utilisation with its helper columns (filled, used, capacity)."""
    s = _extract(spark, data_dir, hosts, clock_range, [USED_METRIC, TOTAL_METRIC])
    return se.utilisation(se.volume_samples(s), [], step, decimals)


def utilisation_series(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS, step: int = 3600,
                       clock_range=None) -> DataFrame:
    """Regular hourly utilisation per used-size series: ``name, volume, clock, value``."""
    u = utilisation_frame(spark, data_dir, hosts, step, 4, clock_range)
    return u.select("name", "volume", "clock", "value")


def observed_breaches(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One alert per series that reached the threshold, listing every breaching hour."""
    u = utilisation_series(spark, data_dir, hosts)
    return al.breach_points(u, ["name"], "clock", "value", threshold)


def alert_messages(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Readable text of each observed-breach alert."""
    return al.alert_messages(observed_breaches(spark, data_dir, hosts, threshold), "observed", 4,
                             threshold)


def monitored_samples(spark: SparkSession, data_dir: str, metrics=None) -> DataFrame:
    """Samples of the items of every monitored host (host status 0)."""
    prepare(spark)
    hosts = (tb.monitored_hosts(spark, data_dir).where(F.col("status") == 0)
             .select("hostid").distinct())
    items = tb.monitored_items(spark, data_dir).join(hosts, "hostid", "left_semi")
    return ex.extract_samples(tb.history_uint(spark, data_dir), items,
                              tb.metric_catalog(spark, data_dir), None, None, metrics)


def multi_host_utilisation(spark: SparkSession, data_dir: str, step: int = 3600) -> DataFrame:
    """Hourly utilisation of every monitored host at once, keyed by host and series."""
    s = monitored_samples(spark, data_dir, [USED_METRIC, TOTAL_METRIC])
    u = se.utilisation(se.volume_samples(s, ["hostid"]), ["hostid"], step, 4)
    return u.select("hostid", "name", "volume", "clock", "value")


def multi_host_observed_breaches(spark: SparkSession, data_dir: str,
                                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Observed alerts of every host's series, keyed by host and series."""
    u = multi_host_utilisation(spark, data_dir)
    return al.breach_points(u, ["hostid", "name"], "clock", "value", threshold, extents=False)


def fleet_breach_summary(spark: SparkSession, data_dir: str,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per host: series count, breaching series, peak utilisation and latest hour."""
    u = multi_host_utilisation(spark, data_dir)
    per_series = u.groupBy("hostid", "name").agg(
        F.max(F.col("value") >= F.lit(threshold)).alias("_b"),
        F.max("value").alias("_peak"), F.max("clock").alias("_last"))
    return per_series.groupBy("hostid").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.count(F.when(F.col("_b"), 1)).alias("breaching_series"),
        F.max("_peak").alias("peak_value"),
        F.max("_last").alias("last_clock"))


def ingest_log(spark: SparkSession, data_dir: str, run_ts: dt.datetime = utc(2026, 8, 17),
               lookback: int = 648000, hosts=DEFAULT_HOSTS, out: str | None = None) -> DataFrame:
    """Log one entry per catalog metric with the number of samples extracted."""
    now = epoch(run_ts)
    s = _extract(spark, data_dir, hosts, (now - lookback, now))
    rows = ex.ingest_log(s, tb.metric_catalog(spark, data_dir), run_ts)
    return st.write_run(rows, out or work_dir(spark, "ingest_log"), run_ts)
