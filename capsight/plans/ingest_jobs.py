"""Batch ingest jobs: history backfill, raw archive, one recurring cycle, late-row repair.

The recurring ingest runs every ``period`` seconds: cycle ``c`` runs at
``start + c * period`` and reads the samples with clocks in
``(run_ts - period - delay, run_ts - delay]`` that arrived by ``run_ts``.
A sample that arrives after its cycle ran is late; ``late_row_backfill``
repairs the hours such samples touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.functions.scalar import TOTAL_METRIC, USED_METRIC
from capsight.operators import consolidate as co
from capsight.operators import extract as ex
from capsight.operators import quality as qu
from capsight.operators import series as se
from capsight.plans.monitoring import DEFAULT_HOSTS, epoch, utc
from capsight.session import prepare, work_dir
from capsight.sources import store as st
from capsight.sources import tables as tb

STREAM_START = utc(2026, 8, 3)
PERIOD = 600
DELAY = 60
RATIO_ROWS = "clock timestamp, value double, name string, metric string, date date"
ARCHIVE_ROWS = "clock timestamp, value long, name string, metric string, date date"


def _tables(spark, data_dir):
    prepare(spark)
    return (tb.history_uint(spark, data_dir), tb.monitored_items(spark, data_dir),
            tb.metric_catalog(spark, data_dir))


def _ratio_rows(tagged: DataFrame, step: int, decimals: int, keys=()) -> DataFrame:
    u = se.utilisation(tagged, keys, step, decimals)
    return u.select(*keys, "clock", "value", "name")


def backfill(spark: SparkSession, data_dir: str, now: dt.datetime = utc(2026, 8, 17),
             lookback: int = 648000, step: int = 300, decimals: int = 3, hosts=DEFAULT_HOSTS,
             out: str | None = None) -> dict[str, str]:
    """One-off backfill: ratio rows, raw archive of the other metrics and the ingest log.

    The window's samples are extracted once and persisted, since three outputs
    read them. Returns the folders written: ``store``, ``archive`` and ``log``.
    """
    history, items, catalog = _tables(spark, data_dir)
    t = epoch(now)
    samples = ex.extract_samples(history, items, catalog, hosts, (t - lookback, t))
    samples = samples.persist(StorageLevel.MEMORY_AND_DISK)
    out = out or work_dir(spark, "backfill")
    paths = {"store": f"{out}/store", "archive": f"{out}/archive", "log": f"{out}/ingest_log"}
    try:
        st.append_ratio_rows(_ratio_rows(se.volume_samples(samples), step, decimals), paths["store"],
                             USED_METRIC)
        archive = samples.where(F.col("metric") != USED_METRIC).select(
            "metric", F.timestamp_seconds("clock").alias("clock"), "value", "name")
        st.append_parquet(archive.withColumn("date", F.to_date("clock")), paths["archive"],
                          ["metric", "date"])
        st.append_parquet(ex.ingest_log(samples, catalog, now), paths["log"])
    finally:
        samples.unpersist()
    return paths


def history_backfill(spark: SparkSession, data_dir: str, now: dt.datetime = utc(2026, 8, 17),
                     lookback: int = 648000, step: int = 300, decimals: int = 3,
                     hosts=DEFAULT_HOSTS) -> DataFrame:
    """Backfill 180 h of 5-minute utilisation; returns the ratio rows it stored."""
    paths = backfill(spark, data_dir, now, lookback, step, decimals, hosts)
    return (st.read_stored(spark, paths["store"], RATIO_ROWS).where(F.col("metric") == USED_METRIC)
            .select("clock", "value", "name"))


def raw_metric_archive(spark: SparkSession, data_dir: str, now: dt.datetime = utc(2026, 8, 17),
                       lookback: int = 648000, hosts=DEFAULT_HOSTS) -> DataFrame:
    """Archive the backfill window's raw samples of every metric but used size."""
    paths = backfill(spark, data_dir, now, lookback, 300, 3, hosts)
    return st.read_stored(spark, paths["archive"], ARCHIVE_ROWS).select("metric", "clock", "value", "name")


def backfill_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then read the stored 5-minute ratios back as hourly model series."""
    return co.consolidate(history_backfill(spark, data_dir))


def cycle_ingest_batch(spark: SparkSession, data_dir: str, now: dt.datetime = utc(2026, 8, 16, 12),
                       period: int = PERIOD, hosts=DEFAULT_HOSTS, out: str | None = None) -> DataFrame:
    """One recurring ingest run as a batch: utilisation of the last ``period`` seconds alone."""
    history, items, catalog = _tables(spark, data_dir)
    t = epoch(now)
    s = ex.extract_samples(history, items, catalog, hosts, (t - period, t), [USED_METRIC, TOTAL_METRIC])
    rows = _ratio_rows(se.volume_samples(s), 3600, 4)
    out = out or work_dir(spark, "cycle_store")
    return st.write_run(rows, out, now)


def cycle_of(clock: F.Column, start: int, period: int, delay: int) -> F.Column:
    """Index of the recurring cycle whose clock window holds ``clock``."""
    return F.ceil((clock + F.lit(delay) - F.lit(start)) / F.lit(period)).cast("long")


def late_row_backfill(spark: SparkSession, data_dir: str, start: dt.datetime = STREAM_START,
                      period: int = PERIOD, delay: int = DELAY, hosts=DEFAULT_HOSTS,
                      out: str | None = None) -> DataFrame:
    """Repair the hours that samples arriving after their cycle left out of the store."""
    history, items, catalog = _tables(spark, data_dir)
    s0 = epoch(start)
    c = cycle_of(F.col("clock"), s0, period, delay)
    late_flag = ((c >= 1) & (F.col("recv_clock") > F.lit(s0) + c * F.lit(period))).cast("long")
    rows_in = ex.join_samples(
        ex.clock_filter(history.select("itemid", "clock", "value", "recv_clock"), None),
        ex.catalog_items(items, catalog, hosts, [USED_METRIC, TOTAL_METRIC]))
    tagged = se.volume_samples(rows_in.withColumn("_late", late_flag), extra=["_late"])
    # One bucket aggregate feeds both the utilisation and the late counts.
    part = ["has_vol", "vkey", "kind", "name"]
    b = (tagged.withColumn("bucket", F.col("clock") - F.pmod(F.col("clock"), F.lit(3600)))
         .groupBy(*part, "bucket")
         .agg(F.sum(F.col("value").cast("double")).alias("_sum"), F.count("value").alias("samples"),
              F.sum("_late").alias("_n"))
         .withColumn("value", F.col("_sum") / F.col("samples")))
    util = se.utilisation_from_buckets(b.select(*part, "bucket", "value", "samples"), [], 3600, 4)
    per = b.where(F.col("_n") > 0).withColumn("clock", F.timestamp_seconds("bucket"))
    used_late = per.where(F.col("kind") == 1).select("name", "clock", F.col("_n").alias("_u"))
    cap_late = per.where(F.col("kind") == 0).select(F.col("vkey").alias("volume"), "clock",
                                                   F.col("_n").alias("_c"))
    j = (util.select("name", "volume", "clock", "value")
         .join(used_late, ["name", "clock"], "left")
         .join(cap_late, ["volume", "clock"], "left")
         .where(F.col("_u").isNotNull() | F.col("_c").isNotNull()))
    rows = j.select("name", "clock", "value",
                    (F.coalesce("_u", F.lit(0)) + F.coalesce("_c", F.lit(0))).cast("long")
                    .alias("late_samples"))
    out = out or work_dir(spark, "late_repair")
    rows = rows.withColumn("date", F.to_date("clock"))
    st.append_parquet(rows, out, ["date"])
    return st.read_stored(spark, out, rows.schema).select("name", "clock", "value", "late_samples")


def sample_validation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Flag orphan, conflicting and repeated raw samples; quarantine them, pass clean rows on."""
    prepare(spark)
    flagged, clean = qu.validate_samples(tb.history_uint(spark, data_dir),
                                         tb.monitored_items(spark, data_dir))
    out = out or work_dir(spark, "sample_validation")
    flagged.write.partitionBy("reason").parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    return (st.read_stored(spark, f"{out}/quarantine", flagged.schema)
            .select(*qu.SAMPLE_COLS, "reason"))


def cycle_utilisation(spark: SparkSession, data_dir: str, start: dt.datetime = STREAM_START,
                      period: int = PERIOD, delay: int = DELAY, hosts=DEFAULT_HOSTS) -> DataFrame:
    """Every recurring cycle's utilisation rows at once, as a batch replay of the stream.

    Each sample goes to the cycle whose clock window holds it and counts only if
    it arrived by that cycle's run time; every cycle is computed in isolation
    (the run time is part of every key). Output: ``run_ts, name, clock, value``.
    """
    history, items, catalog = _tables(spark, data_dir)
    s0 = epoch(start)
    c = cycle_of(F.col("clock"), s0, period, delay)
    run = F.lit(s0) + c * F.lit(period)
    taken = (history.where((c >= 1) & (F.col("recv_clock") <= run))
             .withColumn("run", run).select("itemid", "clock", "value", "run"))
    rows = ex.join_samples(taken, ex.catalog_items(items, catalog, hosts, [USED_METRIC, TOTAL_METRIC]))
    u = se.utilisation(se.volume_samples(rows, ["run"]), ["run"], 3600, 4)
    return u.select(F.timestamp_seconds("run").alias("run_ts"), "name", "clock", "value")
