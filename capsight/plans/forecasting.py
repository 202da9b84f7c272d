"""Forecasting jobs over the consolidated store: windows, rolling forecasts, alerts, report.

These jobs take the model as an argument; by default the fixed drift stand-in
(see ``capsight.operators.forecast.drift_model``) so that every step around the
model is exact. The learned per-series forecaster lives in ``capsight.models``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.functions.scalar import DEFAULT_THRESHOLD
from capsight.operators import alerts as al
from capsight.operators import consolidate as co
from capsight.operators import forecast as fc
from capsight.operators import windows as wi
from capsight.plans import monitoring as mon
from capsight.plans.monitoring import utc
from capsight.plans.store_jobs import consolidate_history
from capsight.session import prepare, work_dir
from capsight.sources import store as st
from capsight.sources import tables as tb

B, H = wi.DEFAULT_B, wi.DEFAULT_H


def model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return wi.model_series(consolidate_history(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str, ratio: float = wi.DEFAULT_RATIO) -> DataFrame:
    """Chronological train/validation split of every consolidated series."""
    s = wi.split_series(model_series(spark, data_dir), ratio)
    return s.select("name", "clock", "pos", "split", "value")


def training_windows(spark: SparkSession, data_dir: str, ratio: float = wi.DEFAULT_RATIO,
                     b: int = B, h: int = H) -> DataFrame:
    """Input and target windows of every series within its train and validation parts."""
    return wi.training_windows(wi.split_series(model_series(spark, data_dir), ratio), b, h)


def scoring_windows(spark: SparkSession, data_dir: str, b: int = B, h: int = H) -> DataFrame:
    """Input windows over each whole series, anchored at its start."""
    return wi.scoring_windows(model_series(spark, data_dir), b, h, "start")


def mini_batches(spark: SparkSession, data_dir: str, seed: int = 0, epoch: int = 0,
                 batch_size: int = 64) -> DataFrame:
    """Seeded shuffle of each series' training windows into mini-batches."""
    tw = training_windows(spark, data_dir).where(F.col("split") == "train")
    return wi.mini_batches(tw, seed, epoch, batch_size)


def series_training_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: points, windows, forecasts and whether it can be trained or scored."""
    return wi.training_status(consolidate_history(spark, data_dir))


def _rolling(spark, data_dir, anchor="start", model=None) -> DataFrame:
    series = model_series(spark, data_dir)
    windows = wi.scoring_windows(series, B, H, anchor)
    return fc.rolling_forecast(windows, series, model or fc.drift_model(B, H), B, H)


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling forecasts over each whole series plus the horizon, with the stand-in model."""
    return _rolling(spark, data_dir, "start")


def end_anchored_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling forecasts with windows anchored at each series' newest point."""
    return _rolling(spark, data_dir, "end")


def forecast_breaches(spark: SparkSession, data_dir: str,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alert per series whose last horizon forecasts reach the threshold."""
    return al.forecast_breaches(rolling_forecast(spark, data_dir), H, threshold)


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and MAE of the stand-in model per series and split."""
    return fc.forecast_error(training_windows(spark, data_dir), fc.drift_model(B, H))


def forecast_log_entries(spark: SparkSession, data_dir: str, run_ts: dt.datetime = utc(2026, 8, 17),
                         out: str | None = None) -> DataFrame:
    """Append the last forecast point of every series to the forecast log."""
    latest = co.latest_point(rolling_forecast(spark, data_dir), ["name"], "ts", "yhat")
    rows = latest.select(F.lit(run_ts).cast("timestamp").alias("run_ts"), "name", "ts", "value")
    out = out or work_dir(spark, "forecast_log")
    return st.write_run(rows, out, run_ts)


def actual_forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals and forecasts of each series on one time axis."""
    return fc.overlay(consolidate_history(spark, data_dir), rolling_forecast(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged forecasts compared with the consolidated actuals at their times."""
    prepare(spark)
    return fc.accuracy(tb.forecast_log(spark, data_dir), consolidate_history(spark, data_dir))


def report_rows(cons: DataFrame, forecasts: DataFrame, store: DataFrame,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The report table: actuals, forecasts, zone, panel order and the store's time range."""
    ov = fc.overlay(cons, forecasts)
    panels = co.series_ordinal(cons.select("name"), "name", "panel")
    extent = co.time_extent(store).first()
    shown = F.coalesce(F.col("actual"), F.col("yhat"))
    zone = F.when(shown >= F.lit(threshold), "critical").when(shown.isNotNull(), "safe")
    return (ov.join(panels, "name")
            .select("panel", "name", "ts", "actual", F.col("yhat").alias("forecast"),
                    zone.alias("zone"),
                    F.lit(extent["x_min"]).cast("timestamp").alias("x_min"),
                    F.lit(extent["x_max"]).cast("timestamp").alias("x_max")))


def capacity_report(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                    out: str | None = None) -> DataFrame:
    """Report table per series: actuals, forecasts, zone, panel order and shared time range."""
    rep = report_rows(consolidate_history(spark, data_dir), rolling_forecast(spark, data_dir),
                      tb.ratio_store(spark, data_dir), threshold)
    out = out or work_dir(spark, "capacity_report")
    rep.write.parquet(out)
    return spark.read.schema(rep.schema).parquet(out).select(*rep.columns)


def alert_outbox(spark: SparkSession, data_dir: str, run_ts: dt.datetime = utc(2026, 8, 17),
                 threshold: float = DEFAULT_THRESHOLD, sender=None, out: str | None = None) -> DataFrame:
    """Record every observed and forecast alert of a run in the outbox table.

    ``sender``, when given, is called with each outbox row inside the executors
    (``foreachPartition``), never on the driver.
    """
    obs = al.alert_messages(mon.observed_breaches(spark, data_dir, threshold=threshold),
                            "observed", 4, threshold)
    fct = al.alert_messages(forecast_breaches(spark, data_dir, threshold), "forecast", 3, threshold)
    rows = obs.unionByName(fct).select(F.lit(run_ts).cast("timestamp").alias("run_ts"),
                                       "kind", "name", "n_points", "message")
    out = out or work_dir(spark, "alert_outbox")
    stored = st.write_run(rows, out, run_ts)
    if sender is not None:
        stored.foreachPartition(lambda it: [sender(r) for r in it])
    return stored
