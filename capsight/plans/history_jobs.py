"""Jobs over the training history and the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capsight.functions.scalar import DEFAULT_THRESHOLD
from capsight.operators import epochs as ep
from capsight.operators import logs as lg
from capsight.session import prepare, work_dir
from capsight.sources import store as st
from capsight.sources import tables as tb


def _epochs(spark, data_dir) -> DataFrame:
    prepare(spark)
    return tb.fit_epochs(spark, data_dir)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run: lowest-training-error epoch and lowest-validation-loss epoch."""
    return ep.best_epoch(_epochs(spark, data_dir))


def training_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append one rounded entry per training run to the training log."""
    rows = ep.training_log(best_epoch(spark, data_dir))
    out = out or work_dir(spark, "training_log")
    st.append_parquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def run_summary(spark: SparkSession, data_dir: str, max_epochs: int = 500) -> DataFrame:
    """Per training run: epochs, early stop, divergence and validation presence."""
    return ep.run_summary(_epochs(spark, data_dir), max_epochs)


def series_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored series without a model, and models whose series is gone."""
    return ep.series_without_model(tb.ratio_store(spark, data_dir), _epochs(spark, data_dir))


def model_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series that share one model label."""
    prepare(spark)
    return ep.model_key_collisions(tb.ratio_store(spark, data_dir))


def logged_forecast_breaches(spark: SparkSession, data_dir: str,
                             threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Series whose newest logged forecast reaches the threshold."""
    prepare(spark)
    return lg.logged_breaches(tb.forecast_log(spark, data_dir), threshold)


def missed_runs(spark: SparkSession, data_dir: str, period: int = 600) -> DataFrame:
    """Scheduler cycles that left no forecast-log entry."""
    prepare(spark)
    return lg.missed_runs(tb.forecast_log(spark, data_dir), period)
