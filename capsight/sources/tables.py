"""Readers of the monitoring tables with fixed schemas.

Every reader takes the folder that holds the tables; a table ``t`` lives at
``<folder>/t.parquet``. Schemas are explicit so that a changed file never changes
a job's types silently, and so that scans prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HISTORY_UINT = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("clock", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("recv_clock", T.LongType()),
])

MONITORED_ITEMS = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("hostid", T.LongType()),
    T.StructField("snmp_oid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("key_", T.StringType()),
    T.StructField("delay", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

MONITORED_HOSTS = T.StructType([
    T.StructField("hostid", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("proxy", T.StringType()),
])

METRIC_CATALOG = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

RATIO_STORE = T.StructType([
    T.StructField("clock", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("name", T.StringType()),
])

FIT_EPOCHS = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_mae", T.DoubleType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

STORED_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_key", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("optimiser", T.BinaryType()),  # null where a version was stored without it
])

SCHEMAS = {
    "history_uint": HISTORY_UINT,
    "monitored_items": MONITORED_ITEMS,
    "monitored_hosts": MONITORED_HOSTS,
    "metric_catalog": METRIC_CATALOG,
    "ratio_store": RATIO_STORE,
    "fit_epochs": FIT_EPOCHS,
    "forecast_log": FORECAST_LOG,
    "stored_models": STORED_MODELS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one monitoring table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def history_uint(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_uint")


def monitored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitored_items")


def monitored_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitored_hosts")


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_catalog")


def ratio_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratio_store")


def fit_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fit_epochs")


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_models")
