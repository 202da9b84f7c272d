"""Stores the jobs append to or merge into: Parquet tables and the CSV history store.

All writes go to folders given by the caller. Merges rewrite only the partitions
an update touches (dynamic partition overwrite), so they stay proportional to the
update, and re-running a merge with the same update changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.operators.joins import broadcast_if_small
from capsight.session import checkpoint_root

# Column layout and types of the CSV utilisation store.
CSV_STORE_SCHEMA = T.StructType([
    T.StructField("clock", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("name", T.StringType()),
])
CSV_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished; an interrupted one leaves a folder without mark."""
    return path_exists(spark, f"{path}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (one level), empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_batch_partition(df: DataFrame, path: str, *, batch_col: str = "batch_id",
                          partition_by: Sequence[str] = ()) -> None:
    """Idempotent write of one micro-batch: replaces only the partitions it writes.

    Streaming sinks call this with a ``batch_id`` column, so a replayed batch
    overwrites its own earlier output instead of doubling it. ``partition_by``
    columns come first in the folder layout, so readers can list one value's
    folder without listing every batch.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, batch_col).parquet(path))


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of a Parquet store; a store that got no rows yet is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_run(df: DataFrame, path: str, run_ts: dt.datetime) -> DataFrame:
    """Store a run's rows, in place of those of an earlier attempt, and return them.

    Rows of other runs stay in the store and aren't returned.
    """
    run = f"{run_ts:%Y%m%dT%H%M%S}"
    tagged = df.withColumn("run", F.lit(run))
    write_batch_partition(tagged, path, batch_col="run")
    return read_stored(df.sparkSession, path, tagged.schema).where(F.col("run") == run).drop("run")


def append_ratio_rows(df: DataFrame, path: str, metric: str) -> None:
    """Append ``clock, value, name`` rows to the history store, by metric and date."""
    out = df.select("clock", "value", "name", F.lit(metric).alias("metric"),
                    F.to_date("clock").alias("date"))
    append_parquet(out, path, ["metric", "date"])


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``clock, value, name`` rows to a CSV store.

    A new store starts with a file that holds the header line alone; all rows are
    appended without one, and repeats stay. Timestamps are written in UTC
    with microseconds, NULL as an empty field, text quoted where needed.
    """
    spark = df.sparkSession
    rows = df.select("clock", "value", "name")
    if not path_exists(spark, path):
        spark.createDataFrame([], rows.schema).coalesce(1).write.option("header", True).csv(path)
    (rows.write.mode("append")
     .option("timestampFormat", CSV_TS_FORMAT)
     .option("quoteAll", False)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV store with its fixed schema; the header lines are skipped.

    Files are read without a header because only the creating write has one; a
    header line parses to a row with no clock and no value and the name ``name``,
    which no stored row can be (every stored row has a clock).
    """
    raw = (spark.read.schema(CSV_STORE_SCHEMA)
           .option("header", False)
           .option("timestampFormat", CSV_TS_FORMAT)
           .option("escape", '"')
           .option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE")
           .csv(path))
    is_header = F.col("clock").isNull() & F.col("value").isNull() & (F.col("name") == "name")
    return raw.where(~is_header)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
           partition_col: str) -> None:
    """Merge ``updates`` into the Parquet table at ``path`` keyed by ``keys``.

    Rows of the update replace stored rows with the same key; other stored rows
    stay. Only the partitions the update touches are read and rewritten. The
    merged partitions are checkpointed first, so the rewrite never reads the
    files it replaces.
    """
    keys = list(keys)
    if not path_exists(spark, path):
        updates.write.partitionBy(partition_col).parquet(path)
        return
    checkpoint_root(spark)
    touched = broadcast_if_small(updates.select(partition_col).distinct())
    current = spark.read.schema(updates.schema).parquet(path).join(touched, partition_col, "left_semi")
    merged = (current.join(updates.select(*keys), keys, "left_anti")
              .unionByName(updates).checkpoint())
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
