"""Whether forecast alerts came true, and how early they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.scalar import DEFAULT_THRESHOLD, nan_to_null


def breach_runs(hourly: DataFrame, keys: list[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive hours at or over ``threshold``: ``keys..., started, last``.

    ``hourly`` has one row per hour of ``keys..., clock, value``; ``last`` is the start of a run's
    last hour.
    """
    hour = F.unix_seconds("clock") / 3600
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("clock"))
    return (hourly.where(F.col("value") >= threshold).withColumn("run", hour - place).groupBy(*keys, "run")
            .agg(F.min("clock").alias("started"), F.max("clock").alias("last")).drop("run"))


def warning_quality(forecasts: DataFrame, actuals: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per series: forecasts, alarms, false alarms, breaches, those warned of, and the mean lead.

    ``forecasts`` have ``run_ts, name, ts, value``, ``actuals`` one row per hour of ``name, clock,
    value``. A breach counts if its first hour was ever forecast. Of its hours it is enough that one
    was forecast to be over the threshold before the breach began.
    """
    known = (forecasts.where(nan_to_null(F.col("value")).isNotNull() & (F.col("run_ts") < F.col("ts"))).distinct()
             .join(actuals.where("value is not null").select("name", F.col("clock").alias("ts"),
                                                             F.col("value").alias("actual")), ["name", "ts"]))
    alarm = F.col("value") >= threshold
    totals = known.groupBy("name").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(alarm).alias("alarms"),
        F.count_if(alarm & (F.col("actual") < threshold)).alias("false_alarms"))

    runs = breach_runs(actuals, ["name"], threshold)
    hours = runs.select("name", "started", F.explode(
        F.sequence("started", "last", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    early = alarm & (F.col("run_ts") < F.col("started"))
    lead = (F.unix_seconds("started") - F.unix_seconds(F.min(F.when(early, F.col("run_ts"))))) / 3600
    breaches = (known.join(hours, ["name", "ts"]).groupBy("name", "started")
                .agg(F.max(F.col("ts") == F.col("started")).alias("counts"), lead.alias("lead")).where("counts")
                .groupBy("name").agg(F.count(F.lit(1)).alias("breaches"), F.count("lead").alias("warned"),
                                     F.avg("lead").alias("lead_hours")))
    none = F.lit(0).cast("long")
    return totals.join(breaches, "name", "left").select(
        "name", "forecasts", "alarms", "false_alarms", F.coalesce("breaches", none).alias("breaches"),
        F.coalesce("warned", none).alias("warned"), "lead_hours")
