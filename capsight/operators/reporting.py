"""When items reported, how long they were silent, and whether their whole host was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.scalar import epoch_to_ts, floor_to_step

HOUR = 3600
#: Samples that one task takes at a time; more samples make more tasks, not larger ones.
TASK_SAMPLES = 500_000


def reporting_periods(samples: DataFrame, items: DataFrame, limit: int = 10800) -> DataFrame:
    """Each item's periods without a gap over ``limit`` seconds, and the silence after each.

    Samples are first reduced to one row per item and hour, so an item polled every second weighs
    no more than others and no window holds its samples. ``host_silent`` tells whether no item of
    the host reported strictly between a period's end and the item's next sample. ``limit`` must be
    at least an hour.
    """
    if limit < HOUR:
        raise ValueError(f"limit must be at least {HOUR} seconds, got {limit}")
    tasks = samples.count() // TASK_SAMPLES + 1
    points = (samples.select("itemid", "clock", floor_to_step(F.col("clock"), HOUR).alias("hour"))
              .repartition(tasks, "itemid", "hour").distinct()
              .join(items.select("itemid", "hostid", "name"), "itemid"))
    item = ["itemid", "hostid", "name"]
    hours = points.groupBy(*item, "hour").agg(F.min("clock").alias("first"), F.max("clock").alias("last"),
                                              F.count(F.lit(1)).alias("samples"))
    in_order = Window.partitionBy(*item).orderBy("hour")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > limit, F.lit(True))
    periods = (hours.withColumn("starts", starts).withColumn("period", F.sum(F.col("starts").cast("long")).over(in_order))
               .groupBy(*item, "period").agg(F.min("first").alias("started"), F.max("last").alias("ended"),
                                             F.sum("samples").alias("samples"))
               .withColumn("next", F.lead("started").over(Window.partitionBy(*item).orderBy("period"))))
    heard = _next_on_host(points, periods, tasks)
    return (periods.join(heard, ["hostid", "ended"], "left")
            .select(*item, epoch_to_ts(F.col("started")).alias("started"), epoch_to_ts(F.col("ended")).alias("ended"),
                    "samples", (F.col("next") - F.col("ended")).alias("silence"),
                    F.when(F.col("next").isNotNull(), F.col("heard") >= F.col("next")).alias("host_silent")))


def _next_on_host(points: DataFrame, periods: DataFrame, tasks: int) -> DataFrame:
    """When any item of the host is heard next after each period's end: ``hostid, ended, heard``.

    The next sample is looked for within the hour first, then in the host's next hour with samples.
    """
    in_hour = Window.partitionBy("hostid", "hour").orderBy("clock")
    by_hour = Window.partitionBy("hostid").orderBy("hour")
    clocks = points.select("hostid", "hour", "clock").repartition(tasks, "hostid", "hour").distinct()
    later = (clocks.groupBy("hostid", "hour").agg(F.min("clock").alias("first"))
             .select("hostid", "hour", F.lead("first").over(by_hour).alias("later")))
    ends = periods.where("next is not null").select("hostid", F.col("ended").alias("clock")).distinct()
    return (clocks.withColumn("soon", F.lead("clock").over(in_hour)).join(ends, ["hostid", "clock"])
            .join(later, ["hostid", "hour"])
            .select("hostid", F.col("clock").alias("ended"), F.coalesce("soon", "later").alias("heard")))
