"""How busy disks were during breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.functions.scalar import epoch_to_ts, floor_to_step
from capsight.operators.series import explode_steps
from capsight.operators.storage import counter_hours

HOUR = 3600


def hourly_load(samples: DataFrame) -> DataFrame:
    """Reads and covered seconds of each disk in each hour: ``hostid, itemid, hour, reads, seconds``.

    An interval between two samples counts in every hour that it touches, by the share of its length.
    """
    hours = counter_hours(samples)
    within = hours.where("within.seconds > 0").select(
        "hostid", "itemid", F.col("bucket").alias("hour"), F.col("within.reads").cast("double").alias("reads"),
        "within.seconds")
    start, end = F.col("last_before.clock"), F.col("first.clock")
    crossing = hours.where("across.seconds > 0").select(
        "hostid", "itemid", "across", start.alias("start"), end.alias("end"),
        floor_to_step(start, HOUR).alias("from"), floor_to_step(end - 1, HOUR).alias("to"))
    shared = F.least("end", F.col("hour") + HOUR) - F.greatest("start", "hour")
    split = (explode_steps(crossing, "from", "to", HOUR, "hour").withColumn("seconds", shared)
             .select("hostid", "itemid", "hour",
                     (F.col("across.reads") * F.col("seconds") / F.col("across.seconds")).alias("reads"), "seconds"))
    return (within.unionByName(split).groupBy("hostid", "itemid", "hour")
            .agg(F.sum("reads").alias("reads"), F.sum("seconds").alias("seconds")))


def breach_disk_load(breaches: DataFrame, samples: DataFrame) -> DataFrame:
    """Each disk's reads while a volume of its host was over the threshold, and its usual rate.

    ``breaches`` (hostid, name, started, last) begin and end on the hour, so both sides meet hour by
    hour: a disk polled very often and a breach of months cost one row per hour each.
    """
    disks = hourly_load(samples)
    usual = disks.groupBy("itemid").agg((F.sum("reads") / F.sum("seconds")).alias("usual_rate"))
    bounds = breaches.select("hostid", "name", F.unix_seconds("started").alias("from"),
                             F.unix_seconds("last").alias("to"))
    return (explode_steps(bounds, "from", "to", HOUR, "hour").join(disks, ["hostid", "hour"])
            .groupBy("hostid", "name", "from", "to", "itemid")
            .agg(F.sum("seconds").alias("seconds"), F.sum("reads").alias("reads")).join(usual, "itemid")
            .select("hostid", "name", epoch_to_ts(F.col("from")).alias("started"),
                    epoch_to_ts(F.col("to") + HOUR).alias("ended"), "itemid", "seconds", "reads",
                    (F.col("reads") / F.col("seconds")).alias("rate"), "usual_rate"))
