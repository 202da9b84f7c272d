"""One current status row per volume, kept up to date while samples stream in.

Only the newest used size and capacity of each volume are kept, so the state has the size of the
fleet. Samples may arrive late, repeated or in any order: the newest clock wins, and of several
values at that clock the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from capsight.functions.scalar import DEFAULT_THRESHOLD, TOTAL_METRIC, USED_METRIC, epoch_to_ts, round_half_even
from capsight.operators import extract as ex
from capsight.operators import series as se
from capsight.operators.joins import broadcast_if_small
from capsight.sources.snapshots import Snapshots

_VOLUME = ["hostid", "vkey"]
_STATE = "hostid long, vkey string, used struct<clock: long, value: long>, capacity struct<clock: long, value: long>"


class LiveStatus:
    """Keeps the status table of all volumes of ``items`` under ``out``."""

    def __init__(self, spark: SparkSession, items: DataFrame, catalog: DataFrame, out: str,
                 threshold: float = DEFAULT_THRESHOLD):
        self.items = broadcast_if_small(ex.catalog_items(items, catalog, None, [USED_METRIC, TOTAL_METRIC]))
        self.threshold = threshold
        self.state = Snapshots(spark, f"{out.rstrip('/')}/status", _STATE)

    def start(self, samples: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Take in a stream of samples: all there is, or with ``processing_time`` again and again."""
        trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
        return (samples.writeStream.foreachBatch(self.merge).option("checkpointLocation", checkpoint)
                .trigger(**trigger).start())

    def merge(self, samples: DataFrame, batch_id: int) -> None:
        """Update the table with the samples of one batch."""
        tagged = se.volume_samples(samples.join(self.items, "itemid"), ["hostid"]).where("has_vol")
        sample = F.struct("clock", "value")
        newest = tagged.groupBy(*_VOLUME).agg(F.max(F.when(F.col("kind") == 1, sample)).alias("used"),
                                              F.max(F.when(F.col("kind") == 0, sample)).alias("capacity"))
        merged = (self.state.before(batch_id).unionByName(newest).groupBy(*_VOLUME)
                  .agg(F.max("used").alias("used"), F.max("capacity").alias("capacity")))
        self.state.write(merged, batch_id)

    def table(self) -> DataFrame:
        """The current status: ``hostid, volume, used_ts, used, capacity, ratio, zone``."""
        used, capacity = F.col("used.value"), F.col("capacity.value")
        ratio = round_half_even(F.when(capacity != 0, used / capacity), 4)
        return (self.state.before().where("used is not null")
                .select("hostid", F.col("vkey").alias("volume"), epoch_to_ts(F.col("used.clock")).alias("used_ts"),
                        used.alias("used"), capacity.alias("capacity"), ratio.alias("ratio"))
                .withColumn("zone", F.when(F.col("ratio") >= self.threshold, "critical")
                            .when(F.col("ratio") < self.threshold, "safe")))
