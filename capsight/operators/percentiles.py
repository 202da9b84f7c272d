"""Percentiles of any period from stored hourly summaries.

A summary is a KLL sketch: it keeps some of an hour's values, so that the rank of any value is known
within a small error, and sketches merge without adding to it. Days, weeks and years are answered
from one small row per item and hour; the samples are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.functions.scalar import epoch_to_ts, floor_to_step

#: Size of a summary; a rank is off by about 0.4 % of the samples.
SIZE = 800
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_summaries(samples: DataFrame) -> DataFrame:
    """Summaries of ``metric, itemid, clock, value``: ``metric, itemid, hour, samples, summary``."""
    hour = epoch_to_ts(floor_to_step(F.col("clock"), 3600))
    return (samples.where("value is not null").groupBy("metric", "itemid", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"), F.kll_sketch_agg_bigint("value", SIZE).alias("summary")))


def period_percentiles(summaries: DataFrame, periods: tuple[str, ...] = ("day", "week")) -> DataFrame:
    """Percentiles per item and period, from hourly summaries alone.

    ``periods`` are units of ``date_trunc``. Each percentile is a value that occurs among the samples.
    """
    start = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("start"))
                                for p in periods]))
    merged = (summaries.withColumn("of", start).groupBy("metric", "itemid", "of.period", "of.start")
              .agg(F.sum("samples").alias("samples"), F.kll_merge_agg_bigint("summary").alias("summary")))
    return merged.select("metric", "itemid", "period", "start", "samples",
                         *[F.kll_sketch_get_quantile_bigint("summary", F.lit(p)).alias(n) for n, p in PERCENTILES.items()])
