"""Regular series: bucket means, dense time grids, forward fill and utilisation.

Clocks are epoch seconds inside these operators and timestamps on output. A
bucket is ``[start, start + step)`` with ``start`` a multiple of the step counted
from the epoch, so steps that divide a day give midnight-aligned buckets.

Scale notes: bucket means are computed with partial (map-side) aggregation, so a
hot item polled every second shrinks to one row per bucket before any shuffle.
Everything after that works on bucket rows: the grid per series, the capacity match
per volume and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.scalar import (
    capacity_volume_of,
    epoch_to_ts,
    floor_to_step,
    round_half_even,
    volume_of,
)

#: Seconds of a volume's history that one task matches with its capacity.
AS_OF_CHUNK = 30 * 86400


def _check_step(step: int) -> int:
    step = int(step)
    if step <= 0 or 86400 % step != 0:
        raise ValueError(f"step must be a positive divisor of 86400 seconds, got {step}")
    return step


def bucket_sums(samples: DataFrame, keys: Sequence[str], step: int,
                clock_col: str = "clock", value_col: str = "value") -> DataFrame:
    """Mergeable bucket partials: ``keys..., bucket, _sum (double), samples``.

    Partials of the same key and bucket from different inputs add up, which is
    what incremental ingest relies on.
    """
    step = _check_step(step)
    b = samples.withColumn("bucket", floor_to_step(F.col(clock_col), step))
    return b.groupBy(*keys, "bucket").agg(
        F.sum(F.col(value_col).cast("double")).alias("_sum"), F.count(value_col).alias("samples"))


def bucket_means(samples: DataFrame, keys: Sequence[str], step: int,
                 clock_col: str = "clock", value_col: str = "value") -> DataFrame:
    """Mean and sample count per key and non-empty bucket.

    Output: ``keys..., bucket (epoch s), value double, samples long``. Values are
    summed as doubles, exact up to 2^53 and without overflow, and the mean is one division.
    """
    agg = bucket_sums(samples, keys, step, clock_col, value_col)
    return agg.select(*keys, "bucket",
                      (F.col("_sum") / F.col("samples")).alias("value"),
                      "samples")


def explode_steps(df: DataFrame, first: str, last: str, step: int, out: str) -> DataFrame:
    """Repeat each row for every step from ``first`` to ``last`` (epoch s), named ``out``.

    Days are exploded before the steps within each, so no row ever holds more than a day of steps
    or one number per day, however long the gap.
    """
    day = F.explode(F.sequence(floor_to_step(F.col(first), 86400), F.col(last), F.lit(86400).cast("long")))
    steps = F.explode(F.sequence(F.greatest(F.col(first), "_day"), F.least(F.col(last), F.col("_day") + (86400 - step)),
                                 F.lit(step).cast("long")))
    return df.withColumn("_day", day).withColumn(out, steps).drop("_day")


def grid_explode(buckets: DataFrame, keys: Sequence[str], step: int,
                 time_col: str = "bucket") -> DataFrame:
    """Dense grid from each key's first bucket to its last, carrying the previous bucket.

    Every bucket row is repeated for the empty steps up to the next bucket, so
    the repeated rows forward-fill its values with no gap limit. Adds ``clock``
    (epoch s) and ``filled`` (true for steps without their own bucket).
    """
    step = _check_step(step)
    following = F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    gaps = buckets.withColumn("_last", F.coalesce(following - F.lit(step), F.col(time_col)))
    return (explode_steps(gaps, time_col, "_last", step, "clock").drop("_last")
            .withColumn("filled", F.col("clock") > F.col(time_col)))


def resample_mean(extracted: DataFrame, step: int = 3600) -> DataFrame:
    """Bucket means per metric and item name: ``metric, name, clock, value, samples``."""
    b = bucket_means(extracted, ["metric", "name"], step)
    return b.select("metric", "name", epoch_to_ts(F.col("bucket")).alias("clock"),
                    "value", "samples")


def gap_fill(extracted: DataFrame, step: int = 3600) -> DataFrame:
    """Gap-free series per metric and item name with forward fill of empty buckets."""
    b = bucket_means(extracted, ["metric", "name"], step)
    g = grid_explode(b, ["metric", "name"], step)
    return g.select("metric", "name", epoch_to_ts(F.col("clock")).alias("clock"),
                    "value", "filled")


def volume_samples(extracted: DataFrame, keys: Sequence[str] = (),
                   used_metric: str = "vol_size_used",
                   total_metric: str = "vol_size_total", extra: Sequence[str] = ()) -> DataFrame:
    """Tag used-size and capacity samples with the volume they belong to.

    Output: ``keys..., kind (0 capacity, 1 used), has_vol, vkey, name, clock, value``.
    Used samples keep their series ``name`` and the parsed volume; a name without a
    volume gets ``has_vol = false`` and its own name as partition key, so such
    series never pile into one partition. Capacity samples are keyed by the rest of
    a name that starts with the capacity label. ``extra`` columns pass through.
    """
    keys = list(keys)
    extra = list(extra)
    is_used = F.col("metric") == used_metric
    vol = F.when(is_used, volume_of(F.col("name"))).otherwise(capacity_volume_of(F.col("name")))
    # One pass over the samples: both metrics are tagged in a single projection.
    return (extracted.where(F.col("metric").isin(used_metric, total_metric))
            .select(*keys, F.when(is_used, 1).otherwise(0).alias("kind"),
                    vol.alias("_vol"), F.when(is_used, F.col("name")).alias("name"),
                    "clock", "value", *extra)
            .where(F.col("_vol").isNotNull() | (F.col("kind") == 1))
            .select(*keys, "kind", F.col("_vol").isNotNull().alias("has_vol"),
                    F.coalesce(F.col("_vol"), F.col("name")).alias("vkey"),
                    "name", "clock", "value", *extra))


def volume_buckets(tagged: DataFrame, keys: Sequence[str] = (), step: int = 3600) -> DataFrame:
    """Bucket means of tagged used and capacity samples, keyed by volume partition.

    Output: ``keys..., has_vol, vkey, kind, name, bucket, value, samples``.
    """
    part = list(keys) + ["has_vol", "vkey"]
    return bucket_means(tagged, part + ["kind", "name"], step)


def utilisation(tagged: DataFrame, keys: Sequence[str] = (), step: int = 3600,
                decimals: int = 4, partitions: int | None = None,
                as_of_chunk: int = AS_OF_CHUNK) -> DataFrame:
    """Regular utilisation series from tagged used and capacity samples.

    For every series (``keys..., name``): one row per step from its first to its
    last non-empty used bucket; empty steps repeat the previous used mean. The value
    is the used mean divided by the newest capacity bucket mean at or before that
    step (a backward as-of match on the volume), rounded half to even; NULL without
    such a capacity or when it is 0; never clamped.

    Output: ``keys..., name, volume, clock (timestamp), value, filled, used, capacity``.
    """
    return utilisation_from_buckets(volume_buckets(tagged, keys, step), keys, step, decimals,
                                    partitions, as_of_chunk)


def utilisation_from_buckets(b: DataFrame, keys: Sequence[str] = (), step: int = 3600,
                             decimals: int = 4, partitions: int | None = None,
                             as_of_chunk: int = AS_OF_CHUNK) -> DataFrame:
    """The grid, as-of and ratio steps of :func:`utilisation` over ``volume_buckets`` rows.

    The grid is built per series and the as-of match runs per volume and chunk of
    ``as_of_chunk`` seconds, so a volume shared by very many series is spread over
    tasks. Each chunk starts with a row for the capacity in force at that time. The
    chunk length doesn't change the result.
    """
    keys = list(keys)
    step = _check_step(step)
    part = keys + ["has_vol", "vkey"]
    if partitions:
        b = b.repartition(partitions, *part, "kind", "name")

    # Grid for used series; capacity buckets stay single rows.
    following = F.lead("bucket").over(Window.partitionBy(*part, "kind", "name").orderBy("bucket"))
    last = F.when(F.col("kind") == 1, following - F.lit(step))
    g = (explode_steps(b.withColumn("_last", F.coalesce(last, F.col("bucket"))), "bucket", "_last", step, "clock")
         .select(*part, "kind", "name", "value", "clock", (F.col("clock") > F.col("bucket")).alias("filled"),
                 _chunk("clock", as_of_chunk)))

    # Backward as-of match of capacity, within the volume's chunk.
    w_vol = (Window.partitionBy(*part, "_chunk").orderBy("clock", "kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cap_asof = F.last(F.when(F.col("kind") == 0, F.col("value")), ignorenulls=True).over(w_vol)
    g = (g.unionByName(_capacity_at_chunk_start(b, part, as_of_chunk))
         .withColumn("capacity", cap_asof).where(F.col("kind") == 1))
    ratio = F.when(F.col("capacity") != 0, F.col("value") / F.col("capacity"))
    return g.select(
        *keys, "name",
        F.when(F.col("has_vol"), F.col("vkey")).alias("volume"),
        epoch_to_ts(F.col("clock")).alias("clock"),
        round_half_even(ratio, decimals).alias("value"),
        "filled",
        F.col("value").alias("used"),
        "capacity",
    )


def _chunk(clock: str, chunk: int) -> Column:
    return F.floor(F.col(clock) / F.lit(chunk)).cast("long").alias("_chunk")


def _capacity_at_chunk_start(b: DataFrame, part: list[str], chunk: int) -> DataFrame:
    """A capacity row just before each chunk of a volume, with the last capacity before it."""
    known = F.when((F.col("kind") == 0) & F.col("value").isNotNull(), F.col("bucket"))
    w_vol = Window.partitionBy(*part).orderBy("_chunk")
    return (b.where("has_vol").groupBy(*part, _chunk("bucket", chunk))
            .agg(F.max_by("value", known).alias("_last"))
            .select(*part,
                    F.last("_last", ignorenulls=True).over(
                        w_vol.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("value"),
                    # Chunks up to the volume's next one may hold forward-filled steps only.
                    F.sequence(F.col("_chunk") + 1, F.lead("_chunk").over(w_vol)).alias("_later"))
            .where("value is not null")
            .select(*part, F.lit(0).alias("kind"), F.lit(None).cast("string").alias("name"), "value",
                    F.explode("_later").alias("_chunk"))
            .withColumns({"clock": F.col("_chunk") * chunk - 1, "filled": F.lit(False)}))
