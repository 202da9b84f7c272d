"""Data-quality operators: sample validation, item name parsing and volume coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.scalar import (
    TOTAL_METRIC,
    USED_METRIC,
    capacity_volume_of,
    model_key_of,
    volume_of,
)
from capsight.operators.joins import broadcast_if_small

SAMPLE_COLS = ["itemid", "clock", "value", "ns", "recv_clock"]
# Rows per chunk when a group of identical rows is expanded back into copies.
COPY_CHUNK = 10_000


def replicate(df: DataFrame, count_col: str) -> DataFrame:
    """Each row ``count_col`` times, expanded in bounded chunks.

    A group of identical rows can be huge; it is first split into chunk rows of at
    most ``COPY_CHUNK`` copies, the chunks are spread over the cluster, and only
    then expanded, so no task builds more than one chunk at a time.
    """
    n = F.col(count_col)
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.floor((n - 1) / COPY_CHUNK).cast("long"))))
              .withColumn("_len", F.least(F.lit(COPY_CHUNK).cast("long"),
                                          n - F.col("_chunk") * COPY_CHUNK)))
    spread = chunks.repartition(*[c for c in df.columns if c != count_col], "_chunk")
    return (spread.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))))
            .drop("_chunk", "_len", "_k", count_col))


def validate_samples(history: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw samples into flagged rows (with ``reason``) and clean rows.

    ``orphan``: unknown item. Otherwise ``conflict``: another row has the same
    item and clock but another value. Otherwise ``repeat``: of k identical rows,
    k - 1 are flagged and one passes on as clean. Identical rows are counted with
    partial aggregation, so a hot group of copies never lands whole in one task.
    """
    known_ids = broadcast_if_small(items.select("itemid").distinct().withColumn("_known", F.lit(True)))
    h = history.select(*SAMPLE_COLS).join(known_ids, "itemid", "left")
    orphans = (h.where(F.col("_known").isNull()).select(*SAMPLE_COLS)
               .withColumn("reason", F.lit("orphan")))
    groups = (h.where(F.col("_known")).groupBy(*SAMPLE_COLS).agg(F.count(F.lit(1)).alias("_k")))
    w = Window.partitionBy("itemid", "clock")
    groups = groups.withColumn(
        "_conflict", F.min("value").over(w) != F.max("value").over(w))
    conflicts = replicate(groups.where(F.col("_conflict")).select(*SAMPLE_COLS, "_k"), "_k")
    repeats = replicate(groups.where(~F.col("_conflict"))
                        .select(*SAMPLE_COLS, (F.col("_k") - 1).alias("_k")), "_k")
    flagged = (orphans
               .unionByName(conflicts.withColumn("reason", F.lit("conflict")))
               .unionByName(repeats.withColumn("reason", F.lit("repeat"))))
    clean = groups.where(~F.col("_conflict")).select(*SAMPLE_COLS)
    return flagged, clean


def item_volume_keys(catalog_rows: DataFrame) -> DataFrame:
    """Volume key and model label of every used-size and capacity item row."""
    return catalog_rows.where(F.col("metric").isin(USED_METRIC, TOTAL_METRIC)).select(
        "itemid", "metric", "name", volume_of(F.col("name")).alias("volume"),
        F.when(F.col("metric") == USED_METRIC, model_key_of(F.col("name"))).alias("model_key"))


def host_volume_inventory(hosts: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Per host: volumes with used items, with capacity items, with both, and unusable names."""
    used = (catalog_rows.where(F.col("metric") == USED_METRIC)
            .select("hostid", "itemid", volume_of(F.col("name")).alias("volume")))
    cap = (catalog_rows.where(F.col("metric") == TOTAL_METRIC)
           .select("hostid", capacity_volume_of(F.col("name")).alias("volume"))
           .where(F.col("volume").isNotNull()).distinct())
    uv = used.where(F.col("volume").isNotNull()).select("hostid", "volume").distinct()
    counts_u = uv.groupBy("hostid").agg(F.count(F.lit(1)).alias("used_volumes"))
    counts_c = cap.groupBy("hostid").agg(F.count(F.lit(1)).alias("capacity_volumes"))
    paired = (uv.join(cap, ["hostid", "volume"]).groupBy("hostid")
              .agg(F.count(F.lit(1)).alias("paired_volumes")))
    unparsed = (used.where(F.col("volume").isNull()).groupBy("hostid")
                .agg(F.count_distinct("itemid").alias("unparsed_items")))
    out = hosts.select("hostid")
    for t in (counts_u, counts_c, paired, unparsed):
        out = out.join(t, "hostid", "left")
    cols = ["used_volumes", "capacity_volumes", "paired_volumes", "unparsed_items"]
    return out.select("hostid", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def volumes_without_capacity(util: DataFrame, buckets: DataFrame) -> DataFrame:
    """Used-size series whose utilisation cannot be computed everywhere, with the reason.

    ``util`` is the utilisation frame and ``buckets`` the volume buckets it was
    computed from. Issues: ``no_volume``, ``no_capacity``, ``late_capacity``,
    ``zero_capacity``; ``null_hours`` counts the series' hours without a value.
    """
    series = util.groupBy("name", "volume").agg(
        F.min("clock").alias("_first"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_hours"))
    caps = (buckets.where(F.col("kind") == 0).groupBy("vkey").agg(
        F.min("bucket").alias("_cap_first"), F.max(F.col("value") == 0).alias("_zero"))
        .withColumn("_cap_first", F.timestamp_seconds("_cap_first")))
    j = series.join(caps, series["volume"] == caps["vkey"], "left")
    issues = F.array(
        F.when(F.col("volume").isNull(), F.lit("no_volume")),
        F.when(F.col("volume").isNotNull() & F.col("vkey").isNull(), F.lit("no_capacity")),
        F.when(F.col("_cap_first") > F.col("_first"), F.lit("late_capacity")),
        F.when(F.col("_zero"), F.lit("zero_capacity")))
    return (j.select("name", F.explode(issues).alias("issue"), F.col("null_hours").cast("long"))
            .where(F.col("issue").isNotNull()))
