"""Catalog-driven extraction of raw samples.

A metric catalog maps metric names to case-sensitive ``LIKE`` patterns on an item's
SNMP object id. Extraction selects the items of the chosen hosts per metric and
joins the raw samples to them; an item that matches two patterns yields its
samples under both metrics.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.functions.scalar import epoch_to_ts
from capsight.operators.joins import broadcast_if_small


def catalog_items(items: DataFrame, catalog: DataFrame, hosts: Iterable[int] | None = None,
                  metrics: Iterable[str] | None = None) -> DataFrame:
    """Items of ``hosts`` per matching catalog metric: ``itemid, hostid, metric, name``.

    ``hosts=None`` keeps every host. Items without an object id never match.
    """
    it = items.where(F.col("snmp_oid").isNotNull())
    if hosts is not None:
        it = it.where(F.col("hostid").isin([int(h) for h in hosts]))
    cat = catalog
    if metrics is not None:
        cat = cat.where(F.col("metric").isin(list(metrics)))
    # A pattern match is a non-equi join: the planner broadcasts the catalog when its
    # size estimate is under the broadcast threshold (a nested-loop join over a
    # handful of patterns per item).
    joined = it.select("itemid", "hostid", "snmp_oid", "name").join(
        cat.select("metric", "pattern"), F.expr("snmp_oid LIKE pattern"), "inner")
    return joined.select("itemid", "hostid", "metric", "name")


def clock_filter(samples: DataFrame, clock_range: tuple[int, int] | None) -> DataFrame:
    """Keep samples with ``lo <= clock <= hi`` (both ends inclusive); ``None`` keeps all."""
    if clock_range is None:
        return samples
    lo, hi = clock_range
    return samples.where(F.col("clock").between(int(lo), int(hi)))


def join_samples(samples: DataFrame, item_rows: DataFrame, check_size: bool = True) -> DataFrame:
    """Inner join of samples to (possibly repeated) item rows on ``itemid``.

    The item side is a dimension, but its size estimate after the pattern join is
    unreliable (a nested-loop join multiplies estimates), so by default its rows
    are counted and it is broadcast only under a row bound; beyond it the join
    stays a sort-merge join whose hot-item partitions adaptive execution splits.
    ``check_size=False`` leaves the choice to the planner's estimate.
    """
    if check_size:
        item_rows = broadcast_if_small(item_rows)
    return samples.join(item_rows, "itemid", "inner")


def extract_samples(history: DataFrame, items: DataFrame, catalog: DataFrame,
                    hosts: Iterable[int] | None = (10281,),
                    clock_range: tuple[int, int] | None = None,
                    metrics: Iterable[str] | None = None) -> DataFrame:
    """Raw samples per metric with epoch clocks: ``metric, itemid, hostid, name, clock, value``."""
    rows = catalog_items(items, catalog, hosts, metrics)
    s = clock_filter(history.select("itemid", "clock", "value"), clock_range)
    return join_samples(s, rows).select("metric", "itemid", "hostid", "name", "clock", "value")


def extract_metrics(history: DataFrame, items: DataFrame, catalog: DataFrame,
                    hosts: Iterable[int] | None = (10281,),
                    clock_range: tuple[int, int] | None = None) -> DataFrame:
    """Extraction result: ``metric, itemid, name, clock timestamp, value long``."""
    s = extract_samples(history, items, catalog, hosts, clock_range)
    return s.select("metric", "itemid", "name", epoch_to_ts(F.col("clock")).alias("clock"), "value")


def series_catalog(extracted: DataFrame) -> DataFrame:
    """Distinct series per metric with item count, sample count and time extent."""
    return extracted.groupBy("metric", "name").agg(
        F.count_distinct("itemid").alias("items"),
        F.count(F.lit(1)).alias("samples"),
        F.min("clock").alias("first_clock"),
        F.max("clock").alias("last_clock"),
    )


def ingest_log(extracted: DataFrame, catalog: DataFrame, run_ts) -> DataFrame:
    """One log entry per catalog metric: the number of extracted samples, 0 when none."""
    counts = extracted.groupBy("metric").agg(F.count(F.lit(1)).alias("rows"))
    return (catalog.select("metric").join(counts, "metric", "left")
            .select(F.lit(run_ts).cast("timestamp").alias("run_ts"), "metric",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
