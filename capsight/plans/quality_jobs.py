"""Data-quality jobs over the item dimension and the utilisation inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capsight.functions.scalar import TOTAL_METRIC, USED_METRIC
from capsight.operators import extract as ex
from capsight.operators import quality as qu
from capsight.operators import series as se
from capsight.plans.monitoring import DEFAULT_HOSTS
from capsight.session import prepare
from capsight.sources import tables as tb


def item_volume_keys(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS) -> DataFrame:
    """Volume key and model label of each used-size and capacity item."""
    prepare(spark)
    rows = ex.catalog_items(tb.monitored_items(spark, data_dir), tb.metric_catalog(spark, data_dir),
                            hosts, [USED_METRIC, TOTAL_METRIC])
    return qu.item_volume_keys(rows)


def host_volume_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: volumes with used items, capacity items, both, and unusable names."""
    prepare(spark)
    rows = ex.catalog_items(tb.monitored_items(spark, data_dir), tb.metric_catalog(spark, data_dir),
                            None, [USED_METRIC, TOTAL_METRIC])
    return qu.host_volume_inventory(tb.monitored_hosts(spark, data_dir), rows)


def volumes_without_capacity(spark: SparkSession, data_dir: str, hosts=DEFAULT_HOSTS) -> DataFrame:
    """Used-size series whose utilisation cannot be computed everywhere, with the reason."""
    prepare(spark)
    s = ex.extract_samples(tb.history_uint(spark, data_dir), tb.monitored_items(spark, data_dir),
                           tb.metric_catalog(spark, data_dir), hosts, None,
                           [USED_METRIC, TOTAL_METRIC])
    b = se.volume_buckets(se.volume_samples(s), [], 3600)
    util = se.utilisation_from_buckets(b, [], 3600, 4)
    return qu.volumes_without_capacity(util, b)
