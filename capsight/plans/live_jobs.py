"""Jobs that poll the sample table itself as a stream: volume status and silent items."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.plans.monitoring import DEFAULT_HOSTS, epoch, utc
from capsight.session import prepare, work_dir
from capsight.sources import tables as tb
from capsight.sources.polling import poll_samples
from capsight.streaming.ingest import RecurringIngest
from capsight.streaming.live_status import LiveStatus
from capsight.streaming.silence import LIMIT, SilenceAlerts


def _poll_all(spark: SparkSession, data_dir: str, start: Callable, checkpoint: str, polls: int,
              more: int = 0) -> None:
    """Take in the whole sample table in ``polls`` polls of equal time, each a restart of the stream.

    ``more`` adds polls of one second each, in which nothing arrives.
    """
    first, last = tb.history_uint(spark, data_dir).agg(F.min("recv_clock"), F.max("recv_clock")).first()
    ends = [first + (last - first) * i // polls for i in range(1, polls + 1)] if first is not None else [0]
    for until in ends + [ends[-1] + i for i in range(1, more + 1)]:
        samples = poll_samples(spark, path=tb.table_path(data_dir, "history_uint"), until=until)
        start(samples, checkpoint).awaitTermination()


def live_volume_status(spark: SparkSession, data_dir: str, polls: int = 3, out: str | None = None) -> DataFrame:
    """The current used size, capacity, utilisation and zone of every volume of the fleet."""
    prepare(spark)
    out = out or work_dir(spark, "live_status")
    status = LiveStatus(spark, tb.monitored_items(spark, data_dir), tb.metric_catalog(spark, data_dir), out)
    _poll_all(spark, data_dir, status.start, f"{out}/checkpoint", polls)
    return status.table()


def silent_items(spark: SparkSession, data_dir: str, limit: int = LIMIT, polls: int = 3,
                 out: str | None = None) -> DataFrame:
    """One alert whenever an item stops reporting, and one when it is back."""
    prepare(spark)
    out = out or work_dir(spark, "silence")
    silence = SilenceAlerts(spark, tb.monitored_items(spark, data_dir), out, limit)
    # A silence is reported in the poll after the one that shows that its time is over.
    _poll_all(spark, data_dir, silence.start, f"{out}/checkpoint", polls, more=1)
    return silence.alerts()


def polled_ingest(spark: SparkSession, data_dir: str, start: dt.datetime = utc(2026, 8, 3), period: int = 600,
                  delay: int = 60, hosts=DEFAULT_HOSTS, polls: int = 2, out: str | None = None) -> DataFrame:
    """Hourly utilisation of every 10-minute cycle, ingested by polling the sample table itself."""
    prepare(spark)
    out = out or work_dir(spark, "polled_ingest")

    def ingest() -> RecurringIngest:
        return RecurringIngest(spark, tb.monitored_items(spark, data_dir), tb.metric_catalog(spark, data_dir), out,
                               epoch(start), period, delay, hosts)

    arrived = F.greatest(F.col("recv_clock"), F.col("clock") + delay)
    last = (tb.history_uint(spark, data_dir).agg(F.max(arrived)).first()[0] or epoch(start)) + period
    for i in range(1, polls + 1):
        until = epoch(start) + (last - epoch(start)) * i // polls
        ingest().start_polling(f"{out}/checkpoint", path=tb.table_path(data_dir, "history_uint"),
                               until=until).awaitTermination()
    return ingest().store()
