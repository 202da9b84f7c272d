"""Alerts for items that stop reporting and for those that report again.

An item is heard from the arrival of a sample until the sample is ``limit`` seconds old. A keyed
state with a timer per item holds when that will be: the timer raises one alert if nothing newer
arrives, and the next sample raises one when the item is back.

Samples have to come in order of their arrival from one micro-batch to the next, as polled;
within a batch any order will do. They are reduced to the spans in which each item is heard before
they are shuffled, so an item polled every second costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from capsight.functions.scalar import epoch_to_ts
from capsight.sources import store as st

LIMIT = 10800
#: Stands for an item in rows that only carry the newest clock of all samples.
CLOCK = -1
SPANS = "itemid long, heard long, until long, arrived long"
ALERTS = "itemid long, kind string, at long"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def heard_spans(limit: int):
    """Reduce samples to the spans in which each item is heard, for each batch of rows.

    Each batch also gives one row of the item ``CLOCK``, whose ``until`` is the newest clock.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            rows = pd.DataFrame({"itemid": frame["itemid"], "heard": frame["recv_clock"], "until": frame["clock"] + limit})
            rows = rows[rows["heard"] < rows["until"]].sort_values(["itemid", "heard"])
            rows["until"] = rows.groupby("itemid")["until"].cummax()
            before = rows.groupby("itemid")["until"].shift()
            span = (before.isna() | (rows["heard"] > before)).cumsum()
            spans = rows.groupby(span).agg({"itemid": "first", "heard": "first", "until": "last"})
            spans.loc[-1] = [CLOCK, 0, frame["clock"].max()]
            yield spans.astype("int64").assign(arrived=frame["recv_clock"].max())

    return run


class Silence(StatefulProcessor):
    """Per item: until when it is heard, and whether its silence was already reported."""

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("heard", "until long, silent boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        spans = pd.concat(list(rows))
        if key[0] == CLOCK:
            yield _alerts(CLOCK, [("clock", int(spans["until"].max()))])
            return
        until, silent = self.state.get() if self.state.exists() else (None, False)
        timer, out = None if silent else until, []
        for heard, end in spans[["heard", "until"]].sort_values("heard").itertuples(index=False):
            if until is not None and heard > until:
                out += ([] if silent else [("silent", until)]) + [("returned", int(heard))]
            until, silent = max(until or end, end), False
        self.state.update((int(until), False))
        if timer != until:
            if timer is not None:
                self.handle.deleteTimer(_due(timer))
            self.handle.registerTimer(_due(int(until)))
        if out:
            yield _alerts(key[0], out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until, _ = self.state.get()
        self.state.update((until, True))
        yield _alerts(key[0], [("silent", until)])

    def close(self) -> None:
        pass


def _alerts(item: int, alerts: list[tuple[str, int]]) -> pd.DataFrame:
    return pd.DataFrame({"itemid": [item] * len(alerts), "kind": [k for k, _ in alerts], "at": [at for _, at in alerts]})


def _due(until: int) -> int:
    """The timer of a second: once all arrivals up to that second are in."""
    return until * 1000 - 1


class SilenceAlerts:
    """Writes the alerts of a stream of samples to ``out``; each batch replaces only its own."""

    def __init__(self, spark: SparkSession, items: DataFrame, out: str, limit: int = LIMIT):
        self.spark, self.items, self.limit = spark, items, limit
        self.path = f"{out.rstrip('/')}/alerts"

    def start(self, samples: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        spans = (samples.select("itemid", "clock", "recv_clock").dropna().mapInPandas(heard_spans(self.limit), SPANS)
                 .withColumn("arrived", epoch_to_ts(F.col("arrived"))).withWatermark("arrived", "0 seconds"))
        alerts = spans.groupBy("itemid").transformWithStateInPandas(
            Silence(), ALERTS, outputMode="append", timeMode="eventTime")
        trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
        before = self.spark.conf.get(_PROVIDER)
        # The stream takes its settings over when it starts; keyed timers need this store.
        self.spark.conf.set(_PROVIDER, _ROCKS_DB)
        try:
            return (alerts.writeStream.foreachBatch(self._write).option("checkpointLocation", checkpoint)
                    .trigger(**trigger).start())
        finally:
            self.spark.conf.set(_PROVIDER, before)

    def _write(self, alerts: DataFrame, batch_id: int) -> None:
        st.write_batch_partition(alerts.withColumn("batch_id", F.lit(int(batch_id))), self.path)

    def alerts(self) -> DataFrame:
        """All alerts up to the newest clock of any sample: ``itemid, hostid, name, kind, ts``."""
        stored = st.read_stored(self.spark, self.path, ALERTS)
        newest = stored.where(F.col("itemid") == CLOCK).agg(F.max("at").alias("newest"))
        return (stored.join(F.broadcast(newest), F.col("at") <= F.col("newest"))
                .join(self.items.select("itemid", "hostid", "name"), "itemid")
                .select("itemid", "hostid", "name", "kind", epoch_to_ts(F.col("at")).alias("ts")))
