"""Recurring utilisation ingest as a Structured Streaming job.

A poller lands raw samples in a folder, one or more Parquet files per poll. Each
row carries the sample columns, ``poll_rows``, the number of rows its poll landed over
all files, and ``poll_ts``, the epoch second of the poll that landed it (the poll at ``start + a * period`` lands rows received in the
preceding period). A poll that found nothing lands one heartbeat row with a NULL
``itemid`` so that time still advances.

Cycle ``c >= 1`` runs at ``run_ts = start + c * period`` and covers the samples
with clocks in ``(run_ts - period - delay, run_ts - delay]`` received by
``run_ts``. Each micro-batch:

1. records how many rows of each poll it holds, in a snapshot of the state that holds only what
   isn't finalised yet;
2. splits its samples into on-time and late ones (a per-row test), writes the
   late ones to the late-rows output, and pre-aggregates the on-time ones into
   bucket sums per cycle;
3. finalises every cycle whose run time is covered by an unbroken run of complete polls
   (so files may arrive in any order and batches may split polls anywhere):
   combines the cycle's bucket sums, computes its utilisation in isolation,
   appends the rows to the store, its alerts to the outbox and one log entry per
   metric to the ingest log.

Instead of a landing folder the sample table itself can be polled (``start_polling``): a poll is
complete once the table has been read up to its time.

Every write replaces only the ``batch_id`` partition of the batch that made it,
so a batch replayed after a failure overwrites its own output, and a restart
from the checkpoint neither loses nor repeats a cycle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from capsight.functions.scalar import DEFAULT_THRESHOLD, TOTAL_METRIC, USED_METRIC
from capsight.operators import alerts as al
from capsight.operators import consolidate as co
from capsight.operators import extract as ex
from capsight.operators import series as se
from capsight.operators.joins import broadcast_if_small
from capsight.sources import store as st
from capsight.sources.polling import poll_samples
from capsight.sources.snapshots import Snapshots
from capsight.sources.tables import HISTORY_UINT

LANDING_SCHEMA = T.StructType(HISTORY_UINT.fields + [
    T.StructField("poll_ts", T.LongType()), T.StructField("poll_rows", T.LongType())])
STORE_ROWS = "run_ts timestamp, name string, clock timestamp, value double, batch_id long"
OUTBOX_ROWS = ("run_ts timestamp, kind string, name string, "
               "points array<struct<ts: timestamp, value: double>>, n_points int, message string, batch_id long")
LATE_ROWS = ("itemid long, clock long, value long, ns int, recv_clock long, metric string, name string, "
             "run_ts timestamp, batch_id long")
LOG_ROWS = "run_ts timestamp, metric string, rows long, batch_id long"


class RecurringIngest:
    """Stateful, restartable recurring ingest over a landing folder.

    ``out`` receives ``store``, ``outbox``, ``late``, ``ingest_log`` and the
    job's own ``state``. With ``base_store`` (a utilisation store DataFrame), the
    job also keeps a consolidated hourly table current (``consolidated``).
    ``after_batch(ingest, batch_id, new_rows)``, when given, runs after every
    micro-batch that finalised cycles, for example a retrain-and-forecast cycle
    over ``ingest.consolidated()``.
    """

    def __init__(self, spark: SparkSession, items: DataFrame, catalog: DataFrame, out: str,
                 start: int, period: int = 600, delay: int = 60,
                 hosts: Iterable[int] | None = (10281,), threshold: float = DEFAULT_THRESHOLD,
                 base_store: DataFrame | None = None, after_batch=None):
        self.spark = spark
        self.start_s, self.period, self.delay = int(start), int(period), int(delay)
        self.threshold = threshold
        self.out = out.rstrip("/")
        self.paths = {k: f"{self.out}/{k}" for k in
                      ("store", "outbox", "late", "ingest_log", "consolidated")}
        # The state has records of three types (``rec``): rows per poll, bucket sums per cycle, and
        # sample counts per cycle and metric; and one with the poll up to which all was finalised.
        self.state = Snapshots(spark, f"{self.out}/state/pending", STATE)
        self.paths["base"] = f"{self.out}/state/base_partials"
        roles = ex.catalog_items(items, catalog, hosts, [USED_METRIC, TOTAL_METRIC])
        self.roles = broadcast_if_small(roles.select("itemid", "metric", "name"))
        self.base_store = base_store
        self.after_batch = after_batch
        # Coverage after the last batch this object processed: (batch_id, covered poll).
        self._last = None
        if base_store is not None and not st.is_complete(spark, self.paths["base"]):
            (hour_partials(base_store).withColumn("day", F.to_date(F.timestamp_seconds("bucket")))
             .write.mode("overwrite").partitionBy("day").parquet(self.paths["base"]))

    # -- running ---------------------------------------------------------
    def start(self, landing: str, checkpoint: str, max_files: int | None = None,
              available_now: bool = True, processing_time: str = "10 minutes") -> StreamingQuery:
        reader = self.spark.readStream.schema(LANDING_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", int(max_files))
        return self._run(reader.parquet(landing), checkpoint, available_now, processing_time)

    def start_polling(self, checkpoint: str, available_now: bool = True,
                      processing_time: str = "10 minutes", **table) -> StreamingQuery:
        """Poll the sample table; ``table`` has the options of ``capsight.sources.polling``."""
        polled = poll_samples(self.spark, start=self.start_s - self.period - self.delay, beat=self.period,
                              beatFrom=self.start_s, **table)
        poll = F.lit(self.start_s) + self._poll_index(F.col("recv_clock")) * F.lit(self.period)
        # Only the row that marks a poll's time completes it, whatever batches its samples came in.
        stream = polled.select("*", poll.alias("poll_ts"), F.when(F.col("itemid").isNull(), 1).cast("long").alias("poll_rows"))
        return self._run(stream, checkpoint, available_now, processing_time)

    def _run(self, stream: DataFrame, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=processing_time)
        return writer.start()

    # -- one micro-batch ---------------------------------------------------
    def _poll_index(self, ts: F.Column) -> F.Column:
        return F.greatest(F.lit(1).cast("long"),
                          F.ceil((ts - F.lit(self.start_s)) / F.lit(self.period)).cast("long"))

    def _covered(self, state: DataFrame, above: int) -> int:
        """Largest poll index P such that all rows of polls 1..P have arrived, ``above`` at least."""
        polls = (state.where((F.col("rec") == "poll") & (F.col("poll") > above)).groupBy("poll")
                 .agg(F.sum("rows").alias("rows"), F.max("samples").alias("landed"))
                 .where("rows >= landed").select("poll"))
        seen = polls.unionByName(self.spark.range(1).select(F.lit(above).cast("long").alias("poll")))
        gaps = seen.select((F.col("poll") + 1).alias("poll")).join(seen, "poll", "left_anti")
        return int(gaps.agg(F.min("poll")).first()[0]) - 1

    def _covered_before(self, batch_id: int, state: DataFrame) -> int:
        """The poll up to which earlier batches finalised all cycles."""
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1]
        base = state.where("rec = 'covered'").agg(F.max("poll")).first()[0]
        return self._covered(state, int(base or 0))

    def process_batch(self, df: DataFrame, batch_id: int) -> None:
        # The batch's rows feed four outputs; read the landed files once.
        df = df.persist()
        try:
            self._process(df, batch_id)
        finally:
            df.unpersist()

    def _process(self, df: DataFrame, batch_id: int) -> None:
        spark = self.spark
        bid = F.lit(int(batch_id)).cast("long").alias("batch_id")
        polls = (df.groupBy(self._poll_index(F.col("poll_ts")).alias("poll"), "poll_ts")
                 .agg(F.count(F.lit(1)).alias("rows"), F.max("poll_rows").alias("samples"))
                 .groupBy("poll").agg(F.sum("rows").alias("rows"), F.sum("samples").alias("samples")))

        s0, p, d = self.start_s, self.period, self.delay
        cyc = F.ceil((F.col("clock") + F.lit(d) - F.lit(s0)) / F.lit(p)).cast("long")
        rows = (df.where(F.col("itemid").isNotNull()).join(self.roles, "itemid")
                .withColumn("cycle", cyc).where(F.col("cycle") >= 1)
                .withColumn("run", F.lit(s0) + F.col("cycle") * F.lit(p)))
        on_time = F.col("recv_clock") <= F.col("run")
        late = rows.where(~on_time).select("itemid", "clock", "value", "ns", "recv_clock",
                                           "metric", "name", F.timestamp_seconds("run").alias("run_ts"))
        st.write_batch_partition(late.select("*", bid), self.paths["late"])

        ok = rows.where(on_time)
        tagged = se.volume_samples(ok.select("metric", "name", "clock", "value", "run"), ["run"])
        partial = se.bucket_sums(tagged, ["run", "has_vol", "vkey", "kind", "name"], 3600)
        counts = ok.groupBy("run", "metric").agg(F.count(F.lit(1)).alias("rows"))
        earlier = self.state.before(batch_id)
        prev = self._covered_before(batch_id, earlier)
        lo = s0 + prev * p
        pending = earlier.where((F.col("poll") > prev) | (F.col("run") > lo))
        covered = spark.range(1).select(F.lit("covered").alias("rec"), F.lit(prev).cast("long").alias("poll"))
        for rec, found in (("poll", polls), ("bucket", partial), ("count", counts)):
            pending = pending.unionByName(found.withColumn("rec", F.lit(rec)), allowMissingColumns=True)
        state = self.state.write(pending.unionByName(covered, allowMissingColumns=True), batch_id)
        now = self._covered(state, prev)
        self._last = (batch_id, now)
        hi = s0 + now * p
        if hi <= lo:
            return
        window = (F.col("run") > F.lit(lo)) & (F.col("run") <= F.lit(hi))
        pend = (state.where((F.col("rec") == "bucket") & window)
                .groupBy("run", "has_vol", "vkey", "kind", "name", "bucket")
                .agg(F.sum("_sum").alias("_sum"), F.sum("samples").alias("samples"))
                .withColumn("value", F.col("_sum") / F.col("samples")))
        util = se.utilisation_from_buckets(
            pend.select("run", "has_vol", "vkey", "kind", "name", "bucket", "value", "samples"),
            ["run"], 3600, 4)
        new_rows = util.select(F.timestamp_seconds("run").alias("run_ts"), "name", "clock", "value")
        st.write_batch_partition(new_rows.select("*", F.to_date("clock").alias("day"), bid), self.paths["store"],
                                 partition_by=["day"])

        stored = st.read_stored(spark, self.paths["store"], STORE_ROWS).where(F.col("batch_id") == int(batch_id))
        alerts = al.breach_points(stored, ["run_ts", "name"], "clock", "value", self.threshold,
                                  extents=False)
        msgs = al.alert_messages(alerts.withColumn("_points", F.col("points")), "observed", 4,
                                 self.threshold, ["run_ts", "_points"])
        outbox = msgs.select("run_ts", "kind", "name", F.col("_points").alias("points"),
                             "n_points", "message")
        st.write_batch_partition(outbox.select("*", bid), self.paths["outbox"])

        log = (state.where((F.col("rec") == "count") & window)
               .groupBy("run", "metric").agg(F.sum("rows").alias("rows")))
        cycles = spark.range(prev + 1, now + 1).select(
            (F.lit(s0) + F.col("id") * F.lit(p)).alias("run"))
        metrics = F.explode(F.array(F.lit(USED_METRIC), F.lit(TOTAL_METRIC))).alias("metric")
        entries = (cycles.select("run", metrics).join(log, ["run", "metric"], "left")
                   .select(F.timestamp_seconds("run").alias("run_ts"), "metric",
                           F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
        st.write_batch_partition(entries.select("*", bid), self.paths["ingest_log"])

        if self.base_store is not None:
            self._merge_consolidated(stored)
        if self.after_batch is not None:
            self.after_batch(self, batch_id, stored)

    # -- consolidated table ---------------------------------------------------
    def _merge_consolidated(self, new_rows: DataFrame) -> None:
        """Recompute the hours a batch touched from all their rows and merge them by key."""
        spark = self.spark
        touched = (new_rows.select("name", F.unix_seconds("clock").alias("bucket")).distinct()
                   .withColumn("bucket", F.col("bucket") - F.pmod(F.col("bucket"), F.lit(3600))))
        touched = broadcast_if_small(touched)
        # Both tables are stored by day; a batch touches few days, however long they go back.
        days = F.col("day").isin([r[0] for r in new_rows.select(F.to_date("clock")).distinct().collect()])
        base = spark.read.schema(BASE).parquet(self.paths["base"]).where(days).drop("day").join(touched, ["name", "bucket"], "left_semi")
        streamed = hour_partials(st.read_stored(spark, self.paths["store"], f"{STORE_ROWS}, day date").where(days)
                                 .select("clock", "value", "name"))
        streamed = streamed.join(touched, ["name", "bucket"], "left_semi")
        merged = (base.unionByName(streamed).groupBy("name", "bucket")
                  .agg(F.sum("vsum").alias("vsum"), F.sum("vcnt").alias("vcnt"),
                       F.sum("rows").alias("rows"))
                  .withColumn("day", F.to_date(F.timestamp_seconds("bucket"))))
        if not st.is_complete(spark, self.paths["consolidated"]):
            base_all = spark.read.schema(BASE).parquet(self.paths["base"]).join(touched, ["name", "bucket"], "left_anti")
            (base_all.unionByName(merged).write.mode("overwrite").partitionBy("day")
             .parquet(self.paths["consolidated"]))
        else:
            st.upsert(spark, self.paths["consolidated"], merged, ["name", "bucket"], "day")

    # -- reading results ---------------------------------------------------------
    def store(self) -> DataFrame:
        return st.read_stored(self.spark, self.paths["store"], STORE_ROWS).select("run_ts", "name", "clock", "value")

    def outbox(self) -> DataFrame:
        return st.read_stored(self.spark, self.paths["outbox"], OUTBOX_ROWS).select(
            "run_ts", "kind", "name", "points", "n_points", "message")

    def late_rows(self) -> DataFrame:
        return st.read_stored(self.spark, self.paths["late"], LATE_ROWS).drop("batch_id")

    def ingest_log(self) -> DataFrame:
        return st.read_stored(self.spark, self.paths["ingest_log"], LOG_ROWS).select("run_ts", "metric", "rows")

    def consolidated(self) -> DataFrame:
        """The consolidated hourly table: partial sums per hour, densified and forward-filled."""
        parts = self.spark.read.parquet(self.paths["consolidated"])
        return consolidate_partials(parts)


STATE = ("rec string, poll long, run long, has_vol boolean, vkey string, kind int, name string, bucket long, "
         "_sum double, samples long, metric string, rows long")


BASE = "name string, bucket long, vsum double, vcnt long, rows long, day date"


def hour_partials(store: DataFrame) -> DataFrame:
    """Mergeable hourly partials of a utilisation store: ``name, bucket, vsum, vcnt, rows``."""
    s = F.unix_seconds("clock")
    return (store.select("name", (s - F.pmod(s, F.lit(3600))).alias("bucket"), "value")
            .groupBy("name", "bucket")
            .agg(F.sum("value").alias("vsum"), F.count("value").alias("vcnt"),
                 F.count(F.lit(1)).alias("rows")))


def consolidate_partials(parts: DataFrame) -> DataFrame:
    """Consolidated hourly series from merged partials (mean of non-null values, filled)."""
    means = parts.select("name", F.timestamp_seconds("bucket").alias("clock"),
                         F.when(F.col("vcnt") > 0, F.col("vsum") / F.col("vcnt")).alias("value"))
    return co.consolidate(means)
