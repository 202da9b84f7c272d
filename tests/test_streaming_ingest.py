"""The recurring ingest on a tiny landing folder built by the test."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from capsight.plans import ingest_jobs as ij
from capsight.streaming.ingest import LANDING_SCHEMA, RecurringIngest

S0 = 1785715200  # 2026-08-03 00:00 UTC
P = 600


def _tables(spark, root):
    items = spark.createDataFrame(
        [(1, 10281, ".1.2.1", "Volsize by volume: v", "k", "1h", "B", 0),
         (2, 10281, ".1.2.2", "Volused by volume: v", "k", "1m", "B", 0)],
        "itemid long, hostid long, snmp_oid string, name string, key_ string, delay string, units string, status int")
    catalog = spark.createDataFrame([("vol_size_total", ".1.2.1"), ("vol_size_used", ".1.2.2")],
                                    "metric string, pattern string")
    # Samples every 100 s for 2 hours; every 7th arrives 20 min late, a few arrive early enough.
    rows = []
    for k in range(72):
        clock = S0 + 30 + 100 * k
        recv = clock + (1200 if k % 7 == 3 else 2)
        rows.append((2, clock, 1000 + 10 * k, 0, recv))
        if k % 12 == 0:
            rows.append((1, clock, 4000 + (500 if k > 40 else 0), 0, recv))
    hist = spark.createDataFrame(rows, "itemid long, clock long, value long, ns int, recv_clock long")
    for name, df in (("history_uint", hist), ("monitored_items", items), ("metric_catalog", catalog)):
        df.write.parquet(f"{root}/{name}.parquet")
    return hist, items, catalog


def _land(spark, hist, landing, files, mixed=False):
    poll = F.greatest(F.lit(1), F.ceil((F.col("recv_clock") - S0) / P)).cast("long")
    last = 20
    beats = spark.range(1, last + 1).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                              for f in LANDING_SCHEMA.fields if not f.name.startswith("poll_")],
                                            F.col("id").alias("_p"))
    landed = hist.withColumn("_p", poll).unionByName(beats).withColumns({
        "poll_ts": S0 + F.col("_p") * P, "poll_rows": F.count(F.lit(1)).over(Window.partitionBy("_p"))})
    split = landed.repartition(files, "clock") if mixed else landed.repartitionByRange(files, "_p")
    split.drop("_p").write.parquet(landing)


def test_stream_matches_batch_replay_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="capsight-stream-")
    hist, items, catalog = _tables(spark, root)
    _land(spark, hist, f"{root}/landing", 6)
    expected = ij.cycle_utilisation(spark, root)
    ing = RecurringIngest(spark, items, catalog, f"{root}/out", S0)
    q = ing.start(f"{root}/landing", f"{root}/ckpt", max_files=2)
    q.awaitTermination()
    got = ing.store()
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    late = ing.late_rows()
    assert late.count() == hist.where(F.col("recv_clock") - F.col("clock") > 600).count()
    log = ing.ingest_log()
    assert log.groupBy("run_ts").count().where("count != 2").count() == 0
    # A second run from the same checkpoint finds nothing new and changes nothing.
    again = RecurringIngest(spark, items, catalog, f"{root}/out", S0)
    again.start(f"{root}/landing", f"{root}/ckpt", max_files=2).awaitTermination()
    assert again.store().count() == got.count()
    assert os.path.isdir(f"{root}/out/store")


def test_polls_spread_over_files_and_batches_lose_no_sample(spark):
    root = tempfile.mkdtemp(prefix="capsight-stream-mixed-")
    hist, items, catalog = _tables(spark, root)
    _land(spark, hist, f"{root}/landing", 3, mixed=True)
    ing = RecurringIngest(spark, items, catalog, f"{root}/out", S0)
    ing.start(f"{root}/landing", f"{root}/ckpt", max_files=1).awaitTermination()
    got, expected = ing.store(), ij.cycle_utilisation(spark, root)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert ing.outbox().count() == 0
