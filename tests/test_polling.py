"""Polling the sample table: ranges, restarts, late samples, silence and the recurring ingest."""

import sqlite3

import pytest
from pyspark.sql import functions as F

from capsight.plans import ingest_jobs as ij
from capsight.plans import live_jobs as lj
from capsight.sources.polling import SampleReader, poll_samples
from capsight.sources.snapshots import Snapshots
from capsight.streaming.live_status import LiveStatus
from capsight.streaming.silence import SilenceAlerts

SAMPLE = "itemid long, clock long, value long, ns int, recv_clock long"
ITEMS = [(1, 7, "used", "Used: v"), (2, 7, "size", "Volsize by volume: v"), (3, 8, "used", "Used: w")]
CATALOG = [("vol_size_used", "used"), ("vol_size_total", "size")]


@pytest.fixture
def fleet(spark):
    return (spark.createDataFrame(ITEMS, "itemid long, hostid long, snmp_oid string, name string"),
            spark.createDataFrame(CATALOG, "metric string, pattern string"))


@pytest.mark.parametrize("kind", ["database", "files"])
def test_every_row_lies_in_one_range(spark, tmp_path, kind):
    rows = [(i % 3, 10 * i, i, 0, 10 * i + (5000 if i % 50 == 0 else 1)) for i in range(2000)]
    options = {"ranges": "5", "beat": "600", "beatfrom": "0"}
    if kind == "database":
        with sqlite3.connect(tmp_path / "samples.db") as db:
            db.execute("CREATE TABLE history_uint (itemid, clock, value, ns, recv_clock)")
            db.executemany("INSERT INTO history_uint VALUES (?, ?, ?, ?, ?)", rows)
        options |= {"driver": "sqlite3", "dsn": str(tmp_path / "samples.db")}
    else:
        spark.createDataFrame(rows, SAMPLE).write.parquet(f"{tmp_path}/samples")
        options |= {"path": f"{tmp_path}/samples"}
    reader, got, beats = SampleReader(options), [], []
    newest, start = reader.latestOffset(), reader.initialOffset()
    assert newest == {"clock": max(r[4] for r in rows)}
    for a, b in ((start, {"clock": 9000}), ({"clock": 9000}, newest)):
        parts = reader.partitions(a, b)
        assert len(parts) == 5
        for part in parts:
            for batch in reader.read(part):
                found = [tuple(r.values()) for r in batch.to_pylist()]
                got += [r for r in found if r[0] is not None]
                beats += [r[4] for r in found if r[0] is None]
    assert sorted(got) == sorted(rows) and sorted(beats) == list(range(600, newest["clock"] + 1, 600))
    assert reader.partitions(newest, newest) == []


def test_status_takes_late_samples_in_and_survives_restarts(spark, fleet, tmp_path):
    polls = [[(1, 100, 50, 0, 101), (2, 90, 100, 0, 102)], [(1, 95, 99, 0, 200), (3, 150, 7, 0, 201)],
             [(1, 300, 90, 0, 301), (1, 300, 80, 0, 302), (2, 10, 1, 0, 303)]]
    expected = [{"v": (50, 100, "safe")}, {"v": (50, 100, "safe"), "w": (7, None, None)},
                {"v": (90, 100, "critical"), "w": (7, None, None)}]
    for rows, table in zip(polls, expected):
        spark.createDataFrame(rows, SAMPLE).write.mode("append").parquet(f"{tmp_path}/samples")
        status = LiveStatus(spark, *fleet, f"{tmp_path}/out")  # a new object is a restart
        status.start(poll_samples(spark, path=f"{tmp_path}/samples"), f"{tmp_path}/checkpoint").awaitTermination()
        assert {r.volume: (r.used, r.capacity, r.zone) for r in status.table().collect()} == table


def test_one_alert_when_an_item_falls_silent_and_one_when_it_is_back(spark, fleet, tmp_path):
    samples = [(1, c, 0, 0, c) for c in (0, 100, 350, 400)] + [(3, c, 0, 0, c + 1) for c in range(0, 700, 50)]
    samples += [(1, 150, 0, 0, 380), (1, 500, 0, 0, 620), (9, 5, 0, 0, 5)]  # late; too late; unknown
    spark.createDataFrame(samples + samples[:4], SAMPLE).write.parquet(f"{tmp_path}/samples")
    for until in (90, 250, 360, 600, 700, 701):
        alerts = SilenceAlerts(spark, fleet[0], f"{tmp_path}/out", limit=100)
        alerts.start(poll_samples(spark, path=f"{tmp_path}/samples", until=until), f"{tmp_path}/checkpoint").awaitTermination()
    got = alerts.alerts().select("itemid", "kind", F.unix_seconds("ts")).orderBy("ts").collect()
    assert [tuple(r) for r in got] == [(1, "silent", 200), (1, "returned", 350), (1, "silent", 500)]


def test_a_snapshot_replaces_the_one_before_last(spark, tmp_path):
    states = Snapshots(spark, f"{tmp_path}/s", "n long")
    assert states.before().count() == 0
    for batch in range(5):
        assert [r.n for r in states.write(spark.range(batch).select(F.lit(batch).cast("long").alias("n")).limit(1), batch).collect()] == [batch] * (batch > 0)
    assert [r.n for r in states.before(4).collect()] == [3]
    assert len([p for p in (tmp_path / "s").glob("*/*") if p.is_dir()]) == 2
    # An interrupted write leaves no mark; the state before it is still there.
    (tmp_path / "s" / "turn=0" / "_SUCCESS").unlink()
    assert [r.n for r in states.before().collect()] == [3]


def test_polled_ingest_equals_the_replay_of_its_cycles(spark, sf001):
    got, expected = lj.polled_ingest(spark, sf001), ij.cycle_utilisation(spark, sf001)
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
