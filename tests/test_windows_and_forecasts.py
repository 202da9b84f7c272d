"""Split, window and forecast-position rules, checked on series the test builds."""

import datetime as dt
from pyspark.sql import functions as F
from capsight.operators import windows as wi

T0 = dt.datetime(2026, 8, 3, tzinfo=dt.timezone.utc)


def _series(spark, lengths):
    rows = [(f"s{n:04d}-{i}", T0 + dt.timedelta(hours=p), float(p))
            for i, n in enumerate(lengths) for p in range(n)]
    return wi.model_series(spark.createDataFrame(rows, "name string, clock timestamp, value double"))


def _windows(m, length, h=2):
    return (m - length) // h + 1 if m >= length else 0


def test_first_window_is_shifted_by_horizon(spark):
    s = _series(spark, [60])
    first = wi.training_windows(wi.split_series(s)).where(F.col("start_pos") == 0).first()
    assert first["x"] == [float(v) for v in range(24)]
    assert first["y"] == [float(v) for v in range(2, 26)]


def test_mini_batches_cover_every_window_once(spark):
    s = _series(spark, [200, 400])
    tw = wi.training_windows(wi.split_series(s)).where(F.col("split") == "train")
    a = wi.mini_batches(tw, seed=3)
    b = wi.mini_batches(tw, seed=3)
    assert a.exceptAll(b).count() == 0
    per = {(r["name"], r["batch"]): r["c"] for r in a.groupBy("name", "batch").agg(F.count("*").alias("c")).collect()}
    for name in {k[0] for k in per}:
        sizes = [per[(name, i)] for i in range(len([k for k in per if k[0] == name]))]
        assert all(x == 64 for x in sizes[:-1]) and 1 <= sizes[-1] <= 64
    assert a.count() == tw.count() == a.select("name", "start_pos").distinct().count()
    other = wi.mini_batches(tw, seed=4)
    assert other.exceptAll(a).count() > 0
