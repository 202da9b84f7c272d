"""Reporting periods, percentiles, changes of behaviour, disk load and warnings on small rows."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from capsight.operators import changes, disk_load, percentiles, reporting
from capsight.operators import series as se
from capsight.operators import warning_quality as wq
from capsight.plans import reporting_jobs as rj

ITEMS = [(1, 7, "a"), (2, 7, "b"), (3, 8, "c")]
ITEM = "itemid long, hostid long, name string"


def test_a_gap_of_exactly_the_limit_does_not_end_a_period(spark):
    clocks = {1: [0, 10800, 21601, 21601, 50000], 2: [21601 + 9000], 3: [5]}
    samples = spark.createDataFrame([(i, c) for i, cs in clocks.items() for c in cs], "itemid long, clock long")
    rows = reporting.reporting_periods(samples, spark.createDataFrame(ITEMS, ITEM)).collect()
    assert len(rows) == 5 and {(r.itemid, r.samples, r.silence, r.host_silent) for r in rows} == {
        (1, 2, 10801, True), (1, 1, 50000 - 21601, False), (1, 1, None, None), (2, 1, None, None), (3, 1, None, None)}


def test_more_samples_make_more_tasks_not_larger_ones(spark, monkeypatch):
    samples = spark.range(40).selectExpr("id % 2 + 1 AS itemid", "id * 1800 AS clock")
    items = spark.createDataFrame(ITEMS, ITEM)
    whole = reporting.reporting_periods(samples, items).collect()
    monkeypatch.setattr(reporting, "TASK_SAMPLES", 3)
    split = reporting.reporting_periods(samples, items)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [itemid" in plan and ", 14" in plan
    assert sorted(split.collect()) == sorted(whole) and [r.samples for r in whole] == [20, 20]


def test_a_clock_of_zero_gives_no_row_longer_than_a_day(spark):
    late = 1785715200 + 3600
    buckets = spark.createDataFrame([("v", 3600, 1.0), ("v", late, 2.0)], "name string, bucket long, value double")
    grid = se.grid_explode(buckets, ["name"], 3600)
    total = grid.agg(F.count(F.lit(1)), F.min("clock"), F.max("clock"), F.count_distinct("clock"),
                     F.count_if("filled")).first()
    steps = late // 3600
    assert tuple(total) == (steps, 3600, late, steps, steps - 2)
    plan = grid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 2


def shares(values, found):
    return sum(v < found for v in values) / len(values), sum(v <= found for v in values) / len(values)


def test_percentiles_from_summaries_stay_within_their_error(spark):
    draw = np.random.default_rng(1)
    rows = [("m", 1, int(c), int(v)) for c, v in zip(draw.integers(0, 14 * 86400, 40_000), draw.integers(0, 500, 40_000) ** 2)]
    samples = spark.createDataFrame(rows + [("m", 2, 5, 9), ("m", 2, 6, None)], "metric string, itemid long, clock long, value long")
    got = percentiles.period_percentiles(percentiles.hourly_summaries(samples), ("day", "week", "month")).collect()
    assert {(r.itemid, r.period) for r in got} == set(itertools.product((1, 2), ("day", "week", "month")))
    for r in got:
        start = int((r.start - dt.datetime(1970, 1, 1)).total_seconds())
        end = start + {"day": 1, "week": 7, "month": 31}[r.period] * 86400
        values = [v for _, i, c, v in rows + [("m", 2, 5, 9)] if i == r.itemid and start <= c < end]
        assert r.samples == len(values)
        for name, p in percentiles.PERCENTILES.items():
            below, upto = shares(values, r[name])
            assert r[name] in values and below <= p + 0.02 and upto >= p - 0.02


def least_sum(days, values, shortest, penalty):
    """The smallest sum over all ways to cut a series."""
    def cost(a, b):
        fit = np.polyfit(days[a:b], values[a:b], 1) if b - a > 1 else [0, values[a]]
        return float(((np.polyval(fit, days[a:b]) - values[a:b]) ** 2).sum())

    best = {0: -penalty}
    for end in range(shortest, len(values) + 1):
        options = [best[s] + cost(s, end) + penalty for s in best if end - s >= shortest]
        if options:
            best[end] = min(options)
    return best[len(values)], cost


def test_cuts_are_the_best_of_all():
    draw = np.random.default_rng(5)
    for n in (9, 10, 30, 60):
        for _ in range(5):
            values = np.concatenate([draw.normal(draw.normal(), 0.3, n // 3) for _ in range(3)])
            days = np.sort(draw.choice(np.arange(2 * n), len(values), replace=False)) / 24
            least, cost = least_sum(days, values, 5, 0.5)
            starts = changes.cuts(days, values, 5, 0.5)
            ends = [*starts[1:], len(values)]
            assert min(e - s for s, e in zip(starts, ends)) >= min(5, len(values))
            total = sum(cost(s, e) for s, e in zip(starts, ends)) + 0.5 * (len(starts) - 1)
            assert total == pytest.approx(least, abs=1e-6)


def test_planted_shifts_are_found_and_steady_series_stay_quiet(spark):
    draw = random.Random(2)
    rows = [("m", i, "n", h, (100 if i == 1 or h < 100 else 250) + draw.uniform(-5, 5)) for i in (1, 2) for h in range(200)]
    rows += [("m", 3, "n", h, None if h % 2 else 7.0) for h in range(4)] + [("m", 4, "n", h, 0.0) for h in range(60)]
    series = spark.createDataFrame(rows, "metric string, itemid long, name string, h long, value double").withColumn(
        "clock", F.timestamp_seconds(F.col("h") * 3600))
    got = {}
    for r in changes.behaviour_phases(series).orderBy("started").collect():
        got.setdefault(r.itemid, []).append(r)
    assert {i: len(p) for i, p in got.items()} == {1: 1, 2: 2, 4: 1}
    assert abs((got[2][1].started - got[2][0].started).total_seconds() / 3600 - 99) <= 1 and 0.7 < got[2][1].jump < 1


def test_disk_load_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    clocks = {i: sorted(draw.sample(range(0, 400_000), 60)) for i in (1, 2)}
    values = {i: [draw.randint(0, 900) if draw.random() < 0.1 else 1000 * k for k in range(60)] for i in clocks}
    samples = [("disk_read_io", i, 7, "d", c, v) for i in clocks for c, v in zip(clocks[i], values[i])]
    breaches = [("v", 3600 * a, 3600 * b) for a, b in ((0, 0), (5, 60), (62, 62), (300, 400))]
    got = disk_load.breach_disk_load(
        spark.createDataFrame([(7, *b) for b in breaches] + [(9, "v", 0, 3600)], "hostid long, name string, a long, b long")
        .select("hostid", "name", F.timestamp_seconds("a").alias("started"), F.timestamp_seconds("b").alias("last")),
        spark.createDataFrame(samples, "metric string, itemid long, hostid long, name string, clock long, value long"))
    expected = {}
    for (_, a, b), i in itertools.product(breaches, clocks):
        points = list(zip(clocks[i], values[i]))
        shared = [(min(d, b + 3600) - max(c, a), w - v, d - c) for (c, v), (d, w) in zip(points, points[1:]) if w >= v]
        shared = [s for s in shared if s[0] > 0]
        if shared:
            expected[a, i] = (sum(s for s, _, _ in shared), pytest.approx(sum(s * r / n for s, r, n in shared)))
    assert {(int((r.started - dt.datetime(1970, 1, 1)).total_seconds()), r.itemid): (r.seconds, r.reads) for r in
            got.select("itemid", "seconds", "reads", "started").collect()} == expected


def test_warnings_count_if_they_came_before_the_breach(spark):
    actual = {0: 0.5, 1: 0.9, 2: 0.95, 3: 0.1, 4: 0.85, 5: None, 6: 0.8}
    forecasts = [(0, 2, 0.9), (0, 1, 0.7), (1, 3, 0.9), (3, 4, 0.1), (3, 4, float("nan")), (5, 5, 1.0), (0, 1, 0.7), (5, 6, 0.9)]
    got = wq.warning_quality(
        spark.createDataFrame([("v", *f) for f in forecasts], "name string, a long, b long, value double").select(
            "name", F.timestamp_seconds(F.col("a") * 3600).alias("run_ts"), F.timestamp_seconds(F.col("b") * 3600).alias("ts"), "value"),
        spark.createDataFrame([("v", h, v) for h, v in actual.items()], "name string, h long, value double").select(
            "name", F.timestamp_seconds(F.col("h") * 3600).alias("clock"), "value")).collect()
    assert [tuple(r) for r in got] == [("v", 5, 3, 1, 3, 2, 1.0)]


def test_warnings_and_summaries_are_stored(spark, sf001, tmp_path):
    phases = rj.behaviour_changes(spark, sf001, out=str(tmp_path))
    warnings = spark.read.parquet(os.path.join(tmp_path, "warnings")) if phases.where("jump is not null").count() else None
    assert phases.count() > 0 and (warnings is None or warnings.count() == phases.where("jump is not null").count())
    assert rj.period_percentiles(spark, sf001, out=str(tmp_path)).where("p50 > p95 or p95 > p99").count() == 0
    assert spark.read.parquet(os.path.join(tmp_path, "hourly")).count() > 0
