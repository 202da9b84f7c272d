"""Alert text, plan shape, stores and sample validation on rows the tests build."""

import datetime as dt
import os
import tempfile
from capsight.operators import quality as qu
from capsight.plans import monitoring as mon
from capsight.plans import store_jobs as sj
from capsight.sources import store as st
from tests.conftest import data_root

T0 = 1704067200
EXTRACTED = "metric string, name string, clock long, value long"


def test_filters_reach_the_scan_and_no_python_in_series_plan(spark):
    d = os.path.join(data_root(), "sf0.001")
    df = mon.utilisation_series(spark, d, clock_range=(1786000000, 1786300000))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(clock), GreaterThanOrEqual(clock,1786000000)" in plan or \
        "GreaterThanOrEqual(clock,1786000000)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_csv_store_round_trip_keeps_odd_names(spark):
    out = tempfile.mkdtemp(prefix="capsight-csv-") + "/store"
    # Made-up names with a comma, quotes, a blank, Unicode and an empty value.
    rows = [(dt.datetime(2026, 8, 3, 1), 0.5, 'a,"b" c'), (dt.datetime(2026, 8, 3, 2), None, "ü name "),
            (dt.datetime(2026, 8, 3, 2), None, "ü name ")]
    df = spark.createDataFrame(rows, "clock timestamp, value double, name string")
    st.append_csv(df.limit(1), out)
    st.append_csv(df.exceptAll(df.limit(1)), out)
    back = st.read_csv(spark, out)
    assert back.count() == 3 and back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    header_lines = sum(1 for p in os.listdir(out) if p.endswith(".csv")
                       for line in open(os.path.join(out, p)) if line.startswith("clock,value,name"))
    assert header_lines >= 1


def test_store_upsert_is_idempotent(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="capsight-upsert-") + "/t"
    a = sj.store_upsert(spark, d, out=out)
    # The job merges the same update twice; every (name, hour) is still there once.
    assert a.count() > 0
    assert a.groupBy("name", "clock").count().where("count > 1").count() == 0
    assert a.count() == sj.consolidate_history(spark, d).count()


def test_sample_validation_reasons(spark):
    hist = spark.createDataFrame(
        [(1, 10, 5, 0, 10)] * 3 + [(1, 20, 5, 0, 20), (1, 20, 6, 0, 20), (9, 30, 1, 0, 30), (1, 40, 7, 0, 40)],
        "itemid long, clock long, value long, ns int, recv_clock long")
    items = spark.createDataFrame([(1,)], "itemid long")
    flagged, clean = qu.validate_samples(hist, items)
    got = sorted((r["itemid"], r["clock"], r["reason"]) for r in flagged.collect())
    assert got == [(1, 10, "repeat"), (1, 10, "repeat"), (1, 20, "conflict"), (1, 20, "conflict"),
                   (9, 30, "orphan")]
    assert sorted((r["clock"]) for r in clean.collect()) == [10, 40]
