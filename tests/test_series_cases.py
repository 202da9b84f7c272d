"""Hand-worked cases of the series operators, including odd rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.functions.scalar import model_key_of, round_half_even, volume_of
from capsight.operators import consolidate as co
from capsight.operators import extract as ex
from capsight.operators import series as se

T0 = 1704067200  # 2024-01-01 00:00 UTC
EXTRACTED = "metric string, name string, clock long, value long"
USED, CAP = "Volused by volume: p/v", "Volsize by volume: p/v"


def _util(spark, rows, step=3600, decimals=4):
    df = spark.createDataFrame(rows, EXTRACTED)
    u = se.utilisation(se.volume_samples(df), [], step, decimals)
    return {(r["name"], int(r["clock"].replace(tzinfo=dt.timezone.utc).timestamp()) - T0): r
            for r in u.collect()}


def test_late_and_zero_capacity(spark):
    rows = [("vol_size_used", USED, T0, 50), ("vol_size_used", USED, T0 + 3600, 60),
            ("vol_size_total", CAP, T0 + 3600, 100),
            ("vol_size_used", "Volused by volume: z", T0, 5),
            ("vol_size_total", "Volsize by volume: z", T0, 0)]
    u = _util(spark, rows)
    assert u[(USED, 0)]["value"] is None
    assert u[(USED, 3600)]["value"] == 0.6
    assert u[("Volused by volume: z", 0)]["value"] is None


def test_odd_names(spark):
    # Made-up item names: no separator, a second separator, Unicode, trailing blank.
    names = ["Volused by volume", "Volused by volume: a: b", "Volused by volume: naïve/ü", "Volused by volume: t "]
    rows = [("vol_size_used", n, T0, 10) for n in names]
    rows += [("vol_size_total", "Volsize by volume: a", T0, 20),
             ("vol_size_total", "Volsize by volume: naïve/ü", T0, 40),
             ("vol_size_total", "Volsize by volume: t ", T0, 10)]
    u = _util(spark, rows)
    assert u[("Volused by volume", 0)]["value"] is None and u[("Volused by volume", 0)]["volume"] is None
    assert u[("Volused by volume: a: b", 0)]["value"] == 0.5
    assert u[("Volused by volume: naïve/ü", 0)]["value"] == 0.25
    assert u[("Volused by volume: t ", 0)]["value"] == 1.0


def test_repeats_and_shared_names_merge(spark):
    rows = [("vol_size_used", USED, T0, 10)] * 3 + [("vol_size_used", USED, T0 + 10, 40),
                                                    ("vol_size_total", CAP, T0, 100)]
    u = _util(spark, rows)
    assert u[(USED, 0)]["value"] == 0.175


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], EXTRACTED)
    u = se.utilisation(se.volume_samples(df))
    assert u.count() == 0 and u.columns[:4] == ["name", "volume", "clock", "value"]


def test_five_minute_steps_and_three_decimals(spark):
    rows = [("vol_size_used", USED, T0 + 30, 1), ("vol_size_used", USED, T0 + 900, 2),
            ("vol_size_total", CAP, T0, 3)]
    u = _util(spark, rows, step=300, decimals=3)
    assert [u[(USED, s)]["value"] for s in (0, 300, 600, 900)] == [0.333, 0.333, 0.333, 0.667]


def test_step_must_divide_a_day(spark):
    df = spark.createDataFrame([], EXTRACTED)
    with pytest.raises(ValueError):
        se.utilisation(se.volume_samples(df), [], 7 * 60)


def test_range_ends_inclusive(spark):
    df = spark.createDataFrame([(1, c, 0) for c in (399, 400, 1000, 1001)], "itemid long, clock long, value long")
    assert sorted(r["clock"] for r in ex.clock_filter(df, (400, 1000)).collect()) == [400, 1000]


def test_rounding_matches_numpy(spark):
    vals = [0.00015, 0.00305, 0.79996, 0.12345, 2.5e-05, 0.99995, 1.00005]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 4)).collect()]
    assert got == [float(np.round(v, 4)) for v in vals]
    assert got[0] == 0.0001 and got[1] == 0.0031 and got[2] == 0.8


def test_volume_key_and_model_label(spark):
    df = spark.createDataFrame([("Volused by volume: a: b",), ("Volused by volume: p/v",), ("nolabel",)], "name string")
    r = df.select(volume_of(F.col("name")).alias("v"), model_key_of(F.col("name")).alias("k")).collect()
    assert [x["v"] for x in r] == ["a", "p/v", None]
    assert r[1]["k"] == "vol_size_used_ p_v.h5" and r[2]["k"] is None


def test_mean_of_means(spark):
    schema = T.StructType([T.StructField("clock", T.TimestampType()), T.StructField("value", T.DoubleType()),
                           T.StructField("name", T.StringType())])
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(t, 0.70, "s"), (t + dt.timedelta(minutes=5), 0.72, "s"), (t, 0.80, "s")]
    c = co.consolidate(spark.createDataFrame(rows, schema)).collect()
    assert len(c) == 1 and abs(c[0]["value"] - 0.74) < 1e-12


def test_consolidate_keeps_leading_nulls_and_fills(spark):
    schema = "clock timestamp, value double, name string"
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    rows = [(t, None, "s"), (t + h, 0.5, "s"), (t + 4 * h, None, "s"), (t + 5 * h, 0.7, "s")]
    c = sorted(co.consolidate(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r["clock"])
    assert [r["value"] for r in c] == [None, 0.5, 0.5, 0.5, 0.5, 0.7]


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(7)
    rows = [("vol_size_used" if k else "vol_size_total", (USED if k else CAP) if i % 2 else
             ("Volused by volume: q" if k else "Volsize by volume: q"), T0 + int(c), int(v))
            for i, (k, c, v) in enumerate(zip(rng.integers(0, 2, 400), rng.integers(0, 86400, 400),
                                                rng.integers(1, 1000, 400)))]
    df = spark.createDataFrame(rows, EXTRACTED)
    a = se.utilisation(se.volume_samples(df.repartition(1)))
    b = se.utilisation(se.volume_samples(df.repartition(7)), partitions=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_as_of_equals_volume_window(spark, folder):
    import os

    from capsight.plans import monitoring as mon
    from capsight.sources import tables as tb
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    s = ex.extract_samples(tb.history_uint(spark, d), tb.monitored_items(spark, d),
                           tb.metric_catalog(spark, d), (10281,), None,
                           ["vol_size_used", "vol_size_total"])
    a = se.utilisation(se.volume_samples(s), as_of_chunk=10**11)  # all history in one chunk
    for chunk in (3600, 6 * 3600, 86400):
        b = se.utilisation(se.volume_samples(s), as_of_chunk=chunk)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, chunk
    assert a.count() == mon.utilisation_series(spark, d).count()


def test_chunked_as_of_carries_capacity_across_chunks(spark):
    rows = [("vol_size_total", CAP, T0, 100), ("vol_size_used", USED, T0 + 3 * 86400, 40),
            ("vol_size_used", USED, T0 + 3 * 86400 + 7200, 60), ("vol_size_total", CAP, T0 + 3 * 86400 + 3600, 0)]
    df = spark.createDataFrame(rows, EXTRACTED)
    got = sorted((r["clock"], r["value"]) for r in
                 se.utilisation(se.volume_samples(df), as_of_chunk=86400).collect())
    assert [v for _, v in got] == [0.4, None, None]
