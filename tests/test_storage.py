"""Pools, disk counters, growth and lasting breaches on hand-worked rows."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F
from capsight.sources import store as st

T0 = dt.datetime(2026, 8, 3)
HOUR = dt.timedelta(hours=1)
SAMPLE = "metric string, itemid long, hostid long, name string, clock long, value long"


def test_a_repeated_run_replaces_its_rows_and_a_csv_store_has_one_header(spark, tmp_path):
    rows = spark.range(3)
    for run in (T0, T0, T0 + HOUR):
        assert st.write_run(rows, f"{tmp_path}/log", run).count() == 3
    assert spark.read.parquet(f"{tmp_path}/log").count() == 6
    assert st.write_run(rows.where("id > 9"), f"{tmp_path}/empty", T0).count() == 0
    data = spark.range(40).select(F.lit(T0).alias("clock"), F.rand().alias("value"), F.lit("v").alias("name"))
    st.append_csv(data.repartition(4), f"{tmp_path}/csv")
    assert spark.read.text(f"{tmp_path}/csv").where("value like 'clock,%'").count() == 1
    assert st.read_csv(spark, f"{tmp_path}/csv").count() == 40
