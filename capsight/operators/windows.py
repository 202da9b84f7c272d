"""Model series, chronological splits and the sliding windows of the forecaster.

``B`` is the look-back (input length) and ``H`` the horizon; both count steps.
A model series is a name's consolidated rows with a non-null value, positions
``pos`` counted from 0 in time order. All windows are built with window frames
inside one partition per series, so no series is ever collected to the driver
and a long history only lengthens its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_B = 24
DEFAULT_H = 2
DEFAULT_RATIO = 0.8


def model_series(consolidated: DataFrame) -> DataFrame:
    """Non-null consolidated points with ``pos`` and the series length ``n``."""
    s = consolidated.where(F.col("value").isNotNull())
    w = Window.partitionBy("name").orderBy("clock")
    return (s.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("name"))))


def train_cut(n: F.Column, ratio: float) -> F.Column:
    return F.floor(F.lit(float(ratio)) * n)


def split_series(series: DataFrame, ratio: float = DEFAULT_RATIO) -> DataFrame:
    """Chronological split: the first ``floor(ratio * n)`` points train, the rest validate.

    Output keeps the input columns and adds ``split`` and ``q`` (position within split).
    """
    cut = train_cut(F.col("n"), ratio)
    return (series.withColumn("split", F.when(F.col("pos") < cut, "train").otherwise("validation"))
            .withColumn("q", F.when(F.col("pos") < cut, F.col("pos"))
                        .otherwise(F.col("pos") - cut).cast("int")))


def training_windows(split: DataFrame, B: int = DEFAULT_B, H: int = DEFAULT_H) -> DataFrame:
    """Input/target windows within each split: ``name, split, start_pos, x, y``.

    A window starts at every in-split position ``q`` that is a multiple of ``H``
    with ``q + B + H <= m``; ``x`` is ``B`` values from ``q`` and ``y`` the same
    length shifted by ``H``. No window crosses the split.
    """
    w = (Window.partitionBy("name", "split").orderBy("pos")
         .rowsBetween(Window.currentRow, B + H - 1))
    win = F.collect_list("value").over(w)
    return (split.withColumn("_win", win)
            .where((F.col("q") % H == 0) & (F.size("_win") == B + H))
            .select("name", "split", F.col("pos").alias("start_pos"),
                    F.slice("_win", 1, B).alias("x"), F.slice("_win", H + 1, B).alias("y")))


def scoring_windows(series: DataFrame, B: int = DEFAULT_B, H: int = DEFAULT_H,
                    anchor: str = "start") -> DataFrame:
    """Input windows over each whole series: ``name, start_pos, origin_ts, x``.

    ``anchor='start'`` starts windows at positions that are multiples of ``H``;
    ``anchor='end'`` at ``n - B - k * H`` so that the newest window ends at the
    newest point. ``origin_ts`` is the time of a window's last input.
    """
    w = Window.partitionBy("name").orderBy("pos")
    frame = w.rowsBetween(Window.currentRow, B - 1)
    if anchor == "start":
        starts = F.col("pos") % H == 0
    elif anchor == "end":
        starts = (F.col("n") - B - F.col("pos")) % H == 0
    else:
        raise ValueError("anchor must be 'start' or 'end'")
    return (series.withColumn("_win", F.collect_list("value").over(frame))
            .withColumn("origin_ts", F.lead("clock", B - 1).over(w))
            .where(starts & (F.col("pos") + B <= F.col("n")))
            .select("name", F.col("pos").alias("start_pos"), "origin_ts", F.col("_win").alias("x")))


def mini_batches(train_windows: DataFrame, seed: int = 0, epoch: int = 0,
                 batch_size: int = 64) -> DataFrame:
    """Seeded full shuffle of each series' training windows into mini-batches.

    The order depends only on ``(seed, epoch, name, start_pos)`` through a 64-bit
    hash; every batch holds ``batch_size`` windows except each series' last.
    """
    key = F.xxhash64(F.lit(int(seed)), F.lit(int(epoch)), F.col("name"), F.col("start_pos"))
    w = Window.partitionBy("name").orderBy(key, F.col("start_pos"))
    return train_windows.select(
        "name", "start_pos",
        F.floor((F.row_number().over(w) - 1) / batch_size).cast("int").alias("batch"))


def window_count(m: F.Column, length: int, H: int) -> F.Column:
    """Windows of ``length`` at stride ``H`` in ``m`` points: ``floor((m - length) / H) + 1``."""
    return F.when(m >= length, F.floor((m - length) / H) + 1).otherwise(0).cast("long")


def training_status(consolidated: DataFrame, B: int = DEFAULT_B, H: int = DEFAULT_H,
                    ratio: float = DEFAULT_RATIO) -> DataFrame:
    """Per consolidated name: points, window and forecast counts, and trainability."""
    per = consolidated.groupBy("name").agg(F.count("value").alias("n"))
    m_train = train_cut(F.col("n"), ratio)
    tw = window_count(m_train, B + H, H)
    vw = window_count(F.col("n") - m_train, B + H, H)
    fr = (window_count(F.col("n"), B, H) * H).cast("long")
    status = (F.when(F.col("n") < B, "too_short")
              .when(F.col("train_windows") == 0, "scoring_only")
              .when(F.col("validation_windows") == 0, "no_validation")
              .otherwise("trainable"))
    return (per.select("name", F.col("n").cast("long").alias("n"), tw.alias("train_windows"),
                       vw.alias("validation_windows"), fr.alias("forecast_rows"))
            .withColumn("status", status))
