"""Find when a series broke with its usual course.

A series is cut into phases that are each close to a straight line. The cuts are the best of all
possible ones: the squared distances from the lines plus a penalty per cut have the smallest sum.
Starts that can't be part of a better cut any more are dropped on the way (Killick, Fearnhead and
Eckley, 2012), so long series take little more than linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHORTEST, PENALTY = 24, 0.5
PHASES = ("metric string, itemid long, name string, started timestamp, ended timestamp, points long, slope double, "
          "jump double")


class _Lines:
    """Least-squares lines through any stretch of a series, from running sums."""

    def __init__(self, days: np.ndarray, values: np.ndarray):
        x, y = (np.asarray(v, np.longdouble) for v in (days - days.mean(), values - values.mean()))
        self.sums = [np.concatenate([[0], np.cumsum(v)]) for v in (np.ones_like(x), x, y, x * x, x * y, y * y)]

    def _centred(self, start, end):
        n, x, y, xx, xy, yy = (s[end] - s[start] for s in self.sums)
        return xx - x * x / n, xy - x * y / n, yy - y * y / n

    def cost(self, start, end) -> np.ndarray:
        """Squared distances of the points from ``start`` to before ``end``."""
        xx, xy, yy = self._centred(start, end)
        return np.maximum(yy - np.where(xx > 0, xy * xy / np.where(xx > 0, xx, 1), 0), 0)


def cuts(days: np.ndarray, values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the phases of a series start, the first at 0."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    lines = _Lines(days, values)
    best, last = np.full(n + 1, np.inf, np.longdouble), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    starts, useful_until = np.array([0]), np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            starts = np.append(starts[useful_until[starts] > end], end - shortest)
        costs = best[starts] + lines.cost(starts, end)
        least = int(np.argmin(costs))
        best[end], last[end] = costs[least] + penalty, starts[least]
        # From a full phase later on, a start here is at least as good as these.
        worse = starts[costs > best[end]]
        useful_until[worse] = np.minimum(useful_until[worse], end + shortest)
    found, end = [], n
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def _phases(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("clock")
    values = series["value"].to_numpy(float)
    clocks = series["clock"].to_numpy()
    days = (clocks - clocks[0]) / np.timedelta64(1, "D")
    mean = values.mean()
    values = values / mean if mean else values
    starts, rows, before = cuts(days, values), [], None
    for start, end in zip(starts, [*starts[1:], len(values)], strict=True):
        x, y = days[start:end], values[start:end]
        slope = float((x - x.mean()) @ (y - y.mean()) / ((x - x.mean()) @ (x - x.mean()))) if end - start > 1 else None

        def line(at, slope=slope or 0.0, x=x.mean(), y=y.mean()):
            return float(y + slope * (at - x))

        rows.append((*series.iloc[0][["metric", "itemid", "name"]], clocks[start], clocks[end - 1], end - start, slope,
                     None if before is None else line(x[0]) - before(x[0])))
        before = line
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PHASES.split(", ")])


def behaviour_phases(series: DataFrame) -> DataFrame:
    """The phases of each series of ``metric, itemid, name, clock, value``, which has hourly rows.

    Single outliers are removed first, by the median of each value and its neighbours. ``slope`` is a
    phase's rise per day and ``jump`` its line less that of the phase before where it starts, both
    as shares of the series' mean.
    """
    key = ["metric", "itemid", "name"]
    in_order = Window.partitionBy(*key).orderBy("clock")
    around = [F.lag("value").over(in_order), F.col("value"), F.lead("value").over(in_order)]
    median = F.when(around[0].isNotNull() & around[2].isNotNull(), F.get(F.array_sort(F.array(*around)), 1))
    smooth = series.where("value is not null").withColumn("value", median).where("value is not null")
    return smooth.groupBy(*key).applyInPandas(_phases, PHASES)
