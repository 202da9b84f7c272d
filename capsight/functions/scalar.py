"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of capacity items: a capacity item of volume v is named exactly
# CAPACITY_PREFIX + v.
CAPACITY_PREFIX = "Volsize by volume: "
# Metric names of the used-size and capacity items in the metric catalog.
USED_METRIC = "vol_size_used"
TOTAL_METRIC = "vol_size_total"
# Utilisation threshold of the alerts, inclusive.
DEFAULT_THRESHOLD = 0.8


def round_half_even(x: Column, decimals: int) -> Column:
    """Scale, round half to even, unscale (NumPy's ``round``).

    Spark's ``round`` rounds half up and ``bround`` works on the decimal expansion;
    both disagree with scaling in binary, so this uses ``rint`` on the scaled value.
    """
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def epoch_to_ts(clock: Column) -> Column:
    """Epoch seconds to a timestamp (UTC)."""
    return F.timestamp_seconds(clock)


def ts_to_epoch(ts: Column) -> Column:
    return F.unix_seconds(ts)


def floor_to_step(clock: Column, step: int) -> Column:
    """Bucket start of an epoch-seconds clock: floored to a multiple of the step."""
    return clock - F.pmod(clock, F.lit(step))


def volume_of(name: Column) -> Column:
    """Volume key of an item name ``<label>: <volume>``.

    The text between the first and the second ``': '``, or to the end when there is
    no second one; NULL when the name holds no ``': '``.
    """
    parts = F.split(name, ": ")
    return F.when(F.instr(name, ": ") > 0, F.get(parts, 1))


def capacity_volume_of(name: Column) -> Column:
    """Volume of a capacity item: the rest of a name that starts with the capacity label."""
    n = len(CAPACITY_PREFIX)
    return F.when(name.startswith(CAPACITY_PREFIX), F.substring(name, n + 1, 1 << 30))


def model_key_of(name: Column, metric: str = USED_METRIC) -> Column:
    """Model label ``<metric>_<text between the first and second ':'>.h5``.

    The blank after the colon stays and ``/`` becomes ``_``. The label is only a
    label: two series can share it (see ``model_key_collisions``).
    """
    middle = F.get(F.split(name, ":"), 1)
    return F.when(
        F.instr(name, ":") > 0,
        F.concat(F.lit(metric + "_"), F.translate(middle, "/", "_"), F.lit(".h5")),
    )


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL, so that comparisons and averages skip it."""
    return F.when(~F.isnan(x), x)


def fmt_ts(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def fmt_fixed(x: Column, decimals: int) -> Column:
    """Number as text with exactly ``decimals`` decimals, after half-to-even rounding."""
    return F.format_string(f"%.{decimals}f", round_half_even(x, decimals))
