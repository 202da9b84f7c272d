"""Join helpers: size-checked broadcast of dimension sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side (rows) that is shipped to every task. Item and host
# dimensions grow with the fleet; beyond this bound the join stays a shuffle join
# and adaptive execution splits skewed sample partitions.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check runs a count over the (already filtered) dimension, which is small
    next to the sample scan it saves a shuffle of. ``limit(max_rows + 1)`` stops the
    count early on a large side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
