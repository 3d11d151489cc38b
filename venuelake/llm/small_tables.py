"""Broadcasts only for tables whose size was counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a materialised table of a few short columns, marked for broadcast up to
    ``MOST_ROWS`` rows; beyond that Spark joins it by a shuffle."""
    return F.broadcast(df) if df.limit(MOST_ROWS + 1).count() <= MOST_ROWS else df
