"""Event-time windows shared by batch and stream queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_counts(df: DataFrame, keys: list[str], ts: str, size: str,
                    slide: str | None = None, name: str = "visits") -> DataFrame:
    """Rows per key and event-time window.

    Windows are half-open and aligned to the epoch; with ``slide`` shorter
    than ``size`` a row falls in every window that holds it. Works on batch
    and streaming frames alike (on a stream the count is kept in state).
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(*keys, win.alias("w"))
            .agg(F.count(F.lit(1)).alias(name))
            .select(*keys,
                    F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    name))
