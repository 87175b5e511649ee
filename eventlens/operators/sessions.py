"""Activity sessions: runs of a key's events with no idle gap of ``gap`` or more.

A session starts at an event whose previous event of the same key is at least ``gap`` earlier
(or that has none). Events at equal times share a session. See ``runs`` for how a key with a
large share of the events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators import segmented
from eventlens.operators.runs import label_runs


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_us: int,
               out: str = "session_start", num_segments: int | None = None) -> DataFrame:
    """``df`` (rows with a null key or time removed) with the start time of
    each row's session in ``out``."""
    rows = df.dropna(subset=[*keys, ts])
    prev = F.lag(ts).over(segmented.segment_window([ts]))
    idle = F.unix_micros(ts) - F.unix_micros(prev)
    return (label_runs(rows, keys, [ts], prev.isNull() | (idle >= gap_us), out, num_segments)
            .withColumn(out, F.col(out).getField(ts)))
