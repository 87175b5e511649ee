"""Count-based windows: sums over runs of a fixed number of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_sums(numbered: DataFrame, keys: list[str], index: str, value: str,
                size: int, gap: int = 0) -> DataFrame:
    """Sum ``value`` over windows of ``size`` consecutive record numbers.

    With period ``p = size + gap``, record ``i`` belongs to window ``i div p``
    and is summed when ``i mod p < size``; the remaining ``gap`` records of a
    period are consumed without being added. ``complete`` marks windows that
    hold all ``p`` records. Totals are 64-bit. Rows of one window sit next to
    each other in the numbering, so the grouped sum combines most of them
    before the shuffle.
    """
    period = size + gap
    i = F.col(index)
    summed = F.when(i % period < size, F.col(value).cast("bigint"))
    window = F.expr(f"`{index}` div {period}")
    return (numbered.groupBy(*keys, window.alias("window_index"))
            .agg(F.sum(summed).alias("total"), F.count(F.lit(1)).alias("records"))
            .withColumn("complete", F.col("records") == period))
