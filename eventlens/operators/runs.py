"""Runs of a key's rows, such as visit sessions or unbroken alarms.

A run goes on until the next row that begins one. Both steps work on range segments of
``(keys, order)`` (see ``segmented``): whether a row begins a run is decided with the row before
it, which a halo brings along, and the run that a row belongs to is the latest beginning in its
segment, or else that of the key's earlier segments (one row per segment piece). So a run may
span many segments, and a key with a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators import segmented


def label_runs(df: DataFrame, keys: list[str], order_by: list[str], begins: Column, out: str,
               num_segments: int | None = None, width: int | None = None) -> DataFrame:
    """``df`` with ``out``, the ``order_by`` values of the row that begins each row's run.

    ``begins`` tells whether a row begins a run; it may look one row back over
    ``segmented.segment_window(order_by)``. Rows before a key's first run get null, and rows that
    are equal in ``order_by`` share a run. ``width`` fixes the segments.
    """
    seg = segmented.segment(df, keys, order_by, num_segments, width)
    w = segmented.segment_window(order_by)
    marked = (segmented.with_halo(seg, order_by, before=1, width=width)
              .withColumn("_start", F.when(begins, F.struct(*order_by)))
              .filter(~F.col(segmented.HALO)).drop(segmented.HALO))
    # Range frame: rows at equal places see the start among them.
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    piece = [segmented.GK, segmented.SEG]
    earlier = (Window.partitionBy(segmented.GK).orderBy(segmented.SEG)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (marked.groupBy(*piece).agg(F.max("_start").alias("_last"))
             .select(*piece, F.max("_last").over(earlier).alias("_in")))
    return (marked.withColumn("_own", F.max("_start").over(upto))
            .join(carry, piece)
            .withColumn(out, F.coalesce("_own", "_in"))
            .drop(segmented.GK, segmented.SEG, "_start", "_own", "_in"))
