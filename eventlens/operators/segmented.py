"""Per-key row windows that stay parallel when one key holds much of the data.

``Window.partitionBy(key)`` sends every row of a key to one task. Here the
table is range-partitioned on ``(keys, order_by)`` into segments of similar
size, so a hot key spans many segments, and each segment receives copies of
the few rows around it that a bounded row frame can reach: the ``before``
rows of the same key just before the segment and the ``after`` rows just
after it (its halo). A window partitioned by ``(keys, segment)`` over rows and
halo then gives, on the segment's own rows, exactly the result of the window
partitioned by ``keys``.

Finding the halos needs only small tables: the last ``before`` and first
``after`` rows of every (key, segment) piece, numbered along the key. The
segment ids and the edge rows are checkpointed, so they cannot change if a
task reruns.

Where rows come at a bounded rate, a fixed ``width`` of the first order column serves better than
ranges of equal size: the segment of a row then follows from its value. So there is no sampling,
and the one shuffle that brings segments together serves all steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEG = "_seg"
HALO = "_halo"
GK = "_gk"


def _partitions(df: DataFrame, num_segments: int | None) -> int:
    if num_segments:
        return num_segments
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def segment(df: DataFrame, keys: list[str], order_by: list[str],
            num_segments: int | None = None, width: int | None = None) -> DataFrame:
    """``df`` with a segment id over ``(keys, order_by)`` and the key struct. A ``width``, in
    microseconds for times, fixes the segments; else they are ranges of similar size."""
    keyed = df.withColumn(GK, F.struct(*keys))
    if width:
        timed = isinstance(df.schema[order_by[0]].dataType, T.TimestampType)
        at = F.unix_micros(order_by[0]) if timed else F.col(order_by[0])
        return keyed.withColumn(SEG, F.floor(at / width)).repartition(GK, SEG).checkpoint(eager=True)
    n = _partitions(df, num_segments)
    return (keyed.repartitionByRange(n, GK, *order_by)
            .withColumn(SEG, F.spark_partition_id())
            .checkpoint(eager=True))


def _edge(seg: DataFrame, order_by: list[str], count: int, last: bool) -> DataFrame:
    """The first (or last) ``count`` rows of every (key, segment) piece,
    numbered along the whole key."""
    order = [F.col(c).desc() for c in order_by] if last else [F.col(c) for c in order_by]
    piece = Window.partitionBy(GK, SEG).orderBy(*order)
    edge = seg.withColumn("_r", F.row_number().over(piece)).filter(F.col("_r") <= count)
    along = Window.partitionBy(GK).orderBy(*order_by)
    return edge.drop("_r").withColumn("_pos", F.row_number().over(along))


def with_halo(seg: DataFrame, order_by: list[str], before: int = 0,
              after: int = 0, width: int | None = None) -> DataFrame:
    """Rows of ``seg`` (``_halo`` false) plus, per segment, copies of the
    neighbouring rows of the same key (``_halo`` true, ``_seg`` of the
    segment they serve). ``width`` is that of ``segment``."""
    parts = [seg.withColumn(HALO, F.lit(False))]
    for count, last in ((before, True), (after, False)):
        if not count:
            continue
        edge = _edge(seg, order_by, count, last)
        if not width:
            edge = edge.checkpoint(eager=True)
        if last:
            anchor = edge.groupBy(GK, SEG).agg(F.min("_pos").alias("_p"))
            span = F.sequence(F.col("_p") - count, F.col("_p") - 1)
        else:
            anchor = edge.groupBy(GK, SEG).agg(F.max("_pos").alias("_p"))
            span = F.sequence(F.col("_p") + 1, F.col("_p") + count)
        wanted = (anchor.select(GK, F.col(SEG).alias("_target"), F.explode(span).alias("_pos"))
                  .filter(F.col("_pos") >= 1))
        halo = (wanted.join(edge, [GK, "_pos"])
                .filter(F.col(SEG) != F.col("_target"))
                .drop(SEG, "_pos").withColumnRenamed("_target", SEG)
                .withColumn(HALO, F.lit(True)))
        parts.append(halo.select(*parts[0].columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_window(order_by: list[str]) -> Window:
    """The window over one key's segment (with its halo) in ``order_by`` order."""
    return Window.partitionBy(GK, SEG).orderBy(*order_by)


def framed(df: DataFrame, keys: list[str], order_by: list[str], columns: dict[str, Column],
           before: int = 0, after: int = 0, num_segments: int | None = None,
           width: int | None = None) -> DataFrame:
    """Add ``columns`` (window expressions over ``segment_window(order_by)``
    whose frames reach at most ``before`` rows back and ``after`` ahead) as if
    the window were partitioned by ``keys`` alone."""
    seg = segment(df, keys, order_by, num_segments, width)
    rows = with_halo(seg, order_by, before, after, width)
    for name, expr in columns.items():
        rows = rows.withColumn(name, expr)
    return rows.filter(~F.col(HALO)).drop(GK, SEG, HALO)
