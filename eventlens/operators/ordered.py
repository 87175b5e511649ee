"""Order-dependent building blocks: numbering rows, latest values, as-of lookups.

A DataFrame has no order, so every operator here takes ``order_by`` columns
that are unique within a group. None of them funnels a whole table, or a whole
hot group, through a single task:

* ``global_row_index`` numbers a whole table by range-partitioning it on the
  order columns; each range is numbered locally and offset by the sizes of
  the ranges before it, taken from a table with one row per range.
* ``keyed_row_index`` numbers rows within each key by splitting a key into
  blocks of a counter column, so a key holding a third of the table still
  spreads over many tasks.
* ``latest_by_key`` is a plain aggregate with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators import segmented

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_index(df: DataFrame, order_by: list[str], index: str = "row_index",
                     dedupe: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Number all rows 0, 1, 2, ... in ``order_by`` order.

    1. Range-partition on the full order key and sort each range; rows equal
       in every order column land in the same range, so ``dedupe`` (keep one
       of them) needs no further shuffle.
    2. ``monotonically_increasing_id`` then encodes (range, position).
       The ranged table is checkpointed to the shared folder, which fixes the
       sampled range bounds and the ids for every later use, also when an
       executor is lost and a task reruns.
    3. A table with one row per range (bounded by the partition count, hence
       safe to broadcast) gives each range its starting number.
    """
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_by)
    if dedupe:
        ranged = ranged.dropDuplicates(order_by)
    ranged = (ranged.sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftrightunsigned("_mid", _POS_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit(_POS_MASK))
    sizes = ranged.groupBy(part.alias("_range")).agg((F.max(pos) + 1).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0))
                          .alias("_start"))
    return (ranged.withColumn("_range", part).withColumn("_pos", pos)
            .join(F.broadcast(starts), "_range")
            .withColumn(index, F.col("_start") + F.col("_pos"))
            .drop("_mid", "_range", "_pos", "_start"))


def keyed_row_index(df: DataFrame, keys: list[str], order_by: list[str],
                    index: str = "row_index", block_size: int = 1 << 17,
                    dedupe: bool = False) -> DataFrame:
    """Number rows 0, 1, ... within each key in ``order_by`` order.

    The last order column must be an integer counter (such as a log offset).
    Rows are grouped into blocks ``(key, leading order columns, counter div
    block_size)``, each numbered by a window over that block only; a small
    table of block sizes, prefix-summed per key, gives every block its first
    number. Keys are compared null-safely (a null key is an ordinary key).
    """
    lead, counter = order_by[:-1], order_by[-1]
    block = ["_gk", *lead, "_blk"]
    x = (df.withColumn("_gk", F.struct(*keys))
         .withColumn("_blk", F.floor(F.col(counter) / block_size))
         .repartition(*block))
    if dedupe:
        x = x.dropDuplicates(["_gk", *order_by, "_blk"])
    w = Window.partitionBy(*block).orderBy(*order_by)
    x = x.withColumn("_rn", F.row_number().over(w)).checkpoint(eager=True)
    sizes = x.groupBy(*block).agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.partitionBy("_gk").orderBy(*lead, "_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*block, F.coalesce(F.sum("_size").over(before), F.lit(0))
                          .alias("_start"))
    return (x.join(starts, block)
            .withColumn(index, F.col("_start") + F.col("_rn") - 1)
            .drop("_gk", "_blk", "_rn", "_start"))


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str],
                  values: list[str]) -> DataFrame:
    """Per key, the ``values`` (and order columns) of the row last in
    ``order_by`` order. Null values of that row stay null."""
    carried = list(dict.fromkeys([*order_by, *values]))
    best = F.max_by(F.struct(*carried), F.struct(*order_by))
    return (df.groupBy(*keys).agg(best.alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried]))


def asof_latest(left: DataFrame, rights: dict[str, DataFrame], keys: list[str], ts: str,
                tie: str, left_tie: str, num_segments: int | None = None,
                width: int | None = None) -> DataFrame:
    """For each ``left`` row, the latest row of every ``rights`` frame with the
    same keys and a ``ts`` at or before it; right rows at an equal ``ts``
    count as before.

    ``rights`` maps an output struct name to a frame with ``keys``, ``ts``,
    ``tie`` and the value columns. Whole right rows are carried as structs, so
    a latest row whose value is null yields null, never an older value.

    The inputs are unioned and scanned in time order with
    ``last(..., ignorenulls)``; no join pairs rows up. The scan runs per range
    segment of ``(keys, time)``, so a key with a large share of the rows is
    spread over many tasks: each segment starts from the last value of every
    right side in the key's earlier segments, taken from a table with one row
    per (key, segment) piece. ``width`` fixes the segments (see ``segmented``).
    """
    left_cols = left.columns
    parts = [left.select(*left_cols, F.lit(1).alias("_side"), F.col(left_tie).alias("_tie"))]
    for name, right in rights.items():
        values = [c for c in right.columns if c not in (*keys, ts)]
        parts.append(right.select(*keys, F.col(ts), F.lit(0).alias("_side"),
                                  F.col(tie).alias("_tie"),
                                  F.struct(*values).alias(f"_{name}")))
    order = [ts, "_side", "_tie"]
    slots = {n: f"_{n}" for n in rights}
    seg = segmented.segment(_union_all(parts), keys, order, num_segments, width)
    piece = [segmented.GK, segmented.SEG]
    # Last non-null struct of every right side in each (key, segment) piece,
    # then the latest of those over the key's earlier pieces: the value a
    # segment's scan starts from.
    at = F.struct(*order)
    last_in_piece = seg.groupBy(*piece).agg(
        *[F.max_by(s, F.when(F.col(s).isNotNull(), at)).alias(s) for s in slots.values()])
    earlier = (Window.partitionBy(segmented.GK).orderBy(segmented.SEG)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry_in = last_in_piece.select(
        *piece, *[F.last(s, ignorenulls=True).over(earlier).alias(f"_in{s}")
                  for s in slots.values()])
    run = segmented.segment_window(order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = seg.select(
        *left_cols, "_side", *piece,
        *[F.last(s, ignorenulls=True).over(run).alias(f"_own{s}") for s in slots.values()])
    return (scanned.filter(F.col("_side") == 1)
            .join(carry_in, piece, "left")
            .select(*left_cols, *[F.coalesce(f"_own{s}", f"_in{s}").alias(n)
                                  for n, s in slots.items()]))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
