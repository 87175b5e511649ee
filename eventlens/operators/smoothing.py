"""Neighbour averaging of ordered series.

One pass replaces every point with the mean of itself and its neighbours from
the previous pass: three values inside the series, two at each end; a
one-point series is unchanged. The sum weighted 2 at both ends and 3 inside is
invariant, so every series tends to that weighted mean.

A single pass is a built-in window (``smooth_once``). Hundreds of passes
cannot be chained as window expressions (the plan would grow with every
pass), so repeated passes run with NumPy inside ``applyInPandas`` over blocks
of a series (``block_passes``, ``block_rounds``): a point depends on points at most ``n``
ranks away after ``n`` passes, so a block smoothed together with the ``n``
points on either side of it gets exactly the values of the whole series.
A long series is therefore spread over many tasks, each holding one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import segmented

BLOCK = 1 << 16


def smooth_once(clean: DataFrame, keys: list[str], order_by: str, value: str) -> DataFrame:
    """One pass as a window: mean over the clipped frame of one row either side,
    over range segments of each series with a one-row halo."""
    w = segmented.segment_window([order_by]).rowsBetween(-1, 1)
    return segmented.framed(clean, keys, [order_by], {value: F.avg(value).over(w)},
                            before=1, after=1)


def passes(v: np.ndarray, n: int) -> np.ndarray:
    """Apply ``n`` passes to one series held in order."""
    if len(v) < 2 or n <= 0:
        return v.copy()
    cur = v.astype("float64", copy=True)
    nxt = np.empty_like(cur)
    for _ in range(n):
        nxt[1:-1] = (cur[:-2] + cur[1:-1] + cur[2:]) / 3.0
        nxt[0] = (cur[0] + cur[1]) / 2.0
        nxt[-1] = (cur[-2] + cur[-1]) / 2.0
        cur, nxt = nxt, cur
    return cur


def weighted_mean(v: np.ndarray) -> float:
    """The level a series converges to: weights 2 at the ends and 3 inside."""
    if len(v) == 1:
        return float(v[0])
    w = np.full(len(v), 3.0)
    w[0] = w[-1] = 2.0
    return float((w * v).sum() / w.sum())


def _blocks(points: DataFrame, rank: str, n: int, block: int) -> DataFrame:
    """``points`` cut into blocks ``_blk`` that can take ``n`` passes on their own.

    ``rank`` numbers each series' points 0, 1, ... in order. A block owns ``block`` ranks (at
    least ``n``); every point also goes, as halo (``_own`` is false), to the next block if it is
    among its block's last ``n`` points and to the previous block if among the first ``n``. A
    block's cut ends are wrong after the first pass and the error moves one rank inward per pass,
    so after ``n`` passes it has not left the halo; a series' true ends are never cut. Rows grow
    by at most ``2n / block``.
    """
    b = max(block, n, 1)
    blk = F.floor(F.col(rank) / b).cast("long")
    off = F.col(rank) - blk * b
    home = F.struct(blk.alias("_blk"), F.lit(True).alias("_own"))
    to_next = F.when(off >= b - n, F.struct((blk + 1).alias("_blk"), F.lit(False).alias("_own")))
    to_prev = F.when((off < n) & (blk > 0),
                     F.struct((blk - 1).alias("_blk"), F.lit(False).alias("_own")))
    return (points.select("*", F.explode(F.array_compact(F.array(home, to_next, to_prev)))
                          .alias("_to"))
            .select(*points.columns, "_to._blk", "_to._own"))


def block_passes(points: DataFrame, keys: list[str], rank: str, value: str, n: int,
                 block: int = BLOCK) -> DataFrame:
    """``n`` passes over every series of ``points``, block by block."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(rank, kind="mergesort")
        pdf[value] = passes(pdf[value].to_numpy(dtype="float64"), n)
        return pdf[pdf["_own"]].drop(columns=["_blk", "_own"])

    return _blocks(points, rank, n, block).groupBy(*keys, "_blk").applyInPandas(run, points.schema)


def block_rounds(points: DataFrame, keys: list[str], rank: str, value: str, per_round: int,
                 rounds: int, tolerance: float, block: int = BLOCK) -> DataFrame:
    """Every point's values after 1, 2, ... ``rounds`` rounds of ``per_round`` passes, as the
    array ``levels`` in place of ``value``.

    Each block has a halo for all rounds, so blocks never wait for each other. A block that
    holds a whole series stops after the first round whose spread is below ``tolerance``; part
    of a series cannot tell and goes through all rounds.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(rank, kind="mergesort")
        v, own, levels = pdf[value].to_numpy(dtype="float64"), pdf["_own"].to_numpy(), []
        for _ in range(rounds if own.any() else 1):  # a halo can go past the end of a series
            v = passes(v, per_round)
            levels.append(v[own])
            if own.all() and v.max() - v.min() < tolerance:
                break
        pdf = pdf[own].drop(columns=["_blk", "_own", value])
        return pdf.assign(levels=pd.Series(list(np.stack(levels, axis=1)), pdf.index, dtype=object))

    kept = [f for f in points.schema if f.name != value]
    schema = T.StructType(kept).add("levels", T.ArrayType(T.DoubleType()))
    return (_blocks(points, rank, per_round * rounds, block).groupBy(*keys, "_blk")
            .applyInPandas(run, schema))
