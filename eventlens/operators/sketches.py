"""Frequent items in one pass with bounded memory (Misra-Gries summaries).

A Misra-Gries summary with ``k`` counters undercounts every item by at most
``N / (k + 1)`` for ``N`` items seen, and two summaries merge by adding
counters and then subtracting the ``(k+1)``-th largest counter from all of
them (Agarwal et al., "Mergeable Summaries", PODS 2012). So:

* every task folds its Arrow batches into a summary of at most ``k`` counters
  (``mapInPandas``), whatever the number of distinct items;
* the per-task summaries, at most ``k`` rows each, are merged with a grouped
  sum and the same pruning step;
* a stream keeps one summary as its state and merges each micro-batch's
  summary into it.

With ``k = 2000`` the undercount is below 0.05% of ``N``. An item is reported
when its estimate reaches ``threshold - 1/(k+1)`` of ``N``, so every item at
or above the threshold is reported and none below ``threshold - 2/(k+1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = 2000
_NULL = "n"


def _encode(col: str) -> F.Column:
    """Items as text with a marker, so a null item is an ordinary item."""
    c = F.col(col)
    return F.when(c.isNull(), F.lit(_NULL)).otherwise(F.concat(F.lit("v"), c.cast("string")))


def _decode(col: str, dtype) -> F.Column:
    c = F.col(col)
    return F.when(c == _NULL, F.lit(None)).otherwise(F.substring(c, 2, 1 << 30)).cast(dtype)


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["item"].value_counts()
            summary = _prune(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": summary.index.astype(str), "count": summary.values,
                            "seen": [0] * len(summary)})
        yield pd.DataFrame({"item": [None], "count": [0], "seen": [seen]})
    return fold


def summary(df: DataFrame, col: str, k: int = COUNTERS) -> DataFrame:
    """A merged Misra-Gries summary of ``col``: rows ``(item, count)`` with at
    most ``k`` items, plus one row with a null item whose ``seen`` is N."""
    partial = (df.select(_encode(col).alias("item"))
               .mapInPandas(_summarise(k), "item string, count long, seen long"))
    return merge(partial, k)


def merge(partial: DataFrame, k: int = COUNTERS) -> DataFrame:
    """Merge summaries (rows of ``item, count, seen``) into one of ``k`` items.

    The cut is the count of item ``k + 1`` by size. Every task finds its own largest items for it,
    so no task ranks all summaries.
    """
    summed = partial.groupBy("item").agg(F.sum("count").alias("count"),
                                         F.sum("seen").alias("seen"))
    largest = (summed.filter(F.col("item").isNotNull()).select("count")
               .orderBy(F.col("count").desc()).limit(k + 1))
    n, least = largest.agg(F.count("count"), F.min("count")).first()
    left = F.when(F.col("item").isNull(), 0).otherwise(F.col("count") - (least if n > k else 0))
    return (summed.filter(F.col("item").isNull() | (left > 0))
            .select("item", left.cast("long").alias("count"), "seen"))


def report(merged: DataFrame, col: str, dtype, threshold: float, estimate: str,
           k: int = COUNTERS) -> DataFrame:
    """Items whose estimated share reaches ``threshold`` (see module notes)."""
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    floor = threshold - 1.0 / (k + 1)
    return (merged.withColumn("_n", F.sum("seen").over(everything))
            .filter(F.col("item").isNotNull() & (F.col("count") >= F.col("_n") * floor))
            .select(_decode("item", dtype).alias(col), F.col("count").alias(estimate)))


def heavy_hitters(df: DataFrame, col: str, threshold: float, estimate: str,
                  k: int = COUNTERS) -> DataFrame:
    """Values of ``col`` holding at least ``threshold`` of all rows, with an
    estimated count, from one pass with at most ``k`` counters per task."""
    dtype = df.schema[col].dataType
    return report(summary(df, col, k), col, dtype, threshold, estimate, k)
