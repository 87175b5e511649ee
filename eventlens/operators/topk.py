"""Top-k selection, global and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "visits") -> DataFrame:
    """Rows per key value; null keys form one group. Partial counts are taken
    before the shuffle, so a hot key costs one row per task, not one per hit."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    its own best ``k`` and only those reach the final merge, so nothing but
    ``k`` rows per task ever moves. The rank window then runs over at most
    ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` within each group, with their rank."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .filter(F.col(rank) <= k))
