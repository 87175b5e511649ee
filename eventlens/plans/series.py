"""Series smoothing: clean ordered series, smooth them by neighbour averaging,
and track their spread until they flatten.

``temp_series`` is long form: ``(series_id, position, value)``. Cleaning keeps
one row per ``(series_id, position)`` and drops null values; neighbours are
then the adjacent remaining points, gaps in ``position`` ignored.

Counting, spreads and the limit level are built-in aggregates. Ranks come
from ``keyed_row_index`` and passes from ``smoothing``, which cuts a series of any length
into blocks for many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import smoothing
from eventlens.operators.ordered import keyed_row_index
from eventlens.session import new_run_dir
from eventlens.sources.tables import read_table

PASSES = 1000
TOLERANCE = 0.001
MAX_ROUNDS = 5


# ---------------------------------------------------------------- operators

def clean(raw: DataFrame) -> DataFrame:
    """One row per ``(series_id, position)`` with a value, its 0-based rank
    ``idx`` among the series' points and the series' point count ``n``."""
    once = (raw.filter(F.col("value").isNotNull())
            .select("series_id", "position", "value"))
    ranked = keyed_row_index(once, ["series_id"], ["position"], index="idx", dedupe=True)
    sizes = ranked.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    return ranked.join(sizes, "series_id").select("series_id", "position", "value", "idx", "n")


def smooth_once(points: DataFrame) -> DataFrame:
    """One pass over every series."""
    return smoothing.smooth_once(points, ["series_id"], "position", "value").select(
        "series_id", "position", "value")


def smooth_passes(points: DataFrame, n_passes: int = PASSES,
                  block: int = smoothing.BLOCK) -> DataFrame:
    """``n_passes`` passes over every series, each reading only the previous one."""
    return smoothing.block_passes(points.select("series_id", "position", "idx", "value"),
                                  ["series_id"], "idx", "value", n_passes, block).select(
        "series_id", "position", "value")


def _levels(points: DataFrame, per_round: int, tolerance: float, max_rounds: int,
            block: int) -> DataFrame:
    return smoothing.block_rounds(points.select("series_id", "position", "idx", "value"),
                                  ["series_id"], "idx", "value", per_round, max_rounds,
                                  tolerance, block)


def _report(levels: DataFrame, per_round: int, tolerance: float) -> DataFrame:
    """One row per series and round, up to the first round that leaves it flat."""
    ran = (levels.select("series_id", F.posexplode("levels").alias("_at", "value"))
           .groupBy("series_id", "_at")
           .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
           .withColumn("spread", F.col("max_value") - F.col("min_value"))
           .withColumn("converged", F.col("spread") < tolerance)
           .withColumn("round", F.col("_at") + 1))
    flat = F.min(F.when(F.col("converged"), F.col("round"))).over(Window.partitionBy("series_id"))
    return (ran.withColumn("_flat", flat)
            .filter(F.col("_flat").isNull() | (F.col("round") <= F.col("_flat")))
            .withColumn("passes", F.col("round").cast("long") * per_round)
            .select("series_id", "round", "passes", "min_value", "max_value", "spread", "converged"))


def smooth_rounds(points: DataFrame, per_round: int = PASSES, tolerance: float = TOLERANCE,
                  max_rounds: int = MAX_ROUNDS, block: int = smoothing.BLOCK) \
        -> tuple[DataFrame, DataFrame]:
    """Rounds of ``per_round`` passes until each series' spread is below ``tolerance`` (at most
    ``max_rounds``; at least one round runs).

    Returns the report of ``smooth_until_flat`` and every point's value after its series
    stopped, with rounds and convergence. All rounds are worked out in one go over blocks of
    the series and checkpointed, as both results read them.
    """
    levels = _levels(points, per_round, tolerance, max_rounds, block).checkpoint()
    report = _report(levels, per_round, tolerance)
    stop = report.groupBy("series_id").agg(F.max("round").alias("rounds"),
                                           F.max("converged").alias("converged"))
    final = levels.join(stop, "series_id").select(
        "series_id", "position", F.element_at("levels", F.col("rounds")).alias("value"),
        "rounds", "converged")
    return report, final


def smooth_until_flat(points: DataFrame, per_round: int = PASSES,
                      tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS,
                      block: int = smoothing.BLOCK) -> DataFrame:
    """Per series and round run: min, max, spread and whether it converged.

    A series stops after the first round whose spread is below ``tolerance``,
    and after ``max_rounds`` at the latest, so at least one round runs.
    """
    return _report(_levels(points, per_round, tolerance, max_rounds, block), per_round, tolerance)


def spread(raw: DataFrame) -> DataFrame:
    """Smallest and largest value, their difference and distinct positions."""
    valid = raw.filter(F.col("value").isNotNull())
    return valid.groupBy("series_id").agg(
        F.countDistinct("position").alias("points"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        (F.max("value") - F.min("value")).alias("spread"))


def limit_value(points: DataFrame) -> DataFrame:
    """The weighted mean every series converges to (weights 2 at the ends, 3
    inside; one point gives its value)."""
    end = (F.col("idx") == 0) | (F.col("idx") == F.col("n") - 1)
    w = F.when(F.col("n") == 1, F.lit(1.0)).when(end, F.lit(2.0)).otherwise(F.lit(3.0))
    return points.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("points"),
        (F.sum(w * F.col("value")) / F.sum(w)).alias("limit_value"))


# ------------------------------------------------------------------ queries

def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(read_table(spark, base_dir, "temp_series"))


def series_clean_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned series with each point's rank and the series length."""
    return _points(spark, base_dir).select("series_id", "position", "value",
                                           F.col("idx").cast("long").alias("idx"),
                                           F.col("n").cast("long").alias("n"))


def smooth_once_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One pass of neighbour averaging."""
    return smooth_once(_points(spark, base_dir))


def smooth_passes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """1000 passes of neighbour averaging."""
    return smooth_passes(_points(spark, base_dir))


def series_spread_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max and spread of every series."""
    return spread(read_table(spark, base_dir, "temp_series"))


def smooth_until_flat_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds of 1000 passes until the spread is below 0.001, at most 5."""
    return smooth_until_flat(_points(spark, base_dir))


def series_limit_value_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The level every series converges to."""
    return limit_value(_points(spark, base_dir))


def series_smoothing_job(spark: SparkSession, raw: DataFrame, run_dir: str,
                         per_round: int = PASSES, tolerance: float = TOLERANCE,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The whole smoothing job: clean, write the per-round report and the
    final values as tables, and return the final values."""
    points = clean(raw).select("series_id", "position", "idx", "value")
    points.write.mode("overwrite").parquet(f"{run_dir}/clean")
    points = spark.read.parquet(f"{run_dir}/clean")
    report, final = smooth_rounds(points, per_round, tolerance, max_rounds)
    report.write.mode("overwrite").parquet(f"{run_dir}/rounds")
    final.write.mode("overwrite").parquet(f"{run_dir}/final")
    return spark.read.parquet(f"{run_dir}/final")


def series_smoothing_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smoothing job over the series table."""
    return series_smoothing_job(spark, read_table(spark, base_dir, "temp_series"),
                                new_run_dir(spark, "series-smoothing"))


# -------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the batch queries return.

_CLEAN_SQL = """
    SELECT series_id, position, value,
           row_number() OVER (PARTITION BY series_id ORDER BY position) - 1 AS idx,
           count(*) OVER (PARTITION BY series_id) AS n
    FROM (SELECT DISTINCT series_id, position, value FROM temp_series WHERE value IS NOT NULL)"""

SERIES_CLEAN_SQL = _CLEAN_SQL

SMOOTH_ONCE_SQL = f"""
    SELECT series_id, position,
           avg(value) OVER (PARTITION BY series_id ORDER BY position
                            ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS value
    FROM ({_CLEAN_SQL})"""

SERIES_SPREAD_SQL = """
    SELECT series_id, count(DISTINCT position) AS points, min(value) AS min_value,
           max(value) AS max_value, max(value) - min(value) AS spread
    FROM temp_series WHERE value IS NOT NULL GROUP BY series_id"""

SERIES_LIMIT_VALUE_SQL = f"""
    SELECT series_id, count(*) AS points,
           sum(w * value) / sum(w) AS limit_value
    FROM (SELECT *, CASE WHEN n = 1 THEN 1.0 WHEN idx = 0 OR idx = n - 1 THEN 2.0
                         ELSE 3.0 END AS w FROM ({_CLEAN_SQL}))
    GROUP BY series_id"""


def nested_passes_sql(n: int) -> str:
    """``n`` passes as nested window averages (for small ``n``)."""
    sql = f"SELECT series_id, position, value FROM ({_CLEAN_SQL})"
    for _ in range(n):
        sql = f"""SELECT series_id, position,
                         avg(value) OVER (PARTITION BY series_id ORDER BY position
                                          ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS value
                  FROM ({sql})"""
    return sql
