"""Count windows per key over a landed log, brought up to date instead of counted anew.

A key's records are numbered by ``(partition, offset)``, so a record of a lower partition that
arrives later moves all windows behind it. What is kept between runs is small: how many records
each key has in every block of offsets, and its open window. From the counts follows where a
key's first new record stands. Only the windows from there on are summed again, from the blocks
that hold them, and of those only new or changed sums are published.

Every update is an edition named after the last micro-batch it covers. An edition that was cut
short is written again with the same rows, and a run without new records adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.count_windows import window_sums
from eventlens.sources.files import is_written, written_numbers
from eventlens.streaming import runner

BLOCK = 1 << 17
EDITION = "edition"
_COUNTS = f"key string, partition int, block long, records long, {EDITION} long"
SUMS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("window_index", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField(EDITION, T.LongType())])
PENDING = T.StructType([*SUMS.fields[:3], T.StructField("records", T.LongType()), SUMS.fields[3]])
_KIND = {"sums": (SUMS, ["key", "window_index"]), "pending": (PENDING, ["key"])}


def editions(spark: SparkSession, run_dir: str) -> list[int]:
    """The complete editions, oldest first."""
    return written_numbers(spark, f"{run_dir}/pending", f"{EDITION}=")


def _read(spark: SparkSession, run_dir: str, name: str, schema, upto: list[int]) -> DataFrame:
    if not upto:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(f"{run_dir}/{name}")
            .filter(F.col(EDITION).isin(upto)))


def current(spark: SparkSession, run_dir: str, name: str, upto: list[int] | None = None) -> DataFrame:
    """The newest row of each window (``sums``) or of each key (``pending``), with its edition."""
    schema, ids = _KIND[name]
    rows = _read(spark, run_dir, name, schema, editions(spark, run_dir) if upto is None else upto)
    rest = [f.name for f in schema.fields if f.name not in ids]
    newest = F.max_by(F.struct(*rest), EDITION).alias("row")
    return rows.groupBy(*ids).agg(newest).select(*ids, "row.*")


def _recount(counts: DataFrame, edition: int, size: int) -> DataFrame:
    """The blocks that hold the windows to sum again: ``before``, the number of the key's records
    ahead of the block, and ``since``, the number of the first record to sum.

    The table has one row for each key and block, which is what one key's window scans.
    """
    blocks = counts.groupBy("key", "partition", "block").agg(
        F.sum("records").alias("records"), F.max(EDITION).alias("newest"))
    along = Window.partitionBy("key").orderBy("partition", "block")
    ahead = F.coalesce(F.sum("records").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = F.min(F.when(F.col("newest") == edition, F.col("before"))).over(Window.partitionBy("key"))
    return (blocks.withColumn("before", ahead).withColumn("since", F.floor(first / size) * size)
            .filter(F.col("before") + F.col("records") > F.col("since"))
            .select(F.col("key").alias("_key"), F.col("partition").alias("_partition"),
                    F.col("block").alias("_block"), "before", "since"))


def update(records: DataFrame, run_dir: str, size: int) -> None:
    """Add an edition for the ``records`` that no edition covers yet.

    ``records`` is a landed table that holds every ``partition`` and ``offset`` once, with ``key``,
    ``value``, and the part and micro-batch that ``runner.land_once`` kept it by.
    """
    spark = records.sparkSession
    done = editions(spark, run_dir)
    block = F.floor(F.col("offset") / BLOCK)
    new = records.filter(F.col(runner.BATCH_COL) > (done[-1] if done else -1))
    edition = new.agg(F.max(runner.BATCH_COL)).first()[0]
    if edition is None:
        return

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{run_dir}/{name}/{EDITION}={edition}")
    write(new.groupBy("key", "partition", block.alias("block")).agg(F.count(F.lit(1)).alias("records")),
          "counts")
    again = _recount(_read(spark, run_dir, "counts", _COUNTS, [*done, edition]), edition, size).checkpoint()
    # The log is kept by parts of many blocks: few numbers, which spare reading the other parts.
    parts = [r[0] for r in again.select(F.floor(F.col("_block") * BLOCK / runner.ID_BLOCK)).distinct().collect()]
    rows = (records.filter(F.col(runner.PART_COL).isin(parts)).withColumn("block", block)
            .join(again, F.col("key").eqNullSafe(F.col("_key")) & (F.col("partition") == F.col("_partition"))
                  & (F.col("block") == F.col("_block"))))
    within = Window.partitionBy("key", "partition", "block").orderBy("offset")
    numbered = (rows.withColumn("row_index", F.col("before") + F.row_number().over(within) - 1)
                .filter(F.col("row_index") >= F.col("since")))
    windows = window_sums(numbered, ["key"], "row_index", "value", size).checkpoint()
    known = current(spark, run_dir, "sums", done).select(
        F.col("key").alias("_key"), F.col("window_index").alias("_window"), F.col("total").alias("_total"))
    same = (F.col("key").eqNullSafe(F.col("_key")) & (F.col("window_index") == F.col("_window"))
            & (F.col("total") == F.col("_total")))
    write(windows.filter("complete").join(known, same, "left_anti").select("key", "window_index", "total"),
          "sums")
    # A key whose last window is full has an open one without records.
    last = windows.groupBy("key").agg(F.max_by(F.struct("window_index", "total", "records", "complete"),
                                               "window_index").alias("w"))
    full = F.col("w.complete")
    write(last.select("key", (F.col("w.window_index") + full.cast("long")).alias("window_index"),
                      F.when(full, 0).otherwise(F.col("w.total")).cast("long").alias("total"),
                      F.when(full, 0).otherwise(F.col("w.records")).cast("long").alias("records")), "pending")


def publish(spark: SparkSession, run_dir: str, name: str, rows) -> None:
    """Write ``rows(sums)`` as ``name`` for every edition that has none yet."""
    for edition in editions(spark, run_dir):
        path = f"{run_dir}/{name}/{EDITION}={edition}"
        if not is_written(spark, path):
            rows(_read(spark, run_dir, "sums", SUMS, [edition])).write.mode("overwrite").parquet(path)
