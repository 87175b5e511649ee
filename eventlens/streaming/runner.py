"""Running streaming queries into checkpointed sinks.

Five sink shapes cover every stream in the library:

* ``append_to_table`` - Spark's file sink. Its commit log under the checkpoint
  makes every micro-batch land exactly once, also after a crash and restart.
* ``upsert_changelog`` - for update-mode results (window counts, latest
  values). Each micro-batch's changed rows are written under their own
  ``batch_id`` folder with overwrite, so a replayed batch replaces itself; the
  current table is the latest row per key across batches (``read_latest``).
* ``land_once`` - for tables that hold every id once, however late a copy comes.
* ``raise_totals`` - for counts that grow: each micro-batch writes the new totals it causes.
* ``foreach_batch_exactly_once`` - for jobs that need custom per-batch logic;
  the batch function receives ``batch_id`` and writes idempotently.

``until_done`` drives a query with ``availableNow``: it processes everything
present in the source, then stops. Running it again with the same checkpoint
resumes from the recorded offsets and state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

BATCH_COL = "batch_id"
PART_COL = "part"
ID_BLOCK = 1 << 24


def until_done(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start ``writer`` with an availableNow trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def append_to_table(df: DataFrame, path: str, checkpoint: str,
                    partition_by: list[str] | None = None, timeout_s: float | None = None) -> None:
    """Append a stream to a parquet table, exactly once per micro-batch."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    until_done(writer, timeout_s)


def foreach_batch_exactly_once(df: DataFrame, fn: Callable[[DataFrame, int], None],
                               checkpoint: str, output_mode: str = "append",
                               timeout_s: float | None = None) -> None:
    """Run ``fn(batch_df, batch_id)`` per micro-batch; ``fn`` must be idempotent
    per ``batch_id`` (it is called again for a batch replayed after a crash)."""
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(fn))
    until_done(writer, timeout_s)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under its own folder, replacing an earlier try."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def land(batch: DataFrame, path: str, batch_id: int, part: Column) -> None:
    """Append a micro-batch to a table kept by ``part``, replacing an earlier try."""
    (batch.withColumn(PART_COL, part.cast("long")).withColumn(BATCH_COL, F.lit(batch_id))
     .write.partitionBy(PART_COL, BATCH_COL).option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(path))


def landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``land`` writes, with its part and batch columns."""
    return spark.read.schema(T.StructType([
        *schema.fields, T.StructField(PART_COL, T.LongType()),
        T.StructField(BATCH_COL, T.LongType())])).parquet(path)


def land_once(batch: DataFrame, path: str, batch_id: int, ids: list[str]) -> DataFrame:
    """Append the rows whose ``ids`` have not landed before, and return them.

    The last of ``ids`` is a rising counter. The table is kept by blocks of it, and only the
    blocks that the batch touches are searched, so a copy is found after any pause.
    """
    spark, counter = batch.sparkSession, F.col(ids[-1])
    block = F.floor(counter / ID_BLOCK)
    fresh = batch.dropDuplicates(ids)
    if batch_id > 0:
        touched = [r[0] for r in batch.select(block.cast("long")).dropna().distinct().collect()]
        before = landed(spark, path, batch.schema).filter(
            F.col(PART_COL).isin(touched) & (F.col(BATCH_COL) < batch_id))
        fresh = fresh.join(before.select(*ids), ids, "left_anti").select(batch.columns)
    land(fresh, path, batch_id, block)
    return (landed(spark, path, batch.schema).filter(F.col(BATCH_COL) == batch_id)
            .select(batch.columns))


def raise_totals(new: DataFrame, path: str, batch_id: int, keys: list[str], total: str,
                 part: Column) -> DataFrame:
    """Add the counts that a micro-batch brings to the running totals, and return what changed.

    ``new`` has one row for each of ``keys`` that the batch counts, with the number to add in
    ``total``. Every changed row is written once with its new total. The table is kept by
    ``part``, a number that follows from the keys, and only the parts that the batch touches are
    read. ``read_totals`` gives the current table.
    """
    spark = new.sparkSession
    if batch_id > 0:
        touched = [r[0] for r in new.select(part.cast("long")).distinct().collect()]
        before = landed(spark, path, new.schema).filter(
            F.col(PART_COL).isin(touched) & (F.col(BATCH_COL) < batch_id))
        known = before.groupBy(*keys).agg(F.max_by(total, BATCH_COL).alias("_known"))
        new = new.join(known, keys, "left").withColumn(
            total, F.col(total) + F.coalesce("_known", F.lit(0))).drop("_known")
    land(new, path, batch_id, part)
    return landed(spark, path, new.schema).filter(F.col(BATCH_COL) == batch_id).drop(PART_COL, BATCH_COL)


def read_totals(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table that ``raise_totals`` keeps: the newest total of all ``keys``."""
    rest = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*rest), BATCH_COL).alias("_newest")
    return (landed(spark, path, schema).groupBy(*keys).agg(newest).select(*keys, "_newest.*")
            .select(*schema.fieldNames()))


def upsert_changelog(df: DataFrame, path: str, checkpoint: str,
                     timeout_s: float | None = None) -> None:
    """Write an update-mode stream as a changelog of per-batch row versions."""
    foreach_batch_exactly_once(df, lambda b, i: write_batch(b, path, i), checkpoint,
                               output_mode="update", timeout_s=timeout_s)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table of a changelog: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (log.withColumn("_version", F.row_number().over(w))
            .filter(F.col("_version") == 1)
            .drop("_version", BATCH_COL))
