"""Keyed record log: decoding, count-based windows and their publication.

``record_log`` holds landed records of a partitioned log: key and value as
bytes, ``(partition, offset)`` identifying a record, copies delivered again
sharing every column. A value is valid when it is exactly 4 bytes, a
big-endian two's-complement int32.

Count windows are measured in records, not time. The global form numbers all
valid records in ``(ts, partition, offset)`` order and sums every run of 10;
the keyed form numbers each key's records by ``(partition, offset)``. Sums are
64-bit, so totals of values near the int32 limit do not wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.codecs import int32_from_bytes, int32_to_bytes, utf8_bytes, utf8_text
from eventlens.operators import sketches
from eventlens.operators.count_windows import window_sums
from eventlens.operators.ordered import asof_latest, global_row_index, keyed_row_index
from eventlens.session import new_run_dir
from eventlens.sources.files import written_numbers
from eventlens.sources.tables import RECORD_LOG, read_table, read_table_stream
from eventlens.streaming import keyed_windows as keyed_windows_state
from eventlens.streaming import ordered, runner

WINDOW = 10
REPLAY_SINCE = "2024-03-05 00:00:00+00:00"
GLOBAL_KEY = "sum"


# ---------------------------------------------------------------- operators

def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; copies are identical."""
    return raw.dropDuplicates(["partition", "offset"])


def decode_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and a quarantine of records whose value is not 4 bytes.

    Returns ``(valid, quarantine)``: valid rows carry the key as UTF-8 text and
    the value as int32; quarantined rows carry partition, offset and a reason.
    """
    once = distinct_records(raw)
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.length("value") != 4, F.lit("value not 4 bytes")))
    tagged = once.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).select(
        "partition", "offset", utf8_text("key").alias("key"),
        int32_from_bytes("value").alias("value"), "topic", "ts")
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason")
    return valid, quarantine


def encode_records(typed: DataFrame) -> DataFrame:
    """Key text back to UTF-8 bytes and int32 values back to 4 bytes."""
    return typed.select("partition", "offset", utf8_bytes("key").alias("key"),
                        int32_to_bytes("value").alias("value"))


def valid_values(raw: DataFrame) -> DataFrame:
    """Records with a 4-byte value, decoded; copies are kept (numbering
    operators drop them where the data already sits together)."""
    return (raw.filter(F.length("value") == 4)
            .select("partition", "offset", "ts", utf8_text("key").alias("key"),
                    int32_from_bytes("value").alias("value")))


def global_count_sum(raw: DataFrame, size: int = WINDOW, gap: int = 0) -> DataFrame:
    """Sums of every run of ``size`` valid records across all keys.

    Records are numbered in ``(ts, partition, offset)`` order; with ``gap`` > 0
    each window also consumes ``gap`` records after the summed ones without
    adding them, and is returned only once those exist too.
    """
    vals = valid_values(raw).select("ts", "partition", "offset", "value")
    numbered = global_row_index(vals, ["ts", "partition", "offset"], dedupe=True)
    sums = window_sums(numbered, [], "row_index", "value", size, gap)
    return sums.filter(F.col("complete")).select(
        F.lit(GLOBAL_KEY).alias("key"), "window_index", "total")


def keyed_windows(raw: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per key, every window of ``size`` valid records by ``(partition, offset)``,
    full or not, with its record count and sum."""
    vals = valid_values(raw).select("key", "partition", "offset", "value")
    numbered = keyed_row_index(vals, ["key"], ["partition", "offset"], dedupe=True)
    return window_sums(numbered, ["key"], "row_index", "value", size)


def keyed_count_sum(raw: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per key, sums of every full run of ``size`` valid records."""
    return (keyed_windows(raw, size).filter(F.col("complete"))
            .select("key", "window_index", "total"))


def pending_window_sums(raw: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per key, the open window that has not reached ``size`` records yet.

    Only a key's last window can be short, so the pending windows are exactly
    the incomplete ones.
    """
    return (keyed_windows(raw, size).filter(~F.col("complete"))
            .select("key", "window_index", F.col("records").cast("int").alias("pending_count"),
                    F.col("total").alias("pending_total")))


def offsets_since(raw: DataFrame, moment: str) -> DataFrame:
    """Per partition, the lowest offset of a record stamped at or after ``moment``.

    Partitions without such a record are left out: their replay starts at their end, as does
    that of any partition that a table of starting offsets does not name.
    """
    return (raw.filter(F.col("ts") >= F.lit(moment).cast("timestamp"))
            .groupBy("partition").agg(F.min("offset").alias("start")))


def replay_from(raw: DataFrame, starts: DataFrame) -> DataFrame:
    """Every record at or past its partition's starting offset, once, with all columns.

    ``starts`` holds ``partition`` and ``start``, one row per partition of the log, and is
    small enough for every task. An empty one starts at the newest end and returns nothing.
    """
    chosen = raw.join(F.broadcast(starts), "partition").filter(F.col("offset") >= F.col("start"))
    return chosen.select(*raw.columns).dropDuplicates(["partition", "offset"])


def committed_records(log: DataFrame) -> DataFrame:
    """Data records that were written outside a transaction or in a committed one.

    A transaction ends at the next marker of its producer in the same partition. Records of
    aborted transactions are left out, and those of open ones until their marker arrives.
    """
    back = log.withColumn("_back", -F.col("offset"))
    records = back.filter("kind = 0").dropDuplicates(["partition", "offset"])
    ends = back.filter("kind != 0").select("partition", "producer_id", "_back", "offset",
                                           F.col("kind").alias("ending"))
    ended = asof_latest(records.filter("transactional"), {"marker": ends},
                        ["partition", "producer_id"], "_back", "offset", "offset")
    committed = ended.filter("marker.ending = 1").select(*log.columns)
    return committed.unionByName(records.filter("not transactional").select(*log.columns))


def transaction_delays(log: DataFrame, block: int = 1 << 17) -> DataFrame:
    """Every transaction of every partition with its outcome and the data records it holds back.

    A producer's transactional records up to its next marker in the partition form one
    transaction; without a marker it is open. Readers of committed data wait at the first record
    of an open transaction, so a transaction holds back the other data records between its first
    one and its end, or the partition's end.

    How many data records lie before an offset is the sum of earlier blocks and a rank inside one
    block, so no task scans a partition.
    """
    back = log.withColumn("_back", -F.col("offset"))
    records = back.filter("kind = 0").dropDuplicates(["partition", "offset"])
    ends = back.filter("kind != 0").select("partition", "producer_id", "_back", "offset",
                                           F.col("kind").alias("ending"))
    marked = asof_latest(records.filter("transactional").select("partition", "producer_id", "offset", "_back"),
                         {"marker": ends}, ["partition", "producer_id"], "_back", "offset", "offset")
    found = marked.groupBy("partition", "producer_id", F.col("marker.offset").alias("end_offset"),
                           F.col("marker.ending").alias("ending")).agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("records")).checkpoint()
    # Data records, firsts and ends in one order: each first and end learns how many came before.
    points = records.select("partition", "offset", F.lit(1).alias("is_record"), F.lit(None).cast("long").alias("first"))
    for at in ("first_offset", "end_offset"):
        points = points.unionByName(found.filter(F.col(at).isNotNull()).select(
            "partition", F.col(at).alias("offset"), F.lit(0).alias("is_record"), F.col("first_offset").alias("first")))
    points = points.withColumn("block", F.floor(F.col("offset") / block))
    sizes = points.groupBy("partition", "block").agg(F.sum("is_record").alias("n"))
    along = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("partition", "block", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("partition", "block").orderBy("offset", "is_record").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (points.withColumn("seen", F.sum("is_record").over(within)).filter("is_record = 0")
               .join(sizes, ["partition", "block"])
               .groupBy("partition", F.col("first").alias("first_offset"))
               .agg(F.min(F.col("earlier") + F.col("seen")).alias("before_first"),
                    F.max(F.col("earlier") + F.col("seen")).alias("before_end")))
    whole = records.groupBy("partition").agg(F.count(F.lit(1)).alias("in_partition"))
    upto = F.when(F.col("end_offset").isNull(), F.col("in_partition")).otherwise(F.col("before_end"))
    outcome = (F.when(F.col("ending") == 1, "committed").when(F.col("ending") == 2, "aborted").otherwise("open"))
    return (found.join(counted, ["partition", "first_offset"]).join(whole, "partition")
            .select("partition", "producer_id", "first_offset", "end_offset", outcome.alias("outcome"),
                    "records", (upto - F.col("before_first") - F.col("records")).alias("held_back")))


def publishable(sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split window sums into records to publish and totals that do not fit
    32 bits. Published records carry the key as UTF-8 bytes and the total as
    4 big-endian bytes."""
    fits = F.col("total").between(-(2 ** 31), 2 ** 31 - 1)
    published = sums.filter(fits).select(utf8_bytes("key").alias("key"), "window_index",
                                         int32_to_bytes("total").alias("value"))
    rejected = sums.filter(~fits).select("key", "window_index", "total")
    return published, rejected


# ------------------------------------------------------------------ queries

def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "record_log")


def record_decode_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records; records with unusable values go to a quarantine table."""
    run = new_run_dir(spark, "record-decode")
    valid, quarantine = decode_records(_raw(spark, base_dir))
    quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    return valid


def record_round_trip_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode then re-encode every valid record; bytes come back unchanged."""
    valid, _ = decode_records(_raw(spark, base_dir))
    return encode_records(valid)


def global_count_sum_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums of every run of 10 valid records in time order."""
    return global_count_sum(_raw(spark, base_dir))


def global_count_sum_gap_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of 11 valid records of which the first 10 are summed."""
    return global_count_sum(_raw(spark, base_dir), gap=1)


def keyed_count_sum_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, sums of every run of 10 valid records."""
    return keyed_count_sum(_raw(spark, base_dir))


def pending_window_sums_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the open window's record count and partial sum."""
    return pending_window_sums(_raw(spark, base_dir))


def record_log_replay_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record log since the start of ``REPLAY_SINCE``, to reprocess it."""
    raw = _raw(spark, base_dir)
    return replay_from(raw, offsets_since(raw, REPLAY_SINCE))


def read_committed_records_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the transactional log without those of aborted and open transactions."""
    return committed_records(read_table(spark, base_dir, "txn_log"))


def transaction_delays_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slow, aborted and open transactions with the records that they hold back."""
    return transaction_delays(read_table(spark, base_dir, "txn_log"))


def approx_key_frequencies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys holding at least 1% of all records, from a bounded summary."""
    once = distinct_records(_raw(spark, base_dir)).select(utf8_text("key").alias("key"))
    return sketches.heavy_hitters(once, "key", 0.01, "records_estimate")


# -------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the batch queries return.

_VALID_SQL = """
    SELECT DISTINCT "partition", "offset", ts, CAST(key AS VARCHAR) AS key,
           CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INTEGER) AS value
    FROM (SELECT *, CAST(('0x' || hex(value)) AS BIGINT) AS v FROM record_log
          WHERE octet_length(value) = 4)"""

RECORD_DECODE_SQL = """
    SELECT "partition", "offset", CAST(key AS VARCHAR) AS key,
           CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INTEGER) AS value,
           topic, ts
    FROM (SELECT DISTINCT "partition", "offset", key, topic, ts,
                 CAST(('0x' || hex(value)) AS BIGINT) AS v
          FROM record_log WHERE octet_length(value) = 4)"""

RECORD_ROUND_TRIP_SQL = """
    SELECT DISTINCT "partition", "offset", key, value FROM record_log
    WHERE octet_length(value) = 4"""

GLOBAL_COUNT_SUM_SQL = f"""
    SELECT 'sum' AS key, w AS window_index, sum(value) AS total FROM (
        SELECT value, (row_number() OVER (ORDER BY ts, "partition", "offset") - 1) // 10 AS w
        FROM ({_VALID_SQL}))
    GROUP BY w HAVING count(*) = 10"""

GLOBAL_COUNT_SUM_GAP_SQL = f"""
    SELECT 'sum' AS key, w AS window_index,
           sum(CASE WHEN i % 11 < 10 THEN value END) AS total FROM (
        SELECT value, i, i // 11 AS w FROM (
            SELECT value, row_number() OVER (ORDER BY ts, "partition", "offset") - 1 AS i
            FROM ({_VALID_SQL})))
    GROUP BY w HAVING count(*) = 11"""

_KEYED_SQL = f"""
    SELECT key, w AS window_index, count(*) AS n, sum(value) AS total FROM (
        SELECT key, value,
               (row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") - 1) // 10 AS w
        FROM ({_VALID_SQL}))
    GROUP BY key, w"""

KEYED_COUNT_SUM_SQL = f"SELECT key, window_index, total FROM ({_KEYED_SQL}) WHERE n = 10"

PENDING_WINDOW_SUMS_SQL = f"""
    SELECT key, window_index, CAST(n AS INTEGER) AS pending_count, total AS pending_total
    FROM ({_KEYED_SQL}) WHERE n < 10"""

PUBLISHED_WINDOW_SUMS_SQL = f"""
    SELECT encode(key) AS key, window_index,
           unhex(lpad(hex(CAST(total AS BIGINT) & 4294967295), 8, '0')) AS value
    FROM ({KEYED_COUNT_SUM_SQL}) WHERE total BETWEEN -2147483648 AND 2147483647"""

RECORD_LOG_REPLAY_SQL = f"""
    SELECT DISTINCT r.* FROM record_log r JOIN (
        SELECT "partition", min("offset") AS start FROM record_log
        WHERE ts >= TIMESTAMPTZ '{REPLAY_SINCE}' GROUP BY 1) s
    ON r."partition" = s."partition" AND r."offset" >= s.start"""

READ_COMMITTED_RECORDS_SQL = """
    WITH d AS (SELECT DISTINCT * FROM txn_log WHERE kind = 0),
         m AS (SELECT DISTINCT "partition", producer_id, "offset" AS ended_at, kind AS ending
               FROM txn_log WHERE kind <> 0)
    SELECT d.* FROM d ASOF LEFT JOIN m ON d."partition" = m."partition"
        AND d.producer_id = m.producer_id AND d."offset" <= m.ended_at
    WHERE NOT d.transactional OR m.ending = 1"""

TRANSACTION_DELAYS_SQL = """
    WITH d AS (SELECT DISTINCT "partition", "offset", producer_id, transactional FROM txn_log WHERE kind = 0),
         m AS (SELECT DISTINCT "partition", producer_id, "offset" AS ended_at, kind FROM txn_log WHERE kind <> 0),
         t AS (SELECT d."partition", d.producer_id, min("offset") AS first_offset, ended_at AS end_offset,
                      kind, count(*) AS records
               FROM d ASOF LEFT JOIN m ON d."partition" = m."partition"
                   AND d.producer_id = m.producer_id AND d."offset" <= m.ended_at
               WHERE transactional GROUP BY 1, 2, 4, 5)
    SELECT t."partition", t.producer_id, first_offset, end_offset,
           CASE kind WHEN 1 THEN 'committed' WHEN 2 THEN 'aborted' ELSE 'open' END AS outcome, records,
           count(d."offset") - records AS held_back
    FROM t JOIN d ON d."partition" = t."partition" AND d."offset" >= first_offset
                 AND (end_offset IS NULL OR d."offset" < end_offset)
    GROUP BY 1, 2, 3, 4, kind, records"""

RECORD_LOG_LANDING_SQL = "SELECT DISTINCT * FROM record_log"


# ------------------------------------------------------------------ streams

RECORD_ROWS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()), T.StructField("reason", T.StringType()),
])
# The rows of the open window, and one row without a value that holds the number of records seen.
COUNT_CARRY = T.StructType([
    T.StructField("row_index", T.LongType()), T.StructField("value", T.LongType()),
])
SUMS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("window_index", T.LongType()),
    T.StructField("total", T.LongType()),
])
QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
])
def record_rows(raw: DataFrame) -> DataFrame:
    """Raw records (batch or stream) as typed rows with a quarantine reason."""
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.length("value") != 4, F.lit("value not 4 bytes")))
    return raw.select("partition", "offset", "ts", utf8_text("key").alias("key"),
                      int32_from_bytes("value").alias("value"), reason.alias("reason"))


def global_count_job(size: int = WINDOW, gap: int = 0,
                     delay_us: int = 6 * 3600 * 1_000_000) -> ordered.OrderedJob:
    """Global count windows over a record stream.

    Valid records are numbered in ``(ts, partition, offset)`` order as the
    release bound passes them; the carry is the number of records seen and
    the rows of the open window, so windows spanning micro-batches are summed
    once, when they fill.
    """
    period = size + gap

    def step(released, carry, bound, keep):
        valid = released.filter(F.col("reason").isNull())
        before = carry.filter(F.col("value").isNull()).agg(F.max("row_index")).first()[0] or 0
        seen = before + valid.count()
        order = ["ts", "partition", "offset"]
        new = global_row_index(valid.select(*order, "value"), order).select(
            (F.col("row_index") + before).alias("row_index"), F.col("value").cast("long"))
        counted = carry.filter(F.col("value").isNotNull()).unionByName(new)
        sums = (window_sums(counted, [], "row_index", "value", size, gap).filter("complete")
                .select(F.lit(GLOBAL_KEY).alias("key"), "window_index", "total"))
        quarantine = released.filter(F.col("reason").isNotNull()).select(
            "partition", "offset", "reason")
        still_open = counted.filter(F.col("row_index") >= seen // period * period)
        total = carry.sparkSession.createDataFrame([(seen, None)], COUNT_CARRY)
        return {"sums": sums, "quarantine": quarantine}, still_open.unionByName(total)
    return ordered.OrderedJob(RECORD_ROWS, COUNT_CARRY,
                              {"sums": SUMS, "quarantine": QUARANTINE}, step,
                              ["partition", "offset"], delay_us)


def land_records(records_stream: DataFrame, run_dir: str) -> None:
    """Land each ``(partition, offset)`` once, however late a copy comes; invalid values are
    kept as bytes."""
    runner.foreach_batch_exactly_once(
        records_stream,
        lambda batch, i: runner.land_once(batch, f"{run_dir}/records", i, ["partition", "offset"]),
        f"{run_dir}/checkpoint")


def landed_records(spark: SparkSession, run_dir: str) -> DataFrame:
    """The table that ``land_records`` fills."""
    return runner.landed(spark, f"{run_dir}/records", RECORD_LOG).select(*RECORD_LOG.fieldNames())


def record_log_landing_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the record log, read as a stream, holding each record once."""
    run = new_run_dir(spark, "record-log-landing")
    land_records(read_table_stream(spark, base_dir, "record_log"), run)
    return landed_records(spark, run)


def stream_global_windows(spark: SparkSession, base_dir: str, run_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Replay the record log as a stream through the global count windows."""
    job = global_count_job()
    stream = record_rows(read_table_stream(spark, base_dir, "record_log", max_files))
    ordered.replay(spark, stream, run_dir, job)
    return ordered.read_output(spark, run_dir, job, "sums")


PUBLISHED = "key binary, window_index long, value binary, edition long"


def stream_keyed_windows(spark: SparkSession, base_dir: str, run_dir: str, output: str = "sums",
                         max_files: int | None = None) -> DataFrame:
    """Per-key count windows over the record log, read as a stream.

    A key can occur in several partitions, and a record of a lower one moves the windows of all
    higher ones. So no window is settled before the available log is read: the stream lands the
    records, then the windows are brought up to date (see ``streaming.keyed_windows``). New and
    changed sums are published once, totals beyond 32 bits are set aside as ``rejected``, and
    records without a usable value as ``quarantine``.

    ``output`` is the current ``sums``, ``pending`` (open windows) or ``published`` records.
    """
    land_records(read_table_stream(spark, base_dir, "record_log", max_files), run_dir)
    landed = runner.landed(spark, f"{run_dir}/records", RECORD_LOG)
    valid = landed.filter(F.length("value") == 4).select(
        "partition", "offset", utf8_text("key").alias("key"), int32_from_bytes("value").alias("value"),
        runner.PART_COL, runner.BATCH_COL)
    windows = f"{run_dir}/windows"
    keyed_windows_state.update(valid, windows, WINDOW)
    keyed_windows_state.publish(spark, windows, "published", lambda sums: publishable(sums)[0])
    keyed_windows_state.publish(spark, windows, "rejected", lambda sums: publishable(sums)[1])
    _quarantine_new(landed, f"{run_dir}/quarantine")
    if output == "pending":
        return keyed_windows_state.current(spark, windows, "pending").filter("records > 0").select(
            "key", "window_index", "records", "total")
    sums = keyed_windows_state.current(spark, windows, "sums")
    if output == "sums":
        return sums.select("key", "window_index", "total")
    # A window that changed was published again: its newest record counts, if it has one.
    newest = sums.select(utf8_bytes("key").alias("k"), F.col("window_index").alias("w"), F.col("edition").alias("e"))
    if not keyed_windows_state.editions(spark, windows):
        return spark.createDataFrame([], PUBLISHED).drop("edition")
    return (spark.read.schema(PUBLISHED).parquet(f"{windows}/published")
            .join(newest, F.col("key").eqNullSafe(F.col("k")) & (F.col("window_index") == F.col("w"))
                  & (F.col("edition") == F.col("e")), "left_semi").drop("edition"))


def _quarantine_new(landed: DataFrame, path: str) -> None:
    """Add the unusable records of micro-batches that ``path`` does not cover yet."""
    spark = landed.sparkSession
    done = written_numbers(spark, path, "upto=")
    new = landed.filter(F.col(runner.BATCH_COL) > (done[-1] if done else -1))
    last = new.agg(F.max(runner.BATCH_COL)).first()[0]
    if last is not None:
        record_rows(new).filter(F.col("reason").isNotNull()).select(
            "partition", "offset", "reason").write.mode("overwrite").parquet(f"{path}/upto={last}")


def stream_global_count_sum_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global count-window sums computed over the record stream."""
    return stream_global_windows(spark, base_dir, new_run_dir(spark, "stream-global-count"))


def global_count_window_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The global count-window job: sums published once under key ``sum``."""
    return stream_global_windows(spark, base_dir, new_run_dir(spark, "global-count-job"))


def stream_keyed_count_sum_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key count-window sums computed over the record stream."""
    return stream_keyed_windows(spark, base_dir, new_run_dir(spark, "stream-keyed-count"))


def keyed_count_window_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed count-window job: each key's sums published once."""
    return stream_keyed_windows(spark, base_dir, new_run_dir(spark, "keyed-count-job"))


def published_window_sums_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key sums published as 4-byte records; out-of-range totals rejected."""
    return stream_keyed_windows(spark, base_dir, new_run_dir(spark, "published-sums"), "published")
