"""Sensor coherence: moving averages of sensor readings checked against a
reference feed under a changing threshold.

Inputs are landed messages (``sensor_messages``: topic, JSON or bare-number
payload) and the polled reference feed (``weather_obs``: JSON payload with
``tempk``). Per site:

* a reading is a message of topic ``sensors/temperature`` whose payload has
  ``fields.temperature`` as a JSON number; anything else takes no place;
* ``avg`` is the mean of a reading and up to 9 readings before it, by
  ``(ts, msg_id)``;
* a threshold message (topic ``sensors/k``) sets the threshold, a payload that
  is not a number setting it to null (which disables alarms);
* each reference observation takes the latest ``avg`` and threshold at or
  before its ``ts`` (messages at an equal ``ts`` first) and alarms when both
  are set and ``abs(avg - tempk) > threshold``.

Everything is a built-in expression or window; the as-of lookup is a union
scanned in time order, not a join. Moving averages and the as-of scan run
over segments of ``(site, time)`` (see ``operators.segmented``), so a
site holding a large share of the messages is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.codecs import decimal_number, json_number
from eventlens.operators import segmented
from eventlens.operators.ordered import asof_latest, latest_by_key
from eventlens.operators.runs import label_runs
from eventlens.session import new_run_dir
from eventlens.sources.tables import read_table, read_table_stream
from eventlens.streaming import ordered, runner

READINGS_TOPIC = "sensors/temperature"
THRESHOLD_TOPIC = "sensors/k"
ALARM_TOPIC = "sensors/alarm"
ALARM_TEXT = "temperature not coherent"
QUEUE = 10
TICK_SECONDS = 60
# Sensors report at a bounded rate, so a site's rows are cut at fixed times.
SEGMENT_US = 6 * 3600 * 1_000_000


# ---------------------------------------------------------------- operators

def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``; copies are identical."""
    return messages.dropDuplicates(["msg_id"])


def route_messages(messages: DataFrame) -> DataFrame:
    """Tag each message ``readings``, ``thresholds`` or ``other`` by exact topic."""
    route = (F.when(F.col("topic") == READINGS_TOPIC, F.lit("readings"))
             .when(F.col("topic") == THRESHOLD_TOPIC, F.lit("thresholds"))
             .otherwise(F.lit("other")))
    return distinct_messages(messages).withColumn("route", route)


def readings(messages: DataFrame) -> DataFrame:
    """Valid temperature readings: exact topic and a numeric
    ``fields.temperature`` (0 counts; strings, nulls and bad JSON do not)."""
    t = json_number("payload", "$.fields.temperature")
    return (messages.filter(F.col("topic") == READINGS_TOPIC)
            .select("msg_id", "site", "ts", t.alias("temperature"))
            .filter(F.col("temperature").isNotNull())
            .dropDuplicates(["msg_id"]))


def thresholds(messages: DataFrame) -> DataFrame:
    """Every threshold update; an unusable payload is a null threshold."""
    return (messages.filter(F.col("topic") == THRESHOLD_TOPIC)
            .select("msg_id", "site", "ts", decimal_number("payload").alias("threshold"))
            .dropDuplicates(["msg_id"]))


def reference_observations(obs: DataFrame) -> DataFrame:
    """Reference temperatures: ``tempk`` a JSON number or numeric JSON string."""
    k = json_number("payload", "$.tempk", allow_numeric_string=True)
    return (obs.select("obs_id", "site", "ts", k.alias("tempk"))
            .filter(F.col("tempk").isNotNull())
            .dropDuplicates(["obs_id"]))


def moving_average(readings_df: DataFrame, size: int = QUEUE) -> DataFrame:
    """Mean of each reading and up to ``size - 1`` readings before it, per site.

    The row frame runs over segments of ``(site, time)`` with a halo of
    the ``size - 1`` readings before each segment, so a site holding a large
    share of the readings is averaged by many tasks.
    """
    order = ["ts", "msg_id"]
    w = segmented.segment_window(order).rowsBetween(1 - size, 0)
    return segmented.framed(readings_df, ["site"], order,
                            {"avg_temperature": F.avg("temperature").over(w)},
                            before=size - 1, width=SEGMENT_US)


def latest_threshold(thresholds_df: DataFrame) -> DataFrame:
    """Per site, the latest threshold message by ``(ts, msg_id)``."""
    return latest_by_key(thresholds_df, ["site"], ["ts", "msg_id"], ["threshold"]).select(
        "site", "msg_id", "ts", "threshold")


def asof_context(observations: DataFrame, averages: DataFrame,
                 thresholds_df: DataFrame) -> DataFrame:
    """Each observation with the site's latest average and threshold."""
    ctx = asof_latest(
        observations,
        {"avg": averages.select("site", "ts", "msg_id", "avg_temperature"),
         "thr": thresholds_df.select("site", "ts", "msg_id", "threshold")},
        keys=["site"], ts="ts", tie="msg_id", left_tie="obs_id", width=SEGMENT_US)
    return ctx.select("obs_id", "site", "ts", "tempk",
                      F.col("avg.avg_temperature").alias("avg_temperature"),
                      F.col("thr.threshold").alias("threshold"))


def is_checked() -> F.Column:
    return F.col("avg_temperature").isNotNull() & F.col("threshold").isNotNull()


def deviation() -> F.Column:
    return F.abs(F.col("avg_temperature") - F.col("tempk"))


def is_alarm() -> F.Column:
    return is_checked() & (deviation() > F.col("threshold"))


def coherence_alarms(context: DataFrame) -> DataFrame:
    """Observations differing from the average by strictly more than the threshold."""
    return context.filter(is_alarm())


def alarm_messages(alarms: DataFrame) -> DataFrame:
    """Alarms as publishable messages with a fixed topic and text."""
    return alarms.select(F.lit(ALARM_TOPIC).alias("topic"), F.col("obs_id").alias("msg_id"),
                         "site", F.lit(ALARM_TEXT).alias("payload"))


def alarm_incidents(context: DataFrame, width: int = SEGMENT_US) -> DataFrame:
    """Unbroken runs of alarming observations of a site, with their start, end, number of alarms
    and largest deviation. Any observation without an alarm ends an incident."""
    order = ["ts", "obs_id"]
    flagged = context.withColumn("alarm", F.coalesce(is_alarm(), F.lit(False)))
    before = F.lag("alarm").over(segmented.segment_window(order))
    runs = label_runs(flagged, ["site"], order, F.col("alarm") & ~F.coalesce(before, F.lit(False)),
                      "first", width=width)
    return (runs.filter("alarm").groupBy("site", "first")
            .agg(F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("alarms"),
                 F.max(deviation()).alias("max_deviation"))
            .select("site", F.col("first.obs_id").alias("first_obs_id"), F.col("first.ts").alias("started_at"),
                    "ended_at", "alarms", "max_deviation"))


def threshold_advice(context: DataFrame, tolerated: float = 0.05,
                     num_segments: int | None = None) -> DataFrame:
    """Per site, the smallest threshold that at most a ``tolerated`` share of its observations
    exceed. The thresholds that the site has used play no part.

    Deviations are sorted into range segments. From their sizes follows which segment of a site
    holds the wanted one, and only those segments are ranked.
    """
    rows = context.filter(F.col("avg_temperature").isNotNull()).select("site", deviation().alias("threshold"))
    seg = segmented.segment(rows, ["site"], ["threshold"], num_segments)
    piece = [segmented.GK, segmented.SEG]
    site = Window.partitionBy(segmented.GK)
    before = F.sum("n").over(site.orderBy(segmented.SEG).rowsBetween(Window.unboundedPreceding, -1))
    allowed = F.floor(F.col("observations") * F.lit(tolerated).cast("decimal(9,8)"))
    wanted = (seg.groupBy(*piece).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("observations", F.sum("n").over(site))
              .withColumn("place", F.col("observations") - allowed - F.coalesce(before, F.lit(0)))
              .filter(F.col("place").between(1, F.col("n"))))
    place = F.row_number().over(segmented.segment_window(["threshold"]))
    return (seg.join(wanted, piece).withColumn("own_place", place).filter("own_place = place")
            .select("site", "observations", "threshold"))


def daily_alarm_counts(context: DataFrame) -> DataFrame:
    """Per site and UTC day: observations, checked ones and alarms."""
    utc_day = F.date_from_unix_date(F.expr("unix_micros(ts) div 86400000000").cast("int"))
    return (context.groupBy("site", utc_day.alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count(F.when(is_checked(), 1)).alias("checked"),
                 F.count(F.when(is_alarm(), 1)).alias("alarms")))


def sample_feed(observations: DataFrame, every_s: int = TICK_SECONDS) -> DataFrame:
    """The feed's current value at every tick, per site, as a timed poll sees it.

    An observation is current from its ``ts`` until the site's next one; it
    covers the ticks in that span, and the last one covers ticks up to the
    latest observation time of the whole feed. Each observation expands to its
    own ticks only, so the work is proportional to the output.
    """
    until = observations.agg(F.max("ts")).first()[0]
    us = every_s * 1_000_000
    w = segmented.segment_window(["ts", "obs_id"])
    ceil_tick = lambda c: F.expr(f"ceil(unix_micros({c}) / {us}D)").cast("bigint") * us
    last_tick = F.when(F.col("_next").isNotNull(), ceil_tick("_next") - us).otherwise(
        F.floor(F.unix_micros(F.lit(until)) / us).cast("bigint") * us)
    spans = (segmented.framed(observations, ["site"], ["ts", "obs_id"],
                              {"_next": F.lead("ts").over(w)}, after=1, width=SEGMENT_US)
             .withColumn("_first", ceil_tick("ts")).withColumn("_last", last_tick)
             .filter(F.col("_first") <= F.col("_last")))
    ticks = F.explode(F.sequence("_first", "_last", F.lit(us).cast("bigint"))).alias("_tick")
    return (spans.select("site", ticks, "obs_id", "tempk")
            .select("site", F.timestamp_micros("_tick").alias("tick"), "obs_id", "tempk"))


def calibration(context: DataFrame) -> DataFrame:
    """Per site, least-squares line ``tempk = intercept + slope * avg``."""
    pairs = context.filter(F.col("avg_temperature").isNotNull())
    y, x = F.col("tempk"), F.col("avg_temperature")
    return pairs.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"))


def reading_quantiles(readings_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of readings per site."""
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    return (readings_df.groupBy("site").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("site", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def context_from_tables(messages: DataFrame, obs: DataFrame) -> DataFrame:
    """Observations with their as-of average and threshold, from raw tables."""
    return asof_context(reference_observations(obs), moving_average(readings(messages)),
                        thresholds(messages))


# ------------------------------------------------------------------ queries

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_messages")


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_obs")


def message_topic_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route messages by topic, one table per route."""
    run = new_run_dir(spark, "message-topic-split")
    routed = route_messages(_messages(spark, base_dir))
    routed.write.mode("overwrite").partitionBy("route").parquet(run)
    return spark.read.parquet(run).select("msg_id", "site", "topic", "payload", "ts", "route")


def sensor_readings_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid temperature readings."""
    return readings(_messages(spark, base_dir))


def threshold_changes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every threshold update, unusable ones as null."""
    return thresholds(_messages(spark, base_dir))


def latest_threshold_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold in force per site."""
    return latest_threshold(thresholds(_messages(spark, base_dir)))


def reference_observations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference temperatures in Kelvin."""
    return reference_observations(_obs(spark, base_dir))


def sampled_reference_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reference temperature at every 60-second tick, per site."""
    return sample_feed(reference_observations(_obs(spark, base_dir)))


def moving_average_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site moving average of the last ten readings."""
    return moving_average(readings(_messages(spark, base_dir)))


def asof_context_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation with the site's average and threshold in force."""
    return context_from_tables(_messages(spark, base_dir), _obs(spark, base_dir))


def coherence_alarms_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations that disagree with the sensor average beyond the threshold."""
    return coherence_alarms(context_from_tables(_messages(spark, base_dir),
                                                _obs(spark, base_dir)))


def alarm_incidents_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting disturbances per site, each reported once."""
    return alarm_incidents(context_from_tables(_messages(spark, base_dir), _obs(spark, base_dir)))


def threshold_advice_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest threshold per site that keeps alarms to 5% of its observations."""
    context = asof_latest(
        reference_observations(_obs(spark, base_dir)),
        {"avg": moving_average(readings(_messages(spark, base_dir))).select(
            "site", "ts", "msg_id", "avg_temperature")},
        keys=["site"], ts="ts", tie="msg_id", left_tie="obs_id", width=SEGMENT_US)
    return threshold_advice(context.select("site", "tempk", "avg.avg_temperature"))


def site_alarm_daily_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, checks and alarms per site and day."""
    return daily_alarm_counts(context_from_tables(_messages(spark, base_dir),
                                                  _obs(spark, base_dir)))


def sensor_reference_calibration_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site linear calibration of sensor averages against the reference."""
    return calibration(context_from_tables(_messages(spark, base_dir), _obs(spark, base_dir)))


def approx_reading_quantiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate reading percentiles per site."""
    return reading_quantiles(readings(_messages(spark, base_dir)))


# -------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the batch queries return.

_READINGS_SQL = """
    SELECT DISTINCT msg_id, site, ts, CAST(json_extract(payload, '$.fields.temperature') AS DOUBLE)
           AS temperature
    FROM sensor_messages
    WHERE topic = 'sensors/temperature' AND json_valid(payload)
      AND json_type(payload, '$.fields.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"""

_THRESHOLDS_SQL = r"""
    SELECT DISTINCT msg_id, site, ts,
           CASE WHEN regexp_matches(trim(payload),
                     '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(payload) AS DOUBLE) END AS threshold
    FROM sensor_messages WHERE topic = 'sensors/k'"""

_OBS_SQL = r"""
    SELECT DISTINCT obs_id, site, ts,
           CASE WHEN json_type(payload, '$.tempk') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(payload, '$.tempk') AS DOUBLE)
                WHEN json_type(payload, '$.tempk') = 'VARCHAR'
                 AND regexp_matches(trim(json_extract_string(payload, '$.tempk')),
                     '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(json_extract_string(payload, '$.tempk')) AS DOUBLE) END
           AS tempk
    FROM weather_obs WHERE json_valid(payload)"""

_AVG_SQL = f"""
    SELECT *, avg(temperature) OVER (PARTITION BY site ORDER BY ts, msg_id
                                     ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
    FROM ({_READINGS_SQL})"""

_CONTEXT_SQL = f"""
    SELECT o.obs_id, o.site, o.ts, o.tempk, a.avg_temperature, t.threshold
    FROM (SELECT * FROM ({_OBS_SQL}) WHERE tempk IS NOT NULL) o
    ASOF LEFT JOIN ({_AVG_SQL}) a ON o.site = a.site AND o.ts >= a.ts
    ASOF LEFT JOIN ({_THRESHOLDS_SQL}) t ON o.site = t.site AND o.ts >= t.ts"""

MESSAGE_TOPIC_SPLIT_SQL = """
    SELECT DISTINCT msg_id, site, topic, payload, ts,
           CASE WHEN topic = 'sensors/temperature' THEN 'readings'
                WHEN topic = 'sensors/k' THEN 'thresholds' ELSE 'other' END AS route
    FROM sensor_messages"""

SENSOR_READINGS_SQL = _READINGS_SQL
THRESHOLD_CHANGES_SQL = _THRESHOLDS_SQL
REFERENCE_OBSERVATIONS_SQL = f"SELECT * FROM ({_OBS_SQL}) WHERE tempk IS NOT NULL"
MOVING_AVERAGE_SQL = _AVG_SQL

LATEST_THRESHOLD_SQL = f"""
    SELECT site, arg_max(msg_id, (ts, msg_id)) AS msg_id, max(ts) AS ts,
           arg_max_null(threshold, (ts, msg_id)) AS threshold
    FROM ({_THRESHOLDS_SQL}) GROUP BY site"""

ASOF_CONTEXT_SQL = _CONTEXT_SQL

COHERENCE_ALARMS_SQL = f"""
    SELECT * FROM ({_CONTEXT_SQL})
    WHERE avg_temperature IS NOT NULL AND threshold IS NOT NULL
      AND abs(avg_temperature - tempk) > threshold"""

ALARM_INCIDENTS_SQL = f"""
    WITH c AS (SELECT *, COALESCE(abs(avg_temperature - tempk) > threshold, FALSE) AS alarm
               FROM ({_CONTEXT_SQL})),
         r AS (SELECT *, sum(CASE WHEN alarm THEN 0 ELSE 1 END)
                         OVER (PARTITION BY site ORDER BY ts, obs_id) AS quiet FROM c)
    SELECT site, arg_min(obs_id, (ts, obs_id)) AS first_obs_id, min(ts) AS started_at,
           max(ts) AS ended_at, count(*) AS alarms, max(abs(avg_temperature - tempk)) AS max_deviation
    FROM r WHERE alarm GROUP BY site, quiet"""

THRESHOLD_ADVICE_SQL = f"""
    WITH d AS (SELECT site, abs(avg_temperature - tempk) AS d FROM ({_CONTEXT_SQL})
               WHERE avg_temperature IS NOT NULL),
         r AS (SELECT site, d, row_number() OVER (PARTITION BY site ORDER BY d DESC) AS place,
                      count(*) OVER (PARTITION BY site) AS n FROM d)
    SELECT site, n AS observations, d AS threshold FROM r WHERE place = n * 5 // 100 + 1"""

PUBLISHED_ALARMS_SQL = f"""
    SELECT 'sensors/alarm' AS topic, obs_id AS msg_id, site,
           'temperature not coherent' AS payload FROM ({COHERENCE_ALARMS_SQL})"""

SENSOR_COHERENCE_MONITOR_SQL = f"""
    SELECT site, obs_id, ts, tempk, avg_temperature, threshold FROM ({COHERENCE_ALARMS_SQL})"""

SITE_ALARM_DAILY_COUNTS_SQL = f"""
    SELECT site, CAST(ts AS DATE) AS day, count(*) AS observations,
           count(*) FILTER (WHERE avg_temperature IS NOT NULL AND threshold IS NOT NULL)
               AS checked,
           count(*) FILTER (WHERE avg_temperature IS NOT NULL AND threshold IS NOT NULL
                            AND abs(avg_temperature - tempk) > threshold) AS alarms
    FROM ({_CONTEXT_SQL}) GROUP BY 1, 2"""

SENSOR_REFERENCE_CALIBRATION_SQL = f"""
    SELECT site, count(*) AS n, regr_slope(tempk, avg_temperature) AS slope,
           regr_intercept(tempk, avg_temperature) AS intercept,
           regr_r2(tempk, avg_temperature) AS r2
    FROM ({_CONTEXT_SQL}) WHERE avg_temperature IS NOT NULL GROUP BY site"""

SAMPLED_REFERENCE_SQL = f"""
    WITH o AS (SELECT * FROM ({_OBS_SQL}) WHERE tempk IS NOT NULL),
         bounds AS (SELECT site, min(ts) AS first_ts FROM o GROUP BY site),
         ticks AS (SELECT b.site, to_timestamp(t * 60) AS tick
                   FROM bounds b, (SELECT max(ts) AS until FROM o) u,
                        range(CAST(ceil(epoch_us(b.first_ts) / 60000000.0) AS BIGINT),
                              CAST(floor(epoch_us(u.until) / 60000000.0) AS BIGINT) + 1) r(t))
    SELECT ticks.site, ticks.tick, o.obs_id, o.tempk
    FROM ticks ASOF JOIN o ON ticks.site = o.site AND ticks.tick >= o.ts"""

STREAM_MOVING_AVERAGE_SQL = MOVING_AVERAGE_SQL
STREAM_COHERENCE_ALARMS_SQL = COHERENCE_ALARMS_SQL
STREAM_LATEST_THRESHOLD_SQL = LATEST_THRESHOLD_SQL


# ------------------------------------------------------------------ streams
# Readings, thresholds and observations flow as one stream of tagged rows
# (kind r, t or o) keyed by site, through an ordered job.

TAGGED = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("site", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])
CARRY = T.StructType([*TAGGED.fields, T.StructField("avg", T.DoubleType())])
AVERAGES = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("site", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("avg_temperature", T.DoubleType()),
])
ALARMS = T.StructType([
    T.StructField("obs_id", T.LongType()), T.StructField("site", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("tempk", T.DoubleType()),
    T.StructField("avg_temperature", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
])
PUBLISHED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("msg_id", T.LongType()),
    T.StructField("site", T.LongType()), T.StructField("payload", T.StringType()),
])


def tagged_stream(messages: DataFrame, obs: DataFrame | None = None) -> DataFrame:
    """Readings, thresholds and (optionally) observations as tagged rows."""
    parts = [
        messages.filter(F.col("topic") == READINGS_TOPIC).select(
            F.lit("r").alias("kind"), F.col("msg_id").alias("id"), "site", "ts",
            json_number("payload", "$.fields.temperature").alias("value"))
        .filter(F.col("value").isNotNull()),
        messages.filter(F.col("topic") == THRESHOLD_TOPIC).select(
            F.lit("t").alias("kind"), F.col("msg_id").alias("id"), "site", "ts",
            decimal_number("payload").alias("value")),
    ]
    if obs is not None:
        parts.append(obs.select(
            F.lit("o").alias("kind"), F.col("obs_id").alias("id"), "site", "ts",
            json_number("payload", "$.tempk", allow_numeric_string=True).alias("value"))
            .filter(F.col("value").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _averaged(released: DataFrame, carry: DataFrame, size: int) -> DataFrame:
    """Readings of the carry (with their averages) and of this release (with
    averages over the carried and released readings)."""
    old = carry.filter(F.col("kind") == "r").withColumn("_old", F.lit(True))
    new = (released.filter(F.col("kind") == "r").withColumn("avg", F.lit(None).cast("double"))
           .withColumn("_old", F.lit(False)))
    order = ["ts", "id"]
    w = segmented.segment_window(order).rowsBetween(1 - size, 0)
    avg = F.when(F.col("_old"), F.col("avg")).otherwise(F.avg("value").over(w))
    return segmented.framed(old.unionByName(new), ["site"], order, {"avg": avg},
                            before=size - 1, width=SEGMENT_US)


def _last_readings(averaged: DataFrame, size: int) -> DataFrame:
    w = Window.partitionBy("site").orderBy(F.col("ts").desc(), F.col("id").desc())
    return (averaged.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") < size)
            .select(*CARRY.fieldNames()))


def moving_average_job(size: int = QUEUE, delay_us: int = 6 * 3600 * 1_000_000) \
        -> ordered.OrderedJob:
    """Per-site moving average over a stream; the carry is each site's last
    ``size - 1`` readings with their averages."""
    def step(released, carry, bound, keep):
        avg = keep(_averaged(released, carry, size))
        out = avg.filter(~F.col("_old")).select(
            F.col("id").alias("msg_id"), "site", "ts", F.col("value").alias("temperature"),
            F.col("avg").alias("avg_temperature"))
        return {"averages": out}, _last_readings(avg, size)
    return ordered.OrderedJob(TAGGED, CARRY, {"averages": AVERAGES}, step, ["kind", "id"],
                              delay_us)


def coherence_job(size: int = QUEUE, delay_us: int = 6 * 3600 * 1_000_000) \
        -> ordered.OrderedJob:
    """Coherence alarms over streams of readings, thresholds and observations.

    The carry per site is its last ``size - 1`` readings (with averages) and
    its latest threshold row, whose value may be null.
    """
    def step(released, carry, bound, keep):
        avg = keep(_averaged(released, carry, size))
        thr = carry.filter(F.col("kind") == "t").select(*TAGGED.fieldNames()).unionByName(
            released.filter(F.col("kind") == "t"))
        obs = released.filter(F.col("kind") == "o").select(
            F.col("id").alias("obs_id"), "site", "ts", F.col("value").alias("tempk"))
        ctx = asof_context(
            obs,
            avg.select("site", "ts", F.col("id").alias("msg_id"),
                       F.col("avg").alias("avg_temperature")),
            thr.select("site", "ts", F.col("id").alias("msg_id"),
                       F.col("value").alias("threshold")))
        alarms = keep(coherence_alarms(ctx))
        latest_thr = (latest_by_key(thr, ["site"], ["ts", "id"], ["kind", "value"])
                      .withColumn("avg", F.lit(None).cast("double")).select(*CARRY.fieldNames()))
        carry_out = _last_readings(avg, size).unionByName(latest_thr)
        return {"alarms": alarms, "published": alarm_messages(alarms)}, carry_out
    return ordered.OrderedJob(TAGGED, CARRY, {"alarms": ALARMS, "published": PUBLISHED},
                              step, ["kind", "id"], delay_us, ("kind != 'o'", "kind = 'o'"))


def _sensor_streams(spark: SparkSession, base_dir: str, with_obs: bool,
                    max_files: int | None = None) -> DataFrame:
    messages = read_table_stream(spark, base_dir, "sensor_messages", max_files)
    obs = read_table_stream(spark, base_dir, "weather_obs", max_files) if with_obs else None
    return tagged_stream(messages, obs)


def stream_moving_average(spark: SparkSession, base_dir: str, run_dir: str,
                          max_files: int | None = None) -> DataFrame:
    job = moving_average_job()
    stream = _sensor_streams(spark, base_dir, False, max_files).filter(F.col("kind") == "r")
    ordered.replay(spark, stream, run_dir, job)
    return ordered.read_output(spark, run_dir, job, "averages")


def stream_coherence(spark: SparkSession, base_dir: str, run_dir: str, output: str = "alarms",
                     max_files: int | None = None) -> DataFrame:
    job = coherence_job()
    ordered.replay(spark, _sensor_streams(spark, base_dir, True, max_files), run_dir, job)
    return ordered.read_output(spark, run_dir, job, output)


def stream_latest_threshold(spark: SparkSession, messages_stream: DataFrame,
                            run_dir: str) -> DataFrame:
    """Per-site threshold in force, upserted from a message stream.

    A grouped ``max_by`` over ``(ts, msg_id)`` in update mode: a message that
    arrives after a later-stamped one does not win, copies change nothing,
    and the state is one row per site.
    """
    t = messages_stream.filter(F.col("topic") == THRESHOLD_TOPIC).select(
        "msg_id", "site", "ts", decimal_number("payload").alias("threshold"))
    latest = latest_by_key(t, ["site"], ["ts", "msg_id"], ["threshold"]).select(
        "site", "msg_id", "ts", "threshold")
    runner.upsert_changelog(latest, f"{run_dir}/latest", f"{run_dir}/checkpoint")
    return runner.read_latest(spark, f"{run_dir}/latest", ["site"])


def stream_moving_average_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site moving averages computed as a stream."""
    return stream_moving_average(spark, base_dir, new_run_dir(spark, "stream-moving-average"))


def stream_coherence_alarms_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coherence alarms computed as streams."""
    return stream_coherence(spark, base_dir, new_run_dir(spark, "stream-coherence"))


def sensor_coherence_monitor_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole coherence job as a stream; alarms are also published."""
    out = stream_coherence(spark, base_dir, new_run_dir(spark, "sensor-coherence-monitor"))
    return out.select("site", "obs_id", "ts", "tempk", "avg_temperature", "threshold")


def published_alarms_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms written once each to the alarm topic sink, read back."""
    return stream_coherence(spark, base_dir, new_run_dir(spark, "published-alarms"),
                            output="published")


def stream_latest_threshold_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold in force per site, kept up to date from a stream."""
    return stream_latest_threshold(spark, read_table_stream(spark, base_dir, "sensor_messages"),
                                   new_run_dir(spark, "stream-latest-threshold"))
