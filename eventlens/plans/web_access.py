"""Web access analytics: top pages from the access log, per-user visits to
them, and hit counts per page in event-time windows, batch and stream.

The access log (``web_access``) is the historical batch input; the hit table
(``page_hits``) is the live stream. Every log row counts as an access,
repeated lines included. A hit is identified by ``hit_id``; delivered copies
share every value, so each ``hit_id`` counts once.

Scale notes: every count is a grouped count with map-side partial
aggregation, so a page holding a large share of traffic costs one partial row
per task. The top pages are at most ``k`` rows, which is what makes
broadcasting them safe; the semi-join to them runs before any aggregation and
the hit dedupe runs after it, so only top-page hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import segmented, sketches
from eventlens.operators.sessions import sessionize
from eventlens.operators.topk import count_by, top_k, top_k_per_group
from eventlens.operators.windows import windowed_counts
from eventlens.session import new_run_dir
from eventlens.sources.files import is_written, written_numbers
from eventlens.sources.tables import PAGE_HITS, WEB_ACCESS, read_table, read_table_stream
from eventlens.streaming import runner

TOP_K = 5
WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "4 seconds"
LATE_AFTER = "10 minutes"
SESSION_GAP_S = 30 * 60


# ---------------------------------------------------------------- operators

def page_counts(log: DataFrame) -> DataFrame:
    """Log rows per page value; rows with a null page form one group."""
    return count_by(log, ["page"])


def top_pages(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most visited pages, ties by page ascending with null last."""
    order = [F.col("visits").desc(), F.col("page").asc_nulls_last()]
    return top_k(page_counts(log), order, k).select("page", "visits", "rank")


def restrict_to_pages(df: DataFrame, top: DataFrame) -> DataFrame:
    """Rows of ``df`` whose page is one of ``top``'s pages (a null page never
    matches). ``top`` has at most ``k`` rows, so it is broadcast."""
    return df.join(F.broadcast(top.select("page").filter(F.col("page").isNotNull())),
                   "page", "left_semi")


def user_top_page_counts(log: DataFrame, top: DataFrame) -> DataFrame:
    """Visits per user to each top page, ordered by user (null first), then page."""
    counts = count_by(restrict_to_pages(log, top), ["user_id", "page"])
    return counts.orderBy(F.col("user_id").asc_nulls_first(), F.col("page").asc())


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``. Copies are identical in every column, so keying
    on all three columns keeps the same rows and lets a stream evict state by
    ``ts`` once a watermark is set."""
    return hits.dropDuplicates(["hit_id", "ts", "page"])


def sliding_page_counts(hits: DataFrame, top: DataFrame, size: str = WINDOW_SIZE,
                        slide: str = WINDOW_SLIDE) -> DataFrame:
    """Hits per top page and sliding window (batch or stream input)."""
    mine = distinct_hits(restrict_to_pages(hits, top))
    return windowed_counts(mine, ["page"], "ts", size, slide)


def baseline_difference(counts: DataFrame, top: DataFrame) -> DataFrame:
    """Attach each page's log count; ``comparison`` = log count - window hits."""
    base = F.broadcast(top.select("page", F.col("visits").alias("baseline")))
    return (counts.join(base, "page")
            .withColumn("comparison", F.col("baseline") - F.col("visits")))


def tumbling_page_counts(hits: DataFrame, size: str = "1 minute") -> DataFrame:
    """Hits per page per fixed window; null pages are skipped."""
    valid = distinct_hits(hits.filter(F.col("page").isNotNull()))
    return windowed_counts(valid, ["page"], "ts", size)


def hourly_top_pages(hits: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most hit pages of every UTC hour, ties by page ascending."""
    valid = distinct_hits(hits.filter(F.col("page").isNotNull()))
    hour_us = 3_600_000_000
    hour = F.timestamp_micros(F.expr(f"unix_micros(ts) div {hour_us}") * hour_us)
    per_hour = count_by(valid.withColumn("hour_start", hour),
                        ["hour_start", "page"])
    ranked = top_k_per_group(per_hour, ["hour_start"],
                             [F.col("visits").desc(), F.col("page").asc()], k)
    return ranked.select("hour_start", "rank", "page", "visits")


def late_hits(hits: DataFrame, delay_us: int = 600_000_000,
              bucket_width: int = 1 << 20) -> DataFrame:
    """Hits more than ``delay_us`` behind the largest ``ts`` of all hits that
    arrived before them (smaller ``hit_id``).

    A running maximum in arrival order looks like a single ordered pass, but
    it splits: ``hit_id`` ranges of ``bucket_width`` ids form buckets that are
    bounded by construction (ids are unique), the running maximum inside a
    bucket is a window over that bucket only, and the maximum of all earlier
    buckets comes from a prefix maximum over the small per-bucket table.
    """
    h = distinct_hits(hits).withColumn("_bucket", F.floor(F.col("hit_id") / bucket_width))
    w = Window.partitionBy("_bucket").orderBy("hit_id")
    h = h.withColumn("_inner_max",
                     F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    per_bucket = h.groupBy("_bucket").agg(F.max("ts").alias("_bucket_max"))
    before = per_bucket.withColumn(
        "_outer_max", F.max("_bucket_max").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    h = h.join(before.select("_bucket", "_outer_max"), "_bucket")
    prev_max = F.greatest("_inner_max", "_outer_max")
    lateness = F.unix_micros(prev_max) - F.unix_micros("ts")
    return (h.withColumn("lateness_us", lateness)
            .filter(F.col("lateness_us") > delay_us)
            .select("hit_id", "ts", "page", "lateness_us"))


def approx_distinct_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per page (relative sd ``rsd``)."""
    valid = log.filter(F.col("page").isNotNull() & F.col("user_id").isNotNull())
    return valid.groupBy("page").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"))


def user_sessions(log: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per user and visit session (no idle gap of ``gap_s`` or more): its
    first and last access, accesses and distinct pages.

    Rows without a user or access time cannot be placed and are left out;
    repeated lines count as accesses, a null page as an access to no page.
    Sessions are found over range segments of each user's accesses (see
    ``operators.sessions``), so a very active user is split over many tasks;
    the per-session counts are grouped aggregates with partial results.
    """
    rows = sessionize(log.select("user_id", "page", "access_time"), ["user_id"],
                      "access_time", gap_s * 1_000_000)
    return rows.groupBy("user_id", "session_start").agg(
        F.max("access_time").alias("session_end"),
        F.count(F.lit(1)).alias("accesses"),
        F.countDistinct("page").alias("distinct_pages"))


def page_transitions(log: DataFrame, within_s: int = SESSION_GAP_S,
                     num_segments: int | None = None) -> DataFrame:
    """How often users go from one page to another, and the share of all moves from the first.

    A move is an access to another page than the user's access before it, at most ``within_s``
    earlier. Accesses are ordered by time, then page, so a repeated line stands beside its copy
    and adds no move. Rows without a user, page or time are left out.
    """
    order = ["access_time", "page"]
    w = segmented.segment_window(order)
    rows = segmented.framed(
        log.select("user_id", *order).dropna(), ["user_id"], order,
        {"from_page": F.lag("page").over(w), "_before": F.lag("access_time").over(w)}, before=1,
        num_segments=num_segments)
    soon = F.unix_micros("access_time") - F.unix_micros("_before") <= within_s * 1_000_000
    moves = count_by(rows.filter((F.col("page") != F.col("from_page")) & soon)
                     .withColumnRenamed("page", "to_page"), ["from_page", "to_page"], "moves")
    return _with_share(moves, "from_page", "moves")


def _with_share(counts: DataFrame, group: str, count: str) -> DataFrame:
    """``counts`` with each row's ``share`` of its group's total."""
    total = F.sum(count).over(Window.partitionBy(group))
    return counts.withColumn("share", F.col(count) / total)


def related_pages(log: DataFrame, k: int = 10, least: int = 3, block: int = 64) -> DataFrame:
    """For every page, the ``k`` pages whose visitors overlap most with its own.

    Two pages are related when at least ``least`` users visited both; ``similarity`` is the shared
    part of all their users. Every user counts. The pages of a user are cut into blocks and each
    pair of blocks is worked out by itself, so a user who visited very many pages is spread over
    many tasks, and pairs are counted before they are shuffled.
    """
    visits = log.select("user_id", "page").dropna().distinct()
    users = count_by(visits, ["page"], "users")
    lists = (visits.withColumn("block", F.pmod(F.xxhash64("page"), F.lit(block)))
             .groupBy("user_id", "block").agg(F.array_sort(F.collect_list("page")).alias("pages")))
    other = lists.select("user_id", F.col("block").alias("other_block"), F.col("pages").alias("other_pages"))
    pairs = (lists.join(other, "user_id").filter("block <= other_block")
             .select(F.explode("pages").alias("a"), "other_pages", (F.col("block") == F.col("other_block")).alias("same"))
             .select("a", "same", F.explode("other_pages").alias("b")).filter("not same or a < b"))
    shared = count_by(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
                      ["a", "b"], "shared_users").filter(F.col("shared_users") >= least)
    sized = (shared.join(users.select(F.col("page").alias("a"), F.col("users").alias("users_a")), "a")
             .join(users.select(F.col("page").alias("b"), F.col("users").alias("users_b")), "b"))
    union = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    sized = sized.withColumn("similarity", F.col("shared_users") / union)
    both = sized.select(F.inline(F.array(*(
        F.struct(F.col(x).alias("page"), F.col(y).alias("related_page"), "shared_users", "similarity")
        for x, y in (("a", "b"), ("b", "a"))))))
    ranked = top_k_per_group(both, ["page"], [F.col("similarity").desc(), F.col("related_page").asc()], k)
    return ranked.select("page", "rank", "related_page", "shared_users", "similarity")


def traffic_sources(log: DataFrame) -> DataFrame:
    """Accesses per page and referring host, with the share of all accesses of the page.

    The host stands between ``://`` and the next ``/``, ``?``, ``#`` or end, without user name and
    port, in lower case. A blank referrer is ``(direct)``, one without a host ``(unknown)``.
    """
    place = F.regexp_extract("referrer", "(?s)^.*?://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(place, "(?s)^.*@", ""), r"(?s):[^\]]*$", ""))
    source = (F.when(F.coalesce(F.col("referrer"), F.lit("")).rlike(r"^\s*$"), F.lit("(direct)"))
              .when(host == "", F.lit("(unknown)")).otherwise(host))
    return _with_share(count_by(log.select("page", source.alias("source")), ["page", "source"]),
                       "page", "visits")


def user_retention(log: DataFrame) -> DataFrame:
    """Per day of first access, how many of its users are active again on each later day.

    One row per cohort and day up to the latest day of the log, also where nobody came back. Days
    are UTC dates; rows without a user or time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("access_time") / 86_400_000_000).cast("int"))
    rows = log.filter("user_id is not null and access_time is not null").select("user_id", day.alias("day"))
    active = rows.distinct()
    first = rows.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    number = F.datediff("day", "cohort_day").alias("day_number")
    back = active.join(first, "user_id").groupBy("cohort_day", number).agg(
        F.count(F.lit(1)).alias("active_users"))
    cohorts = back.filter("day_number = 0").select("cohort_day", F.col("active_users").alias("cohort_users"))
    last = F.lit(rows.agg(F.max("day")).first()[0]).cast("date")
    days = cohorts.select(
        "cohort_day", "cohort_users",
        F.explode(F.sequence(F.lit(0), F.datediff(last, "cohort_day"))).alias("day_number"))
    users = F.coalesce("active_users", F.lit(0))
    return days.join(back, ["cohort_day", "day_number"], "left").select(
        "cohort_day", "day_number", "cohort_users", users.cast("long").alias("active_users"),
        (users / F.col("cohort_users")).alias("retention"))


def duration_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of time on page, per page.

    ``percentile_approx`` keeps a bounded quantile summary per group (relative
    rank error 1/``accuracy``) and merges partial summaries across tasks.
    """
    valid = log.filter(F.col("page").isNotNull() & (F.col("duration") >= 0))
    q = F.percentile_approx("duration", [0.5, 0.95], accuracy)
    return (valid.groupBy("page").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("page", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def usable_lines(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log lines into usable ones and a quarantine with a reason.

    A line is unusable when ``user_id``, ``page`` or ``access_time`` is null;
    the reason names the first such column in that order.
    """
    reason = (F.when(F.col("user_id").isNull(), F.lit("null user_id"))
              .when(F.col("page").isNull(), F.lit("null page"))
              .when(F.col("access_time").isNull(), F.lit("null access_time")))
    tagged = log.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def write_csv(log: DataFrame, path: str) -> None:
    """Write the log as headed CSV. Timestamps carry microseconds and a zone
    offset; empty strings are quoted so they stay distinct from nulls."""
    (log.write.mode("overwrite").option("header", True)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema=WEB_ACCESS) -> DataFrame:
    """Read a headed access-log CSV with an explicit schema (no inference).

    An unquoted empty field is null and a quoted one an empty string: the CSV
    parser hands back ``nullValue`` for the former, so it is set to a NUL
    character that never occurs in the text, keeping the two apart.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("nullValue", "\u0000").option("emptyValue", "").option("escape", '"')
            .option("mode", "FAILFAST").csv(path))


# ------------------------------------------------------------------ queries

def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_access")


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_hits")


def page_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-log rows per page."""
    return page_counts(_log(spark, base_dir))


def top_pages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most visited pages with their rank."""
    return top_pages(_log(spark, base_dir))


def user_top_page_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, visits to each of the five most visited pages."""
    log = _log(spark, base_dir)
    return user_top_page_counts(log, top_pages(log))


def sliding_page_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per top page in 10 s windows every 4 s, over the whole hit table."""
    top = top_pages(_log(spark, base_dir))
    return sliding_page_counts(_hits(spark, base_dir), top)


def baseline_difference_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log count minus window hit count per top page and sliding window."""
    top = top_pages(_log(spark, base_dir))
    counts = sliding_page_counts(_hits(spark, base_dir), top)
    return baseline_difference(counts, top).select(
        "page", "window_start", "window_end", "comparison")


def tumbling_page_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per page per UTC minute."""
    return tumbling_page_counts(_hits(spark, base_dir))


def hourly_top_pages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most hit pages of every hour."""
    return hourly_top_pages(_hits(spark, base_dir))


def late_page_hits_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits arriving more than 10 minutes behind the latest earlier event time."""
    return late_hits(_hits(spark, base_dir))


def approx_distinct_users_per_page_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per page."""
    return approx_distinct_users(_log(spark, base_dir))


def page_session_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit sessions of every user: 30 idle minutes end a session."""
    return user_sessions(_log(spark, base_dir))


def page_transitions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages users open next, from every page."""
    return page_transitions(_log(spark, base_dir))


def related_pages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten pages most related to every page."""
    return related_pages(_log(spark, base_dir))


def traffic_sources_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accesses and their share per page and referring host."""
    return traffic_sources(_log(spark, base_dir))


def user_retention_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of each day's new users who are active on later days."""
    return user_retention(_log(spark, base_dir))


def page_duration_quantiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of time on page."""
    return duration_quantiles(_log(spark, base_dir))


def access_log_csv_round_trip_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the access log as CSV under the shared folder and read it back."""
    path = new_run_dir(spark, "access-log-csv")
    write_csv(_log(spark, base_dir), path)
    return read_csv(spark, path)


def access_log_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write usable log lines as a table and unusable ones to a quarantine."""
    run = new_run_dir(spark, "access-log-ingest")
    good, bad = usable_lines(_log(spark, base_dir))
    bad.write.mode("overwrite").parquet(f"{run}/quarantine")
    good.write.mode("overwrite").parquet(f"{run}/access_log")
    return spark.read.schema(WEB_ACCESS).parquet(f"{run}/access_log")


# ------------------------------------------------------------------ streams

WINDOW_COUNTS = T.StructType([
    T.StructField("page", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("visits", T.LongType()),
])
HOUR_COUNTS = T.StructType([
    T.StructField("page", T.IntegerType()), T.StructField("hour_start", T.TimestampType()),
    T.StructField("hits", T.LongType()),
])


def utc_day(ts: str) -> Column:
    """The number of the UTC day that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / 86_400_000_000)


def fixed_top_pages(spark: SparkSession, log: DataFrame, run_dir: str) -> DataFrame:
    """The top pages of a run: found once, and read again when the run resumes."""
    path = f"{run_dir}/top_pages"
    if not is_written(spark, path):
        top_pages(log).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_sliding_page_counts(spark: SparkSession, log: DataFrame, hits_stream: DataFrame,
                               run_dir: str, with_baseline: bool = False) -> DataFrame:
    """Sliding window counts per top page over a hit stream.

    Every micro-batch lands its new hits, however late they are, and writes the current count of
    each window that they change, with its ``baseline`` and ``comparison``, to ``changes``. Those
    rows are the feed of updates; the newest row of each window is the result.
    """
    top = fixed_top_pages(spark, log, run_dir)
    windows = ["page", "window_start", "window_end"]

    def count(batch: DataFrame, batch_id: int) -> None:
        new = runner.land_once(restrict_to_pages(batch, top), f"{run_dir}/hits", batch_id,
                               ["hit_id"])
        changed = runner.raise_totals(
            windowed_counts(new, ["page"], "ts", WINDOW_SIZE, WINDOW_SLIDE), f"{run_dir}/counts",
            batch_id, windows, "visits", utc_day("window_start"))
        runner.write_batch(baseline_difference(changed, top), f"{run_dir}/changes", batch_id)
    runner.foreach_batch_exactly_once(hits_stream, count, f"{run_dir}/checkpoint")
    counts = runner.read_totals(spark, f"{run_dir}/counts", WINDOW_COUNTS, windows)
    return baseline_difference(counts, top) if with_baseline else counts


def stream_sliding_page_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding-window hit counts per top page, computed as a stream."""
    run = new_run_dir(spark, "stream-sliding-page-counts")
    return stream_sliding_page_counts(spark, _log(spark, base_dir),
                                      read_table_stream(spark, base_dir, "page_hits"), run)


def stream_baseline_difference_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log count minus live window count per top page, computed as a stream."""
    run = new_run_dir(spark, "stream-baseline-difference")
    out = stream_sliding_page_counts(spark, _log(spark, base_dir),
                                     read_table_stream(spark, base_dir, "page_hits"), run,
                                     with_baseline=True)
    return out.select("page", "window_start", "window_end", "comparison")


def watermarked_page_counts(log: DataFrame, hits_stream: DataFrame, run_dir: str,
                            delay: str = LATE_AFTER) -> None:
    """Closed sliding windows per top page under a watermark, append mode.

    State is bounded by the watermark; hits behind it are dropped, and each
    window is written once, after the watermark passes its end. Hits without a
    page advance the watermark too: they get a page number that no log has, as
    Spark would otherwise filter them out before it reads their time.
    """
    top = top_pages(log).cache()
    top.count()
    timed = hits_stream.withColumn("page", F.coalesce("page", F.lit(-1))).withWatermark("ts", delay)
    counts = sliding_page_counts(timed, top)
    runner.append_to_table(counts, f"{run_dir}/windows", f"{run_dir}/checkpoint")
    top.unpersist()


def watermarked_page_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding hit counts per top page, closed windows only, 10-minute watermark."""
    run = new_run_dir(spark, "watermarked-page-counts")
    watermarked_page_counts(_log(spark, base_dir),
                            read_table_stream(spark, base_dir, "page_hits"), run)
    return spark.read.parquet(f"{run}/windows")


def land_hits(hits_stream: DataFrame, run_dir: str) -> None:
    """Land each hit once by ``hit_id``, however late it or a copy of it comes."""
    runner.foreach_batch_exactly_once(
        hits_stream, lambda batch, i: runner.land_once(batch, f"{run_dir}/hits", i, ["hit_id"]),
        f"{run_dir}/checkpoint")


def landed_hits(spark: SparkSession, run_dir: str) -> DataFrame:
    """The table that ``land_hits`` fills."""
    return runner.landed(spark, f"{run_dir}/hits", PAGE_HITS).select(*PAGE_HITS.fieldNames())


def page_hit_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the hit stream, drop replayed hits and land each hit once."""
    run = new_run_dir(spark, "page-hit-ingest")
    land_hits(read_table_stream(spark, base_dir, "page_hits"), run)
    return landed_hits(spark, run)


def web_access_analysis(spark: SparkSession, log: DataFrame, hits_stream: DataFrame,
                        run_dir: str) -> DataFrame:
    """The whole web access job: write the top pages and per-user visits, then
    count hits per top page in sliding windows as a stream, with each page's
    log count and the signed difference."""
    if not is_written(spark, f"{run_dir}/user_visits"):
        user_top_page_counts(log, fixed_top_pages(spark, log, run_dir)).write.mode(
            "overwrite").parquet(f"{run_dir}/user_visits")
    return stream_sliding_page_counts(spark, log, hits_stream, run_dir, with_baseline=True).select(
        "page", "window_start", "window_end", "visits", "baseline", "comparison")


def web_access_analysis_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole web access job over the log table and the hit stream."""
    run = new_run_dir(spark, "web-access-analysis")
    log = spark.read.schema(WEB_ACCESS).parquet(f"{base_dir.rstrip('/')}/web_access.parquet")
    return web_access_analysis(spark, log, read_table_stream(spark, base_dir, "page_hits"), run)


def surges(counts: DataFrame, lines: DataFrame, factor: int = 3, least: int = 10) -> DataFrame:
    """Hits per page and hour next to those expected from the page's share of the log lines.

    ``lines`` counts the log lines of each page. A surge has at least ``least`` hits and
    ``factor`` times the expected ones, compared in whole numbers.
    """
    in_log = lines.agg(F.sum("visits")).first()[0] or 0
    hours = counts.groupBy("hour_start").agg(F.sum("hits").alias("hour_hits"))
    known = (counts.join(hours, "hour_start").join(lines, "page", "left")
             .withColumn("visits", F.coalesce("visits", F.lit(0))))
    expected = F.col("hour_hits") * F.col("visits") / max(in_log, 1)
    surge = (F.col("hits") >= least) & (F.col("hits") * in_log >= factor * F.col("hour_hits") * F.col("visits"))
    return known.select("page", "hour_start", "hits", expected.alias("expected"), surge.alias("surge"))


def monitor_traffic(spark: SparkSession, log: DataFrame, hits_stream: DataFrame, run_dir: str) -> DataFrame:
    """Count hits per page and hour over a stream and compare them with the access log.

    The log is counted once for a run. Pages and hours with a surge go to ``alerts`` when it is
    first seen after the available hits; later hits can lower it again in the result, which the
    alert outlives.
    """
    lines = f"{run_dir}/lines"
    if not is_written(spark, lines):
        page_counts(log.filter(F.col("page").isNotNull())).write.mode("overwrite").parquet(lines)

    def count(batch: DataFrame, batch_id: int) -> None:
        new = runner.land_once(batch.filter(F.col("page").isNotNull()), f"{run_dir}/hits", batch_id,
                               ["hit_id"])
        hourly = windowed_counts(new, ["page"], "ts", "1 hour", name="hits").select(
            "page", F.col("window_start").alias("hour_start"), "hits")
        runner.raise_totals(hourly, f"{run_dir}/counts", batch_id, ["page", "hour_start"], "hits",
                            utc_day("hour_start"))
    runner.foreach_batch_exactly_once(hits_stream, count, f"{run_dir}/checkpoint")
    counts = runner.read_totals(spark, f"{run_dir}/counts", HOUR_COUNTS, ["page", "hour_start"])
    found = surges(counts, spark.read.parquet(lines))
    alerts = written_numbers(spark, f"{run_dir}/alerts", "alert=")
    new = found.filter("surge").drop("surge")
    if alerts:
        new = new.join(spark.read.parquet(f"{run_dir}/alerts").select("page", "hour_start"),
                       ["page", "hour_start"], "left_anti")
    new.write.mode("overwrite").parquet(f"{run_dir}/alerts/alert={len(alerts)}")
    return found


def traffic_surge_monitor_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages and hours with far more hits than the access log leads one to expect."""
    return monitor_traffic(spark, _log(spark, base_dir), read_table_stream(spark, base_dir, "page_hits"),
                           new_run_dir(spark, "traffic-surges"))


SUMMARY = "item string, count long, seen long"


def approx_hot_pages_stream(spark: SparkSession, hits_stream: DataFrame, run_dir: str,
                            threshold: float = 0.01, k: int = sketches.COUNTERS) -> DataFrame:
    """Pages with at least ``threshold`` of all hits, from a stream.

    Every micro-batch writes a Misra-Gries summary of its new hits, of at most ``k`` counters;
    the report merges the summaries.
    """
    def summarise(batch: DataFrame, batch_id: int) -> None:
        new = runner.land_once(batch.filter(F.col("page").isNotNull()), f"{run_dir}/hits",
                               batch_id, ["hit_id"])
        runner.write_batch(sketches.summary(new, "page", k), f"{run_dir}/summaries", batch_id)
    runner.foreach_batch_exactly_once(hits_stream, summarise, f"{run_dir}/checkpoint")
    merged = sketches.merge(spark.read.schema(SUMMARY).parquet(f"{run_dir}/summaries"), k)
    return sketches.report(merged, "page", T.IntegerType(), threshold, "hits_estimate", k)


def approx_hot_pages_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages with at least 1% of hits, found in one bounded-memory pass over the stream."""
    return approx_hot_pages_stream(spark, read_table_stream(spark, base_dir, "page_hits"),
                                   new_run_dir(spark, "approx-hot-pages"))


# -------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the batch queries return.

_TOP_SQL = """
    SELECT page, count(*) AS visits FROM web_access GROUP BY page
    ORDER BY visits DESC, page ASC NULLS LAST LIMIT 5"""

PAGE_COUNTS_SQL = "SELECT page, count(*) AS visits FROM web_access GROUP BY page"

TOP_PAGES_SQL = f"""
    SELECT page, visits,
           CAST(row_number() OVER (ORDER BY visits DESC, page ASC NULLS LAST) AS INTEGER) AS rank
    FROM ({_TOP_SQL})"""

USER_TOP_PAGE_COUNTS_SQL = f"""
    SELECT w.user_id, w.page, count(*) AS visits
    FROM web_access w JOIN ({_TOP_SQL}) t ON w.page = t.page
    GROUP BY w.user_id, w.page ORDER BY w.user_id NULLS FIRST, w.page"""

_SLIDING_SQL = f"""
    WITH h AS (SELECT DISTINCT hit_id, ts, page FROM page_hits
               WHERE page IN (SELECT page FROM ({_TOP_SQL}) WHERE page IS NOT NULL)),
         w AS (SELECT page, epoch_us(ts) AS t,
                      (epoch_us(ts) // 4000000) * 4000000 - k * 4000000 AS s
               FROM h, (VALUES (0), (1), (2)) AS ks(k))
    SELECT page, to_timestamp(s / 1000000) AS window_start,
           to_timestamp((s + 10000000) / 1000000) AS window_end, count(*) AS visits
    FROM w WHERE t >= s AND t < s + 10000000 GROUP BY page, s"""

SLIDING_PAGE_COUNTS_SQL = _SLIDING_SQL

BASELINE_DIFFERENCE_SQL = f"""
    SELECT c.page, c.window_start, c.window_end, t.visits - c.visits AS comparison
    FROM ({_SLIDING_SQL}) c JOIN ({_TOP_SQL}) t ON c.page = t.page"""

WEB_ACCESS_ANALYSIS_SQL = f"""
    SELECT c.page, c.window_start, c.window_end, c.visits, t.visits AS baseline,
           t.visits - c.visits AS comparison
    FROM ({_SLIDING_SQL}) c JOIN ({_TOP_SQL}) t ON c.page = t.page"""

TRAFFIC_SURGE_MONITOR_SQL = """
    WITH l AS (SELECT page, count(*) AS n FROM web_access WHERE page IS NOT NULL GROUP BY 1),
         h AS (SELECT page, date_trunc('hour', ts) AS hour_start, count(*) AS hits
               FROM (SELECT DISTINCT hit_id, ts, page FROM page_hits WHERE page IS NOT NULL) GROUP BY 1, 2),
         e AS (SELECT h.*, sum(hits) OVER (PARTITION BY hour_start) * COALESCE(n, 0) AS weighed,
                      (SELECT sum(n) FROM l) AS total
               FROM h LEFT JOIN l ON h.page = l.page)
    SELECT page, hour_start, hits, weighed / total AS expected,
           hits >= 10 AND hits * total >= 3 * weighed AS surge FROM e"""

TUMBLING_PAGE_COUNTS_SQL = """
    SELECT page, date_trunc('minute', ts) AS window_start,
           date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS visits
    FROM (SELECT DISTINCT hit_id, ts, page FROM page_hits WHERE page IS NOT NULL)
    GROUP BY 1, 2, 3"""

HOURLY_TOP_PAGES_SQL = """
    SELECT hour_start, rank, page, visits FROM (
        SELECT hour_start, page, visits,
               CAST(row_number() OVER (PARTITION BY hour_start
                                       ORDER BY visits DESC, page) AS INTEGER) AS rank
        FROM (SELECT date_trunc('hour', ts) AS hour_start, page, count(*) AS visits
              FROM (SELECT DISTINCT hit_id, ts, page FROM page_hits WHERE page IS NOT NULL)
              GROUP BY 1, 2))
    WHERE rank <= 5"""

LATE_PAGE_HITS_SQL = """
    SELECT hit_id, ts, page, lateness_us FROM (
        SELECT hit_id, ts, page,
               epoch_us(max(ts) OVER (ORDER BY hit_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               - epoch_us(ts) AS lateness_us
        FROM (SELECT DISTINCT hit_id, ts, page FROM page_hits))
    WHERE lateness_us > 600000000"""

PAGE_SESSION_COUNTS_SQL = """
    WITH a AS (
        SELECT user_id, page, access_time,
               access_time - lag(access_time) OVER (PARTITION BY user_id
                                                    ORDER BY access_time) AS idle
        FROM web_access WHERE user_id IS NOT NULL AND access_time IS NOT NULL),
    s AS (
        SELECT *, sum(CASE WHEN idle IS NULL OR idle >= INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY access_time) AS session_no
        FROM a)
    SELECT user_id, min(access_time) AS session_start, max(access_time) AS session_end,
           count(*) AS accesses, count(DISTINCT page) AS distinct_pages
    FROM s GROUP BY user_id, session_no"""

PAGE_TRANSITIONS_SQL = """
    WITH a AS (SELECT page, access_time, lag(page) OVER w AS from_page,
                      lag(access_time) OVER w AS before
               FROM web_access
               WHERE user_id IS NOT NULL AND page IS NOT NULL AND access_time IS NOT NULL
               WINDOW w AS (PARTITION BY user_id ORDER BY access_time, page)),
         m AS (SELECT from_page, page AS to_page, count(*) AS moves FROM a
               WHERE page <> from_page AND access_time - before <= INTERVAL 30 MINUTE GROUP BY 1, 2)
    SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share FROM m"""

RELATED_PAGES_SQL = """
    WITH v AS (SELECT DISTINCT user_id, page FROM web_access WHERE user_id IS NOT NULL AND page IS NOT NULL),
         u AS (SELECT page, count(*) AS n FROM v GROUP BY 1),
         s AS (SELECT a.page, b.page AS related_page, count(*) AS shared_users
               FROM v a JOIN v b ON a.user_id = b.user_id AND a.page <> b.page GROUP BY 1, 2 HAVING count(*) >= 3),
         r AS (SELECT s.*, shared_users / (x.n + y.n - shared_users) AS similarity
               FROM s JOIN u x ON x.page = s.page JOIN u y ON y.page = s.related_page)
    SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER)
           AS rank, related_page, shared_users, similarity FROM r QUALIFY rank <= 10"""

TRAFFIC_SOURCES_SQL = r"""
    WITH h AS (SELECT page, referrer, lower(regexp_replace(regexp_replace(
                   regexp_extract(referrer, '^.*?://([^/?#]*)', 1, 's'), '^.*@', '', 's'), ':.*$', '', 's')) AS host
               FROM web_access),
         c AS (SELECT page, CASE WHEN referrer IS NULL OR regexp_full_match(referrer, '\s*') THEN '(direct)'
                                 WHEN host = '' THEN '(unknown)' ELSE host END AS source, count(*) AS visits
               FROM h GROUP BY 1, 2)
    SELECT *, visits / sum(visits) OVER (PARTITION BY page) AS share FROM c"""

USER_RETENTION_SQL = """
    WITH a AS (SELECT DISTINCT user_id, CAST(access_time AS DATE) AS day FROM web_access
               WHERE user_id IS NOT NULL AND access_time IS NOT NULL),
         f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1),
         c AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY 1),
         d AS (SELECT c.*, CAST(n AS INTEGER) AS day_number
               FROM c, range((SELECT max(day) - min(day) FROM a) + 1) r(n)
               WHERE cohort_day + CAST(n AS INTEGER) <= (SELECT max(day) FROM a)),
         b AS (SELECT cohort_day, day - cohort_day AS day_number, count(*) AS n
               FROM a JOIN f USING (user_id) GROUP BY 1, 2)
    SELECT d.cohort_day, d.day_number, cohort_users, COALESCE(n, 0) AS active_users,
           COALESCE(n, 0) / cohort_users AS retention
    FROM d LEFT JOIN b ON d.cohort_day = b.cohort_day AND d.day_number = b.day_number"""

ACCESS_LOG_CSV_ROUND_TRIP_SQL = "SELECT * FROM web_access"

ACCESS_LOG_INGEST_SQL = """
    SELECT * FROM web_access
    WHERE user_id IS NOT NULL AND page IS NOT NULL AND access_time IS NOT NULL"""

PAGE_HIT_INGEST_SQL = "SELECT DISTINCT hit_id, ts, page FROM page_hits"
