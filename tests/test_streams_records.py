"""Record-log streams: split input, stop and resume, equal to batch."""

from __future__ import annotations

from compare import assert_same_rows
from eventlens.plans import records as rec
from eventlens.sources.tables import read_table_stream
from streams import stage, stage_order


def test_global_stream_equals_batch_across_restart(spark, odd, duck_odd, scratch):
    src, run = f"{scratch}/src", f"{scratch}/run"
    stage(odd, "record_log", src, 3, 0, 2)
    rec.stream_global_windows(spark, src, run, 1)
    stage(odd, "record_log", src, 3, 2, 3)
    assert_same_rows(rec.stream_global_windows(spark, src, run, 1),
                     duck_odd.sql(rec.GLOBAL_COUNT_SUM_SQL))


def test_keyed_stream_equals_batch_across_restart(spark, odd, duck_odd, scratch):
    src, run = f"{scratch}/src", f"{scratch}/run"
    stage(odd, "record_log", src, 3, 0, 2)
    rec.stream_keyed_windows(spark, src, run, max_files=1)
    stage(odd, "record_log", src, 3, 2, 3)
    assert_same_rows(rec.stream_keyed_windows(spark, src, run, max_files=1),
                     duck_odd.sql(rec.KEYED_COUNT_SUM_SQL))
    assert_same_rows(rec.stream_keyed_windows(spark, src, run, "published"),
                     duck_odd.sql(rec.PUBLISHED_WINDOW_SUMS_SQL))


def test_lower_partition_may_arrive_last(spark, scratch):
    # Records made up for this test: one key in two partitions, the lower one delivered last.
    schema = "partition int, offset long, key binary, value binary, topic string, ts timestamp, " \
             "timestamp_type int"
    src = f"{scratch}/src"
    for partition in (1, 0):
        rows = [(partition, i, b"k", (partition + 1).to_bytes(4, "big"), "t", None, 0)
                for i in range(10)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{src}/record_log.parquet")
        got = rec.stream_keyed_windows(spark, src, f"{scratch}/run").collect()
    assert {(r.window_index, r.total) for r in got} == {(0, 10), (1, 20)}


def test_keyed_stream_in_any_order(spark, odd, duck_odd, scratch):
    run = f"{scratch}/run"
    for i in (2, 0, 3, 1):  # one piece a run, so that most records arrive late
        pieces = f"{scratch}/{i}"
        stage(odd, "record_log", pieces, 4, i, i + 1)
        spark.read.parquet(f"{pieces}/record_log.parquet").coalesce(1).write.mode("append").parquet(
            f"{scratch}/log/record_log.parquet")
        rec.stream_keyed_windows(spark, f"{scratch}/log", run)
    for output, sql in (("sums", rec.KEYED_COUNT_SUM_SQL), ("published", rec.PUBLISHED_WINDOW_SUMS_SQL)):
        assert_same_rows(rec.stream_keyed_windows(spark, f"{scratch}/log", run, output), duck_odd.sql(sql))
    assert_same_rows(
        rec.stream_keyed_windows(spark, f"{scratch}/log", run, "pending"),
        duck_odd.sql(f"SELECT key, window_index, CAST(pending_count AS BIGINT) AS records, "
                     f"pending_total AS total FROM ({rec.PENDING_WINDOW_SUMS_SQL})"))


def test_only_new_and_changed_sums_are_published(spark, scratch):
    # Records made up for this test: key a grows at its end, b gets a record in front.
    def deliver(rows):
        schema = "partition int, offset long, key binary, value binary, topic string, ts timestamp, " \
                 "timestamp_type int"
        spark.createDataFrame([(p, o, k, (1).to_bytes(4, "big"), "t", None, 0) for p, o, k in rows],
                              schema).coalesce(1).write.mode("append").parquet(f"{scratch}/src/record_log.parquet")
        rec.stream_keyed_windows(spark, f"{scratch}/src", f"{scratch}/run")

    def editions():
        rows = spark.read.parquet(f"{scratch}/run/windows/sums").collect()
        found = sorted({r.edition for r in rows})
        return [sorted((r.key, r.window_index) for r in rows if r.edition == e) for e in found]
    deliver([(1, i, b"a") for i in range(25)] + [(1, 100 + i, b"b") for i in range(20)])
    assert editions() == [[("a", 0), ("a", 1), ("b", 0), ("b", 1)]]
    deliver([(1, 25 + i, b"a") for i in range(5)] + [(0, 7, b"b")])
    assert editions()[1:] == [[("a", 2)]]  # the sums of b are as before, and one record is left over
    rec.stream_keyed_windows(spark, f"{scratch}/src", f"{scratch}/run")
    assert len(editions()) == 2


def test_landing_drops_copies_of_earlier_runs(spark, odd, duck_odd, scratch):
    src, run = f"{scratch}/src", f"{scratch}/run"
    stage(odd, "record_log", src, 1)
    rec.land_records(read_table_stream(spark, src, "record_log"), run)
    stage_order(odd, "record_log", src, 2, [1, 0])
    rec.land_records(read_table_stream(spark, src, "record_log", 1), run)
    assert_same_rows(rec.landed_records(spark, run), duck_odd.sql(rec.RECORD_LOG_LANDING_SQL))
