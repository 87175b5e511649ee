"""Record decoding and count windows against DuckDB and worked examples."""

from __future__ import annotations

import datetime as dt
import struct

import pytest

from compare import assert_same_rows
from eventlens.operators.count_windows import window_sums
from eventlens.operators.ordered import global_row_index, keyed_row_index
from eventlens.plans import records as rec
from eventlens.sources.tables import RECORD_LOG

BATCH = [
    (rec.record_decode_query, rec.RECORD_DECODE_SQL),
    (rec.record_round_trip_query, rec.RECORD_ROUND_TRIP_SQL),
    (rec.global_count_sum_query, rec.GLOBAL_COUNT_SUM_SQL),
    (rec.global_count_sum_gap_query, rec.GLOBAL_COUNT_SUM_GAP_SQL),
    (rec.keyed_count_sum_query, rec.KEYED_COUNT_SUM_SQL),
    (rec.pending_window_sums_query, rec.PENDING_WINDOW_SUMS_SQL),
    (rec.record_log_replay_query, rec.RECORD_LOG_REPLAY_SQL),
    (rec.transaction_delays_query, rec.TRANSACTION_DELAYS_SQL),
    (rec.read_committed_records_query, rec.READ_COMMITTED_RECORDS_SQL),
]


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck.sql(sql))


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd.sql(sql))


def _records(spark, values, keys=None):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(0, i, (keys[i] if keys else "k").encode(), struct.pack(">i", v), "t",
             t0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_LOG)


def test_global_windows_worked_example(spark):
    raw = _records(spark, list(range(1, 26)))
    assert [r.total for r in rec.global_count_sum(raw).orderBy("window_index").collect()] \
        == [55, 155]
    assert [r.total for r in rec.global_count_sum(raw, gap=1).orderBy("window_index")
            .collect()] == [55, 165]
    assert rec.global_count_sum(_records(spark, list(range(1, 11))), gap=1).count() == 0


def test_keyed_windows_and_overflow(spark):
    values = list(range(1, 26))
    raw = _records(spark, values, keys=["a" if v % 2 else "b" for v in values])
    got = {(r.key, r.total) for r in rec.keyed_count_sum(raw).collect()}
    assert got == {("a", 100), ("b", 110)}
    big = _records(spark, [2147483647] * 10)
    assert rec.global_count_sum(big).collect()[0].total == 21474836470
    published, rejected = rec.publishable(rec.keyed_count_sum(big))
    assert published.count() == 0 and rejected.collect()[0].total == 21474836470


def test_numbering_is_dense_and_ordered_across_many_ranges(spark):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k", "id % 3 AS g")
    numbered = global_row_index(df, ["k"], num_partitions=13).orderBy("k").collect()
    assert [r.row_index for r in numbered] == list(range(5000))
    keyed = keyed_row_index(df, ["g"], ["id"], block_size=64).collect()
    for r in keyed:
        assert r.row_index == r.id // 3


def test_window_sums_period(spark):
    df = spark.range(0, 23).selectExpr("id AS i", "id + 1 AS v")
    out = {r.window_index: (r.total, r.records) for r in
           window_sums(df, [], "i", "v", 10, 1).collect()}
    assert out[0] == (55, 11) and out[1] == (165, 11) and out[2] == (23, 1)


def test_key_frequencies_within_bounds(spark, sf, duck):
    got = {r.key: r.records_estimate for r in rec.approx_key_frequencies_query(spark, sf).collect()}
    exact = dict(duck.sql("""SELECT CAST(key AS VARCHAR), count(*) FROM
                             (SELECT DISTINCT "partition", "offset", key FROM record_log)
                             GROUP BY 1""").fetchall())
    n = sum(exact.values())
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n
