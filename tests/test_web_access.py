"""Web access queries against DuckDB statements and worked examples."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from eventlens.plans import web_access as wa
from eventlens.sources.tables import PAGE_HITS, WEB_ACCESS

BATCH = [
    (wa.page_transitions_query, wa.PAGE_TRANSITIONS_SQL),
    (wa.related_pages_query, wa.RELATED_PAGES_SQL),
    (wa.traffic_sources_query, wa.TRAFFIC_SOURCES_SQL),
    (wa.user_retention_query, wa.USER_RETENTION_SQL),
    (wa.page_session_counts_query, wa.PAGE_SESSION_COUNTS_SQL),
    (wa.page_counts_query, wa.PAGE_COUNTS_SQL),
    (wa.top_pages_query, wa.TOP_PAGES_SQL),
    (wa.user_top_page_counts_query, wa.USER_TOP_PAGE_COUNTS_SQL),
    (wa.sliding_page_counts_query, wa.SLIDING_PAGE_COUNTS_SQL),
    (wa.baseline_difference_query, wa.BASELINE_DIFFERENCE_SQL),
    (wa.tumbling_page_counts_query, wa.TUMBLING_PAGE_COUNTS_SQL),
    (wa.hourly_top_pages_query, wa.HOURLY_TOP_PAGES_SQL),
    (wa.late_page_hits_query, wa.LATE_PAGE_HITS_SQL),
    (wa.access_log_csv_round_trip_query, wa.ACCESS_LOG_CSV_ROUND_TRIP_SQL),
    (wa.access_log_ingest_query, wa.ACCESS_LOG_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck.sql(sql))


@pytest.mark.parametrize("query,sql", BATCH[:13], ids=[q.__name__ for q, _ in BATCH[:13]])
def test_batch_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd.sql(sql))


def _log(spark, rows):
    return spark.createDataFrame(
        [(u, p, dt.datetime(2024, 1, 1), 1.0, None) for u, p in rows], WEB_ACCESS)


def test_top_pages_tie_break_worked_example(spark):
    log = _log(spark, [(1, 1), (1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (2, 2), (3, 3), (3, 3),
                       (1, 4), (2, 4), (1, 5), (2, 6)])
    top = wa.top_pages(log).collect()
    assert [(r.page, r.visits, r.rank) for r in top] == [
        (1, 4, 1), (2, 3, 2), (3, 2, 3), (4, 2, 4), (5, 1, 5)]
    per_user = wa.user_top_page_counts(log, wa.top_pages(log)).collect()
    assert [tuple(r) for r in per_user] == [
        (1, 1, 2), (1, 2, 1), (1, 4, 1), (1, 5, 1), (2, 1, 1), (2, 2, 2), (2, 4, 1),
        (3, 1, 1), (3, 3, 2)]


def test_null_page_ranks_but_never_matches(spark):
    log = _log(spark, [(1, None)] * 3 + [(1, 7)])
    top = wa.top_pages(log)
    assert [(r.page, r.visits) for r in top.collect()] == [(None, 3), (7, 1)]
    assert [tuple(r) for r in wa.user_top_page_counts(log, top).collect()] == [(1, 7, 1)]


def test_sliding_window_edges_worked_example(spark):
    log = _log(spark, [(1, 1)] * 4)
    epoch = dt.datetime(1970, 1, 1)
    hits = spark.createDataFrame(
        [(i, epoch + dt.timedelta(seconds=s), p) for i, (s, p) in
         enumerate([(0, 1), (2, 1), (3, 6), (4, 1)])], PAGE_HITS)
    out = wa.baseline_difference(wa.sliding_page_counts(hits, wa.top_pages(log)),
                                 wa.top_pages(log))
    got = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())
                  if r.window_start.tzinfo is None else 0, r.visits, r.comparison)
                 for r in out.collect())
    assert [(v, c) for _, v, c in got] == [(1, 3), (3, 1), (3, 1), (1, 3)]


def test_approximate_answers_within_bounds(spark, sf, duck):
    est = {r.page: r.users_estimate
           for r in wa.approx_distinct_users_per_page_query(spark, sf).collect()}
    exact = dict(duck.sql("""SELECT page, count(DISTINCT user_id) FROM web_access
                             WHERE page IS NOT NULL AND user_id IS NOT NULL
                             GROUP BY page""").fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[p] - exact[p]) <= 0.1 * exact[p] for p in exact)
    q = wa.page_duration_quantiles_query(spark, sf).toPandas()
    ranks = duck.sql("""SELECT page, count(*) n, list(duration ORDER BY duration) v
                        FROM web_access WHERE page IS NOT NULL AND duration >= 0
                        GROUP BY page""").df().set_index("page")
    import math
    for row in q.itertuples():
        n, values = ranks.loc[row.page, "n"], list(ranks.loc[row.page, "v"])
        assert row.n == n
        for got, p in ((row.p50, 0.5), (row.p95, 0.95)):
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_ingest_law_usable_plus_quarantined(spark, odd):
    log = spark.read.schema(WEB_ACCESS).parquet(f"{odd}/web_access.parquet")
    good, bad = wa.usable_lines(log)
    assert good.count() + bad.count() == log.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null user_id", "null page", "null access_time"}


def test_sessions_worked_example(spark):
    t0 = dt.datetime(2024, 1, 1)
    at = lambda minutes, seconds=0: t0 + dt.timedelta(minutes=minutes, seconds=seconds)
    rows = [
        (1, 10, at(0), 1.0, None), (1, 11, at(0), 1.0, None),      # tie at the start
        (1, 10, at(29, 59), 1.0, None),                             # idle under 30 min
        (1, 12, at(59, 59), 1.0, None),                             # idle exactly 30 min
        (1, 12, at(59, 59), 1.0, None),                             # repeated line
        (1, None, at(70), 1.0, None),                               # access to no page
        (2, 10, at(5), 1.0, None),
        (None, 10, at(6), 1.0, None), (3, 10, None, 1.0, None),     # cannot be placed
    ]
    got = sorted(tuple(r) for r in wa.user_sessions(
        spark.createDataFrame(rows, WEB_ACCESS)).collect())
    assert got == [(1, at(0), at(29, 59), 3, 2), (1, at(59, 59), at(70), 3, 1),
                   (2, at(5), at(5), 1, 1)]


def test_sessions_of_a_hot_user_over_many_segments(spark):
    from eventlens.operators.sessions import sessionize
    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    # User 1 holds most rows; gaps straddle the 30-minute limit.
    times, rows = {1: t0, 2: t0, 3: t0}, []
    for i in range(3000):
        u = 1 if rnd.random() < 0.8 else rnd.choice([2, 3])
        times[u] += dt.timedelta(seconds=rnd.choice([0, 60, 600, 1799, 1800, 1801, 7200]))
        rows.append((u, times[u]))
    df = spark.createDataFrame(rows, "user_id long, access_time timestamp")
    got = sessionize(df, ["user_id"], "access_time", 1800 * 10**6, num_segments=24)
    want = {}
    for u in (1, 2, 3):
        ts = sorted(t for v, t in rows if v == u)
        start = None
        for i, t in enumerate(ts):
            if i == 0 or (t - ts[i - 1]).total_seconds() >= 1800:
                start = t
            want.setdefault((u, t), set()).add(start)
    for r in got.collect():
        assert want[(r.user_id, r.access_time)] == {r.session_start}
    assert got.count() == len(rows)
