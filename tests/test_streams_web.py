"""Web access streams: split input, stop and resume, equal to batch."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows
from eventlens.plans import web_access as wa
from eventlens.sources.tables import PAGE_HITS, WEB_ACCESS, read_table, read_table_stream
from streams import stage


def test_sliding_counts_stream_equals_batch_across_restart(spark, odd, duck_odd, scratch):
    src = f"{scratch}/src"
    stage(odd, "page_hits", src, 6, 0, 3)
    log = read_table(spark, odd, "web_access")
    run = f"{scratch}/run"
    hits = lambda: read_table_stream(spark, src, "page_hits", max_files_per_trigger=1)
    wa.stream_sliding_page_counts(spark, log, hits(), run, with_baseline=True)
    stage(odd, "page_hits", src, 6, 3, 6)
    out = wa.stream_sliding_page_counts(spark, log, hits(), run, with_baseline=True)
    assert_same_rows(out.select("page", "window_start", "window_end", "comparison"),
                     duck_odd.sql(wa.BASELINE_DIFFERENCE_SQL))


def test_every_batch_writes_the_windows_it_changed(spark, scratch):
    # Hits made up for this test: the second batch adds a late hit to the first window.
    at = lambda s: dt.datetime(2024, 3, 1, 12, 0, s)
    log = spark.createDataFrame([(1, 7, at(0), 1.0, "")] * 5, WEB_ACCESS)

    def deliver(hits):
        spark.createDataFrame(hits, PAGE_HITS).coalesce(1).write.mode("append").parquet(
            f"{scratch}/page_hits.parquet")
        wa.stream_sliding_page_counts(spark, log, read_table_stream(spark, scratch, "page_hits"), f"{scratch}/run")
        rows = spark.read.parquet(f"{scratch}/run/changes").collect()
        last = max(r.batch_id for r in rows)
        return {(r.window_start.second, r.visits, r.comparison) for r in rows if r.batch_id == last}
    assert deliver([(1, at(8), 7), (2, at(8), 7), (3, at(30), 7)]) == {
        (0, 2, 3), (4, 2, 3), (8, 2, 3), (24, 1, 4), (28, 1, 4)}
    assert deliver([(4, at(1), 7), (1, at(8), 7)]) == {(56, 1, 4), (52, 1, 4), (0, 3, 2)}


def test_surge_monitor_equals_batch_across_restart(spark, odd, duck_odd, scratch):
    src, run = f"{scratch}/src", f"{scratch}/run"
    stage(odd, "page_hits", src, 4, 0, 2)
    log = read_table(spark, odd, "web_access")
    wa.monitor_traffic(spark, log, read_table_stream(spark, src, "page_hits", 1), run)
    stage(odd, "page_hits", src, 4, 2, 4)
    out = wa.monitor_traffic(spark, log, read_table_stream(spark, src, "page_hits", 1), run)
    assert_same_rows(out, duck_odd.sql(wa.TRAFFIC_SURGE_MONITOR_SQL))
    alerts = [(r.page, r.hour_start) for r in spark.read.parquet(f"{run}/alerts").collect()]
    assert len(alerts) == len(set(alerts))
    assert {(r.page, r.hour_start) for r in out.filter("surge").collect()} <= set(alerts)


def test_watermarked_counts_within_allowed_range(spark, odd, duck_odd, scratch):
    src = stage(odd, "page_hits", f"{scratch}/src", 4)
    log = read_table(spark, odd, "web_access")
    wa.watermarked_page_counts(log, read_table_stream(spark, src, "page_hits", 1),
                               f"{scratch}/run")
    got = {(r.page, r.window_start): r.visits
           for r in spark.read.parquet(f"{scratch}/run/windows").collect()}
    full = {(r[0], r[1]): r[3] for r in duck_odd.sql(wa.SLIDING_PAGE_COUNTS_SQL).fetchall()}
    final_wm = duck_odd.sql("SELECT max(ts) - INTERVAL 10 MINUTE FROM page_hits").fetchall()[0][0]
    assert got
    for (page, start), v in got.items():
        key = (page, start.replace(tzinfo=final_wm.tzinfo) if start.tzinfo is None else start)
        assert v <= full[key]


def test_hit_landing_is_exactly_once(spark, odd, duck_odd, scratch):
    src = f"{scratch}/src"
    stage(odd, "page_hits", src, 5, 0, 2)
    wa.land_hits(read_table_stream(spark, src, "page_hits", 1), f"{scratch}/run")
    stage(odd, "page_hits", src, 5, 2, 5)
    wa.land_hits(read_table_stream(spark, src, "page_hits", 1), f"{scratch}/run")
    assert_same_rows(wa.landed_hits(spark, f"{scratch}/run"),
                     duck_odd.sql(wa.PAGE_HIT_INGEST_SQL))


def test_web_access_job(spark, sf, duck, scratch):
    out = wa.web_access_analysis_query(spark, sf)
    assert_same_rows(out, duck.sql(wa.WEB_ACCESS_ANALYSIS_SQL))


def test_hot_pages_stream_within_bounds(spark, sf, duck, scratch):
    src = stage(sf, "page_hits", f"{scratch}/src", 4)
    got = {r.page: r.hits_estimate for r in wa.approx_hot_pages_stream(
        spark, read_table_stream(spark, src, "page_hits", 1), f"{scratch}/run").collect()}
    exact = dict(duck.sql("""SELECT page, count(*) FROM (SELECT DISTINCT hit_id, page
                             FROM page_hits WHERE page IS NOT NULL) GROUP BY page""").fetchall())
    n = sum(exact.values())
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
