"""Series smoothing against DuckDB, invariants and worked examples."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from eventlens.operators import smoothing
from eventlens.plans import series as se

BATCH = [
    (se.series_clean_query, se.SERIES_CLEAN_SQL),
    (se.smooth_once_query, se.SMOOTH_ONCE_SQL),
    (se.series_spread_query, se.SERIES_SPREAD_SQL),
    (se.series_limit_value_query, se.SERIES_LIMIT_VALUE_SQL),
]


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck.sql(sql))


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd.sql(sql))


def test_five_passes_match_nested_windows(spark, odd, duck_odd):
    points = se._points(spark, odd)
    assert_same_rows(se.smooth_passes(points, 5), duck_odd.sql(se.nested_passes_sql(5)))


def test_profile_worked_example():
    v = np.array([50.0, 25.0, 0.0, 25.0, 50.0])
    one = smoothing.passes(v, 1)
    assert np.allclose(one, [37.5, 25, 16.666667, 25, 37.5])
    two = smoothing.passes(v, 2)
    assert np.allclose(two, [31.25, 26.388889, 22.222222, 26.388889, 31.25])
    assert smoothing.weighted_mean(v) == pytest.approx(350 / 13)


def test_profile_rounds_until_flat(spark):
    # Spread 50 -> 20.8 after one pass, 9.03 after two: flat below 10 in round 2.
    pts = spark.createDataFrame([(1, p, p, float(x)) for p, x in
                                 enumerate([50.0, 25.0, 0.0, 25.0, 50.0])],
                                "series_id long, position long, idx long, value double")
    report, final = se.smooth_rounds(pts, per_round=1, tolerance=10.0, max_rounds=10)
    got = report.orderBy("round").collect()
    assert [r["round"] for r in got] == [1, 2]
    assert [r.converged for r in got] == [False, True]
    assert got[1].spread == pytest.approx(31.25 - 22.222222, rel=1e-6)
    vals = [r.value for r in final.orderBy("position").collect()]
    assert np.allclose(vals, smoothing.passes(np.array([50.0, 25.0, 0.0, 25.0, 50.0]), 2))


@pytest.mark.parametrize("n,block", [(1, 1), (3, 4), (7, 7), (20, 32)])
def test_block_passes_equal_whole_series(spark, n, block):
    rng = np.random.default_rng(n)
    # One long series next to short ones (1 and 2 points) and a mid-sized one.
    lengths = {1: 500, 2: 1, 3: 2, 4: 37}
    rows, whole = [], {}
    for sid, length in lengths.items():
        v = rng.normal(size=length)
        whole[sid] = smoothing.passes(v, n)
        rows += [(sid, 10 * i, i, float(x)) for i, x in enumerate(v)]
    pts = spark.createDataFrame(rows, "series_id long, position long, idx long, value double")
    got = smoothing.block_passes(pts, ["series_id"], "idx", "value", n, block).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.value == whole[r.series_id][r.idx]


def test_long_smoothing_keeps_weighted_sum_and_narrows(spark, sf):
    points = se._points(spark, sf)
    limits = {r.series_id: r.limit_value for r in se.limit_value(points).collect()}
    before = {r.series_id: r.spread for r in se.spread(points).collect()}
    after = se.smooth_passes(points)
    again = se.limit_value(se.clean(after))
    for r in again.collect():
        assert r.limit_value == pytest.approx(limits[r.series_id], rel=1e-9, abs=1e-9)
    for r in se.spread(after).collect():
        assert r.spread <= before[r.series_id] + 1e-9


def test_until_flat_rounds_and_job(spark, sf, scratch):
    points = se._points(spark, sf)
    report = se.smooth_until_flat(points).toPandas()
    for sid, g in report.groupby("series_id"):
        g = g.sort_values("round")
        assert list(g["round"]) == list(range(1, len(g) + 1))
        assert list(g["passes"]) == [1000 * r for r in g["round"]]
        assert len(g) <= 5 and (g["converged"].iloc[-1] or len(g) == 5)
        assert not g["converged"].iloc[:-1].any()
    final = se.series_smoothing_job(spark, spark.read.parquet(f"{sf}/temp_series.parquet"),
                                    scratch)
    assert final.count() == points.count()
    last = report.sort_values("round").groupby("series_id").tail(1).set_index("series_id")
    for r in final.groupBy("series_id").agg(F.max("rounds").alias("r"),
                                             F.min("value").alias("lo")).collect():
        assert r.r == last.loc[r.series_id, "round"]
        assert r.lo == pytest.approx(last.loc[r.series_id, "min_value"])


def test_rounds_in_blocks_equal_whole_series(spark):
    rng = np.random.default_rng(11)
    rows = []
    for sid, length in {1: 300, 2: 1, 3: 2, 4: 37, 5: 120}.items():
        rows += [(sid, 5 * i, i, float(x)) for i, x in enumerate(rng.normal(size=length) * 10)]
    pts = spark.createDataFrame(rows, "series_id long, position long, idx long, value double")
    args = dict(per_round=7, tolerance=1.5, max_rounds=4)
    # Blocks hold 28 points, the halo for all rounds, so series 1, 4 and 5 are cut.
    split = se.smooth_rounds(pts, block=16, **args)
    whole = se.smooth_rounds(pts, block=1 << 16, **args)
    for got, want in zip(split, whole):
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    rounds = {r.series_id: r.rounds for r in split[1].select("series_id", "rounds")
              .distinct().collect()}
    assert len(rounds) == 5 and max(rounds.values()) > 1
