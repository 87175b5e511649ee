"""Segmented windows and as-of lookups against plain per-key windows.

One key holds most rows, so it spans many segments; the results must equal
the window partitioned by key alone.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from eventlens.operators import segmented
from eventlens.operators.ordered import asof_latest
from eventlens.plans import sensors as se

T0 = dt.datetime(2024, 1, 1)


def _readings(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        site = 1 if rnd.random() < 0.7 else rnd.choice([2, 3, None])
        # Equal times on purpose: msg_id breaks the tie.
        ts = T0 + dt.timedelta(seconds=rnd.randrange(n // 2))
        temp = None if rnd.random() < 0.02 else rnd.uniform(-10, 40)
        rows.append((i, site, ts, temp))
    return spark.createDataFrame(rows, "msg_id long, site long, ts timestamp, temperature double")


CUTS = [{"num_segments": 16}, {"width": 90_000_000}]


@pytest.mark.parametrize("cut", CUTS)
def test_framed_matches_plain_window(spark, cut):
    df = _readings(spark)
    order = ["ts", "msg_id"]
    for before, after in ((9, 0), (1, 1), (0, 3)):
        seg_w = segmented.segment_window(order).rowsBetween(-before, after)
        got = segmented.framed(df, ["site"], order,
                               {"s": F.sum("temperature").over(seg_w),
                                "c": F.count(F.lit(1)).over(seg_w)},
                               before=before, after=after, **cut)
        w = Window.partitionBy("site").orderBy(*order).rowsBetween(-before, after)
        want = (df.withColumn("s", F.sum("temperature").over(w))
                .withColumn("c", F.count(F.lit(1)).over(w)))
        assert_same_rows(got, want, rel=1e-9)


def test_moving_average_with_hot_site(spark):
    df = _readings(spark).filter(F.col("temperature").isNotNull())
    w = Window.partitionBy("site").orderBy("ts", "msg_id").rowsBetween(-9, 0)
    want = df.withColumn("avg_temperature", F.avg("temperature").over(w))
    assert_same_rows(se.moving_average(df), want, rel=1e-9)


@pytest.mark.parametrize("cut", CUTS)
def test_asof_latest_with_hot_key(spark, cut):
    rnd = random.Random(3)
    left = spark.createDataFrame(
        [(i, rnd.choice([1, 1, 1, 2]), T0 + dt.timedelta(seconds=rnd.randrange(2000)))
         for i in range(1500)], "obs_id long, site long, ts timestamp")
    right = spark.createDataFrame(
        [(i, rnd.choice([1, 1, 1, 2, 3]), T0 + dt.timedelta(seconds=rnd.randrange(2000)),
          None if rnd.random() < 0.1 else float(i)) for i in range(2500)],
        "msg_id long, site long, ts timestamp, v double")
    got = asof_latest(left, {"r": right}, keys=["site"], ts="ts", tie="msg_id",
                      left_tie="obs_id", **cut)
    got = got.select("obs_id", "site", "ts", F.col("r.msg_id").alias("msg_id"),
                     F.col("r.v").alias("v"))
    # Brute force: every right row at or before the observation, keep the latest.
    pairs = (left.alias("l").join(right.alias("r"),
                                  (F.col("l.site") == F.col("r.site"))
                                  & (F.col("r.ts") <= F.col("l.ts")), "left")
             .select("l.obs_id", "l.site", "l.ts",
                     F.struct(F.col("r.ts").alias("rts"), "r.msg_id", "r.v").alias("m")))
    want = (pairs.groupBy("obs_id", "site", "ts").agg(F.max_by("m", F.struct("m.rts", "m.msg_id")).alias("m"))
            .select("obs_id", "site", "ts", "m.msg_id", "m.v"))
    assert_same_rows(got, want, rel=1e-9)


@pytest.mark.parametrize("cut", [{"num_segments": 300}, {"width": 2_000_000}])
def test_halo_reaches_across_segments_smaller_than_it(spark, cut):
    # About 3 rows per segment, so a 9-row halo spans several earlier pieces.
    df = _readings(spark, n=900, seed=13)
    order = ["ts", "msg_id"]
    seg_w = segmented.segment_window(order).rowsBetween(-9, 4)
    got = segmented.framed(df, ["site"], order,
                           {"s": F.sum("temperature").over(seg_w),
                            "c": F.count(F.lit(1)).over(seg_w),
                            "p": F.lag("msg_id", 9).over(segmented.segment_window(order)),
                            "q": F.lead("msg_id", 4).over(segmented.segment_window(order))},
                           before=9, after=4, **cut)
    w = Window.partitionBy("site").orderBy(*order)
    want = (df.withColumn("s", F.sum("temperature").over(w.rowsBetween(-9, 4)))
            .withColumn("c", F.count(F.lit(1)).over(w.rowsBetween(-9, 4)))
            .withColumn("p", F.lag("msg_id", 9).over(w))
            .withColumn("q", F.lead("msg_id", 4).over(w)))
    assert_same_rows(got, want, rel=1e-9)
