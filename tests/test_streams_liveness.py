"""Liveness streams: rows in any order, stop and resume, equal to batch."""

from __future__ import annotations

from compare import assert_same_rows
from pyspark.sql import functions as F

from eventlens.plans import liveness as lv
from eventlens.streaming import ordered
from streams import stage


def _resumed(spark, base, scratch, job):
    src, run = f"{scratch}/src", f"{scratch}/run"
    stage(base, "node_reports", src, 3, 0, 2)
    ordered.replay(spark, lv.heartbeat_stream(spark, src, 1), run, job)
    stage(base, "node_reports", src, 3, 2, 3)
    ordered.replay(spark, lv.heartbeat_stream(spark, src, 1), run, job)
    return lambda name: ordered.read_output(spark, run, job, name)


def test_liveness_stream_equals_batch_across_restart(spark, odd, duck_odd, scratch):
    result = _resumed(spark, odd, scratch, lv.liveness_job())
    assert_same_rows(result("listings"), duck_odd.sql(lv.LIVE_CLIENTS_SQL))
    assert_same_rows(result("evictions"), duck_odd.sql(lv.EXPIRED_CLIENTS_SQL))


def test_capped_stream_equals_batch_across_restart(spark, sf, scratch):
    result = _resumed(spark, sf, scratch, lv.capped_liveness_job())
    hb = lv._hb(spark, sf)
    labels = lv.admit_clients(hb).cache()
    assert_same_rows(result("labels"), _Rel(labels.toPandas()))
    accepted = hb.join(labels.filter(F.col("status") != "rejected"), "rx_id", "left_semi")
    until = lv._until_us(hb)
    assert_same_rows(result("listings"), _Rel(lv.live_clients(accepted, until_us=until).toPandas()))
    assert_same_rows(result("evictions"),
                     _Rel(lv.expired_clients(accepted, until_us=until).toPandas()))


def test_latest_parent_on_odd_rows(spark, odd, duck_odd, scratch):
    assert_same_rows(lv.stream_latest_parent(spark, lv.heartbeat_stream(spark, odd),
                                             f"{scratch}/b"),
                     duck_odd.sql(lv.LATEST_PARENT_SQL))


class _Rel:
    """Wraps a pandas frame so it compares like a DuckDB relation."""

    def __init__(self, pdf):
        self._pdf = pdf

    def df(self):
        return self._pdf
