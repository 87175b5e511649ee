"""Sensor streams: split input, stop and resume, equal to batch."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from eventlens.plans import sensors as se
from eventlens.sources.tables import read_table_stream
from eventlens.streaming import ordered
from streams import stage, stage_order


def test_moving_average_stream_equals_batch_across_restart(spark, sf, duck, scratch):
    src, run = f"{scratch}/src", f"{scratch}/run"
    job = se.moving_average_job()
    stream = lambda: se.tagged_stream(read_table_stream(spark, src, "sensor_messages", 1))
    stage(sf, "sensor_messages", src, 4, 0, 2)
    ordered.replay(spark, stream(), run, job)
    stage(sf, "sensor_messages", src, 4, 2, 4)
    ordered.run(spark, stream(), run, job)
    # Between resuming and the next flush, no reading shows twice.
    now = ordered.read_output(spark, run, job, "averages")
    assert now.count() == now.select("msg_id").distinct().count()
    ordered.flush(spark, run, job)
    assert_same_rows(ordered.read_output(spark, run, job, "averages"),
                     duck.sql(se.MOVING_AVERAGE_SQL), rel=1e-6)


def test_coherence_stream_waits_for_the_slower_input(spark, sf, duck, scratch):
    src = f"{scratch}/src"
    stage(sf, "sensor_messages", src, 3)
    stage(sf, "weather_obs", src, 1)
    out = se.stream_coherence(spark, src, f"{scratch}/run", max_files=1)
    assert_same_rows(out, duck.sql(se.COHERENCE_ALARMS_SQL), rel=1e-6)


def test_coherence_stream_takes_rows_in_any_order(spark, odd, duck_odd, scratch):
    src = f"{scratch}/src"
    stage_order(odd, "sensor_messages", src, 3, [2, 0, 1])
    stage(odd, "weather_obs", src, 3)
    out = se.stream_coherence(spark, src, f"{scratch}/run", "published", max_files=1)
    assert_same_rows(out, duck_odd.sql(se.PUBLISHED_ALARMS_SQL), rel=1e-6)


def test_failing_state_read_stops_the_job(spark, scratch, monkeypatch):
    job = se.moving_average_job()

    def broken(*_):
        raise OSError("storage fault made up for this test")
    monkeypatch.setattr(ordered, "written_numbers", broken)
    with pytest.raises(OSError):
        ordered.read_output(spark, f"{scratch}/run", job, "averages")


def test_threshold_stream_on_odd_rows(spark, odd, duck_odd, scratch):
    assert_same_rows(se.stream_latest_threshold(
        spark, read_table_stream(spark, odd, "sensor_messages"), f"{scratch}/b"),
        duck_odd.sql(se.LATEST_THRESHOLD_SQL))
