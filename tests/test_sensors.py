"""Sensor queries against DuckDB statements and worked examples."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import assert_same_rows
from eventlens.plans import sensors as se

BATCH = [
    (se.message_topic_split_query, se.MESSAGE_TOPIC_SPLIT_SQL),
    (se.sensor_readings_query, se.SENSOR_READINGS_SQL),
    (se.threshold_changes_query, se.THRESHOLD_CHANGES_SQL),
    (se.latest_threshold_query, se.LATEST_THRESHOLD_SQL),
    (se.reference_observations_query, se.REFERENCE_OBSERVATIONS_SQL),
    (se.sampled_reference_query, se.SAMPLED_REFERENCE_SQL),
    (se.moving_average_query, se.MOVING_AVERAGE_SQL),
    (se.asof_context_query, se.ASOF_CONTEXT_SQL),
    (se.coherence_alarms_query, se.COHERENCE_ALARMS_SQL),
    (se.alarm_incidents_query, se.ALARM_INCIDENTS_SQL),
    (se.threshold_advice_query, se.THRESHOLD_ADVICE_SQL),
    (se.site_alarm_daily_counts_query, se.SITE_ALARM_DAILY_COUNTS_SQL),
    (se.sensor_reference_calibration_query, se.SENSOR_REFERENCE_CALIBRATION_SQL),
]


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck.sql(sql), rel=1e-6)


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd.sql(sql), rel=1e-6)


T0 = dt.datetime(2024, 1, 1)


def _at(s):
    return T0 + dt.timedelta(seconds=s)


def test_moving_average_worked_example(spark):
    rows = [(i, 1, _at(i), float(i)) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "msg_id long, site long, ts timestamp, temperature double")
    got = [r.avg_temperature for r in se.moving_average(df).orderBy("msg_id").collect()]
    assert got == [1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5, 5.5, 6.5, 7.5]


def test_alarm_sequence_worked_example(spark):
    # Made-up message and observation rows for the test.
    msgs = spark.createDataFrame([
        (1, 1, "sensors/temperature", '{"fields":{"temperature":290}}', _at(5)),
        (2, 1, "sensors/k", "5", _at(70)),
        (3, 1, "sensors/temperature", '{"fields":{"temperature":292}}', _at(80)),
        (4, 1, "sensors/k", "10", _at(300)),
        (5, 1, "sensors/k", "null", _at(310)),
        (6, 1, "sensors/temperature", '{"fields":{}}', _at(311)),
        (7, 1, "sensors/temperature", "x", _at(312)),
    ], "msg_id long, site long, topic string, payload string, ts timestamp")
    obs = spark.createDataFrame([
        (10, 1, _at(60), '{"tempk":300}'), (11, 1, _at(120), '{"tempk":296}'),
        (12, 1, _at(180), '{"tempk":296.5}'), (13, 1, _at(240), '{"tempk":285}'),
        (14, 1, _at(300), '{"tempk":285}'), (15, 1, _at(360), '{"tempk":200}'),
    ], "obs_id long, site long, ts timestamp, payload string")
    alarms = se.coherence_alarms(se.context_from_tables(msgs, obs))
    assert sorted(r.obs_id for r in alarms.collect()) == [12, 13]


def test_quantiles_within_rank_bounds(spark, sf, duck):
    import math
    q = se.approx_reading_quantiles_query(spark, sf).toPandas()
    ranks = duck.sql(f"""SELECT site, count(*) n, list(temperature ORDER BY temperature) v
                         FROM ({se.SENSOR_READINGS_SQL}) GROUP BY site""").df().set_index("site")
    for row in q.itertuples():
        n, values = ranks.loc[row.site, "n"], list(ranks.loc[row.site, "v"])
        assert row.n == n
        for got, p in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= math.ceil(p * n) <= hi + 0.01 * n


def test_incidents_span_segments(spark):
    # One site alarms for most of the time, so its incidents run over several segments.
    rng = random.Random(2)
    rows, quiet = [], 0.02
    for site, n in ((1, 4000), (2, 50)):
        for i in range(n):
            alarm = rng.random() > quiet
            rows.append((len(rows), site, _at(i // 2), 290.0 + rng.random(), 280.0, 5.0 if alarm else 50.0))
    rows.append((len(rows), 3, _at(0), 1.0, None, 5.0))
    want, run = set(), []
    for r in [*sorted(rows, key=lambda r: (r[1], r[2], r[0])), (None,) * 6]:
        alarm = r[4] is not None and abs(r[4] - r[3]) > r[5]
        if run and not (alarm and r[1] == run[0][1]):
            want.add((run[0][1], run[0][0], run[0][2], run[-1][2], len(run), max(x[3] - 280 for x in run)))
            run = []
        if alarm:
            run.append(r)
    context = spark.createDataFrame(rows, "obs_id long, site long, ts timestamp, tempk double, "
                                          "avg_temperature double, threshold double")
    got = {tuple(r) for r in se.alarm_incidents(context, width=150_000_000).collect()}
    assert got == want


def test_advised_threshold_is_the_smallest_that_serves(spark):
    rows = [(1, float(i % 40), 0.0) for i in range(1000)] + [(2, float(i), 0.0) for i in range(19)]
    rows += [(3, 5.0, None)]
    context = spark.createDataFrame(rows, "site long, tempk double, avg_temperature double")
    got = {r.site: (r.observations, r.threshold) for r in se.threshold_advice(context, num_segments=7).collect()}
    assert got == {1: (1000, 37.0), 2: (19, 18.0)}
