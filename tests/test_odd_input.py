"""Values that the given tables rarely hold: padded text, text after JSON, other time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions import codecs
from eventlens.plans import liveness
from eventlens.plans import web_access as wa


def test_numbers_in_payloads(spark):
    # Payloads made up for this test.
    rows = [('{"fields":{"temperature":290}}', 290.0), ('{"fields":{"temperature":290}} x', None),
            (' {"fields":{"temperature":0}}\n', 0.0), ('{"fields":{"temperature":1}},{}', None),
            ('{"fields":{"temperature":1}}]', None), ('{"fields":{"temperature":"7"}}', None),
            ('{"fields":{"temperature":NaN}}', None), ('{"fields":{"temperature":"NaN"}}', None),
            ('{"fields":{"temperature":1}', None), ('{"fields":3}', None), ("[1]", None),
            ('{"fields":{}}', None), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "payload string, expected double")
    found = df.select("expected", codecs.json_number("payload", "$.fields.temperature").alias("n"))
    assert all(r.expected == r.n for r in found.collect())
    text = spark.createDataFrame([('{"t":" 7.5 "}', 7.5), ('{"t":7}', 7.0), ('{"t":"x"}', None),
                                  ('{"t":true}', None), ('{"t":{"u":1}}', None)], "payload string, expected double")
    found = text.select("expected", codecs.json_number("payload", "$.t", True).alias("n"))
    assert all(r.expected == r.n for r in found.collect())


def test_thresholds_lose_all_white_space(spark):
    df = spark.createDataFrame([("\t1.5\n",), (" 2 ",), ("1 2",)], "t string")
    assert [r[0] for r in df.select(codecs.decimal_number("t")).collect()] == [1.5, 2.0, None]


def test_csv_keeps_outer_spaces(spark, scratch):
    rows = [(1, 2, None, 1.0, " lead"), (1, 2, None, 1.0, "trail "), (1, 2, None, 1.0, " ")]
    log = spark.createDataFrame(rows, wa.WEB_ACCESS)
    wa.write_csv(log, f"{scratch}/log")
    assert sorted(r.referrer for r in wa.read_csv(spark, f"{scratch}/log").collect()) == \
        sorted(r[4] for r in rows)


def test_latest_heartbeat_ignores_the_local_time_zone(spark, monkeypatch):
    import time

    hb = spark.range(1).select(F.timestamp_micros(F.lit(1_709_251_200_000_000)).alias("ts"))
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert liveness._until_us(hb) == 1_709_251_200_000_000
    finally:
        monkeypatch.undo()
        time.tzset()


def test_hits_without_page_close_windows(spark, scratch):
    at = lambda minute: dt.datetime(2024, 3, 1, 12, minute)
    hits = [(1, at(0), 7), (2, at(0), 7), (3, at(30), None)]
    spark.createDataFrame(hits, "hit_id long, ts timestamp, page int").coalesce(1).write.parquet(
        f"{scratch}/page_hits.parquet")
    log = spark.createDataFrame([(1, 7, at(0), 1.0, "")], wa.WEB_ACCESS)
    stream = spark.readStream.schema("hit_id long, ts timestamp, page int").parquet(
        f"{scratch}/page_hits.parquet")
    wa.watermarked_page_counts(log, stream, f"{scratch}/run")
    assert spark.read.parquet(f"{scratch}/run/windows").count() >= 2
