"""Routes against DuckDB statements and a network made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from eventlens.plans import routes

QUERIES = [(routes.cut_off_clients_query, routes.CUT_OFF_CLIENTS_SQL),
           (routes.relay_dependents_query, routes.RELAY_DEPENDENTS_SQL)]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql(spark, sf, duck, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, sf), duck.sql(sql))
    assert_same_rows(query(spark, odd), duck_odd.sql(sql))


def heartbeats(spark, reports):
    """Heartbeats from (client, parent, minutes at which it reports)."""
    rows = [(1, client, parent, dt.datetime(2024, 3, 1, 12) + dt.timedelta(minutes=m))
            for client, parent, minutes in reports for m in minutes]
    return spark.createDataFrame([(i, *r, i) for i, r in enumerate(rows)],
                                 "rx_id long, network long, client string, parent string, ts timestamp, seq long")


def at(df, minute):
    when = dt.datetime(2024, 3, 1, 12) + dt.timedelta(minutes=minute)
    return {tuple(r)[2:] for r in df.collect() if r.sweep_at == when}


def test_silence_and_circles(spark):
    hb = heartbeats(spark, [
        ("a", "root", range(0, 3)), ("b", "a", range(0, 200)), ("c", "b", range(0, 200)),
        ("x", "y", range(0, 200)), ("y", "x", range(0, 200)), ("z", "x", range(0, 200)),
        ("self", "self", range(0, 200)), ("w", "late", range(0, 200)), ("late", "root", range(100, 102))])
    spans = routes.client_spans(hb)
    cut = routes.cut_off_clients(spans)
    circles = {(c, None, None) for c in ("x", "y", "z", "self")}
    assert at(cut, 5) == circles
    assert at(cut, 6) == circles | {("b", "a", 1), ("c", "a", 2)}
    assert at(cut, 150) == at(cut, 6) | {("w", "late", 1)}
    relays = routes.relay_dependents(spans)
    circle = {("x", 2, 2), ("y", 2, 1)}
    assert at(relays, 5) == circle | {("a", 2, 1), ("b", 1, 1)}
    assert at(relays, 6) == circle | {("b", 1, 1)}
    assert routes.cut_off_clients(routes.client_spans(hb.limit(0))).count() == 0
    assert routes.relay_dependents(routes.client_spans(hb.limit(0))).count() == 0
