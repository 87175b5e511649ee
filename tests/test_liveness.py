"""Liveness queries against DuckDB, a step-by-step simulation and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from eventlens.plans import liveness as lv

BATCH = [
    (lv.heartbeat_ingest_query, lv.HEARTBEAT_INGEST_SQL),
    (lv.latest_parent_query, lv.LATEST_PARENT_SQL),
    (lv.expired_clients_query, lv.EXPIRED_CLIENTS_SQL),
    (lv.live_clients_query, lv.LIVE_CLIENTS_SQL),
    (lv.live_client_counts_query, lv.LIVE_CLIENT_COUNTS_SQL),
    (lv.parent_change_counts_query, lv.PARENT_CHANGE_COUNTS_SQL),
    (lv.client_tree_depth_query, lv.CLIENT_TREE_DEPTH_SQL),
]


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck.sql(sql))


@pytest.mark.parametrize("query,sql", BATCH, ids=[q.__name__ for q, _ in BATCH])
def test_batch_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd.sql(sql))


def simulate(rows, capacity, until_us, timeout_us=180_000_000, sweep_us=60_000_000):
    """Literal simulation: apply heartbeats and every sweep in time order."""
    by_net = {}
    for r in rows:
        by_net.setdefault(r["network"], []).append(r)
    labels, listings = {}, set()
    for net, hbs in by_net.items():
        hbs.sort(key=lambda r: (r["t"], r["rx_id"]))
        reg = {}
        sweep = (hbs[0]["t"] // sweep_us) * sweep_us
        i = 0
        while sweep <= until_us + sweep_us:
            while i < len(hbs) and hbs[i]["t"] <= sweep:
                h = hbs[i]
                if h["client"] in reg:
                    labels[h["rx_id"]] = "refreshed"
                elif len(reg) < capacity:
                    labels[h["rx_id"]] = "admitted"
                else:
                    labels[h["rx_id"]] = "rejected"
                    i += 1
                    continue
                reg[h["client"]] = (h["parent"], h["t"])
                i += 1
            for c in [c for c, (_, t) in reg.items() if sweep - t > timeout_us]:
                del reg[c]
            if sweep <= until_us:
                listings.update((net, sweep, c, p, t) for c, (p, t) in reg.items())
            sweep += sweep_us
    return labels, listings


def _rows(df):
    return [dict(network=r.network, client=r.client, parent=r.parent, rx_id=r.rx_id,
                 t=int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
                 if r.ts.tzinfo is None else int(r.ts.timestamp() * 1_000_000))
            for r in df.collect()]


def _us(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_admission_and_capped_listing_match_simulation(spark, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    hb = lv._hb(spark, base)
    rows = _rows(hb)
    until = max(r["t"] for r in rows)
    labels, listings = simulate(rows, 5, until)
    got = {r.rx_id: r.status for r in lv.client_admission_query(spark, base).collect()}
    assert got == labels
    listed = {(r.network, _us(r.sweep_at), r.client, r.parent, _us(r.last_seen))
              for r in lv.capped_liveness_monitor_query(spark, base).collect()}
    assert listed == listings
    uncapped = {(r.network, _us(r.sweep_at), r.client, r.parent, _us(r.last_seen))
                for r in lv.live_clients_query(spark, base).collect()}
    assert uncapped == simulate(rows, 10 ** 9, until)[1]


@pytest.mark.parametrize("segments", [3, 40])
def test_admission_in_many_pieces_matches_simulation(spark, sf, segments):
    hb = lv._hb(spark, sf)
    rows = _rows(hb)
    labels, _ = simulate(rows, 5, max(r["t"] for r in rows))
    got = {r.rx_id: r.status
           for r in lv.admit_clients(hb, num_segments=segments).collect()}
    assert got == labels


def test_capacity_worked_example(spark):
    t0 = dt.datetime(2024, 1, 1)
    events = [(10, "A", "R"), (20, "B", "A"), (30, "C", "A"), (60, "B", "R"),
              (200, "C", "B"), (250, "C", "B"), (290, "B", "R"), (300, None, None)]
    hb = spark.createDataFrame(
        [(i, 1, c or "A", p or "R", t0 + dt.timedelta(seconds=s), i)
         for i, (s, c, p) in enumerate(events) if c],
        "rx_id long, network long, client string, parent string, ts timestamp, seq long")
    until = _us(t0 + dt.timedelta(seconds=300))
    labels = [r.status for r in lv.admit_clients(hb, capacity=2).orderBy("rx_id").collect()]
    assert labels == ["admitted", "admitted", "rejected", "refreshed", "rejected",
                      "admitted", "refreshed"]
    labelled = lv.admit_clients(hb, capacity=2).filter("status != 'rejected'").select("rx_id")
    accepted = hb.join(labelled, "rx_id", "left_semi")
    at = {(int((_us(r.sweep_at) - _us(t0)) / 1e6), r.client, r.parent)
          for r in lv.live_clients(accepted, until_us=until).collect()}
    assert {x for x in at if x[0] == 240} == {(240, "B", "R")}
    assert {x for x in at if x[0] == 300} == {(300, "B", "R"), (300, "C", "B")}


def test_tree_depth_with_cycle(spark):
    df = spark.createDataFrame(
        [(1, "a", "r"), (1, "b", "a"), (1, "c", "b"), (1, "x", "y"), (1, "y", "x"),
         (1, "z", "x"), (2, "a", "b")], "network long, client string, parent string")
    got = {(r.network, r.client): (r.depth, r.top) for r in lv.tree_depth(df).collect()}
    assert got[(1, "a")] == (1, "r") and got[(1, "c")] == (3, "r")
    assert got[(1, "x")] == (None, None) and got[(1, "z")] == (None, None)
    assert got[(2, "a")] == (1, "b")
