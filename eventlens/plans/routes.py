"""Routes through client networks: who is cut off by a silent client, and who relays for whom.

At a sweep, every client that has reported before has a parent, and is live or silent (see
``liveness``). This changes seldom, so routes are worked out for spans of sweeps instead of
single ones: the heartbeats of a client become spans with one parent and one state, and a route
holds for the time that the spans along it have in common.

Spans are cut at fixed blocks of sweeps. A client has a few spans in a block at most, however
long or busy its history is, so joins on (network, block, client) stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.plans import liveness
from eventlens.sources.tables import read_table

_BLOCK = 64  # sweeps
_SPOT = ["network", "block", "client"]


def client_spans(hb: DataFrame, timeout_s: int = liveness.TIMEOUT_S,
                 sweep_s: int = liveness.SWEEP_S) -> DataFrame:
    """Spans of sweeps ``first`` to ``last`` in which a client keeps its ``parent`` and is ``live``
    or not, from its first heartbeat to the latest heartbeat of all."""
    sweep, timeout = sweep_s * 1_000_000, timeout_s * 1_000_000
    until = liveness._until_us(hb) // sweep
    number = lambda c: -F.floor(-F.col(c) / sweep)
    seen = (liveness._with_next(hb)
            .select("network", "client", "parent", number("_t").alias("first"),
                    F.coalesce(number("_n") - 1, F.lit(until)).alias("last"),
                    F.floor((F.col("_t") + timeout) / sweep).alias("live_to")))
    states = F.inline(F.array(
        F.struct("first", F.least("last", "live_to").alias("last"), F.lit(True).alias("live")),
        F.struct((F.col("live_to") + 1).alias("first"), "last", F.lit(False).alias("live"))))
    spans = seen.select("network", "client", "parent", states).filter("first <= last")
    blocks = F.explode(F.sequence(F.floor(F.col("first") / _BLOCK), F.floor(F.col("last") / _BLOCK)))
    cut = spans.withColumn("block", blocks).withColumns({
        "first": F.greatest("first", F.col("block") * _BLOCK),
        "last": F.least("last", F.col("block") * _BLOCK + _BLOCK - 1)})
    # Neighbouring spans that say the same are one.
    along = Window.partitionBy(*_SPOT).orderBy("first")
    same = (F.lag("parent").over(along) == F.col("parent")) & (F.lag("live").over(along) == F.col("live"))
    return (cut.withColumn("new", F.when(same, 0).otherwise(1))
            .withColumn("run", F.sum("new").over(along)).groupBy(*_SPOT, "run", "parent", "live")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run").checkpoint())


def _shared(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join routes of ``left`` that lead to ``node`` with what ``right`` says about it, for the
    sweeps that both hold for."""
    other = right.select("network", "block", F.col("client").alias("node"), F.col("first").alias("_first"),
                         F.col("last").alias("_last"), F.struct(*[c for c in right.columns if c not in (
                             *_SPOT, "first", "last")]).alias("of_node"))
    return (left.join(other, ["network", "block", "node"])
            .withColumns({"first": F.greatest("first", "_first"), "last": F.least("last", "_last")})
            .filter("first <= last").drop("_first", "_last"))


def _per_sweep(routes: DataFrame, *columns, sweep_s: int = liveness.SWEEP_S) -> DataFrame:
    """One row for each sweep of every span."""
    return routes.select("network", F.explode(F.sequence("first", "last")).alias("_s"), *columns).withColumn(
        "sweep_at", F.timestamp_micros(F.col("_s") * (sweep_s * 1_000_000))).drop("_s")


def cut_off_clients(spans: DataFrame) -> DataFrame:
    """Live clients whose route breaks at a silent client, with that client and the number of
    links to it. Both are null for routes that run in a circle.

    Every round joins the routes with each other, so they look twice as far. A route that reaches
    an address without heartbeats is whole: it finds no partner and leaves. What is still open
    after more links than a network has clients runs in a circle.
    """
    live = F.col("live")
    routes = spans.select(*_SPOT, "first", "last", F.when(live, F.col("parent")).otherwise(F.col("client")).alias("node"),
                          live.cast("int").alias("hops"), (~live).alias("broken"))
    most = spans.groupBy("network", "block").agg(F.count_distinct("client").alias("n")).agg(F.max("n")).first()[0] or 0
    for _ in range(int(most).bit_length()):
        further = _shared(routes.filter("not broken"), routes).select(
            *_SPOT, "first", "last", F.col("of_node.node").alias("node"),
            (F.col("hops") + F.col("of_node.hops")).alias("hops"), F.col("of_node.broken").alias("broken"))
        routes = routes.filter("broken").unionByName(further).checkpoint()
    found = _per_sweep(routes.filter("hops > 0"), "client",
                       F.when(F.col("broken"), F.col("node")).alias("silent_client"),
                       F.when(F.col("broken"), F.col("hops")).alias("hops"))
    return found.select("network", "sweep_at", "client", "silent_client", "hops")


def relay_dependents(spans: DataFrame) -> DataFrame:
    """How many live clients have a live client on their route, and as their own parent.

    Every round follows all routes by one link. A route ends at an address that is no live client
    or that it has met before, so it is never longer than the number of clients.
    """
    live = spans.filter("live").drop("live")
    ahead = live.select(*_SPOT, "first", "last", F.col("parent").alias("node"), F.array("client").alias("met"))
    found = None
    while True:
        ahead = _shared(ahead.filter(~F.array_contains("met", F.col("node"))), live).select(
            *_SPOT, "first", "last", F.col("node").alias("relay"), F.col("of_node.parent").alias("node"),
            F.array_append("met", F.col("node")).alias("met")).checkpoint()
        reached = ahead.select("network", "first", "last", "relay", (F.size("met") == 2).alias("own_parent"))
        found = reached if found is None else found.unionByName(reached)
        if ahead.isEmpty():
            break
    return (_per_sweep(found, "relay", "own_parent").groupBy("network", "sweep_at", F.col("relay").alias("client"))
            .agg(F.count(F.lit(1)).alias("dependents"), F.count_if("own_parent").alias("children")))


def _spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_spans(liveness.heartbeats(read_table(spark, base_dir, "node_reports")))


def cut_off_clients_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live clients that a silent one cuts off from their root, at every sweep."""
    return cut_off_clients(_spans(spark, base_dir))


def relay_dependents_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many live clients depend on each relaying one, at every sweep."""
    return relay_dependents(_spans(spark, base_dir))


# -------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the queries return, sweep by sweep. They
# follow a route for 20 links, which suits networks of up to 20 clients.

_WALK = f"""
    WITH RECURSIVE h AS (SELECT * FROM ({liveness.HEARTBEAT_INGEST_SQL})),
         begun AS (SELECT network, client, min(ts) AS first_ts FROM h GROUP BY 1, 2),
         ticks AS (SELECT b.network, b.client, make_timestamp(k * 60000000) AS sweep_at
                   FROM begun b, (SELECT max(ts) AS until FROM h) u,
                        range(CAST(ceil(epoch_us(b.first_ts) / 60000000.0) AS BIGINT),
                              epoch_us(u.until) // 60000000 + 1) r(k)),
         s AS (SELECT t.network, t.sweep_at, t.client, h.parent,
                      epoch_us(t.sweep_at) - epoch_us(h.ts) <= 180000000 AS live
               FROM ticks t ASOF JOIN h ON t.network = h.network AND t.client = h.client
                                        AND t.sweep_at >= h.ts),
         walk(network, sweep_at, client, node, hops) AS (
            SELECT network, sweep_at, client, parent, 1 FROM s WHERE live
            UNION ALL
            SELECT w.network, w.sweep_at, w.client, s.parent, hops + 1
            FROM walk w JOIN s ON s.network = w.network AND s.sweep_at = w.sweep_at AND s.client = w.node
            WHERE s.live AND hops <= 20),
         met AS (SELECT w.*, s.live FROM walk w JOIN s
                 ON s.network = w.network AND s.sweep_at = w.sweep_at AND s.client = w.node)"""

CUT_OFF_CLIENTS_SQL = f"""{_WALK}
    SELECT network, sweep_at, client, node AS silent_client, hops FROM met WHERE NOT live
    UNION ALL SELECT network, sweep_at, client, NULL, NULL FROM walk WHERE hops = 21"""

RELAY_DEPENDENTS_SQL = f"""{_WALK}
    SELECT network, sweep_at, node AS client, count(DISTINCT client) AS dependents,
           count(DISTINCT CASE WHEN hops = 1 THEN client END) AS children
    FROM met WHERE live AND node <> client GROUP BY 1, 2, 3"""
