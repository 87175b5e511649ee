"""Client liveness from heartbeats: latest parents, evictions at sweeps,
per-sweep listings of live clients, and admission under a per-network cap.

A heartbeat is a report received by a network's root: the sending client, its
parent (the payload), the receiver's time. Only reports sent while attached
(``reachable``) whose parent is exactly 16 bytes are usable. A client is the
pair ``(network, client)``; its heartbeats apply in ``(ts, rx_id)`` order.

Sweeps fall on every multiple of 60 s since the epoch, after the heartbeats
stamped exactly on them. At a sweep ``T`` a client is evicted when
``T - last_seen > 180 s``; until then it stays registered and listed.

Without a cap, every client is independent, so evictions and listings are
window computations per client plus arithmetic on sweep times: a heartbeat at
``t`` whose client next reports at ``n`` is listed at the sweeps
``t <= T <= t + 180 s`` with ``T < n``, and evicted at
``E = (floor((t + 180 s) / 60 s) + 1) * 60 s`` unless ``n <= E``. Those
windows run over range segments of each client's heartbeats, so a very busy
client is split over many tasks.

With a cap, admission depends on every earlier decision in the network. It
is an ordered fold over time pieces of each network, folded in parallel and
refolded in rounds until every piece starts from the registry its
predecessor left (see ``admit_clients``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.codecs import address_text
from eventlens.operators import segmented
from eventlens.operators.ordered import latest_by_key
from eventlens.session import new_run_dir
from eventlens.sources.tables import read_table, read_table_stream
from eventlens.streaming import ordered, runner

SWEEP_S = 60
TIMEOUT_S = 180
CAPACITY = 5
_US = 1_000_000
# A client's heartbeats in arrival order.
CLIENT = ["network", "client"]
CLIENT_ORDER = ["ts", "rx_id"]
# Clients report at a bounded rate, so their heartbeats are cut at fixed times.
SEGMENT_US = 6 * 3600 * _US

ADMISSION_SCHEMA = "rx_id long, network long, client string, ts timestamp, status string"


# ---------------------------------------------------------------- operators

def ingest(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable heartbeats and a quarantine of attached reports whose parent is
    null or not 16 bytes. Unattached reports are skipped."""
    once = reports.dropDuplicates(["rx_id"]).filter(F.col("reachable"))
    reason = (F.when(F.col("parent").isNull(), F.lit("null parent"))
              .when(F.length("parent") != 16, F.lit("parent not 16 bytes")))
    tagged = once.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select(
        "rx_id", "network", address_text("client").alias("client"),
        address_text("parent").alias("parent"), "ts", "seq")
    bad = tagged.filter(F.col("reason").isNotNull()).select("rx_id", "network", "reason")
    return good, bad


def heartbeats(reports: DataFrame) -> DataFrame:
    """Usable heartbeats only."""
    return ingest(reports)[0]


def latest_parent(hb: DataFrame) -> DataFrame:
    """Each client's parent, last-seen time and counter from its latest heartbeat."""
    latest = latest_by_key(hb, ["network", "client"], ["ts", "rx_id"], ["parent", "seq"])
    return latest.select("network", "client", "parent", F.col("ts").alias("last_seen"), "seq")


def _with_next(hb: DataFrame) -> DataFrame:
    """Heartbeats with their time (``_t``) and the client's next heartbeat
    time (``_n``), in microseconds; a busy client spans many segments."""
    w = segmented.segment_window(CLIENT_ORDER)
    return segmented.framed(hb, CLIENT, CLIENT_ORDER,
                            {"_n": F.unix_micros(F.lead("ts").over(w))},
                            after=1, width=SEGMENT_US).withColumn("_t", F.unix_micros("ts"))


def _until_us(hb: DataFrame) -> int:
    return hb.agg(F.max(F.unix_micros("ts"))).first()[0] or 0


def expired_clients(hb: DataFrame, timeout_s: int = TIMEOUT_S, sweep_s: int = SWEEP_S,
                    until_us: int | None = None) -> DataFrame:
    """Every eviction: the first sweep more than ``timeout_s`` after a heartbeat
    that the client did not follow with another at or before that sweep."""
    until = _until_us(hb) if until_us is None else until_us
    sweep, timeout = sweep_s * _US, timeout_s * _US
    evict = (F.floor((F.col("_t") + timeout) / sweep).cast("bigint") + 1) * sweep
    x = _with_next(hb).withColumn("_e", evict)
    return (x.filter((F.col("_n").isNull() | (F.col("_n") > F.col("_e")))
                     & (F.col("_e") <= until))
            .select("network", "client", F.timestamp_micros("_e").alias("evicted_at"),
                    "parent", F.col("ts").alias("last_seen")))


def live_clients(hb: DataFrame, timeout_s: int = TIMEOUT_S, sweep_s: int = SWEEP_S,
                 until_us: int | None = None) -> DataFrame:
    """At every sweep up to ``until``, the live clients with their parent.

    Each heartbeat expands to the few sweeps it keeps its client listed
    (at most ``timeout_s / sweep_s + 1``), so the work is proportional to the
    output and no client's history is gathered in one place.
    """
    until = _until_us(hb) if until_us is None else until_us
    sweep, timeout = sweep_s * _US, timeout_s * _US
    first = F.expr(f"ceil(_t / {sweep}D)").cast("bigint") * sweep
    before_next = F.expr(f"ceil(_n / {sweep}D)").cast("bigint") * sweep - sweep
    last = F.least(F.floor((F.col("_t") + timeout) / sweep).cast("bigint") * sweep,
                   F.coalesce(before_next, F.lit(until)),
                   F.lit(until // sweep * sweep))
    x = (_with_next(hb).withColumn("_first", first).withColumn("_last", last)
         .filter(F.col("_first") <= F.col("_last")))
    sweeps = F.explode(F.sequence("_first", "_last", F.lit(sweep).cast("bigint"))).alias("_s")
    return (x.select("network", "client", "parent", "ts", sweeps)
            .select("network", F.timestamp_micros("_s").alias("sweep_at"), "client", "parent",
                    F.col("ts").alias("last_seen")))


def live_client_counts(listing: DataFrame) -> DataFrame:
    """Live clients and distinct parents per network and sweep."""
    return listing.groupBy("network", "sweep_at").agg(
        F.count(F.lit(1)).alias("live"), F.countDistinct("parent").alias("parents"))


def parent_change_counts(hb: DataFrame) -> DataFrame:
    """Per client: heartbeats, parent switches between consecutive ones, and
    distinct parents."""
    w = segmented.segment_window(CLIENT_ORDER)
    changed = (F.lag("parent").over(w).isNotNull()
               & (F.lag("parent").over(w) != F.col("parent")))
    return (segmented.framed(hb, CLIENT, CLIENT_ORDER, {"_changed": changed.cast("long")},
                             before=1, width=SEGMENT_US)
            .groupBy("network", "client")
            .agg(F.count(F.lit(1)).alias("heartbeats"),
                 F.sum("_changed").alias("parent_changes"),
                 F.countDistinct("parent").alias("distinct_parents")))


def tree_depth(latest: DataFrame) -> DataFrame:
    """Depth of every client under its network's root, by pointer jumping.

    Each client starts pointing at its parent with distance 1. Every round
    replaces a pointer to another client by that client's pointer and adds
    the distances, so after ``r`` rounds a client has looked ``2**r`` links up
    its path. Chains longer than the network's client count are impossible
    without a cycle, so after enough rounds any pointer still naming a client
    marks a client on or leading into a cycle (null depth and top). Each round
    is one join on ``(network, client)`` and is checkpointed.
    """
    edges = latest.select("network", "client", "parent")
    most = edges.groupBy("network").count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, int(most - 1).bit_length() + 1)
    known = edges.select("network", F.col("client").alias("_c"), F.lit(True).alias("_is_client"))
    cur = edges.select("network", "client", "parent", F.col("parent").alias("anc"),
                       F.lit(1).alias("depth"))
    for _ in range(rounds):
        nxt = cur.select("network", F.col("client").alias("anc"),
                         F.col("anc").alias("_anc2"), F.col("depth").alias("_d2"))
        j = cur.join(nxt, ["network", "anc"], "left")
        cur = (j.select("network", "client", "parent",
                        F.coalesce("_anc2", "anc").alias("anc"),
                        (F.col("depth") + F.coalesce("_d2", F.lit(0))).alias("depth"))
               .checkpoint(eager=True))
    flagged = cur.join(known, (cur["network"] == known["network"]) & (cur["anc"] == known["_c"]),
                       "left").select(cur["network"], "client", "parent", "anc", "depth",
                                      "_is_client")
    cyclic = F.col("_is_client").isNotNull()
    return flagged.select("network", "client", "parent",
                          F.when(~cyclic, F.col("depth").cast("int")).alias("depth"),
                          F.when(~cyclic, F.col("anc")).alias("top"))


def _admission_fold(capacity: int, timeout_s: int, sweep_s: int):
    """Fold one piece of a network's heartbeats in ``(ts, rx_id)`` order,
    starting from the given registry; emit a label per heartbeat and the
    registry left at the end."""
    sweep, timeout = sweep_s * _US, timeout_s * _US

    def fold(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_t", "rx_id"], kind="mergesort")
        network, seg = rows["network"].iloc[0], rows[segmented.SEG].iloc[0]
        # client -> eviction sweep (micros)
        registry: dict[str, int] = dict(zip(start["client"].tolist(),
                                            start["evict_at"].tolist()))
        status = []
        for client, t in zip(rows["client"].tolist(), rows["_t"].tolist()):
            if registry:
                for c in [c for c, e in registry.items() if e < t]:
                    del registry[c]
            if client in registry:
                status.append("refreshed")
            elif len(registry) < capacity:
                status.append("admitted")
            else:
                status.append("rejected")
                continue
            registry[client] = ((t + timeout) // sweep + 1) * sweep
        n, k = len(rows), len(registry)
        return pd.DataFrame({
            "_kind": ["label"] * n + ["end"] * k, "network": network, segmented.SEG: seg,
            "rx_id": pd.array(rows["rx_id"].tolist() + [None] * k, dtype="Int64"),
            "client": rows["client"].tolist() + list(registry),
            "ts": pd.Series(list(rows["ts"]) + [pd.NaT] * k, dtype=rows["ts"].dtype),
            "status": status + [None] * k,
            "evict_at": pd.array([None] * n + list(registry.values()), dtype="Int64")})
    return fold


_FOLD_SCHEMA = (f"_kind string, network long, {segmented.SEG} int, rx_id long, client string, "
                "ts timestamp, status string, evict_at long")
_PIECE = ["network", segmented.SEG]


def admit_clients(hb: DataFrame, capacity: int = CAPACITY, timeout_s: int = TIMEOUT_S,
                  sweep_s: int = SWEEP_S, num_segments: int | None = None) -> DataFrame:
    """Label every heartbeat ``admitted``, ``refreshed`` or ``rejected`` under a
    registry of at most ``capacity`` clients per network.

    A registered client leaves at its eviction sweep; the fold keeps, per
    registered client, that sweep's time, so it never steps through sweeps
    one by one.

    A network's heartbeats are cut into time-range pieces folded in parallel
    (a network with a large share of the heartbeats spans many pieces).
    A piece needs the registry left by the piece before it, so the pieces are
    folded in rounds: the first from an empty registry, and each later round
    refolds only the pieces whose start registry changed, starting from the
    end registry of their predecessor. Once no start registry changes, each
    equals the true one (by induction from each network's first piece), so
    the labels are exact. Registries hold at most ``capacity`` clients and
    turn over within a few timeouts, so few rounds are needed; rows are
    checkpointed once and each round's labels are written once.
    """
    nobody = hb.sparkSession.createDataFrame([], "network long, client string, evict_at long")
    return admit_from(nobody, hb, capacity, timeout_s, sweep_s, num_segments)[0]


def admit_from(registry: DataFrame, hb: DataFrame, capacity: int = CAPACITY,
               timeout_s: int = TIMEOUT_S, sweep_s: int = SWEEP_S,
               num_segments: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``admit_clients`` for networks that already have clients registered.

    ``registry`` holds network, client and the time of the sweep that evicts it. Returns the
    labels and the registry that the heartbeats leave.
    """
    x = hb.select("rx_id", "network", "client", "ts", F.unix_micros("ts").alias("_t"))
    seg = segmented.segment(x, ["network"], ["_t", "rx_id"], num_segments).drop(segmented.GK)
    # Fresh column ids, so joining pieces back to their rows is no self-join.
    pieces = (seg.select(*[F.col(c).alias(c) for c in _PIECE]).distinct()
              .withColumn("_prev", F.lag(segmented.SEG).over(
                  Window.partitionBy("network").orderBy(segmented.SEG)))
              .checkpoint(eager=True))
    opening = (registry.join(pieces.filter(F.col("_prev").isNull()), "network")
               .select(*_PIECE, "client", "evict_at").checkpoint(eager=True))
    start = opening
    todo = pieces.select(*_PIECE)
    rounds, folded, ends = [], [], None
    fold = _admission_fold(capacity, timeout_s, sweep_s)
    for r in range(pieces.count() + 1):
        out = (seg.join(todo, _PIECE, "left_semi").groupBy(*_PIECE)
               .cogroup(start.join(todo, _PIECE, "left_semi").groupBy(*_PIECE))
               .applyInPandas(fold, _FOLD_SCHEMA)
               .withColumn("_round", F.lit(r)).checkpoint(eager=True))
        rounds.append(out.filter(F.col("_kind") == "label"))
        folded.append(todo.withColumn("_round", F.lit(r)))
        new_ends = out.filter(F.col("_kind") == "end").select(*_PIECE, "client", "evict_at")
        ends = new_ends if ends is None else new_ends.unionByName(
            ends.join(todo, _PIECE, "left_anti"))
        ends = ends.checkpoint(eager=True)
        nxt = (ends.withColumnRenamed(segmented.SEG, "_prev")
               .join(pieces, ["network", "_prev"])
               .select(*_PIECE, "client", "evict_at").unionByName(opening)
               .checkpoint(eager=True))
        changed = (nxt.exceptAll(start).unionByName(start.exceptAll(nxt))
                   .select(*_PIECE).distinct())
        if changed.isEmpty():
            break
        todo, start = changed.checkpoint(eager=True), nxt
    labels, last = rounds[0], folded[0]
    for more, also in zip(rounds[1:], folded[1:]):
        labels, last = labels.unionByName(more), last.unionByName(also)
    latest = last.groupBy(*_PIECE).agg(F.max("_round").alias("_round"))
    labels = (labels.join(latest, [*_PIECE, "_round"], "left_semi")
              .select("rx_id", "network", "client", "ts", "status"))
    final = pieces.groupBy("network").agg(F.max(segmented.SEG).alias(segmented.SEG))
    left = ends.join(final, _PIECE, "left_semi").select("network", "client", "evict_at")
    idle = registry.join(final, "network", "left_anti").select("network", "client", "evict_at")
    return labels, left.unionByName(idle)


# ------------------------------------------------------------------ queries

def _hb(spark: SparkSession, base_dir: str) -> DataFrame:
    return heartbeats(read_table(spark, base_dir, "node_reports"))


def heartbeat_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable heartbeats with text addresses; bad parents go to a quarantine."""
    run = new_run_dir(spark, "heartbeat-ingest")
    good, bad = ingest(read_table(spark, base_dir, "node_reports"))
    bad.write.mode("overwrite").parquet(f"{run}/quarantine")
    return good


def latest_parent_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's current parent and last-seen time."""
    return latest_parent(_hb(spark, base_dir))


def expired_clients_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every eviction of a silent client at a 60-second sweep."""
    return expired_clients(_hb(spark, base_dir))


def live_clients_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live clients and their parents at every sweep."""
    return live_clients(_hb(spark, base_dir))


def live_client_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live clients and distinct parents per network and sweep."""
    return live_client_counts(live_clients(_hb(spark, base_dir)))


def parent_change_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent switches per client."""
    return parent_change_counts(_hb(spark, base_dir))


def client_tree_depth_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth and top of every client in its network tree."""
    return tree_depth(latest_parent(_hb(spark, base_dir)))


def client_admission_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission labels under a five-client cap per network."""
    return admit_clients(_hb(spark, base_dir))


# ------------------------------------------------------------------ streams

HEARTBEATS = T.StructType([
    T.StructField("rx_id", T.LongType()), T.StructField("network", T.LongType()),
    T.StructField("client", T.StringType()), T.StructField("parent", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
])
CLIENT_CARRY = T.StructType([
    *HEARTBEATS.fields, T.StructField("listed_to", T.LongType()),
    T.StructField("evicted", T.BooleanType()),
])
LISTINGS = T.StructType([
    T.StructField("network", T.LongType()), T.StructField("sweep_at", T.TimestampType()),
    T.StructField("client", T.StringType()), T.StructField("parent", T.StringType()),
    T.StructField("last_seen", T.TimestampType()),
])
EVICTIONS = T.StructType([
    T.StructField("network", T.LongType()), T.StructField("client", T.StringType()),
    T.StructField("evicted_at", T.TimestampType()), T.StructField("parent", T.StringType()),
    T.StructField("last_seen", T.TimestampType()),
])
REGISTRY = T.StructType([
    T.StructField("network", T.LongType()), T.StructField("client", T.StringType()),
    T.StructField("evict_at", T.LongType()),
])
LABELS = T.StructType([
    T.StructField("rx_id", T.LongType()), T.StructField("network", T.LongType()),
    T.StructField("client", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
])
DELAY_US = 6 * 3600 * _US


def liveness_job(timeout_s: int = TIMEOUT_S, sweep_s: int = SWEEP_S,
                 delay_us: int = DELAY_US) -> ordered.OrderedJob:
    """Evictions and per-sweep listings over a heartbeat stream, no cap.

    A sweep is final once the release bound passes it: every heartbeat at or
    before it has arrived. The carry is each unfinished client's last
    heartbeat with the last sweep already listed for it and whether its
    eviction was emitted; a client drops out of the carry once both are done.
    """
    sweep, timeout = sweep_s * _US, timeout_s * _US

    def step(released, carry, bound, keep):
        horizon = bound // sweep * sweep
        old = carry.withColumn("_old", F.lit(True))
        new = (released.withColumn("listed_to", F.lit(None).cast("long"))
               .withColumn("evicted", F.lit(False)).withColumn("_old", F.lit(False)))
        u = keep(_with_next(old.unionByName(new)))
        reach = F.floor((F.col("_t") + timeout) / sweep).cast("bigint") * sweep
        first = F.greatest(F.expr(f"ceil(_t / {sweep}D)").cast("bigint") * sweep,
                           F.coalesce(F.col("listed_to") + sweep, F.lit(-(1 << 62))))
        before_next = F.expr(f"ceil(_n / {sweep}D)").cast("bigint") * sweep - sweep
        last = F.least(reach, F.coalesce(before_next, F.lit(horizon)), F.lit(horizon))
        spans = (u.withColumn("_first", first).withColumn("_last", last)
                 .filter(F.col("_first") <= F.col("_last")))
        sweeps = F.explode(F.sequence("_first", "_last", F.lit(sweep).cast("bigint")))
        listings = (spans.select("network", "client", "parent", "ts", sweeps.alias("_s"))
                    .select("network", F.timestamp_micros("_s").alias("sweep_at"), "client",
                            "parent", F.col("ts").alias("last_seen")))
        evict = reach + sweep
        evictions = (u.withColumn("_e", evict)
                     .filter(~F.col("evicted") & (F.col("_e") <= bound)
                             & (F.col("_n").isNull() | (F.col("_n") > F.col("_e"))))
                     .select("network", "client", F.timestamp_micros("_e").alias("evicted_at"),
                             "parent", F.col("ts").alias("last_seen")))
        tail = (u.filter(F.col("_n").isNull())
                .withColumn("listed_to", F.greatest(F.coalesce("listed_to", F.lit(-(1 << 62))),
                                                    F.least(reach, F.lit(horizon))))
                .withColumn("evicted", F.col("evicted") | (evict <= bound))
                .filter(~(F.col("evicted") & (F.col("listed_to") >= reach)))
                .select(*CLIENT_CARRY.fieldNames()))
        return {"listings": listings, "evictions": evictions}, tail
    return ordered.OrderedJob(HEARTBEATS, CLIENT_CARRY,
                              {"listings": LISTINGS, "evictions": EVICTIONS}, step, ["rx_id"],
                              delay_us)


def admission_job(capacity: int = CAPACITY, timeout_s: int = TIMEOUT_S,
                  sweep_s: int = SWEEP_S, delay_us: int = DELAY_US) -> ordered.OrderedJob:
    """Admission labels over a heartbeat stream; the carry is each network's
    registry (client and eviction sweep), pruned of clients already due."""
    def step(released, carry, bound, keep):
        labels, registry = admit_from(carry, released, capacity, timeout_s, sweep_s)
        return {"labels": labels}, registry.filter(F.col("evict_at") > bound)
    return ordered.OrderedJob(HEARTBEATS, REGISTRY, {"labels": LABELS}, step, ["rx_id"],
                              delay_us)


CAPPED_CARRY = T.StructType([
    T.StructField("_part", T.StringType()), *CLIENT_CARRY.fields,
    T.StructField("evict_at", T.LongType()),
])


def _tag(df: DataFrame, part: str) -> DataFrame:
    """``df`` as rows of the combined carry, tagged ``part``."""
    have = set(df.columns)
    return df.select(*[F.lit(part).alias(f.name) if f.name == "_part"
                       else (F.col(f.name) if f.name in have
                             else F.lit(None).cast(f.dataType).alias(f.name))
                       for f in CAPPED_CARRY.fields])


def capped_liveness_job(capacity: int = CAPACITY, timeout_s: int = TIMEOUT_S,
                        sweep_s: int = SWEEP_S, delay_us: int = DELAY_US) -> ordered.OrderedJob:
    """Admission under the cap, then evictions and listings of the accepted
    heartbeats, over one stream.

    Each release is labelled first; only heartbeats not rejected reach the
    liveness step, so listings hold registered clients only. The carry holds
    the registry and the liveness carry side by side, tagged by ``_part``.
    """
    admit = admission_job(capacity, timeout_s, sweep_s, delay_us)
    live = liveness_job(timeout_s, sweep_s, delay_us)

    def step(released, carry, bound, keep):
        registry = carry.filter(F.col("_part") == "registry").select(*REGISTRY.fieldNames())
        clients = carry.filter(F.col("_part") == "clients").select(*CLIENT_CARRY.fieldNames())
        admitted, new_registry = admit.step(released, registry, bound, keep)
        kept = admitted["labels"].filter(F.col("status") != "rejected").select("rx_id")
        accepted = released.join(kept, "rx_id", "left_semi")
        sweeps, new_clients = live.step(accepted, clients, bound, keep)
        new_carry = _tag(new_registry, "registry").unionByName(_tag(new_clients, "clients"))
        return {**admitted, **sweeps}, new_carry
    return ordered.OrderedJob(HEARTBEATS, CAPPED_CARRY,
                              {**admit.outputs, **live.outputs}, step, ["rx_id"], delay_us)


def heartbeat_stream(spark: SparkSession, base_dir: str, max_files: int | None = None):
    """Usable heartbeats from the report stream (stateless filters only)."""
    reports = read_table_stream(spark, base_dir, "node_reports", max_files)
    good = reports.filter(F.col("reachable") & (F.length("parent") == 16))
    return good.select("rx_id", "network", address_text("client").alias("client"),
                       address_text("parent").alias("parent"), "ts", "seq")


def stream_latest_parent(spark: SparkSession, hb_stream: DataFrame, run_dir: str) -> DataFrame:
    """Each client's latest heartbeat, upserted in update mode; the state is
    one row per client and a late heartbeat never overwrites a later one."""
    runner.upsert_changelog(latest_parent(hb_stream), f"{run_dir}/latest",
                            f"{run_dir}/checkpoint")
    return runner.read_latest(spark, f"{run_dir}/latest", ["network", "client"])


def stream_liveness(spark: SparkSession, base_dir: str, run_dir: str, output: str,
                    max_files: int | None = None) -> DataFrame:
    job = liveness_job()
    ordered.replay(spark, heartbeat_stream(spark, base_dir, max_files), run_dir, job)
    return ordered.read_output(spark, run_dir, job, output)


def stream_admission(spark: SparkSession, base_dir: str, run_dir: str,
                     max_files: int | None = None) -> DataFrame:
    job = admission_job()
    ordered.replay(spark, heartbeat_stream(spark, base_dir, max_files), run_dir, job)
    return ordered.read_output(spark, run_dir, job, "labels")


def stream_capped_liveness(spark: SparkSession, base_dir: str, run_dir: str, output: str,
                           max_files: int | None = None) -> DataFrame:
    job = capped_liveness_job()
    ordered.replay(spark, heartbeat_stream(spark, base_dir, max_files), run_dir, job)
    return ordered.read_output(spark, run_dir, job, output)


def capped_liveness_monitor_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sweep listings under the five-client cap over the heartbeat stream
    (labels and evictions are written beside them)."""
    return stream_capped_liveness(spark, base_dir, new_run_dir(spark, "stream-capped"),
                                  "listings")


def stream_latest_parent_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's current parent, upserted from the heartbeat stream."""
    return stream_latest_parent(spark, heartbeat_stream(spark, base_dir),
                                new_run_dir(spark, "stream-latest-parent"))


def stream_expired_clients_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evictions at sweeps over the heartbeat stream."""
    return stream_liveness(spark, base_dir, new_run_dir(spark, "stream-expired"), "evictions")


def stream_live_clients_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sweep listings over the heartbeat stream."""
    return stream_liveness(spark, base_dir, new_run_dir(spark, "stream-live"), "listings")


def stream_client_admission_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission labels under the five-client cap over the heartbeat stream."""
    return stream_admission(spark, base_dir, new_run_dir(spark, "stream-admission"))


def client_liveness_monitor_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole liveness job: latest parents upserted, evictions and listings
    written, listings returned."""
    run = new_run_dir(spark, "client-liveness-monitor")
    stream_latest_parent(spark, heartbeat_stream(spark, base_dir), f"{run}/parents")
    return stream_liveness(spark, base_dir, f"{run}/sweeps", "listings")


# -------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the batch queries return.

def _addr_sql(col: str) -> str:
    h = f"lower(hex({col}))"
    return " || ':' || ".join(f"substr({h}, {1 + 4 * i}, 4)" for i in range(8))


HEARTBEAT_INGEST_SQL = f"""
    SELECT DISTINCT rx_id, network, {_addr_sql('client')} AS client,
           {_addr_sql('parent')} AS parent, ts, seq
    FROM node_reports WHERE reachable AND octet_length(parent) = 16"""

_HB = HEARTBEAT_INGEST_SQL

LATEST_PARENT_SQL = f"""
    SELECT network, client, arg_max(parent, (ts, rx_id)) AS parent, max(ts) AS last_seen,
           arg_max(seq, (ts, rx_id)) AS seq
    FROM ({_HB}) GROUP BY network, client"""

EXPIRED_CLIENTS_SQL = f"""
    WITH h AS (SELECT *, epoch_us(ts) AS t,
                      epoch_us(lead(ts) OVER (PARTITION BY network, client
                                              ORDER BY ts, rx_id)) AS n
               FROM ({_HB})),
         e AS (SELECT *, ((t + 180000000) // 60000000 + 1) * 60000000 AS ev FROM h)
    SELECT network, client, make_timestamp(ev) AS evicted_at, parent, ts AS last_seen
    FROM e WHERE (n IS NULL OR n > ev) AND ev <= (SELECT max(epoch_us(ts)) FROM ({_HB}))"""

LIVE_CLIENTS_SQL = f"""
    WITH h AS (SELECT * FROM ({_HB})),
         span AS (SELECT network, client, min(ts) AS first_ts FROM h GROUP BY 1, 2),
         ticks AS (SELECT s.network, s.client, make_timestamp(k * 60000000) AS sweep_at
                   FROM span s, (SELECT max(ts) AS until FROM h) u,
                        range(CAST(ceil(epoch_us(s.first_ts) / 60000000.0) AS BIGINT),
                              epoch_us(u.until) // 60000000 + 1) r(k))
    SELECT t.network, t.sweep_at, t.client, h.parent, h.ts AS last_seen
    FROM ticks t ASOF JOIN h ON t.network = h.network AND t.client = h.client
                             AND t.sweep_at >= h.ts
    WHERE epoch_us(t.sweep_at) - epoch_us(h.ts) <= 180000000"""

LIVE_CLIENT_COUNTS_SQL = f"""
    SELECT network, sweep_at, count(*) AS live, count(DISTINCT parent) AS parents
    FROM ({LIVE_CLIENTS_SQL}) GROUP BY 1, 2"""

PARENT_CHANGE_COUNTS_SQL = f"""
    SELECT network, client, count(*) AS heartbeats,
           sum(CASE WHEN prev IS NOT NULL AND prev <> parent THEN 1 ELSE 0 END) AS parent_changes,
           count(DISTINCT parent) AS distinct_parents
    FROM (SELECT *, lag(parent) OVER (PARTITION BY network, client ORDER BY ts, rx_id) AS prev
          FROM ({_HB}))
    GROUP BY 1, 2"""

CLIENT_TREE_DEPTH_SQL = f"""
    WITH RECURSIVE lp AS (SELECT network, client, parent FROM ({LATEST_PARENT_SQL})),
         sizes AS (SELECT network, count(*) AS n FROM lp GROUP BY 1),
         walk(network, client, cur, depth) AS (
            SELECT network, client, parent, 1 FROM lp
            UNION ALL
            SELECT w.network, w.client, p.parent, w.depth + 1
            FROM walk w JOIN lp p ON p.network = w.network AND p.client = w.cur
            JOIN sizes s ON s.network = w.network WHERE w.depth <= s.n),
         ends AS (SELECT w.network, w.client, w.cur, w.depth FROM walk w
                  WHERE NOT EXISTS (SELECT 1 FROM lp p
                                    WHERE p.network = w.network AND p.client = w.cur))
    SELECT lp.network, lp.client, lp.parent, CAST(e.depth AS INTEGER) AS depth, e.cur AS top
    FROM lp LEFT JOIN ends e ON e.network = lp.network AND e.client = lp.client"""

STREAM_LATEST_PARENT_SQL = LATEST_PARENT_SQL
STREAM_EXPIRED_CLIENTS_SQL = EXPIRED_CLIENTS_SQL
STREAM_LIVE_CLIENTS_SQL = LIVE_CLIENTS_SQL
CLIENT_LIVENESS_MONITOR_SQL = LIVE_CLIENTS_SQL
