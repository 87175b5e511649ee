"""Groups of near-duplicate texts by an exact Jaccard join on word n-grams.

1. Texts with equal n-gram sets form a class; only one text of a class goes on.
2. All n-grams get one global order, rare ones first. Two sets as similar as asked must share
   several n-grams among the first ones of each, so only those are shuffled, and sets that
   share too few with all others are done. Of the rest, sets that share one are neighbours, and
   a chain of neighbours is a neighbourhood. Every link lies inside one.
3. Each neighbourhood is cut vertically: the global order is divided into fragments, the
   n-grams that sets share are counted in each fragment on its own by a matrix product, and
   the counts are summed for each pair. Large neighbourhoods are cut into blocks by set size
   as well, and pairs of blocks go to separate tasks.
4. Tasks return how sets hang together, never all their pairs; components follow from that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.word_arrays import byte_class, mix, text_blocks, word_hashes

_VALUES = byte_class(b"\t\n\v\f\r ")
_SLOTS = 1 << 16
_LOW = np.uint64((1 << 48) - 1)
_FRAGMENT = 1024
_ROWS = 256  # rows of the overlap matrix that are worked on at a time
_BROADCAST_ROWS = 500_000


def ngram_sets(texts: pa.Array, words: int, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words``-grams of each text as sorted hashes, and where each set begins.

    A text with fewer words has its whole sequence as its only element; one without words has
    an empty set. ``rank`` renumbers the top 16 bits, which makes the sort order the global one.
    """
    hashes, at = word_hashes(texts, _VALUES)
    size = np.diff(at)
    count = np.where(size > 0, np.maximum(size - words + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(begin[-1]) + np.repeat(at[:-1] - begin[:-1], count)
    length = np.repeat(np.minimum(size, words), count)
    grams = np.zeros(len(start), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(words):
            part = hashes[np.minimum(start + i, max(0, len(hashes) - 1))]
            grams = np.where(i < length, (grams + part) * np.uint64(0xD6E8FEB86659FD93), grams)
        grams = mix(grams)
    if rank is not None:
        grams = rank[grams >> np.uint64(48)] << np.uint64(48) | grams & _LOW
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        if b - a > 1:
            grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    heads = begin[:-1][count > 0]
    new[heads] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[begin]


def _set_keys(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys of each set; equal sets have equal keys."""
    with np.errstate(over="ignore"):
        keys = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(salt)))])
                for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
        return tuple((k[at[1:]] - k[at[:-1]]).view(np.int64) for k in keys)


def _describe(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per text its set's size and keys; and in rows without ``key``, per task, how many sets hold
    an n-gram of each slot (the top 16 bits of its hash)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names = np.zeros(_SLOTS, dtype=np.int64), [key, "n", "set_a", "set_b", "slot", "held"]
        for b in text_blocks(batches, 1):
            grams, at = ngram_sets(b.column(1), words)
            held += np.bincount((grams >> np.uint64(48)).astype(np.int64), minlength=_SLOTS)
            a, c = _set_keys(grams, at)
            none = pa.nulls(b.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(np.diff(at)), pa.array(a), pa.array(c), none, none], names)
        slots = np.flatnonzero(held)
        none = pa.nulls(len(slots), pa.int64())
        yield pa.RecordBatch.from_arrays([none] * 4 + [pa.array(slots), pa.array(held[slots])], names)

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        describe, f"`{key}` long, n long, set_a long, set_b long, slot long, held long")


def _signatures(docs: DataFrame, text: str, words: int, percent: int, rank: np.ndarray) -> DataFrame:
    """``gram`` and ``set_a`` for the first n-grams of every set: as many as a similar set can
    lack, and an eighth of the set more, so that similar sets share an eighth of the smaller one
    among them. Equal sets appear once a task."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in text_blocks(batches, 0):
            grams, at = ngram_sets(b.column(0), words, rank)
            plain, plain_at = ngram_sets(b.column(0), words)
            own = _set_keys(plain, plain_at)[0]
            size = np.diff(at)
            new = np.array([not (k in seen or seen.add(k)) for k in own.tolist()], dtype=bool)
            take = np.where(new & (size > 0), size + (-percent * size // 100) + np.maximum(size // 8, 1), 0)
            index = np.arange(take.sum()) + np.repeat(at[:-1] - (np.cumsum(take) - take), take)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[index].view(np.int64)), pa.array(np.repeat(own, take))],
                ["gram", "set_a"])

    return docs.select(text).mapInArrow(sign, "gram long, set_a long")


def _neighbours(signatures: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that chain all sets together which may be similar."""
    all_sets = Window.partitionBy("gram")
    shared = signatures
    least = F.greatest(F.floor(F.ceil(F.col("n") * percent / 100) / 8), F.lit(1))
    sizes = classes.select("set_a", "n")
    for _ in range(2):  # sets that leave may take the last n-gram that others shared
        shared = (shared.withColumns({"low": F.min("set_a").over(all_sets),
                                      "high": F.max("set_a").over(all_sets)})
                  .filter("low != high").select("gram", "set_a").distinct().checkpoint())
        enough = (shared.groupBy("set_a").agg(F.count(F.lit(1)).alias("held"))
                  .join(sizes, "set_a").filter(F.col("held") >= least))
        shared = shared.join(enough.select("set_a"), "set_a", "left_semi")
    return (shared.select(F.min("set_a").over(all_sets).alias("a"), F.col("set_a").alias("b"))
            .filter("a != b").distinct())


def link_sets(ids: np.ndarray, sizes: np.ndarray, grams: np.ndarray, left: np.ndarray,
              percent: int) -> np.ndarray:
    """For each set the smallest id that it reaches by links. ``grams`` holds the sets one after
    the other. Sets marked in ``left`` are compared with the others only; if all are marked, with
    each other. Shared n-grams are counted fragment by fragment and summed for each pair."""
    n, across = len(ids), not left.all()
    row_sets = np.flatnonzero(left)
    column_sets = np.flatnonzero(~left) if across else row_sets
    at = np.empty(n, dtype=np.int64)
    at[column_sets], at[row_sets] = np.arange(len(column_sets)), np.arange(len(row_sets))
    row = np.repeat(np.arange(n, dtype=np.int32), sizes)
    order = np.argsort(grams, kind="stable")
    grams, row = grams[order], row[order]
    while True:  # what one set alone has adds to no overlap; a set with too much of it has no link
        new = np.ones(len(grams), dtype=bool)
        new[1:] = grams[1:] != grams[:-1]
        held = np.bincount(np.cumsum(new) - 1) if len(grams) else np.zeros(0, np.int64)
        shared = np.repeat(held > 1, held)
        able = 100 * np.bincount(row[shared], minlength=n) >= percent * sizes
        keep = shared & able[row]
        if keep.all():
            break
        grams, row = grams[keep], row[keep]
    # Frequent n-grams apart, the others by the first set that has them: then a fragment concerns
    # few sets, and its product is small.
    rank = np.empty(len(held), dtype=np.int64)
    rank[np.lexsort((row[new], held > 50))] = np.arange(len(held))
    place = np.repeat(rank, held)
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    overlap = np.zeros((len(row_sets), len(column_sets)), dtype=np.float32)
    for begin in range(0, len(held), _FRAGMENT):
        a, b = np.searchsorted(place, [begin, begin + _FRAGMENT])
        sets, inner = np.unique(row[a:b], return_inverse=True)
        part = np.zeros((len(sets), min(_FRAGMENT, len(held) - begin)), dtype=np.float32)
        part[inner, place[a:b] - begin] = 1
        mine = np.flatnonzero(left[sets])
        others = np.flatnonzero(~left[sets]) if across else mine
        columns, theirs = at[sets[others]], part[others].T
        for some in range(0, len(mine), _ROWS):
            rows = mine[some:some + _ROWS]
            overlap[np.ix_(at[sets[rows]], columns)] += part[rows] @ theirs
    linked = np.empty(overlap.shape, dtype=bool)
    for some in range(0, len(row_sets), _ROWS):
        both = sizes[row_sets[some:some + _ROWS], None] + sizes[None, column_sets]
        linked[some:some + _ROWS] = (100 + percent) * overlap[some:some + _ROWS].astype(np.int64) >= percent * both
    smallest, open_ = ids.copy(), np.ones(n, dtype=bool)
    for first in np.argsort(ids):
        if open_[first]:
            front = np.array([first])
            while len(front):
                open_[front] = False
                smallest[front] = ids[first]
                reached = np.zeros(n, dtype=bool)
                reached[column_sets] = linked[at[front[left[front]]]].any(axis=0)
                if across:
                    reached[row_sets] = linked[:, at[front[~left[front]]]].any(axis=1)
                front = np.flatnonzero(reached & open_)
    return smallest


def _blocks(members: DataFrame, percent: int, block_grams: int, block_sets: int) -> DataFrame:
    """Give each set of a neighbourhood the tasks (``task``) it goes to. Neighbourhoods are cut by
    set size; two blocks meet unless all sets of one are too small for those of the other. Sets of
    a task's first block are marked in ``left``."""
    order = Window.partitionBy("area").orderBy("n", "doc")
    cut = members.withColumn("block", F.greatest(
        F.floor((F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
                / block_grams), F.floor((F.row_number().over(order) - 1) / block_sets))).checkpoint()
    blocks = cut.groupBy("area", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = blocks.select("area", F.col("block").alias("next"), F.col("low").alias("next_low"))
    pairs = (blocks.join(other, "area")
             .filter((F.col("block") <= F.col("next"))
                     & (100 * F.col("high") >= percent * F.col("next_low"))))
    pairs = pairs.select("area", F.array_distinct(F.array("block", "next")).alias("both"),
                         F.struct("area", "block", "next").alias("task"))
    return (cut.join(pairs.select("area", "task", F.explode("both").alias("block")), ["area", "block"])
            .select("doc", "task", (F.col("block") == F.col("task.block")).alias("left")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 75, block_grams: int = 2_000_000,
                          block_sets: int = 3000) -> DataFrame:
    """``key`` (an integer), ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two texts link when their sets of distinct ``words``-grams share ``percent`` per cent of
    their union or more; a component has all texts that links connect, named by its smallest
    key. Null and blank texts have empty sets and link with nothing.
    """
    found = _describe(docs, key, text, words).checkpoint()
    held = found.filter("slot is not null").groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    often = np.zeros(_SLOTS, dtype=np.int64)
    often[held["slot"].to_numpy()] = held["held"].to_numpy()
    rank = np.empty(_SLOTS, dtype=np.uint64)
    rank[np.argsort(often, kind="stable")] = np.arange(_SLOTS, dtype=np.uint64)

    sets = found.filter("slot is null").select(F.col(key).alias("doc"), "n", "set_a", "set_b")
    classes = sets.filter("n > 0").groupBy("set_a", "set_b", "n").agg(F.min("doc").alias("doc"))
    near = _neighbours(_signatures(docs, text, words, percent, rank), classes, percent)
    areas = connected_components(near).select(F.col("node").alias("set_a"),
                                              F.col("component").alias("area"))
    tasks = _blocks(classes.join(areas, "set_a").select("area", "doc", "n"), percent,
                    block_grams, block_sets).checkpoint()
    if tasks.count() <= _BROADCAST_ROWS:
        tasks = F.broadcast(tasks)

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_blocks(batches, 1):
            grams, at = ngram_sets(b.column(1), words, rank)
            lists = pa.LargeListArray.from_arrays(pa.array(at), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), lists.cast(pa.list_(pa.int64())), b.column(2), b.column(3)],
                ["doc", "grams", "task", "left"])

    def link(group: pa.Table) -> pa.Table:
        ids = group["doc"].to_numpy()
        lists = group["grams"].combine_chunks()
        smallest = link_sets(ids, pa.compute.list_value_length(lists).to_numpy().astype(np.int64),
                             lists.flatten().to_numpy().view(np.uint64),
                             group["left"].to_numpy(), percent)
        return pa.table({"a": smallest, "b": ids})

    wanted = docs.select(F.col(key).cast("long").alias("doc"), text).join(tasks, "doc").select("doc", text, "task", "left")
    task = "task struct<area: long, block: long, next: long>"
    links = (wanted.mapInArrow(to_sets, f"doc long, grams array<long>, {task}, left boolean")
             .groupBy("task").applyInArrow(link, "a long, b long").filter("a != b"))
    groups = connected_components(links).select(F.col("node").alias("doc"), "component")
    classes = classes.join(groups, "doc", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc").alias("component"))
    return (sets.join(classes, ["set_a", "set_b"], "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
