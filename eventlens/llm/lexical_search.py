"""Ranked lexical search: the best documents of the whole corpus for each of many queries.

``build_index`` reads every text once and keeps, for shards of a few megabytes, which documents
hold which query terms and how often. ``search`` ranks with statistics of all documents. Within
a shard it skips documents by bounds (MaxScore): the terms of a query are sorted by the most that
each can add to a score, and documents that only hold terms whose bounds together stay below the
query's twentieth best score so far are never looked at.

The bound of two terms together is tighter than the sum of theirs, because few documents have
the best of both. So terms that queries often share are paired, and each shard's index stores the
most that any document gets from both terms of a pair. A query that holds both terms uses it.

Queries travel to every task in blocks of bounded size; documents never leave their task, which
returns its best rows for each query only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventlens.llm.word_arrays import byte_class, text_blocks, word_hashes
from eventlens.operators.topk import top_k_per_group

#: ASCII letters and digits, and all other characters, form terms; other ASCII ends them.
_VALUES = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_SHARD_BYTES = 8_000_000
_MERGES = 64  # groups in which the tasks' rows for one query are merged first


@dataclass(frozen=True)
class Query:
    """One query: its id and the places of its terms in the block's term list, with counts."""

    id: object
    terms: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Corpus:
    """Statistics of all documents: those with a term, their terms, and the weight of each query
    term."""

    docs: int
    terms: int
    weight: np.ndarray

    def length_norm(self, size: np.ndarray) -> np.ndarray:
        """How much a document of ``size`` terms damps its term counts, in percent."""
        return 75 + 25 * size * self.docs // max(self.terms, 1)


@dataclass
class Shard:
    """Where query terms occur in some documents: ``doc`` and its ``count`` sorted by term, whose
    rows begin at ``at``. ``size`` counts all terms of each document."""

    keys: list
    size: np.ndarray
    at: np.ndarray
    doc: np.ndarray
    count: np.ndarray
    impact: np.ndarray = field(init=False)
    most: np.ndarray = field(init=False)
    most_of_pair: np.ndarray = field(init=False)

    @staticmethod
    def of(keys: list, texts: pa.Array, terms: np.ndarray) -> Shard:
        hashes, begin = word_hashes(texts, _VALUES)
        size = np.diff(begin)
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = np.flatnonzero(terms[place] == hashes)
        doc = np.repeat(np.arange(len(size)), size)[known]
        rows, count = np.unique(place[known] * len(size) + doc, return_counts=True)
        return Shard(keys, size, np.searchsorted(rows, np.arange(len(terms) + 1) * len(size)),
                     rows % max(len(size), 1), count)

    def weigh(self, corpus: Corpus, pair: np.ndarray) -> None:
        """Work out what each term adds to the score of each document, the most that it adds to
        any, and the most that both terms of each ``pair`` add to one."""
        norm = corpus.length_norm(self.size)[self.doc]
        term = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))
        self.impact = corpus.weight[term] * (10 ** 9 * self.count // (1000 * self.count + 12 * norm))
        self.most = np.zeros(len(self.at) - 1, dtype=np.int64)
        np.maximum.at(self.most, term, self.impact)
        self.most_of_pair = np.zeros(int(pair.max(initial=-1)) + 1, dtype=np.int64)
        rows = np.flatnonzero(pair[term] >= 0)
        if len(rows):
            both = pair[term[rows]] * len(self.size) + self.doc[rows]
            order = np.argsort(both, kind="stable")
            both, impact = both[order], self.impact[rows][order]
            head = np.flatnonzero(np.diff(both, prepend=-1))
            np.maximum.at(self.most_of_pair, both[head] // len(self.size), np.add.reduceat(impact, head))

    def rows(self, term: int) -> slice:
        return slice(self.at[term], self.at[term + 1])


def pair_terms(queries: list[Query], n_terms: int, held: np.ndarray) -> np.ndarray:
    """The pair that each term belongs to, or -1. Each query's terms are sorted by how many
    documents hold them; neighbours that most queries share are paired first."""
    shared: Counter = Counter()
    for q in queries:
        common = q.terms[np.argsort(-held[q.terms], kind="stable")].tolist()
        shared.update(zip(common, common[1:]))
    pair = np.full(n_terms, -1, dtype=np.int64)
    n = 0
    for (a, b), _ in sorted(shared.items(), key=lambda x: (-x[1], x[0])):
        if pair[a] < 0 and pair[b] < 0:
            pair[a] = pair[b] = n
            n += 1
    return pair


def bounds(query: Query, shard: Shard, pair: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """The terms of ``query`` that ``shard`` holds, alone or in pairs, with the most that each
    can add to a score there; lowest first."""
    groups: dict[int, list[tuple[int, int]]] = {}
    for term, count in zip(query.terms.tolist(), query.counts.tolist()):
        if shard.most[term]:
            groups.setdefault(pair[term] if pair[term] >= 0 else -1 - term, []).append((term, count))
    found = []
    for group, terms in groups.items():
        most = sum(int(shard.most[t]) * c for t, c in terms)
        if len(terms) == 2:
            both = min(c for _, c in terms)  # what is counted more often comes on top
            rest = sum(int(shard.most[t]) * (c - both) for t, c in terms)
            most = min(most, both * int(shard.most_of_pair[group]) + rest)
        found.append((most, terms))
    return sorted(found)


def candidates(query: Query, shard: Shard, pair: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of ``shard`` that score ``least`` or more for ``query``, and their scores."""
    groups = bounds(query, shard, pair)
    below = np.cumsum([0, *(most for most, _ in groups)])
    optional = int(np.searchsorted(below, least, side="left")) - 1  # groups too weak by themselves
    score = np.zeros(len(shard.size), dtype=np.int64)
    for _, terms in groups[optional:]:
        for term, count in terms:
            rows = shard.rows(term)
            score[shard.doc[rows]] += count * shard.impact[rows]
    doc = np.flatnonzero(score)
    score = score[doc]
    for i in reversed(range(optional)):
        keep = score + below[i + 1] >= least
        doc, score = doc[keep], score[keep]
        if not len(doc):
            break
        for term, count in groups[i][1]:
            rows = shard.rows(term)
            at = np.minimum(np.searchsorted(shard.doc[rows], doc), rows.stop - rows.start - 1)
            hit = shard.doc[rows][at] == doc
            score[hit] += count * shard.impact[rows][at[hit]]
    keep = score >= least
    return doc[keep], score[keep]


def _rank(row: tuple) -> tuple:
    score, key = row
    return -score, key is not None, key


def best_rows(shards: Iterator[Shard], queries: list[Query], pair: np.ndarray, top: int) -> list[list[tuple]]:
    """The ``top`` rows (score, key) of all ``shards`` for each query, best first."""
    best: list[list[tuple]] = [[] for _ in queries]
    for shard in shards:
        for i, q in enumerate(queries):
            least = best[i][-1][0] if len(best[i]) == top else 1
            doc, score = candidates(q, shard, pair, least)
            if len(doc) > top:  # only ties with the last one go on
                keep = score >= np.partition(score, -top)[-top]
                doc, score = doc[keep], score[keep]
            rows = best[i] + [(s, shard.keys[d]) for s, d in zip(score.tolist(), doc.tolist())]
            best[i] = sorted(rows, key=_rank)[:top]
    return best


def _query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``terms`` (hashes) and ``counts`` of each row of ``queries``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_blocks(batches, 1):
            hashes, at = word_hashes(b.column(1), _VALUES)
            found = [np.unique(hashes[a:z], return_counts=True) for a, z in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([t.view(np.int64) for t, _ in found], pa.list_(pa.int64())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))], ["id", "terms", "counts"])
    rows = queries.select(F.col(key).alias("id"), F.col(text).alias("text")).distinct()
    kind = queries.schema[key].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, terms array<long>, counts array<long>")


def build_index(docs: DataFrame, terms: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where ``terms`` (sorted hashes) occur in ``docs``, one row per shard, written to the
    checkpoint folder."""
    kind = docs.schema[key].dataType.simpleString()
    names = ["keys", "size", "at", "doc", "count"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_blocks(batches, 1, _SHARD_BYTES):
            s = Shard.of([], b.column(1), terms)
            keys = pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b.column(0))
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array([x.astype(t).tobytes()], pa.binary()) for x, t in (
                    (s.size, "<i8"), (s.at, "<i8"), (s.doc, "<i4"), (s.count, "<i4")))], names)
    return docs.select(key, text).mapInArrow(
        index, f"keys array<{kind}>, size binary, at binary, doc binary, count binary").checkpoint()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for b in batches:
        for row in b.to_pylist():
            yield Shard(row["keys"], *(np.frombuffer(row[name], kind).astype(np.int64) for name, kind in (
                ("size", "<i8"), ("at", "<i8"), ("doc", "<i4"), ("count", "<i4"))))


def _statistics(index: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, the sum of their terms, and how many hold each query term."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms + 2, dtype=np.int64)
        for s in _shards(batches):
            held[:-2] += np.diff(s.at)
            held[-2:] += np.count_nonzero(s.size), s.size.sum()
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "held"])
    held = np.zeros(n_terms + 2, dtype=np.int64)
    sums = index.mapInArrow(add_up, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    for r in sums.collect():  # one row for each term of a block of queries
        held[r.term] = r.held
    return int(held[-2]), int(held[-1]), held[:-2]


def search(docs: DataFrame, queries: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", block_terms: int = 2_000_000) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query: ``query_key``,
    ``rank`` from 1, ``key`` and ``score``. Equal scores rank by ``key``, null first.

    The score is BM25 in whole numbers: a term that ``df`` of ``N`` documents hold weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``, times ``10**9 tf div (1000 tf + 12 m)`` for ``tf``
    occurrences in a document with length norm ``m``; repeated query terms count again. Null
    texts have no terms. Equal query rows count once, and different texts with one id form one
    query. Queries are searched in blocks of about ``block_terms`` distinct terms of each query.
    """
    spark = docs.sparkSession
    terms = _query_terms(queries, query_key, query_text).checkpoint()
    blocks = (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms + 1
    id_type = queries.schema[query_key].dataType
    key_type = docs.schema[key].dataType.simpleString()
    found = spark.createDataFrame([], f"id {id_type.simpleString()}, score long, key {key_type}")
    for block in range(blocks):
        rows = terms.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        found = found.unionByName(_search_block(docs.select(key, text), rows, top, id_type))
    order = [F.col("score").desc(), F.col("key").asc()]
    some = found.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(_MERGES)))
    best = top_k_per_group(some, ["id", "part"], order, top).drop("part", "rank")
    return top_k_per_group(best, ["id"], order, top).select(
        F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score")


def _search_block(docs: DataFrame, rows: list, top: int, id_type: T.DataType) -> DataFrame:
    """The best rows of every task for the queries in ``rows`` (``id``, ``terms``, ``counts``)."""
    counts: dict[object, Counter] = {}
    for r in rows:
        counts.setdefault(r.id, Counter()).update(dict(zip(r.terms, r.counts)))
    known = np.unique(np.array([t for c in counts.values() for t in c], dtype=np.int64).view(np.uint64))
    key_type = docs.schema[0].dataType
    schema = f"id {id_type.simpleString()}, score long, key {key_type.simpleString()}"
    arrow = pa.schema([("id", to_arrow_type(id_type)), ("score", pa.int64()), ("key", to_arrow_type(key_type))])
    if not len(known):
        return docs.sparkSession.createDataFrame([], schema)
    queries = [Query(i, np.searchsorted(known, np.array(list(c), dtype=np.int64).view(np.uint64)),
                     np.array(list(c.values()))) for i, c in counts.items() if c]
    index = build_index(docs, known, *docs.columns)
    n, total, held = _statistics(index, len(known))
    corpus = Corpus(n, total, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1)))
                                        for h in held.tolist()], dtype=np.int64))
    pair = pair_terms(queries, len(known), held)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        for shard in _shards(batches):
            shard.weigh(corpus, pair)
            yield shard

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = best_rows(weighed(batches), queries, pair, top)
        yield pa.RecordBatch.from_pylist([{"id": q.id, "score": score, "key": key}
                                          for q, rows in zip(queries, best) for score, key in rows], arrow)
    return index.mapInArrow(rank, schema)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                  spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
                      "item_id", "rank", "doc_id", "score")
