"""Pack documents into training sequences next to documents about the same things.

Texts are encoded once, and term statistics come from the whole corpus. Documents are then
sorted by their topic, the commonest of their heaviest BM25 terms, so related documents from
anywhere in the corpus meet in one shard; a topic larger than a shard goes on in the next ones.

Every task takes its documents in shards and builds a BM25 inverted index of each shard over
token ids. A window starts with the next unused document, its seed; the index returns the
seed's unused neighbours, best first, until the window is full or none is left. The last one
is cut where the window ends, and what is left of it seeds the next window. So all windows are
full; the last tokens of a task go to windows whose lengths are powers of two, which need no
padding. A task that runs again gives the same sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.token_ids import encoder
from eventlens.llm.word_arrays import text_blocks
from eventlens.session import new_run_dir

_TOKENIZER = "word_bpe_49k.json"
_SHARD_BYTES = 6_000_000  # of stored ids, mostly two bytes each: about 8 MB of text
_BORDER_DOCS = 100  # sampled for each partition
_PART_TOKENS = 500_000  # a partition has more, unless there is one only
_K1, _B = 1.2, 0.75
_PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class TermCounts:
    """The number of documents and of their tokens, and how many documents hold each token id."""

    docs: int
    tokens: int
    held: np.ndarray

    @staticmethod
    def of(docs: list[np.ndarray]) -> TermCounts:
        if not docs:
            return TermCounts(0, 0, np.zeros(0, np.int64))
        ids = np.concatenate([np.sort(d) for d in docs])
        size = np.array([len(d) for d in docs])
        new = np.ones(len(ids), dtype=bool)
        new[1:] = ids[1:] != ids[:-1]
        new[(np.cumsum(size) - size)[size > 0]] = True
        return TermCounts(len(docs), len(ids), np.bincount(ids[new]))

    def __add__(self, other: TermCounts) -> TermCounts:
        short, long = sorted((self.held, other.held), key=len)
        held = long.copy()
        held[:len(short)] += short
        return TermCounts(self.docs + other.docs, self.tokens + other.tokens, held)

    def stored(self) -> bytes:
        return np.concatenate([[self.docs, self.tokens], self.held]).astype("<i8").tobytes()

    @staticmethod
    def total(stored: Iterable[bytes]) -> TermCounts:
        counts = TermCounts.of([])
        for x in stored:
            row = np.frombuffer(x, "<i8")
            counts += TermCounts(int(row[0]), int(row[1]), row[2:])
        return counts

    def weight(self, term: np.ndarray, count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """The BM25 weight of terms that occur ``count`` times in documents of ``size`` tokens."""
        held = self.held[term]
        idf = np.log(1 + (self.docs - held + 0.5) / (held + 0.5))
        longer = _K1 * (1 - _B + _B * size / max(self.tokens / self.docs, 1))
        return idf * count * (_K1 + 1) / (count + longer)

    def useful(self, term: np.ndarray) -> np.ndarray:
        """Whether terms can relate documents: several hold them, but at most a quarter of all."""
        return (self.held[term] > 1) & (4 * self.held[term] <= self.docs)

    def topic(self, doc: np.ndarray, heaviest: int = 32) -> bytes:
        """The three commonest of the ``heaviest`` terms of ``doc``, as a key to sort by."""
        term, count = np.unique(doc, return_counts=True)
        use = self.useful(term)
        term, count = term[use], count[use]
        top = term[np.argsort(-self.weight(term, count, len(doc)), kind="stable")[:heaviest]]
        return top[np.lexsort((top, -self.held[top]))[:3]].astype(">u4").tobytes()


class NeighbourIndex:
    """BM25 over the token ids of one shard, with the term statistics of its ``corpus``.
    ``query_terms`` bounds the work for a seed, whose heaviest terms are looked up; ids that over
    a quarter of the corpus holds are left out."""

    def __init__(self, docs: list[np.ndarray], corpus: TermCounts, query_terms: int = 16):
        size = np.array([len(d) for d in docs])
        doc = np.repeat(np.arange(len(docs), dtype=np.int64), size)
        pairs, count = np.unique(np.concatenate(docs).astype(np.int64) << 32 | doc, return_counts=True)
        term, self._doc = pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int64)
        new = np.flatnonzero(np.diff(term, prepend=-1))
        held = np.diff(np.append(new, len(term)))
        self._begin, self._end = new, new + held
        index = np.repeat(np.arange(len(new)), held)
        self._weight = corpus.weight(term, count, size[self._doc])
        useful = np.flatnonzero((held[index] > 1) & corpus.useful(term))
        useful = useful[np.lexsort((-self._weight[useful], self._doc[useful]))]
        at = np.searchsorted(self._doc[useful], np.arange(len(docs) + 1))
        self._terms = [index[useful[a:min(a + query_terms, z)]]
                       for a, z in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        self._size = len(docs)

    def neighbours(self, seed: int, unused: np.ndarray, most: int = 64) -> list[int]:
        """The ``most`` unused documents that score highest for ``seed``, best first."""
        terms = self._terms[seed]
        if not len(terms):
            return []
        spans = [slice(a, z) for a, z in zip(self._begin[terms].tolist(), self._end[terms].tolist(),
                                             strict=True)]
        score = np.bincount(np.concatenate([self._doc[s] for s in spans]),
                            np.concatenate([self._weight[s] for s in spans]), self._size)
        score[~unused] = 0
        if most < len(score):
            top = np.sort(np.argpartition(-score, most)[:most])
        else:
            top = np.arange(len(score))
        top = top[score[top] > 0]
        return top[np.argsort(-score[top], kind="stable")].tolist()


def reading_order(docs: list[np.ndarray], window: int, corpus: TermCounts) -> Iterator[int]:
    """All documents, each seed followed by the neighbours that fill its window."""
    index, unused, filled = NeighbourIndex(docs, corpus), np.ones(len(docs), dtype=bool), 0
    following = 0
    seed = None
    while True:
        if seed is None:
            while following < len(docs) and not unused[following]:
                following += 1
            if following == len(docs):
                return
            seed = following
            unused[seed] = False
            filled += len(docs[seed])
            yield seed
        room, last = window - filled % window, None
        while room > 0 and (near := index.neighbours(seed, unused)):
            for doc in near:
                unused[doc] = False
                filled += len(docs[doc])
                yield doc
                room -= len(docs[doc])
                if room <= 0:
                    last = doc if room else None  # its rest begins the next window
                    break
        seed = last


def _windows(total: int, window: int) -> np.ndarray:
    """The lengths of the sequences for ``total`` tokens: full windows, then powers of two."""
    rest = total % window
    return np.array([window] * (total // window)
                    + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1], dtype=np.int64)


def _stored(ids: np.ndarray) -> bytes:
    """All lowest bytes of ``ids``, then all second ones and so on, without planes of zeros."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return planes[:, :(int(ids.max()).bit_length() + 7) // 8].T.tobytes()


def _restored(stored: bytes, size: int) -> np.ndarray:
    planes = np.zeros((size, 4), dtype=np.uint8)
    planes[:, :len(stored) // size] = np.frombuffer(stored, np.uint8).reshape(-1, size).T
    return planes.view("<u4").ravel()


def _restored_all(b: pa.RecordBatch) -> list[np.ndarray]:
    return [_restored(i, n) for i, n in zip(b.column("ids").to_pylist(), b.column("size").to_pylist(),
                                            strict=True)]


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> tuple[DataFrame, TermCounts]:
    """``key``, ``ids`` and ``size`` of all ``docs``, which have a key and a text, written to the
    shared folder, and the counts of their terms."""
    kind = docs.schema[0].dataType.simpleString()
    names = ["key", "ids", "size", "counts"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, counts = encoder(tokenizer), np.array([end_id], dtype="<u4"), TermCounts.of([])
        for b in text_blocks(batches, 1):
            ids = [np.concatenate([i, end]) for i in words.encode(b.column(1).to_pylist())]
            counts += TermCounts.of(ids)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(map(_stored, ids), pa.binary()), pa.array(map(len, ids), pa.int64()),
                 pa.nulls(len(ids), pa.binary())], names)
        words.forget()  # the worker lives on and other steps need its memory
        if counts.docs:  # one more row for each task
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, b.column(0).type), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()),
                 pa.array([counts.stored()], pa.binary())], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts.total(x for b in batches for x in b.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([counts.stored()], pa.binary())], ["counts"])

    folder = new_run_dir(docs.sparkSession, "packing")
    docs.mapInArrow(encode, f"key {kind}, ids binary, size long, counts binary").write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    # Tasks add up the counts of many others, so that the driver gets a few rows only.
    sums = found.filter("counts is not null").select("counts").repartition(32).mapInArrow(add_up, "counts binary")
    return found.filter("counts is null").drop("counts"), TermCounts.total(r.counts for r in sums.collect())


def _by_topic(encoded: DataFrame, corpus: TermCounts) -> DataFrame:
    """``encoded`` sorted by topic over all partitions. Documents of one topic are ordered by a
    hash, so a topic of any size, also one of equal documents, spreads over partitions.

    Where partitions begin comes from a sample of ``_BORDER_DOCS`` documents for each; that
    decides only how even they are. Spark's range partitioning would work out all topics twice, once to sample them."""
    spark = encoded.sparkSession
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), corpus.tokens // _PART_TOKENS))
    kind = encoded.schema["key"].dataType.simpleString()
    salted = encoded.withColumn("salt", F.xxhash64("key", "ids"))

    def place(b: pa.RecordBatch) -> list[tuple[bytes, int]]:
        return list(zip(map(corpus.topic, _restored_all(b)), b.column("salt").to_pylist(), strict=True))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_blocks(batches, 1):
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in place(b)], pa.binary()), b.column("salt")],
                                             ["topic", "salt"])

    borders: list[tuple[bytes, int]] = []
    if parts > 1:
        some = salted.sample(min(1.0, _BORDER_DOCS * parts / corpus.docs), seed=1)
        found = sorted((bytes(r.topic), r.salt) for r in some.mapInArrow(sampled, "topic binary, salt long").collect())
        borders = [found[len(found) * i // parts] for i in range(1, parts)] if found else []

    def add_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_blocks(batches, 1):
            places = place(b)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([t for t, _ in places], pa.binary()),
                 pa.array([bisect_right(borders, p) for p in places], pa.int32())], [*b.schema.names, "topic", "part"])

    return (salted.mapInArrow(add_topic, f"key {kind}, ids binary, size long, salt long, topic binary, part int")
            .repartitionById(parts, "part").sortWithinPartitions("topic", "salt").drop("topic", "salt", "part"))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all ``docs`` in sequences of at most ``window`` tokens.

    A document's ids are those of its text, then ``end_id``; a null or empty text has only that.
    Each piece has ``key``, ``start`` and ``length`` within the document's ``doc_tokens`` ids, the
    ``sequence_id`` and ``offset`` it lies at, and its ``ids`` as little-endian unsigned 32-bit
    integers. ``tokenizer`` is a file that every worker can read.
    """
    names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pieces(keys: pa.Array, docs: list[np.ndarray], order: np.ndarray, lengths: np.ndarray,
               skip: int, first: int) -> pa.RecordBatch:
        """Cut ``docs`` in ``order``, of whose first one ``skip`` ids are gone, to ``lengths``."""
        size = np.array([len(docs[i]) for i in order], dtype=np.int64)
        begin = np.concatenate([[0], np.cumsum(size)])
        edges = skip + np.concatenate([[0], np.cumsum(lengths)])
        cuts = np.unique(np.concatenate([begin[(begin > skip) & (begin < edges[-1])], edges]))
        left, right = cuts[:-1], cuts[1:]
        at = np.searchsorted(begin, left, side="right") - 1
        sequence = np.searchsorted(edges, left, side="right") - 1
        start = left - begin[at]
        ids = [docs[order[i]][a:z].tobytes() for i, a, z in
               zip(at.tolist(), start.tolist(), (start + right - left).tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(order[at])), pa.array(start), pa.array(right - left),
             pa.array(size[at]), pa.array(first + sequence), pa.array(left - edges[sequence]),
             pa.array(ids, pa.binary())], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        rest_keys, rest, skip = None, [], 0  # documents whose end has no full window yet
        for b in text_blocks(batches, 1, _SHARD_BYTES):
            docs = _restored_all(b)
            order = np.fromiter(reading_order(docs, window, corpus), dtype=np.int64) + len(rest)
            keys = pa.concat_arrays([rest_keys, b.column(0)]) if rest else b.column(0)
            docs, order = rest + docs, np.concatenate([np.arange(len(rest)), order])
            size = np.cumsum([len(docs[i]) for i in order])
            full = (int(size[-1]) - skip) // window
            if full:
                yield pieces(keys, docs, order, np.full(full, window), skip, sequence)
                sequence += full
            done = skip + full * window
            left = order[np.searchsorted(size, done, side="right"):]
            before = int(size[-1]) - sum(len(docs[i]) for i in left)
            rest_keys, rest, skip = keys.take(pa.array(left)), [docs[i] for i in left], done - before
        if rest:
            lengths = _windows(sum(map(len, rest)) - skip, window)
            yield pieces(rest_keys, rest, np.arange(len(rest)), lengths, skip, sequence)

    encoded, corpus = _encoded(docs.select(key, text), tokenizer, end_id)
    return _by_topic(encoded, corpus).mapInArrow(
        pack, f"`{key}` {docs.schema[key].dataType.simpleString()}, {_PIECES}")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every document, with a checksum of their ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
