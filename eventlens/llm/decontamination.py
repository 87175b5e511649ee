"""Benchmark decontamination with suffix arrays over shards of the training texts.

Each task takes its documents in shards of a few megabytes. A shard's suffix array holds
the positions of its words, sorted by the words that follow. Every suffix of every
benchmark item is looked up there by binary search, all at once, which gives the places
where its next ``window`` words occur verbatim. Neighbouring places of the same item join
into longest matches. Documents never leave their task, so nothing is shuffled.

The array is sparse: words that no benchmark item contains cannot begin or be part of a
match, so they share one letter and positions that hold one are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.word_arrays import byte_class, text_blocks, word_hashes

#: ASCII letters and digits, and all other characters, form words; other ASCII ends them.
_VALUES = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_MATCHES = "array<struct<item_id: {0}, word: long, item_word: long, n_words: long>>"


@dataclass(frozen=True)
class Suffixes:
    """Benchmark suffixes as rows of letters: ``letters[i]`` has the next ``window`` words of
    suffix ``i``, zero beyond its ``size``. Items shorter than the window have one suffix."""

    words: np.ndarray
    letters: np.ndarray
    size: np.ndarray
    item: np.ndarray
    item_word: np.ndarray


def benchmark_suffixes(texts: pa.Array, window: int) -> Suffixes:
    """The suffixes of benchmark ``texts`` that hold a whole window; an item is its position."""
    hashes, at = word_hashes(texts, _VALUES)
    words = np.unique(hashes)
    letter = np.searchsorted(words, hashes) + 1
    size = np.diff(at)
    length = np.minimum(size, window)
    count = np.where(size > 0, size - length + 1, 0)
    item = np.repeat(np.arange(len(size)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    reach = np.arange(window)
    index = np.minimum((at[:-1][item] + place)[:, None] + reach, max(0, len(letter) - 1))
    letters = np.where(reach < length[item][:, None], letter[index] if len(letter) else 0, 0)
    return Suffixes(words, letters, length[item], item, place)


def _packed(letters: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """Letters in order, as many in each 64-bit integer as fit, so that integers sort alike."""
    each = 64 // bits
    out = []
    for at in range(0, len(letters), each):
        key = np.zeros(len(letters[0]), dtype=np.uint64)
        for i in range(each):
            key <<= np.uint64(bits)
            if at + i < len(letters):
                key |= letters[at + i].astype(np.uint64)
        out.append(key)
    return out


def _places(keys: list[np.ndarray], wanted: list[np.ndarray], right: bool) -> np.ndarray:
    """Binary search of all ``wanted`` rows in the sorted rows of ``keys`` at once."""
    low = np.zeros(len(wanted[0]), dtype=np.int64)
    high = np.full(len(wanted[0]), len(keys[0]), dtype=np.int64)
    while (open_ := low < high).any():
        mid = np.where(open_, (low + high) // 2, 0)
        less, same = np.zeros(len(mid), dtype=bool), np.ones(len(mid), dtype=bool)
        for k, w in zip(keys, wanted, strict=True):
            less |= same & (k[mid] < w)
            same &= k[mid] == w
        up = open_ & (less | same if right else less)
        low, high = np.where(up, mid + 1, low), np.where(open_ & ~up, mid, high)
    return low


def find_matches(hashes: np.ndarray, at: np.ndarray, tests: Suffixes) -> np.ndarray:
    """Where benchmark windows occur in one shard: rows (word of the shard, suffix), sorted by
    word. ``at`` tells where each document's words begin; matches never span two."""
    if not len(tests.words) or not len(hashes):
        return np.zeros((0, 2), dtype=np.int64)
    found = np.minimum(np.searchsorted(tests.words, hashes), len(tests.words) - 1)
    window = tests.letters.shape[1]
    letter = np.zeros(len(hashes) + len(at) + window, dtype=np.int64)
    # A zero after each document keeps its suffixes from running into the next.
    spot = np.arange(len(hashes)) + np.repeat(np.arange(len(at) - 1), np.diff(at))
    letter[spot] = np.where(tests.words[found] == hashes, found + 1, 0)
    bits = int(len(tests.words) + 1).bit_length()
    result = []
    for size in np.unique(tests.size):
        whole = letter[spot] > 0
        shortest = min(int(size), 2)
        for i in range(1, shortest):
            whole &= letter[spot + i] > 0
        start = np.flatnonzero(whole)
        keys = _packed([letter[spot[start] + i] for i in range(size)], bits)
        order = np.lexsort(keys[::-1])  # the suffix array
        keys, start = [k[order] for k in keys], start[order]
        own = np.flatnonzero(tests.size == size)
        wanted = _packed(list(tests.letters[own, :size].T), bits)
        first, last = _places(keys, wanted, False), _places(keys, wanted, True)
        n = last - first
        index = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        result.append(np.stack([start[index], np.repeat(own, n)], axis=1))
    rows = np.concatenate(result)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def _longest(rows: np.ndarray, tests: Suffixes) -> np.ndarray:
    """Join windows of one item that go on word by word: rows (item, word, item word, words)."""
    if not len(rows):
        return np.zeros((0, 4), dtype=np.int64)
    word, suffix = rows[:, 0], rows[:, 1]
    item, place, size = tests.item[suffix], tests.item_word[suffix], tests.size[suffix]
    order = np.lexsort((word, word - place, item))
    item, word, place, size = item[order], word[order], place[order], size[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (np.diff(word) != 1) | (np.diff(word - place) != 0)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(order)) - 1
    return np.stack([item[head], word[head], place[head], word[tail] - word[head] + size[tail]], axis=1)


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id",
                    text: str = "text", part_bytes: int = 64_000_000) -> DataFrame:
    """For each row of ``docs``: ``key``, ``n_words``, ``n_hit`` (words inside any match) and
    ``matches``, the longest verbatim matches with ``benchmark`` (``item_id``, ``text``).

    A match has ``window`` words or more; an item with fewer is matched whole. Null texts have
    no words and null item ids are left out. The benchmark travels to every task in parts of
    about ``part_bytes``; with several parts, each reads ``docs`` once and their matches are
    joined. Rows with the same key and text have the same matches.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    if parts == 1:
        return _match_items(docs, items, window, key, text)
    rows = docs.select(F.struct(F.col(key).alias("key"), F.md5(text).alias("text")).alias("_row"), text)
    of_part = F.pmod(F.xxhash64("text"), F.lit(parts))
    found = [_match_items(rows, items.filter(of_part == i), window, "_row", text) for i in range(parts)]
    more = found[1].select("_row", "matches")
    for other in found[2:]:
        more = more.union(other.select("_row", "matches"))
    more = (more.filter(F.size("matches") > 0).groupBy("_row")
            .agg(F.array_distinct(F.flatten(F.collect_list("matches"))).alias("_more")))
    by_word = F.transform(F.concat("matches", F.coalesce("_more", F.array())),
                          lambda m: F.struct(m.word, m.item_id, m.item_word, m.n_words))
    matches = F.transform(F.array_sort(by_word),
                          lambda m: F.struct(m.item_id, m.word, m.item_word, m.n_words))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, m: Column) -> Column:
        end = F.greatest(seen.end, m.word + m.n_words)
        return F.struct(end.alias("end"), (seen.n + end - F.greatest(seen.end, m.word)).alias("n"))

    return (found[0].join(more, "_row", "left").withColumn("matches", matches)
            .select(F.col("_row.key").alias(key), "n_words",
                    F.aggregate("matches", none, add, lambda seen: seen.n).alias("n_hit"), "matches"))


def _match_items(docs: DataFrame, items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """``match_benchmark`` with ``items`` that fit every task."""
    rows = sorted(items.collect())
    ids = [r["item_id"] for r in rows]
    tests = benchmark_suffixes(pa.array([r["text"] for r in rows], pa.string()), window)
    item_type = items.schema["item_id"].dataType
    arrow_id = pa.string() if isinstance(item_type, T.StringType) else pa.int64()
    match = pa.list_(pa.struct([("item_id", arrow_id), ("word", pa.int64()),
                                ("item_word", pa.int64()), ("n_words", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_blocks(batches, 1):
            hashes, at = word_hashes(b.column(1), _VALUES)
            runs = _longest(find_matches(hashes, at, tests), tests)
            edge = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(edge, runs[:, 1], 1)
            np.add.at(edge, runs[:, 1] + runs[:, 3], -1)
            hit = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:-1] > 0)])
            runs = runs[np.lexsort((runs[:, 0], runs[:, 1]))]
            doc = np.searchsorted(at, runs[:, 1], side="right") - 1
            found: list[list[dict]] = [[] for _ in range(b.num_rows)]
            for d, (item, word, place, n) in zip(doc.tolist(), runs.tolist(), strict=True):
                found[d].append({"item_id": ids[item], "word": word - int(at[d]),
                                 "item_word": place, "n_words": n})
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(np.diff(at)), pa.array(hit[at[1:]] - hit[at[:-1]]),
                 pa.array(found, match)], [key, "n_words", "n_hit", "matches"])

    return docs.select(key, text).mapInArrow(
        search, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, n_hit long, "
        f"matches {_MATCHES.format(item_type.simpleString())}")


def contaminated() -> Column:
    """Whether a document counts as contaminated: a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how much of it stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = match_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
