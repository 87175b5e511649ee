"""Spelling variants: words one letter apart, found over a reduced alphabet.

Letters are hashed to a few symbols, so the strings one edit away from a reduced word are few.
They are joined with the reduced vocabulary, and the pairs found are checked on the words
themselves. An edit changes one quarter of a word, so pairs must also share all letters of the
other three; this keeps the words that meet in one key few, however large the vocabulary.

Rows between the steps carry 64-bit hashes instead of words. Words whose hashes clash cost a
check more and no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.word_arrays import mix

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE = 0xD6E8FEB86659FD93
_PARTS = 4  # an edit changes one part of a word
_LETTERS = 1 << 17  # positions whose neighbours are made at once


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                shortest: int = 7) -> DataFrame:
    """``key`` and ``word`` for each run of at least ``shortest`` Latin letters in the whole
    ``text``, with A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return (docs.select(F.col(key).alias(key), F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", _UPPER, _UPPER.lower())))


class ReducedWords:
    """The words of one Arrow column as hashes over ``symbols`` symbols and over all letters. All
    arithmetic is modulo 2**64."""

    def __init__(self, words: pa.Array, symbols: int):
        self.size = np.array(pa.compute.utf8_length(words), dtype=np.int64)
        self._begin = np.cumsum(self.size) - self.size
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype="<u4")
        letter = mix(points.astype(np.uint64) + np.uint64(1))
        longest = int(self.size.max(initial=0)) + 2
        self._up = np.cumprod(np.append(np.uint64(1), np.full(longest, _BASE, np.uint64)))
        self._down = np.cumprod(np.append(np.uint64(1), np.full(longest, pow(_BASE, -1, 1 << 64), np.uint64)))
        self.value = mix(np.arange(1, symbols + 1, dtype=np.uint64))
        self._symbol = (letter >> np.uint64(33)) % np.uint64(symbols)
        place = np.arange(len(points)) - np.repeat(self._begin, self.size)
        self._reduced = np.append(np.uint64(0), np.cumsum(self.value[self._symbol] * self._up[place]))
        self._exact = np.append(np.uint64(0), np.cumsum(letter * self._up[place]))

    def _key(self, word: np.ndarray, reduced: np.ndarray, size: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The join key of a ``reduced`` word with ``size`` letters. It also holds all letters of
        ``word`` before and after the ``part`` that may differ."""
        begin = self._begin[word]
        first, last = part * size // _PARTS, size - (part + 1) * size // _PARTS
        end = begin + self.size[word]
        before = self._exact[begin + first] - self._exact[begin]
        after = (self._exact[end] - self._exact[end - last]) * self._down[self.size[word] - last]
        return mix(reduced + mix(before + mix(after + mix((size * _PARTS + part).astype(np.uint64)))))

    def own(self) -> tuple[np.ndarray, np.ndarray]:
        """(word, key) of every word and every part of it that may differ."""
        word = np.repeat(np.arange(len(self.size)), _PARTS)
        size, begin = self.size[word], self._begin[word]
        return word, self._key(word, self._reduced[begin + size] - self._reduced[begin], size,
                               np.arange(len(word)) % _PARTS)

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word, key) of what is one edit away from every reduced word, in bounded portions.

        Two words are near each other, so one of them has to reach the other: the longer one by a
        deletion, and of equally long ones that with the lower symbol by a replacement.
        """
        last = np.cumsum(self.size)
        for begin in range(0, int(last[-1]) if len(last) else 0, _LETTERS):
            at = np.arange(begin, min(begin + _LETTERS, int(last[-1])))
            yield self._edits(np.searchsorted(last, at, side="right"), at)

    def _edits(self, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All edits of the letters ``at``. Taking out either of two equal symbols side by side
        gives the same string: only the last such edit of each part is kept."""
        size, place = self.size[word], at - self._begin[word]
        here = self._symbol[at]
        begin, end = self._reduced[self._begin[word]], self._reduced[self._begin[word] + size]

        def part(place: np.ndarray, size: np.ndarray) -> np.ndarray:
            return (_PARTS * (np.minimum(place, size - 1) + 1) - 1) // size
        less = np.maximum(size - 1, 1)
        mine = part(place, less)
        new = (size > 1) & ((place + 1 == size) | (mine != part(place + 1, less))
                            | (here != np.append(self._symbol, here[-1:])[at + 1]))
        shorter = self._reduced[at] - begin + (end - self._reduced[at + 1]) * self._down[1]
        found = [(word[new], self._key(word[new], shorter[new], size[new] - 1, mine[new]))]
        mine = part(place, size)
        for s, value in enumerate(self.value):
            new = here < s
            other = (end - begin + (value - self.value[here]) * self._up[place])[new]
            found.append((word[new], self._key(word[new], other, size[new], mine[new])))
        return np.concatenate([w for w, _ in found]), np.concatenate([k for _, k in found])


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, in linear time."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same, end = 0, min(len(a), len(b))  # halve the distance to the first difference
    while same < end:
        middle = (same + end + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle - 1
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def near_words(vocabulary: DataFrame, symbols: int = 3) -> DataFrame:
    """All pairs ``word``, ``near`` of ``vocabulary`` that differ by one inserted, deleted or
    replaced letter, in both directions, with their counts ``n`` and ``near_n``.

    ``vocabulary`` holds each ``word`` once, with its count ``n`` and ``id``, a hash of it.
    """
    def keys(batches: Iterator[pa.RecordBatch], around: bool) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for b in batches:
                words = ReducedWords(b.column(0), symbols)
                ids = np.array(b.column(1))
                own = words.own()  # a letter may change and keep its symbol
                for word, key in chain([own], words.neighbours() if around else []):
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[word])],
                                                     ["key", "id"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs = zip(b.column(0).to_pylist(), b.column(2).to_pylist(), strict=True)
            yield b.filter(pa.array([one_edit(w, v) for w, v in pairs], pa.bool_()))

    rows = vocabulary.select("word", "id")
    around = rows.mapInArrow(lambda b: keys(b, True), "key long, id long")
    own = rows.mapInArrow(lambda b: keys(b, False), "key long, near_id long")
    pairs = around.join(own, "key").filter("id != near_id").select(
        F.least("id", "near_id").alias("id"), F.greatest("id", "near_id").alias("near_id")).distinct()
    near = vocabulary.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    checked = (pairs.join(vocabulary.select("id", "word", "n"), "id").join(near, "near_id")
               .select("word", "n", "near", "near_n")
               .mapInArrow(check, "word string, n long, near string, near_n long"))
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                    F.col("n").alias("near_n"))
    return checked.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the ``form`` of each word leads, step by step.

    Every round looks twice as far ahead as the one before. Forms grow at least tenfold in
    count with each step, so a few rounds reach all roots.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        new = steps.join(ahead, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        steps = new.select("word", "root")
        if new.filter("moved").isEmpty():
            return steps


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10,
                    symbols: int = 3) -> DataFrame:
    """The vocabulary of ``words`` (a row for each time that a ``word`` occurs) with the usual
    form of each rare variant.

    Words of at least ``shortest`` letters that occur ``least`` times or more take part; null
    words don't. ``form`` is the commonest word one letter away (of equals, the first in code
    point order) if it occurs ``factor`` times as often, else null. ``root`` follows the forms to
    the last one, and is the word itself if it has none. ``n`` counts a word, ``n_near`` the words
    one letter away, and ``form_n`` the form.
    """
    vocabulary = (words.filter(F.length("word") >= shortest).groupBy("word")
                  .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
                  .withColumn("id", F.xxhash64("word")).checkpoint())
    better = F.when(F.col("near_n") >= factor * F.col("n"), F.struct((-F.col("near_n")).alias("n"), "near"))
    near = (near_words(vocabulary, symbols).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(better).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"))
            .checkpoint())
    roots = _roots(near.filter("form is not null"))
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
