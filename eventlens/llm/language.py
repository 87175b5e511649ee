"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams (of one to four bytes) that both contain: the
kernel is the number of shared n-grams over the geometric mean of both numbers. N-grams are
hashed into a fixed number of places. A few hundred landmark texts span the feature space
(Nystroem), a ridge regression for each language against the rest is solved there, and
whole batches of texts are scored by matrix products. A long text would fill nearly all places
in any language, so it is scored in blocks over its whole length, and their mean counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.quality_ranking import in_fold

PLACES = 4096
_BLOCK = 8192  # characters
UNKNOWN = "und"


def presence(texts: Sequence[str | None]) -> np.ndarray:
    """One row for each text with 1 at the place of every n-gram it contains, 0 elsewhere."""
    out = np.zeros((len(texts), PLACES), dtype=np.float32)
    for row, text in zip(out, texts, strict=True):
        raw = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
        x = raw.astype(np.uint32)
        gram = np.zeros(len(x), dtype=np.uint32)
        for n in range(1, 5):
            if len(x) < n:
                break
            gram = gram[:len(x) - n + 1] * np.uint32(257) + x[n - 1:] + np.uint32(1)
            row[(gram * np.uint32(2654435761)) >> np.uint32(20)] = 1
    return out


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """Every text's number with each of its blocks, which are of about equal length."""
    for i, text in enumerate(texts):
        text = text or ""
        n = max(1, -(-len(text) // _BLOCK))
        for k in range(n):
            yield i, text[len(text) * k // n:len(text) * (k + 1) // n]


@dataclass(frozen=True)
class LanguageModel:
    """``landmarks`` holds normalised presence rows, ``weights`` a column for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a score from 0 to 1. A text that is null or has no
        letter is ``und`` with score 0; of equal languages the alphabetically first wins."""
        values, count = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        blocks = _blocks(texts)
        while some := list(islice(blocks, 256)):
            at, parts = zip(*some, strict=True)
            np.add.at(values, list(at), _kernel(presence(parts), self.landmarks) @ self.weights)
            np.add.at(count, list(at), 1)
        values /= np.maximum(count, 1)
        share = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
        share /= share.sum(axis=1, keepdims=True)
        best = values.argmax(axis=1)
        known = [any(map(str.isalpha, t or "")) for t in texts]
        return ([self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)],
                [float(share[r, i]) if k else 0.0
                 for r, (i, k) in enumerate(zip(best, known, strict=True))])


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return _normal(rows) @ landmarks.T


def fit_language_model(texts: list[str], languages: list[str], landmarks: int = 256,
                       penalty: float = 1e-2) -> LanguageModel:
    """Learn from labelled texts; landmarks are taken in turn from each language."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1, PLACES), np.float32), np.zeros((1, 1)))
    at, parts = zip(*_blocks(texts), strict=True)
    own = np.array(at)  # the text of each block
    nth = np.arange(len(own)) - np.searchsorted(own, own)
    first = np.argsort(nth, kind="stable")  # first blocks lead, so many texts give landmarks
    rows, own = presence([parts[i] for i in first]), own[first]
    label = np.array([names.index(x) for x in languages])[own]
    turn = np.zeros(len(label), dtype=int)
    for i in range(len(names)):
        turn[label == i] = np.arange((label == i).sum())
    marks = _normal(rows[np.lexsort((label, turn))[:landmarks]])
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = value > 1e-6 * value.max()
    root = vector[:, use] / np.sqrt(value[use])  # to coordinates whose products are the kernel
    x = _kernel(rows, marks) @ root
    # Each language weighs the same, however many texts it has, and so does each of its texts.
    weight = 1 / np.bincount(own)[own]
    weight /= np.bincount(label, weight)[label] * len(names)
    y = np.eye(len(names))[label]
    ridge = (x * weight[:, None]).T @ x + penalty / len(texts) * np.eye(x.shape[1])
    return LanguageModel(names, marks, (root @ np.linalg.solve(
        ridge, (x * weight[:, None]).T @ y)).astype(np.float32))


def identify_languages(docs: DataFrame, labelled: DataFrame, max_texts: int = 4000,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for each row of ``docs``.

    ``labelled`` has ``key``, ``text`` and ``lang``. The model is fitted on at most ``max_texts``
    of its rows that have both, those whose keys hash lowest; only they reach the driver.
    """
    ids = (labelled.filter(F.col("lang").isNotNull() & F.col(text).isNotNull())
           .select(key, "lang").orderBy(F.xxhash64(key), key).limit(max_texts))
    rows = labelled.select(key, text).join(F.broadcast(ids), key).select(key, text, "lang").collect()
    rows.sort(key=lambda r: r[key])
    model = fit_language_model([r[text] for r in rows], [r["lang"] for r in rows])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                b = batch.slice(at, 256)
                names, scores = model.predict(b.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names), pa.array(scores)],
                                                 [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        predict, f"`{key}` {kind}, lang_pred string, score double")


def identified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, docs.filter(~in_fold("doc_id", 4, 2))).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
