"""Document quality learned from preference pairs (Bradley-Terry).

Labelled documents give pairs of a good and a poor one. The chance that the first is
preferred is the logistic function of the difference of their scores, and a score is
linear in a document's features, so the weights follow from logistic loss on feature
differences. The score below which documents are rejected is the quantile of the labelled
scores at the share of poor labels. Scores are then moved to 0..1 with that quantile at a
fixed threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.quality_rules import text_counts

THRESHOLD = 0.3
_MARKS = re.compile(r"[#*$%&|<>!?=~^\\{}]")
_UPPER = re.compile(r"[A-ZÀ-Þ]")
_DIGIT = re.compile(r"[0-9]")
FEATURES = ["log_words", "chars_per_word", "marks", "upper", "digits", "distinct_words",
            "repeat_words", "dup_lines", "single_signs"]


def features(text: str | None) -> list[float]:
    """``FEATURES`` of a text; shares lie in 0..1. A null or blank text gives zeros, and 1 for
    distinct words."""
    n, chars, dup_lines, repeats = text_counts(text)
    if not n:
        return [0.0] * 5 + [1.0] + [0.0] * 3
    words = text.split()
    count = lambda p: len(p.findall(text)) / chars
    # Distinct words among every 200, so that long texts compare with short ones.
    blocks = [words[at:at + 200] for at in range(0, len(words), 200)]
    distinct = sum(len(set(b)) for b in blocks) / max(1, len(words))
    return [log(1 + n), min(chars / n, 50.0), count(_MARKS), count(_UPPER), count(_DIGIT),
            distinct, repeats / n, dup_lines / n, sum(len(w) == 1 for w in words) / n]


def with_features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the array ``features`` for each row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = pa.array([features(t.as_py()) for t in b.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column(0), rows], [key, "features"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(measure, f"`{key}` {kind}, features array<double>")


@dataclass(frozen=True)
class Ranking:
    """``score`` is the logistic function of ``weights . features + offset``."""

    weights: list[float]
    offset: float

    def score(self, values: Column) -> Column:
        total = F.aggregate(F.zip_with(values, F.lit(self.weights), lambda x, w: x * w),
                            F.lit(self.offset), lambda a, x: a + x)
        return 1 / (1 + F.exp(-total))


def fit_ranking(x: np.ndarray, good: np.ndarray, pairs_each: int = 8, penalty: float = 1e-3,
                threshold: float = THRESHOLD, seed: int = 7) -> Ranking:
    """Learn from feature rows ``x`` and labels ``good``; each document of the rarer label meets
    ``pairs_each`` of the other. Without both labels every document scores 0.5."""
    if good.all() or not good.any():
        return Ranking([0.0] * x.shape[1], 0.0)
    spread = x.std(axis=0)
    scale = np.where(spread > 1e-9, spread, 1.0)
    a, b = np.flatnonzero(good), np.flatnonzero(~good)
    n = pairs_each * min(len(a), len(b))
    rng = np.random.default_rng(seed)
    pick = lambda rows: rng.permutation(np.resize(rng.permutation(rows), n))
    better = (x[pick(a)] - x[pick(b)]) / scale
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps on the mean logistic loss
        p = 1 / (1 + np.exp(np.clip(better @ w, -30, 30)))
        slope = penalty * w - better.T @ p / n
        bend = (better * (p * (1 - p))[:, None]).T @ better / n + penalty * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    w /= scale
    scores = x @ w
    cut = np.quantile(scores, (~good).mean())
    return Ranking(w.tolist(), float(log(threshold / (1 - threshold)) - cut))


def rank_documents(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` for each row of ``docs``.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 poor; null rows are left out). At most
    ``max_labels`` of them are used for training, those whose keys hash lowest.
    """
    found = with_features(docs, key, text).checkpoint()  # read for training and for scoring
    chosen = (labels.select(key, "quality").dropna().orderBy(F.xxhash64(key), key)
              .limit(max_labels))
    rows = found.join(F.broadcast(chosen), key).select("features", "quality", key).collect()
    rows.sort(key=lambda r: r[key])
    x = np.array([r.features for r in rows]).reshape(len(rows), len(FEATURES))
    ranking = fit_ranking(x, np.array([r.quality == 1 for r in rows], dtype=bool))
    return found.select(key, ranking.score(F.col("features")).alias("score"))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row's key, hashed as text, falls in one fold of ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of one fifth of the documents are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~in_fold("doc_id", 5, 0))
    return rank_documents(docs, labels).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
