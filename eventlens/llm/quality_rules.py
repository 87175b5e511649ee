"""Quality rules whose limits follow the documents of each language and source.

Each text is measured (symbols, repeated lines and phrases, word length). A quantile
sketch of a measure counts documents in fixed buckets, each 2% wider than the one before.
Counts add up exactly in any order, so sketches per language and source merge into those of
a language and of the whole corpus, which serve groups too small for limits of their own,
and a repeated run gives the same verdicts. A quantile is at most 1% off.

A document is kept while each measure lies within its group's limits: the middle half of
the group, widened on both sides by a multiple of its spread. The spread counts as no less
than that of the measure over the whole corpus, so the limits adapt to a source, and a
source whose documents are all alike loses no ordinary ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = "[#*$%&|<>]"
#: Each measure with the least spread that its limits assume, whatever the corpus.
MEASURES = {"symbols_per_char": 0.01, "dup_lines_per_word": 0.02, "repeat_words_share": 0.1,
            "chars_per_word": 1.0}
_GROWTH = math.log(1.02)
_LEAST = 1e-6  # smaller shares share the bucket of zero
_SALTS = 64


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) == max(0, len(words) - 2):
        return 0
    total, covered = 0, 0  # covered: where the last repeated window ended
    for at, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def text_counts(text: str | None) -> tuple[int, int, int, int]:
    """Words, code points in words, repeated lines that hold a word, and repeated words.
    Words are what ASCII white space separates. A null text has none."""
    if not text:
        return 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()] if b"\n" in raw else []
    chars = len(text) - (len(raw) - sum(map(len, words)))
    return len(words), chars, len(lines) - len(set(lines)), _repeated(words)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``_COUNTS`` (long). Columns of ``docs`` with those
    names are replaced."""
    kept = [c for c in docs.columns if c != text and c not in _COUNTS]
    rows = docs.select(*kept, text, F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_SYMBOLS))
                       .cast("long").alias("n_symbols"))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    schema += "".join(f", {c} long" for c in ("n_symbols", "n_words", "word_chars", "n_dup_lines",
                                              "n_repeat_words"))[0 if kept else 2:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [text_counts(t.as_py()) for t in b.column(len(kept))]
            more = [pa.array([x[i] for x in found], pa.int64()) for i in range(4)]
            columns = [b.column(i) for i in range(len(kept))] + [b.column(len(kept) + 1), *more]
            yield pa.RecordBatch.from_arrays(
                columns, [*kept, "n_symbols", "n_words", "word_chars", "n_dup_lines",
                          "n_repeat_words"])

    return rows.mapInArrow(count, schema)


def _bucket(share: Column) -> Column:
    return F.when(share > _LEAST, F.ceil(F.log(share / _LEAST) / _GROWTH)).otherwise(0).cast("int")


def _quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """For each group of ``sketches`` (``keys``, ``measure``, ``bucket``, ``n``): the documents
    ``n``, and ``q``, a map from measure to its lower and upper quartile."""
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")  # a group has some hundred buckets at most
    upto, total = F.sum("n").over(group.orderBy("bucket")), F.sum("n").over(group)
    middle = F.when(F.col("bucket") == 0, 0.0).otherwise(
        F.exp((F.col("bucket") - 0.5) * _GROWTH) * _LEAST)
    at = lambda q: F.min(F.when(F.col("upto") >= F.col("total") * q, F.col("value")))
    return (merged.select(*keys, "measure", middle.alias("value"), upto.alias("upto"),
                          total.alias("total"))
            .groupBy(*keys, "measure")
            .agg(F.first("total").alias("n"), F.struct(at(0.25).alias("low"), at(0.75).alias("high"))
                 .alias("q"))
            .groupBy(*keys)
            .agg(F.first("n").alias("n"),
                 F.map_from_entries(F.collect_list(F.struct("measure", "q"))).alias("q")))


def apply_quality_rules(measured: DataFrame, group: tuple[str, str] = ("lang", "source"),
                        widen: float = 3.0, least_docs: int = 100) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that ``measure`` gave.

    ``base_failed``: under 50 words, or over half of the words repeat. Such documents are not
    kept and do not shape the limits. A group with fewer than ``least_docs`` others takes the
    limits of its language, and a language with fewer those of all. Null languages and
    sources are groups like others.
    """
    words = F.greatest("n_words", F.lit(1))
    shares = {"symbols_per_char": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
              "dup_lines_per_word": F.col("n_dup_lines") / words,
              "repeat_words_share": F.col("n_repeat_words") / words,
              "chars_per_word": F.col("word_chars") / words}
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lang, source = group
    rows = (measured.withColumn("base_failed", failed)
            .withColumns({"_lang": F.struct(F.col(lang)), "_source": F.struct(F.col(source)),
                          "_share": F.struct(*[v.alias(k) for k, v in shares.items()])}))
    good = rows.filter(~F.col("base_failed"))
    own = (good.select("_lang", "_source", F.explode(F.array(*[
               F.struct(F.lit(m).alias("measure"), _bucket(F.col(f"_share.{m}")).alias("bucket"))
               for m in MEASURES])).alias("x"))
           .groupBy("_lang", "_source", "x.measure", "x.bucket").agg(F.count(F.lit(1)).alias("n"))
           .checkpoint())  # small, and read for three levels
    enough = F.col("n") >= least_docs
    of_own = _quartiles(own, ["_lang", "_source"]).filter(enough)
    of_lang = _quartiles(own, ["_lang"]).filter(enough)
    overall = F.broadcast(_quartiles(own, []).select(F.col("q").alias("_all")))  # one row
    # A group may hold a third of all rows, so its limits are repeated and its rows dealt out.
    salt = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt")
    rows = (rows.withColumn("_salt", F.pmod(F.xxhash64(*measured.columns), F.lit(_SALTS)).cast("int"))
            .join(of_own.select("_lang", "_source", F.col("q").alias("_own"), salt),
                  ["_lang", "_source", "_salt"], "left")
            .join(of_lang.select("_lang", F.col("q").alias("_of_lang"), salt),
                  ["_lang", "_salt"], "left")
            .join(overall, how="left"))
    limits = F.coalesce("_own", "_of_lang", "_all")
    within = F.lit(True)
    for m, least in MEASURES.items():
        q, of_all = limits[m], F.col("_all")[m]
        spread = widen * F.greatest(q["high"] - q["low"], of_all["high"] - of_all["low"], F.lit(least))
        within &= F.col(f"_share.{m}").between(q["low"] - spread, q["high"] + spread)
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    return rows.select(*[c for c in measured.columns if c not in ("base_failed", "kept")],
                       "base_failed", kept.alias("kept"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    measured = measure(docs).checkpoint()  # read twice: for the limits and for the verdicts
    return apply_quality_rules(measured).select("doc_id", *_COUNTS, "base_failed", "kept")
