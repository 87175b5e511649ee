"""Mix sources to target weights by systematic sampling.

Every source has a target, a number of words. Its documents are expected ``target / size``
times each, which may be a fraction. The expected copies are summed up along the source, a
random offset is added, and a document is emitted once for each whole number that the sum
crosses at it. Documents lie in order of size, so those of every size are taken at the same
rate, and what is taken differs from the target by less than the longest document.

The order, the offsets and the sums are fixed by the data and the seed, so reruns agree. Sums
are decimals: no document gets more copies than expected, rounded up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordered import global_row_index

WEIGHTS = (1, 2, 3)
_PARTS = 32  # rows of one source are joined in so many parts


def target_sizes(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with the ``target`` of each.

    Sources in code point order, null last, have the given weights in turn and share the sum of
    all sizes by them. No target exceeds ``most`` times its source's size; the excess is shared
    again by weight until none does.
    """
    ranked = global_row_index(sources.withColumn("no_source", F.col("source").isNull()),
                              ["no_source", "source"], "place").drop("no_source")
    turn = F.col("place") % len(weights) + 1
    weighed = (ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
               .withColumn("cap", most * F.col("source_size")).drop("place").checkpoint())
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:  # ``share`` is the target of weight 1; it grows until no more sources are full
        is_full = F.col("cap") <= share * F.col("weight")
        n, held, open_weight = weighed.agg(
            F.count(F.when(is_full, 1)), F.sum(F.when(is_full, F.col("cap"))),
            F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not open_weight:
            break
        share, full = (total - (held or 0)) / open_weight, n
    return weighed.select("source", "source_size", F.least(
        F.col("cap").cast("double"), share * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each of ``docs``: ``key``, ``source``, ``size`` in words,
    ``source_size``, ``target`` of the source and ``copies``, at most ``most``.

    A null text has no words; documents without words are taken like others. Rows with equal
    keys are documents of their own.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        words.cast("long").alias("size")).checkpoint()
    placed = global_row_index(sized.withColumn("mixed", F.xxhash64("key", F.lit(seed))),
                              ["source", "size", "mixed", "key"], "place")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           F.min("place").alias("first")).checkpoint()
    targets = target_sizes(sources.select("source", "source_size"), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    known = (sources.select(F.col("source").alias("s"), "first")
             .join(targets, F.col("s").eqNullSafe(F.col("source")))
             .select("s", "source_size", "target", "first", rate.cast("decimal(20,18)").alias("rate"),
                     offset.cast("decimal(19,18)").alias("offset"),
                     F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("p")))
    joined = placed.withColumn("part", F.pmod("mixed", F.lit(_PARTS)).cast("int")).join(
        known, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    place = F.col("place") - F.col("first")

    def crossed(n):
        return F.floor(n.cast("decimal(15,0)") * F.col("rate") + F.col("offset"))
    return joined.select(F.col("key").alias(key), "source", "size", "source_size", "target",
                         (crossed(place + 1) - crossed(place)).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source")
