"""The corpus pipeline on a small corpus with planted copies, benchmark text and secrets."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from eventlens.llm.secrets import find_secrets

#: Made up for this test.
KEY = "api_key = 9f8e7d6c5b4a39281706"


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The smallest documents that the data folder has, and planted rows from id 9,000,000 on."""
    source, folder = data_dir("sf0.001"), str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    item = max((r.text or "" for r in spark.read.parquet(f"{source}/benchmark.parquet").collect()), key=len)
    whole = docs.filter("length(text) > 600").orderBy("doc_id").first()

    def planted(number: int | None, text: str | None):
        return docs.filter(F.col("doc_id") == whole.doc_id).withColumn(
            "doc_id", F.lit(number).cast(docs.schema["doc_id"].dataType)).withColumn("text", F.lit(text).cast("string"))

    for number, text in ((9_000_000, whole.text + " end"), (9_000_001, item), (9_000_002, None),
                         (9_000_003, whole.text[::-1] + " " + KEY), (None, "a row without an id")):
        docs = docs.unionByName(planted(number, text))
    docs.withColumn("score", F.lit(0.5)).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_drop_only_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").cache()
    stage = dict(corpus_pipeline.STAGES)
    texts = lambda df: {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}

    before = texts(docs)
    kept = stage["near duplicates"](spark, docs, corpus)
    assert kept.columns == docs.columns
    sets = {i: shingles(t) for i, t in before.items() if i is not None}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    assert root[9_000_000] != 9_000_000
    assert set(texts(kept)) == {i for i, r in root.items() if i == r} | {None}

    clean = texts(stage["benchmark decontamination"](spark, docs, corpus))
    assert 9_000_001 not in clean and {9_000_002, 9_000_003, None} <= set(clean)

    masked = texts(stage["secrets"](spark, docs, corpus))
    assert set(masked) == set(before) and not any(map(find_secrets, masked.values()))
    assert KEY in before[9_000_003] and KEY not in masked[9_000_003]


def test_every_token_of_the_last_stage_is_there_once(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).cache()
    whole = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n"), F.min("start").alias("first"))
    assert whole.filter("n != doc_tokens or first != 0").isEmpty()
    ids = {r.doc_id for r in whole.collect()}
    assert ids and not ids & {9_000_000, 9_000_001}


def test_pipeline_on_empty_tables(spark, corpus, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
