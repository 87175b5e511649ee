"""Find secrets in texts: known patterns, and strings that look random.

Known patterns are assignments to names such as ``password``, access key ids, and long
hexadecimal strings. Beyond these, a window slides over every long run of key-like
characters; its Shannon entropy follows from character counts that change by two entries
a step. A run is a secret when some window exceeds the limit of the run's character class
and no allow-list entry explains the run.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_WINDOW = 20
_TERM = [0.0, *(n * log2(n) for n in range(1, _WINDOW + 1))]
#: Character classes with the bits per character that a window of 20 must exceed.
CLASSES = [(re.compile(r"[0-9]+"), None), (re.compile(r"[0-9A-Fa-f]+"), 2.9),
           (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).+"), 3.6),
           (re.compile(r"(?=.*[a-z])(?=.*[A-Z].*[A-Z]).+"), 3.9)]
#: Runs that only look random: example values, paths, identifiers in words, version ids.
ALLOWED = [re.compile(p) for p in (
    r"(?i).*(example|sample|dummy|placeholder|changeme|xxxx).*",
    # Possessive repeats: with others a failing match tries every way to split a run of signs.
    r"[A-Za-z]?+[a-z]*+([/_=+-]++[A-Za-z]?+[a-z]*+)*+[0-9]{0,4}",
    r"(/?[A-Za-z]+[0-9]{0,4})(/[A-Za-z]*[0-9]{0,4})+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")]


def highest_entropy(run: str) -> float:
    """The largest Shannon entropy, in bits a character, of any window of 20 in ``run``."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the window's counts
    most = 0.0
    for at, c in enumerate(run):
        n = counts.get(c, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[c] = n + 1
        if at >= _WINDOW:
            old = run[at - _WINDOW]
            n = counts[old]
            total += _TERM[n - 1] - _TERM[n]
            counts[old] = n - 1
        if at >= _WINDOW - 1:
            most = max(most, log2(_WINDOW) - total / _WINDOW)
    return most


def _looks_random(run: str) -> bool:
    if any(p.fullmatch(run) for p in ALLOWED):
        return False
    limit = next((limit for kind, limit in CLASSES if kind.fullmatch(run)), None)
    return limit is not None and highest_entropy(run) > limit


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, index in ``KINDS``) of every secret in ``text``, sorted; code points, end
    exclusive. High-entropy runs that touch a known pattern are not reported again. A null
    text has none."""
    if not text:
        return []
    found = [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    known = sorted(found)
    begins = [begin for begin, _, _ in known]
    ends = list(accumulate((end for _, end, _ in known), max))  # the furthest end so far
    for m in _CANDIDATE.finditer(text):
        run, (a, b) = m[0], m.span()
        if not (run.isalpha() and run[1:].islower()) and _looks_random(run):
            before = bisect_left(begins, b)
            if not before or ends[before - 1] <= a:
                found.append((a, b, 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def mask_secrets(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every secret, and secrets that overlap it, replaced by one ``mark``."""
    out, at = [], 0
    for begin, end, _ in find_secrets(text):
        if begin >= at:
            out += [text[at:begin], mark]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, an array of (start, end, kind), for each row of ``docs``."""
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                   ("kind", pa.string())]))
        for b in batches:
            spans = [[{"start": s, "end": e, "kind": KINDS[k]} for s, e, k in find_secrets(t.as_py())]
                     for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, span)], [key, "spans"])

    return docs.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, spans array<struct<start: long, end: long, kind: string>>")


def mask_secrets_in(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``mask_secrets`` applied to every text; rows and other columns stay."""
    at = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.set_column(at, text, pa.array([mask_secrets(t.as_py()) for t in b.column(at)], pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the secrets found: counts and a digest of the known patterns, and all
    spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    shown = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return scan_secrets(docs).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(shown(known), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))
