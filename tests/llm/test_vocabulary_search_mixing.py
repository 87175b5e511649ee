"""Spelling groups, ranked search and source mixing against plain versions, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import lexical_search, mixing, spelling

SCHEMA = "doc_id long, text string, source string, n long, word string, score double"


def documents(spark, rows):
    """Documents with columns whose names some results have too."""
    return spark.createDataFrame([(i, t, s, 7, "x", 0.5) for i, t, s in rows], SCHEMA).repartition(3)


# ------------------------------------------------------------------- spelling

def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(words: list[str], factor: int = 10) -> dict:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= factor * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found_groups(df) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("symbols", [2, 6])
def test_groups_equal_all_pairs(spark, symbols):
    rng = random.Random(3)
    stems = ["aabbaabb", "banananas", "misspell", "élégants", "straßenbau", "aaaaaaaa", "abababab"]
    words = []
    for stem in stems:
        words += [stem] * 400
        for _ in range(60):  # variants and variants of variants
            w, n = stem, rng.choice([2, 3, 30])
            for _ in range(rng.choice([1, 1, 2])):
                i, c = rng.randrange(len(w) + 1), rng.choice("abé")
                w = rng.choice([w[:i] + c + w[i:], w[:i] + w[i + 1:], w[:i] + c + w[i + 1:]])
            words += [w] * n
    long = "ab" * 100_000  # one word longer than the positions worked on at once
    words += [long] * 30 + [long[:-1]] * 2 + ["once" * 3] + ["shorts"] * 9
    rows = spark.createDataFrame([(w,) for w in [*words, None]], "word string")
    assert found_groups(spelling.group_spellings(rows, symbols=symbols)) == plain_groups(words)


def test_forms_lead_to_the_last_root(spark):
    words = ["letters"] * 2 + ["lettersa"] * 20 + ["lettersab"] * 200 + ["lettersabc"] * 2000
    got = found_groups(spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")))
    assert {w: g[1] for w, g in got.items()} == dict.fromkeys(got, "lettersabc")
    assert got["letters"][0] == "lettersa"


def test_letter_runs_of_odd_texts(spark):
    docs = documents(spark, [(1, "Élégante ABCDEFG1hijklmn short", "a"), (2, None, "a"), (3, "", None),
                             (4, "wordword " * 50_000, "a"), (4, "wordwördĀwordword", "a")])
    got = Counter((r.doc_id, r.word) for r in spelling.letter_runs(docs).collect())
    assert got == {(1, "Élégante"): 1, (1, "abcdefg"): 1, (1, "hijklmn"): 1, (4, "wordword"): 50_001,
                   (4, "wordwörd"): 1}
    assert spelling.group_spellings(spelling.letter_runs(docs.limit(0))).count() == 0


# --------------------------------------------------------------------- mixing

def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = left / max(1, sum(weight[s] for s in order if s not in full))
        new = {s for s in order if s not in full and share * weight[s] > 3 * sizes[s]}
        if not new:
            return {s: 3.0 * sizes[s] if s in full else share * weight[s] for s in order}
        full |= new


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(200), rng.choice(["a", "a", "a", "a", "b", "c", "é", None, "Z"]))
            for i in range(3000)]
    rows += [(5000, "one word", "tiny"), (5001, None, "empty"), (5002, "", "empty"), (7, "again", "a"), (7, "again", "a")]
    docs = documents(spark, rows)
    mixed = mixing.mix_sources(docs).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(i for i, _, _ in rows)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in mixed:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    assert sum(sizes.values()) == sum(len((t or "").split()) for _, t, _ in rows)
    targets = plain_targets(dict(sizes))
    for r in mixed:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], abs_tol=1e-6)
    for s, target in targets.items():
        assert abs(taken[s] - target) <= longest[s]
    assert sorted(mixed, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)


def test_mix_of_nothing(spark):
    docs = documents(spark, [(1, None, None), (2, " \n", "a")])
    assert {(r.doc_id, r.size, r.copies) for r in mixing.mix_sources(docs).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# --------------------------------------------------------------------- search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> set:
    held = [(i, terms(t)) for i, t in docs]
    n = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // max(total, 1)
            scores.append((sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                               * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                               for t, k in terms(text).items() if t in c), i))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1]))[:top]
        out |= {(item, rank, i, s) for rank, (s, i) in enumerate(best, 1)}
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]

    def text(size):
        return " ".join(rng.choices(vocabulary, weights, k=size))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[3][1]) for i in range(60)]  # more equal texts than a result holds
    docs += [(3000, None), (3001, ""), (3002, "é Ünits, w5-W7 w5"), (3003, text(50_000))]
    items = [(i, text(rng.randrange(1, 30))) for i in range(30)]
    items += [(50, docs[3][1]), (51, "unheard of"), (52, None), (53, "W5 w5 ÜNITS Ünits")]
    table = documents(spark, [(i, t, "s") for i, t in docs])
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = plain_search(docs, items, 20)
    got = lexical_search.search(table, queries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == want
    parts = lexical_search.search(table, queries, block_terms=100)
    assert {tuple(r) for r in parts.collect()} == want
    assert lexical_search.search(table.limit(0), queries).count() == 0
    assert lexical_search.search(table, queries.limit(0)).count() == 0


def test_bound_of_a_pair_is_tighter_and_holds():
    texts = ["a"] * 5 + ["b"] * 5 + ["a b " + "c " * 200, "c"]
    known = np.unique(lexical_search.word_hashes(pa.array(["a b c"]), lexical_search._VALUES)[0])
    shard = lexical_search.Shard.of(list(range(len(texts))), pa.array(texts), known)
    a, b, c = (int(np.searchsorted(known, lexical_search.word_hashes(pa.array([t]), lexical_search._VALUES)[0])[0])
               for t in "abc")
    held = np.diff(shard.at)
    query = lexical_search.Query("q", np.array([a, b]), np.array([2, 1]))
    pair = lexical_search.pair_terms([query], 3, held)
    assert pair[a] == pair[b] >= 0 > pair[c]
    shard.weigh(lexical_search.Corpus(12, 212, np.array([1000, 1000, 1000])), pair)
    (most, _), = lexical_search.bounds(query, shard, pair)
    scores = lexical_search.candidates(query, shard, pair, 1)[1]
    assert scores.max() <= most < 2 * shard.most[a] + shard.most[b]
    assert not len(lexical_search.candidates(query, shard, pair, most + 1)[0])
