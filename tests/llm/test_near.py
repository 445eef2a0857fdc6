"""Fingerprints, spelling variants and hard negatives on small rows made up for the tests, held against brute-force versions."""

import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import negatives, simhash, spelling

rng = random.Random(5)
WORDS = [a + b + c for a in "ka lo mi ru".split() for b in "ra lin dos".split() for c in "met pu qua zi bel".split()]


def near_texts():
    """Odd texts, and copies of a text with one to three words changed."""
    base = [rng.choice(WORDS) for _ in range(150)]
    copies = []
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(150)] = rng.choice(WORDS)
        copies.append("  ".join(words).upper())
    others = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    return [None, "", " \n\t", "One", "one TWO three", "ß É 日本", " ".join(base * 30), " ".join(base), " ".join(base), *copies, *others]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items, linked):
    root = {i: i for i in items}
    for a in items:
        for b in items:
            if root[a] != root[b] and linked(items[a], items[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("block", [simhash.BLOCK, 10])  # the smaller one deals large buckets to several tasks
def test_near_copies_by_fingerprint(spark, block):
    texts = {i * 2 + 3: t for i, t in enumerate(near_texts())}
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in texts.items()], "doc_id long, text string, component_id long, part int")
    prints = {i: fingerprint(t) for i, t in texts.items()}
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(set(want.values())) < len(want) - 20  # a fair share of the texts is linked
    without_id = docs.where("doc_id = 17").withColumn("doc_id", F.lit(None).cast("long"))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_copies(docs.union(without_id), block=block).collect()}
    assert got.pop(None) == (prints[17], want[17])
    assert got == {i: (prints[i], want[i]) for i in texts}


def test_no_near_copies_without_documents(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_every_plan_finds_all_near_fingerprints():
    random_bits = np.random.default_rng(1)
    base = random_bits.integers(0, 1 << 63, 300, dtype=np.uint64)
    for total in (10, 10**5, 10**9, 10**13):
        parts = simhash.plan(base, total, 4)
        for _ in range(2000):
            change = sum(1 << int(b) for b in random_bits.choice(64, 4, replace=False))
            assert any((change & p.mask).bit_count() <= p.threshold for p in parts)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 5])  # the smaller one deals common halves to several indexes
def test_spelling_variants(spark, index_words):
    # Made-up words and misspellings of them, with accents, repeated letters and a very long one.
    base = ["category", "aaaaaaaa", "éléphant", "separate", "xy", "l" * 3000 + "o", "categories"]
    counts = {}
    for word in base:
        counts[word] = rng.randint(100, 5000)
        for _ in range(12):
            k = rng.randrange(len(word))
            other = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abé") + word[k:], word[:k] + rng.choice("abé") + word[k + 1 :]])
            counts.setdefault(other, rng.choice([2, 3, 30, 300]))
    counts = {w: n for w, n in counts.items() if len(w) > 1}
    near = {w: [u for u in counts if u != w and one_apart(w, u)] for w in counts}
    form = {w: min(near[w], key=lambda u: (-counts[u], u), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 0) for w in counts] + [(None, 5, 0), ("a", 9, 0), ("", 9, 0)]
    got = spelling.variants(spark.createDataFrame(rows, "word string, n long, near int"), index_words=index_words)
    assert {tuple(r) for r in got.collect()} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in counts) or any(form.values())


def test_no_spelling_variants_without_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).isEmpty()
    counted = spelling.word_counts(spark.createDataFrame([("Elephant",), ("Elephant",), ("elephant",), ("short",), ("short",), (None,)], "word string"))
    assert [tuple(r) for r in counted.collect()] == [("Elephant", 2)]


@pytest.mark.parametrize("blocks", [(2048, 32_768, 1024), (4, 30, 7)])
def test_hard_negatives(spark, monkeypatch, blocks):
    for name, size in zip(("ANCHOR_BLOCK", "ROW_BLOCK", "CHUNK"), blocks):
        monkeypatch.setattr(negatives, name, size)
    values = np.random.default_rng(2)
    centres = values.normal(size=(4, 6))
    rows = [(i, i % 3, (centres[i % 4] + values.normal(size=6) / 2).round(1).tolist()) for i in range(150)]
    rows += [(i, 1, rows[7][2]) for i in range(200, 230)]  # copies, so scores tie
    odd = [(300, 1, None), (301, None, rows[0][2]), (302, 1, [float("nan")] * 6), (303, 1, [None] * 6), (304, 1, [1.0]), (305, 1, []), (306, 2, [0.0] * 6), (None, 1, rows[0][2])]
    df = spark.createDataFrame([(*r, 5) for r in rows + odd + rows[:5]], "key long, label int, v array<double>, id int")
    usable = rows + [odd[6]]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    v = np.array([[math.floor(256 * x) for x in r[2]] for r in usable])
    want = set()
    for i in np.flatnonzero(ids % 5 == 0):
        scores = v @ v[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            hard = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            want |= {(ids[i], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(hard[:3])}
    found = negatives.hard_negatives(negatives.quantised(df, "key", "label", "v"), F.col("id") % 5 == 0).collect()
    assert len(want) > 100 and len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_no_hard_negatives_without_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(negatives.quantised(none, "vec_id", "label", "embedding"), F.col("id") > 0).isEmpty()
