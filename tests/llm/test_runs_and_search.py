"""Periodic runs, fingerprints and ranked search against plain Python.  All texts are made up."""

import math
import random
import re

import numpy as np
import pytest

from fleetlens.llm import fingerprints, lexical_search, periodic_runs


def slow_runs(words):
    """Every run, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smallest = next(q for q in range(1, length + 1) if stretch[q:] == stretch[:length - q])
            if end > start and length >= max(6, 4 * period) and smallest == period:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng):
    parts = []
    for _ in range(rng.randint(0, 6)):
        stretch = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 9))
        parts += (stretch * rng.randint(1, 8))[:rng.randint(1, 60)]
    return parts


def test_runs_equal_a_try_of_every_period(spark):
    rng = random.Random(1)
    lists = [looping(rng) for _ in range(600)] + [["a"] * 5, ["a"] * 6, list("ab") * 4, list("ab") * 3 + ["a"], ["x", *list("aab") * 40, "y"], []]
    docs = [(i, " \n".join(words)) for i, words in enumerate(lists)] + [(9000, None), (9001, ""), (9002, " \t"), (None, "b " * 7), (3, "\n".join(lists[3]))]
    texts = {i: (t or "").split() for i, t in docs}
    rows = periodic_runs.periodic_runs(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert len(rows) == len(docs) and sum(len(r.runs) for r in rows) > 500
    for row in rows:
        words = texts[row.doc_id]
        runs = slow_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_long_loop_is_one_run():
    rng = random.Random(2)
    words = [rng.randrange(40_000) for _ in range(50_000)] * 5
    numbers = np.array([1, 2, 3] + words + [4])
    assert periodic_runs.find_runs(numbers, np.zeros(len(numbers), int)).tolist() == [[3, 250_000, 50_000]]


def test_fingerprints_tell_likeness(spark):
    rng = random.Random(3)
    text = lambda: " ".join(rng.choices([f"w{i}" for i in range(500)], k=200))
    rows = [(i, a := text(), " ".join(a.split()[:100] + text().split()[:100]), text(), "extra") for i in range(200)] + [(900, None, "", "One", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, half string, other string, `a.b` string")
    prints = fingerprints.fingerprints(docs, {"text": "t", "half": "h", "other": "o"})
    assert prints.columns == ["doc_id", "a.b", "t", "h", "o"]
    near = prints.select("doc_id", fingerprints.likeness(prints.t, prints.h).alias("half"), fingerprints.likeness(prints.t, prints.o).alias("other")).collect()
    assert sum(r.half > r.other for r in near if r.doc_id < 900) >= 190 and next(r for r in near if r.doc_id == 900).half == 1
    assert fingerprints.fingerprint("A b  c") == fingerprints.fingerprint("a B\nc") != 0 == fingerprints.fingerprint(" ")
    assert fingerprints.fingerprints(docs.limit(0).select("text")).collect() == []


@pytest.mark.parametrize("cell", [4, 1024])
def test_near_documents_equal_every_distance(spark, monkeypatch, cell):
    monkeypatch.setattr(fingerprints, "CELL", cell)
    rng = random.Random(4)
    prints = []
    for _ in range(40):
        one = rng.getrandbits(64)
        prints += [one ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(rng.randint(1, 6))]
    crowd = rng.getrandbits(64)
    prints += [crowd ^ 1 << rng.randrange(6) for _ in range(60)] + [0, 0]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = fingerprints.near_documents(spark.createDataFrame([(signed(p),) for p in prints], "x long")).collect()
    want = {signed(p): (prints.count(p), sum((p ^ q).bit_count() <= 3 for q in prints) - 1) for p in prints}
    assert len(found) == len(want) and {r.bits: (r.documents, r.near) for r in found} == want


@pytest.mark.parametrize("frequent", [1, 10, 1000])
def test_every_document_gets_its_count_however_frequent(spark, monkeypatch, frequent):
    monkeypatch.setattr(fingerprints, "FREQUENT", frequent)
    prints = [5] * 40 + [4] * 3 + [-1, -2, 1 << 40] + [None] * 2
    rows = spark.createDataFrame([(i, p, -i, str(i)) for i, p in enumerate(prints)], "near long, bits long, documents long, `a.b` string")
    found = fingerprints.with_near_documents(rows, "bits")
    near = lambda p, q: p == q if p is None or q is None else ((p ^ q) & (1 << 64) - 1).bit_count() <= 3
    assert found.columns == [*rows.columns, "n_near"]
    assert sorted(map(tuple, found.collect())) == [(i, p, -i, str(i), sum(near(p, q) for q in prints) - 1) for i, p in enumerate(prints)]
    assert fingerprints.with_near_documents(rows.limit(0), "bits").collect() == []


def slow_search(docs, text, results):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, split(t)) for i, t in docs if i is not None and split(t)]
    total = sum(len(words) for _, words in held)
    scores = []
    for i, words in held:
        m, score = 10 + 90 * len(words) * len(held) // total, 0
        for term in set(split(text)):
            tf, df = words.count(term), sum(term in other for _, other in held)
            score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
        scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:results], 1)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 4)
    monkeypatch.setattr(lexical_search, "FIRST_STRATA", 2)
    rng = random.Random(5)
    vocabulary = [f"t{i}" for i in range(60)] + ["Été", "don't", "B2"]
    text = lambda most: " ".join(vocabulary[min(int(rng.expovariate(0.08)), 62)] for _ in range(rng.randint(1, most)))
    docs = [(i * 7 % 401, text(rng.choice([5, 40, 200]))) for i in range(401)] + [(500 + i, "same words t59 here") for i in range(15)]
    docs += [(600, None), (601, ""), (602, "-- !"), (None, "t1 t2")]
    items = [(i, text(8)) for i in range(7)] + [(7, "same HERE"), (8, None), (9, "unknown"), (7, "t1")]
    folder = lexical_search.fresh_dir(spark, "index")
    lexical_search.write_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), folder)
    found = lexical_search.search_index(spark, folder, spark.createDataFrame(items, "item_id int, text string")).collect()
    want = [(i, *row) for i, query in items for row in slow_search(docs, query, 10)]
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 80
    empty = spark.createDataFrame([], "item_id int, text string")
    assert lexical_search.search_index(spark, folder, empty).collect() == []
    folder = lexical_search.fresh_dir(spark, "index")
    lexical_search.write_index(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert lexical_search.search_index(spark, folder, spark.createDataFrame(items, "item_id int, text string")).collect() == []
