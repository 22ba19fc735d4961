import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from fleetlens.llm import suffix_dedup
from fleetlens.llm.suffix_sort import suffix_ranks


LAST = (1 << 63) - 1


def expected(rows):
    """Removed spans by a table of all passages."""
    first = {}
    raws = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for i, raw in raws:
        for at in range(len(raw) - 49):
            first[raw[at:at + 50]] = min(i, first.get(raw[at:at + 50], i))
    out = []
    for i, raw in raws:
        gone = [False] * len(raw)
        for at in range(len(raw) - 49):
            if first[raw[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        out.append((i, len(raw), sum(gone), sum(g and not b for g, b in zip(gone, [False, *gone])),
                    bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out)


def invented_rows(seed):
    """Made-up texts with copies, shared passages, long runs of one letter and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(8)]
    rows = [(i, " ".join(rng.choice([word(), word(), rng.choice(passages)]) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    rows += [(100 + i, rows[rng.randrange(60)][1]) for i in range(20)] + [(i, passages[0] * 3) for i in (5, 5, None, None)]
    return rows + [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 50), (204, "x" * 3000), (205, "é" * 90)]


@pytest.mark.parametrize("block_bytes, max_pieces", [(1 << 22, 4096), (2000, 4096), (2000, 1)])
def test_removes_what_earlier_documents_have(spark, block_bytes, max_pieces):
    rows = invented_rows(block_bytes + max_pieces)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = suffix_dedup.remove_repeats(docs, block_bytes, max_pieces).collect()
    assert sorted((LAST if r.doc_id is None else r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed),
                   len(r.removed), bytes(r.kept)) for r in found) == expected(rows)


def test_no_documents_give_no_rows(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_differing_pieces_with_one_key_are_sorted(monkeypatch):
    rng = random.Random(5)
    made_up = lambda n: bytes(rng.choices(b"abcdefgh ", k=n))
    shared, other = made_up(50), made_up(50)
    # The first two have a passage in common, the third has none with them.
    texts = [b"\x01" + shared, shared + b"\x02", other]
    # One key for each piece: runs begin where the key changes.
    pieces = [t[a:a + n + 49] for t in texts for a, n in zip(*(x.tolist() for x in suffix_dedup.keyed_runs(t, np.array([len(t)]))[:2]))]
    differs = suffix_dedup.differing(pieces)
    assert not differs[-1]
    assert all(differs[i] for i, piece in enumerate(pieces) if sum(shared in p for p in pieces) > 1 and shared in piece)
    sorted_texts = []
    monkeypatch.setattr(suffix_dedup, "least_documents", lambda texts, ids: sorted_texts.extend(texts) or np.zeros(0, np.int64))
    piece = np.array([50], np.uint32).tobytes()
    rows = pa.table({"block": [0, 1], "place": [0, 0], "sizes": [piece] * 2, "least": [np.array([i]).tobytes() for i in (3, 7)],
                     "texts": [zstandard.compress(other)] * 2})
    assert suffix_dedup._compared(rows)["earlier"].to_pylist() == [b"\x00", b"\x80"] and sorted_texts == []


def test_long_texts_are_keyed_in_strides(monkeypatch):
    text = bytes(random.Random(3).choices(b"abc", k=5000))
    ends = np.array([10, 700, 700, 5000])

    def keys():
        start, count, key, _ = suffix_dedup.keyed_runs(text, ends)
        return {s + i: k for s, n, k in zip(start.tolist(), count.tolist(), key.tolist()) for i in range(n)}

    whole = keys()
    assert set(whole) == {*range(10, 651), *range(700, 4951)}
    monkeypatch.setattr(suffix_dedup, "STRIDE", 256)
    assert keys() == whole


def test_suffix_ranks_equal_sorted_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_ranks(text.astype(np.int64))[order].tolist() == list(range(len(text)))
