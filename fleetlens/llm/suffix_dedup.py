"""Removal of passages that an earlier document already has, found by suffix sorting.

A passage of LENGTH bytes that stands in two documents has the same least hash among its
short substrings in both.  That hash is its key and says where the passage is compared, so
equal passages meet in one place while the text is spread evenly.  There the different pieces
of text that share a key are suffix-sorted by a difference cover, and neighbours in that order
are compared by their first LENGTH bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import importable, pinned, read
from fleetlens.llm.suffix_sort import suffix_ranks

LENGTH = 50
# Bytes of the substrings whose least hash is a passage's key: three words of eight.  Shorter ones
# stand in more and more passages that are not equal as the text grows.
GRAM = 24
# Bytes of text that are worked on at once.  Each block sends a row to nearly every meeting place.
BLOCK = 1 << 23
# Meeting places for each block: what one of them sorts should fit a processor's cache.
PLACES = 4
STRIDE = 1 << 20
# Different pieces with one key beyond which its passages are spread by their whole content.
MAX_PIECES = 4096
LAST_ID = (1 << 63) - 1


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(max(0, len(text) - 7), np.uint64, text, 0, (1,))


def _mixed(*parts: np.ndarray) -> np.ndarray:
    """A hash of the numbers at each place."""
    value = np.zeros_like(parts[0])
    for part in parts:
        value = (value ^ part) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return value


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _keys(text: bytes) -> np.ndarray:
    """The key of the passage that starts at each place."""
    words = _words(text)
    grams = _mixed(*(words[i:len(words) - (GRAM - 8) + i] for i in range(0, GRAM, 8)))
    return _least(grams, LENGTH - GRAM + 1)


def keyed_runs(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passage starts with one key: start, count, key and document of each run.

    ``text`` holds documents up to ``ends``; passages do not cross them.
    """
    starts, keys = [], []
    for at in range(0, len(text) - LENGTH + 1, STRIDE):
        key = _keys(text[at:at + STRIDE + LENGTH - 1])
        begins = np.concatenate([[0], ends[:-1], ends - LENGTH + 1]) - at
        begins = begins[(begins >= 0) & (begins < len(key))]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        new[begins] = True
        new = np.flatnonzero(new)
        starts.append(new + at)
        keys.append(key[new])
    if not starts:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    start, key = np.concatenate(starts), np.concatenate(keys)
    count = np.diff(np.append(start, len(text) - LENGTH + 1))
    doc = np.searchsorted(ends, start, side="right")
    whole = start + LENGTH <= ends[doc]
    return start[whole], count[whole], key[whole], doc[whole]


class Block:
    """Documents worked on together: their text, ends and ids, and the keyed runs in them."""

    def __init__(self, row: dict):
        self.text = zstandard.decompress(row["text"])
        self.ends = np.array(row["ends"], np.int64)
        self.ids = np.array([LAST_ID if i is None else i for i in row["doc_ids"]], np.int64)
        self.start, self.count, self.key, self.doc = keyed_runs(self.text, self.ends)
        self.keys, self.key_of = np.unique(self.key, return_inverse=True)

    def offers(self) -> np.ndarray:
        """How many different pieces each key has here, by their first and last bytes.

        A long piece, such as a run of one letter, counts as several; 65,535 is the most.
        """
        words = _words(self.text)
        look = _mixed(self.key, words[self.start], words[self.start + self.count + LENGTH - 9])
        _, one = np.unique(look, return_index=True)
        pieces = np.bincount(self.key_of[one], 1 + self.count[one] // LENGTH, len(self.keys))
        return np.minimum(pieces, 65535).astype(np.uint16)

    def share(self, marks: np.ndarray) -> None:
        """Keep the runs whose key stands in several documents; ``marks`` tells of other blocks.

        ``piece`` numbers the different texts among them, whose least document id is ``least``.
        """
        low, high = np.full(len(self.keys), LAST_ID), np.zeros(len(self.keys), np.int64)
        np.minimum.at(low, self.key_of, self.doc)
        np.maximum.at(high, self.key_of, self.doc)
        mark = np.maximum(marks, low < high)[self.key_of]
        once, spread = np.flatnonzero(mark == 1), np.flatnonzero(mark == 2)
        each = np.repeat(spread, self.count[spread])
        single = _places(self.start[spread], self.count[spread])
        words = _words(self.text)
        own = _mixed(*(words[single + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8))) if single.size else self.key[:0]
        self.start = np.concatenate([self.start[once], single])
        self.count = np.concatenate([self.count[once], np.ones_like(single)])
        self.key = np.concatenate([self.key[once], own])
        self.doc = np.concatenate([self.doc[once], self.doc[each]])
        number: dict[bytes, int] = {}
        self.piece = np.array([number.setdefault(self.text[a:b], len(number)) for a, b in zip(
            self.start.tolist(), (self.start + self.count + LENGTH - 1).tolist())], np.int64)
        self.texts = list(number)
        self.least = np.full(len(number), LAST_ID)
        np.minimum.at(self.least, self.piece, self.ids[self.doc])
        self.piece_key = np.zeros(len(number), np.uint64)
        self.piece_key[self.piece] = self.key

    def covered(self, earlier: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which bytes stand in a passage of an earlier document.

        ``earlier`` tells, from place ``at`` on for each piece, which of its passages a document
        before ``least`` has.
        """
        gone = earlier[_places(at[self.piece], self.count)] | np.repeat(self.ids[self.doc] > self.least[self.piece], self.count)
        start = _places(self.start, self.count)[gone]
        change = np.bincount(start, minlength=len(self.text) + 1) - np.bincount(start + LENGTH, minlength=len(self.text) + 1)
        return np.cumsum(change)[:-1] > 0


def _places(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run, all in a row."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


def least_documents(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each passage of each text, in order: the least id of a text that has it."""
    if not texts:
        return np.zeros(0, np.int64)
    joined = b"".join(texts)
    sizes = np.array(list(map(len, texts)), np.int64)
    count = sizes - LENGTH + 1
    place = _places(np.cumsum(sizes) - sizes, count)
    order = np.argsort(suffix_ranks(np.frombuffer(joined, np.uint8).astype(np.int64))[place])
    ranked, words = place[order], _words(joined)
    new = np.zeros(len(ranked), bool)
    new[0] = True
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        here = words[ranked + i]
        new[1:] |= here[1:] != here[:-1]
    group = np.flatnonzero(new)
    least = np.minimum.reduceat(np.repeat(ids, count)[order], group)
    found = np.empty(len(ranked), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(group, len(ranked))))
    return found


def differing(texts: list[bytes]) -> np.ndarray:
    """Which of the different pieces share their key with another one.

    The others have no passage in common with any, as equal passages have one key.
    """
    sizes = np.array(list(map(len, texts)), np.int64)
    _, of, pieces = np.unique(_keys(b"".join(texts))[np.cumsum(sizes) - sizes], return_inverse=True, return_counts=True)
    return pieces[of] > 1


def _blocks(size, batches):
    """Rows of documents joined to blocks of about ``size`` bytes, numbered across tasks."""
    number, ids, texts, held = TaskContext.get().partitionId() << 33, [], [], 0

    def block():
        return pa.RecordBatch.from_pydict({
            "block": [number], "doc_ids": pa.array([ids], pa.list_(pa.int64())),
            "ends": pa.array([np.cumsum(list(map(len, texts)))], pa.list_(pa.int64())), "text": [zstandard.compress(b"".join(texts))]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            ids.append(doc_id)
            texts.append(raw)
            held += len(raw)
            if held >= size:
                yield block()
                number, ids, texts, held = number + 1, [], [], 0
    if ids:
        yield block()


def _by_place(keys: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the keys by meeting place, the places that occur and where they begin."""
    place = ((keys >> np.uint64(32)) % np.uint64(places)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    found, begin = np.unique(place[order], return_index=True)
    return order, found, np.append(begin, len(keys))


def _offered(places, batches):
    """Each block's keys, one row for each meeting place."""
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row)
            order, found, cut = _by_place(block.keys, places)
            keys, pieces = block.keys[order].astype(np.uint32), block.offers()[order]
            spans = list(zip(cut, cut[1:]))
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(found), row["block"], np.int64), "place": found,
                "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                "pieces": pa.array([pieces[a:b].tobytes() for a, b in spans], pa.binary())})


def _marked(max_pieces: int, rows: pa.Table) -> pa.Table:
    """For each key of each block: 1 if other blocks have it too, 2 if it is to be spread."""
    lists = rows["keys"].to_pylist()
    keys, of = np.unique(np.frombuffer(b"".join(lists), np.uint32), return_inverse=True)
    pieces = np.bincount(of, np.frombuffer(b"".join(rows["pieces"].to_pylist()), np.uint16), len(keys))
    marks = np.where(pieces > max_pieces, 2, np.bincount(of, minlength=len(keys)) > 1).astype(np.uint8)[of]
    cut = np.cumsum([0, *(len(x) // 4 for x in lists)])
    return pa.table({"block": rows["block"], "place": rows["place"], "marks": pa.array([marks[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())})


def _shared(places: int, row: dict) -> Block:
    """The block with the pieces that other documents may have."""
    block = Block(row)
    order, _, _ = _by_place(block.keys, places)
    marks = np.empty(len(order), np.uint8)
    marks[order] = np.frombuffer(b"".join(m["marks"] for m in row["marks"]), np.uint8)
    block.share(marks)
    return block


def _sent(places, batches):
    """Each block's shared pieces, one row for each meeting place."""
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        for row in batch.to_pylist():
            block = _shared(places, row)
            order, found, cut = _by_place(block.piece_key, places)
            spans = [order[a:b] for a, b in zip(cut, cut[1:])]
            sizes = np.array(list(map(len, block.texts)), np.uint32)
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(found), row["block"], np.int64), "place": found,
                "sizes": pa.array([sizes[own].tobytes() for own in spans], pa.binary()),
                "least": pa.array([block.least[own].tobytes() for own in spans], pa.binary()),
                "texts": pa.array([compress(b"".join([block.texts[i] for i in own.tolist()])) for own in spans], pa.binary())})


def _compared(rows: pa.Table) -> pa.Table:
    """For each piece of each block, packed: which passages an earlier document has."""
    number: dict[bytes, int] = {}
    pieces, ids, decompress = [], [], zstandard.ZstdDecompressor().decompress
    for sizes, least, texts in zip(*(rows[c].to_pylist() for c in ("sizes", "least", "texts"))):
        ends, text = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64).tolist(), decompress(texts)
        pieces.append(np.array([number.setdefault(text[a:b], len(number)) for a, b in zip([0, *ends], ends)], np.int64))
        ids.append(np.frombuffer(least, np.int64))
    first = np.full(len(number), LAST_ID)
    np.minimum.at(first, np.concatenate(pieces), np.concatenate(ids))
    count = np.array(list(map(len, number)), np.int64) - LENGTH + 1
    at = np.cumsum(count) - count
    earliest = np.repeat(first, count)
    mixed = differing(list(number))
    earliest[_places(at[mixed], count[mixed])] = least_documents([text for text, i in zip(number, mixed) if i], first[mixed])
    flags = [np.packbits(earliest[_places(at[own], count[own])] < np.repeat(least, count[own])).tobytes() for own, least in zip(pieces, ids)]
    return pa.table({"block": rows["block"], "place": rows["place"], "earlier": pa.array(flags, pa.binary())})


def _removed(places, batches):
    """Each document with its removed spans and the bytes that remain."""
    for batch in batches:
        for row in batch.to_pylist():
            block = _shared(places, row)
            order, _, cut = _by_place(block.piece_key, places)
            ends = np.cumsum([0, *(len(block.texts[i]) - LENGTH + 1 for i in order)])
            at = np.empty(len(order), np.int64)
            at[order] = ends[:-1]
            flags = [np.unpackbits(np.frombuffer(answer["earlier"], np.uint8), count=n)
                     for answer, n in zip(row["earlier"] or [], np.diff(ends[cut]).tolist())]
            covered = block.covered(np.concatenate([*flags, np.zeros(0, np.uint8)]).astype(bool), at)
            text = np.frombuffer(block.text, np.uint8)
            spans, kept = [], []
            for start, end in zip([0, *block.ends[:-1]], block.ends):
                own = covered[start:end]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(text[start:end][~own].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_bytes": np.diff(block.ends, prepend=0),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK, max_pieces: int = MAX_PIECES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the passages that an earlier document has.

    A byte goes if a string of LENGTH bytes over it also starts in a document with a smaller
    doc_id; all strings are judged on the text as it comes.  Returns doc_id, n_bytes (UTF-8),
    removed (spans of bytes, end exclusive) and kept (the bytes that remain, which may begin or end
    inside a character).  Null and empty texts have no bytes.  Rows with one doc_id are one
    document and do not remove each other's text; rows without one come after all others.
    """
    importable(docs.sparkSession)
    blocks = pinned(docs.select("doc_id", "text").mapInArrow(
        partial(_blocks, block_bytes), "block long, doc_ids array<long>, ends array<long>, text binary"))
    places = PLACES * blocks.count() or 1
    offered = blocks.mapInArrow(partial(_offered, places), "block long, place long, keys binary, pieces binary")
    marked = pinned(offered.groupBy("place").applyInArrow(lambda rows: _marked(max_pieces, rows), "block long, place long, marks binary")
                    .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "marks"))).alias("marks")))
    known = blocks.join(marked, "block", "left").withColumn("marks", F.coalesce("marks", F.array().cast(marked.schema["marks"].dataType)))
    sent = known.mapInArrow(partial(_sent, places), "block long, place long, sizes binary, least binary, texts binary")
    compared = (sent.groupBy("place").applyInArrow(_compared, "block long, place long, earlier binary")
                .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "earlier"))).alias("earlier")))
    return known.join(compared, "block", "left").mapInArrow(
        partial(_removed, places), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of the folder stands in earlier ones, and a digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
