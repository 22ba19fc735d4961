"""SimHash near-duplicates, compared in vertical bit planes.

Every document gets a 64-bit fingerprint.  Fingerprints that differ in few bits are linked,
and the documents that links connect form one group.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_batches, numbered, pinned, read
from fleetlens.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
# Fingerprints that one comparison holds against each other.
CELL = 1024


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's word shingles; 0 where there is no word.

    ASCII letters are lower-cased.  A text of fewer words is one shingle.  A bit is 1 where
    more than half of the shingles' hashes have it, repeats included.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    count = max(1, len(split) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(shingle), SEED)
                          for shingle in (zip(*(split[i:] for i in range(words))) if count > 1 else [split[:words]])),
                         np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65536):
        planes = np.unpackbits(hashes[start:start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += planes.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(words: int, batch: pa.RecordBatch) -> dict:
    prints = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], np.uint64)
    return {name: batch[name] for name in batch.schema.names if name != "text"} | {"bits": prints.view(np.int64)}


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of the fingerprints (uint64) that differ in at most ``radius`` bits.

    Plane k holds bit k of 64 fingerprints in each machine word.  For each fingerprint, the
    planes that differ from its own bits are added into bitwise counters by carry-save
    steps, 64 distances at a time; a counter that passes the radius stays full.  A
    fingerprint whose every distance has passed the radius leaves the comparison.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    own = np.where(bits[:n].T, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    # Only later fingerprints are partners: the rest start beyond the radius.
    partner = np.arange(padded.size)[None, :] > np.arange(n)[:, None]
    partner[:, n:] = False
    beyond = ~np.packbits(partner, axis=1, bitorder="little").view(np.uint64)
    rows = np.arange(n)
    counters = [np.zeros_like(beyond) for _ in range(radius.bit_length())]
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in range(64):
        carry = planes[k][None, :] ^ own[k][rows][:, None]
        for place, counter in enumerate(counters):
            counters[place], carry = counter ^ carry, counter & carry
        # The counters hold 0 to 2^places - 1; a count beyond the radius is noted at once.
        over = carry
        if radius + 1 < 1 << len(counters):
            reached = np.full_like(carry, full)
            for place, counter in enumerate(counters):
                reached &= counter if (radius + 1) >> place & 1 else ~counter
            over = over | reached
        beyond |= over
        if k % 8 == 7:
            open_rows = (beyond != full).any(axis=1)
            if not open_rows.all():
                rows, beyond = rows[open_rows], beyond[open_rows]
                counters = [c[open_rows] for c in counters]
                if not rows.size:
                    break
    near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little") if rows.size else np.zeros((0, 1), np.uint8)
    i, j = np.nonzero(near)
    return rows[i], j


def _spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the close pairs connect, at most one for each fingerprint."""
    i, j = close_pairs(prints, radius)
    label = np.arange(len(prints))
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def _compare(radius: int, batch: pa.RecordBatch) -> dict:
    """Links among the fingerprints of each row's list; short lists share a comparison."""
    lists = batch["prints"]
    flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(np.asarray(lists.value_lengths()))
    a, b, start = [], [], 0
    for at, end in enumerate(ends):
        if at + 1 == len(ends) or ends[at + 1] - start > CELL:
            left, right = _spanning_links(np.unique(flat[start:end]), radius)
            a.append(left)
            b.append(right)
            start = end
    join = lambda parts: np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64)
    return {"a": join(a), "b": join(b)}


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column ``bits``, each fingerprint once.  Cut into radius + 2 parts,
    two fingerprints within the radius agree on two parts at least, so each pair of parts
    is a bucket key.  A bucket of more than CELL fingerprints is dealt into groups that meet
    each other two at a time, so that no task holds a whole bucket.
    """
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << b for b in range(cuts[i], cuts[i + 1])) for i in range(parts)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*(F.struct(F.lit(n).alias("parts"), F.col("bits").bitwiseAND(F.lit(signed(masks[i] | masks[j]))).alias("value"))
                     for n, (i, j) in enumerate(combinations(range(parts), 2))))
    keyed = prints.select("bits", F.explode(keys).alias("key")).select("bits", "key.parts", "key.value")
    shared = keyed.groupBy("parts", "value").count().where("count > 1")
    groups = F.ceil(F.col("count") / CELL)
    own = F.pmod(F.xxhash64("bits"), groups)
    met = (keyed.join(shared, ["parts", "value"])
           .select("parts", "value", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)).alias("other"))
           .groupBy("parts", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .agg(F.collect_list("bits").alias("prints")))
    return map_batches(met.select("prints"), partial(_compare, radius), "a long, b long")


def _placed(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` (bits, first), each fingerprint once, with the component that links give it."""
    groups = connected_components(near_links(prints.select("bits"), radius))
    return (prints.join(groups, prints.bits == groups.node, "left")
            .select("bits", "first", F.coalesce("component", "bits").alias("component")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    ``docs`` has doc_id and text.  Returns doc_id, fingerprint (16 hex digits) and
    component_id, the least doc_id that links reach.  A null or empty text has fingerprint
    zero and is linked like any other.  Repeated rows each give a row.  A row without a
    doc_id belongs to its group but never names it; a group of such rows has a null name.
    """
    stored = pinned(map_batches(docs.select("doc_id", "text"), partial(_fingerprints, words), "doc_id long, bits long"))
    placed = _placed(stored.groupBy("bits").agg(F.min("doc_id").alias("first")), radius)
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("bits", "component_id")
    return stored.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the folder."""
    return near_duplicates(read(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group: one with the doc_id that names the group.

    A row without a doc_id stays only if no row of its group has one.  All columns stay as
    they are, whatever their names.
    """
    rows = numbered(docs)
    stored = pinned(map_batches(rows.select("row.doc_id", "row.text", "n"), partial(_fingerprints, words), "doc_id long, n long, bits long"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n")).alias("first")
    kept = _placed(stored.groupBy("bits").agg(first), radius).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.n"), "n", "left_semi").select("row.*")
