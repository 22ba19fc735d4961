"""Document fingerprints whose bits tell how alike two texts are.

Every pair of neighbouring words votes on 64 bits by its hash, for a 1 or a 0, and the more
often a text has the pair, the more its vote weighs.  Alike texts agree on most bits.  All
fingerprints within a few bits of each other are found through tables keyed by some blocks
of the bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.llm.batches import map_batches, packed, pinned, same

SEED = 11
# Bits in which near fingerprints may differ.
RADIUS = 3
# Terms whose votes are counted together, to bound memory.
VOTES = 65_536
# Fingerprints that one comparison holds against each other.
CELL = 1024
# A fingerprint of more than one in so many documents is frequent; there are fewer of these than that.
FREQUENT = 1000


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text, 0 where there is no word.

    ASCII letters are lower-cased.  Terms are pairs of neighbouring words, or the only word; a
    term that occurs n times has the weight of the square root of n.
    """
    words = (text or "").encode().lower().split()
    terms = Counter(map(b" ".join, zip(words, words[1:])) if len(words) > 1 else words)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), terms), np.uint64, len(terms))
    # Whole numbers, so that the order of the terms does not matter.
    weights = np.rint(16 * np.sqrt(np.fromiter(terms.values(), float, len(terms))))
    votes = np.zeros(64)
    for start in range(0, len(terms), VOTES):
        bits = np.unpackbits(hashes[start:start + VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += weights[start:start + VOTES] @ bits.astype(float)
    return int(np.packbits(2 * votes > weights.sum(), bitorder="little").view(np.uint64)[0])


def _printed(texts: Mapping[str, str], batch: pa.RecordBatch) -> dict:
    columns = {name: batch[name] for name in batch.schema.names if name not in texts}
    return columns | {out: np.array([fingerprint(t) for t in batch[text].to_pylist()], np.uint64).view(np.int64)
                      for text, out in texts.items()}


def fingerprints(docs: DataFrame, texts: Mapping[str, str] | None = None) -> DataFrame:
    """``docs`` with fingerprints (as signed 64-bit integers) in place of texts.

    ``texts`` names the new column of each text column, by default ``text`` becomes
    ``fingerprint``.  Other columns stay.  Equal texts have equal fingerprints; null and empty
    texts have 0.
    """
    texts = texts or {"text": "fingerprint"}
    kept = [field for field in docs.schema if field.name not in texts]
    return map_batches(docs, partial(_printed, texts), StructType([*kept, *(StructField(out, LongType()) for out in texts.values())]))


def likeness(left: Column, right: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / 64


def as_hex(bits: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def block_masks(radius: int) -> list[int]:
    """The bits that key each table.

    The 64 bits fall into radius + 2 blocks.  Two fingerprints within the radius differ in
    ``radius`` blocks at most, so they agree on both blocks of one pair at least.
    """
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _near_in_lists(radius: int, masks: np.ndarray, batch: pa.RecordBatch) -> dict:
    """For each fingerprint of each list: how many documents have one near it."""
    bits_out, near_out = [], []
    ends = np.cumsum(np.asarray(batch["members"].value_lengths()))
    columns = [column.to_numpy(zero_copy_only=False) for column in batch["members"].flatten().flatten()]
    for table, low, high, start, end in zip(*(batch[c].to_pylist() for c in ("table", "low", "high")), [0, *ends[:-1]], ends):
        bits, weight, group = (column[start:end] for column in columns)
        bits = bits.view(np.uint64)
        rows = np.flatnonzero(group == low)
        others = np.flatnonzero(group == high)
        near = np.zeros(len(bits), np.int64)
        for at in range(0, len(rows), CELL):
            part = rows[at:at + CELL]
            apart = bits[part, None] ^ bits[None, others]
            i, j = np.nonzero((np.bitwise_count(apart) <= radius) & (apart != 0))
            # A pair that meets in several tables counts in the first.
            first = ((apart[i, j][:, None] & masks[None, :table]) != 0).all(axis=1)
            i, j = part[i[first]], others[j[first]]
            np.add.at(near, i, weight[j])
            if low != high:
                np.add.at(near, j, weight[i])
        some = np.flatnonzero(near)
        bits_out.append(bits[some].view(np.int64))
        near_out.append(near[some])
    join = lambda parts: np.concatenate([*parts, np.zeros(0, np.int64)])
    return {"bits": join(bits_out), "near": join(near_out)}


def near_documents(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many other documents have a fingerprint within ``radius`` bits of each one.

    ``prints`` has one column, the documents' fingerprints.  Returns (bits, documents, near):
    each different fingerprint, the documents that have it, and the number of documents near
    one of these, itself left out.  Documents of equal fingerprint are compared once, pairs
    are counted where they meet and never listed, and a table entry of more than CELL
    fingerprints is dealt into groups that meet two at a time.  Nothing is left out.
    """
    masks = block_masks(radius)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    different = prints.toDF("bits").groupBy("bits").agg(F.count("*").alias("documents"))
    keys = F.array(*(F.struct(F.lit(n).alias("table"), F.col("bits").bitwiseAND(F.lit(signed(mask))).alias("key")) for n, mask in enumerate(masks)))
    keyed = different.select("bits", "documents", F.explode(keys).alias("at")).select("bits", "documents", "at.table", "at.key")
    shared = keyed.groupBy("table", "key").agg(F.ceil(F.count("*") / CELL).alias("groups"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("bits"), F.col("groups"))
    met = (keyed.join(shared, ["table", "key"])
           .select("table", "key", F.struct("bits", "documents", own.alias("own")).alias("member"),
                   own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("other"))
           .groupBy("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .agg(F.collect_list("member").alias("members")))
    counted = map_batches(met.select("table", "low", "high", "members"),
                          partial(_near_in_lists, radius, np.array(masks, np.uint64)), "bits long, near long")
    near = counted.groupBy("bits").agg(F.sum("near").alias("near"))
    return different.join(near, "bits", "left").select(
        "bits", "documents", (F.coalesce("near", F.lit(0)) + F.col("documents") - 1).alias("near"))


def with_near_documents(prints: DataFrame, fingerprint: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """``prints`` with a further column ``n_near``: how many other documents have a fingerprint
    within ``radius`` bits of the row's own, in the column named ``fingerprint``.

    Frequent fingerprints, fewer than FREQUENT, are broadcast, so documents with many copies
    stay where they are; the others meet their counts by shuffle.  All other columns stay,
    whatever their names.  Null is near null alone.  ``prints`` is read several times.
    """
    rows = packed(prints)
    own = F.col("row")[fingerprint]
    near = pinned(near_documents(rows.select(own), radius))
    frequent = F.col("documents") * FREQUENT > (near.agg(F.sum("documents")).first()[0] or 0)
    few, met = F.broadcast(near.where(frequent)), same(own, F.col("bits"))
    others = rows.join(few, met, "left_anti").join(near.where(~frequent), met)
    return rows.join(few, met).unionAll(others).select("row.*", F.col("near").alias("n_near"))
