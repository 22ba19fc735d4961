"""Token ids in compact binary segments: frequent ids take one byte.

Ids are replaced by their rank among all documents' tokens, most frequent first.  A rank is
stored in one to four little-endian bytes without leading zeros.  The byte lengths stand
apart: one control byte holds those of four ranks, two bits each, lowest bits first.  Because
lengths and bytes are separate, numpy decodes a segment by looking up each control byte in a
table of four lengths.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_batches, read
from fleetlens.llm.tokens import encoder, forget_words, tokenizer_path
from fleetlens.session import fresh_dir

END_ID = 0
# Ids after which a segment ends; a document is never divided.
SEGMENT_IDS = 1_000_000
# Ids in one range of documents, which one task sorts and writes.
RANGE_IDS = 32_000_000
# Written partitions, a row of two numbers each, up to which their places are broadcast (under 64 MB).
BROADCAST_PARTS = 500_000
_LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of the ranks (uint32)."""
    longer = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = longer
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    places = int(longer.max(initial=0)) + 1
    used = np.arange(places, dtype=np.uint8)[None, :] <= longer[:, None]
    return control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :places][used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks of a segment."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    stored = np.frombuffer(data, np.uint8)
    ranks = np.zeros(count, np.uint32)
    for place in range(int(lengths.max(initial=1))):
        has = np.flatnonzero(lengths > place) if place else slice(None)
        ranks[has] |= stored[starts[has] + place].astype(np.uint32) << np.uint32(8 * place)
    return ranks


def _encoded(path: str, batch: pa.RecordBatch) -> dict:
    """The documents' ids, and in the batch's first row how often each id occurs in the batch."""
    encode = encoder(path).encode
    ids = [np.append(encode(t or ""), np.uint32(END_ID)) for t in batch["text"].to_pylist()]
    counts = np.bincount(np.concatenate([*ids, np.zeros(0, np.uint32)]))
    width = 2 if len(counts) <= 1 << 16 else 4
    return {"doc_id": batch["doc_id"], "width": [width] * len(ids), "ids": [row.astype(f"<u{width}").tobytes() for row in ids],
            "counts": [counts.astype("<u4").tobytes(), *[None] * (len(ids) - 1)][:len(ids)]}


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(row, f"<u{width}") for row, width in zip(batch["ids"].to_pylist(), batch["width"].to_pylist())]


def _counted(batches):
    """How often each id occurs in the partition."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch["counts"].to_pylist():
            here = np.frombuffer(row, "<u4")
            counts = np.pad(counts, (0, max(0, len(here) - len(counts))))
            counts[:len(here)] += here
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": found, "n": counts[found]})


def id_counts(encoded: DataFrame) -> pd.DataFrame:
    """All ids that occur and how often, most frequent first; at most as many as the vocabulary has."""
    counts = encoded.select("counts").where("counts is not null").mapInArrow(_counted, "id long, n long")
    return counts.groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").toPandas()


def _segments(ranks, batches):
    """Consecutive documents of a partition as segments, numbered in order."""
    forget_words()
    rank_of, number, before, docs, rows = ranks.value, 0, 0, [], []

    def segment():
        control, data = encode_ranks(rank_of[np.concatenate(rows)])
        return pa.RecordBatch.from_pydict(
            {"segment": [number], "before": [before], "n_ids": [held], "doc_ids": [docs], "lengths": [list(map(len, rows))],
             "control": [control], "data": [data]},
            schema=pa.schema([("segment", pa.int64()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                              ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())]))

    held = 0
    for batch in batches:
        for doc_id, row in zip(batch["doc_id"].to_pylist(), _ids(batch)):
            docs.append(doc_id)
            rows.append(row)
            held += len(row)
            if held >= SEGMENT_IDS:
                yield segment()
                number, before, docs, rows, held = number + 1, before + held, [], [], 0
    if rows:
        yield segment()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write segments and ids by rank under ``folder``.

    ``folder``/segments is a Parquet table; each row holds the control and data bytes of a
    run of documents in ascending doc_id order, ``part`` and ``segment`` order the rows, and
    ``before`` counts the ids of the part before the segment.
    ``folder``/ids lists the ids by rank.  END_ID closes every document; a null or empty text
    has that id alone.  Documents without an id come first; equal ids are kept side by side.
    """
    spark = docs.sparkSession
    path = tokenizer or tokenizer_path()
    map_batches(docs.select("doc_id", "text"), partial(_encoded, path), "doc_id long, width int, ids binary, counts binary").write.option(
        "compression", "lz4_raw").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    counts = id_counts(encoded)
    ids = counts["id"].to_numpy(np.uint32)
    spark.createDataFrame([(ids.astype("<u4").tobytes(),)], "ids binary").write.parquet(f"{folder}/ids")
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)
    ranges = max(spark.sparkContext.defaultParallelism, -(-int(counts["n"].sum()) // RANGE_IDS))
    ordered = encoded.select("doc_id", "width", "ids").repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    segments = ordered.mapInArrow(partial(_segments, spark.sparkContext.broadcast(rank_of)),
                                  "segment long, before long, n_ids long, doc_ids array<long>, lengths array<long>, control binary, data binary")
    segments.withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(f"{folder}/segments")


def _decoded(ids_by_rank, digest: bool, batch: pa.RecordBatch) -> dict:
    forget_words()
    out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32" if digest else "ids": []}
    # A segment at a time: together they may be as large as the batch's limit.
    for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
        ids = ids_by_rank.value[decode_ranks(row["control"], row["data"], row["n_ids"])]
        start = 0
        for doc_id, length in zip(row["doc_ids"], row["lengths"]):
            own = ids[start:start + length]
            out["doc_id"].append(doc_id)
            out["start"].append(row["before"] + start)
            out["n_tokens"].append(length)
            out["ids_crc32" if digest else "ids"].append(zlib.crc32(own.astype("<u4").tobytes()) if digest else own)
            start += length
    return out


def read_token_files(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """The documents of token files: doc_id, start (ids before it), n_tokens and ids.

    With ``digest``, ids_crc32 stands for ids: the CRC-32 of the ids as little-endian
    unsigned 32-bit integers.
    """
    segments = spark.read.parquet(f"{folder}/segments")
    ids = spark.sparkContext.broadcast(np.frombuffer(spark.read.parquet(f"{folder}/ids").first().ids, "<u4"))
    # One row for each written partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    placed = segments.join(F.broadcast(parts) if parts.count() <= BROADCAST_PARTS else parts, "part").select(
        (F.col("parts_before") + F.col("before")).alias("before"), "n_ids", "doc_ids", "lengths", "control", "data")
    column = "ids_crc32 long" if digest else "ids array<long>"
    return map_batches(placed, partial(_decoded, ids, digest), f"doc_id long, start long, n_tokens long, {column}")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write token files of ``docs`` to a new folder beside the checkpoints and read them back."""
    folder = fresh_dir(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer)
    return read_token_files(docs.sparkSession, folder, digest=True)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place, length and checksum of every document in the folder's token files."""
    return token_digests(read(spark, data_dir, "documents"))
