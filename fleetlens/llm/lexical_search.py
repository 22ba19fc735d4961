"""Ranked word search over an index that groups documents by length.

A document's score for a word depends on how often it has the word and on its length.  The
index puts documents of (nearly) equal length into one stratum, and there keeps each word's
documents in order of their count.  So a word's contribution is worked out once for each
count in a stratum, not for each document, and its highest in a stratum is known at once.  A
search visits the strata in order of the highest score they can hold and stops when that
falls below the results it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import importable, read, split_words
from fleetlens.session import fresh_dir

# Letters and digits of ASCII, and everything beyond it.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RESULTS = 10
# Words of the documents that one row of the index holds; a document is never divided.
SHARD_WORDS = 4_000_000
# Queries that are searched together: their words and results fit in every task.
QUERY_BLOCK = 1_000
# Strata that a search visits before it first looks at their results.
FIRST_STRATA = 16
_SPLIT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SHARD = pa.schema([("n_terms", pa.int64()), ("terms", pa.binary()), ("holders", pa.binary()), ("doc_ids", pa.binary()),
                    ("stratum", pa.binary()), ("normaliser", pa.binary()), ("place", pa.binary()), ("count", pa.binary())])
_SHARD_DDL = ("n_terms long, terms binary, holders binary, doc_ids binary, stratum binary, normaliser binary, place binary, count binary")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, A-Z in lower case."""
    return (text or "").encode().translate(_SPLIT).split()


def normalisers(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """The length normaliser of documents: 100 for average length, at least 10."""
    return np.array([10 + 90 * n * documents // terms for n in lengths.tolist()], np.int64)


def _shard(docs: list[int], lengths: list[int], numbers: list[np.ndarray], seen: dict[bytes, int], totals: tuple[int, int]) -> pa.RecordBatch:
    """One row of the index from documents given as term numbers."""
    normaliser = normalisers(np.array(lengths), *totals)
    order = np.lexsort((docs, normaliser))
    place_of = np.empty(len(docs), np.int64)
    place_of[order] = np.arange(len(docs))
    strata, stratum = np.unique(normaliser[order], return_inverse=True)
    term = np.concatenate(numbers).astype(np.int64)
    held, count = np.unique(term * len(docs) + np.repeat(place_of, lengths), return_counts=True)
    term, place = np.divmod(held, len(docs))
    by_count = np.lexsort((count, stratum[place], term))
    return pa.RecordBatch.from_pydict({
        "n_terms": [len(seen)], "terms": [b" ".join(seen)], "holders": [np.bincount(term, minlength=len(seen)).astype("<u4").tobytes()],
        "doc_ids": [np.array(docs, "<i8")[order].tobytes()], "stratum": [stratum.astype("<u4").tobytes()],
        "normaliser": [strata.astype("<i8").tobytes()], "place": [place[by_count].astype("<u4").tobytes()],
        "count": [count[by_count].astype("<u4").tobytes()]}, schema=_SHARD)


def _indexed(totals: tuple[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, lengths, numbers, seen, held = [], [], [], {}, 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if not (words := terms_of(text)):
                continue
            docs.append(doc_id)
            lengths.append(len(words))
            numbers.append(np.array([seen.setdefault(word, len(seen)) for word in words], np.uint32))
            held += len(words)
            if held >= SHARD_WORDS:
                yield _shard(docs, lengths, numbers, seen, totals)
                docs, lengths, numbers, seen, held = [], [], [], {}, 0
    if docs:
        yield _shard(docs, lengths, numbers, seen, totals)


def write_index(docs: DataFrame, folder: str) -> None:
    """Index ``docs`` (doc_id, text) as Parquet tables under ``folder``.

    Each row of ``folder``/shards indexes a run of documents where they are read, so their
    texts are not moved; ``folder``/totals has the number of documents with terms and of their
    terms.  Texts without terms, null ones included, and rows without a doc_id are left out.
    Repeated rows each count as a document.
    """
    importable(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    length = F.size(split_words(F.col("text"), TERM)).cast("long")
    docs.select(length.alias("n")).agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).write.parquet(f"{folder}/totals")
    totals = tuple(docs.sparkSession.read.parquet(f"{folder}/totals").first())
    docs.mapInArrow(partial(_indexed, totals), _SHARD_DDL).write.parquet(f"{folder}/shards")


def _holders(terms: set[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of the partition hold each of the terms."""
    held: dict[bytes, int] = {}
    for batch in batches:
        for own, holders in zip(batch["terms"].to_pylist(), batch["holders"].to_pylist()):
            for term, n in zip(own.split(b" "), np.frombuffer(holders, "<u4").tolist()):
                if term in terms:
                    held[term] = held.get(term, 0) + n
    yield pa.RecordBatch.from_pydict({"term": pa.array(held.keys(), pa.binary()), "n": pa.array(held.values(), pa.int64())})


class _Postings:
    """The part of one index row that a block of queries needs, with scores worked out."""

    def __init__(self, row: dict, weights: dict[bytes, int]):
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.stratum = np.frombuffer(row["stratum"], "<u4")
        normaliser = np.frombuffer(row["normaliser"], "<i8")
        self.strata = len(normaliser)
        ends = np.cumsum(np.frombuffer(row["holders"], "<u4"), dtype=np.int64)
        place, count = np.frombuffer(row["place"], "<u4"), np.frombuffer(row["count"], "<u4")
        self.held: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.highest: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for number, term in enumerate(row["terms"].split(b" ")):
            if term not in weights:
                continue
            part = slice(int(ends[number - 1]) if number else 0, int(ends[number]))
            places, counts = place[part], count[part].astype(np.int64)
            stratum = self.stratum[places]
            # Equal counts of a stratum stand together, the highest last.
            new = np.flatnonzero(np.concatenate([[True], (np.diff(stratum.astype(np.int64)) != 0) | (np.diff(counts) != 0)]))
            impact = weights[term] * (1_000_000_000 * counts[new] // (1000 * counts[new] + 8 * normaliser[stratum[new]]))
            self.held[term] = places, np.repeat(impact, np.diff(np.append(new, len(places))))
            last = np.flatnonzero(np.append(np.diff(stratum[new].astype(np.int64)) != 0, True))
            self.highest[term] = stratum[new][last], impact[last]

    def search(self, terms: list[bytes], results: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The best (scores, doc_ids) so far, improved by these documents."""
        terms = [term for term in terms if term in self.held]
        if not terms:
            return best
        strata, highest = (np.concatenate(part) for part in zip(*(self.highest[term] for term in terms)))
        places, impact = (np.concatenate(part) for part in zip(*(self.held[term] for term in terms)))
        bound = np.bincount(strata, highest, self.strata)
        visit = np.argsort(-bound, kind="stable")
        turn = np.empty(self.strata, np.int64)
        turn[visit] = np.arange(self.strata)
        turn = turn[self.stratum[places]]
        done, step = 0, FIRST_STRATA
        while done < self.strata:
            floor = best[0][-1] if len(best[0]) == results else 1
            if bound[visit[done]] < floor:
                break
            # More strata at a time as the results settle.  Sums are whole and far below 2^53.
            chosen = (turn >= done) & (turn < done + step)
            found = np.bincount(places[chosen], impact[chosen], len(self.doc_ids))
            new = np.flatnonzero(found >= floor)
            scores, docs = np.concatenate([best[0], found[new].astype(np.int64)]), np.concatenate([best[1], self.doc_ids[new]])
            first = np.lexsort((docs, -scores))[:results]
            best = scores[first], docs[first]
            done, step = done + step, step * 4
        return best


def _found(shared, results: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partition's best documents for each query."""
    queries, weights = shared.value
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(queries)
    for batch in batches:
        for row in batch.to_pylist():
            postings = _Postings(row, weights)
            best = [postings.search(terms, results, found) for terms, found in zip(queries, best)]
    yield pa.RecordBatch.from_pydict({
        "query": np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best]),
        "doc_id": np.concatenate([none, *(docs for _, docs in best)]), "score": np.concatenate([none, *(scores for scores, _ in best)])})


def search_index(spark: SparkSession, folder: str, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents of an index for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  A score adds, for each different term of
    the query, its weight times a part that grows with its count in the document and shrinks
    with the document's length, all in whole numbers:

        weight = floor(1000 ln((2 documents + 2) / (2 holders + 1)))
        weight * (1000000000 count div (1000 count + 8 normaliser))

    Equal scores rank by ascending doc_id.  Only scores above 0 count, so queries without
    terms, null ones included, have no result.  Queries run in blocks of QUERY_BLOCK against
    all documents; a block's terms and the best results of each task are all that moves.
    """
    importable(spark)
    shards = spark.read.parquet(f"{folder}/shards")
    documents = spark.read.parquet(f"{folder}/totals").first().documents
    rows = queries.select("item_id", "text").toLocalIterator()
    found = None
    while block := list(islice(rows, QUERY_BLOCK)):
        own_terms = [sorted(set(terms_of(row.text))) for row in block]
        terms = set().union(*own_terms)
        held = shards.select("terms", "holders").mapInArrow(partial(_holders, terms), "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
        weights = {bytes(row.term): math.floor(1000 * math.log((2 * documents + 2) / (2 * row.n + 1))) for row in held.collect()}
        shared = spark.sparkContext.broadcast((own_terms, weights))
        best = shards.mapInArrow(partial(_found, shared, results), "query long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(block)], f"number long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = (best.withColumn("rank", place).where(F.col("rank") <= results)
                .join(F.broadcast(names), F.col("query") == F.col("number")).select("item_id", "rank", "doc_id", "score"))
        found = best if found is None else found.union(best)
    if found is None:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the folder that rank highest for each of its benchmark items."""
    folder = fresh_dir(spark, "lexical-index")
    write_index(read(spark, data_dir, "documents"), folder)
    return search_index(spark, folder, read(spark, data_dir, "benchmark"))
