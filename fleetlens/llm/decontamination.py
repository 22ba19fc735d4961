"""Benchmark decontamination: find the word windows of test items in training text.

A hash of every 13-word window of the test items is broadcast to the scan of the documents.
Windows of a document with a known hash are then compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import packed, pinned, read, same, split_words

WINDOW = 13
# A document is contaminated if at least this percentage of its words is hit.
MIN_HIT_PERCENT = 5
# Test windows whose hashes are broadcast, about 50 bytes each; more are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000
# ASCII digits and lower-case letters, and everything beyond ASCII.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return split_words(lowered, ITEM_WORD)


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(length, words, items): each distinct window with the items that hold it.

    An item with fewer words than a window is one window itself; one without words has none.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    length = F.least(F.size("all"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("all") - length + 1)
    return (words.select("item_id", "all", length.alias("length"), F.explode(starts).alias("start"))
            .select("item_id", "length", F.slice("all", F.col("start"), F.col("length")).alias("words"))
            .groupBy("length", "words").agg(F.collect_set("item_id").alias("items")))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, start, length, window): places in documents where a test window occurs.

    ``windows`` has length, words, hash and window (its number).  The hashes alone are
    broadcast to the scan; only the places that they let through are compared word by word.
    """
    # One row for each length: usually one, never more than a window has words.
    per_length = {row["length"]: row["count"] for row in windows.groupBy("length").count().collect()}
    hashes = windows.select("hash").distinct()
    if sum(per_length.values()) <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)
    # The words leave one generator, so that no later step splits the text again.
    split = docs.select("doc_id", F.explode(F.array(words_of(F.col("text")))).alias("own"))
    lengths = F.array(*map(F.lit, sorted(per_length))).cast("array<int>")
    places = split.select("doc_id", "own", F.explode(lengths).alias("length")).where(F.size("own") >= F.col("length")).select(
        "doc_id", "own", "length", F.explode(F.sequence(F.lit(1), F.size("own") - F.col("length") + 1)).alias("start"))
    here = F.slice("own", F.col("start"), F.col("length"))
    met = places.select("doc_id", "start", here.alias("here"), F.xxhash64(here).alias("hash")).join(hashes, "hash", "left_semi")
    return met.join(windows, (met["hash"] == windows["hash"]) & (F.col("here") == F.col("words"))).select("doc_id", "start", "length", "window")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  min_hit_percent: float = MIN_HIT_PERCENT) -> DataFrame:
    """How much of each document stands in test items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns doc_id, n_words,
    n_hit (words inside any occurrence of a test window), n_items (items with such a window),
    items_sha256 (digest of their ids as text, sorted, comma-joined) and contaminated: some
    word is hit, and at least ``min_hit_percent`` of all.  Null and empty texts have no
    words.  Rows with one doc_id share their hits; an empty benchmark hits nothing.
    """
    known = pinned(item_windows(benchmark, window).withColumns(
        {"hash": F.xxhash64("words"), "window": F.monotonically_increasing_id()}))
    hits = pinned(window_hits(docs, known).distinct())
    # Windows in order of their start: each adds the words after the furthest end so far.
    earlier = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    covered = hits.withColumn("fresh", fresh).groupBy("doc_id").agg(F.sum("fresh").alias("hit"))
    named = (hits.select("doc_id", "window").distinct().join(known.select("window", F.explode("items").alias("item")), "window")
             .groupBy(F.col("doc_id").alias("named_id")).agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    found = covered.join(named, same(F.col("doc_id"), F.col("named_id"))).select(F.col("doc_id").alias("hit_id"), "hit", "items")
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, same(F.col("doc_id"), F.col("hit_id")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias("contaminated"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   min_hit_percent: float = MIN_HIT_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns unchanged, whatever their names."""
    bad = contamination(docs, benchmark, window, min_hit_percent).where("contaminated").select("doc_id").distinct()
    return packed(docs).join(bad, same(F.col("row.doc_id"), F.col("doc_id")), "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of the folder stands in items of its benchmark."""
    return contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
