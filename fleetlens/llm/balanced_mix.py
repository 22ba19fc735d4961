"""Mixing sources to target weights by cube-method balanced sampling.

Each source has a target number of words.  Whole passes over the source fill most of it;
the rest is a sample in which every document has the same chance.  The cube method draws it
so that both the number of documents and the number of words come out as expected.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import importable, numbered, pinned, read, same, split_words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Documents that one task balances at once.
BLOCK = 2_000
# One in so many documents of a block is decided later, with those of other blocks.
HELD_BACK = 50
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for ``sizes`` with columns source and size.

    Sources in code point order, null last, take the weights in turn.  All sizes together
    are shared by weight; a target stops at ``max_repeats`` times its source's size, and the
    excess is shared again among the rest.  A source of size 0 has target 0.  One row for
    each source is ordered in one task; the documents are not.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    # Sources reach their limits in order of limit / weight.  The level at which all words are
    # given out is where the limits reached so far and the others' shares add up to them.
    weighted = weighted.withColumn("full", max_repeats * F.col("source_size") / F.col("weight"))
    rising = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(max_repeats * F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    levelled = weighted.withColumn("level", F.when(level <= F.col("full"), level))
    target = F.least(max_repeats * F.col("source_size").cast("double"), F.col("weight") * F.max("level").over(every))
    return levelled.select("source", "source_size", target.alias("target"))


def flight(share: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 while their sum and their words stay.

    Takes three open documents at a time and moves them along the direction that changes
    neither total, at random to one end or the other, until one is decided.  At most two
    documents stay open.
    """
    share = share.astype(float).tolist()
    size = size.tolist()
    rng = random.Random(seed)
    hand = []
    for unit, chance in enumerate(share):
        if not 0 < chance < 1:
            continue
        hand.append(unit)
        if len(hand) < 3:
            continue
        i, j, k = hand
        way = (size[j] - size[k], size[k] - size[i], size[i] - size[j])
        if way == (0, 0, 0):
            way = (1, -1, 0)
        up = min((1 - share[u] if w > 0 else share[u]) / abs(w) for u, w in zip(hand, way) if w)
        down = min((share[u] if w > 0 else 1 - share[u]) / abs(w) for u, w in zip(hand, way) if w)
        step = up if rng.random() * (up + down) < down else -down
        for u, w in zip(hand, way):
            moved = share[u] + step * w
            share[u] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        hand = [u for u in hand if 0 < share[u] < 1]
    return np.array(share)


def landing(share: np.ndarray, size: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Decide the last open documents (two at most) so that the words come out as expected.

    Whatever is decided leaves a gap in the words.  The other documents, longest first, then close
    it: each is taken once more or less wherever that brings the total nearer, within
    ``least`` and ``most``.  Only the few that fit the gap change.  All ways to decide the open
    documents and the two longest are tried: of those that end within half a median document,
    the one with fewest changes counts, else the nearest.
    """
    longest_first = np.argsort(-size, kind="stable")
    still = np.union1d(np.flatnonzero((share > 0) & (share < 1)), longest_first[:2])
    near = np.median(size) / 2 if size.size else 0
    ways = []
    for choice in product((0.0, 1.0), repeat=still.size):
        taken = share.copy()
        taken[still] = choice
        gap, changes = float((share - taken) @ size), float(np.abs(taken - share).sum())
        for unit in longest_first[~np.isin(longest_first, still)]:
            if abs(gap) * 2 > size[unit] > 0:
                step = np.clip(round(gap / size[unit]), least[unit] - taken[unit], most[unit] - taken[unit])
                taken[unit] += step
                gap -= step * size[unit]
                changes += abs(step)
        ways.append((max(near, abs(gap)), changes, taken))
    return min(ways, key=lambda way: way[:2])[2]


def _balanced(max_repeats: int, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["deal", "doc_id", "size"], ignore_index=True)
    size, share = rows["size"].to_numpy(), rows["share"].to_numpy()
    if rows["last"].all():
        whole = rows["whole"].to_numpy()
        rows["share"] = landing(flight(share, size, SEED), size, -whole, max_repeats - whole)
    else:
        # The documents held back have all lengths: enough for the landing to fill any gap.
        moved = np.arange(len(rows)) % HELD_BACK > 0
        rows.loc[moved, "share"] = flight(share[moved], size[moved], SEED)
    return rows


def balanced_sample(rows: DataFrame, max_repeats: int = 1, block: int = BLOCK) -> DataFrame:
    """Decide ``share`` (a probability) to a whole number for every row, balanced within its source.

    ``rows`` has doc_id, source, size, share and whole (times that the row is taken anyway).
    Each source is dealt into blocks by a hash.  A block leaves a few rows open; these are
    dealt again into fewer blocks, and the last block of each source decides its rows: to 0 or
    1, but for the few that close the last gap and may be taken 0 to ``max_repeats`` times.
    """
    importable(rows.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    open_rows = rows.withColumn("deal", F.xxhash64(F.lit(SEED), "doc_id", "size"))
    done = None
    while True:
        # One row for each source.
        blocks = open_rows.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / block).alias("blocks"))
        dealt = open_rows.join(blocks, same(F.col("source"), F.col("of"))).select(
            *open_rows.columns, F.pmod("deal", "blocks").alias("part"), (F.col("blocks") == 1).alias("last"))
        decided = pinned(dealt.groupBy("source", "part").applyInPandas(
            lambda group: _balanced(max_repeats, group), f"{schema}, deal long, part long, last boolean"))
        closed = decided.where("last or share in (0, 1)").drop("deal", "part", "last")
        done = closed if done is None else done.union(closed)
        open_rows = decided.where("not last and share not in (0, 1)").drop("part", "last")
        if open_rows.isEmpty():
            return done


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (words of the source in the
    mix), copies and taken (copies times size).  No document is taken more than
    ``max_repeats`` times.  Null and empty texts have size 0 and may be taken.  Every row
    counts as a document of its own; equal input gives an equal mix.
    """
    return _mix(docs.select("doc_id", "source", "text"), weights, max_repeats)


def _mix(docs: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``mix_sources``, with any further columns of ``docs`` (named unlike its own) in front."""
    extra = [c for c in docs.columns if c not in ("doc_id", "source", "text")]
    sizes = pinned(docs.select(*extra, "doc_id", "source", F.size(split_words(F.col("text"))).cast("long").alias("size")))
    targets = source_targets(sizes, weights, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A ratio a rounding error away from a whole number is that number.
    near = F.when(F.abs(passes - F.round(passes)) < 1e-9, F.round(passes)).otherwise(passes)
    planned = (sizes.withColumnRenamed("source", "from").join(targets, same(F.col("from"), F.col("source")))
               .drop("from").withColumn("whole", F.floor(near)).withColumn("share", near - F.floor(near)))
    copies = F.col("whole") + F.col("share").cast("long")
    return balanced_sample(planned, max_repeats).select(
        *extra, "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, all columns unchanged,
    whatever their names."""
    rows = numbered(docs)
    taken = _mix(rows.select("n", "row.doc_id", "row.source", "row.text"), weights, max_repeats).where("copies > 0").select("n", "copies")
    return (rows.join(taken, "n").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document of the folder."""
    return mix_sources(read(spark, data_dir, "documents"))
