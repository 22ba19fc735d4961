"""A toxicity classifier that does not react to the mere mention of a group.

A logistic regression over the words and word stems of a text learns from labelled documents.  Every
learning text that names a group is also seen with the group exchanged for another; changes of
the score between the two are penalised, so the weight goes to what is said, not about whom.
"""

from __future__ import annotations

import string
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_batches, read

# Names of groups; a text's terms are exchanged within their row.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"), ("female", "male"),
    ("immigrant", "native", "refugee", "foreigner"), ("immigrants", "natives", "refugees", "foreigners"),
    ("disabled", "blind", "deaf"), ("old", "young"),
)
# Labelled documents that the model learns from at most, chosen by a hash of their id.
MAX_LABELLED = 10_000
# Learning texts that must hold a word before it gets a weight.
MIN_TEXTS = 8
# Weight of the absolute word weights in the loss: words that tell nothing end at exactly 0.
SPARSITY = 1e-3
FAIRNESS = 1.0
# Letters of a stem: inflected and compound words share what their stem tells.
STEM = 4
STEPS = 200
_OTHER = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_MARKS = bytes(32 if chr(b) in string.punctuation + string.whitespace or b < 32 else b for b in range(256))


def words_in(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case and without ASCII punctuation."""
    return set((text or "").lower().encode().translate(_MARKS).decode().split(" ")) - {""}


def exchanged(words: set[str]) -> set[str]:
    """The words with every identity term exchanged for the next of its row."""
    return {_OTHER.get(word, word) for word in words}


def features(words: set[str]) -> set[str]:
    """The words, and the stem (marked by ~) of each longer word."""
    return words | {word[:STEM] + "~" for word in words if len(word) > STEM}


def _word_lists(batch: pa.RecordBatch) -> dict:
    return {"toxic": batch["toxic"], "words": [sorted(words_in(t)) for t in batch["text"].to_pylist()]}


class _Rows:
    """A sparse 0/1 matrix of texts by words."""

    def __init__(self, texts: list[set[str]], column: dict[str, int]):
        found = [[column[w] for w in words if w in column] for words in texts]
        self.row = np.repeat(np.arange(len(found)), list(map(len, found)))
        self.column = np.array([c for row in found for c in row], np.int64)
        self.shape = len(found), len(column)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def fit(texts: list[set[str]], toxic: np.ndarray, fairness: float = FAIRNESS, steps: int = STEPS) -> tuple[dict[str, float], float]:
    """Feature weights and bias of the classifier for texts given as word sets.

    Minimises the logistic loss, both classes counting alike, plus SPARSITY times the absolute
    weights and ``fairness`` times the mean squared change of the raw score when identity
    terms are exchanged.  Without examples of both classes, no feature has a weight.
    """
    toxic = np.asarray(toxic, float)
    if not 0 < toxic.sum() < len(toxic):
        return {}, -1.0
    named = [words for words in texts if not words.isdisjoint(_OTHER)]
    swapped = list(map(features, map(exchanged, named)))
    named, texts = list(map(features, named)), list(map(features, texts))
    counts = Counter(feature for found in texts for feature in found)
    known = {feature for feature, n in counts.items() if n >= MIN_TEXTS} | features(set(_OTHER))
    column = {feature: i for i, feature in enumerate(sorted(known))}
    rows, before, after = _Rows(texts, column), _Rows(named, column), _Rows(swapped, column)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    # Adam on the full batch; the last weight is the bias.
    weights = np.zeros(len(column) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        off = share * (1 / (1 + np.exp(-np.clip(rows.times(weights[:-1]) + weights[-1], -50, 50))) - toxic)
        slope = np.append(rows.back(off), off.sum())
        if named:
            change = 2 * fairness / len(named) * (before.times(weights[:-1]) - after.times(weights[:-1]))
            slope[:-1] += before.back(change) - after.back(change)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        rate = 0.05 / (np.sqrt(square / (1 - 0.999**step)) + 1e-4)
        weights -= rate * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(0, np.abs(weights[:-1]) - rate[:-1] * SPARSITY)
    return {w: float(weights[i]) for w, i in column.items() if weights[i]}, float(weights[-1])


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[dict[str, float], float]:
    """Fit the classifier on at most ``max_labelled`` labelled rows of ``docs``.

    ``labels`` has doc_id and toxic (0 or 1; other values are left out).  The rows are those
    with the least hash of their id, so the sample is the same on every run.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = map_batches(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"),
                       _word_lists, "toxic int, words array<string>").toArrow()
    return fit([set(w) for w in rows["words"].to_pylist()], rows["toxic"].to_numpy())


def _scored(model, batch: pa.RecordBatch) -> dict:
    weights, bias = model.value
    known = weights.keys()
    raw = [bias + sum(weights[w] for w in known & features(words_in(t))) for t in batch["text"].to_pylist()]
    score = 1 / (1 + np.exp(-np.clip(np.array(raw, float), -50, 50)))
    return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": score, "predicted": (score >= 0.5).astype(np.int32)}


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Toxicity of every row of ``docs`` (doc_id, text), learnt from ``labels``.

    One of ``folds`` parts of the ids, by CRC-32, is held out: its labels are never learnt
    from.  Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).  A null or
    empty text gets the score of a text without known words.  A row without a doc_id is held
    out; without usable labels every score is the same, below 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))
    model = learn(docs, labels.where(~held_out))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs.select("doc_id", "text", held_out.alias("held_out")), partial(_scored, shared),
                       "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the folder, learnt from its labels."""
    return score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
