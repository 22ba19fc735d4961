"""Quality rules: per-document measures and lines that recur across a host's documents.

A line that many documents of one host share is boilerplate (menus, licences, banners).
Such lines are removed, and a document that loses most of its words with them is rejected.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_batches, packed, pinned, read, same

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
# Percent of a document's words that may stand in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
# A line is boilerplate if more than this percentage of a host's different documents hold it,
MAX_SHARE_PERCENT = 5
# and more documents than this: in a small host, a few shared lines are chance.
MAX_DOCUMENTS = 10
# A document is depleted if fewer than this percentage of its words remain.
MIN_LEFT_PERCENT = 50

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_LINES = "lines array<struct<line: long, words: long>>"


def repeated_words(words: list) -> int:
    """Words that stand in a three-word window found at least twice, all its places counted."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, lines equal to an earlier line, repeated words."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def text_key(text: str) -> int:
    """A signed 64-bit hash of the text."""
    value = xxhash.xxh64_intdigest(text)
    return value - (1 << 64) if value >> 63 else value


def line_key(line: str) -> int:
    """A signed 64-bit hash of the line, whatever its letter case and spacing."""
    return text_key(" ".join(line.lower().split()))


def line_keys(text: str) -> list[dict]:
    """For each line with a word: its key and its words."""
    return [{"line": line_key(line), "words": len(line.encode().split())} for line in text.split("\n") if line.strip(SPACES)]


def _measured(batch: pa.RecordBatch) -> dict:
    texts = [t or "" for t in batch["text"].to_pylist()]
    columns = zip(*map(measures, texts)) if texts else [[]] * 5
    names = [part.split()[0] for part in _MEASURES.split(", ")]
    return {"doc_id": batch["doc_id"], "source": batch["source"], "row": batch["row"], "content": list(map(text_key, texts)),
            **dict(zip(names, map(list, columns))), "lines": list(map(line_keys, texts))}


def measure_documents(docs: DataFrame) -> DataFrame:
    """Measures and line keys of every row, stored once.

    ``row`` tells rows apart, ``content`` different texts.
    """
    rows = docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row"))
    return pinned(map_batches(rows, _measured, f"doc_id long, source string, row long, content long, {_MEASURES}, {_LINES}"))


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS, max_percent: float = MAX_SHARE_PERCENT) -> DataFrame:
    """(source, line) of the lines that many documents of a host hold: more than
    ``max_documents``, and more than ``max_percent`` of them.

    A document counts once however often it has the line.  So do documents of equal text:
    copies of one document do not make its lines boilerplate, and deduplication deals with them.
    """
    holders = measured.select("source", "content", F.explode("lines.line").alias("line")).distinct()
    shared = holders.groupBy("source", "line").count().where(F.col("count") > max_documents)
    hosts = measured.select("source", "content").distinct().groupBy(F.col("source").alias("host")).agg(F.count("*").alias("documents"))
    return (shared.join(hosts, same(F.col("source"), F.col("host")))
            .where(100 * F.col("count") > max_percent * F.col("documents")).select("source", "line"))


def judge_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, source).

    ``base_failed``: under MIN_WORDS words, or too many of them in repeated windows.
    ``kept``: not base_failed, and at least MIN_LEFT_PERCENT of the words remain after the
    frequent lines are removed.  ``n_removed_words`` and ``removed_lines`` (line keys) say
    what goes.  A null text counts as empty and fails; rows without a source form one host;
    repeated rows are judged alike, and each gives a row.
    """
    measured = measure_documents(docs)
    frequent = frequent_lines(measured, max_documents)
    at = measured.select("row", F.col("source").alias("host"), F.explode("lines").alias("at"))
    removed = (at.join(frequent, same(F.col("host"), F.col("source")) & (F.col("at.line") == F.col("line")))
               .groupBy("row").agg(F.sum("at.words").alias("n_removed_words"), F.collect_set("line").alias("removed_lines")))
    gone = F.coalesce("n_removed_words", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = 100 * (F.col("n_words") - gone) >= MIN_LEFT_PERCENT * F.col("n_words")
    return measured.drop("lines").join(removed, "row", "left").select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & left).alias("kept"), gone.alias("n_removed_words"), "removed_lines")


def without_lines(text: str | None, removed: list[int] | None) -> str | None:
    """The text without the lines whose keys are in ``removed``."""
    if not removed or text is None:
        return text
    gone = set(removed)
    return "\n".join(line for line in text.split("\n") if not line.strip(SPACES) or line_key(line) not in gone)


def _cleaned(batch: pa.RecordBatch) -> dict:
    columns = dict(zip([field.name for field in batch["row"].type], batch["row"].flatten()))
    texts = list(map(without_lines, columns["text"].to_pylist(), batch["removed_lines"].to_pylist()))
    if "n_chars" in columns:
        columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], pa.int64()).cast(columns["n_chars"].type)
    return columns | {"text": texts}


def clean_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, without the frequent lines.

    All columns, whatever their names, stay as they are but text (and n_chars, where there is
    one, which follows it).  Rows that share doc_id and source stay if one of them is kept.
    """
    kept = judge_documents(docs, max_documents).where("kept").groupBy(
        "doc_id", "source").agg(F.array_distinct(F.flatten(F.collect_list("removed_lines"))).alias("removed_lines"))
    joined = packed(docs).join(kept, same(F.col("row.doc_id"), F.col("doc_id")) & same(F.col("row.source"), F.col("source")))
    return map_batches(joined.select("row", "removed_lines"), _cleaned, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the folder."""
    return judge_documents(read(spark, data_dir, "documents")).drop("removed_lines")
