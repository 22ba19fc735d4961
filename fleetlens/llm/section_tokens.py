"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their borders than the whole text has.
Here the document is encoded once, and its tokens are matched to the sections by position.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.batches import map_batches, read
from fleetlens.llm.tokens import encoder, tokenizer_path

RULES = ("most", "first", "last")


def line_sections(text: str) -> np.ndarray:
    """Byte ends of the text's lines; a line end belongs to the line that it closes."""
    raw = np.frombuffer(text.encode(), np.uint8)
    ends = np.flatnonzero(raw == 10) + 1
    return ends if ends.size and ends[-1] == raw.size else np.append(ends, raw.size)


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "most") -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them cross its borders.

    Both arrays hold ascending ends of spans that follow each other from 0.  A token inside
    one section counts there.  One that crosses a border goes whole to the section that
    holds its first byte (``first``), its last byte (``last``) or most of its bytes, the
    earlier one on a tie (``most``).
    """
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)[:len(token_ends)]
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = last.copy() if rule == "last" else first.copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        for token in crossing:
            cuts = np.concatenate([[starts[token]], section_ends[first[token]:last[token]], [token_ends[token]]])
            owner[token] = first[token] + np.argmax(np.diff(cuts))
    return np.bincount(owner, minlength=len(section_ends)), np.bincount(owner[crossing], minlength=len(section_ends))


def _attributed(path: str, rule: str, batch: pa.RecordBatch) -> dict:
    words = encoder(path)
    sizes = words.id_bytes
    out = {name: [] for name in ("doc_id", "section", "start", "end", "n_tokens", "n_crossing")}
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        text = text or ""
        ends = line_sections(text)
        tokens, crossing = attribute(np.cumsum(sizes[words.encode(text)]), ends, rule)
        out["doc_id"] += [doc_id] * len(ends)
        out["section"] += range(len(ends))
        out["start"] += [0, *ends[:-1].tolist()]
        out["end"] += ends.tolist()
        out["n_tokens"] += tokens.tolist()
        out["n_crossing"] += crossing.tolist()
    return out


def section_tokens(docs: DataFrame, rule: str = "most", tokenizer: str | None = None) -> DataFrame:
    """Token counts of the lines of every row of ``docs`` (doc_id, text).

    Returns doc_id, section (from 0), start and end (bytes of the UTF-8 text), n_tokens and
    n_crossing (those of them that reach into another section, allotted by ``rule``, see
    ``attribute``).  The counts of a document add up to the tokens of its whole text.  A null
    or empty text has one empty section.  Repeated rows each give their sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    return map_batches(docs.select("doc_id", "text"), partial(_attributed, tokenizer or tokenizer_path(), rule),
                       "doc_id long, section long, start long, end long, n_tokens long, n_crossing long")


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of the folder's documents."""
    return section_tokens(read(spark, data_dir, "documents"))
