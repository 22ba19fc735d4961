"""Periodic runs: stretches of words that repeat themselves again and again.

Text from broken scrapers or looping generators says the same words over and over.  A run is
a stretch that repeats at least four times and that no neighbouring word continues.

Every word of a run occurs at least four times near by.  So a text is first split at its rare
words, the pieces at the words that are rare within the piece, and so on; little is left of
ordinary prose.  What survives is scanned by the lag at which its words come back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.batches import map_batches

# A run has at least this many periods and this many words.
MIN_PERIODS = 4
MIN_WORDS = 6
# Words that are searched together; a document is never divided.
GROUP_WORDS = 500_000


def _pieces(joined: np.ndarray) -> np.ndarray:
    """Number the pieces of a sequence; ``joined`` says where a place continues the one before."""
    return np.cumsum(~joined) - 1


def surviving(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that can belong to a run, and the number of the piece that each lies in.

    Words that occur fewer than MIN_PERIODS times in their piece split it, pieces under
    MIN_WORDS words go, and the rest are looked at again until nothing changes.
    """
    at, piece = np.arange(len(words)), document
    while at.size:
        _, which, times = np.unique(piece * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        keep = times[which] >= MIN_PERIODS
        kept, old = at[keep], piece[keep]
        split = _pieces(np.concatenate([[False], (np.diff(kept) == 1) & (np.diff(old) == 0)])[:kept.size])
        long = np.bincount(split, minlength=1)[split] >= MIN_WORDS
        if keep.all() and long.all():
            return at, split
        at, piece = kept[long], split[long]
    return at, at


def find_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """All runs among the words (numbers), as rows of start, length and period.

    ``document`` rises along the words; no run goes from one document into the next.

    Periods from s to 2s - 1 are found together.  Inside a run, a window of 2s words comes
    back after exactly one period, so a run shows as neighbouring windows with equal lags.
    """
    at, piece = surviving(words, document)
    found = [np.zeros((0, 3), np.int64)]
    # Words of different pieces differ, so no window that spans two pieces ever comes back.
    rank = np.unique(piece * (int(words.max(initial=0)) + 1) + words[at], return_inverse=True)[1]
    longest = np.bincount(piece, minlength=1).max(initial=0)
    half = 1  # words in the windows that ``rank`` numbers
    while MIN_PERIODS * half <= longest:
        # Twice as long windows: each is two of the former side by side.
        rank = np.unique(rank[:-half] * (int(rank.max()) + 1) + rank[half:], return_inverse=True)[1]
        order = np.argsort(rank, kind="stable")
        again = np.flatnonzero(np.diff(rank[order]) == 0)
        lag = np.zeros(len(rank), np.int64)
        lag[order[again]] = order[again + 1] - order[again]
        lag[(lag < half) | (lag >= 2 * half)] = 0
        starts = np.flatnonzero(np.diff(lag, prepend=0) != 0)
        ends = np.append(starts[1:], len(lag))[:starts.size]
        period = lag[starts]
        length = ends - starts - 1 + 2 * half + period
        run = (period > 0) & (length >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
        found.append(np.stack([at[starts[run]], length[run], period[run]], axis=1))
        half *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and its words without the repetitions."""
    sizes = np.array(list(map(len, texts)))
    firsts = np.cumsum(sizes) - sizes
    numbers = np.empty(int(sizes.sum()), np.int64)
    for first, words in zip(firsts.tolist(), texts):
        seen: dict[bytes, int] = {}
        numbers[first:first + len(words)] = [seen.setdefault(word, len(seen)) for word in words]
    runs = find_runs(numbers, np.repeat(np.arange(len(texts)), sizes))
    repeated = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeated)[:-1] == 0
    owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    own: list[list[dict]] = [[] for _ in texts]
    for text, (start, length, period) in zip(owner.tolist(), runs.tolist()):
        own[text].append({"start": start - int(firsts[text]), "length": length, "period": period})
    collapsed = [b" ".join([w for w, k in zip(words, kept[first:first + len(words)].tolist()) if k] if runs_here else words).decode()
                 for first, words, runs_here in zip(firsts.tolist(), texts, own)]
    return own, collapsed


def _batch_runs(batch: pa.RecordBatch) -> dict:
    out: dict[str, list] = {"runs": [], "collapsed": []}
    group: list[list[bytes]] = []
    held = 0
    for text in batch["text"].to_pylist():
        group.append((text or "").encode().split())
        held += len(group[-1])
        if held >= GROUP_WORDS:
            for column, values in zip(out.values(), _searched(group)):
                column += values
            group, held = [], 0
    for column, values in zip(out.values(), _searched(group) if group else ([], [])):
        column += values
    return {"doc_id": batch["doc_id"], **out}


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space and numbered from 0.  Returns doc_id, runs (start,
    length and period in words, by start and then period) and collapsed: the words joined by
    single spaces, each run cut down to its first period.  A period is the smallest one; a run
    has at least MIN_WORDS words and MIN_PERIODS periods.  Runs may overlap.  Null and empty
    texts have no run and collapse to nothing.  Repeated rows each give a row.
    """
    return map_batches(docs.select("doc_id", "text"), _batch_runs,
                       "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
