"""Secret scans that read assignments.

Plain patterns find secrets by their form.  Beside them, a small lexer reads source code and
configuration text into pairs of a name and a literal, follows names that stand for a
literal, and scores each literal by how sensitive the names are that it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.batches import map_batches, read

# Kinds of plain matches, in the order in which equal starts are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "literal")

# An = that a value follows.  Without spaces only before a quoted value: else it may be the
# padding of a base64 value, whose closing quote may come next.
_GIVEN = r"""(?:\x20+=(?![=>])\x20*[^\s=]|=["'`][^\s"'`,;)\]}])"""
# A type between a name and =: `: str`, `: Optional[str]`, `: &'static str`, `: string | null`, ` string`, `[16]`.
_WORD_TYPE = r"""[&*]?(?:'\w+\x20)?[A-Za-z_]\w*(?:(?:\.|::)\w+)*(?:\[[^\n="'`]{0,80}\]|<[^\n="'`]{0,80}>)?[?!*]?"""
_TYPE = rf"""(?:(?:\x20*:\x20*{_WORD_TYPE}(?:\x20?\|\x20?{_WORD_TYPE}){{0,5}}|\x20+string|\[\w*\])(?={_GIVEN}))?"""
# A name, or a path of names with dots or brackets, before = or : (also := and =>).
_TARGET = rf"""(?P<quote>["']?)(?P<name>[A-Za-z_][\w.-]*)(?P=quote)(?:\s?\])?{_TYPE}\x20*(?::=|=>|=(?!=)|:(?!:))\x20*"""
# Nothing is read where another name of a chain (a = b = "...") comes next.
_NEXT = rf"""(?P<chain>(?<=[=\x20])(?=[A-Za-z_][\w.-]*{_GIVEN}))"""
_LITERAL = r"""(?:(?P<open>["'`])(?P<quoted>(?:\\.|(?!(?P=open))[^\\\n])*)(?P=open)|(?P<bare>[^\s"'`,;(){}\[\]]+))"""
# Names of a chain without spaces or quotes, before its value.
_CHAINED = re.compile(r"(?:[A-Za-z_][\w.-]*=(?=[^=]))+", re.A)
ASSIGNMENT = re.compile(rf"(?<![\w.-]){_TARGET}(?:{_NEXT}|{_LITERAL})", re.A)

# Parts of names that say what a value is for, and how much each part counts.
NAME_SCORES = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "apikey": 3, "token": 2, "auth": 2, "private": 2, "access": 1, "key": 1, "signing": 1, "bearer": 2,
    "salt": 1, "client": 0.5,
}
# Parts that say the value is public or only describes a secret.
HARMLESS = {"public", "name", "length", "len", "file", "path", "url", "type", "policy", "count", "max", "min", "id", "expires", "ttl"}
MIN_NAME_SCORE = 2
MIN_LITERAL = 8
MIN_BITS = 2.5
# Names of values that may be several words.
PHRASES = {"password", "passwd", "pwd", "passphrase"}
# Literals that stand for a value as a whole: <...>, ${NAME}, $NAME, {{name}}, xxx, changeme, your-api-key-here.
_FILLER = ("(?:password|passwd|pwd|passphrase|secret|credentials?|token|api|key|auth|access|client|private|user|name|db"
           "|value|string|text|goes|here)")
_PLACEHOLDER = re.compile(
    r"<.*>|\$\{[^{}]*\}|(?-i:\$[A-Z_]+)|\{\{.*\}\}|x+|\*+|\.+|change[_. -]?(?:me|it|this)(?:[_. -]?(?:now|please))?"
    rf"|(?:(?:my|the|example|sample|dummy|test|change)[_. -]|your[_. -]?){_FILLER}(?:[_. -]?{_FILLER})*", re.I)


def name_parts(name: str) -> list[str]:
    """The lower-case parts of a name (snake_case, camelCase, dotted)."""
    return [part.lower() for part in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]


def name_score(name: str) -> float:
    """How sensitive a name is, by its parts."""
    parts = name_parts(name)
    if HARMLESS.intersection(parts):
        return 0
    return sum(NAME_SCORES.get(p, 0) for p in parts)


def bits_per_character(text: str) -> float:
    """Shannon entropy of the text's characters."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) if text else 0.0


def placeholder(literal: str) -> bool:
    """Whether the whole literal stands for a value that is filled in elsewhere."""
    variable = re.fullmatch(r"\$([A-Za-z_]\w*)", literal, re.A)
    return bool(_PLACEHOLDER.fullmatch(literal) or variable and name_score(variable[1]) >= MIN_NAME_SCORE)


def secret_like(literal: str, phrase: bool = False) -> bool:
    """Whether a literal may be a secret: long and varied enough, and no placeholder.

    Only a ``phrase`` may have spaces.
    """
    return (len(literal) >= MIN_LITERAL and (phrase or not any(c.isspace() for c in literal))
            and not placeholder(literal) and bits_per_character(literal) >= MIN_BITS)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    values: dict[str, tuple[int, int] | None] = {}
    found = set()
    names, end = [], 0
    for match in ASSIGNMENT.finditer(text):
        # All names of a chain stand for the literal at its end.
        if match.start() != end:
            names = []
        names.append(match["name"])
        end = match.end() if match["chain"] is not None else -1
        if end >= 0:
            values[match["name"]] = None
            continue
        span = match.span("quoted") if match["open"] else match.span("bare")
        sensitive = any(name_score(name) >= MIN_NAME_SCORE for name in names)
        if not match["open"] and not sensitive and (chained := _CHAINED.match(text, *span)):
            names += chained[0].split("=")[:-1]
            span = chained.end(), span[1]
            sensitive = any(name_score(name) >= MIN_NAME_SCORE for name in names)
        value = text[span[0]:span[1]]
        if not match["open"] and value in values:
            span = values[value]
        elif not match["open"] and not sensitive and not any(c.isdigit() for c in value):
            span = None
        # The names now stand for this literal; an unknown value makes them unknown again.
        values.update(dict.fromkeys(names, span))
        if span and sensitive and secret_like(text[span[0]:span[1]], any(PHRASES.intersection(name_parts(name)) for name in names)):
            # An unquoted word of letters alone is prose, not a value.
            if text[span[0] - 1:span[0]] in ("'", '"', "`") or re.search(r"\d", text[span[0]:span[1]]):
                found.add(span)
    return sorted(found)


def pattern_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the plain matches, sorted."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in the text, by code points; kinds index KINDS.

    Every plain match stays.  A literal found by its name is added where no plain match
    covers it.
    """
    base = pattern_secrets(text or "")
    added, reach, at = [], 0, 0
    for start, end in assigned_secrets(text or ""):
        # The furthest end of the plain matches that begin here or before.
        while at < len(base) and base[at][0] <= start:
            reach, at = max(reach, base[at][2]), at + 1
        if end > reach:
            added.append((start, 3, end))
    return sorted(base + added)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scanned(batch: pa.RecordBatch) -> dict:
    spans = [secret_spans(t) for t in batch["text"].to_pylist()]
    base = [[s for s in row if s[1] < 3] for row in spans]
    count = lambda kind: [sum(s[1] == kind for s in row) for row in spans]
    return {"doc_id": batch["doc_id"], "n_assign": count(0), "n_access": count(1), "n_hex": count(2),
            "base_sha256": [sha256(written(row).encode()).hexdigest() for row in base], "spans": [written(row) for row in spans]}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every row of ``docs`` (doc_id, text).

    Returns doc_id, counts of plain matches by kind, a digest of them, and ``spans``: all
    secrets as kind:start:end, in order, joined by commas.  Null and empty texts have none.
    Rows are read one by one, so repeated rows give equal rows.
    """
    return map_batches(docs.select("doc_id", "text"), _scanned,
                       "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def _masked(mask: str, batch: pa.RecordBatch) -> dict:
    texts = []
    for text in batch["text"].to_pylist():
        end = len(text or "")
        for start, _, stop in reversed(secret_spans(text)):
            text = text[:start] + mask + text[max(start, min(stop, end)):]
            end = start
        texts.append(text)
    return {name: batch[name] for name in batch.schema.names} | {"text": texts}


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns stay."""
    from functools import partial

    return map_batches(docs, partial(_masked, mask), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document of the folder."""
    return scan_secrets(read(spark, data_dir, "documents"))
