"""Whole-text encoding with a byte-level BPE tokenizer, word by word.

The tokenizer's split never joins the two sides of a single space between two characters
that are not white space: the space starts the next piece.  So a text's ids are those of its
space-separated words in a row, and a repeated word need not be encoded again.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from functools import cache, cached_property

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Encoded words that a worker remembers, and the longest of them; it starts afresh when there
# are more, so what it holds stays under 200 MB.
REMEMBERED = 800_000
REMEMBERED_LENGTH = 40
_CUT = re.compile(r"(?<=\S) (?=\S)")
# Where one of these runs ends and another begins, the tokenizer always splits.  An apostrophe
# may begin a piece with letters, and several line ends may be one piece: neither is here.
_RUN = r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+|\n(?!\n)"
_RUNS, _PLAIN = re.compile(_RUN), re.compile(f"(?:{_RUN})+")
# The tokenizer writes each byte as one character: bytes that do not print, in ascending
# order, become the characters from 256 on.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(_UNPRINTED)}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Spaced(Exception):
    """White space beside a space: the two belong to one piece."""


class _Words(dict):
    """Ids (as bytes) by word, encoded when first asked for; ``lead`` stands before each word."""

    def __init__(self, tokenizer: Tokenizer, lead: str, bare: _Words | None = None):
        self.tokenizer, self.lead, self.encode_run = tokenizer, lead, tokenizer.model.tokenize
        self.letter = lead.translate(_BYTE_LETTERS)
        self.bare = self if bare is None else bare

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = array("I", [t.id for t in self.encode_run(self.letter + word)]).tobytes()
        elif self.lead and (not word or word[0].isspace() or word[-1].isspace()):
            raise _Spaced
        elif not _PLAIN.fullmatch(word):
            ids = array("I", self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids).tobytes()
        elif len(runs := _RUNS.findall(word)) > 1:
            ids = self[runs[0]] + b"".join(map(self.bare.__getitem__, runs[1:]))
        else:
            run = (self.lead + word).encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array("I", [t.id for t in self.encode_run(run)]).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to the ids of the tokenizer file at ``path``.

    The ids are those of the library's own ``encode`` without added special tokens; the string
    of a special token in a text therefore becomes that token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = _Words(self.tokenizer, "")
        self.later = _Words(self.tokenizer, " ", self.first)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, as uint32."""
        if any(token in text for token in self.special):
            return np.frombuffer(self._whole(text), np.uint32)
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _Spaced
            ids = self.first[first] + b"".join(map(self.later.__getitem__, rest))
        except _Spaced:
            # White space stays with the word before it; at both ends of the text it may stand alone.
            first, *rest = _CUT.split(text)
            last = [self._whole(" " + rest.pop())] if rest else []
            ids = b"".join([self._whole(first), *map(self.later.__getitem__, rest), *last])
        return np.frombuffer(ids, np.uint32)

    @cached_property
    def id_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        sizes = {i: len(piece) for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}  # one character for each byte
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        return np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], np.int64)


@cache
def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def forget_words() -> None:
    """Free the memory of this process's encoders, once a task only handles ids."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        gc.collect()
