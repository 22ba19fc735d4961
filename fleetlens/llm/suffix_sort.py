"""Suffix sorting by a difference cover, in numpy."""

from __future__ import annotations

import numpy as np


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks of the keys (from 0 on) among their distinct values."""
    top = int(keys.max(initial=0)) + 1
    if top <= 8 * len(keys) + (1 << 16):
        seen = np.zeros(top, bool)
        seen[keys] = True
        return (np.cumsum(seen, dtype=np.int32) - 1)[keys].astype(np.int64)
    order = np.argsort(keys)
    ranked = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
    return ranks


def _merge(own: np.ndarray, own_order: np.ndarray, other: np.ndarray, other_order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the other keys lie below each own key, and the reverse."""
    low, high = own[own_order], other[other_order]
    below_own, below_other = np.empty(len(own), np.int64), np.empty(len(other), np.int64)
    below_own[own_order] = np.searchsorted(high, low)
    below_other[other_order] = np.searchsorted(low, high)
    return below_own, below_other


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The rank of every suffix of ``symbols`` (int64, from 0), least suffix first.

    Suffixes at two of three places are sorted by their first three symbols; where triples
    repeat, their names are ranked as a shorter text of the same kind.  The remaining
    suffixes are their first symbol and a ranked suffix, which sorts them and then merges
    them with the others.
    """
    n = len(symbols)
    if n < 3:
        order = sorted(range(n), key=lambda i: symbols[i:].tolist())
        return np.argsort(np.array(order, np.int64))
    text = np.concatenate([symbols + 1, np.zeros(3, np.int64)])
    first = np.arange(1, n + (n % 3 == 1), 3)  # with the empty suffix where the last third needs it
    second = np.arange(2, n, 3)
    third = np.arange(0, n, 3)
    sampled = np.concatenate([first, second])
    top = int(text.max()) + 1
    pair = text[sampled] * top + text[sampled + 1]
    names = _dense((pair if top < 1 << 20 else _dense(pair)) * top + text[sampled + 2])
    if int(names.max()) + 1 < len(names):
        names = suffix_ranks(names)
    known = np.zeros(n + 3, np.int64)
    known[sampled] = names + 1
    many = len(sampled) + 2
    by_rank = np.empty(len(sampled), np.int64)
    by_rank[names] = np.arange(len(sampled))
    first_order, second_order = by_rank[by_rank < len(first)], by_rank[by_rank >= len(first)] - len(first)

    own = text[third] * many + known[third + 1]
    order = np.argsort(own)
    ranks = np.empty(n + 1, np.int64)
    ranks[third[order]] = np.arange(len(third))
    below_third, below = _merge(own, order, text[first] * many + known[first + 1], first_order)
    ranks[third] += below_third
    ranks[first] = names[:len(first)] + below

    both = np.concatenate([third, second])
    pair = text[both] * top + text[both + 1]
    key = (pair if top < 1 << 16 else _dense(pair)) * many + known[both + 2]
    below_third, below = _merge(key[:len(third)], order, key[len(third):], second_order)
    ranks[third] += below_third
    ranks[second] = names[len(first):] + below
    return ranks[:n] - (n % 3 == 1)
