"""Suffix arrays by two-stage sorting, and repeated strings found with them."""

from __future__ import annotations

import numpy as np


def _leading_words(text: np.ndarray) -> np.ndarray:
    """The next eight bytes at every position as one number, zeros at the end."""
    found = np.zeros(len(text) + 8, dtype=np.uint64)
    found[: len(text)] = text
    for width in (1, 2, 4):
        found[:-width] = found[:-width] << np.uint64(8 * width) | found[width:]
    return found


def _sorted_directly(positions: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time; only
    those still tied are compared further."""
    order = positions[np.argsort(words[positions], kind="stable")]
    group = np.zeros(len(order), dtype=np.int64)
    group[1:] = np.cumsum(words[order[1:]] != words[order[:-1]])
    tied = np.arange(len(order))
    for offset in range(8, depth, 8):
        inside = np.zeros(len(tied), dtype=bool)
        same = group[1:] == group[:-1]
        inside[1:] |= same
        inside[:-1] |= same
        tied, group = tied[inside], group[inside]
        if not len(tied):
            break
        key = words[np.minimum(order[tied] + offset, len(words) - 1)]
        by_key = np.argsort(key, kind="stable")
        by_group = by_key[np.argsort(group[by_key], kind="stable")]
        order[tied] = order[tied][by_group]
        key, group = key[by_group], group[by_group]
        new = np.zeros(len(tied), dtype=np.int64)
        new[1:] = np.cumsum((key[1:] != key[:-1]) | (group[1:] != group[:-1]))
        group = new
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (bytes) ordered by the suffixes that begin there,
    compared over at least ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly.  Every
    other suffix is its first byte and a suffix that stands earlier in the
    order, so one scan over the buckets of first bytes puts them in place.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    turn = np.where(np.r_[text[1:] != text[:-1], True], np.arange(n), n)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = text[turn] < np.r_[text, np.uint8(0)][turn + 1]
    smaller[turn == n - 1] = False
    direct = _sorted_directly(np.flatnonzero(smaller), _leading_words(text), depth + 1)
    bounds = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed: list[np.ndarray] = []

    def induce(found: np.ndarray) -> None:
        """Queue the larger predecessors of suffixes just placed, in order."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            first = text[before]
            by_byte = np.argsort(first, kind="stable")
            cuts = np.searchsorted(first[by_byte], np.arange(257))
            for byte in np.flatnonzero(cuts[1:] > cuts[:-1]):
                waiting[byte].append(before[by_byte[cuts[byte] : cuts[byte + 1]]])

    waiting[text[-1]].append(np.array([n - 1]))
    for byte in range(256):
        while waiting[byte]:  # grows while runs of one byte are followed back
            found = np.concatenate(waiting[byte])
            waiting[byte] = []
            placed.append(found)
            induce(found)
        found = direct[bounds[byte] : bounds[byte + 1]]
        placed.append(found)
        induce(found)
    return np.concatenate(placed)


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``starts`` in suffix order, and for each whether it shares at least
    ``length`` bytes with the one before it."""
    chosen = np.zeros(len(text), dtype=bool)
    chosen[starts] = True
    order = suffix_array(text, length)
    order = order[chosen[order]]
    words = _leading_words(text)
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for offset in [*range(0, length - 7, 8), length - 8]:
        rows = np.flatnonzero(same)
        same[rows] = words[order[rows] + offset] == words[order[rows + 1] + offset]
    return order, np.r_[False, same] if len(order) else same
