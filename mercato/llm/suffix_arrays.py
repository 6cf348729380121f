"""Suffix arrays by prefix doubling, with numpy.

Suffixes are sorted by their first few symbols, packed into one integer. From
then on a suffix's rank stands for the symbols it was sorted by: the ranks of
a suffix and of the ones that many symbols further on, packed again, sort it
by a multiple of them. Only suffixes that are still equal to others are sorted
again, so the work follows the length of what repeats.
"""

from __future__ import annotations

import numpy as np

from mercato.llm.texts import mix, powers


def packed(values: np.ndarray, at: np.ndarray, step: int, bits: int) -> tuple[np.ndarray, int]:
    """The values of ``bits`` bits at ``at``, ``at + step`` and so on in one integer, and how many fit. The last value
    stands for all places after it."""
    width = 63 // bits
    key = values[at]
    for k in range(1, width):
        key <<= bits
        key |= values[np.minimum(at + k * step, len(values) - 1)]
    return key, width


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """The order of all suffixes of ``text``, whose values lie from 0 to ``symbols - 1``."""
    n = len(text)
    order = np.empty(n, np.int64)
    ranks = np.append(text.astype(np.int64) + 1, 0)  # the empty suffix comes first
    place = at = np.arange(n)  # of the suffixes that are still equal to others, and these themselves
    bits, known = int(symbols).bit_length(), 1
    while len(at):
        key, width = packed(ranks, at, known, bits)
        by = np.argsort(key)
        key, at = key[by], at[by]
        order[place] = at
        opens = np.ones(len(at) + 1, bool)
        np.not_equal(key[1:], key[:-1], out=opens[1:-1])
        ranks[at] = place[np.maximum.accumulate(np.where(opens[:-1], np.arange(len(at)), 0))] + 1
        equal = ~(opens[:-1] & opens[1:])
        place, at = place[equal], at[equal]
        bits, known = n.bit_length(), known * width
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int, starts: np.ndarray | None = None) -> np.ndarray:
    """By text position, how long a prefix each suffix shares with the one before it in ``order``.

    Lengths over ``longest``, counted from the last of ``starts``, may come out
    as the rest of ``longest`` from there; without ``starts``, ``longest`` must
    be the text's length. Where the symbols left of both suffixes agree, the length is one less than
    at the position before. Only the other positions are measured, by halving
    on hashes.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    known = (before > 0) & (np.arange(n) > 0)
    known[known] = text[np.flatnonzero(known) - 1] == text[before[known] - 1]
    if starts is not None:
        known[starts] = False
    at = np.flatnonzero(~known)
    other = before[at]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * powers(n), out=sums[1:])
    down = powers(n + 1, "down")
    low, high = np.zeros(len(at), np.int64), np.where(other < 0, 0, np.minimum(n - np.maximum(at, other), longest))
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[at + middle] - sums[at]) * down[at] == (sums[other + middle] - sums[other]) * down[other]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    last = np.maximum.accumulate(np.where(known, 0, np.arange(n)))
    lengths = np.zeros(n, np.int64)
    lengths[at] = low
    return np.maximum(lengths[last] - (np.arange(n) - last), 0)
