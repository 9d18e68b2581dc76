"""SetSketch registers of 64-bit item sets, in numpy.

Each item emits points of a Poisson process whose points fall on random
registers; a register keeps the logarithm of its earliest point.  Registers of
a union are the maxima of the parts' registers, and two sets agree on a
register with a probability that rises with their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tacticlens.llm.words import mix

LOG_BASE = np.log(1.001)
TOP = 65_534
_SCALE = 20.0


def registers(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` registers for each set; an empty set has zeros."""
    first = np.full(len(sets) * size, np.inf)
    lengths = np.array([len(s) for s in sets], np.int64)
    todo = np.flatnonzero(lengths)
    reach = np.log(size) + 5.0
    while len(todo):
        row = np.repeat(todo, lengths[todo])
        item = np.concatenate([sets[i] for i in todo])
        limit = reach / lengths[row]
        at = np.zeros(len(row))
        step = 0
        while len(row):
            draw = mix(item, 2 * step + 7)
            at = at - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / size
            near = at <= limit
            row, item, limit, at = row[near], item[near], limit[near], at[near]
            slot = (mix(draw[near], 3) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
            np.minimum.at(first, row * size + slot.astype(np.int64), at)
            step += 1
        # A register without a point needs a longer reach; all points up to it are then seen again.
        todo = todo[np.isinf(first.reshape(-1, size)[todo]).any(axis=1)]
        reach *= 3
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(first * _SCALE) / LOG_BASE) + 20_000
    return np.clip(np.where(np.isinf(first), 0, level), 0, TOP + 1).astype("<u2").reshape(-1, size)


def likely_jaccard(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of each pair of sets at which its register comparison is likeliest.

    The log-likelihood of (greater, smaller, equal) counts is concave in the
    similarity, so a ternary search finds its peak.
    """
    greater = (one > other).sum(axis=1)
    smaller = (one < other).sum(axis=1)
    equal = one.shape[1] - greater - smaller
    share = n_one / (n_one + n_other)
    base = np.exp(LOG_BASE)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (base - 1) / base) / LOG_BASE, 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(share - (1 - share) * j), chance(1 - share - share * j)
        return greater * np.log(up) + smaller * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    low = np.zeros(len(share))
    high = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    for _ in range(20):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        left = likelihood(a) > likelihood(b)
        low, high = np.where(left, low, a), np.where(left, b, high)
    return (low + high) / 2
