"""Gradient-boosted trees for yes/no labels, as flat numpy arrays.

Every tree is a full binary tree of one depth: the children of node ``i`` are
``2 * i + 1`` and ``2 * i + 2``, and a node that found no split sends all rows
left. Scoring a batch is then ``depth`` array steps for all trees at once.

A feature may be constrained to only raise (+1) or only lower (-1) the score.
A split that would break this is refused, and the range of values open to each
half is cut at the middle of the two, so that no later split can break it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """``feature``, ``above`` and ``value`` have one row per tree and one column per node."""

    base: float
    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray
    depth: int


def score(model: Trees, rows: np.ndarray) -> np.ndarray:
    """Probability of yes for each row of features."""
    total = np.full(len(rows), model.base)
    if len(model.feature):
        tree, row = np.arange(len(model.feature)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(tree)), np.int64)
        for _ in range(model.depth):
            right = rows[row, model.feature[tree, node]] > model.above[tree, node]
            node = 2 * node + 1 + right
        total += model.value[tree, node].sum(axis=1)
    return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray,
    yes: np.ndarray,
    constraints: tuple[int, ...],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    least_weight: float = 2.0,
    damping: float = 1.0,
) -> Trees:
    """Fit to rows of features and 0/1 labels; without both labels the score is constant."""
    share = (yes.sum() + 0.5) / (len(yes) + 1)
    base = float(np.log(share / (1 - share)))
    inner, nodes = 2**depth - 1, 2 ** (depth + 1) - 1
    if len(yes) == 0 or yes.min() == yes.max():
        return Trees(base, np.zeros((0, nodes), np.int64), np.zeros((0, nodes)), np.zeros((0, nodes)), depth)
    width = rows.shape[1]
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    sign = np.array(constraints)[None, :, None]
    total = np.full(len(yes), base)
    feature = np.zeros((trees, nodes), np.int64)
    above = np.full((trees, nodes), np.inf)
    value = np.zeros((trees, nodes))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = yes - chance, chance * (1 - chance)
        node = np.zeros(len(yes), np.int64)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        for first in (2**d - 1 for d in range(depth)):
            count = first + 1
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + codes).ravel()
            shape = (count, width, bins)
            up = np.bincount(cell, np.repeat(slope, width), count * width * bins).reshape(shape).cumsum(axis=2)
            by = np.bincount(cell, np.repeat(weight, width), count * width * bins).reshape(shape).cumsum(axis=2)
            all_up, all_by = up[:, :, -1:], by[:, :, -1:]
            at = slice(first, first + count)
            bounds = low[at, None, None], high[at, None, None]
            left = np.clip(up / (by + damping), *bounds)
            right = np.clip((all_up - up) / (all_by - by + damping), *bounds)
            gain = up**2 / (by + damping) + (all_up - up) ** 2 / (all_by - by + damping) - all_up**2 / (all_by + damping)
            gain[(by < least_weight) | (all_by - by < least_weight) | (sign * (right - left) < 0)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            f, cut = np.divmod(best, bins)
            k = np.arange(count)
            splits = gain[k, f, cut] > 1e-9
            feature[t, at] = np.where(splits, f, 0)
            above[t, at] = np.where(splits, cuts[np.minimum(cut, bins - 2), f], np.inf)
            middle = (left[k, f, cut] + right[k, f, cut]) / 2
            rising = np.where(splits, np.array(constraints)[f], 0)
            here = first + k
            low[2 * here + 1] = np.where(rising < 0, middle, low[here])
            high[2 * here + 1] = np.where(rising > 0, middle, high[here])
            low[2 * here + 2] = np.where(rising > 0, middle, low[here])
            high[2 * here + 2] = np.where(rising < 0, middle, high[here])
            right_side = rows[np.arange(len(rows)), feature[t, node]] > above[t, node]
            node = 2 * node + 1 + right_side
        leaf_up, leaf_by = np.bincount(node, slope, nodes)[inner:], np.bincount(node, weight, nodes)[inner:]
        value[t, inner:] = rate * np.clip(leaf_up / (leaf_by + damping), low[inner:], high[inner:])
        total += value[t, node]
    return Trees(base, feature, above, value, depth)
