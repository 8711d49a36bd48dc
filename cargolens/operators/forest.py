"""A random forest whose trees grow together, on rows that are binned already.

Each level of all trees takes one pass: every task counts its rows by tree, node, feature and bin,
and the summed counts, whose size the settings fix, decide the splits.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, factorial
from operator import add
from typing import NamedTuple

import numpy as np

from cargolens.operators.boosting import BinnedRows, Tree, place
from cargolens.operators.leaves import LeafForest


class Growth(NamedTuple):
    forest: LeafForest  # with leaves still empty
    importance: np.ndarray  # of each feature, 1 in all


def _repeats(share: float) -> np.ndarray:
    """How often a row is drawn, by a number below 65,536 that all are equally likely to get."""
    at_most = np.cumsum([share ** k * exp(-share) / factorial(k) for k in range(12)])
    return np.searchsorted(at_most, (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


def _draw(luck: np.ndarray, salt: np.uint32) -> np.ndarray:
    """A number below 65,536 for each row, the same whenever ``luck`` and ``salt`` are."""
    x = luck ^ salt
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x = (x ^ (x >> np.uint32(shift))) * np.uint32(factor)
    return x >> np.uint32(16)


def _drawn(rng: np.random.Generator, features: int, nodes: int) -> np.ndarray:
    """A third of the features for each node."""
    return np.sort(rng.random((nodes, features)).argsort(1)[:, :-(-features // 3)], 1)


def grow_forest(rows: BinnedRows, label: Callable[[np.ndarray], np.ndarray], trees: int, depth: int, least: int = 20, share: float = 0.7,
                seed: int = 42) -> Growth:
    """Trees that each see a share of the rows, drawn with replacement, and at each node a third of the features.

    ``label`` turns the rows' targets into what the splits shall tell apart.  Nodes keep ``least`` rows at least.
    """
    features, bins, size = len(rows.cuts), max(len(c) for c in rows.cuts) + 1, 2 ** (depth + 1) - 1
    grown = [Tree(np.full(size, -1), np.zeros(size, int), np.zeros(size)) for _ in range(trees)]
    cover, gained = np.zeros((trees, size)), np.zeros((trees, features))
    rng, repeats = np.random.default_rng(seed), _repeats(share)
    salts = rng.integers(0, 2 ** 32, trees, np.uint32)
    for level in range(depth):
        first, nodes = 2 ** level - 1, 2 ** level
        asked = np.stack([_drawn(rng, features, nodes) for _ in range(trees)])
        width = asked.shape[2]

        def count(blocks):
            total = np.zeros((2, trees, nodes, width, bins))
            for block in blocks:
                if not block.grows:
                    continue
                y = np.rint(label(block.target) * 2 ** 20) / 2 ** 20  # such sums are exact, in any order
                for t, tree in enumerate(grown):
                    own = np.repeat(np.arange(len(y)), repeats[_draw(block.luck, salts[t])])  # the same at every level
                    at = (place(tree, block.bins, level, own) - first).astype(np.int16)
                    order = np.argsort(at, kind="stable")
                    ends = np.searchsorted(at[order], np.arange(nodes + 1))
                    for node in range(nodes):
                        here = own[order[ends[node]:ends[node + 1]]]
                        own_y = y[here]
                        for column, f in enumerate(asked[t, node] if len(here) else ()):
                            bin_of = block.bins[f].take(here).astype(np.intp)
                            total[0, t, node, column] += np.bincount(bin_of, minlength=bins)
                            total[1, t, node, column] += np.bincount(bin_of, own_y, bins)
            yield total

        n, s = rows.blocks.mapPartitions(count).treeReduce(add).cumsum(-1)
        all_n, all_s = n[:, :, :1, -1:], s[:, :, :1, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n
        gain = np.where((n >= least) & (all_n - n >= least), gain, 0).reshape(trees, nodes, -1)
        best = gain.argmax(2)
        if level == 0:
            cover[:, 0] = all_n[:, 0, 0, 0]
        for t, node in np.argwhere(gain.max(2) > 1e-9 * all_n[:, :, 0, 0]):
            drawn, split = divmod(int(best[t, node]), bins)
            f, k = asked[t, node, drawn], first + node
            grown[t].feature[k], grown[t].split[k] = f, split
            cover[t, 2 * k + 1] = n[t, node, drawn, split]
            cover[t, 2 * k + 2] = cover[t, k] - cover[t, 2 * k + 1]
            gained[t, f] += gain[t, node, best[t, node]]
    return Growth(_joined(grown, cover, rows.cuts), _shares(_shares(gained).sum(0)))


def _shares(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(x.sum(-1, keepdims=True), 1e-300)


def _joined(grown: list[Tree], cover: np.ndarray, cuts: list[np.ndarray]) -> LeafForest:
    """The nodes that are in use, of all trees."""
    size = cover.shape[1]
    feature, split = (np.concatenate([t[k] for t in grown]) for k in (0, 1))
    node = np.arange(len(feature))
    child = node - node % size + 2 * (node % size) + 1
    used = node % size == 0
    inner = np.flatnonzero(feature >= 0)
    used[child[inner]] = used[child[inner] + 1] = True
    place_of = np.cumsum(used) - 1
    left, right = np.full(len(node), -1), np.full(len(node), -1)
    left[inner], right[inner] = place_of[child[inner]], place_of[child[inner] + 1]
    cut = np.array([cuts[f][s] if f >= 0 else 0.0 for f, s in zip(feature, split)])
    return LeafForest(feature[used], cut[used], left[used], right[used], cover.ravel()[used], place_of[::size], np.zeros((0, 0)))
