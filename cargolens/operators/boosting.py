"""Boosted regression trees whose rows stay binned in memory, one byte per feature.

Each tree grows level by level: every task counts the rows of its part by node, feature and bin,
and the summed counts, whose size the settings fix, decide the splits.
"""

from __future__ import annotations

from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators.leaves import leaves_of, matrix
from cargolens.session import ship_package


class BoostedTrees(NamedTuple):
    feature: np.ndarray  # of each node of all trees, -1 in leaves
    cut: np.ndarray  # rows up to it go left
    left: np.ndarray
    right: np.ndarray
    roots: np.ndarray
    value: np.ndarray  # what a leaf adds to the prediction


class Tree(NamedTuple):
    feature: np.ndarray  # the children of node k are 2k + 1 and 2k + 2
    split: np.ndarray  # last bin that goes left
    value: np.ndarray


class Block(NamedTuple):
    grows: bool  # its rows grow the trees, or else tell when to stop
    bins: np.ndarray  # features by rows
    target: np.ndarray
    guess: np.ndarray
    luck: np.ndarray  # a number that comes from the row itself, for draws that don't hang on its place


class BinnedRows(NamedTuple):
    blocks: RDD  # kept in memory
    cuts: list[np.ndarray]  # bounds between the bins of each feature


def value_counts(rows: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """How often each feature of the array column ``x`` has which value, rounded to 13 binary digits; missing ones don't count.

    The counts are exact in any order of the rows, and rounding bounds how many there are.
    """
    def count(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x")).astype(np.float32)
                rounded = ((np.ascontiguousarray(x.T).view(np.uint32) + 0x400) & 0xFFFFF800).astype(np.uint32).view(np.float32)
                found = [np.unique(r[~np.isnan(c)], return_counts=True) for r, c in zip(rounded, x.T)]
                feature = np.repeat(np.arange(len(found)), [len(v) for v, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(np.concatenate([v for v, _ in found]).astype(float)),
                                                  pa.array(np.concatenate([n for _, n in found]))], ["feature", "value", "n"])

    ship_package(rows.sparkSession)
    width = len((rows.select("x").first() or [[0.0]])[0])
    found = rows.select("x").mapInArrow(count, "feature long, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    feature, value, n = (c.to_numpy() for c in found.toArrow().columns)
    order = np.lexsort((value, feature))
    ends = np.searchsorted(feature[order], np.arange(1, width))
    return list(zip(np.split(value[order], ends), np.split(n[order], ends)))


def median_of(values: np.ndarray, counts: np.ndarray) -> float:
    return float(values[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]) if len(values) else 0.0


def bin_cuts(counts: list[tuple[np.ndarray, np.ndarray]], n: int) -> list[np.ndarray]:
    """Bounds between bins: one for each value if there are at most ``n``, else ``n`` with about equally many rows."""
    cuts = []
    for values, rows in counts:
        last = np.arange(len(values)) if len(values) <= n else np.unique(np.searchsorted(np.cumsum(rows), np.arange(1, n) / n * rows.sum()))
        last = last[last < len(values) - 1]
        cuts.append((values[last] + values[last + 1]) / 2)
    return cuts


def _blocks(rows: DataFrame, cuts: list[np.ndarray]) -> RDD:
    def binned(batches):
        for batch in batches:
            x, grows = matrix(batch.column("x")), batch.column("grows").to_numpy(zero_copy_only=False)
            target, luck = batch.column("target").to_numpy(), batch.column("luck").to_numpy()
            for kind in (True, False):
                own = x[grows == kind]
                if len(own):
                    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, own.T)]).astype(np.uint8)
                    parts = [bins, target[grows == kind], luck[grows == kind].astype(np.uint32)]
                    yield pa.RecordBatch.from_arrays([pa.array([kind]), *[pa.array([p.tobytes()]) for p in parts]], ["grows", "bins", "target", "luck"])

    def block(row) -> Block:
        target = np.frombuffer(row.target)
        return Block(row.grows, np.frombuffer(row.bins, np.uint8).reshape(len(cuts), -1), target, np.zeros(len(target)), np.frombuffer(row.luck, np.uint32))

    def merged(part):  # counting takes fewer steps in large blocks
        while some := list(islice(part, 16)):
            for kind in (True, False):
                own = [b for b in some if b.grows == kind]
                if own:
                    yield Block(kind, *(np.concatenate([b[k] for b in own], -1) for k in (1, 2, 3, 4)))

    found = rows.mapInArrow(binned, "grows boolean, bins binary, target binary, luck binary").rdd.map(block)
    return found.coalesce(rows.sparkSession.sparkContext.defaultParallelism).mapPartitions(merged)


def place(tree: Tree, bins: np.ndarray, levels: int, rows: np.ndarray | None = None) -> np.ndarray:
    """Node that each row has reached after some levels; ``rows`` names the ones asked for."""
    row = np.arange(bins.shape[1]) if rows is None else rows
    at = np.zeros(len(row), np.int64)
    for _ in range(levels):
        f = tree.feature[at]
        at = np.where(f < 0, at, 2 * at + 1 + (bins[f, row] > tree.split[at]))
    return at


def _missed(block: Block, loss: str | None) -> np.ndarray:
    away = np.abs(block.target - block.guess)
    return np.array([(away if loss == "absolute" else away ** 2).sum(), len(away)])


def _residual(block: Block, loss: str) -> np.ndarray:
    away = block.target - block.guess
    return np.where(away >= 0, 1.0, -1.0) if loss == "absolute" else 2 * away


def _counts(cell: np.ndarray, bins_of: np.ndarray, here: np.ndarray, cells: int, bins: int) -> np.ndarray:
    """Rows ``here`` by feature, ``cell`` and bin.  Two features share a pass, which takes half the time."""
    total = np.zeros((len(bins_of), cells, bins), int)
    slot = cell * bins ** 2
    for f in range(0, len(bins_of) - 1, 2):
        pair = (bins_of[f].astype(np.uint16) * bins + bins_of[f + 1])[here]
        both = np.bincount(slot + pair, minlength=cells * bins ** 2).reshape(cells, bins, bins)
        total[f], total[f + 1] = both.sum(2), both.sum(1)
    if len(bins_of) % 2:
        total[-1] = np.bincount(cell * bins + bins_of[-1][here], minlength=cells * bins).reshape(cells, bins)
    return total


def _grow(blocks: RDD, features: int, bins: int, depth: int, loss: str | None) -> tuple[Tree, np.ndarray]:
    """One tree on what the guesses miss, or on the targets themselves without a ``loss``.

    The first pass also sums up how far off the guesses are for rows that grow no tree, and their number.
    """
    size = 2 ** (depth + 1) - 1
    tree = Tree(np.full(size, -1), np.zeros(size, int), np.zeros(size))
    above = None
    for level in range(depth):
        first, nodes = 2 ** level - 1, 2 ** level
        counted = max(nodes // 2, 1)  # left children only: the right ones have the rest of their parents

        def count(part):
            total, error = np.zeros((2, features, counted * bins)), np.zeros(2)
            for block in part:
                if not block.grows and level == 0:
                    error += _missed(block, loss)
                if block.grows:
                    at = place(tree, block.bins, level) - first
                    here = np.flatnonzero((at >= 0) & (at % 2 == 0))
                    node, y = at[here] // 2, (_residual(block, loss) if loss else block.target)[here]
                    if loss == "absolute":  # residuals are 1 or -1, so two counts in one pass tell their sum
                        found = _counts(node + (y > 0) * counted, block.bins, here, 2 * counted, bins)
                        down, up = found.reshape(features, 2, -1).transpose(1, 0, 2)
                        total += up + down, up - down
                        continue
                    for f in range(features):
                        cell = node * bins + block.bins[f][here]
                        total[0, f] += np.bincount(cell, minlength=counted * bins)
                        total[1, f] += np.bincount(cell, y, counted * bins)
            yield np.concatenate([total.ravel(), error])

        found = blocks.mapPartitions(count).reduce(add)
        here = found[:-2].reshape(2, features, counted, bins)
        if level == 0:
            error = found[-2:]
        if level:
            split_up = tree.feature[first // 2:first] >= 0
            rest = np.where(split_up[:, None], above - here, 0)
            here = np.stack([here, rest], 3).reshape(2, features, nodes, bins)
        above = here
        n, s = here.cumsum(-1)
        all_n, all_s = n[:1, :, -1:], s[:1, :, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n
        gain = np.where((n > 0) & (n < all_n), gain, 0).transpose(1, 0, 2).reshape(nodes, -1)
        best = gain.argmax(1)
        for node in np.flatnonzero(gain.max(1) > 1e-9 * all_n[0, :, 0]):
            f, split = divmod(int(best[node]), bins)
            k, left_n, left_s = first + node, n[f, node, split], s[f, node, split]
            tree.feature[k], tree.split[k] = f, split
            tree.value[2 * k + 1], tree.value[2 * k + 2] = left_s / left_n, (all_s[0, node, 0] - left_s) / (all_n[0, node, 0] - left_n)
        if level == 0 and all_n[0, 0, 0]:
            tree.value[0] = all_s[0, 0, 0] / all_n[0, 0, 0]
    return tree, error


def bin_rows(rows: DataFrame, features: str, target: str, settle: str, max_bins: int, key: str | None = None,
             counts: list[tuple[np.ndarray, np.ndarray]] | None = None) -> BinnedRows:
    """Rows to grow trees on, for any number of models; rows where ``settle`` holds grow none.

    ``key`` tells rows apart that are alike otherwise.  ``counts`` are the :func:`value_counts` of the rows that grow trees, if known.
    """
    ship_package(rows.sparkSession)
    luck = F.xxhash64(key or vector_to_array(features)).bitwiseAND(F.lit(0xFFFFFFFF))
    x = rows.select(vector_to_array(features).alias("x"), F.col(target).cast("double").alias("target"), (~F.col(settle)).alias("grows"), luck.alias("luck"))
    cuts = bin_cuts(counts or value_counts(x.where("grows")), min(max_bins, 256))
    return BinnedRows(_blocks(x, cuts).persist(StorageLevel.MEMORY_AND_DISK), cuts)


def boost(rows: DataFrame, features: str, target: str, settle: str, iterations: int, depth: int, step: float, max_bins: int,
          loss: str = "absolute", tolerance: float = 1e-4) -> BoostedTrees:
    """:func:`boost_binned` on rows that serve this model only."""
    binned = bin_rows(rows, features, target, settle, max_bins)
    trees = boost_binned(binned, iterations, depth, step, loss, tolerance)
    binned.blocks.unpersist()
    return trees


def boost_binned(rows: BinnedRows, iterations: int, depth: int, step: float, loss: str = "absolute", tolerance: float = 1e-4) -> BoostedTrees:
    """Trees grown one after another, each on what the earlier ones miss.

    Once the error of the rows that grow no tree no longer falls by the share ``tolerance``, boosting stops.
    """
    cuts, bins = rows.cuts, max(len(c) for c in rows.cuts) + 1
    blocks, trees, kept, best, moves = rows.blocks, [], 0, np.inf, []
    while True:
        # The first pass for the next tree also moves the guesses and tells how good the trees so far are.
        if len(trees) < iterations:
            tree, (total, n) = _grow(blocks, len(cuts), bins, depth, loss if trees else None)
        else:
            total, n = blocks.map(lambda b: np.zeros(2) if b.grows else _missed(b, loss)).fold(np.zeros(2), add)
        for old in moves[:-1]:
            old.unpersist()
        moves = moves[-1:]
        if trees:
            error = total / max(n, 1)
            if n and best - error < tolerance * max(error, 0.01):
                break
            kept, best = len(trees), error
        if len(trees) == iterations:
            break
        trees.append(tree._replace(value=tree.value * (step if trees else 1.0)))
        blocks = blocks.map(lambda b, tree=trees[-1]: b._replace(guess=b.guess + tree.value[place(tree, b.bins, depth)])).persist(StorageLevel.MEMORY_AND_DISK)
        moves.append(blocks)
    for old in moves:
        old.unpersist()
    return _joined(trees[:kept], cuts)


def _joined(trees: list[Tree], cuts: list[np.ndarray]) -> BoostedTrees:
    size = len(trees[0].feature)
    feature, split = (np.concatenate([t[k] for t in trees]) for k in (0, 1))
    node = np.arange(len(feature))
    root = node - node % size
    child = np.where(feature < 0, -1, root + 2 * (node % size) + 1)
    cut = np.array([cuts[f][s] if f >= 0 else 0.0 for f, s in zip(feature, split)])
    return BoostedTrees(feature, cut, child, np.where(feature < 0, -1, child + 1), np.unique(root), np.concatenate([t.value for t in trees]))


def predict(trees: BoostedTrees, x: np.ndarray) -> np.ndarray:
    return trees.value[leaves_of(trees, x)].sum(1)


def prediction_column(spark: SparkSession, trees: BoostedTrees, features: Column) -> Column:
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def run(x: pd.Series) -> pd.Series:
        return pd.Series(predict(shared.value, matrix(x)))

    return run(vector_to_array(features))
