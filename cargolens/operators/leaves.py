"""Delay outlook from past shipments that end in the same leaves of a forest.

The trees split shipments by their features.  Each leaf keeps how the lead times of past
shipments spread that reached it, from rows that played no part in growing the trees.  The mean
of a request's leaves is its distribution of lead times: bounds, the chance to reach any delay
threshold, and its exact split among the features all come from there.
"""

from __future__ import annotations

import io
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.session import ship_package

DAYS = 512  # whole days told apart; longer lead times share the last one
PRIOR = 2.0  # shipments' worth of the overall distribution mixed into each leaf


class LeafForest(NamedTuple):
    feature: np.ndarray  # of each node of all trees, -1 in leaves
    cut: np.ndarray  # rows up to it go left
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray  # rows that grew the node
    roots: np.ndarray
    reach: np.ndarray  # share of lead times of each node's shipments that last d days or more, d = 0 .. DAYS
    levels: np.ndarray = np.array([0.1, 0.9])  # of the distributions, that a tenth of lead times misses on each side


def read_forest(spark: SparkSession, path: str) -> LeafForest:
    """The trees of a saved forest model, with leaves still empty; as large as its settings allow."""
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    tree = np.array([r.treeID for r in rows])
    first = np.searchsorted(tree, tree)  # nodes are numbered from 0 in each tree
    leaf = np.array([r.leftChild < 0 for r in rows])
    child = lambda side: np.where(leaf, -1, first + np.array([r[side] for r in rows]))
    return LeafForest(np.where(leaf, -1, [r.split.featureIndex for r in rows]),
                      np.array([r.split.leftCategoriesOrThreshold[0] if r.leftChild >= 0 else 0.0 for r in rows]),
                      child("leftChild"), child("rightChild"), np.array([float(r.rawCount) for r in rows]), np.unique(first), np.zeros((0, 0)))


def leaves_of(forest: LeafForest, x: np.ndarray) -> np.ndarray:
    """Leaf of each row (first axis) in each tree (second axis)."""
    at = np.repeat(forest.roots[None, :], len(x), 0)
    row = np.arange(len(x))[:, None]
    while (forest.feature[at] >= 0).any():
        onward = np.where(x[row, np.maximum(forest.feature[at], 0)] <= forest.cut[at], forest.left[at], forest.right[at])
        at = np.where(forest.feature[at] < 0, at, onward)
    return at


def matrix(features: pd.Series | pa.Array) -> np.ndarray:
    """Rows of equally long arrays, as one matrix."""
    if isinstance(features, pa.Array):
        return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1) if len(features) else np.zeros((0, 1))
    return np.stack(features.to_numpy()).astype(float) if len(features) else np.zeros((0, 1))


def fill_leaves(forest: LeafForest, rows: DataFrame, features: str, lead: str) -> LeafForest:
    """``forest`` with the lead times of ``rows`` (``features`` is a vector) spread over its leaves."""
    return fill_by_part(forest, rows, features, lead, F.lit(True))[0]


def fill_by_part(forest: LeafForest, rows: DataFrame, features: str, lead: str, part: Column) -> tuple[LeafForest, LeafForest]:
    """:func:`fill_leaves` with all rows, and with those where ``part`` holds, from one pass."""
    ship_package(rows.sparkSession)
    trees = rows.sparkSession.sparkContext.broadcast(forest)

    def count(batches):
        for batch in batches:
            at = leaves_of(trees.value, matrix(batch.column("x")))
            days = np.clip(batch.column("days").to_numpy(), 0, DAYS - 1)
            place = days + len(trees.value.feature) * DAYS * batch.column("part").to_numpy(zero_copy_only=False)
            cell, n = np.unique(at * DAYS + place[:, None], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    counts = (rows.select(vector_to_array(features).alias("x"), F.col(lead).cast("long").alias("days"), part.alias("part")).dropna()
              .mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow())  # two per leaf and day at most
    share = np.zeros((2, len(forest.feature), DAYS))
    share.flat[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    return _filled(forest, share.sum(0)), _filled(forest, share[1])


def _filled(forest: LeafForest, share: np.ndarray) -> LeafForest:
    overall = share.sum(0) / max(share.sum(), 1)
    share = (share + PRIOR * overall) / (share.sum(1, keepdims=True) + PRIOR)
    reach = np.concatenate([np.cumsum(share[:, ::-1], 1)[:, ::-1], np.zeros((len(share), 1))], 1)
    return forest._replace(reach=reach.astype(np.float32))


def _mean_reach(forest: LeafForest, at: np.ndarray, day: np.ndarray) -> np.ndarray:
    """Share of lead times that last each row's ``day`` or more, over its leaves ``at`` (trees by rows)."""
    return forest.reach[at, day].mean(0)


def quantile_days(forest: LeafForest, at: np.ndarray, q: float) -> np.ndarray:
    """Days that a share ``q`` of the lead times stays under, each whole day spread over half a day around it."""
    # The share never falls from one day to the next, so the last day with less than ``q`` is found by halving.
    first, last = np.zeros(at.shape[1], int), np.full(at.shape[1], DAYS)
    while (first < last).any():
        middle = (first + last + 1) // 2
        under = 1 - _mean_reach(forest, at, middle) < q
        first, last = np.where(under, middle, first), np.where(under, last, np.maximum(middle - 1, first))
    day = np.clip(first, 0, DAYS - 1)
    low, high = 1 - _mean_reach(forest, at, day), 1 - _mean_reach(forest, at, day + 1)
    return np.maximum(day - 0.5 + np.clip((q - low) / np.maximum(high - low, 1e-9), 0, 1), 0)


def settle_levels(forest: LeafForest, rows: DataFrame, features: str, lead: str) -> LeafForest:
    """``forest`` with the levels that a tenth of ``rows`` misses on each side; they must not be those in its leaves."""
    ship_package(rows.sparkSession)
    trees = rows.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def level(x: pd.Series, days: pd.Series) -> pd.Series:
        at, day = _leaves_by_tree(trees.value, matrix(x)), np.clip(days.to_numpy().astype(int), 0, DAYS - 1)
        return pd.Series(1 - (_mean_reach(trees.value, at, day) + _mean_reach(trees.value, at, day + 1)) / 2)

    found = rows.select(F.round(level(vector_to_array(features), F.col(lead).cast("int")), 5).alias("level"))  # few different ones
    low, high = found.agg(F.percentile("level", [0.1, 0.9])).first()[0] or forest.levels
    return forest._replace(levels=np.array([low, high]))


def _leaves_by_tree(forest: LeafForest, x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(leaves_of(forest, x).T)


def outlook(forest: LeafForest, x: np.ndarray, threshold: np.ndarray) -> pd.DataFrame:
    """Bounds that 10 % of lead times miss on each side, and the chance to last ``threshold`` days or more."""
    at = _leaves_by_tree(forest, x)
    chance = _mean_reach(forest, at, np.clip(threshold, 0, DAYS - 1))
    return pd.DataFrame({"lower": quantile_days(forest, at, forest.levels[0]), "upper": quantile_days(forest, at, forest.levels[1]), "chance": np.clip(chance, 0, 1)})


class LeafPath(NamedTuple):
    leaf: int
    features: np.ndarray  # different ones on the way to the leaf
    low: np.ndarray
    high: np.ndarray
    part: np.ndarray  # contribution of each feature (column) by which of the features lead here (bits of the row)


def _paths(forest: LeafForest) -> list[LeafPath]:
    """How each leaf's value divides among the features of its path, for every pattern of met splits.

    These are exact Shapley values: a feature that isn't known sends a row both ways, by the
    share of rows that went there when the tree grew.
    """
    found = []
    open_ = [(int(root), {}) for root in forest.roots]
    while open_:
        node, path = open_.pop()
        f = int(forest.feature[node])
        if f >= 0:
            low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
            cut, cover = forest.cut[node], forest.cover[node]
            for child, bounds in ((forest.left[node], (low, min(high, cut))), (forest.right[node], (max(low, cut), high))):
                open_.append((int(child), path | {f: (*bounds, share * forest.cover[child] / cover)}))
            continue
        n = len(path)
        met = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(float)
        share = np.array([p[2] for p in path.values()])
        part = np.zeros((1 << n, n))
        for j in range(n):
            known = np.zeros((1 << n, n))  # by number of known features among the others
            known[:, 0] = 1
            for k in range(n):
                if k != j:
                    known[:, 1:] = known[:, 1:] * share[k] + known[:, :-1] * met[:, k:k + 1]
                    known[:, 0] *= share[k]
            orders = np.array([factorial(s) * factorial(n - s - 1) / factorial(n) for s in range(n)])
            part[:, j] = (met[:, j] - share[j]) * (known @ orders)
        found.append(LeafPath(node, np.array(list(path), int), *(np.array([p[k] for p in path.values()]) for k in (0, 1)), part))
    return found


def contributions(forest: LeafForest, paths: list[LeafPath], x: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """What each feature (column) adds to each row's chance of delay; with the chance of an unknown row they add up to it."""
    out = np.zeros(x.shape)
    days = np.clip(threshold, 0, DAYS - 1)
    for path in paths:
        if len(path.features):
            own = x[:, path.features]
            pattern = ((own > path.low) & (own <= path.high)) @ (1 << np.arange(len(path.features)))
            out[:, path.features] += path.part[pattern] * forest.reach[path.leaf, days][:, None]
    return out / len(forest.roots)


def outlook_column(spark: SparkSession, forest: LeafForest, features: Column, threshold: Column) -> Column:
    """``struct(lower, upper, chance)`` of :func:`outlook`, batch by batch."""
    ship_package(spark)
    trees = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("lower double, upper double, chance double")
    def run(x: pd.Series, days: pd.Series) -> pd.DataFrame:
        return outlook(trees.value, matrix(x), days.to_numpy().astype(int))

    return run(vector_to_array(features), threshold.cast("int"))


def contribution_column(spark: SparkSession, forest: LeafForest, features: Column, threshold: Column) -> Column:
    """Array of :func:`contributions`, one for each feature."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast((forest, _paths(forest)))

    @F.pandas_udf("array<double>")
    def run(x: pd.Series, days: pd.Series) -> pd.Series:
        return pd.Series(list(contributions(*shared.value, matrix(x), days.to_numpy().astype(int))))

    return run(vector_to_array(features), threshold.cast("int"))


def save_forest(spark: SparkSession, forest: NamedTuple, path: str) -> None:
    file = io.BytesIO()
    np.savez_compressed(file, **forest._asdict())
    spark.createDataFrame([(bytearray(file.getvalue()),)], "forest binary").write.mode("overwrite").parquet(path)


def load_forest(spark: SparkSession, path: str, kind: type = LeafForest) -> NamedTuple:
    with np.load(io.BytesIO(spark.read.parquet(path).first().forest)) as parts:
        return kind(**{name: parts[name] for name in kind._fields})
