"""Delay outlook from leaf distributions; trees and lead times here are made up for the tests."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cargolens.operators import leaves


@pytest.fixture(scope="module")
def shipments(spark):
    rows = spark.range(12_000).selectExpr("id", "rand(1) as a", "rand(2) as b", "rand(3) as c", "rand(4) as d")
    rows = rows.withColumn("lead", F.floor(2 + 6 * F.col("a") + F.when(F.col("b") > 0.7, 5).otherwise(0) - 2 * F.log(1 - F.rand(5)) * F.col("c")))
    return VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="x").transform(rows).checkpoint()


@pytest.fixture(scope="module")
def forest(spark, shipments, tmp_path_factory):
    model = RandomForestRegressor(featuresCol="x", labelCol="lead", numTrees=12, maxDepth=5, minInstancesPerNode=20, seed=3).fit(shipments.where("id % 3 = 0"))
    path = str(tmp_path_factory.mktemp("trees") / "forest")
    model.save(path)
    empty, rest = leaves.read_forest(spark, path), shipments.where("id % 3 = 1")
    half = leaves.fill_leaves(empty, rest.where("id % 2 = 0"), "x", "lead")
    levels = leaves.settle_levels(half, rest.where("id % 2 = 1"), "x", "lead").levels
    return leaves.fill_leaves(empty, rest, "x", "lead")._replace(levels=levels)


def known_value(forest, row, known, days):
    """Chance of delay when only some features are known: unknown splits send the row both ways."""
    def at(node):
        f = forest.feature[node]
        if f < 0:
            return forest.reach[node, days]
        sides = forest.left[node], forest.right[node]
        if f in known:
            return at(sides[0] if row[f] <= forest.cut[node] else sides[1])
        return sum(forest.cover[s] * at(s) for s in sides) / forest.cover[node]
    return np.mean([at(root) for root in forest.roots])


def test_contributions_match_all_subsets(forest):
    x = np.random.default_rng(1).random((6, 4))
    days = np.array([3, 5, 8, 8, 12, 40])
    got = leaves.contributions(forest, leaves._paths(forest), x, days)
    chance = leaves.outlook(forest, x, days).chance
    for row, day, parts, total in zip(x, days, got, chance):
        for f in range(4):
            others = [k for k in range(4) if k != f]
            exact = sum(factorial(n) * factorial(3 - n) / factorial(4) * (known_value(forest, row, {*s, f}, day) - known_value(forest, row, set(s), day))
                        for n in range(4) for s in combinations(others, n))
            assert parts[f] == pytest.approx(exact, abs=1e-6)
        assert parts.sum() + known_value(forest, row, set(), day) == pytest.approx(total, abs=1e-6)


def test_bounds_and_chances_on_rows_kept_apart(spark, shipments, forest):
    kept = shipments.where("id % 3 = 2")
    found = kept.withColumn("o", leaves.outlook_column(spark, forest, F.col("x"), F.lit(8))).select("lead", "a", "b", "o.*").toPandas()
    assert abs((found.lead < found.lower).mean() - 0.1) < 0.05 and abs((found.lead > found.upper).mean() - 0.1) < 0.05
    assert found.lower.nunique() > 100 and (found.lower <= found.upper).all()
    likely = found.chance > 0.7
    assert (found.lead[likely] >= 8).mean() > 0.7 and abs(found.chance.mean() - (found.lead >= 8).mean()) < 0.03


def test_higher_threshold_never_raises_the_chance(forest):
    x = np.repeat(np.random.default_rng(2).random((50, 4)), 60, 0)
    chance = leaves.outlook(forest, x, np.tile(np.arange(60), 50)).chance.to_numpy().reshape(50, 60)
    assert (np.diff(chance, axis=1) <= 1e-7).all() and (chance[:, 0] == 1).all()


def test_forest_is_saved_whole(spark, forest, tmp_path):
    leaves.save_forest(spark, forest, str(tmp_path / "leaves"))
    loaded = leaves.load_forest(spark, str(tmp_path / "leaves"))
    assert all(np.array_equal(a, b) for a, b in zip(forest, loaded))
