"""Boosted trees on made-up shipments, and the disk that ordered computations take."""

import glob
import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cargolens.functions.ordered import keyed_prefix
from cargolens.operators import boosting, leaves
from cargolens.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def shipments(spark):
    rows = spark.range(12_000).selectExpr("id", "rand(1) as a", "rand(2) as b", "floor(3 * rand(3)) as c", "id % 5 = 0 as settle")
    rows = rows.withColumn("lead", F.floor(2 + 6 * F.col("a") + F.when(F.col("b") > 0.7, 5).otherwise(0) + 2 * F.col("c")))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="x").transform(rows).checkpoint()


def test_trees_learn_and_are_the_same_again(spark, shipments, tmp_path):
    trees = boosting.boost(shipments, "x", "lead", "settle", iterations=40, depth=4, step=0.3, max_bins=64)
    found = shipments.where("settle").withColumn("p", boosting.prediction_column(spark, trees, F.col("x"))).toPandas()
    assert (found.lead - found.p).abs().mean() < 0.6 < (found.lead - found.lead.median()).abs().mean() / 3
    again = boosting.boost(shipments, "x", "lead", "settle", iterations=3, depth=4, step=0.3, max_bins=64)
    assert np.array_equal(again.feature, trees.feature[:len(again.feature)])
    leaves.save_forest(spark, trees, str(tmp_path / "trees"))
    loaded = leaves.load_forest(spark, str(tmp_path / "trees"), boosting.BoostedTrees)
    assert all(np.array_equal(a, b) for a, b in zip(trees, loaded))


def test_first_tree_splits_where_it_explains_most(shipments):
    tree = boosting.boost(shipments, "x", "lead", "settle", iterations=1, depth=1, step=0.1, max_bins=64)
    rows = shipments.where("not settle").select("a", "b", "c", "lead").toPandas()
    left = rows.iloc[:, tree.feature[0]] <= tree.cut[0]
    assert tree.value[1:] == pytest.approx([rows.lead[left].mean(), rows.lead[~left].mean()])
    gain = {(f, cut): (rows[f] <= cut).mean() * (rows[f] > cut).mean() * (rows.lead[rows[f] <= cut].mean() - rows.lead[rows[f] > cut].mean()) ** 2
            for f in "abc" for cut in ([0.5, 1.5] if f == "c" else np.linspace(0.02, 0.98, 49))}
    own = left.mean() * (~left).mean() * (tree.value[1] - tree.value[2]) ** 2
    assert own > 0.97 * max(gain.values())


def test_ordered_rows_take_little_disk(spark):
    def used():
        root = ensure_checkpoint_dir(spark).removeprefix("file:")
        return sum(os.path.getsize(f) for f in glob.glob(f"{root}/**/*", recursive=True) if os.path.isfile(f))

    before = used()
    rows = spark.range(100_000).selectExpr("id", "concat('Northern factory ', id % 7, ' -> distant state') as route", "1L as n")
    assert keyed_prefix(rows, ["route"], [F.col("id")], sums=["n"]).where("_idx <> _cum_n").count() == 0
    assert used() - before < 30 * 100_000
