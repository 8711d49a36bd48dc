"""A forest on made-up shipments, grown in one pass over the rows for each level of its trees."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cargolens.operators import boosting, leaves
from cargolens.operators.forest import grow_forest


@pytest.fixture(scope="module")
def shipments(spark):
    rows = spark.range(12_000).selectExpr("id", "rand(1) as a", "rand(2) as b", "rand(3) as c", "id % 5 = 0 as settle")
    rows = rows.withColumn("lead", F.floor(2 + 6 * F.col("a") + F.when(F.col("b") > 0.7, 5).otherwise(0)))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="x").transform(rows).checkpoint()


def test_forest_takes_one_pass_per_level(spark, shipments):
    binned = boosting.bin_rows(shipments, "x", "lead", "settle", 64)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("forest", "growing trees")
    found = grow_forest(binned, np.log1p, trees=20, depth=4)
    assert len(tracker.getJobIdsForGroup("forest")) == 4
    again = grow_forest(binned, np.log1p, trees=20, depth=4)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(np.array_equal(a, b) for a, b in zip(found.forest, again.forest))
    trees, inner = found.forest, found.forest.feature >= 0
    assert len(trees.roots) == 20 and found.importance.sum() == pytest.approx(1)
    assert found.importance[:2].min() > 0.2 and found.importance[2] < 0.05
    assert np.array_equal(trees.cover[inner], trees.cover[trees.left[inner]] + trees.cover[trees.right[inner]])
    assert trees.cover.min() >= 20 and trees.cover[trees.roots] == pytest.approx(0.7 * 9_600, rel=0.06)
    full = leaves.fill_leaves(trees, shipments.where("settle"), "x", "lead")
    late = leaves.outlook(full, np.array([[0.9, 0.9, 0.5], [0.1, 0.1, 0.5]]), np.array([9, 9])).chance
    assert late[0] > 0.7 and late[1] < 0.25


def test_order_of_rows_changes_no_tree(shipments):
    rows = [boosting.bin_rows(x, "x", "lead", "settle", 64, "id") for x in (shipments, shipments.repartition(7, "b").sortWithinPartitions("a"))]
    assert all(np.array_equal(a, b) for a, b in zip(*[r.cuts for r in rows])) and len(rows[0].cuts[0]) == 63
    for grow in (lambda r: grow_forest(r, np.log1p, trees=5, depth=3).forest, lambda r: boosting.boost_binned(r, 5, 3, 0.3)):
        assert all(np.array_equal(a, b) for a, b in zip(*map(grow, rows)))
