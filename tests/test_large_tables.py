"""Jobs move and write each row as seldom as they can."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargolens.operators import leaves
from cargolens.operators import models as M
from cargolens.operators.clean import keep_first_per_order
from cargolens.plans import notes, prediction


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_sorted_after_they_went_to_their_order_id(spark):
    rows = spark.createDataFrame([("a", 2, "late"), ("a", 1, "first"), ("b", 3, "only"), ("b", 3, "only")], "order_id string, row_id long, city string")
    kept = keep_first_per_order(rows, ["row_id"])
    assert sorted(tuple(r) for r in kept.select("order_id", "row_id", "city").collect()) == [("a", 1, "first"), ("b", 3, "only")]
    plan = plan_of(keep_first_per_order(rows, ["row_id"]))
    assert plan.rfind("SortAggregate") < plan.find("Exchange")


def test_profiles_read_written_features(spark, data_root):
    found = prediction._model_features(spark, f"{data_root}/sf0.001", ["units", "rolling_7"])
    assert found.columns == ["units", "rolling_7"] and "Window" not in plan_of(found)


def test_exported_records_are_packed(spark, data_root, tmp_path):
    target = str(tmp_path / "records")
    exported = notes.records_export(spark, f"{data_root}/sf0.001", target)
    files = [p.name for p in (tmp_path / "records").iterdir() if p.name.startswith("part-")]
    assert files and all(name.endswith(".gz") for name in files)
    assert sorted(r.value for r in spark.read.text(target).collect()) == sorted(r.record for r in exported.collect())


def test_imported_records_come_from_packed_files(spark, data_root, tmp_path):
    target = str(tmp_path / "records")
    exported = notes.records_export(spark, f"{data_root}/sf0.001", target)
    assert "gz" in spark.read.text(target).inputFiles()[0]
    assert notes.records_import(spark, f"{data_root}/sf0.001", target).count() == exported.count()


def test_folds_are_dealt_beside_other_columns(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 4 == 0).cast("int").alias("delay_label"), "id")
    dealt = M.add_folds(rows).toPandas()
    assert list(dealt.columns) == ["order_id", "delay_label", "id", "fold"] and (dealt.id.astype(str) == dealt.order_id).all()
    same = M.stratified_folds(rows).toPandas().set_index("order_id").fold
    assert dealt.set_index("order_id").fold.to_dict() == same.to_dict()


def test_bounds_match_the_whole_distribution():
    rng = np.random.default_rng(3)
    share = rng.random((6, leaves.DAYS)) ** 8
    reach = np.concatenate([np.cumsum((share / share.sum(1, keepdims=True))[:, ::-1], 1)[:, ::-1], np.zeros((6, 1))], 1).astype(np.float32)
    # Two trees of one split each.
    forest = leaves.LeafForest(np.array([0, -1, -1, 1, -1, -1]), np.full(6, 0.5), np.array([1, -1, -1, 4, -1, -1]), np.array([2, -1, -1, 5, -1, -1]),
                               np.ones(6), np.array([0, 3]), reach)
    x = rng.random((40, 2))
    below = 1 - np.mean([reach[leaf] for leaf in leaves.leaves_of(forest, x).T], 0)
    found = leaves.outlook(forest, x, np.full(40, 9))
    for name, q in (("lower", 0.1), ("upper", 0.9)):
        day, row = (below[:, 1:] < q).sum(1), np.arange(40)
        exact = day - 0.5 + (q - below[row, day]) / (below[row, day + 1] - below[row, day])
        assert np.allclose(found[name], np.maximum(exact, 0), atol=1e-3)
    assert isinstance(found, pd.DataFrame) and np.allclose(found.chance, 1 - below[:, 9])
