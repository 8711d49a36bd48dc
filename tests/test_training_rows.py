"""Rows that models train on, from made-up shipments, and the tables written on the way."""

import glob

import pytest
from pyspark.sql import functions as F

from cargolens.operators import models
from cargolens.operators.features import CATEGORICAL_FEATURES
from cargolens.session import ensure_checkpoint_dir, materialise, scratch_tables


def test_categories_are_looked_up_once_per_combination(spark):
    rows = spark.range(400).select("id", (F.col("id") % 9).alias("lead_time_days"), *[F.lit(1.0).alias(c) for c in models.MODEL_NUMERIC if not c.startswith("avg_")], *[
        F.when(F.col("id") % 7 != k % 7, F.concat(F.lit(c), F.col("id") % (2 + k % 2))).alias(c) for k, c in enumerate(CATEGORICAL_FEATURES)]).checkpoint()
    train = rows.where("id % 3 > 0")
    encoders = models.fit_target_encoders(train).checkpoint()
    found = models.encode_rows(rows, train, encoders)
    each = models.apply_target_encoders(models.add_group_means(rows, train), encoders)
    columns = ["id", "avg_lead_time_state", "avg_lead_time_factory", *[f"{c}_enc" for c in CATEGORICAL_FEATURES]]
    a, b = (x.select(columns).orderBy("id").collect() for x in (found, each))
    assert len(a) == 400 and all(tuple(x) == pytest.approx(tuple(y)) for x, y in zip(a, b))
    assert any(x.avg_lead_time_state is None for x in a)


def test_scratch_tables_go_when_their_block_ends(spark):
    there = lambda name: len(glob.glob(f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/cargolens/{name}-*"))
    with scratch_tables(spark):
        with scratch_tables(spark) as outlives:
            kept = outlives(materialise(spark.range(9), "inner"), "outer")
            assert there("inner") == 1
        assert there("inner") == 0 and kept.count() == 9
    assert there("outer") == 0
    assert materialise(spark.range(3), "lasting").count() == 3 and there("lasting") == 1
