"""Severity grades on held-out texts; the insults are invented words."""

import random

import numpy as np

from cargolens.llm import toxicity
from tests.llm.conftest import prose


def test_held_out_severity(spark, empty_table):
    rng = random.Random(4)
    insults = ["zorkel", "blimfart", "quaggish"]
    rows = []
    for i in range(900):
        words, amount = prose(rng, rng.randint(20, 80)), rng.choice([0, 0, 0, 1, 4, 12])
        for _ in range(amount):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), amount))
    table = spark.createDataFrame(rows, "doc_id long, text string, amount int").selectExpr("*", "int(amount > 0) as grade")
    model = toxicity.train(table.where("doc_id < 600"))
    found = toxicity.grade_severity(table.where("doc_id >= 600"), model).toPandas()
    assert (found.toxic == (found.amount > 0)).mean() > 0.97
    means = found.groupby("amount").severity.mean()
    assert means.is_monotonic_increasing and means[12] > means[1] + 1
    odd = toxicity.grade_severity(spark.createDataFrame([(None, 1.0), ("", 2.0), ("fine", 3.0)], "text string, severity double"), model).toPandas()
    assert len(odd) == 3 and not odd.toxic.any()
    assert toxicity.grade_severity(empty_table, model).count() == 0


def test_thresholds_are_ordered_and_recovered():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 2))
    grades = np.searchsorted([0.0, 2.0], 3 * x[:, 0] + rng.logistic(size=3000))
    weights, cuts = toxicity.fit_numpy(x, grades, 3)
    assert cuts[0] < cuts[1] and weights[0] > 1.5 and abs(weights[1]) < 0.3


def test_without_toxic_texts(spark):
    table = spark.createDataFrame([("a b c", 0), (None, 1)], "text string, grade int")
    assert not toxicity.grade_severity(table, toxicity.train(table)).where("toxic").count()


def test_rare_insults_count(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(prose(rng, 30) + (["zorkel"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(6000)]
    for i in range(0, 6000, 1000):  # 6 of 1,200 toxic texts use another invented word only
        rows[i] = (i, rows[i][1].replace("zorkel", "quaggish"), 1)
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, grade int"))
    new = [(1, " ".join(prose(rng, 30) + ["quaggish"])), (2, " ".join(prose(rng, 30)))]
    found = {r.doc_id: r for r in toxicity.grade_severity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert found[1].toxic and not found[2].toxic and found[1].severity > found[2].severity + 0.5


def test_labels_stay_bounded(spark):
    labels = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert toxicity.draw_labels(labels).count() == 20_000
    assert 1_700 < toxicity.draw_labels(labels, most=2_000).count() < 2_300


def test_very_long_and_repeated_texts(spark):
    rows = [("zorkel " * 3 + "fine", 1)] * 8 + [("fine " * 5, 0)] * 30
    model = toxicity.train(spark.createDataFrame(rows, "text string, grade int"))
    long = spark.createDataFrame([("fine " * 300_000 + "zorkel zorkel zorkel",), ("fine " * 300_000,)], "text string")
    assert [r.toxic for r in toxicity.grade_severity(long, model).collect()] == [True, False]
