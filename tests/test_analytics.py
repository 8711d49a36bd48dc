"""Summary behaviour on tiny made-up shipments with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cargolens.operators import features as FE
from cargolens.operators import models as M
from cargolens.operators import summaries as S


@pytest.fixture()
def sample(spark):
    rows = [("k1", "Mill -> Oster", "Mill", "Oster", "East", 3, 80.0, 30.0, 50.0, 1),
            ("k2", "Mill -> Oster", "Mill", "Oster", "East", 5, 120.0, 60.0, 60.0, 2),
            ("k3", "Mill -> Oster", "Mill", "Oster", "East", 10, 90.0, 45.0, 45.0, 1),
            ("k4", "Dock -> Varn", "Dock", "Varn", "North", 2, 300.0, 100.0, 200.0, 6),
            ("k5", "Pier -> Lund", "Pier", "Lund", "West", 15, 50.0, 20.0, 30.0, 1)]
    df = spark.createDataFrame(rows, "order_id string, route_label string, factory string, state string, "
                                     "region string, lead_time_days bigint, sales double, cost double, "
                                     "gross_profit double, units bigint")
    return df.withColumns({"route_distance_km": F.lit(None).cast("double"), "ship_mode": F.lit("Standard Class"),
                           "state_code": F.col("state"), "destination_country": F.lit("Brevania"),
                           "order_date": F.lit(dt.datetime(2024, 1, 1)), "order_month": F.lit(dt.date(2024, 1, 1))})


def test_route_summary_counts_and_scores(sample):
    out = {r["route_label"]: r for r in S.route_summary(sample).collect()}
    mill, dock, pier = out["Mill -> Oster"], out["Dock -> Varn"], out["Pier -> Lund"]
    assert (mill["shipments"], mill["median_lead_time"], mill["route_rank"]) == (3, 5.0, 2)
    assert (dock["route_rank"], dock["efficiency_score"]) == (1, 100.0)
    assert (pier["route_rank"], pier["efficiency_score"]) == (3, 0.0)
    assert pier["lead_time_std"] == 0.0 and pier["avg_distance_km"] == 0.0  # one row, no distance


def test_bottleneck_score_of_three_regions(spark):
    from cargolens.functions.numeric import minmax_scaled
    df = spark.createDataFrame([("Hill", 4.0, 30, 0.5), ("Vale", 1.0, 5, 0.2), ("Moor", 7.0, 80, 0.8)],
                               "region string, avg_lead_time double, shipments bigint, delay_rate double")
    scored = {r["region"]: 100 * (0.5 * r["mm_avg_lead_time"] + 0.3 * r["mm_shipments"] + 0.2 * r["mm_delay_rate"])
              for r in minmax_scaled(df, ["avg_lead_time", "shipments", "delay_rate"]).collect()}
    assert scored == pytest.approx({"Vale": 0.0, "Hill": 45.0, "Moor": 100.0})


def test_state_summary_drops_null_codes(sample):
    df = sample.withColumn("state_code", F.when(F.col("state") == "Lund", None).otherwise(F.col("state")))
    assert {r["state"] for r in S.state_summary(df).collect()} == {"Oster", "Varn"}


def test_stratified_folds_are_balanced(spark):
    rows = [(f"o{i}", 1 if i % 4 == 0 else 0) for i in range(103)]
    df = spark.createDataFrame(rows, "order_id string, delay_label int")
    folds = M.stratified_folds(df).collect()
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r["delay_label"] == label and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = {r["order_id"]: r["fold"] for r in M.stratified_folds(df.repartition(3)).collect()}
    assert again == {r["order_id"]: r["fold"] for r in folds}


def test_route_history_matches_brute_force(spark):
    rows = []
    for i in range(45):
        rows.append((f"h{i:03d}", "F1", "S1", "Standard Class", "R", dt.datetime(2024, 1, 1) + dt.timedelta(days=i),
                     (i * 7) % 13))
    rows.append(("c1", "F2", "S2", "Same Day", "R", dt.datetime(2024, 1, 1), 3))
    df = spark.createDataFrame(rows, "order_id string, factory string, state string, ship_mode string, "
                                     "region string, order_date timestamp, lead_time_days bigint")
    hist = {r["order_id"]: r for r in FE.route_history_features(FE.training_frame(df, 7)).collect()}
    leads = [r[6] for r in rows[:45]]
    for i in (1, 5, 20, 44):
        prev = leads[:i]
        r = hist[f"h{i:03d}"]
        assert r["moving_avg_lead_time"] == pytest.approx(sum(prev) / len(prev))
        assert r["rolling_7"] == pytest.approx(sum(prev[-7:]) / len(prev[-7:]))
        assert r["rolling_30"] == pytest.approx(sum(prev[-30:]) / len(prev[-30:]))
    first = hist["h000"]
    assert first["moving_avg_lead_time"] == pytest.approx(sum(leads) / len(leads))  # state mean fill
    assert hist["c1"]["route_frequency"] == 1


def test_classification_metrics_rank_sum_auc(spark):
    rows = [(1, 1, 0.9), (0, 0, 0.1), (1, 0, 0.4), (0, 1, 0.4), (0, 0, 0.2)]
    df = spark.createDataFrame(rows, "y int, c int, s double")
    m = M.classification_metrics(df).collect()[0]
    assert m["accuracy"] == pytest.approx(3 / 5)
    assert m["precision"] == pytest.approx(0.5) and m["recall"] == pytest.approx(0.5)
    # positives 0.9, 0.4; negatives 0.1, 0.4, 0.2 -> pairs won 3 + 0.5 tie + 2 = 5.5 of 6
    assert m["auc"] == pytest.approx(5.5 / 6)
