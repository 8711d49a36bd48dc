"""Scoring helpers on small invented shipments, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargolens.operators import features as FE
from cargolens.operators import models as M
from cargolens.operators import requests as RQ


@pytest.fixture(scope="module")
def ships(spark):
    rows = [("Mill", "EAST", "North", "Air", 2, 10.0, 0), ("Mill", "EAST", "North", "Air", 4, 30.0, 0),
            ("Mill", "EAST", "North", "Sea", 12, None, 1), ("Dock", "WEST", "South", "Sea", 10, 50.0, 1)]
    return spark.createDataFrame(rows, "factory string, state string, region string, ship_mode string, lead_time_days long,"
                                 "cost double, delay_label int").coalesce(1)


def test_evidence_counts_and_confidence(spark, ships):
    reqs = spark.createDataFrame([(1, "Mill", "EAST", "Air", "North"), (2, "Mill", "EAST", "Rail", None), (3, None, None, None, None)],
                                 "request_id long, factory string, state string, ship_mode string, region string")
    got = {r.request_id: tuple(r)[1:] for r in RQ.evidence_counts(reqs, ships).collect()}
    assert got == {1: (2, 2, 3, 3, 2, 3), 2: (0, 0, 3, 0, 0, 3), 3: (0, 0, 0, 0, 0, 1)}
    trust = spark.range(3).select(RQ.confidence(F.element_at(F.array(F.lit(0), F.lit(1), F.lit(10 ** 9)), (F.col("id") + 1).cast("int")),
                                                F.lit(0.5), F.lit(None).cast("double"), F.lit(0.5)).alias("c"))
    low, mid, high = [r.c for r in trust.orderBy("id").collect()]
    assert low == 64 and low < mid < high == 97


def test_cost_estimate(spark, ships):
    reqs = spark.createDataFrame([(1, "Air", "Standard", 3, 1200.0), (2, "Rail", "Economy", 0, None), (3, "Air", "economy", 1, 0.0)],
                                 "request_id long, ship_mode string, priority string, units long, distance double")
    got = {r.request_id: (r.estimated_cost, r.error) for r in RQ.cost_estimate(reqs, ships).collect()}
    assert got[1] == (pytest.approx(20 * 3 * 1.1), None)
    assert got[2] == (pytest.approx(30 * 0.92), None)  # no such mode: mean cost of all
    assert got[3] == (None, "unknown priority")


def test_benchmark_ranks_predictions_among_similar_shipments(spark, ships):
    reqs = spark.createDataFrame([(1, "EAST", "Air", 3.0), (2, "EAST", "Rail", 4.0), (3, None, "Air", 10.5), (4, "EAST", "Air", None),
                                  (5, "WEST", "Sea", 10.0), (6, "EAST", "Air", 1.0)],
                                 "request_id long, state string, ship_mode string, predicted_lead_days double")
    got = {r.request_id: tuple(r)[1:] for r in RQ.route_benchmark(reqs.drop("predicted_lead_days"), ships, reqs).collect()}
    assert got == {1: (2, 3, 2, 4, 50), 2: (3, 6, 2, 12, pytest.approx(200 / 3)), 3: (4, 7, 2, 12, 75), 4: (2, 3, 2, 4, None),
                   5: (1, 10, 10, 10, 100), 6: (2, 3, 2, 4, 0)}
    many = spark.range(200).selectExpr("id as request_id", "'EAST' as state", "'Air' as ship_mode", "5 + id / 10 as predicted_lead_days")
    found = RQ.route_benchmark(many.drop("predicted_lead_days"), ships, many).collect()  # more requests than one sorted partition holds
    assert len(found) == 200 and {r.percentile for r in found} == {100}


def test_context_falls_back_from_route_to_state_mode_and_all(spark, ships):
    reqs = spark.createDataFrame([(1, "Mill -> EAST", "EAST", "North", "Air", "Mill"), (2, "Dock -> EAST", "EAST", "West", "Air", "Dock"),
                                  (3, "X -> Y", "Y", None, "Sea", "X"), (4, "X -> Y", "Y", None, "Rail", "X")],
                                 "request_id long, route string, state string, region string, ship_mode string, factory string")
    got = {r.request_id: r for r in FE.attach_context(reqs, FE.context_tables(ships)).collect()}
    assert [got[i].route_avg_lead_time for i in (1, 2, 3, 4)] == [6, 6, 11, 7]
    assert [got[i].route_frequency for i in (1, 2)] == [3, 0] and got[1].route_frequency_ratio == 0.75
    assert got[1].route_delay_rate == pytest.approx(1 / 3) and got[2].route_delay_rate == 0.5
    assert got[2].avg_lead_time_region == 7 and got[2].avg_lead_time_factory == 10


def test_drift_scores_values_outside_the_training_profile(spark):
    profile = spark.createDataFrame([("units", 5.0, 1.0, 9.0)], "feature string, mean double, p05 double, p95 double")
    known = spark.createDataFrame([("region", "North")], "feature string, value string")
    reqs = spark.createDataFrame([(1, 9, "North"), (2, 21, "North"), (3, 2, None)], "request_id long, units long, region string")
    got = sorted(tuple(r) for r in FE.drift_report(reqs, profile, known).collect())
    assert got == [(1, 0.0, "Low", 0), (2, 2.0, "High", 1), (3, 1.0, "Medium", 1)]


def test_ship_modes_are_ranked_with_ties(spark):
    sweep = spark.createDataFrame([(1, "Air", 0.2, 2.0, 90.0), (1, "Rail", 0.4, 5.0, 40.0), (1, "Sea", 0.5, 5.0, 20.0)],
                                  "request_id long, ship_mode string, delay_probability double, expected_lead_time double, estimated_cost double")
    got = {r.ship_mode: (r.speed_rank, r.cost_rank, r.decision_score) for r in RQ.mode_decision(sweep).collect()}
    assert got == {"Air": (1, 3, 51.0), "Rail": (2, 2, 35.3), "Sea": (2, 1, 39.2)}


def test_group_means_leave_out_the_holdout(spark, ships):
    seen = M.add_group_means(ships, ships.where("ship_mode = 'Air'")).where("ship_mode = 'Sea'").collect()
    assert {(r.factory, r.avg_lead_time_factory, r.avg_lead_time_ship_mode) for r in seen} == {("Mill", 3.0, None), ("Dock", None, None)}
