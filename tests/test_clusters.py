"""Behaviour clusters of routes within each region."""

from __future__ import annotations

from itertools import product

import pytest

from cargolens.operators import clusters as C
from cargolens.plans import dashboard

KINDS = ("region string, factory string, state string, route_label string, avg_lead_time double, delay_rate double, "
         "shipments bigint, avg_distance_km double")


def _route(region, number, lead, delay, shipments, distance):
    return region, f"F{number}", f"S{number}", f"F{number} -> S{number}", lead, delay, shipments, distance


@pytest.fixture(scope="module")
def found(spark):
    near = [_route("East", i, 2.0 + i / 10, 0.1, 10 + i, 100.0 + 7 * i) for i in range(4)]
    far = [_route("East", 10 + i, 9.0 + i / 10, 0.8, 12 + i, 900.0 + 11 * i) for i in range(4)]
    alike = [_route("West", i, 4.0, 0.2, 5, 50.0) for i in range(3)]
    few = [_route("North", 1, 3.0, 0.1, 2, 10.0), _route("North", 2, 3.0, 0.1, 2, 10.0), _route(None, 1, 3.0, 0.5, 2, 10.0)]
    rows = near + far + alike + few
    out = C.route_clusters_by_region(spark.createDataFrame(rows, KINDS)).collect()
    assert len(out) == len(rows)
    return rows, {(r.region, r.factory): r for r in out}


def test_split_of_a_region_is_the_cheapest_one(found):
    rows, out = found
    east = [r for r in rows if r[0] == "East"]
    points = [r[4:] for r in east]

    def cost(labels):
        total = 0.0
        for label in set(labels):
            own = [p for p, x in zip(points, labels) if x == label]
            mean = [sum(c) / len(own) for c in zip(*own)]
            total += sum((a - b) ** 2 for p in own for a, b in zip(p, mean))
        return total

    labels = [out["East", r[1]].cluster_label for r in east]
    assert set(labels) == {0, 1}
    assert cost(labels) == pytest.approx(min(cost(x) for x in product([0, 1], repeat=len(points))))
    assert out["East", "F0"].cluster_name == "Efficient cluster"
    assert out["East", "F10"].cluster_name == "High-risk cluster"


def test_equal_routes_share_a_cluster_and_few_routes_stand_alone(found):
    _, out = found
    assert len({out["West", f"F{i}"].cluster_label for i in range(3)}) == 1
    assert sorted(out["North", f"F{i}"].cluster_label for i in (1, 2)) == [0, 1]
    assert out[None, "F1"].cluster_label == 0 and out[None, "F1"].routes_in_region == 1


def test_no_routes_no_rows(spark):
    assert C.route_clusters_by_region(spark.createDataFrame([], KINDS)).isEmpty()


def test_route_figures_are_worked_out_once(spark, data_root):
    files = dashboard.route_summary(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("/landed/" in f for f in files)
