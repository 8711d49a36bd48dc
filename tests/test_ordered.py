"""Running sums over keys that span several range partitions."""

import random

from cargolens.functions.ordered import keyed_prefix


def test_sums_some_rows_back(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["hot", "hot", "hot", "b", "c", None]), i, rng.randint(-5, 9)) for i in range(400)]
    table = spark.createDataFrame(rows, "key string, place int, value long")
    got = keyed_prefix(table, ["key"], ["place"], sums=["value"], n_parts=9, back={"near": ("value", 1), "far": ("value", 31)}).collect()
    sums = {}
    for key, place, value in sorted(rows, key=lambda r: r[1]):
        own = sums.setdefault(key, [])
        own.append((own[-1] if own else 0) + value)
    assert len(got) == 400
    for r in got:
        own, at = sums[r.key], r._idx - 1
        assert r._cum_value == own[at]
        assert r.near == (own[at - 1] if at >= 1 else None) and r.far == (own[at - 31] if at >= 31 else None)
