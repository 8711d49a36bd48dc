"""Vector links against the whole matrix of cosines."""

import numpy as np

from cargolens.llm.vectors import near_duplicate_vectors


def test_links_equal_full_matrix(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 24)) * np.linspace(2, 0.2, 24)
    x = np.concatenate([base, base[rng.integers(0, 10, 150)] + rng.normal(size=(150, 24)) * rng.uniform(0, 0.3, (150, 1)), base[:15] * 2, base[:20]])
    label = rng.integers(0, 3, len(x))
    rows = [(i, [float(v) for v in x[i]], int(label[i])) for i in range(len(x))]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(linked, root, len(x)).min(1))
    expected = {i: (int(linked[i].sum()), int(root[i])) for i in range(len(x))}
    expected |= {r[0]: (0, r[0]) for r in rows[len(x):]} | {1006: (1, 1006), 1007: (1, 1006)}
    for size in (512, 16):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, tile_rows=size).collect()}
        assert got == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0
