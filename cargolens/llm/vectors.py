"""Near-duplicate vectors by tiled comparison in principal-component order.

Vectors are turned so that their leading dimensions carry most of the length.  Tiles of vectors
are multiplied over the leading dimensions first; the lengths of the rest bound what the
remaining products can add, and pairs that can't reach the threshold are dropped.  Tiles whose
boxes lie too far apart are never compared.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import connected_components, materialise
from cargolens.session import ship_package, shuffle_partitions

TILE_ROWS = 512
BOX_DIMENSIONS = 8
STEPS = (8, 16, 32)
SLACK = 1e-9  # rounding of the turned vectors; close calls are computed from the originals


@contextmanager
def _rows_per_batch(spark: SparkSession, rows: int):
    """Few rows per Arrow batch while a job runs over rows that each hold a tile."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes of the unit vectors in ``vector``, those with the largest squares first."""
    def squares(batches):
        total = np.zeros((size, size))
        for part in batches:
            if part.num_rows:
                x = _matrix(part.column("vector"))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(squares, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(size * size)
    for cell, value in cells:
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` (unit length, leading dimensions first) whose product may reach ``least``."""
    first = min(STEPS[0], a.shape[1])
    rest = lambda x, k: np.sqrt(np.maximum((x[:, k:] ** 2).sum(1), 0))
    product = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(product + np.outer(rest(a, first), rest(b, first)) >= least)
    so_far, at = product[i, j], first
    for to in [k for k in STEPS[1:] if k < a.shape[1]] + [a.shape[1]]:
        if not len(i) or to <= at:
            break
        keep = np.zeros(len(i), bool)
        tail_a, tail_b = rest(a, to), rest(b, to)
        for k in range(0, len(i), 1 << 15):
            part = slice(k, k + (1 << 15))
            so_far[part] += np.einsum("ij,ij->i", a[i[part], at:to], b[j[part], at:to])
            keep[part] = so_far[part] + tail_a[i[part]] * tail_b[j[part]] >= least
        i, j, so_far, at = i[keep], j[keep], so_far[keep], to
    return i, j


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the lowest node that links ``i``-``j`` connect it with."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        low = low[low]
        if (low == before).all():
            return low


def _tiles(vectors: DataFrame, axes: np.ndarray, rows: int) -> DataFrame:
    """Tiles of at most ``rows`` vectors of one group, neighbours along the first axis together."""
    spark = vectors.sparkSession
    lead = F.aggregate(F.zip_with("vector", F.array(*[F.lit(float(x)) for x in axes[:, 0]]), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    ordered = (vectors.withColumn("lead", lead / length).repartitionByRange(shuffle_partitions(spark), "group", "lead", "id")
               .sortWithinPartitions("group", "lead", "id").select("group", "id", "copies", "vector", F.spark_partition_id().alias("part")))

    def tile(group, part, number, ids, copies, x):
        unit = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes[:, :BOX_DIMENSIONS]
        return pa.RecordBatch.from_pylist([{"group": group, "tile": (part << 32) + number, "ids": ids.tobytes(), "copies": copies.tobytes(),
                                            "x": x.tobytes(), "low": unit.min(0).tolist(), "high": unit.max(0).tolist()}])

    def run(batches):
        number, held = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            group, part = (batch.column(c).to_numpy() for c in ("group", "part"))
            new = [batch.column("id").to_numpy(), batch.column("copies").to_numpy(), _matrix(batch.column("vector"))]
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
            for a, b in zip(edges[:-1], edges[1:]):
                own = [x[a:b] for x in new]
                if held and held[0] != group[a]:
                    yield tile(held[0], held[1], number, *held[2])
                    number, held = number + 1, None
                if held:
                    own = [np.concatenate(x) for x in zip(held[2], own)]
                while len(own[0]) > rows:
                    yield tile(int(group[a]), int(part[a]), number, *(x[:rows] for x in own))
                    number, own = number + 1, [x[rows:] for x in own]
                held = (int(group[a]), int(part[a]), own)
        if held:
            yield tile(held[0], held[1], number, *held[2])

    return ordered.mapInArrow(run, "group long, tile long, ids binary, copies binary, x binary, low array<double>, high array<double>")


def _compare(pairs: DataFrame, axes: np.ndarray, least: float) -> DataFrame:
    """For each vector with links in a pair of tiles: their number, and the lowest vector they connect it with."""
    size = len(axes)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, x = ([np.frombuffer(row[f"{c}_{s}"], kind) for s in "ab"] for c, kind in (("ids", np.int64), ("copies", np.int64), ("x", np.float64)))
                x = [v.reshape(-1, size) for v in x]
                norms = [np.linalg.norm(v, axis=1) for v in x]
                turned = [(v / n[:, None]) @ axes for v, n in zip(x, norms)]
                i, j = close_pairs(*turned, least - SLACK)
                exact = np.zeros(len(i), bool)
                for k in range(0, len(i), 1 << 15):
                    a, b = i[k:k + (1 << 15)], j[k:k + (1 << 15)]
                    exact[k:k + (1 << 15)] = np.einsum("ij,ij->i", x[0][a], x[1][b]) / (norms[0][a] * norms[1][b]) >= least
                if row["tile_a"] == row["tile_b"]:
                    exact &= i < j
                i, j = i[exact], j[exact]
                n = [len(v) for v in ids]
                links = np.concatenate([np.bincount(i, copies[1][j], n[0]), np.bincount(j, copies[0][i], n[1])]).astype(np.int64)
                both = np.concatenate(ids)
                root = both[_spanning(i, j + n[0], sum(n))]
                has = links > 0
                # A tile compared with itself has each vector on both sides; equal ids meet again in the sum.
                yield pa.RecordBatch.from_arrays([pa.array(both[has]), pa.array(links[has]), pa.array(root[has])], ["id", "links", "root"])

    return pairs.mapInArrow(run, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", group: str = "label",
                           least_cosine: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same group (not null) and size are linked when their cosine, in double
    precision, is at least ``least_cosine``.  ``component_id`` is the smallest id reachable by
    links.  Null and zero vectors and those with null or non-finite parts link with nothing.
    Equal vectors of a group are compared once and counted as often as they occur; rows that
    repeat an id count as vectors of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(vector_id).alias("id"), F.col(group).alias("label"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("vector"))
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0) & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    rows = rows.withColumn("class", F.when(usable, F.xxhash64("label", "vector")))
    classes = (rows.where("class is not null").groupBy("class").agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                                                   F.min("id").alias("low"), F.count("*").alias("copies")))
    classes = materialise(classes, "vector-classes")
    found = []
    for (size,) in classes.select(F.size("vector")).distinct().collect():  # usually one
        own = classes.where(F.size("vector") == size).select(F.xxhash64("label").alias("group"), F.col("class").alias("id"), "copies", "vector")
        axes = principal_axes(own, size)
        tiles = materialise(_tiles(own, axes, tile_rows), "vector-tiles")
        boxes = [tiles.select("group", *[F.col(c).alias(f"{c}_{s}") for c in ("tile", "low", "high")]) for s in "ab"]
        gap = F.aggregate(F.arrays_zip("low_a", "high_a", "low_b", "high_b"), F.lit(0.0),
                          lambda s, x: s + F.pow(F.greatest(x.low_a - x.high_b, x.low_b - x.high_a, F.lit(0.0)), F.lit(2)))
        near = boxes[0].join(boxes[1], "group").where("tile_a <= tile_b").where(gap <= 2 - 2 * least_cosine + SLACK).select("tile_a", "tile_b")
        data = [tiles.select(*[F.col(c).alias(f"{c}_{s}") for c in ("tile", "ids", "copies", "x")]) for s in "ab"]
        with _rows_per_batch(spark, 8):
            found.append(materialise(_compare(near.join(data[0], "tile_a").join(data[1], "tile_b"), axes, least_cosine), "vector-links"))
    if not found:
        found = [spark.createDataFrame([], "id long, links long, root long")]
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    roots = connected_components(links, "id", "root").withColumnRenamed("node", "class")
    counts = links.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    linked = classes.select("class", "low", "copies").join(counts, "class", "left").join(roots, "class", "left")
    linked = materialise(linked.where("copies > 1 or links is not null")
                         .select("class", "low", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "class").alias("root")), "linked-vectors")
    lowest = materialise(linked.groupBy("root").agg(F.min("low").alias("component_id")), "lowest-ids")
    groups = materialise(linked.join(lowest, "root").select("class", "n_links", "component_id"), "vector-groups")
    component = F.coalesce("component_id", "id")
    return rows.join(groups, "class", "left").select(F.col("id").alias(vector_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                     component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
