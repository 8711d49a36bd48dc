"""Route banding, k-means behaviour clusters and concentration, over the route summary.

The route summary holds one row per route, so it is bounded by the route network, not
by the shipments.  Whole-table orderings still go through the range-partitioned helpers
so no plan step gathers all routes into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cargolens.functions.numeric import attach_scalars
from cargolens.functions.ordered import exact_quantiles, global_row_number, join_on_keys, keyed_prefix
from cargolens.session import ship_package

CLUSTER_FEATURES = ["avg_lead_time", "delay_rate", "shipments", "avg_distance_km"]


def name_clusters(routes: DataFrame, label_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Efficient / High-risk / Balanced per label, against the quantiles of all routes or of those with equal ``within``."""
    keys = list(within)
    q = join_on_keys(exact_quantiles(routes, keys, "avg_lead_time", {"_q_lead": 0.33}, many_distinct=True),
                     exact_quantiles(routes, keys, "delay_rate", {"_q_delay": 0.67}, many_distinct=True), keys)
    means = routes.groupBy(*keys, label_col).agg(F.avg("avg_lead_time").alias("_ml"), F.avg("delay_rate").alias("_md"))
    named = join_on_keys(means, F.broadcast(q), keys).select(
        *keys, label_col,
        F.when(F.col("_ml") <= F.col("_q_lead"), "Efficient cluster")
        .when(F.col("_md") >= F.col("_q_delay"), "High-risk cluster")
        .otherwise("Balanced cluster").alias("cluster_name"))
    return join_on_keys(routes, F.broadcast(named), [*keys, label_col], "left")


def route_risk_bands(routes: DataFrame) -> DataFrame:
    """Up to three equal-count bands of routes by average lead time (first-come ranks)."""
    ranked = global_row_number(routes, [F.col("avg_lead_time").asc(), F.col("route_label").asc()], "_r")
    n = routes.agg(F.count(F.lit(1)).alias("_n"))
    ranked = attach_scalars(ranked, n)
    q = F.least(F.lit(3), F.col("_n"))
    band = F.when(F.col("_n") <= 1, F.lit(0)).otherwise(
        F.least(F.floor(((F.col("_r") - 1) * q) / (F.col("_n") - 1)), q - 1))
    ranked = ranked.withColumn("band", band.cast("int"))
    return name_clusters(ranked, "band").select("route_label", "band", "cluster_name")


def route_clusters(routes: DataFrame, seeds: tuple[int, ...] = (42, 43, 44, 45), max_iter: int = 100) -> DataFrame:
    """k-means (k = min(4, max(2, n // 5 or 2))) on unscaled route behaviour.

    Several seeded starts are fitted and the lowest within-cluster sum of squares kept.
    Fewer than three routes fall back to :func:`route_risk_bands`.
    """
    n = routes.count()
    if n < 3:
        bands = route_risk_bands(routes)
        return bands.select("route_label", F.col("band").alias("cluster_label"), "cluster_name")
    k = min(4, max(2, (n // 5) or 2))
    feats = routes.select("route_label", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])
    med = exact_quantiles(feats, [], "avg_distance_km", {"_md": 0.5}, many_distinct=True)
    feats = attach_scalars(feats, med).withColumn("avg_distance_km", F.coalesce("avg_distance_km", "_md")).drop("_md")
    vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="features").transform(feats).checkpoint()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    labelled = best[1].transform(vec).select("route_label", *CLUSTER_FEATURES,
                                             F.col("prediction").cast("int").alias("cluster_label"))

    return name_clusters(labelled, "cluster_label").select("route_label", "cluster_label", "cluster_name")


def _first_centres(points: np.ndarray, k: int, starts: int, rng: np.random.Generator) -> np.ndarray:
    """``starts`` sets of ``k`` distinct points, each next one likelier the farther it lies from those before."""
    out = []
    for _ in range(starts):
        own = points[rng.integers(len(points))][None]
        while len(own) < k:
            gap = ((points[:, None] - own) ** 2).sum(-1).min(1)
            own = np.concatenate([own, points[rng.choice(len(points), p=gap / gap.sum())][None]])
        out.append(own)
    return np.stack(out)


def _by_region(rows: pd.DataFrame, centres: dict[str | None, np.ndarray]):
    """Row numbers, points and squared distances (row, start, centre) of each region with centres."""
    for region, at in rows.groupby("region", dropna=False).indices.items():
        own = centres.get(None if pd.isna(region) else region)
        if own is not None:
            points = rows[CLUSTER_FEATURES].to_numpy(float)[at]
            yield region, at, points, ((points[:, None, None] - own) ** 2).sum(-1)


def _move_centres(rows: DataFrame, centres: dict[str | None, np.ndarray]) -> tuple[dict[str | None, np.ndarray], dict[str | None, np.ndarray]]:
    """One k-means step for all regions and starts at once: the new centres, and the cost of the old ones per start."""
    def sums(batches):
        for batch in batches:
            for region, _, points, gaps in _by_region(batch, centres):
                near = gaps.argmin(-1)
                for start, centre in np.ndindex(gaps.shape[1:]):
                    mine = near[:, start] == centre
                    yield pd.DataFrame([(region, start, centre, mine.sum(), gaps[mine, start, centre].sum(), *points[mine].sum(0))])

    names = [f"s{i}" for i in range(len(CLUSTER_FEATURES))]
    kinds = "region string, start int, centre int, n long, cost double, " + ", ".join(f"{c} double" for c in names)
    found = rows.select("region", *CLUSTER_FEATURES).mapInPandas(sums, kinds).groupBy("region", "start", "centre").agg(
        *[F.sum(c).alias(c) for c in ["n", "cost", *names]]).collect()
    moved = {r: c.copy() for r, c in centres.items()}
    cost = {r: np.zeros(len(c)) for r, c in centres.items()}
    for r in found:
        cost[r.region][r.start] += r.cost
        if r.n:
            moved[r.region][r.start, r.centre] = np.array([r[c] for c in names]) / r.n
    return moved, cost


def route_clusters_by_region(routes: DataFrame, starts: int = 10, seed: int = 42, sample: int = 1000) -> DataFrame:
    """Behaviour clusters of the routes of each region, so that like is compared with like.

    k-means on unscaled behaviour with k = min(4, max(2, n // 5)) for the n routes of a region.
    All regions and random starts move together, one aggregation a step, until no centre moves;
    each region keeps its cheapest start.  First centres come from at most about ``sample``
    distinct points of a region, everything else from all routes.  Regions with fewer than three
    routes have a cluster per route.
    """
    ship_package(routes.sparkSession)
    rows = routes.select("region", "factory", "state", "route_label", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])
    sizes = rows.groupBy("region").agg(F.count("*").alias("routes_in_region"))
    rows = join_on_keys(rows, F.broadcast(sizes), ["region"]).checkpoint()

    points = rows.where("routes_in_region >= 3").groupBy("region", *CLUSTER_FEATURES).agg(F.first("routes_in_region").alias("n"))
    distinct = points.groupBy("region").agg(F.count("*").alias("points"))
    drawn = join_on_keys(points, F.broadcast(distinct), ["region"]).where(
        F.pmod(F.xxhash64(*CLUSTER_FEATURES, F.lit(seed)), F.lit(1 << 20)) * F.col("points") < sample * (1 << 20))
    centres = {}
    for region, own in drawn.toPandas().groupby("region", dropna=False):
        k = min(4, max(2, int(own.n.iloc[0]) // 5), len(own))
        spread = np.unique(own[CLUSTER_FEATURES].to_numpy(float), axis=0)
        centres[None if pd.isna(region) else region] = _first_centres(spread, k, starts, np.random.default_rng(seed))
    while centres:
        moved, cost = _move_centres(rows, centres)
        still = all(np.allclose(moved[r], centres[r], rtol=1e-10, atol=1e-12) for r in centres)
        centres = moved
        if still:
            break
    best = {r: c[[cost[r].argmin()]] for r, c in centres.items()} if centres else {}

    def label(batches):
        for batch in batches:
            labels = np.zeros(len(batch), np.int32)
            for _, at, _, gaps in _by_region(batch, best):
                labels[at] = gaps[:, 0].argmin(-1)
            yield batch.assign(cluster_label=labels)

    large = rows.where("routes_in_region >= 3")
    large = large.mapInPandas(label, StructType([*large.schema.fields, StructField("cluster_label", IntegerType())]))
    single = F.row_number().over(Window.partitionBy("region").orderBy("factory", "state", "route_label")) - 1  # two routes at most
    small = rows.where("routes_in_region < 3").withColumn("cluster_label", single.cast("int"))
    return name_clusters(large.unionByName(small).checkpoint(), "cluster_label", ["region"]).select(
        "region", "factory", "state", "route_label", F.col("routes_in_region").cast("bigint"), "cluster_label", "cluster_name")


def route_concentration(routes: DataFrame) -> DataFrame:
    total = routes.agg(F.greatest(F.coalesce(F.sum("shipments"), F.lit(0)), F.lit(1)).alias("_total"))
    cum = keyed_prefix(routes.select("route_label", "factory", "shipments"), [],
                       [F.col("shipments").desc(), F.col("route_label").asc()], sums=["shipments"])
    fac = routes.groupBy("factory").agg(F.sum("shipments").alias("_fs"))
    out = attach_scalars(cum, total).join(fac, "factory", "left")
    share = F.col("_fs") / F.col("_total")
    risk = F.when(share > 0.40, "High").when(share > 0.25, "Watch").otherwise("Balanced")
    return out.select("route_label", "factory", F.col("shipments").cast("bigint"),
                      (F.col("shipments") / F.col("_total")).alias("shipment_share"),
                      (F.col("_cum_shipments") / F.col("_total")).alias("cumulative_share"),
                      share.alias("dominant_factory_share"), risk.alias("concentration_risk"))
