"""Scoring requests: features, evidence, cost, benchmarks, sweeps and decisions.

A batch of requests is a DataFrame (one row per ``request_id``); history statistics are
aggregated once per key and joined, so the cost is one pass over the history plus joins
on keys, never one scan per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import parse_date
from cargolens.functions.joins import broadcast_if_small
from cargolens.functions.numeric import attach_scalars, haversine_km, round_half_even
from cargolens.functions.ordered import keyed_prefix
from cargolens.functions.text import clean_title, clean_upper, squish
from cargolens.operators.clean import resolve_factory_coords, state_lookup
from cargolens.operators.features import calendar_columns, units_bucket, units_bucket_code
from cargolens.operators.summaries import sla_target
from cargolens.schema import PRIORITIES, PRIORITY_COST_FACTOR

REQUEST_COLUMNS = ["request_id", "region", "state", "ship_mode", "units", "order_date", "priority", "distance",
                   "factory", "delay_threshold"]


def most_frequent(ships: DataFrame, col: str) -> DataFrame:
    """One-row table with the most frequent non-null value of ``col`` (ties: smallest value)."""
    counts = ships.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias(f"_mode_{col}"))


def fill_request_defaults(requests: DataFrame, ships: DataFrame, with_geo_modes: bool = False) -> DataFrame:
    """Defaults for missing request fields: Standard Class, Standard, 1 unit, 0 km, latest order date.

    With ``with_geo_modes`` a missing region, state or factory takes its most frequent
    value among the shipments (the batch-scoring form).
    """
    latest = ships.agg(F.to_date(F.max("order_date")).alias("_latest"))
    out = attach_scalars(requests, latest)
    out = out.withColumns({
        "ship_mode": F.coalesce(F.col("ship_mode"), F.lit("Standard Class")),
        "priority": F.coalesce(F.col("priority"), F.lit("Standard")),
        "units": F.coalesce(F.col("units"), F.lit(1)).cast("bigint"),
        "distance": F.coalesce(F.col("distance"), F.lit(0.0)).cast("double"),
        "order_date": F.coalesce(parse_date(F.col("order_date")).cast("date"), F.col("_latest")),
    }).drop("_latest")
    if with_geo_modes:
        for c in ["region", "state", "factory"]:
            out = attach_scalars(out, most_frequent(ships, c)) \
                .withColumn(c, F.coalesce(F.col(c), F.col(f"_mode_{c}"))).drop(f"_mode_{c}")
    return out


def request_features(requests: DataFrame, ships: DataFrame, state_geo: DataFrame, factory_sites: DataFrame,
                     with_geo_modes: bool = False) -> DataFrame:
    req = fill_request_defaults(requests, ships, with_geo_modes)
    req = req.withColumns({"state": clean_upper("state"), "region": clean_title("region"),
                           "ship_mode": clean_title("ship_mode"), "factory": squish("factory")})
    geo = broadcast_if_small(state_lookup(state_geo))
    coords = broadcast_if_small(resolve_factory_coords(factory_sites))
    req = req.join(geo, "state", "left").join(coords, "factory", "left")
    computed = haversine_km(F.col("factory_lat"), F.col("factory_lon"), F.col("dest_lat"), F.col("dest_lon"))
    dist = F.when(F.col("distance") > 0, F.col("distance")).otherwise(computed)
    cal = calendar_columns(F.col("order_date"))
    route = F.concat(F.col("factory"), F.lit(" -> "), F.col("state"))
    bucket = units_bucket(F.col("units"))
    out = req.withColumns({"distance_km": dist, "route": route, "units_bucket": bucket, **cal,
                           "priority_band": F.col("priority")})
    out = out.withColumns({
        "route_distance_km": F.col("distance_km"),
        "factory_region_route": F.concat(F.col("factory"), F.lit(" -> "), F.col("region")),
        "route_ship_mode": F.concat(F.col("route"), F.lit(" | "), F.col("ship_mode")),
        "region_ship_mode": F.concat(F.col("region"), F.lit(" | "), F.col("ship_mode")),
        "state_units_bucket": F.concat(F.col("state"), F.lit(" | "), F.col("units_bucket")),
        "units_bucket_code": units_bucket_code(F.col("units_bucket")).cast("int"),
        "load_per_shipment": F.greatest(F.col("units"), F.lit(1)).cast("bigint"),
        "destination_country": F.coalesce(F.col("destination_country"), F.lit("Unknown")),
    })
    return out


REQUEST_FEATURE_COLUMNS = ["request_id", "state", "region", "ship_mode", "factory", "units", "order_date",
                           "priority_band", "distance_km", "route", "month_num", "order_week", "order_dayofweek",
                           "season", "is_holiday", "units_bucket"]


def evidence_counts(req: DataFrame, ships: DataFrame) -> DataFrame:
    levels = {"route_samples": ["factory", "state", "ship_mode"], "state_mode_samples": ["state", "ship_mode"],
              "state_samples": ["state"], "region_samples": ["region"], "mode_samples": ["ship_mode"]}
    out = req.select("request_id", "factory", "state", "ship_mode", "region")
    for name, keys in levels.items():
        counts = ships.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, keys, "left")
    cols = {n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in levels}
    out = out.withColumns(cols)
    return out.select("request_id", *levels.keys(),
                      F.greatest("route_samples", "state_mode_samples", "state_samples", F.lit(1))
                      .cast("bigint").alias("evidence"))


def confidence(evidence: Column, accuracy: Column, auc: Column, recall: Column) -> Column:
    """Trust in a prediction in percent, from hold-out figures and the number of similar shipments; at most 97."""
    quality = 14 * accuracy + 12 * F.coalesce(auc, F.lit(0.0)) + 10 * recall
    return F.least(F.lit(97.0), 52 + quality + 3.5 * F.log1p(evidence))


def priority_factor(priority: Column) -> Column:
    expr = None
    for name, factor in PRIORITY_COST_FACTOR.items():
        expr = F.when(priority == name, factor) if expr is None else expr.when(priority == name, factor)
    return expr


def cost_estimate(req: DataFrame, ships: DataFrame, priority_col: str = "priority",
                  mode_col: str = "ship_mode") -> DataFrame:
    """Estimated cost = mode mean cost x max(units, 1) x priority factor x (1 + km / 12000)."""
    mode_cost = ships.where(F.col("ship_mode").isNotNull()).groupBy(F.col("ship_mode").alias("_cm")) \
        .agg(F.avg("cost").alias("_mode_cost"))
    glob = ships.agg(F.avg("cost").alias("_all_cost"))
    out = req.join(mode_cost, req[mode_col] == F.col("_cm"), "left").drop("_cm")
    out = attach_scalars(out, glob)
    factor = priority_factor(F.col(priority_col))
    base = F.coalesce(F.col("_mode_cost"), F.col("_all_cost"))
    dist = F.greatest(F.coalesce(F.col("distance"), F.lit(0.0)), F.lit(0.0))
    est = base * F.greatest(F.col("units"), F.lit(1)) * factor * (F.lit(1.0) + dist / F.lit(12000.0))
    return out.withColumns({"estimated_cost": F.when(factor.isNotNull(), est),
                            "error": F.when(factor.isNull(), F.lit("unknown priority"))}) \
        .drop("_mode_cost", "_all_cost")


def route_benchmark(req: DataFrame, ships: DataFrame, predicted: DataFrame) -> DataFrame:
    """History of similar shipments (state + mode, else state, else all) per request.

    ``predicted`` carries (request_id, predicted_lead_days).  For the percentile, requests are
    sorted among the distinct lead times of their group, and the running count of shipments
    is carried forward to each: one row per request, however long the history.
    """
    def level_stats(keys: list[str], tag: str) -> DataFrame:
        g = ships.groupBy(*keys) if keys else ships.groupBy()
        return g.agg(F.count(F.lit(1)).alias(f"_n_{tag}"), F.avg("lead_time_days").alias(f"_avg_{tag}"),
                     F.min("lead_time_days").alias(f"_min_{tag}"), F.max("lead_time_days").alias(f"_max_{tag}"))
    sm, st, al = level_stats(["state", "ship_mode"], "sm"), level_stats(["state"], "st"), level_stats([], "al")
    r = req.select("request_id", "state", "ship_mode").join(predicted.select("request_id", "predicted_lead_days"),
                                                            "request_id", "left")
    r = r.join(sm, ["state", "ship_mode"], "left").join(st, "state", "left")
    r = attach_scalars(r, al)
    level = F.when(F.col("_n_sm") > 0, "sm").when(F.col("_n_st") > 0, "st").otherwise("al")
    r = r.withColumn("_level", level)
    pick = {m: F.when(F.col("_level") == "sm", F.col(f"_{m}_sm")).when(F.col("_level") == "st", F.col(f"_{m}_st"))
            .otherwise(F.col(f"_{m}_al")) for m in ["n", "avg", "min", "max"]}
    r = r.withColumns({"similar_cases": pick["n"].cast("bigint"), "historical_avg": pick["avg"].cast("double"),
                       "historical_best": pick["min"].cast("double"), "historical_worst": pick["max"].cast("double")})
    group = {"_state": F.when(F.col("_level") != "al", F.col("state")), "_mode": F.when(F.col("_level") == "sm", F.col("ship_mode"))}
    counts = ships.where("lead_time_days is not null").groupBy("state", "ship_mode", "lead_time_days").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_level", F.explode(F.array(F.lit("sm"), F.lit("st"), F.lit("al")))).withColumns(group) \
        .groupBy("_level", *group, F.col("lead_time_days").cast("double").alias("_at")).agg(F.sum("_c").alias("_c"))
    asked = r.withColumns(group | {"_at": F.col("predicted_lead_days").cast("double"), "_asked": F.lit(True), "_c": F.lit(0)})
    # Without ``_asked``, the shipments of a lead time sort before the requests that expect just that.
    out = keyed_prefix(asked.unionByName(counts, allowMissingColumns=True), ["_level", *group], ["_at", "_asked"], sums=["_c"]).where("_asked")
    pct = F.when(F.col("predicted_lead_days").isNotNull(),
                 F.lit(100.0) * F.coalesce(F.col("_cum__c"), F.lit(0)) / F.greatest(F.col("similar_cases"), F.lit(1)))
    return out.select("request_id", "similar_cases", "historical_avg", "historical_best", "historical_worst",
                      pct.alias("percentile"))


def decision_status(scored: DataFrame) -> DataFrame:
    sla = sla_target(F.col("ship_mode"))
    gap = F.col("predicted_lead_days") - sla
    ok = F.col("error").isNull()
    status = F.when(~ok, F.lit(None).cast("string")) \
        .when((F.col("risk_band") == "Low") & (gap <= 0), "Approve") \
        .when(F.col("risk_band") != "High", "Review").otherwise("Escalate")
    alert = F.when(F.col("risk_band") == "High", "High risk warning") \
        .when(F.col("risk_band") == "Medium", "Medium risk warning") \
        .when(F.col("risk_band") == "Low", "Low risk")
    return scored.select("request_id", "risk_band", sla.cast("int").alias("sla_days"), gap.alias("sla_gap"),
                         status.alias("status"), alert.alias("alert"))


def mode_decision(sweep: DataFrame) -> DataFrame:
    """Rank a request's ship-mode options on risk, speed and cost.

    ``sweep`` has one row per (request_id, ship_mode) with delay_probability,
    expected_lead_time and estimated_cost.  Ranks are windows per request (a handful of
    rows each).
    """
    w = Window.partitionBy("request_id")
    speed = F.dense_rank().over(w.orderBy(F.col("expected_lead_time").asc()))
    cost = F.dense_rank().over(w.orderBy(F.col("estimated_cost").asc()))
    out = sweep.withColumns({"speed_rank": speed.cast("int"), "cost_rank": cost.cast("int")})
    out = out.withColumns({"_ms": F.max("speed_rank").over(w), "_mc": F.max("cost_rank").over(w)})
    score = (F.lit(45.0) * (F.lit(1.0) - F.col("delay_probability"))
             + F.lit(30.0) * (F.lit(1.0) - F.col("speed_rank") / F.col("_ms"))
             + F.lit(25.0) * (F.lit(1.0) - F.col("cost_rank") / F.col("_mc")))
    return out.select("request_id", "ship_mode", "delay_probability", "expected_lead_time", "estimated_cost",
                      "speed_rank", "cost_rank", round_half_even(score, 1).alias("decision_score"))


def best_mode(decisions: DataFrame) -> DataFrame:
    order = F.struct(F.col("delay_probability"), F.col("expected_lead_time"), F.col("estimated_cost"),
                     F.col("ship_mode"))
    best = decisions.groupBy("request_id").agg(
        F.min_by(F.struct("ship_mode", "delay_probability", "expected_lead_time", "estimated_cost"), order)
        .alias("_b"))
    return best.select("request_id", "_b.ship_mode", "_b.delay_probability", "_b.expected_lead_time",
                       "_b.estimated_cost")


def priorities_frame(spark) -> DataFrame:
    return spark.createDataFrame([(p,) for p in PRIORITIES], "priority string")
