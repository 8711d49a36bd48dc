"""Grouped performance summaries over the cleaned shipments.

Every summary is one ``groupBy().agg()`` (partial aggregation before the shuffle, so a
hot key costs one partial row per partition), followed by column arithmetic on the
aggregated rows.  Scores that compare groups use a broadcast one-row min/max aggregate;
ranks over groups use the range-partitioned helpers in ``functions.ordered``.

A shipment is *delayed* on the dashboard when ``lead_time_days > threshold`` (strict).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.numeric import minmax_scaled, round_half_even
from cargolens.functions.ordered import dense_rank_by, exact_quantiles, join_on_keys
from cargolens.schema import DEFAULT_DELAY_THRESHOLD, DEFAULT_SLA_DAYS, SLA_DAYS
from cargolens.session import materialise


def effective_threshold(threshold: int | None) -> int:
    """0 or a missing threshold means the default of 7 days."""
    return int(threshold) if threshold else DEFAULT_DELAY_THRESHOLD


def delayed(threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> Column:
    return F.col("lead_time_days") > F.lit(effective_threshold(threshold))


def shipments_count() -> Column:
    return F.count(F.lit(1)).alias("shipments")


def avg_lead() -> Column:
    return F.avg("lead_time_days").alias("avg_lead_time")


def delay_rate(threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> Column:
    return F.avg(delayed(threshold).cast("double")).alias("delay_rate")


def sum_or_zero(col: str, name: str) -> Column:
    """Sum skipping nulls, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0.0)).cast("double").alias(name)


def sla_target(mode: Column) -> Column:
    expr = None
    for name, days in SLA_DAYS.items():
        expr = F.when(mode == name, days) if expr is None else expr.when(mode == name, days)
    return expr.otherwise(DEFAULT_SLA_DAYS)


def route_summary(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    keys = ["route_label", "factory", "state", "region"]
    base = ships.groupBy(*keys).agg(
        shipments_count(), avg_lead(),
        F.coalesce(F.stddev_samp("lead_time_days"), F.lit(0.0)).alias("lead_time_std"),
        delay_rate(threshold),
        F.avg("sales").alias("avg_sales"), F.avg("cost").alias("avg_cost"), F.avg("units").alias("avg_units"),
        F.coalesce(F.avg("route_distance_km"), F.lit(0.0)).alias("avg_distance_km"),
        sum_or_zero("sales", "total_sales"), sum_or_zero("gross_profit", "total_gross_profit"),
    )
    medians = exact_quantiles(ships, keys, "lead_time_days", {"median_lead_time": 0.5})
    # Ranks and scales read the figures again, which are as few as the routes.
    out = materialise(join_on_keys(base, medians, keys, "left"), "route-figures")
    out = dense_rank_by(out, "avg_lead_time", "route_rank")
    out = minmax_scaled(out, ["avg_lead_time"])
    out = (out.withColumn("efficiency_score",
                          round_half_even(F.lit(100.0) * (F.lit(1.0) - F.col("mm_avg_lead_time")), 1))
           .withColumn("gross_margin", F.when(F.col("total_sales") > 0,
                                              F.col("total_gross_profit") / F.col("total_sales"))
                       .otherwise(F.lit(0.0)))
           .withColumn("revenue_at_risk", F.col("delay_rate") * F.col("avg_sales") * F.col("shipments")))
    return out.select(*keys, F.col("shipments").cast("bigint"), "avg_lead_time", "median_lead_time",
                      "lead_time_std", "delay_rate", "avg_sales", "avg_cost", "avg_units", "avg_distance_km",
                      "total_sales", "total_gross_profit", F.col("route_rank").cast("int"),
                      "efficiency_score", "gross_margin", "revenue_at_risk")


def _revenue_at_risk_per_group() -> Column:
    return (F.col("delay_rate") * F.col("total_sales") / F.greatest(F.col("shipments"), F.lit(1))
            * F.col("shipments")).alias("revenue_at_risk")


def state_summary(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    out = (ships.where(F.col("state").isNotNull() & F.col("state_code").isNotNull() & F.col("region").isNotNull())
           .groupBy("state", "state_code", "region")
           .agg(shipments_count(), avg_lead(), delay_rate(threshold),
                sum_or_zero("sales", "total_sales"), sum_or_zero("gross_profit", "total_gross_profit")))
    return out.select("state", "state_code", "region", F.col("shipments").cast("bigint"), "avg_lead_time",
                      "delay_rate", "total_sales", "total_gross_profit", _revenue_at_risk_per_group())


def ship_mode_summary(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    base = (ships.where(F.col("ship_mode").isNotNull()).groupBy("ship_mode")
            .agg(shipments_count(), avg_lead(), delay_rate(threshold), F.avg("cost").alias("avg_cost"),
                 F.avg("sales").alias("avg_sales"), sum_or_zero("gross_profit", "total_gross_profit")))
    med = exact_quantiles(ships.where(F.col("ship_mode").isNotNull()), ["ship_mode"], "lead_time_days",
                          {"median_lead_time": 0.5})
    out = join_on_keys(base, med, ["ship_mode"], "left")
    return out.select("ship_mode", F.col("shipments").cast("bigint"), "avg_lead_time", "median_lead_time",
                      "delay_rate", "avg_cost", "avg_sales", "total_gross_profit")


def shipping_category_summary(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    category = F.when(F.col("ship_mode") == "Standard Class", "Standard shipping").otherwise("Expedited shipping")
    return (ships.where(F.col("ship_mode").isNotNull())
            .withColumn("shipping_category", category)
            .groupBy("shipping_category", "ship_mode")
            .agg(shipments_count(), avg_lead(),
                 F.coalesce(F.stddev_samp("lead_time_days"), F.lit(0.0)).alias("lead_time_std"),
                 delay_rate(threshold), F.avg("cost").alias("avg_cost"))
            .select("shipping_category", "ship_mode", F.col("shipments").cast("bigint"), "avg_lead_time",
                    "lead_time_std", "delay_rate", "avg_cost"))


def _weighted(weights: dict[str, float]) -> Column:
    expr = None
    for col, w in weights.items():
        term = F.lit(w) * F.col(col)
        expr = term if expr is None else expr + term
    return F.lit(100.0) * expr


def region_bottlenecks(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    base = (ships.where(F.col("region").isNotNull()).groupBy("region")
            .agg(shipments_count(), avg_lead(), delay_rate(threshold), sum_or_zero("sales", "total_sales")))
    out = minmax_scaled(base, ["avg_lead_time", "shipments", "delay_rate"])
    out = out.withColumn("bottleneck_score", _weighted({"mm_avg_lead_time": 0.5, "mm_shipments": 0.3,
                                                        "mm_delay_rate": 0.2}))
    return out.select("region", F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate", "total_sales",
                      "bottleneck_score", _revenue_at_risk_per_group())


def state_bottlenecks(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    base = (ships.where(F.col("state").isNotNull() & F.col("region").isNotNull()).groupBy("state", "region")
            .agg(shipments_count(), avg_lead(), delay_rate(threshold), sum_or_zero("sales", "total_sales"),
                 F.max("destination_country").alias("destination_country")))
    out = minmax_scaled(base, ["avg_lead_time", "shipments", "delay_rate"])
    out = out.withColumn("bottleneck_score", _weighted({"mm_avg_lead_time": 0.45, "mm_shipments": 0.35,
                                                        "mm_delay_rate": 0.20}))
    return out.select("state", "region", F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate",
                      "total_sales", "destination_country", "bottleneck_score")


def country_bottlenecks(ships: DataFrame, country: str = "Brevania",
                        threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    base = (ships.where((F.col("destination_country") == country) & F.col("state").isNotNull())
            .groupBy("state")
            .agg(shipments_count(), avg_lead(), delay_rate(threshold),
                 F.count_distinct("factory").alias("factory_coverage")))
    out = minmax_scaled(base, ["avg_lead_time", "shipments", "delay_rate", "factory_coverage"])
    out = out.withColumn("bottleneck_score",
                         _weighted({"mm_avg_lead_time": 0.5, "mm_shipments": 0.25, "mm_delay_rate": 0.15})
                         + F.lit(100.0 * 0.10) * (F.lit(1.0) - F.col("mm_factory_coverage")))
    return out.select("state", F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate",
                      F.col("factory_coverage").cast("bigint"), "bottleneck_score")


def city_summary(ships: DataFrame, state: str | None = None,
                 threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    scoped = ships if state is None else ships.where(F.col("state") == state)
    return (scoped.where(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy("city", "state")
            .agg(shipments_count(), avg_lead(), delay_rate(threshold), sum_or_zero("sales", "total_sales"))
            .select("city", "state", F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate",
                    "total_sales"))


def _with_sla(ships: DataFrame) -> DataFrame:
    target = sla_target(F.col("ship_mode"))
    return (ships.withColumn("sla_target_days", target)
            .withColumn("sla_compliant", (F.col("lead_time_days") <= target).cast("double")))


def sla_route(ships: DataFrame) -> DataFrame:
    return (_with_sla(ships).where(F.col("route_label").isNotNull() & F.col("factory").isNotNull()
                                   & F.col("ship_mode").isNotNull())
            .groupBy("route_label", "factory", "ship_mode")
            .agg(shipments_count(), avg_lead(), F.avg("sla_target_days").alias("sla_target"),
                 F.avg("sla_compliant").alias("sla_compliance"))
            .select("route_label", "factory", "ship_mode", F.col("shipments").cast("bigint"), "avg_lead_time",
                    F.col("sla_target").cast("double"), "sla_compliance"))


def sla_factory(ships: DataFrame) -> DataFrame:
    return (_with_sla(ships).where(F.col("factory").isNotNull()).groupBy("factory")
            .agg(shipments_count(), avg_lead(), F.avg("sla_compliant").alias("sla_compliance"))
            .select("factory", F.col("shipments").cast("bigint"), "avg_lead_time", "sla_compliance"))


def factory_summary(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    base = (ships.where(F.col("factory").isNotNull()).groupBy("factory")
            .agg(shipments_count(), avg_lead(), delay_rate(threshold), sum_or_zero("sales", "total_sales"),
                 sum_or_zero("gross_profit", "total_gross_profit"), F.avg("cost").alias("avg_cost"),
                 F.count_distinct("state").alias("states_served")))
    out = minmax_scaled(base, ["avg_lead_time", "delay_rate", "states_served"])
    score = F.lit(100.0) * (F.lit(0.5) * (F.lit(1.0) - F.col("mm_avg_lead_time"))
                            + F.lit(0.3) * (F.lit(1.0) - F.col("mm_delay_rate"))
                            + F.lit(0.2) * F.col("mm_states_served"))
    out = out.withColumn("performance_score", round_half_even(score, 1))
    return out.select("factory", F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate", "total_sales",
                      "total_gross_profit", "avg_cost", F.col("states_served").cast("bigint"),
                      "performance_score")


def cost_saving(routes: DataFrame) -> DataFrame:
    """Revenue recoverable per route if delays were cut by 10 % or 25 % (from route_summary)."""
    return routes.select("route_label", "factory", "state", "region", "shipments", "avg_lead_time", "delay_rate",
                         "revenue_at_risk",
                         (F.lit(0.10) * F.col("revenue_at_risk")).alias("recovered_revenue_10pct"),
                         (F.lit(0.25) * F.col("revenue_at_risk")).alias("recovered_revenue_25pct"))


def profitability(routes: DataFrame) -> DataFrame:
    out = minmax_scaled(routes, ["total_gross_profit", "avg_lead_time", "delay_rate"])
    out = (out.withColumn("profit_per_shipment",
                          F.col("total_gross_profit") / F.greatest(F.col("shipments"), F.lit(1)))
           .withColumn("profitability_risk_score",
                       _weighted({"mm_total_gross_profit": 0.5, "mm_avg_lead_time": 0.3, "mm_delay_rate": 0.2})))
    return out.select("route_label", "factory", "state", "region", "shipments", "total_gross_profit",
                      "avg_lead_time", "delay_rate", "profit_per_shipment", "profitability_risk_score")


def destination_map(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    keys = ["state", "destination_country", "dest_lat", "dest_lon"]
    return (ships.dropna(subset=keys).groupBy(*keys)
            .agg(shipments_count(), avg_lead(), delay_rate(threshold))
            .select(*keys, F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate"))


def route_network(ships: DataFrame, country: str | None = None, top_n: int | None = None) -> DataFrame:
    keys = ["factory", "state", "factory_lat", "factory_lon", "dest_lat", "dest_lon", "destination_country"]
    scoped = ships if country is None else ships.where(F.col("destination_country") == country)
    out = (scoped.dropna(subset=keys).groupBy(*keys).agg(shipments_count(), avg_lead())
           .select(*keys, F.col("shipments").cast("bigint"), "avg_lead_time"))
    if top_n is not None:
        out = out.orderBy(F.col("shipments").desc(), F.col("avg_lead_time").desc(), "factory", "state").limit(top_n)
    return out


def route_timeline_daily(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    return (ships.where(F.col("route_label").isNotNull() & F.col("order_date").isNotNull())
            .withColumn("order_day", F.to_date("order_date"))
            .groupBy("route_label", "order_day")
            .agg(avg_lead(), F.max("lead_time_days").alias("max_lead_time"), shipments_count(),
                 F.sum(delayed(threshold).cast("long")).alias("delayed_orders"),
                 sum_or_zero("sales", "total_sales"))
            .select("route_label", "order_day", "avg_lead_time", F.col("max_lead_time").cast("bigint"),
                    F.col("shipments").cast("bigint"), F.col("delayed_orders").cast("bigint"), "total_sales"))


COMPARE_DIMENSIONS = ["region", "factory", "ship_mode"]


def compare_dims(ships: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Summaries by region, factory and ship mode in one pass over the rows (GROUPING SETS)."""
    flagged = ships.withColumn("_delayed", delayed(threshold).cast("double"))
    dims = COMPARE_DIMENSIONS
    grouped = flagged.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("shipments"), avg_lead(), F.avg("_delayed").alias("delay_rate"),
        F.avg("sales").alias("avg_sales"), sum_or_zero("sales", "total_sales"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    dim_name = None
    dim_value = None
    for d in dims:
        is_d = F.col(f"_g_{d}") == 0
        dim_name = F.when(is_d, F.lit(d)) if dim_name is None else dim_name.when(is_d, F.lit(d))
        dim_value = F.when(is_d, F.col(d)) if dim_value is None else dim_value.when(is_d, F.col(d))
    out = grouped.select(dim_name.alias("dimension"), dim_value.alias("value"), "shipments", "avg_lead_time",
                         "delay_rate", "avg_sales", "total_sales")
    return out.where(F.col("value").isNotNull()).select(
        "dimension", "value", F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate", "avg_sales",
        F.col("total_sales").cast("double"))


COMPARE_METRICS = {"shipments": False, "avg_lead_time": True, "delay_rate": True, "avg_sales": False,
                   "total_sales": False}


def compare_gap(dims: DataFrame) -> DataFrame:
    """Best and worst value per (dimension, metric) and the percentage gap between them."""
    parts = []
    for metric, lower_better in COMPARE_METRICS.items():
        m = F.col(metric).cast("double")
        # _score grows with quality.  best = highest score, ties to the smaller value text;
        # worst = lowest score, ties to the larger value text.
        rows = dims.where(F.col(metric).isNotNull()).select("dimension", "value", m.alias("_m"))
        sign = -1.0 if lower_better else 1.0
        rows = rows.withColumn("_score", F.col("_m") * F.lit(sign))
        agg = rows.groupBy("dimension").agg(
            F.min_by(F.struct(F.col("value").alias("name"), F.col("_m").alias("metric")),
                     F.struct((-F.col("_score")).alias("a"), F.col("value").alias("b"))).alias("_best"),
            F.max_by(F.struct(F.col("value").alias("name"), F.col("_m").alias("metric")),
                     F.struct((-F.col("_score")).alias("a"), F.col("value").alias("b"))).alias("_worst"))
        parts.append(agg.select(
            "dimension", F.lit(metric).alias("metric"), F.col("_best.name").alias("best"),
            F.col("_worst.name").alias("worst"), F.col("_best.metric").alias("best_metric"),
            F.col("_worst.metric").alias("worst_metric"),
            (F.lit(100.0) * F.abs(F.col("_worst.metric") - F.col("_best.metric"))
             / F.greatest(F.abs(F.col("_worst.metric")), F.lit(1e-9))).alias("pct_gap")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MATRIX_MODES = {"Standard Class": "standard_class", "Second Class": "second_class",
                "First Class": "first_class", "Same Day": "same_day"}


def transition_matrix(ships: DataFrame) -> DataFrame:
    """Route x ship-mode counts with a fixed column set (no pivot discovery pass)."""
    aggs = [F.sum((F.col("ship_mode") == mode).cast("long")).alias(name) for mode, name in MATRIX_MODES.items()]
    known = F.col("ship_mode").isin(*MATRIX_MODES.keys())
    aggs.append(F.sum(F.when(known, 0).otherwise(1)).cast("long").alias("other_modes"))
    out = ships.where(F.col("route_label").isNotNull()).groupBy("route_label").agg(*aggs)
    return out.select("route_label", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in list(MATRIX_MODES.values()) + ["other_modes"]])


def dataset_profile(ships: DataFrame) -> DataFrame:
    base = ships.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.to_date(F.min("order_date")).alias("date_min"), F.to_date(F.max("order_date")).alias("date_max"),
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.sort_array(F.collect_set("ship_mode")).alias("ship_modes"),
        F.sort_array(F.collect_set("factory")).alias("factories"),
        F.min("lead_time_days").alias("_min_lead"), F.max("lead_time_days").alias("_max_lead"))
    med = exact_quantiles(ships, [], "units", {"_median_units": 0.5})
    out = base.join(med, how="left")
    return out.select(
        F.col("row_count").cast("bigint"), "date_min", "date_max", "regions", "ship_modes", "factories",
        F.greatest(F.lit(1), F.coalesce(F.col("_median_units").cast("bigint"), F.lit(1))).cast("bigint")
        .alias("median_units"),
        F.greatest(F.lit(1), F.col("_min_lead")).cast("bigint").alias("min_lead_time"),
        F.greatest(F.lit(1), F.col("_max_lead")).cast("bigint").alias("max_lead_time"))


def states_by_region(ships: DataFrame) -> DataFrame:
    return (ships.where(F.col("region").isNotNull()).groupBy("region")
            .agg(F.sort_array(F.collect_set("state")).alias("states")))


def portfolio_kpis(ships: DataFrame, routes: DataFrame, threshold: int | None = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    k = ships.agg(shipments_count(), avg_lead(), delay_rate(threshold))
    risk = routes.agg(F.coalesce(F.sum("revenue_at_risk"), F.lit(0.0)).alias("revenue_at_risk"))
    return k.join(risk, how="inner").select(
        F.col("shipments").cast("bigint"), "avg_lead_time", "delay_rate",
        (F.lit(1.0) - F.col("delay_rate")).alias("on_time_rate"), F.col("revenue_at_risk").cast("double"))


def factory_points(ships: DataFrame) -> DataFrame:
    return ships.select("factory", "factory_lat", "factory_lon").dropna().distinct()


def volume_bands(dest_map: DataFrame) -> DataFrame:
    bounds = dest_map.agg(F.min("avg_lead_time").alias("_mn"),
                          F.greatest(F.max("avg_lead_time"), F.lit(1.0)).alias("_mx"),
                          F.greatest(F.max("shipments"), F.lit(1)).alias("_mv"))
    out = dest_map.join(F.broadcast(bounds), how="inner")
    ratio = (F.col("avg_lead_time") - F.col("_mn")) / F.greatest(F.col("_mx") - F.col("_mn"), F.lit(1.0))
    out = out.withColumn("lead_ratio", ratio)
    band = F.when(F.col("lead_ratio") < 0.45, "fast").when(F.col("lead_ratio") < 0.75, "watch").otherwise("slow")
    return out.select("state", "destination_country", "dest_lat", "dest_lon", "lead_ratio",
                      band.alias("lead_band"),
                      (F.col("shipments") / F.col("_mv")).cast("double").alias("volume_ratio"))
