"""Dashboard jobs: each reads a data folder, cleans the workbook and returns one table.

Every job has the signature ``job(spark, data_dir, **params) -> DataFrame``; nothing is
collected.  :func:`dashboard_overview` builds all summaries from one filtered
shipments table, the way the dashboard consumes them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import anomaly as A
from cargolens.operators import clusters as C
from cargolens.operators import filters as FL
from cargolens.operators import rankings as R
from cargolens.operators import summaries as S
from cargolens.operators import timeseries as T
from cargolens.plans.common import landed_path, landed_quality_report, load_shipments
from cargolens.session import fresh_work_dir


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed cleaned shipments table (written on first use, with its quality report)."""
    landed_quality_report(spark, data_dir)
    return load_shipments(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_quality_report(spark, data_dir)


def filtered_shipments(spark: SparkSession, data_dir: str, filters: FL.DashboardFilters | None = None) -> DataFrame:
    return FL.filtered_shipments(load_shipments(spark, data_dir), filters)


def delay_timeline(spark: SparkSession, data_dir: str, delay_threshold: int = 7) -> DataFrame:
    return FL.delay_timeline(load_shipments(spark, data_dir), delay_threshold)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.route_summary(load_shipments(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.state_summary(load_shipments(spark, data_dir))


def ship_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ship_mode_summary(load_shipments(spark, data_dir))


def shipping_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.shipping_category_summary(load_shipments(spark, data_dir))


def region_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.region_bottlenecks(load_shipments(spark, data_dir))


def state_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.state_bottlenecks(load_shipments(spark, data_dir))


def country_bottlenecks(spark: SparkSession, data_dir: str, country: str = "Brevania") -> DataFrame:
    return S.country_bottlenecks(load_shipments(spark, data_dir), country)


def city_summary(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return S.city_summary(load_shipments(spark, data_dir), state)


def sla_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sla_route(load_shipments(spark, data_dir))


def sla_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sla_factory(load_shipments(spark, data_dir))


def factory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.factory_summary(load_shipments(spark, data_dir))


def cost_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cost_saving(S.route_summary(load_shipments(spark, data_dir)))


def profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.profitability(S.route_summary(load_shipments(spark, data_dir)))


def destination_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.destination_map(load_shipments(spark, data_dir))


def route_network(spark: SparkSession, data_dir: str, country: str | None = None,
                  top_n: int | None = None) -> DataFrame:
    return S.route_network(load_shipments(spark, data_dir), country, top_n)


def route_timeline_daily(spark: SparkSession, data_dir: str, delay_threshold: int = 7) -> DataFrame:
    return S.route_timeline_daily(load_shipments(spark, data_dir), delay_threshold)


def compare_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.compare_dims(load_shipments(spark, data_dir))


def compare_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.compare_gap(S.compare_dims(load_shipments(spark, data_dir)))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.transition_matrix(load_shipments(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dataset_profile(load_shipments(spark, data_dir))


def states_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.states_by_region(load_shipments(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = load_shipments(spark, data_dir)
    return S.portfolio_kpis(ships, S.route_summary(ships))


def factory_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.factory_points(load_shipments(spark, data_dir))


def volume_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.volume_bands(S.destination_map(load_shipments(spark, data_dir)))


def lead_time_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.lead_time_change_drivers(load_shipments(spark, data_dir))


def sla_breaches(spark: SparkSession, data_dir: str, threshold: float = 0.35, output_dir: str | None = None) -> DataFrame:
    """Routes whose delay rate reaches ``threshold``, written to an alerts table for whoever notifies."""
    found = R.sla_breaches(S.route_summary(load_shipments(spark, data_dir)), threshold)
    # a caller's folder is never replaced; the default one under the shared folder is ours
    target = output_dir or f"{landed_path(spark, data_dir)}/sla_alerts/threshold={threshold}"
    found.write.mode("errorifexists" if output_dir else "overwrite").parquet(target)
    return spark.read.schema(found.schema).parquet(target)


def fastest_slowest_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.fastest_slowest_routes(S.route_summary(load_shipments(spark, data_dir)), k)


def leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.leaderboard(S.route_summary(load_shipments(spark, data_dir)), k)


def alert_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = load_shipments(spark, data_dir)
    return R.alert_lists(S.route_summary(ships), S.factory_summary(ships))


def safer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.safer_states(load_shipments(spark, data_dir))


def analysis_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = load_shipments(spark, data_dir)
    return R.analysis_snapshot(ships, S.route_summary(ships), S.region_bottlenecks(ships),
                               S.shipping_category_summary(ships))


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = load_shipments(spark, data_dir)
    return R.recommended_actions(S.route_summary(ships), S.state_bottlenecks(ships), S.factory_summary(ships),
                                 S.ship_mode_summary(ships))


def executive_summary(spark: SparkSession, data_dir: str, delay_threshold: int = 7) -> DataFrame:
    ships = load_shipments(spark, data_dir)
    return R.executive_summary(ships, S.route_summary(ships, delay_threshold), S.state_summary(ships, delay_threshold),
                               S.ship_mode_summary(ships, delay_threshold), delay_threshold)


def route_pair_gap(spark: SparkSession, data_dir: str, route_a: str | None = None,
                   route_b: str | None = None) -> DataFrame:
    """Two routes compared; without arguments the busiest route against the second busiest."""
    routes = S.route_summary(load_shipments(spark, data_dir))
    if route_a is None or route_b is None:
        top = routes.orderBy(F.col("shipments").desc(), F.col("route_label").asc()).limit(2).collect()
        labels = [r["route_label"] for r in top]
        if len(labels) < 2:
            labels = (labels + ["", ""])[:2]
        route_a, route_b = route_a or labels[0], route_b or labels[1]
    return R.route_pair_gap(routes, route_a, route_b)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_trend(load_shipments(spark, data_dir))


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.kpi_deltas(T.monthly_trend(load_shipments(spark, data_dir)))


def seasonality_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.seasonality_fallback(T.monthly_trend(load_shipments(spark, data_dir)))


def seasonality_decomposition(spark: SparkSession, data_dir: str, by_route: bool = False) -> DataFrame:
    keys = ["route_label"] if by_route else []
    return T.seasonality_decomposition(T.monthly_trend(load_shipments(spark, data_dir), keys=keys), keys=keys)


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.forecast_linear(T.monthly_trend(load_shipments(spark, data_dir)))


def forecast_seasonal(spark: SparkSession, data_dir: str, by_route: bool = False) -> DataFrame:
    keys = ["route_label"] if by_route else []
    return T.forecast_seasonal(T.monthly_trend(load_shipments(spark, data_dir), keys=keys), keys=keys)


def lead_time_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.lead_time_spike(T.monthly_trend(load_shipments(spark, data_dir)))


def anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.anomaly_zscore(load_shipments(spark, data_dir))


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.anomaly_reasons(load_shipments(spark, data_dir))


def anomaly_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.anomaly_isolation(load_shipments(spark, data_dir)).drop("isolation_score")


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.route_clusters(S.route_summary(load_shipments(spark, data_dir)))


def route_clusters_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.route_clusters_by_region(S.route_summary(load_shipments(spark, data_dir)))


def route_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.route_risk_bands(S.route_summary(load_shipments(spark, data_dir)))


def route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.route_concentration(S.route_summary(load_shipments(spark, data_dir)))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, for results that read it many times."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dashboard_overview(spark: SparkSession, data_dir: str,
                       filters: FL.DashboardFilters | None = None) -> DataFrame:
    """Every dashboard table for one filter selection, as (table, record JSON) rows.

    The summaries that several tables build on are written once and read by all of them, and so are
    the shipments if a filter leaves any out.  The result lists each table's rows as JSON records so one
    DataFrame carries the whole overview.
    """
    f = filters or FL.DashboardFilters()
    ships = FL.apply_filters(load_shipments(spark, data_dir), f)
    if f.start_date is not None or f.end_date is not None or f.regions or f.states or f.modes:
        ships = _written(ships, "overview-shipments")
    t = f.delay_threshold
    routes = _written(S.route_summary(ships, t), "overview-routes")
    trend = _written(T.monthly_trend(ships, t), "overview-trend")
    states, modes, factories = S.state_bottlenecks(ships, t), S.ship_mode_summary(ships, t), S.factory_summary(ships, t)
    tables = {
        "route_summary": routes,
        "state_summary": S.state_summary(ships, t),
        "ship_mode_summary": modes,
        "shipping_category_summary": S.shipping_category_summary(ships, t),
        "region_bottlenecks": S.region_bottlenecks(ships, t),
        "state_bottlenecks": states,
        "country_bottlenecks": S.country_bottlenecks(ships, threshold=t),
        "factory_summary": factories,
        "sla_route": S.sla_route(ships),
        "sla_factory": S.sla_factory(ships),
        "cost_saving": S.cost_saving(routes),
        "profitability": S.profitability(routes),
        "monthly_trend": trend,
        "forecast_linear": T.forecast_linear(trend),
        "seasonality_fallback": T.seasonality_fallback(trend),
        "transition_matrix": S.transition_matrix(ships),
        "route_concentration": C.route_concentration(routes),
        "anomalies": A.anomaly_reasons(ships),
        "fastest_slowest_routes": R.fastest_slowest_routes(routes),
        "portfolio_kpis": S.portfolio_kpis(ships, routes, t),
        "lead_time_spike": T.lead_time_spike(trend),
        "delay_timeline": FL.delay_timeline(ships, t or 7),
        "compare_dims": S.compare_dims(ships, t),
        "recommended_actions": R.recommended_actions(routes, states, factories, modes),
        "alert_lists": R.alert_lists(routes, factories),
        "filtered_shipments": FL.filtered_shipments(ships, f),
    }
    parts = []
    for name, df in tables.items():
        rec = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"))
        parts.append(rec.select(F.lit(name).alias("table"), "record"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
