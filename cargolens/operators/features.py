"""Model features over cleaned shipments, training profiles and drift.

* :func:`training_frame` fixes the delay threshold (inclusive rule, unlike the dashboard).
* :func:`time_features` adds calendar, shipping and composite-key columns.
* :func:`route_history_features` adds per-route means and the expanding / rolling means
  of *earlier* shipments of the route.  The running sums come from
  :func:`~cargolens.functions.ordered.keyed_prefix` and the "k rows back" values from an
  equi-join on (route, row index - k), so a route holding a third of all shipments is
  still spread over many tasks.
* :func:`numeric_profile` / :func:`category_profile` summarise the training rows; they
  feed :func:`drift_report` for scoring requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import is_holiday, iso_week, season, weekday_monday0
from cargolens.functions.numeric import attach_scalars
from cargolens.functions.ordered import exact_quantiles, keyed_prefix
from cargolens.schema import PRIORITY_FROM_MODE, UNITS_BUCKETS

NUMERIC_PROFILE_FEATURES = [
    "units", "route_distance_km", "month_num", "order_week", "order_dayofweek", "is_weekend", "is_holiday",
    "route_frequency", "route_frequency_ratio", "route_avg_lead_time", "route_delay_rate",
    "moving_avg_lead_time", "rolling_7", "rolling_30", "trend_slope", "load_per_shipment", "units_bucket_code",
    "lead_time_days",
]

CATEGORICAL_FEATURES = [
    "region", "state", "ship_mode", "factory", "route", "factory_region_route", "destination_country",
    "units_bucket", "priority_band", "season", "region_ship_mode", "state_units_bucket", "route_ship_mode",
]

# What the features of a shipment are made from.
SHIPMENT_COLUMNS = ["order_id", "order_date", "lead_time_days", "units", "route_distance_km", "region", "state", "ship_mode", "factory",
                    "destination_country"]

CATEGORY_TOP_N = 25


def training_frame(ships: DataFrame, threshold: int | None = None) -> DataFrame:
    """Rows a delay model trains on, with the threshold and the inclusive delay label.

    A null or zero threshold becomes the integer part of the 0.75-quantile of lead time.
    """
    base = ships.where(F.col("lead_time_days").isNotNull() & (F.col("lead_time_days") >= 0))
    t = int(threshold) if threshold else delay_threshold_of(base)
    return base.withColumns({"threshold": F.lit(t).cast("int"),
                             "delay_label": (F.col("lead_time_days") >= F.lit(t)).cast("int")})


def delay_threshold_of(rows: DataFrame) -> int:
    """Integer part of the 0.75-quantile of lead time (one number, computed once)."""
    q = exact_quantiles(rows, [], "lead_time_days", {"q75": 0.75}).collect()
    value = q[0]["q75"] if q else None
    return int(value) if value is not None else 0


def priority_from_mode(mode: Column) -> Column:
    expr = None
    for m, p in PRIORITY_FROM_MODE.items():
        expr = F.when(mode == m, p) if expr is None else expr.when(mode == m, p)
    return expr.otherwise("Standard")


def units_bucket(units: Column) -> Column:
    u = F.coalesce(units, F.lit(0))
    (small, small_max, _), (medium, medium_max, _), (large, _, _) = UNITS_BUCKETS
    return F.when(u <= small_max, small).when(u <= medium_max, medium).otherwise(large)


def units_bucket_code(bucket: Column) -> Column:
    expr = None
    for name, _, code in UNITS_BUCKETS:
        expr = F.when(bucket == name, code) if expr is None else expr.when(bucket == name, code)
    return expr.otherwise(0)


def calendar_columns(ts: Column) -> dict[str, Column]:
    month = F.month(ts)
    dow = weekday_monday0(ts)
    return {"month_num": month.cast("int"), "order_week": iso_week(ts).cast("int"),
            "order_dayofweek": dow.cast("int"), "is_weekend": dow.isin(5, 6).cast("int"),
            "season": season(month), "is_holiday": is_holiday(ts).cast("int")}


def time_features(ships: DataFrame) -> DataFrame:
    cal = calendar_columns(F.col("order_date"))
    route = F.concat(F.col("factory"), F.lit(" -> "), F.col("state"))
    bucket = units_bucket(F.col("units"))
    out = ships.withColumns({
        "priority_band": priority_from_mode(F.col("ship_mode")),
        **cal,
        "route": route,
        "factory_region_route": F.concat(F.col("factory"), F.lit(" -> "), F.col("region")),
        "units_bucket": bucket,
    })
    return out.withColumns({
        "route_ship_mode": F.concat(F.col("route"), F.lit(" | "), F.col("ship_mode")),
        "region_ship_mode": F.concat(F.col("region"), F.lit(" | "), F.col("ship_mode")),
        "units_bucket_code": units_bucket_code(F.col("units_bucket")).cast("int"),
        "state_units_bucket": F.concat(F.col("state"), F.lit(" | "), F.col("units_bucket")),
        "load_per_shipment": F.greatest(F.col("units"), F.lit(1)).cast("bigint"),
        "destination_country": F.coalesce(F.col("destination_country"), F.lit("Unknown")),
    })


def _group_means(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(name))


def route_history_features(train: DataFrame, mode: str = "reference") -> DataFrame:
    """Route statistics and earlier-shipment means per training row.

    ``mode="reference"`` computes the route mean lead time and delay rate over all rows of
    the route (the row itself and later rows included), as the dashboard model does;
    ``mode="strict"`` uses only earlier rows of the route for those two columns too, so
    the features carry no information from the row's own or later outcomes.
    """
    rows = train.withColumn("route", F.concat(F.col("factory"), F.lit(" -> "), F.col("state")))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    route_stats = rows.groupBy("route").agg(F.count(F.lit(1)).alias("route_frequency"),
                                            F.avg("lead_time_days").alias("_r_lead"),
                                            F.avg(F.col("delay_label").cast("double")).alias("_r_delay"))
    pref = keyed_prefix(rows.withColumn("_lead", F.col("lead_time_days").cast("long"))
                        .withColumn("_dl", F.col("delay_label").cast("long")),
                        ["route"], [F.col("order_date").asc(), F.col("order_id").asc()], sums=["_lead", "_dl"],
                        back={f"_s_back{k}": ("_lead", k + 1) for k in (7, 30)})
    pref = pref.withColumn("_prev_sum", F.col("_cum__lead") - F.col("_lead")) \
        .withColumn("_prev_dl", F.col("_cum__dl") - F.col("_dl"))
    earlier = F.col("_idx") - 1
    have_earlier = earlier > 0

    def window_mean(k: int) -> Column:
        s = F.col("_prev_sum") - F.coalesce(F.col(f"_s_back{k}"), F.lit(0))
        return F.when(have_earlier, s / F.least(F.lit(k), earlier))

    state_lead = _group_means(rows, "state", "lead_time_days", "_st_lead")
    mode_lead = _group_means(rows, "ship_mode", "lead_time_days", "_md_lead")
    state_delay = _group_means(rows.withColumn("_d", F.col("delay_label").cast("double")), "state", "_d", "_st_dl")
    mode_delay = _group_means(rows.withColumn("_d", F.col("delay_label").cast("double")), "ship_mode", "_d", "_md_dl")
    glob = rows.agg(F.avg("lead_time_days").alias("_g_lead"), F.avg(F.col("delay_label").cast("double")).alias("_g_dl"))
    out = (pref.join(route_stats, "route", "left")
           .join(state_lead, "state", "left").join(mode_lead, "ship_mode", "left")
           .join(state_delay, "state", "left").join(mode_delay, "ship_mode", "left"))
    out = attach_scalars(attach_scalars(out, glob), total)

    def fill_lead(c: Column) -> Column:
        return F.coalesce(c, F.col("_st_lead"), F.col("_md_lead"), F.col("_g_lead"))

    def fill_delay(c: Column) -> Column:
        return F.coalesce(c, F.col("_st_dl"), F.col("_md_dl"), F.col("_g_dl"))

    if mode == "strict":
        r_lead = F.when(have_earlier, F.col("_prev_sum") / earlier)
        r_delay = F.when(have_earlier, F.col("_prev_dl") / earlier)
        freq = earlier
    else:
        r_lead, r_delay, freq = F.col("_r_lead"), F.col("_r_delay"), F.col("route_frequency")
    rolling_7 = fill_lead(window_mean(7))
    rolling_30 = fill_lead(window_mean(30))
    return out.select(
        "*",
        freq.cast("bigint").alias("_freq"),
        fill_lead(r_lead).alias("_route_avg"),
        fill_delay(r_delay).alias("_route_delay"),
        fill_lead(F.when(have_earlier, F.col("_prev_sum") / earlier)).alias("moving_avg_lead_time"),
        rolling_7.alias("rolling_7"), rolling_30.alias("rolling_30"),
        (rolling_7 - rolling_30).alias("trend_slope"),
    ).select(
        *[c for c in train.columns],
        "route",
        F.col("_freq").alias("route_frequency"),
        (F.col("_freq") / F.greatest(F.col("_total"), F.lit(1))).alias("route_frequency_ratio"),
        F.col("_route_avg").alias("route_avg_lead_time"),
        F.col("_route_delay").alias("route_delay_rate"),
        "moving_avg_lead_time", "rolling_7", "rolling_30", "trend_slope",
    )


def model_features(ships: DataFrame, threshold: int | None = None, mode: str = "reference") -> DataFrame:
    """Training rows with time, shipping, key and history features (one row per order)."""
    return row_features(training_frame(ships, threshold), mode)


def row_features(train: DataFrame, mode: str = "reference") -> DataFrame:
    """:func:`model_features` of rows that have their threshold and label; further columns stay."""
    return time_features(route_history_features(train, mode).drop("route"))


def numeric_profile(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or NUMERIC_PROFILE_FEATURES
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    qs = exact_quantiles(long, ["feature"], "value", {"p05": 0.05, "p95": 0.95, "p10": 0.10, "p90": 0.90},
                         many_distinct=True)
    out = moments.join(qs, "feature", "inner")
    lead_only = F.col("feature") == "lead_time_days"
    return out.select("feature", "mean", F.coalesce(F.col("std"), F.lit(0.0)).alias("std"), "p05", "p95",
                      F.when(lead_only, F.col("p10")).alias("p10"), F.when(lead_only, F.col("p90")).alias("p90"))


def category_profile(features: DataFrame, columns: list[str] | None = None, top_n: int = CATEGORY_TOP_N) -> DataFrame:
    cols = columns or CATEGORICAL_FEATURES
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias("value"))
        for c in cols])).alias("_kv")).select("_kv.*")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    totals = counts.groupBy("feature").agg(F.sum("count").alias("_all"))
    covered = top.groupBy("feature").agg(F.sum("count").alias("_top"))
    cov = totals.join(covered, "feature").select(
        "feature", (F.col("_top") / F.greatest(F.col("_all"), F.lit(1))).alias("coverage"))
    return top.join(cov, "feature").select("feature", "value", F.col("rank").cast("int"),
                                           F.col("count").cast("bigint"), "coverage")


DRIFT_NUMERIC = {  # request column -> profile feature
    "units": "units", "distance_km": "route_distance_km", "month_num": "month_num", "order_week": "order_week",
    "order_dayofweek": "order_dayofweek", "is_weekend": "is_weekend", "is_holiday": "is_holiday",
    "route_frequency": "route_frequency", "route_frequency_ratio": "route_frequency_ratio",
    "route_avg_lead_time": "route_avg_lead_time", "route_delay_rate": "route_delay_rate",
    "moving_avg_lead_time": "moving_avg_lead_time", "rolling_7": "rolling_7", "rolling_30": "rolling_30",
    "trend_slope": "trend_slope", "load_per_shipment": "load_per_shipment", "units_bucket_code": "units_bucket_code",
}


def drift_report(requests: DataFrame, num_profile: DataFrame, cat_profile: DataFrame) -> DataFrame:
    """Per request: largest out-of-range score over numeric and categorical features."""
    num_cols = [c for c in DRIFT_NUMERIC if c in requests.columns]
    cat_cols = [c for c in CATEGORICAL_FEATURES if c in requests.columns]
    num_long = requests.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(DRIFT_NUMERIC[c]).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in num_cols])).alias("_kv")).select("request_id", "_kv.*").where(F.col("value").isNotNull())
    prof = F.broadcast(num_profile.select("feature", "mean", "p05", "p95"))
    scored_num = num_long.join(prof, "feature", "inner").select(
        "request_id", F.when((F.col("value") < F.col("p05")) | (F.col("value") > F.col("p95")),
                             F.round(F.abs(F.col("value") - F.col("mean"))
                                     / F.greatest(F.col("p95") - F.col("p05"), F.lit(1e-6)), 2))
        .otherwise(F.lit(0.0)).alias("score"))
    cat_long = requests.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias("value"))
        for c in cat_cols])).alias("_kv")).select("request_id", "_kv.*")
    known = cat_profile.select("feature", "value", F.lit(True).alias("_known"))
    scored_cat = cat_long.join(known, ["feature", "value"], "left").select(
        "request_id", F.when(F.col("_known").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("score"))
    scores = scored_num.unionByName(scored_cat)
    agg = scores.groupBy("request_id").agg(F.max("score").alias("_max"),
                                           F.sum((F.col("score") > 0).cast("int")).alias("alerts"))
    out = requests.select("request_id").join(agg, "request_id", "left")
    score = F.round(F.coalesce(F.col("_max"), F.lit(0.0)), 2)
    status = F.when(score >= 1.5, "High").when(score >= 0.75, "Medium").otherwise("Low")
    return out.select("request_id", score.alias("drift_score"), status.alias("status"),
                      F.coalesce(F.col("alerts"), F.lit(0)).cast("int").alias("alerts"))


def context_tables(train: DataFrame) -> DataFrame:
    """Lookup statistics attached to scoring requests, as (level, value, count, mean, delay)."""
    rows = train.withColumn("route", F.concat(F.col("factory"), F.lit(" -> "), F.col("state"))) \
        .withColumn("_d", F.col("delay_label").cast("double"))
    parts = [rows.where(F.col("route").isNotNull()).groupBy(F.col("route").alias("value"))
             .agg(F.count(F.lit(1)).alias("count"), F.avg("lead_time_days").alias("avg_lead_time"),
                  F.avg("_d").alias("delay_rate")).withColumn("level", F.lit("route"))]
    for level in ["state", "region", "ship_mode", "factory"]:
        parts.append(rows.where(F.col(level).isNotNull()).groupBy(F.col(level).alias("value"))
                     .agg(F.count(F.lit(1)).alias("count"), F.avg("lead_time_days").alias("avg_lead_time"))
                     .withColumn("delay_rate", F.lit(None).cast("double")).withColumn("level", F.lit(level)))
    parts.append(rows.agg(F.count(F.lit(1)).alias("count"), F.avg("lead_time_days").alias("avg_lead_time"),
                          F.avg("_d").alias("delay_rate"))
                 .withColumn("value", F.lit(None).cast("string")).withColumn("level", F.lit("global")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("level", "value", F.col("count").cast("bigint"), "avg_lead_time", "delay_rate")


def attach_context(requests: DataFrame, ctx: DataFrame) -> DataFrame:
    """Join context statistics to requests with route -> state -> mode -> global fallbacks."""
    def level(name: str, cols: dict[str, str]) -> DataFrame:
        return ctx.where(F.col("level") == name).select(F.col("value").alias(f"_k_{name}"),
                                                       *[F.col(src).alias(dst) for src, dst in cols.items()])
    g = ctx.where(F.col("level") == "global").select(F.col("count").alias("_g_n"),
                                                     F.col("avg_lead_time").alias("_g_lead"),
                                                     F.col("delay_rate").alias("_g_dl"))
    out = requests
    joins = [("route", "route", {"count": "_r_n", "avg_lead_time": "_r_lead", "delay_rate": "_r_dl"}),
             ("state", "state", {"avg_lead_time": "_s_lead"}),
             ("region", "region", {"avg_lead_time": "_rg_lead"}),
             ("ship_mode", "ship_mode", {"avg_lead_time": "_m_lead"}),
             ("factory", "factory", {"avg_lead_time": "_f_lead"})]
    for name, col, cols in joins:
        tbl = level(name, cols)
        out = out.join(tbl, out[col] == tbl[f"_k_{name}"], "left").drop(f"_k_{name}")
    out = attach_scalars(out, g)
    route_avg = F.coalesce("_r_lead", "_s_lead", "_m_lead", "_g_lead")
    return out.withColumns({
        "route_frequency": F.coalesce(F.col("_r_n"), F.lit(0)).cast("bigint"),
        "route_frequency_ratio": F.coalesce(F.col("_r_n"), F.lit(0)) / F.greatest(F.col("_g_n"), F.lit(1)),
        "route_avg_lead_time": route_avg,
        "route_delay_rate": F.coalesce("_r_dl", "_g_dl"),
        "avg_lead_time_state": F.coalesce("_s_lead", "_g_lead"),
        "avg_lead_time_region": F.coalesce("_rg_lead", "_g_lead"),
        "avg_lead_time_ship_mode": F.coalesce("_m_lead", "_g_lead"),
        "avg_lead_time_factory": F.coalesce("_f_lead", "_g_lead"),
        "moving_avg_lead_time": route_avg, "rolling_7": route_avg, "rolling_30": route_avg,
        "trend_slope": F.lit(0.0),
    }).drop("_r_n", "_r_lead", "_r_dl", "_s_lead", "_rg_lead", "_m_lead", "_f_lead", "_g_n", "_g_lead", "_g_dl")
