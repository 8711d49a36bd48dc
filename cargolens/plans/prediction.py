"""Prediction jobs: features, profiles, model training, batch scoring and decision tables.

Models are trained once per data folder and parameter set and saved under the shared
checkpoint folder (``<spark.checkpoint.dir>/cargolens/models/<key>``); scoring jobs load
them from there, so a batch of scoring jobs trains at most once.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.joins import broadcast_if_small
from cargolens.functions.numeric import attach_scalars
from cargolens.functions.ordered import exact_quantiles
from cargolens.operators import features as FE
from cargolens.operators import models as M
from cargolens.operators import notes as NO
from cargolens.operators import requests as RQ
from cargolens.operators import tuning
from cargolens.operators.rankings import safer_states as _safer_states
from cargolens.plans.common import landed_path, load_shipments
from cargolens.session import materialise, scratch_tables, work_dir
from cargolens.sources.tables import path_exists, read_table

MODEL_VERSION = "9"


def _ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_shipments(spark, data_dir)


def training_frame(spark: SparkSession, data_dir: str, threshold: int | None = None) -> DataFrame:
    return FE.training_frame(_ships(spark, data_dir), threshold).select(
        "order_id", F.col("lead_time_days").cast("bigint"), F.col("threshold").cast("int"),
        F.col("delay_label").cast("int"))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.time_features(_ships(spark, data_dir)).select(
        "order_id", "priority_band", "month_num", "order_week", "order_dayofweek", "is_weekend", "season",
        "is_holiday", "route", "route_ship_mode", "region_ship_mode", "units_bucket", "units_bucket_code",
        "state_units_bucket", "load_per_shipment", "destination_country")


def route_history_features(spark: SparkSession, data_dir: str, mode: str = "reference") -> DataFrame:
    hist = FE.route_history_features(FE.training_frame(_ships(spark, data_dir)), mode)
    return hist.select("order_id", "route_frequency", "route_frequency_ratio", "route_avg_lead_time",
                       "route_delay_rate", "moving_avg_lead_time", "rolling_7", "rolling_30", "trend_slope")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return M.stratified_folds(FE.training_frame(_ships(spark, data_dir)), seed)


def _model_features(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Some features of all training rows, written once: profiles read them several times."""
    return materialise(FE.model_features(_ships(spark, data_dir).select(*FE.SHIPMENT_COLUMNS)).select(*columns), "features")


def _folded_features(spark: SparkSession, data_dir: str, seed: int, folds: int = 5) -> DataFrame:
    """Features and ``fold`` of the rows that models train on.

    History is strict: the route statistics of a row use only earlier shipments.  Folds are dealt
    while rows are still narrow.
    """
    train = FE.training_frame(_ships(spark, data_dir).select(*FE.SHIPMENT_COLUMNS))
    with scratch_tables(spark) as outlives:
        with scratch_tables(spark) as keep:
            folded = keep(M.add_folds(train, seed, folds), "folded")
        return outlives(FE.row_features(folded, "strict"), "features")


def _training_rows(spark: SparkSession, data_dir: str, p: M.ModelParams) -> M.TrainingRows:
    """Encoded rows to train on; the features that they are made from don't stay."""
    with scratch_tables(spark) as outlives:
        return M.training_rows(_folded_features(spark, data_dir, p.seed), p.max_bins, outlives)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.numeric_profile(_model_features(spark, data_dir, FE.NUMERIC_PROFILE_FEATURES))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.category_profile(_model_features(spark, data_dir, FE.CATEGORICAL_FEATURES))


def context_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup statistics for scoring, saved next to the models."""
    found = FE.context_tables(FE.training_frame(_ships(spark, data_dir)))
    target = f"{model_path(spark, data_dir)}/context_tables"
    found.write.mode("overwrite").parquet(target)
    return spark.read.schema(found.schema).parquet(target)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")


def _request_features(spark: SparkSession, data_dir: str, requests: DataFrame | None = None,
                      with_geo_modes: bool = False) -> DataFrame:
    ships = _ships(spark, data_dir)
    reqs = requests if requests is not None else _requests(spark, data_dir)
    return RQ.request_features(reqs, ships, read_table(spark, data_dir, "state_geo"),
                               read_table(spark, data_dir, "factory_sites"), with_geo_modes)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _request_features(spark, data_dir).select(*RQ.REQUEST_FEATURE_COLUMNS)


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = FE.context_tables(FE.training_frame(_ships(spark, data_dir)))
    out = FE.attach_context(_request_features(spark, data_dir), ctx)
    return out.select("request_id", "route_frequency", "route_frequency_ratio", "route_avg_lead_time",
                      "route_delay_rate", "avg_lead_time_state", "avg_lead_time_region", "avg_lead_time_ship_mode",
                      "avg_lead_time_factory", "trend_slope")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _model_features(spark, data_dir, FE.NUMERIC_PROFILE_FEATURES + FE.CATEGORICAL_FEATURES)
    ctx = FE.context_tables(FE.training_frame(_ships(spark, data_dir)))
    reqs = FE.attach_context(_request_features(spark, data_dir), ctx)
    return FE.drift_report(reqs, FE.numeric_profile(feats), FE.category_profile(feats))


def evidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.evidence_counts(_request_features(spark, data_dir), _ships(spark, data_dir))


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each request's prediction can be trusted: hold-out quality plus similar past shipments."""
    found = ensure_models(spark, data_dir).metrics
    accuracy, auc, recall = (F.lit(found.get(m)).cast("double") for m in ["accuracy", "auc", "recall"])
    reqs = _request_features(spark, data_dir)
    known = reqs.groupBy("request_id").agg(F.max(RQ.priority_factor(F.col("priority")).isNotNull()).alias("_known"))
    return RQ.evidence_counts(reqs, _ships(spark, data_dir)).join(known, "request_id").select(
        "request_id", "evidence", accuracy.alias("accuracy"), auc.alias("auc"), recall.alias("recall"),
        F.when(F.col("_known"), RQ.confidence(F.col("evidence"), accuracy, auc, recall)).alias("confidence"))


def cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.cost_estimate(_request_features(spark, data_dir), _ships(spark, data_dir)).select(
        "request_id", "estimated_cost", "error")


# ----- models --------------------------------------------------------------------------

def _trials_path(spark: SparkSession, data_dir: str, trials: int | None = None) -> str:
    """Where the search of settings for the input as it is now keeps its trials; without a number, its best settings."""
    key = hashlib.sha1(f"{landed_path(spark, data_dir)}|{MODEL_VERSION}".encode()).hexdigest()[:16]
    return work_dir(spark, "settings", key, "best" if trials is None else f"trials-{trials}")


def saved_settings(spark: SparkSession, data_dir: str) -> M.ModelParams:
    """The best settings that :func:`tune_delay_models` has found for the input, else the defaults."""
    path = _trials_path(spark, data_dir)
    if not path_exists(spark, path):
        return M.ModelParams()
    return M.ModelParams(**json.loads(spark.read.schema("settings string").parquet(path).first().settings))


def tune_delay_models(spark: SparkSession, data_dir: str, trials: int = 20) -> DataFrame:
    """Try model settings one after another, each chosen by the results so far, and save the best for the next training."""
    path = _trials_path(spark, data_dir, trials)
    schema = "trial int, settings string, mae double, auc double, objective double, best boolean"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        base = M.ModelParams()
        with scratch_tables(spark):
            data = _training_rows(spark, data_dir, base)
            found = tuning.search(tuning.measure_settings(data, base), trials, base.seed)
            data.binned.blocks.unpersist()
        rows = [(r["trial"], json.dumps(r["settings"]), r["mae"], r["auc"], r["objective"], r["best"]) for r in found]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    done = spark.read.schema(schema).parquet(path)
    done.where("best").select("settings").coalesce(1).write.mode("overwrite").parquet(_trials_path(spark, data_dir))
    return done


def model_path(spark: SparkSession, data_dir: str, params: M.ModelParams | None = None) -> str:
    p = params or saved_settings(spark, data_dir)
    key = hashlib.sha1(f"{landed_path(spark, data_dir)}|{asdict(p)}|{MODEL_VERSION}".encode()).hexdigest()[:16]
    return work_dir(spark, "models", key)


def ensure_models(spark: SparkSession, data_dir: str, params: M.ModelParams | None = None) -> M.ModelBundle:
    """Load the saved models of ``data_dir``, training and saving them first if absent."""
    path = model_path(spark, data_dir, params)
    bundle = M.load_bundle(spark, path)
    if bundle is not None:
        return bundle
    p = params or saved_settings(spark, data_dir)
    ctx = FE.context_tables(FE.training_frame(_ships(spark, data_dir))).checkpoint()
    holdout: list = []
    with scratch_tables(spark):
        bundle = M.fit_models(spark, _training_rows(spark, data_dir, p), ctx, p, holdout_out=holdout)
        M.save_bundle(spark, bundle, path)
    holdout[0].write.mode("overwrite").parquet(f"{path}/holdout")
    return M.load_bundle(spark, path)


def train_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or load) the models; returns their hold-out metrics and where they are saved."""
    bundle = ensure_models(spark, data_dir)
    path = model_path(spark, data_dir)
    rows = [(k, float(v) if v is not None else None) for k, v in sorted(bundle.metrics.items())]
    df = spark.createDataFrame(rows, "metric string, value double")
    return df.withColumn("model_path", F.lit(path))


def _score(spark: SparkSession, data_dir: str, bundle: M.ModelBundle, reqs: DataFrame) -> DataFrame:
    """Score request feature rows (with ``_row_key``); unknown priorities get an error row."""
    ctx = bundle.context
    x = FE.attach_context(reqs, ctx)
    x = x.withColumn("_threshold", F.when(F.col("delay_threshold") > 0, F.col("delay_threshold")))
    scored = M.score_rows(bundle, x)
    known = RQ.priority_factor(F.col("priority")).isNotNull()
    out = scored.withColumns({
        "error": F.when(~known, F.lit("unknown priority")),
        "predicted_lead_days": F.when(known, F.col("predicted_lead_days")),
        "lower_days": F.when(known, F.col("lower_days")),
        "upper_days": F.when(known, F.col("upper_days")),
        "delay_probability": F.when(known, F.col("delay_probability")),
    })
    return out.withColumn("risk_band", F.when(known, M.risk_band(F.col("delay_probability"))))


SCORE_COLUMNS = ["request_id", "predicted_lead_days", "lower_days", "upper_days", "delay_probability", "risk_band",
                 "error"]


def _scored_requests(spark: SparkSession, data_dir: str, bundle: M.ModelBundle | None = None) -> DataFrame:
    bundle = bundle or ensure_models(spark, data_dir)
    reqs = _request_features(spark, data_dir, with_geo_modes=True) \
        .withColumn("_row_key", F.col("request_id").cast("string"))
    return _score(spark, data_dir, bundle, reqs)


def batch_score_requests(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every request and write the scored rows as CSV with a header."""
    out = _scored_requests(spark, data_dir).select(*SCORE_COLUMNS)
    # a caller's folder is never replaced; the default one under the shared folder is ours
    mode = "errorifexists" if output_dir else "overwrite"
    target = output_dir or work_dir(spark, "scored_requests", hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    out.write.mode(mode).option("header", True).csv(target)
    return spark.read.option("header", True).schema(
        "request_id bigint, predicted_lead_days double, lower_days double, upper_days double, "
        "delay_probability double, risk_band string, error string").csv(target)


def score_booking_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead time and delay risk of the shipment that each booking note asks for.

    Fields that the text doesn't name take a default; ``defaulted`` lists them.
    """
    ships = _ships(spark, data_dir)
    notes = read_table(spark, data_dir, "shipment_notes")
    fields = ["distance", "factory", "priority", "region", "ship_mode", "state", "units"]
    written = F.to_date(F.to_utc_timestamp("created_at", F.current_timezone())).cast("string")
    asked = NO.extract_shipments(notes.withColumn("order_date", written), ships, keep=["order_date"])
    asked = asked.withColumn("defaulted", F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])))
    median = exact_quantiles(ships, [], "units", {"_median": 0.5}, many_distinct=True)
    reqs = attach_scalars(asked, median).withColumns({
        "request_id": F.col("note_id"), "units": F.coalesce("units", F.greatest(F.lit(1), F.col("_median").cast("bigint"))),
        "delay_threshold": F.lit(None).cast("int")})
    feats = _request_features(spark, data_dir, reqs, with_geo_modes=True).withColumn("_row_key", F.col("note_id").cast("string"))
    return _score(spark, data_dir, ensure_models(spark, data_dir), feats).select(
        "note_id", "order_date", "ship_mode", "region", "state", "factory", F.col("units").cast("bigint"), "distance", "priority", "defaulted",
        "predicted_lead_days", "delay_probability", "risk_band")


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_requests(spark, data_dir).select("request_id", "lower_days", "upper_days")


def decision_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.decision_status(_scored_requests(spark, data_dir))


def route_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_requests(spark, data_dir)
    reqs = _request_features(spark, data_dir)
    return RQ.route_benchmark(reqs, _ships(spark, data_dir), scored)


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_models(spark, data_dir)
    return spark.read.parquet(f"{model_path(spark, data_dir)}/holdout")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.regression_metrics(_holdout(spark, data_dir).select("y", "p"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _holdout(spark, data_dir)
    return M.classification_metrics(h.select(F.col("label").alias("y"), F.col("pred_class").alias("c"),
                                             F.col("delay_probability").alias("s")))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_models(spark, data_dir).importance


def cross_validated_metrics(spark: SparkSession, data_dir: str, folds: int = 5,
                            params: M.ModelParams | None = None) -> DataFrame:
    """Recall, F1 and AUC of the delay probability and MAE of the lead time, per fold and on average."""
    p = params or M.ModelParams(iterations=20, depth=5)
    ctx = FE.context_tables(FE.training_frame(_ships(spark, data_dir))).checkpoint()
    rows = []
    with scratch_tables(spark):
        base = _folded_features(spark, data_dir, p.seed, folds)
        for f in range(folds):
            # rotate the fold numbers so that fold f is the hold-out (fold 0) of fit_models
            rotated = base.withColumn("fold", (F.col("fold") - f + folds) % folds)
            with scratch_tables(spark):
                m = M.fit_models(spark, M.training_rows(rotated, p.max_bins), ctx, p).metrics
            rows.append((str(f), m.get("recall"), m.get("f1"), m.get("auc"), m.get("mae")))
    known = [[r[i] for r in rows if r[i] is not None] for i in range(1, 5)]
    means = [sum(v) / len(v) if v else None for v in known]
    rows.append(("mean", *means))
    return spark.createDataFrame(rows, "fold string, recall double, f1 double, auc double, mae double")


# ----- sweeps and decisions ---------------------------------------------------------------

def _sweep(spark: SparkSession, data_dir: str, column: str, values: DataFrame) -> DataFrame:
    """Re-score every request once per value of ``column`` (ship_mode or priority)."""
    bundle = ensure_models(spark, data_dir)
    raw = _requests(spark, data_dir)
    variants = raw.drop(column).join(broadcast_if_small(values, 1000), how="inner")
    reqs = _request_features(spark, data_dir, variants, with_geo_modes=True) \
        .withColumn("_row_key", F.concat_ws("|", F.col("request_id").cast("string"), F.col(column)))
    scored = _score(spark, data_dir, bundle, reqs)
    return RQ.cost_estimate(scored.drop("error"), _ships(spark, data_dir))


def mode_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    modes = _ships(spark, data_dir).select("ship_mode").where(F.col("ship_mode").isNotNull()).distinct()
    swept = _sweep(spark, data_dir, "ship_mode", modes).select(
        "request_id", "ship_mode", "delay_probability", F.col("predicted_lead_days").alias("expected_lead_time"),
        "estimated_cost")
    return RQ.mode_decision(swept)


def best_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.best_mode(mode_decision(spark, data_dir))


def priority_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    swept = _sweep(spark, data_dir, "priority", RQ.priorities_frame(spark))
    return swept.select("request_id", "priority", "delay_probability",
                        F.col("predicted_lead_days").alias("expected_lead_time"), "estimated_cost",
                        F.col("risk_band").alias("risk"))


def scenario_compare(spark: SparkSession, data_dir: str, mode_b: str = "First Class",
                     units_b: int | None = None) -> DataFrame:
    bundle = ensure_models(spark, data_dir)
    raw = _requests(spark, data_dir)
    a = raw.withColumn("scenario", F.lit("A"))
    b = raw.withColumn("scenario", F.lit("B")).withColumn("ship_mode", F.lit(mode_b))
    if units_b is not None:
        b = b.withColumn("units", F.lit(int(units_b)).cast("bigint"))
    reqs = _request_features(spark, data_dir, a.unionByName(b), with_geo_modes=True) \
        .withColumn("_row_key", F.concat_ws("|", F.col("request_id").cast("string"), F.col("scenario")))
    s = _score(spark, data_dir, bundle, reqs)
    safe = F.lit(1.0) - F.col("delay_probability")
    label = F.concat(F.lit("Scenario "), F.col("scenario"), F.lit(" | "), F.col("ship_mode"), F.lit(" | "),
                     F.col("risk_band"), F.lit(" Risk"))
    return s.select("request_id", "scenario", "ship_mode", "units", "delay_probability", "risk_band",
                    safe.alias("safe_probability"), label.alias("label"))


def request_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text recommendations per request: best mode, shipment size, cost-speed, upgrade, safer states."""
    ships = _ships(spark, data_dir)
    decisions = mode_decision(spark, data_dir).checkpoint()
    best = RQ.best_mode(decisions)
    fastest = decisions.groupBy("request_id").agg(
        F.min_by("ship_mode", F.struct("expected_lead_time", "ship_mode")).alias("_fast"),
        F.min_by("ship_mode", F.struct("estimated_cost", "ship_mode")).alias("_cheap"))
    med = exact_quantiles(ships, [], "units", {"_med_units": 0.5}, many_distinct=True)
    safer = _safer_states(ships).agg(F.concat_ws(", ", F.array_sort(F.collect_list(
        F.struct("position", "state"))).getField("state")).alias("_safer"))
    scored = _scored_requests(spark, data_dir).select("request_id", "risk_band", "error")
    r = scored.join(best.select("request_id", F.col("ship_mode").alias("_best")), "request_id", "left") \
        .join(fastest, "request_id", "left")
    r = attach_scalars(attach_scalars(r, med), safer)
    recs = F.array(
        F.concat(F.lit("Best ship mode: "), F.col("_best"), F.lit(" (lowest modelled delay risk).")),
        F.concat(F.lit("Ideal shipment size: about "),
                 F.greatest(F.lit(1), F.floor("_med_units")).cast("string"), F.lit(" units.")),
        F.when(F.col("_fast") == F.col("_cheap"),
               F.concat(F.col("_fast"), F.lit(" is both the fastest and the cheapest option.")))
        .otherwise(F.concat(F.col("_fast"), F.lit(" is fastest; "), F.col("_cheap"), F.lit(" is cheapest."))),
        F.when(F.col("risk_band") == "High",
               F.lit("Upgrade the priority or ship mode: delay risk is high.")),
        F.when(F.length(F.col("_safer")) > 0, F.concat(F.lit("Safer destination states: "), F.col("_safer"),
                                                       F.lit("."))),
    )
    exploded = r.select("request_id", F.posexplode(F.filter(recs, lambda x: x.isNotNull()))
                        .alias("position", "recommendation"))
    return exploded.select("request_id", (F.col("position") + 1).cast("int").alias("position"), "recommendation")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, what each feature adds to its delay probability, largest first.

    The contributions are exact Shapley values; with the chance of a shipment that nothing is
    known about they add up to the delay probability of the request.
    """
    bundle = ensure_models(spark, data_dir)
    x = FE.attach_context(_request_features(spark, data_dir, with_geo_modes=True), bundle.context)
    x = x.withColumn("_threshold", F.when(F.col("delay_threshold") > 0, F.col("delay_threshold")))
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in M.MODEL_FEATURES]).alias("feature"), F.col("contributions").alias("contribution"))
    ordered = F.array_sort(F.transform(pairs, lambda p: F.struct((-F.abs(p["contribution"])).alias("order"), p["feature"].alias("feature"),
                                                                 p["contribution"].alias("contribution"))))
    found = M.explain_rows(bundle, x).select("request_id", F.posexplode(ordered).alias("place", "p"))
    return found.select("request_id", "p.feature", "p.contribution", F.abs("p.contribution").alias("abs_value"),
                        F.when(F.col("p.contribution") >= 0, "Increase Risk").otherwise("Reduce Risk").alias("direction"),
                        (F.col("place") + 1).cast("int").alias("rank"))
