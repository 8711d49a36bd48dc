"""Lead-time and delay models, with metrics, intervals and persistence.

Design choices for scale:

* Categorical keys (route, route x mode, state x units bucket, ...) can have tens of
  thousands of values, beyond what tree binning handles; each is encoded as the mean
  lead time of its value on the training split (unseen values get the global mean).
  The encoders are small (feature, value, mean) tables joined back by value.
* The lead time comes from boosted trees (absolute loss, ``operators/boosting.py``), which stop
  when the error on a fold kept apart no longer falls.  Bounds, the chance of delay at any
  threshold and explanations come from one forest (``operators/forest.py``), whose leaves keep the lead times of past
  shipments (``operators/leaves.py``).  Both train on the strict history features (route
  statistics from earlier shipments only), so no training row sees its own outcome.
* Folds are assigned by a seeded hash order within each class, numbered with the
  range-partitioned prefix helper: exact stratification, same result on every run.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.joins import broadcast_if_small
from cargolens.functions.numeric import attach_scalars
from cargolens.functions.ordered import join_on_keys, keyed_prefix
from cargolens.operators import boosting, leaves
from cargolens.operators.forest import Growth, grow_forest
from cargolens.operators.features import CATEGORICAL_FEATURES
from cargolens.session import materialise

MODEL_NUMERIC = [
    "units", "route_distance_km", "month_num", "order_week", "order_dayofweek", "is_weekend", "is_holiday",
    "route_frequency", "route_frequency_ratio", "route_avg_lead_time", "route_delay_rate",
    "avg_lead_time_state", "avg_lead_time_region", "avg_lead_time_ship_mode", "avg_lead_time_factory",
    "moving_avg_lead_time", "rolling_7", "rolling_30", "trend_slope", "load_per_shipment", "units_bucket_code",
]
MODEL_FEATURES = MODEL_NUMERIC + CATEGORICAL_FEATURES


@dataclass
class ModelParams:
    seed: int = 42
    iterations: int = 60  # of boosting at most, and trees of the forest
    depth: int = 6
    step: float = 0.1
    max_bins: int = 64
    # absolute loss: lead times have a long tail of months-late shipments that squared
    # loss chases; the median-seeking loss keeps typical predictions stable
    reg_loss: str = "absolute"


def add_folds(train: DataFrame, seed: int = 42, k: int = 5) -> DataFrame:
    """``train`` with a ``fold`` in 0..k-1 per order, balanced within each delay_label."""
    keyed = train.withColumn("_h", F.xxhash64(F.col("order_id"), F.lit(seed)))
    ranked = keyed_prefix(keyed, ["delay_label"], [F.col("_h").asc(), F.col("order_id").asc()], idx_col="_r")
    return ranked.select(*train.columns, ((F.col("_r") - 1) % k).cast("int").alias("fold"))


def stratified_folds(train: DataFrame, seed: int = 42, k: int = 5) -> DataFrame:
    """Fold of each order by :func:`add_folds`; holdout = fold 0."""
    return add_folds(train.select("order_id", F.col("delay_label").cast("int")), seed, k).withColumn("holdout", F.col("fold") == 0)


def add_group_means(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Mean lead time among ``train`` of the row's state, region, ship mode and factory."""
    out = rows
    for key, name in [("state", "avg_lead_time_state"), ("region", "avg_lead_time_region"),
                      ("ship_mode", "avg_lead_time_ship_mode"), ("factory", "avg_lead_time_factory")]:
        means = train.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg("lead_time_days").alias(name))
        out = out.join(means, key, "left")
    return out


def fit_target_encoders(train: DataFrame, target: str = "lead_time_days", prior_weight: float = 20.0) -> DataFrame:
    """Mean target per category value, shrunk toward the global mean.

    ``encoding = (sum + prior_weight * global_mean) / (count + prior_weight)``: a value
    seen a few times gets mostly the global mean, so the encoding does not hand the
    trees the training rows' own targets.
    """
    long = train.select(F.col(target).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias("value"))
        for c in CATEGORICAL_FEATURES])).alias("_kv")).select("_y", "_kv.*")
    glob = train.agg(F.avg(F.col(target).cast("double")).alias("_g"))
    stats = long.groupBy("feature", "value").agg(F.sum("_y").alias("_s"), F.count(F.lit(1)).alias("_n"))
    enc = attach_scalars(stats, glob).select(
        "feature", "value",
        ((F.col("_s") + F.lit(prior_weight) * F.col("_g")) / (F.col("_n") + F.lit(prior_weight))).alias("encoding"))
    glob_row = glob.select(F.lit("__global__").alias("feature"), F.lit(None).cast("string").alias("value"),
                           F.col("_g").alias("encoding"))
    return enc.unionByName(glob_row)


def apply_target_encoders(rows: DataFrame, encoders: DataFrame) -> DataFrame:
    glob = encoders.where(F.col("feature") == "__global__").select(F.col("encoding").alias("_g_enc"))
    out = attach_scalars(rows, glob)
    for c in CATEGORICAL_FEATURES:
        tbl = encoders.where(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"),
                                                           F.col("encoding").alias(f"{c}_enc"))
        key = F.coalesce(F.col(c).cast("string"), F.lit("Unknown"))
        out = out.join(tbl, key == F.col(f"_v_{c}"), "left").drop(f"_v_{c}") \
            .withColumn(f"{c}_enc", F.coalesce(F.col(f"{c}_enc"), F.col("_g_enc")))
    return out.drop("_g_enc")


def encode_rows(rows: DataFrame, train: DataFrame, encoders: DataFrame) -> DataFrame:
    """Rows with the group means among ``train`` and the encodings, looked up once for each combination of categories."""
    found = materialise(apply_target_encoders(add_group_means(rows.select(*CATEGORICAL_FEATURES).distinct(), train), encoders), "combinations")
    return _cast_numeric(join_on_keys(rows, broadcast_if_small(found), CATEGORICAL_FEATURES))


def _matrix_inputs() -> list[str]:
    return MODEL_NUMERIC + [f"{c}_enc" for c in CATEGORICAL_FEATURES]


def feature_vector(medians: list[float]) -> Column:
    """The model inputs as one vector; missing ones take their median."""
    return array_to_vector(F.array(*[F.coalesce(F.nanvl(c, F.lit(float(m))), F.lit(float(m))) for c, m in zip(_matrix_inputs(), medians)]))


def _cast_numeric(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.col(c).cast("double") for c in MODEL_NUMERIC})


@dataclass
class ModelBundle:
    medians: list[float]        # of the model inputs, for missing values
    boosted: boosting.BoostedTrees
    forest: leaves.LeafForest
    encoders: DataFrame
    context: DataFrame
    metrics: dict
    importance: DataFrame       # (feature, importance_pct)
    threshold: int


@dataclass
class TrainingRows:
    rows: DataFrame  # order_id, fold, ship_mode, lead_time_days, delay_label, threshold, features
    medians: list[float]
    encoders: DataFrame
    threshold: int
    binned: boosting.BinnedRows  # those of folds 1 and up


def training_rows(feats: DataFrame, max_bins: int, write: Callable[[DataFrame, str], DataFrame] = materialise) -> TrainingRows:
    """Encoded rows to train on, with everything learned from outcomes taken from folds 2 and up.

    ``feats`` has the ``fold`` of each row, as :func:`add_folds` deals them (0 = hold-out).  ``write`` keeps
    the tables that the result reads; ``feats`` isn't read later.  The trees are the same on every run,
    since nothing that decides them hangs on the order of the rows.
    """
    rows = feats.select(*[c for c in [*MODEL_FEATURES, "order_id", "lead_time_days", "delay_label", "threshold", "fold"] if c in feats.columns])
    grown = F.col("fold") > 1
    # Encodings and means are written, so that joins see how small they are.
    encoders = write(fit_target_encoders(rows.where(grown)), "encoders")
    inputs, kept = _matrix_inputs(), ["order_id", "fold", "ship_mode", "lead_time_days", "delay_label", "threshold"]
    x = write(encode_rows(rows, rows.where(grown), encoders).select(*kept, *inputs), "encoded")
    counts = boosting.value_counts(x.where(grown).select(F.array(*inputs).alias("x")))
    medians = [boosting.median_of(*c) for c in counts]
    x = x.select(*kept, feature_vector(medians).alias("features"))
    binned = boosting.bin_rows(x.where("fold > 0").withColumn("_settle", F.col("fold") == 1), "features", "lead_time_days", "_settle", max_bins,
                               "order_id", counts)
    return TrainingRows(x, medians, encoders, int(feats.select("threshold").limit(1).collect()[0][0]), binned)


def _order(days: np.ndarray) -> np.ndarray:
    """The logarithm keeps shipments that are months late from deciding the splits."""
    return np.log1p(np.maximum(days, 0))


def grow_models(data: TrainingRows, p: ModelParams) -> tuple[boosting.BoostedTrees, Growth, leaves.LeafForest]:
    """Lead-time model, delay model and its filled leaves.

    Folds 2 and up grow the trees.  Fold 1 tells boosting when to stop and fills the leaves.
    """
    boosted = boosting.boost_binned(data.binned, p.iterations, p.depth, p.step, p.reg_loss)
    trees = grow_forest(data.binned, _order, p.iterations, p.depth, seed=p.seed)
    settle, odd = data.rows.where("fold = 1"), F.xxhash64("order_id") % 2 == 0
    full, half = leaves.fill_by_part(trees.forest, settle, "features", "lead_time_days", odd)
    return boosted, trees, full._replace(levels=leaves.settle_levels(half, settle.where(~odd), "features", "lead_time_days").levels)


def score_holdout(data: TrainingRows, boosted: boosting.BoostedTrees, forest: leaves.LeafForest) -> DataFrame:
    """Actual and predicted lead time, delay label, class, probability and bounds of the rows kept apart."""
    found = leaves.outlook_column(data.rows.sparkSession, forest, F.col("features"), F.col("threshold"))
    lead = boosting.prediction_column(data.rows.sparkSession, boosted, F.col("features"))
    return data.rows.where("fold = 0").withColumns({"pred_lead": lead, "_o": found}).select(
        "order_id", "ship_mode", F.col("lead_time_days").cast("double").alias("y"), F.greatest(F.lit(0.0), "pred_lead").alias("p"),
        F.col("delay_label").alias("label"), (F.col("_o.chance") >= 0.5).cast("int").alias("pred_class"), F.col("_o.chance").alias("delay_probability"),
        F.col("_o.lower").alias("lower_days"), F.col("_o.upper").alias("upper_days")).checkpoint()


def holdout_metrics(scored: DataFrame) -> dict:
    """Figures of both models on the scored hold-out, and the shares of lead times outside the bounds."""
    lead = regression_metrics(scored.select("y", "p")).first().asDict()
    delay = classification_metrics(scored.select(F.col("label").alias("y"), F.col("pred_class").alias("c"), F.col("delay_probability").alias("s"))).first().asDict()
    missed = scored.agg(F.avg((F.col("y") < F.col("lower_days")).cast("double")).alias("below_lower"),
                        F.avg((F.col("y") > F.col("upper_days")).cast("double")).alias("above_upper")).first().asDict()
    return {k: v for k, v in (lead | delay | missed).items() if k != "rows"} | {"holdout_rows": lead["rows"]}


def fit_models(spark: SparkSession, data: TrainingRows, context: DataFrame, params: ModelParams | None = None,
               holdout_out: list | None = None) -> ModelBundle:
    """Train both models and measure them on fold 0, which they never see."""
    p = params or ModelParams()
    boosted, trees, forest = grow_models(data, p)
    data.binned.blocks.unpersist()
    scored = score_holdout(data, boosted, forest)
    metrics = holdout_metrics(scored) | {"boosted_trees": len(boosted.roots), "delay_threshold": data.threshold}
    importance = spark.createDataFrame(
        [(f, float(round(v * 100.0, 1))) for f, v in zip(MODEL_FEATURES, trees.importance)],
        "feature string, importance_pct double")
    if holdout_out is not None:
        holdout_out.append(scored)
    return ModelBundle(data.medians, boosted, forest, data.encoders, context, metrics, importance, data.threshold)


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """rows, mean absolute error and R squared of (y, p) pairs; r2 null when y is constant."""
    stats = pairs.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
                      F.sum(F.pow(F.col("y") - F.col("p"), 2)).alias("_sse"), F.avg("y").alias("_my"))
    dev = attach_scalars(pairs, stats.select("_my")).agg(F.sum(F.pow(F.col("y") - F.col("_my"), 2)).alias("_sst"))
    out = stats.join(dev, how="inner")
    return out.select(F.col("rows").cast("bigint"), "mae",
                      F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


def classification_metrics(rows: DataFrame) -> DataFrame:
    """accuracy, precision, recall, F1 (0 on empty denominators) and rank-sum AUC."""
    y, c = F.col("y").cast("int"), F.col("c").cast("int")
    base = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.avg((y == c).cast("double")).alias("accuracy"),
        F.sum(((y == 1) & (c == 1)).cast("long")).alias("_tp"), F.sum(((y == 0) & (c == 1)).cast("long")).alias("_fp"),
        F.sum(((y == 1) & (c == 0)).cast("long")).alias("_fn"),
        F.sum((y == 1).cast("long")).alias("_pos"), F.sum((y == 0).cast("long")).alias("_neg"))
    # AUC by rank sum with mid-ranks for ties, computed on the score histogram
    hist = rows.groupBy(F.col("s").alias("s")).agg(F.count(F.lit(1)).alias("_n"),
                                                   F.sum((y == 1).cast("long")).alias("_p"))
    cum = keyed_prefix(hist, [], [F.col("s").asc()], sums=["_n"])
    ranks = cum.select(((F.col("_cum__n") - F.col("_n")) + (F.col("_n") + 1) / 2.0).alias("_mid"), "_p")
    rank_sum = ranks.agg(F.sum(F.col("_mid") * F.col("_p")).alias("_rs"))
    out = base.join(rank_sum, how="inner")
    tp, fp, fn = F.col("_tp"), F.col("_fp"), F.col("_fn")
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    pos, neg = F.col("_pos"), F.col("_neg")
    auc = F.when((pos > 0) & (neg > 0), (F.col("_rs") - pos * (pos + 1) / 2.0) / (pos * neg))
    return out.select(F.col("rows").cast("bigint"), "accuracy", prec.alias("precision"), rec.alias("recall"),
                      f1.alias("f1"), auc.alias("auc"))


def model_matrix(bundle: ModelBundle, rows: DataFrame) -> DataFrame:
    return apply_target_encoders(_cast_numeric(rows), bundle.encoders).withColumn("features", feature_vector(bundle.medians))


def _threshold_of(bundle: ModelBundle) -> Column:
    return F.coalesce(F.col("_threshold"), F.lit(bundle.threshold))


def score_rows(bundle: ModelBundle, rows: DataFrame) -> DataFrame:
    """Predicted lead time, 10 %/90 % bounds and delay probability for feature rows.

    Rows need the model feature columns and ``_threshold`` (null = the trained one).  A higher
    threshold never raises the probability.
    """
    scored = model_matrix(bundle, rows)
    scored = scored.withColumn("pred_lead", boosting.prediction_column(rows.sparkSession, bundle.boosted, F.col("features")))
    scored = scored.withColumn("_o", leaves.outlook_column(rows.sparkSession, bundle.forest, F.col("features"), _threshold_of(bundle)))
    pred = F.greatest(F.col("pred_lead"), F.lit(0.0))
    return scored.withColumns({"predicted_lead_days": pred, "lower_days": F.least("_o.lower", pred), "upper_days": F.greatest("_o.upper", pred),
                               "delay_probability": F.col("_o.chance")}).drop("_o", "features")


def explain_rows(bundle: ModelBundle, rows: DataFrame) -> DataFrame:
    """``rows`` with ``contributions`` to the delay probability, in the order of ``MODEL_FEATURES``."""
    x = model_matrix(bundle, rows)
    return x.withColumn("contributions", leaves.contribution_column(rows.sparkSession, bundle.forest, F.col("features"), _threshold_of(bundle)))


def risk_band(prob) -> "F.Column":
    return F.when(prob < 0.35, "Low").when(prob < 0.65, "Medium").otherwise("High")


# ----- persistence -------------------------------------------------------------------

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    leaves.save_forest(spark, bundle.boosted, f"{path}/boosted")
    leaves.save_forest(spark, bundle.forest, f"{path}/leaves")
    bundle.encoders.write.mode("overwrite").parquet(f"{path}/encoders")
    bundle.context.write.mode("overwrite").parquet(f"{path}/context")
    bundle.importance.write.mode("overwrite").parquet(f"{path}/importance")
    meta = dict(bundle.metrics, threshold=bundle.threshold, medians=bundle.medians)
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")
    spark.createDataFrame([("ok",)], "status string").write.mode("overwrite").json(f"{path}/_complete")


def load_bundle(spark: SparkSession, path: str) -> ModelBundle | None:
    if not _exists(spark, f"{path}/_complete"):
        return None
    meta = json.loads(spark.read.json(f"{path}/meta").collect()[0]["meta"])
    threshold, medians = int(meta.pop("threshold")), meta.pop("medians")
    return ModelBundle(medians, leaves.load_forest(spark, f"{path}/boosted", boosting.BoostedTrees), leaves.load_forest(spark, f"{path}/leaves"),
                       spark.read.parquet(f"{path}/encoders"), spark.read.parquet(f"{path}/context"),
                       meta, spark.read.parquet(f"{path}/importance"), threshold)
