"""Classifier jobs: the three training presets, scoring, cross-validation, importances and model storage.

A preset fixes the feature set, the label, the split and the number of trees:

========  =====================  ===============================  ===========  =====
preset    features               label                            split        trees
========  =====================  ===============================  ===========  =====
v1        12 activity features   at least two of five conditions  random       200
v2        16 subscriber features combined rule                    stratified   200
v3        16 subscriber features strict-blacklist membership      stratified   300
========  =====================  ===============================  ===========  =====

Each fit is stored once per version of its input tables: the fitted pipeline, and
every subscriber scored with its split. Later jobs (lists, metrics, pages, the
served model) read that run instead of refitting. v3 is the served model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.operators import classifier as clf
from simguard.operators import evaluation as ev
from simguard.operators import isolation_forest as iforest
from simguard.operators import outliers as ou
from simguard.operators import reports as rp
from simguard.operators import splits as sp
from simguard.operators.rules import apply_rules, holds, label_from_list, rule_combined, vote_label
from simguard.plans.blacklist_jobs import strict_blacklist
from simguard.plans.cdr_jobs import SUBSCRIBER_FEATURES_SQL
from simguard.plans.common import activity_table, feature_table
from simguard.plans.outlier_jobs import forest_scores
from simguard.plans.review_jobs import feedback_labels, merged_verdicts
from simguard.schemas import ACTIVITY_FEATURES, SUBSCRIBER_FEATURES
from simguard.session import checkpoint_dir, dataset_root, new_run_path
from simguard.sources.tables import (
    fingerprint,
    path_exists,
    read_json_record,
    read_marker,
    read_table,
    replace_table,
    table_path,
    write_csv,
    write_json_record,
    write_marker,
)

PREPARE_FEATURE_MATRIX_SQL = f"""
SELECT msisdn, [{", ".join(f"coalesce(TRY_CAST({c} AS DOUBLE), 0.0)" for c in SUBSCRIBER_FEATURES)}] AS features
FROM ({SUBSCRIBER_FEATURES_SQL}) f
"""

SCORED_COLUMNS = ["msisdn", "label", "score", "prediction"]


@dataclass(frozen=True)
class Preset:
    name: str
    features: list[str]
    trees: int
    stratified: bool
    inputs: tuple[str, ...]
    rows: Callable[[SparkSession, str], DataFrame]


def _v1_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = activity_table(spark, data_dir)
    labels = vote_label(activity).select(F.col("msisdn").alias("_m"), "label")
    joined = activity.join(labels, activity["msisdn"].eqNullSafe(labels["_m"]))
    return joined.select("msisdn", *ACTIVITY_FEATURES, "label")


def _v2_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    label = holds(rule_combined()).cast("int").alias("label")
    return feature_table(spark, data_dir).select("msisdn", *SUBSCRIBER_FEATURES, label)


def _v3_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_from_list(feature_table(spark, data_dir).select("msisdn", *SUBSCRIBER_FEATURES),
                           strict_blacklist(spark, data_dir))


def _feedback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = feedback_labels(spark, data_dir).select(F.col("msisdn").alias("_m"), "label")
    features = feature_table(spark, data_dir)
    joined = features.join(labels, features["msisdn"].eqNullSafe(labels["_m"]))
    return joined.select("msisdn", *SUBSCRIBER_FEATURES, "label")


def _update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served model's rows and split, labelled by the analysts' decisions."""
    labels = feedback_labels(spark, data_dir).select(F.col("msisdn").alias("_m"), "label")
    rows = scored_run(spark, data_dir, V3).select("msisdn", *SUBSCRIBER_FEATURES, "split")
    return rows.join(labels, rows["msisdn"].eqNullSafe(labels["_m"])).drop("_m")


V1 = Preset("v1", ACTIVITY_FEATURES, 200, False, ("call_records",), _v1_rows)
V2 = Preset("v2", SUBSCRIBER_FEATURES, 200, True, ("call_records",), _v2_rows)
V3 = Preset("v3", SUBSCRIBER_FEATURES, 300, True, ("call_records",), _v3_rows)
FEEDBACK = Preset("feedback", SUBSCRIBER_FEATURES, 200, True,
                  ("call_records", "verdict_log", "case_submissions", "case_removals"), _feedback_rows)
UPDATE = Preset("update", SUBSCRIBER_FEATURES, 300, True, FEEDBACK.inputs, _update_rows)

# Models fitted by this process, by run folder: the in-memory objects behind the stored copies.
_FITTED: dict[str, PipelineModel] = {}


def _run_dir(spark: SparkSession, data_dir: str, preset: Preset) -> str:
    key = "-".join(fingerprint(spark, table_path(data_dir, t))[:8] for t in preset.inputs)
    return f"{dataset_root(spark, data_dir)}/models/{preset.name}/{key}-t{preset.trees}-b{clf.MAX_BINS}"


def split_rows(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    """The preset's labelled rows with their split (seed 42, 30 % test, unless the rows bring one)."""
    rows = preset.rows(spark, data_dir)
    if "split" in rows.columns:
        return rows
    return sp.stratified_split(rows, "label", "msisdn") if preset.stratified else sp.random_split(rows, "msisdn")


def _fit(spark: SparkSession, data_dir: str, preset: Preset, trees: int | None = None):
    """Split, weight and fit; returns (split rows, fitted model). The split is checkpointed."""
    checkpoint_dir(spark)
    rows = split_rows(spark, data_dir, preset).checkpoint()
    train = sp.with_class_weight(rows.filter(F.col("split") == "train"))
    model = clf.fit_classifier(train, preset.features, trees=trees or preset.trees)
    return rows, model


def trained_run(spark: SparkSession, data_dir: str, preset: Preset) -> str:
    """The stored run of a preset (fitted model and all subscribers scored), fitted first when missing."""
    path = _run_dir(spark, data_dir, preset)
    if path_exists(spark, f"{path}/_DONE"):
        return path
    rows, model = _fit(spark, data_dir, preset)
    model.write().overwrite().save(f"{path}/model")
    keep = ["msisdn", *preset.features, "label", "split"]
    clf.score(rows, model, preset.features, keep=keep).write.mode("overwrite").parquet(f"{path}/scored")
    write_marker(spark, f"{path}/_DONE", {"preset": preset.name, "trees": preset.trees})
    _FITTED[path] = model
    return path


def load_model(path: str) -> PipelineModel:
    """A stored classifier pipeline."""
    return PipelineModel.load(path)


def scored_run(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    """Every subscriber of the preset with features, label, split, score and prediction."""
    return spark.read.parquet(f"{trained_run(spark, data_dir, preset)}/scored")


def _test_rows(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    return scored_run(spark, data_dir, preset).filter(F.col("split") == "test")


def _publish_lists(spark: SparkSession, data_dir: str, preset: Preset) -> None:
    """Write the train blacklist, the predicted blacklist and the metrics record of a run."""
    run = trained_run(spark, data_dir, preset)
    if path_exists(spark, f"{run}/published/_DONE"):
        return
    scored = scored_run(spark, data_dir, preset)
    train = scored.filter(F.col("split") == "train")
    test = scored.filter(F.col("split") == "test")
    train.filter(F.col("label") == 1).select("msisdn", *preset.features).write.mode("overwrite").parquet(
        f"{run}/published/train_blacklist")
    test.filter(F.col("prediction") == 1).select("msisdn", *preset.features, "score").write.mode(
        "overwrite").parquet(f"{run}/published/predicted_blacklist")
    write_json_record(ev.metrics_record(train, test), f"{run}/published/metrics")
    write_marker(spark, f"{run}/published/_DONE", {"preset": preset.name})


def published(spark: SparkSession, data_dir: str, preset: Preset, name: str) -> DataFrame:
    """A list or the metrics record published by a preset's run."""
    _publish_lists(spark, data_dir, preset)
    path = f"{trained_run(spark, data_dir, preset)}/published/{name}"
    if name == "metrics":
        return read_json_record(spark, path, ev.METRICS_SCHEMA)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- preset jobs

def v1_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first classifier and score its 30 % random hold-out.

    Also writes the scored test rows as headed CSV, the confusion matrix, the
    classification report, the cross-validated F1 and the sorted importances.
    """
    run = trained_run(spark, data_dir, V1)
    test = _test_rows(spark, data_dir, V1).select(*SCORED_COLUMNS)
    reports = f"{run}/reports"
    if not path_exists(spark, f"{reports}/_DONE"):
        write_csv(test, f"{reports}/scored_test_csv")
        ev.confusion_matrix(test).write.mode("overwrite").parquet(f"{reports}/confusion_matrix")
        ev.classification_report(test).write.mode("overwrite").parquet(f"{reports}/classification_report")
        feature_importance(spark, data_dir).write.mode("overwrite").parquet(f"{reports}/feature_importance")
        cross_validation(spark, data_dir).write.mode("overwrite").parquet(f"{reports}/cross_validation")
        write_marker(spark, f"{reports}/_DONE", {"preset": "v1"})
    return test


def v2_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the second classifier on the combined-rule labels; publish both lists and the metrics."""
    _publish_lists(spark, data_dir, V2)
    return _test_rows(spark, data_dir, V2).select(*SCORED_COLUMNS)


def _served_pointer(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/models/served.json"


def v3_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the served classifier on strict-blacklist labels (300 trees); publish lists and metrics.

    The run's model becomes the served model that scoring jobs load.
    """
    run = trained_run(spark, data_dir, V3)
    _publish_lists(spark, data_dir, V3)
    write_marker(spark, _served_pointer(spark, data_dir), {"model": f"{run}/model"})
    return _test_rows(spark, data_dir, V3).select(*SCORED_COLUMNS)


def served_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The served classifier, loaded once from storage (trained first when there is none)."""
    marker = read_marker(spark, _served_pointer(spark, data_dir))
    if not marker or not path_exists(spark, marker["model"]):
        v3_model_training(spark, data_dir)
        marker = read_marker(spark, _served_pointer(spark, data_dir))
    return load_model(marker["model"])


def feedback_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on rule labels overridden by the latest analyst decisions; scored hold-out rows.

    The run publishes its own train and predicted lists and metrics record.
    """
    _publish_lists(spark, data_dir, FEEDBACK)
    return _test_rows(spark, data_dir, FEEDBACK).select(*SCORED_COLUMNS)


def model_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the served classifier on the analysts' decisions and put the better model into service.

    The candidate has the served model's settings and training subscribers. Both score
    the test subscribers, which neither has seen; the candidate is deployed if its F1
    is higher. One row per model.
    """
    v3_model_training(spark, data_dir)
    candidate = scored_run(spark, data_dir, UPDATE)
    train, test = (candidate.filter(F.col("split") == s) for s in ("train", "test"))
    served = clf.score(test.drop("score", "prediction"), served_model(spark, data_dir), SUBSCRIBER_FEATURES,
                       keep=["msisdn", "label"])
    records = {name: ev.metrics_record(train, scored).first() for name, scored in (("served", served), ("candidate", test))}
    better = "candidate" if records["candidate"]["f1"] > records["served"]["f1"] else "served"
    if better == "candidate":
        write_marker(spark, _served_pointer(spark, data_dir), {"model": f"{trained_run(spark, data_dir, UPDATE)}/model"})
    rows = [(name, r["test_size"], r["test_pos"], *r["confusion"], r["precision"], r["recall"], r["f1"], name == better)
            for name, r in records.items()]
    return spark.createDataFrame(rows, "model string, test_size long, test_pos long, tn long, fp long, fn long, tp long, "
                                       "precision double, recall double, f1 double, deployed boolean")


def hybrid_suspect_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one suspect list from rules, classifier and anomaly detection, with the analysts' verdicts.

    The subscribers that each approach finds are tagged, united and grouped by key; a
    NULL key is a subscriber like any other.
    """
    found = {
        "by_rules": apply_rules(feature_table(spark, data_dir)).filter("suspect"),
        "by_model": scored_run(spark, data_dir, V3).filter("prediction = 1"),
        "by_anomaly": forest_scores(spark, data_dir).filter("forest_flag = 1"),
    }
    tagged = None
    for name, rows in found.items():
        part = rows.select("msisdn", *[F.lit(name == other).alias(other) for other in found])
        tagged = part if tagged is None else tagged.unionByName(part)
    listed = tagged.groupBy("msisdn").agg(*[F.max(name).alias(name) for name in found])
    verdicts = merged_verdicts(spark, data_dir).select("msisdn", F.col("status").alias("verdict"))
    methods = sum((F.col(name).cast("int") for name in found), F.lit(0))
    path = f"{dataset_root(spark, data_dir)}/blacklists/hybrid"
    replace_table(listed.join(verdicts, "msisdn", "left").select("msisdn", *found, methods.alias("methods"), "verdict"), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- scoring

def prepare_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key plus the 16 features in model order as one array of doubles."""
    return clf.feature_array(feature_table(spark, data_dir), SUBSCRIBER_FEATURES)


def fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the served classifier."""
    model = served_model(spark, data_dir)
    return clf.score(feature_table(spark, data_dir), model, SUBSCRIBER_FEATURES, keep=["msisdn"])


def batch_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lookup request with the served model: 'scored', 'not_found' or 'empty'.

    The requests are joined to the feature table on the trimmed key (Spark broadcasts
    the request side while it is small) and only matched rows go through the model.
    """
    model = served_model(spark, data_dir)
    requests = read_table(spark, data_dir, "lookup_requests", ["request_id", "msisdn"])
    found = rp.lookup(feature_table(spark, data_dir), requests, found_label="scored")
    scored = clf.score(found, model, SUBSCRIBER_FEATURES, keep=["request_id", "msisdn_key", "outcome"])
    hit = F.col("outcome") == "scored"
    return scored.select(
        "request_id", "msisdn_key", "outcome",
        F.when(hit, F.round(F.col("score") * 100, 2)).alias("fraud_pct"),
        F.when(hit, F.col("score") > 0.5).alias("is_fraud"),
    )


# ---------------------------------------------------------------- model inspection

def cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold positive-class F1 of the first classifier on its training split, with mean and std.

    The class weight is fitted once on the whole training split; folds are stratified
    and dealt in key order. Stored once per call-table version.
    """
    path = f"{trained_run(spark, data_dir, V1)}/cross_validation"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        train = scored_run(spark, data_dir, V1).filter(F.col("split") == "train").select(
            "msisdn", *ACTIVITY_FEATURES, "label")
        weighted = clf.stratified_folds(sp.with_class_weight(train), folds).checkpoint()
        results = clf.cross_validate(weighted, ACTIVITY_FEATURES, folds, trees=V1.trees)
        mean, std = clf.fold_summary(results)
        rows = [(k, f, None) for k, f in results] + [(0, mean, std)]
        spark.createDataFrame(rows, "fold int, f1 double, f1_std double").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("fold")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importances of the first classifier, descending."""
    return _importances(spark, data_dir, V1)


def _importances(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    model = load_model(f"{trained_run(spark, data_dir, preset)}/model")
    pairs = clf.importances(model, preset.features)
    return spark.createDataFrame(pairs, "feature string, importance double").orderBy(
        F.col("importance").desc(), F.col("feature"))


def _write_evaluation(spark: SparkSession, data_dir: str, preset: Preset) -> str:
    """Write a run's report, confusion matrix, curves, AUC, histograms and importances; returns the folder."""
    test = _test_rows(spark, data_dir, preset).select(*SCORED_COLUMNS).cache()
    out = new_run_path(spark, data_dir, f"{preset.name}_evaluation")
    ev.confusion_matrix(test).write.parquet(f"{out}/confusion_matrix")
    ev.roc_curve(test).write.parquet(f"{out}/roc_curve")
    ev.roc_auc(test).write.parquet(f"{out}/roc_auc")
    ev.pr_curve(test).write.parquet(f"{out}/pr_curve")
    ev.score_histogram(test).write.parquet(f"{out}/score_histogram")
    _importances(spark, data_dir, preset).write.parquet(f"{out}/feature_importance")
    ev.classification_report(test).write.parquet(f"{out}/classification_report")
    test.unpersist()
    return out


def v1_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the first classifier's scored hold-out; returns the classification report.

    Writes beside it the confusion matrix, ROC and PR curves with the exact AUC,
    per-class score histograms and the importances.
    """
    return spark.read.parquet(f"{_write_evaluation(spark, data_dir, V1)}/classification_report")


def v2_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and metrics of the second and the served classifier side by side, one row per run.

    Writes the same evaluation tables for each as for the first classifier. Models not
    trained yet are trained at the same time, as one fit leaves most of a cluster idle.
    """
    checkpoint_dir(spark)
    feature_table(spark, data_dir)  # both read it, so it is built first
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda preset: trained_run(spark, data_dir, preset), (V2, V3)))
    runs = []
    for preset in (V2, V3):
        _write_evaluation(spark, data_dir, preset)
        runs.append(published(spark, data_dir, preset, "metrics").select(
            F.lit(preset.name).alias("run"), "train_size", "train_pos", "test_size", "test_pos", "detections",
            "confusion.*", "precision", "recall", "f1", "auc"))
    return runs[0].unionByName(runs[1])


def model_store_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the served classifier and the activity scaler and forest, reload them, and score with both copies.

    The classifier in memory is the one this process fitted for the served run (it
    is fitted here when the run was stored by another process). Scaler and forest
    are fitted on the first model's training split. Every subscriber of the feature
    table is scored by the in-memory and the reloaded objects.
    """
    checkpoint_dir(spark)
    run = trained_run(spark, data_dir, V3)
    fitted = _FITTED.get(run)
    if fitted is None:
        fitted = _fit(spark, data_dir, V3)[1]
    out = new_run_path(spark, data_dir, "model_store")
    fitted.write().overwrite().save(f"{out}/classifier")

    activity = ou.zero_filled(activity_table(spark, data_dir), ACTIVITY_FEATURES)
    split = sp.random_split(activity, "msisdn")
    train = split.filter(F.col("split") == "train").drop("split")
    scaler = ou.fit_scaler(train, ACTIVITY_FEATURES).checkpoint()
    nodes = iforest.fit_forest(ou.scale(train, scaler, ACTIVITY_FEATURES), ACTIVITY_FEATURES).checkpoint()
    psi = min(256, train.count())
    forest = iforest.Forest(nodes.toPandas(), psi)
    scaler.write.parquet(f"{out}/scaler")
    iforest.save_forest(nodes, f"{out}/forest", psi)

    loaded = load_model(f"{out}/classifier")
    loaded_scaler = spark.read.parquet(f"{out}/scaler")
    loaded_forest = iforest.read_forest(spark, f"{out}/forest")

    features = feature_table(spark, data_dir).select("msisdn", *SUBSCRIBER_FEATURES)
    a = clf.score(features, fitted, SUBSCRIBER_FEATURES, keep=["msisdn"]).select(
        "msisdn", F.col("score").alias("score_fitted"))
    b = clf.score(features, loaded, SUBSCRIBER_FEATURES, keep=["msisdn"]).select(
        F.col("msisdn").alias("_b"), F.col("score").alias("score_loaded"))
    keys = features.select(F.col("msisdn").alias("_k"))
    act = keys.join(activity, keys["_k"].eqNullSafe(activity["msisdn"]), "left").select(
        F.col("_k").alias("msisdn"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ACTIVITY_FEATURES])
    c = iforest.score_forest(ou.scale(act, scaler, ACTIVITY_FEATURES), forest, ACTIVITY_FEATURES,
                             out="forest_fitted").select(F.col("msisdn").alias("_c"), "forest_fitted")
    d = iforest.score_forest(ou.scale(act, loaded_scaler, ACTIVITY_FEATURES), loaded_forest, ACTIVITY_FEATURES,
                             out="forest_loaded").select(F.col("msisdn").alias("_d"), "forest_loaded")
    joined = a.join(b, a["msisdn"].eqNullSafe(b["_b"])).join(c, a["msisdn"].eqNullSafe(c["_c"])).join(
        d, a["msisdn"].eqNullSafe(d["_d"]))
    return joined.select("msisdn", "score_fitted", "score_loaded", "forest_fitted", "forest_loaded")
