"""Outlier-detection jobs: standardisation, z-score and IQR counts, the isolation forest and their consensus.

The forest runs store their output once per version of the call table (see
:func:`simguard.plans.common.materialized`), so the summary, histogram, top-k and
overlap jobs read the same scores instead of refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.functions.columns import scaled_half_away
from simguard.operators import isolation_forest as iforest
from simguard.operators import outliers as ou
from simguard.operators.rules import holds, rule_combined, vote_label
from simguard.operators.splits import key_hash, random_split
from simguard.plans.cdr_jobs import ACTIVITY_FEATURES_SQL, OUTLIER_FEATURES_SQL, SUBSCRIBER_FEATURES_SQL
from simguard.plans.common import activity_table, feature_table, materialized, outlier_table
from simguard.schemas import ACTIVITY_FEATURES, OUTLIER_FEATURES, SUBSCRIBER_FEATURES
from simguard.session import dataset_root
from simguard.sources.tables import write_csv


def _unpivot_sql(source: str, features: list[str]) -> str:
    cols = ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in features)
    return (f"(UNPIVOT (SELECT msisdn, {cols} FROM ({source}) s) ON {', '.join(features)} "
            f"INTO NAME feature VALUE value)")


_OUTLIER_LONG = _unpivot_sql(OUTLIER_FEATURES_SQL, OUTLIER_FEATURES)
_ACTIVITY_LONG = _unpivot_sql(ACTIVITY_FEATURES_SQL, ACTIVITY_FEATURES)

FEATURE_STANDARDIZE_SQL = f"""
WITH l AS (SELECT * FROM {_OUTLIER_LONG}),
     s AS (SELECT feature, avg(value) AS m,
                  CASE WHEN coalesce(stddev_pop(value), 0) = 0 THEN 1 ELSE stddev_pop(value) END AS sd
           FROM l GROUP BY feature)
SELECT l.msisdn, l.feature, l.value, (l.value - s.m) / s.sd AS z FROM l JOIN s ON l.feature = s.feature
"""

ZSCORE_OUTLIERS_SQL = f"""
SELECT msisdn, CAST(count(*) FILTER (WHERE abs(z) > 3) AS INTEGER) AS z_count,
       CAST(count(*) FILTER (WHERE abs(z) > 3) >= 3 AS INTEGER) AS z_flag
FROM ({FEATURE_STANDARDIZE_SQL}) t GROUP BY msisdn
"""

IQR_OUTLIERS_SQL = f"""
WITH l AS (SELECT * FROM {_OUTLIER_LONG}),
     q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY feature)
SELECT msisdn,
       CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS INTEGER)
         AS iqr_count,
       CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) >= 3 AS INTEGER)
         AS iqr_flag
FROM l JOIN q ON l.feature = q.feature GROUP BY msisdn
"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN stddev_pop({a}) <> 0 AND stddev_pop({b}) <> 0 "
    f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS corr FROM w"
    for a in OUTLIER_FEATURES for b in OUTLIER_FEATURES)
FEATURE_CORRELATIONS_SQL = f"""
WITH w AS (SELECT {", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in OUTLIER_FEATURES)}
           FROM ({OUTLIER_FEATURES_SQL}) o)
{_PAIRS}
"""

FEATURE_DESCRIBE_SQL = f"""
WITH l AS (SELECT feature, value, CAST(round(value * 100) AS BIGINT) AS u FROM {_ACTIVITY_LONG}),
     r AS (SELECT feature, u, row_number() OVER (PARTITION BY feature ORDER BY u) - 1 AS i,
                  count(*) OVER (PARTITION BY feature) AS n FROM l),
     p AS (SELECT * FROM (VALUES (1, 'q1'), (2, 'median'), (3, 'q3')) v(p4, name)),
     t AS (SELECT DISTINCT r.feature, p.p4, p.name, (r.n - 1) * p.p4 AS h4 FROM r, p),
     q AS (SELECT t.feature, t.name,
                  4 * lo.u + (t.h4 % 4) * (coalesce(hi.u, lo.u) - lo.u) AS q4
           FROM t JOIN r lo ON lo.feature = t.feature AND lo.i = t.h4 // 4
           LEFT JOIN r hi ON hi.feature = t.feature AND hi.i = t.h4 // 4 + 1),
     qq AS (SELECT feature, max(CASE WHEN name = 'q1' THEN (2 * q4 + 4) // 8 END) / 100.0 AS q1,
                   max(CASE WHEN name = 'median' THEN (2 * q4 + 4) // 8 END) / 100.0 AS median,
                   max(CASE WHEN name = 'q3' THEN (2 * q4 + 4) // 8 END) / 100.0 AS q3 FROM q GROUP BY feature),
     b AS (SELECT feature, count(*) AS n, ((2 * sum(u) + count(*)) // (2 * count(*))) / 100.0 AS mean,
                  round(stddev_samp(value), 2) AS std, min(value) AS min, max(value) AS max FROM l GROUP BY feature)
SELECT b.feature, b.n, b.mean, b.std, b.min, qq.q1, qq.median, qq.q3, b.max FROM b JOIN qq ON b.feature = qq.feature
"""

UNUSUAL_FEATURES_SQL = f"""
WITH l AS (SELECT * FROM {_unpivot_sql(SUBSCRIBER_FEATURES_SQL, SUBSCRIBER_FEATURES)}),
     o AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(SUBSCRIBER_FEATURES))}) v(feature, fo)),
     s AS (SELECT feature, avg(value) AS m,
                  CASE WHEN coalesce(stddev_pop(value), 0) = 0 THEN 1 ELSE stddev_pop(value) END AS sd
           FROM l GROUP BY feature)
SELECT l.msisdn,
       coalesce(list(l.feature ORDER BY o.fo) FILTER (WHERE abs(l.value - s.m) / s.sd > 2), []) AS unusual
FROM l JOIN s ON l.feature = s.feature JOIN o ON l.feature = o.feature
GROUP BY l.msisdn
"""


def _outlier_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return ou.zero_filled(outlier_table(spark, data_dir), OUTLIER_FEATURES)


def _activity_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return ou.zero_filled(activity_table(spark, data_dir), ACTIVITY_FEATURES)


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier features standardised with population mean and std, long form."""
    return ou.standardize_long(outlier_table(spark, data_dir), OUTLIER_FEATURES).drop("_fo")


def zscore_outliers(spark: SparkSession, data_dir: str, z: float = 3.0, min_features: int = 3) -> DataFrame:
    """Per subscriber, outlier features beyond z standard deviations, flagged at min_features."""
    return ou.zscore_outliers(_outlier_input(spark, data_dir), OUTLIER_FEATURES, z, min_features)


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5, min_features: int = 3) -> DataFrame:
    """Per subscriber, outlier features outside the interquartile fences, flagged at min_features."""
    return ou.iqr_outliers(_outlier_input(spark, data_dir), OUTLIER_FEATURES, k, min_features)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the outlier features, long form."""
    return ou.correlation_matrix(_outlier_input(spark, data_dir), OUTLIER_FEATURES)


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the activity features."""
    return ou.describe_features(activity_table(spark, data_dir), ACTIVITY_FEATURES)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of the activity features."""
    return ou.approx_quartiles(activity_table(spark, data_dir), ACTIVITY_FEATURES)


def unusual_features(spark: SparkSession, data_dir: str, z: float = 2.0) -> DataFrame:
    """Per subscriber, the names of features beyond z population standard deviations."""
    return ou.unusual_features(feature_table(spark, data_dir), SUBSCRIBER_FEATURES, z)


def class_sample(spark: SparkSession, data_dir: str, caps: dict | None = None, seed: int = 42) -> DataFrame:
    """A capped, seeded sample of each class (broad blacklist or not) for scatter views.

    Within each class rows are ordered by a seeded hash of the key and the first
    ``cap`` kept, so the sample is fixed for a seed and independent of partitioning.
    Every task sends on no more than the capped number of rows.
    """
    caps = caps or {0: 5000, 1: 2000}
    rows = feature_table(spark, data_dir).select(
        "msisdn", holds(rule_combined()).cast("int").alias("class"), "out_calls", "in_calls", "out_diversity", "locations")
    sizes = {r["class"]: r["count"] for r in rows.groupBy("class").count().collect()}
    not_positive, positive = (
        rows.filter(F.col("class") == c).orderBy(key_hash("msisdn", seed), F.col("msisdn").asc_nulls_first())
        .limit(min(caps.get(c, 0), sizes.get(c, 0))) for c in (0, 1))
    return not_positive.union(positive)


# ---------------------------------------------------------------- isolation forest runs

FOREST_TREES = 200
FOREST_SAMPLES = 256
CONTAMINATION = 0.05
# A subscriber with this many outlying features is flagged.
MIN_FEATURES = 3


def fit_scaled_forest(spark: SparkSession, train: DataFrame, features: list[str], model_dir: str, seed: int = 42):
    """Fit scaler and forest on ``train`` and store both under ``model_dir``; returns (scaler, forest)."""
    scaler = ou.fit_scaler(train, features)
    scaler.write.mode("overwrite").parquet(f"{model_dir}/scaler")
    scaler = spark.read.parquet(f"{model_dir}/scaler")
    scaled = ou.scale(train, scaler, features).checkpoint()
    nodes = iforest.fit_forest(scaled, features, trees=FOREST_TREES, max_samples=FOREST_SAMPLES, seed=seed)
    psi = min(FOREST_SAMPLES, scaled.count())
    iforest.save_forest(nodes, f"{model_dir}/forest", psi)
    return scaler, iforest.read_forest(spark, f"{model_dir}/forest")


def _forest_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    base = dataset_root(spark, data_dir)
    activity = _activity_input(spark, data_dir).checkpoint()
    split = random_split(activity, "msisdn").checkpoint()
    train = split.filter(F.col("split") == "train").drop("split")
    scaler, forest = fit_scaled_forest(spark, train, ACTIVITY_FEATURES, f"{base}/models/activity_forest")
    scored = iforest.score_forest(ou.scale(split, scaler, ACTIVITY_FEATURES, keep=["split"]), forest,
                                  ACTIVITY_FEATURES).select("msisdn", "split", "forest_score")
    scored = scored.checkpoint()
    cut = iforest.flag_threshold(scored.filter(F.col("split") == "train"), CONTAMINATION)
    return scored.withColumn("forest_flag", (F.col("forest_score") < F.lit(cut)).cast("int"))


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored output of the activity-feature forest run (built once per call-table version)."""
    return materialized(spark, data_dir, "activity_forest_run", ["call_records"],
                        lambda: _forest_v1(spark, data_dir), version=2)


def isolation_forest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on standardised activity features of the train split and flag every subscriber.

    Also writes: count and percent flagged per split, the overlap with vote labels, the ten lowest
    scores with their profile, and the scores as headed CSV.
    """
    base = f"{dataset_root(spark, data_dir)}/activity_forest_reports"
    scored = forest_scores(spark, data_dir)
    forest_split_report(spark, data_dir).write.mode("overwrite").parquet(f"{base}/flagged_per_split")
    label_overlap(spark, data_dir).write.mode("overwrite").parquet(f"{base}/label_overlap")
    top_anomalies(spark, data_dir, 10).write.mode("overwrite").parquet(f"{base}/top10")
    write_csv(scored, f"{base}/scores_csv")
    return scored.select("msisdn", "split", "forest_score", "forest_flag")


def forest_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of subscribers that the activity forest flags, for the training and the test split."""
    counts = forest_scores(spark, data_dir).groupBy("split").agg(
        F.sum("forest_flag").alias("flagged"), F.count(F.lit(1)).alias("total"))
    both = spark.createDataFrame([("train",), ("test",)], "split string").join(counts, "split", "left").fillna(0)
    return both.select("split", "flagged", "total", (scaled_half_away(100 * F.col("flagged"), "total", 1) / 10).alias("pct"))


def _consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    base = dataset_root(spark, data_dir)
    rows = _outlier_input(spark, data_dir).checkpoint()
    counts = {"z_count": ou.zscore_count(rows, OUTLIER_FEATURES), "iqr_count": ou.iqr_count(rows, OUTLIER_FEATURES)}
    scaler, forest = fit_scaled_forest(spark, rows, OUTLIER_FEATURES, f"{base}/models/outlier_forest")
    scaled = ou.scale(rows.withColumns(counts), scaler, OUTLIER_FEATURES, keep=list(counts))
    scored = iforest.score_forest(scaled, forest, OUTLIER_FEATURES).select(
        "msisdn", *counts, "forest_score").checkpoint()
    cut = iforest.flag_threshold(scored, CONTAMINATION)
    flagged = scored.withColumns({
        "z_flag": (F.col("z_count") >= MIN_FEATURES).cast("int"), "iqr_flag": (F.col("iqr_count") >= MIN_FEATURES).cast("int"),
        "forest_flag": (F.col("forest_score") < F.lit(cut)).cast("int")})
    out = ou.consensus(flagged, ["z_flag", "iqr_flag", "forest_flag"])
    return out.select("msisdn", "z_count", "z_flag", "iqr_count", "iqr_flag", "forest_score", "forest_flag",
                      "vote", "suspect")


def consensus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored output of the consensus run (built once per call-table version)."""
    return materialized(spark, data_dir, "outlier_consensus_run", ["call_records"],
                        lambda: _consensus(spark, data_dir))


def outlier_consensus_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score, IQR and forest flags per subscriber with their vote; writes summaries and headed CSV."""
    base = f"{dataset_root(spark, data_dir)}/outlier_consensus_reports"
    out = consensus_scores(spark, data_dir)
    detector_summary(spark, data_dir).write.mode("overwrite").parquet(f"{base}/detector_summary")
    vote_histogram(spark, data_dir).write.mode("overwrite").parquet(f"{base}/vote_histogram")
    write_csv(out, f"{base}/scores_csv")
    return out


def detector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count and percent per outlier method and for the consensus."""
    return ou.detector_summary(consensus_scores(spark, data_dir), [
        ("zscore", "z_flag"), ("iqr", "iqr_flag"), ("forest", "forest_flag"), ("consensus", "suspect")])


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per vote total."""
    return ou.vote_histogram(consensus_scores(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k lowest forest scores with their activity profile."""
    from pyspark.sql import Window
    scored = forest_scores(spark, data_dir)
    profile = activity_table(spark, data_dir).select(
        F.col("msisdn").alias("_m"), "calls", "short_pct", "devices", "cells", "calls_per_day")
    order = [F.col("forest_score").asc(), F.col("msisdn").asc_nulls_first()]
    top = scored.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(profile, F.col("msisdn").eqNullSafe(F.col("_m")), "left").select(
        "rank", "msisdn", "forest_score", "calls", "short_pct", "devices", "cells", "calls_per_day").orderBy("rank")


def label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote-labelled, forest-flagged and both, over all subscribers."""
    labels = vote_label(activity_table(spark, data_dir)).select(F.col("msisdn").alias("_m"), "label")
    joined = forest_scores(spark, data_dir).join(labels, F.col("msisdn").eqNullSafe(F.col("_m")), "left")
    return ou.label_overlap(joined.fillna({"label": 0}), "forest_flag", "label")
