"""Split, weighting and evaluation jobs over the feature table.

Evaluation jobs score subscribers with a transparent stand-in so that every
evaluation operator has an exact expected result without a model: the label is
broad-blacklist membership, ``score = floor(coalesce(out_diversity, 0)) / 100`` and
``prediction = score > 0.5``. The model jobs feed the same operators with real
probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.operators import evaluation as ev
from simguard.operators import reports as rp
from simguard.operators import splits as sp
from simguard.operators.rules import holds, rule_combined
from simguard.plans.cdr_jobs import SUBSCRIBER_FEATURES_SQL
from simguard.plans.common import feature_table, stored_ranking
from simguard.schemas import SUBSCRIBER_FEATURES
from simguard.session import new_run_path
from simguard.sources.tables import read_json_record, write_indented_json, write_json_record

_FEATS = ", ".join(SUBSCRIBER_FEATURES)
_COMBINED = "coalesce(out_calls >= 15 AND (out_diversity >= 85 OR devices >= 3 OR locations <= 3), false)"

STAND_IN_SQL = f"""
SELECT msisdn, {_FEATS}, CAST({_COMBINED} AS INTEGER) AS label,
       floor(coalesce(out_diversity, 0)) / 100 AS score,
       CAST(floor(coalesce(out_diversity, 0)) / 100 > 0.5 AS INTEGER) AS prediction
FROM ({SUBSCRIBER_FEATURES_SQL}) f
"""

_HASH = "substr(md5('42:' || coalesce(msisdn, '<null>')), 1, 15)"

RANDOM_SPLIT_SQL = f"""
WITH f AS ({SUBSCRIBER_FEATURES_SQL}),
     r AS (SELECT msisdn, row_number() OVER (ORDER BY {_HASH}, msisdn NULLS FIRST) AS pos FROM f)
SELECT msisdn, CASE WHEN pos <= (SELECT (3 * count(*) + 9) // 10 FROM f) THEN 'test' ELSE 'train' END AS split
FROM r
"""

STRATIFIED_SPLIT_SQL = f"""
WITH s AS ({STAND_IN_SQL}),
     c AS (SELECT label, count(*) AS n FROM s GROUP BY label),
     b AS (SELECT label, n, (3 * n) // 10 AS base, (3 * n) % 10 AS rem FROM c),
     e AS (SELECT (SELECT (3 * sum(n) + 9) // 10 FROM c) - (SELECT sum(base) FROM b) AS extra),
     q AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, n DESC, label)
                                        <= (SELECT extra FROM e) THEN 1 ELSE 0 END AS quota FROM b),
     r AS (SELECT msisdn, label, row_number() OVER (PARTITION BY label ORDER BY {_HASH}, msisdn NULLS FIRST) AS pos
           FROM s)
SELECT r.msisdn, CAST(r.label AS INTEGER) AS label,
       CASE WHEN r.pos <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.label = q.label
"""

CLASS_BALANCE_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
     g AS (SELECT split, label, count(*) AS n FROM s GROUP BY split, label
           UNION ALL SELECT 'all', label, count(*) FROM s GROUP BY label),
     t AS (SELECT split, sum(n) AS tot FROM g GROUP BY split)
SELECT g.split, g.label, g.n AS rows, ((200 * 100 * g.n + t.tot) // (2 * t.tot)) / 100.0 AS pct
FROM g JOIN t ON g.split = t.split
"""

CLASS_WEIGHTS_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
     c AS (SELECT count(*) FILTER (WHERE label = 0) AS neg, count(*) FILTER (WHERE label = 1) AS pos
           FROM s WHERE split = 'train')
SELECT 0 AS label, neg AS rows, 1.0 AS weight FROM c
UNION ALL SELECT 1, pos, neg / greatest(pos, 1) FROM c
"""

TRAIN_BLACKLIST_SQL = f"""
SELECT f.msisdn, {", ".join("f." + c for c in SUBSCRIBER_FEATURES)}
FROM ({STAND_IN_SQL}) f JOIN ({STRATIFIED_SPLIT_SQL}) s ON f.msisdn IS NOT DISTINCT FROM s.msisdn
WHERE s.split = 'train' AND s.label = 1
"""

PREDICTED_BLACKLIST_SQL = f"""
SELECT f.msisdn, {", ".join("f." + c for c in SUBSCRIBER_FEATURES)}, f.score
FROM ({STAND_IN_SQL}) f JOIN ({STRATIFIED_SPLIT_SQL}) s ON f.msisdn IS NOT DISTINCT FROM s.msisdn
WHERE s.split = 'test' AND f.score > 0.5
"""

CONFUSION_MATRIX_SQL = f"""
SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM ({STAND_IN_SQL}) s
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH m AS ({CONFUSION_MATRIX_SQL}),
     k AS (SELECT *,
       CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
       tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n FROM m),
     f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                     CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT 'class_0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT 'class_1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro_avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted_avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""

_SCORE_TABLE = f"""
WITH s AS ({STAND_IN_SQL}),
     d AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg FROM s WHERE score IS NOT NULL GROUP BY score),
     c AS (SELECT *, sum(pos) OVER (ORDER BY threshold DESC) AS cum_pos,
                  sum(neg) OVER (ORDER BY threshold DESC) AS cum_neg,
                  row_number() OVER (ORDER BY threshold DESC) AS rn FROM d),
     t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
                  count(DISTINCT score) AS D FROM s WHERE score IS NOT NULL)
"""

ROC_CURVE_SQL = _SCORE_TABLE + """
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(rn AS INTEGER), threshold, CASE WHEN N > 0 THEN cum_neg / N END, CASE WHEN P > 0 THEN cum_pos / P END
FROM c, t
ORDER BY point
"""

PR_CURVE_SQL = _SCORE_TABLE + """
SELECT CAST(D - rn AS INTEGER) AS point, threshold, cum_pos / (cum_pos + cum_neg) AS precision,
       CASE WHEN P > 0 THEN cum_pos / P END AS recall
FROM c, t
UNION ALL SELECT CAST(D AS INTEGER), NULL, 1.0, 0.0 FROM t
ORDER BY point
"""

ROC_AUC_SQL = _SCORE_TABLE + """
SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(neg * (cum_pos - pos + 0.5 * pos)) FROM c) / (P * N) END AS auc
FROM t
"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({STAND_IN_SQL}),
     r AS (SELECT label, CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
                         CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
           FROM s WHERE score IS NOT NULL GROUP BY label),
     w AS (SELECT label, lo, (hi - lo) / 50 AS w FROM r),
     g AS (SELECT w.label, w.lo, w.w, x.bin FROM w, range(1, 51) x(bin)),
     b AS (SELECT s.label, max(g.bin) AS bin FROM s JOIN g ON s.label = g.label AND s.score >= g.lo + (g.bin - 1) * g.w
           WHERE s.score IS NOT NULL GROUP BY s.label, s.msisdn)
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo,
       g.lo + g.bin * g.w AS bin_hi, (SELECT count(*) FROM b WHERE b.label = g.label AND b.bin = g.bin) AS rows
FROM g ORDER BY label, bin
"""

SCORE_BAND_ROWS_SQL = f"""
SELECT msisdn, CASE WHEN score >= 0.90 THEN 'high' ELSE 'medium' END AS score_band
FROM ({PREDICTED_BLACKLIST_SQL}) p
"""


_PAGE_COLS = ("msisdn, out_calls, in_calls, coalesce(out_diversity, 0.0) AS out_diversity, "
              "coalesce(in_diversity, 0.0) AS in_diversity, out_secs, in_secs, locations, active_hours, devices, "
              "callees, callers, active_days")

TRAIN_SUSPECT_PAGE_SQL = f"""
WITH b AS ({TRAIN_BLACKLIST_SQL}),
     r AS (SELECT row_number() OVER (ORDER BY out_calls DESC, msisdn) AS rank, * FROM b)
SELECT rank, {_PAGE_COLS}, (SELECT count(*) FROM b) AS total,
       CAST(ceil((SELECT count(*) FROM b) / 20.0) AS BIGINT) AS pages
FROM r WHERE rank BETWEEN 1 AND 20 ORDER BY rank
"""

TEST_SUSPECT_PAGE_SQL = f"""
WITH b AS ({PREDICTED_BLACKLIST_SQL}),
     r AS (SELECT row_number() OVER (ORDER BY score DESC, msisdn) AS rank, * FROM b)
SELECT rank, {_PAGE_COLS}, coalesce(score, 0.0) AS score, (SELECT count(*) FROM b) AS total,
       CAST(ceil((SELECT count(*) FROM b) / 20.0) AS BIGINT) AS pages
FROM r WHERE rank BETWEEN 1 AND 20 ORDER BY rank
"""

METRICS_RECORD_SQL = f"""
WITH s AS ({STAND_IN_SQL}),
     p AS ({STRATIFIED_SPLIT_SQL}),
     j AS (SELECT s.label, s.prediction, s.score, p.split FROM s JOIN p ON s.msisdn IS NOT DISTINCT FROM p.msisdn),
     t AS (SELECT * FROM j WHERE split = 'test'),
     m AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
                  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM t),
     d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM t WHERE score IS NOT NULL GROUP BY score),
     c AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cum_pos FROM d),
     a AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                       THEN sum(neg * (cum_pos - pos + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS auc FROM c),
     k AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
                     CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc FROM m)
SELECT (SELECT count(*) FROM j WHERE split = 'train') AS train_size,
       (SELECT count(*) FROM j WHERE split = 'train' AND label = 1) AS train_pos,
       tn + fp + fn + tp AS test_size, fn + tp AS test_pos, fp + tp AS detections,
       pr AS precision, rc AS recall, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1,
       (SELECT auc FROM a) AS auc, {{'tn': tn, 'fp': fp, 'fn': fn, 'tp': tp}} AS confusion
FROM k
"""


def stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the stand-in label, score and prediction."""
    score = F.floor(F.coalesce(F.col("out_diversity"), F.lit(0.0))) / 100
    return feature_table(spark, data_dir).select(
        "*", holds(rule_combined()).cast("int").alias("label"), score.alias("score"),
        (score > 0.5).cast("int").alias("prediction"))


def random_split(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded exact 70/30 split of subscribers."""
    return sp.random_split(feature_table(spark, data_dir).select("msisdn"), "msisdn", test, seed)


def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded exact 70/30 split keeping each broad-rule class's share."""
    labelled = feature_table(spark, data_dir).select("msisdn", holds(rule_combined()).cast("int").alias("label"))
    return sp.stratified_split(labelled, "label", "msisdn", test, seed)


def _split_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = stand_in_scored(spark, data_dir)
    return sp.stratified_split(scored, "label", "msisdn")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent per label class, per split."""
    return sp.class_balance(stratified_split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight of each class over the train split."""
    return sp.class_weights(stratified_split(spark, data_dir).filter(F.col("split") == "train"))


def train_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training subscribers labelled fraud, with their 16 features."""
    rows = _split_scored(spark, data_dir)
    return rows.filter((F.col("split") == "train") & (F.col("label") == 1)).select("msisdn", *SUBSCRIBER_FEATURES)


def predicted_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test subscribers predicted as fraud by the stand-in score, with features and score."""
    rows = _split_scored(spark, data_dir)
    return rows.filter((F.col("split") == "test") & (F.col("prediction") == 1)).select(
        "msisdn", *SUBSCRIBER_FEATURES, "score")


def score_band_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity band of each predicted suspect's score."""
    return rp.score_bands(predicted_blacklist(spark, data_dir))


def _page_source(spark: SparkSession, data_dir: str, name: str, build, order: str, page_no: int, search: str) -> DataFrame:
    """The list to page: its stored ranking for pages beyond the first, unless a search changes the ranks."""
    if page_no <= 1 or search:
        return build(spark, data_dir)
    return stored_ranking(spark, data_dir, name, lambda: build(spark, data_dir), rp.by_falling(order))


def train_suspect_page(spark: SparkSession, data_dir: str, page_no: int = 1, per_page: int = 20,
                       search: str = "") -> DataFrame:
    """One page of the training blacklist by outgoing calls."""
    rows = _page_source(spark, data_dir, "train", train_blacklist, rp.TRAIN_ORDER, page_no, search)
    return rp.page_train_suspects(rows, page_no, per_page, search)


def test_suspect_page(spark: SparkSession, data_dir: str, page_no: int = 1, per_page: int = 20,
                      search: str = "") -> DataFrame:
    """One page of the predicted test blacklist by score."""
    rows = _page_source(spark, data_dir, "test", predicted_blacklist, rp.TEST_ORDER, page_no, search)
    return rp.page_test_suspects(rows, page_no, per_page, search)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the stand-in scores."""
    return ev.confusion_matrix(stand_in_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the stand-in scores."""
    return ev.classification_report(stand_in_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the stand-in scores."""
    return ev.roc_curve(stand_in_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the stand-in scores."""
    return ev.roc_auc(stand_in_scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned AUC of the stand-in scores."""
    return ev.approx_roc_auc(stand_in_scored(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of the stand-in scores."""
    return ev.pr_curve(stand_in_scored(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class score histogram of the stand-in scores."""
    return ev.score_histogram(stand_in_scored(spark, data_dir))


def metrics_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics record of a stratified split scored with the stand-in, also written as one JSON object."""
    rows = _split_scored(spark, data_dir).cache()
    record = ev.metrics_record(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test"))
    path = new_run_path(spark, data_dir, "metrics")
    write_json_record(record, path)
    rows.unpersist()
    return read_json_record(spark, path, ev.METRICS_SCHEMA)


def metrics_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics record as JSON, compact and indented, and read it back with its declared schema."""
    record = metrics_record(spark, data_dir)
    path = new_run_path(spark, data_dir, "metrics_indented")
    write_indented_json(record, path)
    return read_json_record(spark, path, ev.METRICS_SCHEMA)
