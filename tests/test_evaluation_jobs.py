"""Split and evaluation jobs against DuckDB, plus hand-computed cases."""

import pytest

from simguard.operators import evaluation as ev
from simguard.operators import splits as sp
from simguard.plans import evaluation_jobs as ej
from tests.conftest import assert_same_rows, oracle_rows, rows_of

CASES = [
    (ej.random_split, ej.RANDOM_SPLIT_SQL, False),
    (ej.stratified_split, ej.STRATIFIED_SPLIT_SQL, False),
    (ej.class_balance, ej.CLASS_BALANCE_SQL, False),
    (ej.class_weights, ej.CLASS_WEIGHTS_SQL, False),
    (ej.train_blacklist, ej.TRAIN_BLACKLIST_SQL, False),
    (ej.predicted_blacklist, ej.PREDICTED_BLACKLIST_SQL, False),
    (ej.score_band_rows, ej.SCORE_BAND_ROWS_SQL, False),
    (ej.confusion_matrix, ej.CONFUSION_MATRIX_SQL, False),
    (ej.classification_report, ej.CLASSIFICATION_REPORT_SQL, False),
    (ej.roc_curve, ej.ROC_CURVE_SQL, True),
    (ej.pr_curve, ej.PR_CURVE_SQL, True),
    (ej.roc_auc, ej.ROC_AUC_SQL, False),
    (ej.score_histogram, ej.SCORE_HISTOGRAM_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_oracle(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, data_dir)), oracle_rows(data_dir, sql), ordered)


def test_quota_arithmetic():
    assert sp.test_quota(10, 0.3) == 3
    assert sp.class_quotas({0: 4282822 - 152, 1: 152}, 0.3) == {0: 1284801, 1: 46}


def test_stratified_split_keeps_the_share_of_unlabelled_rows(spark):
    rows = [(f"m{i}", (None, "a", "b")[i % 3]) for i in range(90)]
    split = sp.stratified_split(spark.createDataFrame(rows, "msisdn string, label string").repartition(4))
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts == {(c, s): n for c in (None, "a", "b") for s, n in (("test", 9), ("train", 21))}


def test_auc_and_confusion_on_small_case(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.5), (1, 0.3), (0, 0.1)]
    df = spark.createDataFrame([(lab, s, int(s > 0.5)) for lab, s in rows], "label int, score double, prediction int")
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(6.5 / 9)
    assert ev.approx_roc_auc(df).first()["auc"] == pytest.approx(6.5 / 9, abs=1e-3)
    assert tuple(ev.confusion_matrix(df).first()) == (2, 1, 1, 2)


def test_report_matches_published_counts(spark):
    cm = spark.createDataFrame([(1284787, 14, 2, 44)], "tn long, fp long, fn long, tp long")
    row = {r["row"]: r for r in ev.report_from_counts(cm).collect()}["class_1"]
    assert round(row["precision"], 6) == 0.758621
    assert round(row["recall"], 6) == 0.956522
    assert round(row["f1"], 6) == 0.846154


def test_metrics_record_round_trip(spark, sf_mid):
    stored = ej.metrics_record_store(spark, sf_mid).collect()
    direct = ej.metrics_record(spark, sf_mid).collect()
    assert stored == direct
    r = stored[0]
    assert r["detections"] == r["confusion"]["fp"] + r["confusion"]["tp"]
    assert r["test_pos"] == r["confusion"]["fn"] + r["confusion"]["tp"]
