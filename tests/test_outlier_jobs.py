"""Outlier detectors against DuckDB, and the isolation forest by its laws on planted anomalies."""

import numpy as np
import pytest

from simguard.operators import isolation_forest as iforest
from simguard.operators import outliers as ou
from simguard.plans import outlier_jobs as oj
from simguard.plans.blacklist_jobs import VOTE_LABELS_SQL
from simguard.plans.cdr_jobs import ACTIVITY_FEATURES_SQL
from tests.conftest import assert_same_rows, oracle_rows, rows_of

CASES = [
    (oj.feature_standardize, oj.FEATURE_STANDARDIZE_SQL),
    (oj.zscore_outliers, oj.ZSCORE_OUTLIERS_SQL),
    (oj.iqr_outliers, oj.IQR_OUTLIERS_SQL),
    (oj.feature_correlations, oj.FEATURE_CORRELATIONS_SQL),
    (oj.feature_describe, oj.FEATURE_DESCRIBE_SQL),
    (oj.unusual_features, oj.UNUSUAL_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_oracle(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, data_dir)), oracle_rows(data_dir, sql))


def test_quartiles_interpolate_like_the_linear_method(spark):
    long = spark.createDataFrame([("f", float(v)) for v in (1, 2, 3, 10)], "feature string, value double")
    q = {r["p"]: r["lo_value"] + r["frac"] * (r["hi_value"] - r["lo_value"])
         for r in ou.exact_quantiles(long, [0.25, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.75: 4.75}


def _blobs(spark, n=400, planted=5):
    # Made-up feature rows: a dense cloud plus a few far-away points.
    rng = np.random.default_rng(7)
    rows = [(f"n{i:04d}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (n, 2)))]
    rows += [(f"a{i}", 12.0 + i, -12.0 - i) for i in range(planted)]
    return spark.createDataFrame(rows, "msisdn string, x double, y double")


def test_planted_anomalies_score_lowest_under_any_partitioning(spark):
    df = _blobs(spark)
    nodes = iforest.fit_forest(df, ["x", "y"], trees=50, max_samples=64, seed=3)
    forest = iforest.Forest(nodes.toPandas(), 64)
    scored = iforest.score_forest(df.repartition(5), forest, ["x", "y"])
    lowest = [r["msisdn"] for r in scored.orderBy("forest_score").limit(5).collect()]
    assert sorted(lowest) == [f"a{i}" for i in range(5)]
    again = {r["msisdn"]: r["forest_score"] for r in iforest.score_forest(df.coalesce(1), forest, ["x", "y"]).collect()}
    assert all(again[r["msisdn"]] == r["forest_score"] for r in scored.collect())


def test_forest_fit_is_repeatable_and_bounded(spark):
    df = _blobs(spark, n=200)
    a = iforest.fit_forest(df, ["x", "y"], trees=10, max_samples=32, seed=1).orderBy("tree", "node").collect()
    b = iforest.fit_forest(df.repartition(4), ["x", "y"], trees=10, max_samples=32, seed=1).orderBy(
        "tree", "node").collect()
    assert a == b
    sizes = {}
    for r in a:
        sizes.setdefault(r["tree"], 0)
        sizes[r["tree"]] += 1
    assert len(sizes) == 10 and max(sizes.values()) <= 2 * 32 - 1


def test_forest_store_round_trip(spark, tmp_path):
    df = _blobs(spark, n=100)
    nodes = iforest.fit_forest(df, ["x", "y"], trees=5, max_samples=16, seed=2)
    iforest.save_forest(nodes, str(tmp_path / "forest"), 16)
    loaded = iforest.read_forest(spark, str(tmp_path / "forest"))
    fresh = iforest.Forest(nodes.toPandas(), 16)
    x = np.array([[0.0, 0.0], [20.0, -20.0]])
    assert np.array_equal(loaded.score(x), fresh.score(x))


def test_consensus_needs_two_votes(spark):
    df = spark.createDataFrame([("a", 1, 1, 0), ("b", 1, 0, 0), ("c", 0, 0, 0)], "msisdn string, p int, q int, r int")
    out = {r["msisdn"]: (r["vote"], r["suspect"]) for r in ou.consensus(df, ["p", "q", "r"]).collect()}
    assert out == {"a": (2, 1), "b": (1, 0), "c": (0, 0)}


def test_class_sample_is_capped_and_repeatable(spark, sf_mid):
    everyone = rows_of(oj.class_sample(spark, sf_mid, caps={0: 10**9, 1: 10**9}))
    sizes = [sum(r[1] == k for r in everyone) for k in (0, 1)]
    sample = rows_of(oj.class_sample(spark, sf_mid, caps={0: 20, 1: 5}))
    assert [sum(r[1] == k for r in sample) for k in (0, 1)] == [min(20, sizes[0]), min(5, sizes[1])]
    assert len(set(sample)) == len(sample) and set(sample) <= set(everyone)
    assert sorted(sample) == sorted(rows_of(oj.class_sample(spark, sf_mid, caps={0: 20, 1: 5})))


def test_correlations_of_constant_features_and_single_rows_are_null(spark):
    rows = [("a", 1.0, 2.0, 5.0), ("b", 2.0, 4.0, 5.0), ("c", 3.0, 6.0, 5.0)]
    df = spark.createDataFrame(rows, "msisdn string, x double, y double, z double")
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in ou.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert all(got[p] == pytest.approx(1.0) for p in (("x", "y"), ("y", "x"), ("x", "x")))
    assert [v for p, v in got.items() if "z" in p] == [None] * 5
    for few in (df.limit(1), df.limit(0)):
        assert [r["corr"] for r in ou.correlation_matrix(few, ["x", "y"]).collect()] == [None] * 4


def test_forest_reports_follow_from_the_scores(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(oj, "FOREST_TREES", 20)
    scores = {r["msisdn"]: (r["forest_score"], r["forest_flag"]) for r in oj.forest_scores(spark, sf_mid).collect()}
    columns = "calls, short_pct, devices, cells, calls_per_day"
    profile = {r[0]: r[1:] for r in oracle_rows(sf_mid, f"SELECT msisdn, {columns} FROM ({ACTIVITY_FEATURES_SQL}) a")}
    lowest = sorted(scores, key=lambda m: (scores[m][0], m is not None, m))[:7]
    want = [(i + 1, m, round(scores[m][0], 9), *profile[m]) for i, m in enumerate(lowest)]
    assert rows_of(oj.top_anomalies(spark, sf_mid, 7)) == want
    labelled = {r[0] for r in oracle_rows(sf_mid, f"SELECT msisdn FROM ({VOTE_LABELS_SQL}) v WHERE label = 1")}
    flagged = {m for m, (_, flag) in scores.items() if flag}
    assert rows_of(oj.label_overlap(spark, sf_mid)) == [(len(labelled), len(flagged), len(labelled & flagged), len(scores))]


def test_consensus_run_joins_three_detectors(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(oj, "FOREST_TREES", 20)
    rows = oj.outlier_consensus_run(spark, sf_mid).collect()
    for name, sql in (("z", oj.ZSCORE_OUTLIERS_SQL), ("iqr", oj.IQR_OUTLIERS_SQL)):
        assert_same_rows([(r["msisdn"], r[f"{name}_count"], r[f"{name}_flag"]) for r in rows], oracle_rows(sf_mid, sql))
    assert all(r["vote"] == r["z_flag"] + r["iqr_flag"] + r["forest_flag"] and r["suspect"] == (r["vote"] >= 2) for r in rows)
    flagged = [r["forest_score"] for r in rows if r["forest_flag"]]
    assert 0 < len(flagged) <= 0.06 * len(rows) and max(flagged) < min(r["forest_score"] for r in rows if not r["forest_flag"])
