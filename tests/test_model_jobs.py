"""Jobs over several fitted models, by their laws; small ensembles keep the fits short."""

import dataclasses
import math
from threading import Barrier

import pytest

from simguard.plans import blacklist_jobs, model_jobs, outlier_jobs


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    for name in ("V2", "V3", "UPDATE"):
        monkeypatch.setattr(model_jobs, name, dataclasses.replace(getattr(model_jobs, name), trees=3))


def _check_counts(row):
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["test_size"]
    assert row["fn"] + row["tp"] == row["test_pos"]


def test_evaluation_sets_both_runs_side_by_side(spark, sf_mid):
    rows = {r["run"]: r for r in model_jobs.v2_evaluation_report(spark, sf_mid).collect()}
    assert set(rows) == {"v2", "v3"}
    assert rows["v2"]["test_size"] == rows["v3"]["test_size"] and rows["v2"]["train_size"] == rows["v3"]["train_size"]
    for row in rows.values():
        _check_counts(row)
        assert row["fp"] + row["tp"] == row["detections"]


def test_the_better_model_stays_in_service(spark, sf_mid):
    rows = {r["model"]: r for r in model_jobs.model_update_run(spark, sf_mid).collect()}
    served, candidate = rows["served"], rows["candidate"]
    for row in rows.values():
        _check_counts(row)
    total = blacklist_jobs.rule_flags(spark, sf_mid).count()
    assert served["test_size"] == candidate["test_size"] == math.ceil(0.3 * total)
    assert served["test_pos"] == candidate["test_pos"]
    assert candidate["deployed"] == (candidate["f1"] > served["f1"]) and served["deployed"] != candidate["deployed"]
    deployed = model_jobs.read_marker(spark, model_jobs._served_pointer(spark, sf_mid))["model"]
    assert ("/update/" in deployed) == candidate["deployed"]


def test_forest_report_counts_every_subscriber_once(spark, sf_mid):
    rows = {r["split"]: r for r in outlier_jobs.forest_split_report(spark, sf_mid).collect()}
    total = blacklist_jobs.rule_flags(spark, sf_mid).count()
    assert rows["test"]["total"] == math.ceil(0.3 * total) and rows["train"]["total"] == total - rows["test"]["total"]
    assert all(abs(r["pct"] - 100 * r["flagged"] / r["total"]) <= 0.05 + 1e-9 for r in rows.values())


def test_evaluation_report_trains_both_models_at_once(monkeypatch):
    class BothStarted(Exception):
        pass

    together = Barrier(2, timeout=5)

    def train(spark, data_dir, preset):
        together.wait()
        raise BothStarted

    monkeypatch.setattr(model_jobs, "checkpoint_dir", lambda spark: None)
    monkeypatch.setattr(model_jobs, "feature_table", lambda spark, data_dir: None)
    monkeypatch.setattr(model_jobs, "trained_run", train)
    with pytest.raises(BothStarted):
        model_jobs.v2_evaluation_report(None, "")
