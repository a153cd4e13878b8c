"""Streaming and day-by-day jobs: equal to the batch results, and restarts neither lose nor repeat rows."""

import contextlib
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from simguard.plans import blacklist_jobs, cdr_jobs
from simguard.operators import incremental
from simguard.operators.features import subscriber_features
from simguard.operators.incremental import apply_batch, features_from_state
from simguard.plans.incremental_jobs import merge_date, refresh_features
from simguard.sources.tables import read_marker
from simguard.streaming import stream_jobs as sj
from tests.conftest import assert_same_rows, rows_of


def _split_calls(src_dir: str, dst_dir: str, parts: int, first: int) -> None:
    """Copy the call table into ``dst_dir`` as a folder of ``first`` of ``parts`` files (files arrive later)."""
    table = pq.read_table(os.path.join(src_dir, "call_records.parquet"))
    folder = os.path.join(dst_dir, "call_records.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def arriving(tmp_path, sf_small):
    data = tmp_path / "data"
    _split_calls(sf_small, str(data), 3, 2)
    return str(data), sf_small


def test_ingest_resumes_without_loss_or_repeats(spark, arriving):
    data_dir, full_dir = arriving
    first = sj.cdr_stream_ingest(spark, data_dir).count()
    assert sj.cdr_stream_ingest(spark, data_dir).count() == first
    _split_calls(full_dir, data_dir, 3, 3)
    final = sj.cdr_stream_ingest(spark, data_dir)
    assert_same_rows(rows_of(final), rows_of(cdr_jobs.cdr_load(spark, full_dir)))


def test_volume_alerts_once_per_subscriber_across_restarts(spark, arriving):
    data_dir, full_dir = arriving
    sj.streaming_volume_alerts(spark, data_dir)
    _split_calls(full_dir, data_dir, 3, 3)
    counts = sj.streaming_volume_alerts(spark, data_dir)
    sj.streaming_volume_alerts(spark, data_dir)
    expected = cdr_jobs.volume_profile(spark, full_dir).filter("calls > 50 AND msisdn IS NOT NULL").select(
        "msisdn", "calls")
    assert_same_rows(rows_of(counts), rows_of(expected))
    alerts = sj.streaming_alert_events(spark, data_dir)
    assert alerts.count() == alerts.select("msisdn").distinct().count() == counts.count()


def test_streamed_features_equal_batch_features(spark, arriving):
    data_dir, full_dir = arriving
    sj.streaming_subscriber_features(spark, data_dir)
    _split_calls(full_dir, data_dir, 3, 3)
    streamed = sj.streaming_subscriber_features(spark, data_dir)
    assert_same_rows(rows_of(streamed), rows_of(cdr_jobs.subscriber_feature_build(spark, full_dir)))


def test_rules_emit_once_and_end_at_the_batch_flags(spark, arriving):
    data_dir, full_dir = arriving
    first = {r[:2] for r in rows_of(sj.streaming_rule_flags(spark, data_dir))}
    _split_calls(full_dir, data_dir, 3, 3)
    emitted = rows_of(sj.streaming_rule_flags(spark, data_dir))
    assert len(emitted) == len({r[:2] for r in emitted}) and first <= {r[:2] for r in emitted}
    flags = blacklist_jobs.rule_flags(spark, full_dir).drop("suspect").collect()
    expected = {(r["msisdn"], rule) for r in flags for rule, hit in r.asDict().items() if hit is True}
    assert expected and {r[:2] for r in emitted if r[2]} == expected


def test_day_by_day_refresh_equals_rebuild_and_reapplying_is_a_no_op(spark, sf_small, tmp_path):
    calls = cdr_jobs.cdr_load(spark, sf_small)
    state = str(tmp_path / "state")
    first = rows_of(refresh_features(spark, calls, state))
    assert_same_rows(first, rows_of(cdr_jobs.subscriber_feature_build(spark, sf_small)))
    assert_same_rows(rows_of(refresh_features(spark, calls, state)), first)
    merge_date(spark, calls, state, "2026-03-05")
    merge_date(spark, calls, state, "null")
    assert_same_rows(rows_of(refresh_features(spark, calls, state)), first)


def test_batches_read_their_own_buckets_and_old_files_go(spark, sf_small, tmp_path):
    """Twenty batches of a few subscribers leave few runs; a batch reads and rewrites only the buckets it touches."""
    calls = cdr_jobs.load_cdr(spark, sf_small).cache()
    keys = [r[0] for r in calls.select("msisdn").distinct().orderBy("msisdn").limit(20).collect()]
    state = str(tmp_path / "state")
    for i, key in enumerate(keys):
        part = calls.filter(calls["msisdn"].eqNullSafe(key))
        touched = apply_batch(spark, state, part, f"b{i}")
        assert len(touched) == 1 and apply_batch(spark, state, part, f"b{i}") == touched
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        features_from_state(spark, state, touched).explain("formatted")
    assert re.search(rf"PartitionFilters: \[.*bucket#\d+ = {touched[0]}\)?\]", plan.getvalue())
    marker = read_marker(spark, f"{state}/state.json")
    assert [r["size"] for r in marker["runs"]] == [2, 1] and len(marker["batches"]) == 20
    assert all(len(os.listdir(f"{state}/{part}")) == 2 for part in ("totals", "triples"))
    built = cdr_jobs.subscriber_feature_build(spark, sf_small)
    want = built.filter(built["msisdn"].isNull() | built["msisdn"].isin([k for k in keys if k is not None]))
    assert_same_rows(rows_of(features_from_state(spark, state).drop("bucket")), rows_of(want))


def test_a_date_streams_past_the_stored_values_and_keeps_no_days(spark, tmp_path, monkeypatch):
    """Stored values are not sorted to find the new ones; days and hours, which dates never share, are not stored."""
    calls = spark.range(600).selectExpr(
        "IF(id % 7 = 0, NULL, CAST(id % 7 AS STRING)) AS msisdn",
        "IF(id % 50 = 0, NULL, timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(0, CAST(id % 71 AS INT))) AS timestamp",
        "element_at(array('mSOriginating', 'mSTerminating', 'other'), CAST(id % 3 + 1 AS INT)) AS call_type",
        "id % 90 AS duration_seconds", "'1' AS lac", "IF(id % 11 = 0, NULL, CAST(id % 11 AS STRING)) AS cell_id",
        "CAST(id % 4 AS STRING) AS imei", "CAST(id % 40 AS STRING) AS called_number",
        "CAST(id % 30 AS STRING) AS calling_number", "to_date(timestamp) AS call_date")
    plans, write = [], incremental._write

    def noted(rows, path):
        plans.append((path, rows._jdf.queryExecution().executedPlan().toString()))
        write(rows, path)

    monkeypatch.setattr(incremental, "_write", noted)
    state = str(tmp_path / "state")
    refreshed = refresh_features(spark, calls, state)
    assert_same_rows(rows_of(refreshed), rows_of(subscriber_features(calls)))
    joins = [plan for path, plan in plans if "/triples/" in path and "Join" in plan]
    assert len(joins) == 4 and all("BuildLeft" in plan and "SortMergeJoin" not in plan for plan in joins)
    kinds = {r[0] for r in spark.read.parquet(*[str(p) for p in (tmp_path / "state/triples").iterdir()]).select("kind").distinct().collect()}
    assert kinds == {"loc", "out_loc", "in_loc", "imei", "callee", "caller"}


def test_small_files_share_a_micro_batch(spark, arriving):
    data_dir, _ = arriving
    sj.streaming_subscriber_features(spark, data_dir)
    sj.streaming_rule_flags(spark, data_dir)
    for name in ("subscriber_features", "rule_flags"):
        assert len(read_marker(spark, f"{sj._root(spark, data_dir, name)}/state/state.json")["batches"]) == 1
    sj.cdr_stream_ingest(spark, data_dir)
    commits = os.listdir(f"{sj._root(spark, data_dir, 'cdr_ingest')}/checkpoint/commits")
    assert [c for c in commits if c.isdigit()] == ["0"]
