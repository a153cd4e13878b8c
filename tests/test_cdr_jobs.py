"""Call-table jobs against the DuckDB statement of the same results."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from simguard.operators import features
from simguard.plans import cdr_jobs, common
from tests.conftest import assert_same_rows, oracle_rows, rows_of

CASES = [
    (cdr_jobs.volume_profile, cdr_jobs.VOLUME_PROFILE_SQL, False),
    (cdr_jobs.subscriber_feature_build, cdr_jobs.SUBSCRIBER_FEATURES_SQL, False),
    (cdr_jobs.activity_features, cdr_jobs.ACTIVITY_FEATURES_SQL, False),
    (cdr_jobs.outlier_features, cdr_jobs.OUTLIER_FEATURES_SQL, False),
    (cdr_jobs.single_cell_list_build, cdr_jobs.SINGLE_CELL_SQL, False),
    (cdr_jobs.single_cell_by_cell, cdr_jobs.SINGLE_CELL_BY_CELL_SQL, False),
    (cdr_jobs.active_subscribers_by_period, cdr_jobs.ACTIVE_SUBSCRIBERS_BY_PERIOD_SQL, False),
    (cdr_jobs.cdr_summary, cdr_jobs.CDR_SUMMARY_SQL, False),
    (cdr_jobs.cdr_row_count, cdr_jobs.CDR_ROW_COUNT_SQL, False),
    (cdr_jobs.traffic_by_day, cdr_jobs.TRAFFIC_BY_DAY_SQL, True),
    (cdr_jobs.traffic_by_hour, cdr_jobs.TRAFFIC_BY_HOUR_SQL, True),
    (cdr_jobs.traffic_by_type, cdr_jobs.TRAFFIC_BY_TYPE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, data_dir)), oracle_rows(data_dir, sql), ordered)


def test_preview_returns_rows_of_the_call_table(spark, odd_dir):
    got = Counter(rows_of(cdr_jobs.cdr_preview(spark, odd_dir, n=30)))
    table = Counter(oracle_rows(odd_dir, "SELECT * FROM call_records"))
    assert sum(got.values()) == min(30, sum(table.values()))
    assert not got - table


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_daily_subscribers_are_exact_when_few_and_close_when_many(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = oracle_rows(data_dir, """
        SELECT timestamp::DATE AS day, count(DISTINCT msisdn) FROM call_records
        WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL GROUP BY day ORDER BY day""")
    got = rows_of(cdr_jobs.approx_daily_subscribers(spark, data_dir))
    assert [day for day, _ in got] == [day for day, _ in exact]
    assert all(n == m for (_, n), (_, m) in zip(got, exact) if m < 100)
    assert sum(abs(n - m) <= 0.05 * m for (_, n), (_, m) in zip(got, exact)) >= 0.95 * len(exact)


def test_distinct_counts_hold_few_rows_in_a_task(spark, monkeypatch):
    """One scan task with all rows of one subscriber is spread over many."""
    monkeypatch.setattr(features, "ROWS_PER_TASK", 100)
    calls = spark.range(0, 3000, 1, 1).selectExpr(
        "'+999' AS msisdn", "id", "timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(CAST(id % 30 AS INT)) AS timestamp")
    spread = features.spread_rows(calls)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 600
    assert spread.select("id").distinct().count() == 3000


def test_distinct_values_are_exchanged_in_more_partitions_for_more_calls(spark, monkeypatch, tmp_path):
    """The feature build doesn't keep to the session's number of partitions, which it leaves as it was."""
    monkeypatch.setattr(features, "ROWS_PER_TASK", 100)
    spark.range(3000).selectExpr(
        "CAST(id % 50 AS STRING) AS msisdn", "CAST(id AS STRING) AS called_number", "'mSOriginating' AS call_type",
        "timestamp_ntz'2026-03-01 00:00:00' AS timestamp").write.parquet(f"{tmp_path}/call_records.parquet")
    plans, write = [], common.write_clustered

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(common, "write_clustered", noted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    path = common.build_feature_table(spark, str(tmp_path))
    exchanged = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), ENSURE_REQUIREMENTS", plans[0])]
    assert len(exchanged) == 2 and min(exchanged) == 30
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.read.parquet(f"{path}/by_msisdn").agg(F.count("*"), F.sum("callees")).first() == (50, 3000)
