"""Physical plans: one pruned scan for the features, pushed-down filters, no single-task windows, no Python UDFs."""

import pytest
from pyspark.sql import functions as F

from simguard.functions.ordering import global_rank
from simguard.operators.features import profile_aggregates, subscriber_features
from simguard.plans import blacklist_jobs, report_jobs
from simguard.plans.common import feature_table, load_cdr
from simguard.plans.report_jobs import ranked_suspects


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_scans_once_with_pruned_columns(spark, sf_small):
    plan = plan_of(subscriber_features(load_cdr(spark, sf_small), extra=profile_aggregates()))
    assert plan.count("FileScan parquet") == 1
    for unused in ("imsi", "last_lac", "last_cell_id"):
        assert unused not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job,thresholds", [
    (blacklist_jobs.rule_bypass, ["GreaterThanOrEqual(out_diversity,100.0)", "EqualTo(in_secs,0)", "GreaterThanOrEqual(out_calls,30)"]),
    (blacklist_jobs.rule_device_rotation, ["GreaterThanOrEqual(devices,3)", "GreaterThanOrEqual(out_calls,3)"]),
    (blacklist_jobs.rule_stationary, ["LessThanOrEqual(locations,3)", "GreaterThanOrEqual(out_calls,15)"]),
    (blacklist_jobs.rule_burst, ["LessThanOrEqual(active_hours,3)", "GreaterThanOrEqual(out_calls,7)"]),
    (blacklist_jobs.rule_offnet, ["GreaterThanOrEqual(out_diversity,95.0)", "GreaterThanOrEqual(in_calls,15)"]),
    (report_jobs.msisdn_search, ["GreaterThanOrEqual(out_calls,15)", "GreaterThanOrEqual(devices,3)"]),
])
def test_rule_filters_reach_the_stored_table_scan(spark, sf_small, job, thresholds):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    pushed = [line for line in plan_of(job(spark, sf_small)).split("\n") if "PushedFilters" in line]
    assert pushed and all(t in pushed[0] for t in thresholds), pushed


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.split("\n")
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_global_ranks_bring_only_per_range_totals_together(spark, sf_small):
    # The only single-partition step is the prefix sum over one row per range, never the rows themselves.
    ranked = global_rank(feature_table(spark, sf_small), [F.col("out_calls").desc(), F.col("msisdn")])
    for df in (ranked, ranked_suspects(spark, sf_small)):
        inputs = _single_partition_inputs(plan_of(df))
        assert all("keys=[_part" in line for line in inputs), inputs
