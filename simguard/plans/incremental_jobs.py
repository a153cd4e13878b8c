"""Day-by-day refresh of the feature table from new partitions of the call table.

The call table is partitioned by ``call_date`` (see :func:`simguard.plans.cdr_jobs.cdr_load`),
so each date is read by partition pruning. Each date not yet merged is added to the
mergeable feature state (:mod:`simguard.operators.incremental`). The feature table is
stored in the same hash buckets of the key. Those that the date touches are written anew
from the state, all others stay as they are. A small file names the folder of each bucket
and the merged dates; it is replaced after each date, so readers see whole tables, a rerun
skips merged dates, and a date applied again changes nothing. Folders that no bucket
refers to any more are removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.operators import incremental as inc
from simguard.plans.cdr_jobs import cdr_load
from simguard.schemas import SUBSCRIBER_FEATURES, SUBSCRIBER_FEATURES_SCHEMA
from simguard.session import dataset_root
from simguard.sources.tables import made_here, read_marker, remove_made_here, write_marker

NULL_DATE = "null"


def _date_tag(d) -> str:
    return NULL_DATE if d is None else d.isoformat()


def merge_date(spark: SparkSession, calls: DataFrame, state_dir: str, tag: str) -> None:
    """Merge one date of the call table into the state and upsert its subscribers' features."""
    day = F.col("call_date").isNull() if tag == NULL_DATE else F.col("call_date") == F.lit(tag).cast("date")
    touched = inc.apply_batch(spark, state_dir, calls.filter(day), tag, one_day=True)
    marker = read_marker(spark, f"{state_dir}/table.json") or {"folders": {}, "merged": []}
    path = made_here(f"{state_dir}/table/v-{uuid.uuid4().hex[:12]}")
    fresh = inc.features_from_state(spark, state_dir, touched)
    fresh.select("msisdn", *SUBSCRIBER_FEATURES, "bucket").hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    folders = marker["folders"] | {str(b): f"{path}/bucket={b}" for b in touched}
    write_marker(spark, f"{state_dir}/table.json", {"folders": folders, "merged": sorted({*marker["merged"], tag})})
    used = {f.rpartition("/")[0] for f in folders.values()}
    remove_made_here(spark, *({f.rpartition("/")[0] for f in marker["folders"].values()} - used))


def refresh_features(spark: SparkSession, calls: DataFrame, state_dir: str) -> DataFrame:
    """Merge every date of ``calls`` (a call table with ``call_date``) not merged yet; returns the feature table.

    Only the list of dates reaches the driver.
    """
    dates = [_date_tag(r[0]) for r in calls.select("call_date").distinct().collect()]
    done = set((read_marker(spark, f"{state_dir}/table.json") or {}).get("merged", []))
    for tag in sorted(t for t in dates if t not in done):
        merge_date(spark, calls, state_dir, tag)
    marker = read_marker(spark, f"{state_dir}/table.json")
    if not marker or not marker["folders"]:
        return spark.createDataFrame([], SUBSCRIBER_FEATURES_SCHEMA)
    return spark.read.schema(SUBSCRIBER_FEATURES_SCHEMA).parquet(*marker["folders"].values())


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new call records into the date-partitioned table, then refresh the features date by date."""
    calls = cdr_load(spark, data_dir)
    return refresh_features(spark, calls, f"{dataset_root(spark, data_dir)}/incremental_features")
