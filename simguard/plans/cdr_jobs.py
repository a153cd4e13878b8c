"""Jobs over the call table: loading, summaries, traffic profiles and per-subscriber aggregates.

Each job takes the Spark session and the folder holding the input tables and
returns its result as a DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over the input tables; the tests run them on DuckDB as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.functions.columns import exact_ratio_2dp
from simguard.operators import features as fe
from simguard.plans.common import (
    WATCHED_CELL,
    activity_table,
    build_feature_table,
    feature_table,
    load_cdr,
    materialized,
    outlier_table,
    profile_table,
    volume_table,
)
from simguard.schemas import SUBSCRIBER_FEATURES, SUBSCRIBER_FEATURES_SCHEMA
from simguard.session import dataset_root, new_run_path
from simguard.sources.cdr_load import load_call_records
from simguard.sources.tables import read_csv, write_csv

# Exact 2-decimal rounding, half away from zero, for non-negative n / d (NULL when d = 0).
_R2 = "CASE WHEN ({d}) > 0 THEN ((200 * ({n}) + ({d})) // (2 * ({d}))) / 100.0 END"


def _r2(n: str, d: str) -> str:
    return _R2.format(n=n, d=d)


VOLUME_PROFILE_SQL = f"""
SELECT msisdn,
       count(*) AS calls,
       CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_secs,
       {_r2('sum(duration_seconds)', 'count(duration_seconds)')} AS avg_secs,
       {_r2('100 * count(*) FILTER (WHERE duration_seconds < 30)', 'count(*)')} AS short_pct,
       count(DISTINCT called_number) AS all_callees
FROM call_records
GROUP BY msisdn
"""

SUBSCRIBER_FEATURES_SQL = f"""
WITH c AS (
  SELECT *, lac || '-' || cell_id AS loc,
         coalesce(call_type = 'mSOriginating', false) AS mo,
         coalesce(call_type = 'mSTerminating', false) AS mt
  FROM call_records
), a AS (
  SELECT msisdn,
         count(*) FILTER (WHERE mo) AS out_calls,
         count(*) FILTER (WHERE mt) AS in_calls,
         CAST(coalesce(sum(duration_seconds) FILTER (WHERE mo), 0) AS BIGINT) AS out_secs,
         CAST(coalesce(sum(duration_seconds) FILTER (WHERE mt), 0) AS BIGINT) AS in_secs,
         sum(duration_seconds) FILTER (WHERE mo) AS out_sum,
         count(duration_seconds) FILTER (WHERE mo) AS out_n,
         sum(duration_seconds) FILTER (WHERE mt) AS in_sum,
         count(duration_seconds) FILTER (WHERE mt) AS in_n,
         count(DISTINCT loc) AS locations,
         count(DISTINCT loc) FILTER (WHERE mo) AS out_locations,
         count(DISTINCT loc) FILTER (WHERE mt) AS in_locations,
         count(DISTINCT date_trunc('hour', "timestamp")) FILTER (WHERE mo) AS active_hours,
         count(DISTINCT imei) AS devices,
         count(DISTINCT called_number) FILTER (WHERE mo) AS callees,
         count(DISTINCT calling_number) FILTER (WHERE mt) AS callers,
         count(DISTINCT CAST("timestamp" AS DATE)) AS active_days
  FROM c GROUP BY msisdn
)
SELECT msisdn, out_calls, in_calls, out_secs, in_secs,
       {_r2('out_sum', 'out_n')} AS out_avg_secs,
       {_r2('in_sum', 'in_n')} AS in_avg_secs,
       {_r2('100 * callees', 'out_calls')} AS out_diversity,
       {_r2('100 * callers', 'in_calls')} AS in_diversity,
       locations, out_locations, in_locations, active_hours, devices, callees, callers, active_days
FROM a
"""

ACTIVITY_FEATURES_SQL = f"""
WITH a AS (
  SELECT msisdn, count(*) AS calls,
         CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_secs,
         sum(duration_seconds) AS dsum, count(duration_seconds) AS dn,
         count(*) FILTER (WHERE duration_seconds < 30) AS short,
         count(DISTINCT called_number) AS all_callees,
         count(DISTINCT imei) AS devices,
         count(DISTINCT cell_id) AS cells,
         count(DISTINCT lac) AS areas,
         count(DISTINCT CAST("timestamp" AS DATE)) AS active_days,
         epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS span_us,
         count(*) FILTER (WHERE call_type = 'mSOriginating') AS mo
  FROM call_records GROUP BY msisdn
)
SELECT msisdn, calls, total_secs, {_r2('dsum', 'dn')} AS avg_secs,
       {_r2('100 * short', 'calls')} AS short_pct, all_callees, devices, cells, areas, active_days,
       {_r2('calls', 'active_days')} AS calls_per_day,
       {_r2('span_us', '3600000000')} AS span_hours,
       {_r2('100 * mo', 'calls')} AS out_pct
FROM a
"""

OUTLIER_FEATURES_SQL = f"""
SELECT f.msisdn, f.out_calls, f.in_calls, f.out_secs, f.in_secs, f.out_avg_secs, f.in_avg_secs,
       f.out_diversity, f.in_diversity, f.locations, f.out_locations, f.in_locations, v.calls, v.total_secs
FROM ({SUBSCRIBER_FEATURES_SQL}) f JOIN ({VOLUME_PROFILE_SQL}) v ON f.msisdn IS NOT DISTINCT FROM v.msisdn
"""

SINGLE_CELL_SQL = """
SELECT msisdn FROM call_records
WHERE call_type = 'mSOriginating'
GROUP BY msisdn
HAVING count(*) > 0 AND count(*) FILTER (WHERE lac || '-' || cell_id = '{cell}') = count(*)
""".replace("{cell}", WATCHED_CELL)

SINGLE_CELL_BY_CELL_SQL = """
WITH c AS (SELECT msisdn, lac || '-' || cell_id AS loc FROM call_records WHERE call_type = 'mSOriginating'),
     s AS (SELECT msisdn, min(loc) AS cell, count(*) AS out_calls FROM c GROUP BY msisdn
           HAVING count(DISTINCT loc) = 1 AND count(loc) = count(*))
SELECT *, count(*) OVER (PARTITION BY cell) AS cell_subscribers FROM s
"""

CDR_SUMMARY_SQL = f"""
SELECT count(DISTINCT msisdn) AS subscribers, count(*) AS records,
       {_r2('sum(duration_seconds)', 'count(duration_seconds)')} AS avg_secs,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM call_records
"""

CDR_ROW_COUNT_SQL = "SELECT count(*) AS records FROM call_records"

TRAFFIC_BY_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS records
FROM call_records GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TRAFFIC_BY_HOUR_SQL = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS records
FROM call_records GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TRAFFIC_BY_TYPE_SQL = """
SELECT call_type, count(*) AS records, CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_secs
FROM call_records GROUP BY 1 ORDER BY 1 NULLS LAST
"""

# Exact counts, which the summaries give up to some thousand subscribers.
ACTIVE_SUBSCRIBERS_BY_PERIOD_SQL = """
WITH active AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day, msisdn FROM call_records
                WHERE "timestamp" IS NOT NULL AND msisdn IS NOT NULL),
     days AS (SELECT DISTINCT day FROM active)
SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT a.msisdn) AS subscribers
FROM days f JOIN days l ON f.day <= l.day JOIN active a ON a.day BETWEEN f.day AND l.day GROUP BY 1, 2
"""

CDR_LOAD_SQL = """
SELECT *, CAST("timestamp" AS DATE) AS call_date FROM call_records
"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subscriber volume profile over every record type."""
    return volume_table(spark, data_dir)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 activity features of the first classifier."""
    return activity_table(spark, data_dir)


def outlier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 inputs of the outlier ensemble."""
    return outlier_table(spark, data_dir)


def subscriber_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 16-feature table from all call records, publish it and return it."""
    path = build_feature_table(spark, data_dir)
    return spark.read.schema(SUBSCRIBER_FEATURES_SCHEMA).parquet(f"{path}/by_msisdn")


def single_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msisdn, cell, out_calls) of all single-antenna subscribers, stored once per call-table version."""
    return materialized(spark, data_dir, "single_cells", ["call_records"], lambda: fe.single_cells(
        load_cdr(spark, data_dir, ["msisdn", "call_type", "lac", "cell_id"])))


def single_cell_list_build(spark: SparkSession, data_dir: str, cell: str = WATCHED_CELL) -> DataFrame:
    """Subscribers whose outgoing calls all use the watched antenna, from the stored single-antenna table.

    The strict blacklist reads the same table, so the call records are scanned once for both.
    """
    return single_cell_table(spark, data_dir).filter(F.col("cell") == cell).select("msisdn")


def single_cell_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-antenna subscribers of every antenna, with how many share it, to find racks nobody watches yet."""
    listed = single_cell_table(spark, data_dir)
    shared = listed.groupBy("cell").agg(F.count(F.lit(1)).alias("cell_subscribers"))
    return listed.join(shared, "cell").select("msisdn", "cell", "out_calls", "cell_subscribers")


def cdr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers, rows, mean duration and time range of the call table, from the stored subscriber table."""
    stored = profile_table(spark, data_dir)
    summary = stored.agg(
        F.count("msisdn").alias("subscribers"), F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("records"),
        F.sum("dur_sum").alias("_s"), F.sum("dur_n").alias("_n"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return summary.select("subscribers", "records", exact_ratio_2dp("_s", "_n").alias("avg_secs"),
                          "first_at", "last_at")


def cdr_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of the call table."""
    return fe.row_count(load_cdr(spark, data_dir))


def cdr_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` rows of the call table with all 12 columns, for a first look."""
    return load_cdr(spark, data_dir).limit(n)


def traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per calendar day."""
    return fe.traffic_by_day(load_cdr(spark, data_dir, ["timestamp"]))


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per hour of day."""
    return fe.traffic_by_hour(load_cdr(spark, data_dir, ["timestamp"]))


def traffic_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and seconds per call type."""
    return fe.traffic_by_type(load_cdr(spark, data_dir, ["call_type", "duration_seconds"]))


def approx_daily_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active subscribers per day."""
    return fe.approx_daily_subscribers(load_cdr(spark, data_dir, ["timestamp", "msisdn"]))


def active_subscribers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active subscribers in every period of days, answered from stored daily summaries."""
    daily = materialized(spark, data_dir, "daily_subscribers", ["call_records"],
                         lambda: fe.daily_subscriber_sketches(load_cdr(spark, data_dir, ["timestamp", "msisdn"])))
    return fe.active_subscribers_by_period(daily)


def cdr_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the call records into the date-partitioned call-event table and return the table."""
    target = f"{dataset_root(spark, data_dir)}/cdr_table"
    return load_call_records(spark, data_dir, target)


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as headed CSV and read it back with the declared schema."""
    path = new_run_path(spark, data_dir, "features_csv")
    write_csv(feature_table(spark, data_dir).select("msisdn", *SUBSCRIBER_FEATURES), path)
    return read_csv(spark, path, SUBSCRIBER_FEATURES_SCHEMA)

