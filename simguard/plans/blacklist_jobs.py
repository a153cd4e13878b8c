"""Detection jobs: rule matches, blacklists and rule-based labels.

Rules run over the stored feature table, so they cost a scan of one row per
subscriber rather than of the call records. Blacklists are stamped with
``as_of`` (by default the end of the data) and replace the previous list whole,
also when empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.functions.columns import exact_ratio_2dp, is_mo, location, ntz_literal
from simguard.operators import rules as ru
from simguard.operators.features import volume_columns
from simguard.plans.cdr_jobs import (
    ACTIVITY_FEATURES_SQL,
    SINGLE_CELL_SQL,
    SUBSCRIBER_FEATURES_SQL,
    VOLUME_PROFILE_SQL,
    single_cell_list_build,
)
from simguard.plans.common import (
    WATCHED_CELL,
    activity_table,
    feature_table,
    load_cdr,
    profile_table,
    resolve_as_of,
    volume_table,
)
from simguard.schemas import SUBSCRIBER_FEATURES
from simguard.session import dataset_root
from simguard.sources.tables import replace_table

_FEATURE_COLS = ", ".join(SUBSCRIBER_FEATURES)
_DATA_END = '(SELECT max("timestamp") FROM call_records)'

RULE_BYPASS_SQL = f"""
SELECT msisdn FROM ({SUBSCRIBER_FEATURES_SQL}) f
WHERE out_diversity >= 100 AND in_secs = 0 AND out_calls >= 30
"""
RULE_DEVICE_ROTATION_SQL = f"""
SELECT msisdn FROM ({SUBSCRIBER_FEATURES_SQL}) f WHERE devices >= 3 AND out_calls >= 3
"""
RULE_STATIONARY_SQL = f"""
SELECT msisdn FROM ({SUBSCRIBER_FEATURES_SQL}) f
WHERE locations <= 3 AND out_diversity >= 85 AND out_calls >= 15
"""
RULE_BURST_SQL = f"""
SELECT msisdn FROM ({SUBSCRIBER_FEATURES_SQL}) f
WHERE active_hours <= 3 AND out_diversity >= 100 AND out_calls >= 7
"""
RULE_OFFNET_SQL = f"""
SELECT msisdn FROM ({SUBSCRIBER_FEATURES_SQL}) f WHERE out_diversity >= 95 AND in_calls >= 15
"""
_COMBINED = "out_calls >= 15 AND (out_diversity >= 85 OR devices >= 3 OR locations <= 3)"
BROAD_BLACKLIST_SQL = f"""
SELECT msisdn, {_FEATURE_COLS}, {_DATA_END} AS detected_at
FROM ({SUBSCRIBER_FEATURES_SQL}) f
WHERE {_COMBINED}
ORDER BY out_calls DESC, msisdn
"""
STRICT_BLACKLIST_SQL = f"""
SELECT f.msisdn, {", ".join("f." + c for c in SUBSCRIBER_FEATURES)}, {_DATA_END} AS detected_at
FROM ({SUBSCRIBER_FEATURES_SQL}) f
WHERE f.msisdn IN (SELECT msisdn FROM ({SINGLE_CELL_SQL}) s)
  AND f.out_calls >= 3 AND (f.out_diversity >= 90 OR f.locations <= 3)
  AND 100 * f.callees >= 50 * f.out_calls
"""
VOLUME_BLACKLIST_SQL = f"""
SELECT *, {_DATA_END} AS detected_at FROM ({VOLUME_PROFILE_SQL}) v WHERE calls > 50
ORDER BY calls DESC, msisdn NULLS FIRST
"""
RULE_FLAGS_SQL = f"""
SELECT msisdn,
  coalesce(out_diversity >= 100 AND in_secs = 0 AND out_calls >= 30, false) AS bypass,
  coalesce(devices >= 3 AND out_calls >= 3, false) AS device_rotation,
  coalesce(locations <= 3 AND out_diversity >= 85 AND out_calls >= 15, false) AS stationary,
  coalesce(active_hours <= 3 AND out_diversity >= 100 AND out_calls >= 7, false) AS burst,
  coalesce(out_diversity >= 95 AND in_calls >= 15, false) AS offnet,
  coalesce({_COMBINED}, false) AS combined
FROM ({SUBSCRIBER_FEATURES_SQL}) f
"""
RULE_FLAGS_SQL = f"""
SELECT *, bypass OR device_rotation OR stationary OR burst OR offnet OR combined AS suspect
FROM ({RULE_FLAGS_SQL}) r
"""
VOTE_LABELS_SQL = f"""
SELECT msisdn, CAST(v AS INTEGER) AS votes, CAST(v >= 2 AS INTEGER) AS label FROM (
  SELECT msisdn,
    CAST(coalesce(calls > 50, false) AS INTEGER) + CAST(coalesce(short_pct > 60, false) AS INTEGER)
    + CAST(coalesce(cells <= 3, false) AS INTEGER) + CAST(coalesce(devices >= 2, false) AS INTEGER)
    + CAST(coalesce(calls_per_day > 20, false) AS INTEGER) AS v
  FROM ({ACTIVITY_FEATURES_SQL}) a) t
"""
RULE_SHORT_CALLS_SQL = f"""
SELECT msisdn FROM ({ACTIVITY_FEATURES_SQL}) a WHERE calls > 50 AND avg_secs < 30 AND devices >= 3
"""
LIST_LABELS_SQL = f"""
SELECT f.msisdn, CAST(f.msisdn IN (SELECT msisdn FROM ({STRICT_BLACKLIST_SQL}) s WHERE msisdn IS NOT NULL)
                      AND f.msisdn IS NOT NULL AS INTEGER) AS label
FROM ({SUBSCRIBER_FEATURES_SQL}) f
"""
BLACKLIST_OVERLAP_SQL = f"""
WITH v AS (SELECT DISTINCT msisdn FROM ({VOLUME_BLACKLIST_SQL}) x),
     b AS (SELECT DISTINCT msisdn FROM ({BROAD_BLACKLIST_SQL}) y),
     s AS (SELECT DISTINCT msisdn FROM ({STRICT_BLACKLIST_SQL}) z),
     k AS (SELECT msisdn FROM v UNION SELECT msisdn FROM b UNION SELECT msisdn FROM s)
SELECT k.msisdn,
  EXISTS (SELECT 1 FROM v WHERE v.msisdn IS NOT DISTINCT FROM k.msisdn) AS in_volume,
  EXISTS (SELECT 1 FROM b WHERE b.msisdn IS NOT DISTINCT FROM k.msisdn) AS in_broad,
  EXISTS (SELECT 1 FROM s WHERE s.msisdn IS NOT DISTINCT FROM k.msisdn) AS in_strict
FROM k
"""

CELL_HOTSPOTS_SQL = f"""
WITH b AS (SELECT msisdn FROM ({BROAD_BLACKLIST_SQL}) x WHERE msisdn IS NOT NULL),
     c AS (SELECT c.msisdn, lac || '-' || cell_id AS cell, b.msisdn IS NOT NULL AS suspect
           FROM call_records c LEFT JOIN b ON c.msisdn = b.msisdn WHERE call_type = 'mSOriginating')
SELECT cell, count(DISTINCT msisdn) AS subscribers, count(DISTINCT msisdn) FILTER (WHERE suspect) AS suspects,
       count(*) AS out_calls, count(*) FILTER (WHERE suspect) AS suspect_calls
FROM c GROUP BY cell
"""


def _blacklist_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/blacklists/{name}"


def rule_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers matching the bypass rule."""
    return feature_table(spark, data_dir).filter(ru.rule_bypass()).select("msisdn")


def rule_device_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers matching the device-rotation rule."""
    return feature_table(spark, data_dir).filter(ru.rule_device_rotation()).select("msisdn")


def rule_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers matching the stationary rule."""
    return feature_table(spark, data_dir).filter(ru.rule_stationary()).select("msisdn")


def rule_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers matching the burst rule."""
    return feature_table(spark, data_dir).filter(ru.rule_burst()).select("msisdn")


def rule_offnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers matching the off-net rule."""
    return feature_table(spark, data_dir).filter(ru.rule_offnet()).select("msisdn")


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per rule for every subscriber, and whether any matches."""
    return ru.apply_rules(feature_table(spark, data_dir))


def rule_short_calls(spark: SparkSession, data_dir: str, min_calls: int = 50, max_avg_secs: float = 30,
                     min_devices: int = 3) -> DataFrame:
    """Subscribers with many short calls on several handsets."""
    activity = activity_table(spark, data_dir)
    return activity.filter(ru.rule_short_calls(min_calls, max_avg_secs, min_devices)).select("msisdn")


def vote_labels(spark: SparkSession, data_dir: str, min_votes: int = 2) -> DataFrame:
    """First-model labels from five activity conditions."""
    return ru.vote_label(activity_table(spark, data_dir), min_votes)


def broad_blacklist(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The broad blacklist as a lazy DataFrame (not written)."""
    return ru.broad_blacklist(feature_table(spark, data_dir), resolve_as_of(spark, data_dir, as_of))


def broad_blacklist_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Build the broad blacklist from the combined rule and replace the stored list."""
    path = _blacklist_path(spark, data_dir, "broad")
    replace_table(broad_blacklist(spark, data_dir, as_of), path)
    return spark.read.parquet(path).orderBy(F.col("out_calls").desc(), F.col("msisdn").asc())


def strict_blacklist(spark: SparkSession, data_dir: str, cell: str = WATCHED_CELL, min_unique_pct: float = 50,
                     as_of=None) -> DataFrame:
    """The strict blacklist as a lazy DataFrame (not written)."""
    return ru.strict_blacklist(feature_table(spark, data_dir), single_cell_list_build(spark, data_dir, cell),
                               resolve_as_of(spark, data_dir, as_of), min_unique_pct=min_unique_pct)


def strict_blacklist_run(spark: SparkSession, data_dir: str, cell: str = WATCHED_CELL, min_unique_pct: float = 50,
                         as_of=None) -> DataFrame:
    """Build the strict single-cell blacklist and replace the stored list."""
    path = _blacklist_path(spark, data_dir, "strict")
    replace_table(strict_blacklist(spark, data_dir, cell, min_unique_pct, as_of), path)
    return spark.read.parquet(path)


def volume_blacklist_run(spark: SparkSession, data_dir: str, min_calls: int = 50, as_of=None) -> DataFrame:
    """Flag heavy subscribers by record count and replace the stored volume blacklist.

    No scan of the call table: the per-subscriber volume profile, the exact row count
    and the table summary all derive from the stored subscriber table.
    """
    base = dataset_root(spark, data_dir)
    profile = volume_profile_table(spark, data_dir)
    summary = profile.agg(
        F.count("msisdn").alias("subscribers"),
        F.sum("calls").cast("long").alias("records"),
        F.sum("_dur_sum").alias("_s"), F.sum("_dur_n").alias("_n"),
        F.min("_first").alias("first_at"), F.max("_last").alias("last_at"),
    )
    summary = summary.select("subscribers", F.coalesce("records", F.lit(0)).alias("records"),
                             exact_ratio_2dp("_s", "_n").alias("avg_secs"), "first_at", "last_at")
    replace_table(summary, f"{base}/volume_run_summary")
    stamp = as_of if as_of is not None else spark.read.parquet(f"{base}/volume_run_summary").first()["last_at"]
    listed = profile.filter(F.col("calls") > min_calls).select(
        "msisdn", "calls", "total_secs", "avg_secs", "short_pct", "all_callees",
        (ntz_literal(stamp) if stamp is not None else F.lit(None).cast("timestamp_ntz")).alias("detected_at"))
    path = _blacklist_path(spark, data_dir, "volume")
    replace_table(listed, path)
    return spark.read.parquet(path).orderBy(F.col("calls").desc(), F.col("msisdn").asc_nulls_first())


def volume_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume profile with the partial sums a table summary needs, from the stored subscriber table."""
    return profile_table(spark, data_dir).select(
        *volume_columns(), F.col("dur_sum").alias("_dur_sum"), F.col("dur_n").alias("_dur_n"),
        F.col("first_at").alias("_first"), F.col("last_at").alias("_last"))


def list_labels(spark: SparkSession, data_dir: str, cell: str = WATCHED_CELL, min_unique_pct: float = 50) -> DataFrame:
    """Label every subscriber 1 when listed on the strict blacklist, else 0."""
    listed = strict_blacklist(spark, data_dir, cell, min_unique_pct)
    return ru.label_from_list(feature_table(spark, data_dir).select("msisdn"), listed)


def blacklist_overlap(spark: SparkSession, data_dir: str, cell: str = WATCHED_CELL) -> DataFrame:
    """Which subscribers each of the volume, broad and strict blacklists holds, side by side.

    The three key lists are tagged and unioned, then grouped by key (a NULL key is a
    group like any other), instead of two full outer joins.
    """
    volume = volume_table(spark, data_dir).filter(
        F.col("calls") > 50).select("msisdn", F.lit("volume").alias("list"))
    features = feature_table(spark, data_dir)
    broad = features.filter(ru.rule_combined()).select("msisdn", F.lit("broad").alias("list"))
    strict = ru.strict_blacklist(features, single_cell_list_build(spark, data_dir, cell), None).select(
        "msisdn", F.lit("strict").alias("list"))
    tagged = volume.unionByName(broad).unionByName(strict)
    return tagged.groupBy("msisdn").agg(
        *[F.max(F.col("list") == name).alias(f"in_{name}") for name in ("volume", "broad", "strict")]
    ).select("msisdn", *[F.coalesce(f"in_{n}", F.lit(False)).alias(f"in_{n}") for n in ("volume", "broad", "strict")])


def cell_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing calls and subscribers of every antenna, and how many of them are on the broad blacklist.

    Calls are counted by subscriber and antenna before the blacklist joins, so each
    subscriber counts once at an antenna and busy ones are combined early.
    """
    calls = load_cdr(spark, data_dir, ["msisdn", "call_type", "lac", "cell_id"]).filter(is_mo())
    counted = calls.groupBy("msisdn", location().alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    listed = feature_table(spark, data_dir).filter(ru.rule_combined()).select("msisdn", F.lit(True).alias("suspect"))
    return counted.join(listed, "msisdn", "left").groupBy("cell").agg(
        F.count("msisdn").alias("subscribers"),
        F.count("suspect").alias("suspects"),
        F.sum("n").alias("out_calls"),
        F.coalesce(F.sum(F.when(F.col("suspect"), F.col("n"))), F.lit(0)).alias("suspect_calls"))
