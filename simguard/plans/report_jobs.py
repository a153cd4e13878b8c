"""Dashboard and analyst-page jobs over the feature table and the broad blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simguard.operators import reports as rp
from simguard.operators.features import traffic_by_day, traffic_by_hour, traffic_by_type
from simguard.operators.key_search import piece_index, search_keys, search_pieces, with_keys
from simguard.operators.review import merge_verdicts, verdict_counts
from simguard.operators.rules import rule_combined
from simguard.plans.blacklist_jobs import BROAD_BLACKLIST_SQL
from simguard.plans.cdr_jobs import SUBSCRIBER_FEATURES_SQL
from simguard.plans.common import feature_table, load_cdr, materialized, stored_ranking
from simguard.schemas import SUBSCRIBER_FEATURES
from simguard.session import dataset_root
from simguard.sources.tables import read_table, replace_table

_FEATS = ", ".join(SUBSCRIBER_FEATURES)

DASHBOARD_KPIS_SQL = f"""
WITH f AS ({SUBSCRIBER_FEATURES_SQL}),
     a AS (SELECT count(*) AS n, sum(out_calls + in_calls) AS c, sum(out_calls) AS o, sum(in_calls) AS i,
                  sum(locations) AS l, sum(CAST(round(out_avg_secs * 100) AS BIGINT)) AS h,
                  count(out_avg_secs) AS hn FROM f),
     b AS (SELECT count(*) AS s FROM ({BROAD_BLACKLIST_SQL}) x)
SELECT n AS subscribers, s AS suspects,
       CASE WHEN n > 0 THEN ((2 * 1000000 * s + n) // (2 * n)) / 10000.0 END AS fraud_pct,
       coalesce(CASE WHEN n > 0 THEN CAST((2 * c + n) // (2 * n) AS DOUBLE) END, 0.0) AS avg_calls,
       coalesce(CASE WHEN n > 0 THEN CAST((2 * o + n) // (2 * n) AS DOUBLE) END, 0.0) AS avg_out,
       coalesce(CASE WHEN n > 0 THEN CAST((2 * i + n) // (2 * n) AS DOUBLE) END, 0.0) AS avg_in,
       coalesce(CASE WHEN hn > 0 THEN ((20 * h + 100 * hn) // (200 * hn)) / 10.0 END, 0.0) AS avg_out_secs,
       coalesce(CASE WHEN n > 0 THEN CAST((2 * l + n) // (2 * n) AS DOUBLE) END, 0.0) AS avg_locations
FROM a, b
"""

MO_CALL_BANDS_SQL = f"""
SELECT band, count(*) AS subscribers FROM (
  SELECT CASE WHEN out_calls <= 10 THEN '1-10' WHEN out_calls <= 50 THEN '11-50'
              WHEN out_calls <= 100 THEN '51-100' WHEN out_calls <= 500 THEN '101-500'
              WHEN out_calls <= 1000 THEN '501-1000' ELSE '1000+' END AS band,
         CASE WHEN out_calls <= 10 THEN 1 WHEN out_calls <= 50 THEN 11 WHEN out_calls <= 100 THEN 51
              WHEN out_calls <= 500 THEN 101 WHEN out_calls <= 1000 THEN 501 ELSE 1001 END AS lo
  FROM ({SUBSCRIBER_FEATURES_SQL}) f WHERE out_calls > 0) t
GROUP BY band, lo ORDER BY lo
"""

TOP_SUSPECTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY out_calls DESC, msisdn) AS INTEGER) AS rank, right(msisdn, 6) AS msisdn_tail,
       out_calls, out_diversity, locations, devices
FROM ({BROAD_BLACKLIST_SQL}) b ORDER BY out_calls DESC, msisdn LIMIT 10
"""

REVIEW_QUEUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY out_calls DESC, msisdn) AS INTEGER) AS rank, msisdn, out_calls,
       coalesce(out_diversity, 0.0) AS out_diversity, locations, devices
FROM ({BROAD_BLACKLIST_SQL}) b ORDER BY out_calls DESC, msisdn LIMIT 50
"""

RANKED_SUSPECTS_SQL = f"""
SELECT row_number() OVER (ORDER BY out_calls DESC, msisdn) AS rank, msisdn, {_FEATS}
FROM ({BROAD_BLACKLIST_SQL}) b ORDER BY rank
"""

SUSPECT_PAGE_SQL = f"""
SELECT rank, msisdn, out_calls, coalesce(out_avg_secs, 0.0) AS out_avg_secs,
       coalesce(out_diversity, 0.0) AS out_diversity, locations, devices,
       (SELECT count(*) FROM ({BROAD_BLACKLIST_SQL}) c) AS total,
       CAST(ceil((SELECT count(*) FROM ({BROAD_BLACKLIST_SQL}) c) / 20.0) AS BIGINT) AS pages
FROM (SELECT row_number() OVER (ORDER BY out_calls DESC, msisdn) AS rank, * FROM ({BROAD_BLACKLIST_SQL}) b) r
WHERE rank BETWEEN 1 AND 20 ORDER BY rank
"""

MSISDN_SEARCH_SQL = f"""
SELECT msisdn, {_FEATS} FROM ({BROAD_BLACKLIST_SQL}) b
"""

# All white space of Unicode, for a regular expression.
SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SUBSCRIBER_LOOKUP_SQL = f"""
WITH r AS (SELECT request_id, regexp_replace(msisdn, '^{SPACE}+|{SPACE}+$', '', 'g') AS msisdn_key
           FROM lookup_requests),
     f AS ({SUBSCRIBER_FEATURES_SQL})
SELECT r.request_id, r.msisdn_key,
       CASE WHEN r.msisdn_key IS NULL OR r.msisdn_key = '' THEN 'empty'
            WHEN f.msisdn IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       {", ".join(f"CASE WHEN f.msisdn IS NOT NULL THEN coalesce(CAST(f.{c} AS DOUBLE), 0.0) END AS {c}"
                  for c in SUBSCRIBER_FEATURES)}
FROM r LEFT JOIN f ON r.msisdn_key = f.msisdn AND r.msisdn_key <> ''
"""

SEVERITY_BANDS_SQL = f"""
SELECT msisdn,
  CASE WHEN out_calls > 100 THEN 'high' WHEN out_calls > 30 THEN 'medium' ELSE 'low' END AS out_calls_band,
  CASE WHEN coalesce(out_diversity, 0) >= 85 THEN 'high' WHEN coalesce(out_diversity, 0) >= 50 THEN 'medium'
       ELSE 'low' END AS diversity_band,
  CASE WHEN locations <= 3 THEN 'high' ELSE 'low' END AS locations_band,
  CASE WHEN active_hours <= 3 THEN 'high' ELSE 'low' END AS hours_band,
  CASE WHEN devices >= 3 THEN 'high' ELSE 'low' END AS devices_band
FROM ({BROAD_BLACKLIST_SQL}) b
"""


def _broad(spark: SparkSession, data_dir: str, layout: str = "by_msisdn") -> DataFrame:
    return feature_table(spark, data_dir, layout).filter(rule_combined())


def _searched(spark: SparkSession, data_dir: str, text: str, layout: str = "by_msisdn") -> DataFrame:
    """The blacklist without most of the rows that can't match ``%text%``, by an index of the keys' pieces."""
    rows = _broad(spark, data_dir, layout)
    if not search_pieces(text or ""):
        return rows
    index = materialized(spark, data_dir, "key_pieces", ["call_records"], lambda: piece_index(_broad(spark, data_dir))
                         .repartitionByRange("piece").sortWithinPartitions("piece"))
    return with_keys(rows, "msisdn", search_keys(index, text))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the dashboard."""
    return rp.kpis(feature_table(spark, data_dir), _broad(spark, data_dir))


def mo_call_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per band of outgoing-call count."""
    return rp.call_distribution(feature_table(spark, data_dir))


def top_suspects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k blacklisted subscribers with most outgoing calls, keys shortened."""
    return rp.top_suspects(_broad(spark, data_dir, "by_out_calls"), k)


def review_queue(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k blacklisted subscribers with most outgoing calls, for review."""
    return rp.review_queue(_broad(spark, data_dir, "by_out_calls"), k)


def ranked_suspects(spark: SparkSession, data_dir: str, mode: str = "default") -> DataFrame:
    """The whole blacklist ranked in one of four orders."""
    return rp.rank_suspects(_broad(spark, data_dir), mode)


def suspect_page(spark: SparkSession, data_dir: str, page_no: int = 1, per_page: int = 20, search: str = "",
                 mode: str = "default") -> DataFrame:
    """One page of the searched, ranked blacklist. Pages beyond the first come from a stored ranking."""
    if page_no > 1 and not search:
        mode = mode if mode in rp.RANK_MODES else "default"
        rows = stored_ranking(spark, data_dir, mode, lambda: _broad(spark, data_dir), rp.suspect_order(mode))
    else:
        rows = _searched(spark, data_dir, search, "by_out_calls")
    return rp.page_suspects(rows, page_no, per_page, search, mode)


def msisdn_search(spark: SparkSession, data_dir: str, search: str = "") -> DataFrame:
    """Blacklist rows whose key contains the search text (LIKE wildcards apply)."""
    return rp.search(_searched(spark, data_dir, search), search).select("msisdn", *SUBSCRIBER_FEATURES)


def subscriber_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each requested subscriber, telling empty and unknown keys apart."""
    return rp.subscriber_lookup(feature_table(spark, data_dir), read_table(spark, data_dir, "lookup_requests"))


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity label of each displayed blacklist value."""
    return rp.severity_bands(_broad(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every precomputed dashboard table from the current feature table and verdict log.

    Writes the KPIs, outgoing-call bands, top suspects, review queue, verdict counts and
    the traffic charts under the dashboard folder, each replaced whole, and returns one
    row per table with its row count.
    """
    base = f"{dataset_root(spark, data_dir)}/dashboard"
    features = feature_table(spark, data_dir)
    broad = features.filter(rule_combined())
    verdicts = merge_verdicts(read_table(spark, data_dir, "verdict_log"))
    cdr = load_cdr(spark, data_dir, ["timestamp", "call_type", "duration_seconds"])
    tables = {
        "kpis": rp.kpis(features, broad),
        "mo_call_bands": rp.call_distribution(features),
        "top_suspects": rp.top_suspects(broad),
        "review_queue": rp.review_queue(broad),
        "verdict_counts": verdict_counts(verdicts, broad.select("msisdn")),
        "traffic_by_day": traffic_by_day(cdr),
        "traffic_by_hour": traffic_by_hour(cdr),
        "traffic_by_type": traffic_by_type(cdr),
    }
    counts = None
    for name, df in tables.items():
        replace_table(df, f"{base}/{name}")
        written = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(f"{base}/{name}").alias("path"))
        counts = written if counts is None else counts.unionByName(written)
    return counts
