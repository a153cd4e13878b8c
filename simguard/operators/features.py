"""Per-subscriber aggregates over call detail records.

Every builder is one ``groupBy('msisdn').agg(...)`` over a pruned scan: outgoing and
incoming measures are conditional aggregates in the same pass, never two
aggregates joined. Distinct counts are exact ``count(DISTINCT ...)``. With several
of them Spark expands each row once per distinct column and aggregates on
(msisdn, column, value) before it aggregates on msisdn, so a subscriber holding a
large share of all rows (a SIM box) is spread over many tasks in the first
shuffle and reaches the second one pre-aggregated. Nothing collects a
subscriber's values into one set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.functions.columns import (
    exact_ratio_2dp,
    hour_bucket,
    is_mo,
    is_mt,
    location,
    micros_between,
)
from simguard.schemas import ACTIVITY_FEATURES, OUTLIER_FEATURES, SUBSCRIBER_FEATURES

DUR = "duration_seconds"
ROWS_PER_TASK = 250_000


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("long")


def _distinct_if(cond: Column | None, value: Column) -> Column:
    target = value if cond is None else F.when(cond, value)
    return F.count_distinct(target)


def partitions_for(cdr: DataFrame, rows: int | None = None) -> int:
    """How many partitions give each about ``ROWS_PER_TASK`` rows, and every core one; ``rows`` saves the count."""
    rows = cdr.count() if rows is None else rows
    return max(cdr.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread_rows(cdr: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same rows in partitions of about ``ROWS_PER_TASK``, for exact distinct counts.

    A task holds several entries for each of its rows before the first shuffle, and a scan
    task reads as many rows as files and split size bring. A subscriber's rows of one day stay
    together, so most repeated values go before that shuffle, while one with very many rows is
    spread over as many partitions as there are days.
    """
    return cdr.repartition(partitions or partitions_for(cdr), F.col("msisdn"), F.to_date("timestamp"))


def _subscriber_aggregates(cdr: DataFrame) -> list[Column]:
    mo, mt = is_mo(), is_mt()
    loc = location()
    return [
        _count_if(mo).alias("out_calls"),
        _count_if(mt).alias("in_calls"),
        _sum_if(mo, DUR).alias("out_secs"),
        _sum_if(mt, DUR).alias("in_secs"),
        F.sum(F.when(mo, F.col(DUR))).alias("_out_dur_sum"),
        F.count(F.when(mo, F.col(DUR))).alias("_out_dur_n"),
        F.sum(F.when(mt, F.col(DUR))).alias("_in_dur_sum"),
        F.count(F.when(mt, F.col(DUR))).alias("_in_dur_n"),
        _distinct_if(None, loc).alias("locations"),
        _distinct_if(mo, loc).alias("out_locations"),
        _distinct_if(mt, loc).alias("in_locations"),
        _distinct_if(mo, hour_bucket()).alias("active_hours"),
        _distinct_if(None, F.col("imei")).alias("devices"),
        _distinct_if(mo, F.col("called_number")).alias("callees"),
        _distinct_if(mt, F.col("calling_number")).alias("callers"),
        _distinct_if(None, F.to_date("timestamp")).alias("active_days"),
    ]


def _subscriber_projection() -> list[Column]:
    return [
        F.col("msisdn"),
        F.col("out_calls"),
        F.col("in_calls"),
        F.col("out_secs"),
        F.col("in_secs"),
        exact_ratio_2dp("_out_dur_sum", "_out_dur_n").alias("out_avg_secs"),
        exact_ratio_2dp("_in_dur_sum", "_in_dur_n").alias("in_avg_secs"),
        exact_ratio_2dp("callees", "out_calls", scale=100).alias("out_diversity"),
        exact_ratio_2dp("callers", "in_calls", scale=100).alias("in_diversity"),
        F.col("locations"),
        F.col("out_locations"),
        F.col("in_locations"),
        F.col("active_hours"),
        F.col("devices"),
        F.col("callees"),
        F.col("callers"),
        F.col("active_days"),
    ]


def subscriber_features(cdr: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The 16 behavioural features per subscriber, in model order, from one aggregate.

    MO and MT are the exact call-type values; a location is ``lac-cell`` and NULL if
    either part is; distinct counts ignore NULL; hours are calendar hours of MO calls.
    Means and diversities are exact and rounded to 2 decimals. ``extra`` aggregates
    ride along in the same pass and follow the features.
    """
    extra = extra or {}
    agg = cdr.groupBy("msisdn").agg(*_subscriber_aggregates(cdr), *[c.alias(n) for n, c in extra.items()])
    return agg.select(*_subscriber_projection(), *extra)


# ---------------------------------------------------------------- one profile for every feature set

def profile_aggregates(short_secs: int = 30) -> dict[str, Column]:
    """All-type measures stored beside the 16 features, from which the volume, activity and
    outlier feature sets are derived without another scan of the call table."""
    return {
        "calls": F.count(F.lit(1)),
        "dur_sum": F.sum(DUR).cast("long"),
        "dur_n": F.count(DUR),
        "short_calls": _count_if(F.col(DUR) < short_secs),
        "all_callees": F.count_distinct("called_number"),
        "cells": F.count_distinct("cell_id"),
        "areas": F.count_distinct("lac"),
        "first_at": F.min("timestamp"),
        "last_at": F.max("timestamp"),
    }


def volume_columns() -> list[Column]:
    """Rows, seconds, mean seconds, short-call percent and callees over all record types, from a stored profile.

    A NULL duration is not short but stays in the percent's denominator; the mean
    skips NULL durations and is NULL when there are none.
    """
    return [F.col("msisdn"), F.col("calls"), F.coalesce(F.col("dur_sum"), F.lit(0)).cast("long").alias("total_secs"),
            exact_ratio_2dp("dur_sum", "dur_n").alias("avg_secs"),
            exact_ratio_2dp("short_calls", "calls", scale=100).alias("short_pct"), F.col("all_callees")]


def volume_from_profile(profile: DataFrame) -> DataFrame:
    """The key with its :func:`volume_columns`."""
    return profile.select(*volume_columns())


def activity_from_profile(profile: DataFrame) -> DataFrame:
    """The 12 activity features of the first classifier, in model order, from a stored subscriber profile.

    Cells count ``cell_id`` alone and areas count ``lac``; span_hours runs from the first to the last event.
    """
    return profile.select(
        "msisdn", "calls", F.coalesce(F.col("dur_sum"), F.lit(0)).cast("long").alias("total_secs"),
        exact_ratio_2dp("dur_sum", "dur_n").alias("avg_secs"),
        exact_ratio_2dp("short_calls", "calls", scale=100).alias("short_pct"),
        "all_callees", "devices", "cells", "areas", "active_days",
        exact_ratio_2dp("calls", "active_days").alias("calls_per_day"),
        exact_ratio_2dp(micros_between("first_at", "last_at"), F.lit(3_600_000_000)).alias("span_hours"),
        exact_ratio_2dp("out_calls", "calls", scale=100).alias("out_pct"),
    ).select("msisdn", *ACTIVITY_FEATURES)


def outlier_from_profile(profile: DataFrame) -> DataFrame:
    """The 13 outlier-ensemble inputs, subscriber features 1-11 plus all-type rows and seconds, from a stored profile."""
    return profile.select(
        "msisdn", *SUBSCRIBER_FEATURES[:11], "calls",
        F.coalesce(F.col("dur_sum"), F.lit(0)).cast("long").alias("total_secs")).select("msisdn", *OUTLIER_FEATURES)


def single_cells(cdr: DataFrame) -> DataFrame:
    """Subscribers whose MO calls all come from one location, with that ``cell`` and their ``out_calls``.

    The MO filter is pushed into the scan; an MO call with a NULL location disqualifies.
    Calls are counted by subscriber and location first, so a busy subscriber is combined
    before its rows meet.
    """
    per_cell = cdr.filter(is_mo()).groupBy("msisdn", location().alias("cell")).agg(F.count(F.lit(1)).alias("out_calls"))
    agg = per_cell.groupBy("msisdn").agg(
        F.min("cell").alias("cell"), F.sum("out_calls").alias("out_calls"), F.count(F.lit(1)).alias("_cells"))
    return agg.filter((F.col("_cells") == 1) & F.col("cell").isNotNull()).drop("_cells")


def row_count(cdr: DataFrame) -> DataFrame:
    """Exact number of rows; a Parquet count reads no column data."""
    return cdr.agg(F.count(F.lit(1)).alias("records"))


def traffic_by_day(cdr: DataFrame) -> DataFrame:
    """Rows per calendar day of the event time; rows without a time form one NULL day, listed last."""
    return (
        cdr.groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("day").asc_nulls_last())
    )


def traffic_by_hour(cdr: DataFrame) -> DataFrame:
    """Rows per hour of day over all days; NULL hour last."""
    return (
        cdr.groupBy(F.hour("timestamp").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("hour").asc_nulls_last())
    )


def traffic_by_type(cdr: DataFrame) -> DataFrame:
    """Rows and total seconds per call type as written."""
    return (
        cdr.groupBy("call_type")
        .agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(DUR), F.lit(0)).cast("long").alias("total_secs"))
        .orderBy(F.col("call_type").asc_nulls_last())
    )


def daily_subscriber_sketches(cdr: DataFrame, log2_entries: int = 13) -> DataFrame:
    """(day, sketch): a summary of fixed size of the subscribers active on each day.

    Summaries of several days can be merged; see :func:`active_subscribers_by_period`.
    """
    rows = cdr.filter(F.col("timestamp").isNotNull() & F.col("msisdn").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(F.theta_sketch_agg("msisdn", log2_entries).alias("sketch"))


def active_subscribers_by_period(daily: DataFrame) -> DataFrame:
    """Distinct active subscribers from every first to every last day, from daily summaries alone.

    A subscriber active on several days of a period counts once. Each period adds one day
    to the one before it, so every pair of days is merged once.
    """
    first = daily.select(F.col("day").alias("first_day"))
    longer = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each pair of days, which is what the result has too.
    return first.join(daily, F.col("first_day") <= F.col("day")).select(
        "first_day", F.col("day").alias("last_day"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch").over(longer)).cast("long").alias("subscribers"))


def approx_daily_subscribers(cdr: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Active subscribers per day from a theta sketch.

    A sketch keeps up to ``2 ** log2_entries`` hashes, so counts below that are exact and
    larger ones have a standard error of about 1 %. Its size is fixed at any volume.
    """
    rows = cdr.filter(F.col("timestamp").isNotNull() & F.col("msisdn").isNotNull())
    sketch = F.theta_sketch_agg("msisdn", log2_entries)
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("subscribers")).orderBy("day")


__all__ = [
    "partitions_for",
    "spread_rows",
    "subscriber_features",
    "single_cells",
    "row_count",
    "traffic_by_day",
    "traffic_by_hour",
    "traffic_by_type",
    "approx_daily_subscribers",
    "profile_aggregates",
    "volume_columns",
    "volume_from_profile",
    "activity_from_profile",
    "outlier_from_profile",
    "SUBSCRIBER_FEATURES",
]
