"""Detection rules, blacklists and labels.

A rule is a Boolean ``Column`` over the feature table, so any number of rules are
evaluated in one projection. Thresholds apply to the rounded features, and a
comparison with NULL does not match.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.functions.columns import ntz_literal
from simguard.schemas import SUBSCRIBER_FEATURES


def holds(cond: Column) -> Column:
    """A rule as a flag that is never NULL, for columns; filters take the bare rule, which reaches the file scan."""
    return F.coalesce(cond, F.lit(False))


def rule_bypass(min_diversity: float = 100, max_in_secs: int = 0, min_out_calls: int = 30) -> Column:
    """Every outgoing call to a new number, no incoming seconds, many outgoing calls."""
    return ((F.col("out_diversity") >= min_diversity) & (F.col("in_secs") == max_in_secs)
            & (F.col("out_calls") >= min_out_calls))


def rule_device_rotation(min_devices: int = 3, min_out_calls: int = 3) -> Column:
    """Three or more handsets (any record type) and a few outgoing calls."""
    return ((F.col("devices") >= min_devices) & (F.col("out_calls") >= min_out_calls))


def rule_stationary(max_locations: int = 3, min_diversity: float = 85, min_out_calls: int = 15) -> Column:
    """Few locations, diverse outgoing calls, at least 15 outgoing calls."""
    return ((F.col("locations") <= max_locations) & (F.col("out_diversity") >= min_diversity)
            & (F.col("out_calls") >= min_out_calls))


def rule_burst(max_hours: int = 3, min_diversity: float = 100, min_out_calls: int = 7) -> Column:
    """At most three active hours, every outgoing call to a new number, at least seven outgoing calls."""
    return ((F.col("active_hours") <= max_hours) & (F.col("out_diversity") >= min_diversity)
            & (F.col("out_calls") >= min_out_calls))


def rule_offnet(min_diversity: float = 95, min_in_calls: int = 15) -> Column:
    """Outgoing diversity at least 95 and at least 15 incoming calls."""
    return ((F.col("out_diversity") >= min_diversity) & (F.col("in_calls") >= min_in_calls))


def rule_combined(min_out_calls: int = 15, min_diversity: float = 85, min_devices: int = 3,
                  max_locations: int = 3) -> Column:
    """The broad rule: enough outgoing calls and (diverse callees or many handsets or few locations)."""
    return (F.col("out_calls") >= min_out_calls) & (
        (F.col("out_diversity") >= min_diversity) | (F.col("devices") >= min_devices)
        | (F.col("locations") <= max_locations))


def rule_short_calls(min_calls: int = 50, max_avg_secs: float = 30, min_devices: int = 3) -> Column:
    """Many calls, short on average, on several handsets (over activity features)."""
    return ((F.col("calls") > min_calls) & (F.col("avg_secs") < max_avg_secs)
            & (F.col("devices") >= min_devices))


DEFAULT_RULES = {
    "bypass": rule_bypass,
    "device_rotation": rule_device_rotation,
    "stationary": rule_stationary,
    "burst": rule_burst,
    "offnet": rule_offnet,
    "combined": rule_combined,
}


def apply_rules(features: DataFrame, rules: dict | None = None) -> DataFrame:
    """One never-NULL flag per rule and ``suspect`` when any rule matches, in one projection."""
    rules = rules or {name: make() for name, make in DEFAULT_RULES.items()}
    flags = [holds(rule).alias(name) for name, rule in rules.items()]
    out = features.select("msisdn", *flags)
    any_match = F.lit(False)
    for name in rules:
        any_match = any_match | F.col(name)
    return out.withColumn("suspect", any_match)


def _stamp(as_of) -> Column:
    if as_of is None:
        return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return ntz_literal(as_of)


def blacklist(features: DataFrame, rule: Column, as_of=None) -> DataFrame:
    """Feature-form blacklist: matching subscribers with their 16 features, stamped with ``as_of``."""
    return (
        features.filter(rule)
        .select("msisdn", *SUBSCRIBER_FEATURES)
        .withColumn("detected_at", _stamp(as_of))
    )


def broad_blacklist(features: DataFrame, as_of=None) -> DataFrame:
    """The combined rule as a stamped blacklist, ordered by outgoing calls then key."""
    return blacklist(features, rule_combined(), as_of).orderBy(F.col("out_calls").desc(), F.col("msisdn").asc())


def strict_blacklist(features: DataFrame, single_cell: DataFrame, as_of=None, min_out_calls: int = 3,
                     min_diversity: float = 90, max_locations: int = 3, min_unique_pct: float = 50) -> DataFrame:
    """Single-cell subscribers with diverse outgoing calls.

    ``100 * callees / out_calls >= min_unique_pct`` is tested exactly, as
    ``100 * callees >= min_unique_pct * out_calls``; ``min_unique_pct = 0`` drops it.
    The single-cell list joins by key as a semi join.
    """
    cond = (
        (F.col("out_calls") >= min_out_calls)
        & ((F.col("out_diversity") >= min_diversity) | (F.col("locations") <= max_locations))
        & (F.col("callees") * 100 >= F.lit(min_unique_pct) * F.col("out_calls"))
    )
    listed = features.join(single_cell, features["msisdn"].eqNullSafe(single_cell["msisdn"]), "left_semi")
    return blacklist(listed, cond, as_of)


def vote_label(activity: DataFrame, min_votes: int = 2, min_calls: int = 50, min_short_pct: float = 60,
               max_cells: int = 3, min_devices: int = 2, min_calls_per_day: float = 20) -> DataFrame:
    """First-model label: fraud when at least ``min_votes`` of five activity conditions hold."""
    conditions = [
        F.col("calls") > min_calls,
        F.col("short_pct") > min_short_pct,
        F.col("cells") <= max_cells,
        F.col("devices") >= min_devices,
        F.col("calls_per_day") > min_calls_per_day,
    ]
    votes = sum((holds(c).cast("int") for c in conditions), F.lit(0))
    return activity.select(
        "msisdn", votes.cast("int").alias("votes"), (votes >= min_votes).cast("int").alias("label")
    )


def label_from_list(features: DataFrame, listed: DataFrame, key: str = "msisdn") -> DataFrame:
    """1 when the key equals a list key exactly as text, else 0; repeated list keys add no rows.

    The de-duplicated key list is joined with a left outer join on the key, which Spark
    broadcasts when the list is small and sort-merges otherwise.
    """
    keys = listed.select(F.col(key).cast("string").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(1))
    joined = features.join(keys, features[key] == keys["_k"], "left")
    return joined.select(
        *[features[c] for c in features.columns], F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("label")
    )
