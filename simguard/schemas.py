"""Declared schemas and ordered feature lists.

Every table is read with a declared schema; feature lists are kept once, in model
order, because the classifiers depend on column order.
"""

from pyspark.sql import types as T

# Call types as the switch writes them.
MO = "mSOriginating"
MT = "mSTerminating"

CDR_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("imsi", T.StringType()),
    T.StructField("imei", T.StringType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("lac", T.StringType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("last_lac", T.StringType()),
    T.StructField("last_cell_id", T.StringType()),
    T.StructField("calling_number", T.StringType()),
    T.StructField("called_number", T.StringType()),
    T.StructField("duration_seconds", T.LongType()),
])
CDR_COLUMNS = [f.name for f in CDR_SCHEMA.fields]

VERDICT_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

CASE_SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("added_by", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("type", T.StringType()),
])

CASE_REMOVALS_SCHEMA = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("removed_at", T.TimestampNTZType()),
    T.StructField("removed_by", T.StringType()),
])

LOOKUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "call_records": CDR_SCHEMA,
    "verdict_log": VERDICT_LOG_SCHEMA,
    "case_submissions": CASE_SUBMISSIONS_SCHEMA,
    "case_removals": CASE_REMOVALS_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
}

# The 16 subscriber features, in model order.
SUBSCRIBER_FEATURES = [
    "out_calls", "in_calls", "out_secs", "in_secs", "out_avg_secs", "in_avg_secs",
    "out_diversity", "in_diversity", "locations", "out_locations", "in_locations",
    "active_hours", "devices", "callees", "callers", "active_days",
]
SUBSCRIBER_DOUBLE_FEATURES = {"out_avg_secs", "in_avg_secs", "out_diversity", "in_diversity"}

# The five volume-profile measures.
VOLUME_FEATURES = ["calls", "total_secs", "avg_secs", "short_pct", "all_callees"]

# The 12 activity features of the first classifier, in model order.
ACTIVITY_FEATURES = [
    "calls", "total_secs", "avg_secs", "short_pct", "all_callees", "devices",
    "cells", "areas", "active_days", "calls_per_day", "span_hours", "out_pct",
]
ACTIVITY_DOUBLE_FEATURES = {"avg_secs", "short_pct", "calls_per_day", "span_hours", "out_pct"}

# The 13 inputs of the outlier ensemble: subscriber features 1-11 plus two volume totals.
OUTLIER_FEATURES = SUBSCRIBER_FEATURES[:11] + ["calls", "total_secs"]


def feature_struct(features, doubles) -> T.StructType:
    """Schema of a per-subscriber feature table."""
    fields = [T.StructField("msisdn", T.StringType())]
    for name in features:
        fields.append(T.StructField(name, T.DoubleType() if name in doubles else T.LongType()))
    return T.StructType(fields)


SUBSCRIBER_FEATURES_SCHEMA = feature_struct(SUBSCRIBER_FEATURES, SUBSCRIBER_DOUBLE_FEATURES)
