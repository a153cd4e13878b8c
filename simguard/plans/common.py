"""Inputs shared by the jobs: the call table and the materialised feature table.

The 16-feature aggregate is the expensive step; rules, reports, splits and models
all read its output. It is built once per version of the call table and stored,
and later jobs reuse it while the call table's files are unchanged. A rebuild
writes a new folder and then moves a pointer, so readers never see half a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simguard.functions.ordering import global_rank
from simguard.operators.features import (
    activity_from_profile,
    outlier_from_profile,
    partitions_for,
    profile_aggregates,
    spread_rows,
    subscriber_features,
    volume_from_profile,
)
from simguard.schemas import SUBSCRIBER_FEATURES_SCHEMA
from simguard.session import dataset_root, least_shuffle_partitions
from simguard.sources.tables import (
    fingerprint,
    path_exists,
    read_marker,
    read_table,
    table_path,
    write_clustered,
    write_marker,
)

# The stored table adds each subscriber's all-type measures (see
# simguard.operators.features.profile_aggregates): the volume, activity and outlier
# feature sets derive from them, and the latest event time stamps detection runs,
# all without another scan of the call table.
STORED_FEATURES_SCHEMA = T.StructType(SUBSCRIBER_FEATURES_SCHEMA.fields + [
    T.StructField("calls", T.LongType()),
    T.StructField("dur_sum", T.LongType()),
    T.StructField("dur_n", T.LongType()),
    T.StructField("short_calls", T.LongType()),
    T.StructField("all_callees", T.LongType()),
    T.StructField("cells", T.LongType()),
    T.StructField("areas", T.LongType()),
    T.StructField("first_at", T.TimestampNTZType()),
    T.StructField("last_at", T.TimestampNTZType()),
])
# Bumped whenever the stored columns change, so an older stored table is rebuilt.
LAYOUT = 3

# The antenna under watch for single-cell (SIM-box rack) detection, as "lac-cell_id".
WATCHED_CELL = "316-51999"


def stored_ranking(spark: SparkSession, data_dir: str, name: str, build, order: list[Column]) -> DataFrame:
    """The rows of ``build()`` with their rank along ``order``, stored once per version of the call table.

    Each file holds a run of ranks, so any page of the ranking reads one or two files.
    """
    return materialized(spark, data_dir, f"ranking_{name}", ["call_records"], lambda: global_rank(build(), order))


def load_cdr(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The call-record table with its declared schema."""
    return read_table(spark, data_dir, "call_records", columns)


def _feature_pointer(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/subscriber_features/current.json"


def build_feature_table(spark: SparkSession, data_dir: str) -> str:
    """Aggregate the call table into the feature table and publish it; returns the new table path.

    The table is written range-partitioned and sorted by msisdn (key lookups skip
    files by min/max statistics), and a second copy ordered by out_calls descending
    serves top-k pages; its Bloom filters let key lookups skip files there too.
    """
    fp = fingerprint(spark, table_path(data_dir, "call_records"))
    base = f"{dataset_root(spark, data_dir)}/subscriber_features"
    version = f"{base}/v-{fp}-{uuid.uuid4().hex[:8]}"
    calls = load_cdr(spark, data_dir)
    partitions = partitions_for(calls)
    features = subscriber_features(spread_rows(calls, partitions), extra=profile_aggregates())
    # The distinct values are exchanged once more after that, in partitions that must grow in number with the calls too.
    with least_shuffle_partitions(spark, partitions):
        write_clustered(features, f"{version}/by_msisdn", ["msisdn"])
    stored = spark.read.schema(STORED_FEATURES_SCHEMA).parquet(f"{version}/by_msisdn")
    write_clustered(stored, f"{version}/by_out_calls", [F.col("out_calls").desc(), F.col("msisdn")], key="msisdn")
    write_marker(spark, _feature_pointer(spark, data_dir), {"fingerprint": fp, "path": version, "layout": LAYOUT})
    return version


def _stored(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    marker = read_marker(spark, _feature_pointer(spark, data_dir))
    fp = fingerprint(spark, table_path(data_dir, "call_records"))
    if (not marker or marker.get("fingerprint") != fp or marker.get("layout") != LAYOUT
            or not path_exists(spark, f"{marker['path']}/{layout}")):
        path = build_feature_table(spark, data_dir)
    else:
        path = marker["path"]
    return spark.read.schema(STORED_FEATURES_SCHEMA).parquet(f"{path}/{layout}")


def feature_table(spark: SparkSession, data_dir: str, layout: str = "by_msisdn") -> DataFrame:
    """The stored feature table of the current call table, built first when missing or stale."""
    return _stored(spark, data_dir, layout).select(*SUBSCRIBER_FEATURES_SCHEMA.fieldNames())


def profile_table(spark: SparkSession, data_dir: str, layout: str = "by_msisdn") -> DataFrame:
    """The stored table with the 16 features and the all-type measures behind the other feature sets."""
    return _stored(spark, data_dir, layout)


def volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subscriber volume profile (all record types), derived from the stored table."""
    return volume_from_profile(profile_table(spark, data_dir))


def activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 activity features, derived from the stored table."""
    return activity_from_profile(profile_table(spark, data_dir))


def outlier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 outlier-ensemble inputs, derived from the stored table."""
    return outlier_from_profile(profile_table(spark, data_dir))


def data_end(spark: SparkSession, data_dir: str):
    """The latest event time of the call table, the default stamp of a detection run."""
    return _stored(spark, data_dir, "by_msisdn").agg(F.max("last_at")).first()[0]


def resolve_as_of(spark: SparkSession, data_dir: str, as_of):
    """``as_of`` when given, else the end of the data."""
    return as_of if as_of is not None else data_end(spark, data_dir)


def materialized(spark: SparkSession, data_dir: str, name: str, inputs: list[str], build,
                 version: int = 1) -> DataFrame:
    """A stored result of ``build()`` for the current version of the ``inputs`` tables.

    The result is written once under the storage root, keyed by the inputs'
    fingerprints, and read back by every later job; a changed input file gives a
    new key and a fresh build, and so does a new ``version`` of the build itself.
    Writing it also cuts the lineage of long jobs.
    """
    key = f"v{version}-" + "-".join(fingerprint(spark, table_path(data_dir, t))[:8] for t in inputs)
    path = f"{dataset_root(spark, data_dir)}/{name}/{key}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
