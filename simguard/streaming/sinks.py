"""Idempotent sinks for stateful streaming queries.

Aggregations in ``update`` mode emit, per micro-batch, the rows whose value
changed. :func:`update_log` stores each micro-batch's rows under its own batch id,
replacing an earlier write of the same id, so a batch replayed after a failure
writes the same folder again instead of adding rows. :func:`latest` reads the
current value of each key: the row of the largest batch id, picked with ``max_by``,
which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simguard.sources.tables import path_exists

BATCH = "batch_id"


def update_log(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written by :func:`update_log`, with its ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The last written row of each key (NULL keys group together)."""
    log = read_log(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
