"""Intermediate tables in the cluster's shared folder.

A written table cuts lineage and outlives lost executors. The folder is the one the
session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from simguard.session import storage_root

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_path(spark: SparkSession, name: str) -> str:
    """A shared path that no earlier call has returned."""
    return f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written copy."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[saved] = path
    return saved


def discard(*tables: DataFrame) -> None:
    """Delete tables that nothing reads any more; only those that ``save`` returned in this process are touched."""
    for table in tables:
        path = _written.pop(table, None)
        if path:
            jvm = table.sparkSession._jvm
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(where, True)
