"""Session and storage helpers.

Jobs that write tables (feature tables, blacklists, models, stream state) keep them
under one storage root. The root is the shared folder the cluster names in
``spark.checkpoint.dir``; ``simguard.storage.root`` overrides it. Only a local-mode
session without either setting gets a fresh temporary folder, so tests and
notebooks work out of the box while cluster jobs never write to machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROOT_CONF = "simguard.storage.root"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_partitions_held = threading.Lock()


def build_session(master: str = "local[*]", app_name: str = "simguard", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect: AQE on, UTC session zone, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def least_shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Jobs started inside shuffle to at least ``least`` partitions, whatever the session's setting.

    With a fixed number, what one task holds grows with the input. Adaptive execution joins
    partitions that turn out small. One caller at a time, so that the setting comes back right.
    """
    with _partitions_held:
        before = spark.conf.get(PARTITIONS_CONF)
        spark.conf.set(PARTITIONS_CONF, str(max(least, int(before))))
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_CONF, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder of the cluster")
        configured = tempfile.mkdtemp(prefix="simguard-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Root folder for the tables, models and stream state the jobs write."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = os.path.dirname(checkpoint_dir(spark).rstrip("/"))
    root = base.rstrip("/") + "/simguard"
    spark.conf.set(ROOT_CONF, root)
    return root


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Storage folder for the outputs derived from one input folder."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{tag}"


def new_run_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path no earlier run has used, for outputs that must never overwrite what they read."""
    return f"{dataset_root(spark, data_dir)}/{name}/run-{uuid.uuid4().hex[:12]}"
