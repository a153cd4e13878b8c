"""Reading and writing tables.

Inputs are read with their declared schema, so a missing or retyped column fails
at once instead of being inferred. Writers replace a table whole, or write a new
versioned folder when a job must never overwrite what it reads.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simguard.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


_made: set[str] = set()


def made_here(path: str) -> str:
    """Note that this process is about to write the new folder ``path``, so that it may remove it later."""
    _made.add(path)
    return path


def remove_made_here(spark: SparkSession, *paths: str) -> None:
    """Remove folders that this process has written and nothing refers to; all others stay."""
    for path in _made.intersection(paths):
        fs, hpath = _hadoop_path(spark, path)
        fs.delete(hpath, True)
        _made.discard(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of every file under ``path`` (name, length, modification time).

    A stored result derived from ``path`` is reused only while the digest matches.
    """
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    entries.sort()
    return hashlib.sha1("\n".join(entries).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a named Parquet table with its declared schema; fails clearly when it is absent."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Scan a database table or ``(SELECT ...) alias`` query over JDBC.

    With ``partition_column`` and its bounds the read is split into ``partitions``
    range queries that run in parallel tasks; without them one task reads
    everything, which only suits small tables. Column selections and simple filters
    on the result are pushed into the database query by Spark.
    """
    options = dict(properties or {})
    if partition_column is not None:
        if lower is None or upper is None or not partitions:
            raise ValueError("a partitioned JDBC read needs lower, upper and partitions")
        options.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                       numPartitions=str(partitions))
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
    return df.select(*columns) if columns else df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with the rows of ``df`` (drop, create and insert)."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).mode(
        "overwrite").save()


CSV_TEXT = {"nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Line breaks and backslashes as files hold them, so that each row stays on its line and no text looks like NULL.
CSV_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}


def _csv_texts(df: DataFrame, read: bool) -> DataFrame:
    """``df`` with its texts as files hold them, or back from that form."""
    def changed(name: str):
        column = F.col(f"`{name}`")
        if not read:
            for char, escaped in CSV_ESCAPES.items():
                column = F.replace(column, F.lit(char), F.lit(escaped))
            return column.alias(name)
        # A doubled backslash steps aside first, as it could be followed by an n.
        column = F.replace(column, F.lit("\\\\"), F.lit("\0"))
        for char in "\n", "\r":
            column = F.replace(column, F.lit(CSV_ESCAPES[char]), F.lit(char))
        return F.replace(column, F.lit("\0"), F.lit("\\")).alias(name)

    return df.select(*[changed(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema, as :func:`write_csv` writes them."""
    rows = spark.read.options(**CSV_TEXT).option("header", True).option("mode", "FAILFAST").schema(schema).csv(path)
    return _csv_texts(rows, read=True)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files with no index column, replacing the folder.

    Texts come back as they were, if they hold no NUL character: NULL is written as ``\\N``, line
    breaks as ``\\n`` and ``\\r``, and a backslash as two.
    """
    _csv_texts(df, read=False).write.mode("overwrite").options(**CSV_TEXT).option("header", True).csv(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table whole, also when ``df`` is empty (the schema is still written)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, by: list[str], files: int | None = None, key: str | None = None) -> None:
    """Lay a table out range-partitioned and sorted on ``by``.

    Parquet row-group min/max statistics then let key lookups and top-k scans skip
    most files, which is what an index on those columns bought the original database.
    A Bloom filter on ``key`` does the same for single keys in a table with another order.
    """
    n = files or max(1, df.sparkSession.sparkContext.defaultParallelism)
    bloom = {f"parquet.bloom.filter.enabled#{key}": "true"} if key else {}
    df.repartitionByRange(n, *by).sortWithinPartitions(*by).write.mode("overwrite").options(**bloom).parquet(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small record table (one row) as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records back with a declared schema; indented (multi-line) documents work too."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON marker file atomically enough for job bookkeeping (create, then rename)."""
    fs, hpath = _hadoop_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(json.dumps(payload, sort_keys=True).encode()))
    out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    fs.rename(tmp, hpath)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a marker written by :func:`write_marker`, or None when absent."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(lines))


def write_indented_json(df: DataFrame, path: str) -> None:
    """Write a record table as indented JSON documents, one file for each row, for people to read."""
    text = df.select(F.to_json(F.struct("*"), {"pretty": "true"}))
    text.coalesce(1).write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
