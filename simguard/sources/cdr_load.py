"""Loading call-record files into the date-partitioned call-event table.

Loading runs as a Structured Streaming query with an ``availableNow`` trigger: the
file source records which input files it has taken, and the file sink commits each
micro-batch to its own log, so a rerun on the same files adds nothing and a load
stopped half-way resumes without losing or doubling rows. Readers of the table see
only committed files. Every row is kept unchanged; ``call_date`` is the date of its
own timestamp, so late rows land in their own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simguard.schemas import CDR_SCHEMA
from simguard.sources.tables import is_file, table_path

CALL_TABLE_SCHEMA = T.StructType(CDR_SCHEMA.fields + [T.StructField("call_date", T.DateType())])


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files as a stream, with a declared schema (no inference).

    ``source`` is a folder that files land in, or a single file; a single file is
    watched through its folder with a file-name filter. A micro-batch takes every new
    file, or those within one of the two limits.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def call_record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Arriving call-record files as a stream with the declared 12-column schema."""
    return file_stream(spark, source, CDR_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def with_call_date(df: DataFrame) -> DataFrame:
    """Add ``call_date``, the date of the event time (NULL when the time is NULL)."""
    return df.withColumn("call_date", F.to_date("timestamp"))


def ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
           max_files_per_trigger: int | None = None, available_now: bool = True, max_bytes_per_trigger: int | None = None):
    """Start the ingest query: arriving files appended to ``target``, partitioned by ``call_date``.

    With ``available_now`` the query takes every file present and stops; otherwise it
    keeps running and picks up new files as they arrive. Returns the streaming query.
    """
    stream = with_call_date(call_record_stream(spark, source, max_files_per_trigger, max_bytes_per_trigger))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("call_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def read_call_table(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of the call-event table."""
    return spark.read.schema(CALL_TABLE_SCHEMA).parquet(target)


def load_call_records(spark: SparkSession, data_dir: str, target: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every call-record file of ``data_dir`` into ``target`` (idempotent, resumable) and return the table."""
    query = ingest(spark, table_path(data_dir, "call_records"), target, f"{target}/_checkpoint",
                   max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_call_table(spark, target)
