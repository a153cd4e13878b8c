"""Structured Streaming jobs over arriving call-record and verdict files.

Every query reads with the declared schema, keeps its progress in a checkpoint
under the storage root and runs with an ``availableNow`` trigger: it takes every
file present, stops, and on the next start resumes after the last committed
micro-batch. Where a micro-batch does much work besides reading, it takes files up to
``BATCH_BYTES``, unless a job is given a number of files. Stateful results go to idempotent sinks (see
:mod:`simguard.streaming.sinks`), so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simguard.operators import incremental as inc
from simguard.operators import review as rv
from simguard.operators.rules import DEFAULT_RULES, apply_rules
from simguard.plans.cdr_jobs import CDR_LOAD_SQL, VOLUME_PROFILE_SQL
from simguard.schemas import TABLE_SCHEMAS
from simguard.session import dataset_root
from simguard.sources.cdr_load import call_record_stream, file_stream, ingest, read_call_table
from simguard.sources.tables import table_path
from simguard.streaming.sinks import latest, read_log, run_available, update_log

STREAMING_VOLUME_ALERTS_SQL = f"""
SELECT msisdn, calls FROM ({VOLUME_PROFILE_SQL}) v WHERE calls > 50 AND msisdn IS NOT NULL
"""

STREAMING_DAILY_TRAFFIC_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, call_type, count(*) AS records
FROM call_records WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

CDR_STREAM_INGEST_SQL = CDR_LOAD_SQL

# Call files of one micro-batch. Each one has a fixed cost, so small files are taken together.
BATCH_BYTES = 1 << 30

COUNTS_SCHEMA = T.StructType([T.StructField("msisdn", T.StringType()), T.StructField("calls", T.LongType())])
ALERT_SCHEMA = T.StructType(COUNTS_SCHEMA.fields + [T.StructField("alerted_at", T.TimestampType())])
TRAFFIC_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("call_type", T.StringType()),
                               T.StructField("records", T.LongType())])
MATCH_SCHEMA = T.StructType([T.StructField("msisdn", T.StringType()), T.StructField("rule", T.StringType()),
                             T.StructField("matched_at", T.TimestampType())])
VERDICT_SCHEMA = T.StructType([f for f in TABLE_SCHEMAS["verdict_log"].fields])


def _root(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/streams/{name}"


def cdr_stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving call-record files to the date-partitioned call table.

    The file source's log and the file sink's commit log make each file land exactly
    once, however often the query is stopped and started again.
    """
    root = _root(spark, data_dir, "cdr_ingest")
    query = ingest(spark, table_path(data_dir, "call_records"), f"{root}/table", f"{root}/checkpoint",
                   max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=BATCH_BYTES)
    run_available(query)
    return read_call_table(spark, f"{root}/table")


def streaming_volume_alerts(spark: SparkSession, data_dir: str, min_calls: int = 50) -> DataFrame:
    """Running record count per subscriber; an alert the first time a count passes ``min_calls``.

    The count is a JVM streaming aggregate in ``update`` mode. Each micro-batch
    stores its changed counts above the threshold, and the keys among them that no
    earlier micro-batch alerted on become that batch's alerts. Returns every alerted
    subscriber with its current count.
    """
    root = _root(spark, data_dir, "volume_alerts")
    counts_path, alerts_path = f"{root}/counts", f"{root}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        over = batch.filter(F.col("calls") > min_calls).persist()
        update_log(counts_path)(over, batch_id)
        earlier = read_log(spark, alerts_path, ALERT_SCHEMA).filter(F.col("batch_id") < batch_id).select("msisdn")
        fresh = over.join(earlier, "msisdn", "left_anti").withColumn("alerted_at", F.current_timestamp())
        update_log(alerts_path)(fresh, batch_id)
        over.unpersist()

    rows = call_record_stream(spark, table_path(data_dir, "call_records")).select("msisdn")
    counts = rows.filter(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(F.count(F.lit(1)).alias("calls"))
    query = (counts.writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return latest(spark, counts_path, COUNTS_SCHEMA, ["msisdn"])


def streaming_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts raised so far by :func:`streaming_volume_alerts`: one per subscriber, with its count then."""
    return latest(spark, f"{_root(spark, data_dir, 'volume_alerts')}/alerts", ALERT_SCHEMA, ["msisdn"])


def streaming_daily_traffic(spark: SparkSession, data_dir: str, lateness: str = "7 days") -> DataFrame:
    """Records per calendar day and call type over the call stream, counting rows up to ``lateness`` late.

    Day windows are an event-time aggregate with a watermark, so state for days
    older than the lateness bound is dropped instead of growing forever.
    """
    root = _root(spark, data_dir, "daily_traffic")
    rows = call_record_stream(spark, table_path(data_dir, "call_records")).select("timestamp", "call_type")
    # Watermarks need a zoned timestamp: read the wall clock as UTC, so day windows fall on calendar days
    # whatever the session time zone, and turn window starts back into dates without a zone.
    wall_micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `timestamp`)")
    events = rows.filter(F.col("timestamp").isNotNull()).withColumn("event_time", F.timestamp_micros(wall_micros))
    day = F.expr("date_from_unix_date(CAST(unix_micros(window.start) DIV 86400000000 AS INT))")
    daily = (events.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 day"), "call_type").agg(F.count(F.lit(1)).alias("records"))
             .select(day.alias("day"), "call_type", "records"))
    query = (daily.writeStream.outputMode("update").foreachBatch(update_log(f"{root}/counts"))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return latest(spark, f"{root}/counts", TRAFFIC_SCHEMA, ["day", "call_type"])


def streaming_verdict_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current verdict per subscriber over the verdict stream: largest valid ``seq`` wins, in any arrival order.

    Rejected rows go to a quarantine table through an exactly-once file sink; valid
    rows feed a ``max_by(seq)`` aggregate, so an older write arriving late never
    replaces a newer one.
    """
    root = _root(spark, data_dir, "verdict_state")
    stream = rv.verdict_validity(file_stream(spark, table_path(data_dir, "verdict_log"), VERDICT_SCHEMA))
    quarantine = (stream.filter(~F.col("_valid")).drop("_valid").writeStream.format("parquet")
                  .option("checkpointLocation", f"{root}/quarantine_checkpoint").trigger(availableNow=True)
                  .start(f"{root}/quarantine"))
    cols = rv.VERDICT_COLUMNS
    state = (stream.filter(F.col("_valid")).groupBy("msisdn")
             .agg(F.max_by(F.struct(*cols[1:]), F.col("seq")).alias("_v"))
             .select("msisdn", *[F.col(f"_v.{c}").alias(c) for c in cols[1:]]))
    query = (state.writeStream.outputMode("update").foreachBatch(update_log(f"{root}/state"))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(quarantine)
    run_available(query)
    schema = T.StructType([VERDICT_SCHEMA[c] for c in cols])
    return latest(spark, f"{root}/state", schema, ["msisdn"])


def streaming_subscriber_features(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The 16 features maintained over the call stream, distinct counts exact.

    Each micro-batch is merged into the mergeable feature state (additive sums plus
    the distinct triples behind each distinct count) under its batch id, so a
    replayed micro-batch is not counted twice.
    """
    root = _root(spark, data_dir, "subscriber_features")
    state_dir = f"{root}/state"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        inc.apply_batch(spark, state_dir, batch, f"b{batch_id}")

    stream = call_record_stream(spark, table_path(data_dir, "call_records"), max_files_per_trigger, BATCH_BYTES)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    return inc.features_from_state(spark, state_dir).drop("bucket")


def _matches(features: DataFrame) -> DataFrame:
    """(msisdn, rule) for every rule that a subscriber matches."""
    names = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in DEFAULT_RULES]), lambda r: r.isNotNull())
    return apply_rules(features).select("msisdn", F.explode(names).alias("rule"))


def _same_match(left: DataFrame, right: DataFrame):
    return left["msisdn"].eqNullSafe(right["_m"]) & (left["rule"] == right["_r"])


def streaming_rule_flags(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit a subscriber once per detection rule, when its features over the call stream first match it.

    Each micro-batch updates the mergeable feature state and evaluates the rules in the
    buckets of subscribers that it touched. Emissions are stored under the batch id, so a replayed
    micro-batch replaces its own. Returns every emission and whether the rule still matches.
    """
    root = _root(spark, data_dir, "rule_flags")
    state_dir, emitted_path = f"{root}/state", f"{root}/emitted"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = inc.apply_batch(spark, state_dir, batch, f"b{batch_id}")
        found = _matches(inc.features_from_state(spark, state_dir, touched))
        earlier = read_log(spark, emitted_path, MATCH_SCHEMA).filter(F.col("batch_id") < batch_id).select(
            F.col("msisdn").alias("_m"), F.col("rule").alias("_r"))
        fresh = found.join(earlier, _same_match(found, earlier), "left_anti")
        update_log(emitted_path)(fresh.withColumn("matched_at", F.current_timestamp()), batch_id)

    stream = call_record_stream(spark, table_path(data_dir, "call_records"), max_files_per_trigger, BATCH_BYTES)
    run_available(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
                  .trigger(availableNow=True).start())
    emitted = read_log(spark, emitted_path, MATCH_SCHEMA).select("msisdn", "rule")
    now = _matches(inc.features_from_state(spark, state_dir)).select(F.col("msisdn").alias("_m"), F.col("rule").alias("_r"))
    return emitted.join(now, _same_match(emitted, now), "left").select(
        "msisdn", "rule", F.col("_r").isNotNull().alias("matches_now"))
