"""Mergeable per-subscriber state behind the 16 features, for day-by-day and streaming updates.

Exact distinct counts cannot be added up across batches as such. The state therefore
keeps the distinct ``(msisdn, kind, value)`` triples behind them (locations, hours,
handsets, callees, callers, days), and each batch counts only the triples that no
earlier batch has brought. These counts do add up, like the row counts and durations:
features come from small ``totals`` rows alone, and triples are read only to tell new
ones from known ones. For that the stored triples stream past a hash table of the batch's,
so they are never sorted and take no memory. A batch that is one whole calendar day shares
no day or hour with others, so it counts those itself, and no triples are kept for them.

Everything is stored in hash buckets of the key. A batch reads and writes the buckets
that its subscribers fall into. Each batch adds one run of files; whenever four runs of
one size have come together, they are merged into one of the next size, so a row is
rewritten as often as the logarithm of the number of batches, and few runs are read.

A small state file names the runs and the batches in them. It is replaced last: a batch
that fails halfway leaves no trace, and one that is applied again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simguard.functions.columns import exact_ratio_2dp, hour_bucket, is_mo, is_mt, location
from simguard.operators.features import partitions_for, spread_rows
from simguard.session import least_shuffle_partitions
from simguard.sources.tables import made_here, read_marker, remove_made_here, write_marker

DUR = "duration_seconds"
BUCKETS = 16
RUNS_OF_A_SIZE = 4

SUMS = ["out_calls", "in_calls", "out_dur_sum", "out_dur_n", "in_dur_sum", "in_dur_n"]

# Distinct-count feature -> kind of triple it counts.
DISTINCT_KINDS = {
    "locations": "loc",
    "out_locations": "out_loc",
    "in_locations": "in_loc",
    "active_hours": "out_hour",
    "devices": "imei",
    "callees": "callee",
    "callers": "caller",
    "active_days": "day",
}

CALL_COLUMNS = ["msisdn", "timestamp", "call_type", DUR, "lac", "cell_id", "imei", "called_number", "calling_number"]
KEY = [T.StructField("msisdn", T.StringType())]
BUCKET = [T.StructField("bucket", T.IntegerType())]
TOTALS_SCHEMA = T.StructType(KEY + [T.StructField(c, T.LongType()) for c in [*SUMS, *DISTINCT_KINDS]] + BUCKET)
TRIPLES_SCHEMA = T.StructType(KEY + [T.StructField(c, T.StringType()) for c in ("kind", "value")] + BUCKET)


def batch_sums(cdr: DataFrame, one_day: bool = False) -> DataFrame:
    """Additive measures of one batch of call records, per subscriber.

    With ``one_day`` the active hours and days are among them: the batch has all calls of one date.
    """
    mo, mt = is_mo(), is_mt()
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("timestamp"))
    of_day = {
        "active_hours": F.bit_count(F.bit_or(F.when(mo, hour_bit))).cast("long"),
        "active_days": F.max(F.col("timestamp").isNotNull().cast("long")),
    }
    return cdr.groupBy("msisdn").agg(
        F.count(F.when(mo, 1)).alias("out_calls"),
        F.count(F.when(mt, 1)).alias("in_calls"),
        F.sum(F.when(mo, F.col(DUR))).cast("long").alias("out_dur_sum"),
        F.count(F.when(mo, F.col(DUR))).alias("out_dur_n"),
        F.sum(F.when(mt, F.col(DUR))).cast("long").alias("in_dur_sum"),
        F.count(F.when(mt, F.col(DUR))).alias("in_dur_n"),
        *[c.alias(name) for name, c in of_day.items() if one_day],
    )


def _values(one_day: bool) -> list[Column]:
    """The triples of a call; as it is outgoing or incoming, some kinds exclude each other."""
    mo, mt = is_mo(), is_mt()
    specs = [
        (F.lit("loc"), location()),
        (F.when(mo, "out_loc").when(mt, "in_loc"), location()),
        (F.lit("imei"), F.col("imei")),
        (F.when(mo, "callee").when(mt, "caller"), F.when(mo, F.col("called_number")).when(mt, F.col("calling_number"))),
    ]
    if not one_day:
        specs += [(F.when(mo, "out_hour"), hour_bucket()), (F.lit("day"), F.to_date("timestamp"))]
    return [F.struct("msisdn", kind.alias("kind"), value.cast("string").alias("value")) for kind, value in specs]


def batch_triples(cdr: DataFrame, one_day: bool = False) -> DataFrame:
    """Distinct ``(msisdn, kind, value)`` triples of one batch, each as one struct ``triple`` (NULL values are not counted)."""
    triples = cdr.select(F.explode(F.array(*_values(one_day))).alias("triple"))
    return triples.filter(F.col("triple.kind").isNotNull() & F.col("triple.value").isNotNull()).distinct()


def new_triples(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The triples of ``batch`` that are not among the stored ones.

    Structs are equal when their fields are, NULL keys included, so one exchange serves
    ``distinct`` and join. The hash table is built of the batch, not of the stored triples.
    """
    stored = known.select(F.struct("msisdn", "kind", "value").alias("stored"))
    met = batch.hint("shuffle_hash").join(stored, F.col("triple") == F.col("stored"), "left")
    return met.filter(F.col("stored").isNull()).select("triple.*")


def _state(spark: SparkSession, state_dir: str) -> dict:
    """The runs, oldest first, and the buckets that each merged batch has touched."""
    return read_marker(spark, f"{state_dir}/state.json") or {"runs": [], "batches": {}}


def _folder(state_dir: str, part: str, run: str) -> str:
    return f"{state_dir}/{part}/run={run}"


def _new_run(state_dir: str) -> str:
    run = uuid.uuid4().hex[:12]
    for part in ("totals", "triples"):
        made_here(_folder(state_dir, part, run))
    return run


def _read(spark: SparkSession, state_dir: str, runs: list[dict], part: str, schema: T.StructType, buckets: list[int] | None) -> DataFrame:
    """``totals`` or ``triples`` of the runs, restricted to the folders of ``buckets``."""
    wanted = [_folder(state_dir, part, r["run"]) for r in runs if buckets is None or set(buckets) & set(r["buckets"])]
    if not wanted:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{state_dir}/{part}").parquet(*wanted).select(*schema.names)
    return rows if buckets is None else rows.filter(F.col("bucket").isin(buckets))


def _write(rows: DataFrame, path: str) -> None:
    # Rebalancing gathers a bucket's rows into few files and still splits a very large one.
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def _added_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("bucket", "msisdn").agg(*[F.sum(c).alias(c) for c in [*SUMS, *DISTINCT_KINDS]])


def _merge_runs(spark: SparkSession, state_dir: str, runs: list[dict]) -> tuple[list[dict], list[dict]]:
    """Merge the newest runs while enough of them have one size; returns the runs to keep and those replaced."""
    replaced = []
    while len(runs) >= RUNS_OF_A_SIZE and len({r["size"] for r in runs[-RUNS_OF_A_SIZE:]}) == 1:
        old = runs[-RUNS_OF_A_SIZE:]
        replaced += old
        run = _new_run(state_dir)
        _write(_read(spark, state_dir, old, "triples", TRIPLES_SCHEMA, None), _folder(state_dir, "triples", run))
        _write(_added_up(_read(spark, state_dir, old, "totals", TOTALS_SCHEMA, None)), _folder(state_dir, "totals", run))
        runs = runs[:-RUNS_OF_A_SIZE] + [{"run": run, "size": old[0]["size"] + 1,
                                          "buckets": sorted({b for r in old for b in r["buckets"]})}]
    return runs, replaced


def apply_batch(spark: SparkSession, state_dir: str, cdr: DataFrame, batch: str, one_day: bool = False) -> list[int]:
    """Merge one batch of call records into the state under ``state_dir``; returns the buckets it touches.

    ``batch`` names it; a name that is already merged is not merged again. ``one_day`` says that
    all its calls are of one date, or have none, and that no other batch has calls of that date.
    """
    state = _state(spark, state_dir)
    if batch in state["batches"]:
        return state["batches"][batch]
    bucket = F.pmod(F.xxhash64("msisdn"), F.lit(BUCKETS)).cast("int").alias("bucket")
    run = _new_run(state_dir)
    # A stored date is cheaper to read again, by column, than to cache; a micro-batch may not be.
    rows = cdr.select(CALL_COLUMNS) if one_day else cdr.select(CALL_COLUMNS).persist()
    try:
        sizes = dict(rows.groupBy(bucket).count().collect())  # at most BUCKETS
        buckets = sorted(sizes)
        partitions = partitions_for(rows, sum(sizes.values()))
        triples = batch_triples(spread_rows(rows, partitions), one_day)
        known = _read(spark, state_dir, state["runs"], "triples", TRIPLES_SCHEMA, buckets)
        with least_shuffle_partitions(rows.sparkSession, partitions):
            _write(new_triples(triples, known).select("*", bucket), _folder(state_dir, "triples", run))
        fresh = _read(spark, state_dir, [{"run": run}], "triples", TRIPLES_SCHEMA, None)
        counts = fresh.groupBy("msisdn").agg(
            *[F.count(F.when(F.col("kind") == kind, 1)).alias(name) for name, kind in DISTINCT_KINDS.items()])
        both = batch_sums(rows, one_day).unionByName(counts, allowMissingColumns=True).select("*", bucket)
        _write(_added_up(both), _folder(state_dir, "totals", run))
    finally:
        if not one_day:
            rows.unpersist()
    runs = state["runs"] + [{"run": run, "size": 0, "buckets": buckets}]
    merged, replaced = _merge_runs(spark, state_dir, runs)
    write_marker(spark, f"{state_dir}/state.json", {"runs": merged, "batches": state["batches"] | {batch: buckets}})
    remove_made_here(spark, *[_folder(state_dir, part, r["run"]) for r in replaced for part in ("totals", "triples")])
    return buckets


def features_from_state(spark: SparkSession, state_dir: str, buckets: list[int] | None = None) -> DataFrame:
    """The 16 features from the stored state, of the subscribers in ``buckets`` only when given."""
    joined = _added_up(_read(spark, state_dir, _state(spark, state_dir)["runs"], "totals", TOTALS_SCHEMA, buckets))

    def n(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return joined.select(
        "msisdn",
        "bucket",
        n("out_calls").alias("out_calls"),
        n("in_calls").alias("in_calls"),
        n("out_dur_sum").alias("out_secs"),
        n("in_dur_sum").alias("in_secs"),
        exact_ratio_2dp("out_dur_sum", "out_dur_n").alias("out_avg_secs"),
        exact_ratio_2dp("in_dur_sum", "in_dur_n").alias("in_avg_secs"),
        exact_ratio_2dp(n("callees"), n("out_calls"), scale=100).alias("out_diversity"),
        exact_ratio_2dp(n("callers"), n("in_calls"), scale=100).alias("in_diversity"),
        *[n(name).alias(name) for name in ("locations", "out_locations", "in_locations", "active_hours",
                                           "devices", "callees", "callers", "active_days")],
    )
