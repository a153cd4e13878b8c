"""Shards along a Hilbert curve through several metadata dimensions.

Each dimension is quantised to the same number of equally filled steps that keep its
order, the steps are the coordinates of a grid, and rows are sorted by the position of
their cell on a Hilbert curve. Runs of the curve cover compact boxes of the grid, so a
file that holds one run has narrow value ranges in all dimensions at once, and a filter
on any of them skips most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.functions.columns import one_row
from simguard.functions.ordering import global_rank, running_sums

BITS = 8
LAWS = ("rows", "bytes")


def _curve_table(dims: int) -> tuple[list[int], list[int]]:
    """For each state and corner of a cell: its place on the curve, and the state within it.

    A state is an entry corner and a direction; places follow the reflected Gray code.
    """
    full, states = (1 << dims) - 1, {(0, 0): 0}
    places: list[int] = []
    following: list[int] = []

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & full

    todo = [(0, 0)]
    for entry, direction in todo:
        for corner in range(full + 1):
            coded = turn(corner ^ entry, -(direction + 1))
            place = next(i for i in range(full + 1) if gray(i) == coded)
            start = gray(2 * ((place - 1) // 2)) if place else 0
            odd = place if place % 2 else place - 1
            step = (~odd & (odd + 1)).bit_length() - 1 if place else 0
            state = (entry ^ turn(start, direction + 1), (direction + step + 1) % dims)
            if state not in states:
                states[state] = len(states)
                todo.append(state)
            places.append(place)
            following.append(states[state])
    return places, following


def curve_position(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell, given by one integer of ``bits`` bits for each dimension."""
    dims = len(coordinates)
    places, following = (F.array(*[F.lit(x) for x in table]) for table in _curve_table(dims))
    corners = F.array(*[
        reduce(lambda a, b: a.bitwiseOR(b),
               [F.shiftleft(F.shiftright(c.cast("int"), bit).bitwiseAND(F.lit(1)), k) for k, c in enumerate(coordinates)])
        for bit in reversed(range(bits))])

    def step(state: Column, corner: Column) -> Column:
        at = state["state"] * (1 << dims) + corner + 1
        return F.struct((F.shiftleft(state["position"], dims) + F.element_at(places, at)).alias("position"),
                        F.element_at(following, at).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("position"), F.lit(0).alias("state"))
    return F.aggregate(corners, start, step, lambda state: state["position"])


def _steps(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Each distinct value of ``column`` with its step: the share of rows before it, in 2**bits parts."""
    counts = rows.groupBy(column).agg(F.count("*").alias("_n"))
    placed = running_sums(counts, [F.col(column).asc_nulls_first()], ["_n"])
    total = one_row(counts.agg(F.sum("_n").alias("n")))["n"] or 1
    return placed.select(F.col(column).alias("_value"),
                         F.floor((F.col("cum__n") - F.col("_n")) * (1 << bits) / F.lit(total)).cast("int").alias("_step"))


def curve_shards(rows: DataFrame, dimensions: list[str], key: str, size: str, shards: int = 8, law: str = "rows",
                 bits: int = BITS) -> DataFrame:
    """Add ``position`` (on the curve), ``shard`` (from 0) and ``slot`` (gapless within the shard, from 0).

    ``law`` 'rows' makes shards whose row counts differ by one at most, 'bytes' shards
    with near equal sums of ``size``. Nulls are the first step of a dimension; rows with
    equal dimensions follow ``key``. Rows that agree in all columns may change places.
    An empty table gives an empty result.
    """
    if law not in LAWS:
        raise ValueError(f"law must be one of {LAWS}")
    stepped, names = rows, []
    for k, column in enumerate(dimensions):
        values = _steps(rows, column, bits).toDF(f"_v{k}", f"_c{k}")
        stepped = stepped.join(values, F.col(column).eqNullSafe(F.col(f"_v{k}"))).drop(f"_v{k}")
        names.append(f"_c{k}")
    placed = stepped.withColumn("position", curve_position([F.col(c) for c in names], bits)).drop(*names)
    order = [F.col("position"), F.col(key).asc_nulls_first()]
    if law == "rows":
        total = rows.count()
        ranked = global_rank(placed, order, "_rank").withColumn("_rank", F.col("_rank") - 1)
        shard = F.floor(F.col("_rank") * shards / F.lit(max(total, 1)))
        first = F.ceil(F.col("shard") * total / F.lit(shards))
        return ranked.withColumn("shard", shard.cast("int")).withColumn(
            "slot", (F.col("_rank") - first).cast("long")).drop("_rank")
    total = one_row(rows.agg(F.sum(size).alias("n")))["n"] or 1
    ranked = running_sums(placed, order, [size], prefix="_cum_")
    middle = F.col(f"_cum_{size}") - F.col(size) / 2
    ranked = ranked.withColumn("shard", F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
    starts = ranked.groupBy("shard").agg(F.min("_cum_rows").alias("_first"))
    return ranked.join(F.broadcast(starts), "shard").withColumn(
        "slot", F.col("_cum_rows") - F.col("_first")).select(*placed.columns, "shard", "slot")


def write_shards(docs: DataFrame, placed: DataFrame, key: str, path: str, files: int) -> None:
    """Write the documents into one folder for each shard, in about ``files`` files of near equal row counts.

    Each file holds one run of the curve, so a filter on a dimension skips most files by
    their statistics. ``key`` must be unique; rows without one are left out.
    """
    (docs.join(placed.select(key, "shard", "slot"), key).repartitionByRange(files, "shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark, data_dir: str) -> DataFrame:
    """Eight shards of the ``documents`` table by source, language and size, with equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return curve_shards(docs, ["source", "lang", "size"], "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "position")
