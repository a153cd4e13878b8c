"""Global ranks and running sums without a single-task window.

A window ordered over a whole table, with no partition, runs in one task. These
helpers range-partition the rows on the order instead, number or sum each range
in its own task, and add the totals of all earlier ranges, taken from a table with
one row per range. That table is bounded by the number of ranges, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.session import checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def _ranged(df: DataFrame, order: list[Column], by: list[str], partitions: int | None) -> DataFrame:
    keys = [F.col(c).asc_nulls_first() for c in by] + order
    return df.repartitionByRange(_partitions(df, partitions), *keys).withColumn("_part", F.spark_partition_id())


def running_sums(df: DataFrame, order: list[Column], values: list[str], by: list[str] | None = None,
                 partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``values`` along ``order`` (within each ``by`` group).

    ``order`` must be a total order within a group for the sums to be deterministic.
    Also adds ``<prefix>rows``, the 1-based position of the row within its group.

    The range bounds come from a sample, so a second evaluation of the range
    exchange could place rows differently; the per-range sums are therefore
    checkpointed once, and both the per-range totals and the final rows are read
    from that one copy.
    """
    by = by or []
    checkpoint_dir(df.sparkSession)
    ranged = _ranged(df.withColumn("_one", F.lit(1)), order, by, partitions)
    sums = values + ["_one"]
    within = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"_loc_{v}") for v in sums]).checkpoint()
    part_totals = local.groupBy(*by, "_part").agg(*[F.max(f"_loc_{v}").alias(f"_pt_{v}") for v in sums])
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        *by, "_part", *[F.coalesce(F.sum(f"_pt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in sums]
    )
    # One row per (group, range): small enough to broadcast.
    joined = local.join(F.broadcast(offsets), [*by, "_part"], "inner")
    result = joined.select(
        *df.columns,
        *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}") for v in values],
        (F.col("_loc__one") + F.col("_off__one")).cast("long").alias(f"{prefix}rows"),
    )
    return result


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position along a total ``order`` (end the order with a unique key).

    The rows are exchanged once, by range. Their place within a range comes from
    ``monotonically_increasing_id``, which holds the partition in its upper bits and
    the row number in its lower 33; the sizes of the earlier ranges complete it. The
    checkpoint makes sizes and rows come from one evaluation of the range bounds.
    """
    checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftrightunsigned("_place", 33)))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the partition count, whatever the data.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (within + F.col("_before") + 1).cast("long").alias(name)))
