"""Reproducible exact train/test splits, class balance and class weights.

Rows are ordered by a seeded hash of their key, and the first ``ceil(test * n)``
rows (or each class's quota) form the test side. The hash depends only on seed and
key, so the split is independent of row order and partitioning, and the sizes are
exact where ``randomSplit`` and ``sampleBy`` are only approximate. Positions come
from the range-partitioned ranking, never a single-task window.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.functions.columns import exact_ratio_2dp, one_row
from simguard.functions.ordering import global_rank

NULL_KEY = "<null>"


def key_hash(key: str, seed: int) -> Column:
    """A 60-bit uniform hash of ``seed:key`` (md5), stable across engines and runs."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key), F.lit(NULL_KEY)))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def test_quota(n: int, test: float) -> int:
    """ceil(test * n) in exact arithmetic (0.3 * 10 is 3, not 3.0000000000000004)."""
    frac = Fraction(str(test)) if isinstance(test, float) else Fraction(test)
    return -((-frac.numerator * n) // frac.denominator)


def class_quotas(sizes: dict, test: float) -> dict:
    """Share ceil(test * n) test rows among classes by largest remainder; ties go to the larger class."""
    frac = Fraction(str(test)) if isinstance(test, float) else Fraction(test)
    total = test_quota(sum(sizes.values()), test)
    exact = {c: frac * n for c, n in sizes.items()}
    quotas = {c: int(v.numerator // v.denominator) for c, v in exact.items()}
    extra = total - sum(quotas.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quotas[c]), -sizes[c], str(c)))
    for c in order[:extra]:
        quotas[c] += 1
    return quotas


def _positions(df: DataFrame, key: str, seed: int, first: list[str] | None = None) -> DataFrame:
    """Add ``_pos``, the 1-based place of each row by the columns ``first``, then by hash."""
    order = [F.col(c).asc_nulls_first() for c in first or []] + [F.col("_h"), F.col(key).asc_nulls_first()]
    return global_rank(df.withColumn("_h", key_hash(key, seed)), order, "_pos")


def random_split(df: DataFrame, key: str = "msisdn", test: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test * n) rows are 'test', the rest 'train'."""
    n = df.count()
    quota = test_quota(n, test)
    ranked = _positions(df, key, seed)
    return ranked.select(*df.columns, F.when(F.col("_pos") <= quota, "test").otherwise("train").alias("split"))


def stratified_split(df: DataFrame, label: str = "label", key: str = "msisdn", test: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` keeping each class's share: quotas by largest remainder, then hash order within class.

    The class sizes (one row per class) are the only values brought to the driver. Rows
    without a label are a class of their own.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = class_quotas(sizes, test)
    # Classes follow one another in the ranking, so each one's test rows end a quota after its start.
    ends, start = [], 0
    for c in sorted(sizes, key=lambda c: (c is not None, c)):
        ends.append((c, start + quotas[c]))
        start += sizes[c]
    ends = df.sparkSession.createDataFrame(ends, f"_class {dict(df.dtypes)[label]}, _end long")
    ranked = _positions(df, key, seed, first=[label]).join(F.broadcast(ends), F.col(label).eqNullSafe(F.col("_class")))
    split = F.when(F.col("_pos") <= F.col("_end"), "test").otherwise("train").alias("split")
    return ranked.select(*df.columns, split)


def class_balance(df: DataFrame, label: str = "label", split: str = "split") -> DataFrame:
    """Rows and percent per label within each split and over all rows."""
    per_split = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))
    overall = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("all").alias(split), label, "rows")
    both = per_split.unionByName(overall)
    totals = both.groupBy(split).agg(F.sum("rows").alias("_total"))
    order = F.when(F.col(split) == "all", 0).when(F.col(split) == "train", 1).otherwise(2)
    return both.join(totals, split).select(
        F.col(split).alias("split"), F.col(label).cast("int").alias("label"), "rows",
        exact_ratio_2dp("rows", "_total", scale=100).alias("pct"),
    ).orderBy(order, "label")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weight per class: negatives weigh 1, positives negatives / max(positives, 1)."""
    counts = train.agg(
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"), F.count(F.when(F.col(label) == 1, 1)).alias("pos"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit(0).alias("label"), F.col("neg").alias("rows"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias("label"), F.col("pos").alias("rows"),
                 (F.col("neg") / F.greatest(F.col("pos"), F.lit(1))).cast("double").alias("weight")),
    )).alias("w")).select("w.label", "w.rows", "w.weight")


def with_class_weight(train: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Attach the class weight of each row (class counts read once, applied as literals)."""
    counts = one_row(train.agg(
        F.count(F.when(F.col(label) == 0, 1)).alias("_neg"), F.count(F.when(F.col(label) == 1, 1)).alias("_pos")))
    positive = float(counts["_neg"]) / max(counts["_pos"], 1)
    return train.withColumn(weight, F.when(F.col(label) == 1, F.lit(positive)).otherwise(F.lit(1.0)))
