"""Statistics and unsupervised outlier detectors over per-subscriber feature tables.

Features are turned into a long table (key, feature, value) with ``stack`` when a
statistic needs per-feature grouping, so the work is spread by feature and value
instead of pulling any column into one task. Exact quantiles count each distinct
value once per feature and walk running counts along the value order; only the
few order statistics needed are joined back.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.functions.columns import exact_ratio, one_row
from simguard.functions.ordering import running_sums


def zero_filled(df: DataFrame, features: list[str], key: str = "msisdn") -> DataFrame:
    """Key plus features as doubles, NULL or unparseable values read as 0."""
    return df.select(key, *[F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c) for c in features])


def to_long(df: DataFrame, features: list[str], key: str = "msisdn") -> DataFrame:
    """(key, feature, value) rows, one per feature; order of features kept in ``_fo``."""
    pairs = ", ".join(f"'{c}', {i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(features))
    return df.select(key, F.expr(f"stack({len(features)}, {pairs}) AS (feature, _fo, value)"))


# ---------------------------------------------------------------- scaling and z-scores

def fit_scaler(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: mean and population std (a std of 0 becomes 1)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    pairs = ", ".join(f"'{c}', {i}, `m_{c}`, `s_{c}`" for i, c in enumerate(features))
    long = stats.select(F.expr(f"stack({len(features)}, {pairs}) AS (feature, _fo, mean, std)"))
    return long.select("feature", "_fo", "mean",
                       F.when(F.coalesce(F.col("std"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("std"))
                       .alias("std"))


def _standardised(scaler: DataFrame, features: list[str]) -> list[Column]:
    """(x - mean) / std of each feature, with the scaler's two numbers for it as literals."""
    wide = one_row(scaler.agg(
        *[F.max(F.when(F.col("feature") == c, F.col("mean"))).alias(f"_m_{c}") for c in features],
        *[F.max(F.when(F.col("feature") == c, F.col("std"))).alias(f"_s_{c}") for c in features]))
    return [((F.col(c) - F.lit(wide[f"_m_{c}"])) / F.lit(wide[f"_s_{c}"])).alias(c) for c in features]


def scale(df: DataFrame, scaler: DataFrame, features: list[str], key: str = "msisdn",
          keep: list[str] | None = None) -> DataFrame:
    """Standardise features with a fitted scaler: (x - mean) / std, wide form.

    The scaler has one row per feature; its two numbers per feature are read once
    and applied as literals, so the rows are scaled in place. ``keep`` columns ride along.
    """
    return df.select(key, *(keep or []), *_standardised(scaler, features))


def standardize_long(df: DataFrame, features: list[str], key: str = "msisdn") -> DataFrame:
    """(key, feature, value, z) with mean and population std fitted on all rows of ``df``."""
    filled = zero_filled(df, features, key)
    scaler = fit_scaler(filled, features)
    long = to_long(filled, features, key)
    return long.join(F.broadcast(scaler), ["feature", "_fo"]).select(
        key, "feature", "value", ((F.col("value") - F.col("mean")) / F.col("std")).alias("z"), "_fo")


def zscore_count(filled: DataFrame, features: list[str], z: float = 3.0) -> Column:
    """How many features of a row of ``filled`` lie more than ``z`` population std from their mean."""
    values = _standardised(fit_scaler(filled, features), features)
    return sum((F.when(F.abs(v) > z, 1).otherwise(0) for v in values), F.lit(0)).cast("int")


def zscore_outliers(df: DataFrame, features: list[str], z: float = 3.0, min_features: int = 3,
                    key: str = "msisdn") -> DataFrame:
    """Per key, the number of features with |z| > z and a flag when at least ``min_features``."""
    filled = zero_filled(df, features, key)
    return filled.select(key, zscore_count(filled, features, z).alias("z_count")).withColumn(
        "z_flag", (F.col("z_count") >= min_features).cast("int"))


# ---------------------------------------------------------------- exact quantiles

def exact_quantiles(long: DataFrame, probs: list[float], group: str = "feature",
                    value: str = "value") -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Returns (group, p, lo_value, hi_value, frac): the quantile is
    ``lo_value + frac * (hi_value - lo_value)``, where for n values h = (n - 1) p,
    lo and hi are the order statistics floor(h) and ceil(h) and frac = h - floor(h).
    """
    counts = long.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sums(counts, [F.col(value).asc()], ["_c"], by=[group])
    totals = counts.groupBy(group).agg(F.sum("_c").alias("_n"))
    p_rows = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(Fraction(str(p)).numerator).cast("long").alias("_pn"),
                                 F.lit(Fraction(str(p)).denominator).cast("long").alias("_pd")) for p in probs])
    targets = totals.select("*", F.explode(p_rows).alias("_p")).select(group, "_n", "_p.*").select(
        group, "p", "_pd",
        ((F.col("_n") - 1) * F.col("_pn")).alias("_hnum"),
    ).select(group, "p", "_pd", "_hnum",
             F.floor(F.col("_hnum") / F.col("_pd")).cast("long").alias("_lo_idx"),
             F.ceil(F.col("_hnum") / F.col("_pd")).cast("long").alias("_hi_idx"))
    idx = targets.select(group, "p", F.explode(F.array(
        F.struct(F.lit("lo").alias("_which"), F.col("_lo_idx").alias("_idx")),
        F.struct(F.lit("hi").alias("_which"), F.col("_hi_idx").alias("_idx")))).alias("_t")).select(
        group, "p", "_t._which", "_t._idx")
    # Order statistic i (0-based) is the value whose running count range (cum - c, cum] holds i + 1.
    # Two rows for each feature and quantile, whatever the size of the data.
    located = cum.join(F.broadcast(idx), group).filter(
        (F.col("cum__c") - F.col("_c") <= F.col("_idx")) & (F.col("_idx") < F.col("cum__c")))
    picked = located.groupBy(group, "p").agg(
        F.max(F.when(F.col("_which") == "lo", F.col(value))).alias("lo_value"),
        F.max(F.when(F.col("_which") == "hi", F.col(value))).alias("hi_value"))
    fr = targets.select(group, "p", "_pd", (F.col("_hnum") - F.col("_lo_idx") * F.col("_pd")).alias("_fnum"))
    return picked.join(fr, [group, "p"]).select(group, "p", "lo_value", "hi_value",
                                                (F.col("_fnum") / F.col("_pd")).alias("frac"),
                                                F.col("_fnum"), F.col("_pd"))


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between two order statistics."""
    return lo + frac * (hi - lo)


def iqr_count(filled: DataFrame, features: list[str], k: float = 1.5, key: str = "msisdn", decimals: int = 2) -> Column:
    """How many features of a row of ``filled`` lie strictly outside [Q1 - k IQR, Q3 + k IQR].

    Feature values carry at most ``decimals`` decimals, so quartiles and fences are
    computed exactly in integer units of 10**-decimals / (quantile denominator) / k's
    denominator; no comparison at a fence depends on floating-point rounding.
    """
    scale_ = 10 ** decimals
    long = to_long(filled, features, key).withColumn("_u", F.round(F.col("value") * scale_).cast("long"))
    q = exact_quantiles(long.select("feature", F.col("_u").alias("value")), [0.25, 0.75])
    # Quartile in units of 1 / (scale * 4): 4 lo + 4 frac (hi - lo); p is 1/4 or 3/4 so 4 frac is an integer.
    q4 = q.select("feature", "p", (F.col("lo_value") * 4 + (F.col("_fnum") * 4 / F.col("_pd")).cast("long")
                                   * (F.col("hi_value") - F.col("lo_value"))).cast("long").alias("_q4"))
    quart = q4.groupBy("feature").agg(F.max(F.when(F.col("p") == 0.25, F.col("_q4"))).alias("_q1"),
                                      F.max(F.when(F.col("p") == 0.75, F.col("_q4"))).alias("_q3"))
    kf = Fraction(str(k))
    # v outside the fences, all times 4 * k.denominator:
    # b*4v < b*q1 - a*(q3 - q1)  or  b*4v > b*q3 + a*(q3 - q1).
    a, b = kf.numerator, kf.denominator
    # The fence pairs (one per feature) are read once as literals; each row is judged in place (no shuffle).
    fences = {r["feature"]: (r["_q1"], r["_q3"]) for r in quart.collect()}
    outside = []
    for c in features:
        q1, q3 = (F.lit(v).cast("long") for v in fences.get(c, (None, None)))
        v4b = F.round(F.col(c) * scale_).cast("long") * 4 * b
        outside.append(F.when((v4b < q1 * b - (q3 - q1) * a) | (v4b > q3 * b + (q3 - q1) * a), 1).otherwise(0))
    return sum(outside, F.lit(0)).cast("int")


def iqr_outliers(df: DataFrame, features: list[str], k: float = 1.5, min_features: int = 3,
                 key: str = "msisdn", decimals: int = 2) -> DataFrame:
    """Per key, the number of features outside the interquartile fences and a flag at ``min_features``."""
    filled = zero_filled(df, features, key)
    return filled.select(key, iqr_count(filled, features, k, key, decimals).alias("iqr_count")).withColumn(
        "iqr_flag", (F.col("iqr_count") >= min_features).cast("int"))


# ---------------------------------------------------------------- descriptive statistics

def correlation_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every ordered feature pair, long form; NULL for features of a single value.

    One aggregate over a vector of the varying features gives the whole matrix. Only the
    matrix, whose size depends on the number of features alone, reaches the driver.
    """
    filled = zero_filled(df, features, "msisdn") if "msisdn" in df.columns else df
    differs = one_row(filled.agg(*[(F.min(c) < F.max(c)).alias(c) for c in features]))
    varying = [c for c in features if differs[c]]
    found = {}
    if varying:
        vectors = VectorAssembler(inputCols=varying, outputCol="_v").transform(filled).select("_v")
        matrix = one_row(Correlation.corr(vectors, "_v"))[0].toArray()
        found = {(a, b): float(matrix[i, j]) for i, a in enumerate(varying) for j, b in enumerate(varying)}
    return df.sparkSession.createDataFrame([(a, b, found.get((a, b))) for a in features for b in features],
                                           "feature_a string, feature_b string, corr double")


def describe_features(df: DataFrame, features: list[str], key: str = "msisdn", decimals: int = 2) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per feature, rounded half away from zero.

    Values carry at most ``decimals`` decimals, so the mean and the interpolated
    quartiles are rounded exactly from integer units; the std is rounded from its
    double value.
    """
    scale_ = 10 ** decimals
    filled = zero_filled(df, features, key)
    long = to_long(filled, features, key).withColumn("_u", F.round(F.col("value") * scale_).cast("long"))
    basic = long.groupBy("feature", "_fo").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_u").alias("_sum"), F.stddev_samp("value").alias("_std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long.select("feature", F.col("_u").alias("value")), [0.25, 0.5, 0.75])
    # Interpolated quartile in units of 10**-decimals, as the fraction num / (pd * scale).
    qv = q.select("feature", "p", exact_ratio(
        F.col("lo_value") * F.col("_pd") + F.col("_fnum") * (F.col("hi_value") - F.col("lo_value")),
        F.col("_pd") * scale_, decimals).alias("_q"))
    quart = qv.groupBy("feature").agg(*[F.max(F.when(F.col("p") == p, F.col("_q"))).alias(name)
                                        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    out = basic.join(quart, "feature").select(
        "feature", "n",
        exact_ratio("_sum", F.col("n") * scale_, decimals).alias("mean"),
        F.round(F.col("_std"), decimals).alias("std"),
        "min", "q1", "median", "q3", "max", "_fo")
    return out.orderBy("_fo").drop("_fo")


def approx_quartiles(df: DataFrame, features: list[str], key: str = "msisdn",
                     accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's Greenwald-Khanna sketch: actual values within a rank error of n / accuracy."""
    filled = zero_filled(df, features, key)
    q = filled.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}")
                     for i, c in enumerate(features)])
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"q_{i}")[0].alias("q1"), F.col(f"q_{i}")[1].alias("median"),
                     F.col(f"q_{i}")[2].alias("q3"), F.lit(i).alias("_o")) for i, c in enumerate(features)]
    return q.select(F.explode(F.array(*rows)).alias("r")).select("r.*").orderBy("_o").drop("_o")


def unusual_features(df: DataFrame, features: list[str], z: float = 2.0, key: str = "msisdn") -> DataFrame:
    """Per key, the names of features more than ``z`` population std from the mean, in feature order."""
    filled = zero_filled(df, features, key)
    scaled = scale(filled, fit_scaler(filled, features), features, key)
    names = F.array(*[F.when(F.abs(F.col(c)) > z, F.lit(c)) for c in features])
    return scaled.select(key, F.filter(names, lambda x: x.isNotNull()).alias("unusual"))


def consensus(df: DataFrame, flags: list[str], min_votes: int = 2) -> DataFrame:
    """Add ``vote`` (sum of 0/1 flags) and ``suspect`` (vote >= min_votes)."""
    vote = sum((F.coalesce(F.col(f), F.lit(0)) for f in flags), F.lit(0)).cast("int")
    return df.withColumn("vote", vote).withColumn("suspect", (F.col("vote") >= min_votes).cast("int"))


def detector_summary(df: DataFrame, methods: list[tuple[str, str]]) -> DataFrame:
    """Flagged count and percent per method (name, flag column)."""
    agg = df.agg(F.count(F.lit(1)).alias("total"),
                 *[F.sum(F.col(flag)).cast("long").alias(f"_f{i}") for i, (_, flag) in enumerate(methods)])
    rows = [F.struct(F.lit(name).alias("method"), F.coalesce(F.col(f"_f{i}"), F.lit(0)).alias("flagged"),
                     F.lit(i).alias("_o")) for i, (name, _) in enumerate(methods)]
    out = agg.select("total", F.explode(F.array(*rows)).alias("r")).select("r.method", "r.flagged", "total", "r._o")
    return out.select("method", "flagged", "total", exact_ratio("flagged", "total", 2, scale=100).alias("pct"),
                      "_o").orderBy("_o").drop("_o")


def vote_histogram(df: DataFrame) -> DataFrame:
    """Subscribers per vote total, ascending."""
    return df.groupBy("vote").agg(F.count(F.lit(1)).alias("subscribers")).orderBy("vote")


def label_overlap(df: DataFrame, flag: str, label: str) -> DataFrame:
    """Labelled, flagged, both and total counts."""
    return df.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("labelled"),
        F.count(F.when(F.col(flag) == 1, 1)).alias("flagged"),
        F.count(F.when((F.col(label) == 1) & (F.col(flag) == 1), 1)).alias("both"),
        F.count(F.lit(1)).alias("total"))

