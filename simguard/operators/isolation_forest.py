"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting: each tree draws ``min(max_samples, n)`` rows chosen by a seeded hash of
(tree, key), so the sample is uniform, repeatable and independent of partitioning.
All rows take part: each tree's candidates (a few times its sample size) are ranked by
the tree's own hash and the first ``psi`` kept. Trees grow in ``groupBy('tree').applyInPandas``:
every group holds one tree's sample, at most ``max_samples`` rows, so no task ever
sees more than that. The forest is a small node table (at most trees x (2 psi - 1)
rows, bounded by the parameters, not the data).

Scoring: the node table is shipped to the executors with the task closure and each
Arrow batch is scored with NumPy in ``mapInPandas``. Path length is the leaf depth
plus c(leaf size); the score is ``-2 ** (-mean path / c(psi))``, so lower is more
anomalous. The flag threshold is the ``contamination`` quantile of the training
scores, computed exactly and distributed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simguard.operators.outliers import exact_quantiles

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("depth", T.IntegerType()),
])

EULER_GAMMA = 0.5772156649015329


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): the mean path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _hash_unit(*parts) -> F.Column:
    """A uniform value in [0, 1) from a seeded hash of the given columns or literals."""
    h = F.xxhash64(*[p if isinstance(p, F.Column) else F.lit(p) for p in parts])
    return (F.pmod(h, F.lit(1 << 52)) / float(1 << 52)).cast("double")


def _grow_tree(rows: np.ndarray, rng: np.random.Generator, limit: int):
    """Grow one isolation tree; returns node lists (feature, threshold, left, right, size, depth)."""
    feature, threshold, left, right, size, depth = [], [], [], [], [], []
    stack = [(np.arange(len(rows)), 0, None, None)]
    while stack:
        idx, d, parent, side = stack.pop()
        node = len(feature)
        if parent is not None:
            (left if side == "l" else right)[parent] = node
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        depth.append(d)
        if len(idx) <= 1 or d >= limit:
            continue
        sub = rows[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        q = int(candidates[rng.integers(len(candidates))])
        p = float(rng.uniform(lo[q], hi[q]))
        if not (lo[q] < p <= hi[q]):
            p = float(hi[q])
        go_left = sub[:, q] < p
        feature[node], threshold[node] = q, p
        stack.append((idx[~go_left], d + 1, node, "r"))
        stack.append((idx[go_left], d + 1, node, "l"))
    return feature, threshold, left, right, size, depth


def fit_forest(df: DataFrame, features: list[str], key: str = "msisdn", trees: int = 200, max_samples: int = 256,
               seed: int = 42, oversample: int = 4) -> DataFrame:
    """Fit the forest on the rows of ``df`` (features already scaled); returns the node table."""
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], NODE_SCHEMA)
    psi = min(max_samples, n)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    keyed = df.select(F.coalesce(F.col(key), F.lit("<null>")).alias("_k"), *features)
    # Every tree draws from all rows by a hash of its own.
    per_tree = min(1.0, oversample * psi / n)
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))
    chosen = F.filter(tree_ids, lambda t: _hash_unit(F.lit(seed), t, F.col("_k")) < per_tree)
    candidates = keyed.select("*", F.explode(chosen).alias("tree")).withColumn(
        "_u", _hash_unit(F.lit(seed), F.col("tree"), F.lit("order"), F.col("_k")))
    w = Window.partitionBy("tree").orderBy("_u", "_k")
    sample = candidates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_u", "_k"])
        rows = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        f, t, lft, rgt, s, d = _grow_tree(rows, rng, limit)
        return pd.DataFrame({"tree": tree, "node": np.arange(len(f), dtype=np.int32), "feature": f,
                             "threshold": t, "left": lft, "right": rgt, "size": s, "depth": d})

    return sample.select("tree", "_k", "_u", *features).groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


class Forest:
    """A fitted forest as NumPy arrays, ready to score batches."""

    def __init__(self, nodes: pd.DataFrame, psi: int):
        nodes = nodes.sort_values(["tree", "node"])
        self.psi = int(psi)
        self.trees = sorted(nodes["tree"].unique().tolist())
        offsets = {}
        start = 0
        for t, grp in nodes.groupby("tree", sort=True):
            offsets[t] = start
            start += len(grp)
        off = nodes["tree"].map(offsets).to_numpy()
        self.feature = nodes["feature"].to_numpy(dtype=np.int64)
        self.threshold = nodes["threshold"].to_numpy(dtype=float)
        self.left = np.where(nodes["left"].to_numpy() >= 0, nodes["left"].to_numpy() + off, -1)
        self.right = np.where(nodes["right"].to_numpy() >= 0, nodes["right"].to_numpy() + off, -1)
        self.roots = np.array([offsets[t] for t in self.trees], dtype=np.int64)
        self.leaf_path = nodes["depth"].to_numpy(dtype=float) + average_path(nodes["size"].to_numpy(dtype=float))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Raw scores ``-2 ** (-mean path / c(psi))`` of the rows of ``x``."""
        if len(x) == 0 or len(self.trees) == 0:
            return np.zeros(len(x))
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root, dtype=np.int64)
            active = self.feature[node] >= 0
            while active.any():
                cur = node[active]
                go_left = x[rows[active], self.feature[cur]] < self.threshold[cur]
                node[active] = np.where(go_left, self.left[cur], self.right[cur])
                active = self.feature[node] >= 0
            total += self.leaf_path[node]
        mean_path = total / len(self.roots)
        norm = float(average_path(np.array([self.psi]))[0]) or 1.0
        return -np.power(2.0, -mean_path / norm)


def score_forest(df: DataFrame, forest: Forest, features: list[str], key: str = "msisdn",
                 out: str = "forest_score") -> DataFrame:
    """Add the forest score to every row; batches are scored with NumPy on the executors."""
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def batches(it):
        for pdf in it:
            x = pdf[features].to_numpy(dtype=float)
            pdf[out] = forest.score(x)
            yield pdf

    return df.mapInPandas(batches, schema)


def flag_threshold(scored_train: DataFrame, contamination: float = 0.05, score: str = "forest_score") -> float:
    """The ``contamination`` quantile of training scores (exact, linear interpolation)."""
    long = scored_train.select(F.lit("s").alias("feature"), F.col(score).alias("value"))
    q = exact_quantiles(long, [contamination]).first()
    if q is None:
        return float("-inf")
    return float(q["lo_value"] + q["frac"] * (q["hi_value"] - q["lo_value"]))


def save_forest(nodes: DataFrame, path: str, psi: int) -> None:
    """Store the node table (Parquet) with its sample size."""
    nodes.withColumn("psi", F.lit(psi)).write.mode("overwrite").parquet(path)


def read_forest(spark: SparkSession, path: str) -> Forest:
    """Load a stored forest."""
    nodes = spark.read.parquet(path)
    psi = nodes.select("psi").first()["psi"]
    return Forest(nodes.drop("psi").toPandas(), psi)
