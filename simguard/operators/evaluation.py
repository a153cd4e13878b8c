"""Evaluation of scored tables: confusion matrix, report, ROC and PR curves, AUC, histograms.

Every function takes a table with ``label`` (0/1), ``prediction`` (0/1) and
``score`` columns, so it works the same for a model's output and for any stand-in.
Curves and the exact AUC group rows by distinct score and take running sums along
the score order with the range-partitioned helper; only per-score totals move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simguard.functions.columns import one_row
from simguard.functions.ordering import running_sums


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (the convention of classification reports)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """One row: tn, fp, fn, tp."""
    lab, pred = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count(F.when((lab == 0) & (pred == 0), 1)).alias("tn"),
        F.count(F.when((lab == 0) & (pred == 1), 1)).alias("fp"),
        F.count(F.when((lab == 1) & (pred == 0), 1)).alias("fn"),
        F.count(F.when((lab == 1) & (pred == 1), 1)).alias("tp"),
    )


def _prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    p = _safe_div(tp, tp + fp)
    r = _safe_div(tp, tp + fn)
    f1 = F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
    return p, r, f1


def report_from_counts(cm: DataFrame) -> DataFrame:
    """Classification report rows from a confusion-matrix row."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0, f0 = _prf(tn, fn, fp)
    p1, r1, f1 = _prf(tp, fp, fn)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    wide = cm.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        _safe_div(tp + tn, total).alias("acc"), total.alias("n"),
    )

    def row(name, p, r, f, s, o):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"), F.lit(o).alias("_o"))

    c = F.col
    weighted = [_safe_div(c(f"{m}0") * c("s0") + c(f"{m}1") * c("s1"), c("n")) for m in ("p", "r", "f")]
    rows = F.array(
        row("class_0", c("p0"), c("r0"), c("f0"), c("s0"), 0),
        row("class_1", c("p1"), c("r1"), c("f1"), c("s1"), 1),
        row("accuracy", F.lit(None), F.lit(None), c("acc"), c("n"), 2),
        row("macro_avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n"), 3),
        row("weighted_avg", *weighted, c("n"), 4),
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*").orderBy("_o").drop("_o")


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means; 0/0 is 0."""
    return report_from_counts(confusion_matrix(scored))


def _score_table(scored: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score, with running sums from the highest score down."""
    per_score = scored.groupBy(F.col("score").alias("threshold")).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") == 0, 1)).alias("neg"),
    ).filter(F.col("threshold").isNotNull())
    return running_sums(per_score, [F.col("threshold").desc()], ["pos", "neg"])


def _class_totals(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("score").isNotNull()).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("P"),
        F.count(F.when(F.col("label") == 0, 1)).alias("N"),
        F.count_distinct("score").alias("D"),
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """(point, threshold, fpr, tpr): the origin first, then each distinct score from the highest down."""
    t = one_row(_class_totals(scored))
    points = _score_table(scored).select(
        F.col("cum_rows").cast("int").alias("point"), "threshold",
        (F.col("cum_neg") / F.lit(t["N"]) if t["N"] > 0 else F.lit(None).cast("double")).alias("fpr"),
        (F.col("cum_pos") / F.lit(t["P"]) if t["P"] > 0 else F.lit(None).cast("double")).alias("tpr"),
    )
    origin = scored.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, "
                                                                         "tpr double")
    return origin.unionByName(points).orderBy("point")


def pr_curve(scored: DataFrame) -> DataFrame:
    """(point, threshold, precision, recall) by threshold ascending, then the point recall 0, precision 1."""
    t = one_row(_class_totals(scored))
    points = _score_table(scored).select(
        (F.lit(t["D"]) - F.col("cum_rows")).cast("int").alias("point"), "threshold",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.lit(t["P"]) if t["P"] > 0 else F.lit(None).cast("double")).alias("recall"),
    )
    last = scored.sparkSession.createDataFrame(
        [(int(t["D"]), None, 1.0, 0.0)], "point int, threshold double, precision double, recall double")
    return points.unionByName(last).orderBy("point")


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact AUC: pairs where the positive scores higher, plus half the tied pairs, over P x N."""
    table = _score_table(scored)
    pairs = table.agg(F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") * 0.5)).alias("_w"))
    t = one_row(_class_totals(scored))
    if t["P"] > 0 and t["N"] > 0:
        return pairs.select((F.col("_w") / F.lit(float(t["P"]) * float(t["N"]))).alias("auc"))
    return pairs.select(F.lit(None).cast("double").alias("auc"))


def approx_roc_auc(scored: DataFrame, bins: int = 10000) -> DataFrame:
    """AUC from scores binned into ``bins`` equal-width bins over the observed range; ties within a bin count half.

    The binned table has at most ``bins`` rows whatever the data size, so its running
    sum runs in one small task.
    """
    rows = scored.filter(F.col("score").isNotNull())
    rng = one_row(rows.agg(F.min("score").alias("_lo"), F.max("score").alias("_hi")))
    lo, hi = rng["_lo"], rng["_hi"]
    if lo is not None and hi > lo:
        b = F.least(F.floor((F.col("score") - F.lit(lo)) / F.lit((hi - lo) / bins)), F.lit(bins - 1))
    else:
        b = F.lit(0)
    binned = rows.select(b.cast("long").alias("b"), "label")
    per_bin = binned.groupBy("b").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"), F.count(F.when(F.col("label") == 0, 1)).alias("neg"))
    above = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    acc = per_bin.select("*", F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("_above"))
    return acc.agg(
        F.sum(F.col("neg") * (F.col("_above") + F.col("pos") * 0.5)).alias("_w"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    ).select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N"))).alias("auc"))


def score_histogram(scored: DataFrame, bins: int = 50) -> DataFrame:
    """Rows per label in ``bins`` equal-width bins over that class's own score range; empty bins included."""
    rows = scored.filter(F.col("score").isNotNull())
    ranges = rows.groupBy("label").agg(F.min("score").alias("_min"), F.max("score").alias("_max")).select(
        "label",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # The division may miss a score on an edge by one bin, so the edges themselves decide.
    near = F.floor((F.col("score") - F.col("_lo")) / F.col("_w")) + 1
    placed = (F.when(F.col("score") < F.col("_lo") + (near - 1) * F.col("_w"), near - 1)
              .when(F.col("score") >= F.col("_lo") + near * F.col("_w"), near + 1).otherwise(near))
    counted = rows.join(F.broadcast(ranges), "label").select(
        "label", F.least(placed, F.lit(bins)).cast("int").alias("bin")
    ).groupBy("label", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select("label", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counted, ["label", "bin"], "left").select(
        F.col("label").cast("int").alias("label"), "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    ).orderBy("label", "bin")


METRICS_SCHEMA = (
    "train_size bigint, train_pos bigint, test_size bigint, test_pos bigint, detections bigint, "
    "precision double, recall double, f1 double, auc double, "
    "confusion struct<tn:bigint,fp:bigint,fn:bigint,tp:bigint>"
)


def metrics_record(train: DataFrame, scored_test: DataFrame) -> DataFrame:
    """One-row record of a train/test run with a nested confusion matrix."""
    tr = train.agg(F.count(F.lit(1)).alias("train_size"),
                   F.count(F.when(F.col("label") == 1, 1)).alias("train_pos"))
    cm = confusion_matrix(scored_test)
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    te = cm.select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_size"),
        (F.col("fn") + F.col("tp")).alias("test_pos"),
        (F.col("fp") + F.col("tp")).alias("detections"),
        p.alias("precision"), r.alias("recall"), f1.alias("f1"),
        F.struct("tn", "fp", "fn", "tp").alias("confusion"),
    )
    values = {**one_row(tr).asDict(), **one_row(te).asDict(), **one_row(roc_auc(scored_test)).asDict()}
    names = ["train_size", "train_pos", "test_size", "test_pos", "detections", "precision", "recall", "f1", "auc",
             "confusion"]
    return train.sparkSession.createDataFrame([tuple(values[n] for n in names)], METRICS_SCHEMA)
