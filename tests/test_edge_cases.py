"""Results at the edges: scores on bin edges, padded keys, small days, forests on tables larger than their samples."""

import datetime as dt

from pyspark.sql import functions as F

from simguard.operators.evaluation import score_histogram
from simguard.operators.features import approx_daily_subscribers
from simguard.operators.isolation_forest import fit_forest
from simguard.operators.reports import lookup
from simguard.schemas import SUBSCRIBER_FEATURES


def test_scores_on_bin_edges_open_their_bin(spark):
    # Between 0 and 1, a bin is 0.02 wide: 0.56 opens bin 29, 0.58 bin 30, 0.68 bin 35;
    # 0.7 is just below the next edge, as 35 * 0.02 is a little more in doubles. 1 closes the last bin.
    scores = [0.0, 0.56, 0.58, 0.58, 0.68, 0.7, 1.0]
    scored = spark.createDataFrame([(0, s) for s in scores], "label int, score double")
    got = {r["bin"]: r["rows"] for r in score_histogram(scored).where("rows > 0").collect()}
    assert got == {1: 1, 29: 1, 30: 2, 35: 2, 50: 1}


def test_lookup_ignores_all_white_space_around_keys(spark):
    # Made-up keys.
    features = spark.createDataFrame([("+99912",)], "msisdn string").select("msisdn", *[F.lit(1).alias(c) for c in SUBSCRIBER_FEATURES])
    asked = [(1, "\u00a0+99912"), (2, "\t+99912\u3000 "), (3, "\u00a0"), (4, "+999 12"), (5, None)]
    got = lookup(features, spark.createDataFrame(asked, "request_id int, msisdn string"))
    assert {r["request_id"]: r["outcome"] for r in got.collect()} == {1: "found", 2: "found", 3: "empty", 4: "not_found", 5: "empty"}


def test_daily_subscribers_are_exact_for_small_days_and_close_for_large_ones(spark):
    day = dt.datetime(2026, 3, 1)
    rows = spark.range(150_000).select(
        F.when(F.col("id") % 1500 == 0, F.lit(day)).otherwise(F.lit(day + dt.timedelta(days=1))).cast("timestamp_ntz").alias("timestamp"),
        (F.col("id") % 75_000).cast("string").alias("msisdn"))
    small, large = (r["subscribers"] for r in approx_daily_subscribers(rows).collect())
    assert small == 50 and abs(large - 74_950) < 0.05 * 74_950


def test_forest_trees_draw_from_all_rows(spark):
    # Two trees of four rows each, from a table 500 times as large: over many seeds, all parts of it take part.
    rows = spark.range(4_000).select(F.col("id").cast("string").alias("msisdn"), F.col("id").cast("double").alias("x"))
    splits = [r["threshold"] for seed in range(6) for r in fit_forest(rows, ["x"], trees=2, max_samples=4, seed=seed).where("depth = 0").collect()]
    assert len(splits) == 12 and min(splits) < 2_000 < max(splits)
