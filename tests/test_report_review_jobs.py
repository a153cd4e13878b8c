"""Dashboard, page and analyst-feedback jobs against DuckDB."""

import pytest
from pyspark.sql import functions as F

from simguard.operators.reports import page


def test_pages_join_to_the_ranked_list(spark):
    rows = [(f"m{i:02d}", i % 7) for i in range(33)]
    df = spark.createDataFrame(rows, "msisdn string, out_calls long").repartition(5)
    order = [F.col("out_calls").desc(), F.col("msisdn").asc()]
    pages = [page(df, order, k, 10).orderBy("rank").collect() for k in range(1, 6)]
    assert [len(p) for p in pages] == [10, 10, 10, 3, 0]
    together = [tuple(r) for p in pages for r in p]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert together == [(*r, i, 33, 4) for i, r in enumerate(expected, 1)]
