"""Searches, lookups and deep pages give the same rows as full scans, and read less."""

import pytest
from pyspark.sql import functions as F

from simguard.operators.key_search import piece_index, search_keys, search_pieces, with_keys
from simguard.plans import evaluation_jobs, report_jobs
from simguard.sources.tables import write_clustered
from tests.conftest import assert_same_rows, rows_of


def rows_scanned(df) -> int:
    """Rows that the Parquet scans of a query give out."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_few_keys_skip_most_row_groups(spark, tmp_path):
    """Made-up numbers, stored in an order that says nothing about them, so only Bloom filters can help."""
    path = str(tmp_path / "table")
    numbers = spark.range(8_000).select(F.format_string("+999%06d", "id").alias("msisdn"), F.xxhash64("id").alias("other"))
    write_clustered(numbers, path, ["other"], files=8, key="msisdn")
    table = spark.read.parquet(path)
    wanted = spark.createDataFrame([("+999000017",), (None,), ("+999000017",), ("unknown",)], "k string")
    found = with_keys(table, "msisdn", wanted)
    assert [r["msisdn"] for r in found.collect()] == ["+999000017"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert rows_scanned(with_keys(table, "msisdn", wanted)) < 3_000 < rows_scanned(table)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert with_keys(table, "msisdn", wanted, most=1).count() == 1
    assert with_keys(table, "msisdn", wanted.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "12", "+999", "9%9", "99_1", "999%12", "_", "no such key", "1\\%", "%%999%%"])
def test_indexed_search_gives_the_rows_of_a_scan(spark, odd_dir, text):
    got = report_jobs.msisdn_search(spark, odd_dir, text)
    everything = report_jobs.ranked_suspects(spark, odd_dir).drop("rank")
    want = everything.filter(F.col("msisdn").like(f"%{text}%")) if text else everything
    assert_same_rows(rows_of(got), rows_of(want))


def test_pieces_of_search_texts(spark):
    assert search_pieces("ab%cdef_gh") == ["cde", "def"]
    assert search_pieces("ab") == search_pieces("a\\bcd") == []
    keys = spark.createDataFrame([("abcabc",), ("bcaab",), ("ab",), (None,)], "msisdn string")
    index = piece_index(keys)
    assert search_keys(index, "ab") is None
    assert {r[0] for r in search_keys(index, "bca").collect()} == {"abcabc", "bcaab"}
    assert {r[0] for r in search_keys(index, "abca").collect()} == {"abcabc"}


@pytest.mark.parametrize("job", [report_jobs.suspect_page, evaluation_jobs.train_suspect_page, evaluation_jobs.test_suspect_page])
def test_pages_follow_one_another(spark, sf_mid, job):
    first = job(spark, sf_mid, 1, 3)
    pages = first.first()["pages"] if not first.isEmpty() else 0
    rows = [r[:-1] for k in range(1, min(pages, 4) + 1) for r in rows_of(job(spark, sf_mid, k, 3))]
    assert rows == [r[:-1] for r in rows_of(job(spark, sf_mid, 1, 12))]  # but for the number of pages
    assert job(spark, sf_mid, pages + 2, 3).count() == 0


def test_deep_pages_need_no_sort_of_the_list(spark, sf_mid):
    plan = report_jobs.suspect_page(spark, sf_mid, 3, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "RepartitionByExpression" not in plan and "ranking_default" in "".join(
        report_jobs.suspect_page(spark, sf_mid, 3, 5).inputFiles())
