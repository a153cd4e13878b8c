"""Results over zone-less event times do not depend on the session time zone."""

import datetime as dt

import pytest

from simguard.operators.features import subscriber_features
from simguard.operators.rules import broad_blacklist
from simguard.plans import cdr_jobs
from simguard.plans.common import load_cdr
from simguard.streaming import stream_jobs
from tests.conftest import assert_same_rows, oracle_rows, rows_of
from tests.test_streaming_jobs import _split_calls


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_features_and_traffic_match_under_another_zone(pacific, sf_small):
    features = subscriber_features(load_cdr(pacific, sf_small))
    assert_same_rows(rows_of(features), oracle_rows(sf_small, cdr_jobs.SUBSCRIBER_FEATURES_SQL))
    assert_same_rows(rows_of(cdr_jobs.traffic_by_hour(pacific, sf_small)),
                     oracle_rows(sf_small, cdr_jobs.TRAFFIC_BY_HOUR_SQL), ordered=True)


def test_daily_stream_windows_follow_calendar_days(pacific, sf_small, tmp_path):
    data = str(tmp_path / "data")
    _split_calls(sf_small, data, 1, 1)
    streamed = stream_jobs.streaming_daily_traffic(pacific, data)
    assert_same_rows(rows_of(streamed), oracle_rows(sf_small, stream_jobs.STREAMING_DAILY_TRAFFIC_SQL))


def test_detection_stamp_keeps_its_wall_clock(pacific, sf_small):
    stamp = dt.datetime(2026, 3, 30, 23, 59, 59)
    features = subscriber_features(load_cdr(pacific, sf_small))
    stamps = {r["detected_at"] for r in broad_blacklist(features, stamp).select("detected_at").collect()}
    assert stamps <= {stamp}
