"""Ordered jobs give the same rows when their scans are cut into many small chunks.

The tables at sf0.001 fit in one chunk by default; a chunk size of a few hundred
rows forces the carry-and-join plan that large inputs use.
"""

import os

import pytest

from tempest.operators.scan import CONF_ROWS_PER_CHUNK
from tempest.plans import readings, words
from tests.reference import compare, duckdb_over

ORDERED = ["rolling_max_by", "rolling_max", "rolling_reduce_max", "rolling_reduce_min", "keyed_running_count",
           "keyed_running_sum", "shard_running_count", "retract_changelog", "jump_alerts", "rising_alerts",
           "count_window_avg", "over_rows_avg", "session_count", "watermark_bounded", "watermark_ascending",
           "allowed_lateness", "late_rows", "event_time_min_by", "late_data_report", "daily_fleet_summary",
           "sensor_alert_summary", "stream_tumble_watermarked"]


@pytest.fixture(scope="module")
def small_chunks(spark):
    spark.conf.set(CONF_ROWS_PER_CHUNK, "300")
    yield
    spark.conf.unset(CONF_ROWS_PER_CHUNK)


@pytest.mark.parametrize("name", ORDERED)
def test_chunked_readings_job(spark, data_dir, small_chunks, name):
    sf = os.path.join(data_dir, "sf0.001")
    df = getattr(readings, name)(spark, sf)
    duck = duckdb_over(sf)
    problem = compare(df.collect(), duck.execute(getattr(readings, name.upper() + "_SQL")).fetchall())
    assert problem is None, problem


def test_chunked_running_word_count(spark, data_dir, small_chunks):
    sf = os.path.join(data_dir, "sf0.001")
    df = words.stream_word_count(spark, sf)
    problem = compare(df.collect(), duckdb_over(sf).execute(words.STREAM_WORD_COUNT_SQL).fetchall())
    assert problem is None, problem
