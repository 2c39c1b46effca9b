"""Shuffles of a whole table: the number of tasks grows with the table, so that the rows of one task don't."""

import re
from datetime import datetime, timedelta, timezone

import pytest

from tempest.operators.scan import CONF_ROWS_PER_CHUNK, running
from tempest.plans import history, live, readings
from tempest.sources.tables import READINGS_SCHEMA, TASKS_PER_SPLIT, read_table
from tempest.streaming import live as streaming_live

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Readings of three sensors, one every 20 seconds, in 16 files; each tenth was delivered twice."""
    folder = str(tmp_path_factory.mktemp("many_files"))
    rows = [(i, f"s{i % 3}", int(START.timestamp()) + 20 * i, float(i % 7), START + timedelta(seconds=20 * i + 1)) for i in range(400)]
    spark.createDataFrame(rows + rows[::10], READINGS_SCHEMA).repartition(16).write.parquet(f"{folder}/sensor_readings.parquet")
    return folder


# The columns by which each query deals all readings, or what it makes of them, to tasks.
DEALT = {
    readings.session_count: ["seq", "sensor_id"],
    readings.readings_per_minute: ["minute_start, sensor_id"],
    readings.sliding_window_avg: ["seq", "sensor_id, w"],
    readings.tumble_count: ["seq", "sensor_id, w"],
    readings.tumble_apply: ["seq", "sensor_id, w"],
    readings.tumble_count_avg: ["seq", "sensor_id, window_end"],
    readings.mergeable_avg: ["seq", "sensor_id, window_end"],
    readings.hourly_sensor_stats: ["seq", "sensor_id, hour_start"],
    history.hourly_series_filled: ["seq", "sensor_id, hour", "sensor_id"],
    readings.count_window_avg: ["seq", "sensor_id"],
    readings.jump_alerts: ["seq", "sensor_id"],
    readings.retract_changelog: ["seq", "sensor_id"],
}

# An hour's window starts every 15 minutes, so each reading is dealt out four times.
COPIES = {(readings.sliding_window_avg, "sensor_id, w"): 4}


@pytest.mark.parametrize("query", DEALT, ids=lambda query: query.__name__)
def test_tasks_grow_with_the_table(spark, many_files, capsys, query):
    splits = read_table(spark, many_files, "sensor_readings").rdd.getNumPartitions()
    tasks = TASKS_PER_SPLIT * splits
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    query(spark, many_files).explain()
    found = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert {(re.sub(r"#\d+L?", "", columns), int(n)) for columns, n in found} == {
        (columns, tasks * COPIES.get((query, columns), 1)) for columns in DEALT[query]}


def test_sessions_of_many_files(spark, many_files):
    rows = readings.session_count(spark, many_files).collect()
    assert sorted((r["sensor_id"], r["cnt"]) for r in rows) == [("s0", 134), ("s1", 133), ("s2", 133)]


def test_readings_per_minute_of_many_files(spark, many_files):
    rows = readings.readings_per_minute(spark, many_files).orderBy("minute_start").collect()
    assert [(r["rows"], r["sensors"], r["replays"]) for r in rows[:4]] == [(3, 3, 1), (3, 3, 0), (3, 3, 0), (3, 3, 1)]
    assert sum(r["rows"] for r in rows) == 400 and sum(r["replays"] for r in rows) == 40


def test_daily_summary_removes_copies_once(spark, many_files, capsys):
    spark.conf.set(CONF_ROWS_PER_CHUNK, "200")
    try:
        readings.daily_fleet_summary(spark, many_files).explain()
        assert len(re.findall(r"hashpartitioning\(seq#\d+L?, \d+\), REPARTITION_BY_NUM", capsys.readouterr().out)) == 1
        (day,) = readings.daily_fleet_summary(spark, many_files).collect()
    finally:
        spark.conf.unset(CONF_ROWS_PER_CHUNK)
    assert (day["readings"], day["sensors"], day["min_temp"], day["max_temp"], day["late"]) == (400, 3, 0.0, 6.0, 0)


def test_top_two_looks_at_each_temperature_once(spark, many_files, monkeypatch):
    scanned = []
    monkeypatch.setattr(streaming_live, "running", lambda rows, *a, **kw: scanned.append(rows.count()) or running(rows, *a, **kw))
    live.top2_changelog(spark, many_files)
    assert scanned == [21, 21]
