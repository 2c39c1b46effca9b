"""Operators on small built inputs, unchunked and cut into tiny chunks."""

import pytest

from tempest.operators import lateness, latest, rolling, topk, windows
from tempest.operators.scan import Chunking
from tests.fixtures import BASE, readings_df, series_df

CHUNKINGS = [None, Chunking("seq", 2), Chunking("seq", 1)]


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("ch", CHUNKINGS)
def test_rolling_maxima(spark, ch):
    d = readings_df(spark)
    temps = [35.8, 38.8, 15.4, 35.4, 6.7, 38.1, 38.1, 38.1]
    mb = rolling.rolling_max_by(d, ch)
    assert [r[0] for r in by_seq(mb, "max_temperature")] == temps
    assert [r[0] - BASE for r in by_seq(mb, "max_ts")] == [199, 209, 201, 241, 202, 205, 205, 205]
    m = rolling.rolling_max(d, ch)
    assert [r[0] for r in by_seq(m, "temperature")] == temps
    assert [r[0] - BASE for r in by_seq(m, "ts")] == [199, 199, 201, 201, 202, 205, 205, 205]
    r = rolling.rolling_reduce(d, "max", ch)
    assert [x[0] for x in by_seq(r, "temperature")] == temps
    assert [x[0] - BASE for x in by_seq(r, "ts")] == [199, 209, 201, 241, 202, 205, 210, 212]
    mn = rolling.rolling_reduce(d, "min", ch)
    assert [x[0] for x in by_seq(mn, "temperature")] == [35.8, 35.8, 15.4, 15.4, 6.7, 38.1, 36.1, 36.1]


@pytest.mark.parametrize("ch", CHUNKINGS)
def test_max_by_tie_keeps_earlier(spark, ch):
    d = series_df(spark, [5, 5], times=[1, 2])
    assert by_seq(rolling.rolling_max_by(d, ch), "max_seq", "max_ts") == [(1, 1), (1, 1)]


@pytest.mark.parametrize("ch", CHUNKINGS)
def test_running_count_sum_and_shards(spark, ch):
    d = readings_df(spark)
    assert [r[0] for r in by_seq(rolling.keyed_running_count(d, ch), "count")] == [1, 2, 1, 2, 1, 1, 2, 3]
    s = by_seq(rolling.keyed_running_sum(d, ch), "temperature_sum")
    assert [r[0] for r in s] == pytest.approx([35.8, 74.6, 15.4, 50.8, 6.7, 38.1, 74.2, 110.4])
    sh = by_seq(rolling.shard_running_count(d, 4, ch), "shard", "count")
    assert sh == [(1, 1), (2, 1), (3, 1), (0, 1), (1, 2), (2, 2), (3, 2), (0, 2)]


@pytest.mark.parametrize("ch", CHUNKINGS)
def test_jump_alerts(spark, ch):
    assert by_seq(rolling.jump_alerts(readings_df(spark), 10.0, ch), "sensor_id", "prev_temp", "temp") == [
        ("sensor_6", 15.4, 35.4)]
    edge = series_df(spark, [10, 20, 29.5, 19.5])
    assert by_seq(rolling.jump_alerts(edge, 10.0, ch), "prev_temp", "temp") == [(10.0, 20.0), (29.5, 19.5)]


@pytest.mark.parametrize("ch", CHUNKINGS)
def test_retract_changelog_folds_to_count_and_mean(spark, ch):
    log = rolling.retract_changelog(readings_df(spark), ch).collect()
    assert sum(r["is_add"] for r in log) == 8 and sum(not r["is_add"] for r in log) == 4
    table = {}
    for r in sorted(log, key=lambda r: (r["seq"], r["is_add"])):
        if r["is_add"]:
            table[r["sensor_id"]] = (r["cnt"], r["avg_temp"])
        else:
            assert table.pop(r["sensor_id"])[0] == r["cnt"]
    assert table["sensor_10"][0] == 3 and table["sensor_10"][1] == pytest.approx(36.8)
    assert table["sensor_1"][1] == pytest.approx(37.3)


@pytest.mark.parametrize("ch", CHUNKINGS)
def test_count_window(spark, ch):
    out = windows.count_window_avg(readings_df(spark), 10, 2, ch).collect()
    got = {r["sensor_id"]: r["avg_temp"] for r in out}
    assert got == pytest.approx({"sensor_1": 37.3, "sensor_6": 25.4, "sensor_10": 37.1})
    edge = windows.count_window_avg(series_df(spark, list(range(1, 14))), 10, 2, ch)
    assert [r["avg_temp"] for r in edge.orderBy("seq").collect()] == pytest.approx([1.5, 2.5, 3.5, 4.5, 5.5, 7.5])


@pytest.mark.parametrize("ch", [None, Chunking("ts", 3), Chunking("ts", 1)])
def test_over_rows_and_sessions(spark, ch):
    d = readings_df(spark)
    o = windows.over_rows_avg(d, 2, ch)
    assert [r[0] for r in by_seq(o, "cnt")] == [1, 2, 1, 2, 1, 1, 2, 3]
    assert [r[0] for r in by_seq(o, "avg_temp")] == pytest.approx([35.8, 37.3, 15.4, 25.4, 6.7, 38.1, 37.1, 36.8])
    s = windows.session_count(d, 60, ch).collect()
    got = {(r["sensor_id"], int(r["session_start"].timestamp()) - BASE, int(r["session_end"].timestamp()) - BASE,
            r["cnt"]) for r in s}
    assert got == {("sensor_1", 199, 269, 2), ("sensor_6", 201, 301, 2), ("sensor_7", 202, 262, 1),
                   ("sensor_10", 205, 272, 3)}


def test_time_windows(spark):
    d = readings_df(spark)
    c = {(r["sensor_id"], int(r["window_end"].timestamp()) - BASE): r["cnt"]
         for r in windows.tumble_count(d, "arrival_ts", 15).collect()}
    assert c == {("sensor_1", 210): 2, ("sensor_6", 210): 1, ("sensor_6", 255): 1, ("sensor_7", 210): 1,
                 ("sensor_10", 210): 1, ("sensor_10", 225): 2}
    s = {(r["sensor_id"], int(r["window_end"].timestamp()) - BASE): (r["temperature"], r["seq"])
         for r in windows.tumble_sum(d, "arrival_ts", 15).collect()}
    assert s[("sensor_1", 210)] == (pytest.approx(74.6), 1) and s[("sensor_10", 225)] == (pytest.approx(72.3), 7)
    a = {(r["sensor_id"], r["window_end_ms"] // 1000 - BASE): r["cnt"]
         for r in windows.tumble_apply(d, "arrival_ts", 15).collect()}
    assert a == {k: v for k, v in c.items()}
    m = windows.mergeable_avg(d, "arrival_ts", 15, shards=3).collect()
    assert {(r["sensor_id"], r["cnt"]) for r in m if r["sensor_id"] == "sensor_10"} == {("sensor_10", 1),
                                                                                        ("sensor_10", 2)}
    e = {(r["sensor_id"], int(r["window_end"].timestamp()) - BASE): (r["cnt"], r["avg_temp"])
         for r in windows.tumble_count_avg(d, 10).collect()}
    assert e[("sensor_1", 200)] == (1, 35.8) and e[("sensor_10", 220)] == (2, pytest.approx(36.15))


def test_tumble_apply_with_user_function(spark):
    def summarize(pdf):
        return pdf.groupby(["sensor_id", "window_end_ms"], as_index=False).agg(hottest=("temperature", "max"))
    out = windows.tumble_apply(readings_df(spark), "arrival_ts", 15, summarize,
                               "sensor_id string, window_end_ms long, hottest double").collect()
    assert {(r["sensor_id"], r["hottest"]) for r in out if r["sensor_id"] == "sensor_10"} == {
        ("sensor_10", 38.1), ("sensor_10", 36.2)}


@pytest.mark.parametrize("ch", [None, Chunking("seq", 2)])
def test_lateness_classes(spark, ch):
    c = lateness.classify(readings_df(spark), 15, 2, 60, ch)
    assert [r[0] for r in by_seq(c, "class")] == ["on_time"] * 4 + ["refire"] * 4
    edge = lateness.classify(series_df(spark, [1, 1, 1, 1, 1], times=[1, 17, 2, 77, 3]), 15, 2, 60, ch)
    assert [r[0] for r in by_seq(edge, "class")] == ["on_time", "on_time", "refire", "on_time", "late"]


def test_top_k_distinct(spark):
    got = {(r["sensor_id"], r["rank"]): r["temp"] for r in topk.top_k_distinct(readings_df(spark), 2).collect()}
    assert got == {("sensor_1", 1): 38.8, ("sensor_1", 2): 35.8, ("sensor_6", 1): 35.4, ("sensor_6", 2): 15.4,
                   ("sensor_10", 1): 38.1, ("sensor_10", 2): 36.2, ("sensor_7", 1): 6.7}
    assert [r["temp"] for r in topk.top_k_distinct(series_df(spark, [5, 5, 3]), 2).orderBy("rank").collect()] == [5, 3]
    assert [r["temp"] for r in topk.top_k_distinct(series_df(spark, [-1, -2]), 2).orderBy("rank").collect()] == [-1,
                                                                                                              -2]


def test_latest_and_upsert(spark):
    d = readings_df(spark)
    last = {r["sensor_id"]: r["temperature"] for r in latest.latest_per_sensor(d).collect()}
    assert last == {"sensor_1": 38.8, "sensor_6": 35.4, "sensor_7": 6.7, "sensor_10": 36.2}
    current = spark.createDataFrame([("sensor_1", 1.0), ("retired", None)], "id string, temp double")
    up = {r["id"]: r["temp"] for r in latest.upsert_current(current, d).collect()}
    assert up == {"sensor_1": 38.8, "retired": None, "sensor_6": 35.4, "sensor_7": 6.7, "sensor_10": 36.2}
    again = {r["id"]: r["temp"] for r in latest.upsert_current(
        spark.createDataFrame(list(up.items()), "id string, temp double"), d).collect()}
    assert again == up
    silent = {(r["id"], r["status"], r["readings"]) for r in latest.silent_and_unknown(current, d).collect()}
    assert ("retired", "silent", 0) in silent and ("sensor_10", "unknown", 3) in silent
