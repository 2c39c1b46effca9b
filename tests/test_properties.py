"""Operators against short sequential models on random inputs (many sensors per Spark job)."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tempest.operators import lateness, rolling, topk, windows
from tempest.operators.scan import Chunking

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

temps = st.integers(min_value=-30, max_value=30).map(lambda x: x / 2)
series = st.lists(st.lists(temps, min_size=1, max_size=25), min_size=1, max_size=12)
chunkings = st.sampled_from([None, Chunking("seq", 3), Chunking("seq", 1)])


def frame(spark, sequences, times=None):
    """Rows (seq, sensor_id, ts, temperature, arrival_ts) from per-sensor value lists, interleaved."""
    rows, seq = [], 0
    longest = max(len(s) for s in sequences)
    for i in range(longest):
        for k, values in enumerate(sequences):
            if i < len(values):
                seq += 1
                t = times[k][i] if times else seq
                rows.append((seq, f"s{k}", int(t), float(values[i])))
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
    return df.withColumn("arrival_ts", F.timestamp_seconds("ts")), rows


def per_sensor(rows):
    out = {}
    for seq, sid, t, v in sorted(rows):
        out.setdefault(sid, []).append((seq, t, v))
    return out


@SETTINGS
@given(sequences=series, ch=chunkings, threshold=st.sampled_from([1.0, 5.0, 10.0]))
def test_jump_alerts_model(spark, sequences, ch, threshold):
    df, rows = frame(spark, sequences)
    want = set()
    for sid, items in per_sensor(rows).items():
        for (_, _, a), (seq, _, b) in zip(items, items[1:]):
            if abs(b - a) >= threshold:
                want.add((seq, a, b))
    got = {(r["seq"], r["prev_temp"], r["temp"]) for r in rolling.jump_alerts(df, threshold, ch).collect()}
    assert got == want


@SETTINGS
@given(sequences=series, ch=chunkings, size=st.integers(1, 6), slide=st.integers(1, 3))
def test_count_window_model(spark, sequences, ch, size, slide):
    df, rows = frame(spark, sequences)
    want = {}
    for sid, items in per_sensor(rows).items():
        for i, (seq, _, _) in enumerate(items, start=1):
            if i % slide == 0:
                win = [v for _, _, v in items[max(0, i - size):i]]
                want[seq] = (len(win), sum(win) / len(win))
    got = {r["seq"]: (r["n"], r["avg_temp"]) for r in windows.count_window_avg(df, size, slide, ch).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)


@SETTINGS
@given(sequences=series, k=st.integers(1, 4))
def test_top_k_distinct_model(spark, sequences, k):
    df, rows = frame(spark, sequences)
    want = {(sid, r + 1, v) for sid, items in per_sensor(rows).items()
            for r, v in enumerate(sorted({v for _, _, v in items}, reverse=True)[:k])}
    assert {(r["sensor_id"], r["rank"], r["temp"]) for r in topk.top_k_distinct(df, k).collect()} == want


@SETTINGS
@given(sequences=series, ch=st.sampled_from([None, Chunking("seq", 2), Chunking("seq", 7)]),
       jitter=st.lists(st.integers(-40, 40), min_size=1, max_size=30))
def test_lateness_classes_model(spark, sequences, ch, jitter):
    times = [[100 + 3 * i + jitter[(i + k) % len(jitter)] for i in range(len(v))] for k, v in enumerate(sequences)]
    df, rows = frame(spark, sequences, times)
    want, best = {}, None
    for seq, _, t, _ in sorted(rows):
        wm = None if best is None else best - 2
        end = t - t % 15 + 15
        want[seq] = "on_time" if wm is None or wm < end else ("refire" if wm < end + 60 else "late")
        best = t if best is None else max(best, t)
    got = {r["seq"]: r["class"] for r in lateness.classify(df, 15, 2, 60, ch).collect()}
    assert got == want


@SETTINGS
@given(sequences=series, ch=st.sampled_from([None, Chunking("ts", 4), Chunking("ts", 1)]),
       jitter=st.lists(st.integers(0, 90), min_size=1, max_size=30))
def test_sessions_and_row_frames_model(spark, sequences, ch, jitter):
    times = [[1000 + jitter[(i * 7 + k) % len(jitter)] * (i + 1) for i in range(len(v))]
             for k, v in enumerate(sequences)]
    df, rows = frame(spark, sequences, times)
    want_sessions, want_rows = set(), {}
    for sid, items in per_sensor(rows).items():
        by_time = sorted(items, key=lambda x: (x[1], x[0]))
        start = prev = None
        count = 0
        for i, (seq, t, v) in enumerate(by_time):
            if prev is not None and t - prev > 60:
                want_sessions.add((sid, start, prev + 60, count))
                start, count = t, 0
            if start is None:
                start = t
            prev, count = t, count + 1
            win = [x[2] for x in by_time[max(0, i - 2):i + 1]]
            want_rows[seq] = (len(win), sum(win) / len(win))
        want_sessions.add((sid, start, prev + 60, count))
    got = {(r["sensor_id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["cnt"])
           for r in windows.session_count(df, 60, ch).collect()}
    assert got == want_sessions
    over = {r["seq"]: (r["cnt"], r["avg_temp"]) for r in windows.over_rows_avg(df, 2, ch).collect()}
    assert over.keys() == want_rows.keys()
    assert all(over[k][0] == want_rows[k][0] and over[k][1] == pytest.approx(want_rows[k][1]) for k in want_rows)
