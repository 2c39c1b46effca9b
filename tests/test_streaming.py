"""Streaming jobs equal their batch forms, also across a stop and restart from the checkpoint."""

import glob
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tempest import cli
from tempest.operators import rolling, windows
from tempest.operators.clean import clean_readings
from tempest.operators.words import running_word_count
from tempest.plans import readings
from tempest.plans.lines import csv_table_group_count_avg
from tempest.streaming import jobs


def _split_into_files(src, folder, n_files, order_col, first=0, last=None):
    """Write the table's rows, sorted by ``order_col``, as ``n_files`` files with rising modification times."""
    table = pq.read_table(src).sort_by(order_col)
    size = -(-table.num_rows // n_files)
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 1000
    for i in range(first, n_files if last is None else last):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (stamp + i, stamp + i))


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _run(query):
    query.awaitTermination(300)
    assert query.exception() is None


def test_running_count_resumes_without_loss_or_repeat(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-count-")
    src, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 6, "seq", last=3)
    _run(jobs.keyed_running_count_job(spark, src, out, ckpt))
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 6, "seq", first=3)
    _run(jobs.keyed_running_count_job(spark, src, out, ckpt))
    got = _rows(jobs.read_batches(spark, out), ["seq", "sensor_id", "count"])
    raw = spark.read.parquet(os.path.join(sf, "sensor_readings.parquet"))
    want = _rows(rolling.keyed_running_count(clean_readings(raw)), ["seq", "sensor_id", "count"])
    assert got == want


@pytest.mark.parametrize("job", ["rolling_max_by", "rolling_max", "rolling_reduce_max", "rolling_reduce_min",
                                 "keyed_running_sum", "append_stream"])
def test_running_temperatures_equal_their_batch_form_after_a_restart(spark, sf, job):
    base = tempfile.mkdtemp(prefix="stream-running-")
    src, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    for first, last in ((0, 1), (1, 3)):
        _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 3, "seq", first, last)
        _run(cli.run_stream(spark, job, src, out, ckpt, {}))
    want = getattr(readings, job)(spark, sf)
    got, want = (sorted(tuple(r) for r in rows.select(*want.columns).collect()) for rows in (jobs.read_batches(spark, out), want))
    assert len(got) == len(want) > 0
    assert all(g[:-1] == w[:-1] and abs(g[-1] - w[-1]) < 1e-6 for g, w in zip(got, want))


def test_text_lines_keep_a_count_and_mean_per_id(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-lines-")
    src, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    lines = spark.read.parquet(os.path.join(sf, "sensor_lines.parquet")).select("value")
    for part in lines.randomSplit([0.5, 0.5], seed=1):
        part.coalesce(1).write.mode("append").text(src)
        _run(jobs.csv_table_group_count_avg_job(spark, src, out, ckpt))
    got = {r["id"]: r for r in jobs.latest_rows(spark, out, "id").collect()}
    want = csv_table_group_count_avg(spark, sf).collect()
    assert len(got) == len(want) > 0
    for r in want:
        assert (got[r["id"]]["lines"], got[r["id"]]["cnt"]) == (r["lines"], r["cnt"])
        assert got[r["id"]]["avg_temp"] == pytest.approx(r["avg_temp"])


def test_shard_counts_and_count_windows_and_jumps(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-folds-")
    src = os.path.join(base, "in")
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 5, "seq")
    raw = spark.read.parquet(os.path.join(sf, "sensor_readings.parquet"))
    clean = clean_readings(raw)
    for name, job, batch, cols in [
        ("shards", jobs.shard_running_count_job, rolling.shard_running_count(clean, 4), ["seq", "shard", "count"]),
        ("jumps", jobs.jump_alerts_job, rolling.jump_alerts(clean, 10.0), ["seq", "sensor_id", "prev_temp", "temp"]),
        ("window", jobs.count_window_avg_job, windows.count_window_avg(clean, 10, 2), ["seq", "sensor_id", "n"]),
    ]:
        out, ckpt = os.path.join(base, name), os.path.join(base, name + "-ckpt")
        _run(job(spark, src, out, ckpt))
        assert _rows(jobs.read_batches(spark, out), cols) == _rows(batch, cols), name
    got = {r["seq"]: r["avg_temp"] for r in jobs.read_batches(spark, os.path.join(base, "window")).collect()}
    want = {r["seq"]: r["avg_temp"] for r in windows.count_window_avg(clean, 10, 2).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_group_count_avg_final_table_after_restart(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-agg-")
    src, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 4, "seq", last=2)
    _run(jobs.group_count_avg_job(spark, src, out, ckpt))
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 4, "seq", first=2)
    _run(jobs.group_count_avg_job(spark, src, out, ckpt))
    got = {r["sensor_id"]: (r["cnt"], r["avg_temp"]) for r in jobs.latest_rows(spark, out).collect()}
    raw = spark.read.parquet(os.path.join(sf, "sensor_readings.parquet"))
    want = {r["sensor_id"]: (r["cnt"], r["a"]) for r in clean_readings(raw).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("a")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in got)


def test_side_output_writes_both_outputs(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-side-")
    src = os.path.join(base, "in")
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 3, "seq")
    _run(jobs.side_output_job(spark, src, os.path.join(base, "out"), os.path.join(base, "ckpt")))
    main = spark.read.parquet(os.path.join(base, "out", "main"))
    low = spark.read.parquet(os.path.join(base, "out", "low-temp"))
    assert main.filter("temperature <= 30").count() == 0
    raw = spark.read.parquet(os.path.join(sf, "sensor_readings.parquet"))
    assert main.count() + low.count() == clean_readings(raw).count()
    assert main.join(low, "seq").count() == 0


def test_stream_word_count_resumes(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-words-")
    src, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    _split_into_files(os.path.join(sf, "text_lines.parquet"), src, 4, "line_id", last=2)
    _run(jobs.stream_word_count_job(spark, src, out, ckpt))
    _split_into_files(os.path.join(sf, "text_lines.parquet"), src, 4, "line_id", first=2)
    _run(jobs.stream_word_count_job(spark, src, out, ckpt))
    cols = ["line_id", "position", "word", "count"]
    text = spark.read.parquet(os.path.join(sf, "text_lines.parquet"))
    assert _rows(jobs.read_batches(spark, out), cols) == _rows(running_word_count(text), cols)


def test_watermarked_windows_emit_each_window_once(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-tumble-")
    src = os.path.join(base, "in")
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 4, "seq")
    _run(jobs.tumble_watermarked_job(spark, src, os.path.join(base, "out"), os.path.join(base, "ckpt"),
                                     size_s=3600, delay_s=7200))
    out = jobs.read_batches(spark, os.path.join(base, "out"))
    rows = out.collect()
    assert rows and len({(r["sensor_id"], r["window_end"]) for r in rows}) == len(rows)


def test_event_time_min_by_stream_diverts_late_rows(spark):
    from tests.fixtures import readings_df
    base = tempfile.mkdtemp(prefix="stream-minby-")
    src = os.path.join(base, "in")
    # made-up readings, one micro-batch per file: times 1, 17, 2, 77, 3 of one sensor
    stamp = time.time() - 1000
    for i, (t, v) in enumerate([(1, 5.0), (17, 4.0), (2, 3.0), (77, 9.0), (3, 1.0)]):
        df = readings_df(spark, [(i + 1, "s", 1_700_000_000 + t, v)])
        path = os.path.join(src, f"f{i}")
        df.coalesce(1).write.parquet(path)
        for f in glob.glob(os.path.join(path, "*")):
            os.utime(f, (stamp + i, stamp + i))
    stream = jobs.read_reading_stream(spark, src + "/*")
    _run(jobs.event_time_min_by_job(spark, stream, os.path.join(base, "out"), os.path.join(base, "ckpt")))
    late = jobs.read_batches(spark, os.path.join(base, "out", "late")).collect()
    assert [r["ts"] - 1_700_000_000 for r in late] == [3]
    final = [r["temperature"] for r in jobs.latest_window_rows(spark, os.path.join(base, "out")).collect()]
    # the refiring row at 2 lowers its window to 3.0; the late row at 3 (1.0) does not count
    assert sorted(final) == [3.0, 4.0, 9.0]


def test_frame_ingest_resumes_and_quarantines(spark, sf):
    from tempest.plans.lines import ingest_kafka_readings, quarantine_messages
    base = tempfile.mkdtemp(prefix="stream-frames-")
    src, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    frames = os.path.join(sf, "sensor_messages.parquet")
    _split_into_files(frames, src, 4, "kafka_ts", last=2)
    _run(jobs.ingest_frames_job(spark, jobs.read_frame_stream(spark, src), out, ckpt))
    _split_into_files(frames, src, 4, "kafka_ts", first=2)
    _run(jobs.ingest_frames_job(spark, jobs.read_frame_stream(spark, src), out, ckpt))
    cols = ["kafka_partition", "kafka_offset", "id", "timestamp"]
    got = _rows(jobs.read_batches(spark, os.path.join(out, "readings")), cols)
    assert got == _rows(ingest_kafka_readings(spark, sf), cols)
    bad = _rows(jobs.read_batches(spark, os.path.join(out, "quarantine")), ["kafka_partition", "kafka_offset"])
    assert bad == _rows(quarantine_messages(spark, sf), ["kafka_partition", "kafka_offset"])


def test_relay_publishes_one_sensor(spark, sf):
    from tempest.plans.lines import kafka_csv_relay
    base = tempfile.mkdtemp(prefix="stream-relay-")
    src = os.path.join(base, "in")
    _split_into_files(os.path.join(sf, "sensor_messages.parquet"), src, 2, "kafka_ts")
    sent = os.path.join(base, "sent")

    def publish_to_folder(df, batch_id):
        df.write.mode("overwrite").parquet(os.path.join(sent, f"batch={batch_id:012d}"))

    _run(jobs.relay_job(spark, jobs.read_frame_stream(spark, src), os.path.join(base, "ckpt"), publish_to_folder))
    cols = ["kafka_partition", "kafka_offset", "value"]
    assert _rows(jobs.read_batches(spark, sent), cols) == _rows(kafka_csv_relay(spark, sf), cols)


def test_retract_changelog_stream_equals_batch(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-retract-")
    src = os.path.join(base, "in")
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 4, "seq")
    _run(jobs.retract_changelog_job(spark, src, os.path.join(base, "out"), os.path.join(base, "ckpt")))
    got = jobs.read_batches(spark, os.path.join(base, "out")).collect()
    raw = spark.read.parquet(os.path.join(sf, "sensor_readings.parquet"))
    want = rolling.retract_changelog(clean_readings(raw)).collect()
    def key(r):
        return (r["seq"], r["is_add"])
    assert sorted((key(r), r["cnt"]) for r in got) == sorted((key(r), r["cnt"]) for r in want)
    g = {key(r): r["avg_temp"] for r in got}
    assert all(abs(g[key(r)] - r["avg_temp"]) < 1e-9 for r in want)


@pytest.mark.parametrize("how", ["sum", "apply", "avg"])
def test_processing_time_windows_stream_equal_batch_when_closed(spark, sf, how):
    base = tempfile.mkdtemp(prefix=f"stream-tumble-{how}-")
    src = os.path.join(base, "in")
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 4, "seq")
    _run(jobs.tumble_agg_job(spark, src, os.path.join(base, "out"), os.path.join(base, "ckpt"), how=how))
    got = jobs.read_batches(spark, os.path.join(base, "out"))
    raw = spark.read.parquet(os.path.join(sf, "sensor_readings.parquet"))
    clean = clean_readings(raw)
    batch = {"sum": windows.tumble_sum(clean), "apply": windows.tumble_apply(clean),
             "avg": windows.mergeable_avg(clean)}[how]
    cols = [c for c in got.columns if c not in ("temperature", "temp_sum", "avg_temp")]
    got_rows, want_rows = set(_rows(got, cols)), set(_rows(batch, cols))
    # windows still open when the input ended are not emitted yet; every emitted one is final
    assert got_rows and got_rows <= want_rows and len(want_rows - got_rows) <= 1 + len(want_rows) // 20


def test_shard_counts_continue_after_restart(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-shards-")
    src, out, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    readings_file = os.path.join(sf, "sensor_readings.parquet")
    _split_into_files(readings_file, src, 5, "seq", last=2)
    _run(jobs.shard_running_count_job(spark, src, out, ckpt))
    _split_into_files(readings_file, src, 5, "seq", first=2)
    _run(jobs.shard_running_count_job(spark, src, out, ckpt))
    raw = spark.read.parquet(readings_file)
    cols = ["seq", "shard", "count"]
    assert _rows(jobs.read_batches(spark, out), cols) == _rows(rolling.shard_running_count(clean_readings(raw), 4),
                                                               cols)


def test_bounded_dedup_keeps_results_across_a_restart(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-bounded-")
    src, once, out = (os.path.join(base, x) for x in ("in", "once", "out"))
    readings_file = os.path.join(sf, "sensor_readings.parquet")
    for first, last in ((0, 2), (2, 4)):
        _split_into_files(readings_file, src, 4, "seq", first, last)
        _run(jobs.dedup_replayed_readings_job(spark, src, once, os.path.join(base, "c1"), within="30 days"))
        spark.conf.set(jobs.CONF_DEDUPLICATED, "true")
        try:
            _run(jobs.keyed_running_count_job(spark, once, out, os.path.join(base, "c2")))
        finally:
            spark.conf.unset(jobs.CONF_DEDUPLICATED)
    cols = ["seq", "sensor_id", "count"]
    want = rolling.keyed_running_count(clean_readings(spark.read.parquet(readings_file)))
    assert _rows(jobs.read_batches(spark, out), cols) == _rows(want, cols)
