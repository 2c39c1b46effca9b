"""Live jobs: neither the cut into batches, a restart nor a replayed batch changes a result."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tempest import cli
from tempest.operators.scan import CONF_ROWS_PER_CHUNK
from tempest.plans import live as plans
from tempest.sinks.guarded import hash_store, index_store
from tempest.streaming import carried, live, serving, sessions
from tempest.streaming.carried import CarriedTable, read_output
from tests.test_streaming import _run, _split_into_files

READINGS = "seq long, sensor_id string, ts long, temperature double, arrival_ts timestamp"


def _averages(spark, output, checkpoint):
    return read_output(spark, output, "averages").unionByName(live.waiting_averages(spark, checkpoint))


def _sessions(spark, output, checkpoint):
    return read_output(spark, output, "sessions").unionByName(sessions.open_sessions(spark, checkpoint))


RESULT = {
    "top2_changelog": lambda spark, output, _: read_output(spark, output, "changes"),
    "live_moving_average": _averages,
    "live_activity_sessions": _sessions,
    "line_stream_running_stats": lambda spark, output, _: read_output(spark, output, "stats"),
    "live_day_histories": live.day_histories,
    "sensor_online_status": lambda spark, output, _: read_output(spark, output, "changes"),
    "late_side_output_stream": lambda spark, output, _: read_output(spark, output, "late"),
}


def _round(value):
    return f"{value:.6f}" if isinstance(value, float) else tuple(map(_round, value)) if isinstance(value, list) else value


def _sorted(df, columns):
    return sorted((tuple(_round(r[c]) for c in columns) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", sorted(RESULT))
def test_batches_restarts_and_replays_change_nothing(spark, data_dir, tmp_dir, monkeypatch, job):
    monkeypatch.setattr(carried, "FULL_EVERY", 2)
    lines = job == "line_stream_running_stats"
    sf = os.path.join(data_dir, "sf0.001")
    table = os.path.join(sf, f"{'sensor_lines' if lines else 'sensor_readings'}.parquet")
    source, output, checkpoint = (os.path.join(tmp_dir, x) for x in ("in", "out", "ckpt"))
    order = "line_offset" if lines else "seq"
    parameters = {"length": 7} if job == "live_day_histories" else {}
    _split_into_files(table, source, 5, order, last=3)
    _run(cli.run_stream(spark, job, source, output, checkpoint, parameters))
    # Without its commit, the last batch runs again, as after a crash between its writes and the commit.
    last = max(p for p in glob.glob(os.path.join(checkpoint, "commits", "*")) if os.path.basename(p).isdigit())
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        os.remove(path)
    _split_into_files(table, source, 5, order, first=3)
    _run(cli.run_stream(spark, job, source, output, checkpoint, parameters))
    want = getattr(plans, job)(spark, sf, **parameters)
    got = _sorted(RESULT[job](spark, output, checkpoint), want.columns)
    assert got == _sorted(want, want.columns) and len(got) > 0


def _sessions_one_by_one(rows, gap=60, delay=2):
    """Each reading in turn against the open sessions of its sensor."""
    open_, closed, late, newest = {}, [], [], None
    for seq, sensor, ts, temperature in sorted(rows):
        wm = None if newest is None else newest - delay
        own = open_.setdefault(sensor, [])
        if wm is not None:
            closed += [(sensor, *s) for s in own if s[1] <= wm]
            own[:] = [s for s in own if s[1] > wm]
        near = [s for s in own if ts <= s[1] and ts + gap >= s[0]]
        if near or wm is None or wm < ts + gap:
            own[:] = [s for s in own if s not in near] + [
                (min([ts, *(s[0] for s in near)]), max([ts + gap, *(s[1] for s in near)]), [temperature, *(t for s in near for t in s[2])])]
        else:
            late.append(seq)
        newest = max(ts, newest or ts)
    closed += [(sensor, *s) for sensor, own in open_.items() for s in own]
    return sorted((sensor, start, end, len(t), round(sum(t) / len(t), 6)) for sensor, start, end, t in closed), late


def _session_tuples(df):
    seconds = df.select("sensor_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "cnt", F.round("avg_temp", 6))
    return sorted(map(tuple, seconds.collect()))


def test_sessions_equal_those_found_one_by_one(spark, data_dir):
    from tempest.plans.common import kept
    sf = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in kept(spark, sf, "sensor_id", "ts", "temperature").select("seq", "sensor_id", "ts", "temperature").collect()]
    want, _ = _sessions_one_by_one(rows)
    assert _session_tuples(plans.live_activity_sessions(spark, sf)) == want


class Highest:
    """A user's own aggregate: the highest temperature."""

    def create(self):
        return None

    def add(self, held, temperature):
        return temperature if held is None else max(held, temperature)

    def merge(self, one, other):
        return one if other is None else self.add(other, one) if one is not None else other

    def result(self, held):
        return held


def test_a_late_reading_bridges_two_sessions(spark, tmp_dir):
    base = 1_741_000_000
    # Sensor a: two bursts 61 s apart, bridged by a reading of the next batch; sensor b then moves the watermark.
    rows = [(1, "a", 0, 1.0), (2, "a", 61, 2.0), (3, "b", 50, 9.0), (4, "a", 30, 3.0), (5, "b", 400, 9.0), (6, "a", 60, 4.0), (7, "a", 390, 5.0)]
    table = spark.createDataFrame([(s, k, base + t, v) for s, k, t, v in rows], "seq long, sensor_id string, ts long, temperature double")
    table = table.withColumn("arrival_ts", F.timestamp_seconds("ts"))
    source, output, checkpoint = (os.path.join(tmp_dir, x) for x in ("in", "out", "ckpt"))
    for part in (table.where("seq <= 3"), table.where("seq > 3")):
        part.coalesce(1).write.mode("append").parquet(source)
        _run(sessions.activity_sessions_job(spark, source, output, checkpoint, accumulator=Highest(), result="highest"))
    found = read_output(spark, output, "sessions").unionByName(sessions.open_sessions(spark, checkpoint, Highest(), "highest"))
    got = sorted((r["sensor_id"], int(r["session_start"].timestamp()) - base, r["cnt"], r["highest"]) for r in found.collect())
    assert got == [("a", 0, 3, 3.0), ("a", 390, 1, 5.0), ("b", 50, 1, 9.0), ("b", 400, 1, 9.0)]
    assert [r["seq"] for r in read_output(spark, output, "late").collect()] == [6]


class Counted(Highest):
    """Notes in a file each session whose result was asked for."""

    def __init__(self, path):
        self.path = path

    def result(self, held):
        with open(self.path, "a") as file:
            file.write("x")
        return held


def test_only_closed_sessions_get_a_result_and_only_open_ones_a_value(spark, tmp_dir):
    rows = [(1, "a", 1_741_000_000, 1.0), (2, "a", 1_741_000_030, -0.0), (3, "a", 1_741_001_000, 3.0), (3, "a", 1_741_001_000, 3.0), (4, "b", None, 4.0)]
    table = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
    source, output, checkpoint, asked = (os.path.join(tmp_dir, x) for x in ("in", "out", "ckpt", "asked"))
    table.withColumn("arrival_ts", F.timestamp_seconds(F.coalesce("ts", F.lit(1_741_001_000)))).coalesce(1).write.parquet(source)
    _run(sessions.activity_sessions_job(spark, source, output, checkpoint, accumulator=Counted(asked), result="highest"))
    assert [(r["cnt"], r["highest"]) for r in read_output(spark, output, "sessions").collect()] == [(2, 1.0)]
    assert len(open(asked).read()) == 1
    held = carried.carried_tables(spark, checkpoint, sessions._TABLES)["open"].latest().collect()
    assert [(r["sensor_id"], r["cnt"], r["held"]) for r in held] == [("a", 1, "3.0")]


class FolderStore:
    """A stand-in for a store that compares versions itself: one file per field, holding seq and value."""

    def __init__(self, folder):
        self.folder = folder

    def set_newer(self, name, values):
        for field, seq, value in values:
            path = os.path.join(self.folder, f"{name}-{field}")
            if not os.path.exists(path) or int(open(path).read().split()[0]) <= seq:
                with open(path, "w") as file:
                    file.write(f"{seq} {value}")

    def bulk_index(self, index, documents):
        self.set_newer(index, [(key, 0, document["temp"]) for key, document in documents])

    def close(self):
        pass


def test_late_and_repeated_batches_never_undo_newer_values(spark, data_dir, tmp_dir):
    sf = os.path.join(data_dir, "sf0.001")
    source, output, checkpoint, store = (os.path.join(tmp_dir, x) for x in ("in", "out", "ckpt", "store"))
    os.makedirs(store)
    raw = spark.read.parquet(os.path.join(sf, "sensor_readings.parquet"))
    stores = (hash_store("now", lambda: FolderStore(store)), index_store("all", lambda: FolderStore(store)))
    current = spark.read.parquet(os.path.join(sf, "sensor_temp.parquet"))
    middle = raw.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    for part in (raw.where(F.col("seq") > middle), raw.where(F.col("seq") <= middle), raw.where(F.col("seq") % 3 == 0)):
        part.coalesce(1).write.mode("append").parquet(source)
        _run(serving.serving_stores_job(spark, source, output, checkpoint, current, stores))
    want = {(r["store"], r["entry"]): (r["seq"], r["temp"]) for r in plans.live_serving_stores(spark, sf).collect()}
    values = {r["id"]: (r["seq"], r["temp"]) for r in serving.served_values(spark, checkpoint).select("id", "seq", F.col("temp").cast("string").alias("temp")).collect()}
    assert values == {entry: held for (name, entry), held in want.items() if name == "table"}
    outside = {name: open(os.path.join(store, name)).read() for name in os.listdir(store)}
    assert {k[4:]: v for k, v in outside.items() if k.startswith("now-")} == {
        entry: f"{seq} {temp}" for (name, entry), (seq, temp) in want.items() if name == "hash"}
    assert {k[4:] for k in outside if k.startswith("all-")} == {entry for name, entry in want if name == "index"}


def test_carried_tables(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(carried, "FULL_EVERY", 3)
    table = CarriedTable(spark, os.path.join(tmp_dir, "t"), "id string, n long", ("id",))
    assert table.latest().count() == 0
    held = {}
    for batch_id in range(8):
        changed = {f"k{batch_id % 3}": batch_id, f"x{batch_id}": 1}
        gone = f"x{batch_id - 2}"
        rows = [(k, n, False) for k, n in changed.items()] + [(gone, 0, True)]
        table.save(batch_id, spark.createDataFrame(rows, "id string, n long, gone boolean"))
        held = {k: n for k, n in (held | changed).items() if k != gone}
        assert dict(map(tuple, table.latest().collect())) == held
    assert dict(map(tuple, table.before(1).collect())) == {"k0": 0, "x0": 1}


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 4])
def test_online_status_on_written_out_rows(spark, tmp_dir, rows_per_chunk):
    # Sensor a is silent for exactly the timeout after its sixth row, b comes once, and c has a row older than the one before.
    hours = [("a", 0), ("a", 1), ("b", 1), ("a", 2), ("c", 5), ("c", 3), ("a", 20), ("a", 21), ("a", 22), ("a", 46), ("a", 47), ("c", 50)]
    rows = [(seq, sensor, None, None, 1_741_000_000 + 3600 * hour) for seq, (sensor, hour) in enumerate(hours)]
    table = spark.createDataFrame(rows + rows[:3], "seq long, sensor_id string, ts long, temperature double, at long")
    source, output, checkpoint = (os.path.join(tmp_dir, x) for x in ("in", "out", "ckpt"))
    table.select("seq", "sensor_id", "ts", "temperature", F.timestamp_seconds("at").alias("arrival_ts")).coalesce(1).write.parquet(source)
    spark.conf.set(CONF_ROWS_PER_CHUNK, str(rows_per_chunk))
    try:
        query = live.online_status_job(spark, source, output, checkpoint)
        _run(query)
    finally:
        spark.conf.unset(CONF_ROWS_PER_CHUNK)
    changes = read_output(spark, output, "changes").withColumn("hour", (F.unix_seconds("changed_at") - 1_741_000_000) / 3600)
    got = sorted((r["sensor_id"], r["hour"], r["status"], r["readings"]) for r in changes.collect())
    assert got == [("a", 0, "online", None), ("a", 46, "offline", 6), ("a", 46, "online", None), ("b", 1, "online", None), ("b", 25, "offline", 1),
                   ("c", 5, "online", None), ("c", 29, "offline", 2), ("c", 50, "online", None)]
    # Once to find busy sensors, once for the rows themselves.
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2 * table.count()
