"""Bursts of sensor activity as merging event-time sessions, each with an aggregate that users may define."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.scan import plan_chunking, running
from tempest.sources.tables import stream_table
from tempest.streaming.carried import Batch, carried_tables, start_carried
from tempest.streaming.live import KEY, PROGRESS, _judged, _progress


class Accumulator(Protocol):
    """A user's aggregate. The accumulated value must be made of numbers, texts, lists and dicts, as JSON can hold."""

    def create(self) -> Any: ...
    def add(self, held: Any, temperature: float) -> Any: ...
    def merge(self, one: Any, other: Any) -> Any: ...
    def result(self, held: Any) -> float | None: ...


class Mean:
    """The mean temperature from a sum and a count."""

    def create(self):
        return [0.0, 0]

    def add(self, held, temperature):
        return [held[0] + temperature, held[1] + 1]

    def merge(self, one, other):
        return [one[0] + other[0], one[1] + other[1]]

    def result(self, held):
        return held[0] / held[1] if held[1] else None


_SESSION = "sensor_id string, start long, end long, cnt long, held string"
_TABLES = {"progress": PROGRESS, "open": (_SESSION,)}
_FOUND = f"{_SESSION}, result double, seq long, temperature double"


def _fold(accumulator: Accumulator, gap_s: int, mark: int):
    """Merges readings into sessions, one stretch of a sensor's time line after the other.

    A stretch brings its open sessions first, then its readings as they arrived. Only sessions that are open at the
    reading's watermark are held. Late readings come out with their ``seq``, sessions without one. Those that end by
    ``mark``, the last watermark, have their result, all others the accumulated value to go on with.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _FOUND.split(", ")]
        stretch, open_, done = None, [], []

        def close(sessions: list) -> None:
            for start, end, cnt, value in sessions:
                held, result = (None, accumulator.result(value)) if end <= mark else (json.dumps(value), None)
                done.append((stretch[0], start, end, cnt, held, result, None, None))

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in (KEY, "island", "seq", "start", "end", "temperature", "wm", "cnt", "held"))
            for sensor, island, seq, start, end, temperature, wm, cnt, held in zip(*columns):
                if stretch != (sensor, island):
                    close(open_)
                    stretch, open_ = (sensor, island), []
                if held is not None:
                    open_.append((start, end, cnt, json.loads(held)))
                    continue
                if wm is not None and any(s[1] <= wm for s in open_):
                    close([s for s in open_ if s[1] <= wm])
                    open_ = [s for s in open_ if s[1] > wm]
                joined = [s for s in open_ if start <= s[1] and end >= s[0]]
                if not joined and wm is not None and wm >= end:
                    done.append((sensor, start, end, None, None, None, seq, temperature))
                    continue
                value, cnt = accumulator.create(), 0
                for s in joined:
                    start, end, cnt, value = min(start, s[0]), max(end, s[1]), cnt + s[2], accumulator.merge(value, s[3])
                open_ = [s for s in open_ if s not in joined] + [(start, end, cnt + 1, accumulator.add(value, temperature))]
            if done:
                yield _rows(done, names)
                done.clear()
        close(open_)
        if done:
            yield _rows(done, names)

    return run


def _rows(done: list, names: list[str]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*done), types)], names=names)


def _session_rows(sessions: DataFrame, result: str) -> DataFrame:
    return sessions.select(KEY, F.timestamp_seconds("end").alias("session_end"), F.timestamp_seconds("start").alias("session_start"),
                           "cnt", F.col("result").alias(result))


def activity_sessions_job(spark: SparkSession, source: str, output: str, checkpoint: str, gap_s: int = 60, delay_s: int = 2,
                          accumulator: Accumulator | None = None, result: str = "avg_temp", files_per_batch: int | None = 1,
                          **kw) -> StreamingQuery:
    """Each session once, when the watermark closes it, to ``output/sessions``; late readings to ``output/late``.

    A reading joins all open sessions of its sensor within ``gap_s``, so a late one may bridge two of them. A busy
    sensor's time line is first cut wherever it paused for longer than the gap; the stretches go to different tasks.
    """
    tables = carried_tables(spark, checkpoint, _TABLES)
    accumulator = accumulator or Mean()

    def step(batch: Batch) -> None:
        done = batch.carried_row("progress")
        judged = batch.keep(_judged(batch, done, delay_s))
        now = _progress(batch, judged, done)
        mark = now["last_ts"] - delay_s if now else 0
        items = (judged.select(KEY, "seq", F.col("ts").alias("start"), (F.col("ts") + gap_s).alias("end"), "temperature", "wm")
                 .unionByName(batch.carried("open").withColumn("seq", F.lit(-1).cast("long")), allowMissingColumns=True))
        chunking = plan_chunking(judged.select(F.col("ts").alias("start"), KEY), "start", key=KEY)
        order = ["start", "seq"]
        items = running(items, [KEY], order, {"reach": ("max", "end")}, chunking, inclusive=False)
        apart = F.coalesce(F.col("start") > F.col("reach"), F.lit(True)).cast("long")
        items = running(items.withColumn("apart", apart), [KEY], order, {"island": ("sum", "apart")}, chunking)
        found = batch.keep(items.select(KEY, "island", "seq", "start", "end", "temperature", "wm", "cnt", "held")
                           .repartition(KEY, "island").sortWithinPartitions(KEY, "island", "seq", "start").mapInArrow(_fold(accumulator, gap_s, mark), _FOUND))
        batch.write("late", found.where("seq is not null").select("seq", KEY, F.col("start").alias("ts"), "temperature"))
        # A session that the watermark passed within the batch has ended before the batch's last watermark, too.
        closed = F.col("end") <= mark
        sessions = found.where("seq is null")
        batch.write("sessions", _session_rows(sessions.where(closed), result))
        batch.carry("open", sessions.where(~closed))

    return start_carried(stream_table(spark, source, "sensor_readings", files_per_batch), output, checkpoint, tables, step, **kw)


def open_sessions(spark: SparkSession, checkpoint: str, accumulator: Accumulator | None = None, result: str = "avg_temp") -> DataFrame:
    """The sessions still open, as they would close now, for a stream that has ended."""
    accumulator = accumulator or Mean()
    of = F.udf(lambda held: accumulator.result(json.loads(held)), "double")
    return _session_rows(carried_tables(spark, checkpoint, _TABLES)["open"].latest().withColumn("result", of("held")), result)
