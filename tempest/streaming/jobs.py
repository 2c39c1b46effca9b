"""Streaming jobs: sources read as streams, keyed state, checkpoints and idempotent sinks.

Every job takes its input folder, output folder and checkpoint folder as
arguments. Files landing in the input folder are picked up in order; the
checkpoint holds offsets and state, so a stopped job resumes where it left
off. Sinks are idempotent: each micro-batch writes to a folder named after
its batch id with overwrite, so a batch replayed after a failure replaces its
own earlier output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tempest.functions.text import split_keep_leading
from tempest.operators.clean import plausible_clock, valid_reading
from tempest.operators.latest import upsert_current
from tempest.operators.routing import above
from tempest.sources.lines import good_lines, parse_reading_lines
from tempest.sources.tables import READINGS_SCHEMA, TEXT_LINES_SCHEMA
from tempest.streaming.folds import (
    CountWindowAvg, HottestReading, JumpAlerts, RisingAlerts, RunningCount, RunningTemperature, RunningWordCount, run_fold,
)


def read_reading_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Reading files (parquet, fixed schema) as a stream, oldest file first.

    A deduplicated stream holds several files for each stretch of arrivals, so all new ones are read together.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger and not _deduplicated(spark):
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _deduplicated(spark: SparkSession) -> bool:
    return spark.conf.get(CONF_DEDUPLICATED, "false").lower() == "true"


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_csv_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw ``id,seconds,temperature`` text files as a stream of lines, parsed with the fixed rules."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path).withColumn("file_name", F.input_file_name())
    return good_lines(parse_reading_lines(lines)).select("file_name", "id", "timestamp", "temperature")


CONF_DEDUPLICATED = "tempest.stream.deduplicated"
CONF_TRIGGER_INTERVAL = "tempest.stream.triggerInterval"


def clean_stream(readings: DataFrame) -> DataFrame:
    """Valid readings, each delivery once.

    Every seq ever seen is remembered: exact, but the state grows with the stream. For a stream without end, run
    :func:`dedup_replayed_readings_job` once, let the other jobs read its output, and set
    ``tempest.stream.deduplicated`` to ``true`` for them, so that they keep no such state.
    """
    valid = readings.filter(valid_reading())
    return valid if _deduplicated(readings.sparkSession) else valid.dropDuplicates(["seq"])


def dedup_replayed_readings_job(spark, source, output, checkpoint, within: str = "3 days",
                                trigger_once: bool = True) -> StreamingQuery:
    """The clean reading table as a stream other jobs can follow, with bounded state.

    A copy is dropped when it arrives at most ``within`` after its first delivery. The file sink keeps a log of
    committed files, so readers see each row once even if a batch is replayed after a restart.
    """
    valid = read_reading_stream(spark, source).filter(valid_reading())
    once = valid.withWatermark("arrival_ts", within).dropDuplicatesWithinWatermark(["seq"])
    writer = once.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    interval = spark.conf.get(CONF_TRIGGER_INTERVAL, "10 seconds")
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)).start()


def _batch_folder_writer(output: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(os.path.join(output, f"batch={batch_id:012d}"))
    return write


def _start(df: DataFrame, output: str, checkpoint: str, mode: str = "append", trigger_once: bool = True,
           writer=None) -> StreamingQuery:
    """Start ``df`` with a per-batch folder sink (or ``writer``), checkpointing to ``checkpoint``.

    ``trigger_once`` processes what is available and stops; otherwise the job
    runs every ``tempest.stream.triggerInterval`` (default ten seconds) until stopped.
    """
    stream = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    interval = df.sparkSession.conf.get(CONF_TRIGGER_INTERVAL, "10 seconds")
    stream = stream.trigger(availableNow=True) if trigger_once else stream.trigger(processingTime=interval)
    return stream.foreachBatch(writer or _batch_folder_writer(output)).start()


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """All rows a job has written, each micro-batch once (folders are per batch id)."""
    return spark.read.parquet(output).drop("batch")


def latest_rows(spark: SparkSession, output: str, key: str = "sensor_id") -> DataFrame:
    """The current table of an updating job: each key's row from the latest batch that wrote it."""
    rows = spark.read.parquet(output)
    values = [c for c in rows.columns if c not in (key, "batch")]
    last = F.max_by(F.struct(*values), F.col("batch"))
    return rows.groupBy(key).agg(last.alias("r")).select(key, *[F.col(f"r.{c}") for c in values])


# -- per-row traces -------------------------------------------------------------


def keyed_running_count_job(spark, source, output, checkpoint, **kw) -> StreamingQuery:
    clean = clean_stream(read_reading_stream(spark, source))
    return _start(run_fold(clean, ["sensor_id"], RunningCount()), output, checkpoint, **kw)


def shard_running_count_job(spark, source, output, checkpoint, shards: int = 4, **kw) -> StreamingQuery:
    clean = clean_stream(read_reading_stream(spark, source))
    sharded = clean.select("seq", F.pmod(F.col("seq"), F.lit(shards)).cast("int").alias("shard"))
    return _start(run_fold(sharded, ["shard"], RunningCount("shard", "int")), output, checkpoint, **kw)


def rolling_max_by_job(spark, source, output, checkpoint, **kw) -> StreamingQuery:
    """Per reading, the sensor's hottest reading so far."""
    return _start(run_fold(clean_stream(read_reading_stream(spark, source)), ["sensor_id"], HottestReading()),
                  output, checkpoint, **kw)


def running_temperature_job(spark, source, output, checkpoint, how: str = "max", own_time: bool = False,
                            **kw) -> StreamingQuery:
    """Per reading, the sensor's highest, lowest or summed temperature so far."""
    fold = RunningTemperature(how, own_time)
    return _start(run_fold(clean_stream(read_reading_stream(spark, source)), ["sensor_id"], fold), output, checkpoint, **kw)


def append_stream_job(spark, source, output, checkpoint, sensor: str = "sensor_1", **kw) -> StreamingQuery:
    """The readings of one sensor, only ever appended."""
    clean = clean_stream(read_reading_stream(spark, source)).filter(F.col("sensor_id") == F.lit(sensor))
    return _start(clean.select("seq", "sensor_id", "temperature"), output, checkpoint, **kw)


def jump_alerts_job(spark, source, output, checkpoint, threshold: float = 10.0, **kw) -> StreamingQuery:
    clean = clean_stream(read_reading_stream(spark, source))
    return _start(run_fold(clean, ["sensor_id"], JumpAlerts(threshold)), output, checkpoint, **kw)


def count_window_avg_job(spark, source, output, checkpoint, size: int = 10, slide: int = 2, **kw):
    clean = clean_stream(read_reading_stream(spark, source))
    return _start(run_fold(clean, ["sensor_id"], CountWindowAvg(size, slide)), output, checkpoint, **kw)


def rising_alerts_job(spark, source, output, checkpoint, interval_s: int = 10, **kw) -> StreamingQuery:
    clean = clean_stream(read_reading_stream(spark, source)).withColumn("t", F.unix_micros("arrival_ts"))
    timed = clean.withWatermark("arrival_ts", "0 seconds")
    alerts = run_fold(timed, ["sensor_id"], RisingAlerts(interval_s), GroupStateTimeout.EventTimeTimeout)
    out = alerts.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"),
                        F.lit(interval_s).cast("int").alias("interval_s"))
    return _start(out, output, checkpoint, **kw)


def stream_word_count_job(spark, source, output, checkpoint, **kw) -> StreamingQuery:
    lines = read_text_stream(spark, source)
    toks = lines.select("line_id", F.posexplode(split_keep_leading("value", " ")).alias("position", "word"))
    toks = toks.withColumn("position", F.col("position").cast("int"))
    return _start(run_fold(toks, ["word"], RunningWordCount()), output, checkpoint, **kw)


# -- aggregates and windows -------------------------------------------------------


def group_count_avg_job(spark, source, output, checkpoint, **kw) -> StreamingQuery:
    """Per-sensor count and mean as an updating table; each batch writes the rows it changed.

    The current table is each sensor's row from its latest batch (:func:`latest_rows`).
    """
    clean = clean_stream(read_reading_stream(spark, source))
    agg = clean.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
    return _start(agg, output, checkpoint, mode="update", **kw)


def csv_table_group_count_avg_job(spark, source, output, checkpoint, **kw) -> StreamingQuery:
    """Lines, numeric count and mean per id from text files of ``id,seconds,temperature`` lines, as an updating table.

    The current table is each id's row from its latest batch (:func:`latest_rows` with ``key="id"``).
    """
    number = F.when(~F.isnan("temperature"), F.col("temperature"))
    agg = read_csv_line_stream(spark, source).groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(number).alias("cnt"), F.avg(number).alias("avg_temp"))
    return _start(agg, output, checkpoint, mode="update", **kw)


def tumble_count_job(spark, source, output, checkpoint, size_s: int = 15, delay_s: int = 0, **kw):
    """Rows per sensor and processing-time window, each window emitted once when the arrival clock passes it."""
    clean = clean_stream(read_reading_stream(spark, source)).withWatermark("arrival_ts", f"{delay_s} seconds")
    w = F.window("arrival_ts", f"{size_s} seconds")
    agg = clean.groupBy("sensor_id", w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    out = agg.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    return _start(out, output, checkpoint, **kw)


def tumble_watermarked_job(spark, source, output, checkpoint, size_s: int = 10, delay_s: int = 2, **kw):
    """Count and mean per sensor and event-time window under a watermark, emitted once per window."""
    kept = clean_stream(read_reading_stream(spark, source)).filter(plausible_clock())
    timed = kept.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", f"{delay_s} seconds")
    agg = timed.groupBy("sensor_id", F.window("rt", f"{size_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
    out = agg.select("sensor_id", F.col("w.end").alias("window_end"), "cnt", "avg_temp")
    return _start(out, output, checkpoint, **kw)


def side_output_job(spark, source, output, checkpoint, threshold: float = 30.0, **kw) -> StreamingQuery:
    """Readings above the threshold to ``output/main``, the rest to ``output/low-temp``.

    The input is read once: each micro-batch is persisted, written to both
    folders, then released.
    """
    clean = clean_stream(read_reading_stream(spark, source))
    tagged = clean.select("seq", "sensor_id", "ts", "temperature",
                          F.when(above(threshold), F.lit("main")).otherwise(F.lit("low-temp")).alias("output"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name in ("main", "low-temp"):
                (batch.filter(F.col("output") == name).write.mode("overwrite")
                 .parquet(os.path.join(output, name, f"batch={batch_id:012d}")))
        finally:
            batch.unpersist()

    return _start(tagged, output, checkpoint, writer=write, **kw)


# -- current-value table upserts -----------------------------------------------------


def latest_upsert_job(spark, source, table_dir, initial_table: DataFrame, checkpoint, **kw) -> StreamingQuery:
    """Keep a current-value table ``(id, temp)`` up to date from the reading stream.

    Each micro-batch upserts its sensors' latest temperatures into the previous
    version of the table and writes the result as version ``batch_id``
    (overwrite), so a batch delivered twice - or replayed after a restart -
    rewrites the same version from the same inputs. Readers take the highest
    version (:func:`current_table`). Batches must arrive in seq order.
    """
    clean = clean_stream(read_reading_stream(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = _version_before(spark, table_dir, batch_id)
        base = previous if previous is not None else initial_table
        merged = upsert_current(base, batch)
        merged.write.mode("overwrite").parquet(os.path.join(table_dir, f"version={batch_id:012d}"))

    return _start(clean, table_dir, checkpoint, writer=write, **kw)


def _version_before(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    try:
        versions = spark.read.parquet(table_dir)
    except AnalysisException as error:
        # Only a folder that is missing or still empty means that there is no earlier version.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    before = versions.filter(F.col("version") < batch_id)
    last = before.agg(F.max("version")).first()[0]
    if last is None:
        return None
    return before.filter(F.col("version") == last).select("id", "temp")


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of a table written by :func:`latest_upsert_job`."""
    versions = spark.read.parquet(table_dir)
    last = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == last).select("id", "temp")


def keyed_process_job(spark, source, output, checkpoint, **kw) -> StreamingQuery:
    """The keyed process example with real per-key timers (see :mod:`tempest.streaming.processors`)."""
    from tempest.streaming.processors import keyed_process

    clean = clean_stream(read_reading_stream(spark, source))
    return _start(keyed_process(clean), output, checkpoint, **kw)


def event_time_min_by_job(spark, readings: DataFrame, output, checkpoint, size_s: int = 15, delay_s: int = 2,
                          lateness_s: int = 60, **kw) -> StreamingQuery:
    """Coldest reading per sensor and event-time window with allowed lateness and a late side output.

    ``readings`` is a stream of readings (typed files, or parsed lines with an
    arrival clock). Window updates go to ``output/windows`` (the latest row per
    window is its value, see :func:`latest_window_rows`); late readings to
    ``output/late``. Each micro-batch writes both from one pass over its rows.
    """
    from tempest.streaming.folds import WindowMinWithLateOutput

    kept = clean_stream(readings).filter(plausible_clock())
    timed = kept.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", f"{delay_s} seconds")
    fold = WindowMinWithLateOutput(size_s, lateness_s)
    out = run_fold(timed.select("seq", "sensor_id", "ts", "temperature", "rt"), ["sensor_id"], fold)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for kind, folder in (("window", "windows"), ("late", "late")):
                (batch.filter(F.col("kind") == kind).drop("kind").write.mode("overwrite")
                 .parquet(os.path.join(output, folder, f"batch={batch_id:012d}")))
        finally:
            batch.unpersist()

    return _start(out, output, checkpoint, writer=write, **kw)


def latest_window_rows(spark: SparkSession, output: str) -> DataFrame:
    """Final coldest reading per (sensor, window) from :func:`event_time_min_by_job` output."""
    rows = spark.read.parquet(os.path.join(output, "windows"))
    last = F.max_by(F.struct("seq", "ts", "temperature"), F.col("batch"))
    return (rows.groupBy("sensor_id", "window_end_s").agg(last.alias("r"))
            .select("sensor_id", F.timestamp_seconds("window_end_s").alias("window_end"), "r.seq", "r.ts",
                    "r.temperature"))


# -- broker frames -------------------------------------------------------------------


def read_frame_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Broker frames stored as parquet files, as a stream with the broker reader's columns.

    A live topic comes from :func:`tempest.sinks.transports.read_topic`; both give
    ``topic, kafka_partition, kafka_offset, kafka_ts, key, value``.
    """
    from tempest.sources.tables import MESSAGES_SCHEMA

    reader = spark.readStream.schema(MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def parse_frames(frames: DataFrame, topic: str = "sensor") -> DataFrame:
    """Frames of ``topic`` with a value, decoded as UTF-8 and parsed as reading lines."""
    live = frames.filter((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    return parse_reading_lines(live.withColumn("text", F.col("value").cast("string")), "text")


def ingest_frames_job(spark, frames: DataFrame, output, checkpoint, topic: str = "sensor", **kw) -> StreamingQuery:
    """Typed readings with their broker position to ``output/readings``; unparsable values,
    with position and reason, to ``output/quarantine``.

    The checkpoint records the consumed offsets of every partition, so a restart
    continues after the last committed batch; a replayed batch overwrites its
    own folders, so no message is lost or written twice.
    """
    parsed = parse_frames(frames, topic).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "id", "timestamp", "temperature", "text", "reason")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter(F.col("reason").isNull()).drop("text", "reason").write.mode("overwrite")
             .parquet(os.path.join(output, "readings", f"batch={batch_id:012d}")))
            (batch.filter(F.col("reason").isNotNull()).select("kafka_partition", "kafka_offset", "kafka_ts",
                                                               F.col("text").alias("value"), "reason")
             .write.mode("overwrite").parquet(os.path.join(output, "quarantine", f"batch={batch_id:012d}")))
        finally:
            batch.unpersist()

    return _start(parsed, output, checkpoint, writer=write, **kw)


def relay_job(spark, frames: DataFrame, checkpoint, publish_batch, sensor: str = "sensor_6",
              topic: str = "sensor", **kw) -> StreamingQuery:
    """Publish ``id,temperature`` of one sensor's good messages, without a key.

    ``publish_batch(df, batch_id)`` receives each micro-batch's ``value`` rows,
    e.g. ``lambda df, _: publish(df, servers, "sink_test")``.
    """
    from tempest.functions.text import double_text

    good = parse_frames(frames, topic).filter(F.col("reason").isNull() & (F.col("id") == F.lit(sensor)))
    values = good.select("kafka_partition", "kafka_offset",
                         F.concat_ws(",", F.col("id"), double_text("temperature")).alias("value"))
    return _start(values, "", checkpoint, writer=publish_batch, **kw)


def retract_changelog_job(spark, source, output, checkpoint, **kw) -> StreamingQuery:
    """The per-sensor count-and-mean table as a retraction changelog, continuously."""
    from tempest.streaming.folds import RetractChangelog

    clean = clean_stream(read_reading_stream(spark, source))
    return _start(run_fold(clean.select("seq", "sensor_id", "temperature"), ["sensor_id"], RetractChangelog()),
                  output, checkpoint, **kw)


def tumble_agg_job(spark, source, output, checkpoint, how: str = "sum", size_s: int = 15, delay_s: int = 0,
                   **kw) -> StreamingQuery:
    """Per sensor and processing-time window, emitted once when the arrival clock passes the window.

    ``how``: ``sum`` (temperature sum with the window's first seq and ts),
    ``apply`` (window end in milliseconds and row count) or ``avg`` (count,
    sum and mean from mergeable partial accumulators).
    """
    clean = clean_stream(read_reading_stream(spark, source)).withWatermark("arrival_ts", f"{delay_s} seconds")
    w = F.window("arrival_ts", f"{size_s} seconds").alias("w")
    if how == "sum":
        agg = clean.groupBy("sensor_id", w).agg(F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts"),
                                                F.sum("temperature").alias("temperature"))
        out = agg.select("sensor_id", F.col("w.end").alias("window_end"), "seq", "ts", "temperature")
    elif how == "apply":
        agg = clean.groupBy("sensor_id", w).agg(F.count(F.lit(1)).alias("cnt"))
        out = agg.select("sensor_id", F.unix_millis(F.col("w.end")).alias("window_end_ms"), "cnt")
    elif how == "avg":
        agg = clean.groupBy("sensor_id", w).agg(F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("temp_sum"))
        out = agg.select("sensor_id", F.col("w.end").alias("window_end"), "cnt", "temp_sum",
                         (F.col("temp_sum") / F.col("cnt")).alias("avg_temp"))
    else:
        raise ValueError("how must be 'sum', 'apply' or 'avg'")
    return _start(out, output, checkpoint, **kw)


def event_time_followups_job(spark, source, output, checkpoint, delay_s: int = 10, **kw) -> StreamingQuery:
    """One follow-up per sensor and reading time, ``delay_s`` later, fired as the watermark passes it."""
    from tempest.streaming.processors import event_time_followups

    kept = clean_stream(read_reading_stream(spark, source)).filter(plausible_clock())
    return _start(event_time_followups(kept, delay_s), output, checkpoint, **kw)
