"""Jobs over the typed reading table (``sensor_readings``) and the current-value table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.hashing import jvm_string_hash
from tempest.functions.udfs import register_python_functions, register_sql_functions
from tempest.functions.text import double_text, split_keep_leading, utf16_length
from tempest.operators import alerts, latest, lateness, partitioning, rolling, routing, summaries, topk, windows
from tempest.operators.clean import dedup_seq, plausible_clock, utc_day, valid_reading
from tempest.plans.common import (
    CLASSIFIED_CTE, CLEAN_READINGS_CTE, KEPT_READINGS_CTE, clean, duckdb_double_text,
    duckdb_jvm_split, kept, raw_readings, reading_tasks, sensor_chunking, seq_chunking, ts_chunking, valid,
    valid_kept,
)
from tempest.sources.tables import read_table, reduce_tasks

# -- aggregates ---------------------------------------------------------------


def group_count_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean temperature per sensor."""
    return clean(spark, base_dir, "sensor_id", "temperature").groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))


def udaf_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per sensor from a (sum, count) accumulator - Spark's ``avg`` is that fold,
    merged map-side; :func:`tempest.functions.udfs.mean_udaf` is the user-function form."""
    return clean(spark, base_dir, "sensor_id", "temperature").groupBy("sensor_id").agg(
        (F.sum("temperature") / F.count(F.lit(1))).alias("avg_temp"))


def rolling_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the sensor's hottest reading so far (seq, ts, temperature); ties keep the earlier one."""
    return rolling.rolling_max_by(clean(spark, base_dir, "sensor_id", "ts", "temperature"),
                                  sensor_chunking(spark, base_dir))


def rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the sensor's highest temperature so far, with the ts of its first reading."""
    return rolling.rolling_max(clean(spark, base_dir, "sensor_id", "ts", "temperature"),
                               sensor_chunking(spark, base_dir))


def rolling_reduce_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, this reading's ts with the sensor's highest temperature so far."""
    return rolling.rolling_reduce(clean(spark, base_dir, "sensor_id", "ts", "temperature"), "max",
                                  sensor_chunking(spark, base_dir))


def rolling_reduce_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, this reading's ts with the sensor's lowest temperature so far."""
    return rolling.rolling_reduce(clean(spark, base_dir, "sensor_id", "ts", "temperature"), "min",
                                  sensor_chunking(spark, base_dir))


def keyed_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, how many readings its sensor has sent so far (1, 2, 3, ...)."""
    return rolling.keyed_running_count(clean(spark, base_dir, "sensor_id"), sensor_chunking(spark, base_dir))


def keyed_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the sensor's temperature sum so far, with the ts of its first reading."""
    return rolling.keyed_running_sum(clean(spark, base_dir, "sensor_id", "ts", "temperature"),
                                     sensor_chunking(spark, base_dir))


def shard_running_count(spark: SparkSession, base_dir: str, shards: int = 4) -> DataFrame:
    """Per reading, the running count of its shard (``seq mod shards``), as per-task counters keep."""
    return rolling.shard_running_count(clean(spark, base_dir, "seq"), shards, seq_chunking(spark, base_dir))


def retract_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-sensor count-and-mean table as a changelog of retracted and added rows."""
    return rolling.retract_changelog(clean(spark, base_dir, "sensor_id", "temperature"),
                                     sensor_chunking(spark, base_dir))


def keyed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every temperature of each sensor in arrival order, uncapped.

    Lists are combined map-side per input partition and sorted by seq once merged.
    """
    agg = clean(spark, base_dir, "sensor_id", "temperature").groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "temperature"))).alias("h"))
    return agg.select("sensor_id", F.size("h").cast("bigint").alias("n"),
                      F.transform("h", lambda s: s["temperature"]).alias("history"))


def keyed_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, a map from event day to latest temperature; a null temperature deletes the day."""
    raw = raw_readings(spark, base_dir)
    # Copies are identical, so the latest row per (sensor, day) needs no dedup.
    d = raw.filter(F.col("ts").isNotNull() & plausible_clock()).select("seq", "sensor_id", "ts", "temperature")
    return (d.groupBy("sensor_id", utc_day("ts").alias("day"))
            .agg(F.max_by("temperature", "seq").alias("temperature"), F.max("seq").alias("seq"))
            .filter(F.col("temperature").isNotNull()))


def top2_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's two highest distinct temperatures with their rank."""
    return topk.top_k_distinct(valid(spark, base_dir, "sensor_id", "temperature"), 2)


def table_aggregate_topk(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Each sensor's ``k`` highest distinct temperatures with their rank."""
    return topk.top_k_distinct(valid(spark, base_dir, "sensor_id", "temperature"), k)


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, exact count and approximate median and 95th percentile."""
    return summaries.approx_quantiles(clean(spark, base_dir, "sensor_id", "temperature"))


def approx_distinct_sensors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day, exact readings and an approximate count of reporting sensors."""
    return summaries.approx_distinct_daily(kept(spark, base_dir, "sensor_id", "ts"))


def dedup_replayed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean reading table downstream jobs use: one row per seq, all columns unchanged.

    :func:`tempest.sinks.files.write_dedup_tables` writes it together with the
    quarantine of rows without event time or temperature.
    """
    return clean(spark, base_dir).select("seq", "sensor_id", "ts", "temperature", "arrival_ts")


def quarantined_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings set aside: null ts, or null or NaN temperature (each delivery once)."""
    from_raw = raw_readings(spark, base_dir)
    return dedup_seq(from_raw.filter(~valid_reading()))


def sensor_clock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: how trustworthy its clock is.

    Over clean readings: ``readings``; ``wrong_clock``, those whose event time is
    more than 30 days before or one hour after arrival; ``ahead``, those stamped
    after their arrival; and over plausible ones the mean and largest arrival
    delay in whole seconds. A sensor with many wrong clocks needs its time
    source fixed before its windows can be trusted.
    """
    c = clean(spark, base_dir, "sensor_id", "ts", "arrival_ts")
    plausible = plausible_clock()
    delay = F.unix_seconds("arrival_ts") - F.col("ts")
    return c.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~plausible, 1)).alias("wrong_clock"),
        F.count(F.when(F.unix_micros("arrival_ts") / F.lit(1_000_000) < F.col("ts"), 1)).alias("ahead"),
        F.avg(F.when(plausible, delay)).alias("mean_delay_s"),
        F.max(F.when(plausible, delay)).alias("max_delay_s"))


# -- projections and routing ---------------------------------------------------


def project_tuple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as an ``(id, temperature)`` pair."""
    return routing.project_tuple(clean(spark, base_dir, "sensor_id", "temperature"))


def rename_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with renamed fields ``(seq, id, ts, temp)``; the arrival time is not exposed."""
    return routing.rename_fields(clean(spark, base_dir, "sensor_id", "ts", "temperature"))


def append_stream(spark: SparkSession, base_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Insert-only selection of one sensor; the same plan runs in append mode on a stream."""
    return clean(spark, base_dir, "sensor_id", "temperature").filter(F.col("sensor_id") == F.lit(sensor)).select(
        "seq", "sensor_id", "temperature")


def table_select_where(spark: SparkSession, base_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """``seq, id, temperature`` of one sensor, matched exactly."""
    return routing.select_sensor(clean(spark, base_dir, "sensor_id", "temperature"), sensor)


SELECT_WHERE_SPARK_SQL = "SELECT seq, id, temperature FROM {view} WHERE id = :sensor"


def sql_select_where(spark: SparkSession, base_dir: str, sensor: str = "sensor_6",
                     view: str = "readings_view") -> DataFrame:
    """SQL over a named view of clean readings ``(seq, id, timestamp, temperature)``."""
    view_rows = clean(spark, base_dir, "sensor_id", "ts", "temperature").select(
        "seq", F.col("sensor_id").alias("id"), F.col("ts").alias("timestamp"), "temperature")
    view_rows.createOrReplaceTempView(view)
    return spark.sql(SELECT_WHERE_SPARK_SQL.format(view=view), args={"sensor": sensor})


def time_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept readings with event time (``rt``) and recorded processing time (``pt``) as timestamps."""
    return routing.time_attributes(kept(spark, base_dir, "sensor_id", "temperature", "ts", "arrival_ts"))


def split_high_low(spark: SparkSession, base_dir: str, threshold: float = 30.0,
                   tags=("high", "low")) -> DataFrame:
    """Readings tagged ``high`` (strictly above the threshold) or ``low``, keeping the selected tags."""
    return routing.split_select(clean(spark, base_dir, "sensor_id", "ts", "temperature"), threshold, tags)


def connect_warnings(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """High readings as warnings with their temperature, low ones as a normal status."""
    return routing.connect_warnings(clean(spark, base_dir, "sensor_id", "temperature"), threshold)


def union_all_streams(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every reading twice: under ``all`` and under its high/low tag."""
    return routing.union_all_tagged(clean(spark, base_dir, "sensor_id", "ts", "temperature"), threshold)


def side_output_low(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Readings tagged for the ``main`` output (above the threshold) or the ``low-temp`` side output."""
    return routing.side_output(clean(spark, base_dir, "sensor_id", "ts", "temperature"), threshold)


def keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch trace of the keyed process example: the id length per reading.

    Its one-second timer is registered and deleted in the same call, so it
    never fires; :mod:`tempest.streaming.processors` runs it with real timers.
    """
    return routing.id_lengths(clean(spark, base_dir, "sensor_id"))


def udf_hash(spark: SparkSession, base_dir: str, factor: int = 23) -> DataFrame:
    """Key fingerprint column: JVM string hash of the id times ``factor``, 32-bit."""
    return clean(spark, base_dir, "sensor_id", "ts").select("seq", F.col("sensor_id").alias("id"), "ts",
                                         jvm_string_hash("sensor_id", factor).alias("hash"))


def udtf_split(spark: SparkSession, base_dir: str, sep: str = "_") -> DataFrame:
    """Lateral join of each reading with the tokens of its id and their lengths."""
    d = clean(spark, base_dir, "sensor_id", "ts").select("seq", F.col("sensor_id").alias("id"), "ts",
                                      F.posexplode(split_keep_leading("sensor_id", sep)).alias("position", "word"))
    return d.select("seq", "id", "ts", F.col("position").cast("int"), "word",
                    utf16_length("word").alias("length"))


def partition_tagged_map(spark: SparkSession, base_dir: str, open_resource=partitioning.TaskTimer) -> DataFrame:
    """Each delivered row with the index of the task that processed it, opening one resource per task (a timer
    that logs, unless another is given)."""
    return partitioning.partition_tagged_map(raw_readings(spark, base_dir), open_resource)


def repartition_by_key(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    """All rows, hash-partitioned so each sensor's rows share one partition."""
    return partitioning.repartition_by_key(raw_readings(spark, base_dir), n or _shuffle_partitions(spark))


def repartition_even(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    """All rows spread round-robin, balanced whatever the key skew."""
    return partitioning.repartition_even(raw_readings(spark, base_dir), n or _shuffle_partitions(spark))


def _shuffle_partitions(spark: SparkSession) -> int:
    """Default partition count: the session's shuffle partitions, which scale with the cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def gather_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's latest reading, gathered into one partition for a single writer."""
    return partitioning.gather(latest.latest_per_sensor(valid(spark, base_dir, "sensor_id", "ts", "temperature")))


# -- sinks' payloads -----------------------------------------------------------


def latest_temp_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the ``sensor_temp`` hash: latest temperature per sensor as text."""
    return latest.latest_per_sensor(valid(spark, base_dir, "sensor_id", "ts", "temperature")).select(
        F.col("sensor_id").alias("field"), double_text("temperature").alias("value"))


def reading_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-text documents, one per reading, with ids derived from (sensor, seq) for idempotent retries."""
    return clean(spark, base_dir, "sensor_id", "ts", "temperature").select(
        "seq", F.concat_ws(":", "sensor_id", F.col("seq").cast("string")).alias("doc_id"),
        F.col("sensor_id").alias("id"), double_text("temperature").alias("temp"),
        F.col("ts").cast("string").alias("ts"))


def jdbc_upsert_latest_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-value table after upserting each sensor's latest temperature (see
    :func:`tempest.sinks.transports.upsert_jdbc` for the database write)."""
    current = read_table(spark, base_dir, "sensor_temp")
    return latest.upsert_current(current, valid(spark, base_dir, "sensor_id", "ts", "temperature"))


def stream_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final table of the streaming upsert; equal to one upsert of all readings."""
    return jdbc_upsert_latest_temp(spark, base_dir)


def silent_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors in the current-value table that sent nothing, and senders missing from it."""
    current = read_table(spark, base_dir, "sensor_temp")
    return latest.silent_and_unknown(current, clean(spark, base_dir, "sensor_id"))


def resume_from_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final table of the resumable per-sensor count and mean (see :mod:`tempest.streaming.jobs`)."""
    return group_count_avg(spark, base_dir)


# -- alerts --------------------------------------------------------------------


def jump_alerts(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings that differ from the sensor's previous one by at least ``threshold``."""
    return rolling.jump_alerts(clean(spark, base_dir, "sensor_id", "temperature"), threshold,
                               sensor_chunking(spark, base_dir))


def rising_alerts(spark: SparkSession, base_dir: str, interval_s: int = 10) -> DataFrame:
    """Alerts of the rising-temperature timer on the recorded arrival clock."""
    readings = clean(spark, base_dir, "sensor_id", "temperature", "arrival_ts")
    return alerts.rising_alerts(readings, interval_s, _clock_horizon(spark, base_dir),
                                sensor_chunking(spark, base_dir))


def _clock_horizon(spark: SparkSession, base_dir: str) -> int | None:
    """Largest arrival time (epoch microseconds) of valid readings; copies do not change a maximum,
    so this is a narrow scan without the dedup shuffle."""
    raw = raw_readings(spark, base_dir)
    return raw.filter(valid_reading()).agg(F.max(F.unix_micros("arrival_ts"))).first()[0]


def event_time_followups(spark: SparkSession, base_dir: str, delay_s: int = 10,
                         horizon_s: int | None = None) -> DataFrame:
    """One follow-up ``delay_s`` after each (sensor, reading time), fired by the watermark."""
    return alerts.event_time_followups(valid_kept(spark, base_dir, "sensor_id", "ts"), delay_s, horizon_s)


def sensor_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump and rising alerts per sensor and day, to rank troublesome sensors."""
    ch = sensor_chunking(spark, base_dir)
    readings = rolling.with_jumps(alerts.with_runs(clean(spark, base_dir), ch), 10.0)
    rises = alerts.rising_alerts(readings, 10, _clock_horizon(spark, base_dir), ch)
    return summaries.alert_summary(readings.filter(F.col("jump") & plausible_clock()), rises)


# -- windows -------------------------------------------------------------------


def tumble_count(spark: SparkSession, base_dir: str, size_s: int = 15) -> DataFrame:
    """Readings per sensor and processing-time tumbling window."""
    return windows.tumble_count(clean(spark, base_dir, "sensor_id", "arrival_ts"), "arrival_ts", size_s, reading_tasks(spark, base_dir))


def tumble_apply(spark: SparkSession, base_dir: str, size_s: int = 15) -> DataFrame:
    """Per sensor and processing-time window: the window end in milliseconds and its row count."""
    return windows.tumble_apply(clean(spark, base_dir, "sensor_id", "arrival_ts"), "arrival_ts", size_s,
                                tasks=reading_tasks(spark, base_dir))


def tumble_sum(spark: SparkSession, base_dir: str, size_s: int = 15) -> DataFrame:
    """Temperature sum per sensor and processing-time window, with the window's first seq and ts."""
    readings = clean(spark, base_dir, "sensor_id", "ts", "temperature", "arrival_ts")
    return windows.tumble_sum(readings, "arrival_ts", size_s, reading_tasks(spark, base_dir))


def mergeable_avg(spark: SparkSession, base_dir: str, size_s: int = 15, shards: int = 0) -> DataFrame:
    """Count, sum and mean per sensor and processing-time window from mergeable accumulators."""
    readings = clean(spark, base_dir, "sensor_id", "temperature", "arrival_ts")
    return windows.mergeable_avg(readings, "arrival_ts", size_s, shards, reading_tasks(spark, base_dir))


def tumble_count_avg(spark: SparkSession, base_dir: str, size_s: int = 10) -> DataFrame:
    """Count and mean per sensor and event-time tumbling window."""
    return windows.tumble_count_avg(kept(spark, base_dir, "sensor_id", "ts", "temperature"), size_s,
                                    reading_tasks(spark, base_dir))


def tumble_count_avg_sql(spark: SparkSession, base_dir: str, size_s: int = 10,
                         view: str = "kept_readings") -> DataFrame:
    """SQL form of :func:`tumble_count_avg` over a named view of kept readings."""
    kept(spark, base_dir, "sensor_id", "ts", "temperature").createOrReplaceTempView(view)
    return spark.sql(windows.TUMBLE_COUNT_AVG_SQL.format(size=int(size_s), view=view))


def udaf_avg_sql(spark: SparkSession, base_dir: str, view: str = "clean_readings") -> DataFrame:
    """SQL form of :func:`udaf_avg` calling the registered pandas aggregate ``mean_udaf``."""
    register_python_functions(spark)
    clean(spark, base_dir, "sensor_id", "temperature").createOrReplaceTempView(view)
    return spark.sql(f"SELECT sensor_id, mean_udaf(temperature) AS avg_temp FROM {view} GROUP BY sensor_id")


def udf_hash_sql(spark: SparkSession, base_dir: str, factor: int = 23, view: str = "clean_readings") -> DataFrame:
    """SQL form of :func:`udf_hash` calling the registered function ``hash_code``."""
    register_sql_functions(spark)
    clean(spark, base_dir, "sensor_id", "ts").createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, sensor_id AS id, ts, hash_code(sensor_id, {int(factor)}) AS hash FROM {view}")


def udtf_split_sql(spark: SparkSession, base_dir: str, sep: str = "_", view: str = "clean_readings") -> DataFrame:
    """SQL form of :func:`udtf_split`: a lateral view over the registered ``split_tokens``."""
    register_sql_functions(spark)
    clean(spark, base_dir, "sensor_id", "ts").createOrReplaceTempView(view)
    sep_lit = sep.replace("'", "''")
    return spark.sql(f"""
        SELECT seq, sensor_id AS id, ts, CAST(position AS INT) AS position, word,
               CAST(octet_length(encode(word, 'UTF-16BE')) / 2 AS INT) AS length
        FROM (SELECT *, split_tokens(sensor_id, '{sep_lit}') AS tokens FROM {view})
        LATERAL VIEW posexplode(tokens) t AS position, word""")


def sliding_window_avg(spark: SparkSession, base_dir: str, size: str = "1 hour",
                       slide: str = "15 minutes") -> DataFrame:
    """Count and mean per sensor and event-time sliding window."""
    return windows.sliding_window_avg(kept(spark, base_dir, "sensor_id", "ts", "temperature"), size, slide,
                                      reading_tasks(spark, base_dir))


def hourly_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max and mean per sensor and event-time hour."""
    return windows.hourly_stats(kept(spark, base_dir, "sensor_id", "ts", "temperature"), reading_tasks(spark, base_dir))


def session_count(spark: SparkSession, base_dir: str, gap_s: int = 60) -> DataFrame:
    """Readings per burst of activity (event-time sessions split at gaps above ``gap_s``)."""
    return windows.session_count(kept(spark, base_dir, "sensor_id", "ts"), gap_s,
                                 ts_chunking(spark, base_dir), reduce_tasks(raw_readings(spark, base_dir)))


def count_window_avg(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size`` readings."""
    return windows.count_window_avg(clean(spark, base_dir, "sensor_id", "temperature"), size, slide,
                                    sensor_chunking(spark, base_dir))


def over_rows_avg(spark: SparkSession, base_dir: str, preceding: int = 2) -> DataFrame:
    """Count and mean of each reading and up to ``preceding`` earlier ones, in event-time order."""
    return windows.over_rows_avg(kept(spark, base_dir, "sensor_id", "ts", "temperature"), preceding,
                                 ts_chunking(spark, base_dir))


def readings_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest throughput: readings, sensors and replayed deliveries per arrival minute."""
    raw = raw_readings(spark, base_dir)
    return summaries.readings_per_minute(raw, reduce_tasks(raw))


# -- watermarks and lateness -----------------------------------------------------


def _classified(spark, base_dir, size_s=15, delay_s=2, lateness_s=60):
    return lateness.classify(kept(spark, base_dir), size_s, delay_s, lateness_s,
                             seq_chunking(spark, base_dir))


def watermark_bounded(spark: SparkSession, base_dir: str, delay_s: int = 2) -> DataFrame:
    """Each kept reading with the watermark it saw (2 s delay) and whether it lies behind it."""
    return lateness.disorder_audit(kept(spark, base_dir, "sensor_id", "ts"), delay_s,
                                   seq_chunking(spark, base_dir),
                                   "behind")


def watermark_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept reading with the ascending watermark and whether it breaks the order."""
    return lateness.disorder_audit(kept(spark, base_dir, "sensor_id", "ts"), 0, seq_chunking(spark, base_dir),
                                   "out_of_order")


def allowed_lateness(spark: SparkSession, base_dir: str, size_s: int = 15, delay_s: int = 2,
                     lateness_s: int = 60) -> DataFrame:
    """Each kept reading's window end and lateness class (on time, refire, late)."""
    return _classified(spark, base_dir, size_s, delay_s, lateness_s).select(
        "seq", "sensor_id", "window_end", "class")


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose window had expired when they arrived (the late side output)."""
    return (_classified(spark, base_dir).filter(F.col("class") == lateness.LATE)
            .select("seq", "sensor_id", "ts", "temperature", "window_end"))


def event_time_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coldest accepted reading per sensor and event-time window; late readings excluded."""
    return lateness.min_by_window(_classified(spark, base_dir))


def late_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event day: on-time, refire and late counts and the largest arrival delay."""
    return lateness.late_report(_classified(spark, base_dir))


def stream_tumble_watermarked(spark: SparkSession, base_dir: str, size_s: int = 10, delay_s: int = 2) -> DataFrame:
    """What the watermarked append-mode window stream emits over the whole input:
    count and mean per sensor and window over readings that arrived before their
    window closed (watermark below the window end)."""
    c = lateness.classify(kept(spark, base_dir, "sensor_id", "ts", "temperature"), size_s, delay_s, 0,
                          seq_chunking(spark, base_dir))
    return (c.filter(F.col("class") == lateness.ON_TIME)
            .groupBy("sensor_id", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))


def daily_fleet_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day: readings, sensors, temperature range and mean, jump alerts and late readings.

    The scan per sensor comes last, so that a sensor's readings are together when they are summed up by day.
    """
    raw = raw_readings(spark, base_dir)
    usable = raw.filter(valid_reading()).select("seq", "sensor_id", "ts", "temperature", F.coalesce(plausible_clock(), F.lit(False)).alias("kept"))
    readings = dedup_seq(usable, tasks=reduce_tasks(raw))
    classified = lateness.classify(readings, 15, 2, 60, seq_chunking(spark, base_dir), F.when(F.col("kept"), F.col("ts")), usable)
    return summaries.daily_fleet_summary(
        rolling.with_jumps(classified, 10.0, sensor_chunking(spark, base_dir)).filter("kept"))


# -- Reference SQL (DuckDB, views named after the tables) --------------------------


DEDUP_REPLAYED_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id, ts, temperature, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts FROM clean"""

SENSOR_CLOCK_REPORT_SQL = f"""WITH {CLEAN_READINGS_CTE},
p AS (SELECT *, CAST(ts AS HUGEINT) * 1000000 >= epoch_us(arrival_ts) - 2592000000000
              AND CAST(ts AS HUGEINT) * 1000000 <= epoch_us(arrival_ts) + 3600000000 AS ok,
             epoch_us(arrival_ts) // 1000000 - ts AS delay FROM clean)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE NOT ok) AS wrong_clock,
       count(*) FILTER (WHERE epoch_us(arrival_ts) < CAST(ts AS HUGEINT) * 1000000) AS ahead,
       avg(delay) FILTER (WHERE ok) AS mean_delay_s, max(delay) FILTER (WHERE ok) AS max_delay_s
FROM p GROUP BY sensor_id"""

GROUP_COUNT_AVG_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temp FROM clean GROUP BY sensor_id"""

UDAF_AVG_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT sensor_id, sum(temperature) / count(*) AS avg_temp FROM clean GROUP BY sensor_id"""

RESUME_FROM_CHECKPOINT_SQL = GROUP_COUNT_AVG_SQL

_W = "OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

ROLLING_MAX_BY_SQL = f"""WITH {CLEAN_READINGS_CTE},
r AS (SELECT seq, sensor_id, max({{'t': temperature, 'ns': -seq, 'ts': ts}}) {_W} AS b FROM clean)
SELECT seq, sensor_id, -b.ns AS max_seq, b.ts AS max_ts, b.t AS max_temperature FROM r"""

ROLLING_MAX_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id, first_value(ts) {_W} AS ts, max(temperature) {_W} AS temperature FROM clean"""

ROLLING_REDUCE_MAX_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id, ts, max(temperature) {_W} AS temperature FROM clean"""

ROLLING_REDUCE_MIN_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id, ts, min(temperature) {_W} AS temperature FROM clean"""

KEYED_RUNNING_COUNT_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id, count(*) {_W} AS count FROM clean"""

KEYED_RUNNING_SUM_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id, first_value(ts) {_W} AS ts, sum(temperature) {_W} AS temperature_sum FROM clean"""

SHARD_RUNNING_COUNT_SQL = f"""WITH {CLEAN_READINGS_CTE},
s AS (SELECT seq, CAST(((seq % 4) + 4) % 4 AS INTEGER) AS shard FROM clean)
SELECT seq, shard, count(*) OVER (PARTITION BY shard ORDER BY seq) AS count FROM s"""

RETRACT_CHANGELOG_SQL = f"""WITH {CLEAN_READINGS_CTE},
r AS (SELECT seq, sensor_id, temperature, count(*) {_W} AS n, sum(temperature) {_W} AS s FROM clean)
SELECT seq, true AS is_add, sensor_id, n AS cnt, s / n AS avg_temp FROM r
UNION ALL
SELECT seq, false, sensor_id, n - 1, (s - temperature) / (n - 1) FROM r WHERE n > 1"""

KEYED_HISTORY_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT sensor_id, count(*) AS n, list(temperature ORDER BY seq) AS history FROM clean GROUP BY sensor_id"""

KEYED_MAP_SQL = """WITH r AS (
  SELECT DISTINCT ON (seq) * FROM sensor_readings
  WHERE ts IS NOT NULL
    AND CAST(ts AS HUGEINT) * 1000000 >= epoch_us(arrival_ts) - 2592000000000
    AND CAST(ts AS HUGEINT) * 1000000 <= epoch_us(arrival_ts) + 3600000000
), l AS (
  SELECT sensor_id, CAST((to_timestamp(ts) AT TIME ZONE 'UTC') AS DATE) AS day, arg_max(temperature, seq) AS temperature,
         max(seq) AS seq, arg_max(temperature IS NULL, seq) AS deleted
  FROM r GROUP BY ALL
)
SELECT sensor_id, day, temperature, seq FROM l WHERE NOT deleted"""

_TOPK = """WITH {cte},
d AS (SELECT DISTINCT sensor_id, temperature AS temp FROM clean),
r AS (SELECT sensor_id, temp, row_number() OVER (PARTITION BY sensor_id ORDER BY temp DESC) AS rank FROM d)
SELECT sensor_id, CAST(rank AS INTEGER) AS rank, temp FROM r WHERE rank <= {k}"""
TOP2_DISTINCT_SQL = _TOPK.format(cte=CLEAN_READINGS_CTE, k=2)
TABLE_AGGREGATE_TOPK_SQL = TOP2_DISTINCT_SQL

PROJECT_TUPLE_SQL = f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id AS id, temperature FROM clean"
RENAME_FIELDS_SQL = f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id AS id, ts, temperature AS temp FROM clean"
APPEND_STREAM_SQL = (f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id, temperature FROM clean "
                     "WHERE sensor_id = 'sensor_1'")
TABLE_SELECT_WHERE_SQL = (f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id AS id, temperature FROM clean "
                          "WHERE sensor_id = 'sensor_1'")
SQL_SELECT_WHERE_SQL = (f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id AS id, temperature FROM clean "
                        "WHERE sensor_id = 'sensor_6'")
TIME_ATTRIBUTES_SQL = (f"WITH {KEPT_READINGS_CTE} SELECT seq, sensor_id, temperature, (to_timestamp(ts) AT TIME ZONE 'UTC') AS rt, "
                       "arrival_ts AT TIME ZONE 'UTC' AS pt FROM kept")

_HIGH = "(temperature > 30 AND NOT isnan(temperature))"
SPLIT_HIGH_LOW_SQL = (f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id, ts, temperature, "
                      f"CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS tag FROM clean")
CONNECT_WARNINGS_SQL = (f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id, CASE WHEN {_HIGH} THEN temperature END "
                        f"AS temperature, CASE WHEN {_HIGH} THEN 'high temp warning' ELSE 'normal' END AS status "
                        "FROM clean")
UNION_ALL_STREAMS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id, ts, temperature, 'high' AS source FROM clean WHERE {_HIGH}
UNION ALL SELECT seq, sensor_id, ts, temperature, 'low' FROM clean WHERE NOT {_HIGH}
UNION ALL SELECT seq, sensor_id, ts, temperature, 'all' FROM clean"""
SIDE_OUTPUT_LOW_SQL = (f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id, ts, temperature, "
                       f"CASE WHEN {_HIGH} THEN 'main' ELSE 'low-temp' END AS output FROM clean")

# UTF-16 length: code points plus one per code point outside the basic plane.
_UTF16_LEN = "CAST(length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)"
KEYED_PROCESS_SQL = (f"WITH {CLEAN_READINGS_CTE} SELECT seq, sensor_id, "
                     f"{_UTF16_LEN.format(s='sensor_id')} AS id_length FROM clean")

# JVM string hash over UTF-16 units (ids are in the basic plane), times 23.
UDF_HASH_SQL = f"""WITH {CLEAN_READINGS_CTE},
h AS (SELECT seq, sensor_id AS id, ts,
        list_reduce([CAST(0 AS HUGEINT)] || list_transform(string_split(sensor_id, ''), lambda c: CAST(unicode(c) AS HUGEINT)),
                    lambda acc, u: (31 * acc + u) % 4294967296) AS h31
      FROM clean),
p AS (SELECT seq, id, ts, (h31 * 23) % 4294967296 AS p FROM h)
SELECT seq, id, ts, CAST(CASE WHEN p >= 2147483648 THEN p - 4294967296 ELSE p END AS INTEGER) AS hash FROM p"""

UDTF_SPLIT_SQL = f"""WITH {CLEAN_READINGS_CTE},
t AS (SELECT seq, sensor_id AS id, ts, {duckdb_jvm_split('sensor_id', '_')} AS toks FROM clean),
u AS (SELECT seq, id, ts, unnest(range(len(toks))) AS i, unnest(toks) AS word FROM t WHERE len(toks) > 0)
SELECT seq, id, ts, CAST(i AS INTEGER) AS position, word, {_UTF16_LEN.format(s='word')} AS length FROM u"""

GATHER_RESULT_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT sensor_id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max(temperature, seq) AS temperature
FROM clean GROUP BY sensor_id"""

LATEST_TEMP_HASH_SQL = f"""WITH {CLEAN_READINGS_CTE},
l AS (SELECT sensor_id, arg_max(temperature, seq) AS t FROM clean GROUP BY sensor_id)
SELECT sensor_id AS field, {duckdb_double_text('t')} AS value FROM l"""

READING_DOCUMENTS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, sensor_id || ':' || CAST(seq AS VARCHAR) AS doc_id, sensor_id AS id,
       {duckdb_double_text('temperature')} AS temp, CAST(ts AS VARCHAR) AS ts FROM clean"""

JDBC_UPSERT_LATEST_TEMP_SQL = f"""WITH {CLEAN_READINGS_CTE},
l AS (SELECT sensor_id AS id, arg_max(temperature, seq) AS new_temp FROM clean GROUP BY sensor_id)
SELECT coalesce(c.id, l.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.new_temp ELSE c.temp END AS temp
FROM sensor_temp c FULL OUTER JOIN l ON c.id = l.id"""
STREAM_LATEST_UPSERT_SQL = JDBC_UPSERT_LATEST_TEMP_SQL

SILENT_SENSORS_SQL = f"""WITH {CLEAN_READINGS_CTE},
n AS (SELECT sensor_id AS id, count(*) AS n FROM clean GROUP BY sensor_id)
SELECT id, 'silent' AS status, CAST(0 AS BIGINT) AS readings FROM sensor_temp WHERE id NOT IN (SELECT id FROM n)
UNION ALL
SELECT id, 'unknown', n FROM n WHERE id NOT IN (SELECT id FROM sensor_temp)"""

JUMP_ALERTS_SQL = f"""WITH {CLEAN_READINGS_CTE},
l AS (SELECT seq, sensor_id, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temp,
             temperature AS temp FROM clean)
SELECT seq, sensor_id, prev_temp, temp FROM l WHERE prev_temp IS NOT NULL AND abs(temp - prev_temp) >= 10"""

# The rising-temperature timer as a step-by-step walk over each sensor's readings.
RISING_ALERTS_CTE = CLEAN_READINGS_CTE + """,
r AS (SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn,
             temperature AS v, epoch_us(arrival_ts) AS t FROM clean),
walk AS (
  SELECT sensor_id, CAST(0 AS BIGINT) AS rn, 4.9e-324::DOUBLE AS last, CAST(NULL AS BIGINT) AS deadline,
         CAST(NULL AS BIGINT) AS fired
  FROM (SELECT DISTINCT sensor_id FROM r)
  UNION ALL
  SELECT r.sensor_id, r.rn, r.v,
         CASE WHEN r.v < w.last THEN NULL
              WHEN r.v > w.last AND (w.deadline IS NULL OR w.deadline <= r.t) THEN r.t + 10000000
              WHEN w.deadline <= r.t THEN NULL
              ELSE w.deadline END,
         CASE WHEN w.deadline <= r.t THEN w.deadline END
  FROM walk w JOIN r ON r.sensor_id = w.sensor_id AND r.rn = w.rn + 1
),
horizon AS (SELECT max(epoch_us(arrival_ts)) AS h FROM clean),
ends AS (SELECT w.sensor_id, w.deadline AS d
         FROM walk w JOIN (SELECT sensor_id, max(rn) AS rn FROM walk GROUP BY sensor_id) m USING (sensor_id, rn)),
rising AS (
  SELECT sensor_id, fired AS alert_us FROM walk WHERE fired IS NOT NULL
  UNION ALL
  SELECT sensor_id, d FROM ends, horizon WHERE d IS NOT NULL AND d <= h
)"""
RISING_ALERTS_SQL = ("WITH RECURSIVE " + RISING_ALERTS_CTE +
                     "\nSELECT sensor_id, make_timestamp(alert_us) AS alert_ts, 10 AS interval_s FROM rising")

EVENT_TIME_FOLLOWUPS_SQL = f"WITH {KEPT_READINGS_CTE} SELECT DISTINCT sensor_id, ts + 10 AS fire_ts FROM kept"

_PT = "epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 15000000)"
TUMBLE_COUNT_SQL = f"""WITH {CLEAN_READINGS_CTE},
w AS (SELECT sensor_id, {_PT} AS s FROM clean)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 15000000) AS window_end,
       count(*) AS cnt FROM w GROUP BY sensor_id, s"""
TUMBLE_APPLY_SQL = f"""WITH {CLEAN_READINGS_CTE},
w AS (SELECT sensor_id, {_PT} AS s FROM clean)
SELECT sensor_id, CAST((s + 15000000) // 1000 AS BIGINT) AS window_end_ms, count(*) AS cnt FROM w GROUP BY ALL"""
TUMBLE_SUM_SQL = f"""WITH {CLEAN_READINGS_CTE},
w AS (SELECT *, {_PT} AS s FROM clean)
SELECT sensor_id, make_timestamp(s + 15000000) AS window_end, min(seq) AS seq, arg_min(ts, seq) AS ts,
       sum(temperature) AS temperature FROM w GROUP BY sensor_id, s"""
MERGEABLE_AVG_SQL = f"""WITH {CLEAN_READINGS_CTE},
w AS (SELECT *, {_PT} AS s FROM clean)
SELECT sensor_id, make_timestamp(s + 15000000) AS window_end, count(*) AS cnt, sum(temperature) AS temp_sum,
       sum(temperature) / count(*) AS avg_temp FROM w GROUP BY sensor_id, s"""

TUMBLE_COUNT_AVG_SQL = f"""WITH {KEPT_READINGS_CTE}
SELECT sensor_id, (to_timestamp(ts - (((ts % 10) + 10) % 10) + 10) AT TIME ZONE 'UTC') AS window_end, count(*) AS cnt,
       avg(temperature) AS avg_temp FROM kept GROUP BY ALL"""

SLIDING_WINDOW_AVG_SQL = f"""WITH {KEPT_READINGS_CTE},
b AS (SELECT *, ts - (((ts % 900) + 900) % 900) AS last_start FROM kept),
w AS (SELECT sensor_id, temperature, last_start - 900 * unnest(range(4)) AS ws FROM b)
SELECT sensor_id, (to_timestamp(ws) AT TIME ZONE 'UTC') AS window_start, (to_timestamp(ws + 3600) AT TIME ZONE 'UTC') AS window_end, count(*) AS cnt,
       avg(temperature) AS avg_temp FROM w GROUP BY sensor_id, ws"""

HOURLY_SENSOR_STATS_SQL = f"""WITH {KEPT_READINGS_CTE}
SELECT sensor_id, (to_timestamp(ts - (((ts % 3600) + 3600) % 3600)) AT TIME ZONE 'UTC') AS hour_start, count(*) AS cnt,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM kept GROUP BY ALL"""

SESSION_COUNT_SQL = f"""WITH {KEPT_READINGS_CTE},
g AS (SELECT sensor_id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) <= 60
                                 THEN 0 ELSE 1 END AS st, seq FROM kept),
s AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS sid FROM g)
SELECT sensor_id, (to_timestamp(min(ts)) AT TIME ZONE 'UTC') AS session_start, (to_timestamp(max(ts) + 60) AT TIME ZONE 'UTC') AS session_end,
       count(*) AS cnt FROM s GROUP BY sensor_id, sid"""

COUNT_WINDOW_AVG_SQL = f"""WITH {CLEAN_READINGS_CTE},
w AS (SELECT sensor_id, seq, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS num,
             count(*) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n,
             avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
               AS avg_temp FROM clean)
SELECT sensor_id, seq, CAST(n AS INTEGER) AS n, avg_temp FROM w WHERE num % 2 = 0"""

OVER_ROWS_AVG_SQL = f"""WITH {KEPT_READINGS_CTE}
SELECT seq, sensor_id, (to_timestamp(ts) AT TIME ZONE 'UTC') AS rt,
       count(*) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cnt,
       avg(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS avg_temp
FROM kept"""

READINGS_PER_MINUTE_SQL = """WITH s AS (
  SELECT epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 60000000) AS m, seq, count(*) AS copies,
         any_value(sensor_id) AS sensor_id
  FROM sensor_readings GROUP BY ALL
)
SELECT make_timestamp(m) AS minute_start, count(*) AS rows, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (WHERE copies > 1) AS replays FROM s GROUP BY m"""

WATERMARK_BOUNDED_SQL = f"""WITH {KEPT_READINGS_CTE},
w AS (SELECT seq, sensor_id, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS watermark FROM kept)
SELECT seq, sensor_id, ts, watermark, coalesce(ts < watermark, false) AS behind FROM w"""

WATERMARK_ASCENDING_SQL = f"""WITH {KEPT_READINGS_CTE},
w AS (SELECT seq, sensor_id, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM kept)
SELECT seq, sensor_id, ts, watermark, coalesce(ts < watermark, false) AS out_of_order FROM w"""

ALLOWED_LATENESS_SQL = f"WITH {CLASSIFIED_CTE} SELECT seq, sensor_id, window_end, class FROM classified"

LATE_ROWS_SQL = (f"WITH {CLASSIFIED_CTE} SELECT seq, sensor_id, ts, temperature, window_end FROM classified "
                 "WHERE class = 'late'")

EVENT_TIME_MIN_BY_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT sensor_id, window_end, arg_min(seq, (temperature, seq)) AS seq, arg_min(ts, (temperature, seq)) AS ts,
       min(temperature) AS temperature
FROM classified WHERE class <> 'late' GROUP BY sensor_id, window_end"""

LATE_DATA_REPORT_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT sensor_id, CAST((to_timestamp(ts) AT TIME ZONE 'UTC') AS DATE) AS day,
       count(*) FILTER (WHERE class = 'on_time') AS on_time, count(*) FILTER (WHERE class = 'refire') AS refire,
       count(*) FILTER (WHERE class = 'late') AS late,
       max(epoch_us(arrival_ts) // 1000000 - ts) AS max_delay_s
FROM classified GROUP BY ALL"""

STREAM_TUMBLE_WATERMARKED_SQL = f"""WITH {KEPT_READINGS_CTE},
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
             ts - (((ts % 10) + 10) % 10) + 10 AS end_s FROM kept)
SELECT sensor_id, (to_timestamp(end_s) AT TIME ZONE 'UTC') AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM m WHERE wm IS NULL OR wm < end_s GROUP BY ALL"""

DAILY_FLEET_SUMMARY_SQL = f"""WITH {CLASSIFIED_CTE},
j AS (SELECT seq, abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)) >= 10 AS jump
      FROM clean),
d AS (SELECT CAST((to_timestamp(c.ts) AT TIME ZONE 'UTC') AS DATE) AS day, c.*, coalesce(j.jump, false) AS jump
      FROM classified c JOIN j USING (seq))
SELECT day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS avg_temp, count(*) FILTER (WHERE jump) AS jumps,
       count(*) FILTER (WHERE class = 'late') AS late
FROM d GROUP BY day"""

SENSOR_ALERT_SUMMARY_SQL = "WITH RECURSIVE " + RISING_ALERTS_CTE + """,
kept AS (
  SELECT * FROM clean
  WHERE CAST(ts AS HUGEINT) * 1000000 >= epoch_us(arrival_ts) - 2592000000000
    AND CAST(ts AS HUGEINT) * 1000000 <= epoch_us(arrival_ts) + 3600000000
),
j AS (SELECT seq, sensor_id, ts,
             abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)) >= 10 AS jump
      FROM clean),
jd AS (SELECT j.sensor_id, CAST((to_timestamp(j.ts) AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS jumps
       FROM j JOIN kept USING (seq) WHERE jump GROUP BY ALL),
rd AS (SELECT sensor_id, CAST(make_timestamp(alert_us) AS DATE) AS day, count(*) AS rises FROM rising GROUP BY ALL)
SELECT coalesce(jd.sensor_id, rd.sensor_id) AS sensor_id, coalesce(jd.day, rd.day) AS day,
       coalesce(jumps, 0) AS jumps, coalesce(rises, 0) AS rises
FROM jd FULL OUTER JOIN rd ON jd.sensor_id = rd.sensor_id AND jd.day = rd.day"""
