"""Results of the live jobs for a whole table: each query streams the table through its job and reads what the job wrote.

The jobs themselves follow a folder that files keep landing in; see :mod:`tempest.streaming.live`.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.functions.text import double_text
from tempest.plans.common import CLASSIFIED_CTE, CLEAN_READINGS_CTE, KEPT_READINGS_CTE, duckdb_double_text, duckdb_parsed_lines
from tempest.session import run_folder
from tempest.sources.tables import read_table, table_path
from tempest.streaming import live, serving, sessions
from tempest.streaming.carried import read_output


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _stream_table(spark: SparkSession, base_dir: str, job, table: str = "sensor_readings", **parameters) -> tuple[str, str]:
    """Streams a whole table through ``job``; returns its output folder and its checkpoint."""
    folder = run_folder(spark, job.__name__)
    output, checkpoint = os.path.join(folder, "output"), os.path.join(folder, "checkpoint")
    # A stream reads folders or patterns; as a pattern, a table may be a single file as well.
    path = table_path(base_dir, table)
    _finish(job(spark, f"{path[:-1]}[{path[-1]}]", output, checkpoint, files_per_batch=None, **parameters))
    return output, checkpoint


def live_serving_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the key-value hash, the search index and the current-value table hold after the reading stream.

    Every stored value carries the seq of its reading, so late or repeated batches never undo a newer one.
    """
    output, checkpoint = _stream_table(spark, base_dir, serving.serving_stores_job, current=read_table(spark, base_dir, "sensor_temp"))
    values = serving.served_values(spark, checkpoint).select(F.col("id").alias("entry"), "id", "seq", double_text("temp").alias("temp"),
                                                             F.lit(None).cast("string").alias("ts"))
    documents = serving.served_documents(spark, output).withColumn("entry", F.col("seq").cast("string"))
    stores = {"hash": values.where("seq is not null"), "table": values, "index": documents}
    columns = ("entry", "id", "seq", "temp", "ts")
    first, *rest = [rows.select(F.lit(name).alias("store"), *columns) for name, rows in stores.items()]
    for rows in rest:
        first = first.unionByName(rows)
    return first


def top2_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of each sensor's two highest distinct temperatures, as retractions and additions."""
    output, _ = _stream_table(spark, base_dir, live.top_two_job)
    return read_output(spark, output, "changes")


def live_moving_average(spark: SparkSession, base_dir: str, rows_before: int = 2, delay_s: int = 2) -> DataFrame:
    """Count and mean of each reading and up to two before it in event-time order, late readings left out."""
    output, checkpoint = _stream_table(spark, base_dir, live.moving_average_job, rows_before=rows_before, delay_s=delay_s)
    return read_output(spark, output, "averages").unionByName(live.waiting_averages(spark, checkpoint, rows_before))


def live_activity_sessions(spark: SparkSession, base_dir: str, gap_s: int = 60, delay_s: int = 2) -> DataFrame:
    """Bursts of activity per sensor: readings at most a minute apart, with their count and mean temperature."""
    output, checkpoint = _stream_table(spark, base_dir, sessions.activity_sessions_job, gap_s=gap_s, delay_s=delay_s)
    return read_output(spark, output, "sessions").unionByName(sessions.open_sessions(spark, checkpoint))


def line_stream_running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every good reading line, its sensor's count, highest, lowest and summed temperature so far."""
    output, _ = _stream_table(spark, base_dir, live.line_stats_job, "sensor_lines")
    return read_output(spark, output, "stats")


def live_day_histories(spark: SparkSession, base_dir: str, length: int = 1000) -> DataFrame:
    """Each sensor's temperatures per event day in segments; a reading without a temperature deletes its day."""
    output, checkpoint = _stream_table(spark, base_dir, live.day_histories_job, length=length)
    return live.day_histories(spark, output, checkpoint)


RESTARTS = (datetime(2025, 3, 11, tzinfo=timezone.utc), datetime(2025, 3, 21, tzinfo=timezone.utc))


def rescale_shard_counts(spark: SparkSession, base_dir: str, shards: tuple[int, ...] = (4, 7, 3),
                         restarts: tuple[datetime, ...] = RESTARTS) -> DataFrame:
    """Readings per shard at the end of each run of a counter that is restarted with other numbers of shards."""
    counts, restored = None, None
    for run, count in enumerate(shards):
        arrived = F.lit(True)
        if run:
            arrived = F.col("arrival_ts") >= F.lit(restarts[run - 1])
        if run < len(restarts):
            arrived = arrived & (F.col("arrival_ts") < F.lit(restarts[run]))
        _, restored = _stream_table(spark, base_dir, live.shard_counts_job, shards=count, restored=restored, arrived=arrived)
        own = live.shard_counts(spark, restored).select(F.lit(run).alias("run"), "shard", "count")
        counts = own if counts is None else counts.unionByName(own)
    return counts


def sensor_online_status(spark: SparkSession, base_dir: str, timeout_s: int = 86400) -> DataFrame:
    """When each sensor came online and when it had been silent for a day."""
    output, _ = _stream_table(spark, base_dir, live.online_status_job, timeout_s=timeout_s)
    return read_output(spark, output, "changes")


def late_side_output_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that came after their event-time window had expired, as the stream sets them aside."""
    output, _ = _stream_table(spark, base_dir, live.late_readings_job)
    return read_output(spark, output, "late")


LIVE_SERVING_STORES_SQL = f"""WITH {CLEAN_READINGS_CTE},
latest AS (SELECT DISTINCT ON (sensor_id) sensor_id AS id, seq, temperature AS temp FROM clean ORDER BY sensor_id, seq DESC)
SELECT 'hash' AS store, id AS entry, id, seq, {duckdb_double_text('temp')} AS temp, CAST(NULL AS VARCHAR) AS ts FROM latest
UNION ALL
SELECT 'table', id, id, l.seq, CASE WHEN l.id IS NULL THEN {duckdb_double_text('t.temp')} ELSE {duckdb_double_text('l.temp')} END, NULL
FROM latest l FULL JOIN sensor_temp t USING (id)
UNION ALL
SELECT 'index', CAST(seq AS VARCHAR), sensor_id, seq, {duckdb_double_text('temperature')}, CAST(ts AS VARCHAR) FROM clean"""

TOP2_CHANGELOG_SQL = f"""WITH {CLEAN_READINGS_CTE},
tops AS (SELECT seq, sensor_id, list_reverse_sort(list_distinct(list(temperature + 0.0) OVER (PARTITION BY sensor_id ORDER BY seq)))[1:2] AS top FROM clean),
pairs AS (SELECT *, lag(top) OVER (PARTITION BY sensor_id ORDER BY seq) AS before FROM tops),
ranks AS (SELECT seq, sensor_id, rank, before[rank] AS old, top[rank] AS new FROM pairs, (VALUES (1), (2)) r(rank)),
changed AS (SELECT * FROM ranks WHERE old IS DISTINCT FROM new)
SELECT seq, false AS is_add, sensor_id, rank, old AS temp FROM changed WHERE old IS NOT NULL
UNION ALL SELECT seq, true, sensor_id, rank, new FROM changed WHERE new IS NOT NULL"""

LIVE_MOVING_AVERAGE_SQL = f"""WITH {KEPT_READINGS_CTE},
marks AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM kept)
SELECT seq, sensor_id, to_timestamp(ts) AT TIME ZONE 'UTC' AS rt, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM marks WHERE wm IS NULL OR ts >= wm
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

LINE_STREAM_RUNNING_STATS_SQL = f"""WITH {duckdb_parsed_lines('sensor_lines')}
SELECT line_offset, id, timestamp, temperature, count(*) OVER w AS cnt, max(temperature) OVER w AS max_temp,
       min(temperature) OVER w AS min_temp, sum(temperature) OVER w AS temp_sum
FROM good WHERE isfinite(temperature) WINDOW w AS (PARTITION BY id ORDER BY line_offset)"""

LIVE_DAY_HISTORIES_SQL = """WITH once AS (
  SELECT DISTINCT ON (seq) seq, sensor_id, temperature, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM sensor_readings
  WHERE ts IS NOT NULL AND CAST(ts AS HUGEINT) * 1000000 >= epoch_us(arrival_ts) - 2592000000000
    AND CAST(ts AS HUGEINT) * 1000000 <= epoch_us(arrival_ts) + 3600000000
), marked AS (
  SELECT *, max(CASE WHEN temperature IS NULL THEN seq END) OVER (PARTITION BY sensor_id, day) AS deleted_at FROM once
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY seq) - 1 AS place FROM marked WHERE deleted_at IS NULL OR seq > deleted_at
)
SELECT sensor_id, day, CAST(place // 1000 AS INTEGER) AS segment, min(seq) AS first_seq, count(*) AS n, list(temperature ORDER BY seq) AS history
FROM placed GROUP BY ALL"""

RESCALE_SHARD_COUNTS_SQL = f"""WITH {CLEAN_READINGS_CTE},
runs AS (SELECT seq, CASE WHEN epoch_us(arrival_ts) < epoch_us(TIMESTAMP '2025-03-11') THEN 0
                          WHEN epoch_us(arrival_ts) < epoch_us(TIMESTAMP '2025-03-21') THEN 1 ELSE 2 END AS run FROM clean),
held AS (
  SELECT 0 AS run, seq % 4 AS shard FROM runs WHERE run = 0
  UNION ALL SELECT 1, CASE run WHEN 0 THEN seq % 4 % 7 ELSE seq % 7 END FROM runs WHERE run <= 1
  UNION ALL SELECT 2, CASE run WHEN 0 THEN seq % 4 % 7 % 3 WHEN 1 THEN seq % 7 % 3 ELSE seq % 3 END FROM runs
), every AS (SELECT 0 AS run, unnest(range(4)) AS shard UNION ALL SELECT 1, unnest(range(7)) UNION ALL SELECT 2, unnest(range(3)))
SELECT CAST(e.run AS INTEGER) AS run, CAST(e.shard AS INTEGER) AS shard, count(h.run) AS count
FROM every e LEFT JOIN held h ON h.run = e.run AND h.shard = e.shard GROUP BY ALL"""

SENSOR_ONLINE_STATUS_SQL = """WITH once AS (SELECT DISTINCT ON (seq) seq, sensor_id, arrival_ts AS seen_at FROM sensor_readings),
steps AS (SELECT *, lag(seen_at) OVER (PARTITION BY sensor_id ORDER BY seq) AS before FROM once),
periods AS (SELECT *, sum(CASE WHEN before IS NULL OR seen_at >= before + INTERVAL 24 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY seq) AS period FROM steps),
spans AS (SELECT sensor_id, min(seen_at) AS online_at, max(seen_at) + INTERVAL 24 HOUR AS offline_at, count(*) AS readings FROM periods GROUP BY sensor_id, period)
SELECT sensor_id, online_at AS changed_at, 'online' AS status, CAST(NULL AS BIGINT) AS readings FROM spans
UNION ALL SELECT sensor_id, offline_at, 'offline', readings FROM spans WHERE offline_at <= (SELECT max(seen_at) FROM once)"""

LATE_SIDE_OUTPUT_STREAM_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT seq, sensor_id, ts, temperature, window_end FROM classified WHERE class = 'late'"""
