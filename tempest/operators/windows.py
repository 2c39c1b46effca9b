"""Time, session, count and row windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch; empty
windows emit nothing. Grouped window aggregates use Spark's partial (map-side)
aggregation, so a hot sensor contributes one partial row per input partition
and window to the shuffle, never all of its rows. In a large table most windows
hold few readings, so this saves little. ``tasks`` then deals the readings by sensor
and window to as many tasks (see :func:`tempest.sources.tables.reduce_tasks`), each
of which holds its own windows only.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.scan import CHUNK, Chunking, trailing
from tempest.sources.tables import deal

KEY = "sensor_id"


def _seconds(size: int | str) -> str:
    return f"{int(size)} seconds" if isinstance(size, int) else size


def _by_window(readings: DataFrame, window: Column, name: str, tasks: int | None) -> GroupedData:
    """Readings grouped by sensor and ``window``, which gets ``name``."""
    if tasks:
        return deal(readings.withColumn(name, window), tasks, KEY, name).groupBy(KEY, name)
    return readings.groupBy(KEY, window.alias(name))


def tumble_count(readings: DataFrame, time_col: str = "arrival_ts", size: int | str = 15, tasks: int | None = None) -> DataFrame:
    """Rows per sensor and tumbling window of ``time_col``."""
    return (_by_window(readings, F.window(time_col, _seconds(size)), "w", tasks)
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(KEY, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def tumble_apply(readings: DataFrame, time_col: str = "arrival_ts", size: int | str = 15,
                 fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                 schema: str | T.StructType | None = None, tasks: int | None = None) -> DataFrame:
    """A whole-window function per sensor and tumbling window.

    Without ``fn`` the built-in function returns ``(sensor_id, window_end_ms,
    cnt)`` natively. With ``fn``, each window's rows reach ``fn`` together as a
    pandas frame (with ``window_end_ms`` added) and ``schema`` describes its
    output; a window is bounded by its duration, so one group stays small.
    """
    w = F.window(time_col, _seconds(size))
    if fn is None:
        return (_by_window(readings, w, "w", tasks).agg(F.count(F.lit(1)).alias("cnt"))
                .select(KEY, F.unix_millis(F.col("w.end")).alias("window_end_ms"), "cnt"))
    d = readings.withColumn("window_end_ms", F.unix_millis(w.end))
    return d.groupBy(KEY, "window_end_ms").applyInPandas(fn, schema)


def tumble_sum(readings: DataFrame, time_col: str = "arrival_ts", size: int | str = 15, tasks: int | None = None) -> DataFrame:
    """Temperature sum per window; seq and ts come from the window's first reading."""
    return (_by_window(readings, F.window(time_col, _seconds(size)), "w", tasks)
            .agg(F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts"), F.sum("temperature").alias("temperature"))
            .select(KEY, F.col("w.end").alias("window_end"), "seq", "ts", "temperature"))


def mergeable_avg(readings: DataFrame, time_col: str = "arrival_ts", size: int | str = 15,
                  shards: int = 0, tasks: int | None = None) -> DataFrame:
    """Count and mean per sensor and window from (count, sum) accumulators that merge.

    With ``shards`` > 0 the rows are first reduced per ``(sensor, window,
    shard)`` - the shard taken from a hash of ``seq`` - and those partial
    accumulators are merged per window. This is the salting form for a hot
    key; Spark's own partial aggregation does the same per input partition.
    """
    w = F.window(time_col, _seconds(size)).end
    if shards and shards > 1:
        partial = (readings.groupBy(KEY, w.alias("window_end"), F.pmod(F.xxhash64("seq"), F.lit(shards)).alias("shard"))
                   .agg(F.count(F.lit(1)).alias("c"), F.sum("temperature").alias("s")))
        merged = partial.groupBy(KEY, "window_end").agg(F.sum("c").alias("cnt"), F.sum("s").alias("temp_sum"))
    else:
        merged = _by_window(readings, w, "window_end", tasks).agg(F.count(F.lit(1)).alias("cnt"),
                                                                  F.sum("temperature").alias("temp_sum"))
    return merged.select(KEY, "window_end", F.col("cnt").cast("bigint"), "temp_sum",
                         (F.col("temp_sum") / F.col("cnt")).alias("avg_temp"))


def tumble_count_avg(kept: DataFrame, size: int | str = 10, tasks: int | None = None) -> DataFrame:
    """Count and mean per sensor and event-time tumbling window."""
    return (_by_window(kept, F.window(F.timestamp_seconds("ts"), _seconds(size)).end, "window_end", tasks)
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))


TUMBLE_COUNT_AVG_SQL = """
SELECT sensor_id, window(timestamp_seconds(ts), '{size} seconds').end AS window_end,
       count(*) AS cnt, avg(temperature) AS avg_temp
FROM {view}
GROUP BY sensor_id, window(timestamp_seconds(ts), '{size} seconds')
"""


def sliding_window_avg(kept: DataFrame, size: int | str = "1 hour", slide: int | str = "15 minutes",
                       tasks: int | None = None) -> DataFrame:
    """Count and mean per sensor over sliding event-time windows.

    Each reading counts in several windows, so these take as many times ``tasks``.
    """
    w = F.window(F.timestamp_seconds("ts"), _seconds(size), _seconds(slide))
    if tasks:
        length, step = (F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {_seconds(i)}")) for i in (size, slide))
        tasks *= kept.sparkSession.range(1).select(F.ceil(length / step)).first()[0]
    return (_by_window(kept, w, "w", tasks)
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select(KEY, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "cnt", "avg_temp"))


def hourly_stats(kept: DataFrame, tasks: int | None = None) -> DataFrame:
    """Count, min, max and mean per sensor and event-time hour."""
    w = F.window(F.timestamp_seconds("ts"), "1 hour").start
    return _by_window(kept, w, "hour_start", tasks).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp"))


def session_count(kept: DataFrame, gap_s: int = 60, chunking: Chunking | None = None, tasks: int | None = None) -> DataFrame:
    """Sessions of each sensor's readings in event-time order, split where the gap exceeds ``gap_s``.

    Readings exactly one gap apart stay in one session. A session runs from its
    first ts to its last ts plus the gap. A sensor cut into chunks gets the sessions
    of each chunk first. Of those only a chunk's first and last can continue in
    another chunk, so these alone meet per sensor and are joined where no gap parts them.
    ``tasks`` sets the number of tasks that readings and sessions are dealt to.
    """
    d = kept.select(KEY, "ts", F.col("ts").alias("last_ts"), F.lit(1).alias("cnt"))
    if chunking is None or chunking.single:
        merged = _merge_sessions(deal(d, tasks, KEY), [KEY], gap_s)
    else:
        parts = _merge_sessions(deal(chunking.add_to(d), tasks, KEY, CHUNK), [KEY, CHUNK], gap_s)
        in_chunk = Window.partitionBy(KEY, CHUNK)
        edge = (F.col("ts") == F.min("ts").over(in_chunk)) | (F.col("ts") == F.max("ts").over(in_chunk))
        parts = parts.withColumn("__inner", F.when(~edge, F.col(CHUNK)))
        merged = _merge_sessions(deal(parts, tasks, KEY, "__inner"), [KEY, "__inner"], gap_s)
    return merged.select(KEY, F.timestamp_seconds("ts").alias("session_start"),
                         F.timestamp_seconds(F.col("last_ts") + gap_s).alias("session_end"), "cnt")


def _merge_sessions(parts: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """Join pieces ``(ts, last_ts, cnt)`` of the same ``keys`` that lie at most ``gap_s`` apart and don't overlap."""
    w = Window.partitionBy(*keys).orderBy("ts", "last_ts")
    d = parts.withColumn("__start", F.coalesce((F.col("ts") - F.lag("last_ts").over(w) > gap_s).cast("int"), F.lit(1)))
    return (d.withColumn("__session", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "__session")
            .agg(F.min("ts").alias("ts"), F.max("last_ts").alias("last_ts"), F.sum("cnt").alias("cnt")))


def count_window_avg(readings: DataFrame, size: int = 10, slide: int = 2,
                     chunking: Chunking | None = None) -> DataFrame:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size`` readings.

    Partial windows fire: the first windows hold fewer than ``size`` rows.
    """
    d = readings.select(KEY, "seq", "temperature")
    d = trailing(d, [KEY], ["seq"], "temperature", size - 1, chunking)
    return (d.filter(F.col("trail_num") % slide == 0)
            .select(KEY, "seq", F.col("trail_cnt").cast("int").alias("n"),
                    (F.col("trail_sum") / F.col("trail_cnt")).alias("avg_temp")))


def over_rows_avg(kept: DataFrame, preceding: int = 2, chunking: Chunking | None = None) -> DataFrame:
    """Count and mean of each reading and up to ``preceding`` earlier ones, in event-time order."""
    d = kept.select("seq", KEY, "ts", "temperature")
    d = trailing(d, [KEY], ["ts", "seq"], "temperature", preceding, chunking)
    return d.select("seq", KEY, F.timestamp_seconds("ts").alias("rt"),
                    F.col("trail_cnt").cast("bigint").alias("cnt"),
                    (F.col("trail_sum") / F.col("trail_cnt")).alias("avg_temp"))
