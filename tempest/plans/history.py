"""The readings as a history: gaps filled, feeds merged and corrected, the next day forecast, unusual values found."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tempest.operators.clean import dedup_seq, plausible_clock, utc_day, valid_reading
from tempest.plans.common import KEPT_READINGS_CTE, duckdb_parsed_lines, raw_readings, reading_tasks
from tempest.plans.common import kept as kept_readings
from tempest.sources.lines import bad_lines, good_lines, parse_reading_lines
from tempest.sources.tables import deal, read_table, reduce_tasks
from tempest.streaming.carried import CarriedTable

HOUR = 3600
KEY = "sensor_id"
_INFINITE = float("inf")


def _hour(ts: str = "ts") -> Column:
    """Start of the hour that holds ``ts``, in epoch seconds."""
    return F.col(ts) - F.pmod(F.col(ts), F.lit(HOUR))


def _finite_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    finite = valid_reading() & plausible_clock() & (F.abs("temperature") < _INFINITE)
    raw = raw_readings(spark, base_dir)
    return dedup_seq(raw.where(finite).select("seq", KEY, "ts", "temperature"), tasks=reduce_tasks(raw))


def hourly_series_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """An unbroken hourly temperature series per sensor; an hour without readings repeats the last known value.

    ``age_s`` tells how old the value was at the end of the hour. Gaps are filled from the hours that have readings, each of which
    also stands for the empty ones up to the next, so no reading meets another hour's.
    """
    kept = kept_readings(spark, base_dir, KEY, "ts", "temperature")
    last = F.max_by(F.struct("ts", "temperature"), F.struct("ts", "seq"))
    kept = kept.withColumn("hour", _hour())
    tasks = reading_tasks(spark, base_dir)
    if tasks:
        kept = deal(kept, tasks, KEY, "hour")
    hours = kept.groupBy(KEY, "hour").agg(F.count(F.lit(1)).alias("n"), last.alias("last"))
    if tasks:
        hours = deal(hours, tasks, KEY)
    following = F.lead("hour").over(Window.partitionBy(KEY).orderBy("hour"))
    until = F.coalesce(following - HOUR, F.col("hour"))
    filled = hours.withColumn("until", until).withColumn("at", F.explode(F.sequence("hour", "until", F.lit(HOUR).cast("long"))))
    return filled.select(KEY, F.timestamp_seconds("at").alias("hour_start"), F.when(F.col("at") == F.col("hour"), F.col("n")).otherwise(0).alias("readings"),
                         F.col("last.temperature").alias("temperature"), (F.col("at") + HOUR - F.col("last.ts")).alias("age_s"))


def unusual_readings(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings at least ``threshold`` degrees from their sensor's median at that hour of the day."""
    kept = _finite_readings(spark, base_dir).withColumn("hour", F.pmod(F.floor(F.col("ts") / HOUR), F.lit(24)).cast("int"))
    # The median is kept as counts of distinct values, so a busy sensor's buffer stays small.
    usual = kept.groupBy(KEY, "hour").agg(F.expr("percentile_disc(0.5) within group (order by temperature)").alias("usual"))
    return (kept.join(usual, [KEY, "hour"]).where(F.abs(F.col("temperature") - F.col("usual")) >= threshold)
            .select("seq", KEY, "ts", "temperature", "usual"))


def next_day_forecast(spark: SparkSession, base_dir: str, day: date | None = None) -> DataFrame:
    """Each sensor's temperature for every hour of ``day``, forecast from earlier days, beside the measured mean.

    The forecast is the sensor's median at that hour of the day. For an hour that it never reported at, the nearest hours
    on the clock stand in. ``day`` is the last one with readings by default.
    """
    kept = _finite_readings(spark, base_dir).select(KEY, "ts", "temperature", utc_day("ts").alias("day"), F.pmod(F.floor(F.col("ts") / HOUR), F.lit(24)).alias("hour"))
    day = day or kept.agg(F.max("day")).first()[0]
    start = F.lit((day - date(1970, 1, 1)).days * 86400 if day else 0).cast("long")
    usual = kept.where(F.col("ts") < start).groupBy(KEY, "hour").agg(F.median("temperature").alias("usual"))
    cycle = usual.groupBy(KEY).agg(F.collect_list(F.struct("hour", "usual")).alias("cycle"))
    hours = cycle.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))

    def away(known: Column) -> Column:
        apart = F.abs(known["hour"] - F.col("hour"))
        return F.least(apart, 24 - apart)

    least = F.array_min(F.transform("cycle", away))
    hours = hours.withColumn("nearest", F.transform(F.filter("cycle", lambda known: away(known) == least), lambda known: known["usual"]))
    forecast = F.aggregate("nearest", F.lit(0.0), lambda total, x: total + x) / F.size("nearest")
    actual = kept.where((F.col("ts") >= start) & (F.col("ts") < start + 86400)).groupBy(KEY, "hour").agg(F.avg("temperature").alias("actual"))
    return (hours.select(KEY, "hour", forecast.alias("forecast")).join(actual, [KEY, "hour"], "left")
            .select(KEY, F.timestamp_seconds(start + F.col("hour") * HOUR).alias("hour_start"), "forecast", "actual"))


def forecast_error(spark: SparkSession, base_dir: str, day: date | None = None) -> DataFrame:
    """Mean absolute error of the forecast (``forecast_error``) and of each sensor's plain mean (``mean_error``)."""
    rows = next_day_forecast(spark, base_dir, day).where("actual is not null")
    first = rows.agg(F.min(F.unix_seconds("hour_start"))).first()[0] or 0
    means = _finite_readings(spark, base_dir).where(F.col("ts") < first - first % 86400).groupBy(KEY).agg(F.avg("temperature").alias("mean"))
    return rows.join(means, KEY).agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("forecast_error"),
                                     F.avg(F.abs(F.col("actual") - F.col("mean"))).alias("mean_error"))


# -- merged feeds ---------------------------------------------------------------------

FEEDS = {"sensor": "in_live", "sensor-backfill": "in_backfill"}
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _parsed_feeds(spark: SparkSession, base_dir: str, files: bool = True) -> DataFrame:
    """Values of all feeds as reading lines: ``feed``, ``position``, ``text``, the typed fields and a ``reason`` for bad ones."""
    messages = read_table(spark, base_dir, "sensor_messages", spread=True).where(F.col("topic").isin(*FEEDS) & F.col("value").isNotNull())
    values = messages.select("topic", F.concat_ws(":", "kafka_partition", "kafka_offset").alias("position"), F.col("value").cast("string").alias("text"))
    feed = F.when(F.col("topic") == "sensor", "in_live").otherwise("in_backfill")
    values = values.select(feed.alias("feed"), "position", "text")
    if files:
        lines = read_table(spark, base_dir, "sensor_lines", spread=True)
        values = values.unionByName(lines.select(F.lit("in_files").alias("feed"), F.col("line_offset").cast("string").alias("position"), F.col("value").alias("text")))
    parsed = parse_reading_lines(values, "text")
    odd = F.isnan("temperature") | (F.abs("temperature") == _INFINITE)
    return parsed.withColumn("reason", F.coalesce("reason", F.when(odd, F.lit("no_finite_temperature"))))


def _repaired(parsed: DataFrame) -> DataFrame:
    """Good values with ids in lower case, milliseconds as seconds and no negative zero."""
    seconds = F.when(F.col("timestamp") >= 100_000_000_000, F.expr("timestamp div 1000")).otherwise(F.col("timestamp"))
    return good_lines(parsed).select("feed", F.translate("id", _CAPITALS, _CAPITALS.lower()).alias("id"), seconds.alias("timestamp"),
                                     (F.col("temperature") + 0.0).alias("temperature"))


def unified_reading_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the files, the live topic and the backfill topic, each once, with how often every feed delivered it."""
    feeds = ("in_files", *FEEDS.values())
    return _repaired(_parsed_feeds(spark, base_dir)).groupBy("id", "timestamp", "temperature").agg(
        *[F.count(F.when(F.col("feed") == feed, 1)).alias(feed) for feed in feeds])


def quarantined_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the merged history leaves out: feed, position, value and reason."""
    return bad_lines(_parsed_feeds(spark, base_dir)).select("feed", "position", F.col("text").alias("value"), "reason")


def _hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean per id and hour, of the live topic alone (``old_``) and with the backfilled readings (``new_``)."""
    once = _repaired(_parsed_feeds(spark, base_dir, files=False)).groupBy("id", "timestamp", "temperature").agg(
        F.max((F.col("feed") == "in_live").cast("int")).alias("live"))
    live = F.when(F.col("live") == 1, F.col("temperature"))
    return once.groupBy("id", _hour("timestamp").alias("hour_start")).agg(
        F.count(live).alias("old_cnt"), F.avg(live).alias("old_avg"), F.count(F.lit(1)).alias("new_cnt"), F.avg("temperature").alias("new_avg"))


def backfill_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hour that backfilled messages change, with its statistics before and after."""
    return _hourly(spark, base_dir).where("new_cnt > old_cnt")


def hourly_table(spark: SparkSession, folder: str) -> CarriedTable:
    """The hourly statistics (``id``, ``hour_start``, ``cnt``, ``avg_temp``) kept below ``folder``; read them with ``latest()``."""
    return CarriedTable(spark, folder, "id string, hour_start long, cnt long, avg_temp double", ("id", "hour_start"))


def write_corrected_hours(spark: SparkSession, base_dir: str, output: str) -> None:
    """Write the live topic's hourly statistics, then replace only the hours that the backfill changes."""
    table = hourly_table(spark, os.path.join(output, "hours"))
    hours = _hourly(spark, base_dir)
    table.save(0, hours.where("old_cnt > 0").select("id", "hour_start", F.col("old_cnt").alias("cnt"), F.col("old_avg").alias("avg_temp")))
    table.save(1, hours.where("new_cnt > old_cnt").select("id", "hour_start", F.col("new_cnt").alias("cnt"), F.col("new_avg").alias("avg_temp")))


HOURLY_SERIES_FILLED_SQL = f"""WITH {KEPT_READINGS_CTE},
spans AS (SELECT sensor_id, min(ts // 3600) AS first, max(ts // 3600) AS last FROM kept GROUP BY sensor_id),
hours AS (SELECT sensor_id, unnest(range(first, last + 1)) AS hour FROM spans),
own AS (SELECT sensor_id, ts // 3600 AS hour, count(*) AS n, arg_max({{'t': temperature, 'ts': ts}}, {{'ts': ts, 'seq': seq}}) AS l FROM kept GROUP BY ALL)
SELECT h.sensor_id, to_timestamp(h.hour * 3600) AT TIME ZONE 'UTC' AS hour_start, CASE WHEN o.hour = h.hour THEN n ELSE 0 END AS readings,
       o.l.t AS temperature, (h.hour + 1) * 3600 - o.l.ts AS age_s
FROM hours h ASOF JOIN own o ON o.sensor_id = h.sensor_id AND o.hour <= h.hour"""

UNUSUAL_READINGS_SQL = f"""WITH {KEPT_READINGS_CTE},
placed AS (SELECT *, (ts // 3600) % 24 AS hour, row_number() OVER w AS place, count(*) OVER (PARTITION BY sensor_id, (ts // 3600) % 24) AS n
           FROM kept WHERE isfinite(temperature) WINDOW w AS (PARTITION BY sensor_id, (ts // 3600) % 24 ORDER BY temperature)),
usual AS (SELECT sensor_id, hour, temperature AS usual FROM placed WHERE place = (n + 1) // 2)
SELECT seq, sensor_id, ts, temperature, usual FROM placed JOIN usual USING (sensor_id, hour) WHERE abs(temperature - usual) >= 10"""

_FEED_VALUES = """(SELECT 'in_files' AS feed, value FROM sensor_lines UNION ALL
 SELECT CASE topic WHEN 'sensor' THEN 'in_live' ELSE 'in_backfill' END, decode(value) FROM sensor_messages
 WHERE topic IN ('sensor', 'sensor-backfill') AND value IS NOT NULL) AS v"""

_REPAIRED_CTE = f"""{duckdb_parsed_lines(_FEED_VALUES)},
repaired AS (SELECT feed, translate(id, '{_CAPITALS}', '{_CAPITALS.lower()}') AS id, temperature + 0.0 AS temperature,
                    CASE WHEN timestamp >= 100000000000 THEN timestamp // 1000 ELSE timestamp END AS timestamp
             FROM good WHERE isfinite(temperature))"""

UNIFIED_READING_HISTORY_SQL = f"""WITH {_REPAIRED_CTE}
SELECT id, timestamp, temperature, count(*) FILTER (WHERE feed = 'in_files') AS in_files, count(*) FILTER (WHERE feed = 'in_live') AS in_live,
       count(*) FILTER (WHERE feed = 'in_backfill') AS in_backfill
FROM repaired GROUP BY id, timestamp, temperature"""

BACKFILL_CORRECTIONS_SQL = f"""WITH {_REPAIRED_CTE},
once AS (SELECT id, timestamp, temperature, bool_or(feed = 'in_live') AS live FROM repaired WHERE feed <> 'in_files' GROUP BY id, timestamp, temperature)
SELECT id, timestamp - ((timestamp % 3600) + 3600) % 3600 AS hour_start, count(*) FILTER (WHERE live) AS old_cnt, avg(temperature) FILTER (WHERE live) AS old_avg,
       count(*) AS new_cnt, avg(temperature) AS new_avg
FROM once GROUP BY id, hour_start HAVING count(*) > count(*) FILTER (WHERE live)"""
