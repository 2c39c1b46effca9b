"""Daily histories and audits of sensors: temperatures in bounded rows, clock drift, stale current values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators.clean import dedup_seq, plausible_clock, utc_day
from tempest.operators.scan import running
from tempest.plans.common import CLEAN_READINGS_CTE, KEPT_READINGS_CTE, clean, kept, raw_readings, sensor_chunking
from tempest.sources.tables import read_table


def keyed_history_daily(spark: SparkSession, base_dir: str, length: int = 1000) -> DataFrame:
    """Every temperature of each sensor and event day in arrival order, in rows of at most ``length``.

    A busy sensor gets more rows, not longer ones, so no task has to hold its whole history.
    """
    days = kept(spark, base_dir, "sensor_id", "ts", "temperature").select(
        "seq", "sensor_id", utc_day("ts").alias("day"), "temperature")
    numbered = running(days, ["sensor_id", "day"], ["seq"], {"place": ("count", "seq")}, sensor_chunking(spark, base_dir))
    rows = (numbered.withColumn("segment", F.floor((F.col("place") - 1) / length).cast("int"))
            .groupBy("sensor_id", "day", "segment")
            .agg(F.min("seq").alias("first_seq"), F.count("*").alias("n"),
                 F.sort_array(F.collect_list(F.struct("seq", "temperature"))).alias("h")))
    return rows.select("sensor_id", "day", "segment", "first_seq", "n", F.transform("h", lambda x: x["temperature"]).alias("history"))


def sensor_clock_drift_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and arrival day, how far arrival lags event time at the 5th, 50th and 95th percentile.

    A drifting clock shows as a slow shift of all three, long before readings count as wrong. Each value is a lag
    that occurred, in microseconds; it is negative when the sensor's clock is ahead.
    """
    seen = dedup_seq(raw_readings(spark, base_dir).select("seq", "sensor_id", "ts", "arrival_ts")
                     .where(F.col("ts").isNotNull() & plausible_clock()))
    lags = seen.select("sensor_id", F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / 86_400_000_000).cast("int")).alias("day"),
                       (F.unix_micros("arrival_ts") - F.col("ts") * 1_000_000).alias("lag"))
    # A share a trifle below p keeps the rounded-up position right where p * n is whole.
    at = lambda p: F.expr(f"percentile_disc({p / 100} - 1e-12D) within group (order by lag)").cast("bigint").alias(f"p{p:02d}_us")
    return lags.groupBy("sensor_id", "day").agg(F.count("*").alias("readings"), at(5), at(50), at(95))


def current_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored current value is the sensor's latest temperature, an older one, or none it ever sent.

    ``behind`` counts the readings that came after the stored one."""
    numbered = running(clean(spark, base_dir, "sensor_id", "temperature"), ["sensor_id"], ["seq"],
                       {"place": ("count", "seq")}, sensor_chunking(spark, base_dir))
    stored = read_table(spark, base_dir, "sensor_temp").select(F.col("id").alias("sensor_id"), F.col("temp").alias("stored"))
    equal = F.when(F.col("temperature") == F.col("stored"), F.col("place"))
    found = (numbered.join(stored, "sensor_id").groupBy("sensor_id", "stored")
             .agg(F.max_by("temperature", "seq").alias("latest"), F.max("place").alias("n"), F.max(equal).alias("last")))
    return found.select(F.col("sensor_id").alias("id"), "stored", "latest",
                        F.when(F.col("last") == F.col("n"), "current").when(F.col("last").isNotNull(), "stale").otherwise("foreign").alias("status"),
                        (F.col("n") - F.col("last")).alias("behind"))


KEYED_HISTORY_DAILY_SQL = f"""WITH {KEPT_READINGS_CTE},
placed AS (SELECT *, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
                  row_number() OVER (PARTITION BY sensor_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) ORDER BY seq) - 1 AS place
           FROM kept)
SELECT sensor_id, day, CAST(place // 1000 AS INTEGER) AS segment, min(seq) AS first_seq, count(*) AS n,
       list(temperature ORDER BY seq) AS history
FROM placed GROUP BY ALL"""

CURRENT_VALUE_AUDIT_SQL = f"""WITH {CLEAN_READINGS_CTE},
matched AS (SELECT t.id, t.temp AS stored, r.seq, r.temperature,
                   max(CASE WHEN r.temperature = t.temp THEN r.seq END) OVER (PARTITION BY t.id) AS last
            FROM sensor_temp t JOIN clean r ON r.sensor_id = t.id)
SELECT id, any_value(stored) AS stored, arg_max(temperature, seq) AS latest,
       CASE WHEN any_value(last) = max(seq) THEN 'current' WHEN any_value(last) IS NULL THEN 'foreign' ELSE 'stale' END AS status,
       CASE WHEN any_value(last) IS NOT NULL THEN count(*) FILTER (WHERE seq > last) END AS behind
FROM matched GROUP BY id"""

SENSOR_CLOCK_DRIFT_DAILY_SQL = """WITH seen AS (
  SELECT DISTINCT ON (seq) seq, sensor_id, epoch_us(arrival_ts) AS arrived, ts FROM sensor_readings
  WHERE ts IS NOT NULL AND CAST(ts AS HUGEINT) * 1000000 >= epoch_us(arrival_ts) - 2592000000000
    AND CAST(ts AS HUGEINT) * 1000000 <= epoch_us(arrival_ts) + 3600000000
), lags AS (
  SELECT sensor_id, DATE '1970-01-01' + CAST(arrived // 86400000000 AS INTEGER) AS day, arrived - ts * 1000000 AS lag FROM seen
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY lag) AS place, count(*) OVER (PARTITION BY sensor_id, day) AS n FROM lags
)
SELECT sensor_id, day, count(*) AS readings, max(lag) FILTER (WHERE place = (5 * n + 99) // 100) AS p05_us,
       max(lag) FILTER (WHERE place = (50 * n + 99) // 100) AS p50_us, max(lag) FILTER (WHERE place = (95 * n + 99) // 100) AS p95_us
FROM placed GROUP BY sensor_id, day"""
