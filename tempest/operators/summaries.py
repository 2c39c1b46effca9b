"""Fleet-level reports: daily summaries, ingest throughput, alert ranking, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.operators.clean import utc_day, utc_day_of
from tempest.operators.lateness import LATE
from tempest.sources.tables import deal

KEY = "sensor_id"


def event_day(ts: str = "ts"):
    """UTC day of the event time (epoch seconds)."""
    return utc_day(ts)


def daily_fleet_summary(kept: DataFrame) -> DataFrame:
    """Per event-time day: readings, sensors, temperature range and mean, jump alerts and late readings.

    Each kept reading carries ``jump`` and its lateness ``class``.
    """
    return kept.groupBy(event_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct(KEY).alias("sensors"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"), F.count_if("jump").alias("jumps"),
        F.count_if(F.col("class") == LATE).alias("late"))


def readings_per_minute(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per arrival minute: distinct readings, distinct sensors, and replayed seq values.

    Copies of a delivery share sensor and ``arrival_ts``, so one shuffle by sensor and
    minute, over ``tasks`` tasks, brings together both them and the minute's readings of a sensor.
    """
    minute = F.window("arrival_ts", "1 minute").start
    dealt = deal(raw.select("seq", KEY, minute.alias("minute_start")), tasks, "minute_start", KEY)
    per_seq = dealt.groupBy("minute_start", KEY, "seq").agg(F.count(F.lit(1)).alias("copies"))
    per_sensor = per_seq.groupBy("minute_start", KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("copies") > 1).alias("replays"))
    return per_sensor.groupBy("minute_start").agg(
        F.sum("rows").alias("rows"), F.count(KEY).alias("sensors"), F.sum("replays").alias("replays"))


def alert_summary(jumps: DataFrame, rises: DataFrame) -> DataFrame:
    """Jump and rising alerts per sensor and day; ``jumps`` carries ``ts``, ``rises`` ``alert_ts``."""
    j = jumps.groupBy(KEY, event_day().alias("day")).agg(F.count(F.lit(1)).alias("jumps"))
    r = rises.groupBy(KEY, utc_day_of("alert_ts").alias("day")).agg(F.count(F.lit(1)).alias("rises"))
    return (j.join(r, [KEY, "day"], "full_outer")
            .select(KEY, "day", F.coalesce("jumps", F.lit(0)).alias("jumps"),
                    F.coalesce("rises", F.lit(0)).alias("rises")))


def approx_distinct_daily(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per day and a HyperLogLog++ estimate of distinct sensors (fixed memory per day)."""
    return kept.groupBy(event_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct(KEY, rsd).alias("approx_sensors"))


def approx_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sensor: exact count and approximate median and 95th percentile, in one pass.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values that occur in the data; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (readings.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(KEY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))
