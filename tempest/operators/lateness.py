"""Event-time watermarks and late-data classification, replayed in batch.

The watermark seen by a reading is the largest event time among readings that
arrived before it (smaller ``seq``, all sensors), minus a delay. It is an
exclusive prefix maximum over the whole input in arrival order, computed with
the chunked scan: per-chunk maxima, a carry over the small chunk table, and
a join back - never a window over the whole input in one task.

Against a tumbling window ending at ``end`` (seconds), a reading is
``on_time`` while ``wm < end`` (joins the first firing), ``refire`` while
``end <= wm < end + lateness`` (updates a fired window), and ``late`` after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.operators.clean import utc_day
from tempest.operators.scan import Chunking, running

KEY = "sensor_id"
ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def with_watermark(kept: DataFrame, delay_s: int = 2, chunking: Chunking | None = None,
                   name: str = "watermark", event_time: Column | str = "ts",
                   delivered: DataFrame | None = None) -> DataFrame:
    """Add the watermark each reading sees (null for the first reading).

    A reading whose ``event_time`` is null doesn't move the watermark. ``delivered`` may hold the readings before
    repeated deliveries were removed, see :func:`tempest.operators.scan.running`.
    """
    out = running(kept, [], ["seq"], {"__maxts": ("max", event_time)}, chunking, inclusive=False, delivered=delivered)
    return out.withColumn(name, F.col("__maxts") - F.lit(delay_s)).drop("__maxts")


def window_end_s(size_s: int, ts: str = "ts"):
    """Exclusive end, in epoch seconds, of the epoch-aligned window holding ``ts``."""
    return F.col(ts) - F.pmod(F.col(ts), F.lit(size_s)) + F.lit(size_s)


def classify(kept: DataFrame, size_s: int = 15, delay_s: int = 2, lateness_s: int = 60,
             chunking: Chunking | None = None, event_time: Column | str = "ts",
             delivered: DataFrame | None = None) -> DataFrame:
    """Add ``window_end`` (timestamp), ``wm`` and ``class`` to each kept reading.

    ``event_time`` and ``delivered`` are those of :func:`with_watermark`.
    """
    d = with_watermark(kept, delay_s, chunking, "wm", event_time, delivered)
    end = window_end_s(size_s)
    cls = (F.when(F.col("wm").isNull() | (F.col("wm") < end), F.lit(ON_TIME))
           .when(F.col("wm") < end + F.lit(lateness_s), F.lit(REFIRE))
           .otherwise(F.lit(LATE)))
    return d.withColumns({"__end_s": end, "class": cls}).withColumn(
        "window_end", F.timestamp_seconds("__end_s")).drop("__end_s")


def disorder_audit(kept: DataFrame, delay_s: int, chunking: Chunking | None = None,
                   flag: str = "behind") -> DataFrame:
    """Each reading with its watermark and whether it lies behind it."""
    d = with_watermark(kept, delay_s, chunking)
    return d.select("seq", KEY, "ts", "watermark",
                    (F.col("watermark").isNotNull() & (F.col("ts") < F.col("watermark"))).alias(flag))


def min_by_window(classified: DataFrame) -> DataFrame:
    """Coldest accepted reading per sensor and window; the smaller seq wins a tie."""
    first = (classified.filter(F.col("class") != LATE).groupBy(KEY, "window_end", "temperature")
             .agg(F.min_by("ts", "seq").alias("ts"), F.min("seq").alias("seq")))
    return (first.groupBy(KEY, "window_end")
            .agg(F.min_by("seq", "temperature").alias("seq"), F.min_by("ts", "temperature").alias("ts"),
                 F.min("temperature").alias("temperature")))


def late_report(classified: DataFrame) -> DataFrame:
    """Per sensor and event-time day: class counts and the largest arrival delay in seconds."""
    delay = F.unix_seconds("arrival_ts") - F.col("ts")
    return (classified.groupBy(KEY, utc_day("ts").alias("day"))
            .agg(F.count(F.when(F.col("class") == ON_TIME, 1)).alias("on_time"),
                 F.count(F.when(F.col("class") == REFIRE, 1)).alias("refire"),
                 F.count(F.when(F.col("class") == LATE, 1)).alias("late"),
                 F.max(delay).alias("max_delay_s")))
