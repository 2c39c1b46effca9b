"""Rolling (per-arrival) aggregates over each sensor's readings in ``seq`` order.

A rolling aggregate emits one row per input row: the state of the key's fold
after that row. All of them are prefix scans from :mod:`tempest.operators.scan`,
so a hot sensor is cut into chunks instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.operators.scan import SUM_BEFORE, Chunking, running

KEY = "sensor_id"
ORDER = "seq"


def rolling_max_by(readings: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """The whole reading with the highest temperature so far; the earlier reading wins a tie."""
    best = F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq"),
                    F.col("ts").alias("ts"))
    out = running(readings, [KEY], [ORDER], {"__best": ("max", best)}, chunking)
    return out.select("seq", KEY, (-F.col("__best.neg_seq")).alias("max_seq"),
                      F.col("__best.ts").alias("max_ts"), F.col("__best.t").alias("max_temperature"))


def rolling_max(readings: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Highest temperature so far; the other fields stay those of the sensor's first reading."""
    out = running(readings, [KEY], [ORDER], {"__mx": ("max", "temperature"), "__first_ts": ("first", "ts")},
                  chunking)
    return out.select("seq", KEY, F.col("__first_ts").alias("ts"), F.col("__mx").alias("temperature"))


def rolling_reduce(readings: DataFrame, how: str = "max", chunking: Chunking | None = None) -> DataFrame:
    """Reduce as readings arrive: this reading's ts with the extreme temperature so far."""
    if how not in ("max", "min"):
        raise ValueError("how must be 'max' or 'min'")
    out = running(readings, [KEY], [ORDER], {"__ext": (how, "temperature")}, chunking)
    return out.select("seq", KEY, "ts", F.col("__ext").alias("temperature"))


def keyed_running_count(readings: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """1, 2, 3, ... per sensor in arrival order."""
    out = running(readings, [KEY], [ORDER], {"count": ("count", "seq")}, chunking)
    return out.select("seq", KEY, F.col("count").cast("bigint"))


def keyed_running_sum(readings: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Running temperature sum that keeps the first reading's timestamp."""
    out = running(readings, [KEY], [ORDER], {"temperature_sum": ("sum", "temperature"),
                                             "__first_ts": ("first", "ts")}, chunking)
    return out.select("seq", KEY, F.col("__first_ts").alias("ts"), "temperature_sum")


def shard_running_count(readings: DataFrame, shards: int = 4, chunking: Chunking | None = None) -> DataFrame:
    """Running row count per shard, the shard being ``seq`` modulo ``shards``.

    With few shards each holds a large share of all rows, so the chunked scan
    is what keeps this parallel.
    """
    d = readings.select("seq", F.pmod(F.col("seq"), F.lit(shards)).cast("int").alias("shard"))
    out = running(d, ["shard"], [ORDER], {"count": ("count", "seq")}, chunking)
    return out.select("seq", "shard", F.col("count").cast("bigint"))


def with_jumps(readings: DataFrame, threshold: float = 10.0, chunking: Chunking | None = None) -> DataFrame:
    """Add ``prev_temp``, the sensor's previous temperature, and ``jump``, whether it differs by at least ``threshold``."""
    out = readings if "prev_temp" in readings.columns else running(
        readings, [KEY], [ORDER], {"prev_temp": ("prev", "temperature")}, chunking)
    differs = F.abs(F.col("temperature") - F.col("prev_temp")) >= F.lit(threshold)
    return out.withColumn("jump", F.coalesce(differs, F.lit(False)))


def jump_alerts(readings: DataFrame, threshold: float = 10.0, chunking: Chunking | None = None) -> DataFrame:
    """Alert when consecutive readings of a sensor differ by at least ``threshold``."""
    return with_jumps(readings, threshold, chunking).filter("jump").select(
        "seq", KEY, "prev_temp", F.col("temperature").alias("temp"))


def retract_changelog(readings: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Retraction changelog of the per-sensor (count, mean) table, one reading at a time.

    A sensor's first reading adds its row; every later reading retracts the old
    row and adds the new one. Folding the log gives the grouped count and mean.
    """
    out = running(readings, [KEY], [ORDER], {"__n": ("count", "seq"), "__s": ("sum", "temperature"),
                                             "__prev_s": (SUM_BEFORE, "temperature")}, chunking)
    out = out.withColumn("__prev_n", F.col("__n") - 1)
    change = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("__prev_n").alias("cnt"),
                 F.when(F.col("__prev_n") > 0, F.col("__prev_s") / F.col("__prev_n")).alias("avg_temp")),
        F.struct(F.lit(True).alias("is_add"), F.col("__n").alias("cnt"),
                 (F.col("__s") / F.col("__n")).alias("avg_temp")),
    )
    change = F.when(F.col("__n") == 1, F.slice(change, 2, 1)).otherwise(change)
    return (out.select("seq", KEY, F.explode(change).alias("c"))
            .select("seq", F.col("c.is_add"), KEY, F.col("c.cnt").cast("bigint").alias("cnt"),
                    F.col("c.avg_temp")))
