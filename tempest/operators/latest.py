"""Latest value per key, current-value table upserts, and broker-topic compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "sensor_id"


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the largest seq. ``max_by`` aggregates map-side,
    so a hot sensor sends one partial row per input partition."""
    return readings.groupBy(KEY).agg(F.max("seq").alias("seq"), F.max_by("ts", "seq").alias("ts"),
                                     F.max_by("temperature", "seq").alias("temperature"))


def upsert_current(current: DataFrame, readings: DataFrame) -> DataFrame:
    """The current-value table after upserting each sensor's latest temperature.

    Ids with readings take their latest temperature; other rows stay as they
    are. Applying the same readings again gives the same table.
    """
    latest = latest_per_sensor(readings).select(F.col(KEY).alias("id"), F.col("temperature").alias("new_temp"))
    merged = current.join(latest, on="id", how="full_outer")
    return merged.select("id", F.when(F.col("new_temp").isNotNull(), F.col("new_temp"))
                         .otherwise(F.col("temp")).alias("temp"))


def silent_and_unknown(current: DataFrame, readings: DataFrame) -> DataFrame:
    """Ids in the table that sent nothing (``silent``) and senders the table lacks (``unknown``)."""
    counts = readings.groupBy(F.col(KEY).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    known = current.select("id", F.lit(True).alias("known"))
    j = known.join(counts, on="id", how="full_outer")
    return (j.filter(F.col("known").isNull() | F.col("n").isNull())
            .select("id", F.when(F.col("n").isNull(), F.lit("silent")).otherwise(F.lit("unknown")).alias("status"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("readings")))


def compact_topic(messages: DataFrame, topic: str = "sensor") -> DataFrame:
    """Compacted view of a keyed topic: last message per (partition, key), deletes removed.

    Keys compare as bytes. Running it over its own output gives the same rows.
    """
    keyed = messages.filter((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
    last = F.max_by(F.struct("kafka_offset", "kafka_ts", "value"), F.col("kafka_offset"))
    winners = keyed.groupBy("kafka_partition", "key").agg(last.alias("m"))
    return (winners.filter(F.col("m.value").isNotNull())
            .select("kafka_partition", F.col("key").cast("string").alias("key"),
                    F.col("m.value").cast("string").alias("value"),
                    F.col("m.kafka_offset").alias("kafka_offset"), F.col("m.kafka_ts").alias("kafka_ts")))
