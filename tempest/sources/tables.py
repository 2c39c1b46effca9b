"""Fixed schemas and readers for the input tables.

Schemas are always declared, never inferred: a reader that guesses types from
data changes its output when the data changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Typed readings in arrival order: seq is the arrival position, ts the event
# time in epoch seconds, arrival_ts the recorded processing time.
READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# Raw comma-separated reading lines, one row per line of the hourly files.
LINES_SCHEMA = T.StructType([
    T.StructField("line_offset", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Message-broker frames as a streaming reader returns them.
MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Free-text lines for word counts.
TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# The current-value table that latest-temperature upserts maintain.
SENSOR_TEMP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

# Tasks that the rows of one file split are dealt to when all rows of a table are shuffled.
TASKS_PER_SPLIT = 8

SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "sensor_lines": LINES_SCHEMA,
    "sensor_messages": MESSAGES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "sensor_temp": SENSOR_TEMP_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (a parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    With ``spread``, a table read in a single split is spread over all task slots
    before per-row work; any larger table keeps its splits.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread_small_input(df) if spread else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all task slots when its scan is one split.

    A split holds at most ``spark.sql.files.maxPartitionBytes``, or one row group, so this never moves more.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if df.rdd.getNumPartitions() == 1 else df


def reduce_tasks(table: DataFrame) -> int | None:
    """Number of tasks for a shuffle of all rows of ``table``, which must be as read from its files.

    A task that aggregates or sorts rows keeps them in memory in a form many times larger than in the shuffle, where
    adaptive execution measures them. With several tasks for each split, their number grows with the table and their
    size doesn't. None for a table with fewer splits than half the task slots: the session's settings suit it.
    """
    splits = table.rdd.getNumPartitions()
    return TASKS_PER_SPLIT * splits if 2 * splits >= table.sparkSession.sparkContext.defaultParallelism else None


def deal(df: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """``df`` hash-partitioned on ``columns`` over ``tasks`` tasks, or as the session's settings say."""
    return df.repartition(tasks, *columns) if tasks else df.repartition(*columns)


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of table ``name`` as a stream.

    New files are picked up as they land; ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
