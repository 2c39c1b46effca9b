"""File sinks. Spark's commit protocol stages task output and publishes it only
when the job commits, so a failed attempt leaves no partial files behind."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators.clean import dedup_seq, utc_day_of, valid_reading
from tempest.operators.partitioning import gather
from tempest.sources.lines import parse_reading_lines


def write_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headerless CSV folder with exactly ``columns``, one line per row."""
    df.select(*columns).write.mode("overwrite").option("header", "false").csv(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """A reduced result written by one writer as a single file."""
    gather(df).write.mode("overwrite").format(fmt).save(path)


def write_partitioned_by_day(df: DataFrame, path: str, time_col: str) -> None:
    """Write ``df`` partitioned by the UTC day of ``time_col``."""
    df.withColumn("day", utc_day_of(time_col)).write.mode("overwrite").partitionBy("day").parquet(path)


def write_dedup_tables(raw_readings: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the deduplicated reading table and the quarantine in one pass.

    Each delivery is kept once (by seq); rows without event time or with a
    null or NaN temperature go to the quarantine. One write, partitioned by
    outcome, produces ``outcome=clean`` and ``outcome=quarantine``. Running it
    twice over the same input gives the same tables. Returns row counts.
    """
    d = dedup_seq(raw_readings).withColumn(
        "outcome", F.when(valid_reading(), F.lit("clean")).otherwise(F.lit("quarantine")))
    d.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return _counts(raw_readings.sparkSession, out_dir, "outcome")


def ingest_line_files(lines: DataFrame, out_dir: str) -> dict[str, int]:
    """Parse raw reading lines, writing readings and the quarantine with reasons in one pass.

    ``outcome=good`` holds ``(seq, id, timestamp, temperature)`` by line
    offset; ``outcome=bad`` the line's position, text and reason. Returns
    good and bad line counts.
    """
    parsed = parse_reading_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")))
    out = parsed.select(F.col("line_offset").alias("seq"), "file_name", "line_no", "value", "id", "timestamp",
                        "temperature", "reason", "outcome")
    out.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return _counts(lines.sparkSession, out_dir, "outcome")


def read_good_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "outcome=good")).select("seq", "id", "timestamp", "temperature")


def _counts(spark: SparkSession, out_dir: str, column: str) -> dict[str, int]:
    rows = spark.read.parquet(out_dir).groupBy(column).count().collect()
    return {r[column]: r["count"] for r in rows}
