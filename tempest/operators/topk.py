"""Per-key top-k of distinct values, as a table aggregate emitting several rows per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "sensor_id"


def top_k_distinct(readings: DataFrame, k: int = 2, value: str = "temperature") -> DataFrame:
    """Each sensor's ``k`` highest distinct values with their rank (1 = highest).

    Distinct (key, value) pairs are formed first, which shuffles on both columns
    so a hot key spreads over many tasks; the rank filter then plans as a
    window-group limit, which keeps at most ``k`` rows per key in each task
    before the window's shuffle.
    """
    distinct = readings.select(KEY, F.col(value).alias("temp")).distinct()
    w = Window.partitionBy(KEY).orderBy(F.col("temp").desc())
    return (distinct.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(KEY, F.col("rank").cast("int"), "temp"))
