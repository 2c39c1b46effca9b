"""One reading stream feeds the key-value hash, the search index and the relational current-value table.

Every stored value keeps the ``seq`` of its reading. A value is replaced only by one with a higher ``seq``, so batches may
come late, in any order and again without undoing anything.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.functions.text import double_text
from tempest.operators.clean import dedup_seq, valid_reading
from tempest.operators.latest import latest_per_sensor
from tempest.sources.tables import stream_table
from tempest.streaming.carried import Batch, CarriedTable, carried_tables, start_carried

_LATEST = {"latest": ("id string, seq long, temp double", ("id",), "seq")}


def serving_stores_job(spark: SparkSession, source: str, output: str, checkpoint: str, current: DataFrame | None = None,
                       stores: tuple[Callable[[DataFrame, DataFrame], None], ...] = (), files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """Keep the stores up to date with every clean reading.

    Each of ``stores`` is called with a batch's latest reading of each sensor (``id``, ``seq``, ``temp``) and all its readings
    (``seq``, ``id``, ``temp``, ``ts``); :mod:`tempest.sinks.guarded` has writers for external stores. The same values are kept as
    tables, readable with :func:`served_values` and :func:`served_documents`, the current ones beginning with ``current`` (``id``, ``temp``).
    """
    tables = carried_tables(spark, checkpoint, _LATEST)
    if current is not None:
        tables["latest"].initial = current.select("id", F.lit(-1).cast("long").alias("seq"), "temp")

    def step(batch: Batch) -> None:
        rows = batch.keep(batch.rows.where(valid_reading()).select("seq", "sensor_id", "ts", "temperature"))
        latest = batch.keep(latest_per_sensor(rows).select(F.col("sensor_id").alias("id"), "seq", F.col("temperature").alias("temp")))
        documents = rows.select("seq", F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"), "ts")
        for store in stores:
            store(latest, documents)
        batch.write("index", documents)
        batch.carry("latest", latest)

    return start_carried(stream_table(spark, source, "sensor_readings", files_per_batch), output, checkpoint, tables, step, **kw)


def served_values(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``id``, ``seq`` and ``temp`` of every current value; ``seq`` is null for one that no reading has replaced yet."""
    latest: CarriedTable = carried_tables(spark, checkpoint, _LATEST)["latest"]
    return latest.latest().withColumn("seq", F.when(F.col("seq") >= 0, F.col("seq")))


def served_documents(spark: SparkSession, output: str) -> DataFrame:
    """Every reading once, all fields as text but its ``seq``."""
    rows = dedup_seq(spark.read.parquet(os.path.join(output, "index")).drop("batch"))
    return rows.select("seq", "id", double_text("temp").alias("temp"), F.col("ts").cast("string").alias("ts"))
