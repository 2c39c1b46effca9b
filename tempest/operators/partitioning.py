"""Redistribution of rows: by key, evenly, per task, or gathered into one partition."""

from __future__ import annotations

import logging
import time
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, n: int, key: str = "sensor_id") -> DataFrame:
    """Hash-partition on ``key`` into ``n`` partitions; equal keys share a partition."""
    return df.repartition(n, key).withColumn("partition", F.spark_partition_id())


def repartition_even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin into ``n`` partitions regardless of key, so skew cannot unbalance them."""
    return df.repartition(n).withColumn("partition", F.spark_partition_id())


def gather(df: DataFrame) -> DataFrame:
    """Move an already reduced result into one partition, for a single writer.

    Use only on results bounded by the number of keys. ``repartition(1)`` adds
    one small shuffle after the reduction instead of pulling the reduction
    itself into a single task, as ``coalesce(1)`` would.
    """
    return df.repartition(1)


class TaskTimer:
    """Logs on the executor when a task starts on its rows and how long it took, to find slow tasks."""

    def __init__(self, task: int):
        self.task, self.start = task, time.monotonic()
        logging.getLogger(__name__).info("task %d starts", task)

    def close(self) -> None:
        logging.getLogger(__name__).info("task %d took %.1f s", self.task, time.monotonic() - self.start)


def partition_tagged_map(df: DataFrame, open_resource: Callable[[int], object] | None = None,
                         columns=("seq", "sensor_id")) -> DataFrame:
    """Each row's columns plus ``task``, the index of the task that handled it.

    ``open_resource(task)`` is called once per task before its first row and the
    returned object's ``close()`` once after its last row, even on failure -
    the place for a connection or a client that must not be opened per row.
    """
    cols = list(columns)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*cols).schema) + ", task int"

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        resource = open_resource(task) if open_resource else None
        try:
            for batch in batches:
                batch = batch[cols].copy()
                batch["task"] = np.int32(task)
                yield batch
        finally:
            if resource is not None:
                resource.close()

    return df.select(*cols).mapInPandas(tag, schema)
