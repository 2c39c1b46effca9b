"""State that a stream carries from batch to batch as small tables, so that batch operators can continue a scan.

Spark's keyed state gives all new rows of a key to one task. The jobs built on this module don't: each micro-batch is an
ordinary table, which the chunked scans cut wherever a key is busy, and what the scans need to know of earlier batches
comes from a carried table with a few values for each key.

Every batch writes the rows it changed as a version of its own, and reads only the versions before it. A batch that is
replayed after a failure thus starts from the same state and replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Every so many batches a table is written in full, so that reading it never takes more than that many versions.
FULL_EVERY = 20


@dataclass
class CarriedTable:
    """Rows below ``folder`` as of each batch.

    With ``keys``, a batch saves the rows it changed; one whose ``gone`` is true removes its key. Without, a batch saves
    all rows. ``initial`` is what the first batch finds, nothing by default. Of several rows with a key the one
    saved last counts, or the one with the highest value in column ``newest_by``, whenever it was saved.
    """
    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...] = ()
    newest_by: str = "batch"
    initial: DataFrame | None = None

    def _version(self, batch_id: int) -> str:
        return os.path.join(self.folder, f"batch={batch_id:012d}")

    def _columns(self) -> list[str]:
        return [c.split()[0] for c in self.schema.split(", ")]

    def _newest(self, versions: DataFrame) -> DataFrame:
        values = [c for c in [*self._columns(), "gone"] if c not in self.keys]
        newest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*values), self.newest_by).alias("newest"))
        return newest.select(*self.keys, "newest.*")

    def before(self, batch_id: int) -> DataFrame:
        """The rows that batch ``batch_id`` starts from."""
        if batch_id == 0:
            return self.initial if self.initial is not None else self.spark.createDataFrame([], self.schema)
        first = (batch_id - 1) // FULL_EVERY * FULL_EVERY if self.keys else batch_id - 1
        rows = (self.spark.read.schema(f"{self.schema}, gone boolean, batch long").option("basePath", self.folder)
                .parquet(*[self._version(i) for i in range(first, batch_id)]))
        if self.keys and first < batch_id - 1:
            rows = self._newest(rows)
        return rows.where("not gone").select(*self._columns())

    def save(self, batch_id: int, changed: DataFrame) -> None:
        if "gone" not in changed.columns:
            changed = changed.withColumn("gone", F.lit(False))
        changed = changed.select(*self._columns(), "gone")
        if self.keys and batch_id % FULL_EVERY == 0:
            earlier = self.before(batch_id).withColumns({"gone": F.lit(False), "batch": F.lit(0)})
            changed = self._newest(earlier.unionByName(changed.withColumn("batch", F.lit(1)))).where("not gone")
        changed.write.mode("overwrite").parquet(self._version(batch_id))

    def latest(self) -> DataFrame:
        """The rows after the last finished batch; nothing if there was none."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, "batch=*", "_SUCCESS"))
        found = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
        return self.before(1 + max((int(f.getPath().getParent().getName()[6:]) for f in found or ()), default=-1))


class Batch:
    """One micro-batch: its rows, the carried tables before it, and what to write when its step is done."""

    def __init__(self, rows: DataFrame, batch_id: int, tables: dict[str, CarriedTable], output: str):
        self.rows, self.batch_id, self.tables, self.output = rows, batch_id, tables, output
        self._kept: list[DataFrame] = []

    def carried(self, name: str) -> DataFrame:
        return self.tables[name].before(self.batch_id)

    def carried_row(self, name: str) -> Row | None:
        """The only row of a table that holds one, such as how far the stream has come."""
        return self.carried(name).first()

    def carry(self, name: str, changed: DataFrame) -> None:
        self.tables[name].save(self.batch_id, changed)

    def carry_row(self, name: str, row: DataFrame) -> Row | None:
        """Saves a table that holds one row at most; returns the row as saved, so that it isn't computed again."""
        self.carry(name, row)
        return self.tables[name].before(self.batch_id + 1).first()

    def write(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.output, name, f"batch={self.batch_id:012d}"))

    def keep(self, rows: DataFrame) -> DataFrame:
        """``rows`` computed once for all that this batch writes."""
        self._kept.append(rows.persist())
        return rows

    def release(self) -> None:
        for rows in self._kept:
            rows.unpersist()


def carried_tables(spark: SparkSession, checkpoint: str, schemas: dict[str, tuple]) -> dict[str, CarriedTable]:
    """The tables of a job by name; ``schemas`` gives each one's schema and keys. They lie with the stream's checkpoint."""
    return {name: CarriedTable(spark, os.path.join(checkpoint, "carried", name), *rest) for name, rest in schemas.items()}


def start_carried(stream: DataFrame, output: str, checkpoint: str, tables: dict[str, CarriedTable],
                  step: Callable[[Batch], None], trigger_once: bool = True) -> StreamingQuery:
    """Run ``step`` over each micro-batch of ``stream``."""
    from tempest.streaming.jobs import _start

    def write(rows: DataFrame, batch_id: int) -> None:
        batch = Batch(rows, batch_id, tables, output)
        try:
            step(batch)
        finally:
            batch.release()

    return _start(stream, output, checkpoint, trigger_once=trigger_once, writer=write)


def read_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Everything a job has written under ``name``; each micro-batch counts once."""
    return spark.read.option("basePath", os.path.join(output, name)).parquet(os.path.join(output, name)).drop("batch")
