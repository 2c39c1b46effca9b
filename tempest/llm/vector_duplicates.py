"""Near-duplicate vectors by Euclidean p-stable hashing, confirmed by exact cosine.

Vectors are scaled to length 1. In each of several tables, random projections cut into steps give a
bucket; vectors at a small distance often share one. Vectors of a shared bucket are compared exactly.
A pair that meets in several tables counts in the first only, so link counts need no list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.components import components
from tempest.llm.durable import cut

TABLES = 24
PROJECTIONS = 8
STEP = 1.0
BLOCK_ROWS = 128


def finite(column: str = "embedding"):
    """A vector without null, infinite or not-a-number components."""
    return F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _by_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    widths = np.diff(batch.column("embedding").offsets.to_numpy())
    for width in np.unique(widths):
        yield batch.filter(pa.array(widths == width)) if (widths != width).any() else batch


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One 64-bit bucket per table for every vector; vectors of different widths never share one."""
    for whole in batches:
        for batch in _by_width(whole) if whole.num_rows else ():
            vectors = _matrix(batch.column("embedding"))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            random = np.random.Generator(np.random.PCG64(vectors.shape[1]))
            lines = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
            shifts = random.uniform(0, STEP, TABLES * PROJECTIONS)
            steps = np.floor((vectors @ lines + shifts) / STEP).astype(np.int64).astype(np.uint64)
            factors = random.integers(0, 2**63, PROJECTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            keys = (steps.reshape(len(vectors), TABLES, PROJECTIONS) * factors).sum(axis=2, dtype=np.uint64)
            keys ^= keys >> np.uint64(31)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * TABLES),
                                             pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "copies", "embedding")), lists],
                                             names=["vec_id", "label", "copies", "embedding", "keys"])


def _links(cosine: float):
    """Links within each bucket of a partition, as counts per vector and one tie to its smallest partner."""
    task = ["table", "label", "key", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, copies = (batch.column(c).to_numpy() for c in ("vec_id", "copies"))
            table, block = (batch.column(c).to_numpy() for c in ("table", "block"))
            within = batch.column("low").to_numpy() == batch.column("high").to_numpy()
            group = np.cumsum(_changes(batch))
            last = np.searchsorted(group, group, side="right")
            vectors, keys = _matrix(batch.column("embedding")), _matrix_int(batch.column("keys"))
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            found, smallest = np.zeros(len(ids), dtype=np.int64), ids.copy()
            for step in range(1, len(ids)):
                left = np.flatnonzero(np.arange(len(ids)) + step < last)
                if not len(left):
                    break
                left = left[within[left] | (block[left] != block[left + step])]
                right = left + step
                near = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= cosine
                left, right = left[near], right[near]
                np.minimum.at(smallest, left, ids[right])
                np.minimum.at(smallest, right, ids[left])
                first = (keys[left] == keys[right]).argmax(axis=1) == table[left]
                np.add.at(found, left[first], copies[right[first]])
                np.add.at(found, right[first], copies[left[first]])
            some = (found > 0) | (smallest < ids)
            return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, smallest, found)], names=["vec_id", "partner", "n"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            whole = pa.concat_batches(held)
            starts = np.flatnonzero(_changes(whole))
            if starts[-1] > 0 and whole.num_rows >= 4096:
                yield compare(whole.slice(0, int(starts[-1])))
                whole = whole.slice(int(starts[-1]))
            held = [whole]
        if held:
            yield compare(pa.concat_batches(held))

    def _changes(batch: pa.RecordBatch) -> np.ndarray:
        change = np.zeros(batch.num_rows, dtype=bool)
        change[0] = True
        for name in task:
            values = batch.column(name).to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return change

    return run


def _matrix_int(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Returns one row per row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id reachable) and ``kept``. A vector that is null, empty,
    zero or holds null or non-finite components, or whose label is null, stays alone with no links. Equal vectors
    are compared once for all their copies. At a cosine of 0.98 a pair is missed about once in a thousand; closer pairs less often.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label").cast("long").alias("label"))
    usable = rows.where(F.col("label").isNotNull() & finite() & F.exists("embedding", lambda x: x != 0))
    same = usable.withColumn("same", F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: (x + 0.0).cast("string"))), 256))
    classes = cut(same.groupBy("label", "same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    hashed = cut(usable.join(classes.select("vec_id", "copies"), "vec_id").dropDuplicates(["vec_id"])
                 .select("vec_id", "label", "copies", "embedding")
                 .mapInArrow(_buckets, "vec_id long, label long, copies long, embedding array<double>, keys array<long>"))
    placed = hashed.select("vec_id", "label", F.posexplode("keys").alias("table", "key"))
    shared = (placed.groupBy("table", "label", "key").agg(F.count("*").alias("rows")).where("rows > 1")
              .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS)))
    task = ["table", "label", "key", "low", "high"]
    tasks = (placed.join(shared, ["table", "label", "key"])
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("vec_id", "block", *task))
    found = cut(tasks.join(hashed.select("vec_id", "copies", "embedding", "keys"), "vec_id")
                .repartition(*task).sortWithinPartitions(*task)
                .mapInArrow(_links(cosine), "vec_id long, partner long, n long"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("partner").alias("b"))).withColumnRenamed("id", "vec_id")
    named = (classes.join(counts, "vec_id", "left").join(groups, "vec_id", "left")
             .select(F.col("label").alias("of"), F.col("same").alias("key"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    linked = same.select("vec_id", "label", "same").join(named, (F.col("label") == F.col("of")) & (F.col("same") == F.col("key")))
    alone = rows.where(~F.coalesce(F.col("label").isNotNull() & finite() & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    return (linked.select("vec_id", "n_links", "component_id")
            .unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
