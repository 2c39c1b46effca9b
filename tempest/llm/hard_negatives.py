"""Hard negatives for training embeddings: rows of other labels that score close below an anchor's positives.

Both searches, first for positives and then for negatives, deal the table into stripes. A task holds some anchors with their
best rows so far and reads its stripe block by block; each block is packed into one R-tree per label. The best rows of all
stripes are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.batches import runs
from tempest.llm.box_tree import HIGHEST, LOWEST, BoxTree, Wanted
from tempest.llm.durable import cut
from tempest.llm.vector_duplicates import finite

BLOCK_ROWS = 1 << 15
ANCHORS_AT_ONCE = 1 << 14
_EXACT = 2**53
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def stripes_for(rows: int) -> int:
    """Number of stripes: it grows with the root of the table, as does a stripe's length, so that neither the
    tasks nor the best rows that each of them returns get out of hand."""
    return max(1, math.ceil(math.sqrt(rows / 1024)))


def _matrix(part: pa.RecordBatch) -> np.ndarray:
    return part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _search(k: int, same_label: bool, share: tuple[int, int]):
    """Reads tasks one after the other: a task's anchors come first, then its rows in blocks.

    An anchor without ``windows`` wants its best rows of any score; one with them has a positive's id and score in each,
    and its negatives score from ``share[0]`` to ``share[1]`` percent of that.
    """
    def results(anchors) -> Iterator[pa.RecordBatch]:
        rows = [(anchor, positive, score, int(i), int(s)) for anchor, _, _, asked in anchors
                for (positive, score), w in asked for i, s in zip(w.ids, w.scores)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*rows)], names=[c.split()[0] for c in _FOUND.split(", ")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, anchors, reach = None, [], 0
        for part in runs(batches, ["task", "block"]):
            if part.column("task")[0].as_py() != task:
                yield from results(anchors)
                task, anchors, reach = part.column("task")[0].as_py(), [], 0
            labels, ids, vectors = part.column("label").to_numpy(), part.column("vec_id").to_numpy(), _matrix(part)
            if part.column("block")[0].as_py() < 0:
                for i, label, vector, windows in zip(ids, labels, vectors, part.column("windows").to_pylist()):
                    asked = [((None, None), Wanted(LOWEST, HIGHEST, k))] if windows is None else [
                        ((w["positive_id"], w["score"]), Wanted(-(-share[0] * w["score"] // 100), share[1] * w["score"] // 100, k)) for w in windows]
                    anchors.append((int(i), label, vector, asked))
                reach = max(int(np.abs(vectors.astype(np.float64)).sum(axis=1).max()), reach)
                continue
            if not anchors:
                continue
            exact = reach * float(np.abs(vectors.astype(np.float64)).max()) < _EXACT
            kind = np.float64 if exact else np.int64
            trees = {label: BoxTree(ids[labels == label], vectors[labels == label].astype(kind)) for label in np.unique(labels)}
            for i, own, vector, asked in anchors:
                wanted = [w for _, w in asked if w.low <= w.high]
                for label, tree in trees.items():
                    if wanted and (label == own) == same_label:
                        tree.search(vector.astype(kind), wanted, i)
        yield from results(anchors)
    return run


def _best(anchors: DataFrame, rows: DataFrame, stripes: int, shares: int, k: int, same_label: bool, share=(0, 0)) -> DataFrame:
    """The ``k`` best rows for every anchor (and window) with their ``rank``."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    asked = anchors.withColumn("block", F.lit(-1).cast("long")).withColumn("share", part).withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    data = rows.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    both = asked.unionByName(data, allowMissingColumns=True).withColumn("task", F.col("share") * stripes + F.col("stripe"))
    found = (both.select("task", "block", "vec_id", "label", "vector", "windows").repartition("task").sortWithinPartitions("task", "block")
             .mapInArrow(_search(k, same_label, share), _FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels within a score window.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components become
    ``floor(scale * x)`` and a score is the inner product with the anchor. ``is_anchor`` says which rows are anchors. A negative
    scores from ``low`` to ``high`` percent of the positive. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``, all of them if there are fewer than asked for.

    Ties go to the smaller vec_id. Rows with a null vec_id or label, a null or empty vector or null or non-finite components take
    no part, nor do those whose width differs from the most frequent one. Of rows with the same vec_id, the one with
    the smallest label and vector counts. An empty table gives an empty result. Scores must fit 64 bits.
    """
    whole = vectors.where(finite() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))
    whole = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    whole = cut(whole.withColumn("width", F.size("vector")))
    widths = whole.groupBy("width").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("anchor"), 1)).alias("anchors"))
    width = widths.orderBy(F.desc("n"), "width").first()
    if width is None or not width["anchors"]:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    stripes, shares = stripes_for(width["n"]), -(-width["anchors"] // ANCHORS_AT_ONCE)
    blocks = -(-width["n"] // (stripes * BLOCK_ROWS))
    whole = whole.where(F.col("width") == width["width"])
    place = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(stripes * blocks))
    rows = whole.select("vec_id", "label", "vector", F.expr("cast(null as array<struct<positive_id:bigint,score:bigint>>)").alias("windows"),
                        (place % stripes).alias("stripe"), F.floor(place / stripes).alias("block"))
    anchors = whole.where("anchor").select("vec_id", "label", "vector")
    best = _best(anchors, rows, stripes, shares, positives, True)
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), "score")).alias("windows"))
    found = _best(anchors.join(windows, "vec_id"), rows, stripes, shares, negatives, False, (low, high))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
