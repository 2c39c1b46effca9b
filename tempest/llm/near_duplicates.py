"""Near-duplicate documents: MinHash signatures in an LSH forest, confirmed on full shingle sets.

The work runs in these steps, each spread by Spark:

1. One pass over the texts gives every document its shingle set's key and signature.
   Documents with equal sets form one class, stood for by its smallest id.
2. The classes are sorted in several signature orders, one per tree. Classes that are
   neighbours there share a prefix. A stretch with many classes is read at a greater
   prefix depth, so its regions stay small. Agreement of the whole signatures groups
   classes into clusters of possible links.
3. Inside each cluster all classes are compared, large clusters as pairs of blocks, and
   links are confirmed on the full shingle sets.
4. Connected components over the confirmed links name each document's group.

A dense stretch that is read deeper loses no link: its classes still meet in one cluster,
where every pair is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.batches import binary_column, fixed_rows, runs
from tempest.llm.components import components
from tempest.llm.durable import cut
from tempest.llm.shingles import shingle_sets, signatures

TREES = 12
DEPTH = 8
SHARED_PREFIX = 2
REGION_ROWS = 512
BLOCK_ROWS = 128


def _slack(similarity: float) -> int:
    """Fewest agreeing signature values that a pair at ``similarity`` shows but once in ten thousand times."""
    n = TREES * DEPTH
    return int(n * similarity - 3.9 * (n * similarity * (1 - similarity)) ** 0.5)


def _fingerprints(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = shingle_sets(batch.column("text").to_pylist(), width)
                marks = signatures(sets, TREES * DEPTH)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([len(s) for s in sets], type=pa.int64()),
                    binary_column(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets),
                    binary_column(m.tobytes() for m in marks.astype(">u4")),
                    binary_column(m.tobytes() for m in marks.astype(np.uint8)),
                ], names=["doc_id", "n_shingles", "set_key", "signature", "brief"])
    return run


def _agreeing(left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    """Which rows of two matrices of short signatures agree in at least ``least`` places."""
    out = np.empty((len(left), len(right)), dtype=bool)
    for at in range(0, len(left), 64):
        out[at:at + 64] = (left[at:at + 64, None, :] == right[None, :, :]).sum(axis=2, dtype=np.uint16) >= least
    return out


def _regions(keys: np.ndarray, begin: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
    """Stretches of sorted keys to compare within; deeper prefixes where many rows share one.

    Neighbours on either side of a cut are compared too, as are overlapping
    stretches of rows that share the deepest prefix."""
    if end - begin <= REGION_ROWS:
        yield begin, end
    elif depth == keys.shape[1]:
        for at in range(begin, end - 1, REGION_ROWS - 1):
            yield at, min(at + REGION_ROWS, end)
    else:
        cuts = begin + 1 + np.flatnonzero(keys[begin + 1:end, depth] != keys[begin:end - 1, depth])
        for lo, hi in zip([begin, *cuts], [*cuts, end]):
            if hi - lo > 1:
                yield from _regions(keys, lo, hi, depth + 1)
            if lo > begin:
                yield lo - 1, lo + 1


def _possible_links(least: int):
    """Links between classes that are neighbours in a sorted order and whose signatures agree."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, dtype=np.int64)
        keys = np.empty((0, DEPTH + 1), dtype=np.int64)
        briefs = np.empty((0, TREES * DEPTH), dtype=np.uint8)

        def links(count: int) -> pa.RecordBatch:
            a, b = [], []
            prefix = keys[:count, :SHARED_PREFIX + 1]
            cuts = 1 + np.flatnonzero((prefix[1:] != prefix[:-1]).any(axis=1))
            edges = np.concatenate([[0], cuts, [count]])
            for i in np.flatnonzero(np.diff(edges) > 1):
                for lo, hi in _regions(keys, edges[i], edges[i + 1], SHARED_PREFIX + 1):
                    same = _agreeing(briefs[lo:hi], briefs[lo:hi], least)
                    root, was = np.arange(hi - lo), None
                    while was is None or (root != was).any():
                        was, root = root, np.where(same, root, hi - lo).min(axis=1)
                    tied = np.flatnonzero(root != np.arange(hi - lo))
                    a.append(ids[lo + root[tied]])
                    b.append(ids[lo + tied])
            whole = [np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in (a, b)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in whole], names=["a", "b"])

        for batch in batches:
            own = fixed_rows(batch.column("place"), ">u4", DEPTH).astype(np.int64)
            tree = batch.column("tree").to_numpy().astype(np.int64)[:, None]
            ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
            keys = np.concatenate([keys, np.hstack([tree, own])])
            briefs = np.concatenate([briefs, fixed_rows(batch.column("brief"), "u1", TREES * DEPTH)])
            last = np.flatnonzero((keys[1:, :SHARED_PREFIX + 1] != keys[:-1, :SHARED_PREFIX + 1]).any(axis=1))
            full = int(last[-1]) + 1 if len(last) else 0
            if len(ids) - full > 32 * REGION_ROWS:
                yield links(len(ids))
                full = len(ids) - 1
            elif full:
                yield links(full)
            ids, keys, briefs = ids[full:], keys[full:], briefs[full:]
        yield links(len(ids))
    return run


def _sets(width: int):
    """The full shingle set and short signature of each cluster member."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = shingle_sets(batch.column("text").to_pylist(), width)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c) for c in ("doc_id", "cluster", "blocks", "brief")),
                    binary_column(s.tobytes() for s in sets),
                ], names=["doc_id", "cluster", "blocks", "brief", "members"])
    return run


def _confirmed_links(least: int, percent: int):
    """Spanning links of each pair of blocks; a pair already tied through others is not compared again."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["cluster", "low", "high"]):
            ids = group.column("doc_id").to_numpy()
            sets = [np.frombuffer(x, dtype=np.uint64) for x in group.column("members").to_pylist()]
            briefs = fixed_rows(group.column("brief"), "u1", TREES * DEPTH)
            block = group.column("block").to_numpy()
            agreement = np.zeros((len(ids), len(ids)), dtype=np.uint16)
            for at in range(0, len(ids), 64):
                agreement[at:at + 64] = (briefs[at:at + 64, None, :] == briefs[None, :, :]).sum(axis=2, dtype=np.uint16)
            pairs = np.triu(agreement >= least, 1)
            if group.column("low")[0] != group.column("high")[0]:
                pairs &= block[:, None] != block[None, :]
            left, right = np.nonzero(pairs)
            order = np.argsort(-agreement[left, right].astype(np.int32), kind="stable")
            root = np.arange(len(ids))
            a, b = [], []
            for i, j in zip(left[order].tolist(), right[order].tolist()):
                if root[i] == root[j]:
                    continue
                x, y = sets[i], sets[j]
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    continue
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    root[root == root[j]] = root[i]
                    a.append(ids[i])
                    b.append(ids[j])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(x, type=pa.int64()) for x in (a, b)], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` (integral, not null) and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links) and ``kept`` (whether the document is
    the one that stands for its group). Null, empty and blank texts have empty sets and stay alone;
    a text shorter than ``width`` words is one shingle. Repeated rows share their group, and each of
    them is kept if the id is. An empty table gives an empty result. Letters other than A-Z keep their case.
    """
    least = _slack(percent / 100)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    marks = cut(texts.mapInArrow(_fingerprints(width),
                                 "doc_id long, n_shingles long, set_key binary, signature binary, brief binary"))
    full = marks.where("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    stands = (full.join(classes.select("doc_id", "set_key"), ["doc_id", "set_key"], "left_semi")
              .select("doc_id", "signature", "brief"))
    forest = (stands.select("doc_id", "brief", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
              .select("doc_id", "tree", "brief",
                      F.col("signature").substr(F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH)).alias("place")))
    order = ["tree", "place", "doc_id"]
    possible = (forest.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(_possible_links(least), "a long, b long"))
    clusters = components(possible).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = (clusters.join(sizes, "cluster").withColumnRenamed("id", "doc_id")
               .join(stands.select("doc_id", "brief"), "doc_id"))
    split = (texts.join(members, "doc_id")
             .mapInArrow(_sets(width), "doc_id long, cluster long, blocks int, brief binary, members binary")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    task = ["cluster", "low", "high"]
    confirmed = (split.select("doc_id", "brief", "members", "block", *task)
                 .repartition(*task).sortWithinPartitions(*task)
                 .mapInArrow(_confirmed_links(least, percent), "a long, b long"))
    groups = components(confirmed).withColumnRenamed("id", "doc_id")
    named = (classes.join(groups, "doc_id", "left")
             .select("set_key", "copies", F.coalesce("component", "doc_id").alias("component_id"), "doc_id")
             .where("copies > 1 or component_id != doc_id").select("set_key", "component_id"))
    return (marks.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
