"""The trie of all conversation beginnings: what conversations share, and what sharing saves.

A node is a distinct sequence of first turns. Its 128-bit digest is a running sum over the turns' hashes, so
even a very long conversation is digested in parallel chunks. Conversations are dealt to shards. A shard numbers its
digests by a minimal perfect hash, scatters each node's counts into flat arrays and adds them up from the deepest
turns to the root through an array of parent slots. A node's values enter one shard only, that of its smallest conversation,
so the shards' sums add up, however many conversations begin alike.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.durable import cut
from tempest.llm.mixing import word_count
from tempest.llm.slot_table import SlotTable
from tempest.operators.scan import plan_chunking, running

SHARD_ROWS = 1 << 15
# Turns of one conversation that a shard takes at once.
SEGMENT_TURNS = 1 << 13
_BEFORE_ALL = -(1 << 62)
_PARTS = "high long, low long, leaves long, saved long, depth long, up_high long, up_low long, conv_id long, parent_conv_id long, n_convs long, n_children long"


def _half(value: Column, upper: bool) -> Column:
    return F.shiftrightunsigned(value, 32) if upper else value.bitwiseAND(F.lit(0xFFFFFFFF))


def _joined(a: Column, b: Column) -> Column:
    return F.shiftleft(a, 32).bitwiseOR(b.bitwiseAND(F.lit(0xFFFFFFFF)))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth: the digest (``high``, ``low``) of its first ``depth`` turns, that of one turn
    fewer (``up_high``, ``up_low``), and the words of the last one. Depth 0 is the root."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(F.lit(1), role, text).alias("first"),
        F.xxhash64(F.lit(2), role, text).alias("second"), word_count().alias("words"))
    chunking = replace(plan_chunking(rows, "turn", key="conv_id"), column="at")
    rows = rows.withColumn("at", F.coalesce("turn", F.lit(_BEFORE_ALL)))
    order = ["at", "first", "second"]
    rows = running(rows, ["conv_id"], order, {"depth": ("count", F.lit(1))}, chunking).withColumn("depth", F.col("depth").cast("long"))
    a, b = F.xxhash64("depth", "first", "second"), F.xxhash64("second", "depth", "first")
    lanes = {"a1": _half(a, True), "a2": _half(a, False), "b1": _half(b, True), "b2": _half(b, False)}
    rows = running(rows.withColumns(lanes), ["conv_id"], order, {f"sum_{k}": ("sum", k) for k in lanes}, chunking)
    s, own = {k: F.col(f"sum_{k}") for k in lanes}, {k: F.col(k) for k in lanes}
    paths = rows.select("conv_id", "depth", _joined(s["a1"], s["a2"]).alias("high"), _joined(s["b1"], s["b2"]).alias("low"),
                        _joined(s["a1"] - own["a1"], s["a2"] - own["a2"]).alias("up_high"),
                        _joined(s["b1"] - own["b1"], s["b2"] - own["b2"]).alias("up_low"), "words")
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("high"), zero.alias("low"), none.alias("up_high"), none.alias("up_low"), zero.alias("words"))
    return cut(paths.unionByName(roots))


def _nodes(paths: DataFrame) -> DataFrame:
    """Each distinct digest once, with its conversations, children and its parent's smallest conversation."""
    same = ("depth", "up_high", "up_low", "words")
    counts = paths.groupBy("high", "low").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.min(c).alias(c) for c in same])
    children = (counts.where("depth > 0").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = cut(counts.join(children, ["high", "low"], "left").fillna(0, ["n_children"]))
    parents = nodes.where("n_children > 0").select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["up_high", "up_low"], "left")


def _later_segments(paths: DataFrame, values: DataFrame, segment: int) -> DataFrame:
    """For the last node of each full segment of a long conversation, the values of all its later segments."""
    number = F.expr(f"(depth - 1) div {segment}")
    own = (values.where(F.col("depth") > segment).groupBy("conv_id", number.alias("segment"))
           .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    ends = paths.where((F.col("depth") > 0) & (F.col("depth") % segment == 0)).withColumn("segment", F.expr(f"depth div {segment}"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("segment"), F.col("depth").asc_nulls_first())
    both = own.unionByName(ends.drop("words"), allowMissingColumns=True)
    return both.withColumns({c: F.coalesce(F.sum(c).over(order), F.lit(0)) for c in ("leaves", "saved")}).where("depth is not null").drop("segment")


def _add_up(segment: int):
    """Sums of ``leaves`` and ``saved`` over the subtrees of one shard's nodes."""
    def run(shard: pa.Table) -> pa.Table:
        column = {c: shard.column(c).to_numpy() for c in ("high", "low", "depth", "leaves", "saved")}
        high, low = column["high"].view(np.uint64), column["low"].view(np.uint64)
        order = np.lexsort((low, high))
        distinct = order[np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))]
        table = SlotTable(high[distinct], low[distinct])
        slot = table.find(high, low)
        sums = {c: np.zeros(len(table), dtype=np.int64) for c in ("leaves", "saved")}
        for name, total in sums.items():
            np.add.at(total, slot, column[name])
        depth = np.zeros(len(table), dtype=np.int64)
        depth[slot] = column["depth"]
        parent = np.full(len(table), -1, dtype=np.int64)
        up = [shard.column(c).fill_null(0).to_numpy()[distinct].view(np.uint64) for c in ("up_high", "up_low")]
        parent[slot[distinct]] = table.find(*up)
        parent[(depth == 0) | ((depth > 1) & ((depth - 1) % segment == 0))] = -1
        by_depth = np.argsort(-depth, kind="stable")
        for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
            level = level[parent[level] >= 0]
            for total in sums.values():
                np.add.at(total, parent[level], total[level])
        # Rows that own their node carry its facts; one more row of a node that others own carries its sums alone.
        owned = shard.column("n_convs").is_valid().to_numpy()
        has_owner = np.zeros(len(table), dtype=bool)
        has_owner[slot[owned]] = True
        rows = np.concatenate([np.flatnonzero(owned), distinct[~has_owner[slot[distinct]]]])
        facts = shard.take(pa.array(rows))
        for name, total in sums.items():
            facts = facts.set_column(facts.schema.get_field_index(name), name, pa.array(total[slot[rows]]))
        return facts.select([c.split()[0] for c in _PARTS.split(", ")])
    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS,
                segment: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the node at which each conversation ends.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``conversations`` may add the
    ids of conversations that have no turn. Nodes are known by their digest (``high``, ``low``) and hold ``depth``,
    ``conv_id`` (the smallest that begins so), ``parent_conv_id`` (the parent's, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself included) and ``saved_tokens``: the words that need
    not be computed again if each node's last turn is kept for all conversations sharing it, summed over the subtree.
    The second table gives ``conv_id``, ``high`` and ``low``.

    Null turn numbers come first; turns with equal numbers are ordered by a hash of their content. Null roles and
    texts count as empty. Repeated rows are turns of their own. Rows without a conv_id take no part. Without any
    conversation both tables are empty.
    """
    paths = conversation_paths(turns, conversations)
    size = paths.agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("longest")).first()
    shards = 1 + 2 * size["n"] // shard_rows
    values = _nodes(paths).withColumns({"leaves": (F.col("n_children") == 0).cast("long"),
                                        "saved": (F.col("n_convs") - 1) * F.col("words")}).drop("words")
    zero = F.lit(0).cast("long")
    rows = values.unionByName(paths.drop("words").withColumns({"leaves": zero, "saved": zero}).withColumn("owner", F.col("conv_id"))
                              .drop("conv_id"), allowMissingColumns=True)
    if (size["longest"] or 0) > segment:
        rows = rows.unionByName(_later_segments(paths, values, segment).withColumnRenamed("conv_id", "owner"), allowMissingColumns=True)
    shard = F.pmod(F.xxhash64(F.coalesce("owner", "conv_id"), F.expr(f"(depth - 1) div {segment}")), F.lit(shards))
    parts = rows.groupBy(shard.alias("shard")).applyInArrow(_add_up(segment), _PARTS)
    facts = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children")
    nodes = parts.groupBy("high", "low").agg(*[F.max(c).alias(c) for c in facts], F.sum("leaves").alias("n_leaves"),
                                             F.sum("saved").alias("saved_tokens"))
    ends = paths.groupBy("conv_id").agg(F.max_by("high", "depth").alias("high"), F.max_by("low", "depth").alias("low"))
    return nodes, ends
