"""Word counts over text lines: batch totals, per-occurrence running counts, top-k.

Tokens come from splitting each line at single spaces with JVM split rules
(leading and inner empty tokens kept, trailing ones dropped); comparison is
exact, so case and code points matter and nothing is normalised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions.text import split_keep_leading
from tempest.operators.scan import Chunking, running

MERGE_GROUPS = 256


def tokens(lines: DataFrame, id_col: str = "line_id", value_col: str = "value", sep: str = " ") -> DataFrame:
    """One row per token: line id, 0-based position and word."""
    return lines.select(id_col, F.posexplode(split_keep_leading(value_col, sep)).alias("position", "word"))


def word_count(lines: DataFrame, value_col: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences per distinct token. Spark combines counts map-side, so a very
    frequent word sends one partial count per input partition, not every occurrence."""
    words = lines.select(F.explode(split_keep_leading(value_col, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(lines: DataFrame, chunking: Chunking | None = None, sep: str = " ") -> DataFrame:
    """At every token occurrence, that word's count so far in (line_id, position) order.

    A frequent word is split into chunks of line ids, so it never sits whole in one task.
    """
    t = tokens(lines, sep=sep).withColumn("position", F.col("position").cast("int"))
    out = running(t, ["word"], ["line_id", "position"], {"count": ("count", "line_id")}, chunking)
    return out.select("line_id", "position", "word", F.col("count").cast("bigint"))


def top_words(lines: DataFrame, k: int = 20, sep: str = " ") -> DataFrame:
    """The ``k`` most frequent words, ties broken by word in code-point order.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k rows);
    only those k rows are ranked in a single small window.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines, sep=sep).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def token_total(lines: DataFrame, value_col: str = "value", sep: str = " ") -> int:
    """Number of tokens over all lines (a narrow scan and one global sum)."""
    n = lines.agg(F.sum(F.size(split_keep_leading(value_col, sep)))).first()[0]
    return int(n or 0)


def frequent_words(lines: DataFrame, support: float = 0.003, sep: str = " ") -> DataFrame:
    """Words whose share of all tokens is at least ``support``, with their counts.

    Counts are exact and memory per task stays bounded: Spark's hash
    aggregation combines map-side and spills. The output holds at most
    ``1 / support`` rows.
    """
    threshold = support * token_total(lines, sep=sep)
    return (word_count(lines, sep=sep).filter(F.col("count") >= F.lit(threshold))
            .select("word", F.col("count").alias("est_count")))


def heavy_hitters(lines: DataFrame, counters: int = 1000, support: float = 0.002, sep: str = " ") -> DataFrame:
    """Frequent words with estimated counts, in one pass and in bounded memory whatever the vocabulary.

    Each task folds its words into one of Spark's frequent-item sketches. These merge in ``MERGE_GROUPS`` groups
    and then once more, so no task receives the sketches of all tasks. Over N tokens, an estimate is never too
    low and at most N / (counters + 1) too high, so every word holding ``support`` of the tokens is kept.
    """
    kept = 4 * counters
    most = min(kept, math.ceil(2 / support))
    words = lines.select(F.explode(split_keep_leading("value", sep)).alias("word"),
                         F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part"))
    parts = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {kept})").alias("sketch"),
                                      F.count(F.lit(1)).alias("n"))
    # Grouped by a constant, an empty table gives no sketch instead of a broken one.
    whole = parts.groupBy(F.lit("all").alias("part")).agg(F.expr(f"approx_top_k_combine(sketch, {kept})").alias("sketch"),
                                                             F.sum("n").alias("n"))
    top = whole.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")))
    return top.filter(F.col("count") >= F.col("n") * support).select(F.col("item").alias("word"),
                                                                     F.col("count").alias("est_count"))
