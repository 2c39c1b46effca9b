"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, up to a limit of copies. A document's
expected number of copies is its source's target over its source's size, times its own
preference where one is given. Whole copies are certain. The rest is an inclusion chance:
documents are ranked by random odds over inclusion odds, and the lowest ranks are taken until
the words still missing are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.durable import cut

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
RANK_CELLS = 1 << 14


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of (``source``, ``source_size``).

    Sources ordered by code point, null last, take the ``weights`` in turn. A target stops at ``most``
    times its source's size and the excess is shared by weight among the others. With the sources
    ordered by the level at which each is full, the common level follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1))
    ranked = weighed.withColumn("limit", most * F.col("source_size").cast("double"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    levels = (ranked.withColumn("total", F.sum("source_size").over(everything))
              .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.col("open"))
              .withColumn("fits", F.col("level") * F.col("weight") <= F.col("limit")))
    common = F.max(F.when(F.col("fits"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(common, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_COPIES,
                preference: str | None = None, seed: int = 7) -> DataFrame:
    """How many copies of each document a mix by source weights takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. ``preference`` may name a
    positive number column that raises or lowers a document's chance against others of its source.
    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its
    source's), ``copies`` (0 to ``most``) and ``taken`` (words taken, copies counted). The random numbers
    are a hash of ``doc_id`` and ``seed``, so reruns agree. Null sources form one source; null and blank
    texts have size 0 and take nothing; repeated rows count each by itself; an empty table gives an empty result.
    """
    liked = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    rows = cut(docs.select(F.col("doc_id").cast("long"), "source", word_count().alias("size"), liked.alias("liked")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size") * F.col("liked")).alias("liked_size"))
    targets = cut(source_targets(sizes.select("source", "source_size"), weights, most)
                  .join(sizes.select(F.col("source").alias("own"), "liked_size"), F.expr("source <=> own")).drop("own"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    named = targets.withColumnRenamed("source", "own")
    expected = (rows.join(named, F.expr("source <=> own"), "left").drop("own")
                .withColumn("expected", F.least(F.lit(float(most)), F.coalesce(
                    F.col("liked") * F.col("target") / F.nullif(F.col("liked_size"), F.lit(0)), F.lit(0.0))))
                .withColumn("certain", F.floor(F.col("expected") + 1e-9))
                .withColumn("chance", F.greatest(F.col("expected") - F.col("certain"), F.lit(0.0)))
                .withColumn("random", uniform)
                .withColumn("odds", F.when((F.col("chance") > 0) & (F.col("size") > 0),
                                           F.col("random") / (1 - F.col("random")) * (1 - F.col("chance")) / F.col("chance")))
                .withColumn("cell", F.floor(F.col("odds") / (1 + F.col("odds")) * RANK_CELLS)))
    cells = expected.groupBy("source", "cell").agg(
        F.sum(F.when(F.col("cell").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
        F.sum(F.col("size") * F.col("certain")).alias("sure"), F.first("target").alias("target"))
    by_source = Window.partitionBy("source")
    upto = by_source.orderBy(F.col("cell").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    border = (cells.withColumn("missing", F.col("target") - F.sum("sure").over(by_source))
              .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
              .where("cell is not null and before < missing")
              .groupBy("source").agg(F.max("cell").alias("last_cell"), F.max("before").alias("before"),
                                     F.first("missing").alias("missing")).withColumnRenamed("source", "own"))
    placed = expected.join(border, F.expr("source <=> own"), "left").drop("own")
    within = Window.partitionBy("source").orderBy("odds", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = placed.where("cell = last_cell").withColumn(
        "extra", (F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2 <= F.col("missing")).cast("int"))
    rest = placed.where("cell is null or last_cell is null or cell != last_cell").withColumn(
        "extra", F.coalesce(F.col("cell") < F.col("last_cell"), F.lit(False)).cast("int"))
    copies = F.least(F.lit(most), F.col("certain") + F.col("extra")).cast("int")
    return last.unionByName(rest).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark, sf_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
