"""Exact top-k search by inner product as a Voronoi join.

Rows belong to the nearest of a few pivots. A small summary of each cell, the histogram of its rows'
distances to the pivot, bounds the products that a cell can reach and must reach. From these bounds follows which
cells can hold any of a query's top rows. Queries go to these cells only, each cell solves its part, and the
best rows of all parts are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.durable import cut
from tempest.llm.vector_duplicates import finite

PIVOTS = 16
BLOCK_ROWS = 4096
QUERY_ROWS = 16384
BINS = 64


def _nearest_pivot(pivots: np.ndarray):
    def run(frames):
        for frame in frames:
            if len(frame):
                vectors = np.array(frame["vector"].tolist(), dtype=np.float64)
                distance = np.sqrt(np.maximum(0, (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)))
                cell = distance.argmin(axis=1)
                yield pd.DataFrame({"vec_id": frame["vec_id"], "vector": frame["vector"], "query": frame["query"], "cell": cell,
                                    "distance": distance[np.arange(len(cell)), cell], "norm": np.sqrt((vectors**2).sum(axis=1))})
    return run


def needed_cells(pivots: np.ndarray, rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> list[tuple[int, int]]:
    """Pairs (query cell, data cell) where the data cell may hold a top-``k`` row of some query.

    ``rows`` has ``cell``, ``far`` (a distance to the pivot) and ``n`` (rows up to it, from the next nearer one);
    ``queries`` has ``cell``, ``far`` (largest distance) and ``norm`` (largest length)."""
    pairs = []
    radius = rows.groupby("cell")["far"].max()
    for cell, far, norm in zip(queries["cell"], queries["far"], queries["norm"]):
        middle = pivots @ pivots[cell]
        slack = far * np.sqrt((pivots**2).sum(axis=1))
        least = middle[rows["cell"]] - slack[rows["cell"]] - norm * rows["far"].to_numpy()
        order = np.argsort(-least)
        enough = np.searchsorted(np.cumsum(rows["n"].to_numpy()[order]), k + 1)
        floor = least[order[enough]] if enough < len(order) else -np.inf
        most = middle[radius.index] + slack[radius.index] + norm * radius.to_numpy()
        pairs += [(int(cell), int(c)) for c in radius.index[most >= floor - 1e-6 * (1 + abs(floor) if np.isfinite(floor) else 0)]]
    return pairs


def _best_of_block(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        rows = rows.sort_values("vec_id")
        ids = rows["vec_id"].to_numpy()
        data = np.array(rows["vector"].tolist(), dtype=np.float64)
        parts = []
        for at in range(0, len(queries), 512):
            asked = queries.iloc[at:at + 512]
            own = asked["query_id"].to_numpy()
            vectors = np.array(asked["asked"].tolist(), dtype=np.float64)
            exact = np.abs(vectors).sum(axis=1).max() * np.abs(data).max() < 2**53
            scores = (vectors @ data.T if exact else vectors.astype(np.int64) @ data.astype(np.int64).T).astype(np.int64)
            itself = own[:, None] == ids[None, :]
            scores[itself] = np.iinfo(np.int64).min
            # All rows that reach the k-th score, then the first k of each query by score and id.
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), np.iinfo(np.int64).min)
            query, row = np.nonzero((scores >= least[:, None]) & ~itself)
            order = np.lexsort((row, -scores[query, row], query))
            query, row = query[order], row[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, row = query[best], row[best]
            parts.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[row], "score": scores[query, row]}))
        return pd.concat(parts)
    return run


def top_products(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of highest integer inner product for each row where ``is_query`` holds.

    Components become ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a query is no answer to itself. Vectors that are null, empty or hold null or non-finite
    components take no part, nor do those whose width differs from the most frequent one. With fewer than ``k``
    other rows all are returned; an empty table gives an empty result. Needs a unique ``vec_id``.
    """
    whole = vectors.where(finite()).select(F.col("vec_id").cast("long"), is_query.alias("query"), F.transform(
        "embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))
    width = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    whole = whole.where(F.size("vector") == width["width"])
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").collect()
    pivots = np.array([r["vector"] for r in sample], dtype=np.float64)
    placed = cut(whole.mapInPandas(_nearest_pivot(pivots), "vec_id long, vector array<long>, query boolean, cell int, distance double, norm double"))
    step = float(placed.agg(F.max("distance")).first()[0]) / BINS or 1.0
    rows = placed.groupBy("cell", F.ceil(F.col("distance") / step).alias("bin")).agg(F.count("*").alias("n"), F.max("distance").alias("far")).toPandas()
    queries = placed.where("query").groupBy("cell").agg(F.max("distance").alias("far"), F.max("norm").alias("norm")).toPandas()
    pairs = needed_cells(pivots, rows, queries, k)
    if not pairs:
        return vectors.sparkSession.createDataFrame([], result)
    blocks = {int(c): -(-int(n) // BLOCK_ROWS) for c, n in rows.groupby("cell")["n"].sum().items()}
    targets = vectors.sparkSession.createDataFrame([(q, c, b) for q, c in pairs for b in range(blocks[c])], "cell int, to int, block int")
    count = F.create_map(*[F.lit(x) for item in blocks.items() for x in item])
    shares = -(-placed.where("query").count() // QUERY_ROWS)
    asked = (placed.where("query").join(F.broadcast(targets), "cell")
             .select(F.col("to").alias("cell"), "block", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int").alias("share"),
                     F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")))
    data = placed.select("cell", F.pmod(F.xxhash64("vec_id"), count[F.col("cell")]).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "vec_id", "vector")
    task = ["cell", "block", "share"]
    parts = (asked.groupBy(*task).cogroup(data.groupBy(*task))
             .applyInPandas(_best_of_block(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 best products for every twentieth row of ``embeddings``, against all rows."""
    return top_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
