"""Hard negatives against sorting all rows, and the packed tree against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempest.llm import hard_negatives as module
from tempest.llm.box_tree import HIGHEST, LOWEST, BoxTree, Wanted
from tempest.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, rank int, score string"


def sorted_negatives(ids, labels, vectors, anchors, positives=5, negatives=10):
    rows = []
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        scores = scores.tolist()
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            rows += [(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:negatives])]
    return sorted(tuple(int(x) for x in row) for row in rows)


@pytest.mark.parametrize("reach", [1, 300_000])
def test_negatives_equal_sorting(spark, monkeypatch, reach):
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(module, "BLOCK_ROWS", 300)
    random = np.random.default_rng(3)
    n = 3000
    labels = np.where(random.random(n) < 0.4, 0, random.integers(0, 6, n))
    vectors = np.round(random.standard_normal((n, 6)) + labels[:, None] / 4, 1) * reach
    vectors[:300] = vectors[0]
    rows = [(i, v.tolist(), int(k), 0, "") for i, (v, k) in enumerate(zip(vectors, labels))]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 150 == 0)
    whole = np.floor(256 * vectors).astype(np.int64)
    assert sorted(map(tuple, got.collect())) == sorted_negatives(np.arange(n), labels, whole, range(0, n, 150))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, 0, ""), (1, [1.0, 0.0], 1, 0, ""), (2, [0.5, 9.0], 2, 0, ""), (2, [0.5, 9.0], 2, 0, ""), (3, [0.5], 2, 0, ""),
            (4, None, 2, 0, ""), (5, [0.5, None], 2, 0, ""), (6, [0.5, nan], 2, 0, ""), (7, [0.5, inf], 2, 0, ""), (8, [0.5, 0.0], None, 0, ""),
            (9, [], 2, 0, ""), (10, [0.95, 0.0], 3, 0, ""), (11, [0.5, 0.0], 3, 0, ""), (None, [0.5, 0.0], 3, 0, "")]
    table = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 11, 65536, 32768)]
    assert hard_negatives(table, F.col("vec_id") == 99).count() == 0
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_tree_finds_the_best_in_a_window():
    random = np.random.default_rng(4)
    vectors = random.integers(-50, 50, (20_000, 5)).astype(float)
    tree, ids = BoxTree(np.arange(20_000), vectors), np.arange(20_000)
    for query in random.integers(-50, 50, (20, 5)).astype(float):
        scores = vectors @ query
        wanted = [Wanted(LOWEST, HIGHEST, 7), Wanted(100, 900, 12), Wanted(10**9, HIGHEST, 3)]
        tree.search(query, wanted, 5)
        for w in wanted:
            fits = ids[(scores >= w.low) & (scores <= w.high) & (ids != 5)]
            assert w.ids.tolist() == fits[np.lexsort((fits, -scores[fits]))][:w.k].tolist()
