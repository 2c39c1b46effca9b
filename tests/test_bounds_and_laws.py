"""Queries without exact reference SQL, checked against brute force: error bounds of the
sketches, and the placement laws of the redistribution jobs."""

import math
import os
from collections import Counter

import pytest

from tempest.plans import readings, words
from tests.reference import duckdb_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    return os.path.join(data_dir, request.param)


def _exact_word_counts(duck):
    return dict(duck.execute(words.BATCH_WORD_COUNT_SQL).fetchall())


def test_frequent_words_within_bounds(spark, sf):
    duck = duckdb_over(sf)
    exact = _exact_word_counts(duck)
    n = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in words.approx_top_words(spark, sf).collect()}
    assert len(got) <= 1000
    assert {w for w, c in exact.items() if c >= 0.005 * n} <= got.keys()
    assert all(exact.get(w, 0) >= 0.001 * n for w in got)
    assert all(abs(c - exact[w]) <= 0.001 * n for w, c in got.items())


def test_distinct_sensors_per_day_within_bounds(spark, sf):
    duck = duckdb_over(sf)
    from tempest.plans.common import KEPT_READINGS_CTE
    exact = {d: (n, s) for d, n, s in duck.execute(
        f"WITH {KEPT_READINGS_CTE} SELECT CAST(to_timestamp(ts) AS DATE), count(*), count(DISTINCT sensor_id) "
        "FROM kept GROUP BY 1").fetchall()}
    got = {r["day"]: (r["readings"], r["approx_sensors"]) for r in readings.approx_distinct_sensors_daily(spark, sf).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[d][1] - exact[d][1]) / exact[d][1] for d in exact]
    assert all(got[d][0] == exact[d][0] for d in exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_bounds(spark, sf):
    duck = duckdb_over(sf)
    from tempest.plans.common import CLEAN_READINGS_CTE
    values = {}
    for sid, temp in duck.execute(f"WITH {CLEAN_READINGS_CTE} SELECT sensor_id, temperature FROM clean").fetchall():
        values.setdefault(sid, []).append(temp)
    got = readings.approx_temperature_quantiles(spark, sf).collect()
    assert {r["sensor_id"] for r in got} == values.keys()
    for r in got:
        vals = sorted(values[r["sensor_id"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def _raw_pairs(duck):
    return Counter(duck.execute("SELECT seq, sensor_id FROM sensor_readings").fetchall())


def test_partition_tagged_map_keeps_every_row(spark, sf):
    duck = duckdb_over(sf)
    df = readings.partition_tagged_map(spark, sf)
    rows = df.collect()
    tasks = df.rdd.getNumPartitions()
    assert Counter((r["seq"], r["sensor_id"]) for r in rows) == _raw_pairs(duck)
    assert all(0 <= r["task"] < tasks for r in rows)


def test_repartition_by_key_colocates_sensors(spark, sf):
    duck = duckdb_over(sf)
    rows = readings.repartition_by_key(spark, sf, 8).collect()
    assert Counter((r["seq"], r["sensor_id"]) for r in rows) == _raw_pairs(duck)
    placement = {}
    for r in rows:
        assert placement.setdefault(r["sensor_id"], r["partition"]) == r["partition"]
        assert 0 <= r["partition"] < 8


def test_repartition_even_balances_despite_skew(spark, sf):
    duck = duckdb_over(sf)
    n = 8
    rows = readings.repartition_even(spark, sf, n).collect()
    assert Counter((r["seq"], r["sensor_id"]) for r in rows) == _raw_pairs(duck)
    sizes = Counter(r["partition"] for r in rows)
    if len(rows) >= 1000 * n:
        assert all(0.9 * len(rows) / n <= sizes[p] <= 1.1 * len(rows) / n for p in range(n))


@pytest.mark.parametrize("counters", [20, 100])
def test_heavy_hitter_summaries_stay_within_their_error(spark, sf, counters):
    from tempest.operators.words import heavy_hitters
    from tempest.sources.tables import read_table
    exact = _exact_word_counts(duckdb_over(sf))
    n = sum(exact.values())
    support = 2.0 / (counters + 1)
    got = {r["word"]: r["est_count"] for r in heavy_hitters(read_table(spark, sf, "text_lines").repartition(4),
                                                            counters, support).collect()}
    bound = n / (counters + 1)
    assert len(exact) > 4 * counters
    assert all(exact[w] <= c <= exact[w] + bound for w, c in got.items())
    assert {w for w, c in exact.items() if c >= support * n} <= got.keys()


def test_no_lines_have_no_frequent_words(spark):
    from tempest.operators.words import heavy_hitters
    assert heavy_hitters(spark.createDataFrame([], "line_id long, value string")).collect() == []
