"""The chunked scan must equal a plain per-key window for every chunk width."""

import random

import pytest
from pyspark.sql import functions as F

from tempest.operators.scan import Chunking, plan_chunking, running, trailing


def _rows(n=300, keys=4, seed=7):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 10 * n), n)
    # key "hot" holds about half of the rows, like a hot sensor
    return [(s, "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(keys)}",
             round(rnd.uniform(-10, 40), 1)) for s in seqs]


@pytest.mark.parametrize("width", [None, 1, 7, 50, 10_000])
def test_running_matches_sequential(spark, width):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    ch = Chunking("seq", width)
    out = running(df, ["k"], ["seq"], {
        "cnt": ("count", "v"), "s": ("sum", "v"), "mx": ("max", "v"), "mn": ("min", "v"),
        "first": ("first", "v"), "prev": ("prev", "v"),
        "mxs": ("max", F.struct(F.col("v"), -F.col("seq"))),
    }, ch)
    got = {r["seq"]: r for r in out.collect()}
    state = {}
    for seq, k, v in sorted(rows):
        st = state.setdefault(k, {"cnt": 0, "s": 0.0, "mx": None, "mn": None, "first": v, "prev": None,
                                  "mxs": None})
        prev = st["prev"]
        st["cnt"] += 1
        st["s"] += v
        st["mx"] = v if st["mx"] is None else max(st["mx"], v)
        st["mn"] = v if st["mn"] is None else min(st["mn"], v)
        st["mxs"] = (v, -seq) if st["mxs"] is None else max(st["mxs"], (v, -seq))
        r = got[seq]
        assert r["cnt"] == st["cnt"]
        assert r["s"] == pytest.approx(st["s"])
        assert r["mx"] == st["mx"] and r["mn"] == st["mn"]
        assert r["first"] == st["first"]
        assert r["prev"] == prev
        assert tuple(r["mxs"]) == st["mxs"]
        st["prev"] = v


@pytest.mark.parametrize("width", [None, 1, 7, 50])
def test_exclusive_running_without_keys(spark, width):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    out = running(df, [], ["seq"], {"m": ("max", "v"), "c": ("count", "v")}, Chunking("seq", width),
                  inclusive=False)
    got = {r["seq"]: (r["m"], r["c"]) for r in out.collect()}
    best, n = None, 0
    for seq, _, v in sorted(rows):
        assert got[seq] == (best, n)
        best = v if best is None else max(best, v)
        n += 1


@pytest.mark.parametrize("width,k", [(None, 2), (1, 2), (5, 9), (40, 9), (3, 0)])
def test_trailing_matches_sequential(spark, width, k):
    rows = _rows(250)
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    out = trailing(df, ["k"], ["seq"], "v", k, Chunking("seq", width))
    got = {r["seq"]: (r["trail_sum"], r["trail_cnt"], r["trail_num"]) for r in out.collect()}
    hist = {}
    for seq, key, v in sorted(rows):
        h = hist.setdefault(key, [])
        h.append(v)
        win = h[-(k + 1):]
        s, c, number = got[seq]
        assert number == len(h)
        assert c == len(win)
        assert s == pytest.approx(sum(win))


def test_each_busy_key_is_cut_by_its_own_rows(spark):
    rows = [(i, "busy") for i in range(1000)] + [(i, "calm") for i in range(0, 100_000, 2000)] + [(5, None)]
    df = spark.createDataFrame(rows, "seq long, k string")
    plan = plan_chunking(df, "seq", 100, key="k")
    assert plan.hot_keys == (("busy", 100),)
    got = {(r["k"], r["seq"]): r["n"] for r in running(df, ["k"], ["seq"], {"n": ("count", "seq")}, plan).collect()}
    assert len(got) == len(rows)
    assert all(got["busy", i] == i + 1 for i in range(1000))
    assert got["calm", 98_000] == 50 and got[None, 5] == 1
