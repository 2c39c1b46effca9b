"""A changelog's consumer that deletes by whole row is left with the current table; no row is lost to a null key."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tempest.operators.rolling import retract_changelog
from tempest.operators.scan import Chunking, running, trailing
from tempest.streaming.jobs import _version_before


@pytest.mark.parametrize("chunking", [None, Chunking("seq", 7)])
def test_every_retraction_equals_the_row_it_removes(spark, chunking):
    rows = [(i, f"s{i % 3}", 1000 + i, ((i * 37) % 101) / 10 - 3.3) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
    left = Counter()
    for r in sorted(retract_changelog(df, chunking).collect(), key=lambda r: (r["seq"], r["is_add"])):
        row = (r["sensor_id"], r["cnt"], r["avg_temp"])
        left[row] += 1 if r["is_add"] else -1
        assert left[row] >= 0
    assert sorted(k[0] for k, n in left.items() if n) == ["s0", "s1", "s2"]


def test_null_keys_give_the_same_rows_in_chunks(spark):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else f"k{i % 2}", float(i)) for i in range(40)],
                               "seq long, k string, v double")
    count = {"n": ("count", "seq"), "before": ("sum_before", "v"), "prev": ("prev", "v")}
    plain, cut = (sorted(map(tuple, running(df, ["k"], ["seq"], count, c).collect()), key=lambda r: r[0])
                  for c in (None, Chunking("seq", 6)))
    assert plain == cut and len(cut) == 40
    plain, cut = (sorted(map(tuple, trailing(df, ["k"], ["seq"], "v", 2, c).collect()), key=lambda r: r[0])
                  for c in (None, Chunking("seq", 6)))
    assert plain == cut and len(cut) == 40


def test_only_a_missing_table_counts_as_no_earlier_version(spark, tmp_dir):
    assert _version_before(spark, f"{tmp_dir}/none", 3) is None
    assert _version_before(spark, tmp_dir, 3) is None
    with open(f"{tmp_dir}/part-0.parquet", "wb") as f:  # deliberately corrupted file
        f.write(b"not a parquet file")
    with pytest.raises(Exception) as error:
        _version_before(spark, tmp_dir, 3)
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
