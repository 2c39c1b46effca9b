"""Column functions: JVM split, UTF-16 length, string hash, double text, line parsing."""

import pytest

from tempest.functions.hashing import jvm_string_hash, jvm_string_hash_fold
from tempest.functions.text import double_text, split_keep_leading, utf16_length
from tempest.functions.udfs import register_python_functions, register_sql_functions
from tempest.sources.lines import bad_lines, good_lines, parse_reading_lines


def test_split_like_the_jvm(spark):
    rows = [("a,,b,,",), (",a",), ("",), (",,",), ("a",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(split_keep_leading("s", ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a"]]


def test_utf16_length(spark):
    # made-up strings: a character outside the basic plane, a byte-order mark, a carriage return
    df = spark.createDataFrame([("a\U0001F600",), ("﻿x\r",), ("",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 3, 0]


def jvm_hash(s, factor):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    r = (h * factor) % 2**32
    return r - 2**32 if r >= 2**31 else r


@pytest.mark.parametrize("factor", [23, 1, 2**31 - 1, -7])
def test_string_hash_native_and_sql_agree(spark, factor):
    ids = ["sensor_1", "sensor_6", "sensor_7", "sensor_10", "", "a\U0001F600", "é", "x" * 40]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    register_sql_functions(spark)
    df.createOrReplaceTempView("ids")
    native = [r[0] for r in df.select(jvm_string_hash("id", factor)).collect()]
    fold = [r[0] for r in df.select(jvm_string_hash_fold("id", factor)).collect()]
    sql = [r[0] for r in spark.sql(f"SELECT hash_code(id, {factor}) FROM ids").collect()]
    assert native == fold == sql == [jvm_hash(i, factor) for i in ids]
    if factor == 23:
        assert native[:4] == [-1036124876, -1036124761, -1036124738, -2055098980]


def test_double_text(spark):
    vals = [25.0, -3.5, -0.0, 1e7, 1e-4, 0.001, float("nan"), float("inf"), 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(double_text("v")).collect()]
    assert got == ["25.0", "-3.5", "-0.0", "1.0E7", "1.0E-4", "0.001", "NaN", "Infinity", "0.30000000000000004"]


def test_registered_python_routes(spark):
    register_python_functions(spark)
    spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k string, v double").createOrReplaceTempView("kv")
    got = {r[0]: r[1] for r in spark.sql("SELECT k, mean_udaf(v) FROM kv GROUP BY k").collect()}
    assert got == {"a": 2.0, "b": 5.0}
    toks = spark.sql("SELECT * FROM split_words('sensor_10', '_')").collect()
    assert [(r["word"], r["length"]) for r in toks] == [("sensor", 6), ("10", 2)]


def test_line_parsing(spark):
    # made-up raw lines with the kinds of damage a feed shows
    lines = ["a,1,2.0,x", "a,1", "a,x,2.0", "", "﻿s_1, 17 ,-3.5e1\r", " , 5, 1", "s,5,nan", "s,5,-Infinity",
             "s,99999999999999999999,1", "s,5,1.", "S_2,5,25,3", "s;5;1"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_offset long, value string")
    parsed = parse_reading_lines(df)
    good = {r["line_offset"]: (r["id"], r["timestamp"], r["temperature"]) for r in good_lines(parsed).collect()}
    bad = {r["line_offset"]: r["reason"] for r in bad_lines(parsed).collect()}
    assert good[0] == ("a", 1, 2.0)
    assert good[4] == ("s_1", 17, -35.0)
    assert good[6][2] != good[6][2]
    assert good[7][2] == float("-inf")
    assert good[10] == ("S_2", 5, 25.0)
    assert bad == {1: "too_few_fields", 2: "bad_timestamp", 3: "empty", 5: "empty_id", 8: "bad_timestamp",
                   9: "bad_temperature", 11: "too_few_fields"}


def test_text_and_csv_files(spark, tmp_dir):
    import os

    from tempest.sources.files import literal_table, read_text_lines, register_reading_files
    path = os.path.join(tmp_dir, "readings")
    os.makedirs(path)
    # made-up reading file with one bad line
    with open(os.path.join(path, "h00.csv"), "w") as f:
        f.write("sensor_1,1547718199,35.8\nsensor_6,x,15.4\nsensor_7,1547718202,6.7\n")
    lines = read_text_lines(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3]
    table = register_reading_files(spark, path, "sensor_files")
    assert sorted(r["id"] for r in spark.sql("SELECT id FROM sensor_files").collect()) == ["sensor_1", "sensor_7"]
    assert table.count() == 2
    lit = literal_table(spark, [(1, 2, 3, 4)], "value int, b int, c int, d int")
    assert lit.count() == 1


@pytest.mark.parametrize("shards", [0, 4])
def test_user_table_aggregate_matches_native_top_k(spark, shards):
    from tempest.functions.udfs import table_aggregate, top_k_distinct_pandas
    from tempest.operators.topk import top_k_distinct
    from tests.fixtures import readings_df
    d = readings_df(spark)
    got = table_aggregate(d.select("seq", "sensor_id", "temperature"), ["sensor_id"], top_k_distinct_pandas(2),
                          "sensor_id string, rank int, temp double", salt_col="seq", shards=shards)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, top_k_distinct(d, 2).collect()))


def test_partition_map_opens_and_closes_one_resource_per_task(spark, tmp_dir):
    import glob
    import os

    from tempest.operators.partitioning import partition_tagged_map
    from tests.fixtures import readings_df

    class Marker:
        """Stand-in per-task resource: a file created on open and marked on close."""

        def __init__(self, task):
            self.path = os.path.join(tmp_dir, f"task-{task}-{os.getpid()}-{id(self)}")
            open(self.path, "w").close()

        def close(self):
            with open(self.path, "a") as f:
                f.write("closed")

    df = readings_df(spark).repartition(3)
    out = partition_tagged_map(df, Marker).collect()
    assert len(out) == 8
    markers = glob.glob(os.path.join(tmp_dir, "task-*"))
    assert len(markers) == df.rdd.getNumPartitions()
    assert all(open(m).read() == "closed" for m in markers)
