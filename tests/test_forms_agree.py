"""Table-expression and SQL forms of the same job give the same rows; changelogs fold to their tables."""

import os

import pytest

from tempest.plans import lines, readings
from tests.reference import compare


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("table_form,sql_form", [
    (readings.tumble_count_avg, readings.tumble_count_avg_sql),
    (readings.udaf_avg, readings.udaf_avg_sql),
    (readings.udf_hash, readings.udf_hash_sql),
    (readings.udtf_split, readings.udtf_split_sql),
    (readings.table_select_where, lambda s, d: readings.sql_select_where(s, d, sensor="sensor_1")),
    (lines.csv_table_group_count_avg_table, lines.csv_table_group_count_avg),
])
def test_table_and_sql_forms_agree(spark, sf, table_form, sql_form):
    a, b = table_form(spark, sf), sql_form(spark, sf)
    assert a.columns == b.columns
    assert compare(a.collect(), b.collect()) is None


def _fold(log, key, value_cols):
    table = {}
    for r in sorted(log, key=lambda r: (r["seq"], r["is_add"])):
        if r["is_add"]:
            table[r[key]] = tuple(r[c] for c in value_cols)
        else:
            assert table.pop(r[key])[0] == r[value_cols[0]]
    return table


def test_csv_changelog_folds_to_the_table(spark, sf):
    folded = _fold(lines.csv_table_changelog(spark, sf).collect(), "id", ["lines", "cnt", "avg_temp"])
    table = {r["id"]: (r["lines"], r["cnt"], r["avg_temp"]) for r in lines.csv_table_group_count_avg(spark, sf).collect()}
    assert folded.keys() == table.keys()
    for k, (n, c, a) in table.items():
        assert folded[k][:2] == (n, c)
        assert (a is None and folded[k][2] is None) or folded[k][2] == pytest.approx(a)


def test_retract_changelog_folds_to_group_count_avg(spark, sf):
    folded = _fold(readings.retract_changelog(spark, sf).collect(), "sensor_id", ["cnt", "avg_temp"])
    table = {r["sensor_id"]: (r["cnt"], r["avg_temp"]) for r in readings.group_count_avg(spark, sf).collect()}
    assert folded.keys() == table.keys()
    assert all(folded[k][0] == table[k][0] and folded[k][1] == pytest.approx(table[k][1]) for k in table)
