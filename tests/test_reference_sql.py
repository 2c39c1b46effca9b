"""Every query with reference SQL returns exactly what that SQL states, at sf0.01 and
on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tempest.plans import history, lines, live, readings, sensor_days, words
from tests.reference import compare, duckdb_over


def _pairs():
    out = []
    for module in (readings, lines, words, sensor_days, live, history):
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.endswith("_SPARK_SQL"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, attr), id=attr[:-4].lower()))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path


@pytest.fixture(scope="module")
def duck(sf_dir):
    return duckdb_over(sf_dir)


@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_reference_sql(spark, sf_dir, duck, query, sql):
    df = query(spark, sf_dir)
    cur = duck.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert df.columns == duck_cols
    problem = compare(df.collect(), duck_rows)
    assert problem is None, problem
