"""Physical-plan checks: native jobs stay in the JVM, scans are pruned and filtered,
and chunked scans never gather a whole key or the whole input into one partition."""

import contextlib
import io
import os

import pytest

from tempest.operators.scan import CONF_ROWS_PER_CHUNK
from tempest.plans import lines, readings, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("query", [
    readings.group_count_avg, readings.jump_alerts, readings.tumble_count_avg, readings.allowed_lateness,
    readings.udf_hash, readings.udtf_split, readings.top2_distinct, readings.session_count,
    readings.count_window_avg, lines.ingest_sensor_file, lines.compacted_topic_latest, words.batch_word_count,
    words.stream_word_count, words.approx_top_words, readings.daily_fleet_summary,
])
def test_native_jobs_have_no_python_nodes(spark, sf, query):
    plan = plan_of(query(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, sf):
    plan = plan_of(readings.group_count_avg(spark, sf))
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,ts:bigint,temperature:double>" in plan
    assert "IsNotNull(ts)" in plan and "IsNotNull(temperature)" in plan
    plan = plan_of(readings.table_select_where(spark, sf))
    assert "EqualTo(sensor_id,sensor_1)" in plan


@pytest.fixture()
def small_chunks(spark):
    spark.conf.set(CONF_ROWS_PER_CHUNK, "300")
    yield
    spark.conf.unset(CONF_ROWS_PER_CHUNK)


@pytest.mark.parametrize("query", [readings.jump_alerts, readings.keyed_running_sum, readings.rolling_max_by,
                                   readings.count_window_avg, readings.session_count])
def test_chunked_keyed_scans_never_use_a_single_partition(spark, sf, small_chunks, query):
    plan = plan_of(query(spark, sf))
    assert "__chunk" in plan
    assert "SinglePartition" not in plan


def test_chunked_global_watermark_gathers_only_the_chunk_table(spark, sf, small_chunks):
    plan = plan_of(readings.watermark_bounded(spark, sf))
    # the only single-partition step is the carry over per-chunk maxima
    singles = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(singles) <= 1


@pytest.mark.parametrize("query", [readings.gather_result, readings.latest_temp_hash, readings.tumble_sum,
                                   readings.event_time_min_by, readings.keyed_map, readings.readings_per_minute])
def test_grouped_jobs_aggregate_by_hash(spark, sf, query):
    assert "SortAggregate" not in plan_of(query(spark, sf))


@pytest.mark.parametrize("query", [readings.daily_fleet_summary, readings.rising_alerts])
def test_reports_read_one_frame_without_python_or_joins(spark, sf, query):
    plan = plan_of(query(spark, sf))
    assert not any(node in plan for node in (*PYTHON_NODES, "Join"))
