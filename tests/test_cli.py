"""The command-line runner writes each job's result in its prescribed layout."""

import glob
import os

import pytest

from tempest import cli
from tempest.operators.clean import clean_readings
from tempest.plans import readings
from tests.test_sinks import FolderHash, FolderIndex, _read_hash


def test_batch_jobs_write_their_layouts(spark, data_dir, tmp_dir):
    sf = os.path.join(data_dir, "sf0.001")
    cli.run(spark, "csv_file_sink", sf, os.path.join(tmp_dir, "csv"), {"sensor": "sensor_6"})
    assert glob.glob(os.path.join(tmp_dir, "csv", "part-*.csv"))
    counts = cli.run(spark, "ingest_sensor_file", sf, os.path.join(tmp_dir, "ingest"), {})
    assert counts["good"] > 0 and counts["bad"] > 0
    cli.run(spark, "gather_result", sf, os.path.join(tmp_dir, "single"), {})
    assert len(glob.glob(os.path.join(tmp_dir, "single", "part-*"))) == 1
    cli.run(spark, "hourly_sensor_stats", sf, os.path.join(tmp_dir, "hourly"), {})
    assert glob.glob(os.path.join(tmp_dir, "hourly", "day=*"))
    cli.run(spark, "jump_alerts", sf, os.path.join(tmp_dir, "jumps"), {"threshold": 10.0})
    assert spark.read.parquet(os.path.join(tmp_dir, "jumps")).count() > 0


TABLE_OF = {"stream_word_count": "text_lines", "ingest_kafka_readings": "sensor_messages", "kafka_csv_relay": "sensor_messages",
            "line_stream_running_stats": "sensor_lines"}


@pytest.mark.parametrize("job", sorted(cli._stream_jobs()))
def test_every_streaming_job_starts_and_writes(spark, data_dir, tmp_dir, job):
    source, output = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    table = os.path.join(data_dir, "sf0.001", f"{TABLE_OF.get(job, 'sensor_readings')}.parquet")
    if job == "csv_table_group_count_avg":
        lines = os.path.join(data_dir, "sf0.001", "sensor_lines.parquet")
        spark.read.parquet(lines).select("value").limit(400).coalesce(1).write.text(source)
    else:
        spark.read.parquet(table).limit(400).coalesce(1).write.parquet(source)
    query = cli.run_stream(spark, job, source, output, os.path.join(tmp_dir, "ckpt"), {})
    query.awaitTermination(300)
    assert query.exception() is None
    assert glob.glob(os.path.join(output, "**", "*.parquet"), recursive=True)


def test_jobs_reach_their_external_stores(spark, data_dir, tmp_dir, monkeypatch):
    sf = os.path.join(data_dir, "sf0.001")
    hashes, documents = os.path.join(tmp_dir, "hashes"), os.path.join(tmp_dir, "documents")
    os.makedirs(hashes)
    os.makedirs(documents)
    # Stand-ins for the stores' clients; the host names are made up for the test.
    monkeypatch.setattr(cli.transports, "redis_hash_client", lambda host: lambda: FolderHash(hashes))
    monkeypatch.setattr(cli.transports, "elasticsearch_client", lambda hosts: lambda: FolderIndex(documents))
    cli.send(spark, "latest_temp_hash", sf, {}, {"name": "sensor_temp", "host": "store"})
    assert _read_hash(hashes) == {r["field"]: r["value"] for r in readings.latest_temp_hash(spark, sf).collect()}
    cli.send(spark, "reading_documents", sf, {}, {"name": "sensor", "hosts": ["store"]})
    assert len(os.listdir(documents)) == readings.reading_documents(spark, sf).count()
    with pytest.raises(SystemExit):
        cli.send(spark, "jump_alerts", sf, {}, {"name": "sensor"})


def test_windows_follow_the_deduplicated_stream(spark, data_dir, tmp_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "sensor_readings.parquet")).limit(500)
    source, once, output = (os.path.join(tmp_dir, name) for name in ("in", "once", "out"))
    raw.union(raw).coalesce(1).write.parquet(source)
    cli.run_stream(spark, "dedup_replayed_readings", source, once, os.path.join(tmp_dir, "c1"), {}).awaitTermination(300)
    assert spark.read.parquet(once).count() == clean_readings(raw).count()
    spark.conf.set("tempest.stream.deduplicated", "true")
    try:
        for job in ("keyed_running_count", "tumble_count", "stream_tumble_watermarked", "rising_alerts", "keyed_process"):
            query = cli.run_stream(spark, job, once, os.path.join(output, job), os.path.join(tmp_dir, job), {})
            query.awaitTermination(300)
            assert query.exception() is None
    finally:
        spark.conf.unset("tempest.stream.deduplicated")
    counts = spark.read.parquet(os.path.join(output, "keyed_running_count"))
    assert counts.count() == clean_readings(raw).count()
