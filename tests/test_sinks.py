"""File sinks and replay-safe transports, with local stand-ins for external stores."""

import glob
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tempest.operators.clean import clean_readings
from tempest.operators.latest import upsert_current
from tempest.sinks import files, transports
from tempest.sources.tables import read_table
from tempest.streaming import jobs
from tests.test_streaming import _split_into_files


class FolderHash:
    """Stand-in hash store: each client appends its HSET batches to its own file in a folder."""

    def __init__(self, folder):
        self.path = os.path.join(folder, uuid.uuid4().hex + ".jsonl")

    def hset_many(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def _read_hash(folder):
    h = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.jsonl"))):
        for line in open(path):
            h.update(json.loads(line)["mapping"])
    return h


class FolderIndex:
    """Stand-in document index: documents by id, as files in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def bulk_index(self, index, docs):
        for doc_id, doc in docs:
            with open(os.path.join(self.folder, f"{index}-{doc_id}.json"), "w") as f:
                json.dump(doc, f)

    def close(self):
        pass


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_hash_sink_is_replay_safe(spark, sf):
    from tempest.plans.readings import latest_temp_hash
    folder = tempfile.mkdtemp(prefix="hash-")
    payload = latest_temp_hash(spark, sf)
    transports.write_hash(payload, "sensor_temp", lambda: FolderHash(folder))
    first = _read_hash(folder)
    transports.write_hash(payload, "sensor_temp", lambda: FolderHash(folder))
    assert _read_hash(folder) == first
    assert first == {r["field"]: r["value"] for r in payload.collect()}


def test_document_sink_is_replay_safe(spark, sf):
    from tempest.plans.readings import reading_documents
    folder = tempfile.mkdtemp(prefix="docs-")
    payload = reading_documents(spark, sf)
    transports.write_documents(payload, "sensor", lambda: FolderIndex(folder))
    transports.write_documents(payload, "sensor", lambda: FolderIndex(folder))
    assert len(os.listdir(folder)) == payload.count()


def test_csv_single_file_and_partitioned_writes(spark, sf):
    from tempest.plans.lines import csv_file_sink
    out = tempfile.mkdtemp(prefix="csv-")
    payload = csv_file_sink(spark, sf)
    files.write_csv(payload, os.path.join(out, "csv"), ["id", "temperature"])
    back = spark.read.schema("id string, temperature double").csv(os.path.join(out, "csv"))
    assert sorted(map(tuple, back.collect())) == sorted((r["id"], r["temperature"]) for r in payload.collect())
    assert not glob.glob(os.path.join(out, "csv", "_temporary"))
    files.write_single_file(payload, os.path.join(out, "single"))
    assert len(glob.glob(os.path.join(out, "single", "part-*"))) == 1
    readings = clean_readings(read_table(spark, sf, "sensor_readings"))
    files.write_partitioned_by_day(readings, os.path.join(out, "days"), F.timestamp_seconds("ts"))
    assert glob.glob(os.path.join(out, "days", "day=*"))


def test_dedup_tables_and_line_ingest(spark, sf):
    out = tempfile.mkdtemp(prefix="dedup-")
    raw = read_table(spark, sf, "sensor_readings")
    counts = files.write_dedup_tables(raw, os.path.join(out, "a"))
    assert counts == files.write_dedup_tables(raw, os.path.join(out, "b"))
    assert counts["clean"] == clean_readings(raw).count()
    assert counts["clean"] + counts["quarantine"] == raw.select("seq").distinct().count()
    lines = read_table(spark, sf, "sensor_lines")
    c = files.ingest_line_files(lines, os.path.join(out, "lines"))
    assert c["good"] + c["bad"] == lines.count()
    assert files.read_good_readings(spark, os.path.join(out, "lines")).count() == c["good"]


def test_streaming_upsert_equals_one_batch_upsert(spark, sf):
    base = tempfile.mkdtemp(prefix="upsert-")
    src, table, ckpt = (os.path.join(base, x) for x in ("in", "table", "ckpt"))
    initial = read_table(spark, sf, "sensor_temp")
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 4, "seq", last=2)
    q = jobs.latest_upsert_job(spark, src, table, initial, ckpt)
    q.awaitTermination(300)
    _split_into_files(os.path.join(sf, "sensor_readings.parquet"), src, 4, "seq", first=2)
    q = jobs.latest_upsert_job(spark, src, table, initial, ckpt)
    q.awaitTermination(300)
    got = sorted(map(tuple, jobs.current_table(spark, table).collect()), key=str)
    want = upsert_current(initial, clean_readings(read_table(spark, sf, "sensor_readings")))
    assert got == sorted(map(tuple, want.collect()), key=str)
