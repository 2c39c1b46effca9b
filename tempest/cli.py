"""Run a job from the command line: input folder, output folder and parameters as arguments.

    python -m tempest.cli JOB --input DIR --output DIR [--param name=value ...] [--format parquet]
    python -m tempest.cli JOB --input DIR --target STORE.json
    python -m tempest.cli JOB --stream --input DIR --output DIR --checkpoint DIR [--continuous]

``--input`` is the folder holding the input tables (batch) or the folder new
files land in (``--stream``, for jobs that have a streaming form). Jobs whose results have a
prescribed layout write it (headerless CSV, a single file, day partitions,
readings plus quarantine); every other job writes its result table in
``--format``. No path, host or credential is built in.
"""

from __future__ import annotations

import argparse
import ast
import json
import os
from functools import partial

from tempest.plans import history, lines, live, readings, sensor_days, words
from tempest.session import build_session
from tempest.sinks import files, transports
from tempest.sources.tables import SCHEMAS, read_table

_MODULES = (readings, lines, words, sensor_days, live, history)


def _job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _param(text: str):
    key, _, raw = text.partition("=")
    try:
        value = ast.literal_eval(raw)
    except (ValueError, SyntaxError):
        value = raw
    return key, value


def run(spark, job: str, input_dir: str, output: str, params: dict, fmt: str = "parquet") -> dict:
    """Run ``job`` over ``input_dir`` and write its result below ``output``; returns a small report."""
    if job == "ingest_sensor_file":
        return files.ingest_line_files(read_table(spark, input_dir, "sensor_lines"), output)
    if job == "dedup_replayed_readings":
        return files.write_dedup_tables(read_table(spark, input_dir, "sensor_readings"), output)
    if job == "backfill_corrections":
        history.write_corrected_hours(spark, input_dir, output)
        return {"hours": os.path.join(output, "hours")}
    result = _job(job)(spark, input_dir, **params)
    if job == "unified_reading_history":
        result.write.mode("overwrite").format(fmt).save(os.path.join(output, "readings"))
        history.quarantined_values(spark, input_dir).write.mode("overwrite").format(fmt).save(os.path.join(output, "quarantine"))
        return {"output": output}
    if job == "csv_file_sink":
        files.write_csv(result, output, ["id", "temperature"])
    elif job == "gather_result":
        files.write_single_file(result, output, fmt)
    elif job == "hourly_sensor_stats":
        files.write_partitioned_by_day(result, output, "hour_start")
    else:
        result.write.mode("overwrite").format(fmt).save(output)
    return {"output": output}


def send(spark, job: str, input_dir: str, params: dict, target: dict) -> dict:
    """Run ``job`` and write its rows to the external store it is meant for.

    ``target`` holds ``name`` (of the hash, index, table or topic) and the settings of the store's client: ``host``
    and ``port`` of a hash store, ``hosts`` of a document index, ``url``, ``user`` and ``password`` of a
    database, ``servers`` of a message broker.
    """
    settings = dict(target)
    name = settings.pop("name")
    rows = _job(job)(spark, input_dir, **params)
    if job == "latest_temp_hash":
        transports.write_hash(rows, name, transports.redis_hash_client(**settings))
    elif job == "reading_documents":
        transports.write_documents(rows.drop("seq"), name, transports.elasticsearch_client(**settings))
    elif job == "jdbc_upsert_latest_temp":
        transports.upsert_jdbc(spark, rows, settings.pop("url"), name, "id", settings)
    elif job in ("kafka_record_relay", "kafka_csv_relay"):
        transports.publish(rows, settings["servers"], name)
    else:
        raise SystemExit(f"{job!r} has no external store; use --output")
    return {"target": name}


def _stream_jobs() -> dict:
    """Streaming jobs by the name of the batch job whose result they keep up to date.

    Each takes ``(spark, source, output, checkpoint, **parameters)``; ``source`` is the folder new files land in.
    """
    from tempest.sinks import guarded
    from tempest.streaming import jobs, serving, sessions
    from tempest.streaming import live as live_jobs

    def live_serving_stores(spark, source, output, checkpoint, current=None, hash=None, index=None, table=None, **kw):
        """``hash``, ``index`` and ``table`` name external stores as ``--target`` does; ``current`` is the folder of the current values."""
        stores = []
        if hash:
            stores.append(guarded.hash_store(hash.pop("name"), guarded.redis_newer_client(**hash)))
        if index:
            stores.append(guarded.index_store(index.pop("name"), transports.elasticsearch_client(**index)))
        if table:
            stores.append(guarded.table_store(spark, table.pop("url"), table.pop("name"), **table))
        known = spark.read.schema(SCHEMAS["sensor_temp"]).parquet(current) if current else None
        return serving.serving_stores_job(spark, source, output, checkpoint, known, tuple(stores), **kw)

    def event_time_min_by(spark, source, output, checkpoint, **kw):
        return jobs.event_time_min_by_job(spark, jobs.read_reading_stream(spark, source), output, checkpoint, **kw)

    def ingest_kafka_readings(spark, source, output, checkpoint, **kw):
        return jobs.ingest_frames_job(spark, jobs.read_frame_stream(spark, source), output, checkpoint, **kw)

    def kafka_csv_relay(spark, source, output, checkpoint, servers=None, target="sink_test", **kw):
        def publish_batch(batch, batch_id):
            if servers:
                transports.publish(batch, servers, target)
            else:
                batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id:012d}"))
        return jobs.relay_job(spark, jobs.read_frame_stream(spark, source), checkpoint, publish_batch, **kw)

    def stream_latest_upsert(spark, source, output, checkpoint, initial_table=None, **kw):
        schema = SCHEMAS["sensor_temp"]
        initial = spark.read.schema(schema).parquet(initial_table) if initial_table else spark.createDataFrame([], schema)
        return jobs.latest_upsert_job(spark, source, output, initial, checkpoint, **kw)

    return {
        "append_stream": jobs.append_stream_job,
        "count_window_avg": jobs.count_window_avg_job,
        "csv_table_group_count_avg": jobs.csv_table_group_count_avg_job,
        "dedup_replayed_readings": jobs.dedup_replayed_readings_job,
        "event_time_followups": jobs.event_time_followups_job,
        "event_time_min_by": event_time_min_by,
        "group_count_avg": jobs.group_count_avg_job,
        "ingest_kafka_readings": ingest_kafka_readings,
        "jump_alerts": jobs.jump_alerts_job,
        "kafka_csv_relay": kafka_csv_relay,
        "keyed_process": jobs.keyed_process_job,
        "keyed_running_count": jobs.keyed_running_count_job,
        "keyed_running_sum": partial(jobs.running_temperature_job, how="sum"),
        "late_side_output_stream": live_jobs.late_readings_job,
        "line_stream_running_stats": live_jobs.line_stats_job,
        "live_activity_sessions": sessions.activity_sessions_job,
        "live_day_histories": live_jobs.day_histories_job,
        "live_moving_average": live_jobs.moving_average_job,
        "live_serving_stores": live_serving_stores,
        "mergeable_avg": partial(jobs.tumble_agg_job, how="avg"),
        "rescale_shard_counts": live_jobs.shard_counts_job,
        "resume_from_checkpoint": jobs.group_count_avg_job,
        "retract_changelog": jobs.retract_changelog_job,
        "rising_alerts": jobs.rising_alerts_job,
        "rolling_max": jobs.running_temperature_job,
        "rolling_max_by": jobs.rolling_max_by_job,
        "rolling_reduce_max": partial(jobs.running_temperature_job, own_time=True),
        "rolling_reduce_min": partial(jobs.running_temperature_job, how="min", own_time=True),
        "sensor_online_status": live_jobs.online_status_job,
        "shard_running_count": jobs.shard_running_count_job,
        "side_output_low": jobs.side_output_job,
        "stream_latest_upsert": stream_latest_upsert,
        "stream_tumble_watermarked": jobs.tumble_watermarked_job,
        "stream_word_count": jobs.stream_word_count_job,
        "top2_changelog": live_jobs.top_two_job,
        "tumble_apply": partial(jobs.tumble_agg_job, how="apply"),
        "tumble_count": jobs.tumble_count_job,
        "tumble_sum": partial(jobs.tumble_agg_job, how="sum"),
    }


def run_stream(spark, job: str, source: str, output: str, checkpoint: str, params: dict,
               continuous: bool = False):
    """Start the streaming form of ``job``."""
    stream_jobs = _stream_jobs()
    if job not in stream_jobs:
        raise SystemExit(f"no streaming form of {job!r}; there is one of {', '.join(stream_jobs)}")
    return stream_jobs[job](spark, source, output, checkpoint, trigger_once=not continuous, **params)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--input", required=True)
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--output")
    place.add_argument("--target", help="JSON file naming an external store and how to reach it")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--stream", action="store_true")
    parser.add_argument("--checkpoint")
    parser.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"tempest-{args.job}")
    if args.stream:
        if not args.checkpoint or not args.output:
            raise SystemExit("--stream needs --checkpoint and --output")
        query = run_stream(spark, args.job, args.input, args.output, args.checkpoint,
                           dict(_param(p) for p in args.param), args.continuous)
        query.awaitTermination()
        print(json.dumps({"output": args.output, "batches": query.lastProgress and query.lastProgress["batchId"]}))
        return
    if args.target:
        with open(args.target) as settings:
            target = json.load(settings)
        print(json.dumps(send(spark, args.job, args.input, dict(_param(p) for p in args.param), target)))
        return
    report = run(spark, args.job, args.input, os.path.abspath(args.output) if "://" not in args.output
                 else args.output, dict(_param(p) for p in args.param), args.format)
    print(json.dumps(report))


if __name__ == "__main__":
    main()
