"""Forecasts beat the plain mean and use no reading of their day; corrected hours replace only what changed."""

import os

from pyspark.sql import functions as F

from tempest import cli
from tempest.plans import history, lines, sensor_days


def _forecasts(df):
    return {(r["sensor_id"], r["hour_start"]): r["forecast"] for r in df.collect()}


def test_forecast_beats_the_mean_without_looking_ahead(spark, data_dir, tmp_dir):
    sf = os.path.join(data_dir, "sf0.01")
    errors = history.forecast_error(spark, sf).first()
    assert errors["forecast_error"] <= errors["mean_error"] / 2
    rows = history.next_day_forecast(spark, sf)
    day = rows.agg(F.min("hour_start")).first()[0]
    changed = F.when(F.col("ts") >= int(day.timestamp()), F.col("temperature") + 500).otherwise(F.col("temperature"))
    spark.read.parquet(f"{sf}/sensor_readings.parquet").withColumn("temperature", changed).write.parquet(f"{tmp_dir}/sensor_readings.parquet")
    forecasts = _forecasts(rows)
    assert forecasts == _forecasts(history.next_day_forecast(spark, tmp_dir))
    assert all(x is not None and x == x for x in forecasts.values()) and len(forecasts) % 24 == 0


def test_corrections_replace_only_changed_hours(spark, data_dir, tmp_dir):
    sf = os.path.join(data_dir, "sf0.001")
    cli.run(spark, "backfill_corrections", sf, tmp_dir, {})
    table = history.hourly_table(spark, os.path.join(tmp_dir, "hours"))
    before, after = ({(r["id"], r["hour_start"]): (r["cnt"], r["avg_temp"]) for r in rows.collect()} for rows in (table.before(1), table.latest()))
    changes = {(r["id"], r["hour_start"]): r for r in history.backfill_corrections(spark, sf).collect()}
    assert changes and after == before | {k: (r["new_cnt"], r["new_avg"]) for k, r in changes.items()}
    assert all((before.get(k) or (0, None)) == (r["old_cnt"], r["old_avg"]) for k, r in changes.items())


def test_merged_history_sets_bad_values_aside(spark, data_dir, tmp_dir):
    sf = os.path.join(data_dir, "sf0.001")
    cli.run(spark, "unified_reading_history", sf, tmp_dir, {})
    good = spark.read.parquet(f"{tmp_dir}/readings").agg(F.sum(F.expr("in_files + in_live + in_backfill"))).first()[0]
    bad = spark.read.parquet(f"{tmp_dir}/quarantine")
    values = spark.read.parquet(f"{sf}/sensor_lines.parquet").count() + spark.read.parquet(f"{sf}/sensor_messages.parquet").where(
        "value is not null and topic in ('sensor', 'sensor-backfill')").count()
    assert good + bad.count() == values and bad.where("reason is null or position is null").count() == 0


def test_offset_audit_counts_missing_and_repeated_offsets(spark, tmp_dir):
    sent = [(0, 5, "a", "1"), (0, 6, "a", "1"), (0, 6, "a", "1"), (0, 9, None, "2"), (1, 0, "b", None)]
    frames = spark.createDataFrame([("sensor", p, o, k, v) for p, o, k, v in sent], "topic string, kafka_partition int, kafka_offset long, key string, value string")
    frames = frames.select("topic", "kafka_partition", "kafka_offset", F.lit("2025-03-01").cast("timestamp").alias("kafka_ts"),
                           F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    frames.write.parquet(f"{tmp_dir}/sensor_messages.parquet")
    got = {r["kafka_partition"]: r for r in lines.topic_offset_audit(spark, tmp_dir).collect()}
    names = ("messages", "first_offset", "last_offset", "missing", "repeated", "retried", "tombstones", "unkeyed")
    assert [tuple(got[p][n] for n in names) for p in (0, 1)] == [(4, 5, 9, 2, 1, 2, 0, 1), (1, 0, 0, 0, 0, 0, 1, 0)]


def test_current_value_audit_on_written_out_rows(spark, tmp_dir):
    readings = [(1, "a", 1.0), (2, "a", 2.0), (3, "a", 3.0), (4, "a", 2.5), (5, "b", 7.0), (6, "c", 4.0), (7, "d", -0.0)]
    table = spark.createDataFrame([(s, k, 1_741_000_000 + s, t) for s, k, t in readings], "seq long, sensor_id string, ts long, temperature double")
    table.withColumn("arrival_ts", F.timestamp_seconds("ts")).write.parquet(f"{tmp_dir}/sensor_readings.parquet")
    stored = [("a", 2.0), ("b", 8.0), ("c", None), ("d", 0.0), ("retired", 1.0)]
    spark.createDataFrame(stored, "id string, temp double").write.parquet(f"{tmp_dir}/sensor_temp.parquet")
    got = sorted(map(tuple, sensor_days.current_value_audit(spark, tmp_dir).collect()))
    assert got == [("a", 2.0, 2.5, "stale", 2), ("b", 8.0, 7.0, "foreign", None), ("c", None, 4.0, "foreign", None), ("d", 0.0, 0.0, "current", 0)]


def test_merged_history_parses_each_value_once(spark, tmp_dir, capsys):
    # Made-up lines, some of them broken on purpose.
    values = ["S1,1741000000,-0.0", "s1 ,1741000000123,0.0", "s1,1741000000,0.0", "s2,1741000000,NaN", "s2,,1.0", "", None]
    files = [(i, "f", i, value) for i, value in enumerate(values)]
    spark.createDataFrame(files, "line_offset long, file_name string, line_no int, value string").write.parquet(f"{tmp_dir}/sensor_lines.parquet")
    sent = [("sensor", values[0]), ("sensor", values[0]), ("sensor", None), ("sensor-backfill", values[3]), ("sensor-backfill", "s3,5,2.5"), ("other", values[0])]
    messages = spark.createDataFrame([(topic, 0, i, value) for i, (topic, value) in enumerate(sent)], "topic string, kafka_partition int, kafka_offset long, value string")
    messages.withColumn("value", F.col("value").cast("binary")).write.parquet(f"{tmp_dir}/sensor_messages.parquet")
    merged = history.unified_reading_history(spark, tmp_dir).collect()
    assert sorted(map(tuple, merged)) == [("s1", 1741000000, 0.0, 3, 2, 0), ("s3", 5, 2.5, 0, 0, 1)]
    quarantined = history.quarantined_values(spark, tmp_dir).collect()
    bad = sorted((r["feed"], r["position"], r["reason"]) for r in quarantined)
    assert bad == [("in_backfill", "0:3", "no_finite_temperature"), ("in_files", "3", "no_finite_temperature"), ("in_files", "4", "bad_timestamp"),
                   ("in_files", "5", "empty"), ("in_files", "6", "bad_timestamp")]
    for query in (history.unified_reading_history, history.quarantined_values):
        capsys.readouterr()
        query(spark, tmp_dir).explain()
        # A timestamp and a temperature, of the files and of the messages.
        assert capsys.readouterr().out.count("try_cast") <= 4
