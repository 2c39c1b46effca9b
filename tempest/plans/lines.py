"""Jobs over raw reading lines (``sensor_lines``) and broker frames (``sensor_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.text import double_text, split_keep_leading, utf16_length
from tempest.operators.latest import compact_topic
from tempest.operators.scan import SUM_BEFORE, running
from tempest.plans.common import lines_chunking
from tempest.sources.lines import bad_lines, good_lines, parse_reading_lines
from tempest.sources.tables import read_table
from tempest.plans.common import duckdb_double_text, duckdb_jvm_split, duckdb_parsed_lines


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "sensor_lines", spread=True)


def line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw line's length in UTF-16 code units."""
    return _lines(spark, base_dir).select("line_offset", utf16_length("value").alias("length"))


def line_fields(spark: SparkSession, base_dir: str, sep: str = ",") -> DataFrame:
    """Each raw line's comma-separated fields, one row per field."""
    return _lines(spark, base_dir).select(
        "line_offset", F.posexplode(split_keep_leading("value", sep)).alias("position", "field")
    ).select("line_offset", F.col("position").cast("int"), "field")


def lines_with_prefix(spark: SparkSession, base_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Raw lines starting with ``prefix`` exactly (no trimming, case-sensitive)."""
    return _lines(spark, base_dir).filter(F.col("value").startswith(prefix)).select("line_offset", "value")


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line with its parse: typed fields for good lines, a reason for bad ones."""
    return parse_reading_lines(_lines(spark, base_dir))


def ingest_sensor_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from good lines; :func:`quarantine_lines` holds the rest."""
    return good_lines(parsed_lines(spark, base_dir)).select(
        F.col("line_offset").alias("seq"), "id", "timestamp", "temperature")


def quarantine_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that did not parse, with their position and reason."""
    return bad_lines(parsed_lines(spark, base_dir)).select("line_offset", "file_name", "line_no", "value", "reason")


def ingest_quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines read, good, empty and bad, and the offset range, to watch feed quality."""
    p = parsed_lines(spark, base_dir)
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good"),
        F.count(F.when(F.col("reason") == "empty", 1)).alias("empty"),
        F.count(F.when(F.col("reason").isNotNull() & (F.col("reason") != "empty"), 1)).alias("bad"),
        F.min("line_offset").alias("first_offset"), F.max("line_offset").alias("last_offset"))


CSV_TABLE_COUNT_AVG_SPARK_SQL = """
SELECT id, count(*) AS lines,
       count(CASE WHEN NOT isnan(temperature) THEN 1 END) AS cnt,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temp
FROM {view}
GROUP BY id
"""


def csv_table_group_count_avg(spark: SparkSession, base_dir: str, view: str = "sensor_csv") -> DataFrame:
    """Count and mean per id over the CSV reading files registered as a typed table.

    The table form is :func:`csv_table_group_count_avg_table`; this SQL form over
    the named view gives the same rows.
    """
    register_csv_table(spark, base_dir, view)
    return spark.sql(CSV_TABLE_COUNT_AVG_SPARK_SQL.format(view=view))


def register_csv_table(spark: SparkSession, base_dir: str, view: str = "sensor_csv") -> None:
    """Register good lines as a named table ``(seq, id, timestamp, temperature)``."""
    ingest_sensor_file(spark, base_dir).createOrReplaceTempView(view)


def csv_table_group_count_avg_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-expression form of :func:`csv_table_group_count_avg`: lines, numeric count and mean per id."""
    t = ingest_sensor_file(spark, base_dir)
    num = ~F.isnan("temperature")
    return t.groupBy("id").agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(num, 1)).alias("cnt"),
                               F.avg(F.when(num, F.col("temperature"))).alias("avg_temp"))


def csv_table_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-id (lines, cnt, avg_temp) table as a retraction changelog over good lines
    in line order: an id's first line adds its row, every later line retracts the
    old row and adds the new one. Folding it gives :func:`csv_table_group_count_avg`."""
    t = ingest_sensor_file(spark, base_dir)
    num = ~F.isnan("temperature")
    t = t.withColumns({"__num": num.cast("long"), "__v": F.when(num, F.col("temperature")).otherwise(F.lit(0.0))})
    r = running(t, ["id"], ["seq"], {"lines": ("count", "seq"), "cnt": ("sum", "__num"), "__s": ("sum", "__v"), "__before": (SUM_BEFORE, "__v")},
                lines_chunking(t, "seq"))
    new = F.struct(F.lit(True).alias("is_add"), F.col("lines"), F.col("cnt"),
                   F.when(F.col("cnt") > 0, F.col("__s") / F.col("cnt")).alias("avg_temp"))
    p_cnt = F.col("cnt") - F.col("__num")
    old = F.struct(F.lit(False).alias("is_add"), (F.col("lines") - 1).alias("lines"), p_cnt.alias("cnt"),
                   F.when(p_cnt > 0, F.col("__before") / p_cnt).alias("avg_temp"))
    change = F.when(F.col("lines") == 1, F.array(new)).otherwise(F.array(old, new))
    return (r.select("seq", "id", F.explode(change).alias("c"))
            .select("seq", "c.is_add", "id", F.col("c.lines").cast("bigint").alias("lines"),
                    F.col("c.cnt").cast("bigint").alias("cnt"), "c.avg_temp"))


def csv_file_sink(spark: SparkSession, base_dir: str, sensor: str = "sensor_6") -> DataFrame:
    """Rows the CSV sink writes for one sensor; :func:`tempest.sinks.files.write_csv` writes them."""
    return ingest_sensor_file(spark, base_dir).filter(F.col("id") == F.lit(sensor)).select(
        "seq", "id", "temperature")


def kafka_record_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record strings of parsed lines, published without a key."""
    r = ingest_sensor_file(spark, base_dir)
    value = F.concat(F.lit("SensorReading{id='"), F.col("id"), F.lit("', timestamp="),
                     F.col("timestamp").cast("string"), F.lit(", temperature="),
                     double_text("temperature"), F.lit("}"))
    return r.select("seq", value.alias("value"))


# -- broker frames ---------------------------------------------------------------


def _messages(spark, base_dir):
    return read_table(spark, base_dir, "sensor_messages", spread=True)


def parsed_messages(spark: SparkSession, base_dir: str, topic: str = "sensor") -> DataFrame:
    """Messages of one topic with a value, decoded and parsed as reading lines."""
    m = _messages(spark, base_dir).filter((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    return parse_reading_lines(m.withColumn("text", F.col("value").cast("string")), "text")


def ingest_kafka_readings(spark: SparkSession, base_dir: str, topic: str = "sensor") -> DataFrame:
    """Typed readings from the values of one topic, with their broker position."""
    return good_lines(parsed_messages(spark, base_dir, topic)).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "id", "timestamp", "temperature")


def quarantine_messages(spark: SparkSession, base_dir: str, topic: str = "sensor") -> DataFrame:
    """Messages of one topic whose value did not parse, with position and reason."""
    return bad_lines(parsed_messages(spark, base_dir, topic)).select(
        "kafka_partition", "kafka_offset", "kafka_ts", F.col("text").alias("value"), "reason")


def kafka_csv_relay(spark: SparkSession, base_dir: str, sensor: str = "sensor_6") -> DataFrame:
    """``id,temperature`` payloads of one sensor's good messages, for an output topic."""
    r = ingest_kafka_readings(spark, base_dir).filter(F.col("id") == F.lit(sensor))
    return r.select("kafka_partition", "kafka_offset",
                    F.concat_ws(",", F.col("id"), double_text("temperature")).alias("value"))


def topic_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: did a consumer see every offset exactly once, and what did it see?

    ``messages``; ``first_offset`` and ``last_offset``; ``missing``, offsets in
    that range with no message; ``repeated``, messages whose offset was already seen; ``retried``, keyed messages repeating the key
    and value of an earlier message in the partition (producer retries);
    ``tombstones`` and ``unkeyed`` messages.
    """
    m = _messages(spark, base_dir)
    per_payload = (m.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
                   .groupBy("topic", "kafka_partition", "key", "value").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("topic", "kafka_partition").agg(F.sum(F.col("n") - 1).alias("retried")))
    base = m.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_distinct("kafka_offset").alias("__distinct"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("unkeyed"))
    return (base.join(per_payload, ["topic", "kafka_partition"], "left")
            .select("topic", "kafka_partition", "messages", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("__distinct")).alias("missing"),
                    (F.col("messages") - F.col("__distinct")).alias("repeated"),
                    F.coalesce(F.col("retried"), F.lit(0)).alias("retried"), "tombstones", "unkeyed"))


def compacted_topic_latest(spark: SparkSession, base_dir: str, topic: str = "sensor") -> DataFrame:
    """The compacted view of a keyed topic: last value per (partition, key), deletes removed."""
    return compact_topic(_messages(spark, base_dir), topic)


# -- Reference SQL (DuckDB, views named after the tables) --------------------------


_UTF16_LEN = "CAST(length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)"

LINE_LENGTHS_SQL = f"SELECT line_offset, {_UTF16_LEN.format(s='value')} AS length FROM sensor_lines"

LINE_FIELDS_SQL = f"""WITH t AS (SELECT line_offset, {duckdb_jvm_split('value', ',')} AS fs FROM sensor_lines)
SELECT line_offset, CAST(unnest(range(len(fs))) AS INTEGER) AS position, unnest(fs) AS field
FROM t WHERE len(fs) > 0"""

LINES_WITH_PREFIX_SQL = "SELECT line_offset, value FROM sensor_lines WHERE starts_with(value, 'sensor_1')"

INGEST_SENSOR_FILE_SQL = f"""WITH {duckdb_parsed_lines('sensor_lines')}
SELECT line_offset AS seq, id, timestamp, temperature FROM good"""

INGEST_QUALITY_BY_FILE_SQL = f"""WITH {duckdb_parsed_lines('sensor_lines')}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'empty') AS empty,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'empty') AS bad,
       min(line_offset) AS first_offset, max(line_offset) AS last_offset
FROM parsed GROUP BY file_name"""

CSV_TABLE_GROUP_COUNT_AVG_SQL = f"""WITH {duckdb_parsed_lines('sensor_lines')}
SELECT id, count(*) AS lines, count(*) FILTER (WHERE NOT isnan(temperature)) AS cnt,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temp
FROM good GROUP BY id"""

CSV_FILE_SINK_SQL = f"""WITH {duckdb_parsed_lines('sensor_lines')}
SELECT line_offset AS seq, id, temperature FROM good WHERE id = 'sensor_6'"""

KAFKA_RECORD_RELAY_SQL = f"""WITH {duckdb_parsed_lines('sensor_lines')}
SELECT line_offset AS seq, 'SensorReading{{id=''' || id || ''', timestamp=' || CAST(timestamp AS VARCHAR)
       || ', temperature=' || {duckdb_double_text('temperature')} || '}}' AS value FROM good"""

_MESSAGES = ("(SELECT kafka_partition, kafka_offset, kafka_ts, decode(value) AS value FROM sensor_messages "
             "WHERE topic = 'sensor' AND value IS NOT NULL) AS m")

INGEST_KAFKA_READINGS_SQL = f"""WITH {duckdb_parsed_lines(_MESSAGES)}
SELECT kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, id, timestamp, temperature FROM good"""

KAFKA_CSV_RELAY_SQL = f"""WITH {duckdb_parsed_lines(_MESSAGES)}
SELECT kafka_partition, kafka_offset, id || ',' || {duckdb_double_text('temperature')} AS value
FROM good WHERE id = 'sensor_6'"""

COMPACTED_TOPIC_LATEST_SQL = """WITH w AS (
  SELECT kafka_partition, key, arg_max(value, kafka_offset) AS value, max(kafka_offset) AS kafka_offset,
         arg_max(kafka_ts, kafka_offset) AS kafka_ts, arg_max(value IS NULL, kafka_offset) AS deleted
  FROM sensor_messages WHERE topic = 'sensor' AND key IS NOT NULL GROUP BY kafka_partition, key
)
SELECT kafka_partition, decode(key) AS key, decode(value) AS value, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts
FROM w WHERE NOT deleted"""

TOPIC_OFFSET_AUDIT_SQL = """WITH r AS (
  SELECT topic, kafka_partition, sum(n - 1) AS retried FROM (
    SELECT topic, kafka_partition, key, value, count(*) AS n FROM sensor_messages
    WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL) GROUP BY ALL
), b AS (
  SELECT topic, kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
         max(kafka_offset) AS last_offset, count(DISTINCT kafka_offset) AS d,
         count(*) FILTER (WHERE value IS NULL) AS tombstones, count(*) FILTER (WHERE key IS NULL) AS unkeyed
  FROM sensor_messages GROUP BY ALL
)
SELECT b.topic, b.kafka_partition, messages, first_offset, last_offset, last_offset - first_offset + 1 - d AS missing, messages - d AS repeated,
       CAST(coalesce(retried, 0) AS BIGINT) AS retried, tombstones, unkeyed
FROM b LEFT JOIN r USING (topic, kafka_partition)"""
