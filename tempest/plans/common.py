"""Loading and preparing the reading tables shared by the jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import clean as clean_mod
from tempest.operators.scan import Chunking, plan_chunking, rows_per_chunk_setting
from tempest.sources.tables import read_table, reduce_tasks


def raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def clean(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Clean readings: valid values, each delivery once.

    With ``columns`` only those (and ``seq``) are kept before deduplicating, so
    the scan reads no other column; copies are identical, so this dedups the same.
    """
    raw = raw_readings(spark, base_dir)
    return clean_mod.dedup_seq(_project(raw.filter(clean_mod.valid_reading()), columns), tasks=reduce_tasks(raw))


def reading_tasks(spark: SparkSession, base_dir: str) -> int | None:
    """Number of tasks for a shuffle of all readings, see :func:`tempest.sources.tables.reduce_tasks`."""
    return reduce_tasks(raw_readings(spark, base_dir))


def valid(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Valid readings without removing replayed copies.

    For results that identical copies cannot change - distinct values, the
    latest row by seq, maxima - this saves the deduplication shuffle.
    """
    return _project(raw_readings(spark, base_dir).filter(clean_mod.valid_reading()), columns)


def valid_kept(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Valid readings with a plausible clock, copies not removed (see :func:`valid`)."""
    raw = raw_readings(spark, base_dir).filter(clean_mod.valid_reading() & clean_mod.plausible_clock())
    return _project(raw, columns)


def kept(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Clean readings with a plausible sensor clock (optionally only ``columns``)."""
    raw = raw_readings(spark, base_dir)
    usable = raw.filter(clean_mod.valid_reading() & clean_mod.plausible_clock())
    return clean_mod.dedup_seq(_project(usable, columns), tasks=reduce_tasks(raw))


def _project(df: DataFrame, columns) -> DataFrame:
    if not columns:
        return df
    return df.select(*dict.fromkeys(["seq", *columns]))


def seq_chunking(spark: SparkSession, base_dir: str) -> Chunking:
    """Chunks of arrival order for a scan over all readings at once (or over few large keys),
    sized from the raw table (one cheap aggregate over ``seq``)."""
    return plan_chunking(raw_readings(spark, base_dir).select("seq"), "seq")


def sensor_chunking(spark: SparkSession, base_dir: str) -> Chunking:
    """Chunks of arrival order for per-sensor scans: only sensors that alone exceed a chunk are cut."""
    chunking = plan_chunking(raw_readings(spark, base_dir).select("seq", "sensor_id"), "seq", key="sensor_id")
    return replace(chunking, tasks=reading_tasks(spark, base_dir))


def ts_chunking(spark: SparkSession, base_dir: str) -> Chunking:
    """Chunks of event time over readings with a plausible clock."""
    raw = raw_readings(spark, base_dir)
    chunking = plan_chunking(raw.filter(clean_mod.plausible_clock()).select("ts", "sensor_id"), "ts", key="sensor_id")
    return replace(chunking, tasks=reduce_tasks(raw))


def lines_chunking(lines: DataFrame, id_col: str) -> Chunking:
    """Chunks of line ids; a line holds many tokens, so chunks hold fewer lines."""
    per_chunk = max(1, rows_per_chunk_setting(lines.sparkSession) // 16)
    return plan_chunking(lines.select(id_col), id_col, per_chunk)




# -- DuckDB reference SQL shared by the per-query reference statements --------
# Views carry the table names; each statement gives a query's result directly.

CLEAN_READINGS_CTE = """clean AS (
  SELECT DISTINCT ON (seq) seq, sensor_id, ts, temperature, arrival_ts
  FROM sensor_readings
  WHERE ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)"""

KEPT_READINGS_CTE = CLEAN_READINGS_CTE + """,
kept AS (
  SELECT * FROM clean
  WHERE CAST(ts AS HUGEINT) * 1000000 >= epoch_us(arrival_ts) - 2592000000000
    AND CAST(ts AS HUGEINT) * 1000000 <= epoch_us(arrival_ts) + 3600000000
)"""

# Lateness classes against 15 s windows, 2 s delay, 60 s lateness.
CLASSIFIED_CTE = KEPT_READINGS_CTE + """,
marks AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         ts - (((ts % 15) + 15) % 15) + 15 AS end_s
  FROM kept
),
classified AS (
  SELECT *, (to_timestamp(end_s) AT TIME ZONE 'UTC') AS window_end,
         CASE WHEN wm IS NULL OR wm < end_s THEN 'on_time'
              WHEN wm < end_s + 60 THEN 'refire' ELSE 'late' END AS class
  FROM marks
)"""

# Java-style text of a double for the values these tables hold.
def duckdb_double_text(x: str) -> str:
    return (f"CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' "
            f"WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' ELSE CAST({x} AS VARCHAR) END")


# JVM String.split of column s on a one-character literal separator.
def duckdb_jvm_split(s: str, sep: str) -> str:
    esc = sep if sep in " ,_" else "\\" + sep
    stripped = f"regexp_replace({s}, '({esc})+$', '')"
    return (f"CASE WHEN {s} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, '{sep}') END")


# Good lines of sensor_lines (or any relation with line_offset, value) per the parse rules.
def duckdb_parsed_lines(source: str) -> str:
    return f"""b AS (
  SELECT *, regexp_replace(regexp_replace(value, '^' || chr(65279), ''), '\\r$', '') AS body FROM {source}
),
f AS (SELECT *, string_split(body, ',') AS fs FROM b),
p AS (SELECT *, trim(fs[1]) AS f1, trim(fs[2]) AS f2, trim(fs[3]) AS f3 FROM f),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts_v,
    CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE)
         WHEN regexp_full_match(lower(f3), '[+-]?nan') THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(lower(f3), '\\+?infinity') THEN 'Infinity'::DOUBLE
         WHEN lower(f3) = '-infinity' THEN '-Infinity'::DOUBLE END AS temp_v
  FROM p
),
parsed AS (
  SELECT *, CASE WHEN body = '' THEN 'empty' WHEN len(fs) < 3 THEN 'too_few_fields' WHEN f1 = '' THEN 'empty_id'
                 WHEN ts_v IS NULL THEN 'bad_timestamp' WHEN temp_v IS NULL THEN 'bad_temperature' END AS reason
  FROM typed
),
good AS (
  SELECT *, f1 AS id, ts_v AS timestamp, temp_v AS temperature FROM parsed WHERE reason IS NULL
)"""
