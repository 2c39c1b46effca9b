"""Readers for raw files: literal rows, text lines, headerless CSV reading files.

Reading files are parsed with the strict line rules of
:mod:`tempest.sources.lines` rather than a CSV reader's own coercions, so
a file read here and the same lines read from a table or a topic give the
same readings and the same quarantine.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.sources.lines import good_lines, parse_reading_lines


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str | T.StructType) -> DataFrame:
    """A typed table from given values (always with a declared schema)."""
    return spark.createDataFrame(list(rows), schema)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: file name, 1-based line number, value.

    Line numbers follow the file's own order (read position within the file);
    numbering is a window per file, so one file is numbered by one task.
    """
    lines = (spark.read.text(path)
             .withColumn("file_name", F.input_file_name())
             .withColumn("__pos", F.monotonically_increasing_id()))
    w = Window.partitionBy("file_name").orderBy("__pos")
    return lines.select("file_name", F.row_number().over(w).cast("int").alias("line_no"), "value")


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of text files landing under ``path``, as a stream (oldest file first)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumn("file_name", F.input_file_name())


def register_reading_files(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Register headerless ``id,seconds,temperature`` files as a typed table ``view``.

    The table has the declared columns ``(file_name, id, timestamp, temperature)``;
    bad lines are left out (see :func:`tempest.sources.lines.bad_lines` for them).
    """
    raw = spark.read.text(path).withColumn("file_name", F.input_file_name())
    table = good_lines(parse_reading_lines(raw)).select("file_name", "id", "timestamp", "temperature")
    table.createOrReplaceTempView(view)
    return table
