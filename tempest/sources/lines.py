"""Parsing raw ``id,seconds,temperature`` lines into typed readings.

A line is good when, after dropping one leading byte-order mark and one
trailing carriage return, splitting on commas gives at least three fields, the
first (trimmed of spaces) is non-empty, the second (trimmed) is an integer
within 64 bits, and the third (trimmed) is a decimal number with optional sign,
fraction and exponent, or NaN / Infinity in any case. Further fields are
ignored and ids keep their case. Every other line is rejected with a reason.
All of it is native column expressions, so parsing stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions.text import strip_bom_cr

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"^(?i)[+-]?(nan|infinity)\z"

# Reasons a line is set aside, in the order they are checked.
REASON_EMPTY = "empty"
REASON_FIELDS = "too_few_fields"
REASON_ID = "empty_id"
REASON_TIME = "bad_timestamp"
REASON_TEMPERATURE = "bad_temperature"


def parse_reading_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id``, ``timestamp``, ``temperature`` and ``reason`` to each line.

    ``reason`` is null for a good line; for a bad one the typed columns are null.
    Each step is its own projection: the optimizer does not inline a non-trivial
    expression into several uses, so the line is split and trimmed once.
    """
    keep = df.columns
    staged = df.withColumn("__body", strip_bom_cr(F.col(value_col)))
    staged = staged.withColumn("__fields", F.split(F.col("__body"), ",", -1))
    staged = staged.withColumns({
        "__n": F.size("__fields"),
        "__id": F.trim(F.get(F.col("__fields"), 0)),
        "__ts": F.trim(F.get(F.col("__fields"), 1)),
        "__temp": F.trim(F.get(F.col("__fields"), 2)),
    })
    t = F.col("__temp")
    staged = staged.withColumns({
        "__ts_val": F.when(F.col("__ts").rlike(INTEGER_PATTERN), F.col("__ts").try_cast("bigint")),
        "__temp_val": F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
                       .when(t.rlike(SPECIAL_PATTERN), _special_value(t)),
    })
    reason = (F.when(F.col("__body") == "", F.lit(REASON_EMPTY))
              .when(F.col("__n") < 3, F.lit(REASON_FIELDS))
              .when(F.col("__id") == "", F.lit(REASON_ID))
              .when(F.col("__ts_val").isNull(), F.lit(REASON_TIME))
              .when(F.col("__temp_val").isNull(), F.lit(REASON_TEMPERATURE)))
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return staged.select(*keep,
                         F.when(good, F.col("__id")).alias("id"),
                         F.when(good, F.col("__ts_val")).alias("timestamp"),
                         F.when(good, F.col("__temp_val")).alias("temperature"),
                         "reason")


def _special_value(text: Column) -> Column:
    lower = F.lower(text)
    return (F.when(lower.endswith("nan"), F.lit(float("nan")))
            .when(lower.startswith("-"), F.lit(float("-inf")))
            .otherwise(F.lit(float("inf"))))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Lines that parsed into a reading.

    Each line yields zero or one readings through ``inline`` - a flat-map - so the
    optimizer parses every line once instead of pushing the whole parse into a
    scan-side filter and evaluating it again for each output column.
    """
    return _select_by_reason(parsed, good=True)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside, with their reason."""
    return _select_by_reason(parsed, good=False)


def _select_by_reason(parsed: DataFrame, good: bool) -> DataFrame:
    typed = ["id", "timestamp", "temperature", "reason"]
    rest = [c for c in parsed.columns if c not in typed]
    item = F.struct(*[F.col(c) for c in typed])
    keep = F.col("reason").isNull() if good else F.col("reason").isNotNull()
    return parsed.select(*rest, F.inline(F.when(keep, F.array(item))))
