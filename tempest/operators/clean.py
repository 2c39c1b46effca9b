"""Reading hygiene: the clean-reading rule and the wrong-clock rule.

Clean readings have a non-null event time and a non-null, non-NaN temperature;
rows that share a ``seq`` are copies of one delivery and count once. Kept
readings are clean readings whose event time lies no more than 30 days before
and no more than one hour after their arrival: anything outside is a sensor
clock error (milliseconds instead of seconds, zero, far future).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.sources.tables import deal

CLOCK_MAX_LAG_S = 30 * 86400
CLOCK_MAX_LEAD_S = 3600
_MICROS = 1_000_000


def valid_reading(ts: str = "ts", temperature: str = "temperature") -> Column:
    """Predicate of a usable reading: event time and a real temperature."""
    return F.col(ts).isNotNull() & F.col(temperature).isNotNull() & ~F.isnan(F.col(temperature))


def dedup_seq(df: DataFrame, seq: str = "seq", tasks: int | None = None) -> DataFrame:
    """One row per ``seq``; replayed deliveries are identical copies.

    A task holds all its distinct rows in memory. ``tasks`` sets their number, see
    :func:`tempest.sources.tables.reduce_tasks`; by default the session's settings do.

    Hash-partitions on ``seq`` first: with about 1% copies a map-side combine
    saves nothing. Copies are identical, so the non-floating columns serve as
    hash-aggregate keys and floating columns are taken with ``first`` - grouping
    keys would normalize ``-0.0`` to ``0.0``, and a ``first`` over strings would
    force a sort-based aggregate.
    """
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    keys = [c for c in df.columns if c not in floating]
    hashed = deal(df, tasks, seq)
    if not floating:
        return hashed.distinct()
    agg = hashed.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floating])
    return agg.select(*df.columns)


def clean_readings(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Valid readings, each delivery once. Filters run before the dedup shuffle."""
    return dedup_seq(df.filter(valid_reading()), seq)


def plausible_clock(ts: str = "ts", arrival: str = "arrival_ts",
                    max_lag_s: int = CLOCK_MAX_LAG_S, max_lead_s: int = CLOCK_MAX_LEAD_S) -> Column:
    """Event time within [arrival - max_lag, arrival + max_lead], exactly.

    Compared in integer microseconds without multiplying ``ts`` (which may be a
    wild value), so no overflow is possible: ``ts >= ceil((a - lag) / 1e6)`` and
    ``ts <= floor((a + lead) / 1e6)``.
    """
    a = F.unix_micros(F.col(arrival))
    lo = F.ceil((a - max_lag_s * _MICROS) / F.lit(_MICROS)).cast("bigint")
    hi = F.floor((a + max_lead_s * _MICROS) / F.lit(_MICROS)).cast("bigint")
    t = F.col(ts)
    return (t >= lo) & (t <= hi)


def kept_readings(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Clean readings with a plausible clock."""
    return dedup_seq(df.filter(valid_reading() & plausible_clock()), seq)


def event_time(ts: str = "ts") -> Column:
    """Event time in epoch seconds as a timestamp."""
    return F.timestamp_seconds(F.col(ts))


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds, by arithmetic - independent of the session time zone."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def utc_day_of(timestamp: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return utc_day(F.unix_seconds(c))
