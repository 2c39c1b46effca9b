"""Ordered scans per key that never put a whole key into one task.

Running aggregates (counts, sums, maxima, the previous row, the first row) are
prefix scans over each key's rows in a given order. A plain window partitioned
by the key sends every row of a key to one task; with one sensor holding a
third of all rows that task holds a third of the data. Here the order is cut
into contiguous chunks of the first order column instead:

1. a window partitioned by ``(key, chunk)`` computes the scan inside each chunk;
2. a grouped aggregate reduces each ``(key, chunk)`` to one total row;
3. a window over that small table, partitioned by key and ordered by chunk,
   carries the totals of all earlier chunks;
4. a sort-merge join on ``(key, chunk)`` adds the carry to each row. The big
   side is already partitioned and sorted on those columns by step 1, so only
   the small carry table moves; nothing is broadcast on an estimate.

No task holds more than one chunk of one key. Only keys that alone exceed a
chunk are cut, each by its own row count; every other key is one chunk, so the
carry table has one row per key plus one per chunk of each hot key. When no key
exceeds a chunk, the plain per-key window is used, since no partition can then
exceed the chunk size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.sources.tables import deal

DEFAULT_ROWS_PER_CHUNK = 1_000_000
CONF_ROWS_PER_CHUNK = "tempest.scan.rowsPerChunk"
CHUNK = "__chunk"
_RN = "__rn"
_CNT = "__cnt"
_WIDTH = "__width"

# Chunks a table is cut into at most; larger tables get larger chunks.
MAX_CHUNKS = 100_000

SUM_BEFORE = "sum_before"

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow


@dataclass(frozen=True)
class Chunking:
    """How to cut an ordered column into contiguous chunks.

    ``width`` is in units of ``column`` and cuts every key alike. ``hot_keys``
    holds a ``(key, width)`` pair for each value of column ``key`` to be cut, and
    leaves every other key whole. With neither, there is a single chunk.

    ``tasks`` is the number of tasks that chunks are dealt to, see
    :func:`tempest.sources.tables.reduce_tasks`; by default the session's settings decide.
    """

    column: str
    width: int | None = None
    key: str | None = None
    hot_keys: tuple = ()
    tasks: int | None = None

    @property
    def single(self) -> bool:
        return self.width is None and not self.hot_keys

    def add_to(self, df: DataFrame) -> DataFrame:
        """``df`` with the number of each row's chunk."""
        # Integer division truncates toward zero, which is monotone, so chunks
        # stay contiguous in the order of ``column``.
        if not self.hot_keys:
            return df.withColumn(CHUNK, F.expr(f"`{self.column}` div {int(self.width)}"))
        schema = T.StructType([df.schema[self.key], T.StructField(_WIDTH, T.LongType())])
        widths = df.sparkSession.createDataFrame(list(self.hot_keys), schema)
        cut = F.expr(f"`{self.column}` div {_WIDTH}")
        return (df.join(F.broadcast(widths), self.key, "left")
                .withColumn(CHUNK, F.when(F.col(_WIDTH).isNull(), F.lit(0).cast("bigint")).otherwise(cut)).drop(_WIDTH))


def _dealt(df: DataFrame, chunking: Chunking | None, *columns: str) -> DataFrame:
    """``df`` with its chunks dealt to as many tasks as ``chunking`` asks for."""
    return deal(df, chunking.tasks, *columns) if chunking and chunking.tasks and columns else df


def rows_per_chunk_setting(spark) -> int:
    return int(spark.conf.get(CONF_ROWS_PER_CHUNK, str(DEFAULT_ROWS_PER_CHUNK)))


def sizes_of(column: str) -> list[Column]:
    """Aggregates that :func:`plan_chunking` plans with: number of rows and range of ``column``."""
    return [F.count(column).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")]


def plan_chunking(df: DataFrame, column: str, rows_per_chunk: int | None = None,
                  min_chunks: int = 1, key: str | None = None, counted: bool = False) -> Chunking:
    """Choose chunk widths so that a chunk holds about ``rows_per_chunk`` rows.

    Runs one small aggregate (count, min, max of ``column``); pass the cheapest
    frame that bounds the data, typically the raw scan before deduplication.
    ``min_chunks`` asks for at least that many chunks - for a scan with no key,
    where a single chunk would be a single task.

    With ``key``, a second aggregate finds the keys holding more rows than a
    chunk. A chunk holds at least 1 in ``MAX_CHUNKS`` of all rows, so there are
    never more such keys than that, whatever the size of the data.

    Both aggregates read ``df``. With ``counted`` it holds the :func:`sizes_of` each key instead of the rows themselves.
    """
    if rows_per_chunk is None:
        rows_per_chunk = rows_per_chunk_setting(df.sparkSession)
    size = [F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")] if counted else sizes_of(column)
    whole = df.agg(*size).first()
    rows_per_chunk = max(rows_per_chunk, -(-whole["n"] // MAX_CHUNKS))
    if whole["n"] <= rows_per_chunk and min_chunks <= 1 or not whole["n"]:
        return Chunking(column)

    def width(row) -> int:
        chunks = max(-(-row["n"] // rows_per_chunk), min_chunks)
        return -(-(int(row["hi"]) - int(row["lo"]) + 1) // chunks)

    if key is None:
        return Chunking(column, width(whole))
    hot = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*size).filter(F.col("n") > rows_per_chunk).collect()
    return Chunking(column, None, key, tuple((row[key], width(row)) for row in hot))


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _as_cols(order: Iterable[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _base(kind: str) -> str:
    return "sum" if kind == SUM_BEFORE else kind


def _frame_expr(kind: str, value: Column, window, frame) -> Column:
    if kind == "sum":
        return F.sum(value).over(frame)
    if kind == "count":
        return F.count(F.lit(1)).over(frame)
    if kind == "max":
        return F.max(value).over(frame)
    if kind == "min":
        return F.min(value).over(frame)
    if kind == "first":
        return F.first(value).over(frame)
    if kind == "prev":
        return F.lag(value).over(window)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _carry_expr(kind: str, total: Column, window, frame) -> Column:
    if kind in ("sum", "count"):
        return F.sum(total).over(frame)
    if kind == "max":
        return F.max(total).over(frame)
    if kind == "min":
        return F.min(total).over(frame)
    if kind == "first":
        return F.first(total).over(frame)
    if kind == "prev":
        return F.lag(total).over(window)
    raise ValueError(kind)


def _combine(kind: str, within: Column, carry: Column, rn: Column) -> Column:
    if kind == "count":
        return F.coalesce(within, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        return (F.when(within.isNull() & carry.isNull(), F.lit(None))
                .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))))
    if kind == "max":
        return F.greatest(within, carry)
    if kind == "min":
        return F.least(within, carry)
    if kind == "first":
        return F.coalesce(carry, within)
    if kind == "prev":
        return F.when(rn == 1, carry).otherwise(within)
    raise ValueError(kind)


def running(df: DataFrame, keys: list[str], order: list[Column | str],
            aggs: dict[str, tuple[str, Column | str]], chunking: Chunking | None = None,
            inclusive: bool = True, delivered: DataFrame | None = None) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, value)`` with kind one of ``sum``,
    ``count``, ``max``, ``min`` (over the key's rows up to this one, or strictly
    before it when ``inclusive`` is false), ``first`` (value at the key's first
    row), ``prev`` (value at the key's previous row) and ``sum_before`` (the very
    ``sum`` that the previous row was given, to the last bit). ``order`` must be
    unique within a key and not null; its first column must be the chunking column.
    Rows with a null key are one group (every row's chunk has a carry row, so the
    carry join is an inner join, which lets both branches share one shuffle).

    ``delivered`` may hold the same rows, some of them several times. Maxima and minima of chunks are then taken from
    it, which spares removing the copies a second time. It needs the keys, the chunking column and the values.
    """
    if delivered is not None and any(kind not in ("max", "min") for kind, _ in aggs.values()):
        raise ValueError("copies of rows change all running aggregates but max and min")
    order_cols = _as_cols(order)
    specs = {name: (kind, F.col(v) if isinstance(v, str) else v) for name, (kind, v) in aggs.items()}
    end = CURRENT if inclusive else -1
    if chunking is None or chunking.single:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        frame = w.rowsBetween(UNBOUNDED, end)
        first_frame = w.rowsBetween(UNBOUNDED, CURRENT)
        earlier = w.rowsBetween(UNBOUNDED, -1)
        return _dealt(df, chunking, *keys).withColumns({
            name: _frame_expr(_base(kind), v, w, first_frame if kind == "first" else earlier if kind == SUM_BEFORE else frame)
            for name, (kind, v) in specs.items()})

    # Rows without a key are a group of their own; chunks are joined on equal keys,
    # which null never is.
    if any(df.schema[k].nullable for k in keys):
        unkeyed = running(df.filter(~_all_not_null(keys)), keys, order, aggs, None, inclusive)
        keyed = _chunked(df, keys, order_cols, specs, chunking, inclusive, end, delivered)
        return unkeyed.unionByName(keyed)
    return _chunked(df, keys, order_cols, specs, chunking, inclusive, end, delivered)


def _chunked(df: DataFrame, keys: list[str], order_cols: list[Column], specs: dict[str, tuple[str, Column]],
             chunking: Chunking, inclusive: bool, end: int, delivered: DataFrame | None) -> DataFrame:
    # Stating non-null keys and chunk up front gives both branches the same
    # filters, so the optimizer plans one shuffle for the two of them.
    d = chunking.add_to(df)
    d = _dealt(d.filter(F.col(CHUNK).isNotNull() & _all_not_null(keys)), chunking, *keys, CHUNK)
    wc = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    upto = wc.rowsBetween(UNBOUNDED, CURRENT)
    fc = wc.rowsBetween(UNBOUNDED, end)
    cols = {_RN: F.row_number().over(wc),
            _CNT: F.count(F.lit(1)).over(wc.rowsBetween(UNBOUNDED, Window.unboundedFollowing))}
    same = {}
    for name, (kind, v) in specs.items():
        # Inclusive value at each row; at a chunk's last row it is the chunk total.
        cols[f"__i_{name}"] = v if kind == "prev" else _frame_expr(_base(kind), v, wc, upto)
        if kind == "prev":
            cols[f"__w_{name}"] = F.lag(v).over(wc)
        elif kind == SUM_BEFORE:
            cols[f"__w_{name}"] = F.sum(v).over(wc.rowsBetween(UNBOUNDED, -1))
        elif inclusive or kind == "first":
            same[f"__w_{name}"] = F.col(f"__i_{name}")
        else:
            cols[f"__w_{name}"] = _frame_expr(kind, v, wc, fc)
    d = d.withColumns(cols).withColumns(same)

    # Chunk totals from each chunk's last row: this branch reads the same
    # shuffle as the scan above, so the input is scanned and deduplicated once.
    totals = d.filter(F.col(_RN) == F.col(_CNT)).select(
        *keys, CHUNK, *[F.col(f"__i_{name}").alias(f"__t_{name}") for name in specs])
    if delivered is not None:
        totals = chunking.add_to(delivered).filter(F.col(CHUNK).isNotNull() & _all_not_null(keys)).groupBy(*keys, CHUNK).agg(
            *[(F.max if kind == "max" else F.min)(v).alias(f"__t_{name}") for name, (kind, v) in specs.items()])
    wk = Window.partitionBy(*keys).orderBy(CHUNK)
    fk = wk.rowsBetween(UNBOUNDED, -1)
    carry = totals.select(*keys, CHUNK, *[
        _carry_expr(_base(kind), F.col(f"__t_{name}"), wk, fk).alias(f"__c_{name}")
        for name, (kind, _) in specs.items()])

    joined = d.join(carry.hint("merge"), on=[*keys, CHUNK], how="inner")
    out = joined.withColumns({
        name: _combine(_base(kind), F.col(f"__w_{name}"), F.col(f"__c_{name}"), F.col(_RN))
        for name, (kind, _) in specs.items()})
    drop = [CHUNK, _RN, _CNT, *[f"__{p}_{n}" for n in specs for p in ("w", "i", "c")]]
    return out.drop(*drop)


def trailing(df: DataFrame, keys: list[str], order: list[Column | str], value: Column | str,
             preceding: int, chunking: Chunking | None = None,
             sum_name: str = "trail_sum", count_name: str = "trail_cnt", number_name: str = "trail_num") -> DataFrame:
    """Sum and count over each row and up to ``preceding`` rows before it, per key, and the row's number in its key.

    The chunked form carries the last ``preceding`` values of earlier chunks
    (at most ``preceding`` per chunk) into the first rows of the next chunk.
    """
    order_cols = _as_cols(order)
    v = F.col(value) if isinstance(value, str) else value
    k = int(preceding)
    if chunking is None or chunking.single:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        frame = w.rowsBetween(-k, CURRENT)
        return _dealt(df, chunking, *keys).withColumns({sum_name: F.sum(v).over(frame), count_name: F.count(F.lit(1)).over(frame),
                               number_name: F.count(F.lit(1)).over(w.rowsBetween(UNBOUNDED, CURRENT))})

    if any(df.schema[key].nullable for key in keys):
        unkeyed = trailing(df.filter(~_all_not_null(keys)), keys, order, value, preceding, None, sum_name, count_name, number_name)
        return unkeyed.unionByName(_chunked_trailing(df, keys, order_cols, v, k, chunking, sum_name, count_name, number_name))
    return _chunked_trailing(df, keys, order_cols, v, k, chunking, sum_name, count_name, number_name)


def _chunked_trailing(df: DataFrame, keys: list[str], order_cols: list[Column], v: Column, k: int,
                      chunking: Chunking, sum_name: str, count_name: str, number_name: str) -> DataFrame:
    d = chunking.add_to(df).withColumn("__v", v)
    d = _dealt(d.filter(F.col(CHUNK).isNotNull() & _all_not_null(keys)), chunking, *keys, CHUNK)
    wc = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    d = d.withColumns({
        "__ws": F.sum("__v").over(wc.rowsBetween(-k, CURRENT)),
        "__wn": F.count(F.lit(1)).over(wc.rowsBetween(-k, CURRENT)),
        _RN: F.row_number().over(wc),
        "__cn": F.count(F.lit(1)).over(wc.rowsBetween(UNBOUNDED, Window.unboundedFollowing)),
    })
    # The last k values of each chunk, in order, and its number of rows.
    tails = (d.filter(F.col(_RN) > F.col("__cn") - max(k, 1))
             .groupBy(*keys, CHUNK)
             .agg(F.max("__cn").alias("__rows"), F.sort_array(F.collect_list(F.struct(F.col(_RN), F.col("__v")))).alias("__tail")))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK)
    wk = earlier.rowsBetween(-max(k, 1), -1)
    carry = tails.select(
        *keys, CHUNK, F.coalesce(F.sum("__rows").over(earlier.rowsBetween(UNBOUNDED, -1)), F.lit(0)).alias("__before"),
        F.flatten(F.collect_list(F.transform("__tail", lambda s: s["__v"])).over(wk)).alias("__all"))
    carry = carry.select(*keys, CHUNK, "__before", F.slice("__all", F.greatest(F.size("__all") - k + 1, F.lit(1)),
                                                 k).alias("__carry"))
    joined = d.join(carry.hint("merge"), on=[*keys, CHUNK], how="inner")
    # Row r of a chunk (1-based) with r <= k still needs k - r + 1 carried values.
    need = F.greatest(F.lit(k) - F.col(_RN) + 1, F.lit(0))
    take = F.least(need, F.coalesce(F.size("__carry"), F.lit(0)))
    picked = F.when(take > 0, F.slice("__carry", F.size("__carry") - take + 1, take))
    picked = F.coalesce(picked, F.array().cast("array<double>"))
    add_sum = F.aggregate(picked, F.lit(0.0), lambda acc, x: acc + x)
    out = joined.withColumns({
        sum_name: F.col("__ws") + add_sum,
        count_name: F.col("__wn") + F.size(picked),
        number_name: F.col("__before") + F.col(_RN),
    })
    return out.drop(CHUNK, "__v", "__ws", "__wn", _RN, "__cn", "__carry", "__before")
