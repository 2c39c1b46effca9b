"""Streaming jobs whose results don't depend on how the stream was cut into batches.

Batches must arrive in ``seq`` order. A row whose ``seq`` was already passed is a repeated delivery and counts no more, so
no job has to remember single deliveries. Event time is judged reading by reading, as the batch jobs do it: the watermark is the largest event
time of all earlier readings, in this batch or before, minus a delay.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.clean import dedup_seq, plausible_clock, utc_day, valid_reading
from tempest.operators.lateness import window_end_s, with_watermark
from tempest.operators.scan import CHUNK, Chunking, plan_chunking, running, sizes_of, trailing
from tempest.sources.lines import parse_reading_lines
from tempest.sources.tables import deal, reduce_tasks, stream_table
from tempest.streaming.carried import Batch, CarriedTable, carried_tables, start_carried

KEY = "sensor_id"
PROGRESS = ("last_seq long, last_ts long",)


def _deliveries(batch: Batch, which: Column, done: Row | None) -> DataFrame:
    """The batch's readings that fulfil ``which`` and came in no earlier batch; some may have come twice in this one."""
    rows = batch.rows.where(which)
    return rows.where(F.col("seq") > done["last_seq"]) if done else rows


def new_readings(batch: Batch, which: Column, done: Row | None) -> DataFrame:
    """The batch's readings that fulfil ``which``, without repeated deliveries."""
    return dedup_seq(_deliveries(batch, which, done), tasks=reduce_tasks(batch.rows))


def _progress(batch: Batch, rows: DataFrame, done: Row | None) -> Row:
    """How far the stream has come with ``rows``; carried on at once."""
    now = rows.agg(F.max("seq").alias("last_seq"), F.max("ts").alias("last_ts"))
    if done:
        now = now.select(*[F.greatest(F.col(c), F.lit(done[c]).cast("long")).alias(c) for c in ("last_seq", "last_ts")])
    return batch.carry_row("progress", now.where("last_seq is not null"))


def _judged(batch: Batch, done: Row | None, delay_s: int) -> DataFrame:
    """The batch's readings with a plausible clock, each with the watermark ``wm`` that it meets."""
    delivered = _deliveries(batch, valid_reading() & plausible_clock(), done).select("seq", KEY, "ts", "temperature")
    rows = dedup_seq(delivered, tasks=reduce_tasks(batch.rows))
    marked = with_watermark(rows, delay_s, plan_chunking(batch.rows.select("seq"), "seq"), "wm", delivered=delivered)
    return marked.withColumn("wm", F.greatest("wm", F.lit(done["last_ts"] - delay_s))) if done else marked


# -- late readings ------------------------------------------------------------------


def late_readings_job(spark: SparkSession, source: str, output: str, checkpoint: str, size_s: int = 15, delay_s: int = 2,
                      lateness_s: int = 60, files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """Readings whose window has expired to ``output/late``, all others to ``output/main``."""
    tables = carried_tables(spark, checkpoint, {"progress": PROGRESS})

    def step(batch: Batch) -> None:
        done = batch.carried_row("progress")
        end = window_end_s(size_s)
        judged = batch.keep(_judged(batch, done, delay_s).withColumns({
            "window_end": F.timestamp_seconds(end), "late": F.coalesce(F.col("wm") >= end + lateness_s, F.lit(False))}))
        for name, which in (("late", F.col("late")), ("main", ~F.col("late"))):
            batch.write(name, judged.where(which).select("seq", KEY, "ts", "temperature", "window_end"))
        _progress(batch, judged, done)

    return start_carried(stream_table(spark, source, "sensor_readings", files_per_batch), output, checkpoint, tables, step, **kw)


# -- moving average -----------------------------------------------------------------

_READING = "seq long, sensor_id string, ts long, temperature double"
_AVERAGE_TABLES = {"progress": PROGRESS, "waiting": (_READING,), "tail": (f"{_READING}, place int", (KEY, "place"))}


def _averages(final: DataFrame, tail: DataFrame, rows_before: int) -> DataFrame:
    """Count and mean of each final reading and up to ``rows_before`` before it; readings of ``tail`` came earlier."""
    both = final.withColumn("old", F.lit(False)).unionByName(tail.select(*final.columns).withColumn("old", F.lit(True)))
    chunking = plan_chunking(final.select("ts", KEY), "ts", key=KEY)
    return trailing(both, [KEY], ["ts", "seq"], "temperature", rows_before, chunking)


def _average_rows(rows: DataFrame) -> DataFrame:
    return rows.where("not old").select("seq", KEY, F.timestamp_seconds("ts").alias("rt"), F.col("trail_cnt").alias("cnt"),
                                        (F.col("trail_sum") / F.col("trail_cnt")).alias("avg_temp"))


def moving_average_job(spark: SparkSession, source: str, output: str, checkpoint: str, rows_before: int = 2, delay_s: int = 2,
                       files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """Each reading's moving average in event-time order, to ``output/averages``; late readings to ``output/late``.

    Readings wait until the watermark has reached them, since nothing can then come before them any more. Each
    sensor carries its last ``rows_before`` final readings.
    """
    tables = carried_tables(spark, checkpoint, _AVERAGE_TABLES)

    def step(batch: Batch) -> None:
        done = batch.carried_row("progress")
        judged = batch.keep(_judged(batch, done, delay_s))
        late = F.coalesce(F.col("ts") < F.col("wm"), F.lit(False))
        batch.write("late", judged.where(late).drop("wm"))
        now = _progress(batch, judged, done)
        mark = now["last_ts"] - delay_s if now else 0
        waiting = batch.keep(batch.carried("waiting").unionByName(judged.where(~late).drop("wm")))
        batch.carry("waiting", waiting.where(F.col("ts") > mark))
        final = waiting.where(F.col("ts") <= mark)
        tail = batch.carried("tail").join(final.select(KEY).distinct(), KEY, "left_semi")
        rows = batch.keep(_averages(final, tail, rows_before))
        batch.write("averages", _average_rows(rows))
        place = F.row_number().over(Window.partitionBy(KEY).orderBy(F.desc("ts"), F.desc("seq")))
        batch.carry("tail", rows.withColumn("place", place).where(F.col("place") <= rows_before))

    return start_carried(stream_table(spark, source, "sensor_readings", files_per_batch), output, checkpoint, tables, step, **kw)


def waiting_averages(spark: SparkSession, checkpoint: str, rows_before: int = 2) -> DataFrame:
    """Averages of the readings that still wait, for a stream that has ended."""
    tables = carried_tables(spark, checkpoint, _AVERAGE_TABLES)
    return _average_rows(_averages(tables["waiting"].latest(), tables["tail"].latest(), rows_before))


# -- two highest temperatures ---------------------------------------------------------


def top_two_job(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """Every change of a sensor's two highest distinct temperatures, to ``output/changes``.

    The second highest is the highest of what each reading leaves behind: itself, or the record that it breaks. Both are thus
    running maxima. A sensor carries its two values, which start its next batch like two readings.

    A temperature that a sensor has reported before changes nothing, so only the first reading with each is looked at. This
    leaves out repeated deliveries, too.
    """
    tables = carried_tables(spark, checkpoint, {"progress": PROGRESS, "top": ("sensor_id string, first double, second double", (KEY,))})

    def step(batch: Batch) -> None:
        done = batch.carried_row("progress")
        # Adding zero makes -0.0 the same value as 0.0.
        delivered = _deliveries(batch, valid_reading(), done)
        temperatures = delivered.select("seq", KEY, (F.col("temperature") + 0.0).alias("temp"))
        rows = batch.keep(deal(temperatures, reduce_tasks(batch.rows), KEY, "temp").groupBy(KEY, "temp").agg(F.min("seq").alias("seq")))
        known = batch.carried("top").join(rows.select(KEY).distinct(), KEY, "left_semi").select(KEY, F.posexplode(F.array("second", "first")))
        start = known.where("col is not null").select((F.col("pos") - 2).cast("long").alias("seq"), KEY, F.col("col").alias("temp"))
        chunking = plan_chunking(rows.select("seq", KEY), "seq", key=KEY)
        both = running(rows.unionByName(start), [KEY], ["seq"], {"first_before": ("max", "temp")}, chunking, inclusive=False)
        left = F.when(F.col("temp") != F.col("first_before"), F.least("temp", "first_before"))
        both = running(both.withColumn("left", left), [KEY], ["seq"], {"second_before": ("max", "left")}, chunking, inclusive=False)
        both = batch.keep(both.withColumns({"first": F.greatest("first_before", "temp"), "second": F.greatest("second_before", "left")}))
        changes = []
        for rank, name in ((1, "first"), (2, "second")):
            for is_add, value in ((False, f"{name}_before"), (True, name)):
                changed = F.col(value).isNotNull() & ~F.col(name).eqNullSafe(F.col(f"{name}_before"))
                changes.append(F.when(changed, F.struct(F.lit(is_add).alias("is_add"), F.lit(rank).alias("rank"), F.col(value).alias("temp"))))
        batch.write("changes", both.where("seq >= 0").select("seq", KEY, F.explode(F.array_compact(F.array(*changes))).alias("c"))
                    .select("seq", "c.is_add", KEY, "c.rank", "c.temp"))
        batch.carry("top", both.groupBy(KEY).agg(F.max("first").alias("first"), F.max("second").alias("second")))
        _progress(batch, delivered, done)

    return start_carried(stream_table(spark, source, "sensor_readings", files_per_batch), output, checkpoint, tables, step, **kw)


# -- running statistics of raw lines ----------------------------------------------------


def line_stats_job(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """After every good line its sensor's count, extremes and sum so far, to ``output/stats``; bad lines to ``output/quarantine``."""
    stats = "cnt long, max_temp double, min_temp double, temp_sum double"
    tables = carried_tables(spark, checkpoint, {"totals": (f"id string, {stats}", ("id",))})

    def step(batch: Batch) -> None:
        parsed = batch.keep(parse_reading_lines(batch.rows))
        odd = F.isnan("temperature") | (F.abs("temperature") == float("inf"))
        reason = F.coalesce("reason", F.when(odd, F.lit("no_finite_temperature")))
        batch.write("quarantine", parsed.withColumn("reason", reason).where("reason is not null").select("line_offset", "value", "reason"))
        good = batch.keep(parsed.where(reason.isNull()).select("line_offset", "id", "timestamp", "temperature"))
        fresh = good.withColumns({"cnt": F.lit(1).cast("long"), **{c: F.col("temperature") for c in ("max_temp", "min_temp", "temp_sum")}})
        start = batch.carried("totals").join(good.select("id").distinct(), "id", "left_semi").withColumn("line_offset", F.lit(-1).cast("long"))
        names = {"cnt": "sum", "max_temp": "max", "min_temp": "min", "temp_sum": "sum"}
        chunking = plan_chunking(good.select("line_offset", "id"), "line_offset", key="id")
        rows = running(fresh.unionByName(start, allowMissingColumns=True), ["id"], ["line_offset"],
                       {f"{name}_now": (kind, name) for name, kind in names.items()}, chunking)
        rows = batch.keep(rows.select("line_offset", "id", "timestamp", "temperature", *[F.col(f"{c}_now").alias(c) for c in names]))
        batch.write("stats", rows.where("line_offset >= 0"))
        batch.carry("totals", rows.groupBy("id").agg(*[F.max_by(c, "line_offset").alias(c) for c in names]))

    return start_carried(stream_table(spark, source, "sensor_lines", files_per_batch), output, checkpoint, tables, step, **kw)


# -- histories by day -------------------------------------------------------------------

_DAY = "sensor_id string, day date"
_DAY_KEYS = (KEY, "day")
_HISTORY_TABLES = {"progress": PROGRESS, "open": (f"{_DAY}, segment int, first_seq long, history array<double>", _DAY_KEYS)}


def day_histories_job(spark: SparkSession, source: str, output: str, checkpoint: str, length: int = 1000,
                      files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """Each sensor's temperatures per event day as lists in segments of ``length``.

    Full segments go to ``output/segments`` as they fill; only the last, open one of each day is carried. A reading
    without a temperature deletes its day, noted in ``output/deleted``: segments written before count no more.
    """
    tables = carried_tables(spark, checkpoint, _HISTORY_TABLES)

    def step(batch: Batch) -> None:
        done = batch.carried_row("progress")
        rows = batch.keep(new_readings(batch, F.col("ts").isNotNull() & plausible_clock(), done)
                          .select("seq", KEY, utc_day("ts").alias("day"), "ts", "temperature"))
        deleted = rows.where("temperature is null").groupBy(*_DAY_KEYS).agg(F.max("seq").alias("deleted_at"))
        alive = (rows.join(deleted, [*_DAY_KEYS], "left").where("temperature is not null and (deleted_at is null or seq > deleted_at)")
                 .select(KEY, "day", "seq", "temperature"))
        held = (batch.carried("open").join(rows.select(*_DAY_KEYS).distinct(), [*_DAY_KEYS], "left_semi")
                .join(deleted.select(*_DAY_KEYS), [*_DAY_KEYS], "left_anti"))
        number = running(alive, [*_DAY_KEYS], ["seq"], {"place": ("count", "seq")}, plan_chunking(rows.select("seq", KEY), "seq", key=KEY))
        # New temperatures follow those of the day's open segment.
        placed = (number.join(held.select(*_DAY_KEYS, (F.col("segment") * length + F.size("history")).alias("offset")), [*_DAY_KEYS], "left")
                  .withColumn("place", F.col("place") - 1 + F.coalesce("offset", F.lit(0))))
        fresh = (placed.groupBy(*_DAY_KEYS, F.floor(F.col("place") / length).cast("int").alias("segment"))
                 .agg(F.min("seq").alias("fresh_seq"), F.sort_array(F.collect_list(F.struct("seq", "temperature"))).alias("fresh")))
        both = held.join(fresh, [*_DAY_KEYS, "segment"], "full_outer").select(
            *_DAY_KEYS, "segment", F.coalesce("first_seq", "fresh_seq").alias("first_seq"),
            F.concat(F.coalesce("history", F.array().cast("array<double>")),
                     F.coalesce(F.transform("fresh", lambda x: x["temperature"]), F.array().cast("array<double>"))).alias("history"))
        both = batch.keep(both)
        full = F.size("history") >= length
        batch.write("segments", both.where(full))
        batch.write("deleted", deleted.select(*_DAY_KEYS))
        # A day whose last segment is full goes on with an empty one.
        last = both.groupBy(*_DAY_KEYS).agg(F.max_by(F.struct("segment", "first_seq", "history"), "segment").alias("s")).select(*_DAY_KEYS, "s.*")
        nothing = F.array().cast("array<double>")
        going_on = last.select(*_DAY_KEYS, F.when(full, F.col("segment") + 1).otherwise(F.col("segment")).alias("segment"),
                               F.when(~full, F.col("first_seq")).alias("first_seq"), F.when(full, nothing).otherwise(F.col("history")).alias("history"))
        emptied = deleted.join(last, [*_DAY_KEYS], "left_anti").select(*_DAY_KEYS, F.lit(True).alias("gone"))
        batch.carry("open", going_on.withColumn("gone", F.lit(False)).unionByName(emptied, allowMissingColumns=True))
        _progress(batch, rows, done)

    return start_carried(stream_table(spark, source, "sensor_readings", files_per_batch), output, checkpoint, tables, step, **kw)


def day_histories(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """All segments as of the last batch, the open ones included."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(output, name))
    deleted = read("deleted").groupBy(*_DAY_KEYS).agg(F.max("batch").alias("deleted_in"))
    full = read("segments").join(deleted, [*_DAY_KEYS], "left").where("deleted_in is null or batch >= deleted_in")
    open_ = carried_tables(spark, checkpoint, _HISTORY_TABLES)["open"].latest().where(F.size("history") > 0)
    columns = (*_DAY_KEYS, "segment", "first_seq", "history")
    return full.select(*columns).unionByName(open_.select(*columns)).select(
        *_DAY_KEYS, "segment", "first_seq", F.size("history").cast("long").alias("n"), "history")


# -- counts per shard ---------------------------------------------------------------------

_SHARD_TABLES = {"progress": PROGRESS, "counts": ("shard int, count long",)}


def shard_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each shard's count as saved by the last batch of :func:`shard_counts_job`."""
    return carried_tables(spark, checkpoint, _SHARD_TABLES)["counts"].latest()


def shard_counts_job(spark: SparkSession, source: str, output: str, checkpoint: str, shards: int = 4, restored: str | None = None,
                     arrived: Column | None = None, files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """Clean readings counted per shard, ``seq`` modulo ``shards``; each batch writes all counts to ``output/counts``.

    ``restored`` is the checkpoint of a stopped run, with any number of shards. Its counts are taken over: the one of old
    shard s goes to s modulo ``shards``. ``arrived`` may limit the readings that this run takes.
    """
    tables = carried_tables(spark, checkpoint, _SHARD_TABLES)
    if restored:
        old = carried_tables(spark, restored, _SHARD_TABLES)
        tables["progress"].initial = old["progress"].latest()
        tables["counts"].initial = old["counts"].latest()
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(0).cast("long").alias("count"))

    def step(batch: Batch) -> None:
        done = batch.carried_row("progress")
        rows = batch.keep(new_readings(batch, valid_reading(), done).select("seq", "ts"))
        fresh = rows.select(F.pmod("seq", F.lit(shards)).cast("int").alias("shard"), F.lit(1).cast("long").alias("count"))
        before = batch.carried("counts").select((F.col("shard") % shards).cast("int").alias("shard"), "count")
        counts = batch.keep(every.unionByName(before).unionByName(fresh).groupBy("shard").agg(F.sum("count").alias("count")))
        batch.write("counts", counts)
        batch.carry("counts", counts)
        _progress(batch, rows, done)

    stream = stream_table(spark, source, "sensor_readings", files_per_batch)
    return start_carried(stream if arrived is None else stream.where(arrived), output, checkpoint, tables, step, **kw)


# -- sensors online and offline --------------------------------------------------------------

_ONLINE_TABLES = {"progress": ("last_seq long, last_ts long, clock timestamp",), "online": ("sensor_id string, last_at timestamp, readings long",)}


def _online_periods(parts: DataFrame, keys: list[str], timeout: Column, chunking: Chunking | None = None) -> DataFrame:
    """Joins consecutive parts of a sensor's time online, which may be single rows, unless ``timeout`` passed between them.

    A part begins with row ``seq`` at ``first_at`` and ends with one at ``end_at``; ``last_at`` is its latest time. A part with
    a ``seq`` below 0 goes on from an earlier batch, so that its sensor doesn't come online with it.
    """
    parts = running(parts, keys, ["seq"], {"before": ("prev", "end_at")}, chunking)
    wakes = (F.col("seq") >= 0) & (F.col("before").isNull() | (F.col("first_at") >= F.col("before") + timeout))
    parts = running(parts.withColumn("wakes", wakes.cast("long")), keys, ["seq"], {"period": ("sum", "wakes")}, chunking)
    return parts.groupBy(*keys, "period").agg(
        F.min(F.when(F.col("wakes") == 1, F.col("first_at"))).alias("online_at"), F.min_by("first_at", "seq").alias("first_at"),
        F.max_by("end_at", "seq").alias("end_at"), F.max("last_at").alias("last_at"), F.sum("readings").alias("readings"),
        F.min("seq").alias("seq"), F.max("last_seq").alias("last_seq"))


def online_status_job(spark: SparkSession, source: str, output: str, checkpoint: str, timeout_s: int = 86400,
                      files_per_batch: int | None = 1, **kw) -> StreamingQuery:
    """When each sensor came online and fell silent, to ``output/changes``, on the clock of arrivals.

    Only sensors that are online are carried; one that is silent for ``timeout_s`` is reported and forgotten. The rows of
    a busy sensor are cut into chunks, and only the few periods found in each meet per sensor.
    """
    tables = carried_tables(spark, checkpoint, _ONLINE_TABLES)
    timeout = F.make_dt_interval(secs=F.lit(timeout_s))

    def step(batch: Batch) -> None:
        done = batch.carried_row("progress")
        rows = dedup_seq(_deliveries(batch, F.lit(True), done).select("seq", KEY, "arrival_ts"), tasks=reduce_tasks(batch.rows))
        start = batch.carried("online").select(F.lit(-1).cast("long").alias("seq"), KEY, F.col("last_at").alias("arrival_ts"), "readings")
        both = rows.withColumn("readings", F.lit(1).cast("long")).unionByName(start)
        sizes = batch.keep(batch.rows.groupBy(KEY).agg(*sizes_of("seq")))
        chunking = plan_chunking(sizes, "seq", key=KEY, counted=True)
        keys = [KEY]
        if not chunking.single:
            keys, both = [KEY, CHUNK], chunking.add_to(both)
        times = {c: F.col("arrival_ts") for c in ("first_at", "end_at", "last_at")}
        periods = _online_periods(deal(both, None, *keys).withColumns({"last_seq": F.col("seq"), **times}), keys, timeout)
        if not chunking.single:
            parts = batch.keep(periods.drop(CHUNK, "period", "online_at"))
            periods = _online_periods(parts, [KEY], timeout, chunking)
        periods = batch.keep(periods.select(KEY, "online_at", "last_at", "readings", "last_seq"))
        now = periods.agg(F.max("last_seq").alias("last_seq"), F.lit(0).cast("long").alias("last_ts"), F.max("last_at").alias("clock"))
        if done:
            now = now.select(F.greatest("last_seq", F.lit(done["last_seq"])).alias("last_seq"), "last_ts", F.greatest("clock", F.lit(done["clock"])).alias("clock"))
        now = batch.carry_row("progress", now.where("last_seq is not null"))
        over = F.col("last_at") + timeout <= F.lit(now["clock"] if now else None)
        online = periods.where("online_at is not null").select(KEY, F.col("online_at").alias("changed_at"), F.lit("online").alias("status"),
                                                               F.lit(None).cast("long").alias("readings"))
        offline = periods.where(over).select(KEY, (F.col("last_at") + timeout).alias("changed_at"), F.lit("offline").alias("status"), "readings")
        batch.write("changes", online.unionByName(offline))
        batch.carry("online", periods.where(~over).select(KEY, "last_at", "readings"))

    return start_carried(stream_table(spark, source, "sensor_readings", files_per_batch), output, checkpoint, tables, step, **kw)
