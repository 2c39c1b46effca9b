"""Per-key state machines for streaming traces, run with ``applyInPandasWithState``.

A fold turns a key's rows of one micro-batch, sorted by arrival, plus the
state left by earlier batches, into output rows and a new state. Spark stores
the state per key in the state store (RocksDB under the library's settings),
checkpoints it with the stream, and restores it after a restart, so a
stopped and resumed stream continues every count where it left off.

Each fold's state is bounded: a counter, a last value, a last value and a
deadline, or the last ``size - 1`` values of a count window.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

SMALLEST_POSITIVE_DOUBLE = 4.9e-324


class Fold:
    """Base: ``initial()`` state tuple, ``step(key, rows, state) -> (out, state)``."""

    state_schema: str
    output_schema: str
    order: list[str] = ["seq"]

    def initial(self) -> tuple:
        raise NotImplementedError

    def step(self, key: tuple, rows: pd.DataFrame, state: tuple) -> tuple[pd.DataFrame, tuple]:
        raise NotImplementedError

    def on_timeout(self, key: tuple, state: tuple, watermark_ms: int) -> tuple[pd.DataFrame, tuple]:
        return pd.DataFrame(columns=[f.split()[0] for f in self.output_schema.split(",")]), state

    def timeout_ms(self, state: tuple) -> int | None:
        """Event time (ms) at which the key's state wants a timeout call, if any."""
        return None


def run_fold(df: DataFrame, keys: list[str], fold: Fold, timeout: str = GroupStateTimeout.NoTimeout) -> DataFrame:
    """Apply ``fold`` per key over a streaming (or batch) DataFrame, in append mode."""

    def handle(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        current = state.get if state.exists else fold.initial()
        if state.hasTimedOut:
            out, new = fold.on_timeout(key, current, state.getCurrentWatermarkMs())
        else:
            rows = pd.concat(list(pdfs), ignore_index=True).sort_values(fold.order, kind="stable")
            if getattr(fold, "needs_watermark", False):
                out, new = fold.step(key, rows, current, state.getCurrentWatermarkMs())
            else:
                out, new = fold.step(key, rows, current)
        state.update(new)
        if timeout == GroupStateTimeout.EventTimeTimeout:
            deadline_ms = fold.timeout_ms(new)
            if deadline_ms is not None:
                state.setTimeoutTimestamp(max(int(deadline_ms), state.getCurrentWatermarkMs() + 1))
        yield out

    return df.groupBy(*keys).applyInPandasWithState(handle, fold.output_schema, fold.state_schema, "append",
                                                    timeout)


@dataclass
class RunningCount(Fold):
    """1, 2, 3, ... per key in arrival order."""

    key_name: str = "sensor_id"
    key_type: str = "string"

    def __post_init__(self):
        self.state_schema = "count long"
        self.output_schema = f"seq long, {self.key_name} {self.key_type}, count long"

    def initial(self):
        return (0,)

    def step(self, key, rows, state):
        counts = state[0] + np.arange(1, len(rows) + 1, dtype="int64")
        out = pd.DataFrame({"seq": rows["seq"].to_numpy(), self.key_name: key[0], "count": counts})
        return out, (int(counts[-1]) if len(counts) else state[0],)


@dataclass
class HottestReading(Fold):
    """The whole reading with the highest temperature so far; the earlier reading wins a tie."""

    def __post_init__(self):
        self.state_schema = "seen boolean, seq long, ts long, temperature double"
        self.output_schema = "seq long, sensor_id string, max_seq long, max_ts long, max_temperature double"

    def initial(self):
        return (False, 0, 0, 0.0)

    def step(self, key, rows, state):
        seqs, times, temps = (rows[c].to_numpy() for c in ("seq", "ts", "temperature"))
        if state[0]:
            seqs, times, temps = (np.append(old, new) for old, new in zip(state[1:], (seqs, times, temps)))
        highest = np.maximum.accumulate(temps)
        rises = np.append(True, temps[1:] > highest[:-1])
        best = np.maximum.accumulate(np.where(rises, np.arange(len(temps)), 0))
        last, best = best[-1], best[-len(rows):]
        out = pd.DataFrame({"seq": rows["seq"].to_numpy(), "sensor_id": key[0], "max_seq": seqs[best],
                            "max_ts": times[best], "max_temperature": temps[best]})
        return out, (True, int(seqs[last]), int(times[last]), float(temps[last]))


@dataclass
class RunningTemperature(Fold):
    """A sensor's highest, lowest or summed temperature so far (``how``: ``max``, ``min`` or ``sum``).

    ``ts`` is that of the sensor's first reading, or the reading's own if ``own_time``.
    """

    how: str = "max"
    own_time: bool = False

    def __post_init__(self):
        value = "temperature_sum" if self.how == "sum" else "temperature"
        self.state_schema = "seen boolean, ts long, temperature double"
        self.output_schema = f"seq long, sensor_id string, ts long, {value} double"

    def initial(self):
        return (False, 0, 0.0)

    def step(self, key, rows, state):
        seen, first, value = state
        temps, times = rows["temperature"].to_numpy(), rows["ts"].to_numpy()
        first = first if seen else int(times[0])
        fold = {"max": np.maximum, "min": np.minimum, "sum": np.add}[self.how]
        values = fold.accumulate(np.append(value, temps) if seen else temps)[-len(rows):]
        out = pd.DataFrame({"seq": rows["seq"].to_numpy(), "sensor_id": key[0], "ts": times if self.own_time else first,
                            "value": values})
        return out.set_axis([c.split()[0] for c in self.output_schema.split(", ")], axis=1), (True, first, float(values[-1]))


@dataclass
class JumpAlerts(Fold):
    """``(seq, sensor_id, prev_temp, temp)`` when consecutive readings differ by at least ``threshold``."""

    threshold: float = 10.0

    def __post_init__(self):
        self.state_schema = "last double, seen boolean"
        self.output_schema = "seq long, sensor_id string, prev_temp double, temp double"

    def initial(self):
        return (0.0, False)

    def step(self, key, rows, state):
        temps = rows["temperature"].to_numpy(dtype="float64")
        prev = np.concatenate([[state[0] if state[1] else np.nan], temps[:-1]])
        hit = ~np.isnan(prev) & (np.abs(temps - prev) >= self.threshold)
        if not state[1] and len(prev):
            hit[0] = False
        out = pd.DataFrame({"seq": rows["seq"].to_numpy()[hit], "sensor_id": key[0], "prev_temp": prev[hit],
                            "temp": temps[hit]})
        return out, ((float(temps[-1]), True) if len(temps) else state)


@dataclass
class CountWindowAvg(Fold):
    """At every ``slide``-th reading of a key, the mean of its last ``size`` readings."""

    size: int = 10
    slide: int = 2

    def __post_init__(self):
        self.state_schema = "num long, tail array<double>"
        self.output_schema = "sensor_id string, seq long, n int, avg_temp double"

    def initial(self):
        return (0, [])

    def step(self, key, rows, state):
        num0, tail = state[0], list(state[1] or [])
        temps = rows["temperature"].to_numpy(dtype="float64")
        values = np.concatenate([np.asarray(tail, dtype="float64"), temps])
        nums = num0 + np.arange(1, len(temps) + 1)
        fire = np.nonzero(nums % self.slide == 0)[0]
        seqs, ns, avgs = [], [], []
        for i in fire:
            end = len(tail) + i + 1
            start = max(0, end - self.size)
            seqs.append(int(rows["seq"].iat[i]))
            ns.append(min(int(nums[i]), self.size))
            avgs.append(float(values[start:end].mean()))
        out = pd.DataFrame({"sensor_id": key[0], "seq": np.array(seqs, dtype="int64"),
                            "n": np.array(ns, dtype="int32"), "avg_temp": np.array(avgs, dtype="float64")})
        keep = values[-(self.size - 1):].tolist() if self.size > 1 else []
        return out, (int(nums[-1]) if len(nums) else num0, keep)


@dataclass
class RunningWordCount(Fold):
    """At every occurrence of a word, its count so far in (line_id, position) order."""

    def __post_init__(self):
        self.state_schema = "count long"
        self.output_schema = "line_id long, position int, word string, count long"
        self.order = ["line_id", "position"]

    def initial(self):
        return (0,)

    def step(self, key, rows, state):
        counts = state[0] + np.arange(1, len(rows) + 1, dtype="int64")
        out = pd.DataFrame({"line_id": rows["line_id"].to_numpy(), "position": rows["position"].to_numpy("int32"),
                            "word": key[0], "count": counts})
        return out, (int(counts[-1]) if len(counts) else state[0],)


@dataclass
class RisingAlerts(Fold):
    """The rising-temperature timer on a recorded clock (``t``, epoch microseconds).

    Rows check the running deadline against their own clock; between rows the
    stream's watermark on the clock column is processing time passing, and an
    event-time timeout fires a deadline once the watermark passes it.
    """

    interval_s: int = 10

    def __post_init__(self):
        self.state_schema = "last double, deadline long"
        self.output_schema = "sensor_id string, alert_us long"

    def initial(self):
        return (SMALLEST_POSITIVE_DOUBLE, -1)

    def timeout_ms(self, state):
        return None if state[1] < 0 else state[1] // 1000

    def step(self, key, rows, state):
        last, deadline = state
        fired = []
        step_us = self.interval_s * 1_000_000
        for v, t in zip(rows["temperature"].to_numpy(dtype="float64"), rows["t"].to_numpy(dtype="int64")):
            if deadline >= 0 and deadline <= t:
                fired.append(deadline)
                deadline = -1
            if v > last and deadline < 0:
                deadline = int(t) + step_us
            elif v < last:
                deadline = -1
            last = float(v)
        return pd.DataFrame({"sensor_id": [key[0]] * len(fired), "alert_us": np.array(fired, dtype="int64")}), (
            last, deadline)

    def on_timeout(self, key, state, watermark_ms):
        last, deadline = state
        if deadline < 0:
            return pd.DataFrame({"sensor_id": [], "alert_us": np.array([], dtype="int64")}), state
        return pd.DataFrame({"sensor_id": [key[0]], "alert_us": np.array([deadline], dtype="int64")}), (last, -1)



@dataclass
class WindowMinWithLateOutput(Fold):
    """Coldest reading per sensor and event-time window, with late rows diverted.

    ``wm`` is the stream's watermark (largest event time of earlier batches
    minus the delay). A row is late when its window ended at least
    ``lateness_s`` before ``wm``; it is emitted with ``kind = 'late'``. Other
    rows update their window, and every changed window is emitted with
    ``kind = 'window'`` (the latest emission per window is its value). Windows
    whose lateness has passed are dropped from state, so state holds only the
    windows that can still change.
    """

    size_s: int = 15
    lateness_s: int = 60
    needs_watermark = True

    def __post_init__(self):
        self.state_schema = "ends array<long>, seqs array<long>, tss array<long>, temps array<double>"
        self.output_schema = ("kind string, sensor_id string, window_end_s long, seq long, ts long, "
                              "temperature double")

    def initial(self):
        return ([], [], [], [])

    def step(self, key, rows, state, watermark_ms=None):
        wm = None if not watermark_ms else watermark_ms // 1000
        windows = {e: (s, t, v) for e, s, t, v in zip(*[list(x or []) for x in state])}
        late_rows, changed = [], set()
        for seq, ts, temp in zip(rows["seq"].to_numpy(), rows["ts"].to_numpy(), rows["temperature"].to_numpy()):
            end = int(ts) - int(ts) % self.size_s + self.size_s
            if wm is not None and wm >= end + self.lateness_s:
                late_rows.append(("late", key[0], end, int(seq), int(ts), float(temp)))
                continue
            best = windows.get(end)
            if best is None or (temp, seq) < (best[2], best[0]):
                windows[end] = (int(seq), int(ts), float(temp))
                changed.add(end)
        out = late_rows + [("window", key[0], e, *windows[e]) for e in sorted(changed)]
        if wm is not None:
            windows = {e: w for e, w in windows.items() if wm < e + self.lateness_s}
        ends = sorted(windows)
        new_state = (ends, [windows[e][0] for e in ends], [windows[e][1] for e in ends],
                     [windows[e][2] for e in ends])
        cols = ["kind", "sensor_id", "window_end_s", "seq", "ts", "temperature"]
        return pd.DataFrame(out, columns=cols).astype({"window_end_s": "int64", "seq": "int64", "ts": "int64"}), \
            new_state


@dataclass
class RetractChangelog(Fold):
    """Retraction changelog of the per-sensor (count, mean) table, one reading at a time.

    State is the sensor's running count and sum; each reading emits the
    retraction of the old row (unless it is the first) and the new row.
    """

    def __post_init__(self):
        self.state_schema = "n long, s double"
        self.output_schema = "seq long, is_add boolean, sensor_id string, cnt long, avg_temp double"

    def initial(self):
        return (0, 0.0)

    def step(self, key, rows, state):
        n, total = state
        out = []
        for seq, v in zip(rows["seq"].to_numpy(), rows["temperature"].to_numpy(dtype="float64")):
            if n:
                out.append((int(seq), False, key[0], n, total / n))
            n, total = n + 1, total + float(v)
            out.append((int(seq), True, key[0], n, total / n))
        return pd.DataFrame(out, columns=["seq", "is_add", "sensor_id", "cnt", "avg_temp"]), (n, total)
