"""Helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def fixed_rows(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    """A binary column whose values all hold ``width`` items of ``dtype``, as a matrix."""
    if not len(column):
        return np.empty((0, width), dtype=dtype)
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    return data.view(dtype).reshape(len(column), width)


def binary_column(values: Iterable[bytes]) -> pa.Array:
    return pa.array(list(values), type=pa.binary())


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``keys``, cut into one batch per distinct key.

    Only the rows of the key being read are held, so memory follows the largest
    run, which callers bound by their choice of key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        edges = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for begin, end in zip(edges[:-1], edges[1:]):
            if begin == 0 and held:
                before = held[-1]
                if any(before.column(k)[-1] != batch.column(k)[0] for k in keys):
                    yield pa.concat_batches(held)
                    held = []
            elif held:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.concat_batches(held) if len(held) > 1 else held[0]
