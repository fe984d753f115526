"""Groups of rows inside tasks: contiguous runs of equal keys in sorted partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys``, which must be integer columns without
    nulls. Only one run is held at a time, however many batches it spans."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        first = tuple(int(v[0]) for v in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        bounds = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, stop in zip(bounds, bounds[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = tuple(int(v[-1]) for v in columns)
    if held:
        yield pa.Table.from_batches(held)
