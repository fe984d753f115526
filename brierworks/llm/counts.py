"""How frequent hashed things are in a whole corpus, in arrays of fixed size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELLS = 1 << 22


def cells(hashes: np.ndarray) -> np.ndarray:
    """The count cell of each 64-bit hash."""
    return (hashes.view(np.uint64) & np.uint64(CELLS - 1)).astype(np.int64)


def frequency_levels(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """One byte a cell that grows with the logarithm of its count; 0 only for none.

    ``count(batch, total)`` adds to the counts of one task; within a task a cell counts
    to 255 at most. A few tasks add up the others, then one of them all, so the driver
    receives a single array whatever the corpus.
    """
    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int32)
        for batch in batches:
            count(batch, total)
        yield _row(np.minimum(total, 255).astype(np.uint8))

    def add(kind: type) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CELLS, dtype=np.uint32)
            for batch in batches:
                for counts in batch.column("counts"):
                    total += np.frombuffer(counts.as_buffer(), dtype=kind)
            yield _row(total if kind is np.uint8 else np.minimum(np.ceil(8 * np.log2(1 + total)), 255).astype(np.uint8))
        return run

    width = max(1, math.isqrt(rows.sparkSession.sparkContext.defaultParallelism))
    result = (rows.mapInArrow(fill, "counts binary").repartition(width).mapInArrow(add(np.uint8), "counts binary")
              .repartition(1).mapInArrow(add(np.uint32), "counts binary").first())
    return np.frombuffer(result["counts"], dtype=np.uint8)


def _row(counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"counts": pa.array([counts.tobytes()], pa.binary())})
