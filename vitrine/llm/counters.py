"""Add up count tables of fixed size that tasks have filled, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 15


def chunks_of(table: np.ndarray) -> list[tuple[int, bytes]]:
    """The parts of a flat table that hold counts, with their numbers."""
    padded = np.zeros(-(-table.size // CHUNK) * CHUNK, np.uint32)
    padded[:table.size] = table
    parts = padded.reshape(-1, CHUNK)
    return [(i, parts[i].tobytes()) for i in np.flatnonzero(parts.any(axis=1)).tolist()]


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total.setdefault(chunk, np.zeros(CHUNK, np.uint64))
            total[chunk] += np.frombuffer(counts.as_buffer(), np.uint32)
    most = np.iinfo(np.uint32).max
    sums = [np.minimum(counts, most).astype(np.uint32).tobytes() for counts in total.values()]
    yield pa.RecordBatch.from_pydict({"chunk": pa.array(list(total), pa.int32()), "counts": pa.array(sums, pa.binary())})


def sum_tables(chunks: DataFrame, size: int) -> np.ndarray:
    """Sum the rows of ``chunk int, counts binary`` to one table of ``size`` counts.

    The rows of a chunk meet in one task, which keeps only their running sum.
    """
    table = np.zeros(-(-size // CHUNK) * CHUNK, np.uint32).reshape(-1, CHUNK)
    summed = chunks.select("chunk", "counts").repartition("chunk").mapInArrow(_add, "chunk int, counts binary")
    for row in summed.collect():
        table[row.chunk] = np.frombuffer(row.counts, np.uint32)
    return table.ravel()[:size]
