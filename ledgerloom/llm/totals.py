"""Sums of fixed-size numeric tables over all tasks of a job.

Each task adds its rows up into one numpy array of a size that does not depend on the
data. The arrays are cut into parts, and every part is summed as a stream in one task, so
neither a task nor the driver ever holds more than one table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 16
_SCHEMA = "part int, numbers binary"


def _rows(arrays: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [zlib.compress(a.tobytes(), 1) for a in arrays.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(arrays), pa.int32()), pa.array(packed, pa.binary())], names=["part", "numbers"]
    )


def total(
    rows: DataFrame, add_up: Callable[[Iterator[pa.RecordBatch]], np.ndarray], dtype: type
) -> np.ndarray | None:
    """The sum over all tasks of ``add_up``'s flat arrays; None when there are no rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = add_up(batches)
        if table.any():
            yield _rows(dict(enumerate(np.array_split(table.astype(dtype), PARTS))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["numbers"], strict=True):
                numbers = np.frombuffer(zlib.decompress(packed.as_buffer()), dtype=dtype)
                sums[part] = sums[part] + numbers if part in sums else numbers
        if sums:
            yield _rows(sums)

    merged = rows.mapInArrow(partial, _SCHEMA).repartition(PARTS, "part").mapInArrow(merge, _SCHEMA)
    parts = {row.part: np.frombuffer(zlib.decompress(row.numbers), dtype=dtype) for row in merged.collect()}
    return np.concatenate([parts[p] for p in sorted(parts)]) if parts else None
