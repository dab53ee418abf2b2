"""Adding up arrays of fixed size over all tasks of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 16
_CODEC = pa.Codec("zstd", 1)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed with first bytes beside first bytes and so on: most counts are small."""
    return _CODEC.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    raw = np.frombuffer(_CODEC.decompress(packed, 4 * size), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, size).T).view(np.float32).ravel()


def summed_table(rows: DataFrame, size: int, add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """The sum of one table of ``size`` numbers per task.

    ``add`` adds an Arrow batch to the task's table. Spark sums the tables' parts
    apart from each other, and the driver gets a single table. ``size`` must be a
    multiple of ``PARTS``.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.float32)
        for batch in batches:
            add(batch, table)
        if table.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([_packed(x) for x in np.split(table, PARTS)], pa.binary())], names=["part", "numbers"])

    def total(key: tuple, tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = np.zeros(size // PARTS, np.float32)
        for frame in tables:
            for x in frame["numbers"]:
                out += _unpacked(x, len(out))
        yield pd.DataFrame({"part": [key[0]], "numbers": [out.tobytes()]})

    kind = "part int, numbers binary"
    parts = {r["part"]: np.frombuffer(r["numbers"], np.float32) for r in rows.mapInArrow(fill, kind).groupBy("part").applyInPandas(total, kind).collect()}
    return np.concatenate([parts.get(i, np.zeros(size // PARTS, np.float32)) for i in range(PARTS)])
