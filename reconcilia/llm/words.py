"""Whole texts as numpy arrays: words, lines and their hashes.

Tasks that look at every word of a corpus work on Arrow batches of a few megabytes,
which Spark and Python both hold several times. A batch is cut into pieces of about a
quarter of a megabyte, and each piece becomes a ``Words`` table, so memory stays bounded
by the batch or by the longest single text.

A word is a run of characters other than space and the control characters tab
to carriage return. Word hashes are 64-bit polynomial hashes of the bytes, mixed
at the end; equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 1 << 18
BATCH_BYTES = 1 << 22
SPACES = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240607).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 2 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown when a longer text comes."""
    global _powers
    if len(_powers[0]) < size:
        steps = np.full(max(size, PIECE_BYTES * 2), _BASE, np.uint64)
        back = np.full(len(steps), _INVERSE, np.uint64)
        steps[0] = back[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(32)
    return h


class Words:
    """The words of some texts that lie one after another in ``data``.

    ``bounds`` are the byte positions where texts start, and the end of the
    last; ``start``, ``end`` and ``text`` tell each word's bytes and text;
    ``first`` tells each text's first word, and the number of all words.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool):
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds
        self.n_texts = len(bounds) - 1
        inside = ~_IS_SPACE[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.inside = inside
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(self.n_texts), self.count)
        self._sums = None

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte strings from ``start`` up to ``end``."""
        up, down = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start])

    def hashes(self) -> np.ndarray:
        return self.spans(self.start, self.end)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words within a text, and each run's
        first word."""
        h = self.hashes()
        n = len(h) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        total = h[at]
        for i in range(1, size):
            total = total * _BASE + h[at + i]
        return mix(total), at

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the sorted byte ``positions`` each text holds."""
        return np.diff(np.searchsorted(positions, self.bounds))


def pieces(texts: pa.Array, lower: bool, size: int = PIECE_BYTES) -> Iterator[Words]:
    """Cut a column of texts into ``Words`` of about ``size`` bytes each, in
    order. A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield Words(raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], lower)
        at = to


def map_texts(df: DataFrame, text: str, fields: list[T.StructField],
              compute: Callable[[pa.Array], Iterable[pa.Array]], keep: bool = False) -> DataFrame:
    """Replace column ``text`` by columns computed from it, batch by batch.

    ``compute`` gets the texts of an Arrow batch and returns one array for each
    of ``fields``. The other columns pass through, and with ``keep`` the text too; one
    that has the name of a new column is replaced by it. The session's Arrow batches are
    limited to ``BATCH_BYTES``, as ten thousand texts can take far more.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    new = {f.name.lower() for f in fields}
    others = [c for c in df.columns if c != text and c.lower() not in new]
    passed = others + [text] if keep else others
    schema = T.StructType([df.schema[c] for c in passed] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(compute(batch.column(len(others))))
            yield pa.RecordBatch.from_arrays(batch.columns[: len(passed)] + made, names=[f.name for f in schema])

    return df.select(*[df[c] for c in others], df[text]).mapInArrow(run, schema)
