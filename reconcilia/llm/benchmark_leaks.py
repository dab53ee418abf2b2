"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

Words are runs of letters, digits and all characters beyond ASCII; A-Z counts as
a-z. Every ten consecutive words of a benchmark item form a window, and an item with
fewer words is one window. A document word is hit if it lies in an occurrence of any
window.

Texts are searched as their words with one separator between them. A table tells
from the hash of a block of up to eight bytes how far the search may move on without
missing a window; where it may not move, the same hash selects the windows to
compare with the text itself. Many places of a text are searched at a time. Windows
are searched by groups of similar length, since the shortest one limits the moves.

Benchmarks are sent to the tasks in parts of at most ``PART_BYTES``, or one item;
documents pass all parts in one job and are never shuffled.

Nulls and odd input: a null text has no words; items without words or without an id
are left out; items with equal ids count as one; repeated documents are treated
alike. Columns of the documents with the name of a new column are replaced. Empty
tables are no special case.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_WORDS = 10
PART_BYTES = 16 << 20
PIECE_BYTES = 1 << 20
# A stretch of text is searched from its end to its start, beside all others.
STRETCH = 256
BLOCK = 8
TABLE_BITS = 20

_GAP, _BREAK = 32, 1
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123 or 65 <= b < 91)]] = _GAP
_PLAIN[0] = _BREAK


class Plain:
    """Some texts as words with one separator between them.

    ``data`` has a margin at both ends; ``first`` is the number of each text's first
    word, and of all words.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), "\0", " ")
        joined = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\0", pa.large_string()))
        _, offsets, data = joined.buffers()
        bounds = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
        raw = _PLAIN[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
        spare = raw == _GAP
        spare[1:] &= raw[:-1] <= _GAP
        raw = raw[~spare]
        self.data = np.concatenate([np.full(BLOCK, _BREAK, np.uint8), raw, np.full(BLOCK, _BREAK, np.uint8)])
        inside = self.data > _GAP
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        breaks = np.flatnonzero(raw == _BREAK) + BLOCK
        self.first = np.concatenate([[0], np.searchsorted(self.starts, breaks)])


def _blocks(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers with the last byte highest."""
    return np.ndarray(len(data) - BLOCK + 1, "<u8", data, strides=(1,))


class Windows:
    """Search tables for windows of similar length.

    ``data`` holds the benchmark items one after another; ``start``, ``end`` and
    ``item`` tell where each window lies in it and whose it is.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray):
        self.least = least = int((end - start).min())
        self.unused = np.uint64(8 * (BLOCK - min(BLOCK, least)))
        self.shift = np.full(1 << TABLE_BITS, least - min(BLOCK, least) + 1, np.int64)
        blocks = _blocks(data)
        for left in range(least - min(BLOCK, least), -1, -1):
            last = blocks[start + (least - left - BLOCK)] >> self.unused
            self.shift[self._place(last)] = left
        order = np.argsort(last)
        self.last, self.start, self.end, self.item = last[order], start[order], end[order], item[order]
        self.text = data.tobytes()

    def _place(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def occurrences(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Start, end and item of every window in ``data``, from word to word."""
        blocks = _blocks(data)
        at = np.arange(BLOCK + self.least - 1, len(data) - BLOCK, STRETCH)
        stop = np.minimum(at + STRETCH, len(data) - BLOCK)
        found = [np.zeros(0, np.int64)]
        while len(at):
            move = self.shift[self._place(blocks[at - (BLOCK - 1)] >> self.unused)]
            last = at[move == 0]
            found.append(last[data[last - self.least] <= _GAP])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.concatenate(found)
        block = blocks[last - (BLOCK - 1)] >> self.unused
        bucket = zip((last - (self.least - 1)).tolist(), np.searchsorted(self.last, block).tolist(), np.searchsorted(self.last, block, "right").tolist())
        text = data.tobytes()
        for start, low, high in bucket:
            for i in range(low, high):
                end = start + int(self.end[i] - self.start[i])
                if text[end : end + 1] <= b" " and text[start:end] == self.text[self.start[i] : self.end[i]]:
                    yield start, end, int(self.item[i])


@functools.lru_cache(maxsize=1)
def _tables(texts: tuple[str, ...]) -> list[Windows]:
    """Search tables of benchmark texts, made once per Python worker."""
    plain = Plain(pa.array(texts, pa.string()))
    ends = np.flatnonzero((plain.data[:-1] > _GAP) & (plain.data[1:] <= _GAP)) + 1
    count = np.diff(plain.first)
    item = np.repeat(np.arange(len(texts)), count)
    word = np.arange(len(item))
    left = plain.first[1:][item] - word
    full = np.flatnonzero((left >= WINDOW_WORDS) | (word == plain.first[item]))
    start, end = plain.starts[full], ends[full + np.minimum(left[full], WINDOW_WORDS) - 1]
    kind = np.minimum(np.log2(np.maximum(end - start, 1)).astype(int), 5)
    return [Windows(plain.data, start[kind == k], end[kind == k], item[full][kind == k]) for k in np.unique(kind)]


def _search(texts: pa.Array, items: dict[str, list[str]]) -> tuple[np.ndarray, list[list[int]], list[set]]:
    """For each text its number of words, the numbers of its hit words, and the ids of
    items with an occurrence in it. ``items`` has the ids of every benchmark text."""
    plain = Plain(texts)
    hits, found = [[] for _ in texts], [set() for _ in texts]
    edge = np.zeros(len(plain.starts) + 1, np.int64)
    ids = list(items.values())
    for table in _tables(tuple(items)):
        for start, end, item in table.occurrences(plain.data):
            word, after = np.searchsorted(plain.starts, (start, end))
            edge[word] += 1
            edge[after] -= 1
            found[np.searchsorted(plain.first, word, "right") - 1].update(ids[item])
    for word in np.flatnonzero(np.cumsum(edge)).tolist():
        text = np.searchsorted(plain.first, word, "right") - 1
        hits[text].append(word - int(plain.first[text]))
    return np.diff(plain.first), hits, found


def _mark(docs: DataFrame, items: dict[str, list[str]]) -> DataFrame:
    """Add what is found of some items to ``n_words``, ``hit_words`` and ``item_ids``."""
    places = {name: docs.columns.index(name) for name in ("text", "n_words", "hit_words", "item_ids")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column(places["text"]).fill_null("")).to_numpy())
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + PIECE_BYTES, "right")))
                part = batch.slice(at, to - at)
                columns, at = part.columns, to
                n_words, hits, found = _search(columns[places["text"]], items)
                columns[places["n_words"]] = pa.array(n_words, pa.int64())
                for name, new, kind in (("hit_words", hits, pa.int64()), ("item_ids", found, pa.string())):
                    if any(new):
                        old = columns[places[name]].to_pylist()
                        columns[places[name]] = pa.array([sorted({*x, *y}) for x, y in zip(old, new)], pa.list_(kind))
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (numbers of the words inside benchmark
    windows, from 0) and ``item_ids`` (the items found, as sorted strings)."""
    new = {"n_words": "long", "hit_words": "array<long>", "item_ids": "array<string>"}
    docs = docs.select(*[docs[c] for c in docs.columns if c.lower() not in new]).withColumns(
        {name: F.lit(0).cast("long") if kind == "long" else F.array().cast(kind) for name, kind in new.items()})
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    for part in range(parts):
        texts = defaultdict(list)
        for row in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect():
            texts[row["text"]].append(row["item_id"])
        docs = _mark(docs, dict(texts))
    return docs


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they were."""
    row = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")
    clean = find_leaks(docs.select(row, docs["text"]), benchmark).where(F.size("hit_words") == 0)
    return clean.select("row.*", "text").select(*docs.columns)


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents of the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    n_hit = F.size("hit_words").cast("long")
    return find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
