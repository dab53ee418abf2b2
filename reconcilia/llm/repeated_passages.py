"""Removing passages that an earlier document already has.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Texts count as UTF-8 bytes, and strings do not cross
documents.

1. Every string of 50 bytes belongs to the smallest hash among its 16-byte
   strings. Neighbouring strings with the same smallest hash form a fragment, and
   that hash chooses the fragment's shard, so equal strings meet in one shard.
2. The fragments' hashes go to the shards first, without text. Of equal fragments
   only the one with the smallest id is compared; the others are known to be
   repeated. A task already does this among its own texts and spreads the known
   ones by document.
3. Only fragments whose smallest hash several documents have come back to their
   documents and are sent with text.
4. A shard builds the suffix array of its fragments by induced sorting and, in
   text order, the common prefixes of neighbours in it. Neighbours that share 50
   bytes form a group, of which all but the smallest id's go.

A passage that very many documents share begins and ends in fragments that differ
in every document and still have one smallest hash. Such crowded hashes are found
in a sample of the documents and go to no shard: each of their 50-byte strings
goes by its own hash instead. A task settles its own copies first and asks only
for the smallest id it has, so no string is crowded again. The sample decides
which way a string takes, never whether it is removed.

Nulls and odd input: a null text counts as empty; a document whose id is null is
kept whole and repeats nobody; texts under 50 bytes are kept; rows with one id do
not remove each other. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconcilia.llm.suffixes import common_prefixes, suffix_array
from reconcilia.llm.words import Words, pieces

LENGTH = 50
ANCHOR = 16
ANCHOR_BITS = 40
SHARD_BYTES = 2_000_000
PIECE = 1 << 20
FLUSH_BYTES = 24_000_000
SAMPLE = 16


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of several spans, one after another."""
    first = np.cumsum(size) - size
    return data[np.repeat(start - first, size) + np.arange(size.sum())]


def _fragments(w: Words) -> tuple[np.ndarray, ...]:
    """Smallest hash, text, start and number of 50-byte strings of each fragment."""
    n = len(w.data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(len(w.data) - ANCHOR + 1)
    least = w.spans(at, at + ANCHOR)
    width = LENGTH - ANCHOR + 1
    for step in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:n], least[width - 32 : width - 32 + n])
    text = np.repeat(np.arange(w.n_texts), np.diff(w.bounds))
    inside = text[:n] == text[LENGTH - 1 :]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    ends = np.flatnonzero(new | ~inside)
    stop = np.append(ends, n)[np.searchsorted(ends, start, "right")]
    return least[start] >> np.uint64(64 - ANCHOR_BITS), text[start], start, stop - start


def _small(numbers: np.ndarray) -> np.ndarray:
    """Signed numbers near zero as small unsigned ones."""
    return (numbers << 1) ^ (numbers >> 63)


def _signed(numbers: np.ndarray) -> np.ndarray:
    return (numbers.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(numbers & 1)


def _pack(arrays: list[np.ndarray]) -> bytes:
    """Numbers go byte plane by byte plane, which compresses better; ids as steps
    from one to the next, and so that most planes are empty."""
    anchor, doc, start, count, _ = arrays
    planes = [a.view(np.uint8).reshape(-1, 8).T.tobytes() for a in (anchor, _small(np.diff(doc, prepend=0)), start, _small(count))]
    return zstandard.compress(b"".join([np.int64(len(arrays[0])).tobytes(), *planes, arrays[-1].tobytes()]), 1)


def _unpack(blob: bytes) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(blob), np.uint8)
    n = int(raw[:8].view(np.int64)[0])
    numbers = [raw[8 + 8 * n * i : 8 + 8 * n * (i + 1)].reshape(8, n).T.copy().view(kind).ravel()
               for i, kind in enumerate((np.uint64, np.int64, np.int64, np.int64))]
    anchor, steps, start, count = numbers
    return [anchor, np.cumsum(_signed(steps)), start, _signed(count), raw[8 + 32 * n :]]


def _deal(held: list[list[np.ndarray]], shards: int, hashes: bool) -> pa.RecordBatch:
    """Fragments as one packed row a shard, each with its own hash or its text."""
    anchor, doc, start, count, data = (np.concatenate(x) for x in zip(*held))
    size = np.where(count > 0, 8 if hashes else count + LENGTH - 1, 0)
    shard = (np.where(count > 0, anchor, doc.view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    first = np.cumsum(size) - size
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    blobs = [_pack([anchor[x], doc[x], start[x], count[x], _gather(data, first[x], size[x])]) for x in np.split(order, cuts)]
    return pa.RecordBatch.from_arrays([pa.array(shard[order][np.append(0, cuts)]), pa.array(blobs, pa.binary())], names=["shard", "blob"])


def _copies(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Fragments that equal one of a smaller id."""
    order = np.lexsort((doc, key))
    again = np.zeros(len(order), bool)
    again[1:] = key[order][1:] == key[order][:-1]
    lead = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    return order[again & (doc[order] > doc[order][lead])]


def _shared(anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which fragments have a hash that several documents have."""
    shared = np.zeros(len(anchor), bool)
    if len(anchor):
        order = np.argsort(anchor, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0))
        several = np.minimum.reduceat(doc[order], first) != np.maximum.reduceat(doc[order], first)
        shared[order] = np.repeat(several, np.diff(np.append(first, len(order))))
    return shared


def _repeats(doc: np.ndarray, start: np.ndarray, count: np.ndarray, data: np.ndarray) -> pd.DataFrame:
    """Byte ranges of one shard's documents that an earlier document has."""
    if not len(doc):
        return pd.DataFrame({"doc_id": [], "start": [], "stop": []}, dtype="int64")
    size = count + LENGTH - 1
    spans = Words(data, np.array([0, len(data)]), lower=False).spans
    piece = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    counts = offset < count[piece]  # where a whole string starts
    suffixes = suffix_array(data, LENGTH, spans)
    prefix = np.cumsum(common_prefixes(data, suffixes, LENGTH)[suffixes] < LENGTH)
    whole = counts[suffixes]
    suffixes, prefix = suffixes[whole], prefix[whole]
    group = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
    owner = doc[piece[suffixes]]
    earliest = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(owner))))
    gone = np.zeros(len(data) + 1, bool)
    gone[suffixes[owner > earliest]] = True
    opens = np.flatnonzero(gone[:-1] & ~(np.append(False, gone[:-2]) & (offset > 0)))
    closes = np.flatnonzero(gone[:-1] & ~(gone[1:] & (np.append(offset[1:], 0) > 0)))
    base = start[piece[opens]] + offset[opens]
    return pd.DataFrame({"doc_id": doc[piece[opens]], "start": base, "stop": base + closes - opens + LENGTH})


def crowded_anchors(docs: DataFrame) -> np.ndarray:
    """Smallest hashes whose fragments alone would fill a quarter of a shard, in
    order, as one document in ``SAMPLE`` tells."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in pieces(batch.column(0), lower=False, size=PIECE):
                anchor, _, _, count = _fragments(w)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(count + LENGTH - 1)], names=["anchor", "size"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    sizes = sample.mapInArrow(load, "anchor long, size long").groupBy("anchor").agg(F.sum("size").alias("size"))
    crowded = sizes.where(F.col("size") * SAMPLE > SHARD_BYTES // 4).select("anchor").toArrow().column(0).to_numpy()
    return np.sort(crowded.view(np.uint64))


def _asked(held: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Strings by their hash; those that a smaller id here has are known to be
    repeated, and go in runs, by document."""
    key, doc, start = (np.concatenate(x) for x in zip(*held))
    known = np.zeros(len(key), bool)
    known[_copies(key, doc)] = True
    opens = np.ones(len(key), bool)
    opens[1:] = ~(known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1))
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(key)) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (known[first], np.where(known, doc, key)[first], doc[first], start[first], start[last] + LENGTH)],
        names=["known", "key", "doc_id", "start", "stop"])


def crowded_ranges(docs: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Byte ranges to remove among the strings whose smallest hash is crowded."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for w in pieces(batch.column(1), lower=False, size=PIECE):
                anchor, text, start, count = _fragments(w)
                chosen = np.isin(anchor, crowded)
                text, start, count = text[chosen], start[chosen], count[chosen]
                place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = np.repeat(text, count)
                held.append([w.spans(place, place + LENGTH).view(np.int64), ids[at + text], place - w.bounds[text]])
                at += w.n_texts
                if sum(h[0].nbytes * 3 for h in held) > FLUSH_BYTES:
                    yield _asked(held)
                    held.clear()
        if sum(len(h[0]) for h in held):
            yield _asked(held)

    found = docs.where("doc_id is not null").mapInArrow(strings, "known boolean, key long, doc_id long, start long, stop long")
    return (found.withColumn("least", F.min("doc_id").over(Window.partitionBy("known", "key")))
            .where("known or doc_id > least").select("doc_id", "start", "stop"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of byte ranges to remove from documents
    (``doc_id``, ``text``); ranges of one document may overlap."""
    docs = docs.select("doc_id", "text")
    crowded = crowded_anchors(docs)
    shards = 1 + int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for w in pieces(batch.column(1), lower=False, size=PIECE):
                anchor, text, start, count = _fragments(w)
                if len(crowded):
                    sharded = ~np.isin(anchor, crowded)
                    anchor, text, start, count = anchor[sharded], text[sharded], start[sharded], count[sharded]
                doc = ids[at + text]
                key = w.spans(start, start + count + LENGTH - 1)
                # A negative number marks a fragment that is known to be repeated.
                count[_copies(key, doc)] *= -1
                held.append([anchor, doc, start - w.bounds[text], count, key[count > 0].view(np.uint8)])
                at += w.n_texts
                if sum(h[0].nbytes * 5 for h in held) > FLUSH_BYTES:
                    yield _deal(held, shards, hashes=True)
                    held.clear()
        if sum(len(h[0]) for h in held):
            yield _deal(held, shards, hashes=True)

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        anchor, doc, start, count, data = (np.concatenate(x) for x in zip(*map(_unpack, frame["blob"])))
        new = np.flatnonzero(count > 0)
        count[new[_copies(data.view(np.uint64), doc[new])]] *= -1
        keep = count < 0
        keep[~keep] = _shared(anchor[~keep], doc[~keep])
        return pd.DataFrame({"doc_id": doc[keep], "anchor": anchor[keep].view(np.int64), "start": start[keep], "count": count[keep]})

    def add_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc, text, marks in zip(*(batch.column(i) for i in range(3))):
                if not marks.is_valid:
                    continue
                anchor, start, count = (marks.values.field(i).to_numpy() for i in range(3))
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                inside = start + np.abs(count) + LENGTH - 1 <= len(data)  # a repeated id may have a shorter text
                anchor, start, count = anchor[inside], start[inside], count[inside]
                new = count > 0
                held.append([anchor.view(np.uint64), np.full(len(start), doc.as_py()), start, count,
                             _gather(data, start[new], count[new] + LENGTH - 1)])
                size += sum(x.nbytes for x in held[-1])
                if size > FLUSH_BYTES:
                    yield _deal(held, shards, hashes=False)
                    held.clear()
                    size = 0
        if sum(len(h[0]) for h in held):
            yield _deal(held, shards, hashes=False)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        _, doc, start, count, data = (np.concatenate(x) for x in zip(*map(_unpack, frame["blob"])))
        known = count < 0
        done = pd.DataFrame({"doc_id": doc[known], "start": start[known], "stop": start[known] - count[known] + LENGTH - 1})
        return pd.concat([done, _repeats(doc[~known], start[~known], count[~known], data)])

    marks = (docs.where("doc_id is not null").mapInArrow(cut, "shard long, blob binary")
             .groupBy("shard").applyInPandas(choose, "doc_id long, anchor long, start long, count long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("marks")))
    ranges = (docs.join(marks, "doc_id", "left").mapInArrow(add_text, "shard long, blob binary")
              .groupBy("shard").applyInPandas(compare, "doc_id long, start long, stop long"))
    return ranges.unionByName(crowded_ranges(docs, crowded)) if len(crowded) else ranges


def remaining_bytes(text: bytes, ranges: list | None) -> tuple[bytes, int]:
    """The text without the ranges, and how many separate runs they form."""
    out, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted(ranges or []):
        if start > end:
            runs += 1
            out.append(text[at:start])
        end = max(end, stop)
        at = max(at, end)
    return b"".join([*out, text[at:]]), runs


def without_repeats(docs: DataFrame) -> DataFrame:
    """Sizes and a digest of what is left of each document (``doc_id``, ``text``)."""
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = docs.select("doc_id", "text").join(ranges, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                text = (text.as_py() or "").encode("utf-8")
                kept, runs = remaining_bytes(text, [(r["start"], r["stop"]) for r in ranges.as_py() or []])
                rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated passages leave of all documents in the folder ``tables``."""
    return without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
