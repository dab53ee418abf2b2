"""Alignment of the tokens that two tokenizers make of the same text.

One tokenizer is a byte-level vocabulary (A), the other one of pieces with byte
fallback (B); the files' paths are arguments. B puts a space before every text, so
A gets the text with a space in front, and both cover the same bytes.

Which tokens belong together follows from sparse 0/1 matrices with one row per
token, kept in compressed rows. The columns are the bytes a token covers, the byte
it ends on, or the group it lies in, where groups are cut wherever tokens of both
sides end. The product A * B-transposed, taken row by row, then holds the pairs of
tokens that share bytes, end together or share a group.

Nulls and odd input: a null or empty text, and one whose tokens do not give back
its exact bytes, has no tokens, groups or links. Names of special tokens in a text
are plain text. Repeated rows are treated alike and all count. Columns of the
documents with the name of a new column are replaced. An empty table gives an empty
result.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reconcilia.llm.byte_pairs import byte_letters
from reconcilia.session import saved

PIECE_CHARS = 1 << 19
# Pairs with at least this share of all links are sent to every task. There can be
# no more than its inverse of them.
COMMON_SHARE = 1 / 400_000
LONG_CHARS = 300_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Rows(NamedTuple):
    """A 0/1 matrix in compressed rows: row i has ``columns[first[i]:first[i + 1]]``."""

    first: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        height = len(self.first) - 1
        row = np.repeat(np.arange(height), np.diff(self.first))
        sizes = np.bincount(self.columns, minlength=self.width)
        return Rows(_starts(sizes), row[np.argsort(self.columns, kind="stable")], height)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every cell of a * b that is not zero, in order.

    Each row of the result is the sum of the rows of ``b`` that the same row of
    ``a`` names (Gustavson's order), so only cells that exist are ever touched.
    """
    sizes = np.diff(b.first)[a.columns]
    entry = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(entry)) - _starts(sizes)[entry]
    column = b.columns[b.first[a.columns][entry] + within]
    row = np.repeat(np.arange(len(a.first) - 1), np.diff(a.first))[entry]
    cell = np.sort(row * b.width + column, kind="stable")
    at = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, np.int64)
    return cell[at] // max(b.width, 1), cell[at] % max(b.width, 1), np.diff(np.append(at, len(cell)))


class Side(NamedTuple):
    """The tokens that one tokenizer made of some texts, one after another."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def incidence(self, link: str, cuts: np.ndarray) -> Rows:
        """Tokens by the bytes they cover (``overlap``), the byte they end on
        (``end``) or their group (``group``)."""
        each = np.arange(len(self.ids) + 1)
        size = int(self.ends[-1]) if len(self.ends) else 0
        if link == "overlap":
            return Rows(np.concatenate([[0], self.ends]), np.arange(size), size)
        if link == "group":
            return Rows(each, np.searchsorted(cuts, self.ends), len(cuts))
        return Rows(each, self.ends - 1, size)


class Aligned(NamedTuple):
    """Tokens of both sides, the bytes where groups end, and the linked tokens."""

    a: Side
    b: Side
    bounds: np.ndarray
    cuts: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        model = json.loads(byte_vocabulary)["model"]
        value = {letter: b for b, letter in enumerate(byte_letters())}
        ids = {token: i for token, i in model["vocab"].items() if all(c in value for c in token)}
        merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this byte-level vocabulary do not follow its merges")
        special = {token for token in ids if len(token) > 1} - {"".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]}
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in ids.items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_str(byte_vocabulary)
        self.slow.encode_special_tokens = True
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.encode_b = pieces.encode
        self.bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(pieces.get_piece_size())]
        self.lengths_a = np.array(list(map(len, self.bytes_a)))
        self.lengths_b = np.array(list(map(len, self.bytes_b)))
        largest = max(len(self.bytes_a), len(self.bytes_b))
        width = len(str(largest))
        digits = np.frombuffer("".join(str(i).rjust(width, "\0") + "," for i in range(largest)).encode(), np.uint8)
        self.digits = digits.reshape(largest, width + 1)

    def encode_a(self, text: str) -> list[int]:
        """Ids on side A. The fast tokenizer fails on very long runs of white space."""
        if len(text) < LONG_CHARS:
            return self.fast.encode_ordinary(text)
        return self.slow.encode(text, add_special_tokens=False).ids

    def align(self, texts: list[str | None], link: str = "end") -> Aligned:
        """Tokens and links of ``texts``."""
        found, sizes = ([], []), []
        for text in texts:
            whole = b" " + text.encode() if text else b""
            a, b = (self.encode_a(" " + text), self.encode_b(text)) if text else ([], [])
            if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                a, b, whole = [], [], b""
            found[0].append(np.array(a, np.int64))
            found[1].append(np.array(b, np.int64))
            sizes.append(len(whole))
        a, b = (Side(ids := np.concatenate([np.zeros(0, np.int64), *tokens]), np.cumsum(lengths[ids]), _starts(np.array([len(t) for t in tokens], np.int64)))
                for tokens, lengths in zip(found, (self.lengths_a, self.lengths_b)))
        none = np.zeros(0, np.int64)
        together, _, _ = product(a.incidence("end", none), b.incidence("end", none).transposed())
        cuts = a.ends[together]
        link_a, link_b, _ = product(a.incidence(link, cuts), b.incidence(link, cuts).transposed())
        return Aligned(a, b, _starts(np.array(sizes, np.int64)), cuts, link_a, link_b)

    def groups(self, x: Aligned) -> Iterator[bytes]:
        """For each text its groups, as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.searchsorted(x.cuts, x.a.ends), np.searchsorted(x.cuts, x.b.ends)
        place_a = np.arange(len(group_a)) + np.searchsorted(group_b, group_a, "left")
        place_b = np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")
        ids = np.empty(len(group_a) + len(group_b), np.int64)
        ids[place_a], ids[place_b] = x.a.ids, x.b.ids
        shown = self.digits[ids]
        shown[place_a[np.diff(group_a, append=-1) != 0], -1] = ord("|")
        shown[place_b[np.diff(group_b, append=-1) != 0], -1] = ord(";")
        length = _starts(np.count_nonzero(shown, axis=1))[x.a.first + x.b.first]
        text = shown[shown != 0].tobytes()
        for start, end in zip(length, length[1:]):
            yield text[start : max(start, end - 1)]


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_vocabulary: str, piece_model: bytes) -> Tokenizers:
    """One pair of tokenizers per Python worker."""
    return Tokenizers(byte_vocabulary, piece_model)


def _per_text(first: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Where each text's links begin, given the texts' first tokens and the linked
    tokens in order."""
    return np.searchsorted(tokens, first)


def _lists(first: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)


def _map_aligned(docs: DataFrame, byte_vocabulary: str, piece_model: str, link: str, new: str,
                 columns: Callable[[Tokenizers, Aligned], list[pa.Array]]) -> DataFrame:
    """Replace ``text`` by the ``new`` columns computed from its aligned tokens.
    Texts are taken some at a time, so memory does not depend on the batch."""
    files = Path(byte_vocabulary).read_text(encoding="utf-8"), Path(piece_model).read_bytes()
    made = docs.sparkSession.createDataFrame([], new).schema
    names = {"text", *(f.name.lower() for f in made)}
    others = [f for f in docs.schema if f.name.lower() not in names]
    schema = made.__class__(others + made.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files)
        for batch in batches:
            texts, start, size = batch.column(len(others)).to_pylist(), 0, 0
            for at, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= PIECE_CHARS or at == len(texts):
                    kept = [c[start:at] for c in batch.columns[: len(others)]]
                    yield pa.RecordBatch.from_arrays(kept + columns(both, both.align(texts[start:at], link)), names=schema.names)
                    start, size = at, 0

    return docs.select(*[docs[f.name] for f in others], docs["text"]).mapInArrow(run, schema)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, link: str = "end") -> DataFrame:
    """``docs`` with, in place of ``text``, the token ids of both sides (``a_ids``,
    ``b_ids``), the ``groups`` written as ``a1,a2|b1;a3|b2,b3``, and ``links``:
    positions of tokens that end together (``end``), share bytes (``overlap``) or
    lie in one group (``group``)."""
    def columns(both: Tokenizers, x: Aligned) -> list[pa.Array]:
        first = _per_text(x.a.first, x.link_a)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        places = [pa.array(x.link_a - x.a.first[text], pa.int32()), pa.array(x.link_b - x.b.first[text], pa.int32())]
        return [_lists(x.a.first, pa.array(x.a.ids, pa.int32())), _lists(x.b.first, pa.array(x.b.ids, pa.int32())),
                pa.array([g.decode() for g in both.groups(x)], pa.string()),
                _lists(first, pa.StructArray.from_arrays(places, ["a", "b"]))]

    return _map_aligned(docs, byte_vocabulary, piece_model, link,
                        "a_ids array<int>, b_ids array<int>, groups string, links array<struct<a int, b int>>", columns)


def alignment_digests(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """``docs`` with, in place of ``text``, its numbers of tokens, groups and links, a
    digest of its groups, and ``pairs``: the two ids of every link in one number."""
    def columns(both: Tokenizers, x: Aligned) -> list[pa.Array]:
        first = _per_text(x.a.first, x.link_a)
        n_groups = np.diff(np.searchsorted(x.cuts, x.bounds, "right"))
        digests = [hashlib.sha256(g).hexdigest() if g else "" for g in both.groups(x)]
        pairs = x.a.ids[x.link_a] << 32 | x.b.ids[x.link_b]
        return [*map(pa.array, (np.diff(x.a.first), np.diff(x.b.first), n_groups, np.diff(first))), pa.array(digests, pa.string()), _lists(first, pa.array(pairs))]

    return _map_aligned(docs, byte_vocabulary, piece_model, "end",
                        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>", columns)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to documents with ``pairs``.

    A pair's count is how many links of all documents hold it. ``count_sum`` adds up
    the counts of a document's links; ``n_best`` counts links whose pair is the most
    frequent one of its B id, ties included. Frequent pairs are looked up in a table
    that every task gets, whose size is bounded by ``COMMON_SHARE``; the others are
    joined, and none of them has many links.
    """
    aligned = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "token_links")
    links = aligned.select("_row", F.explode("pairs").alias("pair"))
    counts = links.groupBy("pair").agg(F.count("*").alias("n"))
    side = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    counts = saved(counts.select("pair", "n", side), "pair_counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    rated = saved(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "rated_pairs")
    least = (counts.agg(F.sum("n")).first()[0] or 0) * COMMON_SHARE
    common, rare = F.broadcast(rated.where(F.col("n") >= least)), rated.where(F.col("n") < least)
    add = [F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")]
    sums = links.join(common, "pair").groupBy("_row").agg(*add).unionByName(
        links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair").groupBy("_row").agg(*add))
    sums = sums.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "n_best", "count_sum").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How two public tokenizers, found in the folder that ``TOKENIZER_DIR`` names,
    cut every document in the folder ``tables``."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rated = rate_links(alignment_digests(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
