"""Encoding texts with a byte-pair vocabulary, and decoding them again.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases,
drops white space and marks word ends with a suffix; the file's path is an
argument, and the driver sends its content to the tasks. A word's symbols form a
doubly linked list, and a priority queue of merge ranks tells which neighbours
to merge next; entries whose symbols have changed since are skipped. Decoding
looks up each id's vocabulary string and joins the strings as the file says
(with a space between them if it names no decoder).

Nulls and odd input: a null text counts as empty and has no tokens; repeated
rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reconcilia.llm.words import map_texts

CACHED_WORDS = 300_000
_CONTROLS = re.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary strings: printable
    Latin-1 stands for itself, the others follow from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class Vocabulary:
    """Merges and strings of one vocabulary file, with a cache of words."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        kinds = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or "Lowercase" not in kinds or spec["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("this is not a lower-casing byte-pair vocabulary with word ends and no decoder")
        ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.strings = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for string, i in [*ids.items(), *self.special.items()]:
            self.strings[i] = string
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}
        self.lefts, self.rights, self.merged = (list(x) for x in zip(*pairs))
        self.letters = {c: i for c, i in ids.items() if len(c) == 1}
        self.ends = {c: ids[c + self.end] for c in self.letters}
        # The file's own rules split other texts; plain ASCII needs the pattern alone.
        self.bytes = {b: letter for b, letter in enumerate(byte_letters())}
        rules = Tokenizer.from_str(content)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.pattern = regex.compile(next(x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"))
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of a word, given as the letters of its bytes."""
        ids = [self.letters[c] for c in piece]
        ids[-1] = self.ends[piece[-1]]
        find, lefts, rights, n = self.ranks.get, self.lefts, self.rights, len(ids)
        # An entry is a merge's rank with the position of its left symbol.
        queue = [rank << 32 | i for i, pair in enumerate(zip(ids, ids[1:])) if (rank := find(pair)) is not None]
        if not queue:
            return ids
        heapify(queue)
        before, after = list(range(-1, n)), list(range(1, n + 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] != lefts[rank] or j >= n or ids[j] != rights[rank]:
                continue  # one of the two has been merged since
            merged = ids[i] = self.merged[rank]
            ids[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := find((merged, ids[k]))) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := find((ids[h], merged))) is not None:
                heappush(queue, rank << 32 | h)
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            pieces = self.pattern.findall(word.lower())
        elif max(word) < "\u0250" and word.isprintable():  # composed Latin letters
            pieces = [p.encode().decode("latin-1").translate(self.bytes) for p in self.pattern.findall(word.lower())]
        else:
            pieces = [piece for piece, _ in self.split(self.normalize(word))]
        out = []
        for piece in pieces:
            if (ids := self._pieces.get(piece)) is None:
                if len(self._pieces) >= CACHED_WORDS:
                    self._pieces.clear()
                ids = self._pieces[piece] = array("i", self.merge(piece)).tobytes()
            out.append(ids)
        return out[0] if len(out) == 1 else b"".join(out)

    def _plain(self, text: str) -> bytes:
        # str.split also splits at four control characters that are no white space.
        words = [w for w in _SPACE.split(text) if w] if _CONTROLS.search(text) else text.split()
        known, out = self._words, []
        for w in words:
            ids = known.get(w)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[w] = self._word(w)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; special tokens written in it count as such."""
        if not self.marks or "<" not in text:
            return np.frombuffer(self._plain(text), np.int32)
        parts = self.marks.split(text)
        parts = [array("i", [self.special[x]]).tobytes() if i % 2 else self._plain(x) for i, x in enumerate(parts)]
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of ``ids``, joined."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=1)
def _vocabulary(content: str) -> Vocabulary:
    """One vocabulary per Python worker, so its cache outlives a task."""
    return Vocabulary(content)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``."""
    content = Path(vocabulary).read_text(encoding="utf-8")

    def run(texts: pa.Array) -> list[pa.Array]:
        encode = _vocabulary(content).encode
        return [pa.array([encode(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))]

    return map_texts(docs, "text", [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], run)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with, in place of ``text``, the number of its tokens, a digest of
    their ids and a digest of the text decoded from them. The ids themselves
    never leave the task."""
    content = Path(vocabulary).read_text(encoding="utf-8")

    def run(texts: pa.Array) -> list[pa.Array]:
        codec, rows = _vocabulary(content), []
        for text in texts:
            ids = codec.encode(text.as_py() or "")
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                         hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest()))
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return map_texts(docs, "text", [
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())], run)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document in the folder ``tables``, with
    the word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return token_digests(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
