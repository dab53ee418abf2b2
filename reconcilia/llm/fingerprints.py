"""Compact document fingerprints by one-permutation MinHash.

The five-word shingles of a text are hashed once. The top bits of a hash choose
one of 128 bins, and each bin keeps its smallest hash. An empty bin takes the
value of a filled one, found by trying bins in a fixed random order of its own,
so that all texts borrow alike (optimal densification). Of every bin eight low
bits are stored, packed into 16 numbers of 64 bits. The share of equal bins,
corrected for bins that agree by chance, estimates the Jaccard similarity of two
texts.

Nulls and odd input: a null or blank text has an empty fingerprint, which is like
another empty one and unlike all others; fewer than five words count as one
shingle; equal texts have equal fingerprints.
"""

from __future__ import annotations

import functools
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
# How many bins an empty one tries before it looks at all filled ones.
TRIES = 6
_TRIED = random.Random(5).choices(range(BINS), k=BINS * TRIES)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as column ``name``.

    Intermediate arrays are columns of their own, so they are computed once.
    """
    in_bin = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    low = lambda h: h.bitwiseAND(F.lit((1 << STORED_BITS) - 1))
    long = lambda x: F.lit(x).cast("long")
    tagged = lambda i, value: F.shiftleft(i, STORED_BITS + 1).bitwiseOR(value)

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    runs = F.transform("_words", lambda h, i: F.xxhash64(h, *[F.get("_words", i + k) for k in range(1, SHINGLE_WORDS)]))
    shingles = F.when(F.size("_words") >= SHINGLE_WORDS, F.slice(runs, F.lit(1), F.size("_words") - (SHINGLE_WORDS - 1))).when(
        F.size("_words") > 0, F.array(F.xxhash64("_words")))
    smallest = F.filter("_sorted", lambda h, i: (i == 0) | (in_bin(h) != in_bin(F.get("_sorted", i - 1))))

    # All bins in order: filled ones with their stored bits, empty ones as null.
    empty = F.array_except(F.sequence(long(0), long(BINS - 1)), F.transform("_filled", in_bin))
    filled = F.transform("_filled", lambda h: tagged(in_bin(h), low(h)))
    in_order = F.sort_array(F.concat(filled, F.transform(empty, lambda i: tagged(i, long(1 << STORED_BITS)))))
    bins = F.transform(in_order, lambda e: F.when(e.bitwiseAND(long(1 << STORED_BITS)) == 0, low(e)))

    order = F.lit(_TRIED)
    tried = lambda i: [F.get("_bins", F.get(order, i * TRIES + t)) for t in range(TRIES)]
    chosen = lambda i: low(F.array_min(F.transform("_filled", lambda h: F.xxhash64(i, in_bin(h)).bitwiseAND(long(-(1 << STORED_BITS))).bitwiseOR(low(h)))))
    dense = F.transform("_bins", lambda v, i: F.coalesce(v, *tried(i), chosen(i)))

    def packed(k: Column) -> Column:
        parts = [F.shiftleft(F.get("_dense", k * 8 + b), 8 * b) for b in range(8)]
        return functools.reduce(lambda a, b: a.bitwiseOR(b), parts)

    return (docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_sorted", F.sort_array(shingles)).drop("_words")
            .withColumn("_filled", smallest).drop("_sorted")
            .withColumn("_bins", bins)
            .withColumn("_dense", dense).drop("_filled", "_bins")
            .withColumn(name, F.when(F.col("_dense").isNull(), F.array().cast("array<bigint>")).otherwise(
                F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), packed)))
            .drop("_dense"))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity, from 0 to 1, of the texts with these fingerprints."""
    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    differ = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-STORED_BITS
    return (F.when(a == b, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.greatest((1 - differ / BINS - chance) / (1 - chance), F.lit(0.0))))
