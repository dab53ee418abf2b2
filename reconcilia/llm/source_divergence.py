"""How the sources of each language differ in the terms they use.

A term is a run of ASCII letters and characters beyond ASCII, with A-Z as a-z. A
language keeps the terms that occur in at least three of its documents. A source's
share of a kept term, and the language's, is the smoothed frequency in parts per
billion, rounded down, so that all arithmetic is exact. Two shares p and q diverge by
(p - q)^2 / q, rounded down.

Sources are compared with each other over all kept terms. For each source, the terms
that it uses more than its language does are ranked by divergence. Divergence grows
with a term's count in the source and falls with its count in the language, so a term
that many others dominate in both, and in the order of names, cannot be ranked high.
Each partition keeps the terms that fewer than ``top`` others dominate (a skyband),
and only these are brought together and ranked.

Nulls and odd input: a null text, language or source counts as an empty one. Repeated
rows all count. A source without terms still has shares and is compared. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconcilia.session import saved

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
COMPARED_AT_ONCE = 512
# Terms that wait before the dominated ones among them are dropped.
WAITING = 1 << 16
PIECE_BYTES = 8 << 20

# Every byte as part of a term in lower case, or as a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _count(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of every term that some texts have in each
    of their groups."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]] if data is not None else b""
    words = pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(letters)), " ")
    terms = words.flatten().dictionary_encode()
    size = max(len(terms.dictionary), 1)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    of_text, n = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
    cells, place = np.unique(group[of_text // size] * size + of_text % size, return_inverse=True)
    return (cells // size, terms.dictionary.take(pa.array(cells % size)),
            np.bincount(place, n, len(cells)).astype(np.int64), np.bincount(place, minlength=len(cells)))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + PIECE_BYTES, "right")))
            part, at = batch.slice(at, to - at), to
            langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            width = len(sources.dictionary)
            group, terms, n, documents = _count(part.column("text"), langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy())
            made = pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(group // width)), terms.cast(pa.string()), sources.dictionary.take(pa.array(group % width)),
                 pa.array(n), pa.array(documents, pa.int64())], names=["lang", "term", "source", "n", "documents"])
            yield made.filter(pc.not_equal(made.column("term"), ""))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``n`` and ``sources`` (each with its count) of the terms that
    a language keeps. ``docs`` has ``text``, ``lang`` and ``source``, without nulls.

    Tasks count the terms of many texts at once, so what is shuffled are counts."""
    counted = docs.select("text", "lang", "source").mapInArrow(_count_batches, "lang string, term string, source string, n long, documents long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed frequency in parts per billion, exact at any size."""
    parts = (count + 1).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts, (total + terms).cast("decimal(28,0)"))


def with_shares(counts: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The languages with their ``sources`` in order, and the kept terms with the shares
    of their language (``share``) and of each of these sources (``shares``)."""
    used = counts.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counts.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, ["total"])
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    langs = saved(langs.join(sizes, "lang", "left").fillna(0, ["terms", "total"]), "languages")
    known = F.map_from_entries("sources")
    shares = F.transform("groups", lambda g: _share(F.coalesce(F.element_at("known", g["source"]), F.lit(0)), g["total"], F.col("terms")))
    terms = counts.withColumn("known", known).drop("sources").join(langs, "lang").select(
        "lang", "term", "n", "known", "groups", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), shares.alias("shares"))
    return langs, terms


def _pair_sums(terms: DataFrame) -> DataFrame:
    """``value`` of every two sources ``a`` and ``b`` (numbers in their language's
    order): how far the shares of ``a`` diverge from those of ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                part = batch.column(1).filter(pa.array(langs == lang))
                p = part.flatten().to_numpy().reshape(len(part), -1)
                sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for b in range(p.shape[1]):
                    q = p[:, b : b + 1]
                    sums[lang][:, b] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, table in sums.items():
            a, b = np.indices(table.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * table.size, pa.string()), *map(pa.array, (a.ravel(), b.ravel(), table.ravel()))], names=["lang", "a", "b", "value"])

    sums = terms.select("lang", "shares").mapInArrow(run, "lang string, a int, b int, value long")
    return sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def skyband(n: np.ndarray, common: np.ndarray, top: int) -> np.ndarray:
    """Positions, in order, of the terms that fewer than ``top`` others dominate. A term
    dominates a later one if ``n`` is no smaller and ``common`` no larger.

    In the order below every term comes after all that dominate it. If there are
    ``top`` of these, the first ``top`` are kept themselves, so comparing with kept
    terms is enough.
    """
    order = np.lexsort((np.arange(len(n)), common, -n))
    kept = np.zeros(0, np.int64)
    for at in range(0, len(order), COMPARED_AT_ONCE):
        block = order[at : at + COMPARED_AT_ONCE]
        before = np.concatenate([kept, block])
        dominated = (before[:, None] < block) & (common[before][:, None] <= common[block]) & (n[before][:, None] >= n[block])
        kept = np.concatenate([kept, block[dominated.sum(axis=0) < top]])
    return np.sort(kept)


def _skybands(terms: DataFrame, top: int) -> DataFrame:
    """What each partition keeps of ``terms`` (``lang``, ``source``, ``item``, ``value``,
    ``n``, ``common``)."""
    def reduced(rows: pa.Table) -> pa.Table:
        return rows.take(skyband(rows["n"].to_numpy(), rows["common"].to_numpy(), top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting = None, None
        for batch in batches:
            names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                if names[start] != group:
                    if waiting is not None:
                        yield from reduced(waiting).to_batches()
                    group, waiting = names[start], part
                else:
                    waiting = pa.concat_tables([waiting, part])
                    if len(waiting) >= WAITING:
                        waiting = reduced(waiting)
        if waiting is not None:
            yield from reduced(waiting).to_batches()

    return terms.sortWithinPartitions("lang", "source", "item").mapInArrow(run, terms.schema)


def source_divergence(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for each source the
    other sources of its language (part ``pair``) and its ``top`` terms (part ``term``)."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    langs, terms = with_shares(saved(term_counts(docs), "term_counts"), docs)
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    pairs = (langs.select("lang", "groups", F.posexplode("groups").alias("a", "one"))
             .select("lang", "a", "one", F.posexplode("groups").alias("b", "other")).where("a != b")
             .join(_pair_sums(terms), ["lang", "a", "b"], "left")
             .select("lang", F.col("one.source").alias("source"), F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))
    pairs = pairs.withColumn("rank", F.row_number().over(ranks))

    of_source = F.transform(F.arrays_zip("groups", "shares"), lambda x: F.struct(
        x["groups"]["source"].alias("source"), x["shares"].alias("p"), F.element_at("known", x["groups"]["source"]).alias("count")))
    q = F.col("share")
    each = terms.select("lang", "term", F.col("n").alias("common"), "share", F.inline(F.filter(of_source, lambda x: x["count"].isNotNull() & (x["p"] > q))))
    value = F.call_function("div", (F.col("p") - q) * (F.col("p") - q), q)
    each = each.select("lang", "source", F.col("term").alias("item"), value.alias("value"), F.col("count").alias("n"), "common")
    best = _skybands(each, top).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    return pairs.unionByName(best.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The divergence of all sources in the folder ``tables``."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
