"""Document quality from text evidence and site posteriors.

A logistic regression tells how much each word, and the share of symbols and
capitals, speaks for a good document and for a toxic one. It is fitted to a
sample of at most 20,000 labelled documents. The evidence of a text is the sum
over its distinct words, without the log odds of the classes in the sample.

The prior comes from where a document was found. Each site's rate of good (or
toxic) documents is drawn towards the global rate, and each path's within the
site towards the site's: the fewer documents, the more. How strongly follows from
how much the groups differ beyond chance (empirical Bayes). Labelled documents
count by their label, all others by their evidence. Evidence and prior log odds
add up to the posterior.

Nulls and odd input: a null text has no evidence and gets its path's prior; a
null site or path is a group of its own; a document with several labels counts
once, by its highest ones; without labels all posteriors are one half. Repeated
rows are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcilia.llm.quality_rules import text_counts
from reconcilia.llm.words import map_texts, pieces
from reconcilia.session import saved

SLOTS = 1 << 18
TRAINING_ROWS = 20_000
LEAST_Z = 4.0
LEAST_SEEN = 10
TRAITS = ("good", "toxic")


def _evidence_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's distinct words and traits, and the texts they are of."""
    slots, owner, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for w in pieces(texts, lower=True):
        word = w.text * SLOTS + (w.hashes() % np.uint64(SLOTS - 64)).astype(np.int64)
        word = np.unique(word)
        slots.append(word % SLOTS)
        owner.append(word // SLOTS + at)
        at += w.n_texts
    counts = dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"), (c.to_numpy() for c in text_counts(texts))))
    for i, trait in enumerate(("n_symbols", "n_upper")):
        level = np.minimum(counts[trait] * 32 // np.maximum(counts["word_chars"], 1), 31)
        slots.append(SLOTS - 64 + 32 * i + level)
        owner.append(np.arange(len(level)))
    return np.concatenate(slots), np.concatenate(owner)


def _fit(slots: np.ndarray, owner: np.ndarray, label: np.ndarray, steps: int = 200, decay: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on slots that differ between
    the classes beyond chance, less the log odds of the classes themselves."""
    weights, n, n_yes = np.zeros(SLOTS), len(label), label.sum()
    if not 0 < n_yes < n:
        return weights, 0.0
    seen = np.bincount(slots, minlength=SLOTS)
    yes = np.bincount(slots, label[owner], SLOTS)
    share = seen / n
    surprise = (yes / n_yes - (seen - yes) / (n - n_yes)) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * n / n_yes / (n - n_yes))
    used = (seen >= LEAST_SEEN) & (np.abs(surprise) >= LEAST_Z)
    slots, owner = slots[used[slots]], owner[used[slots]]
    odds = math.log(n_yes / (n - n_yes))
    bias, squares, bias_squares = odds, np.full(SLOTS, 1e-8), 1e-8
    for _ in range(steps):
        miss = label - 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[slots], n) + bias, -30, 30)))
        slope = np.bincount(slots, miss[owner], SLOTS) - decay * weights
        squares += slope**2
        weights += 0.2 * slope / np.sqrt(squares)
        bias_squares += miss.sum() ** 2
        bias += 0.2 * miss.sum() / math.sqrt(bias_squares)
    return weights, bias - odds


def learn_evidence(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> list[tuple[np.ndarray, float]]:
    """Weights for each trait, from at most ``most`` labelled documents, chosen by
    a hash of their ids. Only slot numbers of these come to the driver."""
    chosen = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.join(chosen, "doc_id").select("text", *[F.col(t).cast("double") for t in TRAITS])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, owner = _evidence_slots(batch.column(0))
            order = np.argsort(owner, kind="stable")
            parts = np.split(slots[order].astype(np.int32), np.searchsorted(owner[order], np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([p.tobytes() for p in parts[: batch.num_rows]], pa.binary())], names=[*TRAITS, "slots"])

    sample = rows.mapInArrow(number, ", ".join(f"{t} double" for t in TRAITS) + ", slots binary").toArrow()
    parts = [np.frombuffer(x, np.int32) for x in sample.column("slots").to_pylist()]
    slots = np.concatenate([np.zeros(0, np.int32), *parts])
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return [_fit(slots, owner, sample.column(t).to_numpy()) for t in TRAITS]


def _logit(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(safe / (1 - safe))


def _strength(groups: DataFrame, trait: str, towards: Column) -> float:
    """How many documents the wider group's rate counts for, by the method of
    moments: the less groups differ beyond chance, the more."""
    rate = F.col(trait) / F.col("n")
    chance = towards * (1 - towards)
    spread, noise, level = groups.agg(
        F.sum(F.col("n") * F.pow(rate - towards, 2)), F.sum(chance), F.sum(F.col("n") * chance)).first()
    docs = groups.agg(F.sum("n")).first()[0]
    if not docs or not level:
        return 1.0
    beyond = max((spread - noise) / docs, 1e-4 * level / docs)
    return min(max(level / docs / beyond - 1, 1.0), 1e4)


def posteriors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``good`` and ``toxic`` probabilities of documents with ``doc_id``, ``site``,
    ``path`` and ``text``, given ``labels`` with ``doc_id``, ``good`` and
    ``toxic`` (0 or 1)."""
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.coalesce(F.max(t), F.lit(0)).alias(t) for t in TRAITS])
    shared = docs.sparkSession.sparkContext.broadcast(learn_evidence(docs, labels))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        slots, owner = _evidence_slots(texts)
        return [pa.array(np.bincount(owner, w[slots], len(texts)) + bias) for w, bias in shared.value]

    found = map_texts(docs.select("doc_id", "site", "path", "text"), "text", [T.StructField(f"{t}_evidence", T.DoubleType()) for t in TRAITS], weigh)
    known = labels.select(F.col("doc_id").alias("_id"), *[F.col(t).alias(f"{t}_label") for t in TRAITS])
    found = saved(found.join(known, found["doc_id"] == known["_id"], "left").drop("_id"), "evidence")

    rates = found.agg(*[F.avg(f"{t}_label") for t in TRAITS]).first()
    rates = [0.5 if r is None else min(max(r, 1e-3), 1 - 1e-3) for r in rates]
    soft = {t: F.coalesce(F.col(f"{t}_label").cast("double"), 1 / (1 + F.exp(-F.col(f"{t}_evidence") - math.log(p / (1 - p))))) for t, p in zip(TRAITS, rates)}
    paths = saved(found.groupBy("site", "path").agg(F.count("*").alias("n"), *[F.sum(x).alias(t) for t, x in soft.items()]), "paths")
    sites = paths.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", *TRAITS)])
    for t, p in zip(TRAITS, rates):
        k = _strength(sites, t, F.lit(p))
        sites = sites.withColumn(f"{t}_site", (F.col(t) + k * p) / (F.col("n") + k))
    sites = sites.select(F.col("site").alias("_site"), *[f"{t}_site" for t in TRAITS])
    paths = paths.join(sites, paths["site"].eqNullSafe(sites["_site"])).drop("_site")
    for t in TRAITS:
        k = _strength(paths, t, F.col(f"{t}_site"))
        paths = paths.withColumn(f"{t}_path", (F.col(t) + k * F.col(f"{t}_site")) / (F.col("n") + k))
    paths = paths.select(F.col("site").alias("_site"), F.col("path").alias("_path"), *[f"{t}_{x}" for t in TRAITS for x in ("site", "path")])
    return (found.join(paths, found["site"].eqNullSafe(paths["_site"]) & found["path"].eqNullSafe(paths["_path"]))
            .withColumns({t: 1 / (1 + F.exp(-F.greatest(F.least(F.col(f"{t}_evidence") + _logit(F.col(f"{t}_path")), F.lit(500)), F.lit(-500)))) for t in TRAITS})
            .drop("_site", "_path"))


def site_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality and toxicity of every document in the folder ``tables``, with its
    source as the site and its language as the path. Good documents that are not
    toxic are kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.col("source").alias("site"), F.col("lang").alias("path"), "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("good"), "toxic")
    judged = posteriors(docs, labels)
    return judged.select("doc_id", ((F.col("good") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept"), "good", "toxic",
                         "good_evidence", "toxic_evidence", "good_site", "good_path", "toxic_site", "toxic_path")
