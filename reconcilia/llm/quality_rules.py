"""Quality rules whose cutoffs carry a guarantee on false rejections.

Every document gets counts such as its symbols, repeated lines and repeated
three-word windows. Fixed base rules reject very short and very repetitive
documents. Further rules compare a ratio of these counts with a cutoff that is
chosen per stratum (language) from labelled documents: for each rule, cutoffs
are tried from lenient to strict, and the strictest one is used for which an
exact binomial test still shows that at most ``max_false_rejection`` of the good
documents are lost. Trying cutoffs in a fixed order and stopping at the first
failure needs no correction along the order; over strata and rules the error
level and the permitted loss are divided (Bonferroni).

Nulls and odd input: a null text counts as empty and fails the base rules; a
null stratum is a stratum of its own; a stratum with too few labelled documents
to prove anything gets no cutoffs, so only the base rules apply there. Repeated
rows are judged alike. Empty tables give empty results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcilia.llm.words import Words, map_texts, pieces
from reconcilia.session import saved

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios that a rule compares with its cutoff, and cutoffs from lenient to strict.
RULES = {
    "symbols": (lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), [0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1]),
    "upper": (lambda: F.col("n_upper") / F.greatest("word_chars", F.lit(1)), [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    "dup_lines": (lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    "repeats": (lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2]),
}


def _counts(w: Words) -> np.ndarray:
    lead = (w.data & 0xC0) != 0x80
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    upper = np.zeros(256, bool)
    upper[65:91] = True
    per = lambda mask: w.per_text(np.flatnonzero(mask))

    # Lines: split at \n and at text bounds; only lines with a word count.
    breaks = np.flatnonzero(w.data == 10)
    start = np.sort(np.concatenate([w.bounds[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([w.bounds[1:], breaks]), kind="stable")
    text = np.searchsorted(w.bounds[1:], end, "left")
    has_word = np.searchsorted(w.start, start) < np.searchsorted(w.start, end)
    start, end, text = start[has_word], end[has_word], text[has_word]
    lines = np.bincount(text, minlength=w.n_texts)
    pairs = np.empty(len(start), [("text", np.int64), ("hash", np.uint64)])
    pairs["text"], pairs["hash"] = text, w.spans(start, end)
    distinct = np.bincount(np.unique(pairs)["text"], minlength=w.n_texts) if len(pairs) else lines

    # Words that lie in a three-word window found at least twice in their text.
    window, at = w.shingles(3)
    window = window ^ (w.text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    in_order = np.sort(window)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    repeated = np.zeros(len(w.start) + 3, bool)
    if len(twice):
        found = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
        hit = at[twice[found] == window]
        for i in range(3):
            repeated[hit + i] = True
    n_repeat = np.diff(np.concatenate([[0], np.cumsum(repeated)])[w.first])
    return np.stack([w.count, per(lead & w.inside), per(symbol[w.data]), lines - distinct, n_repeat, lines, per(upper[w.data])])


def text_counts(texts: pa.Array) -> list[pa.Array]:
    """The counts named in ``COUNTS`` for each text."""
    parts = [np.zeros((len(COUNTS), 0), np.int64), *(_counts(w) for w in pieces(texts, lower=False))]
    return [pa.array(x, pa.int64()) for x in np.concatenate(parts, axis=1)]


def measure(docs: DataFrame, text: str = "text", keep: bool = False) -> DataFrame:
    """``docs`` with the counts in place of the text, or beside it."""
    return map_texts(docs, text, [T.StructField(c, T.LongType()) for c in COUNTS], text_counts, keep)


def loss_p_value(lost: int, good: int, most: float) -> float:
    """Probability of losing at most ``lost`` of ``good`` documents if the true
    loss rate were ``most``: small values prove that the rate is lower."""
    if good == 0 or lost >= most * good:
        return 1.0
    term = good * math.log1p(-most)
    odds, total, biggest = math.log(most / (1 - most)), 0.0, None
    logs = []
    for k in range(lost + 1):
        logs.append(term)
        term += math.log((good - k) / (k + 1)) + odds
    biggest = max(logs)
    total = sum(math.exp(x - biggest) for x in logs)
    return min(1.0, math.exp(biggest) * total)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02,
                   error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum from labelled documents.

    ``measured`` has ``doc_id``, ``stratum`` and the counts; ``labels`` has
    ``doc_id`` and ``quality`` (1: good). Returns ``stratum`` and ``cutoffs``, a
    map from rule to cutoff that holds the rules with a proven cutoff.
    """
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(i).alias("step"), F.lit(cut).alias("cutoff"), (ratio() > cut).alias("lost"))
        for name, (ratio, cuts) in RULES.items() for i, cut in enumerate(cuts)
    ])
    tried = (good.select("stratum", F.inline(rules))
             .groupBy("stratum", "rule", "step", "cutoff").agg(F.count("*").alias("good"), F.sum(F.col("lost").cast("long")).alias("lost")))
    strata = measured.select("stratum").distinct().count()

    @F.pandas_udf("double")
    def p_value(lost: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series([loss_p_value(int(a), int(b), max_false_rejection / len(RULES)) for a, b in zip(lost, good)], dtype="float64")

    tested = tried.withColumn("fails", p_value("lost", "good") > error / len(RULES) / max(strata, 1))
    steps = tested.groupBy("stratum", "rule").agg(
        F.min(F.when(F.col("fails"), F.col("step"))).alias("stop"),
        F.sort_array(F.collect_list("cutoff"), asc=False).alias("cuts"))
    proven = steps.withColumn("n", F.coalesce("stop", F.size("cuts"))).where("n > 0")
    return proven.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", F.element_at("cuts", F.col("n").cast("int"))))).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured documents."""
    named = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(ratio() > F.col("_cutoffs")[name], F.lit(name)) for name, (ratio, _) in RULES.items()]))
    return (measured.join(named, measured["stratum"].eqNullSafe(named["_stratum"]), "left")
            .withColumns({"base_failed": base, "failed_rules": broken})
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_stratum", "_cutoffs"))


def reject_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they were.

    The counts are computed twice, once to choose cutoffs and once to apply
    them, so that whole texts never go through a shuffle.
    """
    cutoffs = choose_cutoffs(measure(docs.select("doc_id", F.col("lang").alias("stratum"), "text")), labels)
    named = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    text, lang = (f"_{docs.columns.index(c)}" for c in ("text", "lang"))
    judged = judge(measure(named.withColumn("stratum", F.col(lang)), text, keep=True), cutoffs)
    return judged.where("kept").select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    measured = saved(measure(docs.select("doc_id", F.col("lang").alias("stratum"), "text")), "text_counts")
    return judge(measured, choose_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules", "n_lines", "n_upper")
