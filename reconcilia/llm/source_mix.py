"""Mixing sources to target weights by apportioning blocks of words.

Every source gets a share of all words by its weight, up to a multiple of its
own size; what a small source cannot take goes to the others by weight. Shares
are turned into whole blocks of equal length by the Sainte-Laguë method: seats
go to the highest quotients share / (2 k - 1). Each source's blocks are then
apportioned in the same way over its shards, groups of documents dealt by a
seeded hash. Within a shard, documents lie one after another in seeded order, and
the mix takes the shard's blocks from the start of that line, going round again
where the quota is longer than the line.

A source has about as many shards as a shard has documents, so neither the list
of shards nor a single shard grows as fast as the source.

Nulls and odd input: a null text has no words and is never taken; a null source
is a source of its own, sorted last; a null id takes part like any other; rows
with one id are separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconcilia.session import saved

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 32
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """``target`` words for each ``source`` of the table with their ``source_size``.

    Sources are filled in the order in which they reach their limit. The level
    (words per unit of weight) rises while sources stop at their limits, so the
    final level is the highest that the order shows.
    """
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_limit = Window.orderBy("reached", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sizes.withColumn("weight", F.get(cycle, place % len(weights)))
            .withColumn("most", most_repeats * F.col("source_size").cast("double"))
            .withColumn("reached", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "most", "reached", "level"))


def apportion(rows: DataFrame, group: list[str], votes: str, seats: str, name: str, tie: list[str]) -> DataFrame:
    """Add ``name``: how many of the group's ``seats`` each row gets by the
    Sainte-Laguë method for its ``votes``.

    The number of seats follows from the votes up to half the number of rows, so
    only the quotients in between have to be compared.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum(votes).over(whole), F.count("*").over(whole)
    bound = lambda sign: F.when(total > 0, F.col(votes) * F.greatest(F.col(seats) + sign * n / 2, F.lit(0)) / total).otherwise(0.0)
    rows = (rows.withColumn("_low", F.greatest(F.ceil(bound(-1) - 0.5 - 1e-9), F.lit(0)).cast("long"))
            .withColumn("_high", F.greatest(F.floor(bound(1) + 0.5 + 1e-9).cast("long"), "_low"))
            .withColumn("_open", F.col(seats) - F.sum("_low").over(whole)))
    seat = F.explode_outer(F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low") + 1, F.col("_high"))))
    best = Window.partitionBy(*group).orderBy(F.col("_quotient").desc_nulls_last(), *tie, "_seat")
    kept = [c for c in rows.columns if c not in ("_low", "_high", "_open")]
    return (rows.withColumn("_seat", seat).withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
            .withColumn("_won", (F.col("_quotient").isNotNull() & (F.row_number().over(best) <= F.col("_open"))).cast("long"))
            .groupBy(*kept, "_low").agg(F.sum("_won").alias("_won"))
            .select(*kept, (F.col("_low") + F.col("_won")).alias(name)))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """For each document (``doc_id``, ``source``, ``text``) its ``size``, its
    source's ``source_size`` and ``target``, and ``taken``: the words the mix
    takes from it, counting repeats. Sources take the weights in turn, in the
    order of their names. The columns in ``keep`` pass through."""
    sizes = saved(docs.select("doc_id", *keep, "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("shards"))
    sources = source_targets(totals, weights, most_repeats).withColumn("_all", F.floor(F.sum("source_size").over(Window.partitionBy()) / block_words))
    sources = apportion(sources.withColumn("_one", F.lit(1)), ["_one"], "target", "_all", "blocks", ["source"]).drop("_one", "_all")
    sources = saved(sources, "sources")

    named = sources.withColumnRenamed("source", "_source")
    dealt = (sizes.join(named, sizes["source"].eqNullSafe(named["_source"])).drop("_source")
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards")))
    shards = dealt.groupBy("source", "shard", "blocks").agg(F.sum("size").alias("line"))
    quotas = apportion(shards, ["source"], "line", "blocks", "quota", ["shard"]).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "line",
        F.least(F.col("quota") * block_words, most_repeats * F.col("line")).alias("quota"))

    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = dealt.withColumn("start", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    rest = F.when(F.col("line") > 0, F.col("quota") % F.greatest("line", F.lit(1))).otherwise(0)
    rounds = F.floor(F.col("quota") / F.greatest("line", F.lit(1)))
    once_more = F.greatest(F.least(F.col("start") + F.col("size"), rest) - F.col("start"), F.lit(0))
    return (placed.join(quotas, placed["source"].eqNullSafe(quotas["_source"]) & (placed["shard"] == quotas["_shard"]))
            .select("doc_id", *keep, "size", "source_size", "target", (rounds * F.col("size") + once_more).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix has them: each document as often as it is taken, with
    its columns as they were. Documents stay whole, so the one at the end of a
    shard's quota is taken if at least half of it is inside. Rows are numbered
    first, since ids may be null or occur twice."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    times = mix(rows, keep=("_row",)).select("_row", F.round(F.try_divide("taken", "size")).cast("int").alias("_times")).where("_times > 0")
    return (rows.join(times, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents in the folder ``tables``."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
