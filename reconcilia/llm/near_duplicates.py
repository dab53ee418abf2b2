"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles; one with fewer words
is its whole word sequence; one without words is the empty set and links with
nothing. Two documents are linked if the Jaccard similarity of their sets is at
least 0.75, and linked documents form groups.

1. One pass over the texts gives each document 128 minima. Groups of four minima
   are hashed into 32 band keys; of each minimum only the low four bits are kept,
   as bit planes in eight 64-bit words.
2. Documents with equal sets form classes; only a class's smallest id goes on.
3. Documents that share a band key are candidates. Each bucket is first linked in
   stars around two of its members, so a bucket of n copies costs 2n candidates
   and not n squared.
4. Candidates whose similarity, estimated from bit counts and corrected for
   chance agreement, is far below the threshold are dropped. The others are
   compared on their full sets.
5. Where a bucket still holds several groups, documents of different groups meet in
   bounded cells. There they are compared by their bits and, if close, on their full
   sets, until the groups are joined. So no link depends on which member a star was
   built around, and no step makes more links than there are members.

A pair at the threshold shares no band key with probability 5e-6, and is dropped
by its estimate with probability below 1e-5. Shingles are compared by 64-bit
hashes.

Nulls and odd input: a null text is an empty one; a document whose id is null is
left out of the groups; repeated rows with one id count as one document; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcilia.llm.components import components
from reconcilia.llm.words import Words, map_texts, mix, pieces
from reconcilia.session import saved

SHINGLE_WORDS = 5
PERCENT = 75
HASHES, ROWS, BITS = 128, 4, 4
BANDS = HASHES // ROWS
# Five standard errors below the threshold.
LEAST_ESTIMATE = 0.55
# Members of a bucket that meet in one cell, and their place there.
BLOCK = 1024
WHOLE, ROW, COLUMN = 0, 1, 2

_rng = np.random.default_rng(77)
_XOR = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)
_TIMES = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_TIMES = _rng.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text by text, and where each text's begin."""
    h, at = w.shingles(SHINGLE_WORDS)
    text = w.text[at]
    short = np.flatnonzero((w.count > 0) & (w.count < SHINGLE_WORDS))
    if len(short):
        words = w.hashes()
        whole = np.array([np.bitwise_xor.reduce(mix(words[w.first[t] : w.first[t + 1]] + np.arange(1, w.count[t] + 1, dtype=np.uint64))) for t in short], np.uint64)
        h, text = np.concatenate([h, whole]), np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        h, text = h[order], text[order]
    key = h ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    key = key[order]
    keep = np.ones(len(h), bool)
    keep[order[1:][key[1:] == key[:-1]]] = False
    h, text = h[keep], text[keep]
    return h, np.searchsorted(text, np.arange(w.n_texts + 1))


def _sketch(w: Words) -> list[np.ndarray]:
    h, first = shingle_sets(w)
    size = np.diff(first)
    full = np.flatnonzero(size)
    at = first[full]
    identity = np.zeros((w.n_texts, 2), np.uint64)
    bands = np.zeros((w.n_texts, BANDS), np.uint64)
    planes = np.zeros((w.n_texts, BITS * 2), np.uint64)
    if len(full):
        identity[full, 0] = np.add.reduceat(h, at)
        identity[full, 1] = np.add.reduceat(mix(h + np.uint64(1)), at)
        minima = np.empty((HASHES, len(full)), np.uint64)
        for i in range(HASHES):
            minima[i] = np.minimum.reduceat((h ^ _XOR[i]) * _TIMES[i], at)
        minima = mix(minima)
        for b in range(BANDS):
            bands[full, b] = mix((minima[b * ROWS : (b + 1) * ROWS] * _BAND_TIMES[b][:, None]).sum(axis=0, dtype=np.uint64))
        for p in range(BITS):
            bits = (minima >> np.uint64(p)) & np.uint64(1)
            for half in range(2):
                shifted = bits[half * 64 : half * 64 + 64] << np.arange(64, dtype=np.uint64)[:, None]
                planes[full, p * 2 + half] = shifted.sum(axis=0, dtype=np.uint64)
    return [size, identity.view(np.int64), bands.view(np.int64), planes.view(np.int64)]


def _sketches(texts: pa.Array) -> list[pa.Array]:
    empty = [np.zeros(0, np.int64), np.zeros((0, 2), np.int64), np.zeros((0, BANDS), np.int64), np.zeros((0, BITS * 2), np.int64)]
    out = [np.concatenate(x) for x in zip(empty, *(_sketch(w) for w in pieces(texts, lower=True)))]
    lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel())) for x in out[2:]]
    return [pa.array(out[0]), pa.array(out[1][:, 0]), pa.array(out[1][:, 1]), *lists]


def sketch(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with set size, set identity, band keys and bit planes in place
    of the text."""
    long, longs = T.LongType(), T.ArrayType(T.LongType())
    return map_texts(docs, text, [
        T.StructField("n_shingles", long), T.StructField("set_a", long), T.StructField("set_b", long),
        T.StructField("bands", longs), T.StructField("planes", longs)], _sketches)


def _estimate(x: str, y: str):
    """Estimated similarity from two columns of bit planes."""
    differ = []
    for half in range(2):
        word = F.lit(0).cast("long")
        for p in range(BITS):
            word = word.bitwiseOR(F.col(x)[p * 2 + half].bitwiseXOR(F.col(y)[p * 2 + half]))
        differ.append(F.bit_count(word))
    chance = 2.0**-BITS
    return (1 - (differ[0] + differ[1]) / HASHES - chance) / (1 - chance)


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, at = np.zeros(batch.num_rows, bool), 0
            left, right = batch.column(2), batch.column(3)
            while at < batch.num_rows:
                part = slice(at, at + 64)
                n = len(left[part])
                for w in pieces(pa.concat_arrays([left[part], right[part]]), lower=True, size=1 << 62):
                    h, first = shingle_sets(w)
                    for i in range(n):
                        x, y = h[first[i] : first[i + 1]], h[first[n + i] : first[n + i + 1]]
                        every = np.sort(np.concatenate([x, y]))
                        shared = int((every[1:] == every[:-1]).sum())
                        keep[at + i] = shared > 0 and 100 * shared >= PERCENT * (len(every) - shared)
                at += n
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], names=["a", "b"])

    return both.mapInArrow(run, "a long, b long")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole cells from batches that are sorted by their first column."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        cell = rest.column(0).to_numpy()
        cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
        if cut:
            yield rest[:cut].combine_chunks()
            rest = rest[cut:]
    if rest is not None and len(rest):
        yield rest.combine_chunks()


def _close_pairs(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``cells`` that lie in one cell, belong to different groups and may be
    similar enough by their set sizes and bits, with their estimated similarity."""
    cell, group, size, role = (cells[c].to_numpy() for c in ("cell", "component", "size", "role"))
    planes = cells["planes"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITS, 2)
    none = np.zeros(0, np.int64)
    out, step, rows = [(none, none, np.zeros(0))], 1, np.arange(len(cell))
    while len(rows := rows[rows + step < len(cell)]) and len(rows := rows[cell[rows] == cell[rows + step]]):
        other = rows + step
        at = rows[(group[rows] != group[other]) & ((role[rows] == WHOLE) | (role[rows] != role[other]))
                  & (100 * np.minimum(size[rows], size[other]) >= PERCENT * np.maximum(size[rows], size[other]))]
        differ = np.bitwise_or.reduce(planes[at] ^ planes[at + step], axis=1)
        agree = 1 - np.bitwise_count(differ).sum(axis=1) / HASHES
        estimate = (agree - 2.0**-BITS) / (1 - 2.0**-BITS)
        close = estimate >= LEAST_ESTIMATE
        out.append((at[close], at[close] + step, estimate[close]))
        step += 1
    return tuple(np.concatenate(x) for x in zip(*out))


def _deal(members: DataFrame) -> DataFrame:
    """Deal the members of every bucket that holds several groups into cells, so that
    any two of different groups meet in one.

    Members outside the bucket's largest group meet all others. They are dealt into
    rows of cells and all members into columns, so a huge group that shares its bucket
    with a few strays is copied once, and never meets itself.
    """
    groups = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    buckets = groups.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"),
                                        (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    upto = lambda n: F.sequence(F.lit(0).cast("long"), blocks(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n))
    place = lambda row, column, role: F.struct(row.alias("row"), column.alias("column"), F.lit(role).alias("role"))
    columns = F.transform(upto("others"), lambda i: place(i, own("n"), COLUMN))
    rows = F.when(F.col("component") != F.col("largest"), F.transform(upto("n"), lambda i: place(own("others"), i, ROW))).otherwise(F.array().cast("array<struct<row:bigint,column:bigint,role:int>>"))
    whole = F.array(place(F.lit(0).cast("long"), F.lit(0).cast("long"), WHOLE))
    return (members.join(buckets, "key").withColumn("place", F.explode(F.when(F.col("n") <= BLOCK, whole).otherwise(F.concat(columns, rows))))
            .select(F.xxhash64("key", "place.row", "place.column").alias("cell"), "id", "component", "size", "place.role", "planes"))


def _links_between_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join different groups of one bucket.

    ``members`` has ``key``, ``id``, ``component``, ``size`` and ``planes``. A first pass
    over the bits keeps the members that are close to one of another group. They meet
    again with their texts; a link is confirmed on full sets, joins its groups, and
    makes all further pairs of the two needless. So no cell gives more links than it
    has members.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _whole_cells(batches):
            a, b, _ = _close_pairs(cells)
            yield from cells.take(np.unique(np.concatenate([a, b]))).to_batches()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _whole_cells(batches):
            a, b, estimate = _close_pairs(cells)
            order = np.lexsort((-estimate, cells["cell"].to_numpy()[a]))
            ids, groups = cells["id"].to_numpy(), cells["component"].to_pylist()
            above, sets, links, here = {}, {}, [], None

            def top(group: int) -> int:
                while (up := above.get(group, group)) != group:
                    above[group] = above.get(up, up)
                    group = up
                return group

            def shingles(row: int) -> np.ndarray:
                if row not in sets:
                    sets[row] = np.sort(np.concatenate([shingle_sets(w)[0] for w in pieces(cells["text"][row : row + 1], lower=True)]))
                return sets[row]

            for i in order.tolist():
                x, y = int(a[i]), int(b[i])
                if (cell := cells["cell"][x]) != here:
                    here, sets = cell, {}
                if top(groups[x]) != top(groups[y]):
                    both = np.sort(np.concatenate([shingles(x), shingles(y)]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    if 100 * shared >= PERCENT * (len(both) - shared):
                        above[top(groups[x])] = top(groups[y])
                        links.append((ids[x], ids[y]))
            found = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    dealt = _deal(members)
    near = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(keep, dealt.schema)
    near = saved(near, "near_groups").join(texts, "id").select(*dealt.columns, "text")
    return near.repartition("cell").sortWithinPartitions("cell").mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group)
    and ``kept`` (true for that one document) for each document of ``docs``
    (``doc_id``, ``text``)."""
    docs = docs.select("doc_id", "text")
    sketched = saved(sketch(docs), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    classed = sketched.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    classed = saved(classed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class_id")).alias("class_id")), "classes")

    first = classed.where("doc_id = class_id").select(F.col("doc_id").alias("id")).distinct()
    planes = sketched.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "planes")
    rows = sketched.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key")).join(first, "id").distinct()
    centres = rows.groupBy("key").agg(
        F.min_by("id", F.xxhash64("id")).alias("one"), F.max_by("id", F.xxhash64("id")).alias("two"), F.count("*").alias("n")).where("n > 1")
    buckets = saved(rows.join(centres, "key").select("key", "id", "one", "two"), "buckets")
    met = buckets.select("id").distinct()
    texts = saved(docs.select(F.col("doc_id").alias("id"), "text").join(met, "id").dropDuplicates(["id"]), "candidate_texts")
    planes = saved(planes.join(met, "id").dropDuplicates(["id"]), "candidate_planes")

    stars = buckets.select(F.explode(F.array("one", "two")).alias("a"), F.col("id").alias("b")).where("a != b").distinct()
    close = (stars.join(planes.select(F.col("id").alias("b"), F.col("planes").alias("y"), F.col("size").alias("size_b")), "b")
             .join(planes.select(F.col("id").alias("a"), F.col("planes").alias("x"), F.col("size").alias("size_a")), "a")
             .where(100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b"))
             .where(_estimate("x", "y") >= LEAST_ESTIMATE).select("a", "b"))
    links = saved(_confirm(close, texts), "confirmed")
    groups = components(links)

    members = (buckets.select("key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .join(planes, "id").select("key", "id", F.coalesce("component", "id").alias("component"), "size", "planes"))
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a != b")
    groups = components(joined.unionByName(_links_between_groups(members, texts)))

    return (classed.join(groups, classed["class_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with its columns as they were.

    Documents without an id, or with an id that others have too, are told apart by a
    hash of their text: repeated rows become one, different texts are judged alone.
    """
    unclear = saved(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id")), "unclear_ids")
    known = docs.join(unclear, docs["doc_id"].eqNullSafe(unclear["_id"]), "left_anti").withColumn("_key", F.col("doc_id"))
    hashed = (docs.join(unclear, docs["doc_id"].eqNullSafe(unclear["_id"]), "left_semi")
              .withColumn("_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_key"]))
    keyed = known.unionByName(hashed)
    extra = saved(near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("_key")), "extra_copies")
    return keyed.join(extra, "_key", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents in the folder ``tables``."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
