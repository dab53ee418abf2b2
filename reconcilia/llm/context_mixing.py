"""Scoring running text with an online mixture of hashed-context bit predictors.

A text is a sequence of lower-cased words and one end. Every word is predicted from
the one to three words before it by a mixture of bit predictors (``word_contexts``).
The counts of what followed each context come from all training texts. They are a
table that grows with the corpus and is never in one place: every text sends its words
to the tasks that hold their contexts' hashes, each task learns the maps and weights
for its contexts, and the prices of the words go back to their texts. Very frequent
last words are divided by the word before them, and so are dealt to several tasks.

The most frequent words are numbers of a vocabulary, and all others share one number.
Behind it stands a word's own frequency or, for words that training texts lack, its
spelling: bytes and a closing space, every byte as eight binary decisions, predicted
from the bytes before them in the word. How often a rare word is new is told by the
share of words seen once (Good-Turing), and spelling is learned from just these words,
as they look most like new ones. Its table of slots has a fixed size: words are short,
so their inner contexts hardly grow with the corpus.

All probabilities add up to one at most; the smoothed frequencies beside them do not,
since they give every one of endlessly many unknown words the same share.

Nulls and odd input: a null text counts as empty and is just an end; repeated
rows are scored alike; without any training text all words are unknown and the
predictors know nothing. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcilia.llm.summed_tables import summed_table
from reconcilia.llm.word_contexts import SLICE, WORD_BITS, Mixer, plain_price, word_odds
from reconcilia.llm.words import Words, mix, pieces
from reconcilia.session import saved

RARE, TEXT_END, FIRST_WORD = 1, 2, 3  # numbers of the vocabulary
FREQUENT_WORDS = (1 << WORD_BITS) - FIRST_WORD
PART_WORDS = 1 << 19
MOST_PARTS = 4096
HOT = 1 << 17
FLUSH_WORDS, FLUSH_TEXTS = 1 << 20, 1 << 14
SLOT_BITS = 22
CONTEXTS = 5
LEVELS = 16
STATES = LEVELS * LEVELS
GATES = 24
WELL_SEEN = 100
PRIOR = 0.05
RATE = 0.02
BATCH_BYTES = 1 << 18
STEP_BYTES = 1 << 14
END = "\n"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each closed by a space (the end closes itself),
    and where each word starts."""
    closed = [w if w == b"\n" else w + b" " for w in words]
    first = np.concatenate([[0], np.cumsum([len(w) for w in closed])]).astype(np.int64)
    return np.frombuffer(b"".join(closed), np.uint8), first


def _contexts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash per context and byte."""
    place = np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    out = np.empty((CONTEXTS, len(data)), np.uint64)
    seen = np.zeros(len(data), np.uint64)
    for back in range(1, CONTEXTS):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        before[place < back] = 0
        seen = seen * np.uint64(257) + before + np.uint64(1)
        out[back - 1] = mix(seen + np.uint64(back << 56))
    whole = Words(data, np.array([0, len(data)]), lower=False)
    at = np.arange(len(data))
    out[-1] = whole.spans(at - place, at) ^ mix(place.astype(np.uint64))
    return out


def _decisions(data: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: the slot of every context, and the bit."""
    hashes, byte = _contexts(data, first), data.astype(np.uint64)
    for bit in range(8):
        node = (np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))) * np.uint64(0x9E3779B97F4A7C15)
        slots = ((hashes ^ node) * np.uint64(0xC4CEB9FE1A85EC53)) >> np.uint64(64 - SLOT_BITS)
        yield slots.astype(np.int64), ((data >> (7 - bit)) & 1).astype(np.int64)


def _batches(words: list[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spelled words in batches of about ``size`` bytes."""
    sizes = np.cumsum([len(w) + 1 for w in words])
    cuts = np.searchsorted(sizes, np.arange(size, (sizes[-1] if len(sizes) else 0) + size, size), "right")
    at = 0
    for cut in np.unique(np.append(cuts, len(words))):
        if cut > at:
            yield _spelled(words[at:cut])
            at = cut


def _level(seen: np.ndarray) -> np.ndarray:
    """Counts on a scale of half powers of two."""
    return np.minimum(2 * np.log2(1 + np.maximum(seen, 0)), LEVELS - 1).astype(np.int64)


def _gate(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + np.maximum(seen, 0)), GATES - 1).astype(np.int64)


def _first_map() -> np.ndarray:
    """Bits seen after each pair of counts before any learning: as the counts
    themselves say, with a weight of one bit."""
    typical = 2.0 ** (np.arange(LEVELS) / 2) - 1 + 0.2
    zero, one = np.repeat(typical, LEVELS), np.tile(typical, LEVELS)
    return np.stack([zero, one], axis=1) / (zero + one)[:, None]


def _lean(zero: np.ndarray, one: np.ndarray, state: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """Log odds of a 1 after these counts: from the map while they are small, and
    from the counts' own ratio where that is more exact."""
    own = np.log((np.maximum(one, 0) + PRIOR) / (np.maximum(zero, 0) + PRIOR))
    return np.where(zero + one < WELL_SEEN, np.log(learned[:, 1] / learned[:, 0])[state], own)


class Mixture:
    """The predictors' slots, ready for scoring, with their weights."""

    def __init__(self, slots: np.ndarray, learned: np.ndarray, weights: np.ndarray):
        self.lean = np.empty(slots.shape[1], np.float32)
        self.gate = np.empty(slots.shape[1], np.uint8)
        for part in np.array_split(np.arange(slots.shape[1]), 64):
            zero, one = slots[:, part]
            self.lean[part] = _lean(zero, one, _level(zero) * LEVELS + _level(one), learned)
            self.gate[part] = _gate(zero + one)
        self.weights = weights.astype(np.float32)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word."""
        out = [np.zeros(0)]
        for data, first in _batches(words, BATCH_BYTES):
            cost = np.zeros(len(data))
            for slots, bit in _decisions(data, first):
                weights = self.weights[:, self.gate[slots[-1]]]
                lean = sum(self.lean[slots[c]] * weights[c] for c in range(CONTEXTS))
                cost += np.logaddexp(0, np.where(bit == 1, -lean, lean))
            out.append(-np.add.reduceat(cost, first[:-1]) / np.log(10))
        return np.concatenate(out)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """Every ``word`` of ``docs`` and its number ``n`` in texts that are not
    ``held_out``; ends count as the word END."""
    lower = F.translate(F.coalesce("text", F.lit("")), _UPPER, _UPPER.lower())
    words = docs.select("held_out", F.explode(F.split(lower, r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    trained = F.count_if(~F.col("held_out")).alias("n")
    return words.groupBy("word").agg(trained).unionByName(docs.groupBy().agg(trained).select(F.lit(END).alias("word"), "n"))


def _words(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column(0).cast(pa.binary()).to_pylist()


def count_slots(counts: DataFrame) -> np.ndarray:
    """How often a 0 and a 1 followed the contexts of each slot."""
    size = 1 << SLOT_BITS

    def add(batch: pa.RecordBatch, table: np.ndarray) -> None:
        for data, first in _batches(_words(batch), BATCH_BYTES):
            for slots, bit in _decisions(data, first):
                np.add.at(table, (slots + size * bit).ravel(), np.float32(1))

    return summed_table(counts, 2 * size, add).reshape(2, size)


def learn_mixture(counts: DataFrame, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The map of count pairs and the weights. Every task learns online over its
    words; maps are summed and weights averaged by how much each gate saw."""
    shared = counts.sparkSession.sparkContext.broadcast(slots)
    shapes = {"learned": (STATES, 2), "weights": (CONTEXTS, GATES), "seen": (GATES,)}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros, ones = shared.value
        learned, weights, total = _first_map(), np.full((CONTEXTS, GATES), 1 / CONTEXTS), np.zeros(GATES)
        squares = np.full((CONTEXTS, GATES), 1e-4)
        for batch in batches:
            for data, first in _batches(_words(batch), STEP_BYTES):
                for at, bit in _decisions(data, first):
                    one, zero = ones[at] - bit, zeros[at] - (1 - bit)
                    gate = _gate(one[-1] + zero[-1])
                    state = _level(zero) * LEVELS + _level(one)
                    lean = _lean(zero, one, state, learned)
                    miss = (bit - 1 / (1 + np.exp(-np.clip((lean * weights[:, gate]).sum(axis=0), -30, 30))))
                    seen = np.bincount(gate, minlength=GATES)
                    for c in range(CONTEXTS):
                        slope = np.bincount(gate, miss * lean[c], GATES) / np.maximum(seen, 1)
                        squares[c] += slope**2
                        weights[c] += RATE * slope / np.sqrt(squares[c])
                        learned += np.bincount(state[c] * 2 + bit, minlength=2 * STATES).reshape(STATES, 2)
                    total += seen
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (learned - _first_map(), weights, total)], names=list(shapes))

    learned, weights, total = _first_map(), np.full((CONTEXTS, GATES), 1 / CONTEXTS), np.ones(GATES)
    for row in counts.mapInArrow(learn, ", ".join(f"{c} binary" for c in shapes)).collect():
        part = {c: np.frombuffer(row[c]).reshape(shape) for c, shape in shapes.items()}
        learned += part["learned"]
        weights += part["weights"] * part["seen"]
        total += part["seen"]
    shared.destroy()
    return learned, weights / total


def _hashes(words: list[bytes]) -> np.ndarray:
    data, size = np.frombuffer(b" ".join(words), np.uint8), np.array([len(w) for w in words], int)
    start = np.cumsum(size + 1) - size - 1
    return Words(data, np.array([0, len(data)]), lower=False).spans(start, start + size)


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns sorted by the first, small: that one as differences, and all of them
    compressed with first bytes beside first bytes, second beside second and so on."""
    first, *more = columns
    columns = [np.diff(first, prepend=first.dtype.type(0)), *more]
    raw = b"".join(x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in columns)
    return len(first).to_bytes(4, "little") + _CODEC.compress(raw, asbytes=True)


def _columns(payloads: pa.ChunkedArray, kinds: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns that ``_packed`` packed, over all payloads, and where each one ends."""
    sizes, found, ends = [np.dtype(k).itemsize for k in kinds], [[np.zeros(0, k)] for k in kinds], []
    for payload in payloads:
        packed = payload.as_py()
        n, at = int.from_bytes(packed[:4], "little"), 0
        raw = np.frombuffer(_CODEC.decompress(packed[4:], n * sum(sizes)), np.uint8)
        for kind, size, out in zip(kinds, sizes, found):
            out.append(np.ascontiguousarray(raw[at : at + n * size].reshape(size, n).T).view(kind).ravel())
            at += n * size
        np.cumsum(found[0][-1], out=found[0][-1])
        ends.append(n)
    return [np.concatenate(x) for x in found], np.cumsum(ends, dtype=np.int64)


def _dealt(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """The packed columns for every part that has rows."""
    order = np.argsort(columns[0])
    order = order[np.argsort(part[order].astype(np.uint16), kind="stable")]
    columns, (found, first) = [x[order] for x in columns], np.unique(part[order], return_index=True)
    for one, a, b in zip(found, first, np.append(first[1:], len(part))):
        yield int(one), _packed([x[a:b] for x in columns])


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


EVENT, ASK, PRICE = ["u8", "u2", "u2"], ["u8", "u2"], ["u8", "f8", "f8"]
HELD_OUT = 1 << 15
DEALT = pa.schema([("part", pa.int32()), ("flush", pa.int64()), ("payload", pa.binary())])
ANSWERS = pa.schema([("flush", pa.int64()), ("kind", pa.int32()), ("payload", pa.binary())])
ANSWER = ["u2", "f8", "f8", "f4"]
_CODEC = pa.Codec("zstd", 1)


def _events(w: Words, hot: np.ndarray, number: np.ndarray, hashes: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """Part, packed contexts and place of every word but the texts' first ones.
    ``number`` and ``hashes`` belong to all words and ends in order."""
    text = np.repeat(np.arange(w.n_texts), w.count + 1)
    place = np.arange(len(text)) - np.repeat(w.first[:-1] + np.arange(w.n_texts), w.count + 1)
    at = np.flatnonzero(place > 0)
    before = [np.where(place[at] >= k, hashes[at - k], np.uint64(k)) for k in (1, 2, 3)]
    last = mix(before[0] + mix(before[1]) % hot[number[at - 1]])
    packed = (last >> np.uint64(33) << np.uint64(33)) | (number[at].astype(np.uint64) << np.uint64(16)) | (before[1] >> np.uint64(48))
    return (last & np.uint64(0xFFFFFFFF)) % np.uint64(parts), packed, (before[2] >> np.uint64(48)).astype(np.uint16), text[at]


def _context_prices(packed: np.ndarray, third: np.ndarray, known: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Log10 probability of each word after its contexts."""
    whole = (packed >> np.uint64(33) << np.uint64(32)) | ((packed & np.uint64(0xFFFF)) << np.uint64(16)) | third
    order = np.argsort(whole)
    whole, word, known = whole[order], ((packed[order] >> np.uint64(16)) & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), known[order]
    contexts = [np.cumsum(np.diff(whole >> np.uint64(s), prepend=whole[:1] >> np.uint64(s)) != 0) for s in (32, 16, 0)]
    # A context that spans two slices counts as two.
    cuts = np.unique(np.append(np.searchsorted(contexts[-1], contexts[-1][::SLICE]), len(word)))
    mixer, price = Mixer(odds), np.zeros(len(word))
    run = lambda a, b: mixer.price([c[a:b] - c[a] for c in contexts], word[a:b], known[a:b])
    run(*cuts[:2])
    mixer.settle()
    for a, b in zip(cuts, cuts[1:]):
        price[order[a:b]] = run(a, b)
    return price / np.log(10)


def score(docs: DataFrame) -> DataFrame:
    """Scores of all documents (``doc_id``, ``text``) under a model of those that
    are not held out, beside the score of smoothed word frequencies."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    counts = saved(word_counts(docs), "word_counts")
    n, is_end = F.col("n"), F.col("word") == END
    distinct, total, once, ends = counts.agg(
        F.count_if(n > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count_if((n == 1) & ~is_end), F.coalesce(F.max(F.when(is_end, n)), F.lit(0))).first()
    top = counts.where((n > 1) & ~is_end).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    seen = np.concatenate([[0, 0, ends], top.column("n").to_numpy()]).astype(float)
    rare = total - seen.sum()
    new = (once + 1) / (rare + 2)
    odds = word_odds(np.concatenate([[0, rare + 1, ends + 1], seen[FIRST_WORD:]]))
    parts = int(min(max(total // PART_WORDS, 8), MOST_PARTS))

    once_seen = counts.where((n == 1) & ~is_end)
    slots = count_slots(once_seen)
    speller = spark.sparkContext.broadcast((slots, *learn_mixture(once_seen, slots)))
    keys = _hashes([w.encode() for w in top.column("word").to_pylist()])
    order = np.argsort(keys)
    vocabulary = spark.sparkContext.broadcast((keys[order], order + FIRST_WORD, seen, odds, plain_price(odds) / np.log(10)))

    def price_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prices of words behind the number RARE, dealt by their hashes."""
        model, held, size = None, [], 0

        def deal() -> pa.RecordBatch:
            key, n, price = (np.concatenate(x) for x in zip(*held))
            return _rows([(parts + p, -1, x) for p, x in _dealt(key % np.uint64(parts), [key, n, price])], DEALT)

        for batch in batches:
            words, n = _words(batch), batch.column(1).to_numpy().astype(float)
            price = np.log10(np.maximum(n, 1) * (1 - new) / max(rare, 1))
            unknown = np.flatnonzero(n == 0)
            if len(unknown):
                model = model or Mixture(*speller.value)
                price[unknown] = np.log10(new) + model.log10([words[i] for i in unknown])
            held.append((_hashes(words), n, price))
            size += len(words)
            if size >= FLUSH_WORDS:
                yield deal()
                held, size = [], 0
        if size:
            yield deal()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's words, dealt to the tasks that hold their contexts or rare
        words, and for each flush the rows that the prices go back to."""
        keys, numbers, seen, _, plain = vocabulary.value
        hot = np.maximum(seen // HOT, 1).astype(np.uint64)
        flush = TaskContext.get().partitionId() << 32

        def deal(rows: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
            sums, events, asked = (list(x) for x in zip(*found))
            sums = np.concatenate(sums, axis=1)
            held = np.where(rows.column(1).to_numpy(zero_copy_only=False), HELD_OUT, 0).astype(np.uint16)
            part, packed, third, text = (np.concatenate(x) for x in zip(*events))
            key, asking = (np.concatenate(x) for x in zip(*asked))
            base = pa.RecordBatch.from_arrays([*rows.columns[:2], *map(pa.array, sums)], names=["doc_id", "held_out", "tokens", "known", "counts", "score", "bytes"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, base.schema) as writer:
                writer.write_batch(base)
            out = [(2 * parts + flush % parts, flush, sink.getvalue().to_pybytes())]
            out += [(p, flush, x) for p, x in _dealt(part, [packed, third, text.astype(np.uint16) | held[text]])]
            out += [(parts + p, flush, x) for p, x in _dealt(key % np.uint64(parts), [key, asking.astype(np.uint16)])]
            return _rows(out, DEALT)

        for whole in batches:
            for start in range(0, whole.num_rows, FLUSH_TEXTS):
                batch = whole.slice(start, FLUSH_TEXTS)
                found, size, first, at = [], 0, 0, 0
                for w in pieces(batch.column(2), lower=True):
                    own = w.hashes()
                    spot = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                    number = np.where(keys[spot] == own, numbers[spot], RARE) if len(keys) else np.full(len(own), RARE)
                    behind = w.first[1:]
                    number, hashes = np.insert(number, behind, TEXT_END), np.insert(own, behind, np.uint64(0))
                    text = np.repeat(np.arange(w.n_texts), w.count + 1)
                    per = lambda values: np.bincount(text, values[number], w.n_texts)
                    lead = number[w.first[:-1] + np.arange(w.n_texts)]
                    sums = np.stack([w.count + 1, per(seen > 0), per(np.log10(seen + 1)), plain[lead], np.diff(w.bounds)])
                    part, packed, third, place = _events(w, hot, number, hashes, parts)
                    unusual = np.flatnonzero(number == RARE)
                    found.append((sums, (part, packed, third, place + at - first), (hashes[unusual], text[unusual] + at - first)))
                    at, size = at + w.n_texts, size + len(number)
                    if size >= FLUSH_WORDS:
                        yield deal(batch.slice(first, at - first), found)
                        found, size, first, flush = [], 0, at, flush + 1
                if found:
                    yield deal(batch.slice(first, at - first), found)
                    flush += 1

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        """What the words cost, summed for each text of a flush."""
        part, flush, payload = key[0].as_py(), rows.column("flush").to_numpy(), rows.column("payload")
        if part >= 2 * parts:
            return pa.Table.from_arrays([rows.column("flush"), pa.array(np.zeros(len(flush), np.int32)), payload], schema=ANSWERS)
        asks = np.flatnonzero(flush >= 0)
        asked = payload.take(pa.array(asks))
        if part < parts:
            (packed, third, text), ends = _columns(asked, EVENT)
            price = _context_prices(packed, third, text < HELD_OUT, vocabulary.value[3])
            text, more = text & (HELD_OUT - 1), [np.zeros(len(text))] * 2
        else:
            (keys, n, prices), _ = _columns(payload.take(pa.array(np.flatnonzero(flush < 0))), PRICE)
            (wanted, text), ends = _columns(asked, ASK)
            order = np.argsort(keys)
            spot = order[np.searchsorted(keys, wanted, sorter=order)] if len(wanted) else np.zeros(0, int)
            price, more = prices[spot], [(n[spot] > 0).astype(float), np.log10(n[spot] + 1)]
        out = []
        for one, a, b in zip(flush[asks], [0, *ends], ends):
            own, inverse = np.unique(text[a:b], return_inverse=True)
            sums = [np.bincount(inverse, x[a:b], len(own)) for x in (*more, price)]
            out.append((int(one), 1, _packed([x.astype(kind) for x, kind in zip((own, *sums), ANSWER)])))
        return pa.Table.from_batches([_rows(out, ANSWERS)])

    def collect(key: tuple, rows: pa.Table) -> pa.Table:
        """The rows of a flush with all their words' prices."""
        kind = rows.column("kind").to_numpy()
        base = pa.ipc.open_stream(rows.column("payload")[int(np.argmin(kind))].as_py()).read_all()
        (text, *more), _ = _columns(rows.column("payload").take(pa.array(np.flatnonzero(kind))), ANSWER)
        tokens, known, logs, price, size = (base.column(c).to_numpy() for c in base.column_names[2:])
        known, logs, price = (x + np.bincount(text, y, len(tokens)) for x, y in zip((known, logs, price), more))
        whole = lambda x: pa.array(np.rint(x).astype(np.int64))
        return pa.Table.from_arrays([base.column(0), base.column(1), whole(tokens), whole(known), whole(np.full(len(tokens), total)),
                                     pa.array(logs - tokens * np.log10(total + distinct + 1)), pa.array(price), pa.array(-price * np.log2(10) / np.maximum(size, 1))], names=names)

    least = int(seen[-1]) if len(top) == FREQUENT_WORDS else 1
    dealt = docs.mapInArrow(read, "part int, flush long, payload binary").unionByName(
        counts.where((n <= least) & ~is_end).mapInArrow(price_rare, "part int, flush long, payload binary"))
    long, double = T.LongType(), T.DoubleType()
    schema = T.StructType([docs.schema["doc_id"], docs.schema["held_out"], *(T.StructField(c, long) for c in ("n_tokens", "n_known", "train_tokens")),
                           *(T.StructField(c, double) for c in ("base_score", "score", "bits_per_byte"))])
    names = schema.names
    return (dealt.groupBy("part").applyInArrow(answer, "flush long, kind int, payload binary")
            .groupBy("flush").applyInArrow(collect, schema))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document in the folder ``tables``."""
    return score(spark.read.parquet(f"{tables}/documents.parquet"))
