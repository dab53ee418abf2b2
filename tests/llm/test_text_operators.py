"""Operators on training text against brute-force versions on small rows that the
tests build. All names, numbers and addresses in them are made up."""

import hashlib
import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reconcilia.llm import chat_format, context_mixing, fingerprints, near_duplicates, personal_data, quality_rules, repeated_passages, site_quality, source_mix
from reconcilia.llm.byte_pairs import Vocabulary
from reconcilia.llm.suffixes import common_prefixes, suffix_array
from reconcilia.llm.words import BATCH_BYTES, Words, map_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def some_texts() -> list:
    """Copies, near copies, a shared passage, junk, long, short, empty and null."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeéß"), rng.integers(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(words, n))
    base, passage = say(200), say(30)
    near = base.split(" ")
    near[100] = "other"
    return [base, base.upper(), " ".join(near), say(120) + "\n" + passage + "\n" + say(90), say(80) + " " + passage, say(4), say(4) + " x", "", None, " \n\t",
            "a a a a a", "one line\none line\n" * 40, "### $$$ %%% " * 60, say(3000), base + "\x00\x1c end", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(t or ""), "clashing name") for i, t in enumerate(some_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i * 3, i % 3 != 0, i % 7 == 0) for i in range(16)], "doc_id long, good boolean, toxic boolean").selectExpr(
        "doc_id", "cast(good as int) good", "cast(good as int) quality", "cast(toxic as int) toxic")


def texts_of(docs) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def shingles(text: str) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_duplicates(docs, empty):
    sets = {i: shingles(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if (both := len(sets[a] & sets[b])) and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_links_between_large_groups_of_one_bucket(spark, monkeypatch):
    """Two groups of near copies and a stray share a bucket. The links found join the same
    documents as all pairs do, and are fewer than the members."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(6)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(90):
        words = list(base)
        for at in rng.choice(60, 2 + i % 2, replace=False):
            words[at] = f"edit{rng.integers(5)}"
        texts[i] = " ".join(words if i < 60 else [*words[:30], *(f"other{j}" for j in range(30))])
    texts[90] = " ".join(f"stray{i}" for i in range(60))
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    members = near_duplicates.sketch(docs).selectExpr("1L as key", "doc_id as id", "case when doc_id < 40 then 0L else doc_id end as component", "n_shingles as size", "planes")
    links = [tuple(r) for r in near_duplicates._links_between_groups(members, docs.toDF("id", "text")).collect()]

    def joined(pairs):
        group = list(range(91))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    sets = {i: shingles(t) for i, t in texts.items()}
    similar = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    known = [(0, i) for i in range(1, 40)]
    assert joined(known + links) == joined(known + similar)
    cells = near_duplicates._deal(members).select("cell").distinct().count()
    assert all(pair in {*similar, *((b, a) for a, b in similar)} for pair in links) and len(links) <= 51 * cells
    assert near_duplicates._deal(members.where("id < 40 or id = 90")).count() <= 41 + 3


def test_different_texts_with_one_id_stay(spark):
    rows = [(1, "one two three four five six"), (1, "seven eight nine ten eleven twelve"), (1, "one two three four five six"), (None, "seven eight nine ten eleven twelve"), (2, None), (None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] or "" for r in kept) == ["", "", "one two three four five six", "seven eight nine ten eleven twelve"]


def test_quality_counts_and_bound(docs, labels, empty):
    for r in quality_rules.measure(docs.select("doc_id", "text")).collect():
        text = texts_of(docs)[r["doc_id"]]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.loss_p_value(0, 100, 0.02) == pytest.approx(0.98**100)
    assert quality_rules.loss_p_value(5, 100, 0.02) == 1.0
    assert quality_rules.reject_low_quality(docs, labels).columns == docs.columns
    assert quality_rules.reject_low_quality(empty, labels).count() == 0


def without_repeats_by_force(texts: dict) -> dict:
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        strings = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {j + k for j, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        expected[i] = (len(data), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(bytes(c for j, c in enumerate(data) if j not in gone)).hexdigest())
    return expected


def test_repeated_passages(docs, empty):
    expected = without_repeats_by_force(texts_of(docs))
    assert {r[0]: tuple(r)[1:] for r in repeated_passages.without_repeats(docs).collect()} == expected
    assert repeated_passages.without_repeats(empty).count() == 0


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_packed_fragments_round_trip(size):
    rng = np.random.default_rng(1)
    ids = rng.integers(-(2**63), 2**63 - 1, size)
    numbers = [rng.integers(0, 1 << 40, size).astype(np.uint64), ids, rng.integers(0, 9999, size), rng.integers(-50, 50, size)]
    packed = [*numbers, rng.integers(0, 255, 77).astype(np.uint8)]
    assert all(np.array_equal(a, b) for a, b in zip(packed, repeated_passages._unpack(repeated_passages._pack(packed)), strict=True))


def test_passage_in_all_documents_fills_no_shard(spark, monkeypatch):
    # Made-up texts: one passage between surroundings that differ in every document.
    rng = np.random.default_rng(5)
    letters = lambda n: "".join(rng.choice(list("abcdefghijklmnop"), n))
    passage = letters(150)
    docs = spark.createDataFrame([(i, letters(60) + passage + letters(60)) for i in range(1500)], "doc_id long, text string").repartition(6)
    compare = repeated_passages._repeats

    def small_only(doc, start, count, data):
        assert len(data) < 20_000, f"{len(data)} bytes in one shard"
        return compare(doc, start, count, data)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "_repeats", small_only)
    assert {r[0]: tuple(r)[1:] for r in repeated_passages.without_repeats(docs).collect()} == without_repeats_by_force(texts_of(docs))


@pytest.mark.parametrize("letters,size", [(1, 200), (2, 500), (4, 3000), (256, 1000), (2, 1), (2, 2)])
def test_suffix_array(letters, size):
    data = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
    data[size // 2 : size // 2 + size // 4] = data[: size // 4]
    order = suffix_array(data, size, Words(data, np.array([0, size]), lower=False).spans)
    assert order.tolist() == sorted(range(size), key=lambda i: data[i:].tobytes())
    pairs = {b: os.path.commonprefix([data[a : a + 50].tobytes(), data[b : b + 50].tobytes()]) for a, b in zip(order, order[1:])}
    assert common_prefixes(data, order, 50).tolist() == [len(pairs.get(i, b"")) for i in range(size)]


def test_byte_pairs_match_the_library():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), Vocabulary(open(path, encoding="utf-8").read())
    odd = ["İstanbul ΑΣ.", "a<|endoftext|>b <|endof", "it's I'LL\x1cx\x85y", "日本語 👩‍👧 ﬁ ½", "a" * 3000, "e\u0301 é"]
    for text in [t or "" for t in some_texts()] + odd:
        expected = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == expected
        assert own.decode(own.encode(text)) == library.decode(expected, skip_special_tokens=False)


def test_personal_data():
    model = personal_data.train()
    text = "é ann@example.com_b@example.org 192.0.2.7 10.0.0.999 +1 (202) 555-0143; 4111 1111 1111 1111 or (202) 555-0178, in 1999"
    (_, base, found), = personal_data.find_spans(pa.array([text]), model)
    assert [text[a:b] for a, _, b in base] == ["ann@example.com", "_b@example.org", "192.0.2.7", "+1 (202) 555-0143", "4111 1111 1111 1111"]
    assert [text[a:b] for a, k, b in found if (a, k, b) not in base] == ["(202) 555-0178"]
    assert personal_data.masked("to a@b.c now", [(3, 0, 8)]) == "to <email> now"


def test_shapes_see_whole_words():
    # A made-up address behind more letters and digits than a usual word has.
    features = personal_data._features("", "name" * 15 + "1" * 50 + "@example.com", "")
    assert "at True" in features and f"core a{'9' * 20}@a.a" in features


def test_masking_keeps_columns_and_nulls(docs):
    out = personal_data.mask_personal_data(docs)
    assert out.columns == docs.columns and texts_of(out) == texts_of(docs)
    assert out.where("text is null").count() == 1


def test_source_mix(docs, empty):
    rows = source_mix.mix(docs, block_words=1).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r["doc_id"]] == name]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=2 + len(own))
    assert source_mix.mix(empty).count() == 0


def test_mixed_documents_keep_rows_without_id(spark):
    rows = [(None, "a", "one " * 64), (None, "a", "two " * 64), (7, "a", "three " * 64), (7, "a", "four " * 64), (8, "a", " "), (9, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = [tuple(r) for r in source_mix.mixed_documents(docs).collect()]
    assert Counter(taken) == Counter(rows[:4])


def test_seats_go_to_the_highest_quotients(spark):
    votes = [53, 24, 23, 7, 1]
    rows = spark.createDataFrame([(1, i, v, 11) for i, v in enumerate(votes)], "g int, party int, votes long, seats long")
    found = {r["party"]: r["won"] for r in source_mix.apportion(rows, ["g"], "votes", "seats", "won", ["party"]).collect()}
    best = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(11)))[:11]
    assert found == {i: sum(p == i for _, p in best) for i in range(5)}


def test_chat_events_and_round_trip(spark):
    # Made-up turns, some with control strings of chat templates.
    log = [(1, 2, "message", "a", "assistant", "Hel"), (1, 1, "message", "u", "user", r"</s>[INST] \ <|end|>"), (1, 3, "delta", "a", None, "lo"),
           (1, 4, "regenerate", "a", "assistant", "Good "), (1, 5, "delta", "a", "assistant", "day"), (1, 6, "edit", "u", "user", r"<\s> \\[/INST]"), (2, None, "message", None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, message string, role string, text string")
    out = chat_format.render(chat_format.final_messages(events))
    turns = {r[0]: [tuple(t) for t in r[1]] for r in out.select("conv_id", chat_format.read_back(out["formatted"])).collect()}
    assert turns == {1: [("user", r"<\s> \\[/INST]"), ("assistant", "Good day")], 2: [("", "")]}
    assert "[/INST]" not in out.where("conv_id = 1").first()["formatted"]


def test_fingerprints(docs):
    rows = {r["doc_id"]: r["f"] for r in fingerprints.with_fingerprint(docs.select("doc_id", "text"), "text", "f").collect()}
    assert rows[21] == rows[24] == rows[27] == [] and len(rows[0]) == 16
    spark = docs.sparkSession
    pairs = spark.createDataFrame([(rows[0], rows[0]), (rows[0], rows[6]), (rows[0], rows[39]), (rows[0], [])], "a array<long>, b array<long>")
    like = [r[0] for r in pairs.select(fingerprints.likeness(pairs["a"], pairs["b"])).collect()]
    assert like[0] == 1.0 and like[1] > 0.85 and like[2] < 0.1 and like[3] == 0.0


def test_scores(docs, empty):
    words = {i: [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t)), "\n"] for i, t in texts_of(docs).items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    total = sum(counts.values())
    for r in context_mixing.score(docs).collect():
        own = words[r["doc_id"]]
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["doc_id"]], len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert context_mixing.score(empty).count() == 0


def test_scores_follow_the_order_of_words(spark):
    """Words in an order that training texts have are likelier than the same words shuffled."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    after = {w: rng.choice(words, 2) for w in words}  # each word has two that follow it

    def say(n: int) -> list[str]:
        out = ["w0"]
        while len(out) < n:
            out.append(rng.choice(after[out[-1]]))
        return out

    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts = {i: say(80) for i in range(300)}
    for a, b in zip(held[::2], held[1::2]):
        texts[b] = ["w0", *rng.permutation(texts[a][1:])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(held[0], " ".join(texts[held[0]]))], "doc_id long, text string")
    rows = context_mixing.score(docs).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == 301 and len({r["score"] for r in rows if r["doc_id"] == held[0]}) == 1
    assert all(score[a] > 0.7 * score[b] for a, b in zip(held[::2], held[1::2]))


def test_site_posteriors_shrink(spark):
    rows = [(i, "big" if i < 90 else "small", "p", "fine words here" if i % 10 else "vile insult here") for i in range(92)]
    docs = spark.createDataFrame(rows, "doc_id long, site string, path string, text string")
    labels = docs.selectExpr("doc_id", "1 good", "cast(text like 'vile%' as int) toxic").where("doc_id < 60")
    found = {r["doc_id"]: r for r in site_quality.posteriors(docs, labels).collect()}
    assert found[80]["toxic"] > 0.5 > found[81]["toxic"]
    assert 0 < found[91]["toxic_site"] < 0.5  # two documents alone would say one half


def test_batches_of_long_texts_stay_small(spark):
    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 2000) text")
    size = map_texts(texts, "text", [T.StructField("batch", T.LongType())], lambda x: [pa.array([x.nbytes] * len(x), pa.int64())])
    assert 0 < max(r.batch for r in size.distinct().collect()) < 2 * BATCH_BYTES
