"""Benchmark passages in documents against a plain search over word lists. All texts
are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest

from reconcilia.llm import benchmark_leaks
from reconcilia.llm.benchmark_leaks import find_leaks, remove_leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    """Number of words, hit words and found items of one text."""
    text, hits, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        for start in range(max(1, len(other) - 9) if other else 0):
            window = other[start : start + 10]
            for at in range(len(text) - len(window) + 1):
                if text[at : at + len(window)] == window:
                    hits.update(range(at, at + len(window)))
                    found.add(item)
    return len(text), sorted(hits), sorted(found)


def random_text(rng, most):
    letters = ["a", "b", "é", "aB", "Ab1", "日本", "zzz"][: rng.randint(1, 7)]
    return "".join(rng.choice(letters) + rng.choice([" ", ". ", "\n", "_", "\0", "--"]) for _ in range(rng.randint(0, most)))


def test_random_texts():
    rng = random.Random(4)
    for _ in range(300):
        texts = [random_text(rng, 40) if rng.random() < 0.9 else None for _ in range(5)]
        items = {random_text(rng, rng.choice([3, 15])): [str(i)] for i in range(4)}
        n, hits, found = benchmark_leaks._search(pa.array(texts, pa.string()), items)
        want = [plain(t, [(ids[0], x) for x, ids in items.items()]) for t in texts]
        assert [(int(a), b, sorted(c)) for a, b, c in zip(n, hits, found)] == want


@pytest.fixture(scope="module")
def items():
    quiz = "Which of these seven rivers flows north through the old town before it meets the sea?"
    return [(2, quiz), (10, quiz.upper()), (10, "Name two primes."), (3, "..."), (4, None), (None, "an item without an id is left out"), (5, "zwölf")]


@pytest.fixture(scope="module")
def docs(spark, items):
    quiz = items[0][1]
    texts = ["Intro. " + quiz.replace(" ", "\n- ") + " Outro.", quiz[:50], None, "", "name TWO primes", "rename two primes", "Zwölf, ZWÖLF, zwölf", quiz + " " + quiz, "x " * 50000 + quiz]
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, N_words string")


@pytest.mark.parametrize("part_bytes", [benchmark_leaks.PART_BYTES, 40])
def test_documents(spark, docs, items, part_bytes, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "PART_BYTES", part_bytes)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    known = [(str(i), t) for i, t in items if i is not None]
    for r in find_leaks(docs, benchmark).collect():
        if r["doc_id"] != 8:
            assert (r["n_words"], r["hit_words"], r["item_ids"]) == plain(r["text"], known)
        else:
            assert r["hit_words"] == list(range(50000, 50016)) and r["item_ids"] == ["10", "2"]
    clean = remove_leaks(docs, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [1, 2, 3, 5] and clean.columns == docs.columns


def test_empty_tables(spark, docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0
