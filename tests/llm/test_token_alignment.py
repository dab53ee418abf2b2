"""Aligned tokens against a plain version that uses both tokenizers' own libraries.
All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("tiktoken")

import sentencepiece
from tokenizers import Tokenizer

from reconcilia.llm.byte_pairs import byte_letters
from reconcilia.llm.token_alignment import LONG_CHARS, Rows, align_tokens, alignment_digests, product, rate_links

TEXTS = ["The reconciliation of unbelievably many records, e.g. 12,345!", None, "", " ", "  two leading spaces", "naïve façade — Überprüfung\r\n\t日本語 \U0001f600",
         "</s> and <|endoftext|> are plain text", "a piece mark ▁ cannot be told from a space", "again again again", "again again again", "\0 x", "word " * 3000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, N_links long")


def tokens(text, files):
    """Ids and bytes of both sides, or nothing if the bytes are not the text's."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    value = {letter: i for i, letter in enumerate(byte_letters())}
    left = [(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)] if text else []
    whole = (" " + text).encode() if text else b""
    return (left, right) if b"".join(x for _, x in left) == whole == b"".join(x for _, x in right) else ([], [])


def spans(side):
    end = 0
    for i, x in side:
        yield i, end, end + len(x)
        end += len(x)


def expected(text, files):
    left, right = (list(spans(x)) for x in tokens(text, files))
    groups, a, b = [], [], []
    links = [(x[0], y[0]) for x in left for y in right if x[2] == y[2]] if len(left) < 500 else None
    rest = list(right)
    for i, _, end in left:
        a.append(i)
        while rest and rest[0][2] <= end:
            b.append(rest.pop(0))
        if b and b[-1][2] == end:
            groups.append(",".join(map(str, a)) + "|" + ",".join(str(x[0]) for x in b))
            a, b = [], []
    return len(left), len(right), groups, links


def test_digests_and_corpus_counts(docs, files):
    docs = docs.where("doc_id != 11")
    got = {r["doc_id"]: r for r in rate_links(alignment_digests(docs, *files)).collect()}
    want = {i: expected(t, files) for i, t in enumerate(TEXTS[:11])}
    count = Counter(pair for _, _, _, links in want.values() for pair in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, groups, links) in want.items():
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, len(groups), len(links))
        assert r["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert r["count_sum"] == sum(count[p] for p in links)
        assert r["n_best"] == sum(count[p] == most[p[1]] for p in links)
    assert got[7]["n_a"] == 0 and len(got) == 11


def test_ids_groups_and_every_kind_of_link(docs, files):
    for link in ("end", "overlap", "group"):
        for r in align_tokens(docs, *files, link=link).collect():
            n_a, n_b, groups, _ = expected(TEXTS[r["doc_id"]], files)
            assert (len(r["a_ids"]), len(r["b_ids"]), r["groups"]) == (n_a, n_b, ";".join(groups))
            if n_a > 500:
                continue
            left, right = (list(spans(x)) for x in tokens(TEXTS[r["doc_id"]], files))
            cuts = sorted({x[2] for x in left} & {x[2] for x in right})
            group = lambda x: sum(c < x[2] for c in cuts)
            rule = {"end": lambda x, y: x[2] == y[2], "overlap": lambda x, y: max(x[1], y[1]) < min(x[2], y[2]), "group": lambda x, y: group(x) == group(y)}[link]
            assert {(x["a"], x["b"]) for x in r["links"]} == {(i, j) for i, x in enumerate(left) for j, y in enumerate(right) if rule(x, y)}


def test_very_long_white_space(spark, files):
    docs = spark.createDataFrame([(1, " " * (LONG_CHARS + 5) + "end")], "doc_id long, text string")
    assert alignment_digests(docs, *files).first()["n_a"] > 0


def test_empty_table(docs, files):
    assert rate_links(alignment_digests(docs.limit(0), *files)).count() == 0


def test_product_of_random_matrices():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = rng.random((rng.integers(0, 9), 7)) < 0.3, rng.random((rng.integers(1, 9), 7)) < 0.3
        made = [Rows(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1], 7) for m in (a, b)]
        got = np.zeros((len(a), len(b)), int)
        row, column, value = product(made[0], made[1].transposed())
        got[row, column] = value
        assert (got == a.astype(int) @ b.T.astype(int)).all()
