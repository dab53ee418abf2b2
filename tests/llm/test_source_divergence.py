"""Divergence of sources against a plain version. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reconcilia.llm.source_divergence import skyband, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(docs, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        far = lambda p, q: (p - q) ** 2 // q
        of = {s: shares(counts[lang, s]) for s in names}
        every = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(far(of[s][t], of[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(-far(of[s][t], every[t]), t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > every[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return sorted(out)


def test_equals_plain_version(spark):
    rng = random.Random(8)
    words = ["tax", "Tax", "pay", "straße", "Éa", "éa", "net", "a1b", "x_y", "\U0001f600", "￿", *(f"w{chr(97 + i)}" for i in range(26))]
    docs = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "É", "", None])) for _ in range(120)]
    docs += [(None, "en", "silent"), ("", None, None), ("seldom words here", "fr", "x"), (None, "fr", "y"), *[("tax tax", "en", "b")] * 5]
    df = spark.createDataFrame([(*d, "clash") for d in docs], "text string, lang string, source string, term string")
    for top in (3, 200):
        assert sorted(map(tuple, source_divergence(df, top).collect())) == plain(docs, top)
    assert source_divergence(df.limit(0)).count() == 0


def test_skyband_equals_counting_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(60):
        size, top = int(rng.integers(0, 1500)), int(rng.integers(1, 9))
        n, common = rng.integers(1, 12, size), rng.integers(1, 40, size)
        at = np.arange(size)
        dominated = (n[:, None] >= n) & (common[:, None] <= common) & (at[:, None] < at)
        assert skyband(n, common, top).tolist() == np.flatnonzero(dominated.sum(axis=0) < top).tolist()
