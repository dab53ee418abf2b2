"""Personal data in texts: fixed patterns and a linear-chain CRF.

Fixed patterns find e-mail addresses, IPv4 addresses, payment card numbers and
international phone numbers. A conditional random field over word shapes adds
what the patterns miss, such as phone numbers without a country code. It is
trained when the job starts, from a small table of labelled sentences, and
decodes runs of words by Viterbi in numpy batches.

Only words with a digit or an at sign can be personal data for the model; every
other word is always outside. A text therefore splits into short independent
runs, and the best labelling of a whole text is the best labelling of each run.

Nulls and odd input: a null text counts as empty and has no spans; repeated rows
are treated alike; positions are code points, ends exclusive. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcilia.llm.words import Words, map_texts, pieces

KINDS = ["email", "ip", "card", "phone"]

# Labelled sentences: {kind|text} marks personal data. All of it is made up, in
# ranges reserved for examples where there are any.
LABELLED = """
Please call {phone|(202) 555-0143} before noon.
Call me at {phone|202-555-0178} or write to {email|ann.lee@example.com} today.
Tel. {phone|+1 (202) 555-0119} and fax {phone|202.555.0120} are on the card.
My number is {phone|(303) 555-0101}, thanks.
Ring {phone|303-555-0187}.
Office: {phone|(404) 555-0166} ext 12
Phone {phone|+44 20 7946 0958} in London.
Reach us on {phone|+49 30 901820} from abroad.
Le numéro est {phone|+33 1 99 00 12 34} le matin.
Telefon {phone|+49 (30) 901-8200} bitte.
The new line {phone|(505) 555-0134} works, the old {phone|505-555-0135} does not.
{phone|(606) 555-0110} {email|bob@example.org} {ip|192.0.2.14}
Write to {email|sales@shop.example.com}, not to {email|old_box@example.net}.
Mail {email|j.doe+news@mail.example.org} for more.
Server {ip|198.51.100.23} and {ip|203.0.113.9} are down.
The host at {ip|192.0.2.200} answered in 12 ms.
Card {card|4111 1111 1111 1111} expires 12/29.
Paid with {card|5500-0000-0000-0004} on 2023-04-01.
The card {card|4012888888881881} was refused.
In 2019 there were 1200 people and 35 dogs.
Version 2.4.1 came out on 12.05.2021 at 10:30.
It costs $1,299.00 or 3 x 450 per month.
See pages 120-134 and 200-212 of volume 3.
Order 20231105-0042 has 12 items, 3 of them late.
The ratio was 0.75 in 1998-2004 and 0.81 after.
Token 24be64439e3e49cf46b2d7c90f3602a3 is invalid.
4785380592391135$$$ of%%% 12&&& the### 99***
ISBN 978-3-16-148410-0 is a sample number.
Rows: 100 200 300 400 500 600 700 800 900
Scores were 555 123 4567 and 12 34 56 78 90 in the test.
On 2024-01-15 12:45:10 the job 8841 ended with code 0.
Meet @home at 7 or @work at 9.
Section 4.2.1.7 covers case 15-2031 and 15-20317.
Room 303-555 is next to 12-0143.
Call 3 people at 10 and write 20 letters.
Zip 90210-1234 and box 555 are in the file.
Von 1990 bis 1995 waren es 250.000 Euro.
La loi 2004-575 du 21 juin 2004 compte 58 articles.
"""

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TRIM = ".,;:!?\"'<>[]{}"


# --- fixed patterns -----------------------------------------------------------

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)++")
_PART = re.compile(r"[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of local part, at sign and dotted domain, found from the at sign
    so that long words cost no more than their length."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            out.append((start, free))
        at = text.find("@", max(at + 1, free))
    return out


def _addresses(text: str) -> list[tuple[int, int]]:
    out = []
    for run in _DOTTED.finditer(text):
        parts = [(m.start(), m.end()) for m in _PART.finditer(text, run.start(), run.end())]
        for i in range(0, len(parts) - 3, 4):
            if all(len(n := text[a:b].lstrip("0")) < 4 and int(n or 0) < 256 for a, b in parts[i : i + 4]):
                out.append((parts[i][0], parts[i + 3][1]))
    return out


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def _cards(text: str) -> list[tuple[int, int]]:
    out = []
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            out.append(m.span())
    return out


def _phones(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns' matches, in order."""
    found = [_emails(text) if "@" in text else [], _addresses(text), _cards(text), _phones(text) if "+" in text else []]
    return sorted((a, kind, b) for kind, spans in enumerate(found) for a, b in spans)


# --- conditional random field -------------------------------------------------
# Labels: 0 outside, 1 + 2k first word of kind k, 2 + 2k a further word of it.

N_LABELS = 1 + 2 * len(KINDS)


def _shape(word: str) -> str:
    """The word with digits as 9, letters as a, letter runs as one letter and
    other runs of one class as 20 at most."""
    shape = re.sub("a+", "a", "".join("9" if "0" <= c <= "9" else "a" if c.isalpha() else c for c in word))
    return re.sub(r"(.)\1{20,}", lambda run: run[1] * 20, shape, flags=re.DOTALL) if len(shape) > 20 else shape


def _coded(word: str) -> bool:
    return "@" in word or any("0" <= c <= "9" for c in word)


def _features(before: str, word: str, after: str) -> list[str]:
    """Features of one word, from its shape and its neighbours' shapes."""
    shape, core = _shape(word), _shape(word.strip(_TRIM))
    near = lambda w: _shape(w.strip(_TRIM)) if _coded(w) else "word" if w else "edge"
    digits = min(core.count("9"), 20)
    return [f"core {core}", f"short {re.sub('9+', '9', core)}", f"digits {digits}", f"first {core[:1]}", f"at {'@' in core}",
            f"dots {min(core.count('.'), 4)}", f"before {near(before)}", f"after {near(after)}",
            f"pair {near(before)} {core}", f"pair {core} {near(after)}", f"whole {shape == core}"]


def _allowed() -> np.ndarray:
    """Which label may follow which: a further word only its own kind."""
    ok = np.ones((N_LABELS, N_LABELS), bool)
    for k in range(len(KINDS)):
        ok[:, 2 + 2 * k] = False
        ok[[1 + 2 * k, 2 + 2 * k], 2 + 2 * k] = True
    return ok


def _labelled_runs(table: str) -> list[list[tuple[list[str], int]]]:
    """Runs of coded words in the labelled sentences: features and label."""
    runs = []
    for line in table.strip().splitlines():
        words, labels = [], []
        for piece in re.split(r"(\{\w+\|[^}]*\}\S*)", line):
            marked = re.fullmatch(r"\{(\w+)\|([^}]*)\}(\S*)", piece)
            for i, w in enumerate(_WORD.findall(marked[2] + marked[3] if marked else piece)):
                words.append(w)
                labels.append((1 if i == 0 else 2) + 2 * KINDS.index(marked[1]) if marked else 0)
        padded, run = ["", *words, ""], []
        for i, (w, label) in enumerate(zip(words, labels)):
            if _coded(w):
                run.append((_features(padded[i], w, padded[i + 2]), label))
            elif run:
                runs, run = [*runs, run], []
        runs += [run] if run else []
    return runs


class ShapeModel:
    """Weights of the field: one row per feature, and label transitions."""

    def __init__(self, names: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.names, self.emit, self.move = names, emit, move
        self._seen: dict[tuple[str, str, str], np.ndarray] = {}

    def scores(self, before: str, word: str, after: str) -> np.ndarray:
        key = (before if _coded(before) else before[:1] and "a", word, after if _coded(after) else after[:1] and "a")
        if key not in self._seen:
            if len(self._seen) > 50_000:
                self._seen.clear()
            rows = [self.names[f] for f in _features(*key) if f in self.names]
            self._seen[key] = self.emit[rows].sum(axis=0)
        return self._seen[key]

    def decode(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Best labels of many runs at once. ``scores`` holds all runs' words one
        after another, ``first`` each run's start and the total."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        start, size = first[:-1][order], size[order]
        best = np.zeros((len(scores), N_LABELS), np.int8)
        labels = np.zeros(len(scores), np.int8)
        value = scores[start] + self.move[0]
        final = value.copy()
        for step in range(1, int(size[0]) if len(size) else 0):
            n = int(np.searchsorted(-size, -step, "left"))  # runs longer than step
            through = value[:n, :, None] + self.move[None]
            best[start[:n] + step] = through.argmax(axis=1)
            value = through.max(axis=1) + scores[start[:n] + step]
            final[:n] = value
        now = final.argmax(axis=1).astype(np.int8)
        for step in range(int(size[0]) - 1 if len(size) else -1, -1, -1):
            n = int(np.searchsorted(-size, -step, "left"))
            at = start[:n] + step
            labels[at] = now[:n]
            now[:n] = np.where(step > 0, best[at, now[:n]], now[:n])
        return labels


def train(table: str = LABELLED, steps: int = 300, rate: float = 0.3, decay: float = 0.002) -> ShapeModel:
    """Fit the field to labelled sentences by gradient ascent on the penalized
    log-likelihood, with forward and backward sums over all runs at once."""
    runs = _labelled_runs(table)
    names = {f: i for i, f in enumerate(sorted({f for run in runs for fs, _ in run for f in fs}))}
    longest = max(map(len, runs))
    used = np.zeros((len(runs), longest), bool)
    x = np.zeros((len(runs), longest, len(names)), np.float32)
    y = np.zeros((len(runs), longest), int)
    for r, run in enumerate(runs):
        for t, (fs, label) in enumerate(run):
            used[r, t], y[r, t] = True, label
            x[r, t, [names[f] for f in fs]] = 1
    truth = np.eye(N_LABELS)[y] * used[..., None]
    barred = np.where(_allowed(), 0.0, -1e4)
    emit, move = np.zeros((len(names), N_LABELS)), np.zeros((N_LABELS, N_LABELS))
    sums = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]

    def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
        top = a.max(axis=axis, keepdims=True)
        return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)

    for _ in range(steps):
        m, scores = move + barred, x @ emit
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + m[0]
        for t in range(1, longest):
            ahead[:, t] = np.where(used[:, t, None], log_sum(ahead[:, t - 1, :, None] + m, 1) + scores[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(used[:, t + 1, None], log_sum(m + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2), 0)
        total = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * used[..., None]
        slope = np.einsum("rtf,rtl->fl", x, truth - chance)
        moved = np.zeros_like(move)
        moved[0] += (truth[:, 0] - chance[:, 0]).sum(axis=0)
        for t in range(1, longest):
            on = used[:, t]
            pair = np.exp(ahead[on, t - 1, :, None] + m + (scores[on, t] + behind[on, t])[:, None] - total[on, None, None])
            moved += np.einsum("ra,rb->ab", truth[on, t - 1], truth[on, t]) - pair.sum(axis=0)
        for w, g, s in ((emit, slope - decay * emit, sums[0]), (move, moved - decay * move, sums[1])):
            s += g * g
            w += rate * g / np.sqrt(s)
    return ShapeModel(names, emit, move + barred)


def _model_spans(w: Words, model: ShapeModel) -> list[list[tuple[int, int, int]]]:
    """``(start, kind, end)`` that the model finds in each text."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(w.n_texts)]
    marks = np.flatnonzero((w.data >= 48) & (w.data <= 57) | (w.data == 64))
    coded = np.flatnonzero(np.searchsorted(marks, w.start) < np.searchsorted(marks, w.end))
    if not len(coded):
        return out
    raw = w.data.tobytes()
    word = lambda i: raw[w.start[i] : w.end[i]].decode("utf-8", "replace")
    text = w.text[coded]
    scores = np.empty((len(coded), N_LABELS))
    for j, (i, t) in enumerate(zip(coded, text)):
        scores[j] = model.scores(word(i - 1) if i > w.first[t] else "", word(i), word(i + 1) if i + 1 < w.first[t + 1] else "")
    new = np.ones(len(coded), bool)
    new[1:] = (coded[1:] != coded[:-1] + 1) | (text[1:] != text[:-1])
    labels = model.decode(scores, np.append(np.flatnonzero(new), len(coded)))
    points = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
    opens = np.flatnonzero(labels % 2 == 1)
    for j in opens:
        end = j + 1
        while end < len(coded) and labels[end] == labels[j] + 1 and not new[end]:
            end += 1
        a, b, kind = w.start[coded[j]], w.end[coded[end - 1]], int(labels[j] - 1) // 2
        found = raw[a:b].decode("utf-8", "replace")
        left = len(found) - len(found.lstrip(_TRIM))
        found = found.strip(_TRIM)
        digits = sum("0" <= c <= "9" for c in found)
        if {"email": "@" in found, "ip": found.count(".") == 3, "card": 14 <= digits <= 19, "phone": 7 <= digits <= 15}[KINDS[kind]]:
            start = int(points[a] - points[w.bounds[text[j]]]) + left
            out[text[j]].append((start, kind, start + len(found)))
    return out


def find_spans(texts: pa.Array, model: ShapeModel) -> list[tuple[str, list, list]]:
    """For each text: the text, the patterns' spans, and all spans. The model
    adds only spans that touch none of the patterns'."""
    out, at = [], 0
    plain = texts.fill_null("")
    for w in pieces(texts, lower=False):
        for text, added in zip(plain.slice(at, w.n_texts).to_pylist(), _model_spans(w, model)):
            base = pattern_spans(text)
            extra = [s for s in added if all(s[2] <= b[0] or b[2] <= s[0] for b in base)] if added else []
            out.append((text, base, sorted(base + extra) if extra else base))
        at += w.n_texts
    return out


def _listed(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list) -> str:
    """The text with every span replaced by its kind in angle brackets; spans
    that overlap are replaced together, by the first one's kind."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars`` updated;
    other columns and null texts stay as they are."""
    model = train()

    def run(texts: pa.Array) -> list[pa.Array]:
        known = texts.is_valid().to_pylist()
        return [pa.array([masked(t, spans) if ok else None for ok, (t, _, spans) in zip(known, find_spans(texts, model))], pa.string())]

    row = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")
    out = map_texts(docs.select(row, docs["text"].alias("raw")), "raw", [T.StructField("text", T.StringType())], run)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[changed.get(c, F.col("row")[c] if c != "text" else None).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document of the folder ``tables``."""
    model = train()

    def run(texts: pa.Array) -> list[pa.Array]:
        rows = [([sum(s[1] == k for s in base) for k in range(4)], _listed(base), _listed(spans)) for _, base, spans in find_spans(texts, model)]
        return [*(pa.array([r[0][k] for r in rows], pa.int64()) for k in range(4)),
                pa.array([hashlib.sha256(r[1].encode()).hexdigest() for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())]

    fields = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS] + [T.StructField(c, T.StringType()) for c in ("base_sha256", "spans")]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return map_texts(docs.select("doc_id", "text"), "text", fields, run)
