"""Predicting words from the words before them.

A word of the vocabulary is a number, frequent words being small ones. The number
is spelled as binary decisions: first how many digits it has, then its digits. Four
predictors look at a decision: one knows how frequent words are, the others how often
either bit followed the last word, the last two and the last three. What a pair of
counts says about the next bit is itself learned: an adaptive map from count pairs to
probabilities refines each prediction. The refined predictions are combined in the
logistic domain by weights that a gate chooses, by how often each context has been
seen. Maps and weights are learned online from counts that leave out the word itself.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 17
HEAD = 5
DEPTH = HEAD + WORD_BITS - 1
SLICE = 1 << 18
STEP = 1 << 15
CONTEXTS = 3
LEVELS = 16
WELL_SEEN = 100
PRIOR = 0.05
RATE = 0.04

_MOST = 1 << 16
_LEVEL = np.minimum(2 * np.log2(1 + np.arange(_MOST)), LEVELS - 1).astype(np.int16)
_SEEN = np.searchsorted([1, 2, 6], np.arange(_MOST), "right").astype(np.int16)
_SINGLE = np.array([_LEVEL[1] * LEVELS, _LEVEL[1]])  # a 0 seen once, a 1 seen once
ALONE = 0b010101  # the gate where every context was seen once
_DIGITS = np.frexp(np.arange(1 << WORD_BITS))[1] - 1


def word_odds(n: np.ndarray) -> np.ndarray:
    """Log odds of a 1 at each decision of each word, from the words' counts ``n``.
    Number 0 is no word."""
    below = np.zeros((1 << WORD_BITS) + 1)
    below[1 : len(n) + 1] = np.cumsum(n)
    below[len(n) + 1 :] = below[len(n)]
    word, digits = np.arange(len(n)), _DIGITS[: len(n)]
    out = np.zeros((DEPTH, len(n)), np.float32)
    for d in range(DEPTH):
        if d < HEAD:
            half = 1 << (HEAD - 1 - d)
            low = digits // (2 * half) * 2 * half
            bounds = [1 << np.minimum(low + i * half, WORD_BITS) for i in range(3)]
        else:
            half = 1 << np.maximum(digits - (d - HEAD) - 1, 0)
            low = word // (2 * half) * 2 * half
            bounds = [np.minimum(low + i * half, 1 << WORD_BITS) for i in range(3)]
        zero, one = below[bounds[1]] - below[bounds[0]], below[bounds[2]] - below[bounds[1]]
        out[d] = np.clip(np.log((one + 1e-9) / (zero + 1e-9)), -20, 20)
    return out


def spelled(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decisions of each word as a number of ``DEPTH`` bits, and how many count."""
    digits = _DIGITS[word]
    return (digits << (DEPTH - HEAD)) | ((word - (1 << digits)) << (DEPTH - HEAD - digits)), HEAD + digits


def plain_price(odds: np.ndarray) -> np.ndarray:
    """Log probability of each word without any context."""
    word = np.arange(odds.shape[1])
    word[:1] = 1
    code, size = spelled(word)
    price = np.zeros(len(word))
    for d in range(DEPTH):
        bit = (code >> (DEPTH - 1 - d)) & 1
        price -= np.where(d < size, np.logaddexp(0, np.where(bit == 1, -odds[d], odds[d])), 0)
    return price


def _state(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    return _LEVEL.take(np.minimum(zero, _MOST - 1)) * LEVELS + _LEVEL.take(np.minimum(one, _MOST - 1))


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.log(1 + np.exp(np.minimum(x, 60)))


def _lean(zero: np.ndarray, one: np.ndarray, state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log odds of a 1 after these counts: from the map while they are small, and
    from the counts' own ratio where that is more exact."""
    lean = table.take(state)
    well = np.flatnonzero(zero + one >= WELL_SEEN)
    lean[well] = np.log((one[well] + PRIOR) / (zero[well] + PRIOR))
    return lean


class Mixer:
    """The maps and weights of the predictors, learned slice by slice."""

    def __init__(self, odds: np.ndarray):
        self.odds = odds
        typical = 2.0 ** (np.arange(LEVELS) / 2) - 1 + 0.2
        first = np.stack([np.repeat(typical, LEVELS), np.tile(typical, LEVELS)], axis=1)
        self.map = np.repeat((first / first.sum(axis=1, keepdims=True))[None], CONTEXTS, axis=0)
        self.weights = np.full((1 + CONTEXTS, 4**CONTEXTS), 0.3, np.float32)
        self.weights[0] = 0.8
        self.weights[:, 0] = np.arange(1 + CONTEXTS) == 0  # no context was ever seen
        self.squares = np.full(self.weights.shape, 1e-3)
        self.single = None
        self.tails = np.zeros((2, DEPTH + 1, odds.shape[1]), np.float32)

    def _mixed(self, leans: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        lean = leans[0] * self.weights[0].take(gate)
        for x, w in zip(leans[1:], self.weights[1:]):
            lean += x * w.take(gate)
        return lean

    def _learn(self, leans: list[np.ndarray], gate: np.ndarray, bit: np.ndarray) -> None:
        for at in range(0, len(bit), STEP):
            part = slice(at, at + STEP)
            some, own = [x[part] for x in leans], gate[part]
            miss = bit[part].astype(np.float32) - 1 / (1 + np.exp(-np.clip(self._mixed(some, own), -30, 30)))
            seen = np.maximum(np.bincount(own, minlength=self.weights.shape[1]), 50)
            for k, x in enumerate(some):
                slope = np.bincount(own, miss * x, self.weights.shape[1]) / seen
                slope[0] = 0
                slope[ALONE] *= self.single is None
                self.squares[k] += slope**2
                self.weights[k] += RATE * slope / np.sqrt(self.squares[k])

    def settle(self) -> None:
        """Fix what a single earlier word says, so that the price of all decisions
        of a word that is alone from some decision on can be looked up."""
        self.single = np.log(self.map[:, _SINGLE, 1] / self.map[:, _SINGLE, 0]).astype(np.float32)
        code, size = spelled(np.maximum(np.arange(self.odds.shape[1]), 1))
        self.tails = np.zeros((2, DEPTH + 1, len(code)), np.float32)
        for d in reversed(range(DEPTH)):
            bit = (code >> (DEPTH - 1 - d)) & 1
            alone = self.odds[d] * self.weights[0, ALONE] + self.weights[1:, ALONE] @ self.single[:, bit]
            for known, lean in enumerate((self.odds[d], alone)):
                self.tails[known, d] = self.tails[known, d + 1] - np.where(d < size, np.logaddexp(0, np.where(bit == 1, -lean, lean)), 0)

    def price(self, contexts: list[np.ndarray], word: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Log probability of each ``word`` after its ``contexts``: numbers, one array
        for each length, longer ones dividing shorter ones. The words that are
        ``known`` are learned from first.

        Only decisions that several words share after one context need counting. A
        known word that is alone has seen itself only, and another one nothing.
        """
        code, size = (x.astype(np.int32) for x in spelled(word))
        price, at, known = np.zeros(len(word), np.float32), np.arange(len(word)), known.astype(np.int32)
        shared = []
        for context in contexts:
            key = (context.astype(np.int64) << DEPTH) | code
            order = np.argsort(key)
            shared.append((key[order], order))
        for d in range(DEPTH):
            runs = []
            for k, (key, order) in enumerate(shared):
                if k or d >= HEAD:
                    stay = np.flatnonzero((size > d if k == 0 else going).take(order))
                    key, order = key.take(stay), order.take(stay)
                    order = place.take(order) if k else order
                node = key >> (DEPTH - d)
                first = np.flatnonzero(np.append(True, node[1:] != node[:-1])[: len(node)])
                length = np.diff(first, append=len(key))
                total = np.add.reduceat(known.take(order), first) if len(first) else first
                keep = (total > 1) | (total == 1) & (length > 1)
                stay = np.flatnonzero(np.repeat(keep, length))
                key, order, length = key.take(stay), order.take(stay), length[keep]
                if k == 0:  # go on with the words that share this decision
                    going = np.zeros(len(at), bool)
                    going[order] = True
                    gone = np.flatnonzero(~going & (size > d))
                    price[at[gone]] += self.tails[known[gone], d, word[gone]]
                    place, on = np.cumsum(going) - 1, np.flatnonzero(going)
                    code, size, at, known, word = (x.take(on) for x in (code, size, at, known, word))
                    order = place.take(order)
                shared[k] = key, order
                runs.append((total[keep], length))
            if not len(at):
                break
            bit = (code >> (DEPTH - 1 - d)) & 1
            choice = known * (1 + bit)  # a word that is not known, a known 0, a known 1
            plain = self.odds[d].take(word)
            leans, others, gate, other_gate = [plain], [plain], 0, 0  # with all words, and without the own one
            for k, ((_, order), (total, length)) in enumerate(zip(shared, runs)):
                own = choice.take(order)
                one = np.add.reduceat((own == 2).astype(np.int32), np.cumsum(length) - length) if len(length) else total
                # Words after one context differ only by their choice, so each run counts once for all three.
                zero = total - one
                zeros, ones = np.concatenate([zero, np.maximum(zero - 1, 0), zero]), np.concatenate([one, one, np.maximum(one - 1, 0)])
                state, n = _state(zeros, ones), len(total)
                for b, seen_bits in enumerate((zero, one)):
                    self.map[k, :, b] += np.bincount(state[(b + 1) * n : (b + 2) * n], seen_bits, LEVELS**2)
                table = np.log(self.map[k, :, 1] / self.map[k, :, 0]).astype(np.float32)
                table[0] = 0  # a context never seen says nothing
                if self.single is not None:
                    table[_SINGLE] = self.single[k]
                said, seen_by = _lean(zeros, ones, state, table), _SEEN.take(np.minimum(zeros + ones, _MOST - 1))
                every = np.repeat(np.arange(n), length)
                less = every + own * n
                lean, lean_else = np.append(np.float32(0), table[_SINGLE]).take(choice), np.zeros(len(at), np.float32)
                lean[order], lean_else[order] = said.take(every), said.take(less)
                seen, seen_else = known.astype(np.int64), np.zeros(len(at), np.int64)
                seen[order], seen_else[order] = seen_by.take(every), seen_by.take(less)
                leans.append(lean)
                others.append(lean_else)
                gate, other_gate = gate * 4 + seen, other_gate * 4 + seen_else
            learn = np.flatnonzero(known)
            self._learn([x.take(learn) for x in others], other_gate.take(learn), bit.take(learn))
            lean = self._mixed(leans, gate)
            price[at] -= _softplus(lean * (1 - 2 * bit).astype(np.float32))
        return price
