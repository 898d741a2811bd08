"""An adaptive range coder for token ids that codes many blocks side by side.

Every block starts from the same model and is coded on its own, so numpy can take one step in all of them at once. A
step codes either "the id that followed last time" after the two ids before, or after the one before, or else the
id's bit length and then its bits. How likely each of these is comes from three adaptive tables, for the ids before
by none, one and two, mixed by how well each has predicted this block so far. All arithmetic is on whole numbers, so
every machine decodes the same ids.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 4096
SHORT_BITS = 8
_ONE = 1 << 16
_RATE = 4
_CONTEXTS = (1, 32, 128)
_GUESSES = (1 << 10, 1 << 12)
_TOP, _BOTTOM, _WORD = np.uint64(48), np.uint64(1 << 32), np.uint64(16)


class _Model:
    """What each block of a batch expects next."""

    def __init__(self, blocks: int, bits: int):
        self.symbols = 2 + max(bits - SHORT_BITS, 0) + 1
        self.lane = np.arange(blocks)
        even = (np.arange(1, self.symbols) * _ONE // self.symbols).astype(np.int32)
        self.tables = [np.tile(even, (blocks * n, 1)) for n in _CONTEXTS]
        self.guesses = [np.full(blocks * n, -1, np.int32) for n in _GUESSES]
        self.weights = np.full((3, blocks), 1 << 12, np.int32)
        self.floor = (np.arange(1, self.symbols) * (1024 // self.symbols)).astype(np.int32)
        # where each symbol moves the cumulative probabilities
        self.pull = np.where(np.arange(1, self.symbols) > np.arange(self.symbols)[:, None], _ONE, 0).astype(np.int32)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def expect(self, n: int) -> np.ndarray:
        """Cumulative probabilities (of ``_ONE``) of the symbols in the first ``n`` blocks, with both ends."""
        lane = self.lane[:n]
        one = self.last[:n] * 40503
        two = one + self.before[:n] * 30011
        self.rows = [lane, lane * _CONTEXTS[1] + (one >> 7) % _CONTEXTS[1], lane * _CONTEXTS[2] + (two >> 7) % _CONTEXTS[2]]
        self.places = [lane * _GUESSES[0] + (one >> 4) % _GUESSES[0], lane * _GUESSES[1] + (two >> 4) % _GUESSES[1]]
        self.guess = [g[p] for g, p in zip(self.guesses, self.places, strict=True)]
        self.seen = [t[r] for t, r in zip(self.tables, self.rows, strict=True)]
        weights = self.weights[:, :n]
        share = (weights << 8) // weights.sum(axis=0)
        first, second = share[1][:, None], share[2][:, None]
        mixed = (self.seen[1] * first + self.seen[2] * second + self.seen[0] * (256 - first - second)) >> 8
        ends = np.zeros((n, self.symbols + 1), np.int64)
        ends[:, 1:-1] = mixed - (mixed >> 6) + self.floor
        ends[:, -1] = _ONE
        return ends

    def learn(self, symbol: np.ndarray, ids: np.ndarray) -> None:
        n = len(ids)
        pull = self.pull[symbol]
        low, high = np.maximum(symbol - 1, 0), np.minimum(symbol, self.symbols - 2)
        for k, (table, rows, seen) in enumerate(zip(self.tables, self.rows, self.seen, strict=True)):
            at = np.arange(n)
            chance = np.where(symbol < self.symbols - 1, seen[at, high], _ONE) - np.where(symbol > 0, seen[at, low], 0)
            own = self.weights[k, :n]
            own += ((chance - own) >> 4) + 1
            np.maximum(own, 64, out=own)
            table[rows] = seen + ((pull - seen) >> _RATE)
        for guesses, places in zip(self.guesses, self.places, strict=True):
            guesses[places] = ids
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _settle(low: np.ndarray, width: np.ndarray, emit) -> None:
    """Widen intervals that became too narrow by whole 16-bit words, which ``emit`` writes or reads."""
    narrow = np.flatnonzero(width < _BOTTOM)
    while len(narrow):
        a, w = low[narrow], width[narrow]
        open_top = ((a ^ (a + w - np.uint64(1))) >> _TOP) != 0
        w = np.where(open_top, (~a + np.uint64(1)) & (_BOTTOM - np.uint64(1)), w)  # up to the next change of the top word
        emit(narrow, a)
        low[narrow], width[narrow] = a << _WORD, w << _WORD
        narrow = narrow[(w << _WORD) < _BOTTOM]


def _bits(ids: np.ndarray) -> np.ndarray:
    """Bit length of each id, ``SHORT_BITS`` at least."""
    return np.maximum(np.frexp(ids.astype(np.float64))[1], SHORT_BITS)


def encode(blocks: list[np.ndarray], bits: int) -> list[bytes]:
    """Code each block of ids below 2**``bits``; blocks must come longest first."""
    sizes = np.array([len(b) for b in blocks])
    steps = int(sizes[0]) if len(sizes) else 0
    ids = np.zeros((steps, len(blocks)), np.int32)
    for i, b in enumerate(blocks):
        ids[: len(b), i] = b
    model = _Model(len(blocks), bits)
    low, width = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 2**64 - 1, np.uint64)
    written = np.zeros((len(blocks), steps * 2 + 8), "<u2")
    count = np.zeros(len(blocks), np.int64)

    def emit(lanes: np.ndarray, values: np.ndarray) -> None:
        written[lanes, count[lanes]] = values >> _TOP
        count[lanes] += 1

    for t in range(steps):
        n = int(np.searchsorted(-sizes, -t, "left"))
        now = ids[t, :n]
        ends = model.expect(n)
        length = _bits(now)
        symbol = np.where(now == model.guess[1], 0, np.where(now == model.guess[0], 1, length - SHORT_BITS + 2))
        a, w = low[:n], width[:n]
        at = np.arange(n)
        start = ends[at, symbol]
        w >>= _WORD
        a += w * start.astype(np.uint64)
        w *= (ends[at, symbol + 1] - start).astype(np.uint64)
        _settle(a, w, emit)
        spelt = symbol > 1
        rest = np.where(spelt, np.where(length > SHORT_BITS, length - 1, SHORT_BITS), 0)
        w >>= rest.astype(np.uint64)
        a += w * np.where(spelt, now & ((1 << rest) - 1), 0).astype(np.uint64)
        _settle(a, w, emit)
        model.learn(symbol, now)
    for _ in range(4):
        emit(np.arange(len(blocks)), low)
        low <<= _WORD
    return [written[i, : count[i]].tobytes() for i in range(len(blocks))]


def decode(coded: list[bytes], sizes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The blocks that ``encode`` coded; ``sizes`` says how many ids each has, longest first."""
    steps = int(sizes[0]) if len(sizes) else 0
    words = np.zeros((len(coded), max(map(len, coded), default=0) // 2 + 4), "<u2")
    for i, c in enumerate(coded):
        words[i, : len(c) // 2] = np.frombuffer(c, "<u2")
    model = _Model(len(coded), bits)
    low, width = np.zeros(len(coded), np.uint64), np.full(len(coded), 2**64 - 1, np.uint64)
    code = np.zeros(len(coded), np.uint64)
    for i in range(4):
        code = (code << _WORD) | words[:, i]
    count = np.full(len(coded), 4)
    ids = np.zeros((steps, len(coded)), np.int32)

    def read(lanes: np.ndarray, _: np.ndarray) -> None:
        code[lanes] = (code[lanes] << _WORD) | words[lanes, count[lanes]]
        count[lanes] += 1

    for t in range(steps):
        n = int(np.searchsorted(-sizes, -t, "left"))
        ends = model.expect(n)
        a, w = low[:n], width[:n]
        w >>= _WORD
        place = ((code[:n] - a) // w).astype(np.int64)
        symbol = (ends[:, 1:-1] <= place[:, None]).sum(axis=1)
        at = np.arange(n)
        start = ends[at, symbol]
        a += w * start.astype(np.uint64)
        w *= (ends[at, symbol + 1] - start).astype(np.uint64)
        _settle(a, w, read)
        length = symbol + SHORT_BITS - 2
        rest = np.where(symbol > 1, np.where(length > SHORT_BITS, length - 1, SHORT_BITS), 0)
        w >>= rest.astype(np.uint64)
        value = (code[:n] - a) // w
        value[symbol < 2] = 0
        a += w * value
        _settle(a, w, read)
        spelt = value.astype(np.int32) | np.where(length > SHORT_BITS, 1 << np.maximum(rest, 0), 0).astype(np.int32)
        now = np.where(symbol == 0, model.guess[1], np.where(symbol == 1, model.guess[0], spelt)).astype(np.int32)
        ids[t, :n] = now
        model.learn(symbol, now)
    return [ids[: sizes[i], i] for i in range(len(coded))]
