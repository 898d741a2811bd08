"""Vectorised word and shingle hashes of whole texts, shared by the operators that compare texts by words.

A word is a run of characters other than space and the ASCII controls 9 to 13, with A-Z read as a-z.
Hashes are 64 bits wide and depend on the bytes alone, so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of text hashed in one go.
BYTES_AT_ONCE = 1 << 20

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; kept between calls and grown when a longer buffer comes."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 2**64)
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and low bits of the results behave as random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one more entry than texts).

    A null text has no words. Texts are hashed about ``BYTES_AT_ONCE`` at a time, which bounds the memory for long batches.
    """
    found, counts, held, size = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], [], 0
    for t in texts:
        held.append(b"" if t is None else t.encode("utf-8", "surrogatepass").lower())
        size += len(held[-1]) + 1
        if size >= BYTES_AT_ONCE:
            _hash_texts(held, found, counts)
            held, size = [], 0
    if held:
        _hash_texts(held, found, counts)
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


def run_hashes(data: np.ndarray, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every run of bytes between gaps; ``is_gap`` is by byte value and ``data`` ends in a gap."""
    edges = np.flatnonzero(np.diff(is_gap[data], prepend=True))
    begins, ends = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return begins, ends, mix((sums[ends] - sums[begins]) * inverse[begins])


def _hash_texts(raw: list[bytes], found: list[np.ndarray], counts: list[np.ndarray]) -> None:
    """Append the word hashes of lower-case texts and how many words each text has."""
    begins, _, hashes = run_hashes(np.frombuffer(b" ".join(raw) + b" ", np.uint8), _IS_SPACE)
    found.append(hashes)
    counts.append(np.diff(np.searchsorted(begins, np.cumsum([0] + [len(r) + 1 for r in raw]))))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter, non-empty sequence counts as one run."""
    if 0 < len(words) < size:
        size = len(words)
    if len(words) == 0:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(total)
