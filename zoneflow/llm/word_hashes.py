"""Hashes of words and of runs of words, for whole columns of texts at once.

Words are what ASCII white space separates. A polynomial over a text's bytes,
summed up once, gives the hash of any part as a difference; the same over the
words' hashes gives the hash of any run of words.

Each byte counts with a random number that also depends on the next byte of its word.
With the bytes alone, two long words of regularly mixed letters could be built
whose polynomials are equal modulo 2**64 whatever the base.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 19
#: A number for each byte and the one after it in its word, zero after the last.
PAIRS = np.random.default_rng(7).integers(1, 1 << 64, 1 << 16, np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of BASE and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _differences(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each part of ``values`` from ``starts`` to ``ends``."""
    powers, inverse = _powers(max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words_of(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a string column, and where each text's words begin (one more than texts)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, firsts, total, at = [], [np.zeros(1, np.int64)], 0, 0
    while at < len(texts):  # pieces of whole texts that stay in the processor's cache
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, "right")) - 1)
        body, edges = data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        if lower:
            body = np.where((body >= 65) & (body <= 90), body + 32, body)
        inside = np.zeros(len(body) + 1, bool)
        inside[:-1] = (body != 32) & ((body < 9) | (body > 13))
        begins, ends = inside.copy(), np.zeros(len(body) + 1, bool)
        begins[1:] &= ~inside[:-1]
        begins[edges[:-1]] |= inside[edges[:-1]]
        ends[1:] = inside[:-1] & ~inside[1:]
        cut = edges[1:][edges[1:] > 0]
        ends[cut] |= inside[cut - 1]
        starts = np.flatnonzero(begins)
        pairs = body.astype(np.uint16) << 8
        pairs[:-1] |= np.where(ends[1:-1], 0, body[1:])
        hashes.append(_differences(PAIRS[pairs], starts, np.flatnonzero(ends)))
        firsts.append(total + np.searchsorted(starts, edges[1:]))
        total += len(starts)
        at = upto
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate(firsts)


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` words from each word on; shorter by ``length`` - 1 than ``words``."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _differences(words, starts, starts + length)
