"""Vectorised word fingerprints: texts to arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space in the lower-cased
text. All work is on numpy arrays over many texts at once; a text longer than
one piece is cut at white space, so memory is bounded by the piece size plus
eight bytes per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

PIECE_CHARS = 500_000
BASE = 0x9E3779B97F4A7C15
SPACE = re.compile(r"[\t-\r ]")


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random 64-bit value per byte, which bytes are white space, and which are not of letters or digits."""
    values = np.random.default_rng(20_240_601).integers(1, 2 ** 63, 256, dtype=np.uint64)
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    other = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
    return values, space, other


@cache
def _powers(size: int, base: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for ``i`` below ``size``."""
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, base: int = BASE) -> np.ndarray:
    """As :func:`_powers`, cached in sizes that double."""
    return _powers(1 << max(12, (size - 1).bit_length()), base)[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial hash of ``data`` (bytes), starting with 0."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_tables()[0][data] * powers(len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``, equal for equal bytes wherever they stand."""
    inverse = powers(len(prefix), pow(BASE, -1, 2 ** 64))
    return mixed((prefix[end] - prefix[start]) * inverse[start] + (end - start).astype(np.uint64))


def blocks(texts: Sequence[str | None], limit: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` holding at most ``limit`` characters each (a longer text stands alone)."""
    first = held = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > first and held + size > limit:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(texts):
        yield first, len(texts)


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = SPACE.search(text, start + PIECE_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def word_spans(data: np.ndarray, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in ``data`` (bytes).

    With ``letters``, ASCII punctuation separates words as white space does.
    """
    inside = np.concatenate(([False], ~_tables()[2 if letters else 1][data], [False]))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    return edge[::2], edge[1::2]


def word_hashes(texts: Sequence[str | None], letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each text's words (one more than texts).

    Null and empty texts have no words. Pass a block of texts (:func:`blocks`).
    """
    if len(texts) == 1 and len(texts[0] or "") > PIECE_CHARS:
        hashes = np.concatenate([word_hashes([piece], letters)[0] for piece in _pieces(texts[0])])
        return hashes, np.array([0, len(hashes)])
    # One text per line feed, which is white space and so never part of a word.
    encoded = [(text or "").lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(encoded), dtype=np.uint8)
    start, end = word_spans(data, letters)
    first = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return range_hashes(prefix_hashes(data), start, end), np.searchsorted(start, first)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the bounds of each text's runs.

    A text of fewer words, but at least one, has one run: all its words.
    """
    words = np.diff(bounds)
    count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    out = np.concatenate(([0], np.cumsum(count)))
    owner = np.repeat(np.arange(len(words)), count)
    start = np.arange(out[-1]) - out[owner] + bounds[owner]
    end = bounds[owner + 1]
    total = np.zeros(len(start), dtype=np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, dtype=np.uint64)))
    for j, factor in enumerate(powers(size + 1)[1:]):
        total += np.where(start + j < end, padded[start + j], np.uint64(0)) * factor
    return mixed(total), out
