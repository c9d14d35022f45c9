"""Vectorised words and shingles over Arrow text columns.

Words are the runs of bytes that are not ASCII white space, compared without regard to
the case of A-Z. They are found and hashed with array operations over the UTF-8 bytes, a
few megabytes at a time, so that no Python object is made for a word. Word hashes are
64 bits wide and depend on nothing but the word. Other kinds of words can be had by naming the
bytes that part them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C0F)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACES = np.random.default_rng(5).integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls."""
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        values = np.full(max(n, SLICE_BYTES), base, np.uint64)
        values[0] = 1
        known = np.cumprod(values, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[str(base)] = known
    return known[:n]


@dataclass
class Words:
    """Words of some consecutive texts. Word i of the slice belongs to text `first + doc[i]`."""

    first: int
    n_docs: int
    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # n_docs + 1 byte positions
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    word_bounds: np.ndarray  # n_docs + 1 word positions

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a text column; null texts become empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return offsets, data


def word_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES, space: np.ndarray = _SPACE) -> Iterator[Words]:
    """All words of all texts, in slices of whole texts of about `slice_bytes` bytes.

    `space` tells for each of the 256 bytes whether it parts words.
    """
    offsets, data = text_buffers(texts)
    n, first = len(offsets) - 1, 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        last = min(last, n)
        yield _words(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], space)
        first = last


def _words(first: int, data: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> Words:
    size = len(data)
    inside = np.zeros(size + 2, bool)  # one place on either side
    inside[1:-1] = ~space[data]
    breaks = np.zeros(size + 1, bool)
    breaks[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    word_bounds = np.searchsorted(start, bounds)
    counts = np.diff(word_bounds)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, size), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, size + 1)[start])
    return Words(first, len(bounds) - 1, data, bounds, start, end, np.repeat(np.arange(len(counts)), counts), hashes, word_bounds)


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and where each text's begin (n_docs + 1 bounds).

    A text of fewer words has its whole sequence as one shingle; a text without words has none.
    """
    counts = words.counts
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(made)])
    out = np.empty(bounds[-1], np.uint64)
    first_word = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.word_bounds[:-1], made)
    h = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    length = np.repeat(np.minimum(counts, width), made)
    out[:] = length.astype(np.uint64)
    short = length < width
    for j in range(width):
        part = h[first_word + j] * _PLACES[j % len(_PLACES)]
        if short.any():
            part[short & (length <= j)] = 0
        out += part
        out = mix(out) if j == width - 1 else out
    return out, bounds
