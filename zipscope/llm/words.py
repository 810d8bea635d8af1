"""Words of whole text batches as numpy arrays.

A word is a longest run of UTF-8 bytes other than space and ``\\x09``-``\\x0D``, so a word
never spans two texts. Null texts have no words. Everything here works on the Arrow buffers
of a batch: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; the working arrays take about 40 times as much memory, and a worker keeps much of it for later tasks.
CHUNK_BYTES = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mix, different for each seed)."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Kept(dict):
    """Tables that stay in their process: functions sent to tasks take an empty one along."""

    def __reduce__(self):
        return _Kept, ()


_POWERS = _Kept()


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64; the table last used is kept."""
    if size not in _POWERS:
        _POWERS.clear()
        base = np.full(size, _STEP, np.uint64)
        back = np.full(size, pow(_STEP, -1, 2**64), np.uint64)
        base[0] = back[0] = 1
        _POWERS[size] = np.multiply.accumulate(base), np.multiply.accumulate(back)
    return _POWERS[size]


class Words:
    """The words of a run of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are those
    from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~_SPACE[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, with A-Z lower-cased on request."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        size = 1 << max(CHUNK_BYTES.bit_length(), len(self.data).bit_length())
        powers, inverses = _power_table(size)
        values = _BYTE_VALUES[_LOWER[self.data] if lower else self.data]
        values *= powers[: len(values)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return mix((sums[self.ends] - sums[self.starts]) * inverses[self.starts])


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Cut a column of texts into runs ``(from, to, words)`` of about ``limit`` bytes; one text is never cut."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to, Words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one text, and where each begins."""
    counts = np.diff(first)
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_STEP) + hashes[k : k + n]
    fits = np.zeros(len(hashes) + 1, np.int32)
    full = counts >= size
    np.add.at(fits, first[:-1][full], 1)
    np.add.at(fits, first[1:][full] - size + 1, -1)
    at = np.flatnonzero(np.cumsum(fits)[:n])
    return mix(joined[at], size), at


def byte_grams(words: Words, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` bytes within one text, hashed to ``buckets``, and the text each belongs to.

    A-Z are lower-cased and all white space counts as a space.
    """
    n = len(words.data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    plain = _BYTE_VALUES[np.where(_SPACE, 0x20, _LOWER)][words.data]
    out = plain[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_STEP)
        out += plain[k : k + n]
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    whole = text[:n] == text[size - 1 :]
    return ((out >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)[whole], text[:n][whole]
