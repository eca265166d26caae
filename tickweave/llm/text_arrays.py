"""Texts of an Arrow batch as flat byte arrays, for whole-batch numpy work inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Word hashes ignore the case of A-Z and nothing else.
Memory follows the slice size, not the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def random_table(size: int, seed: int) -> np.ndarray:
    """``size`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTES = random_table(256, 7)[FOLD]
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class TextSlice:
    """Some rows of a batch: their texts as UTF-8 ``data``, row i at ``offsets[i]:offsets[i + 1]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8", "replace")

    def texts(self) -> list[str]:
        return [self.text(i) for i in range(len(self.offsets) - 1)]


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[TextSlice]:
    """The batches in slices of about ``most`` bytes of text; one longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        raw = text.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield TextSlice(batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to


@dataclass
class Words:
    """Byte ranges of words; row i has words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = WHITE) -> Words:
    """The texts' words; ``white`` marks the bytes that part them."""
    ink = ~white[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], ink[:-1])) if len(data) else ink
    after = np.concatenate((ink[1:], [False])) if len(data) else ink
    start = np.flatnonzero(ink & (~before | edge[:-1]))
    end = np.flatnonzero(ink & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ordered byte ranges that don't overlap, A-Z read as a-z."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE_BYTES, "right")))
        piece = data[start[i] : end[j - 1]]
        up, down = _powers(1 << max(21, int(len(piece)).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * up[: len(piece)], out=sums[1:])
        a, b = start[i:j] - start[i], end[i:j] - start[i]
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


# The two largest primes below 2**31, and a base for each.
_PRIMES = ((2_147_483_647, 1_220_703_125), (2_147_483_629, 1_583_458_089))


@lru_cache(maxsize=2)
def _prime_powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each base and of its inverse, modulo its prime, built by doubling."""
    out = []
    for prime, base in _PRIMES:
        both = []
        for root in (base, pow(base, -1, prime)):
            values = np.ones(1, np.uint64)
            while len(values) < size:
                values = np.concatenate((values, values * np.uint64(pow(root, len(values), prime)) % np.uint64(prime)))
            both.append(values[:size])
        out.append((both[0], both[1]))
    return out


def exact_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """62-bit hashes of ordered byte ranges that don't overlap, taken modulo two primes; case counts."""
    out, i = np.zeros(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE_BYTES, "right")))
        piece = data[start[i] : end[j - 1]].astype(np.uint64) + np.uint64(1)
        a, b = start[i:j] - start[i], end[i:j] - start[i]
        powers = _prime_powers(1 << max(21, int(len(piece)).bit_length()))
        for (prime, _), (up, down) in zip(_PRIMES, powers):
            terms = piece * up[: len(piece)]
            if len(piece) > SLICE_BYTES:  # one long range: smaller terms keep the sum below 2**64
                terms %= np.uint64(prime)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
            part = (sums[b] - sums[a]) % np.uint64(prime) * down[a] % np.uint64(prime)
            out[i:j] = (out[i:j] << np.uint64(31)) | part
        i = j
    return out


def shingle_hashes(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, in order, and each row's first one.

    A row with fewer words has one shingle, all its words; a row without words has none.
    """
    count = np.diff(first)
    total = np.zeros(len(word), np.uint64)
    short = (count > 0) & (count < size)
    length = np.repeat(np.where(short, count, size), count)
    for k in range(size):
        part = np.zeros(len(word), np.uint64)
        part[: max(0, len(word) - k)] = word[k:] * random_table(size, 11)[k]
        part[length <= k] = 0
        total += part
    place = np.arange(len(word)) - np.repeat(first[:-1], count)
    own = place <= np.repeat(np.where(short, 0, count - size), count)
    kept = np.concatenate(([0], np.cumsum(own)))
    return mix(total + length.astype(np.uint64))[own], kept[first]
