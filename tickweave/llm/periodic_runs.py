"""Periodic runs: stretches of a text in which the same words come round again and again.

A run with period q holds two neighbouring multiples of q, so its words at those
two places agree. For every q, only places on that grid are compared, and each
pair that agrees is extended in both directions. An extension asks how many words
two places have in common. A difference cover answers it: only suffixes that start
at a few residues are sorted, any two places reach two such suffixes within a few
words, and the rest is a range minimum over the common lengths of sorted
neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickweave.llm.tables import texts
from tickweave.llm.text_arrays import TextSlice, exact_hashes, mix, random_table, text_slices, words

# Every distance modulo 31 is the difference of two of these residues.
CYCLE, COVER = 31, (1, 5, 11, 24, 25, 27)
NEAR = 8
LEAST_LENGTH = 12
PAIRS_AT_ONCE = 1_000_000

# For a distance d, the residue a of the cover for which a + d is in the cover too.
_ANCHOR = np.array([next(a for a in COVER if (a + d) % CYCLE in COVER) for d in range(CYCLE)])


class CommonLengths:
    """How many items two places of a sequence have in common from there on.

    Each text in ``items`` must end with an item that occurs nowhere else.
    """

    def __init__(self, items: np.ndarray):
        self.items = np.concatenate((items, -np.arange(3 * CYCLE) - (1 << 62)))
        self.size = len(items)
        self.table: np.ndarray | None = None

    def _sort_samples(self) -> None:
        """Rank the suffixes at the cover's residues, by doubling, and tabulate their common lengths in cycles."""
        place = np.arange(self.size + CYCLE)
        place = place[np.isin(place % CYCLE, COVER)]
        self.slot = np.full(self.size + CYCLE, -1, np.int64)
        self.slot[place] = np.arange(len(place))
        mixed, keys = mix(self.items.view(np.uint64)), np.zeros(len(place), np.uint64)
        for k, factor in enumerate(random_table(CYCLE, 13) | np.uint64(1)):
            keys += mixed[place + k] * factor
        ranks, step = [np.unique(keys, return_inverse=True)[1]], CYCLE
        while len(place) and ranks[-1].max() + 1 < len(place):
            after = place + step
            later = np.where(after < len(self.slot), ranks[-1][self.slot[np.minimum(after, len(self.slot) - 1)]], -1)
            ranks.append(np.unique(ranks[-1] * (len(place) + 1) + later + 1, return_inverse=True)[1])
            step *= 2
        self.rank = ranks[-1]
        order = np.empty(len(place), np.int64)
        order[self.rank] = place
        a, b, shared = order[:-1], order[1:], np.zeros(max(len(place) - 1, 0), np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            at = [self.slot[np.minimum(x + shared * CYCLE, len(self.slot) - 1)] for x in (a, b)]
            shared += (ranks[k][at[0]] == ranks[k][at[1]]).astype(np.int64) << k
        levels = max(1, len(shared).bit_length())
        self.table = np.zeros((levels, max(len(shared), 1)), np.int32)
        self.table[0, : len(shared)] = shared
        for k in range(1, levels):
            half, width = 1 << (k - 1), len(shared) - (1 << k) + 1
            self.table[k, :width] = np.minimum(self.table[k - 1, :width], self.table[k - 1, half : half + width])

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Items in common, compared one by one, up to ``most``."""
        length, active = np.zeros(len(i), np.int64), np.flatnonzero(most > 0)
        while len(active):
            at = length[active]
            active = active[self.items[i[active] + at] == self.items[j[active] + at]]
            length[active] += 1
            active = active[length[active] < most[active]]
        return length

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Items in common from places ``i`` and ``j`` on, where i differs from j."""
        # The first sampled pair that is a few words away: most pairs differ before it.
        reach = NEAR + (_ANCHOR[(j - i) % CYCLE] - i - NEAR) % CYCLE
        length = self._compare(i, j, reach)
        far = np.flatnonzero(length == reach)
        if not len(far):
            return length
        if self.table is None:
            self._sort_samples()
        a, b = i[far] + reach[far], j[far] + reach[far]
        one, other = self.rank[self.slot[a]], self.rank[self.slot[b]]
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        shared = np.minimum(self.table[level, low], self.table[level, high - (1 << level)]).astype(np.int64) * CYCLE
        length[far] += shared + self._compare(a + shared, b + shared, np.full(len(far), CYCLE))
        return length


def _unique_runs(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per stretch, with its smallest period."""
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[new], end[new], period[new]


def runs(items: np.ndarray, longest: int, least: int = LEAST_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every maximal run of at least ``least`` items and two periods.

    Each text in ``items`` ends with an item that occurs nowhere else; ``longest``
    is the length of the longest text.
    """
    after, before = CommonLengths(items), CommonLengths(items[::-1])
    done = [np.zeros(0, np.int64)] * 3
    left, period, waiting = [], [], 0

    def extend() -> None:
        nonlocal done, waiting
        i, q = np.concatenate(left), np.concatenate(period)
        start = i - before.of(len(items) - i, len(items) - i - q)
        end = i + q + after.of(i, i + q)
        full = end - start >= np.maximum(least, 2 * q)
        done = list(_unique_runs(*(np.concatenate(x) for x in zip(done, (start[full], end[full], q[full])))))
        left.clear(), period.clear()
        waiting = 0

    for q in range(1, longest // 2 + 1):
        same = np.flatnonzero(items[: len(items) - q : q] == items[q::q]) * q
        if len(same):
            left.append(same)
            period.append(np.full(len(same), q))
            waiting += len(same)
            if waiting >= PAIRS_AT_ONCE:
                extend()
    if waiting:
        extend()
    return done[0], done[1], done[2]


def _described(piece: TextSlice) -> Iterator[tuple]:
    """The result columns but ``doc_id`` of each text of a slice."""
    found = words(piece.data, piece.offsets)
    count = found.counts
    row = np.repeat(np.arange(len(count)), count)
    # Every text's words, followed by a number of its own.
    items = np.empty(len(row) + len(count), np.int64)
    items[np.arange(len(row)) + row] = exact_hashes(piece.data, found.start, found.end).view(np.int64)
    items[found.first[1:] + np.arange(len(count))] = -np.arange(1, len(count) + 1)
    begin = found.first + np.arange(len(count) + 1)
    start, end, period = runs(items, int(count.max(initial=0)))
    own = np.searchsorted(start, begin)
    for k in range(len(count)):
        text = piece.data[piece.offsets[k] : piece.offsets[k + 1]].tobytes().split()
        mine = slice(own[k], own[k + 1])
        s, q, length = start[mine] - begin[k], period[mine], end[mine] - start[mine]
        if not len(s):
            yield 0, None, None, None, None, sha256().hexdigest(), sha256(b" ".join(text)).hexdigest()
            continue
        order = np.lexsort((q, s))
        s, q, length = s[order], q[order], length[order]
        inside = np.zeros(len(text) + 1, np.int64)
        np.add.at(inside, s + q, 1)
        np.subtract.at(inside, s + length, 1)
        kept = compress(text, (np.cumsum(inside[:-1]) == 0).tolist())
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in zip(s.tolist(), length.tolist(), q.tolist()))
        best = np.lexsort((q, s, -length))[0]
        a, b, c = int(s[best]), int(length[best]), int(q[best])
        yield len(s), a, b, c, 1000 * b // c, sha256(listed.encode()).hexdigest(), sha256(b" ".join(kept)).hexdigest()


_RESULT = pa.schema(
    [(k, pa.int64()) for k in ("doc_id", "n_runs", "start", "length", "period", "exponent_milli")]
    + [(k, pa.string()) for k in ("runs_sha256", "collapsed_sha256")]
)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find all periodic runs of words in every whole text.

    A run is a stretch of words in which words ``period`` apart are equal, at
    least twelve words and two periods long, that neither neighbouring word
    extends. Returns one row per input row: ``doc_id``, ``n_runs``; ``start`` (word
    number from 0), ``length``, ``period`` and ``exponent_milli`` (1000 times
    length over period, rounded down) of the longest run, the first one and then
    the smaller period winning ties; ``runs_sha256`` of every run's
    ``start,length,period`` line; and ``collapsed_sha256`` of the text with one
    period left of every run and single spaces between its words.

    Words are runs of bytes other than space and the control characters 9 to 13,
    and case counts. Null, empty and blank texts have no runs and collapse to an
    empty text. Every row is searched alone, so repeated rows get equal results
    and rows without an id keep a null one. An empty table gives an empty result.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            rows = zip(piece.rows.column("doc_id").to_pylist(), _described(piece))
            columns = zip(*((i, *values) for i, values in rows))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)

    return texts(docs).mapInArrow(
        search,
        "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed_sha256 string",
    )
