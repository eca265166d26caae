"""Benchmark passages inside documents.

Windows as long as a benchmark item slide over each text and get a 128-bit
SimHash fingerprint. A multi-index over eight blocks of the items' fingerprints
finds every item within the Hamming radius: if two fingerprints differ in at most
31 bits, one of their blocks differs in at most 3. The weighted shingle
similarity of window and item, computed exactly, then decides.

Windows that share too few shingles with all items together to reach the
similarity with any of them are passed over before fingerprinting. The documents are
read whole only once: those without any such window, by a bitmap of the shingles of
all items, are left out of the searches for groups of items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.tables import read_table, stored, texts
from tickweave.llm.text_arrays import mix, shingle_hashes, span_hashes, text_slices, words

SIZE = 5
BLOCKS, RADIUS = 8, 31
#: Items searched in one pass over the documents that may hold one; more items take more passes.
PASS_ITEMS, PASS_BYTES = 1_000, 4_000_000
#: Size of the bitmap. As most shingles of a window must be known, it still tells documents apart when half full.
BITMAP_BITS = 26


def _signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of a shingle's 128 bits."""
    both = np.column_stack([mix(hashes), mix(hashes + np.uint64(0x9E3779B97F4A7C15))])
    return np.unpackbits(both.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """Sums of signs as eight 16-bit blocks."""
    return np.packbits(sums > 0, axis=1).view(np.uint16)


def text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes in order, each text's first one, and the texts' word counts."""
    found = words(data, offsets)
    return *shingle_hashes(span_hashes(data, found.start, found.end), found.first, SIZE), found.counts


def _rich_windows(shared: np.ndarray, size: int, similarity: float) -> np.ndarray:
    """Where windows of ``size`` shingles start that may be similar to an item, by running counts of known shingles."""
    starts = np.arange(len(shared) - size)
    # Similarity s of equal sizes needs 2s / (1 + s) of the shingles in common.
    return starts[shared[starts + size] - shared[starts] >= 2 * similarity / (1 + similarity) * size - 1e-9]


def _places(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


@dataclass
class ItemFilter:
    """A bitmap of the shingles of all items, and the items' distinct lengths."""

    bits: np.ndarray
    lengths: list[int]

    def add(self, shingles: np.ndarray) -> None:
        place = _places(shingles)
        np.bitwise_or.at(self.bits, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))

    def may_hold_item(self, shingles: np.ndarray, similarity: float) -> bool:
        """Whether a text can have a window similar to an item; never false when it has one."""
        place = _places(shingles)
        known = self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1
        shared = np.concatenate(([0], np.cumsum(known, dtype=np.int64)))
        return bool(shared[-1]) and any(len(_rich_windows(shared, min(n, len(shingles)), similarity)) for n in self.lengths)


@dataclass
class ItemIndex:
    """Shingles of some benchmark items; their fingerprint index is built where it is used."""

    ids: list[int]
    shingles: list[np.ndarray]

    @cached_property
    def known(self) -> np.ndarray:
        return np.unique(np.concatenate(self.shingles))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(s) for s in self.shingles])

    @cached_property
    def prints(self) -> np.ndarray:
        return np.concatenate([_fingerprints(_signs(s).sum(axis=0, keepdims=True)) for s in self.shingles])

    @cached_property
    def near(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per block, the items whose value lies within 3 bits of each 16-bit value: start of each list, and the lists."""
        flips = np.array([sum(1 << b for b in bits) for k in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), k)], np.uint16)
        lists = []
        for block in self.prints.T:
            value = (block[:, None] ^ flips).ravel()
            order = np.argsort(value, kind="stable")
            lists.append((np.searchsorted(value[order], np.arange((1 << 16) + 1)), order // len(flips)))
        return lists

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) of fingerprints within the radius."""
        pairs = []
        for block, (start, items) in zip(prints.T, self.near, strict=True):
            low, n = start[block], start[block.astype(np.int64) + 1] - start[block]
            window = np.repeat(np.arange(len(prints)), n)
            place = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
            pairs.append(window * len(self.ids) + items[np.repeat(low, n) + place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
        return window[apart <= RADIUS], item[apart <= RADIUS]

    def matches(self, shingles: np.ndarray, similarity: float) -> dict[int, tuple[float, int]]:
        """Each item found in a text, with its best similarity and the first word of that window."""
        slot = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        shared = np.concatenate(([0], np.cumsum(self.known[slot] == shingles)))
        best: dict[int, tuple[float, int]] = {}
        if not shared[-1]:
            return best
        for length in np.unique(self.lengths):
            size = min(length, len(shingles))
            starts = _rich_windows(shared, size, similarity)
            if not len(starts):
                continue
            low = starts[0]
            sums = np.concatenate((np.zeros((1, 128), np.int32), np.cumsum(_signs(shingles[low : starts[-1] + size]), axis=0)))
            for window, item in zip(*self.candidates(_fingerprints(sums[starts + size - low] - sums[starts - low])), strict=True):
                if self.lengths[item] == length:
                    at = int(starts[window])
                    found = weighted_similarity(shingles[at : at + size], self.shingles[item])
                    if found >= similarity and found > best.get(item, (0.0, 0))[0]:
                        best[int(item)] = (found, at)
        return best


def weighted_similarity(one: np.ndarray, two: np.ndarray) -> float:
    """Jaccard similarity of two shingle lists, each shingle weighted by how often it occurs."""
    values, place = np.unique(np.concatenate((one, two)), return_inverse=True)
    a, b = np.bincount(place[: len(one)], minlength=len(values)), np.bincount(place[len(one) :], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def _shingled(items: DataFrame) -> Iterator[tuple[int, np.ndarray, int]]:
    """Id, shingles and bytes of each item that can be found, read from Spark one partition at a time."""
    for row in items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.lower("text").alias("text")).toLocalIterator():
        data = np.frombuffer(row["text"].encode(), np.uint8)
        shingles, _, n = text_shingles(data, np.array([0, len(data)]))
        if n[0] >= SIZE:
            yield row["item_id"], shingles, len(data)


def _filter(items: DataFrame) -> ItemFilter:
    known, lengths = ItemFilter(np.zeros(1 << BITMAP_BITS - 3, np.uint8), []), set()
    for _, shingles, _ in _shingled(items):
        known.add(shingles)
        lengths.add(len(shingles))
    known.lengths = sorted(lengths)
    return known


def _passes(items: DataFrame) -> Iterator[ItemIndex]:
    """The items in groups of bounded number and size."""
    index, size = ItemIndex([], []), 0
    for item_id, shingles, n_bytes in _shingled(items):
        if len(index.ids) == PASS_ITEMS or size > PASS_BYTES:
            yield index
            index, size = ItemIndex([], []), 0
        index.ids.append(item_id)
        index.shingles.append(shingles)
        size += n_bytes
    if index.ids:
        yield index


@lru_cache(maxsize=2)
def _received(index) -> ItemIndex:
    return index.value


def benchmark_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Find the items (``item_id``, ``text``) that documents contain.

    Returns a row for each document and item with a window similar enough:
    ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the
    best window. Shingles have five words, in lower case; a text shorter than an
    item is one window.

    Null items, items without an id and items of fewer than five words, too short
    to tell apart from ordinary text, are never found. Null and empty texts
    contain nothing. Repeated rows, of documents or items, give repeated results,
    and a row without an id gives rows with a null ``doc_id``. Without documents
    or items the result is empty.
    """
    spark, lowered = docs.sparkSession, texts(docs).withColumn("text", F.lower("text"))
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    result, known = spark.createDataFrame([], schema), _filter(items)
    if not known.lengths:
        return result
    likely = stored(_may_hold_items(lowered, spark.sparkContext.broadcast(known), similarity), "near_benchmark")
    for index in _passes(items):
        result = result.union(_search(likely, spark.sparkContext.broadcast(index), similarity, schema))
    return result


def _may_hold_items(docs: DataFrame, known, similarity: float) -> DataFrame:
    """The documents with a window that may be similar to an item."""

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, first, n_words = text_shingles(part.data, part.offsets)
            keep = [
                n >= SIZE and known.value.may_hold_item(shingles[a:b], similarity)
                for n, a, b in zip(n_words, first, first[1:])
            ]
            yield part.rows.select(["doc_id", "text"]).filter(pa.array(keep, pa.bool_()))

    return docs.select("doc_id", "text").mapInArrow(likely, "doc_id long, text string")


def _search(docs: DataFrame, index, similarity: float, schema: str) -> DataFrame:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _received(index)
        for part in text_slices(batches):
            shingles, first, n_words = text_shingles(part.data, part.offsets)
            found = []
            for i, doc_id in enumerate(part.rows.column("doc_id").to_pylist()):
                if n_words[i] >= SIZE:
                    for item, (value, at) in items.matches(shingles[first[i] : first[i + 1]], similarity).items():
                        length = min(int(items.lengths[item]) + SIZE - 1, int(n_words[i]))
                        found.append((doc_id, items.ids[item], value, at, length))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            names = ("doc_id", "item_id", "similarity", "first_word", "n_words")
            yield pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})

    return docs.mapInArrow(search, schema)


def benchmark_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the documents of a table folder."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
