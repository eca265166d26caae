"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are split into pre-tokens by the vocabulary's pattern. The pre-tokens a
task has not met yet are held together as one ragged array of symbols. Each
pass applies, in every pre-token at once, its pair of the lowest rank; when no
pair is left, the surviving symbols are the tokens. A very long pre-token is merged
alone, with its pairs filed by rank.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.tables import read_table, texts
from tickweave.llm.text_arrays import text_slices

#: How byte-level vocabularies of this family split a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Counts a task keeps for pre-tokens it has met; beyond it the memory starts anew.
REMEMBERED = 400_000
#: Characters from which on a pre-token is merged on its own.
LONG = 500
NONE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Merges:
    """A vocabulary as arrays: pairs in sorted order with their ranks and the symbols they make."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    size: int
    special: tuple[str, ...]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_merges(path: str) -> Merges:
    """Read a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, size = spec["model"]["vocab"], len(spec["model"]["vocab"])
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    made, order = np.array([ids[a + b] for a, b in merges], np.int64), np.argsort(pairs)
    letters = {b: ids[c] for c, b in byte_letters().items()}
    special = tuple(t["content"] for t in spec.get("added_tokens", []))
    return Merges(np.array([letters[b] for b in range(256)], np.int64), pairs[order], order, made[order], size, special)


def _every_second(new_run: np.ndarray) -> np.ndarray:
    """Which places of each run are its first, third and so on."""
    place = np.arange(len(new_run))
    return (place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0


def symbols_left(pieces: list[bytes], merges: Merges) -> np.ndarray:
    """How many symbols each non-empty byte string has once no pair can be merged."""
    length = np.array([len(p) for p in pieces], np.int64)
    symbol = merges.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    row, left = np.repeat(np.arange(len(pieces)), length), length.copy()
    while len(symbol) > 1:
        pair = symbol[:-1] * merges.size + symbol[1:]
        slot = np.minimum(np.searchsorted(merges.pairs, pair), len(merges.pairs) - 1)
        known = (merges.pairs[slot] == pair) & (row[:-1] == row[1:])
        rank = np.append(np.where(known, merges.ranks[slot], NONE), NONE)
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(row))))
        at = np.flatnonzero((rank == lowest) & (rank < NONE))
        # In a run of one symbol the pairs overlap: every second one counts, from the left.
        at = at[_every_second(np.append(True, np.diff(at) > 1)[: len(at)])]
        symbol[at] = merges.made[slot[at]]
        stay = lowest < NONE  # rows without a pair are done
        stay[at + 1] = False
        np.subtract.at(left, row[at], 1)
        symbol, row = symbol[stay], row[stay]
    return left


def symbols_left_of_long(piece: bytes, merges: Merges) -> int:
    """``symbols_left`` of one long byte string.

    The places of each pair wait under the pair's rank. A pass takes the lowest
    rank, merges its places at once and files the pairs this makes, so it touches
    nothing else of the string.
    """
    n = len(piece)
    symbol = merges.byte_ids[np.frombuffer(piece, np.uint8)]
    after, before, stands = np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, bool)
    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def file(places: np.ndarray) -> None:
        places = places[after[places] < n]
        pair = symbol[places] * merges.size + symbol[after[places]]
        slot = np.minimum(np.searchsorted(merges.pairs, pair), len(merges.pairs) - 1)
        known = merges.pairs[slot] == pair
        places, rank = places[known], merges.ranks[slot[known]]
        order = np.argsort(rank, kind="stable")
        found, first = np.unique(rank[order], return_index=True)
        for r, own in zip(found.tolist(), np.split(places[order], first[1:])):
            if r not in waiting:
                heapq.heappush(ranks, r)
            waiting.setdefault(r, []).append(own)

    slots = np.argsort(merges.ranks)
    file(np.arange(n - 1))
    while ranks:
        rank = heapq.heappop(ranks)
        slot, at = slots[rank], np.unique(np.concatenate(waiting.pop(rank)))
        at = at[stands[at] & (after[at] < n)]
        at = at[symbol[at] * merges.size + symbol[after[at]] == merges.pairs[slot]]
        if not len(at):
            continue
        at = at[_every_second(np.append(True, after[at[:-1]] != at[1:]))]
        gone = after[at]
        symbol[at], stands[gone], after[at] = merges.made[slot], False, after[gone]
        inner = after[at] < n
        before[after[at[inner]]] = at[inner]
        left = before[at]
        file(np.unique(np.concatenate((left[left >= 0], at))))
    return int(stands.sum())


class Counter:
    """Token counts of texts, remembering the pre-tokens it has met."""

    def __init__(self, merges: Merges):
        self.merges, self.known = merges, {}
        self.split = regex.compile(PRE_TOKENS).findall
        self.special = regex.compile("|".join(map(regex.escape, merges.special)) or r"(?!)")

    def counts(self, batch: list[str]) -> list[int]:
        """A special string inside a text counts as its one token, as the library does by default."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        parts = [self.special.split(text) for text in batch]
        pieces = [[p for part in own for p in self.split(part)] for own in parts]
        new = list(set().union(*pieces) - self.known.keys())
        if new:
            short = [p for p in new if len(p) < LONG]
            self.known.update(zip(short, symbols_left([p.encode() for p in short], self.merges).tolist(), strict=True))
            self.known.update((p, symbols_left_of_long(p.encode(), self.merges)) for p in new if len(p) >= LONG)
        return [sum(map(self.known.__getitem__, p)) + len(own) - 1 for p, own in zip(pieces, parts, strict=True)]


@lru_cache(maxsize=1)
def _counter(path: str, merges) -> Counter:
    return Counter(merges.value)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Count the bytes and tokens of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file; the driver process
    reads it once and sends its merge table, whose size the file fixes, to the
    tasks. Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null or empty text has no bytes and no tokens. Repeated rows and rows
    without an id are counted like any other. An empty table gives an empty result.
    """
    merges = docs.sparkSession.sparkContext.broadcast(read_merges(vocabulary))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary, merges)
        for part in text_slices(batches):
            yield pa.record_batch(
                {
                    "doc_id": part.rows.column("doc_id"),
                    "n_bytes": pa.array(np.diff(part.offsets)),
                    "n_tokens": pa.array(counter.counts(part.texts()), pa.int64()),
                }
            )

    counted = texts(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def tokens_of_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the documents of a table folder.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, tables_dir, "documents"), vocabulary)
