"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

For several run lengths, every window of that many words gets a rolling hash,
and the characters of all words inside windows that occur twice or more in the
text are counted once. Lines equal to an earlier line are measured likewise. A
text is dropped when it has too few words or when any of these shares is over
its limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickweave.llm.tables import read_table, texts
from tickweave.llm.text_arrays import TextSlice, exact_hashes, mix, shingle_hashes, text_slices, words

# Largest share of a text's word characters inside repeated windows, by the words in a window.
WINDOW_LIMITS = {2: 0.40, 3: 0.30, 5: 0.25, 10: 0.20}
LINE_LIMIT = 0.30
BASE_WINDOW, BASE_SHARE, BASE_WORDS = 5, 20, 10

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True


def _between(places: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many of the ordered ``places`` lie between neighbouring ``edges``."""
    return np.diff(np.searchsorted(places, edges))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _covered(word: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs twice or more in their text."""
    count = np.diff(first)
    whole = np.where(count >= size, count - size + 1, 0)
    keys, _ = shingle_hashes(word, first, size)  # texts shorter than a window give one key each
    row = np.repeat(np.arange(len(count)), np.where(count >= size, whole, np.minimum(count, 1)))
    full = count[row] >= size
    row, keys = row[full], keys[full]
    begun = np.concatenate(([0], np.cumsum(whole)))
    at = first[row] + np.arange(len(row)) - begun[row]
    found = at[_repeated(keys ^ mix(row + 1))]
    depth = np.zeros(len(word) + 1, np.int64)
    depth[found] += 1
    depth[found + size] -= 1
    return np.cumsum(depth[:-1]) > 0


def _earlier_lines(piece: TextSlice, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and last byte of every line with a word that equals an earlier line of its text."""
    edges = np.unique(np.concatenate((np.flatnonzero(piece.data == 10) + 1, piece.offsets)))
    begin, end = edges[:-1], edges[1:].copy()
    end[piece.data[end - 1] == 10] -= 1
    some = np.searchsorted(start, end) > np.searchsorted(start, begin)
    begin, end = begin[some], end[some]
    row = np.searchsorted(piece.offsets, begin, "right") - 1
    keys = exact_hashes(piece.data, begin, end) ^ mix(row + 1)
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return row[again], begin[again], end[again]


def measures(piece: TextSlice, windows: Iterable[int]) -> dict[str, np.ndarray]:
    """The measures of every text of a slice; ``chars_<n>`` are characters inside repeated windows of n words."""
    found = words(piece.data, piece.offsets)
    n = found.counts
    row = np.repeat(np.arange(len(n)), n)
    inner = np.flatnonzero((piece.data & 0xC0) == 0x80)  # bytes that continue a character
    chars = found.end - found.start
    if len(inner):
        chars = chars - (np.searchsorted(inner, found.end) - np.searchsorted(inner, found.start))
    total = np.concatenate(([0], np.cumsum(chars)))
    word = exact_hashes(piece.data, found.start, found.end)
    line_row, begin, end = _earlier_lines(piece, found.start)
    line_chars = total[np.searchsorted(found.start, end)] - total[np.searchsorted(found.start, begin)]
    out = {
        "n_words": n,
        "word_chars": total[found.first[1:]] - total[found.first[:-1]],
        "n_symbols": _between(np.flatnonzero(_SYMBOL[piece.data]), piece.offsets),
        "n_dup_lines": np.bincount(line_row, minlength=len(n)),
        "line_chars": np.bincount(line_row, line_chars, len(n)).astype(np.int64),
    }
    for size in sorted({BASE_WINDOW, *windows}):
        inside = _covered(word, found.first, size)
        out[f"chars_{size}"] = np.bincount(row[inside], chars[inside], len(n)).astype(np.int64)
        if size == BASE_WINDOW:
            out["n_repeat_words"] = np.bincount(row[inside], minlength=len(n))
    return out


def repetition_rules(
    docs: DataFrame, window_limits: Mapping[int, float] = WINDOW_LIMITS, line_limit: float = LINE_LIMIT
) -> DataFrame:
    """Measure the repetition of every whole text and say which documents stay.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (words in windows of five
    that occur twice or more), ``base_failed`` (under ten words, or over a fifth of
    them repeated), ``kept``, ``repeated_share`` (the largest share of word
    characters inside repeated windows) and ``line_share`` (in repeated lines).
    ``window_limits`` gives the largest share allowed by window length.

    Words are runs of bytes other than space and the control characters 9 to 13,
    and case counts. Null, empty and blank texts have no words, so they fail the
    base rule. Every row is measured alone: repeated rows get equal results, and
    rows without an id keep a null one. An empty table gives an empty result.
    """
    limits = dict(window_limits)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            m = measures(piece, limits)
            some = np.maximum(m["word_chars"], 1)
            failed = (m["n_words"] < BASE_WORDS) | (100 * m["n_repeat_words"] > BASE_SHARE * m["n_words"])
            shares = {size: m[f"chars_{size}"] / some for size in limits}
            line_share = m["line_chars"] / some
            over = line_share > line_limit
            for size, share in shares.items():
                over |= share > limits[size]
            columns = {k: m[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
            columns |= {
                "base_failed": failed, "kept": ~failed & ~over,
                "repeated_share": np.max([np.zeros(len(some)), *shares.values()], axis=0), "line_share": line_share,
            }
            yield pa.record_batch({"doc_id": piece.rows.column("doc_id")} | {k: pa.array(v) for k, v in columns.items()})

    return texts(docs).mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, repeated_share double, line_share double",
    )


def repetition_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdicts for the documents of a table folder."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))
