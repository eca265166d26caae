"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics: its length, its
shares of character kinds, its word lengths and its repetition. Good and poor
documents are each described by a mean and a covariance that is shrunk towards
the pooled covariance and its diagonal, so it stays invertible with few rows.
The score compares the two log densities, whose Mahalanobis distances come from
Cholesky factors computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.tables import read_table, stored, texts
from tickweave.llm.text_arrays import shingle_hashes, span_hashes, text_slices, words

LOWER, UPPER, DIGIT, SPEECH, SYMBOL, OTHER = range(6)
_KIND = np.full(256, OTHER)
_KIND[[*range(33, 127)]] = SYMBOL
_KIND[97:123], _KIND[65:91], _KIND[48:58] = LOWER, UPPER, DIGIT
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = SPEECH
_KIND[[9, 10, 11, 12, 13, 32]] = -1

NAMES = (
    "words", "upper", "digits", "speech", "symbols", "beyond_ascii", "word_length", "word_spread",
    "long_words", "repeated_words", "repeated_runs", "line_length",
)


def _repeated(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of each row's values that occurred in the row before; a few repeats in a short row weigh little."""
    out = np.zeros(len(first) - 1)
    for i in np.flatnonzero(np.diff(first) > 1):
        own = np.sort(values[first[i] : first[i + 1]])
        out[i] = np.count_nonzero(own[1:] == own[:-1]) / (len(own) + 40)
    return out


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text, each finite and of the order of 1."""
    found = words(data, offsets)
    n, length = found.counts, (found.end - found.start).astype(float)
    row = np.repeat(np.arange(len(n)), n)
    size = np.diff(offsets)
    some, ink = np.maximum(n, 1), np.maximum(np.bincount(row, length, len(n)), 1)
    kind = _KIND[data]
    share = []
    for k in (UPPER, DIGIT, SPEECH, SYMBOL, OTHER):
        seen = np.concatenate(([0], np.cumsum(kind == k)))
        share.append(np.sqrt((seen[offsets[1:]] - seen[offsets[:-1]]) / ink))
    mean = np.bincount(row, length, len(n)) / some
    spread = np.sqrt(np.maximum(np.bincount(row, length**2, len(n)) / some - mean**2, 0))
    long = np.bincount(row, length > 15, len(n)) / some
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    n_lines = lines[offsets[1:]] - lines[offsets[:-1]] + 1
    word = span_hashes(data, found.start, found.end)
    return np.column_stack(
        [
            np.log1p(n) / 3, *share, np.log1p(mean), np.log1p(spread), np.sqrt(long), _repeated(word, found.first),
            np.sqrt(_repeated(*shingle_hashes(word, found.first, 3))), np.log1p(size / n_lines) / 3,
        ]
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each whole text, an array in the order of ``NAMES``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = statistics(part.data, part.offsets)
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(NAMES), dtype=np.int32), values.ravel())
            yield pa.record_batch({"doc_id": part.rows.column("doc_id"), "statistics": lists})

    return texts(docs).mapInArrow(measure, "doc_id long, statistics array<double>")


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))


def held_out(doc_id: Column) -> Column:
    """Rows set aside for testing: no label of theirs is ever learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes: means, inverted Cholesky factors and the constant parts of their log densities.

    With one class or none among the labels, ``only`` is the score of every text.
    """

    mean: np.ndarray
    whiten: np.ndarray
    level: np.ndarray
    only: float | None = None

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        if self.only is not None:
            return np.full(len(x), self.only)
        poor, good = (
            self.level[k] - 0.5 * (((x - self.mean[k]) @ self.whiten[k].T) ** 2).sum(axis=1) for k in (0, 1)
        )
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def moments(labelled: DataFrame) -> DataFrame:
    """Per label, the sums of products of all statistics and a constant 1, added up in the tasks first."""
    width = len(NAMES) + 1

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width, width))
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), _matrix(batch.column("statistics"))])
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                total[k] += x[label == k].T @ x[label == k]
        yield pa.record_batch({"cell": pa.array(np.arange(total.size)), "total": pa.array(total.ravel())})

    return labelled.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))


def fit(statistics_of: DataFrame, labels: DataFrame, to_pooled: float = 0.5, to_diagonal: float = 0.1) -> Discriminant:
    """Fit on every row with statistics and a label 0 or 1 (columns ``doc_id``, ``label``).

    Only sums of products reach the driver process, as many for any number of rows.
    ``to_pooled`` and ``to_diagonal`` are the shrinkage weights.
    """
    rows = labels.where("label IN (0, 1)").join(statistics_of, "doc_id").select("label", "statistics")
    width = len(NAMES) + 1
    total = np.zeros(2 * width * width)
    for cell, value in moments(rows).collect():
        total[cell] = value
    total = total.reshape(2, width, width)
    n = total[:, 0, 0]
    if n.min() < 1:
        return Discriminant(n, n, n, only=float(n[1] / n.sum()) if n.sum() else 0.5)
    mean = total[:, 0, 1:] / n[:, None]
    spread = total[:, 1:, 1:] - n[:, None, None] * mean[:, :, None] * mean[:, None, :]
    pooled = spread.sum(axis=0) / n.sum()
    diagonal = np.diag(np.diag(pooled) + 1e-4)
    whiten, level = [], []
    for k in (0, 1):
        own = (1 - to_pooled) * spread[k] / n[k] + to_pooled * pooled
        factor = np.linalg.cholesky((1 - to_diagonal) * own + to_diagonal * diagonal)
        whiten.append(np.linalg.inv(factor))
        level.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(mean, np.array(whiten), np.array(level))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole text for quality.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 poor); labels of held-out
    documents are not used, and no column but ``text`` is an input of a score.
    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher is better) and ``predicted`` (1 if the score reaches ``threshold``).

    Null, empty and blank texts are scored as texts without words. Repeated rows
    get equal scores and each counts in the fit; rows without an id are scored,
    not learnt from. Without labels of both classes every score is the share of
    label 1, or 0.5 without labels. An empty table gives an empty result.
    """
    measured = stored(document_statistics(docs), "statistics")
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where(~held_out(F.col("doc_id")))
    model = fit(measured, known)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.scores(_matrix(batch.column("statistics")))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(values)})

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the documents of a table folder, learnt from its labels."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_scores(read_table(spark, tables_dir, "documents"), labels)
