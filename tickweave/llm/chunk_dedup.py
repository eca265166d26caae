"""Passages that documents share, by content-defined chunking.

A gear hash rolls over the last 16 bytes of a text, and a chunk ends at the smallest
hash of every 64 bytes in a row (winnowing). Boundaries depend on nearby bytes alone,
so text inserted before a passage shifts its chunks without changing them, and no
chunk of ordinary text is longer than 64 bytes. Common text of 260 bytes therefore
always holds 100 bytes of whole common chunks. Chunks are grouped by digest;
neighbouring chunks that an earlier document holds too form a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.llm.tables import read_table, stored, texts
from tickweave.llm.text_arrays import FOLD, random_table, span_hashes, text_slices

GEAR = (random_table(256, 41) >> np.uint64(32)).astype(np.int64)[FOLD]
REACH, WINDOW, LONGEST = 16, 64, 256
#: A digest covers so many bytes at least, those before a shorter chunk included, so common words don't match.
DIGESTED = 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """16-bit hash after each byte: the gear values of the last 16 bytes, each shifted by its distance."""
    hashes, reach = GEAR[data], 1
    while reach < REACH:  # joining two neighbouring windows doubles the reach
        joined = hashes.copy()
        joined[reach:] += hashes[:-reach] << reach
        hashes, reach = joined, reach * 2
    return hashes & 0xFFFF


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of one text end, never inside a character."""
    starts_character = np.append((data[1:] & 0xC0) != 0x80, True)
    hashes = np.where(starts_character[: len(data)], gear_hashes(data), 1 << 16)
    least, reach = hashes << 40 | np.arange(len(data)), 1
    while reach < WINDOW and len(least) > reach:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    cuts = np.unique(least & (1 << 40) - 1) if reach == WINDOW else np.zeros(0, np.int64)
    # Text that repeats itself within a few bytes has the same smallest hash again and again; its first one counts.
    again = (np.diff(cuts) < REACH) & (np.diff(hashes[cuts]) == 0)
    ends, last = [], 0
    for cut in [*(cuts[np.append(True, ~again)[: len(cuts)]] + 1).tolist(), len(data)]:
        while cut - last > LONGEST:
            last += LONGEST
            while not starts_character[last - 1]:
                last -= 1
            ends.append(last)
        if cut > last:
            ends.append(cut)
            last = cut
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end`` (bytes in UTF-8) and ``digest`` of every chunk."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ends = [np.array(chunk_ends(part.data[a:b]), np.int64) for a, b in zip(part.offsets, part.offsets[1:])]
            n = [len(e) for e in ends]
            end, base = np.concatenate(ends), np.repeat(part.offsets[:-1], n)
            start = np.concatenate([np.append(0, e[:-1])[: len(e)] for e in ends]).astype(np.int64)
            digested = base + np.maximum(0, np.minimum(start, end - DIGESTED))
            yield pa.record_batch(
                {
                    "doc_id": part.rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(n)), n))),
                    "start": pa.array(start, pa.int64()),
                    "end": pa.array(end, pa.int64()),
                    "digest": pa.array(span_hashes(part.data, digested, base + end).view(np.int64)),
                }
            )

    return texts(docs).mapInArrow(cut, "doc_id long, start long, end long, digest long")


def repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Passages that a document shares with one of a smaller id.

    Returns a row per passage: ``doc_id``, ``start`` and ``end`` (bytes of the
    UTF-8 text), ``n_chunks`` and ``first_doc_id``, the smallest id that holds one
    of its chunks. A passage has at least two neighbouring chunks and ``min_bytes``
    bytes. That length leaves out common phrases, and two chunks in a row rule out
    a chance collision of 64-bit digests. A-Z and a-z count as equal.

    Null and empty texts have no passages, nor does the first document to hold
    one. Repeats within one document, repeated rows of an id included, don't
    count. Rows without an id are passed over. An empty table gives an empty result.
    """
    pieces = stored(chunks(docs.where("doc_id IS NOT NULL")), "chunks")
    owners = pieces.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last")
    shared = pieces.join(owners.drop("last"), "digest").where("doc_id > first_doc_id").select("doc_id", "start", "end", "first_doc_id").distinct()
    order = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce(F.lag("end").over(order) != F.col("start"), F.lit(True)).cast("int")
    runs = shared.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("n_chunks"), F.min("first_doc_id").alias("first_doc_id"))
        .where((F.col("n_chunks") > 1) & (F.col("end") - F.col("start") >= min_bytes))
        .drop("run")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the bytes of ``passages`` cut out."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            kept = []
            for i, own in enumerate(part.rows.column("spans").to_pylist()):
                data, out, at = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes(), [], 0
                for span in own or ():
                    out.append(data[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join([*out, data[at:]]).decode())
            yield pa.record_batch({"doc_id": part.rows.column("doc_id"), "text": pa.array(kept, pa.string())})

    return texts(docs).join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, text string")


def passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that the documents of a table folder share."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
