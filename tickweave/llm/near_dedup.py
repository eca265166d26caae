"""Near-duplicate documents by MinHash over word shingles.

Each document's set of shingle hashes is cut into equal ranges and the smallest
hash of every range kept (one-permutation hashing). An empty range borrows the
value of a range drawn for it at random (optimal densification). Bands of the
resulting signature are the buckets. Buckets give star-shaped candidate edges: one
centre against the other members. Candidates count as links only after their full
shingle sets have been compared.

The centre of a bucket is its most central member, the one that shares buckets with
the most documents; in a family of edited copies that is the text nearest to all
others. A first search covers a few bands, a second one all. A star can miss a link
between two of its rays, so buckets whose members are not all in one component are
then searched completely: small ones pair by pair, larger ones in blocks of
documents, whose common shingles are counted by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.components import components
from tickweave.llm.tables import read_table, stored, texts
from tickweave.llm.text_arrays import FOLD, exact_hashes, mix, random_table, shingle_hashes, text_slices, words

BANDS, ROWS = 42, 6
SLOTS = BANDS * ROWS
#: The first search looks at so many bands. They join most copies of a family, and
#: the search of all bands then only has to pair members of different components.
EARLY = 6
#: Buckets of up to so many documents are searched pair by pair, larger ones in blocks.
SMALL = 8
#: Shingles in a block, each text counted as 1,000 more; and how many of them are compared at once.
BLOCK, COLUMNS = 600_000, 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = words(data, offsets)
    hashes, first = shingle_hashes(mix(exact_hashes(FOLD[data], found.start, found.end)), found.first, size)
    sets = []
    for a, b in zip(first, first[1:]):
        own = np.sort(hashes[a:b])
        sets.append(own[np.append(True, own[1:] != own[:-1])] if b > a else own)
    return sets


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """For each range, all ranges in a random order of its own."""
    return np.argsort(random_table(SLOTS * SLOTS, 23).reshape(SLOTS, SLOTS), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of a sorted, non-empty set of hashes."""
    slot = ((shingles >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
    first = np.append(True, slot[1:] != slot[:-1])
    values, full = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, bool)
    values[slot[first]], full[slot[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        donors = _donors()[empty]
        values[empty] = values[donors[np.arange(len(empty)), full[donors].argmax(axis=1)]]
    return values


def buckets(values: np.ndarray) -> np.ndarray:
    """One bucket key per band of a signature."""
    keys = (mix(values).reshape(BANDS, ROWS) * random_table(ROWS, 29)).sum(axis=1, dtype=np.uint64)
    return mix(keys + random_table(BANDS, 31)).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the size and a 128-bit digest of the shingle set, and the bucket keys."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets(part.data, part.offsets, size)
            weights = [(s, mix(s)) for s in sets]
            yield pa.record_batch(
                {
                    "doc_id": part.rows.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s, _ in weights], pa.int64()),
                    "set_b": pa.array([int(m.sum(dtype=np.uint64).view(np.int64)) for _, m in weights], pa.int64()),
                    "buckets": pa.array([buckets(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                }
            )

    return texts(docs).mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>")


def links(pairs: DataFrame, candidates: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    above, below = similarity

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, two in ((x, y) for batch in batches for x, y in _both(batch)):
            ones, twos = shingle_sets(one.data, one.offsets, size), shingle_sets(two.data, two.offsets, size)
            same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(ones, twos, strict=True)]
            near = [below * s >= above * (len(x) + len(y) - s) for s, x, y in zip(same, ones, twos, strict=True)]
            yield one.rows.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(candidates.selectExpr("doc_id AS a", "text AS text_a"), "a").join(
        candidates.selectExpr("doc_id AS b", "text AS text_b"), "b"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _both(batch: pa.RecordBatch):
    """Slices of a batch of pairs with the first and the second texts of the same rows."""
    for at in range(0, batch.num_rows, 256):
        part = batch.slice(at, 256)
        yield tuple(next(text_slices([part], c, most=1 << 62)) for c in ("text_a", "text_b"))


def members(sets: DataFrame, bands: int) -> DataFrame:
    """A row for each of the first ``bands`` buckets of every set."""
    return sets.withColumn("bucket", F.explode(F.slice("buckets", 1, bands))).drop("buckets")


def meeting(sets: DataFrame) -> DataFrame:
    """The sets that share a bucket with another one, with ``met``: how many they meet.

    Most copies meet in the first bands, so only sets that don't are looked up in all.
    """
    shared = members(sets, BANDS).groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(shared, "shared-buckets")

    def met(some: DataFrame, bands: int) -> DataFrame:
        return members(some.select("doc", "buckets"), bands).join(shared, "bucket").groupBy("doc").agg(F.sum("size").alias("met"))

    early = stored(met(sets, EARLY), "early-meetings")
    late = met(sets.join(early.hint("merge"), "doc", "left_anti"), BANDS)
    return sets.join(early.union(late), "doc")


def overlaps(ones: list[np.ndarray], twos: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``ones`` has in common with each of ``twos``."""
    found, column, count = np.unique(np.concatenate(ones + twos), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    row = np.repeat(np.arange(len(ones) + len(twos)), [len(s) for s in ones + twos])
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    same = np.zeros((len(ones), len(twos)), np.float32)
    for low in range(0, int((count > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        held = np.zeros((len(ones) + len(twos), COLUMNS), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        same += held[: len(ones)] @ held[len(ones) :].T
    return same.astype(np.int64)


def crowded_links(around: DataFrame, candidates: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """The pairs of components (``a``, ``b``) that a link between two sets around one centre joins.

    ``around`` has ``centre``, ``doc``, ``n`` and ``component``. The sets around a
    centre are dealt into blocks, and every two blocks are compared in one go, each
    set with each other one. The work grows with the square of a family's size, but
    the rows only with that of its number of blocks.
    """
    above, below = similarity

    def compare(group: pa.Table) -> pa.Table:
        part = next(text_slices(group.combine_chunks().to_batches(), most=1 << 62))
        sets = shingle_sets(part.data, part.offsets, size)
        n, (component, block, low, high) = np.array([len(s) for s in sets]), (group[c].to_numpy() for c in ("component", "block", "low", "high"))
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        pairs = np.zeros((0, 2), np.int64)
        if len(one) and len(two):
            same = overlaps([sets[i] for i in one], [sets[i] for i in two])
            near = below * same >= above * (n[one][:, None] + n[two] - same)
            x, y = np.nonzero(near & (component[one][:, None] != component[two]))
            pairs = np.unique(np.sort(np.column_stack([component[one[x]], component[two[y]]]), axis=1), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    blocks = around.groupBy("centre").agg(F.ceil(F.sum(F.col("n") + 1000) / BLOCK).alias("blocks"))
    dealt = around.join(blocks, "centre").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("centre", "doc", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    both = dealt.join(candidates.withColumnRenamed("doc_id", "doc"), "doc")
    return both.groupBy("centre", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def similar_pairs(sets: DataFrame, docs: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """``node`` and ``component`` of all documents with a link.

    ``sets`` has ``doc``, ``n`` (the size of its set) and ``buckets``. Sets of
    too different sizes can't be similar enough and are never paired.
    """
    above, below = similarity
    sets = stored(meeting(sets), "candidate-sets")
    # The ids grow with the documents, so this join is never planned as a broadcast.
    ids = sets.selectExpr("doc AS doc_id").distinct().hint("merge")
    candidates = stored(texts(docs).join(ids, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    found = sets.sparkSession.createDataFrame([], "node long, component long")
    for search in ("early", "stars", "small", "crowded"):
        # Components are looked up once a set, and a bucket inside one component needs no further look.
        named = sets.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        rows = members(named, EARLY if search == "early" else BANDS)
        star = F.max(F.struct("met", -F.col("doc"), "doc", "n", "component")).alias("star")
        spread = rows.groupBy("bucket").agg(star, F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        spread = spread.where("low < high")
        if search == "crowded":
            # The stars have compared each centre with its buckets.
            crowded = spread.where(F.col("size") > SMALL).selectExpr("bucket", "star.doc AS centre")
            around = rows.join(crowded, "bucket").where("doc != centre").select("centre", "doc", "n", "component").distinct()
            around = stored(around, "crowded-sets")
            fresh = around if around.isEmpty() else stored(crowded_links(around, candidates, size, similarity), "links")
        else:
            chosen = spread.select("bucket", "star.doc", "star.n", "star.component")
            if search == "small":
                chosen = rows.join(spread.where(F.col("size") <= SMALL).select("bucket"), "bucket").select(chosen.columns)
            one, two = (x.selectExpr("bucket", f"doc AS {d}", f"n AS n_{d}", f"component AS of_{d}") for x, d in ((chosen, "a"), (rows, "b")))
            pairs = (
                one.join(two, "bucket")
                .where((F.col("of_a") != F.col("of_b")) & (below * F.least("n_a", "n_b") >= above * F.greatest("n_a", "n_b")))
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
            pairs = stored(pairs, "candidate-pairs")
            fresh = pairs if pairs.isEmpty() else stored(links(pairs, candidates, size, similarity), "links")
        if not fresh.isEmpty():
            found = components(found.selectExpr("node AS a", "component AS b").union(fresh))
    return found


def near_duplicates(docs: DataFrame, similarity: tuple[int, int] = (80, 100), size: int = 5) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Two documents are linked when intersection over union of their sets reaches
    ``similarity``, a ratio of whole numbers. Words are runs without white space,
    A-Z in lower case. A text of fewer words than ``size`` has its whole word
    sequence as its one shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the document itself).

    Texts without words, null ones included, are linked with nothing. Documents
    with equal sets are linked without a search. Repeated rows of an id get equal
    results. A row without an id joins documents with an equal set only. An empty
    table gives an empty result.
    """
    signed = stored(signatures(docs, size), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    sets = stored(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(F.min("doc_id").alias("doc"), F.first("buckets").alias("buckets")),
        "distinct-sets",
    )
    found = similar_pairs(sets.selectExpr("doc", "n_shingles AS n", "buckets"), docs, size, similarity)
    named = sets.join(found.withColumnRenamed("node", "doc"), "doc", "left").select(*key, F.coalesce("component", "doc").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return signed.drop("buckets").join(named, key, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among the documents of a table folder, from 85 percent of common shingles on."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), similarity=(85, 100))
