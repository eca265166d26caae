"""Hard negatives for contrastive training, mined with the threshold algorithm.

An anchor's positives are the rows of its own label with the highest inner
product. Its hard negatives for a positive are the best rows of other labels that
score nearly as high as the positive, but not higher.

Rows are searched in blocks. A block keeps one list per dimension, sorted by that
component. For an anchor, every list is read from the end that its sign prefers,
and each row met for the first time is scored in full. The components read last
bound the score of every row not met yet; the search of a block ends once that
bound is strictly below the lowest score wanted, so equal scores are all seen.
Each block returns its own best rows and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.tables import stored

SCALE = 256
LARGEST = 1 << 26  # components beyond it are cut, so 2,047 products fit 63 bits
ROWS, ANCHORS = 8_192, 4_096  # rows and anchors that meet in one task


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector in whole numbers (``v``), for rows that have all of them."""
    usable = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("v"),
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND forall(v, x -> coalesce(abs(x) < double('infinity'), false))")
    cut = F.transform("v", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    one = usable.select("vec_id", F.struct("label", cut.alias("v")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return one.select("vec_id", "row.label", "row.v")


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists as rows of a matrix, filled up with zeros to the longest one."""
    lists = column.combine_chunks()
    flat, size = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width, int(size.max(initial=0)))
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = flat
    return out


class SortedLists:
    """Rows with one list per dimension, in the order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0).T.astype(np.int32))
        self.sorted = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(
        self, anchor: np.ndarray, met: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best ``k`` rows scoring from ``lows[i]`` to ``highs[i]``, for each i.

        Rows already marked in ``met`` are left out.
        """
        n, depth = len(self.ids), 0
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        places, scores = [np.zeros(0, np.int64)], [np.zeros(0, self.vectors.dtype)]
        open_ = lows <= highs
        while depth < n and open_.any() and not met.all():
            to = min(n, max(16, 2 * depth))
            hit = np.zeros(n, bool)
            hit[self.order[up, n - to : n - depth]] = True
            hit[self.order[down, depth:to]] = True
            if not len(up) and not len(down):  # all scores are 0
                hit[:] = True
            new = np.flatnonzero(hit & ~met)
            met |= hit
            places.append(new)
            scores.append(self.vectors[new] @ anchor)
            bound = self.sorted[up, n - to] @ anchor[up] + self.sorted[down, to - 1] @ anchor[down]
            depth = to
            for i in np.flatnonzero(open_ & (bound < highs)):
                above = max(bound + 1, lows[i])
                open_[i] = bound >= lows[i] and sum(np.count_nonzero((s >= above) & (s <= highs[i])) for s in scores) < k
        place, score = np.concatenate(places), np.concatenate(scores)
        out = []
        for low, high in zip(lows, highs):
            inside = np.flatnonzero((score >= low) & (score <= high))
            if len(inside) > k:
                inside = inside[score[inside] >= np.partition(score[inside], -k)[-k]]
            inside = inside[np.lexsort((self.ids[place[inside]], -score[inside]))[:k]]
            out.append((self.ids[place[inside]], score[inside].astype(np.int64)))
        return out


def _exact_type(rows: np.ndarray, anchors: np.ndarray) -> type:
    """The fastest number type in which all inner products are exact."""
    most = rows.shape[1] * int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


_FOUND = pa.schema([(k, pa.int64()) for k in ("anchor_id", "ceiling", "found_id", "score")])


def _search(k: int, same_label: bool, share: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The search of one block of rows for one block of anchors."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return _FOUND.empty_table()
        v = _matrix(rows["v"])
        a = _matrix(anchors["v"], v.shape[1])
        v = np.pad(v, ((0, 0), (0, a.shape[1] - v.shape[1])))
        kind = _exact_type(v, a)
        v, a = v.astype(kind), a.astype(kind)
        ids, label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        whole = None if same_label else SortedLists(ids, v)
        limit = np.iinfo(np.int64).max
        found: list[tuple[np.ndarray, ...]] = []
        anchor_label, anchor_id = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
        ceilings = anchors["ceilings"].to_pylist()
        for value in np.unique(anchor_label):
            own = label == value
            lists = SortedLists(ids[own], v[own]) if same_label else whole
            for i in np.flatnonzero(anchor_label == value):
                highs = np.array([limit] if same_label else ceilings[i], np.int64)
                lows = np.array([-limit], np.int64) if same_label else -((-share * highs) // 100)
                met = ids[own] == anchor_id[i] if same_label else own.copy()
                for high, (found_id, score) in zip(highs, lists.best(a[i], met, lows, highs, k)):
                    found.append((np.full(len(score), anchor_id[i]), np.full(len(score), high), found_id, score))
        if not found:
            return _FOUND.empty_table()
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=_FOUND)

    return search


def _blocked(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Rows dealt over blocks, once for every block of the other side."""
    columns = [F.col(c).alias(c) for c in rows.columns]  # both sides come from one table, so each names its own
    return rows.select(*columns, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own)).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
    )


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80
) -> DataFrame:
    """The best rows of other labels that score from ``share`` percent of a positive's score up to all of it.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on ``vec_id`` and ``label``. Components are multiplied by 256 and rounded down; a
    score is the inner product of those whole numbers. Higher scores come first, then
    smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, or with a component that is null or not
    finite, take no part. Of several rows with one id, the one with the smallest label
    and vector counts. Shorter vectors are filled up with zeros. Scaled components
    beyond 2**26 count as 2**26. An anchor without another row of its label, and a
    positive with a negative score, have no hard negatives. An empty table gives an
    empty result.
    """
    vectors = stored(whole_vectors(rows), "whole-vectors")
    anchors = vectors.where(is_anchor)
    row_blocks, anchor_blocks = -(-vectors.count() // ROWS) or 1, -(-anchors.count() // ANCHORS) or 1
    tile = ("row_block", "anchor_block")
    dealt = _blocked(vectors, tile[0], row_blocks, tile[1], anchor_blocks).groupBy(*tile)

    def best(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        met = dealt.cogroup(_blocked(asked, tile[1], anchor_blocks, tile[0], row_blocks).groupBy(*tile))
        found = met.applyInArrow(_search(k, same_label, share), "anchor_id long, ceiling long, found_id long, score long")
        order = Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best(anchors.withColumn("ceilings", F.expr("cast(array() AS array<long>)")), positives, True)
    near = stored(near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("ceilings"))
    far = best(anchors.join(asked, "vec_id"), negatives, False)
    far = far.select("anchor_id", F.col("ceiling").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
