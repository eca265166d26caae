"""Second-order boosted trees with leaf penalties, trained from histograms.

Feature values are put into at most ``bins`` quantile bins. For every level of a
tree, tasks add up the first and second derivatives of the loss by node, feature
and bin over their rows; Spark sums these histograms, and the best splits are
chosen from the sum. Its size depends on the settings and the number of features,
never on the number of rows. A leaf adds ``learning_rate`` times the value v that
minimises ``G v + H v**2 / 2 + l1 |v| + l2 v**2 / 2``, where G and H are the sums
of the derivatives over the leaf's drawn rows; splits are rated by the same
objective.

Each tree draws a share of the rows and a share of the features, the same for all
its nodes. Whether a row is drawn follows from its key and the tree's number, so a
repeated task or another partitioning draws the same rows.

A calendar-sized table is dealt out by features: a task holds all rows of some
features and finds the best splits among those, so only splits are sent. One task
grows all trees of a small table at once, which would otherwise spend nearly all its
time on starting small jobs. A longer table is dealt out by rows.

Missing values sort below all others.
"""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickweave.config import BoostingSettings

BLOCK_ROWS = 200_000
# Trees after which the rows' scores are stored anew in a training over several blocks.
TREES_KEPT_OPEN = 20
SCORED_AT_ONCE = 2_000
# Values (rows times features) of a calendar-sized table up to which one task grows all its trees.
ONE_TASK_VALUES = 4_000_000
# Rows up to which a task sorts each feature for its quantiles; Spark's sketch is exact up to there.
EXACT_ROWS = 10_000
# Rows of a task where a longer table has more blocks than tasks can run at once.
TASK_ROWS = 2_000_000
# Values that a task adds up at once, and sums that it rates at once. Both stay in its cache, and
# arrays of so few sums use the same memory again instead of asking the system for it each time.
VALUES_AT_ONCE = 50_000
SUMS_AT_ONCE = 15_000


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth, one per row; a node without a split sends all rows left.

    ``cut`` holds the last bin that goes left, ``value`` what each leaf adds.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @staticmethod
    def empty(count: int, depth: int) -> Trees:
        nodes = (count, (1 << depth) - 1)
        return Trees(np.zeros(nodes, np.int32), np.full(nodes, 1 << 15, np.int32), np.zeros((count, 1 << depth)))

    def __getitem__(self, part: slice) -> Trees:
        return Trees(self.feature[part], self.cut[part], self.value[part])


def _share(key: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each key, alike in every task."""
    x = key ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x / 2.0**64


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def _pull(first: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(first) * np.maximum(np.abs(first) - l1, 0)


@dataclass(frozen=True)
class Share:
    """What one task holds: rows with the bins (0 for a missing value) of the features from ``start`` on.

    ``bins`` has a row for each feature, ``edges`` the values between its bins.
    """

    start: int
    bins: np.ndarray
    edges: list[np.ndarray]
    key: np.ndarray
    label: np.ndarray
    score: np.ndarray

    def places(self, trees: Trees, number: int, level: int) -> np.ndarray:
        """The node that each row reaches at a level of one tree; the share holds all features."""
        node = np.zeros(len(self.key), np.uint16)
        for depth in range(level):
            right = np.zeros(len(node), bool)
            for k in range(1 << depth):
                at = (1 << depth) - 1 + k
                right |= (node == k) & (self.bins[trees.feature[number, at]] > trees.cut[number, at])
            node = 2 * node + right
        return node

    def add(self, trees: Trees) -> Share:
        """The share with the scores that ``trees`` add."""
        score, depth = self.score.copy(), trees.value.shape[1].bit_length() - 1
        for number in range(len(trees.value)):
            score += trees.value[number, self.places(trees, number, depth)]
        return replace(self, score=score)

    def sums(self, columns: np.ndarray, node: np.ndarray, nodes: int, first: np.ndarray, second: np.ndarray | None, size: int) -> np.ndarray:
        """Sums of both derivatives by node, column and bin; rows at the node ``nodes`` count nowhere."""
        width = len(columns) * size
        sums = np.zeros((2, (nodes + 1) * width))
        offset, step = np.arange(0, width, size)[:, None], max(1, VALUES_AT_ONCE // len(columns))
        for begin in range(0, len(node), step):
            rows = slice(begin, begin + step)
            at = (self.bins[columns, rows] + offset + node[rows] * width).ravel()
            for total, part in zip(sums, (first, second)):
                weights = None if part is None else np.broadcast_to(part[rows], (len(columns), len(part[rows]))).ravel()
                total += np.bincount(at, weights, len(total))
        return sums.reshape(2, nodes + 1, len(columns), size)[:, :-1]


# Columns of a table of splits, one row per node: the split's gain, feature, last bin and value that go
# left, and the sums of both derivatives on either side.
GAIN, FEATURE, CUT, VALUE, SUMS = 0, 1, 2, 3, slice(4, 8)


def _rated(first: np.ndarray, second: np.ndarray, s: BoostingSettings) -> np.ndarray:
    """``_pull(first)`` squared over the penalised second sum, without further copies."""
    rated = np.abs(first)
    rated -= s.l1
    np.maximum(rated, 0, out=rated)
    rated *= rated
    rated /= second + s.l2
    return rated


def _splits(sums: np.ndarray, whole: np.ndarray, share: Share, columns: np.ndarray, s: BoostingSettings) -> np.ndarray:
    """The best split of each node over ``columns`` of a share; ``whole`` holds the sums of the nodes."""
    left = np.cumsum(sums, axis=3)
    left, right = left[..., :-1], left[..., -1:] - left[..., :-1]
    gain = _rated(*left, s)
    gain += _rated(*right, s)
    gain -= _rated(*whole, s)[:, None, None]
    gain[(left[1] <= 1e-9) | (right[1] <= 1e-9)] = 0
    best = np.zeros((len(gain), 8))
    for node, at in enumerate(gain.reshape(len(gain), -1).argmax(axis=1)):
        column, cut = divmod(at, gain.shape[2])
        value = share.edges[columns[column]][cut - 1] if cut and gain[node, column, cut] > 0 else -np.inf
        sides = [side[k, node, column, cut] for side in (left, right) for k in (0, 1)]
        best[node] = gain[node, column, cut], share.start + columns[column], cut, value, *sides
    return best


def _derivatives(score: np.ndarray, label: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray | None]:
    """First and second derivatives of the loss; None where all second ones are 1."""
    if kind == "regression":
        return score - label, None
    up = _sigmoid(score)
    return up - label, up * (1 - up)


def _drawn(key: np.ndarray, number: int, s: BoostingSettings) -> np.ndarray:
    return _share(key, s.seed * 1_000_003 + number) < s.row_sampling


def _columns(number: int, features: int, s: BoostingSettings) -> np.ndarray:
    """The features drawn for one tree."""
    rng = np.random.default_rng([s.seed, number])
    return np.sort(rng.choice(features, max(1, round(s.feature_sampling * features)), replace=False))


class Growth:
    """The trees so far, the values behind their cuts and each feature's gain."""

    def __init__(self, features: int, s: BoostingSettings) -> None:
        self.settings, self.trees, self.gains = s, Trees.empty(s.rounds, s.depth), np.zeros(features)
        self.threshold = np.full(self.trees.cut.shape, np.inf)

    def keep(self, number: int, level: int, best: np.ndarray, whole: np.ndarray) -> None:
        """Take over the splits of a level, and after the last one its leaves; nodes without gain stay whole."""
        t, s = self.trees, self.settings
        for k, split in enumerate(best):
            at = (1 << level) - 1 + k
            if split[GAIN] > 1e-12:
                t.feature[number, at], t.cut[number, at], self.threshold[number, at] = split[FEATURE], split[CUT], split[VALUE]
                self.gains[int(split[FEATURE])] += split[GAIN]
            else:
                split[SUMS] = *whole[:, k], 0, 0
        if level == s.depth - 1:
            sums = best[:, SUMS].reshape(-1, 2)
            t.value[number] = -s.learning_rate * _pull(sums[:, 0], s.l1) / (sums[:, 1] + s.l2)


def _best_of_share(
    share: Share, drawn: np.ndarray, whole: np.ndarray, place: np.ndarray, first: np.ndarray, second: np.ndarray | None, s: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """The best split of each node among the drawn features that a share holds, and the rows that go right there."""
    columns = drawn[(drawn >= share.start) & (drawn < share.start + len(share.bins))] - share.start
    nodes = whole.shape[1]
    step = max(1, min(VALUES_AT_ONCE // len(place), SUMS_AT_ONCE // (nodes * (s.bins + 1))))
    best = np.zeros((nodes, 8))
    for begin in range(0, len(columns), step):
        some = columns[begin : begin + step]
        found = _splits(share.sums(some, place, nodes, first, second, s.bins + 1), whole, share, some, s)
        best = np.where(found[:, :1] > best[:, :1], found, best)
    right = np.zeros((nodes, len(place)), bool)
    for k in np.flatnonzero(best[:, GAIN] > 1e-12):
        right[k] = share.bins[int(best[k, FEATURE]) - share.start] > best[k, CUT]
    return best, np.packbits(right, axis=1)


def _asked_of_task(share: Share, *asked) -> tuple[np.ndarray, np.ndarray]:
    """``_best_of_share`` in one of very many short tasks.

    A worker process looks for garbage after each task. What it has loaded by the first one stays, so
    it is left out of that search, which would otherwise take longer than many of the tasks.
    """
    if not gc.get_freeze_count():
        gc.freeze()
    return _best_of_share(share, *asked)


def _boost_by_features(
    key: np.ndarray, label: np.ndarray, leading: np.ndarray, features: int, base: float, kind: str, s: BoostingSettings,
    ask: Callable[..., list],
) -> Growth:
    """All trees of a calendar-sized table; ``ask`` gives the best splits of every share, in the order of the features.

    ``leading`` holds the bins of the first features, up to the last one that is the first drawn for some tree.
    A node's own sums are added up over the bins of that feature, so they round as its splits do.
    """
    size = s.bins + 1
    growth, score = Growth(features, s), np.full(len(key), base)
    for number in range(s.rounds):
        columns, drawn, node = _columns(number, features, s), _drawn(key, number, s), np.zeros(len(key), np.int64)
        first, second = _derivatives(score, label, kind)
        for level in range(s.depth):
            nodes = 1 << level
            place = np.where(drawn, node, nodes)
            at = leading[columns[0]] + place * size
            sums = [np.bincount(at, w, (nodes + 1) * size).reshape(-1, size)[:-1] for w in (first, second)]
            whole = np.cumsum(np.stack(sums), axis=2, dtype=float)[:, :, -1]
            splits, sides = zip(*ask(columns, whole, place, first, second, s))
            winner = np.argmax([b[:, GAIN] for b in splits], axis=0)
            growth.keep(number, level, np.stack([splits[share][k] for k, share in enumerate(winner)]), whole)
            right = np.unpackbits(np.stack([sides[share][k] for k, share in enumerate(winner)]), axis=1, count=len(key))
            node = 2 * node + right[node, np.arange(len(key))]
        score += growth.trees.value[number, node]
    return growth


def _quantiles(values: np.ndarray, bins: int) -> np.ndarray:
    """Distinct values at the ranks of ``bins`` equal shares; missing values don't count."""
    known = np.sort(values[~np.isnan(values)])
    ranks = np.ceil(np.arange(1, bins) / bins * len(known)).astype(int) - 1
    return np.unique(known[np.maximum(ranks, 0)]) if len(known) else known


def _binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), 0, np.searchsorted(edges, values) + 1).astype(np.uint16)


def _feature_shares(
    rows: DataFrame, features: int, parts: int, base: float, bins: int, known: list[np.ndarray] | None = None
) -> RDD:
    """All rows in ``parts`` shares of neighbouring features; edges that aren't ``known`` come from the values of each share."""
    ends = np.linspace(0, features, parts + 1).astype(int)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, key, label = _matrix(batch.column("features")), batch.column("key").to_numpy(), batch.column("label").to_numpy()
                for part in range(parts):
                    piece = pickle.dumps((key, label, x[:, ends[part] : ends[part + 1]]))
                    yield pa.record_batch({"part": pa.array([part], pa.int32()), "rows": pa.array([piece], pa.binary())})

    def united(pieces: Iterable) -> Iterator[Share]:
        found: dict[int, list] = {}
        for piece in pieces:
            found.setdefault(piece.part, []).append(pickle.loads(piece.rows))
        for part, own in found.items():
            key, label, x = (np.concatenate(p) for p in zip(*own))
            order = np.lexsort((label, key))
            values = np.ascontiguousarray(x[order].T)
            edges = known[ends[part] : ends[part + 1]] if known else [_quantiles(v, bins) for v in values]
            binned = np.stack([_binned(v, e) for v, e in zip(values, edges)])
            yield Share(int(ends[part]), binned, edges, key[order].view(np.uint64), label[order], np.full(len(key), base))

    return rows.mapInArrow(dealt, "part int, rows binary").repartitionById(parts, F.col("part")).rdd.mapPartitions(united)


def _fit_by_features(rows: DataFrame, features: int, base: float, kind: str, s: BoostingSettings, parts: int, edges: list[np.ndarray] | None) -> Growth:
    shares = _feature_shares(rows, features, parts, base, s.bins, edges)
    if parts == 1:
        return shares.map(
            lambda b: _boost_by_features(b.key, b.label, b.bins, features, base, kind, s, lambda *asked: [_best_of_share(b, *asked)])
        ).collect()[0]
    shares = shares.persist(StorageLevel.MEMORY_AND_DISK)
    # Keys and labels of a calendar-sized table; its features stay with the tasks.
    key, label = shares.filter(lambda b: b.start == 0).map(lambda b: (b.key, b.label)).collect()[0]
    last = max(int(_columns(number, features, s)[0]) for number in range(s.rounds))
    leading = np.concatenate(shares.filter(lambda b: b.start <= last).map(lambda b: b.bins[: last + 1 - b.start]).collect())
    growth = _boost_by_features(
        key, label, leading, features, base, kind, s, lambda *asked: shares.map(lambda b: _asked_of_task(b, *asked)).collect()
    )
    shares.unpersist()
    return growth


def _boost_by_rows(blocks: RDD, edges: list[np.ndarray], kind: str, s: BoostingSettings) -> Growth:
    """Grow trees over several blocks of rows, one Spark job for each level.

    The blocks with newer scores always derive from the first ones, so a lost
    executor costs one pass over the trees grown so far.
    """
    growth = Growth(len(edges), s)
    trees, current, stored_at = growth.trees, blocks, 0
    about = Share(0, np.zeros((len(edges), 0)), edges, *[np.zeros(0)] * 3)
    for number in range(s.rounds):
        if number - stored_at == TREES_KEPT_OPEN:
            older, done = current, trees[:number]
            current = blocks.map(lambda b, done=done: b.add(done)).persist(StorageLevel.MEMORY_AND_DISK)
            current.count()
            stored_at = number
            if older is not blocks:
                older.unpersist()
        columns, recent, tree = _columns(number, len(edges), s), trees[stored_at:number], trees[number : number + 1]
        for level in range(s.depth):

            def sums(b: Share, level=level) -> np.ndarray:
                place = np.where(_drawn(b.key, number, s), b.places(tree, 0, level), 1 << level)
                return b.sums(columns, place, 1 << level, *_derivatives(b.add(recent).score, b.label, kind), s.bins + 1)

            total = current.map(sums).reduce(np.add)
            whole = np.cumsum(total[:, :, 0], axis=2)[:, :, -1]
            growth.keep(number, level, _splits(total, whole, about, columns, s), whole)
    if current is not blocks:
        current.unpersist()
    return growth


def _edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Ascending quantiles of every feature, at most ``bins - 1``; few distinct values all stay."""
    shares = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    value = F.posexplode("features").alias("place", "value")
    found = rows.select(value).where("value IS NOT NULL AND NOT isnan(value)").groupBy("place")
    by_place = dict(found.agg(F.percentile_approx("value", shares, 10_000)).collect())
    width = rows.select(F.max(F.size("features"))).first()[0] or 0
    return [np.unique(np.array(by_place.get(k, []), float)) for k in range(width)]


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have equal lengths as a matrix; nulls become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(rows: DataFrame, edges: list[np.ndarray], parts: int, base: float) -> RDD:
    """The rows as one block per partition."""

    def binned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = np.stack([_binned(v, e) for v, e in zip(_matrix(batch.column("features")).T, edges)])
                piece = pickle.dumps((batch.column("key").to_numpy().view(np.uint64), batch.column("label").to_numpy(), bins.T))
                yield pa.record_batch({"rows": pa.array([piece], pa.binary())})

    def united(packed: Iterable) -> Iterator[Share]:
        pieces = [pickle.loads(r.rows) for r in packed]
        if pieces:
            key, label, bins = (np.concatenate(p) for p in zip(*pieces))
            yield Share(0, np.ascontiguousarray(bins.T), [], key, label, np.full(len(key), base))

    return rows.repartition(parts, "key").mapInArrow(binned, "rows binary").rdd.mapPartitions(united)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: ``kind``, the score that all rows start from, the trees and each feature's split gain."""

    kind: str
    base: float
    trees: Trees
    threshold: np.ndarray
    gains: np.ndarray

    def staged(self, x: np.ndarray) -> np.ndarray:
        """Scores of the rows of ``x`` after every tree, one column per tree."""
        rows, all_trees = np.arange(len(x))[:, None], np.arange(len(self.threshold))
        node = np.zeros((len(x), len(all_trees)), np.int64)
        for depth in range(self.trees.value.shape[1].bit_length() - 1):
            at = (1 << depth) - 1 + node
            node = 2 * node + (x[rows, self.trees.feature[all_trees, at]] > self.threshold[all_trees, at])
        return self.base + np.cumsum(self.trees.value[all_trees, node], axis=1)

    def outcome(self, score: np.ndarray) -> np.ndarray:
        """The forecast value of a regression, the probability of class 1 of a classification."""
        return score if self.kind == "regression" else _sigmoid(score)

    def predict(self, rows: DataFrame, keep: Sequence[str], name: str = "predicted") -> DataFrame:
        """The columns ``keep`` of ``rows`` and the model's outcome for their ``features``."""

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, SCORED_AT_ONCE):
                    piece = batch.slice(start, SCORED_AT_ONCE)
                    final = self.staged(_matrix(piece.column("features")))[:, -1]
                    yield pa.record_batch([*(piece.column(c) for c in keep), pa.array(self.outcome(final))], [*keep, name])

        schema = StructType([*(rows.schema[c] for c in keep), StructField(name, DoubleType())])
        return rows.select(*keep, "features").mapInArrow(scored, schema)

    def losses(self, rows: DataFrame) -> DataFrame:
        """``round`` and ``loss`` over ``rows`` after every tree: root mean squared error, or mean log loss."""

        def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, SCORED_AT_ONCE):
                    piece = batch.slice(start, SCORED_AT_ONCE)
                    label = piece.column("label").to_numpy()[:, None]
                    value = self.outcome(self.staged(_matrix(piece.column("features"))))
                    if self.kind == "regression":
                        loss = (value - label) ** 2
                    else:
                        value = np.clip(value, 1e-15, 1 - 1e-15)
                        loss = -label * np.log(value) - (1 - label) * np.log(1 - value)
                    number = np.arange(1, loss.shape[1] + 1, dtype=np.int32)
                    yield pa.record_batch({"round": number, "total": loss.sum(axis=0), "n": np.full(len(number), piece.num_rows)})

        sums = rows.select("features", F.col("label").cast("double").alias("label")).mapInArrow(summed, "round int, total double, n long")
        mean = F.sum("total") / F.sum("n")
        return sums.groupBy("round").agg((F.sqrt(mean) if self.kind == "regression" else mean).alias("loss"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two Parquet tables below ``path``: ``about`` (one row) and ``trees``."""
        about = [(self.kind, float(self.base), self.gains.tolist())]
        spark.createDataFrame(about, "kind string, base double, gains array<double>").write.mode("overwrite").parquet(f"{path}/about")
        t = self.trees
        rows = [
            (i, t.feature[i].tolist(), t.cut[i].tolist(), self.threshold[i].tolist(), t.value[i].tolist())
            for i in range(len(t.value))
        ]
        schema = "number int, feature array<int>, cut array<int>, threshold array<double>, value array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")


def load_trees(spark: SparkSession, path: str) -> BoostedTrees:
    """A model written by ``BoostedTrees.save``."""
    about = spark.read.parquet(f"{path}/about").first()
    rows = spark.read.parquet(f"{path}/trees").orderBy("number").collect()
    feature, cut, threshold, value = (np.array([r[c] for r in rows]) for c in ("feature", "cut", "threshold", "value"))
    return BoostedTrees(about.kind, about.base, Trees(feature, cut, value), threshold, np.array(about.gains))


def fit_trees(
    rows: DataFrame, kind: str, settings: BoostingSettings, key: Sequence[str] = ("date",), side_by_side: int = 1
) -> BoostedTrees:
    """Fit boosted trees to ``features`` (an array of doubles) and ``label``.

    ``kind`` is "regression" (half the squared error) or "classification" (log
    loss, labels 0 and 1). ``key`` names the columns that identify a row. All rows
    start from the mean label, or its log-odds. ``side_by_side`` fits run at the same
    time and share the cluster's tasks. Without rows every tree is empty
    and the outcome is 0, or a probability of 0.5.
    """
    rows = rows.where("label IS NOT NULL").select(
        F.xxhash64(*key).alias("key"), "features", F.col("label").cast("double").alias("label")
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    count, mean, features = rows.agg(F.count("*"), F.avg("label"), F.max(F.size("features"))).first()
    base = mean or 0.0
    if kind == "classification":
        share = min(max(mean, 1e-6), 1 - 1e-6) if count else 0.5
        base = float(np.log(share / (1 - share)))
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    if not count or not features:
        growth = Growth(features or 0, settings)
    elif count <= BLOCK_ROWS:
        parts = 1 if count * features <= ONE_TASK_VALUES else max(1, min(at_once // side_by_side, features))
        edges = _edges(rows, settings.bins) if count > EXACT_ROWS else None
        growth = _fit_by_features(rows, features, base, kind, settings, parts, edges)
    else:
        parts = min(-(-count // BLOCK_ROWS), max(at_once, -(-count // TASK_ROWS)))
        edges = _edges(rows, settings.bins)
        blocks = _blocks(rows, edges, parts, base).persist(StorageLevel.MEMORY_AND_DISK)
        growth = _boost_by_rows(blocks, edges, kind, settings)
        blocks.unpersist()
    rows.unpersist()
    return BoostedTrees(kind, base, growth.trees, growth.threshold, growth.gains)
