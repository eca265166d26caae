"""Mixing sources to target weights within a token budget.

Source weights are the sources' token shares raised to an exponent and
normalised; below 1 it lifts small sources. The exponent is bisected until the
weights reach a target entropy, and raised again if a source would be repeated
more often than allowed. Documents are dealt into blocks of bounded size. Each
pass over a block is a permutation of its own, and the last pass stops when the
source's budget is met, so no task ever orders a whole source.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.llm.tables import quoted, read_table, stored

BLOCK_DOCUMENTS = 4_000
ADDED = ("n_tokens", "copy", "block", "place")


@dataclass(frozen=True)
class Mixture:
    """The exponent, and how often each source's tokens are used."""

    exponent: float
    weights: np.ndarray
    repeats: np.ndarray


def _bisect(holds, low: float = 0.0, high: float = 1.0) -> float:
    """The smallest exponent at which ``holds`` is true, given that it stays true above."""
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mixture(tokens: np.ndarray, budget: float, entropy: float, most_repeats: float) -> Mixture:
    """Weights for sources of the given token counts, all positive.

    ``entropy`` is a share of the highest possible one. An exponent of 1 keeps the
    sources' own shares; it is the answer when they are already more even than asked.
    """
    share = np.log(tokens / tokens.sum())

    def weights(exponent: float) -> np.ndarray:
        raised = np.exp(exponent * (share - share.max()))
        return raised / raised.sum()

    def even(exponent: float) -> float:
        w = weights(exponent)
        return float(-(w * np.log(np.maximum(w, 1e-300))).sum())

    target = entropy * np.log(len(tokens))
    exponent = 1.0 if even(1.0) >= target else _bisect(lambda x: even(x) <= target)
    if (budget * weights(exponent) / tokens).max() > most_repeats:
        exponent = _bisect(lambda x: (budget * weights(x) / tokens).max() <= most_repeats, exponent)
    found = weights(exponent)
    return Mixture(exponent, found, np.minimum(budget * found / tokens, most_repeats))


def mixed(docs: DataFrame, budget: float | None = None, entropy: float = 0.97, most_repeats: float = 4.0, seed: int = 17) -> DataFrame:
    """Repeat or thin out documents so that the sources get their weights.

    Tokens are runs without white space. ``budget`` is the number of tokens to
    give out, by default all there are. Returns the columns of ``docs`` and
    ``n_tokens``, ``copy`` (from 1), ``block`` and ``place`` (the order in the
    block's pass), with a row for every use of a document; columns of these names
    in ``docs`` are replaced. Each source meets its budget up to about half a
    document per block.

    A null source is a source of its own. Documents without tokens, null texts
    included, give nothing to train on and are left out. Repeated rows and rows
    without an id are mixed like others. One row per source reaches the driver
    process. An empty table gives an empty result.
    """
    old = [c for c in docs.columns if c not in ADDED]
    # The caller's columns are numbered meanwhile, so none can clash with one made here.
    own = {c: f"c{i}" for i, c in enumerate(old)}
    doc_id, source, text = (own[c] for c in ("doc_id", "source", "text"))
    numbered = docs.select(*(F.col(quoted(c)).alias(n) for c, n in own.items()))
    back = [F.col(n).alias(c) for c, n in own.items()]
    counted = numbered.withColumn("n_tokens", F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")).where("n_tokens > 0")
    sizes = stored(counted.groupBy(F.col(source).alias("source")).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")), "source-tokens")
    rows = sizes.orderBy("source").collect()
    if not rows:
        return counted.select(*back, "n_tokens", *(F.lit(0).cast(t).alias(c) for c, t in zip(ADDED[1:], ("int", "long", "int"), strict=True)))
    tokens = np.array([r["tokens"] for r in rows], float)
    plan = mixture(tokens, budget or tokens.sum(), entropy, most_repeats)
    uses = [(r["source"], float(x), -(-r["n"] // BLOCK_DOCUMENTS)) for r, x in zip(rows, plan.repeats, strict=True)]
    planned = docs.sparkSession.createDataFrame(uses, "planned_source string, repeats double, blocks long")
    dealt = (
        counted.join(F.broadcast(planned), F.col(source).cast("string").eqNullSafe(F.col("planned_source")))
        .withColumn("block", F.pmod(F.xxhash64(doc_id, F.lit(seed)), "blocks"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil("repeats").cast("int"))))
    )
    order = Window.partitionBy(source, "block", "copy").orderBy(F.xxhash64(doc_id, "copy", F.lit(seed)), doc_id)
    before = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    whole = F.sum("n_tokens").over(Window.partitionBy(source, "block", "copy"))
    # A start drawn for each block rounds its last document up or down fairly.
    start = F.pmod(F.xxhash64(source, "block", F.lit(seed)), F.lit(1024)) / 1024
    room = (F.col("repeats") - F.col("copy") + 1) * whole
    placed = dealt.withColumn("place", F.row_number().over(order)).withColumn(
        "stays", F.coalesce(before, F.lit(0)) + start * F.col("n_tokens") < room
    )
    return placed.where("stays").select(*back, *ADDED)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a table folder mixed by source: which to use, how often and in which order."""
    return mixed(read_table(spark, tables_dir, "documents")).select("doc_id", "source", *ADDED)
