"""Removal of lines that many documents repeat, such as menus, notices and boilerplate.

Documents are split into lines and the normalised lines hashed to 128 bits.
Counting the distinct documents of each hash finds the repeated ones; their
lines go from every document but the one of the smallest id, and what stays is
put together again in its old order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.tables import quoted, read_table, stored, texts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def lines_without_repeats(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10, others: Sequence[str] = ()
) -> DataFrame:
    """Drop lines whose key is found in at least ``min_documents`` documents.

    Keys shorter than ``min_chars`` code points are never dropped. The document
    of the smallest id that holds a key keeps all its lines of that key. Returns
    one row per input row: ``doc_id``, ``text`` (lines that stay, joined by line
    feeds), ``n_lines`` (before dropping), ``n_dropped``, and the columns of
    ``docs`` named in ``others``.

    A null or empty text is one empty line. Repeated rows of an id are one
    document and get the same result. A row without an id loses no line and takes
    none from others. An empty table gives an empty result.
    """
    lines = F.split("text", "\n", -1)
    keys = stored(
        texts(docs)
        .where("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(lines).alias("at", "line"))
        .select("doc_id", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "at", F.unhex(F.md5("key")).alias("key")),
        "line-keys",
    )
    repeated = (
        keys.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("owner"))
        .where(F.col("documents") >= min_documents)
        .select("key", "owner")
    )
    drops = keys.join(repeated, "key").where("doc_id != owner").groupBy("doc_id").agg(F.collect_set("at").alias("drops"))
    kept = F.struct(F.lit(0).alias("none"), *(F.col(quoted(name)).alias(f"c{i}") for i, name in enumerate(others)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), kept.alias("others"))
    joined = rows.join(drops, "doc_id", "left").withColumn("lines", lines)
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drops")
    return joined.select(
        "doc_id",
        F.when(F.col("drops").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n"))
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        *(F.col(f"others.c{i}").alias(name) for i, name in enumerate(others)),
    )


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document of a table folder, and the SHA-256 of the text that stays."""
    cleaned = lines_without_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
