"""Exact deduplication by content hash, with a byte comparison that excludes collisions.

Two texts are equal when they are identical after deleting every space, tab,
line feed, vertical tab, form feed and carriage return. Documents are grouped
by a 128-bit hash of that normal form. Every member of a group is then compared
byte for byte with the group's member of the smallest id; a text that differs
despite the equal hash leaves the group and forms one with its own SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.tables import read_table, stored, texts

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def collisions(docs: DataFrame, digests: DataFrame, content_hash: Callable[[Column], Column]) -> DataFrame:
    """Texts, by both digests, that differ from their hash group's member of the smallest id.

    Only texts of groups with two members or more take part. A group's members
    join its one representative, so Spark can split a large group over tasks.
    """
    groups = digests.groupBy("content_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    body = without_white_space(F.col("text"))
    members = (
        texts(docs)
        .select("doc_id", body.alias("body"))
        .withColumn("content_hash", content_hash(F.col("body")))
        .join(groups.where("n > 1").drop("n"), "content_hash")
    )
    first = members.where("doc_id <=> first_id").select("content_hash", F.col("body").alias("first_body"))
    pairs = members.join(first.dropDuplicates(["content_hash"]), "content_hash")
    return pairs.where("body != first_body").select("content_hash", F.sha2("body", 256).alias("text_sha256"))


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group equal texts and name the document of each group that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (of the row with the
    most code points in its original text, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` (lower-case hex of the normal form in UTF-8).

    Null, empty and blank texts are equal. Repeated rows of an id count as
    members of its group and are all kept or all dropped. A row without an id
    is counted and compared, names a group only when no member has an id, and is
    otherwise dropped as a copy. An empty table gives an empty result.
    """
    rows = texts(docs).select("doc_id", F.length("text").alias("chars"), without_white_space(F.col("text")).alias("body"))
    digests = stored(
        rows.select("doc_id", "chars", content_hash(F.col("body")).alias("content_hash"), F.sha2("body", 256).alias("text_sha256")),
        "content-hashes",
    )
    apart = stored(collisions(docs, digests, content_hash), "hash-collisions").distinct()
    both = ["content_hash", "text_sha256"]
    marked = digests.join(apart.withColumn("apart", F.lit(True)), both, "left").withColumn(
        "split", F.when(F.col("apart"), F.col("text_sha256")).otherwise("")
    )
    key = ["content_hash", "split"]
    # The longest text wins, then the smallest id; a missing id comes last.
    order = F.struct(F.col("doc_id").isNotNull(), F.col("chars"), -F.col("doc_id"))
    groups = marked.groupBy(*key).agg(F.max_by("doc_id", order).alias("keep_id"), F.count("*").alias("group_size"))
    return marked.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among the documents of a table folder."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
