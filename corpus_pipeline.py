"""A training corpus from raw documents, in five stages.

Each stage takes the documents its predecessor kept, with all their columns. Its
result is written as Parquet and read again, so a later failure repeats only one
stage. Documents with a null text count as empty; an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.decontamination import benchmark_passages
from tickweave.llm.line_dedup import lines_without_repeats
from tickweave.llm.mixing import mixed
from tickweave.llm.near_dedup import near_duplicates
from tickweave.llm.quality import quality_scores
from tickweave.llm.tables import quoted, read_table, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All rows but those of the rejected ids; rows without an id stay.

    The rejected ids grow with the documents, so they are never broadcast.
    """
    return docs.join(rejected.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labels in the folder, doesn't reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return _without(docs, quality_scores(docs, labels).where("predicted = 0"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds too."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = lines_without_repeats(docs, others=others)
    if "n_chars" in others:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*map(quoted, docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id of every group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark in the folder."""
    return _without(docs, benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A row for every use of a document in training, with the sources at their target weights."""
    return mixed(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("near dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
