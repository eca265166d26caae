"""Structured Streaming jobs that keep landed tables current.

Each micro-batch is merged into its landed table with ``merge_into``: the
newest version of every key wins, invalid winners stay as quarantine, and
only the months the batch touches are rewritten. Spark records each batch's
source offsets in the checkpoint folder, so a stopped query resumes after
the last committed batch. A batch that was applied but not yet committed is
replayed on restart; the merge is idempotent, so the replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.columns import month_start
from tickweave.operators import windows as W
from tickweave.plans import forecasts as FC
from tickweave.sources import landing, versions
from tickweave.sources.schemas import FORECASTS, INDEX_LEVELS, RAW_TABLES


def file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in ``source_dir`` with ``table``'s declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_landing(
    stream: DataFrame,
    spec: landing.LandingSpec,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of ``stream`` into the landed table at ``table_path``."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, _epoch: int) -> None:
        landing.merge_into(spark, table_path, spec, batch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start()


def _as_event(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumn("kind", F.lit(kind))


def scored_state(forecasts: DataFrame, levels: DataFrame) -> DataFrame:
    """Every kept forecast with its score, or ``scored = false`` while it cannot
    be scored yet (no realised return or a NULL forecast)."""
    actual = FC.realised_returns(levels)
    # One row per index and trading day: Spark picks broadcast or shuffle by size.
    joined = forecasts.join(actual, ["index_id", "date"], "left")
    ok = (
        F.col("actual").isNotNull()
        & F.col("predicted_return").isNotNull()
        & F.col("prob_up").isNotNull()
    )
    return joined.select(
        "run_id",
        "index_id",
        "date",
        "actual",
        F.col("predicted_return").alias("predicted"),
        (F.col("actual") > 0).cast("int").alias("label"),
        (F.col("prob_up") > 0.5).cast("int").alias("prediction"),
        F.col("prob_up").alias("probability"),
        ok.alias("scored"),
    )


SCORED_COLUMNS = (
    "run_id", "index_id", "date", "actual", "predicted", "label", "prediction", "probability",
)


def read_scored(spark: SparkSession, scored_path: str) -> DataFrame:
    """The scored forecasts of a scored table kept by ``start_scoring``."""
    return versions.read(spark, scored_path).where(F.col("scored")).select(*SCORED_COLUMNS)


def start_scoring(
    forecasts: DataFrame,
    levels: DataFrame,
    forecasts_path: str,
    levels_path: str,
    scored_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score forecasts continuously as forecasts and index levels arrive.

    Both streams feed one query, so batches apply in order. A batch is merged
    into the landed forecasts and index tables; then the months whose scores
    may change are re-scored: months of new forecasts, months of new index
    dates, and months of the index dates just before them (their next-day
    return depends on the new row). A forecast waits, unscored, until both
    index rows it needs have arrived.
    """
    spark = forecasts.sparkSession
    events = _as_event(forecasts, "forecast").unionByName(
        _as_event(levels, "level"), allowMissingColumns=True
    )
    fspec, lspec = landing.FORECASTS, landing.INDEX_LEVELS

    def apply(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        fnew = batch.where(F.col("kind") == "forecast").select(*FORECASTS.fieldNames())
        lnew = batch.where(F.col("kind") == "level").select(*INDEX_LEVELS.fieldNames())
        f_months = [r[0] for r in fnew.select(month_start("date")).distinct().collect()]
        l_rows = lnew.select("index_id", "date").distinct()
        if f_months:
            landing.merge_into(spark, forecasts_path, fspec, fnew, f_months)
        l_months = [r[0] for r in l_rows.select(month_start("date")).distinct().collect()]
        if l_months:
            landing.merge_into(spark, levels_path, lspec, lnew, l_months)
        clean_levels = landing.read_clean(spark, levels_path, lspec)
        before = _previous_dates(clean_levels, l_rows)
        months = set(f_months) | set(l_months) | {
            r[0] for r in before.select(month_start("date")).distinct().collect()
        }
        batch.unpersist()
        if not months:
            return
        kept = landing.read_clean(spark, forecasts_path, fspec, sorted(months))
        versions.write(scored_state(kept, clean_levels), scored_path, months)

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start()


def _previous_dates(clean_levels: DataFrame, touched: DataFrame) -> DataFrame:
    """For each touched (index_id, date), the latest clean date before it.

    That date's next-day return may change when the touched row arrives or
    is quarantined. Index tables are bounded by the calendar, so the window
    over clean and touched dates is cheap.
    """
    w = W.series_window(["index_id"])
    days = (
        clean_levels.select("index_id", "date", F.lit(False).alias("touched"))
        .unionByName(touched.select("index_id", "date", F.lit(True).alias("touched")))
        .groupBy("index_id", "date")
        .agg(F.max("touched").alias("touched"))
    )
    prev = days.select("index_id", "date", "touched", W.lag_of("date", w).alias("prev"))
    return prev.where(F.col("touched") & F.col("prev").isNotNull()).select(
        F.col("prev").alias("date")
    )
