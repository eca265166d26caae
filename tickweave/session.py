"""Session helpers: the shared work folder and a session builder for the CLI.

Checkpoints go below the folder the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting gets a fresh folder of its own.
Landed tables, datasets, saved models and reports go below the output root:
``tickweave.output.dir`` when set, else a folder of the Spark application
inside the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    The folder comes from ``spark.checkpoint.dir``, else from the context's
    own checkpoint folder. When neither is set and the session runs in local
    mode, a new folder is made once and set on the context, so every later
    call agrees. A cluster session without either is an error: a machine-local
    folder would not be visible to executors.
    """
    sc = _context(spark)
    current = spark.conf.get(CHECKPOINT_CONF, None) or (sc and sc.getCheckpointDir())
    if not current and (sc is None or not sc.master.startswith("local")):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(current or tempfile.mkdtemp(prefix="tickweave-"))
        current = current or sc.getCheckpointDir()
    return current.rstrip("/")


OUTPUT_CONF = "tickweave.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder of written tables.

    ``tickweave.output.dir`` names a stable location whose tables each run
    replaces. Without it, tables go below the shared work folder in a folder
    of this Spark application, so concurrent applications never write the
    same files.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    app = spark.conf.get("spark.app.id", None) or "session"
    return f"{work_dir(spark)}/tickweave/{app}"


def area(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder below the output root for tables derived from ``source_dir``.

    Tables of different inputs never share a folder, so lazily read results of
    one input stay valid while another input is processed.
    """
    place = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    work_dir(spark)
    return "/".join([output_root(spark), tag, *parts])


def build_session(app_name: str = "tickweave", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is UTC so timestamps compare as instants.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpointed(df):
    """``df`` checkpointed (eagerly) into the shared checkpoint folder.

    The checkpoint cuts the lineage: later stages read the written copy, and
    a lost executor is recovered from it instead of recomputing the plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path in its terms, for any store that Spark reads."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


def path_mark(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Bytes, files and time of change of what is stored at ``path``; None if nothing is."""
    fs, where = file_system(spark, path)
    if not fs.exists(where):
        return None
    content = fs.getContentSummary(where)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(where).getModificationTime()
