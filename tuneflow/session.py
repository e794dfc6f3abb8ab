"""Spark session settings and the shared work folder.

Jobs that write tables or streaming checkpoints place them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, S3, ...) so that a lost executor or a restarted driver finds the
files again.  Only a local-mode session without that setting gets a private
temporary folder, which is what the test suite uses.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tuneflow import __version__

# Settings every job relies on: adaptive execution (runtime broadcast decisions
# from measured sizes, partition coalescing, skewed-join splitting), ANSI
# arithmetic so 64-bit overflow fails instead of wrapping, and UTC timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tuneflow",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """One process on one machine; ``local-cluster`` starts executors of its own."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    The configured ``spark.checkpoint.dir`` itself, so the same folder is found
    again after the application restarts; otherwise the context's checkpoint
    folder.  When neither is set, a local-mode session gets a new temporary
    folder; a cluster session raises, because a machine-local folder would not
    survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "tuneflow writes its tables and checkpoints there")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tuneflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``.

    Each run writes complete tables into its own folder, so a run that stops
    halfway never leaves rows that a rerun would append to.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tuneflow/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def table_store(spark: SparkSession, run_dir: str):
    """A ``store(name, df) -> df`` that writes ``df`` under ``run_dir`` and reads it back.

    Jobs pass it to multi-stage plans so each stage runs once, its result
    survives executor loss, and later stages start from stored rows.
    """
    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{run_dir}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return store


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    Used inside multi-branch operators: the branches then read stored rows, the
    lineage is cut, and unlike ``checkpoint()`` the input is computed once
    (a reliable RDD checkpoint recomputes an uncached input to write it).
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'intermediate')}/{label}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a streaming job reading ``source``.

    The same job over the same source always gets the same folder, so a
    restarted query resumes from its checkpoint instead of starting over.  The
    library version is part of the path: a release that changes a streaming
    query's state starts a new checkpoint rather than resuming an old one.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/tuneflow/streams/v{__version__}/{job}/{digest}"
