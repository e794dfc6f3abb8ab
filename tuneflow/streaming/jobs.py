"""Structured Streaming jobs over landing lines and the play table.

Each job reads its table as a file stream, keeps a checkpoint in a stable folder
under the session's shared folder (one per job and source), and runs until the
data present has been processed (``availableNow``).  Called again, it resumes
from the checkpoint: files already processed are not read twice, and new files
are picked up.

Rows (quarantined lines) go to Parquet file sinks, whose commit log makes each
micro-batch visible exactly once even after a restart.  Parsed lines are merged by
key into a stored table, where a batch that is replayed changes nothing.

Running totals stay where Spark keeps them anyway, in the query's state store, and
are read from there: one row per key, as of the last batch that was committed.
Spark clears old versions of the state away by itself, so nothing grows with
the number of batches.  A total that was read stays readable while the next
``spark.sql.streaming.minBatchesToRetain`` batches run; write it out to keep it.

Aggregates keyed by file date and role keep no watermark on purpose: files can
land weeks after their nominal date and must still be counted, and the state is
bounded by the number of (date, role) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.functions.text import tokens
from tuneflow.keyed_table import merge_rows
from tuneflow.publishing import published
from tuneflow.session import stream_dir
from tuneflow.sources import landing
from tuneflow.sources.tables import file_status, source_version, table_path


OLDEST_FILE = "36500d"  # a hundred years: no landed file is too old


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet data at ``path`` with the table's schema.

    A folder is watched for new files.  A single file is streamed by watching
    its folder with a file-name filter, as a landing folder with one file would be.
    Files count whatever their date: by default Spark skips those a week older
    than the newest one seen.
    """
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFileAge", OLDEST_FILE))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_status(spark, path).isDirectory():
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_rows(df: DataFrame, out: str, checkpoint: str) -> None:
    """Run a row-producing stream into a Parquet file sink until caught up."""
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out))
    _run_to_end(query)


def keep_totals(agg: DataFrame, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate until caught up; its keys and aggregation values so far.

    The values carry the names of Spark's aggregation buffers: ``count``, ``sum``, ``max``.
    """
    query = (agg.writeStream.format("noop").outputMode("update")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run_to_end(query)
    return (agg.sparkSession.read.format("statestore").load(checkpoint)
            .select("key.*", "value.*"))


def streaming_play_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse play lines as files land; quarantine bad lines; replace lines loaded again.

    The stored table ``play_lines`` has one row per (file_name, line_no), that of
    the latest load, whether it is valid or not.  Returns the valid ones.
    """
    source = table_path(folder, "export_lines")
    base = stream_dir(spark, "streaming_play_line_ingest", source_version(spark, source))
    parsed = landing.parse_play_fields(read_stream(spark, source).where(landing.has_role("plays")))
    bad = parsed.where(~F.col("valid") & ~F.col("empty"))
    append_rows(bad.select(*landing.KEY, "line", "loaded_at"),
                f"{base}/quarantine", f"{base}/checkpoint_quarantine")

    def merge(batch: DataFrame, _: int) -> None:
        merge_rows(batch, "play_lines", base, landing.KEY, ["loaded_at"], group_by=["file_name"])

    rows = parsed.select(*landing.KEY, "loaded_at", "valid", "user_id", "song_id", "play_count")
    query = (rows.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{base}/checkpoint_lines")
             .trigger(availableNow=True).start())
    _run_to_end(query)
    stored = published(spark, "play_lines", base)
    if stored is None:  # no play line has landed yet
        stored = spark.createDataFrame([], rows.schema)
    return stored.where("valid").select(*landing.KEY, "user_id", "song_id", "play_count")


def streaming_song_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-song listen-row counts and play totals over the play table stream."""
    source = table_path(folder, "listens")
    base = stream_dir(spark, "streaming_song_play_totals", source_version(spark, source))
    totals = (read_stream(spark, source).where(F.col("song_id").isNotNull())
              .groupBy("song_id")
              .agg(F.count(F.lit(1)), F.sum("play_count")))
    return keep_totals(totals, f"{base}/checkpoint").select(
        "song_id", F.col("count").alias("n_rows"),
        F.coalesce("sum", F.lit(0)).cast("bigint").alias("total_plays"))


def streaming_line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over landing lines, kept current as lines stream in."""
    source = table_path(folder, "export_lines")
    base = stream_dir(spark, "streaming_line_token_counts", source_version(spark, source))
    counts = (read_stream(spark, source).select(F.explode(tokens("line")).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1))))
    return keep_totals(counts, f"{base}/checkpoint").select("token", F.col("count").alias("n"))


def lines_per_file_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per nominal file date and role: lines landed and the last load time, late files too."""
    source = table_path(folder, "export_lines")
    base = stream_dir(spark, "lines_per_file_date", source_version(spark, source))
    per_date = keep_totals(landing.lines_per_file_date(read_stream(spark, source)),
                           f"{base}/checkpoint")
    return per_date.select("file_date", "role", F.col("count").alias("n_lines"),
                           F.col("max").alias("last_loaded_at"))
