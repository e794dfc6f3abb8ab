"""Streaming jobs resume from their checkpoints: new files are added, nothing twice."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from tuneflow.streaming import jobs


def _totals(df):
    return {(r.song_id, r.n_rows, r.total_plays) for r in df.collect()}


def test_song_totals_resume_without_double_counting(spark, small_dir):
    listens = spark.read.parquet(os.path.join(small_dir, "listens.parquet"))
    first, second = listens.randomSplit([0.5, 0.5], seed=3)
    folder = tempfile.mkdtemp(prefix="tf-stream-")
    table = os.path.join(folder, "listens.parquet")
    first.write.parquet(table)
    jobs.streaming_song_play_totals(spark, folder)
    second.write.mode("append").parquet(table)
    resumed = jobs.streaming_song_play_totals(spark, folder)
    expected = (listens.where(F.col("song_id").isNotNull()).groupBy("song_id")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.coalesce(F.sum("play_count"), F.lit(0)).alias("total_plays")))
    assert _totals(resumed) == _totals(expected)
    # A run with nothing new leaves the result as it is.
    assert _totals(jobs.streaming_song_play_totals(spark, folder)) == _totals(expected)


def test_play_line_ingest_replaces_reloaded_lines(spark):
    folder = tempfile.mkdtemp(prefix="tf-stream-")
    table = os.path.join(folder, "export_lines.parquet")
    schema = "file_name string, line_no bigint, line string, t int"
    sep = " " * 4
    # Made-up landing lines: line 2 is bad at first and fixed by a later reload.
    first = spark.createDataFrame(
        [("plays_20260101_1.txt", 1, f"u1{sep}s1{sep}3", 1),
         ("plays_20260101_1.txt", 2, f"u2{sep}s2{sep}x", 1),
         ("notes_20260101_2.txt", 1, "free text", 1)], schema)
    reload = spark.createDataFrame(
        [("plays_20260101_1.txt", 1, f"u1{sep}s1{sep}3", 9),
         ("plays_20260101_1.txt", 2, f"u2{sep}s2{sep}4", 9)], schema)

    def land(df):
        df.select("file_name", "line_no", "line", F.timestamp_seconds("t").alias("loaded_at")) \
            .write.mode("append").parquet(table)

    land(first)
    before = {tuple(r) for r in jobs.streaming_play_line_ingest(spark, folder).collect()}
    assert before == {("plays_20260101_1.txt", 1, "u1", "s1", 3)}
    land(reload)
    after = {tuple(r) for r in jobs.streaming_play_line_ingest(spark, folder).collect()}
    assert after == {("plays_20260101_1.txt", 1, "u1", "s1", 3),
                     ("plays_20260101_1.txt", 2, "u2", "s2", 4)}


def test_totals_take_room_for_keys_not_for_batches(spark):
    folder = tempfile.mkdtemp(prefix="tf-batches-")
    schema = "song_id string, play_count long"
    spark.createDataFrame([("a", 1), ("b", None)], schema).repartition(8).write.parquet(
        f"{folder}/t")
    for _ in range(3):
        spark.createDataFrame([("a", 1), ("b", 2)], schema).repartition(8).write.mode(
            "append").parquet(f"{folder}/t")
    totals = jobs.read_stream(spark, f"{folder}/t", max_files=1).groupBy("song_id").agg(
        F.count(F.lit(1)), F.sum("play_count"))
    result = jobs.keep_totals(totals, f"{folder}/checkpoint")
    assert len(os.listdir(f"{folder}/checkpoint/commits")) > 8  # with checksum files
    assert {tuple(r) for r in result.collect()} == {("a", 4, 4), ("b", 4, 6)}


RUN_TOTALS = """
import sys
from tuneflow.session import build_session
from tuneflow.streaming import jobs
spark = build_session(master="local[2]", shuffle_partitions=4,
                      conf={"spark.checkpoint.dir": sys.argv[2]})
rows = jobs.streaming_song_play_totals(spark, sys.argv[1]).collect()
print("ROWS", sum(r.n_rows for r in rows), sum(r.total_plays for r in rows))
spark.stop()
"""


def test_song_totals_resume_in_a_new_application(spark, small_dir):
    import subprocess
    import sys

    listens = spark.read.parquet(os.path.join(small_dir, "listens.parquet"))
    first, second = listens.randomSplit([0.5, 0.5], seed=5)
    folder = tempfile.mkdtemp(prefix="tf-restart-")
    shared = tempfile.mkdtemp(prefix="tf-restart-shared-")
    table = os.path.join(folder, "listens.parquet")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))

    def run() -> str:
        done = subprocess.run([sys.executable, "-c", RUN_TOTALS, folder, shared], env=env,
                              capture_output=True, text=True, timeout=600, check=True)
        return [line for line in done.stdout.splitlines() if line.startswith("ROWS")][0]

    first.write.parquet(table)
    run()
    second.write.mode("append").parquet(table)
    counted = listens.where(F.col("song_id").isNotNull()).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("play_count"), F.lit(0))).first()
    assert run() == f"ROWS {counted[0]} {counted[1]}"


def test_old_files_and_replaced_tables_count(spark, small_dir):
    listens = spark.read.parquet(os.path.join(small_dir, "listens.parquet")).where(
        F.col("song_id").isNotNull())
    first, second = listens.randomSplit([0.5, 0.5], seed=5)
    folder = tempfile.mkdtemp(prefix="tf-stream-")
    table = os.path.join(folder, "listens.parquet")
    first.coalesce(1).write.parquet(table)
    jobs.streaming_song_play_totals(spark, folder)
    known = set(os.listdir(table))
    second.coalesce(1).write.mode("append").parquet(table)
    month_ago = time.time() - 30 * 86400
    for name in set(os.listdir(table)) - known:
        os.utime(os.path.join(table, name), (month_ago, month_ago))
    rows = sum(r.n_rows for r in jobs.streaming_song_play_totals(spark, folder).collect())
    assert rows == listens.count()

    folder = tempfile.mkdtemp(prefix="tf-stream-")
    table = os.path.join(folder, "listens.parquet")
    for part in (first, listens):  # the same file name, with other rows
        part.toPandas().to_parquet(table)
        rows = sum(r.n_rows for r in jobs.streaming_song_play_totals(spark, folder).collect())
        assert rows == part.count()
