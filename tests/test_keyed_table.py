"""Keyed tables: merges build on each other, repeat without effect and rewrite what they touch."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tuneflow.keyed_table import current_folders, merge_rows
from tuneflow.plans import landing_jobs

SCHEMA = "user string, song string, t int, n int"


def merge(spark, source, rows):
    table = merge_rows(spark.createDataFrame(rows, SCHEMA), "keyed", source, ["user", "song"],
                       ["t"], group_by=["user"])
    return table and {tuple(r) for r in table.select("user", "song", "t", "n").collect()}


def test_merges_build_on_each_other_and_repeat_without_effect(spark):
    assert merge(spark, "a", []) is None
    first = [("u1", "s1", 1, 5), ("u1", "s1", 1, 4), ("u2", None, None, 7), (None, "s1", 2, 1)]
    kept = {("u1", "s1", 1, 5), ("u2", None, None, 7), (None, "s1", 2, 1)}
    assert merge(spark, "a", first) == kept
    folders = current_folders(spark, "keyed", "a")
    assert merge(spark, "a", first) == kept
    assert current_folders(spark, "keyed", "a") == folders

    second = [("u1", "s1", 3, 2), ("u2", None, 1, None), ("u3", "s9", 1, 1)]
    kept = {("u1", "s1", 3, 2), ("u2", None, 1, None), (None, "s1", 2, 1), ("u3", "s9", 1, 1)}
    assert merge(spark, "a", second) == kept
    assert merge(spark, "a", first) == kept  # older rows, late


def test_only_touched_groups_are_rewritten(spark):
    merge(spark, "b", [(f"u{i}", "s", 1, i) for i in range(500)])
    before = current_folders(spark, "keyed", "b")
    merge(spark, "b", [("u7", "s", 2, 0), ("u7", "new", 2, 0), ("u8", "s", 0, 0)])
    after = current_folders(spark, "keyed", "b")
    assert before.keys() == after.keys()
    assert sum(before[g] != after[g] for g in before) == 1


def test_landings_merge_into_the_stored_play_table(spark):
    folder = tempfile.mkdtemp(prefix="tf-merge-")
    spark.createDataFrame([("u1", "s1", 3), ("u1", "s1", 8), ("u2", "s2", 1), ("u3", None, 1)],
                          "user_id string, song_id string, play_count long").write.parquet(
        f"{folder}/listens.parquet")

    def land(name, line, t):  # made-up play lines
        spark.createDataFrame([(name, 1, line, t)], "f string, n long, l string, t int").select(
            F.col("f").alias("file_name"), F.col("n").alias("line_no"), F.col("l").alias("line"),
            F.timestamp_seconds("t").alias("loaded_at")).write.mode("append").parquet(
            f"{folder}/export_lines.parquet")
        return {tuple(r) for r in
                landing_jobs.upsert_play_counts_from_lines(spark, folder).collect()}

    assert land("plays_20260101_1.txt", "u2    s2    4", 5) == {("u1", "s1", 8), ("u2", "s2", 4)}
    assert land("plays_20260102_1.txt", "u1    s1    2", 6) == {("u1", "s1", 2), ("u2", "s2", 4)}
    assert land("plays_20251231_1.txt", "u2    s2    9", 1) == {("u1", "s1", 2), ("u2", "s2", 4)}
