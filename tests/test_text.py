"""Field splitting, number parsing, tokens, and text round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tuneflow.functions.text import (
    file_role,
    nominal_date,
    split_fields,
    strict_long,
    tokens,
)
from tuneflow.sources import landing

SEP = " " * 4


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("line, fields", [
    ("a" + SEP + "b" + SEP, ["a", "b"]),
    ("a" + SEP + "b" + SEP * 3, ["a", "b"]),
    (SEP + "a", ["", "a"]),
    ("a" + SEP * 2 + "b", ["a", "", "b"]),
    ("a" + " " * 5 + "b", ["a", " b"]),
    ("b" + " " * 13, ["b", "", "", " "]),
    ("a b", ["a b"]),
    (SEP, []),
])
def test_split_fields(spark, line, fields):
    assert _one(spark, split_fields, line) == fields


@pytest.mark.parametrize("text, value", [
    ("12", 12), (" 7 ", 7), ("-3", -3), ("+4", 4), ("12a", None), ("3.5", None),
    ("1,000", None), ("١٢", None), ("99999999999999999999", None), ("", None),
    ("\t5", None), ("12\r", None), ("12\n", None), ("\u00a012", None),
])
def test_strict_long(spark, text, value):
    assert _one(spark, strict_long, text) == value


def test_tokens_keep_case_and_other_spaces(spark):
    text = "  Rock\trock roll\n\fa\r b  "
    assert _one(spark, tokens, text) == ["Rock", "rock roll", "a", "b"]
    assert _one(spark, tokens, None) == []


def test_file_role_and_date(spark):
    assert _one(spark, file_role, "plays_20260101_1.txt") == "plays"
    assert _one(spark, file_role, "notes") == "notes"
    assert str(_one(spark, nominal_date, "plays_20260131_1.txt")) == "2026-01-31"
    assert _one(spark, nominal_date, "plays_20260231_1.txt") is None
    assert _one(spark, nominal_date, "plays_x.txt") is None


def test_play_line_rules(spark):
    # Made-up landing lines covering each rule; ids are invented.
    rows = [
        ("plays_20260101_1.txt", 1, "u1" + SEP + "s1" + SEP + "3", 1),
        ("plays_20260101_1.txt", 2, "\tu2" + SEP + "s2" + SEP + " 4" + SEP + "\r", 1),
        ("plays_20260101_1.txt", 3, SEP + "u3" + SEP + "s3" + SEP + "12a", 1),
        ("plays_20260101_1.txt", 4, "\r", 1),
        ("plays_20260101_1.txt", 5, "u5" + SEP + "s5", 1),
        ("plays_20260101_1.txt", 6, '"u6"' + SEP + "s6" + SEP + "1" + SEP + "x", 1),
        ("plays_20260101_1.txt", 1, "u1" + SEP + "s1" + SEP + "9", 2),
        ("aim_20260101_1.txt", 1, "u7" + SEP + "s7" + SEP + "1", 1),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, t int") \
        .select("file_name", "line_no", "line", F.timestamp_seconds("t").alias("loaded_at"))
    parsed = {(r.line_no): (r.user_id, r.song_id, r.play_count)
              for r in landing.parse_play_lines(lines).collect()}
    assert parsed == {1: ("u1", "s1", 9), 2: ("u2", "s2", 4)}
    bad = {r.line_no for r in landing.quarantine_play_lines(lines).collect()}
    assert bad == {3, 5, 6}


def test_upsert_is_idempotent(spark):
    base = spark.createDataFrame([("u", "a", 1), ("u", "a", 5), ("u", "b", 2)],
                                 "user_id string, song_id string, play_count bigint")
    upd = spark.createDataFrame(
        [("u", "b", 7, 1, "f1", 1), ("u", "b", 8, 1, "f2", 1), ("v", "c", 3, 2, "f1", 2)],
        "user_id string, song_id string, play_count bigint, t int, file_name string, "
        "line_no bigint").withColumn("loaded_at", F.timestamp_seconds("t")).drop("t")
    once = landing.upsert_play_counts(base, upd)
    twice = landing.upsert_play_counts(once, upd)
    expected = {("u", "a", 5), ("u", "b", 8), ("v", "c", 3)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_landing_files_round_trip(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "export_lines.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="tf-landing-"), "files")
    landing.write_landing_files(lines, folder)
    back = landing.read_landing_files(spark, folder)
    latest = landing.latest_line_versions(lines)
    assert ({(r.file_name, r.line_no, r.line) for r in back.collect()}
            == {(r.file_name, r.line_no, r.line) for r in latest.collect()})
    assert back.count() == latest.count()


def test_landing_files_keep_blank_and_cr_lines(spark):
    folder = tempfile.mkdtemp(prefix="tf-landing-")
    # Made-up raw files: a blank line inside, a carriage return, no final newline.
    with open(os.path.join(folder, "plays_20260101_1.txt"), "w", newline="") as fh:
        fh.write("u1    s1    3\n\nu2    s2    4\r\nu3    s3    5")
    with open(os.path.join(folder, "targets_20260101_2.txt"), "w", newline="") as fh:
        fh.write("u1\n\n")
    rows = {(r.file_name, r.line_no, r.line)
            for r in landing.read_landing_files(spark, folder, "2026-01-02 00:00:00").collect()}
    assert rows == {("plays_20260101_1.txt", 1, "u1    s1    3"),
                    ("plays_20260101_1.txt", 2, ""),
                    ("plays_20260101_1.txt", 3, "u2    s2    4\r"),
                    ("plays_20260101_1.txt", 4, "u3    s3    5"),
                    ("targets_20260101_2.txt", 1, "u1"),
                    ("targets_20260101_2.txt", 2, "")}


def test_quality_report_agrees_with_parsers(spark, mid_dir):
    lines = spark.read.parquet(os.path.join(mid_dir, "export_lines.parquet"))
    report = landing.line_quality(lines).where("role = 'plays'").agg(
        F.sum("n_valid").alias("v"), F.sum("n_quarantined").alias("q")).first()
    assert report.v == landing.parse_play_lines(lines).count()
    assert report.q == landing.quarantine_play_lines(lines).count()
