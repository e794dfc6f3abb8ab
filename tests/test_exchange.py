"""Text files that other tools read: exports, archives and exact line numbers."""

from __future__ import annotations

import pytest

from tuneflow.plans import landing_jobs
from tuneflow.sources import landing

PLAYS = "user_id string, song_id string, play_count long"


@pytest.fixture
def small_pieces(spark):
    """Files are read in pieces of 100 bytes."""
    changed = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_archives_hold_every_line(spark, tmp_path, small_pieces):
    # Made-up landing lines: two files of one role, one line that no archive can hold.
    rows = [(f"plays_{day}.txt", n, f"\t {day} {n}\r" if n % 2 else "", "2026-01-02 00:00:00")
            for day in ("0101", "0102") for n in range(1, 60)]
    rows += [("7_a.txt", 1, "two\nlines", "2026-01-02 00:00:00"),
             ("7_a.txt", 2, "é", "2026-01-02 00:00:00"), ("7_a.txt", 2, "old", "2026-01-01 00:00:00")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, loaded string")
    lines = lines.selectExpr("file_name", "line_no", "line", "to_timestamp(loaded) AS loaded_at")
    landing.write_archives(lines.repartition(5), str(tmp_path / "a"))
    got = sorted(map(tuple, landing.read_archives(spark, str(tmp_path / "a")).collect()))
    kept = [r[:3] for r in sorted(rows) if r[0].startswith("plays")]
    assert got == [("7", 1, "7_a.txt", 2, "é")] + [
        ("plays", i, *row) for i, row in enumerate(kept, 1)]
    assert spark.read.parquet(str(tmp_path / "a/quarantine")).count() == 1


def test_export_and_rows_set_aside_are_the_input(spark, tmp_path):
    # Made-up ids with everything a line can and can't hold.
    ids = ["a", "", " a", "   a", "a ", "a    b", "a\nb", "a\rb", "\ta", "'a\"", "é", "A   b"]
    rows = [(u, s, n) for u in ids for s in ids for n in (0, -(2 ** 63))] + [("a", "b", 5)] * 3
    spark.createDataFrame(rows + [("a", None, 1), ("a", "b", None)], PLAYS).write.parquet(
        str(tmp_path / "listens.parquet"))
    got = [tuple(r) for r in landing_jobs.exchange_play_files(spark, str(tmp_path)).collect()]
    odd = {"a ", "a    b", "a\nb", "a\rb"}
    assert sorted(got) == sorted(r for r in rows if not {r[0], r[1]} & odd)
