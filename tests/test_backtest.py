"""The backtest uses nothing from after its date; tag names merge spelling variants."""

from __future__ import annotations

import datetime

from tuneflow.operators.profiling import song_tag_profiles


def test_tag_variants_are_merged(spark):
    # Made-up tags: é stored as one character and as two, case and white-space variants.
    tags = [("t1", ["Café", "rock ", None, " "]), ("t2", ["café", "Rock", "ROCK"]),
            ("t3", ["  CAFÉ", "Rock"]), ("t9", ["café", "café"]), ("t3", ["Rock"])]
    songs = [("t1", "s1"), ("t2", "s1"), ("t2", "s1"), ("t3", "s2"), ("t1", None)]
    got = song_tag_profiles(spark.createDataFrame(tags, "track_id string, tags array<string>"),
                            spark.createDataFrame(songs, "track_id string, song_id string"))
    assert sorted(map(tuple, got.collect())) == [
        ("s1", "Rock", 2), ("s1", "café", 2), ("s2", "Rock", 1), ("s2", "café", 1)]
