"""Counting operators: token counts, overlaps, distinct rows and tag counts.

Every count is a hash aggregate with a partial step in the map tasks, so the
shuffle carries one row per key per task rather than one per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.functions.text import tokens


def token_counts(df: DataFrame, column: str | Column) -> DataFrame:
    """Occurrences of every whitespace-separated token of a text column: ``(token, n)``."""
    return (df.select(F.explode(tokens(column)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def user_overlap(co_listener_rows: DataFrame) -> DataFrame:
    """Rows per (target, listener) of a co-listener bag: the raw similarity."""
    return (co_listener_rows.groupBy("target_id", "user_id")
            .agg(F.count(F.lit(1)).alias("overlap")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed."""
    return df.distinct()


def song_tag_occurrences(song_tags: DataFrame) -> DataFrame:
    """Occurrences of each tag over all tag rows of each song: ``(song_id, tag, n)``."""
    return (song_tags.select("song_id", F.explode("tags").alias("tag"))
            .groupBy("song_id", "tag").agg(F.count(F.lit(1)).alias("n")))


def user_tag_counts(listens: DataFrame, song_tags: DataFrame) -> DataFrame:
    """How often each tag occurs over the tag lists of the songs each user played.

    Equal to exploding ``user_tags`` and counting, but tag lists are first
    collapsed to per-song tag counts.  They travel to the listener as one row per
    listen row and are only there multiplied out, so the counts need no shuffle of
    their own and stay grouped by user.  ``(user_id, tag, tag_count)``.
    """
    counts = F.collect_list(F.struct("tag", "n"))
    per_song = song_tag_occurrences(song_tags).groupBy("song_id").agg(counts.alias("counts"))
    # Two plain lists take less room than one list of structs.
    per_song = per_song.select("song_id", F.col("counts.tag").alias("tag"), F.col("counts.n").alias("n"))
    return (listens.select("user_id", "song_id").join(per_song, "song_id")
            .select("user_id", "tag", "n").repartition("user_id")
            .select("user_id", F.inline(F.arrays_zip("tag", "n")))
            .groupBy("user_id", "tag")
            .agg(F.sum("n").cast("bigint").alias("tag_count")))


def tag_counts_of_lists(user_tag_rows: DataFrame) -> DataFrame:
    """Count tags of ``(user_id, tags)`` rows directly: ``(user_id, tag, tag_count)``."""
    return (user_tag_rows.select("user_id", F.explode("tags").alias("tag"))
            .groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("tag_count")))
