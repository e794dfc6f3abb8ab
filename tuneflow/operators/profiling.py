"""Summaries and data-quality checks over listens and tag lists.

All are aggregations keyed by an id, so each runs as a partial hash aggregate in
the scan tasks, one shuffle, and a final aggregate.  Pair counts are generated
inside one row (a tag list, a listener's favourites), whose size is bounded by
the list, and summed with the same partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.functions.lists import clean_tags
from tuneflow.functions.text import canonical, spelling
from tuneflow.operators.joins import join_spread
from tuneflow.operators.ordering import from_numbers, order_numbers, to_numbers
from tuneflow.operators.ranking import top_k
from tuneflow.session import materialise


def listener_summary(listens: DataFrame) -> DataFrame:
    """Per listener: all rows, distinct songs and total plays of rows with a song."""
    plays = F.when(F.col("song_id").isNotNull(), F.col("play_count"))
    return (listens.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("song_id").alias("n_songs"),
                 F.coalesce(F.sum(plays), F.lit(0)).cast("bigint").alias("total_plays")))


def song_popularity(valid: DataFrame) -> DataFrame:
    """Per song: distinct listeners and total plays of valid rows."""
    return (valid.groupBy("song_id")
            .agg(F.countDistinct("user_id").alias("n_listeners"),
                 F.sum("play_count").cast("bigint").alias("total_plays")))


def total_plays_per_listener(valid: DataFrame) -> DataFrame:
    """Per listener: the sum of play counts over valid rows, repeats included."""
    return valid.groupBy("user_id").agg(F.sum("play_count").cast("bigint").alias("total_plays"))


def conflicting_counts(valid: DataFrame) -> DataFrame:
    """(listener, song) pairs given with at least two different counts."""
    return (valid.groupBy("user_id", "song_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("play_count").alias("min_count"),
                 F.max("play_count").alias("max_count"))
            .where(F.col("min_count") != F.col("max_count")))


def duplicate_rows(listens: DataFrame) -> DataFrame:
    """Rows that occur more than once (nulls equal to nulls), with their copies."""
    return (listens.groupBy("user_id", "song_id", "play_count")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def tracks_with_several_rows(track_tags: DataFrame) -> DataFrame:
    """Tracks with two or more tag rows, and how many different lists they carry.

    Lists compare element by element in order; a null list is a value of its
    own, which is why the list is wrapped in a struct before counting.
    """
    return (track_tags.groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(F.struct("tags")).alias("n_lists"))
            .where(F.col("n_rows") >= 2))


def unmapped_songs(valid: DataFrame, track_songs: DataFrame) -> DataFrame:
    """Listened songs that no track maps to, with listeners and total plays."""
    mapped = track_songs.where(F.col("song_id").isNotNull()).select("song_id")
    return song_popularity(valid.join(mapped, "song_id", "left_anti"))


def tag_list_lengths(track_tags: DataFrame) -> DataFrame:
    """How many rows carry 0, 1, 2, ... non-null tags: ``(n_tags, n_rows)``."""
    return (track_tags.select(F.size(clean_tags("tags")).cast("bigint").alias("n_tags"))
            .groupBy("n_tags").agg(F.count(F.lit(1)).alias("n_rows")))


def exploded_tags(song_tags: DataFrame) -> DataFrame:
    """One row per list element: ``(song_id, pos, tag)`` with 1-based positions."""
    return song_tags.select("song_id", F.posexplode("tags").alias("pos", "tag")).select(
        "song_id", (F.col("pos") + 1).cast("bigint").alias("pos"), "tag")


def tag_frequencies(song_tags: DataFrame) -> DataFrame:
    """Occurrences of every tag over all lists: ``(tag, n)``."""
    return (song_tags.select(F.explode("tags").alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))


def _unordered_pairs(values: str) -> F.Column:
    """All pairs (a, b) with a < b of a distinct array, as structs."""
    return F.expr(
        f"flatten(transform({values}, (a, i) -> "
        f"transform(slice({values}, i + 2, size({values})), "
        f"b -> named_struct('a', least(a, b), 'b', greatest(a, b)))))")


def tag_pairs(track_tags: DataFrame) -> DataFrame:
    """Rows carrying each unordered pair of different tags: ``(tag_a, tag_b, n)``.

    A tag repeated in one list counts once for that row; pairs are generated
    within a row, so the work per row is bounded by its list length.
    """
    distinct = track_tags.select(F.array_distinct(clean_tags("tags")).alias("t"))
    return (distinct.where(F.size("t") >= 2)
            .select(F.explode(_unordered_pairs("t")).alias("p"))
            .groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n")))


def favourite_song_pairs(valid: DataFrame, n_favourites: int = 20,
                         n_partners: int = 10) -> DataFrame:
    """For each song, the songs most often among the same listeners' favourites.

    A listener's favourites are the distinct songs of its ``n_favourites`` most
    played rows, so each listener adds at most n(n-1) ordered pairs.
    ``(song_id, other_song_id, together, rank)``.
    """
    songs = materialise(order_numbers(valid, "song_id"), "song_numbers")
    best = top_k(valid, ("play_count", "song_id"), n_favourites, group_by=["user_id"])
    favs = (to_numbers(best, "song_id", songs)
            .groupBy("user_id").agg(F.array_distinct(F.collect_list("song_id")).alias("f")))
    together = (favs.select(F.explode(_unordered_pairs("f")).alias("p"))
                .groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("together")))
    both = F.array(F.struct(F.col("a").alias("song_id"), F.col("b").alias("other_song_id")),
                   F.struct(F.col("b").alias("song_id"), F.col("a").alias("other_song_id")))
    partners = top_k(together.select("together", F.inline(both)), ("together", "other_song_id"),
                     n_partners, group_by=["song_id"])
    return from_numbers(from_numbers(partners, "song_id", songs), "other_song_id", songs).select(
        "song_id", "other_song_id", "together", "rank")


def tag_names(spellings: DataFrame) -> DataFrame:
    """``(spelling, tag)``: the most frequent variant of every spelling, ties to the first.

    Canonical forms are worked out once per distinct spelling, however often it occurs.
    """
    counted = spellings.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    keyed = materialise(counted.withColumn("key", canonical("spelling")), "spellings")
    names = keyed.groupBy("key").agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("tag"))
    return keyed.join(names, "key").select("spelling", "tag")


def song_tag_profiles(track_tags: DataFrame, track_songs: DataFrame) -> DataFrame:
    """``(song_id, tag, n_tracks)``: on how many of a song's tracks each tag is.

    Null and blank tags are dropped, and so are tracks without a song.  Repeated
    rows change no count; they and unmapped tracks do count for a tag's name.
    """
    spellings = (track_tags.select("track_id", F.explode("tags").alias("tag"))
                 .select("track_id", spelling("tag").alias("spelling")).where("spelling != ''"))
    tagged = join_spread(spellings.distinct(), tag_names(spellings), "spelling").select(
        "track_id", "tag").distinct()
    mapped = track_songs.where("song_id is not null").select("track_id", "song_id").distinct()
    return tagged.join(mapped, "track_id").groupBy("song_id", "tag").agg(
        F.count(F.lit(1)).alias("n_tracks"))
