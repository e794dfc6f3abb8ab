"""Equi-joins of the recommender, all with bag semantics.

m rows on one side and n on the other give m x n rows: a repeated listen row or
a second tag row of a song is never merged away silently.  No join here carries
a broadcast hint.  Adaptive execution broadcasts a side only after measuring it
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it shuffles
both sides and splits a skewed key (the hit song) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.functions.lists import clean_tags, head


def remap_ids(track_tags: DataFrame, id_map: DataFrame) -> DataFrame:
    """Re-key tag lists from track id to song id: ``(song_id, tags)``.

    Null tag elements are removed and tracks whose list is then empty are
    dropped before the join.  A track mapped to two songs gives a row for each;
    two tracks of one song stay two rows; order and repeats inside a list stay.
    """
    tagged = (track_tags.select("track_id", clean_tags("tags").alias("tags"))
              .where(F.size("tags") > 0))
    mapping = id_map.where(F.col("song_id").isNotNull()).select("track_id", "song_id")
    return tagged.join(mapping, "track_id").select("song_id", "tags")


def user_history(plays: DataFrame, users: DataFrame, user_col: str = "user_id") -> DataFrame:
    """The play rows of the listed users, once per listing.

    ``users`` holds ``user_col`` and any columns to carry along (a target id).
    """
    return users.join(plays.withColumnRenamed("user_id", user_col), user_col)


def _salted(listens: DataFrame, seeds: DataFrame, salt_buckets: int):
    """Seeds copied once per salt value, listens given a salt from their user.

    Joining on (song, salt) spreads one song's matches over ``salt_buckets``
    tasks.  A hit song in many targets' seeds multiplies rows in the join's
    output, which adaptive execution cannot see from the input sizes; the salt
    splits that output whatever the input looks like.  The seed side is hinted
    as the build side of a shuffled hash join: a broadcast would run the join
    inside the listens scan, where a file's layout, not the salt, decides how
    the output is split.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    salted_seeds = seeds.select("*", salts.alias("salt")).hint("shuffle_hash")
    salted_listens = listens.drop("play_count").withColumn(
        "salt", F.pmod(F.xxhash64("user_id"), F.lit(salt_buckets)))
    return salted_seeds, salted_listens


def co_listeners(listens: DataFrame, seeds: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """One ``(target_id, user_id)`` row per seed row and listen row on one song."""
    salted_seeds, salted_listens = _salted(listens, seeds.select("target_id", "song_id"),
                                           salt_buckets)
    return (salted_seeds.join(salted_listens, ["song_id", "salt"])
            .select("target_id", "user_id"))


def candidate_tags(candidates: DataFrame, song_tags: DataFrame, n_tags: int = 5) -> DataFrame:
    """The first ``n_tags`` tags of each tag row of each candidate occurrence.

    Lists are cut before the join so only the needed elements cross the shuffle.
    Returns the bag ``(target_id, tag)``.
    """
    heads = song_tags.select("song_id", head("tags", n_tags).alias("tags"))
    return (candidates.select("target_id", "song_id").join(heads, "song_id")
            .select("target_id", F.explode("tags").alias("tag")))


def user_tags(listens: DataFrame, song_tags: DataFrame) -> DataFrame:
    """Each listen row's song tag lists attached to the listener: ``(user_id, tags)``."""
    return (listens.select("user_id", "song_id").join(song_tags, "song_id")
            .select("user_id", "tags"))


def join_spread(left: DataFrame, right: DataFrame, key: str, rows: int = 10_000) -> DataFrame:
    """Inner join on ``key`` for keys with many rows on the left, each with many matches.

    Such output can't be seen from the input's size.  So the left rows of a key are
    dealt into buckets of about ``rows``, and those on the right are copied into each.
    """
    buckets = (left.groupBy(key).agg(F.expr(f"int(count(1) div {rows} + 1)").alias("__buckets"))
               .where("__buckets > 1"))
    n = F.coalesce("__buckets", F.lit(1))
    others = [c for c in left.columns if c != key]
    dealt = left.join(buckets, key, "left").withColumn(
        "__bucket", F.pmod(F.xxhash64(*others), n).cast("int")).drop("__buckets")
    copied = right.join(buckets, key, "left").withColumn(
        "__bucket", F.explode(F.sequence(F.lit(0), n - 1))).drop("__buckets")
    return dealt.join(copied, [key, "__bucket"]).drop("__bucket")
