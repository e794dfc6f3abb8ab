"""Dividing listeners into groups of similar taste."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneflow.operators.factors import dense_ids, fit_implicit_als


def taste_groups(plays: DataFrame, k: int, store, rank: int = 16, seed: int = 7) -> DataFrame:
    """``(user_id, taste_group)`` with groups 1 to ``k``, none of them empty if ``k`` listeners exist.

    ``plays`` has one row per listener and song.  Listeners are placed by the
    factors that explain which songs they play, and near ones are put together.  Only
    the direction of a listener's factors counts, so it does not matter how much
    someone listens.
    """
    listeners = store("listeners", dense_ids(plays, "user_id", "uid"))
    songs = store("songs", dense_ids(plays, "song_id", "sid"))
    ratings = store("ratings", plays.join(listeners, "user_id").join(songs, "song_id").select(
        "uid", "sid", (1 + F.log1p(F.greatest("play_count", F.lit(0)))).alias("rating")))
    if listeners.isEmpty():
        return listeners.select("user_id", F.lit(1).cast("bigint").alias("taste_group"))
    factors = fit_implicit_als(ratings, rank=rank, seed=seed).userFactors
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    placed = store("placed", factors.select(
        F.col("id").alias("uid"),
        F.transform("features", lambda x: F.when(length > 0, x / length).otherwise(0.0)).alias("at")))
    points = placed.select("uid", array_to_vector("at").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=30).fit(points)
    grouped = model.transform(points).select("uid", (F.col("prediction") + 1).alias("taste_group"))
    grouped = store("grouped", listeners.join(grouped, "uid", "left").select(
        "user_id", F.coalesce("taste_group", F.lit(1)).cast("bigint").alias("taste_group")))
    return fill_groups(grouped, k)


def fill_groups(grouped: DataFrame, k: int) -> DataFrame:
    """Move one listener into every empty group of 1 to ``k``, from groups with more than one."""
    used = {row.taste_group for row in grouped.select("taste_group").distinct().collect()}
    empty = [group for group in range(1, k + 1) if group not in used]
    if not empty:
        return grouped
    place = F.row_number().over(Window.partitionBy("taste_group").orderBy("user_id"))
    # Each group keeps its first listener, and at most k others are needed of it.
    spare = (grouped.withColumn("place", place).where(F.col("place").between(2, k + 1))
             .orderBy("user_id").limit(len(empty)).collect())
    moves = {row.user_id: group for row, group in zip(spare, empty)}
    group = F.col("taste_group")
    for user, new in moves.items():
        group = F.when(F.col("user_id") == user, F.lit(new)).otherwise(group)
    return grouped.select("user_id", group.cast("bigint").alias("taste_group"))
