"""Bringing the stages of the recommender up to date after a few plays have changed.

A full run searches the neighbours of every target.  After one more play file,
most of them are what they were, and three facts say which may differ:

- a target's seeds depend on its own plays only;
- a listener's overlap with a target whose seeds stay depends on that listener's
  plays only, and others keep theirs.  So the best neighbours are the best of the
  old ones whose plays stay and the best among the listeners with changed plays;
- candidates, and with them scores, change only with the neighbours, their
  favourite songs or the target's own tag counts.

Plays are only ever added or given another count here, as merging landed lines
does; ``refresh_stages`` fails on a play that has gone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.plans import recommend as rec
from tuneflow.plans.recommend import DEFAULTS, RecommenderParams

# What is kept between two runs, each without the columns that say nothing about the next.
STATE = {
    "seeds": ("target_id", "song_id"),
    "neighbours": ("target_id", "user_id", "overlap"),
    "candidates": ("target_id", "song_id"),
    "recommendations": ("target_id", "song_id", "score", "rank"),
}


@dataclass(frozen=True)
class Refresh:
    """New stages and, per target with a difference, which of them differ."""

    state: dict[str, DataFrame]
    changes: DataFrame
    rescored: DataFrame  # the targets whose recommendations were worked out again


def full_state(plays: DataFrame, targets: DataFrame, song_tags: DataFrame, store,
               params: RecommenderParams = DEFAULTS) -> dict[str, DataFrame]:
    """The stages of ``STATE`` from a run over all targets.

    ``plays`` has one row per listener and song.
    """
    stages = rec.recommendation_stages(plays, targets, song_tags, params,
                                       store=lambda name, df: store(f"full_{name}", df))
    return {name: store(name, stages[name].select(*columns).distinct())
            for name, columns in STATE.items()}


def changed_plays(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(user_id, song_id, added)`` for plays that are new or have another count."""
    old = before.select("user_id", "song_id", F.col("play_count").alias("old_count"))
    both = after.join(old, ["user_id", "song_id"], "full")
    gone = F.col("play_count").isNull()
    added = F.when(gone, F.raise_error(F.lit("a play has gone; run all targets again"))
                   .cast("boolean")).otherwise(F.col("old_count").isNull())
    return (both.where(~F.col("play_count").eqNullSafe(F.col("old_count")))
            .select("user_id", "song_id", added.alias("added")))


def _differing(old: DataFrame, new: DataFrame) -> DataFrame:
    """The targets whose rows in ``old`` and ``new``, free of repeats, are not the same."""
    columns = old.columns
    sides = old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(-1)))
    return (sides.groupBy(*columns).agg(F.sum("side").alias("side")).where("side != 0")
            .select("target_id").distinct())


def _of(df: DataFrame, owners: DataFrame, column: str = "target_id") -> DataFrame:
    return df.join(owners, column, "left_semi")


def _without(df: DataFrame, owners: DataFrame, column: str = "target_id") -> DataFrame:
    return df.join(owners, column, "left_anti")


def refresh_stages(state: dict[str, DataFrame], before: DataFrame, after: DataFrame,
                   targets: DataFrame, song_tags: DataFrame, store,
                   params: RecommenderParams = DEFAULTS) -> Refresh:
    """Turn the ``state`` for the plays ``before`` into that for the plays ``after``.

    Both play tables have one row per listener and song; ``state`` was worked out
    for the same targets, tags and parameters.  The new state equals that of a full
    run.  ``changes`` is ``(target_id, seeds_changed, neighbours_changed,
    candidates_changed, tag_counts_changed, list_changed)``, without the targets for
    which nothing differs.
    """
    changed = store("changed_plays", changed_plays(before, after))
    listeners = store("changed_listeners", changed.select("user_id").distinct())
    own = _of(targets, listeners.withColumnRenamed("user_id", "target_id"))

    own_seeds = store("own_seeds", rec.seed_songs(_of(after, listeners, "user_id"), own,
                                                  params.n_seeds).select(*STATE["seeds"]))
    reseeded = store("reseeded", _differing(_of(state["seeds"], own), own_seeds))
    seeds = store("seeds", _without(state["seeds"], own).unionByName(own_seeds))

    def nearest(plays: DataFrame, of: DataFrame) -> DataFrame:
        if params.hot_song_rows is None:
            overlap = rec.co_listener_overlap(plays, of)
            return rec.top_neighbours(overlap, params.n_neighbours).drop("rank")
        return rec.split_neighbours(plays, of, params.n_neighbours, False, params.hot_song_rows,
                                    params.max_hot_songs).drop("rank")

    met_again = store("met_again", nearest(_of(after, listeners, "user_id"),
                                           _without(seeds, reseeded)))
    kept = _without(_without(state["neighbours"], reseeded), listeners, "user_id")
    neighbours = store("neighbours", rec.top_neighbours(
        kept.unionByName(met_again), params.n_neighbours).drop("rank")
        .unionByName(nearest(after, _of(seeds, reseeded))))
    pairs = ("target_id", "user_id")
    moved = store("moved", _differing(state["neighbours"].select(*pairs), neighbours.select(*pairs)))

    def favourites(plays: DataFrame) -> DataFrame:
        mine = listeners.select(F.col("user_id").alias("target_id"))
        return rec.seed_songs(_of(plays, listeners, "user_id"), mine, params.n_songs).select(
            "target_id", "song_id")

    other_favourites = _differing(favourites(before), favourites(after)).withColumnRenamed(
        "target_id", "user_id")
    looked_at = store("looked_at", moved.union(
        _of(neighbours, other_favourites, "user_id").select("target_id")).distinct())
    found = store("found", rec.candidate_songs(after, _of(neighbours, looked_at), params.n_songs)
                  .select(*STATE["candidates"]).distinct())
    other_candidates = store("other_candidates",
                             _differing(_of(state["candidates"], looked_at), found))
    candidates = store("candidates", _without(state["candidates"], looked_at).unionByName(found))

    tagged = song_tags.select("song_id").distinct()
    other_counts = store("other_counts", _of(
        _of(changed.where("added"), tagged, "song_id").select(F.col("user_id").alias("target_id"))
        .distinct(), targets))

    rescored = store("rescored", other_candidates.union(other_counts).distinct())
    mine = _of(candidates, rescored)
    scores = rec.score_candidates(mine, song_tags, rec.target_tag_counts(after, rescored, song_tags),
                                  rec.tag_vocabulary(mine, song_tags, params.n_tags))
    lists = store("new_lists", rec.top_recommendations(scores, params.n_results))
    old_lists = state["recommendations"]
    other_lists = _differing(_of(old_lists, rescored), lists)
    recommendations = store("recommendations", _without(old_lists, rescored).unionByName(lists))

    flags = {"seeds_changed": reseeded, "neighbours_changed": moved,
             "candidates_changed": other_candidates, "tag_counts_changed": other_counts,
             "list_changed": other_lists}
    rows = [df.select("target_id", F.lit(name).alias("what")) for name, df in flags.items()]
    every = rows[0]
    for row in rows[1:]:
        every = every.unionByName(row)
    changes = store("changes", every.groupBy("target_id").agg(
        *[F.bool_or(F.col("what") == name).alias(name) for name in flags]))
    return Refresh({"seeds": seeds, "neighbours": neighbours, "candidates": candidates,
                    "recommendations": recommendations}, changes, rescored)
