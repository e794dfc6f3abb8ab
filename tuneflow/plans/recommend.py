"""The tag-affinity recommender as one lazy Spark plan.

For every target listener t:

1. seeds: t's ``n_seeds`` most-played listen rows;
2. overlap: for every listener u, the number of (seed row, listen row) pairs on
   the same song, the raw similarity (t itself included unless excluded);
3. neighbours: the ``n_neighbours`` listeners with the largest overlap;
4. candidates: each neighbour's ``n_songs`` most-played listen rows;
5. vocabulary: the distinct tags among the first ``n_tags`` tags of every tag
   row of every candidate song;
6. score(t, s) for each distinct candidate song s: the sum of t's own tag
   counts over the distinct tags of s that are in t's vocabulary (0 if none);
7. recommendations: the ``n_results`` best-scoring candidates.

Ties always fall to the larger id, so every cut is deterministic.  Carrying
``target_id`` through every step serves any number of targets at once, and a
multi-target run equals the union of single-target runs.

The scoring rule in step 6 is this library's definition of tag affinity: the
product of the song-by-tag 0/1 matrix and the tag-by-listener count matrix,
evaluated only on candidate pairs so the full song-by-listener product is never
built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneflow.functions.lists import head
from tuneflow.operators.aggregations import user_tag_counts
from tuneflow.operators.common_songs import pairs_in_common, song_lists
from tuneflow.operators.joins import candidate_tags, co_listeners
from tuneflow.operators.ordering import from_numbers, order_numbers, to_numbers
from tuneflow.operators.ranking import top_k
from tuneflow.session import materialise
from tuneflow.sources.tables import valid_listens

# Order of a listener's plays: most played first, ties to the larger song id.
PLAY_ORDER = ("play_count", "song_id")


@dataclass(frozen=True)
class RecommenderParams:
    """The limits of each stage."""

    n_seeds: int = 20
    n_neighbours: int = 100
    n_songs: int = 5
    n_tags: int = 5
    n_results: int = 20
    # Songs with at least this many listen rows, up to ``max_hot_songs`` of the
    # most played, take the hot path of the neighbour search; None joins every
    # seed song with all its listeners.
    hot_song_rows: int | None = 1000
    max_hot_songs: int = 32


DEFAULTS = RecommenderParams()


def seed_songs(listens: DataFrame, targets: DataFrame, k: int = DEFAULTS.n_seeds) -> DataFrame:
    """Each target's ``k`` most-played valid listen rows.

    ``targets`` has one ``target_id`` column.  Returns
    ``(target_id, song_id, play_count, rank)``; repeated listen rows are kept,
    so one song can fill two seed places.
    """
    plays = valid_listens(listens)
    mine = targets.select("target_id").join(
        plays.withColumnRenamed("user_id", "target_id"), "target_id")
    return top_k(mine, PLAY_ORDER, k, group_by=["target_id"]).select(
        "target_id", "song_id", "play_count", "rank")


def seed_co_listeners(listens: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every listener of a seed song, once per seed row and listen row."""
    return co_listeners(valid_listens(listens), seeds)


def co_listener_overlap(listens: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(target_id, user_id, overlap)``: matching seed and listen row pairs."""
    wanted = valid_listens(listens).join(seeds.select("song_id").distinct(), "song_id", "left_semi")
    return pairs_in_common(song_lists(seeds, "target_id"), song_lists(wanted, "user_id")).drop("hot")


def top_neighbours(overlap: DataFrame, k: int = DEFAULTS.n_neighbours,
                   exclude_self: bool = False) -> DataFrame:
    """Each target's ``k`` listeners with the largest overlap, ties to the larger id.

    Without a ``target_id`` column the cut is global: ``(user_id, overlap, rank)``.
    """
    if "target_id" not in overlap.columns:
        return top_k(overlap.select("user_id", "overlap"), ("overlap", "user_id"), k)
    if exclude_self:
        overlap = overlap.where(F.col("user_id") != F.col("target_id"))
    return top_k(overlap, ("overlap", "user_id"), k, group_by=["target_id"]).select(
        "target_id", "user_id", "overlap", "rank")


def similar_users(listens: DataFrame, targets: DataFrame,
                  n_seeds: int = DEFAULTS.n_seeds,
                  n_neighbours: int = DEFAULTS.n_neighbours,
                  exclude_self: bool = False,
                  hot_song_rows: int | None = DEFAULTS.hot_song_rows,
                  max_hot_songs: int = DEFAULTS.max_hot_songs) -> DataFrame:
    """Seeds, overlap and neighbours in one plan: ``(target_id, user_id, overlap, rank)``.

    With ``hot_song_rows`` set, the most played songs (see ``overlap_parts``)
    take the hot-song path of ``split_neighbours``; ``None`` joins every seed
    song with all its listeners.  Both give the same rows.
    """
    seeds = seed_songs(listens, targets, n_seeds)
    if hot_song_rows is None:
        return top_neighbours(co_listener_overlap(listens, seeds), n_neighbours, exclude_self)
    return split_neighbours(listens, seeds, n_neighbours, exclude_self, hot_song_rows,
                            max_hot_songs)


@dataclass(frozen=True)
class OverlapParts:
    """The overlap of targets and listeners in two halves, split at the hot songs.

    A listener who shares an ordinary song with a target is met by ``song_lists``.  The
    overlap with any other is hot(signature of t, profile of u), 0 if absent.
    """

    song_lists: tuple[DataFrame, DataFrame]  # of targets and listeners, for ``pairs_in_common``
    signatures: DataFrame  # (target_id, sig): which hot songs the target has as seeds, how often
    profiles: DataFrame  # (user_id, profile): which hot songs the listener played, how often
    matches: DataFrame  # (sig, profile, hot, members): overlap through hot songs, listeners it holds for

    @property
    def plain(self) -> DataFrame:
        """``(target_id, user_id, overlap, hot)`` of all who share an ordinary song."""
        return pairs_in_common(*self.song_lists)


def overlap_parts(listens: DataFrame, seeds: DataFrame,
                  hot_song_rows: int = DEFAULTS.hot_song_rows,
                  max_hot_songs: int = DEFAULTS.max_hot_songs) -> OverlapParts:
    """The overlap, without listing the audience of a hot song.

    Hot songs are the ``max_hot_songs`` most played songs among those with at
    least ``hot_song_rows`` listen rows.  Few hot songs keep the numbers of
    signatures and profiles small; every other song takes the ordinary path, so
    the bound decides only which path a song takes, never the result.

    Targets with equal hot seeds share a signature and listeners with equal hot
    plays a profile, so the hot songs cost one row per signature and profile,
    however many listeners they have.
    """
    plays = valid_listens(listens).select("user_id", "song_id")
    weights = materialise(
        seeds.groupBy("target_id", "song_id").agg(F.count(F.lit(1)).alias("w")), "weights")
    song_rows = (plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= hot_song_rows))
    hot = materialise(top_k(song_rows, ("n", "song_id"), max_hot_songs).select(
        "song_id", (F.col("rank") - 1).cast("int").alias("place")), "hot_songs")
    hot_plays = (plays.join(hot, "song_id").groupBy("user_id", "song_id")
                 .agg(F.count(F.lit(1)).alias("m")))
    signatures, sig_songs = _grouped_by_songs(weights.join(hot, "song_id"), "target_id", "w", "sig")
    profiles, profile_songs = _grouped_by_songs(hot_plays, "user_id", "m", "profile")
    matches = materialise(
        sig_songs.join(profile_songs.withColumnRenamed("profile_size", "members"), "song_id")
        .groupBy("sig", "profile")
        .agg(F.sum(F.col("w") * F.col("m")).alias("hot"), F.first("members").alias("members")),
        "hot_overlap")
    wanted = weights.select("song_id").union(hot.select("song_id")).distinct()
    repeated = weights.select("target_id", F.explode(F.array_repeat("song_id", F.col("w").cast("int")))
                              .alias("song_id"))
    lists = (song_lists(repeated, "target_id", hot),
             song_lists(plays.join(wanted, "song_id", "left_semi"), "user_id", hot))
    return OverlapParts(lists, signatures, profiles, matches)


def _grouped_by_songs(rows: DataFrame, owner: str, count: str,
                      name: str) -> tuple[DataFrame, DataFrame]:
    """Number the distinct song sets of ``rows`` (``owner``, ``song_id``, ``count``).

    Returns ``(owner, name)`` and ``(name, <name>_size, song_id, count)``: which
    set each owner has, and the songs of each set with its number of owners.
    """
    songs = F.array_sort(F.collect_list(F.struct("song_id", count))).alias("songs")
    owned = materialise(rows.groupBy(owner).agg(songs), f"{name}_songs")
    # Stored, so the numbers stay what they are when a lost task runs again.
    sets = materialise(owned.groupBy("songs").agg(F.count(F.lit(1)).alias(f"{name}_size"))
                       .withColumn(name, F.monotonically_increasing_id()), f"{name}_sets")
    return (owned.join(sets, "songs").select(owner, name),
            sets.select(name, f"{name}_size", F.inline("songs")))


def overlap_histogram(listens: DataFrame, seeds: DataFrame,
                      hot_song_rows: int = DEFAULTS.hot_song_rows,
                      max_hot_songs: int = DEFAULTS.max_hot_songs) -> DataFrame:
    """``(target_id, overlap, n_users)``: how many co-listeners share 1, 2, ... seed rows.

    Exact, without listing every (target, co-listener) pair.  Listeners met
    through ordinary songs are counted per target with their full overlap; a
    signature's histogram over all listeners of its hot songs is computed once,
    and each target subtracts the entries of its own plain co-listeners, who
    were already counted with their full overlap.
    """
    users, songs = _id_numbers(listens, seeds)
    asking = _target_numbers(seeds, users)
    seeds = to_numbers(to_numbers(seeds, "song_id", songs), "target_id", asking)
    parts = overlap_parts(_numbered_plays(listens, users, songs), seeds, hot_song_rows,
                          max_hot_songs)
    met = materialise(parts.plain.groupBy("target_id", "overlap", "hot")
                      .agg(F.count(F.lit(1)).alias("n")), "met")
    direct = met.select("target_id", "overlap", "n")
    correction = met.where(F.col("hot") > 0).select(
        "target_id", F.col("hot").alias("overlap"), -F.col("n"))
    shared = (parts.signatures.join(parts.matches.groupBy("sig", F.col("hot").alias("overlap"))
                                    .agg(F.sum("members").alias("n")), "sig")
              .select("target_id", "overlap", "n"))
    counts = (direct.union(correction).union(shared)
              .groupBy("target_id", "overlap").agg(F.sum("n").alias("n_users"))
              .where(F.col("n_users") > 0))
    return (from_numbers(counts, "target_id", asking)
            .select("target_id", F.col("overlap").cast("bigint").alias("overlap"),
                    F.col("n_users").cast("bigint").alias("n_users")))


def best_by_hot_songs(parts: OverlapParts, k: int) -> DataFrame:
    """Each signature's ``k`` best listeners by hot songs alone: ``(sig, user_id, hot)``.

    Profiles are taken from the highest overlap down until those above hold ``k``
    listeners, and of each profile only the ``k`` largest ids can matter.
    """
    above = (Window.partitionBy("sig").orderBy(F.desc("hot"))
             .rangeBetween(Window.unboundedPreceding, -1))
    needed = (parts.matches.withColumn("above", F.coalesce(F.sum("members").over(above), F.lit(0)))
              .where(F.col("above") < k).select("sig", "profile", "hot"))
    members = top_k(parts.profiles, ("user_id",), k, group_by=["profile"]).drop("rank")
    return top_k(needed.join(members, "profile"), ("hot", "user_id"), k, group_by=["sig"]).select(
        "sig", "user_id", "hot")


def split_neighbours(listens: DataFrame, seeds: DataFrame, k: int = DEFAULTS.n_neighbours,
                     exclude_self: bool = False,
                     hot_song_rows: int = DEFAULTS.hot_song_rows,
                     max_hot_songs: int = DEFAULTS.max_hot_songs) -> DataFrame:
    """Exact top-``k`` neighbours without joining a hit song's audience per target.

    Listeners who share an ordinary song with the target get their exact overlap.
    Any other listener has the overlap through hot songs alone, which depends on
    the target's signature only.  If such a listener is not among the best ``k``
    of the signature, ``k`` listeners rank above it by hot songs alone, and their
    true overlaps are no smaller.  So the top ``k`` of both lists together is the
    exact answer.
    """
    if dict(listens.dtypes)["user_id"] == "string":
        users, songs = _id_numbers(listens, seeds)
        asking = _target_numbers(seeds, users)
        found = split_neighbours(
            _numbered_plays(listens, users, songs),
            to_numbers(to_numbers(seeds, "song_id", songs), "target_id", asking),
            k, exclude_self, hot_song_rows, max_hot_songs)
        return from_numbers(from_numbers(found, "user_id", users), "target_id", asking)
    parts = overlap_parts(listens, seeds, hot_song_rows, max_hot_songs)
    from_plain = pairs_in_common(*parts.song_lists, best=k, exclude_self=exclude_self).drop("hot")
    # One more per signature when the target itself is to be left out.
    best_hot = best_by_hot_songs(parts, k + 1 if exclude_self else k)
    from_hot = parts.signatures.join(best_hot, "sig").select(
        "target_id", "user_id", F.col("hot").cast("bigint").alias("overlap"))
    # Those who share an ordinary song as well can be on both lists, the larger overlap is
    # theirs.  Each list is cut first, so that few pairs have to be compared.
    candidates = (top_neighbours(from_plain, k, exclude_self).drop("rank").union(from_hot)
                  .groupBy("target_id", "user_id").agg(F.max("overlap").alias("overlap")))
    return top_neighbours(candidates, k, exclude_self)


def _id_numbers(listens: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers that keep the order of ids, for all users (targets too) and all songs."""
    users = listens.select("user_id").union(targets.select("target_id"))
    songs = listens.select("song_id").where("song_id is not null")
    return (materialise(order_numbers(users, "user_id"), "user_numbers"),
            materialise(order_numbers(songs, "song_id"), "song_numbers"))


def _numbered_plays(listens: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """The listen rows that name a song, with numbers for ids.

    Users come first: their ids are longer, and rows of one user often lie together and
    then take little room in the only shuffle that has both ids.
    """
    plays = listens.where("song_id is not null").select("user_id", "song_id", "play_count")
    return materialise(to_numbers(to_numbers(plays, "user_id", users), "song_id", songs), "plays")


def _target_numbers(targets: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of ``users`` for the targets, a far smaller table to look names up in."""
    wanted = targets.select(F.col("target_id").alias("user_id")).distinct()
    return materialise(users.join(wanted, "user_id", "left_semi"), "target_numbers")


def candidate_songs(listens: DataFrame, neighbours: DataFrame,
                    k: int = DEFAULTS.n_songs) -> DataFrame:
    """Each neighbour's ``k`` most-played listen rows, for that neighbour's target.

    The listens are cut to the neighbours (a semi-join) and to each one's top
    ``k`` before meeting the neighbour list, so a listener who neighbours many
    targets is ranked once.  ``(target_id, user_id, song_id, play_count, rank)``.
    """
    plays = valid_listens(listens)
    users = neighbours.select("user_id").distinct()
    best = top_k(plays.join(users, "user_id", "left_semi"), PLAY_ORDER, k,
                 group_by=["user_id"])
    return (neighbours.select("target_id", "user_id").join(best, "user_id")
            .select("target_id", "user_id", "song_id", "play_count", "rank"))


def candidate_tag_bag(candidates: DataFrame, song_tags: DataFrame,
                      n_tags: int = DEFAULTS.n_tags) -> DataFrame:
    """``(target_id, tag)`` for the first tags of every candidate occurrence, repeats kept."""
    return candidate_tags(candidates, song_tags, n_tags)


def tag_vocabulary(candidates: DataFrame, song_tags: DataFrame,
                   n_tags: int = DEFAULTS.n_tags) -> DataFrame:
    """The distinct ``(target_id, tag)`` of a neighbourhood's candidate songs.

    Equal to de-duplicating ``candidate_tag_bag``, but candidates and tag heads
    are made distinct first, so repeated candidates never multiply rows.
    """
    pairs = candidates.select("target_id", "song_id").distinct()
    heads = (song_tags.select("song_id", F.explode(head("tags", n_tags)).alias("tag"))
             .distinct())
    return pairs.join(heads, "song_id").select("target_id", "tag").distinct()


def neighbourhood_vocabulary(listens: DataFrame, neighbours: DataFrame, song_tags: DataFrame,
                             n_songs: int = DEFAULTS.n_songs,
                             n_tags: int = DEFAULTS.n_tags) -> DataFrame:
    """From neighbours straight to each target's distinct candidate tags.

    Candidate songs (each neighbour's ``n_songs`` most-played rows) and the
    first ``n_tags`` tags of their tag rows, made distinct per target.
    """
    return tag_vocabulary(candidate_songs(listens, neighbours, n_songs), song_tags, n_tags)


def target_tag_counts(listens: DataFrame, targets: DataFrame, song_tags: DataFrame) -> DataFrame:
    """Tag counts of the targets only: ``(target_id, tag, tag_count)``."""
    plays = valid_listens(listens).join(
        targets.select(F.col("target_id").alias("user_id")), "user_id", "left_semi")
    return user_tag_counts(plays, song_tags).withColumnRenamed("user_id", "target_id")


def song_tag_sets(song_tags: DataFrame) -> DataFrame:
    """The distinct tags of every song over all its tag rows: ``(song_id, tag_set)``."""
    return (song_tags.select("song_id", F.explode("tags").alias("tag")).distinct()
            .groupBy("song_id").agg(F.collect_list("tag").alias("tag_set")))


def taste_weights(tag_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each target's counts of its own vocabulary tags as one map: ``(target_id, weights)``."""
    return (vocabulary.join(tag_counts, ["target_id", "tag"])
            .groupBy("target_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("tag", "tag_count")))
                 .alias("weights")))


def score_candidates(candidates: DataFrame, song_tags: DataFrame,
                     tag_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(target_id, song_id, score)`` for every distinct candidate pair.

    ``tag_counts`` is ``(target_id, tag, tag_count)``.  Each target's weights
    (its counts of its own vocabulary tags) become one map, whose size is
    bounded by the vocabulary; each song's distinct tags become one array.  A
    pair's score is then a sum of map lookups over the song's tags, so pairs are
    never multiplied out by tags.  Songs without
    tags and targets without weights score 0.
    """
    pairs = candidates.select("target_id", "song_id").distinct()
    score = F.aggregate(
        F.coalesce("tag_set", F.array()), F.lit(0).cast("bigint"),
        lambda acc, tag: acc + F.coalesce(F.try_element_at("weights", tag), F.lit(0)))
    return (pairs.join(song_tag_sets(song_tags), "song_id", "left")
            .join(taste_weights(tag_counts, vocabulary), "target_id", "left")
            .select("target_id", "song_id", score.cast("bigint").alias("score")))


def explain_recommendations(stages: dict[str, DataFrame], song_tags: DataFrame) -> DataFrame:
    """Why each song was recommended: the recommendations with ``tags, points, n_neighbours``.

    ``stages`` come from ``recommendation_stages``.  ``tags`` are the song's tags that
    earned points, most points first (ties to the larger tag), and ``points`` what
    each earned; they add up to the score, and are empty for a score of 0.
    ``n_neighbours`` is the number of similar listeners who brought the song in.
    """
    recommended = stages["recommendations"]
    supporters = (stages["candidates"]
                  .join(recommended.select("target_id", "song_id"), ["target_id", "song_id"],
                        "left_semi")
                  .select("target_id", "song_id", "user_id").distinct()
                  .groupBy("target_id", "song_id").agg(F.count(F.lit(1)).alias("n_neighbours")))
    weights = taste_weights(stages["tag_counts"], stages["vocabulary"])
    earned = F.transform(
        F.filter("tag_set", lambda tag: F.try_element_at("weights", tag).isNotNull()),
        lambda tag: F.struct(F.try_element_at("weights", tag).alias("points"), tag.alias("tag")))
    nothing = F.array().cast("array<struct<points:bigint,tag:string>>")
    earned = F.sort_array(F.coalesce(earned, nothing), asc=False)
    return (recommended.join(supporters, ["target_id", "song_id"])
            .join(song_tag_sets(song_tags), "song_id", "left").join(weights, "target_id", "left")
            .withColumn("earned", earned)
            .select("target_id", "song_id", "score", "rank", F.col("earned.tag").alias("tags"),
                    F.col("earned.points").alias("points"), "n_neighbours"))


def exclude_heard(scores: DataFrame, listens: DataFrame) -> DataFrame:
    """Drop (target, song) pairs the target has any listen row for, whatever its count."""
    heard = (listens.where(F.col("song_id").isNotNull())
             .select(F.col("user_id").alias("target_id"), "song_id"))
    return scores.join(heard, ["target_id", "song_id"], "left_anti")


def top_recommendations(scores: DataFrame, k: int = DEFAULTS.n_results) -> DataFrame:
    """Each target's ``k`` best-scoring songs, ties to the larger song id."""
    return top_k(scores, ("score", "song_id"), k, group_by=["target_id"]).select(
        "target_id", "song_id", "score", "rank")


def recommendation_stages(listens: DataFrame, targets: DataFrame, song_tags: DataFrame,
                          params: RecommenderParams = DEFAULTS,
                          exclude_self: bool = False,
                          exclude_heard_songs: bool = False,
                          store=None) -> dict[str, DataFrame]:
    """Every stage of the recommender for ``targets``, by name.

    All stages are worked out with numbers in place of ids and tags, which take far less
    room, and get their names back where they are read.  ``store(name, df) -> df``
    (see ``tuneflow.session.table_store``) keeps what later stages read more than once
    and the ``recommendations``; without it, these stay a lazy plan.
    """
    keep = store or (lambda name, df: materialise(df, name))
    users, songs = _id_numbers(listens, targets)
    tags = materialise(order_numbers(song_tags.select(F.explode("tags").alias("tag")), "tag"),
                       "tag_numbers")
    plays = _numbered_plays(listens, users, songs)
    asking = _target_numbers(targets, users)
    targets = to_numbers(targets.select("target_id"), "target_id", asking)
    song_tags = _numbered_tags(song_tags, songs, tags)

    seeds = keep("seeds", seed_songs(plays, targets, params.n_seeds))
    if params.hot_song_rows is None:
        neighbours = top_neighbours(co_listener_overlap(plays, seeds), params.n_neighbours,
                                    exclude_self)
    else:
        neighbours = split_neighbours(plays, seeds, params.n_neighbours, exclude_self,
                                      params.hot_song_rows, params.max_hot_songs)
    neighbours = keep("neighbours", neighbours)
    candidates = candidate_songs(plays, neighbours, params.n_songs)
    pairs = keep("candidates", candidates.select("target_id", "song_id").distinct())
    vocabulary = tag_vocabulary(pairs, song_tags, params.n_tags)
    tag_counts = target_tag_counts(plays, targets, song_tags)
    scores = score_candidates(pairs, song_tags, tag_counts, vocabulary)
    if exclude_heard_songs:
        scores = exclude_heard(scores, plays)

    numbers = {"target_id": asking, "user_id": users, "song_id": songs, "tag": tags}

    def named(stage: DataFrame) -> DataFrame:
        for column in numbers.keys() & set(stage.columns):
            stage = from_numbers(stage, column, numbers[column])
        return stage

    recommendations = named(top_recommendations(scores, params.n_results))
    return {
        "seeds": named(seeds),
        "neighbours": named(neighbours),
        "candidates": named(candidates),
        "vocabulary": named(vocabulary),
        "tag_counts": named(tag_counts),
        "scores": named(scores),
        "recommendations": store("recommendations", recommendations) if store else recommendations,
    }


def _numbered_tags(song_tags: DataFrame, songs: DataFrame, tags: DataFrame) -> DataFrame:
    """The tag rows of listened songs with numbers for songs and tags, lists in their order."""
    rows = to_numbers(song_tags, "song_id", songs).withColumn("row", F.monotonically_increasing_id())
    rows = materialise(rows, "tag_rows")
    placed = to_numbers(rows.select("song_id", "row", F.posexplode("tags").alias("place", "tag")),
                        "tag", tags)
    lists = F.array_sort(F.collect_list(F.struct("place", "tag")))
    return materialise(placed.groupBy("row", "song_id").agg(lists.alias("tags")).select(
        "song_id", F.col("tags.tag").alias("tags")), "song_tags")


def recommend(listens: DataFrame, targets: DataFrame, song_tags: DataFrame,
              params: RecommenderParams = DEFAULTS, exclude_self: bool = False,
              exclude_heard_songs: bool = False) -> DataFrame:
    """``(target_id, song_id, score, rank)``: each target's recommendations."""
    return recommendation_stages(listens, targets, song_tags, params, exclude_self,
                                 exclude_heard_songs)["recommendations"]
