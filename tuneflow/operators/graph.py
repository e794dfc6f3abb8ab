"""Graph algorithms on the listener-song play graph, as iterated DataFrame joins.

The graph is bipartite: listeners on one side, songs on the other, an edge for
every valid listen row.  Each iteration is a join of the current state with the
edge list followed by a grouped aggregate; the state is written to the
session's shared folder every iteration and read back, so lineage stays short
and a lost executor only recomputes the last step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneflow.operators.ordering import from_numbers, order_numbers, to_numbers
from tuneflow.session import materialise

SONGS_FROM = 1 << 62  # below zero, where the numbers of songs start
PART_EDGES = 10_000  # edges of one node that are summed up in one go


def connected_components(valid: DataFrame) -> DataFrame:
    """``(user_id, component, n_listeners)`` for every listener.

    ``component`` is the smallest song id (byte order) in the listener's
    connected component.
    """
    songs = materialise(order_numbers(valid, "song_id"), "song_numbers")
    users = materialise(order_numbers(valid, "user_id"), "user_numbers")
    # Songs get negative numbers, so that each of them sorts before every listener.
    songs = songs.withColumn("number", F.col("number") - F.lit(SONGS_FROM))
    links = to_numbers(to_numbers(valid.select("user_id", "song_id"), "song_id", songs),
                       "user_id", users)
    labels = component_labels(links.select(F.col("song_id").alias("a"), F.col("user_id").alias("b")))
    labels = labels.where("node >= 0").select(F.col("node").alias("user_id"), "component")
    sizes = from_numbers(labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_listeners"))
                         .withColumn("song_id", F.col("component")), "song_id", songs)
    return (from_numbers(labels.join(sizes, "component"), "user_id", users)
            .select("user_id", F.col("song_id").alias("component"), "n_listeners"))


def personalised_rank(valid: DataFrame, targets: DataFrame, restart: float = 0.15,
                      walkers: int = 1000, rounds: int = 12, seed: int = 17) -> DataFrame:
    """Random walk with restarts from each target: ``(target_id, song_id, score)``.

    Every target sends out ``walkers`` walkers.  In each round a walker moves from
    its listener to one of the listener's songs and on to one of that song's
    listeners.  Edges are picked with probability proportional to the logarithm
    of their plays, so that one huge count can't swallow a song.  Instead of
    sending walkers back, a visit counts as much as the probability that no move
    so far was a restart; scores of a target add up to 1.  The rounds left out
    would weigh ``(1 - restart) ** (2 * rounds)`` in all, 2 % by default.

    No edge is too weak to be followed, and the work per target does not depend
    on how many listeners a song has.  Reruns agree.
    """
    plays = (valid.where(F.col("play_count") > 0).groupBy("user_id", "song_id")
             .agg(F.sum(F.col("play_count").cast("double")).alias("plays")))
    # Whole numbers, because their sums do not depend on the order of rows.
    edges = materialise(plays.select(
        "user_id", "song_id", F.round(1000 * F.log1p("plays")).cast("long").alias("w")), "edges")
    listeners, songs = _node_sizes(edges, "user"), _node_sizes(edges, "song")
    edges = edges.join(listeners, "user_id").join(songs, "song_id")
    to_song = materialise(_slots(edges, "user", "song"), "to_song")
    to_listener = materialise(_slots(edges, "song", "user"), "to_listener")

    def move(state: DataFrame, slots: DataFrame, node: str, step: int) -> DataFrame:
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), "target_id", "walker"),
                      F.col(f"{node}_total"))
        drawn = state.withColumn("draw", draw).select(
            "target_id", "walker", "draw", f"{node}_id",
            F.expr(f"draw div {node}_width").alias("slot"))
        return drawn.join(slots, [f"{node}_id", "slot"]).where("draw >= low and draw < high")

    at = targets.join(listeners, F.col("target_id") == F.col("user_id")).withColumn(
        "walker", F.explode(F.sequence(F.lit(1), F.lit(walkers))))
    visits = []
    for number in range(rounds):
        at_song = move(at, to_song, "user", 2 * number).select(
            "target_id", "walker", "song_id", "song_total", "song_width")
        at_song = materialise(at_song, "walk_songs")
        visits.append(at_song.groupBy("target_id", "song_id").agg(
            (F.count(F.lit(1)) * (1 - restart) ** (2 * number)).alias("score")))
        at = move(at_song, to_listener, "song", 2 * number + 1)
    whole = walkers * sum((1 - restart) ** (2 * number) for number in range(rounds))
    return reduce(DataFrame.unionByName, visits).groupBy("target_id", "song_id").agg(
        (F.sum("score") / whole).alias("score"))


def _node_sizes(edges: DataFrame, node: str) -> DataFrame:
    """Total weight, number and mean weight of each node's edges."""
    return edges.groupBy(f"{node}_id").agg(
        F.sum("w").alias(f"{node}_total"), F.count(F.lit(1)).alias(f"{node}_edges"),
        F.expr("sum(w) div count(1)").alias(f"{node}_width"))


def _slots(edges: DataFrame, node: str, other: str) -> DataFrame:
    """The edges of each node laid end to end and cut into slots of the mean weight.

    A number below the node's total weight then picks an edge with one look into
    one slot, which holds few edges.  The running sum over a node's edges is taken
    in parts of about ``PART_EDGES``, so a hit song is spread over many tasks.
    """
    key, to = f"{node}_id", f"{other}_id"
    parts = edges.withColumn("part", F.pmod(
        F.xxhash64(to), F.expr(f"{node}_edges div {PART_EDGES} + 1")))
    ends = parts.groupBy(key, "part").agg(F.sum("w").alias("part_w")).select(
        key, "part", (F.sum("part_w").over(Window.partitionBy(key).orderBy("part"))
                      - F.col("part_w")).alias("before"))
    inside = F.sum("w").over(Window.partitionBy(key, "part").orderBy(to))
    laid = parts.join(ends, [key, "part"]).withColumn("high", F.col("before") + inside).withColumn(
        "low", F.col("high") - F.col("w"))
    return laid.select(key, to, "low", "high", f"{other}_total", f"{other}_width", F.explode(
        F.expr(f"sequence(low div {node}_width, (high - 1) div {node}_width)")).alias("slot"))


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``: the smallest node it is joined to.

    Alternates two steps until the links stay the same.  First every node hands
    its larger neighbours to the smallest node around it, then its smaller ones
    and itself.  Links so turn into stars around the smallest node of each
    component, and the rounds grow with the logarithm of the longest chain.
    """
    def summary(edges: DataFrame) -> tuple:
        mark = F.xxhash64("high", "low")
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mark)).first())

    def stored(edges: DataFrame, label: str) -> DataFrame:
        return materialise(edges.where("high != low").distinct(), label)

    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")),
                   "links")
    before, now = None, summary(edges)
    while now != before:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        outer = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("high"), F.least("m", "u").alias("low")))
        edges = stored(outer, "outer_links")
        lowest = edges.groupBy("high").agg(F.min("low").alias("m"))
        inner = (edges.join(lowest, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .union(lowest.select("high", F.col("m").alias("low"))))
        edges = stored(inner, "inner_links")
        before, now = now, summary(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
