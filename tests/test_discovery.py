"""Graph, factor and tag-suggestion jobs checked by brute force and held-out data."""

from __future__ import annotations

from collections import defaultdict
from tuneflow.sources.tables import valid_listens


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, s in edges:
        a, b = find(("u", u)), find(("s", s))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    result = {}
    for nodes in members.values():
        songs = [n[1] for n in nodes if n[0] == "s"]
        users = [n[1] for n in nodes if n[0] == "u"]
        label = min(songs, key=lambda s: s.encode("utf-8"))
        for u in users:
            result[u] = (label, len(users))
    return result


def test_components_on_built_graph(spark):
    # Two communities joined by nothing, plus an isolated listener; ids made up.
    rows = [("u1", "s2", 1), ("u2", "s2", 3), ("u2", "s1", 1), ("u3", "s9", 2),
            ("u4", "s8", 1), ("u4", "s9", 1), ("u5", "s7", None), ("u6", None, 4)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint")
    from tuneflow.operators.graph import connected_components
    got = {r.user_id: (r.component, r.n_listeners)
           for r in connected_components(valid_listens(df)).collect()}
    assert got == {"u1": ("s1", 2), "u2": ("s1", 2), "u3": ("s8", 2), "u4": ("s8", 2)}


def test_long_chains_of_listeners_converge(spark):
    # Made up: listener i played songs i and i + 1, which makes one chain of 500 songs.
    rows = [(f"u{i:03}", f"s{i + k:03}", 1) for i in range(499) for k in (0, 1)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint")
    from tuneflow.operators.graph import connected_components
    assert {(r.component, r.n_listeners) for r in connected_components(df).collect()} == {("s000", 499)}


def test_walk_passes_through_a_hit_song(spark):
    # Made up: 20,000 listeners share one song, and each has another song of their own.
    from tuneflow.operators.graph import personalised_rank
    valid = spark.range(20_000).selectExpr(
        "concat('u', id) user_id", "explode(array('hit', concat('own', id % 50))) song_id",
        "if(song_id = 'hit' and id = 7, 5000000000, 1) play_count")
    valid = valid.where("user_id != 'u0' or song_id = 'hit'")
    targets = spark.createDataFrame([("u0",), ("unknown",)], "target_id string")
    scores = {r.song_id: r.score for r in personalised_rank(valid, targets).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-9
    assert len(scores) == 51
    assert max(scores[s] for s in scores if s != "hit") < 0.05


def test_walk_scores_match_the_exact_walk(spark):
    # Made-up plays of four listeners.
    import numpy as np

    from tuneflow.operators.graph import personalised_rank
    plays = np.array([[5, 1, 0, 0], [0, 3, 9, 0], [0, 0, 1, 40], [2, 0, 0, 1]])
    rows = [(f"u{i}", f"s{j}", int(n)) for (i, j), n in np.ndenumerate(plays) if n]
    df = spark.createDataFrame(rows, "user_id string, song_id string, play_count long")
    targets = spark.createDataFrame([("u0",)], "target_id string")
    got = {r.song_id: r.score for r in personalised_rank(df, targets, walkers=20_000).collect()}
    weight = np.log1p(plays)
    to_song, to_user = weight / weight.sum(1, keepdims=True), (weight / weight.sum(0)).T
    at, total = np.array([1.0, 0, 0, 0]), np.zeros(4)
    for step in range(12):
        total += at @ to_song * 0.85 ** (2 * step)
        at = at @ to_song @ to_user
    for j, score in enumerate(total / total.sum()):
        assert abs(got[f"s{j}"] - score) < 0.01
