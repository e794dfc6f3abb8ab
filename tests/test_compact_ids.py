"""Jobs that move ids many times move numbers instead."""

from __future__ import annotations

from tuneflow.operators import graph, profiling
from tuneflow.plans import recommend

# Made-up plays: u1 and u2 share a song, u3 is on its own.
PLAYS = [("u1", "s2", 3), ("u1", "s1", 5), ("u2", "s2", 1), ("u2", "s3", 1), ("u2", "s3", 1), ("u3", "s4", 1)]


def _plays(spark):
    return spark.createDataFrame(PLAYS, "user_id string, song_id string, play_count bigint")


def test_components_are_searched_on_numbers(spark, monkeypatch):
    search, types = graph.component_labels, []

    def seen(links):
        types.extend(kind for _, kind in links.dtypes)
        return search(links)

    monkeypatch.setattr(graph, "component_labels", seen)
    found = sorted(map(tuple, graph.connected_components(_plays(spark)).collect()))
    assert found == [("u1", "s1", 2), ("u2", "s1", 2), ("u3", "s4", 1)]
    assert types == ["bigint", "bigint"]


def test_favourite_pairs_are_counted_on_numbers(spark, monkeypatch):
    cut, types = profiling.top_k, []

    def seen(df, *args, **options):
        types.append(dict(df.dtypes)["song_id"])
        return cut(df, *args, **options)

    monkeypatch.setattr(profiling, "top_k", seen)
    found = sorted(map(tuple, profiling.favourite_song_pairs(_plays(spark)).collect()))
    assert found == [("s1", "s2", 1, 1), ("s2", "s1", 1, 2), ("s2", "s3", 1, 1), ("s3", "s2", 1, 1)]
    assert types[-1] == "bigint"


def test_names_of_targets_are_looked_up_in_a_table_of_their_own(spark):
    users = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "user_id string, number long")
    targets = spark.createDataFrame([("b",), ("b",), ("x",)], "target_id string")
    assert [tuple(r) for r in recommend._target_numbers(targets, users).collect()] == [("b", 2)]
