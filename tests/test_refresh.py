"""Renewing recommendations after one more play file, and why a song was recommended."""

from __future__ import annotations

import pytest
from oracle import bag
from tuneflow.plans import incremental
from tuneflow.plans import recommend as rec
from tuneflow.plans.landing_jobs import UPSERT_PLAY_COUNTS_FROM_LINES_SQL
from tuneflow.plans.recommender_jobs import TOP_RECOMMENDATIONS_SQL
from tuneflow.session import new_run_dir, table_store

PARAMS = rec.RecommenderParams(n_seeds=3, n_neighbours=4, n_songs=2, n_results=5, hot_song_rows=6,
                               max_hot_songs=1)


def _plays(spark, changes=()):
    """Thirty listeners in three circles with a hit in common; ``changes`` overrule counts."""
    counts = {(f"u{u:02}", f"s{u % 3}{(u + k) % 7}"): 1 + (u * k) % 5
              for u in range(30) for k in range(4)}
    counts |= {(f"u{u:02}", "hit"): 1 + u % 4 for u in range(0, 30, 2)}
    counts |= dict(changes)
    return spark.createDataFrame([(u, s, n) for (u, s), n in counts.items()],
                                 "user_id string, song_id string, play_count bigint")


@pytest.mark.parametrize("changes", [
    {("u03", "s01"): 9},
    {("u04", "hit"): 50, ("u05", "hit"): 1, ("new", "s01"): 3, ("u29", "unheard of"): 8},
])
def test_refreshed_stages_equal_a_full_run(spark, changes):
    before, after = _plays(spark), _plays(spark, changes)
    targets = spark.createDataFrame([(f"u{u:02}",) for u in range(0, 30, 3)] + [("new",)],
                                    "target_id string")
    song_tags = spark.createDataFrame(
        [(f"s{c}{i}", [f"circle {c}", f"tag {i % 3}"]) for c in range(3) for i in range(6)],
        "song_id string, tags array<string>")

    def store():
        return table_store(spark, new_run_dir(spark, "test"))

    old = incremental.full_state(before, targets, song_tags, store(), PARAMS)
    new = incremental.refresh_stages(old, before, after, targets, song_tags, store(), PARAMS)
    full = incremental.full_state(after, targets, song_tags, store(), PARAMS)
    for name, columns in incremental.STATE.items():
        assert bag(new.state[name].select(*columns).collect()) == bag(full[name].collect()), name
    named = {row.target_id for row in new.changes.collect()}
    assert {row.target_id for row in new.rescored.collect()} <= named
    assert 0 < len(named) < targets.count()


def test_a_missing_play_stops_the_refresh(spark):
    before = _plays(spark)
    with pytest.raises(Exception, match="a play has gone"):
        incremental.changed_plays(before, before.where("song_id != 'hit'")).collect()
