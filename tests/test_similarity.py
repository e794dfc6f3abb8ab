"""Similar songs by tags against a comparison of all pairs."""

from __future__ import annotations

import math
import os
import random

import pytest
from folders import data_root
from tuneflow.plans import recommender_jobs


def by_hand(rows, k=10):
    """The ``k`` largest similarities of every song, from all pairs."""
    tags = {}
    for song, row in rows:
        tags.setdefault(song, set()).update(row)
    carried = {}
    for song, row in tags.items():
        for tag in row:
            carried.setdefault(tag, set()).add(song)
    square = {tag: math.log(len(tags) / len(songs)) ** 2 for tag, songs in carried.items()}
    total = {song: sum(square[tag] for tag in row) for song, row in tags.items()}
    exact, best = {}, {}
    for song, row in tags.items():
        others = set().union(*(carried[tag] for tag in row if square[tag])) - {song} if row else set()
        for other in others:
            exact[song, other] = (sum(square[tag] for tag in row & tags[other])
                                  / math.sqrt(total[song] * total[other]))
        best[song] = sorted((exact[song, other] for other in others), reverse=True)[:k]
    return exact, best


def check(got, rows):
    exact, best = by_hand(rows)
    lists = {}
    for r in got:
        assert abs(r.similarity - exact[r.song_id, r.other_song_id]) < 1e-12
        lists.setdefault(r.song_id, []).append((r.rank, r.similarity))
    for song, wanted in best.items():
        found = sorted(lists.get(song, []))
        assert [rank for rank, _ in found] == list(range(1, len(wanted) + 1))
        assert [s for _, s in found] == pytest.approx(wanted, abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_all_pairs(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = [tuple(r) for r in recommender_jobs.remap_track_tags(spark, folder).collect()]
    check(recommender_jobs.similar_songs_by_tags(spark, folder).collect(), rows)
