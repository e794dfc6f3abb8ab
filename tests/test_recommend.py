"""The recommender on a small hand-built example, plus plan and property checks."""

from __future__ import annotations

import os

import pytest
from folders import data_root
from pyspark.sql import functions as F

from tuneflow.operators.joins import remap_ids
from tuneflow.operators.ordering import from_numbers, order_numbers, to_numbers
from tuneflow.plans import recommend as rec
from tuneflow.plans.recommender_jobs import run_report
from tuneflow.session import materialise
from tuneflow.sources.tables import distinct_targets, read_table

PLAYS = [("u1", "s1", 5), ("u1", "s2", 3), ("u1", "s3", 3), ("u2", "s1", 2), ("u2", "s3", 4),
         ("u2", "s4", 9), ("u3", "s3", 1), ("u3", "s5", 7), ("u4", "s6", 8)]
TRACK_TAGS = [("t1", ["rock", "pop"]), ("t2", ["jazz"]), ("t3", ["rock"]),
              ("t4", ["pop", "rock", "folk", "soul", "c#", "jazz"]), ("t5", []),
              ("t6", ["metal"]), ("t7", ["rock", "live"]), ("t9", ["orphan"])]
ID_MAP = [("t1", "s1"), ("t2", "s2"), ("t3", "s3"), ("t4", "s4"), ("t5", "s5"), ("t6", "s6"),
          ("t7", "s3")]


@pytest.fixture(scope="module")
def example(spark):
    plays = spark.createDataFrame(PLAYS, "user_id string, song_id string, play_count bigint")
    tags = spark.createDataFrame(TRACK_TAGS, "track_id string, tags array<string>")
    id_map = spark.createDataFrame(ID_MAP, "track_id string, song_id string")
    targets = spark.createDataFrame([("u1",), ("u9",)], "target_id string")
    song_tags = remap_ids(tags, id_map)
    return plays, targets, song_tags


def test_remap_drops_untagged_and_unmapped(example):
    _, _, song_tags = example
    assert sorted(r.song_id for r in song_tags.collect()) == ["s1", "s2", "s3", "s3", "s4", "s6"]


def test_stages(example):
    plays, targets, song_tags = example
    st = rec.recommendation_stages(plays, targets, song_tags)
    assert [r.song_id for r in st["seeds"].orderBy("rank").collect()] == ["s1", "s3", "s2"]
    assert {(r.user_id, r.overlap) for r in st["neighbours"].collect()} == {
        ("u1", 3), ("u2", 2), ("u3", 1)}
    cands = {(r.user_id, r.rank): r.song_id for r in st["candidates"].collect()}
    assert cands == {("u1", 1): "s1", ("u1", 2): "s3", ("u1", 3): "s2", ("u2", 1): "s4",
                     ("u2", 2): "s3", ("u2", 3): "s1", ("u3", 1): "s5", ("u3", 2): "s3"}
    assert sorted(r.tag for r in st["vocabulary"].collect()) == [
        "c#", "folk", "jazz", "live", "pop", "rock", "soul"]
    assert {(r.tag, r.tag_count) for r in st["tag_counts"].collect()} == {
        ("rock", 3), ("jazz", 1), ("live", 1), ("pop", 1)}
    recs = [(r.song_id, r.score) for r in st["recommendations"].orderBy("rank").collect()]
    assert recs == [("s4", 5), ("s3", 4), ("s1", 4), ("s2", 1), ("s5", 0)]


def test_stages_are_kept_with_numbers_for_ids(example):
    kept = {}
    rec.recommendation_stages(*example, store=lambda name, df: kept.setdefault(name, df))
    for name in ("seeds", "neighbours", "candidates"):
        assert {kind for _, kind in kept[name].dtypes} == {"bigint"}
    assert dict(kept["recommendations"].dtypes)["target_id"] == "string"


def test_numbers_keep_the_order_of_ids(spark):
    ids = ["b", "a", "ab", "é", "Z", "", "b", "10", "9"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    numbers = materialise(order_numbers(df.repartition(4), "id"), "numbers")
    found = [r.id for r in numbers.orderBy("number").collect()]
    assert found == sorted(set(ids), key=lambda i: i.encode())
    back = from_numbers(to_numbers(df, "id", numbers), "id", numbers)
    assert sorted(r.id for r in back.collect()) == sorted(ids)


def test_candidate_tag_bag_keeps_repeats(example):
    plays, targets, song_tags = example
    st = rec.recommendation_stages(plays, targets, song_tags)
    assert rec.candidate_tag_bag(st["candidates"], song_tags).count() == 19


def test_exclusions(example):
    plays, targets, song_tags = example
    neighbours = rec.similar_users(plays, targets, exclude_self=True).collect()
    assert {r.user_id for r in neighbours} == {"u2", "u3"}
    recs = rec.recommend(plays, targets, song_tags, exclude_heard_songs=True).collect()
    assert {r.song_id for r in recs} == {"s4", "s5"}


def test_multi_target_equals_union_of_single_runs(spark, example):
    plays, _, song_tags = example
    both = spark.createDataFrame([("u1",), ("u2",)], "target_id string")
    together = {tuple(r) for r in rec.recommend(plays, both, song_tags).collect()}
    apart = set()
    for t in ("u1", "u2"):
        one = spark.createDataFrame([(t,)], "target_id string")
        apart |= {tuple(r) for r in rec.recommend(plays, one, song_tags).collect()}
    assert together == apart


def test_result_does_not_depend_on_partitioning(example):
    plays, targets, song_tags = example
    base = {tuple(r) for r in rec.recommend(plays, targets, song_tags).collect()}
    shuffled = {tuple(r) for r in rec.recommend(plays.repartition(7), targets.repartition(3),
                                                song_tags.repartition(5)).collect()}
    assert base == shuffled


def test_ties_cut_to_exactly_k_with_larger_id_first(spark):
    rows = [("t", f"s{i:02d}", 1) for i in range(30)] + [("t", "s99", 10)]
    plays = spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint")
    targets = spark.createDataFrame([("t",)], "target_id string")
    seeds = rec.seed_songs(plays, targets).orderBy("rank").collect()
    assert len(seeds) == 20
    assert [r.song_id for r in seeds[:3]] == ["s99", "s29", "s28"]


def test_counts_order_numerically(spark):
    rows = [("t", "a", 9), ("t", "b", 10), ("t", "c", 100)]
    plays = spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint")
    targets = spark.createDataFrame([("t",)], "target_id string")
    assert [r.song_id for r in rec.seed_songs(plays, targets).orderBy("rank").collect()] == [
        "c", "b", "a"]


def test_report_counts_heard(example):
    plays, targets, song_tags = example
    report = {r.target_id: r for r in run_report(
        plays, targets, rec.recommendation_stages(plays, targets, song_tags)).collect()}
    assert report["u1"].n_recommended == 5 and report["u1"].n_heard == 3
    assert report["u9"].n_seeds == 0 and report["u9"].n_recommended == 0


def test_plan_uses_group_limit_and_no_python(example):
    plays, targets, song_tags = example
    plan = rec.recommend(plays, targets, song_tags)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_global_top_neighbours(spark):
    overlap = spark.createDataFrame([("a", 2), ("b", 5), ("c", 2)], "user_id string, overlap bigint")
    assert [tuple(r) for r in rec.top_neighbours(overlap, 2).orderBy("rank").collect()] == [
        ("b", 5, 1), ("c", 2, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot_rows", [20, 200, 1000])
@pytest.mark.parametrize("exclude_self", [False, True])
def test_split_neighbour_search_is_exact(spark, scale, hot_rows, exclude_self):
    folder = os.path.join(data_root(), scale)
    listens = read_table(spark, folder, "listens")
    targets = distinct_targets(read_table(spark, folder, "target_users"))
    plain = rec.similar_users(listens, targets, exclude_self=exclude_self, hot_song_rows=None)
    split = rec.similar_users(listens, targets, exclude_self=exclude_self,
                              hot_song_rows=hot_rows)
    if hot_rows == 20:
        # Few hot songs, many ordinary ones above the row threshold.
        seeds = rec.seed_songs(listens, targets)
        few = rec.split_neighbours(listens, seeds, exclude_self=exclude_self,
                                   hot_song_rows=hot_rows, max_hot_songs=2)
        assert sorted(map(tuple, few.collect())) == sorted(map(tuple, plain.collect()))
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in plain.collect())


def test_split_neighbour_search_with_a_song_everyone_played(spark):
    # Made-up listeners: everyone played the hit; small groups share other songs.
    rows = [(f"u{i:03d}", "hit", 1 + i % 3) for i in range(300)]
    rows += [(f"u{i:03d}", f"s{i % 7}", 5) for i in range(0, 300, 2)]
    rows += [("u000", "hit", 1), ("u001", "s1", None)]
    plays = spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint")
    targets = spark.createDataFrame([("u000",), ("u003",), ("u010",)], "target_id string")
    plain = rec.similar_users(plays, targets, hot_song_rows=None).collect()
    split = rec.similar_users(plays, targets, hot_song_rows=100).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))
    assert len(split) == 300


def test_hot_songs_cost_a_row_per_signature_and_profile(spark):
    # Made-up listeners: 2,000 people in 5 groups, each group with its own four of 10 hot songs.
    rows = [(f"u{i:04d}", f"h{(i % 5 + j) % 10}", 4 - j) for i in range(2000) for j in range(4)]
    plays = spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint")
    targets = plays.select(F.col("user_id").alias("target_id")).distinct()
    seeds = rec.seed_songs(plays, targets)
    parts = rec.overlap_parts(plays, seeds, hot_song_rows=400)
    assert parts.plain.count() == 0
    assert parts.matches.count() == 5 * 5 - 2  # groups 0 and 4 share no song
    best = rec.best_by_hot_songs(parts, 3).orderBy("sig", F.desc("user_id")).collect()
    assert len(best) == 5 * 3
    assert {r.hot for r in best} == {4}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot_rows", [20, 1000])
def test_overlap_histogram_is_exact(spark, scale, hot_rows):
    folder = os.path.join(data_root(), scale)
    listens = read_table(spark, folder, "listens")
    targets = distinct_targets(read_table(spark, folder, "target_users"))
    seeds = rec.seed_songs(listens, targets)
    plain = (rec.co_listener_overlap(listens, seeds).groupBy("target_id", "overlap")
             .count().collect())
    split = rec.overlap_histogram(listens, seeds, hot_rows).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))
