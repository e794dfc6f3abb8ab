"""Tag counts of listeners: songs bring their tags along in one shuffle."""

from __future__ import annotations

from tuneflow.operators.aggregations import user_tag_counts
from tuneflow.operators.ranking import top_k


def _counts(spark):
    # Made-up plays and tags, with a repeated play, a repeated tag and a second tag row.
    plays = spark.createDataFrame([("u1", "s1"), ("u1", "s1"), ("u1", "s2"), ("u2", "s2"), ("u3", "s3")],
                                  "user_id string, song_id string")
    tags = spark.createDataFrame([("s1", ["a", "b", "a"]), ("s1", ["b"]), ("s2", ["b", "c"])],
                                 "song_id string, tags array<string>")
    return user_tag_counts(plays, tags)


def test_tags_are_multiplied_out_after_the_last_shuffle(spark):
    counts = _counts(spark)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan[:plan.index("Exchange")]
    assert sorted(map(tuple, counts.collect())) == [
        ("u1", "a", 4), ("u1", "b", 5), ("u1", "c", 1), ("u2", "b", 1), ("u2", "c", 1)]


def test_the_top_tags_of_a_listener_need_no_shuffle_of_their_own(spark):
    top = top_k(_counts(spark), ("tag_count", "tag"), 1, group_by=["user_id"])
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan[:plan.index("Exchange")]
    assert sorted(map(tuple, top.collect())) == [("u1", "b", 5, 1), ("u2", "c", 1, 1)]
