"""Properties of the neighbour search and the text functions on generated input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tuneflow.functions.text import split_fields, strict_long, tokens
from tuneflow.operators.joins import remap_ids
from tuneflow.plans import recommend as rec
from tuneflow.sources.tables import distinct_targets, read_table


def test_overlaps_sum_to_co_listener_rows(spark, odd_dir):
    listens = read_table(spark, odd_dir, "listens")
    targets = distinct_targets(read_table(spark, odd_dir, "target_users"))
    seeds = rec.seed_songs(listens, targets)
    bag = rec.seed_co_listeners(listens, seeds).groupBy("target_id").count()
    sums = rec.co_listener_overlap(listens, seeds).groupBy("target_id").agg(
        F.sum("overlap").alias("count"))
    assert {tuple(r) for r in bag.collect()} == {tuple(r) for r in sums.collect()}


def test_no_group_exceeds_its_limit(spark, odd_dir):
    listens = read_table(spark, odd_dir, "listens")
    targets = distinct_targets(read_table(spark, odd_dir, "target_users"))
    song_tags = remap_ids(read_table(spark, odd_dir, "track_tags"),
                          read_table(spark, odd_dir, "track_songs"))
    stages = rec.recommendation_stages(listens, targets, song_tags)
    limits = {"seeds": (["target_id"], 20), "neighbours": (["target_id"], 100),
              "candidates": (["target_id", "user_id"], 5),
              "recommendations": (["target_id"], 20)}
    for name, (keys, k) in limits.items():
        biggest = stages[name].groupBy(*keys).count().agg(F.max("count")).first()[0]
        assert biggest is None or biggest <= k, name


def _python_split(line: str) -> list[str]:
    fields = line.split(" " * 4)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def _python_long(text: str):
    if not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip(" "))
    return value if -(2**63) <= value < 2**63 else None


LINE_CHARS = st.text(alphabet=" ab\t\r\f #\"", max_size=24)
NUMBER_TEXT = st.one_of(st.from_regex(r" ?[+-]?[0-9]{1,21} ?", fullmatch=True),
                        st.text(alphabet=" 0123456789+-.,a٣\r\n\t\u00a0", max_size=8))


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE_CHARS, min_size=20, max_size=60))
def test_split_fields_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(split_fields("v")).collect()]
    assert got == [_python_split(x) for x in lines]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=20, max_size=60))
def test_strict_long_matches_python(spark, texts):
    df = spark.createDataFrame([(x,) for x in texts], "v string")
    got = [r[0] for r in df.select(strict_long("v")).collect()]
    assert got == [_python_long(x) for x in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE_CHARS, min_size=20, max_size=60))
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [[t for t in re.split(r"[ \t\n\r\f]+", x) if t] for x in lines]
