"""Sharding, mixing and packing: exact laws on small tables with nulls, ties and repeats."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from llm.conftest import invented_texts
from pyspark.sql import functions as F

from tuneflow.llm.mixing import mix_sources
from tuneflow.llm.packing import best_fit_plan, pack
from tuneflow.llm.sharding import interleaved_shards
from tuneflow.operators.ordering import with_running_totals


def test_running_totals_per_group(spark):
    rows = [(g, i, i % 5) for g in (None, "a", "b") for i in range(200 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(5)
    got = with_running_totals(df, [-F.col("i")], {"sum": F.col("v")}, "g")
    for g in (None, "a", "b"):
        own = sorted((r for r in got.collect() if r.g == g), key=lambda r: -r.i)
        total = 0
        for r in own:
            total += r.v
            assert r["sum"] == total
        assert {r.sum_all for r in own} == {total}


def test_shards_have_equal_counts_and_the_mixture(spark):
    rows = [(i, None if i % 10 == 0 else "big" if i % 3 else "small") for i in range(1000)]
    df = spark.createDataFrame(rows + rows[:3], "doc_id long, source string").repartition(4)
    got = interleaved_shards(df, F.col("doc_id"), 7).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [len(v) for v in shards.values()]
    assert len(got) == 1003 and len(shards) == 7 and max(sizes) - min(sizes) <= 1
    whole = Counter(r.source for r in got)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        for source, n in Counter(r.source for r in members).items():
            assert abs(n - whole[source] / 7) <= 2
    assert interleaved_shards(df.limit(0), F.col("doc_id"), 7).count() == 0


def targets_by_hand(sizes, weights, cap=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    names += [None] if None in sizes else []
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > cap * sizes[s]]
        if not over:
            return capped | {s: left * weight[s] / total for s in free}
        for s in over:
            capped[s] = cap * sizes[s]
        left = sum(sizes.values()) - sum(capped.values())


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", "c", "Z", None][min(i % 9, 4)], (i * 37) % 90) for i in range(900)]
    rows += [(900 + i, "tiny", 2) for i in range(5)] + [(1000, "no words", 0), rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(4)
    mixed = mix_sources(df, F.col("doc_id"), (5, 2, 1))
    got = mixed.collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    expected = targets_by_hand(dict(sizes), (5, 2, 1))
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 3 for s in target)
    # One offset per source: along a source, longest first, the copies so far stay within
    # one of the expected ones.  Checked after each length, as equal ones are in any order.
    for source in target:
        mine = sorted((r for r in got if r.source == source), key=lambda r: -r["size"])
        rate = target[source] / max(sizes[source], 1)
        for i, r in enumerate(mine):
            if i + 1 == len(mine) or mine[i + 1]["size"] < r["size"]:
                assert abs(sum(x.copies for x in mine[:i + 1]) - (i + 1) * rate) < 1 + 1e-9
    again = mix_sources(df.repartition(2), F.col("doc_id"), (5, 2, 1)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mix_sources(df.limit(0), F.col("doc_id"), (5, 2, 1)).count() == 0


@pytest.mark.parametrize("lengths", [
    [10] * 25, [6, 4, 7, 3, 5, 5, 1, 1, 1, 1, 6], [1] * 7, [], [9, 9, 9, 2, 2]])
def test_packing_fills_sequences_without_gaps(spark, lengths):
    df = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    got = pack(df, F.col("doc_id"), 10).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(lengths)))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 10
    least = max(-(-sum(lengths) // 10), sum(n > 5 for n in lengths))
    assert len(sequences) == least


def test_plan_is_close_to_the_least_number_of_sequences():
    lengths = [1 + (i * i * 7919) % 4096 for i in range(5000)]
    plan = best_fit_plan(Counter(lengths), 4096)
    used = (plan.sequence_from + plan.rank_to - plan.rank_from).max()
    assert used <= 1.02 * max(sum(lengths) / 4096, sum(n > 2048 for n in lengths))


def test_texts_of_the_corpus_helper_repeat():
    texts = invented_texts(1, 5, 60)
    assert len(set(texts)) < len(texts)
