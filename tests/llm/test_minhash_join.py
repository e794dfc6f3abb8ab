"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from llm.conftest import DOCS

from tuneflow.llm import jobs, minhash_join


def shingles_by_hand(text, width):
    words = (text or "").encode().lower().split()
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def groups_by_hand(rows, width):
    sets = [(doc_id, shingles_by_hand(text, width)) for doc_id, text in rows]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for g, (doc_id, s) in zip(group, sets):
        ids.setdefault(g, []).append(doc_id)
    return sorted((doc_id, len(s), min((i for i in ids[g] if i is not None), default=None))
                  if s else (doc_id, 0, doc_id) for g, (doc_id, s) in zip(group, sets))


def near_copies(seed: int, families: int, copies: int, words: int = 80) -> list[str]:
    """Invented texts in families whose members have a few words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(families):
        base = [f"w{rng.randrange(3000)}" for _ in range(words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(words)] = f"W{rng.randrange(3000)}"
            texts.append(rng.choice([" ", "\n"]).join(text))
    return texts


@pytest.mark.parametrize("node_rows", [500, 12])
def test_job_matches_all_pairs(spark, tmp_path, monkeypatch, node_rows):
    monkeypatch.setattr(minhash_join, "NODE_ROWS", node_rows)
    monkeypatch.setattr(minhash_join, "LEADERS", 4)
    texts = near_copies(1, 12, 6) + near_copies(2, 1, 60) + ["", None, " \n", "a b", "A  b", "a"]
    rows = [(3 * i + 1, text) for i, text in enumerate(texts)]
    random.Random(4).shuffle(rows)
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = jobs.link_near_copies(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == groups_by_hand(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    schema = "doc_id long, text string, component_id string, size int"
    long_text = " ".join(f"w{i}" for i in range(60_000))
    rows = [(5, "a b c d e f", None, 1), (5, "a b c d e f", None, 1), (None, "A b c d e f", "x", 2),
            (None, "only here", None, None), (3, long_text, None, 0), (8, long_text + " end", None, 0)]
    got = minhash_join.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.component_id, r.size) for r in got if r.size is not None) == [
        ("3", 3, 0), ("5", 5, 1), ("5", 5, 1), ("8", 3, 0), ("None", 5, 2)]
    assert [r.component_id for r in got if r.size is None] == [None]
    assert minhash_join.near_duplicates(spark.createDataFrame([], schema)).count() == 0
