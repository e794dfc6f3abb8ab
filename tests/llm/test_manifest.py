"""The Merkle manifest against a tree built by hand."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from llm.conftest import DOCS, invented_texts
from pyspark.sql import functions as F

from tuneflow.llm import jobs, manifest


def h(*texts) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}"
               for v in (doc_id, source, lang, n_chars, text)])


def tree(digests):
    """The top of a tree and, for each leaf, its siblings as (before, after) per level."""
    paths, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, above_owners = [], []
        for i in range(0, len(digests), 2):
            pair = digests[i:i + 2]
            for owner in owners[i]:
                paths[owner].append(("", pair[1] if len(pair) == 2 else ""))
            for owner in sum(owners[i + 1:i + 2], []):
                paths[owner].append((pair[0], ""))
            above.append(h(*pair))
            above_owners.append(sum(owners[i:i + 2], []))
        digests, owners = above, above_owners
    return digests[0], paths


def by_hand(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in groups[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    for lang, upper in zip(langs, above):
        subroot, paths = trees[lang]
        for row, path in zip(groups[lang], paths):
            doc_id, text, _, source, n_chars = row
            path = path + upper
            changed = n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0
            at = leaf(doc_id, source, lang, n_chars + changed if changed else n_chars, text)
            for before, after in path:
                at = h(before, at, after)
            yield (doc_id, leaf(doc_id, source, lang, n_chars, text), subroot, root,
                   h(*[a + b for a, b in path]), at, not changed)


@pytest.mark.parametrize("n", [700, 61, 1])
def test_job_matches_a_tree_by_hand(spark, tmp_path, n):
    texts = invented_texts(3, 40, 20)
    rows = [(i * 3 + 1, None if i % 11 == 5 else texts[i % len(texts)],
             [None, "de", "fr", "de", "de", "é"][i % 6] if i != 4 else "lone",
             None if i % 5 == 1 else "web", None if i % 13 == 2 else i) for i in range(n)]
    spark.createDataFrame(rows[::-1], DOCS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.certify_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(rows))


def test_odd_tables(spark):
    schema = "root string, path int, id long"
    twice = spark.createDataFrame([(None, 1, 5), (None, 1, 5), ("a", None, None)], schema)

    def proofs(df):
        leaves = df.withColumn("digest", manifest.row_digest([F.col(c) for c in df.columns]))
        return manifest.with_proofs(leaves, F.col("root"), F.col("id"), F.col("digest"), ["id"])

    rows = proofs(twice).withColumn("up", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1
    assert all(r.up == r.root for r in rows)
    assert proofs(spark.createDataFrame([], schema)).count() == 0
