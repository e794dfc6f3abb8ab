"""Byte removal against a search by hand, and the suffix sort against all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from llm.conftest import DOCS, invented_texts

from tuneflow.llm import byte_dedup


@pytest.mark.parametrize("letters, size", [(1, 700), (2, 3000), (4, 2000)])
def test_suffix_sort_finds_every_repeated_window(letters, size):
    rng = np.random.default_rng(letters)
    text = rng.integers(97, 97 + letters, size).astype(np.uint8)
    text[size // 2:size // 2 + 250] = text[100:350]
    text[size - 180:] = text[200:380]
    starts = np.arange(len(text) - 99)
    seen, expected = set(), []
    for at in starts:
        window = text[at:at + 100].tobytes()
        expected.append(window in seen)
        seen.add(window)
    assert byte_dedup.repeated_windows(text, starts, 100).tolist() == expected


def by_hand(rows, width=100):
    first = {}
    for doc_id, text in sorted({r for r in rows if None not in r}, key=lambda r: r[0]):
        data = text.encode()
        for i in range(len(data) - width + 1):
            first.setdefault(data[i:i + width], (doc_id, i))
    for doc_id, text in rows:
        data = (text or "").encode()
        keep = np.ones(len(data) + 1, bool)
        for i in range(len(data) - width + 1) if doc_id is not None else []:
            if first[data[i:i + width]] != (doc_id, i):
                keep[i:i + width] = False
        gaps = int((np.diff(np.append(True, keep).astype(int)) == -1).sum())
        kept = bytes(b for b, k in zip(data, keep) if k)
        yield doc_id, kept, len(data), int((~keep).sum()), gaps


@pytest.mark.parametrize("seed, often", [(3, 1 << 15), (4, 1 << 15), (3, 5), (4, 20)])
def test_bytes_match_a_search_by_hand(corpus, monkeypatch, seed, often):
    monkeypatch.setattr(byte_dedup, "BLOCK", 3000)
    monkeypatch.setattr(byte_dedup, "OFTEN", often)
    texts = invented_texts(seed, 40, 90) + ["ab" * 400, "z" * 5000, "x" * 99, "ab" * 200, None]
    docs = corpus(texts, odd=False).union(corpus(texts[:1], odd=False).limit(1))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = byte_dedup.drop_repeated_bytes(docs).select("doc_id", "kept", "n_bytes", "n_removed",
                                                      "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in got) == Counter(by_hand(rows))
    assert sum(r.n_removed for r in got) > 1000


def test_repeats_inside_short_periodic_passages(corpus):
    # Made-up words said over and over, for 101 to 184 bytes.
    texts = [f"{i} begins " + (f"word{i} " * 40)[:101 + i] + f" and ends {i}" for i in range(84)]
    docs = corpus(texts, odd=False)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = byte_dedup.drop_repeated_bytes(docs).select("doc_id", "kept", "n_bytes", "n_removed",
                                                      "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in got) == Counter(by_hand(rows))
    assert sum(r.n_removed > 0 for r in got) > 60


def test_a_common_short_line_does_not_fill_one_task(corpus, monkeypatch):
    monkeypatch.setattr(byte_dedup, "OFTEN", 50, raising=False)
    rng = np.random.default_rng(1)
    line = "a line made up for this test, which all its documents have in common"
    around = rng.integers(97, 123, (400, 2, 120)).astype(np.uint8)
    docs = corpus([f"{a.tobytes().decode()}{line}{b.tobytes().decode()}" for a, b in around],
                  odd=False)
    sent = byte_dedup._stretches(docs, 100).groupBy("anchor").count()
    assert sent.count() > 0 and sent.agg({"count": "max"}).first()[0] <= 50


def test_bytes_of_odd_and_empty_tables(spark, corpus):
    docs = corpus(["y" * 300, "short"])
    assert byte_dedup.drop_repeated_bytes(docs).count() == docs.count()
    assert byte_dedup.drop_repeated_bytes(spark.createDataFrame([], DOCS)).count() == 0
