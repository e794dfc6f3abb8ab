"""Passage and line removal against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from llm.conftest import DOCS, invented_texts

from tuneflow.llm.line_dedup import drop_repeated_lines
from tuneflow.llm.passage_dedup import drop_repeated_passages


def passages_by_hand(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1) if doc_id is not None else []:
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1) if doc_id is not None else []:
            if first[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        yield doc_id, kept, len(words), len(gone)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_a_search_by_hand(corpus, seed):
    docs = corpus(invented_texts(seed, 40, 120))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = drop_repeated_passages(docs).select("doc_id", "text", "n_words", "n_removed").collect()
    assert Counter(map(tuple, got)) == Counter(passages_by_hand(rows, 50))
    assert any(r.n_removed for r in got)


def test_passages_keep_other_columns_and_empty_tables(spark, corpus):
    docs = corpus(["a b"]).withColumnRenamed("lang", "positions").withColumnRenamed(
        "source", "n_words_before")
    assert set(docs.columns) < set(drop_repeated_passages(docs).columns)
    empty = spark.createDataFrame([], DOCS)
    assert drop_repeated_passages(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0


def lines_by_hand(rows, window=3):
    first, filled = {}, {}
    for doc_id, text in set(rows):
        if doc_id is None or text is None:
            continue
        lines = [line for line in text.split("\n") if line.encode().strip()]
        filled[doc_id, text] = lines
        for i in range(len(lines) - window + 1):
            key = tuple(lines[i:i + window])
            first[key] = min(first.get(key, (doc_id, text, i)), (doc_id, text, i))
    for doc_id, text in rows:
        lines = filled.get((doc_id, text), [])
        gone = set()
        for i in range(len(lines) - window + 1):
            if first[tuple(lines[i:i + window])] != (doc_id, text, i):
                gone.update(range(i, i + window))
        yield doc_id, [line for i, line in enumerate(lines) if i not in gone], len(gone)


def test_lines_match_a_search_by_hand(corpus):
    block = ["alpha one", "beta two", "gamma three", "delta four"]
    texts = ["\n".join(["top", *block, "end"]), "\n".join(["other", *block[:3], "", "tail"]),
             "\n\n".join(["x", *block, *block]), "\n".join(block[:2]), "same\n" * 9, "\n".join(block),
             "", "lone line"]
    docs = corpus(texts, odd=False)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    for doc_id, kept, n_removed in lines_by_hand(rows):
        assert got[doc_id].n_removed == n_removed
        assert [line for line in got[doc_id].text.split("\n") if line.strip()] == kept
    assert got[0].text == texts[0]
    assert got[12].text == "same\nsame\nsame\n" or got[12].n_removed == 8


def test_lines_leave_odd_rows_alone(corpus):
    docs = corpus(["a\nb\nc\nd", "x\na\nb\nc", "q"])
    rows = drop_repeated_lines(docs).collect()
    assert len(rows) == docs.count()
    assert [r.text for r in rows if r.doc_id is None] == ["a\nb\nc\nd"]
    assert {r.text for r in rows if r.doc_id == 3} == {"x"}
    assert [r.n_removed for r in rows if r.text is None] == [0]
