"""Removing lines that repeat in runs: overlapping windows of three lines.

A single line may recur by chance or for good reason; three in a row are
copied.  Every window of three consecutive lines is hashed, windows found twice
or more in the corpus are looked up, and the lines that later occurrences cover
are merged and removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tuneflow.llm.documents import add_columns, map_documents, text_key
from tuneflow.llm.hashing import covered, item_hashes, window_hashes
from tuneflow.llm.repeats import WINDOWS, later_occurrences, with_positions


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The rows of ``docs`` with repeated lines cut out of ``text``, plus two counts.

    ``n_lines`` counts the lines with a word, ``n_removed`` those of them that
    went.  The first occurrence, by document id and then position, stays.  Blank
    lines are no part of windows; they go with the line before them.  Documents
    with fewer than ``window`` such lines, without text or without id stay as
    they are.  Rows that repeat a whole document, id included, count as one.
    """
    def windows(doc_id: int, key: int, text: str) -> tuple:
        lines = [line for line in text.encode().split(b"\n") if line.strip()]
        found = window_hashes(item_hashes(lines), window)
        return (found.view(np.int64), np.full(len(found), doc_id), np.full(len(found), key),
                np.arange(len(found), dtype=np.int32))

    def cut(text: str | None, positions: list[int] | None) -> tuple:
        lines = (text or "").split("\n")
        filled = np.array([bool(line.encode().strip()) for line in lines])
        if not positions:
            return text, int(filled.sum()), 0
        gone = covered(np.array(positions), window, int(filled.sum()))
        owner = np.cumsum(filled) - 1  # -1: blank lines at the top
        out = np.append(gone, False)[owner]
        kept = "\n".join(line for line, cut_out in zip(lines, out.tolist()) if not cut_out)
        return kept, int(filled.sum()), int(gone.sum())

    known = docs.where("doc_id is not null and text is not null")
    found = later_occurrences(
        map_documents(known.select("doc_id", text_key(), "text"), windows, WINDOWS),
        ["doc_id", "text_key", "position"])
    return add_columns(with_positions(docs, found), ["text", "__positions"], cut,
                       "text string, n_lines long, n_removed long", drop=["__positions"])
