"""Removing passages of 50 words that an earlier document already has.

Two passes over the corpus.  The first counts passages in a Count-Min sketch
(through their anchors, which equal passages share), whose counts are never too
low.  The second groups, exactly, only the passages that the sketch calls
repeated, so none is lost and few others are moved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.llm import sketch
from tuneflow.llm.documents import add_columns, map_documents, text_key
from tuneflow.llm.hashing import anchors, covered, item_hashes, window_hashes, words_of
from tuneflow.llm.repeats import WINDOWS, later_occurrences, with_positions

GRAM = 16  # words per anchor


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, text_key, positions)``: windows that start in a document with a smaller id."""
    docs = docs.where("doc_id is not null and text is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes about 6 bytes, and anchors change about twice per free word of a window.
    cells = sketch.cells_for(size // 3 // (window - GRAM + 2))

    def count(text: str) -> tuple:
        _, values = anchors(item_hashes(words_of(text)), window, GRAM)
        if not len(values):
            return values, values
        found, n = np.unique(sketch.cells_of(np.unique(values), cells), return_counts=True)
        return found.astype(np.int64), np.minimum(n, 1)

    merged = sketch.repeated_bits(map_documents(docs.select("text"), count, "cell long, n long"),
                                  cells)

    def candidates(doc_id: int, key: int, text: str) -> tuple:
        hashes = item_hashes(words_of(text))
        starts, values = anchors(hashes, window, GRAM)
        if not len(starts):
            return (starts,) * 4
        runs = np.diff(np.append(starts, len(hashes) - window + 1))
        again = np.repeat(sketch.maybe_repeated(values, merged.value, cells), runs)
        at = np.flatnonzero(again)
        return (window_hashes(hashes, window)[at].view(np.int64), np.full(len(at), doc_id),
                np.full(len(at), key), at.astype(np.int32))

    windows = map_documents(docs.select("doc_id", text_key(), "text"), candidates, WINDOWS)
    return later_occurrences(windows, ["doc_id"])


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``, plus two counts.

    A word goes if a window of ``window`` words covers it that also starts in a
    document with a smaller id.  Windows are judged on the given texts, not on
    what is left.  In the result, ``text`` has the kept words joined by one space,
    ``n_words`` counts the words before and ``n_removed`` those that went.
    Shorter texts stay whole, a null text has no words and comes back empty, a
    document without id neither loses words nor takes them from others, and rows
    with the same id do not affect each other.
    """
    def cut(text: str | None, positions: list[int] | None) -> tuple:
        words = words_of(text)
        if not positions:
            return b" ".join(words).decode(), len(words), 0
        gone = covered(np.array(positions), window, len(words))
        kept = [word for word, out in zip(words, gone.tolist()) if not out]
        return b" ".join(kept).decode(), len(words), len(words) - len(kept)

    return add_columns(with_positions(docs, repeated_passages(docs, window)),
                       ["text", "__positions"], cut,
                       "text string, n_words long, n_removed long", drop=["__positions"])
