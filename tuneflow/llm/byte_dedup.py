"""Removing every byte in a 100-byte string that the corpus has before, by suffix sorting.

Suffixes are sorted one bucket at a time.  The bucket of a window is its anchor,
the smallest hash of the short byte strings inside it, so equal windows always
meet, and a first pass leaves out anchors that occur once.  What travels is not
single suffixes but stretches of text, each with all neighbouring windows of one
anchor.

Inside a task, suffixes are sorted by their first ``PERIOD`` bytes.  Longer ties
are resolved by ranks made beforehand for a difference cover, a set of positions
such that any two suffixes reach it after an equal number of steps, fewer than
``PERIOD``.  So no comparison reads long texts, and memory depends on the block
of text in work, not on how much of it repeats.

An anchor that occurs very often, such as one in a short line that many
documents have, would fill one task.  Its windows are told apart by a hash of
all their bytes instead, and travel one by one without their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.llm import sketch
from tuneflow.llm.documents import (
    add_columns,
    arrow_schema,
    batches_of,
    map_documents,
    rows_of,
    text_key,
)
from tuneflow.llm.hashing import anchor_grams, anchors, item_hashes, mix, window_hashes
from tuneflow.llm.repeats import with_positions

GRAM = 16  # bytes that make an anchor
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)  # differences of these give every number below PERIOD
LONGEST_RUN = 2048  # windows of one stretch
BLOCK = 1 << 17  # bytes sorted together, small enough for processor caches; more for one bucket
OFTEN = 1 << 15  # places of an anchor, about 6 MB of stretches, that are sorted in one task
SEEN = 1 << 18  # stretches that a task remembers to recognise copies before they travel
BYTE_VALUES = mix(np.arange(2001, 2257, dtype=np.uint64))
STRETCHES = "anchor long, doc_id long, text_key long, start int, windows int, stretch binary"


def _steps() -> np.ndarray:
    """By the places of two suffixes in the period: steps until both are in the cover."""
    inside = np.isin(np.arange(PERIOD), COVER)
    at = np.arange(PERIOD)
    both = [inside[(at[:, None] + d) % PERIOD] & inside[(at[None, :] + d) % PERIOD]
            for d in range(PERIOD)]
    return np.argmax(both, axis=0)


STEPS = _steps()


def _sorted(keys: np.ndarray, kind: str = "quicksort") -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` and the rank of each; equal keys share one."""
    order = np.argsort(keys, kind=kind)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return order, ranks


def repeated_windows(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` bytes at the ascending ``starts`` equal one that starts before.

    ``width`` is at least three times ``PERIOD``.
    """
    padded = np.concatenate([text, np.zeros(width + 2 * PERIOD, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    words = np.ascontiguousarray(eight).view(">u8")[:, 0].astype(np.uint64)

    # Order by the first PERIOD bytes, from ranks of 8 and 16.
    _, ranks = _sorted(words)
    _, ranks = _sorted((ranks[:-8] << 32) | ranks[8:])
    order, ranks = _sorted((ranks[:-PERIOD // 2] << 32) | ranks[PERIOD // 2:], kind="stable")

    # Ranks of twice as many bytes, at the places of the cover only.
    sample = np.flatnonzero(np.isin(np.arange(len(text) + PERIOD) % PERIOD, COVER))
    far = np.zeros(len(padded), np.int64)
    far[sample] = _sorted((ranks[sample] << 32) | ranks[sample + PERIOD])[1]

    index = np.full(len(padded), -1)
    index[starts] = np.arange(len(starts))
    order = index[order]
    order = order[order >= 0]
    group = ranks[starts[order]]
    tied = np.zeros(len(order), bool)
    tied[1:] = group[1:] == group[:-1]
    tied[:-1] |= tied[1:]
    order = order[tied]
    # Ties that also end alike come together, so that few unequal ones are left to compare.
    both_ends = (group[tied] << 32) | ranks[starts[order] + width - PERIOD]
    again, group = _sorted(both_ends, kind="stable")
    order, group = order[again], group[again]
    repeated = np.zeros(len(starts), bool)
    at = order
    while len(at):
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        pivot = starts[at[np.repeat(first, np.diff(np.append(first, len(at))))]]
        here = starts[at]
        steps = STEPS[here % PERIOD, pivot % PERIOD]
        same = far[here + steps] == far[pivot + steps]
        # The ranks reach at least to 2 * PERIOD; the rest is compared as it is.
        for end in range(width, 2 * PERIOD, -8):
            same &= words[here + end - 8] == words[pivot + end - 8]
        is_first = np.zeros(len(at), bool)
        is_first[first] = True
        repeated[at[same & ~is_first]] = True
        at, group = at[~same], group[~same]
    return repeated


def _seen_before(seen: dict[int, tuple], digest: int, place: tuple) -> bool:
    """Whether ``digest`` was seen at a smaller place; else ``place`` is its first from now on."""
    if seen.get(digest, place) < place:
        return True
    seen[digest] = place
    return False


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    """All stretches of text whose windows may occur twice, as ``STRETCHES``.

    Of equal stretches in one task only the first travels with its text.  The
    others are repeats for certain; they get their document as anchor and no text.
    Windows of an anchor with more than ``OFTEN`` places are stretches of their
    own, with a hash of the window as anchor and an empty text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = sketch.cells_for(2 * size // (width - GRAM))

    def count(text: str) -> tuple:
        hashes = BYTE_VALUES[np.frombuffer(text.encode(), np.uint8)]
        found, n = np.unique(anchor_grams(hashes, width, GRAM), return_counts=True)
        found = sketch.cells_of(found, cells)
        return found.ravel().view(np.int64), np.tile(n, len(found))

    merged = sketch.repeated_and_frequent(
        map_documents(docs.select("text"), count, "cell long, n long"), cells, OFTEN)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bits, often = merged.value
        seen: dict[int, tuple] = {}
        seen_windows: dict[int, tuple] = {}
        for doc_id, key, text in rows_of(batches):
            data = text.encode()
            hashes = BYTE_VALUES[np.frombuffer(data, np.uint8)]
            starts, values = anchors(hashes, width, GRAM)
            if not len(starts):
                continue
            ends = np.append(starts[1:], len(data) - width + 1)
            again = sketch.maybe_repeated(values, bits, cells)
            crowded = sketch.maybe_frequent(values[again], often, cells)
            cut = [(int(v), at, min(at + LONGEST_RUN, end), many) for v, start, end, many in zip(
                       values[again].view(np.int64), starts[again].tolist(), ends[again].tolist(),
                       crowded.tolist())
                   for at in range(start, end, LONGEST_RUN)]
            if not cut:
                continue
            texts = [data[start:end + width - 1] for _, start, end, _ in cut]
            rows = []
            for (value, start, end, many), stretch, digest in zip(cut, texts,
                                                                  item_hashes(texts).tolist()):
                if _seen_before(seen, digest, (doc_id, key, start)):
                    rows.append((doc_id, start, end - start, None))
                elif not many:
                    rows.append((value, start, end - start, stretch))
                else:
                    windows = window_hashes(hashes[start:end + width - 1], width).view(np.int64)
                    for at, window in enumerate(windows.tolist(), start):
                        if not _seen_before(seen_windows, window, (doc_id, key, at)):
                            rows.append((window, at, 1, b""))
                        elif rows and rows[-1][3] is None and sum(rows[-1][1:3]) == at:
                            rows[-1] = (doc_id, rows[-1][1], rows[-1][2] + 1, None)
                        else:
                            rows.append((doc_id, at, 1, None))
                    if len(seen_windows) > SEEN:
                        seen_windows.clear()
            if len(seen) > SEEN:
                seen.clear()
            named, begins, windows, sent = zip(*rows)
            yield named, [doc_id] * len(rows), [key] * len(rows), begins, windows, sent

    kinds = arrow_schema(STRETCHES)
    return docs.select("doc_id", text_key(), "text").mapInArrow(
        lambda batches: batches_of(results(batches), kinds), STRETCHES)


def repeated_spans(docs: DataFrame, width: int = 100) -> DataFrame:
    """``(doc_id, text_key, positions)``: starts and ends, in turn, of bytes that occur before."""
    docs = docs.where("doc_id is not null and text is not null")
    place = ["anchor", "doc_id", "text_key", "start"]
    buckets = _stretches(docs, width).repartition("anchor").sortWithinPartitions(*place)

    def sort_block(rows: list[tuple]) -> Iterator[tuple]:
        sizes = np.array([len(row[5]) for row in rows])
        begins = np.cumsum(sizes) - sizes
        windows = sizes - width + 1
        offsets = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        text = np.frombuffer(b"".join([row[5] for row in rows]), np.uint8)
        found = repeated_windows(text, np.repeat(begins, windows) + offsets, width)
        edges = np.diff(np.concatenate(([False], found, [False])).astype(np.int8))
        owners = np.repeat(np.arange(len(rows)), windows)
        # Neighbouring stretches are no neighbours in a document: cut runs where they meet.
        cuts = np.cumsum(windows)[:-1]
        inner = cuts[found[cuts - 1] & found[cuts]] if len(cuts) else cuts
        first = np.sort(np.append(np.flatnonzero(edges == 1), inner))
        last = np.sort(np.append(np.flatnonzero(edges == -1), inner))
        for a, b in zip(first.tolist(), last.tolist()):
            _, doc_id, key, start, _, _ = rows[owners[a]]
            yield [doc_id], [key], [[int(start + offsets[a]), int(start + offsets[b - 1]) + width]]

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        block, size, last, window = [], 0, None, None
        for row in rows_of(batches):
            anchor, doc_id, key, start, windows, stretch = row
            if stretch is None:
                yield [doc_id], [key], [[start, start + windows - 1 + width]]
                continue
            if row[:4] == last:  # the same document twice
                continue
            if not stretch:
                if anchor == window:
                    yield [doc_id], [key], [[start, start + width]]
                window, last = anchor, row[:4]
                continue
            if size > BLOCK and anchor != last[0]:
                yield from sort_block(block)
                block, size = [], 0
            block.append(row)
            size += len(stretch)
            last = row[:4]
        if block:
            yield from sort_block(block)

    schema = "doc_id long, text_key long, span array<int>"
    kinds = arrow_schema(schema)
    spans = buckets.mapInArrow(lambda batches: batches_of(results(batches), kinds), schema)
    return spans.groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list("span")).alias("positions"))


def drop_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """The rows of ``docs`` with ``kept`` (binary) in place of ``text``, plus three counts.

    A byte of the UTF-8 text goes if a string of ``width`` bytes covers it that
    also starts in a document with a smaller id, or earlier in the same one.
    Strings are judged on the given texts, may overlap, and end with their
    document.  ``n_bytes`` counts the bytes before, ``n_removed`` those that
    went, ``n_spans`` the gaps they leave.  A null text is empty; a document
    without id stays whole and does not affect others; rows that repeat a whole
    document, id included, count as one.
    """
    def cut(text: str | None, positions: list[int] | None) -> tuple:
        data = (text or "").encode()
        kept, end, removed, spans = [], -1, 0, 0
        for start, stop in sorted(zip(*[iter(positions or [])] * 2)):
            if start > end:
                kept.append(data[max(end, 0):start])
                spans += 1
                end = start
            removed += max(0, stop - end)
            end = max(end, stop)
        kept.append(data[max(end, 0):])
        return b"".join(kept), len(data), removed, spans

    return add_columns(with_positions(docs, repeated_spans(docs, width)), ["text", "__positions"],
                       cut, "kept binary, n_bytes long, n_removed long, n_spans long",
                       drop=["text", "__positions"])
