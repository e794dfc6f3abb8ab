"""Vectorised hashes of consecutive items, and the sliding minima that sample them.

All hashes are 64 bits wide and depend only on content, so equal windows get
equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

MULTIPLIER = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """Words as UTF-8: maximal runs without space, tab, LF, VT, FF or CR; null has none."""
    return (text or "").encode("utf-8").split()


def item_hashes(items: Sequence[bytes]) -> np.ndarray:
    """One hash per item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive items; empty if there are fewer.

    Runs of 1, 2, 4, ... items are built by joining neighbours, and those in the
    binary form of ``width`` are put together.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    total, done, block, size = None, 0, hashes, 1
    while True:
        factor = np.uint64(pow(MULTIPLIER, size, 1 << 64))
        if width & size:
            part = block[done:done + n]
            total = part if total is None else total * factor + part
            done += size
        if done == width:
            return mix(total)
        block = block[:-size] * factor + block[size:]
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, as runs: ``(first window of the run, anchor value)``.

    A window's anchor is the smallest hash among its grams of ``gram`` items.
    Equal windows have equal anchors, and neighbouring windows mostly share
    one, so looking at anchors finds every repeated window at a fraction of
    the cost.
    """
    grams = window_hashes(hashes, gram)
    if len(hashes) < window:
        return np.empty(0, np.int64), grams[:0]
    lowest = sliding_min(grams, window - gram + 1)
    starts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    return starts, lowest[starts]


def anchor_grams(hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The hashes of all grams that are the anchor of a window, one for each place.

    Two equal windows have their anchor at two places, however close they are.
    """
    grams = window_hashes(hashes, gram)
    if len(hashes) < window:
        return grams[:0]
    reach = window - gram + 1
    edge = np.zeros(reach - 1, np.uint64)
    lowest = np.concatenate([edge, sliding_min(grams, reach), edge])
    # No window's anchor is above a gram inside it, so the highest one around a gram decides.
    return grams[~sliding_min(~lowest, reach) == grams]


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` that begins in ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, length), -1)
    return np.cumsum(edges[:-1]) > 0
