"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Packing runs in bulk-synchronous rounds.  Documents and gaps (the free ends of
sequences) are ordered by size; a sweep matches each gap with the longest
document that fits and is still free, the documents of one length going to the
gaps of one size in the order of their ranks; then the gaps shrink, and the next
round begins.  When no document fits any gap, the longest ones open as many
sequences as the rest needs at least.

Documents of one length are interchangeable, and so are gaps of one size.  The
sweeps therefore work on length classes, at most ``capacity`` of them however
large the corpus is, and give out ranges of ranks.  The documents themselves are
ranked in a distributed sort and meet their range in one join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.operators.ordering import with_running_totals

PLAN_COLUMNS = ["length", "rank_from", "rank_to", "sequence_from", "offset"]


def best_fit_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the documents of each length go, as ranges.

    ``counts`` has the number of documents per length (1 to ``capacity``).  The
    documents of ``length`` with ranks ``rank_from`` to ``rank_to - 1`` go to
    consecutive sequences from ``sequence_from``, each at ``offset``.
    """
    waiting = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        waiting[length] = n
    taken = np.zeros(capacity + 1, np.int64)
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: ranges (first sequence, how many)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, n: int, first: int, gap: int) -> None:
        plan.append((length, int(taken[length]), int(taken[length]) + n, first, capacity - gap))
        taken[length] += n
        waiting[length] -= n

    while waiting.any():
        opened = _open(waiting, capacity)
        for length, n in opened:
            place(length, n, sequences, capacity)
            if length < capacity:
                gaps.setdefault(capacity - length, []).append((sequences, n))
            sequences += n
        while matches := list(_sweep(waiting, gaps)):
            for length, n, first, gap in matches:
                place(length, n, first, gap)
                if length < gap:
                    gaps.setdefault(gap - length, []).append((first, n))
    return pd.DataFrame(plan, columns=PLAN_COLUMNS)


def _open(waiting: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """The longest waiting documents, ``(length, how many)``, that each open a sequence.

    Those over half the capacity can't share a sequence; of the others, as many
    as sequences are needed at least.
    """
    lengths = np.arange(len(waiting))
    alone = int(waiting[capacity // 2 + 1:].sum())
    needed = max(alone, -(-int((waiting * lengths).sum()) // capacity))
    out = []
    for length in np.flatnonzero(waiting)[::-1]:
        n = min(int(waiting[length]), needed)
        if n:
            out.append((int(length), n))
            needed -= n
    return out


def _sweep(waiting: np.ndarray, gaps: dict[int, list[tuple[int, int]]],
           ) -> Iterator[tuple[int, int, int, int]]:
    """One sweep from small to large sizes: ``(length, how many, first sequence, gap size)``.

    A gap takes the longest document that fits and that no smaller gap took.
    Matched ranges leave ``gaps``.
    """
    free: list[list[int]] = []  # lengths passed so far, with the documents left
    lengths = np.flatnonzero(waiting).tolist()
    at = 0
    for size in sorted(gaps):
        while at < len(lengths) and lengths[at] <= size:
            free.append([lengths[at], int(waiting[lengths[at]])])
            at += 1
        ranges = gaps[size]
        while ranges and free:
            first, n = ranges.pop()
            length, left = free[-1]
            now = min(n, left)
            yield length, now, first, size
            if now < n:
                ranges.append((first + now, n - now))
            if now < left:
                free[-1][1] -= now
            else:
                free.pop()
        if not ranges:
            del gaps[size]


def pack(pieces: DataFrame, identity: Column, capacity: int) -> DataFrame:
    """``pieces`` (with ``length``) plus ``sequence_id`` and ``offset``.

    Every ``length`` is from 1 to ``capacity``.  ``identity`` orders pieces of
    equal length; equal rows are interchangeable.  An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity),
        "p_length long, rank_from long, rank_to long, sequence_from long, offset long")
    ranked = with_running_totals(pieces, [identity], {"__rank": F.lit(1)}, "length")
    rank = F.col("__rank") - 1
    here = ((F.col("length") == F.col("p_length"))
            & (rank >= F.col("rank_from")) & (rank < F.col("rank_to")))
    return (ranked.join(F.broadcast(plan), here)
            .withColumn("sequence_id", F.col("sequence_from") + rank - F.col("rank_from"))
            .drop("__rank", "__rank_all", "p_length", "rank_from", "rank_to", "sequence_from"))
