"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

Fingerprints are cut into one more segment than the number of bits that may
differ.  Going round the segments as a ring, two fingerprints in reach of each
other have a place from which every chain of k consecutive segments differs by
at most its proportional share, that is k - 1 bits.  So one segment is equal,
and of the next at least one half; these bits are the key by which candidates
meet.  Longer chains are then checked in turn, and what passes gets the full
count of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.llm.documents import add_columns
from tuneflow.operators.graph import component_labels
from tuneflow.session import materialise

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lower-cased.  A text with fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    votes, hashed = np.zeros(BITS, np.int64), 0
    for at in range(0, len(last), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + (1 << 16)], last[at:at + (1 << 16)])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        hashed += len(hashes)
    return int(np.packbits(votes * 2 > hashed).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (long) in place of ``text``."""
    return add_columns(docs, ["text"], lambda text: (fingerprint(text, shingle),),
                       "fingerprint long", drop=["text"])


def _chains(max_bits: int) -> list[list[int]]:
    """For each segment, the masks of the chains that begin there, shortest first."""
    n = max_bits + 1
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    return [[sum(masks[(i + k) % n] for k in range(length)) for length in range(1, n + 1)]
            for i in range(n)]


def _half(mask: int) -> int:
    """The lower half of the bits of a segment."""
    low = mask & -mask
    return low * ((1 << (mask.bit_count() // 2)) - 1)


def near_pairs(prints: np.ndarray, chains: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is near in one group of distinct fingerprints.

    Each one that was reached looks only at those not reached yet, so a dense
    group costs little more than its size and gives one link per member.
    """
    waiting = prints
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            here = reached.pop()
            apart = waiting ^ here
            near = np.arange(len(apart))
            for k, chain in enumerate(chains[1:], 2):
                near = near[np.bitwise_count(apart[near] & np.uint64(chain)) < k]
            if len(near):
                yield np.full(len(near), here), waiting[near]
                reached.extend(waiting[near])
                waiting = np.delete(waiting, near)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values in reach of each other."""
    chains = _chains(max_bits)
    keys = []
    for i, chain in enumerate(chains):
        following = chain[1] ^ chain[0] if max_bits else 0
        for half in (_half(following), following ^ _half(following)):
            mask = chain[0] | half
            keys.append(F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(
                F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)).alias("bits"),
                F.lit(half - (1 << BITS) if half >> (BITS - 1) else half).alias("half")))
    keyed = (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
             .select("key.*", "fingerprint").repartition("segment", "half", "bits")
             .sortWithinPartitions("segment", "half", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                table = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                                  for c in ("segment", "half", "bits", "fingerprint")])
                held = table if held is None else np.concatenate([held, table], axis=1)
            if held is None or not held.shape[1]:
                continue
            new = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0)) + 1
            edges = np.concatenate(([0], new, [held.shape[1]] if batch is None else []))
            edges = edges.astype(np.int64)
            a, b = [], []
            for at in np.flatnonzero(np.diff(edges) > 1):
                group = held[:, edges[at]:edges[at + 1]]
                for x, y in near_pairs(group[3].view(np.uint64), chains[int(group[0, 0])]):
                    a.append(x)
                    b.append(y)
            held = held[:, edges[-1]:]
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(v).view(np.int64)) for v in (a, b)], ["a", "b"])

    return keyed.mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` without ``text``, with ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest document id that can be reached over links
    of at most ``max_bits`` (1 or more) differing bits.  Texts without words have
    the fingerprint 0 and are linked like any other.  Equal fingerprints are
    looked at once.  Rows without id belong to a group but never name it; a
    group of only such rows has a null ``component_id``.  Columns of ``docs`` named
    like the two new ones are replaced.
    """
    prints = materialise(with_fingerprints(docs.drop("component_id"), shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("__first"))
    labels = component_labels(fingerprint_links(distinct, max_bits))
    named = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("__label", F.coalesce("component", "fingerprint")).drop("component")
    groups = named.groupBy("__label").agg(F.min("__first").alias("component_id"))
    members = named.join(groups, "__label").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint")
