"""Document fingerprints from content-defined chunks.

A rolling gear hash over the UTF-8 bytes sets chunk boundaries where the text
itself says so; an insertion moves the boundaries near it and no others.
Boundaries are normalised: up to the usual chunk size a rarer hash pattern is
asked for, beyond it a more frequent one, which keeps sizes close together.  A
fingerprint is the set of chunk digests with their lengths.  How much of one
text another contains is the length of the chunks they share.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.llm.documents import arrow_schema, batches_of, rows_of, text_key
from tuneflow.llm.hashing import mix

SHORTEST, USUAL, LONGEST = 24, 64, 255  # bytes in a chunk
RARE, FREQUENT = 7, 5  # hash bits that must be zero before and after the usual size
GEAR = mix(np.arange(1, 257, dtype=np.uint64))
PLACES = mix(np.arange(1001, 1001 + LONGEST, dtype=np.uint64)) | np.uint64(1)
STRETCH = 1 << 20  # bytes hashed at once, which bounds memory for very long texts
DIGITS = 10  # hexadecimal digits per chunk: eight of the digest, two of the length
BYTES_PER_TASK = 16 << 20


def boundaries(data: np.ndarray) -> list[int]:
    """Chunk edges of ``data``, the start and end included."""
    rare, frequent = [], []
    for start in range(0, len(data), STRETCH):
        lead = min(start, 31)
        gear = GEAR[data[start - lead:start + STRETCH]].astype(np.uint32)
        for step in (1, 2, 4, 8, 16):  # the hash covers the last 32 bytes
            gear[step:] += gear[:-step] << np.uint32(step)
        top = gear[lead:] >> np.uint32(32 - RARE)
        cuts = np.flatnonzero(top >> np.uint32(RARE - FREQUENT) == 0)
        frequent += (cuts + start + 1).tolist()
        rare += (cuts[top[cuts] == 0] + start + 1).tolist()
    frequent.append(len(data))
    rare.append(len(data))
    edges, at = [0], 0
    while at < len(data):
        cut = rare[min(bisect_left(rare, at + SHORTEST), len(rare) - 1)]
        if cut > at + USUAL:
            cut = frequent[min(bisect_left(frequent, at + USUAL), len(frequent) - 1)]
        at = min(cut, at + LONGEST)
        edges.append(at)
    return edges


def fingerprint(text: str | None) -> str:
    """The text's distinct chunks as sorted ``DIGITS``-digit entries; a null text is empty."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.array(boundaries(data))
    chunks = []
    per_stretch = STRETCH // LONGEST
    for at in range(0, len(edges) - 1, per_stretch):
        part = edges[at:at + per_stretch + 1]
        sizes = np.diff(part)
        offsets = np.arange(part[-1] - part[0]) - np.repeat(part[:-1] - part[0], sizes)
        digests = mix(np.add.reduceat(GEAR[data[part[0]:part[-1]]] * PLACES[offsets],
                                      part[:-1] - part[0]))
        chunks.append((digests >> np.uint64(32) << np.uint64(8)) | sizes.astype(np.uint64))
    if not chunks:
        return ""
    entries = np.unique(np.concatenate(chunks)).astype(">u8")
    return entries.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of the shorter text's chunks, by length, that the other has too.

    1 for equal fingerprints, 0 if just one of the texts is empty.
    """
    if a == b:
        return 1.0
    one, two = ({f[i:i + DIGITS] for i in range(0, len(f), DIGITS)} for f in (a, b))
    weight = lambda chunks: sum(int(chunk[-2:], 16) for chunk in chunks)
    return weight(one & two) / max(1, min(weight(one), weight(two)))


def _followed(docs: DataFrame) -> DataFrame:
    """``(bucket, place, text_key, guest, doc_id, text)``: ranges of ids, each with its follower.

    Every bucket holds a range of document ids and, as a guest, the document that
    comes after its last one in descending order, so that each document meets the
    next one inside its bucket.  Texts are moved once.
    """
    rows = docs.select("doc_id", "text", text_key().alias("text_key"),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = min(10_000, size // BYTES_PER_TASK + 1)
    cuts = rows.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        bucketed = rows.withColumn("bucket", F.lit(0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(
            rows).withColumn("bucket", F.col("bucket").cast("int"))
    first = bucketed.groupBy("bucket").agg(F.max(F.struct("place", "text_key")).alias("first"))
    heads = sorted(first.select("bucket", "first.*").collect(), reverse=True)
    hosts = [(place, key, heads[i - 1][0]) for i, (_, place, key) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(hosts, "g_place long, g_key long, host int")
    met = bucketed.join(F.broadcast(guests), (F.col("place") == F.col("g_place"))
                        & (F.col("text_key") == F.col("g_key")), "left")
    stays = F.struct("bucket", F.lit(False).alias("guest"))
    visits = F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest"))
    return (met.select("place", "text_key", "doc_id", "text", F.explode(
                F.when(F.col("host").isNull(), F.array(stays)).otherwise(F.array(stays, visits)))
                .alias("stay"))
            .select("stay.*", "place", "text_key", "doc_id", "text")
            .repartitionById(len(splits) - 1, F.col("bucket"))
            .sortWithinPartitions("bucket", "guest", F.desc("place"), F.desc("text_key")))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited version of each.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``.  The edit replaces the last third of a text by the
    beginning of the next document's, in descending order of ids and after the
    last one the first.  Null texts are empty; documents without id come last;
    rows with the same id are ordered by a checksum of the text.  A single
    document follows itself.
    """
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def marked() -> Iterator[tuple]:
            for bucket, guest, _, _, doc_id, text in rows_of(batches):
                yield bucket, guest, doc_id, text or "", fingerprint(text)

        for (bucket, guest, doc_id, text, own), (_, _, _, next_text, following) in pairwise(
                marked()):
            if guest:  # the last row of its bucket
                continue
            changed = edited(text, next_text)
            changed_print = fingerprint(changed)
            yield ([doc_id], [len(text)], [hashlib.sha256(changed.encode()).hexdigest()], [own],
                   [changed_print], [likeness(own, changed_print)], [likeness(own, following)])

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    kinds = arrow_schema(schema)
    return _followed(docs).mapInArrow(lambda b: batches_of(results(b), kinds), schema)
