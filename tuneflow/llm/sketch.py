"""A Count-Min sketch of a corpus, counted in parallel and kept as "occurs again" bits.

A sketch has a few rows of cells.  A value adds one to one cell of every row, so
the smallest of its cells never undercounts it.  Each task counts its own
documents and hands over its non-zero cells; Spark adds them up by cell.  As the
question is only whether a value may occur in two documents, one bit for each
cell is enough from there on.  The number of cells follows the corpus up to
``MAX_CELLS`` per row, which bounds the broadcast to 256 MB; a larger corpus
keeps exact results and lets more values through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.llm.hashing import mix

ROWS = 2
MAX_CELLS = 1 << 30
BLOCK = 1 << 16  # cells whose bits travel together


def cells_for(expected: int) -> int:
    """Cells per row for so many distinct values: eight each, as a power of two within bounds."""
    return min(MAX_CELLS, max(BLOCK, 1 << (8 * max(expected, 1) - 1).bit_length()))


def cells_of(values: np.ndarray, cells: int) -> np.ndarray:
    """The cells of every value, one array row for each row of the sketch."""
    return np.stack([(mix(values + np.uint64(row + 1)) & np.uint64(cells - 1))
                     + np.uint64(row * cells) for row in range(ROWS)])


def repeated_bits(counted: DataFrame, cells: int) -> Broadcast:
    """Merge partition sketches ``(cell, n)`` and broadcast the bits of cells above one."""
    bits, _ = _merged(counted, cells, F.lit(False))
    return counted.sparkSession.sparkContext.broadcast(bits)


def repeated_and_frequent(counted: DataFrame, cells: int, often: int) -> Broadcast:
    """Like ``repeated_bits``, in a pair with the ascending cells above ``often``."""
    return counted.sparkSession.sparkContext.broadcast(_merged(counted, cells, F.col("n") > often))


def _merged(counted: DataFrame, cells: int, frequent: Column) -> tuple[np.ndarray, np.ndarray]:
    repeated = counted.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    blocks = repeated.groupBy(F.expr(f"int(cell div {BLOCK})").alias("block"),
                              frequent.alias("frequent")).agg(
        F.collect_list(F.expr(f"int(cell % {BLOCK})")).alias("offsets"))

    def pack(batches):
        for batch in batches:
            packed = []
            for offsets in batch["offsets"]:
                flags = np.zeros(BLOCK, np.uint8)
                flags[offsets.values.to_numpy()] = 1
                packed.append(np.packbits(flags).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["frequent"], pa.array(packed, pa.binary())],
                ["block", "frequent", "bits"])

    bits = np.zeros(ROWS * cells // 8, np.uint8)
    often = [np.empty(0, np.int64)]
    packed_blocks = blocks.mapInArrow(pack, "block int, frequent boolean, bits binary")
    for block, is_frequent, packed in packed_blocks.toLocalIterator():
        new = np.frombuffer(packed, np.uint8)
        bits[block * BLOCK // 8:(block + 1) * BLOCK // 8] |= new
        if is_frequent:
            often.append(np.flatnonzero(np.unpackbits(new)) + block * BLOCK)
    return bits, np.sort(np.concatenate(often)).astype(np.uint64)


def maybe_repeated(values: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    """Which values may occur in two documents; false only for those that do not."""
    at = cells_of(values, cells)
    found = (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
    return found.all(axis=0)


def maybe_frequent(values: np.ndarray, often: np.ndarray, cells: int) -> np.ndarray:
    """Which values may be frequent, by the ascending cells ``often``; false only for others."""
    if not len(often):
        return np.zeros(len(values), bool)
    at = cells_of(values, cells)
    return (often[np.minimum(np.searchsorted(often, at), len(often) - 1)] == at).all(axis=0)
