"""Shards that each hold the corpus mixture in small: proportional stratified interleaving.

Rows are shuffled by a seeded hash within their source, and row k of a source
with n rows gets the place ``(k - 1/2) / n``.  Sorted by place, the sources are
interleaved in proportion, so every stretch of the order has the mixture of the
whole.  Cutting it into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.operators.ordering import with_running_totals


def interleaved_shards(rows: DataFrame, identity: Column, shards: int, source: str = "source",
                       seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    Row counts of any two shards differ by one at most.  ``identity`` should
    tell rows apart; rows with equal identity and source are interchangeable.
    A null source is a source like any other, and an empty table stays empty.
    Only narrow rows should be passed: they are sorted twice.
    """
    shuffled = F.xxhash64(F.lit(seed), identity)
    ranked = with_running_totals(rows.withColumn("__mix", shuffled),
                                 [F.col("__mix"), identity], {"__rank": F.lit(1)}, source)
    place = (F.col("__rank") - 0.5) / F.col("__rank_all")
    placed = with_running_totals(ranked, [place, F.col("__mix"), identity],
                                 {"__position": F.lit(1)})
    return (placed.withColumn("shard", F.expr(
                f"int((__position - 1) * {shards} div __position_all)"))
            .withColumn("slot", F.expr(
                f"__position - 1 - (shard * __position_all + {shards} - 1) div {shards}"))
            .drop("__mix", "__rank", "__rank_all", "__position", "__position_all"))
