"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  A document of a source is expected
``target / source size`` times in the mix.  Along the documents of a source,
longest first, these expectations are summed, one random offset is added, and a
document is taken once for every whole number that the sum crosses at it.  So
each count is the expectation rounded down or up, and because neighbours in the
order are about equally long, the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.operators.ordering import with_running_totals


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = 3) -> DataFrame:
    """Targets of sources ``(source, source_size)``: adds ``target``.

    The sources, in code-point order with null last, take ``weights`` in turn.
    Together the targets make up the size of all sources.  No target exceeds
    ``max_repeats`` times its source; what is cut off is shared among the others
    by weight, until none exceeds its limit.  That state has one water level:
    a source gets ``level * weight`` or its limit, whichever is less, and it
    reaches its limit in the order of ``limit / weight``.
    """
    named = with_running_totals(sizes, [F.col("source").isNull(), F.col("source")],
                                {"__n": F.lit(1)})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.expr(f"int((__n - 1) % {len(weights)} + 1)"))
    limits = (named.withColumn("__weight", weight).drop("__n", "__n_all")
              .withColumn("__limit", (F.col("source_size") * max_repeats).cast("double")))
    order = [F.col("__limit") / F.col("__weight"), F.col("source").isNull(), F.col("source")]
    by_limit = with_running_totals(limits, order, {"__cut": F.col("__limit"),
                                                   "__weights": F.col("__weight")})
    # The level if exactly the sources before this one are at their limits: it rises as long
    # as the next source would exceed its own, and falls from then on.
    left = F.col("__cut_all") / max_repeats - (F.col("__cut") - F.col("__limit"))
    level = left / (F.col("__weights_all") - F.col("__weights") + F.col("__weight"))
    water_level = by_limit.agg(F.max(level)).first()[0] or 0.0
    return limits.select("source", "source_size",
                         F.least("__limit", F.lit(water_level) * F.col("__weight")).alias("target"))


def mix_sources(rows: DataFrame, identity: Column, weights: Sequence[float],
                max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """``rows`` (with ``source`` and ``size``) plus ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the row, at most ``max_repeats``
    times.  Runs over equal rows agree.  A source without words has the target 0
    and is left out.  ``identity`` orders rows of equal size; rows that agree in
    it are interchangeable.  Only narrow rows should be passed.  Columns named like
    the three new ones are replaced.
    """
    rows = rows.drop("source_size", "target", "copies")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    ranked = with_running_totals(rows, [-F.col("size"), F.xxhash64(F.lit(seed), identity),
                                        identity], {"__rank": F.lit(1)}, "source")
    targets = targets.withColumnRenamed("source", "__source")
    rated = ranked.join(targets, F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "__rate", F.when(F.col("source_size") == 0, 0.0)
        .otherwise(F.col("target") / F.col("source_size")))

    # One offset per source, seeded so that reruns agree.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))),
                    F.lit(1 << 20)) / (1 << 20)
    crossed = (F.floor(F.col("__rank") * F.col("__rate") + offset)
               - F.floor((F.col("__rank") - 1) * F.col("__rate") + offset))
    return rated.withColumn("copies", crossed).drop("__source", "__rank", "__rank_all", "__rate")
