"""Approximate aggregates with stated error bounds.

* Distinct listeners per song: a Theta sketch per song.  A sketch stays in exact
  mode (it keeps every hash) until it holds ``2**lg_entries`` distinct values, so
  small songs are counted exactly; above that the relative standard error is
  about ``1 / sqrt(2**lg_entries)``.
* Play-count quantiles per song: ``percentile_approx`` (a Greenwald-Khanna
  summary), whose rank error is at most ``n / accuracy`` and whose answers are
  values that occur in the data.
* Frequent tags: mergeable Misra-Gries summaries.  Each partition reduces its
  elements to at most ``k`` counters with ``mapInPandas``; summing the
  summaries undercounts any item by at most ``N / (k + 1)``.

All three keep a bounded summary per group or per partition, so a hit song or
a generic tag costs no more memory than any other key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.session import materialise

# The per-partition summary runs in Python workers.  Shipping this module's
# functions by value means workers need only numpy and pandas, not this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_per_key(df: DataFrame, key: str, value: str,
                            lg_entries: int = 14) -> DataFrame:
    """``(key, n)``: estimated distinct ``value`` per ``key``, exact below 2**lg_entries."""
    sketch = F.theta_sketch_agg(value, lg_entries)
    return (df.groupBy(key).agg(sketch.alias("s"))
            .select(key, F.theta_sketch_estimate("s").cast("bigint").alias("n")))


def approx_quantiles_per_key(df: DataFrame, key: str, value: str,
                             quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                             names: tuple[str, ...] = ("p50", "p90", "p99"),
                             accuracy: int = 10_000) -> DataFrame:
    """One row per key with the requested quantiles of ``value``."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    return (df.groupBy(key).agg(q.alias("q"))
            .select(key, *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]))


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            for item, n in items.value_counts(sort=False).items():
                counts[item] = counts.get(item, 0) + int(n)
            if len(counts) > 2 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        out = pd.DataFrame({"item": list(counts.keys()),
                            "n": np.array(list(counts.values()), dtype="int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "n": [total]})],
                        ignore_index=True)
    return summarise


def _reduce(counts: dict, k: int) -> dict:
    """Keep at most k counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    values = np.fromiter(counts.values(), dtype="int64", count=len(counts))
    cut = np.partition(values, len(values) - k - 1)[len(values) - k - 1]
    return {item: n - cut for item, n in counts.items() if n > cut}


def frequent_items(items: DataFrame, column: str | Column, min_share: float,
                   k: int | None = None) -> DataFrame:
    """Items whose share of all elements is at least ``min_share``: ``(item, n)``.

    Returned: every item with exact share >= ``min_share``, and no item below
    ``min_share - 1 / (k + 1)`` of the total; ``n`` undercounts by at most
    ``N / (k + 1)``.  ``k`` defaults to ``8 / min_share``.  Null elements are
    not items.
    """
    k = k or int(8 / min_share)
    value = F.col(column) if isinstance(column, str) else column
    elements = items.select(value.cast("string").alias("item")).where(F.col("item").isNotNull())
    summaries = elements.mapInPandas(_misra_gries(k), "item string, n bigint")
    merged = materialise(summaries.groupBy("item").agg(F.sum("n").alias("n")), "summaries")
    total = merged.where(F.col("item").isNull()).select("n")
    # One scalar: the element count, needed for the share threshold.
    n_total = (total.first() or [0])[0] or 0
    slack = n_total / (k + 1)
    return (merged.where(F.col("item").isNotNull()
                         & (F.col("n") >= F.lit(min_share * n_total - slack)))
            .select("item", F.col("n").cast("bigint").alias("n")))
