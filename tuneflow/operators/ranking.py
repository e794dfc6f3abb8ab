"""Top-k selection, per group or over a whole relation.

The cut is ``row_number``: exactly k rows are kept even inside a tie, and ties
are broken by the listed tie-break columns so the result is deterministic.

Per-group top-k compiles to ``WindowGroupLimit``: every map task keeps only its
best k rows per group before the shuffle, so a group holding a third of all
rows (a heavy listener, a hit song) reaches its reducer already cut to k rows
per input partition.  A global top-k compiles to ``TakeOrderedAndProject``,
which does the same without any grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _order(order_by: OrderSpec) -> list[Column]:
    """Strings sort descending (the usual "most first" order); Columns as given."""
    return [F.col(c).desc() if isinstance(c, str) else c for c in order_by]


def top_k(df: DataFrame, order_by: OrderSpec, k: int,
          group_by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_by``, numbered 1..k.

    ``order_by`` lists the sort keys, most significant first; a plain column
    name means descending.  Include enough tie-break keys to make the order
    total, or the cut inside a tie is arbitrary.
    """
    order = _order(order_by)
    if group_by:
        window = Window.partitionBy(*group_by).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(window))
                .where(F.col(rank_col) <= k)
                .withColumn(rank_col, F.col(rank_col).cast("bigint")))
    cut = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
