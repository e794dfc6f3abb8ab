"""Running totals over a global order, without gathering the rows in one task.

A window without partitions puts the whole table into one task, and one over
``source`` does so with a source that holds a third of the rows.  Here rows are
range-sorted into slices; each slice is summed on its own, and the totals of the
slices before it, one small row per slice and group, are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneflow.session import materialise


def with_running_totals(df: DataFrame, order: Sequence[Column], values: dict[str, Column],
                        group: str | None = None) -> DataFrame:
    """Add each name of ``values``, the sum up to and including the row, and ``<name>_all``.

    Rows ascend by the values of ``order``, within ``group`` if it is given;
    a null group is a group like any other.  ``<name>_all`` is the sum over the
    whole group.  ``order`` should tell all rows apart that differ, else ties
    fall either way.  The rows are stored once, so pass only columns that the
    result needs.
    """
    keys = [F.col(group)] if group else []
    order_names = [f"__order{i}" for i in range(len(order))]
    rows = df.withColumns({**dict(zip(order_names, order)), **values})
    rows = rows.repartitionByRange(*keys, *[F.col(c) for c in order_names])
    rows = materialise(rows.withColumn("__slice", F.spark_partition_id()), "slices")

    slices = rows.groupBy(*keys, "__slice").agg(*[F.sum(v).alias(v) for v in values])
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *[k.alias("__group") for k in keys], F.col("__slice").alias("__slice_id"),
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"__before_{v}") for v in values],
        *[F.sum(v).over(whole).alias(f"{v}_all") for v in values])

    within = (Window.partitionBy(*keys, "__slice").orderBy(*order_names)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col("__slice") == F.col("__slice_id")
    if group:
        same = same & F.col(group).eqNullSafe(F.col("__group"))
    return (rows.withColumns({v: F.sum(v).over(within) for v in values})
            .join(slices, same)
            .withColumns({v: F.col(v) + F.col(f"__before_{v}") for v in values})
            .drop("__group", "__slice", "__slice_id", *order_names,
                  *[f"__before_{v}" for v in values]))


def order_numbers(values: DataFrame, column: str) -> DataFrame:
    """``(column, number)``: each distinct value once, a larger value having a larger number.

    Numbers take a tenth of the room of long ids in shuffles and files, and ties that
    fall to the larger id still do.  They have gaps.  Store the result, as another run
    may number otherwise.
    """
    return (values.select(column).distinct().repartitionByRange(column)
            .sortWithinPartitions(column).withColumn("number", F.monotonically_increasing_id()))


def to_numbers(df: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """``df`` with its values in ``column`` replaced by their ``numbers``; others are dropped."""
    known = numbers.toDF("__value", "__number")
    return (df.join(known, F.col(column) == F.col("__value"))
            .withColumn(column, F.col("__number")).drop("__value", "__number"))


def from_numbers(df: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """The reverse of ``to_numbers``; a null stays null."""
    known = numbers.toDF("__value", "__number")
    return (df.join(known, F.col(column) == F.col("__number"), "left")
            .withColumn(column, F.col("__value")).drop("__value", "__number"))
