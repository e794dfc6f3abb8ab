"""A Merkle manifest: one digest for a whole dataset, and a short proof for every row.

The rows of a group are the leaves of a tree; two neighbouring nodes make one of
the next level, and the last may be alone.  The groups' top digests are the
leaves of one more tree, whose top stands for the dataset.  Whoever has that
digest can check a single row against it with the siblings on its way up.

A level is worked out in place: the node that begins at a row is that row's
value, so its sibling lies a fixed number of rows before or after it, and ``lag``
and ``lead`` fetch it.  Windows span aligned runs of ``2 ** LEVELS`` rows, so no
group is gathered in one task however large it is; the tops of the runs go on to
the same step, as a table that is smaller by that factor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneflow.operators.ordering import with_running_totals
from tuneflow.session import materialise

LEVELS = 8  # levels of a tree that one pass works out
RUN = 1 << LEVELS
NO_STEPS = "cast(array() as array<struct<left:string,right:string>>)"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of values, each preceded by its length in bytes; a null is a lone ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The digest at the end of ``path`` if it starts from ``digest``."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path in one text, level by level."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def _with_paths(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the columns ``finish`` adds to the tops of their trees, paths prolonged.

    ``nodes`` has ``tree``, ``at`` (place from 0), ``n`` (nodes of the tree) and
    ``digest``.  ``largest`` is the greatest ``n``.
    """
    if largest <= 1:
        return finish(nodes)
    run = Window.partitionBy("tree", "run").orderBy("at")
    rows = nodes.withColumn("run", F.shiftright("at", LEVELS)).withColumn("node", F.col("digest"))
    for level in range(LEVELS):
        width = 1 << level
        goes_on = F.col("n") > width  # a node that is alone is the top
        is_first = F.col("at") % (2 * width) == 0
        before = F.when(~is_first, F.lag("node", width).over(run))
        after = F.when(is_first & (F.col("at") + width < F.col("n")),
                       F.lead("node", width).over(run))
        rows = rows.withColumns({"before": F.coalesce(before, F.lit("")),
                                 "after": F.coalesce(after, F.lit(""))})
        rows = rows.withColumn(f"step{level}", F.when(
            goes_on & (F.col("at") % width == 0),
            F.struct(F.col("before").alias("left"), F.col("after").alias("right"))))
        parent = F.when(goes_on, F.sha2(F.concat("node", "after"), 256)).otherwise(F.col("node"))
        rows = rows.withColumn("node", F.when(is_first, parent))
    # The node that holds a row begins at it or before, at the last row with a step.
    so_far = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    rows = materialise(rows.select(*nodes.columns, "run", "node",
                                   F.array_compact(F.array(*steps)).alias("steps")), "tree_levels")

    tops = rows.where(f"at % {RUN} = 0").select(
        "tree", F.col("run").alias("at"), F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"),
        F.col("node").alias("digest"))
    above = _with_paths(tops, -(-largest // RUN), finish).drop("n", "digest")
    above = above.withColumnsRenamed({"tree": "tree_above", "at": "run_above"})
    return (rows.join(above, F.col("tree").eqNullSafe(F.col("tree_above"))
                      & (F.col("run") == F.col("run_above")))
            .withColumn("path", F.concat("steps", "path"))
            .drop("run", "node", "steps", "tree_above", "run_above"))


def with_proofs(rows: DataFrame, group: Column, order: Column, digest: Column,
                carried: Sequence[str] = ()) -> DataFrame:
    """``carried`` columns of ``rows`` with ``leaf``, ``path``, ``subroot`` and ``root``.

    Leaves of a ``group`` ascend by ``order``, nulls first, then by ``digest``, so
    the manifest does not depend on how rows are stored; groups ascend likewise.
    Equal rows stay separate leaves.  A null group is a group like any other,
    and an empty table has no root.  ``folded(leaf, path)`` gives ``root`` for
    untouched rows.  Columns of ``rows`` that are not ``carried`` are left out,
    so their names do not matter; a carried one may not have a name given above.
    """
    kept = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(carried)]
    leaves = with_running_totals(
        rows.select(group.alias("tree"), order.alias("order"), digest.alias("digest"), *kept),
        [F.col("order"), F.col("digest")], {"place": F.lit(1).cast("long")}, "tree")
    leaves = leaves.select("tree", (F.col("place") - 1).alias("at"),
                           F.col("place_all").alias("n"), "digest",
                           *[f"kept_{i}" for i in range(len(carried))])

    def top(nodes: DataFrame) -> DataFrame:
        return nodes.withColumns({"path": F.expr(NO_STEPS), "root": F.col("digest")})

    def join_trees(nodes: DataFrame) -> DataFrame:
        placed = with_running_totals(nodes.select("tree", "digest"), [F.col("tree")],
                                     {"place": F.lit(1).cast("long")})
        trees = placed.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("at"),
                              F.col("place_all").alias("n"), "digest", F.col("tree").alias("name"))
        found = _with_paths(trees, trees.count(), top).select(
            "name", F.col("digest").alias("subroot"), "path", "root")
        return nodes.join(found, F.col("tree").eqNullSafe(F.col("name"))).drop("name")

    largest = leaves.agg(F.max("n")).first()[0] or 0
    return _with_paths(leaves, largest, join_trees).select(
        *[F.col(f"kept_{i}").alias(name) for i, name in enumerate(carried)],
        F.col("digest").alias("leaf"), "path", "subroot", "root")
