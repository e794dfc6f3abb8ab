"""Stored tables with one current row per key, into which new rows are merged.

The keys are spread over a fixed number of groups, each in a folder of its own.
A merge writes new folders only for the groups in which a row changes, then
publishes the new set of folders in one step.  Rows older than the stored ones
change nothing, so merging the same rows again, or in another order, gives the
same table.  Folders named by the current version hold live rows however old they
are; a retention policy may remove only those that ``current_folders`` leaves out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.publishing import publish, published, published_paths
from tuneflow.session import materialise, new_run_dir

GROUPS = 256
GROUP = "key_group"


def current_folders(spark: SparkSession, name: str, source: str) -> dict[int, str]:
    """The folder of every key group in the current version."""
    return {int(path.rpartition("=")[2]): path for path in published_paths(spark, name, source)}


def merge_rows(rows: DataFrame, name: str, source: str, keys: Sequence[str],
               version: Sequence[str], group_by: Sequence[str] | None = None) -> DataFrame | None:
    """Merge ``rows`` into the table ``name`` of ``source`` and return the whole table.

    Of rows with equal ``keys`` (nulls are equal), the one with the largest
    ``version`` stays, ties to the larger other values, compared in column order.
    A null version is the oldest.  ``group_by`` names the keys that share a group, so
    that rows arriving together touch few groups; by default all keys do.  One
    merge at a time: of two that run side by side, the later one wins.  The result is
    None as long as no row was ever merged.
    """
    spark = rows.sparkSession
    others = [c for c in rows.columns if c not in keys and c not in version]
    state = F.struct(*version, *others)
    group = F.pmod(F.xxhash64(*(group_by or keys)), F.lit(GROUPS)).cast("int")
    new = materialise(rows.groupBy(*keys).agg(F.max(state).alias("new"))
                      .withColumn(GROUP, group), "merged_rows")
    folders = current_folders(spark, name, source)
    touched = {r[0] for r in new.select(GROUP).distinct().collect()}  # at most GROUPS
    stored = [folders[g] for g in sorted(touched & folders.keys())]
    merged = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    if stored:
        old = spark.read.parquet(*stored).select(
            *keys, F.lit(None).cast(new.schema["new"].dataType).alias("new"),
            group.alias(GROUP), state.alias("old"))
        merged = (merged.unionByName(old).groupBy(GROUP, *keys)
                  .agg(F.max("new").alias("new"), F.max("old").alias("old")))
        newer = F.col("old").isNull() | (F.col("new") > F.col("old"))
        touched = {r[0] for r in merged.where(newer).select(GROUP).distinct().collect()}
    if touched:
        out = new_run_dir(spark, name)
        # Sorted by group, a group's rows are in few files, and a large group is in several.
        (merged.where(F.col(GROUP).isin(sorted(touched)))
         .select(GROUP, *keys, F.greatest("new", "old").alias("row"))
         .select(GROUP, *keys, "row.*")
         .repartitionByRange(GROUP, *keys).write.partitionBy(GROUP).parquet(out))
        folders |= {g: f"{out}/{GROUP}={g}" for g in touched}
        publish(spark, name, source, *[folders[g] for g in sorted(folders)])
    return published(spark, name, source)
