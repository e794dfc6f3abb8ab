"""From raw documents to training sequences: the corpus operators in a row.

``STAGES`` lists the steps.  Each takes ``(spark, docs, folder)``; all but the
last return documents with the columns they got.  ``run`` stores the result of
every stage in the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.llm import jobs, line_dedup, mixing, quality_rules, simhash
from tuneflow.session import materialise
from tuneflow.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that break no quality rule."""
    return quality_rules.judge(docs).where("rejected_by is null").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat in runs; documents of which nothing is left go."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.where("n_removed = 0 or n_removed < n_lines").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Ids may repeat or be missing, so rows are told apart by a stored key.
    """
    keyed = materialise(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed")
    rows = keyed.select(F.col("__row").alias("doc_id"), F.col("doc_id").alias("__id"), "text")
    groups = simhash.near_duplicate_groups(rows, shingle=4, max_bits=4)
    first = F.min(F.struct(F.col("__id").isNull(), "__id", F.col("doc_id").alias("__row")))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return keyed.join(kept, "__row", "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares.

    Every row is a document of its own, so repeated or missing ids don't matter.
    """
    keyed = materialise(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed")
    rows = keyed.select("__row", "source", jobs.word_count().alias("size"))
    mixed = mixing.mix_sources(materialise(rows, "sizes"), F.col("__row"), jobs.SOURCE_WEIGHTS)
    taken = mixed.where("copies > 0").select(
        "__row", F.expr("explode(sequence(1, copies))").alias("__copy"))
    return keyed.join(taken, "__row").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
