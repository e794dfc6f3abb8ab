"""Finding windows that occur earlier in the corpus, and bringing them back to their documents.

``windows`` tables have the columns ``window`` (hash), ``doc_id``, ``text_key``
and ``position``, one row for each window of a document that may be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneflow.llm.documents import text_key
from tuneflow.session import materialise

WINDOWS = "window long, doc_id long, text_key long, position int"


def later_occurrences(windows: DataFrame, place: Sequence[str]) -> DataFrame:
    """``(doc_id, text_key, positions)`` of windows that also occur at a smaller ``place``.

    The first place of every window is found by partial aggregation and joined
    back, so a window that a third of all documents share is never gathered in
    one task.
    """
    windows = materialise(windows, "windows")
    here = F.struct(*place) if len(place) > 1 else F.col(place[0])
    first = (windows.groupBy("window").agg(F.min(here).alias("first"), F.max(here).alias("last"))
             .where("first < last").drop("last"))
    return (windows.join(first, "window").where(here > F.col("first"))
            .groupBy("doc_id", "text_key").agg(F.collect_list("position").alias("positions")))


def with_positions(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the ``positions`` found in them, null where there are none."""
    found = found.select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"),
                         F.col("positions").alias("__positions"))
    return (docs.join(found, (F.col("doc_id") == F.col("__doc")) & (text_key() == F.col("__key")),
                      "left").drop("__doc", "__key"))
