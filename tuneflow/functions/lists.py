"""Column expressions for ordered tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_tags(tags: Column | str) -> Column:
    """Drop null elements and read a null list as empty; order and repeats stay."""
    tags = _col(tags)
    return F.coalesce(F.filter(tags, lambda t: t.isNotNull()),
                      F.array().cast("array<string>"))


def head(tags: Column | str, n: int) -> Column:
    """The first ``n`` elements by position (all of them if fewer)."""
    return F.slice(_col(tags), 1, n)


def distinct_tags(tags: Column | str) -> Column:
    """The distinct elements of a list, in first-seen order."""
    return F.array_distinct(_col(tags))
