"""tuneflow: a tag-affinity music recommender and its data tooling, built on Spark.

From listening histories (listener, song, play count) and free-text track tags,
the library finds each listener's favourite songs, the listeners who share most
of them, the songs those neighbours favour, and scores those candidate songs by
how often the listener has met their tags.  Every step is a lazy DataFrame
function, so any number of target listeners is served by one Spark plan.

Packages:

* ``tuneflow.functions``  column expressions (field splitting, tokens, tag lists)
* ``tuneflow.sources``    table loading, delimited text readers and writers, and
  the parsers for raw landing lines
* ``tuneflow.operators``  reusable DataFrame operators (top-k, joins, counts,
  sparse matrix product, sketches, graph and factor models)
* ``tuneflow.plans``      the composed recommender and the named jobs
* ``tuneflow.streaming``  Structured Streaming versions of the ingest and counts
"""

__all__ = ["__version__"]

__version__ = "0.2.0"
