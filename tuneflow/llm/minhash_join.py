"""Near-duplicates by word shingles: a similarity join along chosen minwise tokens.

Similar sets often have the same smallest token under a random order of all
tokens.  A tree starts with all documents.  Each of its nodes picks one or two
such orders and deals its documents to children by their smallest tokens, so
similar documents stay together and others part.  Nodes of up to ``NODE_ROWS``
documents are compared exhaustively, on full sets.  Several independent trees
make it unlikely that a pair parts in all of them.

Documents that are all alike don't part, however deep the tree.  So in every
larger node a few leaders are compared with everyone and leave it, and a node
whose members are all linked by now, in whatever way, is done.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.llm.documents import add_columns, arrow_schema, batches_of, rows_of
from tuneflow.llm.hashing import item_hashes, mix, window_hashes, words_of
from tuneflow.operators.graph import component_labels
from tuneflow.operators.ranking import top_k
from tuneflow.session import materialise

ORDERS = 32  # random orders of tokens that trees choose from
FACTORS = mix(np.arange(5001, 5001 + ORDERS, dtype=np.uint64)) | np.uint64(1)
TREES = 4  # a pair just similar enough parts in all of them with a probability of 0.02 at worst
NODE_ROWS = 2000
NODE_SHINGLES = 4_000_000
LEADERS = 16
LEVELS = 3  # levels that a large node goes down at once


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words, ascending; A-Z are lower-cased.

    A text with fewer words has one run of all its words, one without words none.
    """
    words = [word.lower() for word in words_of(text)]
    return np.unique(window_hashes(item_hashes(words), min(width, max(len(words), 1))))


def smallest_tokens(tokens: np.ndarray) -> np.ndarray:
    """The smallest token of a set in each random order."""
    smallest = None
    for start in range(0, len(tokens), 1 << 14):
        part = (tokens[None, start:start + (1 << 14)] * FACTORS[:, None]).min(axis=1)
        smallest = part if smallest is None else np.minimum(smallest, part)
    return smallest


def common_tokens(sets: Sequence[np.ndarray], first: int) -> np.ndarray:
    """How many tokens each of the ``first`` sets shares with every set."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    starts = np.flatnonzero(np.diff(tokens[order], prepend=~tokens[order[:1]]))
    counts = np.diff(np.append(starts, len(tokens)))
    owners, counts = owners[np.repeat(counts > 1, counts)], counts[counts > 1]
    edges = np.concatenate(([0], np.cumsum(counts)))
    shared = np.zeros((first, len(sets)), np.float32)
    for at in range(0, len(counts), 1 << 12):
        part = edges[at:at + (1 << 12) + 1]
        has = np.zeros((len(sets), len(part) - 1), np.float32)
        has[owners[part[0]:part[-1]], np.repeat(np.arange(len(part) - 1), np.diff(part))] = 1
        shared += has[:first] @ has.T
    return shared.astype(np.int64)


def links_in(sets: Sequence[np.ndarray], first: int, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect each of the ``first`` sets with every similar one, directly or not."""
    sizes = np.array([len(s) for s in sets])
    shared = common_tokens(sets, first)
    similar = 100 * shared >= percent * (sizes[:first, None] + sizes - shared)
    group = np.arange(len(sets))
    for one in range(first):
        for other in np.flatnonzero(similar[one] & (group != group[one])).tolist():
            if group[other] != group[one]:
                yield one, other
                group[group == group[other]] = group[one]


def _children(members: DataFrame) -> DataFrame:
    """``(node, id, size, smallest)`` of the next level, for ``members`` with the same columns."""
    first = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(ORDERS))
    second = F.pmod(first + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(ORDERS - 1)),
                    F.lit(ORDERS))

    def child(order: Column) -> Column:
        return F.xxhash64("node", order, F.get("smallest", order))

    both = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(2)) == 0
    nodes = F.when(both, F.array(child(first), child(second))).otherwise(F.array(child(first)))
    return members.select(F.explode(nodes).alias("node"), "id", "size", "smallest")


def _compare(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` from ``members(node, part, leads, id)`` and ``texts(id, text)``."""
    # Texts are dealt out by id at every size, so that costs grow with the input and no faster.
    parts = (members.hint("merge").join(texts, "id").select("node", "part", "leads", "id", "text")
             .repartition("node", "part").sortWithinPartitions("node", "part", F.desc("leads"), "id"))
    kinds = arrow_schema("a long, b long")

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(rows_of(batches), key=lambda row: row[:2]):
            ids, leads, sets = [], 0, []
            for _, _, is_leader, member, text in rows:
                if is_leader or member not in ids[:leads]:  # a leader is a member as well
                    leads += is_leader
                    ids.append(member)
                    sets.append(shingles(text, width))
            found = list(links_in(sets, leads or len(sets), percent))
            if found:
                a, b = zip(*found)
                yield [ids[i] for i in a], [ids[i] for i in b]

    return parts.mapInArrow(lambda batches: batches_of(results(batches), kinds), "a long, b long")


def similar_sets(sets: DataFrame, texts: DataFrame, width: int, percent: int,
                 trees: int) -> DataFrame:
    """``(id, label)`` of every distinct set, with one label for those that links connect.

    ``sets`` has ``id``, ``size`` and ``smallest``, and ``texts`` has ``id`` and ``text``.
    """
    roots = sets.withColumn("node", F.explode(F.array(*[F.lit(i).cast("long") for i in range(trees)])))
    nodes, labels = _children(roots).drop("smallest"), None
    while True:
        members = nodes.withColumn("label", F.col("id"))
        if labels is not None:
            members = nodes.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        members = materialise(members, "members")
        parts = F.ceil(F.greatest(F.col("n") / NODE_ROWS, F.when(
            F.col("n") > 2, F.col("shingles") / NODE_SHINGLES).otherwise(0)))
        open_nodes = members.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"),
            F.min("label").alias("lowest"), F.max("label").alias("highest"),
        ).where("lowest < highest").select("node", "lowest", parts.cast("int").alias("parts"))
        members = materialise(members.join(open_nodes, "node"), "open_members")

        large = members.where("parts > 1")
        # Those outside the node's first group come first: they have the most to find.
        outside = (F.col("label") != F.col("lowest")).cast("int")
        leaders = materialise(top_k(large.withColumns({"outside": outside, "draw": F.xxhash64(
            "node", "id")}), ("outside", "draw"), LEADERS, group_by=["node"]), "leaders")
        everyone = members.select("node", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"),
                                  F.lit(False).alias("leads"), "id")
        everywhere = leaders.select("node", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
                                    F.lit(True).alias("leads"), "id")
        links = materialise(_compare(everyone.union(everywhere), texts, width, percent), "links")
        if labels is not None:
            links = links.union(labels.select("id", "label"))
        labels = component_labels(links).select(
            F.col("node").alias("id"), F.col("component").alias("label"))
        if leaders.isEmpty():
            return sets.select("id").join(labels, "id", "left").select(
                "id", F.coalesce("label", "id").alias("label"))
        # Stored first, so that Spark knows their size and may spare moving the texts.
        wanted = materialise(large.select("id").distinct(), "wanted")
        texts = materialise(texts.join(wanted, "id", "left_semi"), "texts")
        rest = large.join(leaders.select("node", "id"), ["node", "id"], "left_anti")
        nodes = rest.select("node", "id", "size").join(sets.select("id", "smallest"), "id")
        for _ in range(LEVELS):
            nodes = _children(nodes)
        nodes = nodes.drop("smallest")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    trees: int = TREES) -> DataFrame:
    """``docs`` without ``text``, with ``n_shingles`` and ``component_id``.

    A document is the set of its distinct word shingles.  Two are linked if they
    share at least ``percent`` of all their shingles, which is confirmed on the
    full sets; a linked pair is missed only if it parts in all ``trees``.
    ``component_id`` is the smallest ``doc_id`` that links reach.  Equal sets are
    linked and looked at once.  Texts that are null or have no word are linked
    with nothing.  Rows with the same id are separate documents; rows without id
    belong to groups but never name them, and have a null ``component_id`` in a
    group of only such rows.  Columns named like the two new ones are replaced.
    """
    def describe(text: str | None) -> tuple:
        found = shingles(text, shingle)
        if not len(found):
            return 0, None, None, None
        return (len(found), int(np.bitwise_xor.reduce(found).view(np.int64)),
                int(mix(found).sum().view(np.int64)), smallest_tokens(found).view(np.int64))

    keyed = docs.withColumn("__row", F.monotonically_increasing_id())
    stored = materialise(add_columns(
        keyed, ["text"], describe,
        "n_shingles long, __one long, __two long, __smallest array<long>"), "shingle_sets")
    sets = materialise(stored.where("n_shingles > 0").groupBy("__one", "__two").agg(
        F.min_by(F.struct(F.col("__row").alias("id"), F.col("n_shingles").alias("size"),
                          F.col("__smallest").alias("smallest")), "__row").alias("first"),
        F.min("doc_id").alias("lowest_id")).select("__one", "__two", "first.*", "lowest_id"),
        "distinct_sets")
    texts = stored.select(F.col("__row").alias("id"), "text")
    labels = materialise(similar_sets(sets.select("id", "size", "smallest"), texts, shingle, percent,
                                      trees), "set_labels")
    named = sets.select("id", "__one", "__two", "lowest_id").join(labels, "id")
    lowest = named.groupBy("label").agg(F.min("lowest_id").alias("component_id"))
    named = named.join(lowest, "label").select("__one", "__two", F.col("component_id").alias("__group"))
    return (stored.join(named, ["__one", "__two"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("__group"))
                        .otherwise(F.col("doc_id")))
            .drop("text", "__row", "__one", "__two", "__smallest", "__group"))
