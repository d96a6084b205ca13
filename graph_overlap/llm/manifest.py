"""A Merkle manifest of a corpus: one root for all documents, and a proof for each.

Every document is a leaf. The leaves of a source, by rising ``doc_id``, are
hashed in runs of :data:`FAN` neighbours, then the results in the same way,
until one node is left: the source's root. The sources' roots, in byte order of
the source, make up the root of the corpus. A document's proof are the other
nodes of every run on its way up; with them, anybody can recompute the root from
the document alone.

The tree grows by windows. A node stands in the row of its first leaf, so the
neighbours of a node are a fixed number of rows away: ``lag`` and ``lead`` fetch
them, masked by the node's slot in its run and the run's length, and the row of
a run's first node takes the hash of the run. Windows run over blocks of
:data:`FAN` to the power :data:`LEVELS` rows, so a source of any size is spread
over all tasks; the blocks' nodes are the next, much smaller table.

Defined results for odd input: a null is a value of its own in every column; a
null source comes first; rows repeated under one ``doc_id`` are leaves of their
own, ordered by their hashes; an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graph_overlap.operators.stats import rank_by
from graph_overlap.sources.storage import checkpointed

#: Nodes hashed together.
FAN = 3
#: Levels built in one pass; a block has ``FAN ** LEVELS`` nodes.
LEVELS = 6
BLOCK = FAN**LEVELS
#: The columns that a leaf covers, in order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_hash(values: list[Column]) -> Column:
    """Hash of a document's values; each goes in as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf hash and its proof."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``block``, the steps of their proofs inside it as ``path``, and, in its first row, its node as ``hash``."""
    order = Window.partitionBy("tree", "block").orderBy("at")
    nodes = nodes.withColumn("block", F.floor(F.col("at") / BLOCK))
    names = [f"_step{level}" for level in range(LEVELS)]
    for level, name in enumerate(names):
        width = FAN**level
        count = F.ceil(F.col("size") / width)
        place = F.floor(F.col("at") / width)
        slot = place % FAN
        length = F.least(F.lit(FAN), count - place + slot)
        before = [F.when(slot >= k, F.lag("hash", k * width).over(order)).otherwise("") for k in range(FAN - 1, 0, -1)]
        after = [F.when(slot + k < length, F.lead("hash", k * width).over(order)).otherwise("") for k in range(1, FAN)]
        run = F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))
        # A tree that is down to one node has no further runs; that node moves up as it is.
        nodes = nodes.withColumn(name, F.when((F.col("at") % width == 0) & (count > 1), run))
        parent = F.when(count > 1, F.sha2(F.concat("hash", F.col(name)["after"]), 256)).otherwise(F.col("hash"))
        nodes = nodes.withColumn("hash", F.when(F.col("at") % (FAN * width) == 0, parent))
    # Every row passes the runs that the rows of its nodes hold, which are the last ones at or before it.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = F.array_compact(F.array(*[F.last(n, ignorenulls=True).over(so_far) for n in names]))
    return nodes.withColumn("path", steps).drop(*names)


def _proved(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes(tree, at, size, hash, ...)`` with ``path`` and all that ``top`` adds to the last node of each tree.

    ``at`` is the node's place in its tree, from 0, and ``size`` the tree's number of nodes.
    """
    if nodes.where("size > 1").isEmpty():
        return top(nodes)
    grown = _grown(nodes)
    smaller = F.ceil(F.col("size") / BLOCK).alias("size")
    blocks = grown.where(F.col("at") % BLOCK == 0).select("tree", F.col("block").alias("at"), smaller, "hash")
    above = _proved(checkpointed(blocks, "blocks"), top).drop("size", "hash")
    above = above.withColumnsRenamed({"at": "block", "path": "_above"})
    return grown.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "_above")).drop("block", "_above")


def _placed(rows: DataFrame, key: str, tree: str) -> DataFrame:
    """``rows`` with their ``tree`` and, by ``key``, their place ``at`` in it and its ``size``."""
    ranked = rank_by(rows, key).withColumn("tree", F.expr(tree))
    trees = ranked.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    placed = ranked.join(checkpointed(trees, "trees"), "tree")
    return placed.withColumn("at", F.col("position") - F.col("first")).drop("position", "first")


def build_manifest(docs: DataFrame, changed: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, path, found`` for every row of ``docs``.

    ``path`` lists the runs up to the root, each as the hashes before and after
    the document's own node. ``found`` is the leaf hash of the text as it is
    found later, which ``changed(doc_id, text)`` gives (the same text by default).
    ``docs`` holds :data:`COLUMNS`; other columns are ignored.
    """
    values = [F.col(c) for c in COLUMNS]
    leaf = leaf_hash(values)
    found = leaf_hash([*values[:-1], changed(F.col("doc_id"), F.col("text"))]) if changed else leaf
    # The source goes first: null, then by bytes.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select(F.struct(tree.alias("tree"), "doc_id", leaf.alias("hash")).alias("key"), found.alias("found"))
    leaves = _placed(checkpointed(leaves, "leaves"), "key", "key.tree")
    # Placed once, as the blocks and then the proofs are made from them.
    leaves = leaves.select("tree", "at", "size", "key.doc_id", "key.hash", F.col("key.hash").alias("leaf"), "found")

    def of_corpus(root: DataFrame) -> DataFrame:
        return root.withColumns({"path": F.expr(NO_STEPS), "root": F.col("hash")})

    def of_sources(subroots: DataFrame) -> DataFrame:
        sources = subroots.select(F.col("tree").alias("source"), F.col("hash").alias("subroot"), "hash")
        proved = _proved(_placed(sources, "source", "''"), of_corpus).select("source", "subroot", "root", "path")
        proved = checkpointed(proved, "sources").withColumnRenamed("source", "tree")
        return subroots.join(proved, "tree")

    return _proved(leaves, of_sources).select("doc_id", "leaf", "subroot", "root", "path", "found")
