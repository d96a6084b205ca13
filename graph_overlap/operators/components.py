"""Connected components of any link table, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.sources.storage import Rounds


def _to_minimum(pairs: DataFrame) -> DataFrame:
    """``node, other, low``: each pair with the smallest ID among the node and all its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(lowest, "node").withColumn("low", F.least("low", "node"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every ID in a link; the component is its smallest ID.

    ``links`` has two ID columns. Alternating star operations (Kiveris et al.,
    2014) hang every node under the smallest ID it can see: first its larger
    neighbours, then its smaller ones, until the links no longer change. Hot
    nodes only take part in a grouped minimum and a join.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where((a != b) & a.isNotNull() & b.isNotNull())
    rounds = Rounds(links.sparkSession, "components")
    links = rounds.write(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if mark == seen:
            break
        seen = mark
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_minimum(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _to_minimum(large.distinct())
        hung = small.select(F.col("other").alias("node"), F.col("low").alias("other")).where("node != other")
        links = rounds.write(hung.unionByName(small.select("node", F.col("low").alias("other"))).distinct())
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.toDF("node", "component").unionByName(roots.select("node", F.col("node").alias("component")))
