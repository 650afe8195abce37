"""Connected components of a link table, by contraction in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrecon.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """One row per node of ``links`` (columns ``a`` and ``b``): ``node`` and ``root``.

    Nodes of one component share a root, which is one of them. In each round every node
    moves to the first node it is linked with, in the order of a hash, and only links between
    the nodes that are left go on. So the table shrinks by a large factor every time, and the
    number of rounds grows with the logarithm of the nodes, also for long chains.
    """
    a, b = (F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("id")) for c in "ab")
    pairs = links.where("a <> b")
    edges = saved(pairs.select(a.alias("a"), b.alias("b")).union(pairs.select(b, a)).distinct(), "links")
    moves = []
    while not edges.isEmpty():
        move = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                     .select("node", F.least("node", "b").alias("root")), "moves")
        moves.append(move)
        left, right = move.toDF("a", "from"), move.toDF("b", "to")
        edges = saved(edges.join(left, "a").join(right, "b").where(F.col("from") != F.col("to"))
                      .select(F.col("from").alias("a"), F.col("to").alias("b")).distinct(), "links")
    if not moves:
        return edges.select(F.col("a.id").alias("node"), F.col("b.id").alias("root"))
    found = moves[0]
    for move in moves[1:]:
        later = move.toDF("root", "final")
        found = found.join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return saved(found.select(F.col("node.id").alias("node"), F.col("root.id").alias("root")), "components")
