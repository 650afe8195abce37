"""A Merkle manifest of a table: one digest for all rows, and a proof for each row that it is part of them.

Rows are the leaves of one binary tree for each value of a column, and the tops of these
trees are the leaves of the last one. Trees are built in groups of ``LEVELS`` levels, so a
thousand times the rows cost one or two rounds more. Every group's top holds the
siblings on its way to the top of the group above. Self-joins double that way, time after
time, and put the siblings together until it reaches the top of the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docrecon.llm.storage import saved

LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: Column) -> Column:
    """The SHA-256 digest of the texts put together, as hexadecimal text."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The digest of one row: each value with its length in bytes before it, ``-`` for a null."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def proof_digest(siblings: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf up."""
    return digest(F.array_join(F.transform(siblings, _hex), ""))


def fold(leaf: Column, position: Column, siblings: Column) -> Column:
    """The digest at the top that a leaf and its proof lead to.

    The bits of ``position`` say on which side each sibling stands; a null sibling means that
    the node stood alone.
    """

    def up(below: Column, sibling: Column) -> Column:
        other = F.coalesce(_hex(sibling), F.lit(""))
        is_right = below["position"] % 2 == 1
        return F.struct(F.when(is_right, digest(other, below["digest"])).otherwise(digest(below["digest"], other)).alias("digest"),
                        F.shiftright(below["position"], 1).alias("position"))

    return F.aggregate(siblings, F.struct(leaf.alias("digest"), position.alias("position")), up, lambda top: top["digest"])


def _numbered(leaves: DataFrame) -> tuple[DataFrame, int]:
    """The leaves with their ``position`` in their tree, from 0, and the ``levels`` above them; and the most levels.

    Ranges of leaves are numbered side by side and moved by the number of leaves before them.
    """
    dealt = saved(leaves.repartitionByRange("tree", "order", "digest").withColumn("part", F.spark_partition_id()), "leaves")
    tree = Window.partitionBy("tree")
    levels = F.when(F.col("all") > 1, F.length(F.bin(F.col("all") - 1))).otherwise(0)
    sizes = saved(dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
                  .select("tree", "part", F.sum("n").over(tree).alias("all"),
                          (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
                  .select("tree", "part", "before", levels.alias("levels")), "sizes")
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("order", "digest")) - 1
    nodes = (dealt.withColumn("within", within).join(sizes, ["tree", "part"])
             .select("tree", (F.col("before") + F.col("within")).alias("position"), "levels", "digest", "row"))
    return nodes, sizes.agg(F.max("levels")).first()[0] or 0


def _pair_up(nodes: Column) -> Column:
    """The parents of a level of nodes; a last node without a partner has one of its own."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")),
                       lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _siblings(digests: Column, position: Column) -> Column:
    """The siblings of a node on the way to the top of its group; null where it stands alone."""
    place = (position % 2**LEVELS).cast("int")
    return F.transform(F.slice(digests, 1, F.size(digests) - 1), lambda level, i: F.unhex(
        F.get(level, F.call_function("shiftright", place, i).bitwiseXOR(F.lit(1)))))


def _groups(nodes: DataFrame) -> DataFrame:
    """Groups of neighbouring nodes: the ``members``, the ``digests`` of every level from theirs to
    the top of the group, that ``top``, and the ``levels`` above it."""
    rise = F.least(F.lit(LEVELS), F.col("levels"))
    steps = F.when(rise > 0, F.sequence(F.lit(1), rise)).otherwise(F.array().cast("array<int>"))
    in_order = F.array_sort(F.collect_list(F.struct("position", "digest", "row")),
                            lambda a, b: F.signum(a["position"] - b["position"]).cast("int"))
    digests = F.aggregate(steps, F.array(F.col("members.digest")),
                          lambda found, _: F.concat(found, F.array(_pair_up(F.element_at(found, -1)))))
    return (nodes.groupBy("tree", F.shiftright("position", LEVELS).alias("group"), "levels")
            .agg(in_order.alias("members")).withColumn("digests", digests)
            .select("tree", "group", "members", "digests", F.element_at("digests", -1)[0].alias("top"),
                    (F.col("levels") - rise).alias("levels")))


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs for the leaves of many trees, and the ``top`` of each ``tree``.

    ``leaves`` has the columns ``tree`` (not null), ``order`` (of the leaves in a tree), ``digest`` and
    ``row`` (what to carry along). The proofs have ``tree``, ``row``, ``digest``, ``position`` and ``siblings``.
    """
    nodes, height = _numbered(leaves)
    nothing, row_type = F.array().cast("array<binary>"), leaves.schema["row"].dataType
    rounds = [saved(_groups(nodes), "groups")]
    while len(rounds) * LEVELS < height:
        below = rounds[-1].where("levels > 0")
        rounds.append(saved(_groups(below.select("tree", F.col("group").alias("position"), "levels", F.col("top").alias("digest"),
                                                 F.lit(None).cast(row_type).alias("row"))), "groups"))
    tops = reduce(DataFrame.union, [groups.where("levels = 0").select("tree", "top") for groups in rounds])

    def node(number: int, position: str) -> Column:
        return F.struct(F.lit(number).alias("round"), F.col(position).alias("position"))

    # From the top of each group to the top of the group that it belongs to.
    ways = [groups.select("tree", "group", "digests", F.explode("members.position").alias("position"))
            .select("tree", node(i, "position").alias("node"), node(i + 1, "group").alias("up"),
                    _siblings(F.col("digests"), F.col("position")).alias("siblings"))
            for i, groups in enumerate(rounds) if i]
    proved = rounds[0].withColumn("node", node(1, "group")).withColumn("more", nothing)
    if ways:
        ways, distance = saved(reduce(DataFrame.union, ways), "ways"), 1
        while distance < len(rounds) - 1:
            onward = ways.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("siblings").alias("more"))
            ways = saved(ways.join(onward, ["tree", "up"], "left").select(
                "tree", "node", F.coalesce("next", "up").alias("up"),
                F.concat("siblings", F.coalesce("more", nothing)).alias("siblings")), "ways")
            distance *= 2
        proved = proved.drop("more").join(ways.select("tree", "node", F.col("siblings").alias("more")), ["tree", "node"], "left")
    return (proved.select("tree", "digests", F.coalesce("more", nothing).alias("more"), F.explode("members").alias("leaf"))
            .select("tree", "leaf.row", "leaf.digest", "leaf.position",
                    F.concat(_siblings(F.col("digests"), F.col("leaf.position")), "more").alias("siblings")), tops)


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", tree: str = "lang",
             keep: Sequence[Column] = ()) -> DataFrame:
    """One row per row of ``docs`` with its proof.

    Columns: the key, the named columns ``keep``, ``leaf`` (the digest of ``fields``), ``subroot`` (the
    top of its tree), ``root`` (of all rows), ``position`` and ``siblings``; ``fold`` leads from a leaf to the root.

    There is a tree for each value of ``tree``, nulls included; its leaves are in order of the key,
    nulls first, and rows that repeat a key in order of their digests. Without rows there is no root.
    """
    leaves = saved(docs.select(
        F.struct(F.col(tree).alias("value")).alias("tree"), F.col(key).alias("order"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"), F.struct(F.col(key).alias(key), *keep).alias("row")), "digests")
    own, subroots = prove(leaves)
    subroots = saved(subroots, "subroots")
    above, root = prove(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("top").alias("digest"),
                                        F.struct("tree", "top").alias("row")))
    above = above.join(root, "tree").select("row.tree", F.col("row.top").alias("subroot"), F.col("top").alias("root"),
                                            F.col("position").alias("place"), F.col("siblings").alias("last"))
    # The bits of a position in the last tree follow those in the leaf's own tree.
    position = F.col("position") + F.call_function("shiftleft", "place", F.size("siblings"))
    return own.join(above, "tree").select("row.*", F.col("digest").alias("leaf"), "subroot", "root", position.alias("position"),
                                          F.concat("siblings", "last").alias("siblings"))
