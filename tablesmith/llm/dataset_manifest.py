"""A Merkle manifest of a dataset: one root digest that commits to every row, and a proof for each row.

Rows are the leaves of a tree for each group, in the order of their ids; the groups' roots are the
leaves of one more tree, whose root stands for the dataset. Every node carries the interval of
leaf ranks that it covers. So ancestors are found by containment, level by level, among the nodes
of one bucket: the ranks that a node of that level can cover. A node's siblings are the parts of
its parent's interval that its own leaves over.

Each level is an aggregate with at most ``fanout`` rows to a group and has a fraction of the rows
of the level below, so neither a large group of rows nor the root is work for a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.common import staged

#: A document's columns, in the order in which its digest takes them.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_PATH = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """Hex SHA-256 of a row's fields: each as its size in UTF-8 bytes, a colon and its text, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, place, digest, ...) with each row's rank in its tree and the tree's size.

    Rows are sorted into ranges; a row's rank is its place in its range and the rows of its tree
    in earlier ranges. Only a count for each range and tree is gathered.
    """
    order = ["tree", "place", "digest"]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    dealt = staged(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    runs = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    runs = staged(runs, "manifest-ranges")  # so that Spark knows how small it is
    return dealt.join(runs, ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The inner nodes of each level, lowest first: (tree, size, lo, hi, digest, children).

    ``lo`` and ``hi`` are the first and last leaf rank below a node. A tree ends at the level where
    one node covers all its leaves.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    below, width, levels = leaves.selectExpr("tree", "size", "rank as lo", "rank as hi", "digest"), 1, []
    while width < largest:
        runs = below.where(F.col("size") > width).groupBy("tree", "size", F.expr(f"lo div {width * fanout}"))
        nodes = runs.agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")).select(
            "tree", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children",
        )
        below, width = staged(nodes, "manifest-level"), width * fanout
        levels.append(below)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the node that covers each whole tree; a lone leaf is its own."""
    tops = leaves.where("size = 1").select("tree", "digest")
    for nodes in levels:
        tops = tops.union(nodes.where("lo = 0 and hi = size - 1").select("tree", "digest"))
    return tops


def _with_paths(leaves: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """``leaves`` with ``path``: the digests before and after each node on the way up to the tree's top."""

    def below(children: DataFrame, nodes: DataFrame | None, width: int) -> DataFrame:
        if nodes is None:
            return children.withColumn("path", F.array().cast(_NO_PATH))
        above = nodes.select(
            F.col("tree").alias("_tree"), F.expr(f"lo div {width}").alias("_bucket"), F.col("lo").alias("_lo"),
            F.col("hi").alias("_hi"), F.col("children").alias("_children"), F.col("path").alias("_path"),
        )
        inside = (F.col("_tree") == F.col("tree")) & (F.col("_bucket") == F.expr(f"lo div {width}"))
        inside &= (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi"))
        siblings = F.struct(
            F.array_join(F.filter("_children", lambda c: c["hi"] < F.col("lo"))["digest"], "").alias("before"),
            F.array_join(F.filter("_children", lambda c: c["lo"] > F.col("hi"))["digest"], "").alias("after"),
        )
        path = F.when(F.col("_tree").isNull(), F.array().cast(_NO_PATH)).otherwise(F.concat(F.array(siblings), "_path"))
        return children.join(above, inside, "left").select(*children.columns, path.alias("path"))

    nodes = None
    for level in range(len(levels), 0, -1):
        nodes = below(levels[level - 1], nodes, fanout ** (level + 1))
    rows = leaves.withColumns({"lo": F.col("rank"), "hi": F.col("rank")})
    return below(rows, nodes, fanout).drop("lo", "hi")


def manifest(
    docs: DataFrame, carry: dict[str, Column], fields: tuple[str, ...] = FIELDS, group: str = "lang",
    order: str = "doc_id", fanout: int = 8,
) -> DataFrame:
    """One row for each row of ``docs``: ``carry`` under its names, leaf, subroot, root and path.

    A leaf is the digest of a row's ``fields``. ``subroot`` stands for the row's group and ``root``
    for all rows. ``path`` has, from the leaf up to the root, the digests that stand before and
    after the row's own node; :func:`folded` turns it and a leaf into a root again.

    NULL is a group of its own, before the others, and a NULL id comes first in its group. Rows
    that repeat an id are leaves of their own, ordered by their digests. An empty table has no rows
    and so no root. Names in ``carry`` must not be those of the result.
    """
    digest = row_digest(*[F.col(f"`{f}`") for f in fields])
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    kept = F.struct(*[c.alias(k) for k, c in carry.items()]).alias("kept")
    leaves = _ranked(docs.select(kept, F.col(f"`{order}`").alias("place"), tree.alias("tree"), digest.alias("digest")))
    levels = _levels(leaves, fanout)

    subroots = _tops(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
    groups = _ranked(subroots)
    above = _levels(groups, fanout)
    root = _tops(groups, above).select(F.col("digest").alias("root"), F.lit("").alias("tree"))
    groups = _with_paths(groups, above, fanout).join(root, "tree")
    groups = groups.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above"))

    rows = _with_paths(leaves, levels, fanout).join(staged(groups, "manifest-groups"), "tree")
    return rows.select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "above").alias("path"))


def proof_digest(path: str = "path") -> Column:
    """Hex SHA-256 of all sibling digests of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: str | Column, path: str = "path") -> Column:
    """The root that a leaf and a path lead to: the manifest's own if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
