"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node it is connected to.

    Links are turned towards ever smaller neighbours, in two alternating steps, until each
    component is a star around its smallest node. Each round is written to the shared folder.
    The number of rounds grows with the logarithm of the component size.
    """
    stars = staged(edges.where("a != b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return stars.selectExpr("a as node", "b as root").union(
                stars.selectExpr("b as node", "b as root").distinct()
            )
        before = state
        both = stars.union(stars.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        # Each node hands its larger neighbours its smallest one.
        large = both.where("b > a").join(least, "a").selectExpr("b as a", "least(a, m) as b").distinct()
        # Each node then ties its smaller neighbours, and itself, to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b as a", "m as b").where("a != b")
        stars = staged(small.union(least.selectExpr("a", "m as b")).distinct(), "links")
