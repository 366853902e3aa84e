"""Connected components of a link table, by alternating star contraction.

Each round points every node's larger neighbours at its smallest one, first
from all neighbours and then from the smaller ones only, until the links form
stars around the smallest node of each component. A round is a few joins and
aggregates on the link table, so neither links nor components reach the driver,
and the number of rounds grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """For links that all run from the larger node ``a`` to the smaller node ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (two columns of ids) to (node, component): the smallest id reachable.

    Only linked nodes are listed, the smallest one of each component left out.
    Links with a null end or from a node to itself are ignored.
    """
    links = links.toDF("a", "b").where("a != b")
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.toDF("node", "component")
        seen = state
        links = materialize(_small_star(_large_star(links)))
