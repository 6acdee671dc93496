"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.storage import small_side, stored


def _order(step: int, node: str) -> Column:
    """A new random order of the nodes in each step, so that no chain of nodes contracts one by one."""
    return F.struct(F.xxhash64(F.lit(step), F.col(node)).alias("order"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: node, root (one node of the component).

    `links` has two columns of the same type, a and b, in either direction;
    repeated links and links of a node to itself do no harm. In each step every
    node joins the lowest of itself and its neighbours, and joined nodes
    become one. That leaves a fraction of the nodes, so the steps grow with the
    logarithm of the largest component.
    """
    edges = stored(links.select("a", "b").distinct(), "component-links")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    step = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = F.least(F.min(_order(step, "b")), _order(step, "a"))
        joins = stored(both.groupBy("a").agg(lowest["node"].alias("to")), "component-steps")
        joins = small_side(joins)
        roots = stored(
            roots.join(joins, roots["root"] == joins["a"], "left")
            .select("node", F.coalesce("to", "root").alias("root")), "component-roots")
        of_b = joins.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = stored(
            edges.join(joins, "a").join(of_b, "b").where("to <> b_to")
            .select(F.least("to", "b_to").alias("a"), F.greatest("to", "b_to").alias("b")).distinct(), "component-links")
        step += 1
    return roots
