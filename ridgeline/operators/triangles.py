"""Triangles of a graph: how closely the neighbours of each node are linked.

Nodes are numbered by their number of neighbours, and every link points from the lower number to
the higher. A node then has at most ``sqrt(2 * links)`` links that leave it, even one that the whole
graph links to, so lists of them stay short. A triangle is a link whose two ends both point to the
same third node; the lists are intersected, and no pairs of neighbours are written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.ordering import number_rows
from ridgeline.session import checkpoint


def node_triangles(edges: DataFrame) -> DataFrame:
    """``node, neighbours, triangles, clustering`` for every node of the edges ``src -> dst``.

    ``clustering`` is the share of pairs of neighbours that are linked, 0 with fewer than two
    neighbours. Direction, repeated edges and loops do not matter; a node that only links to
    itself has no neighbours. An empty table gives no rows.
    """
    arcs = checkpoint(edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("other")))).alias("arc")).select("arc.*").distinct(), "arcs")
    degrees = arcs.groupBy("node").agg(F.count_if(F.col("node") != F.col("other")).alias("neighbours"))
    nodes = checkpoint(number_rows(degrees, ["neighbours", "node"], "id"), "node_numbers")
    number = lambda end, name: nodes.select(F.col("node").alias(end), F.col("id").alias(name))
    links = checkpoint(arcs.where("node < other").join(number("node", "a"), "node").join(number("other", "b"), "other")
                       .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")), "links")
    onward = checkpoint(links.groupBy("low").agg(F.collect_list("high").alias("onward")), "onward_links")
    closed = (links.join(onward, "low")
              .join(onward.select(F.col("low").alias("high"), F.col("onward").alias("further")), "high")
              .select("low", "high", F.array_intersect("onward", "further").alias("third")).where(F.size("third") > 0))
    corner = lambda node, n: F.struct(node.alias("id"), n.cast("bigint").alias("n"))
    corners = F.concat(F.array(corner(F.col("low"), F.size("third")), corner(F.col("high"), F.size("third"))),
                       F.transform("third", lambda node: corner(node, F.lit(1))))
    counts = closed.select(F.explode(corners).alias("c")).groupBy("c.id").agg(F.sum("c.n").alias("triangles"))
    triangles = F.coalesce("triangles", F.lit(0)).cast("bigint")
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return nodes.join(counts, "id", "left").select(
        "node", "neighbours", triangles.alias("triangles"),
        F.when(F.col("neighbours") > 1, triangles / pairs).otherwise(F.lit(0.0)).alias("clustering"))
