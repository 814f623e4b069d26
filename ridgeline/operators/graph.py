"""Graph operators on an edge table ``(src, dst)``: degrees, adjacency lists, rank
contributions and the damped, unnormalised rank iteration.

Edges form a multiset: repeated edges and self-loops count everywhere.

Scale notes
-----------
Degree counts and rank sums are plain ``groupBy`` aggregations, so Spark combines them
map-side before the shuffle and a page that receives a large share of all links costs one
row per map task, not one row per link.

The rank iteration joins links with the current ranks on the *source*. Links and ranks
share one hash partitioning by page, so that join moves nothing; an iteration shuffles only
the summed contributions, combined map-side. A source with a huge out-degree would put all
of its links into one partition, so sources whose degree exceeds ``E / P`` (``E`` edges,
``P`` partitions) are kept apart: their links are spread by destination and their ranks are
broadcast. Fewer than ``P`` sources can be that large (their degrees would otherwise sum to
more than ``E``), which bounds the broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import checkpoint, settings

DAMPING = 0.85
# The teleport term is written as the literal 0.15; 1 - 0.85 is a different double.
TELEPORT = 0.15


def out_degree(edges: DataFrame) -> DataFrame:
    """``node, out_degree, distinct_targets`` per source, repeats included."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    return (pairs.groupBy("src")
            .agg(F.sum("mult").alias("out_degree"), F.count(F.lit(1)).alias("distinct_targets"))
            .withColumnRenamed("src", "node"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``node, in_degree, distinct_sources`` per destination, repeats included."""
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("mult"))
    return (pairs.groupBy("dst")
            .agg(F.sum("mult").alias("in_degree"), F.count(F.lit(1)).alias("distinct_sources"))
            .withColumnRenamed("dst", "node"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``node, dsts, out_degree``: each source's destinations sorted by code point.

    The list is the requested output, so its size is that of the source's out-degree.
    Each task gathers what it has of a source before the one shuffle, so a source's name is
    sent once per task, not once per link. ``collect_list`` leaves null destinations out;
    they are put back in front, where an ascending sort has them.
    """
    grouped = edges.groupBy("src").agg(F.collect_list("dst").alias("_named"), F.count(F.lit(1)).alias("out_degree"))
    nulls = F.array_repeat(F.lit(None), (F.col("out_degree") - F.size("_named")).cast("int"))
    return grouped.select(F.col("src").alias("node"), F.concat(nulls, F.sort_array("_named")).alias("dsts"), "out_degree")


def rank_contributions(edges_with_ids: DataFrame) -> DataFrame:
    """Each edge's share of its source's initial rank of 1: ``1 / deg(src)``.

    Input carries ``line_id, src, dst``. The degrees are written before they are joined back:
    the join then reads two plain shuffles, and adaptive execution can split the partition of
    a source that holds a large part of all edges.
    """
    deg = checkpoint(edges_with_ids.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")), "degrees")
    return (edges_with_ids.join(deg, "src")
            .select("line_id", "src", "dst", (F.lit(1.0) / F.col("_deg")).alias("contrib")))


@dataclass
class LinkTable:
    """Links prepared once for the rank iteration.

    ``links`` and ``hub_links``: ``src, dst, weight``, the share of the source's rank that
    goes to ``dst``. ``links`` is partitioned by ``src``, ``hub_links`` by ``dst``.
    ``hubs``: the sources of ``hub_links``. ``nodes``: every source, partitioned by ``src``.
    """

    links: DataFrame
    hub_links: DataFrame
    hubs: DataFrame
    nodes: DataFrame
    num_partitions: int

    def release(self) -> None:
        for table in (self.links, self.hub_links, self.hubs, self.nodes):
            table.unpersist()


def fixed_partitions(spark: SparkSession, num_partitions: int):
    """Settings under which every shuffle has ``num_partitions`` partitions, so that tables
    shuffled by page at different times stay aligned."""
    return settings(spark, {"spark.sql.shuffle.partitions": num_partitions, "spark.sql.adaptive.enabled": False})


def prepare_links(edges: DataFrame, num_partitions: int, cache: bool = True) -> LinkTable:
    """Count repeated edges, compute degrees and lay links out for the iteration."""
    level = StorageLevel.MEMORY_AND_DISK if cache else StorageLevel.DISK_ONLY
    with fixed_partitions(edges.sparkSession, num_partitions):
        pairs = (edges.select("src", "dst").groupBy("src", "dst")
                 .agg(F.count(F.lit(1)).alias("mult"))).persist(level)
        nodes = pairs.groupBy("src").agg(F.sum("mult").alias("deg")).persist(level)
        edge_count = nodes.agg(F.sum("deg")).first()[0] or 0
        # Fewer than num_partitions sources can exceed this share, so this table is bounded.
        hubs = nodes.where(F.col("deg") > max(1, math.ceil(edge_count / num_partitions))).persist(level)
        weight = (F.col("mult") / F.col("deg")).alias("weight")
        hub_links = (pairs.join(F.broadcast(hubs), "src").select("src", "dst", weight)
                     .repartition(num_partitions, "dst").persist(level))
        links = (pairs.join(F.broadcast(hubs), "src", "left_anti").repartition(num_partitions, "src")
                 .join(nodes.hint("merge"), "src").select("src", "dst", weight).persist(level))
        hub_links.count()
        links.count()
        pairs.unpersist()
    return LinkTable(links, hub_links, hubs, nodes, num_partitions)


def initial_ranks(table: LinkTable) -> DataFrame:
    """Iteration 0: rank 1 for every distinct source."""
    return table.nodes.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))


def rank_step(table: LinkTable, ranks: DataFrame) -> DataFrame:
    """One iteration: ``0.15 + 0.85 * sum(rank(u) / deg(u))`` over in-edges ``u -> v``.

    Only nodes that receive a contribution from a ranked source get a row (an inner
    join: there is no vertex table). Evaluate it under :func:`fixed_partitions`.
    """
    contrib = (F.col("rank") * F.col("weight")).alias("contrib")
    ranks = ranks.withColumnRenamed("node", "src")
    hub_ranks = ranks.join(F.broadcast(table.hubs.select("src")), "src")
    contribs = (table.links.join(ranks, "src").select("dst", contrib)
                .unionByName(table.hub_links.join(F.broadcast(hub_ranks), "src").select("dst", contrib)))
    return (contribs.groupBy("dst").agg(F.sum("contrib").alias("total"))
            .select(F.col("dst").alias("node"),
                    (F.lit(TELEPORT) + F.lit(DAMPING) * F.col("total")).alias("rank")))


def iterate_ranks(table: LinkTable, ranks: DataFrame, start: int, stop: int,
                  materialize: Callable[[int, DataFrame], DataFrame],
                  until: Callable[[int, DataFrame, DataFrame], bool] | None = None
                  ) -> tuple[int, DataFrame]:
    """Run iterations ``start+1 .. stop``; ``materialize(i, ranks)`` cuts lineage.

    ``until(i, previous, current)`` may end the loop early. Returns the last iteration
    number and its ranks.
    """
    i = start
    while i < stop:
        nxt = materialize(i + 1, rank_step(table, ranks))
        i += 1
        done = until is not None and until(i, ranks, nxt)
        ranks = nxt
        if done:
            break
    return i, ranks


def rank_change(previous: DataFrame, current: DataFrame) -> tuple[int, float]:
    """Nodes ranked in only one of two iterations, and the largest absolute change."""
    joined = previous.alias("p").join(current.alias("c"), F.col("p.node") == F.col("c.node"), "full")
    row = joined.agg(
        F.sum(F.when(F.col("p.node").isNull() | F.col("c.node").isNull(), 1).otherwise(0)).alias("moved"),
        F.max(F.abs(F.col("c.rank") - F.col("p.rank"))).alias("delta")).first()
    return int(row["moved"] or 0), float(row["delta"] or 0.0)
