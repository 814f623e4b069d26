"""Merkle trees over a dataset, with the proof of every row.

Each row is a leaf: a digest of its fields. Every group of rows (such as a source) has its own
tree, in which runs of ``fanout`` consecutive nodes are hashed into one, and the roots of the
groups form a last tree above them. Whoever holds the single root can check one row with the
digests beside its way up, without reading any other row.

Nodes are labelled with the interval of leaf ranks that they cover. An ancestor's interval
contains that of its descendants, so levels are joined by containment, within the bucket of
ranks that one parent can cover; the parts of a parent's interval outside a child's are the
child's siblings. A parent has at most ``fanout`` children, so no join key is hot, however
large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.ordering import number_rows
from ridgeline.session import checkpoint

FANOUT = 16


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 (hex) of the fields: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return _digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _beside(nodes: Column, lo: Column, hi: Column) -> Column:
    """The digests of a parent's children before and after the interval ``lo`` to ``hi``."""
    return F.struct(_joined(F.filter(nodes, lambda node: node["hi"] <= lo)).alias("before"),
                    _joined(F.filter(nodes, lambda node: node["lo"] >= hi)).alias("after"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes above ``nodes`` that cover up to ``width`` leaves, with their children."""
    children = [c for c in nodes.columns if c not in ("tree", "n")]
    grouped = nodes.groupBy("tree", "n", F.floor(F.col("lo") / width).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct(*children))).alias("nodes"))
    return checkpoint(grouped.select(
        "tree", "n", "bucket", F.col("nodes")[0]["lo"].alias("lo"), F.element_at("nodes", -1)["hi"].alias("hi"), "nodes",
        F.when(F.col("n") == 1, F.col("nodes")[0]["digest"]).otherwise(_digest(_joined(F.col("nodes")))).alias("digest")),
        "merkle_nodes")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above ``leaves`` (``tree, n, lo, hi, digest`` and more); each tree ends with the
    node that covers its ``n`` leaves."""
    largest = leaves.agg(F.max("n")).first()[0] or 0
    width, levels = fanout, [_parents(leaves, fanout)]
    while width < largest:
        taller = levels[-1].where(F.col("n") > width).select("tree", "n", "lo", "hi", "digest")
        width *= fanout
        levels.append(_parents(taller, width))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    tops = [level.where("lo = 0 and hi = n").select("tree", "digest") for level in levels]
    every = tops[0]
    for top in tops[1:]:
        every = every.union(top)
    return every


def _leaf_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Every leaf with the digests beside its way up: ``node`` and ``path``, plus the columns of
    ``above``, which has one row per tree with the ``path`` from that tree's root upwards."""
    extra = [c for c in above.columns if c not in ("tree", "path")]
    placed = None
    for i in reversed(range(len(levels))):
        nodes = levels[i].select("tree", "n", "lo", "hi", "nodes")
        found = nodes.where("lo = 0 and hi = n").join(above, "tree")
        if placed is not None:
            parent = placed.select("tree", F.floor(F.col("lo") / fanout ** (i + 2)).alias("bucket"), F.col("lo").alias("from"),
                                   F.col("hi").alias("to"), F.col("nodes").alias("children"), F.col("path").alias("up"), *extra)
            inner = (nodes.where("hi - lo < n").withColumn("bucket", F.floor(F.col("lo") / fanout ** (i + 2)))
                     .join(parent, ["tree", "bucket"]).where("`from` <= lo and hi <= `to`"))
            found = found.unionByName(inner.select(*nodes.columns, *extra, F.concat(
                F.array(_beside(F.col("children"), F.col("lo"), F.col("hi"))), "up").alias("path")))
        placed = found
    each = placed.select("n", "nodes", "path", *extra, F.explode("nodes").alias("node"))
    step = F.array(_beside(F.col("nodes"), F.col("node.lo"), F.col("node.hi")))
    return each.select("node", *extra, F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(step, "path")).alias("path"))


def with_proofs(leaves: DataFrame, group: str, key: str, digest: str, fanout: int = FANOUT) -> DataFrame:
    """All rows of ``leaves`` as ``row``, with ``subroot``, ``root`` and ``path``.

    ``digest`` holds each row's :func:`row_digest`. Rows are ordered by ``key`` within their
    group and groups by name, nulls first; repeated keys are ordered by digest, so equal tables
    have equal roots. ``path`` lists, from the leaf upwards, the digests ``before`` and
    ``after`` it in each run. A group of one row has that row's digest as subroot. An empty
    table gives no rows. Columns may have any name and any type that can be sorted.
    """
    rows = checkpoint(leaves.select(
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"), F.col(group).alias("part"),
        F.col(digest).alias("digest"), F.monotonically_increasing_id().alias("tie")), "merkle_leaves")
    ranked = number_rows(rows, [F.col("part").asc_nulls_first(), F.col("row").getField(key).asc_nulls_first(), "digest", "tie"], start=0)
    sizes = ranked.groupBy("part").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = checkpoint(number_rows(sizes, [F.col("part").asc_nulls_first()], "tree", start=0), "merkle_trees")
    rank = F.col("pos") - F.col("first")
    named = trees.withColumnRenamed("part", "name")
    levels = _levels(ranked.join(named, F.col("part").eqNullSafe(F.col("name"))).select(
        "tree", "n", rank.alias("lo"), (rank + 1).alias("hi"), "digest", "row"), fanout)

    subroots = _tops(levels).select(F.lit(0).alias("tree"), F.lit(trees.count()).alias("n"), F.col("tree").alias("lo"),
                                    (F.col("tree") + 1).alias("hi"), "digest")
    upper = _levels(subroots, fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = _tops(upper).select("tree", F.col("digest").alias("root"), nothing.alias("path"))
    above = checkpoint(_leaf_paths(upper, root, fanout).select(
        F.col("node.lo").alias("tree"), F.col("node.digest").alias("subroot"), "root", "path"), "merkle_tops")
    return _leaf_paths(levels, above, fanout).select("node.row", "subroot", "root", "path")


def proof_text(path: Column | str) -> Column:
    """All digests of a path in one string, level by level from the leaf to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def folded_root(digest: Column | str, path: Column | str) -> Column:
    """The root that a row's digest leads to along its path; a changed row leads to another."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda below, step: _digest(step["before"], below, step["after"]))
