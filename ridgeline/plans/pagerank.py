"""PageRank jobs over web-graph and wiki link files.

The update is the fixed-iteration, damped and unnormalised one:
``r'(v) = 0.15 + 0.85 * sum(r(u) / deg(u))`` over edges ``u -> v``, starting from rank 1
for every source. A node that receives no contribution from a ranked node drops out, and
nodes without out-links absorb rank; neither is corrected.

Each iteration's ranks are materialised before the next one starts: with ``state_dir``
they are written there (and a progress row appended) so a stopped job can resume, and
otherwise they are checkpointed to the session's checkpoint folder. Either way the plan
never grows with the iteration count and a lost executor only costs one iteration's work.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators import graph
from ridgeline.operators.rank_blocks import settled_ranks
from ridgeline.session import checkpoint, scratch_path, shuffle_partitions
from ridgeline.sources import sinks
from ridgeline.sources.edges import parse_edge_lines
from ridgeline.sources.tables import read_table


# --- reference SQL -------------------------------------------------------------------

def pagerank_sql(edges_sql: str, iterations: int, final: str | None = None) -> str:
    """DuckDB SQL unrolling ``iterations`` rank updates over the edges of ``edges_sql``.

    ``final`` replaces the closing ``SELECT`` (it may refer to ``r0`` .. ``rN``).
    """
    ctes = [f"e AS ({edges_sql})",
            "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
            "r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM e)"]
    for i in range(1, iterations + 1):
        ctes.append(
            f"r{i} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank "
            f"FROM e JOIN deg ON deg.src = e.src JOIN r{i - 1} r ON r.node = e.src GROUP BY e.dst)")
    body = final or f"SELECT node, rank FROM r{iterations}"
    return "WITH " + ",\n".join(ctes) + "\n" + body


_WEB_EDGES_SQL = """
SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM web_edge_lines WHERE NOT starts_with(line, '#') AND strpos(line, chr(9)) > 0
"""

_WIKI_EDGES_SQL = """
SELECT src, dst FROM (
  SELECT split_part(lower(line), chr(9), 1) AS src, split_part(lower(line), chr(9), 2) AS dst
  FROM wiki_link_lines WHERE strpos(line, chr(9)) > 0)
WHERE strpos(dst, ':') = 0 OR starts_with(dst, 'category:')
"""

_WIKI_AS_CODED_EDGES_SQL = """
SELECT split_part(lower(line), chr(9), 1) AS src, split_part(lower(line), chr(9), 2) AS dst
FROM wiki_link_lines
WHERE length(line) >= 2 AND substr(line, 2, 1) <> ':' AND strpos(line, chr(9)) > 0
"""

PAGERANK_WEB_GRAPH_SQL = pagerank_sql(_WEB_EDGES_SQL, 5)
PAGERANK_ONE_ITERATION_SQL = pagerank_sql(_WEB_EDGES_SQL, 1)
PAGERANK_WIKI_LINKS_SQL = pagerank_sql(_WIKI_EDGES_SQL, 5)
PAGERANK_WIKI_LINKS_AS_CODED_SQL = pagerank_sql(_WIKI_AS_CODED_EDGES_SQL, 5)
PAGERANK_ITERATION_SUMMARY_SQL = pagerank_sql(_WEB_EDGES_SQL, 5, final=" UNION ALL ".join(
    f"SELECT {i}::INT AS iteration, count(*) AS ranked_nodes, sum(rank) AS rank_sum, "
    f"max(rank) AS max_rank FROM r{i}" for i in range(6)))
PAGERANK_RANK_HISTOGRAM_SQL = pagerank_sql(_WEB_EDGES_SQL, 5, final=(
    "SELECT (floor(log10(rank) * 4) / 4)::DOUBLE AS bucket_low, count(*) AS nodes, sum(rank) AS rank_sum "
    "FROM r5 GROUP BY 1"))
PAGERANK_TOP_PAGES_SQL = pagerank_sql(_WIKI_EDGES_SQL, 5, final=(
    "SELECT place::INT AS place, node, rank FROM (SELECT row_number() OVER "
    "(ORDER BY rank DESC, node ASC) AS place, node, rank FROM r5) WHERE place <= 100"))
WIKI_CATEGORY_TOP_PAGES_SQL = pagerank_sql(_WIKI_EDGES_SQL, 5, final=(
    "SELECT category, place::INT AS place, node, rank, members FROM ("
    "SELECT m.dst AS category, m.src AS node, rank, members, "
    "row_number() OVER (PARTITION BY m.dst ORDER BY round(rank, 6) DESC, m.src) AS place "
    "FROM (SELECT DISTINCT src, dst FROM e WHERE starts_with(dst, 'category:')) m JOIN r5 ON r5.node = m.src "
    "JOIN (SELECT dst, count(DISTINCT src) AS members FROM e GROUP BY dst) n ON n.dst = m.dst) WHERE place <= 10"))


@dataclass
class RankResult:
    ranks: DataFrame
    iterations: int
    history: list[DataFrame] = field(default_factory=list)

    def summary(self) -> DataFrame:
        """``iteration, ranked_nodes, rank_sum, max_rank`` for every kept iteration."""
        parts = [h.agg(F.lit(i).cast("int").alias("iteration"),
                       F.count(F.lit(1)).alias("ranked_nodes"),
                       F.sum("rank").alias("rank_sum"),
                       F.max("rank").alias("max_rank"))
                 for i, h in enumerate(self.history)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _saved(ranks: DataFrame, path: str) -> DataFrame:
    sinks.write_part_files(ranks.select("node", "rank"), path)
    return ranks.sparkSession.read.parquet(path)


def rank_pages(edges: DataFrame, iterations: int = 5, num_partitions: int | None = None,
               cache: bool = True, state_dir: str | None = None,
               stop_after: int | None = None, tolerance: float | None = None,
               keep_history: bool = False, write_every: int = 5, output: str | None = None) -> RankResult:
    """Rank the nodes of an edge table ``(src, dst)``.

    ``num_partitions`` sets the one partitioning shared by links and ranks (the
    session's shuffle partition count by default). ``cache`` keeps the prepared links in
    executor memory across iterations; without it they are kept on local disk.

    ``state_dir`` saves every iteration's ranks with its number; running again with the
    same folder resumes from the last complete save. ``stop_after`` ends the run after
    that iteration (a time-boxed run that a later call resumes).

    ``tolerance`` stops early at the first iteration that ranks the same nodes as the one
    before with no rank moving by more than ``tolerance``; ``iterations`` is then the cap.

    Without ``state_dir``, ranks are kept in executor storage between iterations and
    written to the shared checkpoint folder every ``write_every`` iterations and at the
    end, so losing an executor costs at most that many iterations of recomputation
    (runs with ``keep_history`` write every iteration). Runs with ``tolerance`` alone pack the
    links into blocks instead, see :mod:`ridgeline.operators.rank_blocks`. ``output`` saves the
    final ranks there as unordered part files.
    """
    if tolerance is not None and not (state_dir or keep_history):
        last, ranks = settled_ranks(edges, tolerance, iterations if stop_after is None else min(iterations, stop_after), num_partitions)
        return RankResult(ranks=_saved(ranks, output) if output else ranks, iterations=last)
    spark = edges.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    table = graph.prepare_links(edges, parts, cache=cache)
    history: list[DataFrame] = []

    cached: list[DataFrame] = []
    # Runs that compare or keep every iteration write each one: a long chain of cached
    # plans makes every new plan slower to match against the cache.
    every = 1 if (keep_history or tolerance is not None) else max(1, write_every)

    def materialize(i: int, ranks: DataFrame) -> DataFrame:
        if state_dir:
            path = f"{state_dir}/ranks/iteration={i}"
            ranks.write.mode("overwrite").parquet(path)
            spark.createDataFrame([(i,)], "iteration INT").write.mode("append").parquet(
                f"{state_dir}/progress")
            out = spark.read.parquet(path)
        elif output and i == iterations:
            out = _saved(ranks, output)
        elif i % every == 0:
            out = checkpoint(ranks, "ranks")
        else:
            out = ranks.persist(StorageLevel.MEMORY_AND_DISK)
            out.count()
        # Keep this iteration and the one before (the convergence test compares them);
        # older ones are dropped. Lost blocks are recomputed from the last written table.
        if out.is_cached:
            cached.append(out)
        while len(cached) > 2:
            cached.pop(0).unpersist()
        if keep_history:
            history.append(out)
        return out

    start = 0
    ranks = None
    if state_dir:
        done = sinks.latest_progress(spark, f"{state_dir}/progress", "iteration")
        if done is not None:
            start = done
            ranks = spark.read.parquet(f"{state_dir}/ranks/iteration={done}")
    if ranks is not None and keep_history:
        for i in range(start + 1):
            history.append(spark.read.parquet(f"{state_dir}/ranks/iteration={i}"))

    stop = iterations if stop_after is None else min(iterations, stop_after)
    until = None
    if tolerance is not None:
        def until(i: int, previous: DataFrame, current: DataFrame) -> bool:
            moved, delta = graph.rank_change(previous, current)
            return moved == 0 and delta <= tolerance
    with graph.fixed_partitions(spark, parts):
        if ranks is None:
            ranks = materialize(0, graph.initial_ranks(table))
        last, ranks = graph.iterate_ranks(table, ranks, start, stop, materialize, until)
    if output and (state_dir or last != iterations):
        ranks = _saved(ranks, output)
    elif ranks.is_cached:
        ranks = checkpoint(ranks, "ranks")
    for df in cached:
        df.unpersist()
    table.release()
    return RankResult(ranks=ranks, iterations=last, history=history)


def _edges(parsed, quarantine: str | None) -> DataFrame:
    """The parsed edges; malformed lines go to a table at ``quarantine`` when given."""
    if quarantine:
        sinks.write_part_files(parsed.quarantine, quarantine)
    return parsed.edges


def web_edges(spark: SparkSession, data_dir: str, on_malformed: str = "drop",
              quarantine: str | None = None) -> DataFrame:
    return _edges(parse_edge_lines(read_table(spark, data_dir, "web_edge_lines"), "web",
                                   on_malformed=on_malformed), quarantine)


def wiki_edges(spark: SparkSession, data_dir: str, namespace_rule: str = "documented",
               on_malformed: str = "drop", quarantine: str | None = None) -> DataFrame:
    return _edges(parse_edge_lines(read_table(spark, data_dir, "wiki_link_lines"), "wiki",
                                   namespace_rule, on_malformed), quarantine)


def pagerank_web_graph(spark: SparkSession, data_dir: str, iterations: int = 5,
                       output: str | None = None) -> DataFrame:
    """Five iterations over the web-graph files; ranks saved as unordered part files at
    ``output``, malformed lines at ``<output>_quarantine``."""
    out = output or scratch_path(spark, "pagerank_web_graph")
    return rank_pages(web_edges(spark, data_dir, quarantine=f"{out}_quarantine"), iterations, output=out).ranks


def pagerank_partitioned(spark: SparkSession, data_dir: str, iterations: int = 5,
                         num_partitions: int = 96, output: str | None = None) -> DataFrame:
    """Same ranks, with links and ranks sharing one partitioning of ``num_partitions``."""
    return rank_pages(web_edges(spark, data_dir), iterations, num_partitions=num_partitions,
                      output=output or scratch_path(spark, "pagerank_partitioned")).ranks


def pagerank_cached(spark: SparkSession, data_dir: str, iterations: int = 5,
                    num_partitions: int = 96, output: str | None = None) -> DataFrame:
    """Same ranks, links kept in memory across iterations and released afterwards.

    Losing an executor drops its cached blocks; Spark rebuilds them from the scan, and
    the checkpointed ranks of the last iteration are on shared storage, so the ranks
    come out identical.
    """
    return rank_pages(web_edges(spark, data_dir), iterations, num_partitions=num_partitions, cache=True,
                      output=output or scratch_path(spark, "pagerank_cached")).ranks


def pagerank_resume(spark: SparkSession, data_dir: str, iterations: int = 5,
                    state_dir: str | None = None, stop_after: int | None = 2,
                    output: str | None = None) -> DataFrame:
    """Rank with a save after every iteration; a stopped run continues from its save.

    By default the job is stopped after iteration ``stop_after`` and then started again
    on the same state folder, which resumes from the saved iteration and finishes.
    """
    state = state_dir or scratch_path(spark, "pagerank_resume")
    edges = web_edges(spark, data_dir)
    if stop_after is not None:
        rank_pages(edges, iterations, state_dir=state, stop_after=stop_after)
    return rank_pages(edges, iterations, state_dir=state, output=output or f"{state}/final").ranks


def pagerank_converged(spark: SparkSession, data_dir: str, tolerance: float = 1e-6,
                       max_iterations: int = 100) -> DataFrame:
    """Iterate until no rank changes by more than ``tolerance`` (at most ``max_iterations``)."""
    result = rank_pages(web_edges(spark, data_dir), max_iterations, tolerance=tolerance)
    return result.ranks.select("node", "rank", F.lit(result.iterations).cast("int").alias("iterations"))


def pagerank_iteration_summary(spark: SparkSession, data_dir: str, iterations: int = 5) -> DataFrame:
    """Ranked nodes, rank sum and largest rank after each of iterations 0..n."""
    result = rank_pages(web_edges(spark, data_dir), iterations, keep_history=True)
    return result.summary()


def pagerank_one_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after exactly one iteration from the initial ranks."""
    return rank_pages(web_edges(spark, data_dir), 1).ranks


def pagerank_wiki_links(spark: SparkSession, data_dir: str, iterations: int = 5,
                        output: str | None = None) -> DataFrame:
    """Lower-cased wiki graph, article and category destinations only. Malformed lines go to
    ``<output>_quarantine``."""
    out = output or scratch_path(spark, "pagerank_wiki_links")
    return rank_pages(wiki_edges(spark, data_dir, quarantine=f"{out}_quarantine"), iterations, output=out).ranks


def pagerank_wiki_links_as_coded(spark: SparkSession, data_dir: str, iterations: int = 5,
                                 output: str | None = None) -> DataFrame:
    """Wiki graph with the as-coded line filter (second character ':' dropped). Malformed lines
    go to ``<output>_quarantine``."""
    out = output or scratch_path(spark, "pagerank_wiki_links_as_coded")
    return rank_pages(wiki_edges(spark, data_dir, "as_coded", quarantine=f"{out}_quarantine"), iterations, output=out).ranks


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks, ties broken by node code point; ``place`` is 1..k.

    ``orderBy().limit()`` becomes a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so no task sees more than its own partition; the final
    numbering runs over those ``k`` rows only.
    """
    top = ranks.orderBy(F.col("rank").desc(), F.col("node").asc()).limit(k)
    w = Window.orderBy(F.col("rank").desc(), F.col("node").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), "node", "rank")


def pagerank_top_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The hundred highest-ranked wiki pages after five iterations."""
    return top_ranked(rank_pages(wiki_edges(spark, data_dir), 5).ranks, k)


def category_leaders(edges: DataFrame, ranks: DataFrame, k: int = 10, prefix: str = "category:") -> DataFrame:
    """``category, place, node, rank, members``: the ``k`` highest-ranked members of each category.

    A page is a member of every ``dst`` with the prefix that it links to. Ranks are compared to six
    decimals, then by node. ``members`` counts all members, ranked or not; a category without a
    ranked member has no row. Spark keeps only ``k`` rows per category and task before it
    shuffles, so a category that holds most pages is as cheap as any other.
    """
    pairs = checkpoint(edges.where(F.col("dst").startswith(prefix)).select(F.col("dst").alias("category"), F.col("src").alias("node")).distinct(),
                       "category_members")
    best = Window.partitionBy("category").orderBy(F.round("rank", 6).desc(), "node")
    top = pairs.join(ranks.select("node", "rank"), "node").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    return top.join(pairs.groupBy("category").agg(F.count(F.lit(1)).alias("members")), "category").select("category", "place", "node", "rank", "members")


def wiki_category_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten highest-ranked member pages of every wiki category, with the category's size."""
    edges = wiki_edges(spark, data_dir)
    return category_leaders(edges, rank_pages(edges, 5).ranks, k)


def pagerank_rank_histogram(spark: SparkSession, data_dir: str, per_decade: int = 4) -> DataFrame:
    """Web-graph ranks after five iterations in log-spaced buckets (``per_decade`` per
    power of ten): node count and rank mass per bucket, to compare runs and spot rank
    sinks and drop-outs."""
    ranks = rank_pages(web_edges(spark, data_dir), 5).ranks
    low = (F.floor(F.log10("rank") * per_decade) / F.lit(per_decade)).cast("double")
    return ranks.groupBy(low.alias("bucket_low")).agg(F.count(F.lit(1)).alias("nodes"),
                                                       F.sum("rank").alias("rank_sum"))


def rank_edge_files(spark: SparkSession, pattern: str, file_type: str = "web", iterations: int = 5,
                    num_partitions: int | None = None, output: str | None = None,
                    namespace_rule: str = "documented", on_malformed: str = "fail",
                    fmt: str = "parquet") -> DataFrame:
    """Rank the pages of raw edge files matching ``pattern``.

    ``file_type`` is ``web`` (tab-separated ids with ``#`` comments) or ``wiki``
    (tab-separated titles, lower-cased, with ``namespace_rule``). Malformed lines fail the
    job unless ``on_malformed='drop'``. Ranks are written as unordered part files
    (Parquet, or ``fmt='tsv'``) to ``output`` when given, and dropped lines to
    ``<output>_quarantine``.
    """
    from ridgeline.sources.tables import read_text_lines
    keep = f"{output}_quarantine" if output and on_malformed == "drop" else None
    edges = _edges(parse_edge_lines(read_text_lines(spark, pattern), file_type, namespace_rule, on_malformed), keep)
    ranks = rank_pages(edges, iterations, num_partitions=num_partitions).ranks
    if output:
        sinks.write_part_files(ranks.select("node", "rank"), output, fmt=fmt)
    return ranks
