import os

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import pagerank
from ridgeline.sources import sinks
from ridgeline.sources.tables import read_text_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_source_is_split_over_tasks(spark):
    from ridgeline.operators import graph
    from ridgeline.session import settings
    rows = [(i, "hub" if i % 10 else f"n{i}", f"d{i % 97}") for i in range(40_000)]
    edges = spark.createDataFrame(rows, "line_id BIGINT, src STRING, dst STRING").repartition(8)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
                          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
                          "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000}):
        shares = graph.rank_contributions(edges)
        got = shares.collect()
        assert "skew=true" in plan_text(shares)
    assert len(got) == 40_000
    assert {r.contrib for r in got if r.src == "hub"} == {1 / 36_000}


def test_text_files_get_exact_line_numbers(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "texts")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        lines = [f"file{f} line {i}" + ("" if i % 5 else " with, commas") for i in range(1, 2001)]
        with open(os.path.join(folder, f"part{f}.txt"), "w") as out:
            out.write("\n".join(lines) + "\n")
        expected[f"part{f}.txt"] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, os.path.join(folder, "*.txt")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 6000 and len({r.line_id for r in got}) == 6000
    for r in got:
        assert expected[os.path.basename(r.source_file)][r.line_no - 1] == r.line


def test_ordered_part_files_read_back_in_order(spark, tmp_dir):
    df = spark.range(0, 5000).selectExpr("id as pos", "format_string('row %05d', id) as line", "cast(id div 700 as int) as part")
    out = os.path.join(tmp_dir, "ordered")
    sinks.write_ordered_parts(df.repartition(7), out)
    lines = []
    for folder in sorted(p for p in os.listdir(out) if p.startswith("file=")):
        [name] = [p for p in os.listdir(os.path.join(out, folder)) if p.endswith(".txt")]
        with open(os.path.join(out, folder, name)) as f:
            lines.extend(f.read().splitlines())
    assert lines == [f"row {i:05d}" for i in range(5000)]


def test_rank_sink_writes_node_and_rank(spark, sf0001, tmp_dir):
    pagerank.pagerank_web_graph(spark, sf0001, output=tmp_dir)
    assert spark.read.parquet(tmp_dir).columns == ["node", "rank"]
