import pytest

from ridgeline.operators import graph
from ridgeline.sources.edges import parse_edge_lines

from conftest import lines_df


def test_web_edge_lines_literal(spark):
    # Made-up lines for the test, some deliberately malformed.
    lines = lines_df(spark, ["# note", "1\t2#x", "1\t2\t3", "a\tb\r", "1 2", ""])
    parsed = parse_edge_lines(lines, "web", on_malformed="drop")
    assert sorted((r.src, r.dst) for r in parsed.edges.collect()) == [("1", "2"), ("1", "2#x"), ("a", "b\r")]
    assert sorted(r.line for r in parsed.quarantine.collect()) == ["", "1 2"]


def test_adjacency_lists_keep_repeats_and_nulls(spark):
    links = [("a", "y"), ("a", None), ("a", "x"), ("a", None), (None, "z"), ("b", None), ("a", "x"), ("c", ""), ("c", "é"), ("c", "Z")]
    edges = spark.createDataFrame(links, "src STRING, dst STRING").repartition(3)
    assert {r.node: (r.dsts, r.out_degree) for r in graph.adjacency_lists(edges).collect()} == {
        "a": ([None, None, "x", "x", "y"], 5), "b": ([None], 1), "c": (["", "Z", "é"], 3), None: (["z"], 1)}
    assert graph.adjacency_lists(edges.limit(0)).count() == 0


def test_malformed_fails_by_default(spark):
    # Made-up lines for the test, some deliberately malformed.
    lines = lines_df(spark, ["1\t2", "1 2"])
    with pytest.raises(Exception, match="malformed edge line"):
        parse_edge_lines(lines, "web").edges.collect()


def test_unknown_format_and_rule_rejected(spark):
    lines = lines_df(spark, ["a\tb"])
    with pytest.raises(ValueError):
        parse_edge_lines(lines, "csv")
    with pytest.raises(ValueError):
        parse_edge_lines(lines, "wiki", namespace_rule="other")


@pytest.mark.parametrize("rule,expected", [
    ("documented", {"Alpha\tBeta", "Alpha\tCategory:Greek", "Talk:Alpha\tBeta", "W:Alpha\tBeta"}),
    ("as_coded", {"Alpha\tBeta", "Alpha\tCategory:Greek", "Alpha\tFile:A.png", "Talk:Alpha\tBeta"}),
])
def test_wiki_namespace_rules(spark, rule, expected):
    raw = ["Alpha\tBeta", "Alpha\tCategory:Greek", "Alpha\tFile:A.png", "Talk:Alpha\tBeta", "W:Alpha\tBeta"]
    parsed = parse_edge_lines(lines_df(spark, raw), "wiki", rule, on_malformed="drop")
    got = {r.src + "\t" + r.dst for r in parsed.edges.collect()}
    assert got == {e.lower() for e in expected}
