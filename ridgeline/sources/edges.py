"""Edge-list parsing for the two link-file formats.

*web* files hold ``FromNode<TAB>ToNode`` lines with ``#`` comment lines; node ids are kept
as text exactly as written (case kept, nothing trimmed, a trailing carriage return stays).

*wiki* files hold ``Source title<TAB>Destination title`` lines. Each line is lower-cased
(full Unicode) so case variants become one node. Two namespace rules exist:

* ``documented``: drop an edge whose destination contains ':' unless it starts with
  ``category:``;
* ``as_coded``: drop a line whose second character is ':' (inspecting the raw line before
  it is split), with no destination rule.

A line without a tab cannot be split. By default such a line fails the job, naming the
file and line; with ``on_malformed='drop'`` it goes to a quarantine table instead. Every
input line ends up as exactly one of: comment, edge, filtered (namespace rule) or
quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import text as T

FORMATS = ("web", "wiki")
NAMESPACE_RULES = ("documented", "as_coded")
MALFORMED_MODES = ("fail", "drop")


@dataclass
class ParsedEdges:
    """Parsed edges (``line_id, src, dst``) and the quarantined lines.

    ``classified`` carries every input line with its ``kind`` so reports can count them.
    """

    edges: DataFrame
    quarantine: DataFrame
    classified: DataFrame


def _check(value: str, allowed: tuple[str, ...], what: str) -> None:
    if value not in allowed:
        raise ValueError(f"unknown {what} {value!r}; expected one of {', '.join(allowed)}")


def _failure_message() -> Column:
    return F.concat(F.lit("malformed edge line "), F.col("source_file"), F.lit(":"),
                    F.col("line_no").cast("string"), F.lit(": "), F.col("line"))


def classify_edge_lines(lines: DataFrame, file_format: str = "web",
                        namespace_rule: str = "documented") -> DataFrame:
    """Tag each line with ``kind`` in (comment, edge, filtered, malformed) plus src/dst."""
    _check(file_format, FORMATS, "file format")
    line = F.col("line")
    if file_format == "web":
        kind = (F.when(line.startswith("#"), F.lit("comment"))
                .when(~T.has_tab(line), F.lit("malformed"))
                .otherwise(F.lit("edge")))
        text = line
    else:
        _check(namespace_rule, NAMESPACE_RULES, "namespace rule")
        text = F.lower(line)
        if namespace_rule == "documented":
            dst = T.second_tab_field(text)
            kind = (F.when(~T.has_tab(line), F.lit("malformed"))
                    .when(~T.is_documented_destination(dst), F.lit("filtered"))
                    .otherwise(F.lit("edge")))
        else:
            kind = (F.when(F.length(line) < 2, F.lit("malformed"))
                    .when(T.second_char(line) == ":", F.lit("filtered"))
                    .when(~T.has_tab(line), F.lit("malformed"))
                    .otherwise(F.lit("edge")))
    return lines.select(
        "line_id", "source_file", "line_no", "line", kind.alias("kind"),
        F.when(kind == "edge", T.before_first_tab(text)).alias("src"),
        F.when(kind == "edge", T.second_tab_field(text)).alias("dst"))


def parse_edge_lines(lines: DataFrame, file_format: str = "web",
                     namespace_rule: str = "documented",
                     on_malformed: str = "fail") -> ParsedEdges:
    """Parse a lines table into an edge table, quarantining or failing on bad lines."""
    _check(on_malformed, MALFORMED_MODES, "on_malformed mode")
    classified = classify_edge_lines(lines, file_format, namespace_rule)
    kind = F.col("kind")
    if on_malformed == "fail":
        keep = F.when(kind == "malformed", F.raise_error(_failure_message())).otherwise(kind == "edge")
    else:
        keep = kind == "edge"
    edges = classified.where(keep).select("line_id", "src", "dst")
    quarantine = (classified.where(kind == "malformed")
                  .select("line_id", "source_file", "line_no", "line",
                          F.when(F.length("line") == 0, F.lit("empty line"))
                          .when(F.length("line") < 2, F.lit("line too short"))
                          .otherwise(F.lit("no tab")).alias("reason")))
    return ParsedEdges(edges=edges, quarantine=quarantine, classified=classified)


def parse_web_edges(lines: DataFrame, on_malformed: str = "fail") -> ParsedEdges:
    return parse_edge_lines(lines, "web", on_malformed=on_malformed)


def parse_wiki_links(lines: DataFrame, namespace_rule: str = "documented",
                     on_malformed: str = "fail") -> ParsedEdges:
    return parse_edge_lines(lines, "wiki", namespace_rule, on_malformed)
