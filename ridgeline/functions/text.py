"""Column expressions over raw text lines. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def has_tab(line: Column) -> Column:
    return F.instr(line, TAB) > 0


def before_first_tab(line: Column) -> Column:
    """Text before the first tab (the whole line when there is none)."""
    return F.substring_index(line, TAB, 1)


def second_tab_field(line: Column) -> Column:
    """Text after the first tab, up to the next tab or the end of the line."""
    rest = F.substring(line, F.instr(line, TAB) + 1, F.lit(1 << 30))
    return F.substring_index(rest, TAB, 1)


def second_char(line: Column) -> Column:
    return F.substring(line, 2, 1)


def namespace_of(title: Column) -> Column:
    """Part of a title before its first ':'; '' (article) when it has none."""
    return F.when(F.instr(title, ":") > 0, F.substring_index(title, ":", 1)).otherwise(F.lit(""))


def is_documented_destination(dst: Column) -> Column:
    """The documented wiki rule: drop destinations with ':' unless they are categories."""
    return (F.instr(dst, ":") == 0) | dst.startswith("category:")
