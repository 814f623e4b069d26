"""Spark jobs for delimited text, link graphs and classifier training on image tables.

Jobs live in :mod:`ridgeline.plans` (one function per job taking a session and a data
folder), reusable operators in :mod:`ridgeline.operators`, scans, parsers and sinks in
:mod:`ridgeline.sources`, column expressions and NumPy kernels in
:mod:`ridgeline.functions`, and Structured Streaming jobs in :mod:`ridgeline.streaming`.
"""
