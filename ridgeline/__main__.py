"""Command line: ``python -m ridgeline <job> ...`` for the jobs that work on raw files.

    python -m ridgeline sort-csv --input 'readings/*.csv' --output sorted
    python -m ridgeline pagerank --file-type wiki --input 'links/*.tsv' --output ranks \\
        --iterations 5 --partitions 96
"""

from __future__ import annotations

import argparse

from ridgeline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridgeline")
    jobs = parser.add_subparsers(dest="job", required=True)
    sort = jobs.add_parser("sort-csv", help="header-first sort of CSV lines by third and last field")
    sort.add_argument("--input", required=True)
    sort.add_argument("--output", required=True)
    sort.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")
    sort.add_argument("--part-files", action="store_true", help="range-ordered part files instead of one file")
    rank = jobs.add_parser("pagerank", help="fixed-iteration PageRank over edge files")
    rank.add_argument("--file-type", choices=["web", "wiki"], default="web")
    rank.add_argument("--namespace-rule", choices=["documented", "as_coded"], default="documented")
    rank.add_argument("--input", required=True)
    rank.add_argument("--output", required=True)
    rank.add_argument("--iterations", type=int, default=5)
    rank.add_argument("--partitions", type=int, default=None)
    rank.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")
    rank.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"ridgeline-{args.job}")
    if args.job == "sort-csv":
        from ridgeline.plans.readings import sort_csv_files
        sort_csv_files(spark, args.input, args.output, args.on_malformed, single_file=not args.part_files)
    else:
        from ridgeline.plans.pagerank import rank_edge_files
        rank_edge_files(spark, args.input, args.file_type, args.iterations, args.partitions, args.output,
                        args.namespace_rule, args.on_malformed, args.format)


if __name__ == "__main__":
    main()
