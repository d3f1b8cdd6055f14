"""Command-line interface: ``python -m linkloom.llm <job> <tables> <output>``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from linkloom.catalog import discover_jobs
from linkloom.llm import queries
from linkloom.session import build_session
from linkloom.sources.storage import releasing_scratch, require_disjoint_paths
from linkloom.sources.versions import publish_table, get_published_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a folder of tables, and print the folder that holds its result."""
    jobs = discover_jobs(queries)
    parser = ArgumentParser(
        prog="linkloom.llm", description="Prepare a corpus for training."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    require_disjoint_paths(spark, args.tables, args.output)
    with releasing_scratch(spark):
        publish_table(jobs[args.job](spark, args.tables), args.output)
    print(get_published_path(spark, args.output))


if __name__ == "__main__":
    main()
