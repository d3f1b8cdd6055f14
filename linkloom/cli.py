"""Command-line interface: ``python -m linkloom <command>``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from linkloom.catalog import get_jobs
from linkloom.plans import runs
from linkloom.session import build_session
from linkloom.sources.storage import releasing_scratch, require_disjoint_paths
from linkloom.sources.versions import (
    publish_table,
    get_published_path,
    list_superseded_paths,
)
from linkloom.streaming import dump_files, edit_feed, link_log
from linkloom.streaming.feeds import Feed

STREAMS = {
    "dump-edges": dump_files.follow_dump_edges,
    "current-links": edit_feed.follow_current_links,
    "edge-history": link_log.follow_edge_history,
    "daily-sources": link_log.follow_daily_sources,
    "ranks": link_log.follow_ranks,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the folder that holds what it made."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with releasing_scratch(spark):
            print(args.action(spark, args))
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _run_rank(spark: SparkSession, args: Namespace) -> str:
    """Rank the pages of an XML dump, writing adjacency lists, page count, snapshots and reports."""
    return runs.run_from_dump(spark, args.dump, args.output, _build_run_settings(args))


def _run_parse(spark: SparkSession, args: Namespace) -> str:
    """Parse a dump and write only its adjacency file."""
    return runs.run_parse(spark, args.dump, args.output)


def _run_count(spark: SparkSession, args: Namespace) -> str:
    """Count the pages in an adjacency file and write the page count file."""
    return runs.run_count(spark, args.adjacency, args.output)


def _run_iterate(spark: SparkSession, args: Namespace) -> str:
    """Run a single iteration, publish its snapshot and replace the state."""
    page_count = runs.read_stored_count(spark, args.count)
    return runs.run_iteration(
        spark, args.output, args.iteration, page_count, args.state, args.damping
    )


def _run_report(spark: SparkSession, args: Namespace) -> str:
    """Generate reports from saved snapshots."""
    page_count = runs.read_stored_count(spark, args.count)
    return runs.run_report(
        spark, args.snapshots, page_count, args.output, _build_run_settings(args)
    )


def _run_rank_adjacency(spark: SparkSession, args: Namespace) -> str:
    """Run the ranking pipeline from an adjacency file, skipping the parse step."""
    return runs.run_from_adjacency(
        spark, args.adjacency, args.output, _build_run_settings(args)
    )


def _run_resume(spark: SparkSession, args: Namespace) -> str:
    """Resume an interrupted run from its state file. Rerun the command if interrupted again."""
    runs.resume_run(
        spark, args.state, args.finished, args.output, _build_run_settings(args)
    )
    return args.output


def _run_follow(spark: SparkSession, args: Namespace) -> str:
    """Incrementally update a table as files arrive in a directory."""
    STREAMS[args.table](
        spark, Feed(args.folder, args.files_per_batch, args.interval), args.output
    )
    return args.output


def _run_job(spark: SparkSession, args: Namespace) -> str:
    """Run a job on a directory of tables and publish its result, unless it writes its own."""
    require_disjoint_paths(spark, args.tables, args.output)
    job = partial(get_jobs()[args.name], spark, args.tables, **dict(args.set))
    if "output" in inspect.signature(job).parameters:
        job(output=args.output)
    else:
        publish_table(job(), args.output)
    return args.output


def _show_current_version(spark: SparkSession, args: Namespace) -> str:
    """Print the current version of an output directory."""
    return get_published_path(spark, args.output)


def _list_superseded_versions(spark: SparkSession, args: Namespace) -> str:
    """Print the superseded versions of an output directory, which can be deleted."""
    return "\n".join(list_superseded_paths(spark, args.output))


def _build_run_settings(args: Namespace) -> runs.RunSettings:
    return runs.RunSettings(
        args.iterations, args.damping, args.report_factor, args.report
    )


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON, an ISO datetime, or else a plain string."""
    name, value = text.split("=", 1)
    for parse in (json.loads, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="linkloom", description="Link analysis for large wikis."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs.")

    def add_command(name: str, action: Callable, *path_args: str) -> ArgumentParser:
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    _add_run_options(add_command("rank", _run_rank, "dump", "output"))
    add_command("parse", _run_parse, "dump", "output")
    add_command("count", _run_count, "adjacency", "output")
    iterate = add_command("iterate", _run_iterate, "count", "output")
    iterate.add_argument(
        "--iteration", type=int, required=True, help="its number, from 1"
    )
    iterate.add_argument("--state", help="an adjacency or state file to start from")
    iterate.add_argument("--damping", type=float, default=runs.DEFAULT_SETTINGS.damping)
    _add_run_options(add_command("report", _run_report, "snapshots", "count", "output"))
    _add_run_options(
        add_command("rank-adjacency", _run_rank_adjacency, "adjacency", "output")
    )
    resume = add_command("resume", _run_resume, "state", "output")
    resume.add_argument(
        "--finished", type=int, required=True, help="the state's iteration"
    )
    _add_run_options(resume)

    follow = add_command("follow", _run_follow, "folder", "output")
    follow.add_argument("--table", choices=STREAMS, required=True)
    follow.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    follow.add_argument(
        "--interval", help='keep running, and look this often, e.g. "1 minute"'
    )

    job = add_command("job", _run_job)
    job.add_argument(
        "name", choices=get_jobs(), metavar="name", help="see the command jobs"
    )
    job.add_argument("tables")
    job.add_argument("output")
    job.add_argument(
        "--set",
        type=_parse_parameter,
        nargs="+",
        default=[],
        help="job parameters, e.g. damping=0.9",
    )
    add_command("current", _show_current_version, "output")
    add_command("superseded", _list_superseded_versions, "output")
    return parser


def _add_run_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--iterations", type=int, default=runs.DEFAULT_SETTINGS.iterations
    )
    command.add_argument("--damping", type=float, default=runs.DEFAULT_SETTINGS.damping)
    command.add_argument(
        "--report-factor", type=float, default=runs.DEFAULT_SETTINGS.report_factor
    )
    command.add_argument(
        "--report", type=int, nargs="+", help="by default the first and the last"
    )
