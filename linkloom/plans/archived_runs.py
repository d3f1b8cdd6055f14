"""Jobs that run the ranking stages on the dump and rank files archived in tables.

Each job restores the files it needs, runs its stage from ``runs`` and returns the written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.editions import select_edition_records, parse_for_edition
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import staged
from linkloom.operators.links import adjacency_to_edges
from linkloom.operators.pages import drop_malformed
from linkloom.operators.rank import damped_ranks
from linkloom.plans import inputs, runs
from linkloom.sources import rank_files
from linkloom.sources.dumps import scan_records, write_dump
from linkloom.sources.storage import new_scratch_path
from linkloom.sources.versions import publish, get_published_path

ARCHIVED_STATE_ITERATION = 3


def rank_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank a wiki from its XML dump and return the top pages of the first and last iterations."""
    output_dir = runs.run_from_dump(
        spark, inputs.get_dump_folder(spark, data_dir), output
    )
    return runs.read_reports(spark, output_dir)


def export_top_pages_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the top-ranked pages and the redirects to them as a dump for an offline edition."""
    dump = scan_records(spark, inputs.get_dump_folder(spark, data_dir))
    pages, rejects = drop_malformed(staged(parse_for_edition(dump)))
    graph = Graph.from_links(adjacency_to_edges(pages))
    records = select_edition_records(dump, pages, damped_ranks(graph), graph.n_sources)
    with publish(spark, output) as output_dir:
        write_dump(records, f"{output_dir}/dump")
        rejects.write.parquet(f"{output_dir}/quarantine")
    return records


def dump_to_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump's adjacency file, with one line per page that has a valid outgoing link."""
    output_dir = runs.run_parse(spark, inputs.get_dump_folder(spark, data_dir), output)
    lines = rank_files.read_adjacency(spark, f"{output_dir}/adjacency")
    return lines.select(
        "title", F.size("links").cast("bigint").alias("out_degree"), "line"
    )


def count_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the page count file for the adjacency file, and read the count N back from it."""
    output_dir = runs.run_count(
        spark, inputs.get_text_folder(spark, data_dir, "adjacency_lines"), output
    )
    return rank_files.read_page_count(spark, f"{output_dir}/count")


def rank_iteration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one iteration from the state file; return each rank and whether it is in the new state."""
    run_dir = output or new_scratch_path(spark)
    state_dir = inputs.get_text_folder(spark, data_dir, "state_lines")
    n_pages = rank_files.filter_non_blank_lines(
        rank_files.read_lines(spark, state_dir)
    ).count()
    output_dir = runs.run_iteration(
        spark, run_dir, ARCHIVED_STATE_ITERATION + 1, n_pages, state_dir
    )
    next_state_dir = (
        f"{get_published_path(spark, runs.state_output_path(run_dir))}/state"
    )
    state_titles = (
        rank_files.read_adjacency(spark, next_state_dir).select("title").distinct()
    )
    return (
        runs.read_snapshots(spark, output_dir)
        .join(state_titles.withColumn("in_state", F.lit(True)), "title", "left")
        .select("title", "rank", F.col("in_state").isNotNull().alias("in_state"))
    )


def rank_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top-page reports from the saved snapshots, without recomputing ranks."""
    snapshots_dir = inputs.get_text_folder(spark, data_dir, "rank_lines")
    # An iteration with no rows in the table represents an empty snapshot.
    rank_files.add_empty_snapshots(spark, snapshots_dir, runs.DEFAULT_SETTINGS.reported)
    output_dir = runs.run_report(
        spark, snapshots_dir, inputs.load_saved_page_count(spark, data_dir), output
    )
    return runs.read_reports(spark, output_dir)


def rank_adjacency_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank from the saved adjacency file and return every vertex's rank in every iteration."""
    adjacency_dir = inputs.get_text_folder(spark, data_dir, "adjacency_lines")
    return runs.read_snapshots(
        spark, runs.run_from_adjacency(spark, adjacency_dir, output)
    )


def rank_stage_by_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the count, iteration and report stages as a scheduler would, sharing only files.

    Returns every snapshot line with the page count ``n``, and its ``position`` if it was reported.
    """
    run_dir = output or new_scratch_path(spark)
    adjacency_dir = inputs.get_text_folder(spark, data_dir, "adjacency_lines")
    count_dir = f"{runs.run_count(spark, adjacency_dir, f'{run_dir}/counted')}/count"
    iterations = range(1, runs.DEFAULT_SETTINGS.iterations + 1)
    for iteration in iterations:
        state_dir = adjacency_dir if iteration == 1 else None
        runs.run_iteration(
            spark,
            run_dir,
            iteration,
            runs.read_stored_count(spark, count_dir),
            state_dir,
        )
    n_pages = runs.read_stored_count(spark, count_dir)
    reports = runs.read_reports(
        spark, runs.run_report(spark, run_dir, n_pages, f"{run_dir}/reported")
    )
    history = runs.read_resumed_history(spark, run_dir, iterations).withColumn(
        "n", F.lit(n_pages).cast("bigint")
    )
    return history.join(reports.drop("rank"), ["iteration", "title"], "left")


def resume_rank_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume a run from its state file; return every vertex's rank in the remaining iterations."""
    output = output or new_scratch_path(spark)
    state_dir = inputs.get_text_folder(spark, data_dir, "state_lines")
    runs.resume_run(spark, state_dir, ARCHIVED_STATE_ITERATION, output)
    remaining_iterations = range(
        ARCHIVED_STATE_ITERATION + 1, runs.DEFAULT_SETTINGS.iterations + 1
    )
    return runs.read_resumed_history(spark, output, remaining_iterations)
