"""File-based stages of the PageRank pipeline.

Each stage publishes a subset of these directories and returns the published path:

``quarantine``  dump records that are not valid pages, with the rejection reason (Parquet)
``invalid``     input lines that can't be parsed
``adjacency``   each source with its targets, before the first iteration
``count``       the page count N
``snapshots``   the rank of every vertex, sorted by title and partitioned by iteration
``state``       the adjacency lines with their latest ranks
``reports``     the significant ranks in descending order, partitioned by iteration
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import rank
from linkloom.operators.execution import run_concurrently
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import checkpoint, save_with_metrics
from linkloom.operators.links import (
    build_adjacency,
    count_pages,
    adjacency_to_edges,
    with_links,
)
from linkloom.operators.ordering import number_slices
from linkloom.operators.pages import drop_malformed, parse_pages
from linkloom.operators.report import (
    REPORT_FACTOR,
    filter_significant,
    sort_ranks,
    sort_titles,
)
from linkloom.operators.skew import HotKeys
from linkloom.sources import rank_files
from linkloom.sources.dumps import scan_records
from linkloom.sources.storage import exists, require_disjoint_paths, new_scratch_path
from linkloom.sources.versions import (
    iter_committed_versions,
    is_published,
    new_version,
    publish,
    get_published_path,
)


@dataclass(frozen=True)
class RunSettings:
    """PageRank and report settings. By default, the first and last iterations are reported."""

    iterations: int = rank.ITERATIONS
    damping: float = rank.DAMPING
    report_factor: float = REPORT_FACTOR
    report_iterations: Sequence[int] | None = None

    def __post_init__(self) -> None:
        rank.validate_rank_params(self.iterations, self.damping)
        if not all(1 <= iteration <= self.iterations for iteration in self.reported):
            raise ValueError(f"Only iterations 1 to {self.iterations} can be reported")

    @property
    def reported(self) -> list[int]:
        """The iterations to report, sorted and deduplicated."""
        return sorted(set(self.report_iterations or (1, self.iterations)))


DEFAULT_SETTINGS = RunSettings()


def run_from_dump(
    spark: SparkSession,
    dump_path: str,
    output: str | None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> str:
    """Run the full pipeline on an XML dump, writing adjacency lists, N, snapshots and reports."""
    with publish(spark, _validate_output_path(spark, dump_path, output)) as folder:
        links, rejects = _parse_dump(spark, dump_path)
        graph = Graph.from_links(links)
        history = rank.rank_history(graph, settings.iterations, settings.damping)
        run_concurrently(
            spark,
            partial(_write_snapshots, history, folder, settings),
            partial(_write_reports, history, graph.n_sources, folder, settings),
            partial(_write_adjacency, graph.whole_lists(), folder),
            partial(_write_count, spark, graph.n_sources, folder),
            partial(rejects.write.parquet, f"{folder}/quarantine"),
        )
    return folder


def run_parse(spark: SparkSession, dump_path: str, output: str | None) -> str:
    """Run stage 1 only: parse an XML dump into an adjacency file."""
    with publish(spark, _validate_output_path(spark, dump_path, output)) as folder:
        links, rejects = _parse_dump(spark, dump_path)
        run_concurrently(
            spark,
            partial(_write_adjacency, build_adjacency(links), folder),
            partial(rejects.write.parquet, f"{folder}/quarantine"),
        )
    return folder


def run_count(spark: SparkSession, adjacency: str, output: str | None) -> str:
    """Run stage 2 only: count an adjacency file's non-blank lines, including malformed ones."""
    with publish(spark, _validate_output_path(spark, adjacency, output)) as folder:
        lines = rank_files.filter_non_blank_lines(
            rank_files.read_lines(spark, adjacency)
        )
        rank_files.write_page_count(count_pages(lines), f"{folder}/count")
    return folder


def run_iteration(
    spark: SparkSession,
    run_dir: str,
    iteration: int,
    n: int,
    state_path: str | None = None,
    damping: float = rank.DAMPING,
) -> str:
    """Run stage 3 only: compute the given iteration of the run in ``run_dir``.

    Reads ``state_path``, which defaults to the state written by the previous iteration. Iteration
    1 divides the stored placeholder ranks by ``n``. The snapshot is published to
    ``<run_dir>/iteration-<k>`` before the next state is published to ``<run_dir>/state``, so the
    call is safe to retry.
    """
    rank.validate_rank_params(iteration, damping)
    if state_path:
        require_disjoint_paths(spark, state_path, run_dir)
    lines = _load_lines(
        spark, state_path or _previous_state_path(spark, run_dir, iteration)
    )
    input_state = rank.init_ranks(lines.valid, n) if iteration == 1 else lines.valid
    ranks = checkpoint(rank.iterate_rank_state(input_state, n, damping))
    hot_keys = HotKeys.find(lines.valid, "title", max_rows=lines.n)
    with (
        new_version(spark, state_output_path(run_dir), str(iteration)) as next_state,
        publish(spark, iteration_output_path(run_dir, iteration)) as folder,
    ):
        run_concurrently(
            spark,
            partial(_write_state, lines, ranks, hot_keys, next_state.path),
            partial(_write_snapshot, ranks, iteration, folder),
            partial(lines.set_aside, folder),
        )
    return folder


def run_report(
    spark: SparkSession,
    snapshots_dir: str,
    n: int,
    output: str | None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> str:
    """Run stage 4 only: build reports from a run directory or ``iteration=<k>`` partitions.

    Raises ``FileNotFoundError`` if an iteration to be reported has no snapshot.
    """
    output = output or new_scratch_path(spark)
    snapshot_paths = [
        _snapshot_path(spark, snapshots_dir, iteration)
        for iteration in settings.reported
    ]
    for path in snapshot_paths:
        require_disjoint_paths(spark, path, output)
    snapshots = (
        rank_files.read_ranks(spark, path).drop("iteration") for path in snapshot_paths
    )
    parsed = rank.union_iterations(settings.reported, snapshots)
    with publish(spark, output) as folder:
        run_concurrently(
            spark,
            partial(_write_reports, parsed.filter("valid"), n, folder, settings),
            partial(
                rank_files.write_invalid_lines,
                parsed,
                f"{folder}/invalid",
                ["iteration"],
            ),
        )
    return folder


def run_from_adjacency(
    spark: SparkSession,
    adjacency: str,
    output: str | None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> str:
    """Run stages 2-4 on an adjacency file, writing N, snapshots, reports and the final state."""
    with publish(spark, _validate_output_path(spark, adjacency, output)) as folder:
        lines = _load_lines(spark, adjacency)
        graph = Graph.from_adjacency(lines.valid)
        n = lines.n
        first_ranks = rank.iterate_rank_state(
            rank.init_ranks(lines.valid, n), n, settings.damping
        )
        history = rank.rank_history(
            graph, settings.iterations, settings.damping, n=n, first=first_ranks
        )
        final_ranks = history.filter(F.col("iteration") == settings.iterations)
        run_concurrently(
            spark,
            partial(_write_snapshots, history, folder, settings),
            partial(_write_state, lines, final_ranks, graph.hubs, folder),
            partial(_write_reports, history, n, folder, settings),
            partial(_write_count, spark, n, folder),
            partial(lines.set_aside, folder),
        )
    return folder


def resume_run(
    spark: SparkSession,
    state_path: str,
    last_completed: int,
    output: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    pause_after: int | None = None,
) -> None:
    """Resume a run from the state saved at ``state_path`` after iteration ``last_completed``.

    Publishes N to ``<output>/start``, and each iteration's snapshot, state and report (if any) to
    ``<output>/iteration-<k>``. Calling it again after an interruption or ``pause_after`` resumes
    from the last published iteration. It is a no-op for a completed run.
    """
    require_disjoint_paths(spark, state_path, output)
    start_path, lines = f"{output}/start", None
    if not is_published(spark, start_path):
        lines = _load_lines(spark, state_path)
        with publish(spark, start_path) as folder:
            _write_count(spark, lines.n, folder)
            lines.set_aside(folder)
    while is_published(spark, iteration_output_path(output, last_completed + 1)):
        last_completed += 1
        state_path = f"{get_published_path(spark, iteration_output_path(output, last_completed))}/state"
        lines = None
    end_iteration = (
        settings.iterations
        if pause_after is None
        else min(pause_after, settings.iterations)
    )
    if last_completed >= end_iteration:
        return

    lines = lines or _load_lines(spark, state_path)
    n = read_stored_count(spark, f"{get_published_path(spark, start_path)}/count")
    graph = Graph.from_adjacency(lines.valid)
    first_ranks = rank.iterate_rank_state(lines.valid, n, settings.damping)
    snapshots = rank.iter_ranks(graph, first_ranks, n, settings.damping)
    for iteration, ranks in zip(
        range(last_completed + 1, end_iteration + 1), snapshots
    ):
        with publish(spark, iteration_output_path(output, iteration)) as folder:
            run_concurrently(
                spark,
                partial(_write_snapshot, ranks, iteration, folder),
                partial(_write_state, lines, ranks, graph.hubs, folder, ordered=False),
            )
            if iteration in settings.reported:
                _write_reports(
                    rank.union_iterations([iteration], [ranks]), n, folder, settings
                )


def iteration_output_path(output: str, iteration: int) -> str:
    """Return the path where ``run_iteration`` and ``resume_run`` publish an iteration."""
    return f"{output}/iteration-{iteration}"


def state_output_path(run_dir: str) -> str:
    """Return the path where ``run_iteration`` publishes state versions, labelled by iteration."""
    return f"{run_dir}/state"


def read_stored_count(spark: SparkSession, count_path: str) -> int:
    """Read N from a page count file."""
    return rank_files.read_page_count(spark, count_path).first()["n"]


def read_resumed_history(
    spark: SparkSession, output: str, iterations: Sequence[int]
) -> DataFrame:
    """Read ``iteration``, ``title`` and ``rank`` from separately published snapshots."""
    folders = (
        get_published_path(spark, iteration_output_path(output, iteration))
        for iteration in iterations
    )
    snapshots = (read_snapshots(spark, folder).drop("iteration") for folder in folders)
    return rank.union_iterations(iterations, snapshots)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``iteration``, ``title`` and ``rank`` from the snapshots published by a stage."""
    return rank_files.read_written_ranks(spark, f"{folder}/snapshots").drop(
        "file", "start"
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports published by a stage, with ``position`` as the line number."""
    lines = rank_files.read_written_ranks(spark, f"{folder}/reports")
    numbered = number_slices(lines, ["file", "start"], ["iteration"])
    return numbered.select("iteration", "position", "title", "rank")


@dataclass(frozen=True)
class _CheckpointedLines:
    """Checkpointed lines of an adjacency or state file; ``n`` is the non-blank line count."""

    parsed: DataFrame
    n: int

    @property
    def valid(self) -> DataFrame:
        return self.parsed.filter("valid").select("line_id", "title", "rank", "links")

    def set_aside(self, folder: str) -> None:
        rank_files.write_invalid_lines(self.parsed, f"{folder}/invalid")


def _load_lines(spark: SparkSession, path: str) -> _CheckpointedLines:
    parsed = rank_files.read_adjacency(spark, path).withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "line": F.when(~F.col("valid"), F.col("line")),
        }
    )
    checkpointed, metrics = save_with_metrics(parsed, n=F.count("*"))
    return _CheckpointedLines(checkpointed, metrics["n"])


def _parse_dump(spark: SparkSession, dump_path: str) -> tuple[DataFrame, DataFrame]:
    """Return the edges and rejected records of an XML dump, reading and parsing it only once."""
    parsed = checkpoint(
        with_links(parse_pages(scan_records(spark, dump_path))).drop("text")
    )
    pages, rejects = drop_malformed(parsed)
    return adjacency_to_edges(pages), rejects


def _previous_state_path(spark: SparkSession, run_dir: str, iteration: int) -> str:
    versions = iter_committed_versions(spark, state_output_path(run_dir))
    previous = next(
        (version for version in versions if int(version.label) < iteration), None
    )
    if previous is None or int(previous.label) != iteration - 1:
        raise FileNotFoundError(
            f"{run_dir} has no state to start iteration {iteration} from"
        )
    return f"{previous.path}/state"


def _snapshot_path(spark: SparkSession, snapshots_dir: str, iteration: int) -> str:
    if is_published(spark, iteration_output_path(snapshots_dir, iteration)):
        snapshots_dir = f"{get_published_path(spark, iteration_output_path(snapshots_dir, iteration))}/snapshots"
    if not exists(spark, f"{snapshots_dir}/iteration={iteration}"):
        raise FileNotFoundError(
            f"{snapshots_dir} has no snapshot of iteration {iteration}"
        )
    return f"{snapshots_dir}/iteration={iteration}"


def _validate_output_path(
    spark: SparkSession, input_path: str, output: str | None
) -> str:
    output = output or new_scratch_path(spark)
    require_disjoint_paths(spark, input_path, output)
    return output


def _write_adjacency(adjacency: DataFrame, folder: str) -> None:
    rank_files.write_adjacency(adjacency, f"{folder}/adjacency", "initial")


def _write_count(spark: SparkSession, n: int, folder: str) -> None:
    rank_files.write_page_count(
        spark.range(n, n + 1, numPartitions=1).toDF("n"), f"{folder}/count"
    )


def _write_state(
    lines: _CheckpointedLines,
    ranks: DataFrame,
    hot: HotKeys,
    folder: str,
    ordered: bool = True,
) -> None:
    state = rank.attach_ranks(lines.valid, ranks, hot)
    rank_files.write_adjacency(state, f"{folder}/state", ordered=ordered)


def _write_snapshot(ranks: DataFrame, iteration: int, folder: str) -> None:
    rank_files.write_ranks(
        sort_titles(ranks), f"{folder}/snapshots/iteration={iteration}"
    )


def _write_snapshots(history: DataFrame, folder: str, settings: RunSettings) -> None:
    rank_files.write_ranks(sort_titles(history), f"{folder}/snapshots")
    iterations = range(1, settings.iterations + 1)
    rank_files.add_empty_snapshots(
        history.sparkSession, f"{folder}/snapshots", iterations
    )


def _write_reports(
    history: DataFrame, n: int, folder: str, settings: RunSettings
) -> None:
    reported = history.filter(F.col("iteration").isin(settings.reported))
    significant = filter_significant(reported, n, settings.report_factor)
    rank_files.write_ranks(sort_ranks(significant), f"{folder}/reports")
