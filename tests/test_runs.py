"""File-based end-to-end tests of full runs and individual stages, using the CLI where available."""

from pathlib import Path

import pytest

from linkloom import cli
from linkloom.catalog import get_jobs
from linkloom.plans import history, ingest, runs, structure
from linkloom.sources import rank_files
from linkloom.sources.versions import get_published_path
from tests import brute_force
from tests.compare import assert_same_rows, read_output_lines, to_tuples

# Synthetic dump. The last record is deliberately malformed.
DUMP_XML = """<wikidump>
<siteinfo><sitename>Fixture</sitename></siteinfo>
<page><title>Alpha</title><revision><text xml:space="preserve">[[Beta Page]] [[Beta Page|again]]
[[Gamma]] [[Missing]] [[Alpha]]</text></revision></page>
<page><title> Beta Page </title><revision><text>[[File:x.png|see [[Gamma]]]] &amp; [[Sink]]
[[Alpha#History]]</text></revision></page>
<page><title>Gamma</title><revision><text>[[Alpha]]</text></revision>
<revision><text>[[Ignored]]</text></revision></page>
<page><title>Old Name</title><redirect title="Alpha" />
<revision><text>#REDIRECT [[Alpha]]</text></revision></page>
<page><title>Category:Top</title><revision><text>[[Alpha]] [[gamma]]</text></revision></page>
<page><title>Sink</title><revision><text>[[Category:Top]]</text></revision></page>
<page><title>Orphan</title><revision><text /></revision></page>
<page><title>Broken</title><revision><text>a & b [[Alpha]]</text></revision></page>
</wikidump>
"""
ADJACENCY_LISTS = {
    "Alpha": ["Beta_Page", "Gamma", "Missing"],
    "Beta_Page": ["Gamma", "Sink"],
    "Category:Top": ["Alpha", "gamma"],
    "Gamma": ["Alpha"],
    "Old_Name": ["Alpha"],
}
ADJACENCY_LINES = [
    f"{src}    1.0    \t{'    '.join(targets)}    "
    for src, targets in ADJACENCY_LISTS.items()
]
EXPECTED_RANK_HISTORY = brute_force.compute_rank_history(
    [(src, dst) for src in ADJACENCY_LISTS for dst in ADJACENCY_LISTS[src]]
)
# Computed with exact rational arithmetic.
EXPECTED_FINAL_RANKS = {
    "Alpha": 0.166050973950,
    "Beta_Page": 0.078000932110,
    "Category:Top": 0.03,
    "Gamma": 0.112116398866,
    "Missing": 0.078000932110,
    "Old_Name": 0.03,
    "Sink": 0.064115466756,
    "gamma": 0.04275,
}


@pytest.fixture
def dump(tmp_path) -> Path:
    (tmp_path / "dump1").mkdir()
    (tmp_path / "dump1" / "pages.xml").write_text(DUMP_XML)
    return tmp_path / "dump1"


@pytest.fixture
def state(tmp_path) -> str:
    """Write the state after iteration 3 to a file and return its path."""
    lines = [
        "    ".join([src, repr(EXPECTED_RANK_HISTORY[2][src]), *ADJACENCY_LISTS[src]])
        for src in ADJACENCY_LISTS
    ]
    (tmp_path / "state.txt").write_text("\n\n".join(lines))
    return str(tmp_path / "state.txt")


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.strip()

    return run_cli


def read_output_ranks(output_dir: str) -> dict[str, float]:
    return {
        title: float(rank)
        for title, rank in (line.split("\t") for line in read_output_lines(output_dir))
    }


def fail(*_, **__):
    raise OSError("stopped")


def test_rank_command_writes_all_outputs(spark, command, dump, tmp_path):
    output_dir = command("rank", dump, tmp_path / "out1", "--report-factor", 0.5)
    assert read_output_lines(f"{output_dir}/adjacency") == ADJACENCY_LINES
    assert read_output_lines(f"{output_dir}/count") == ["N=\t5"]
    assert to_tuples(spark.read.parquet(f"{output_dir}/quarantine").drop("xml")) == [
        ("pages.xml", "malformed")
    ]
    for iteration, expected in enumerate(EXPECTED_RANK_HISTORY, start=1):
        snapshot = read_output_ranks(f"{output_dir}/snapshots/iteration={iteration}")
        assert list(snapshot) == sorted(expected)
        assert snapshot == pytest.approx(expected)
    assert snapshot == pytest.approx(EXPECTED_FINAL_RANKS, abs=1e-11)
    reports = {
        path.name: list(read_output_ranks(path))
        for path in Path(output_dir).glob("reports/iteration=*")
    }
    assert reports == {
        "iteration=1": ["Alpha", "Gamma", "Sink", "gamma"],
        "iteration=8": ["Alpha", "Gamma"],
    }


def test_stage_commands_can_be_chained(command, dump, tmp_path):
    adjacency_dir = f"{command('parse', dump, tmp_path / 'parsed')}/adjacency"
    run_dir = tmp_path / "run"
    count_dir = f"{command('count', adjacency_dir, tmp_path / 'counted')}/count"
    command("iterate", count_dir, run_dir, "--iteration", 1, "--state", adjacency_dir)
    for iteration in (2, 3, 3, 4, 5, 6, 7, 8):
        latest_dir = command("iterate", count_dir, run_dir, "--iteration", iteration)
    assert latest_dir == command("current", run_dir / "iteration-8")
    assert read_output_ranks(f"{latest_dir}/snapshots/iteration=8") == pytest.approx(
        EXPECTED_FINAL_RANKS, abs=1e-11
    )
    report_dir = command(
        "report", run_dir, count_dir, tmp_path / "report", "--report-factor", 0.5
    )
    assert list(read_output_ranks(f"{report_dir}/reports/iteration=1")) == [
        "Alpha",
        "Gamma",
        "Sink",
        "gamma",
    ]
    assert list(read_output_ranks(f"{report_dir}/reports/iteration=8")) == [
        "Alpha",
        "Gamma",
    ]

    ranks_dir = command(
        "rank-adjacency", adjacency_dir, tmp_path / "whole", "--iterations", 2
    )
    options = "--report", 2, "--report-factor", 1
    report_dir = command(
        "report", f"{ranks_dir}/snapshots", count_dir, tmp_path / "report", *options
    )
    assert read_output_ranks(f"{report_dir}/reports/iteration=2") == pytest.approx(
        {"Alpha": 0.214166666667}
    )


def test_stages_raise_on_missing_iteration(spark, state, tmp_path):
    run_dir = str(tmp_path / "run")
    runs.run_iteration(spark, run_dir, 4, 5, state)
    with pytest.raises(FileNotFoundError, match="start iteration 6"):
        runs.run_iteration(spark, run_dir, 6, 5)
    with pytest.raises(FileNotFoundError, match="snapshot of iteration 1"):
        runs.run_report(spark, run_dir, 5, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


@pytest.mark.parametrize(
    "output", ["dump1", "dump1/out", ".", "other/../dump1/", "alias/out"]
)
def test_rejects_output_path_overlapping_input(spark, dump, tmp_path, output):
    (tmp_path / "alias").symlink_to(dump)
    with pytest.raises(ValueError, match="overlaps"):
        runs.run_from_dump(spark, dump.as_uri(), f"{tmp_path}/{output}")
    assert [path.name for path in dump.iterdir()] == ["pages.xml"]


def test_rerun_replaces_output_atomically(spark, dump, tmp_path, monkeypatch):
    output = str(tmp_path / "dump1-ranks")
    first_version_dir = runs.run_from_dump(
        spark, str(dump), output, runs.RunSettings(iterations=2)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(rank_files, "write_ranks", fail)
        runs.run_from_dump(spark, str(dump), output, runs.RunSettings(iterations=1))
    assert get_published_path(spark, output) == first_version_dir

    runs.run_from_dump(spark, str(dump), output, runs.RunSettings(iterations=1))
    snapshots_df = runs.read_snapshots(spark, get_published_path(spark, output))
    assert_same_rows(
        snapshots_df, [(1, *entry) for entry in EXPECTED_RANK_HISTORY[0].items()]
    )


def test_resumes_after_mid_iteration_failure(
    spark, command, state, tmp_path, monkeypatch
):
    output = tmp_path / "run"

    def get_file_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in output.rglob("*")
            if path.is_file()
        }

    runs.resume_run(spark, state, 3, str(output), pause_after=5)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(rank_files, "write_adjacency", fail)
        runs.resume_run(spark, state, 3, str(output))
    assert list(output.glob("iteration-6/*/snapshots/iteration=6/part-*"))

    mtimes_before = get_file_mtimes()
    command("resume", state, output, "--finished", 3, "--report-factor", 0.5)
    mtimes_after = get_file_mtimes()
    assert mtimes_before.items() <= mtimes_after.items()
    assert_same_rows(
        runs.read_resumed_history(spark, str(output), range(4, 9)),
        [
            (k, *entry)
            for k in range(4, 9)
            for entry in EXPECTED_RANK_HISTORY[k - 1].items()
        ],
    )
    report_dir = f"{get_published_path(spark, runs.iteration_output_path(str(output), 8))}/reports/iteration=8"
    assert list(read_output_ranks(report_dir)) == ["Alpha", "Gamma"]

    runs.resume_run(spark, state, 3, str(output))
    assert get_file_mtimes() == mtimes_after


def test_invalid_lines_are_quarantined_but_included_in_page_count(command, tmp_path):
    # Synthetic state file with deliberately corrupt lines.
    (tmp_path / "state.txt").write_text(
        "A    0.5    B    B    C\nB    NaN    A\n \nC\n"
    )
    state_path = tmp_path / "state.txt"
    run_dir = tmp_path / "run"
    count_dir = f"{command('count', state_path, tmp_path / 'counted')}/count"
    output_dir = command(
        "iterate", count_dir, run_dir, "--iteration", 4, "--state", state_path
    )
    assert read_output_lines(f"{output_dir}/invalid") == ["B    NaN    A", "C"]
    contribution = 0.85 * 0.5 / 3
    expected = {"A": 0.05, "B": 0.05 + 2 * contribution, "C": 0.05 + contribution}
    assert read_output_ranks(f"{output_dir}/snapshots/iteration=4") == pytest.approx(
        expected
    )
    next_state_dir = f"{command('current', run_dir / 'state')}/state"
    assert read_output_lines(next_state_dir) == [
        f"A    {(1 - 0.85) / 3}    B    B    C"
    ]
    output_dir = command("iterate", count_dir, run_dir, "--iteration", 5)
    assert read_output_ranks(f"{output_dir}/snapshots/iteration=5")[
        "A"
    ] == pytest.approx(0.05)


def test_settings_reject_out_of_range_report_iteration():
    with pytest.raises(ValueError, match="reported"):
        runs.RunSettings(iterations=3, report_iterations=[4])


def test_jobs_run_by_name(spark, command, tiny_wiki, tmp_path):
    assert [line.split(":")[0] for line in command("jobs").splitlines()] == list(
        get_jobs()
    )
    published_dir = get_published_path(
        spark, command("job", "page_degrees", tiny_wiki, tmp_path)
    )
    assert_same_rows(
        spark.read.parquet(published_dir), structure.page_degrees(spark, tiny_wiki)
    )

    command(
        "job",
        "rank_edge_table",
        tiny_wiki,
        tmp_path,
        "--set",
        "iterations=2",
        "damping=0.5",
    )
    expected = brute_force.compute_rank_history(
        brute_force.load_link_log_edges(tiny_wiki), 2, 0.5
    )[-1]
    assert_same_rows(
        spark.read.parquet(get_published_path(spark, str(tmp_path))), expected.items()
    )


def test_invalid_command_exits_with_error_message(command, dump, capsys):
    with pytest.raises(SystemExit, match="2"):
        command("rank", dump, dump / "out")
    assert "overlaps the input" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "table"),
    [(ingest.import_adjacency_files, "table"), (ingest.import_rank_files, "history")],
)
def test_imports_write_valid_and_invalid_lines_separately(
    spark, odd_wiki, tmp_path, job, table
):
    valid_flags = [
        valid
        for (valid,) in to_tuples(job(spark, odd_wiki, str(tmp_path)).select("valid"))
    ]
    published_dir = get_published_path(spark, str(tmp_path))
    assert (
        spark.read.parquet(f"{published_dir}/{table}").count()
        == valid_flags.count(True)
        > 0
    )
    assert (
        spark.read.text(f"{published_dir}/invalid").count()
        == valid_flags.count(False)
        > 0
    )


def test_rebuilt_state_writes_unranked_lines_separately(spark, odd_wiki, tmp_path):
    rows = to_tuples(ingest.attach_saved_ranks(spark, odd_wiki, str(tmp_path)))
    published_dir = get_published_path(spark, str(tmp_path))
    state_df = rank_files.read_adjacency(spark, f"{published_dir}/state").select(
        "title", "rank"
    )
    assert_same_rows(state_df, [row[1:3] for row in rows if row[2] is not None])
    unranked = [row[:2] for row in rows if row[2] is None]
    assert unranked
    assert_same_rows(spark.read.parquet(f"{published_dir}/unranked"), unranked)


def test_leaderboard_files_are_sorted_by_position(spark, tiny_wiki, tmp_path):
    leaderboard_df = history.rank_leaderboard(spark, tiny_wiki, str(tmp_path))
    expected_df = (
        leaderboard_df.filter("iteration = 8")
        .orderBy("position")
        .select("title", "rank")
    )
    written_ranks = read_output_ranks(
        f"{get_published_path(spark, str(tmp_path))}/iteration=8"
    )
    assert list(written_ranks.items()) == to_tuples(expected_df)


def test_exported_graph_decodes_to_original_edges(spark, odd_wiki, tmp_path):
    structure.export_numbered_graph(spark, odd_wiki, str(tmp_path))
    published_dir = get_published_path(spark, str(tmp_path))
    title_by_id = dict(to_tuples(spark.read.parquet(f"{published_dir}/dictionary")))
    edges = [
        (title_by_id[src], title_by_id[dst])
        for src, dst in to_tuples(spark.read.parquet(f"{published_dir}/edges"))
    ]
    assert_same_rows(edges, brute_force.load_link_log_edges(odd_wiki))
