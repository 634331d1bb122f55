"""End-to-end tests for every CLI command, from argument parsing to output tables."""

import shutil

import pytest

from wardlens.cli import FEEDS, main
from wardlens.sources.results import ResultStore


def run(*args):
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture(scope="module")
def studies(spark, odd_dir, tmp_path_factory):
    """Run the mortality and hypertension studies and return their output directory."""
    output_dir = tmp_path_factory.mktemp("studies")
    run(
        "mortality",
        "--input",
        odd_dir,
        "--output",
        output_dir / "mortality",
        "--fit-only",
    )
    run("hypertension", "--input", odd_dir, "--output", output_dir / "hypertension")
    return output_dir


def test_fit_only_saves_models_and_next_run_evaluates_them(spark, odd_dir, studies):
    store = ResultStore(spark, studies / "mortality")
    assert store.folder("text").names() == ["model", "training"] and store.folder(
        "tabular"
    ).names() == ["model"]
    run("mortality", "--input", odd_dir, "--output", store.path)
    expected_tables = [
        "metrics",
        "model",
        "predictions",
        "ranking",
        "roc",
        "row_counts",
    ]
    assert store.folder("text").names() == [*expected_tables, "training"]
    assert store.read("report").count() == 3


@pytest.mark.parametrize(
    ("arguments", "table", "n_rows"),
    [
        (["review", "--patients", 2**40, "--item", 7], "index", 1),
        (
            ["topics", "--keywords", "pulse", "--topic-counts", 2, 3],
            "related_words/*",
            50,
        ),
        (["load", "notes"], "notes", 200),
        (["load", "all"], "adult_icu.parquet", 160),
        (["job", "split_shape"], "result", 9),
        (["job", "min_max_scale"], "steps/statistics", 45),
    ],
)
def test_command_writes_expected_row_count(
    spark, odd_dir, tmp_path, arguments, table, n_rows
):
    run(*arguments, "--input", odd_dir, "--output", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/{table}").count() == n_rows


@pytest.mark.parametrize("feed", FEEDS)
def test_follow_processes_feed_and_shows_results(
    odd_dir, studies, tmp_path, capsys, feed
):
    landing_dir = tmp_path / "landing"
    if feed in ("chart-corrections", "scaler-statistics", "stay-scores"):
        shutil.copytree(odd_dir, landing_dir / "monday")
    else:
        for table in ("chartevents", "hypertension_charts", "icustays", "noteevents"):
            (landing_dir / table).mkdir(parents=True)
            shutil.copy(f"{odd_dir}/{table}.parquet", landing_dir / table)
    model_paths = {
        "note-scores": "mortality/text/model",
        "sequence-scores": "hypertension/lstm/networks",
    }
    model_path = studies / model_paths.get(feed, "mortality/tabular/model")
    source_args = ["--landing", landing_dir, "--input", odd_dir, "--model", model_path]
    run("follow", feed, *source_args, "--output", tmp_path / "out", "--show", 2)
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_jobs_are_listed_with_descriptions(capsys):
    run("jobs")
    assert "vital_feature_matrix: Min, max and mean" in capsys.readouterr().out


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert (
        main(
            [
                "hypertension",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "holds no table hypertension_charts" in caplog.text
    assert not (tmp_path / "out").exists()
