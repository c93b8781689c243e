import inspect

import pytest

from feedlake.cli import JOBS, OPTIONS, build_parser, main
from feedlake.plans.warehouse import Warehouse
from tests.support import add_input_file, delivery, message, poll, utc, values


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("feedlake.cli.build_session", lambda: spark)


def test_every_job_is_listed_and_has_options_for_required_parameters():
    help_text = build_parser().format_help()
    for job in JOBS:
        required = {
            name
            for name, p in inspect.signature(job).parameters.items()
            if p.default is p.empty
        }
        assert job.__name__ in help_text and required - OPTIONS.keys() == {"spark"}


def test_naive_timestamps_default_to_utc():
    options = build_parser().parse_args(
        ["upsert_events", "--data-dir", "x", "--cutoffs", "2024-01-05"]
    )
    assert options.cutoffs == [utc("2024-01-05")]


def test_save_option_writes_report(spark, data_dir, output_dir):
    add_input_file(
        data_dir, "feed_staging", [delivery("a"), delivery("b"), delivery("c")]
    )
    assert (
        main(
            [
                "scoring_sample",
                "--data-dir",
                data_dir,
                "--size",
                "2",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_failed_check_returns_nonzero_exit_code(data_dir, output_dir, capsys):
    add_input_file(data_dir, "feed_staging", [delivery(title=None)])
    assert main(["cycle", "--data-dir", data_dir, "--output-dir", output_dir]) == 1
    assert "build_clean failed its checks: not_null(title)" in capsys.readouterr().err
    assert main(["check", "--output-dir", output_dir]) == 1
    assert main(["check", "--output-dir", output_dir, "--table", "build_events"]) == 0


def test_pipeline_runs_end_to_end_from_polls_and_files_to_predictions(
    spark, data_dir, output_dir, tmp_path
):
    add_input_file(data_dir, "feed_staging", [delivery("staged", title="good")])
    add_input_file(
        data_dir, "feed_polls", [poll(1, "2024-01-10", "polled without a title")]
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "batch.json").write_text(
        f"[{message(1, 'landed', title='bad')}]"
    )
    dir_args = ["--data-dir", data_dir, "--output-dir", output_dir]

    assert main(["ingest", *dir_args]) == 0
    assert (
        main(
            [
                "load",
                "--landing-dir",
                str(tmp_path / "landing"),
                "--output-dir",
                output_dir,
            ]
        )
        == 0
    )
    assert main(["cycle", "--quarantine", *dir_args]) == 0
    assert main(["score", *dir_args]) == 0
    assert main(["predict", *dir_args]) == 0

    warehouse = Warehouse(spark, output_dir)
    assert values(warehouse.read("quarantine_deliveries"), "reasons") == [
        ["null_title"]
    ]
    assert values(warehouse.read("score_sentiment"), "title_sentiment_label") == [
        "negative",
        "positive",
    ]
    assert values(warehouse.read("predict_sentiment"), "title", "predicted_label") == [
        ("bad", -1),
        ("good", 1),
    ]
