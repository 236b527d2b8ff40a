"""Tests for the command-line interface."""

from inspect import signature
from pathlib import Path

import pytest

from kinetrace import cli
from kinetrace.queries.tables import table_path, urban_path
from kinetrace.queries.turns import TURN_SUMMARY_SQL
from kinetrace.sources.storage import SHARED_FOLDER_SETTING
from kinetrace.streaming.deliveries import read_file_statuses
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__, "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out
    assert set(signature(job).parameters) - {"spark"} <= set(cli.OPTION_HELP)


def test_options_are_parsed_as_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["lane_change_classifier", "in", "out", "--class-weights", "1", "3.5"]
    ).class_weights == [1, 3.5]
    assert parse(
        ["standard_scale", "in", "out", "--test-recordings", "7"]
    ).test_recordings == [7]
    assert (
        parse(["oversample_stop_blocks", "in", "marks", "out", "--no-exact"]).exact
        is False
    )
    assert parse(["monitor_turn_model", "model", "in", "out"]).interval == 5
    assert (
        parse(["monitor_turn_model", "model", "in", "out", "--once"]).interval is None
    )


def test_job_prints_result_and_cleans_up_temp_tables(spark, odd_dir, output, capsys):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.iterdir())
    cli.main(
        [
            "label_turns",
            urban_path(odd_dir),
            output,
            "--threshold",
            "400",
            "--show",
            "3",
        ]
    )
    assert capsys.readouterr().out.count("straight") == 3
    assert Path(output, "labelled", "_SUCCESS").exists()
    assert set(shared_dir.iterdir()) == paths_before


def test_save_option_writes_query_result_to_parquet(spark, odd_dir, output):
    cli.main(["query", "turn_summary", odd_dir, "--save", output])
    assert_same_rows(spark.read.parquet(output), run_sql(TURN_SUMMARY_SQL, odd_dir))


def test_stream_with_once_flag_processes_available_data_and_stops(
    spark, odd_dir, output
):
    cli.main(
        [
            "stream_track_files",
            table_path(odd_dir, "track_file_lines"),
            output,
            "--once",
        ]
    )
    assert read_file_statuses(spark, output).count() == 10


def test_unknown_query_error_lists_valid_queries(spark, odd_dir):
    with pytest.raises(SystemExit, match="choose from accuracy_and_loss, "):
        cli.main(["query", "nonsense", odd_dir])
