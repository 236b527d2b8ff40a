"""Tests for validating, reading and importing directories of delivered CSV files."""

import os

import pytest
from pyspark.sql.functions import col

from kinetrace.functions import text
from kinetrace.plans import ingest
from kinetrace.queries import deliveries as queries
from kinetrace.schemas import IMPORTED_SCHEMA
from kinetrace.sources.lines import read_lines
from kinetrace.sources.tables import read_csv
from kinetrace.streaming.batches import read_batches
from kinetrace.streaming.deliveries import read_file_statuses, stream_track_files
from tests.odd_tables import DELIVERED_FILES
from tests.support import assert_same_rows, run_sql, settings, write_files

EXPECTED_STATUSES = {
    "01_tracks.csv": ("ok", 4, None),
    "02.again_tracks.csv": ("ok", 1, None),
    "03_tracks.csv": ("empty", 0, None),
    "04_tracks.csv": ("ok", 0, None),
    "05_tracks.csv": ("bad_header", 1, None),
    "06_tracks.csv": ("bad_header", 1, None),
    "07_tracks.csv": ("bad_record", 3, 3),
    "08_tracks.csv": ("bad_record", 1, 2),
    "09_tracks.csv": ("bad_record", 2, 3),
    "10 +%_tracks.csv": ("ok", 90, None),
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "delivery", DELIVERED_FILES)


def evaluate_expression(spark, expression, inputs) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], "text string")
    return dict(df.select("text", expression(col("text"))).collect())


def test_csv_fields_handles_quotes_and_preserves_whitespace(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        ' a ,"b,c",""': [" a ", "b,c", ""],
        '"say ""hi""",5" pipe': ['say "hi"', '5" pipe'],
        '1,"cut, off': ["1", "cut, off"],
        f'"{"long, " * 50_000}",1': ["long, " * 50_000, "1"],
    }
    assert evaluate_expression(spark, text.csv_fields, expected) == expected


def test_is_whole_number(spark):
    valid = [
        "3",
        "-3",
        "+3",
        "3.0",
        "3.",
        "003",
        "3e2",
        "0.3e1",
        "0e9",
        "2147483647",
        "-2147483648.00",
    ]
    invalid = [
        "",
        None,
        " 3",
        "3 ",
        "3.5",
        "3.0000000000000000000001",
        "1e-30",
        "2147483648",
        "NaN",
        "inf",
        "٣",
        ".",
    ]
    actual = evaluate_expression(
        spark, lambda field: text.is_whole_number(field, bits=32), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_is_measure(spark):
    valid = ["", None, "NaN", "inf", "-inf", "1", "-.5", "+1.5E-3", "1e999"]
    invalid = [
        "nan",
        "+inf",
        "Infinity",
        "1d",
        "0x1p3",
        " 1",
        "1_000",
        "1e",
        "1\n",
        "-",
    ]
    actual = evaluate_expression(spark, text.is_measure, valid + invalid)
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_validation_returns_status_for_each_file(spark, folder):
    assert {
        name: tuple(result)
        for name, *result in ingest.validate_track_files(spark, folder).collect()
    } == EXPECTED_STATUSES


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 400)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_lines(spark, write_files(tmp_path, {"long_tracks.csv": lines}))
    assert sorted(lines_df.select("line_no", "line_text").collect()) == list(
        enumerate(lines, 1)
    )


def test_directory_read_matches_sql_over_lines_table(spark, folder, odd_dir, output):
    assert_same_rows(
        ingest.read_track_files(spark, folder, output),
        run_sql(queries.READ_TRACK_FILES_SQL, odd_dir),
    )
    rejected = {
        row.file_name: row.status
        for row in read_csv(spark, f"{output}/rejected_files").collect()
    }
    assert rejected == {
        name: status
        for name, (status, *_) in EXPECTED_STATUSES.items()
        if status != "ok"
    }


def test_validation_accepts_file_list_or_glob_pattern(spark, folder):
    status_df = ingest.validate_track_files(
        spark, [f"{folder}/01_tracks.csv", f"{folder}/07_tracks.csv"]
    )
    assert sorted(row.status for row in status_df.collect()) == ["bad_record", "ok"]
    assert (
        ingest.validate_track_files(spark, folder, pattern="??_TRACKS.*")
        .first()
        .file_name
        == "11_TRACKS.csv"
    )


def test_rejects_duplicate_file_names(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="share the name"):
        read_lines(
            spark, [folder, write_files(tmp_path / "other", {"01_tracks.csv": ["a"]})]
        )


def test_import_labels_records_and_splits_by_track(spark, data_dir):
    imported_df = queries.import_track_files(spark, data_dir)
    assert_same_rows(
        imported_df.drop("split"), run_sql(queries.IMPORTED_TURN_LABELS_SQL, data_dir)
    )
    track_splits = (
        imported_df.select("file_name", "recording_id", "track_id", "split")
        .distinct()
        .collect()
    )
    assert len({row[:3] for row in track_splits}) == len(track_splits)
    assert sum(row.split == "test" for row in track_splits) == -(
        -len(track_splits) // 5
    )


def test_import_overwrites_tables_and_reports(spark, folder, output):
    ingest.import_track_files(spark, folder, output)
    imported_df = ingest.import_track_files(
        spark, folder, output, threshold=20, test_share=0.5
    )
    for split in ("train", "test"):
        saved_df = read_csv(spark, f"{output}/{split}", IMPORTED_SCHEMA)
        assert_same_rows(saved_df, imported_df.filter(col("split") == split))
        assert saved_df.select("file_name", "track_id").distinct().count() == 2

    def read_report(name: str, value_col: str) -> dict:
        return {
            row[0]: row[value_col]
            for row in read_csv(spark, f"{output}/{name}").collect()
        }

    assert read_report("label_counts", "n_rows") == {"right_turn": 15, "straight": 80}
    assert read_report("label_counts_by_file", "straight")["01_tracks.csv"] == 4
    assert read_report("missing_counts", "n_missing")["heading"] == 1
    assert read_report("column_statistics", "max")["frame"] == 89


def test_streaming_multi_file_lines_table_matches_sql(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/track_file_lines.parquet").repartition(
        5
    ).write.parquet(f"{tmp_path}/track_file_lines.parquet")
    assert_same_rows(
        queries.stream_track_files(spark, str(tmp_path)),
        run_sql(queries.STREAM_TRACK_FILES_SQL, odd_dir),
    )


def test_stream_ingests_each_file_exactly_once_across_restarts(
    spark, tmp_path, odd_dir, output
):
    names = list(DELIVERED_FILES)
    for new_files in (names[3:], names[2:3], names[:2], []):
        input_dir = write_files(
            tmp_path / "inbox", {name: DELIVERED_FILES[name] for name in new_files}
        )
        if names[0] in new_files:
            # Simulate a late-arriving file whose modification time is years in the past.
            os.utime(f"{input_dir}/{names[0]}", (1e9, 1e9))
        stream_track_files(spark, input_dir, output, interval=None).awaitTermination()
    assert_same_rows(
        read_file_statuses(spark, output),
        run_sql(queries.STREAM_TRACK_FILES_SQL, odd_dir),
    )
    assert_same_rows(
        read_batches(spark, f"{output}/records"),
        run_sql(queries.READ_TRACK_FILES_SQL, odd_dir),
    )


def test_loads_files_with_underscore_or_dot_prefix(spark, tmp_path, output):
    files = dict.fromkeys(
        ["_02_tracks.csv", ".03_tracks.csv"], DELIVERED_FILES["01_tracks.csv"]
    ) | {"_tracks.csv": []}
    input_dir = write_files(tmp_path / "hidden", files)
    expected = {name: "ok" if lines else "empty" for name, lines in files.items()}
    assert {
        row.file_name: row.status
        for row in ingest.validate_track_files(spark, input_dir).collect()
    } == expected
    assert (
        ingest.read_track_files(spark, [f"{input_dir}/_02_tracks.csv"], output).count()
        == 4
    )
    for _ in range(2):
        stream_track_files(spark, input_dir, output, interval=None).awaitTermination()
    assert sorted(
        row[:2] for row in read_file_statuses(spark, output).collect()
    ) == sorted(expected.items())
