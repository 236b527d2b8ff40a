"""Tests for scratch tables and for reading and writing Parquet and CSV."""

from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest

from kinetrace.plans.ingest import snapshot_urban_tracks
from kinetrace.plans.turns import turn_summary
from kinetrace.queries.tables import urban_path
from kinetrace.schemas import header_name
from kinetrace.session import run_concurrently
from kinetrace.sources import storage, tables
from tests.support import (
    assert_same_rows,
    frames,
    get_physical_plan,
    track,
    write_files,
)


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(storage.SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in file
        for file in storage.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_shared_folder_setting():
    # Stub of a SparkSession running on a cluster.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_checkpoint_dir(session)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outside_df = storage.materialize(spark.range(3), "outside")
    with storage.scratch_scope(spark):
        (path,) = run_concurrently(
            spark, lambda: storage.new_scratch_path(spark, "inside")
        )
        spark.range(3).write.parquet(path)
    assert not Path(path).exists()
    assert outside_df.count() == 3


def test_intermediate_tables_are_removed(spark):
    with storage.scratch_scope(spark):
        doubling_steps = [lambda df: df.union(df)] * 2
        assert (
            storage.materialize_steps(spark.range(3), doubling_steps, "doubled").count()
            == 12
        )
        assert (
            storage.stored_result(
                spark, "result", lambda: storage.materialize(spark.range(3), "step")
            ).count()
            == 3
        )
        remaining_folders = Path(
            storage.new_scratch_path(spark, "any")
        ).parent.iterdir()
        assert sorted(folder.name.split("-")[1] for folder in remaining_folders) == [
            "doubled",
            "result",
        ]


def test_atomic_replace_overwrites_single_file(spark, output):
    for size in (2, 3):
        storage.replace_table_atomically(spark.range(size), output)
    assert [file.name for file in Path(output).iterdir()] == ["current.parquet"]
    assert spark.read.parquet(output).count() == 3


def test_csv_round_trip_preserves_special_values(spark, output):
    values = [(' a, "b" ', nan), ("\\", -inf), (None, None), ("c", 0.1 + 0.2)]
    df = spark.createDataFrame(values, "text string, value double").selectExpr(
        "1 AS id", "*"
    )
    assert_same_rows(tables.write_csv(df, output), df, tolerance=0)


def test_csv_files_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    files = {
        "07_tracks.csv": ["frame,trackId,xCenter", "3.0,1,inf"],
        "b.csv": ["track_id,recording_id,frame", "2,8,4"],
    }
    folder = write_files(tmp_path, files)
    actual = tables.read_urban_tracks(spark, [f"{folder}/{name}" for name in files])
    assert_same_rows(
        actual,
        frames(spark, track(1, 7, frame=[3], x_center=[inf]), track(2, 8, frame=[4])),
    )


def test_folder_read_includes_hidden_csv_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        dict.fromkeys(["01_tracks.csv", "_02_tracks.csv"], ["frame,trackId", "3,1"]),
    )
    assert sorted(
        row.recording_id for row in tables.read_urban_tracks(spark, folder).collect()
    ) == [1, 2]


def test_folder_read_fails_on_mismatched_column_order(spark, tmp_path):
    folder = write_files(
        tmp_path, {"1.csv": ["frame,trackId", "3,1"], "2.csv": ["trackId,frame", "1,3"]}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.read_urban_tracks(spark, folder).collect()


def test_file_without_track_id_column_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no column for track_id"):
        tables.read_urban_tracks(
            spark, write_files(tmp_path, {"1.csv": ["frame,heading", "3,1"]})
        )


def test_parquet_read_accepts_camel_case_columns(spark, output):
    df = frames(spark, track(heading=[0.0, 20.0], x_center=[1.0, 2.0]))
    df.toDF(*map(header_name, df.columns)).write.parquet(output)
    assert_same_rows(tables.read_urban_tracks(spark, output), df)


def test_job_rejects_input_missing_required_column(spark, tmp_path, output):
    frames(spark, track(heading=[0.0])).withColumnRenamed(
        "heading", "direction"
    ).write.parquet(output)
    for path in (
        output,
        write_files(tmp_path / "csv", {"1.csv": ["frame,trackId,Heading", "3,1,90"]}),
    ):
        with pytest.raises(ValueError, match="no column for heading"):
            turn_summary(spark, path)


def test_snapshot_is_overwritten_and_supports_partition_pruning(
    spark, data_dir, odd_dir, output
):
    snapshot_urban_tracks(spark, urban_path(data_dir), output)
    snapshot_df = snapshot_urban_tracks(spark, urban_path(odd_dir), output)
    assert (
        snapshot_df.count()
        == tables.read_urban_tracks(spark, urban_path(odd_dir)).count()
    )

    recording_df = tables.read_snapshot(spark, f"{output}/snapshot", recordings=[2])
    assert_same_rows(recording_df, snapshot_df.filter("recording_id = 2"))
    assert "PartitionFilters: []" not in get_physical_plan(recording_df)
