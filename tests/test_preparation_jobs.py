"""Tests for the inputs, outputs and overwrite behaviour of the cleaning, labelling and feature jobs."""

import pytest
from pyspark.sql.functions import col, when

from kinetrace.operators import lanes
from kinetrace.operators.features import TURN_FEATURES, UNSMOOTHED_FEATURES
from kinetrace.operators.scaling import Scaler
from kinetrace.operators.splits import recording_split
from kinetrace.operators.stops import STOP_FLAG
from kinetrace.plans import features, highway, stops, turns
from kinetrace.queries.features import ENGINEER_TURN_FEATURES_SQL
from kinetrace.queries.profiling import PROFILE_REPORT_SQL
from kinetrace.queries.tables import table_path, urban_path, urban_tracks
from kinetrace.schemas import HIGHWAY_SCHEMA, LABELLED_SCHEMA
from kinetrace.sources.tables import read_csv, write_csv
from tests.support import assert_same_rows, column, frames, run_sql, track, write_files

HIGHWAY_FILES = {
    "01_tracks.csv": [
        "id,frame,x,precedingId,laneId",
        "1,0,,2.9,2",
        "1,0,0,2.9,2",
        "1,1,5,-2.9,3",
        "3,0,NaN,inf,5",
    ],
    "02_tracks.csv": ["id,frame,x,precedingId,laneId", "1,0,7,0,6"],
}


def test_lane_labels_on_both_carriageways(spark):
    lane_sequences = [(3, 2), (2, 3), (6, 5), (5, 6), (2, 3, 2), (5, 5), (None, None)]
    df = frames(
        spark,
        *[track(track_id, lane_id=ids) for track_id, ids in enumerate(lane_sequences)],
        schema=HIGHWAY_SCHEMA,
    )
    assert column(lanes.compute_lane_directions(df), "lane_change", ["track_id"]) == [
        1,
        2,
        2,
        1,
        0,
        0,
        0,
    ]
    assert column(lanes.flag_lane_changes(df), "lane_change", ["track_id"]) == [
        1,
        1,
        1,
        1,
        1,
        0,
        0,
    ]


def test_cleaning_accepts_csv_input_and_overwrites_output(
    spark, odd_dir, tmp_path, output
):
    highway.clean_highway_tracks(spark, table_path(odd_dir, "highway_tracks"), output)
    highway.clean_highway_tracks(
        spark, write_files(tmp_path / "raw", HIGHWAY_FILES), output
    )
    cleaned_df = read_csv(spark, f"{output}/cleaned")
    assert cleaned_df.columns == HIGHWAY_SCHEMA.names
    assert column(cleaned_df, "x") == [0, 5, 0, 7]
    assert column(cleaned_df, "preceding_id") == [2, -2, 0, 0]


def test_merge_numbers_recordings_by_file_name_and_reports_id_collisions(
    spark, tmp_path, output
):
    merged_df = highway.merge_highway_recordings(
        spark, write_files(tmp_path / "raw", HIGHWAY_FILES), output
    )
    vehicles = (
        merged_df.select("recording_id", "track_id", "merged_id", "lane_change")
        .distinct()
        .collect()
    )
    assert sorted(vehicles) == [(1, 1, 1, 1), (1, 3, 3, 0), (2, 1, 3, 0)]
    assert read_csv(spark, f"{output}/shared_ids").collect() == [(3, 2)]


def test_stop_labelling_pairs_files_and_overwrites_only_selected_partitions(
    spark, tmp_path, output
):
    track_lines = [
        "trackId,frame",
        *[f"{track_id},{frame}" for track_id in (1, 2) for frame in range(1, 6)],
    ]
    tracks_dir = write_files(
        tmp_path / "tracks",
        {"20_tracks.csv": track_lines, "21_tracks.csv": track_lines},
    )
    header = "trackId,initial_frame,ending_frame"

    def read_outputs(recording_id: int) -> tuple[list[int], list[str]]:
        labelled_df = read_csv(spark, f"{output}/labelled/recording={recording_id}")
        report_df = read_csv(
            spark, f"{output}/unusable_annotations/recording={recording_id}"
        )
        return column(labelled_df, STOP_FLAG), column(report_df, "problem", ["problem"])

    initial_annotations = {
        "marks20.csv": [header, '"1, 2",2,3', "1,3,4", "9,1,1"],
        "marks21.csv": [header, "2,5,1", "x,1,5", "1,start,5"],
    }
    stops.label_pedestrian_stops(
        spark, tracks_dir, write_files(tmp_path / "first", initial_annotations), output
    )
    assert read_outputs(21) == (
        [0] * 10,
        ["missing_bound", "not_an_id", "reversed_bounds"],
    )

    corrected_dir = write_files(
        tmp_path / "corrected", {"marks21.csv": [header, "2,1,5"]}
    )
    stops.label_pedestrian_stops(
        spark, tracks_dir, corrected_dir, output, recordings=[21]
    )
    assert read_outputs(20) == ([0, 1, 1, 1, 0, 0, 1, 1, 0, 0], ["unknown_track"])
    assert read_outputs(21) == ([0] * 5 + [1] * 5, ["none"])


def test_annotation_expansion_reports_invalid_ids(spark, odd_dir, output):
    stops.expand_annotations(spark, table_path(odd_dir, "stop_annotations"), output)
    report_df = read_csv(spark, f"{output}/unusable_annotations").filter(
        "problem = 'not_an_id'"
    )
    assert {"n/a", " 4; 5", " 2.0", " -3", "1234567890123456789"} <= set(
        column(report_df, "entry", ["entry"])
    )


def test_profile_report_reads_saved_turn_labels(spark, odd_dir, output):
    turns.label_turns(spark, urban_path(odd_dir), output, threshold=400)
    assert read_csv(spark, f"{output}/label_shares").drop("n_rows").collect() == [
        ("straight", 1)
    ]

    labelled_df = turns.label_turns(spark, urban_path(odd_dir), output)
    assert_same_rows(
        read_csv(spark, f"{output}/labelled", LABELLED_SCHEMA), labelled_df
    )
    assert (
        read_csv(spark, f"{output}/recordings").filter("scope = 'all'").first().n_rows
        == labelled_df.count()
    )
    report_df = turns.profile_report(spark, f"{output}/labelled", labelled=True)
    assert_same_rows(report_df, run_sql(PROFILE_REPORT_SQL, odd_dir))


def test_features_from_saved_train_and_test_tables(spark, odd_dir, tmp_path, output):
    split_df = recording_split(urban_tracks(spark, odd_dir))
    write_csv(split_df.filter("split = 'train'").drop("split"), f"{tmp_path}/train")
    split_df.filter("split = 'test'").write.parquet(f"{tmp_path}/test")

    features.engineer_saved_tables(
        spark, f"{tmp_path}/train", f"{tmp_path}/test", output
    )
    assert_same_rows(
        features.read_engineered_features(spark, output),
        run_sql(ENGINEER_TURN_FEATURES_SQL, odd_dir),
        1e-6,
    )
    assert column(
        read_csv(spark, f"{output}/feature_list"), "feature", ["feature_no"]
    ) == list(TURN_FEATURES)
    assert Scaler.load(spark, f"{output}/scaler").statistics["lat_velocity"] == (
        0.25,
        1,
    )


def test_writes_unsmoothed_features_and_feature_list(spark, odd_dir, output):
    features_df = features.engineer_features_unsmoothed(
        spark, urban_path(odd_dir), output
    )
    assert_same_rows(
        read_csv(spark, f"{output}/features", features_df.schema), features_df
    )
    assert column(
        read_csv(spark, f"{output}/feature_list"), "feature", ["feature_no"]
    ) == list(UNSMOOTHED_FEATURES)


@pytest.mark.parametrize("job", [features.standard_scale, features.robust_scale])
def test_holdout_recordings_do_not_leak_into_scaler(spark, odd_dir, tmp_path, job):
    distorted_x = when(col("recording_id") == 2, 1e6).otherwise(col("x_center"))
    urban_tracks(spark, odd_dir).withColumn("x_center", distorted_x).write.parquet(
        f"{tmp_path}/distorted"
    )
    job(spark, urban_path(odd_dir), f"{tmp_path}/a", test_recordings=[2])
    job(spark, f"{tmp_path}/distorted", f"{tmp_path}/b", test_recordings=[2])
    baseline_stats, distorted_stats = (
        Scaler.load(spark, f"{tmp_path}/{name}/scaler").statistics["x_center"]
        for name in "ab"
    )
    assert baseline_stats == pytest.approx(distorted_stats)
