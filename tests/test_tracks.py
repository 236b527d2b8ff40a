"""Tests for per-track transformations, covering hand-computed results, data skew and physical plans."""

from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, lit

from kinetrace.operators import features, turns
from kinetrace.operators.sequences import blocks, sliding_windows, turn_windows
from kinetrace.operators.skew import attach, find_hot_keys
from kinetrace.operators.tracks import WindowStep, TrackSpec, apply_track_steps
from kinetrace.queries.tables import urban_tracks
from kinetrace.schemas import TRACK_KEY
from tests.support import (
    force_large_data_paths,
    assert_same_rows,
    column,
    frames,
    get_physical_plan,
    track,
)

HEADINGS = [10, 21, 31, 20, 359, 1]


@pytest.mark.parametrize(
    ("options", "changes"),
    [
        ({}, [0, 11, 10, -11, 339, -358]),
        ({"wrap": True}, [0, 11, 10, -11, -21, 2]),
        ({"absolute": True}, [0, 11, 10, 11, 339, 358]),
    ],
)
def test_heading_change(spark, options, changes):
    df = apply_track_steps(
        frames(spark, track(heading=HEADINGS)), turns.heading_change(**options)
    )
    assert column(df, "heading_change") == changes


def test_180_degree_heading_change_wraps_to_negative(spark):
    df = apply_track_steps(
        frames(spark, track(heading=[0, 180, 0, 725])), turns.heading_change(wrap=True)
    )
    assert column(df, "heading_change") == [0, -180, -180, 5]


def test_turn_labels_and_segments(spark):
    df = turns.number_turn_segments(frames(spark, track(heading=HEADINGS)))
    assert column(df, "turn_label") == [
        "straight",
        "left_turn",
        "straight",
        "right_turn",
        "left_turn",
        "right_turn",
    ]
    assert column(df, "turn_segment") == [1, 2, 3, 4, 4, 4]


def test_missing_headings_and_track_boundaries_do_not_produce_turns(spark):
    df = frames(
        spark,
        track(heading=[0, nan, 90, inf, 0, None, 90]),
        track(recording_id=2, heading=[200, 200]),
    )
    assert set(column(turns.label_turns(df), "turn_label")) == {"straight"}


def test_smoothed_turn_flags(spark):
    steps = turns.heading_change(), turns.smoothed_turn_flags()
    df = apply_track_steps(frames(spark, track(heading=[0, 0, 3, 9, 9])), *steps)
    assert column(df, "smooth_heading_change") == [0, 1, 3, 3, 3]
    assert column(df, "is_turning") == [0, 0, 1, 1, 1]


def test_angular_velocity_across_gaps_and_duplicate_frames(spark):
    input_df = frames(
        spark,
        track(frame=[0, 2, 2, 2], track_lifetime=range(4), heading=[0, 10, 20, 20]),
    )
    spec = TrackSpec(order=("frame", "track_lifetime"))
    df = apply_track_steps(
        input_df, turns.heading_change(), features.kinematics(), spec=spec
    )
    assert column(df, "angular_velocity", spec.order) == [0, 5, 50, 0]


def test_curvature_of_a_corner(spark):
    df = apply_track_steps(
        frames(spark, track(x_center=[0, 1, 1], y_center=[0, 0, 1])),
        features.path_curvature_step(),
    )
    assert column(df, "ddx") == [0, 1, -1]
    assert column(df, "curvature") == [0, 0, 1]


def test_smoothing_uses_edge_padding_and_propagates_nulls(spark):
    tracks = (
        track(1, heading=[35, 0, 0, 0, 0]),
        track(2, heading=[7]),
        track(3, heading=[1, 1, 1, None]),
    )
    df = apply_track_steps(frames(spark, *tracks), features.smoothing_step(["heading"]))
    assert column(df, "heading") == [26, 9, -3, 0, 0, 7, 1, None, None, None]


@pytest.mark.parametrize("size", [1, 4, 7])
def test_rolling_statistics_match_pandas(spark, size):
    values = [3, 1, None, 4, 1, 5, 9, 2, 6]
    df = apply_track_steps(
        frames(spark, track(heading=values)),
        features.rolling_statistics_step(["heading"], size),
    )
    actual = df.orderBy("frame").toPandas()
    expected = (
        actual["heading"]
        .rolling(size, center=True, min_periods=1)
        .agg(["mean", "std", "max"])
        .fillna(0)
    )
    assert actual[
        ["heading_mean", "heading_std", "heading_max"]
    ].to_numpy() == pytest.approx(expected.to_numpy())


def test_windows_at_stride_two(spark):
    windows_df = turn_windows(
        frames(
            spark, *[track(length, heading=[0] * length) for length in (9, 10, 13, 14)]
        )
    )
    end_frames = sorted(windows_df.select("track_id", "end_frame").collect())
    assert end_frames == [(10, 9), (13, 9), (13, 11), (14, 9), (14, 11), (14, 13)]


def test_blocks_use_first_row_label_and_drop_remainder(spark):
    df = frames(spark, track(heading=[1, 2, nan, 4, 5], track_lifetime=[1, 0, 0, 1, 1]))
    blocks_df = apply_track_steps(df, blocks(["heading"], "track_lifetime", length=2))
    actual = blocks_df.select("start_frame", "features", "label").collect()
    assert sorted(actual) == [(0, [[1], [2]], 1), (2, [[None], [4]], 0)]


def test_sliding_windows_reject_zero_length():
    with pytest.raises(ValueError, match="at least 1"):
        sliding_windows(["heading"], length=0)


def test_long_tracks_are_split_into_bounded_sections(spark):
    def add_section_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("size", count("*").over(unbounded_window))

    df = frames(spark, track(1, heading=[0] * 500), track(2, heading=[0]) * 300)
    with force_large_data_paths(spark, group_rows=40):
        sizes = column(
            apply_track_steps(df, WindowStep(add_section_size, reach=3)), "size"
        )
    assert len(sizes) == 501
    assert max(sizes) == 40 + 2 * 3


def test_sections_shorter_than_overlap_produce_complete_windows(spark):
    df = frames(
        spark,
        track(
            frame=[n * n for n in range(45)], heading=[n * 37 % 50 for n in range(45)]
        ),
    )
    with force_large_data_paths(spark, group_rows=2):
        actual = turn_windows(df).toArrow()
    assert_same_rows(actual, turn_windows(df))


def test_find_hot_keys_returns_only_oversized_groups(spark, odd_dir):
    assert find_hot_keys(urban_tracks(spark, odd_dir), TRACK_KEY) is None
    with force_large_data_paths(spark, group_rows=100):
        hot_keys_df = find_hot_keys(urban_tracks(spark, odd_dir), TRACK_KEY)
    assert sorted(hot_keys_df.collect()) == [(1, 100), (2**40 + 1, 6)]


def test_large_lookup_is_not_broadcast(spark):
    df = spark.range(100)
    lookup_df = spark.range(100).withColumn("value", lit(1))
    assert "Broadcast" in get_physical_plan(attach(df, lookup_df, ["id"]))
    with force_large_data_paths(spark):
        assert "Broadcast" not in get_physical_plan(attach(df, lookup_df, ["id"]))


def test_all_features_share_one_shuffle_and_one_sort(spark, odd_dir):
    plan = get_physical_plan(features.turn_features(urban_tracks(spark, odd_dir)))
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_turn_summary_reads_only_keys_and_heading(spark, odd_dir):
    plan = get_physical_plan(turns.summarise_turns(urban_tracks(spark, odd_dir)))
    assert (
        "ReadSchema: struct<recording_id:bigint,track_id:bigint,frame:int,heading:double>"
        in plan
    )
