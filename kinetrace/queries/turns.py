"""Queries that label turns and build sliding windows for the turn classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinetrace.operators import sequences, turns
from kinetrace.operators.cleaning import nullify_non_finite
from kinetrace.operators.features import kinematics
from kinetrace.operators.tracks import apply_track_steps
from kinetrace.plans import turns as jobs
from kinetrace.queries.sql_parts import (
    TRACK_WINDOW_CLAUSE,
    FRAME_COLUMNS,
    LABELLED_FRAMES_SQL,
    TRACK_COLUMNS,
    TURN_LABEL_EXPR,
)
from kinetrace.queries.tables import urban_path, urban_tracks
from kinetrace.schemas import FRAME_KEY
from kinetrace.sources.storage import new_scratch_path

_LABEL_COLUMNS = ("heading_change", "turn_label", "turn_binary")


def label_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each frame as a left turn, a right turn or straight."""
    labelled_df = jobs.label_turns(
        spark, urban_path(data_dir), new_scratch_path(spark, "turn-labels")
    )
    return labelled_df.select(*FRAME_KEY, *_LABEL_COLUMNS)


LABEL_TURNS_SQL = f"SELECT {FRAME_COLUMNS}, heading_change, turn_label, turn_binary FROM ({LABELLED_FRAMES_SQL})"


def label_turns_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turn labels and angular velocity, wrapping angles so that crossing 0/360 degrees is not a turn."""
    steps = turns.heading_change(wrap=True), turns.turn_labels(), kinematics()
    return apply_track_steps(urban_tracks(spark, data_dir), *steps).select(
        *FRAME_KEY, *_LABEL_COLUMNS, "angular_velocity"
    )


LABEL_TURNS_WRAPPED_SQL = f"""
SELECT *, {TURN_LABEL_EXPR},
    least(coalesce(abs(heading_change) / (frame::BIGINT - lag(frame) OVER w), 0), 50) AS angular_velocity
FROM (
    SELECT {FRAME_COLUMNS}, heading_change - 360 * floor((heading_change + 180) / 360) AS heading_change
    FROM ({LABELLED_FRAMES_SQL}))
{TRACK_WINDOW_CLAUSE}
"""


def label_turns_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag turning frames using a 3-row moving average of heading change."""
    smoothed_df = apply_track_steps(
        urban_tracks(spark, data_dir),
        turns.heading_change(),
        turns.smoothed_turn_flags(),
    )
    return smoothed_df.select(
        *FRAME_KEY, "heading_change", "smooth_heading_change", "is_turning"
    )


_SMOOTHED_FRAMES_SQL = f"""
SELECT *, (abs(smooth_heading_change) > 2)::INT AS is_turning, row_no >= 10 AND row_no % 2 = 0 AS ends_window
FROM (
    SELECT *, row_number() OVER w AS row_no,
        avg(heading_change) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth_heading_change
    FROM ({LABELLED_FRAMES_SQL}) {TRACK_WINDOW_CLAUSE})
"""
LABEL_TURNS_SMOOTHED_SQL = f"SELECT {FRAME_COLUMNS}, heading_change, smooth_heading_change, is_turning FROM ({_SMOOTHED_FRAMES_SQL})"


def turn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each frame the number of its contiguous straight or turning segment within the track."""
    return turns.number_turn_segments(urban_tracks(spark, data_dir)).select(
        *FRAME_KEY, "in_turn", "turn_segment"
    )


_SEGMENT_STARTS_SQL = f"""
SELECT *, turn_binary IS DISTINCT FROM lag(turn_binary) OVER w AS starts_segment FROM ({LABELLED_FRAMES_SQL}) {TRACK_WINDOW_CLAUSE}
"""
TURN_SEGMENTS_SQL = f"""
SELECT {FRAME_COLUMNS}, turn_binary = 1 AS in_turn, count(*) FILTER (starts_segment) OVER w AS turn_segment
FROM ({_SEGMENT_STARTS_SQL}) {TRACK_WINDOW_CLAUSE}
"""


def turn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's turning frame counts by direction and its segment count."""
    return jobs.turn_summary(spark, urban_path(data_dir))


TURN_SUMMARY_SQL = f"""
SELECT recording_id, count(*) FILTER (turn_binary = 1) AS total_turns,
    count(*) FILTER (turn_label = 'left_turn') AS left_turns,
    count(*) FILTER (turn_label = 'right_turn') AS right_turns,
    count(*) FILTER (starts_segment) AS turn_segments
FROM ({_SEGMENT_STARTS_SQL}) GROUP BY recording_id
"""


def turn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and longitudinal velocity of turning frames, for a turn map or speed scatter plot."""
    plot_columns = ("x_center", "y_center", "lon_velocity")
    turning_df = turns.label_turns(urban_tracks(spark, data_dir)).filter(
        col("turn_binary") == 1
    )
    return nullify_non_finite(turning_df, plot_columns).select(
        *FRAME_KEY, "turn_label", "heading_change", *plot_columns
    )


TURN_POINTS_SQL = f"""
SELECT {FRAME_COLUMNS}, turn_label, heading_change, x_center, y_center, lon_velocity
FROM ({LABELLED_FRAMES_SQL}) WHERE turn_label <> 'straight'
"""


def turn_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 10-row sliding windows (stride 2) of velocity and heading change, each labelled by its last row."""
    return sequences.turn_windows(urban_tracks(spark, data_dir))


TURN_WINDOWS_SQL = f"""
SELECT {TRACK_COLUMNS}, frame AS end_frame,
    list([x_velocity, y_velocity, heading_change]) OVER (w ROWS 9 PRECEDING) AS features, is_turning AS label
FROM ({_SMOOTHED_FRAMES_SQL}) {TRACK_WINDOW_CLAUSE} QUALIFY ends_window
"""


def sequence_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and class balance of the turn window dataset without building the windows."""
    return sequences.turn_window_overview(urban_tracks(spark, data_dir))


SEQUENCE_OVERVIEW_SQL = f"""
SELECT count(DISTINCT ({TRACK_COLUMNS})) AS n_tracks, count(DISTINCT ({TRACK_COLUMNS})) FILTER (ends_window) AS n_long_tracks,
    coalesce(max(row_no), 0) AS longest_track,
    count(*) AS n_frames, count(*) FILTER (is_turning = 1) AS n_turning_frames,
    count(*) FILTER (ends_window) AS n_windows, count(*) FILTER (ends_window AND is_turning = 1) AS n_turning_windows,
    100 * n_turning_frames / nullif(n_frames, 0) AS turning_frame_pct,
    100 * n_turning_windows / nullif(n_windows, 0) AS turning_window_pct
FROM ({_SMOOTHED_FRAMES_SQL})
"""
