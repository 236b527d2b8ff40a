"""Queries that derive and scale per-frame features."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators import features
from kinetrace.operators.cleaning import cast_doubles_to_float
from kinetrace.operators.sequences import WINDOW_KEY, sliding_windows
from kinetrace.operators.tracks import apply_track_steps
from kinetrace.operators.turns import heading_change
from kinetrace.plans import features as jobs
from kinetrace.queries.frames import SANITIZE_NON_FINITE_SQL
from kinetrace.queries.sql_parts import (
    TRACK_WINDOW_CLAUSE,
    FINITE_FRAMES_SQL,
    FRAME_COLUMNS,
    LABELLED_FRAMES_SQL,
    RECORDING_SPLIT_EXPR,
    TRACK_COLUMNS,
    render_per_column,
    robust_scaling_sql,
    scaled,
)
from kinetrace.queries.tables import urban_path, urban_tracks
from kinetrace.schemas import FRAME_KEY, URBAN_MEASURES, URBAN_MOTION
from kinetrace.sources.storage import new_scratch_path


def kinematic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed, acceleration magnitude, heading change and its rate, turning radius and angular velocity."""
    features_df = apply_track_steps(
        urban_tracks(spark, data_dir), heading_change(), features.kinematics()
    )
    return features_df.select(*FRAME_KEY, *features.KINEMATIC_FEATURES)


KINEMATIC_FEATURES_SQL = f"""
SELECT {FRAME_COLUMNS}, heading_change,
    if(speed > 100, 100, speed) AS total_velocity,
    if(acceleration > 50, 50, acceleration) AS total_acceleration,
    greatest(-50, least(coalesce(heading_change - lag(heading_change) OVER w, 0), 50)) AS heading_change_rate,
    if(speed IS NULL, NULL, least(total_velocity / greatest(abs(heading_change), 0.001), 1000)) AS turning_radius,
    least(coalesce(abs(heading_change) / (frame::BIGINT - lag(frame) OVER w), 0), 50) AS angular_velocity
FROM (
    SELECT *, sqrt(x_velocity ** 2 + y_velocity ** 2) AS speed,
        sqrt(x_acceleration ** 2 + y_acceleration ** 2) AS acceleration
    FROM ({LABELLED_FRAMES_SQL}))
{TRACK_WINDOW_CLAUSE}
"""


def path_curvature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first and second differences of position, and the path curvature."""
    features_df = apply_track_steps(
        urban_tracks(spark, data_dir), features.path_curvature_step()
    )
    return features_df.select(*FRAME_KEY, *features.PATH_FEATURES)


PATH_CURVATURE_SQL = f"""
SELECT *, least(abs(dx * ddy - dy * ddx) / greatest((dx * dx + dy * dy) ** 1.5, 0.001), 100) AS curvature
FROM (
    SELECT *, {render_per_column("coalesce(d# - lag(d#) OVER w, 0) AS dd#", "xy")}
    FROM (
        SELECT {FRAME_COLUMNS}, {render_per_column("coalesce(#_center - lag(#_center) OVER w, 0) AS d#", "xy")}
        FROM ({FINITE_FRAMES_SQL}) {TRACK_WINDOW_CLAUSE})
    {TRACK_WINDOW_CLAUSE})
"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centred five-row rolling mean, stddev and max of heading change, speed and angular velocity."""
    steps = heading_change(), features.kinematics(), features.rolling_statistics_step()
    return apply_track_steps(urban_tracks(spark, data_dir), *steps).select(
        *FRAME_KEY, *features.ROLLING_FEATURES
    )


_ROLLING_TEMPLATE = """coalesce(avg(#) OVER nearby, 0) AS #_mean, coalesce(stddev_samp(#) OVER nearby, 0) AS #_std,
    coalesce(max(#) OVER nearby, 0) AS #_max"""
ROLLING_FEATURES_SQL = f"""
SELECT {FRAME_COLUMNS}, {render_per_column(_ROLLING_TEMPLATE, features.ROLLING_INPUTS)} FROM ({KINEMATIC_FEATURES_SQL})
WINDOW nearby AS (PARTITION BY {TRACK_COLUMNS} ORDER BY frame ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""


def smooth_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth speed, acceleration magnitude, heading-change rate and angular velocity.

    The five-point Savitzky-Golay filter reduces tracking jitter while preserving peaks. It can overshoot, so
    results may be negative.
    """
    smoothed_df = apply_track_steps(
        urban_tracks(spark, data_dir),
        heading_change(),
        features.kinematics(),
        features.smoothing_step(),
    )
    return smoothed_df.select(*FRAME_KEY, *features.SMOOTHED_COLUMNS)


_SMOOTHING_TEMPLATE = """(-3 * first(#) OVER (w ROWS 2 PRECEDING) + 12 * first(#) OVER (w ROWS 1 PRECEDING) + 17 * #
    + 12 * last(#) OVER (w ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)
    - 3 * last(#) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)) / 35 AS #"""
SMOOTH_KINEMATICS_SQL = f"""
SELECT {FRAME_COLUMNS}, {render_per_column(_SMOOTHING_TEMPLATE, features.SMOOTHED_COLUMNS)} FROM ({KINEMATIC_FEATURES_SQL}) {TRACK_WINDOW_CLAUSE}
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the motion columns using statistics from the training recordings."""
    return jobs.standard_scale(
        spark, urban_path(data_dir), new_scratch_path(spark, "standard-scale")
    )


_SPLIT_FRAMES_SQL = f"SELECT *, {RECORDING_SPLIT_EXPR} FROM ({FINITE_FRAMES_SQL})"
STANDARD_SCALE_SQL = scaled(
    _SPLIT_FRAMES_SQL,
    f"{FRAME_COLUMNS}, split",
    URBAN_MOTION,
    "avg(#)",
    "stddev_pop(#)",
    "split = 'train'",
)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the measures using the exact median and interquartile range of the training recordings.

    Unlike the mean and standard deviation, these statistics are robust to outliers from the tracker.
    """
    return jobs.robust_scale(
        spark, urban_path(data_dir), new_scratch_path(spark, "robust-scale")
    )


ROBUST_SCALE_SQL = robust_scaling_sql(
    _SPLIT_FRAMES_SQL, f"{FRAME_COLUMNS}, split", URBAN_MEASURES
)


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and spread of each kinematic feature.

    The quartiles have a relative rank error of up to 0.1%. The job also saves the scaler and the scaled rows.
    """
    return jobs.robust_scale_approx(
        spark, urban_path(data_dir), new_scratch_path(spark, "robust-scale")
    )


def engineer_turn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 28 smoothed turn features, with the scaler fitted on the training recordings."""
    return jobs.engineer_turn_features(
        spark, urban_path(data_dir), new_scratch_path(spark, "turn-features")
    )


_CURVATURE_AND_ROLLING_JOINS = f"JOIN ({PATH_CURVATURE_SQL}) USING ({FRAME_COLUMNS}) JOIN ({ROLLING_FEATURES_SQL}) USING ({FRAME_COLUMNS})"
ENGINEER_TURN_FEATURES_SQL = robust_scaling_sql(
    f"""
    SELECT *, {RECORDING_SPLIT_EXPR} FROM ({LABELLED_FRAMES_SQL}) {_CURVATURE_AND_ROLLING_JOINS}
    JOIN (SELECT {FRAME_COLUMNS}, turning_radius FROM ({KINEMATIC_FEATURES_SQL})) USING ({FRAME_COLUMNS})
    JOIN ({SMOOTH_KINEMATICS_SQL}) USING ({FRAME_COLUMNS})
    """,
    f"{FRAME_COLUMNS}, split, turn_binary",
    features.TURN_FEATURES,
)


def engineer_features_unsmoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 21 unsmoothed turn features, scaled over all rows and with nulls filled with 0."""
    return jobs.engineer_features_unsmoothed(
        spark, urban_path(data_dir), new_scratch_path(spark, "turn-features")
    )


UNSCALED_FEATURES_SQL = f"""
SELECT *, (abs(heading_change) > 10)::INT AS turn_binary
FROM (SELECT DISTINCT * FROM ({SANITIZE_NON_FINITE_SQL})) {_CURVATURE_AND_ROLLING_JOINS}
JOIN ({KINEMATIC_FEATURES_SQL}) USING ({FRAME_COLUMNS})
"""
_SCALED_UNSMOOTHED_SQL = robust_scaling_sql(
    UNSCALED_FEATURES_SQL,
    f"{FRAME_COLUMNS}, turn_binary",
    features.UNSMOOTHED_FEATURES,
    "true",
)
ENGINEER_FEATURES_UNSMOOTHED_SQL = f"""
SELECT * REPLACE ({render_per_column("coalesce(#, 0) AS #", features.UNSMOOTHED_FEATURES)}) FROM ({_SCALED_UNSMOOTHED_SQL})
"""


def engineered_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten-row sliding windows of the 21 scaled features in single precision, each labelled by its last row."""
    scaled_df, _ = jobs.scaled_unsmoothed_features(urban_tracks(spark, data_dir))
    windows_df = apply_track_steps(
        cast_doubles_to_float(scaled_df),
        sliding_windows(features.UNSMOOTHED_FEATURES, as_is=True),
    )
    windows_df = windows_df.withColumnsRenamed(
        {"frame": "end_frame", "turn_binary": "label"}
    )
    return windows_df.select(*WINDOW_KEY, "features", "label")


ENGINEERED_WINDOWS_SQL = f"""
SELECT {TRACK_COLUMNS}, frame AS end_frame,
    list([{render_per_column("#", features.UNSMOOTHED_FEATURES)}]::FLOAT[]) OVER (w ROWS 9 PRECEDING) AS features,
    turn_binary AS label
FROM ({ENGINEER_FEATURES_UNSMOOTHED_SQL}) {TRACK_WINDOW_CLAUSE} QUALIFY row_number() OVER w >= 10
"""
