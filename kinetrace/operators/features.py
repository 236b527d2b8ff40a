"""Kinematic, path, rolling and smoothed features, defined as steps for ``apply_track_steps``.

Rates are per frame, not per second, and windows are row-based, so gaps between frames are not filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from kinetrace.functions.numeric import clip, lag_difference, finite_or_null
from kinetrace.operators.cleaning import nullify_non_finite, replace_infinities
from kinetrace.operators.tracks import (
    RECORDED_TRACK_SPEC,
    WindowStep,
    TrackSpec,
    apply_track_steps,
)
from kinetrace.operators.turns import heading_change, turn_labels
from kinetrace.schemas import FRAME_KEY, IMPORTED_SCHEMA, URBAN_MEASURES

# Clipping limits that keep tracking spikes out of the features, and a lower bound for divisors.
MAX_VELOCITY = 100.0
MAX_ACCELERATION = 50.0
MAX_HEADING_CHANGE_RATE = 50.0
MAX_TURNING_RADIUS = 1000.0
MAX_ANGULAR_VELOCITY = 50.0
MAX_CURVATURE = 100.0
MIN_DIVISOR = 0.001

# Coefficients of the five-point quadratic Savitzky-Golay filter.
SMOOTHING_WEIGHTS = (-3, 12, 17, 12, -3)

ROLLING_SIZE = 5
ROLLING_INPUTS = ("heading_change", "total_velocity", "angular_velocity")

KINEMATIC_INPUTS = (
    "heading",
    "x_velocity",
    "y_velocity",
    "x_acceleration",
    "y_acceleration",
)
KINEMATIC_FEATURES = (
    "heading_change",
    "total_velocity",
    "total_acceleration",
    "heading_change_rate",
    "turning_radius",
    "angular_velocity",
)
PATH_FEATURES = ("dx", "dy", "ddx", "ddy", "curvature")
ROLLING_FEATURES = tuple(
    f"{name}_{statistic}"
    for name in ROLLING_INPUTS
    for statistic in ("mean", "std", "max")
)
SMOOTHED_COLUMNS = (
    "total_velocity",
    "total_acceleration",
    "heading_change_rate",
    "angular_velocity",
)
HEADING_FEATURES = (
    "heading_change",
    "heading_change_rate",
    "turning_radius",
    "angular_velocity",
)
BODY_MOTION = ("lon_velocity", "lat_velocity", "lon_acceleration", "lat_acceleration")

# Feature sets for the turn models.
WINDOW_INPUTS = ("x_velocity", "y_velocity", "heading")
WINDOW_FEATURES = ("x_velocity", "y_velocity", "heading_change")
_DERIVED_FEATURES = (*KINEMATIC_FEATURES[1:], "curvature", *ROLLING_FEATURES)
TURN_FEATURES = (
    "track_lifetime",
    *URBAN_MEASURES,
    "heading_change",
    *_DERIVED_FEATURES,
)
UNSMOOTHED_FEATURES = ("heading", "heading_change", *BODY_MOTION, *_DERIVED_FEATURES)


def build_feature_schema(
    leading_columns: Sequence[str], features: Sequence[str]
) -> StructType:
    """Build a feature table schema: the leading key and label columns, then one double column per feature."""
    feature_fields = [StructField(name, DoubleType()) for name in features]
    return StructType(
        [IMPORTED_SCHEMA[name] for name in leading_columns] + feature_fields
    )


UNSMOOTHED_SCHEMA = build_feature_schema(
    [*FRAME_KEY, "turn_binary"], UNSMOOTHED_FEATURES
)


def build_engineered_schema(spec: TrackSpec = RECORDED_TRACK_SPEC) -> StructType:
    """Build the schema of a saved ``TURN_FEATURES`` table."""
    return build_feature_schema([*spec.row_key, "split", "turn_binary"], TURN_FEATURES)


def _magnitude(x: str, y: str) -> Column:
    return sqrt(finite_or_null(x) * col(x) + finite_or_null(y) * col(y))


def kinematics() -> WindowStep:
    """Add speed, acceleration magnitude, heading-change rate, turning radius and angular velocity.

    Requires ``heading_change``. The radius is speed divided by degrees, so it ranks turns but is not a length.
    """

    def apply(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        abs_heading_change = F.abs("heading_change")
        frame_delta = col("frame").cast("bigint") - lag("frame").over(track_window)
        # A heading change over zero frames, as between two records of one frame, gets the maximum angular velocity.
        angular_velocity = coalesce(
            try_divide(abs_heading_change, frame_delta),
            signum(abs_heading_change) * MAX_ANGULAR_VELOCITY,
        )
        df = df.withColumns(
            {
                "total_velocity": _magnitude("x_velocity", "y_velocity"),
                "total_acceleration": _magnitude("x_acceleration", "y_acceleration"),
                "heading_change_rate": lag_difference("heading_change", track_window),
                "angular_velocity": least(angular_velocity, lit(MAX_ANGULAR_VELOCITY)),
            }
        )
        speed = clip(col("total_velocity"), 0.0, MAX_VELOCITY)
        rate = clip(
            col("heading_change_rate"),
            -MAX_HEADING_CHANGE_RATE,
            MAX_HEADING_CHANGE_RATE,
        )
        return df.withColumns(
            {
                "total_velocity": speed,
                "total_acceleration": clip(
                    col("total_acceleration"), 0.0, MAX_ACCELERATION
                ),
                "heading_change_rate": rate,
                "turning_radius": clip(
                    speed / greatest(abs_heading_change, lit(MIN_DIVISOR)),
                    0.0,
                    MAX_TURNING_RADIUS,
                ),
            }
        )

    return WindowStep(apply, reach=1)


def path_curvature_step() -> WindowStep:
    """Add the first and second differences of position, and the curvature derived from them."""

    def apply(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        df = df.withColumns(
            {
                f"d{axis}": lag_difference(
                    finite_or_null(f"{axis}_center"), track_window
                )
                for axis in "xy"
            }
        )
        df = df.withColumns(
            {f"dd{axis}": lag_difference(f"d{axis}", track_window) for axis in "xy"}
        )
        dx, dy, ddx, ddy = (col(name) for name in ("dx", "dy", "ddx", "ddy"))
        curvature = F.abs(dx * ddy - dy * ddx) / greatest(
            F.pow(dx * dx + dy * dy, 1.5), lit(MIN_DIVISOR)
        )
        return df.withColumn("curvature", least(curvature, lit(MAX_CURVATURE)))

    return WindowStep(apply, reach=2)


def rolling_statistics_step(
    columns: Sequence[str] = ROLLING_INPUTS, size: int = ROLLING_SIZE
) -> WindowStep:
    """Add each column's centred rolling ``_mean``, sample ``_std`` and ``_max``, using 0 where undefined.

    Windows are truncated at track boundaries. An even-sized window has one more preceding row than following.
    """
    if size < 1:
        raise ValueError("a rolling window needs at least one row")

    def apply(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        rolling_window = track_window.rowsBetween(-(size // 2), (size - 1) // 2)
        return df.withColumns(
            {
                f"{name}_{suffix}": coalesce(
                    agg_func(name).over(rolling_window), lit(0.0)
                )
                for name in columns
                for suffix, agg_func in (
                    ("mean", avg),
                    ("std", stddev_samp),
                    ("max", F.max),
                )
            }
        )

    return WindowStep(apply, reach=size // 2)


def smoothing_step(columns: Sequence[str] = SMOOTHED_COLUMNS) -> WindowStep:
    """Replace columns with their Savitzky-Golay smoothed values, padding each track by repeating its edge rows."""
    half_width = len(SMOOTHING_WEIGHTS) // 2

    def apply(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        # Shift the values as one struct, which is null only when the offset falls outside the track.
        df = df.withColumn("_tap0", struct(*columns))
        taps = {}
        for shift, sign in ((lag, -1), (lead, 1)):
            previous_tap = col("_tap0")
            for distance in range(1, half_width + 1):
                previous_tap = taps[f"_tap{sign * distance}"] = coalesce(
                    shift("_tap0", distance).over(track_window), previous_tap
                )

        def smooth(name: str) -> Column:
            terms = [
                weight * col(f"_tap{offset}")[name]
                for offset, weight in enumerate(SMOOTHING_WEIGHTS, -half_width)
            ]
            return sum(terms[1:], terms[0]) / sum(SMOOTHING_WEIGHTS)

        return (
            df.withColumns(taps)
            .withColumns({name: smooth(name) for name in columns})
            .drop("_tap0", *taps)
        )

    return WindowStep(apply, reach=half_width)


def build_feature_steps(
    rolling_size: int = ROLLING_SIZE, input_columns: Sequence[str] = ()
) -> list[WindowStep]:
    """Build the unsmoothed feature steps. Labels already in ``input_columns`` are kept, whatever their threshold."""
    label_steps = (
        [] if "turn_binary" in input_columns else [heading_change(), turn_labels()]
    )
    return [
        *label_steps,
        kinematics(),
        path_curvature_step(),
        rolling_statistics_step(size=rolling_size),
    ]


def turn_features(
    frames: DataFrame,
    rolling_size: int = ROLLING_SIZE,
    spec: TrackSpec = RECORDED_TRACK_SPEC,
) -> DataFrame:
    """Return the deduplicated frames with ``turn_binary`` and the unscaled ``TURN_FEATURES``.

    Smoothing runs last, so the turning radius and rolling statistics use unsmoothed values.
    """
    features_df = apply_track_steps(
        frames,
        *build_feature_steps(rolling_size, frames.columns),
        smoothing_step(),
        spec=spec,
    )
    return nullify_non_finite(features_df, URBAN_MEASURES)


def unsmoothed_features(
    frames: DataFrame,
    rolling_size: int = ROLLING_SIZE,
    spec: TrackSpec = RECORDED_TRACK_SPEC,
) -> DataFrame:
    """Return the deduplicated frames with ``turn_binary`` and the unscaled ``UNSMOOTHED_FEATURES``, without infinities."""
    return replace_infinite_features(
        apply_track_steps(
            frames, *build_feature_steps(rolling_size, frames.columns), spec=spec
        )
    )


def replace_infinite_features(df: DataFrame) -> DataFrame:
    """Replace infinities in the raw measurements used as unsmoothed features. Derived features contain none."""
    return replace_infinities(df, ("heading", *BODY_MOTION))
