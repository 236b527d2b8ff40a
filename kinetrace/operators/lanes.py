"""Lane-change labels and per-vehicle views of highway recordings.

Labels and profiles use partial aggregation before the shuffle, so no task needs all of a
vehicle's rows. A label table has one row per vehicle and a ``lane_change`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    max_by,
    min_by,
    regr_slope,
    signum,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from kinetrace.functions.arrays import pad_sequence
from kinetrace.functions.numeric import finite_or_zero
from kinetrace.operators.cleaning import nullify_non_finite
from kinetrace.operators.ordering import add_row_numbers
from kinetrace.operators.skew import attach, find_hot_keys
from kinetrace.schemas import FRAME_KEY, HIGHWAY_MOTION, TRACK_KEY
from kinetrace.sources.storage import materialize

KEPT_LANE, RIGHT_TO_LEFT, LEFT_TO_RIGHT = 0, 1, 2
N_DIRECTIONS = 3

# Lane ids below and above the central reservation carry traffic in opposite directions.
CENTRAL_RESERVATION = 3.5

PROFILE_FEATURES = (
    *[
        f"{name}_{statistic}"
        for name in HIGHWAY_MOTION
        for statistic in ("mean", "std", "range", "drift")
    ],
    "sideways_drift",
    "sideways_speed",
)


def compute_lane_directions(
    highway_df: DataFrame, central_reservation: float = CENTRAL_RESERVATION
) -> DataFrame:
    """Return each vehicle's ``first_lane``, ``last_lane`` and the direction of the lane change between them.

    Returning to the starting lane counts as no change. If a frame has two lanes, the lower id counts as earlier.
    """
    lane_spans_df = highway_df.groupBy(*TRACK_KEY, "lane_id").agg(
        F.min("frame").alias("entered"), F.max("frame").alias("left")
    )
    has_lane = col("lane_id").isNotNull()
    endpoints_df = lane_spans_df.groupBy(*TRACK_KEY).agg(
        min_by("lane_id", when(has_lane, struct("entered", "lane_id"))).alias(
            "first_lane"
        ),
        max_by("lane_id", when(has_lane, struct("left", "lane_id"))).alias("last_lane"),
    )
    first_lane = col("first_lane")
    last_lane = col("last_lane")
    is_leftward = when(
        first_lane < central_reservation, last_lane < first_lane
    ).otherwise(last_lane > first_lane)
    direction = (
        when(first_lane.eqNullSafe(last_lane), KEPT_LANE)
        .when(is_leftward, RIGHT_TO_LEFT)
        .otherwise(LEFT_TO_RIGHT)
    )
    return endpoints_df.withColumn("lane_change", direction)


def flag_lane_changes(highway_df: DataFrame) -> DataFrame:
    """Count each vehicle's ``n_lanes`` and flag those that used several, even if they returned to their starting lane."""
    lane_counts_df = highway_df.groupBy(*TRACK_KEY).agg(
        count_distinct("lane_id").alias("n_lanes")
    )
    return lane_counts_df.withColumn("lane_change", (col("n_lanes") > 1).cast("int"))


def label_frames(highway_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join vehicle labels onto each row's key and motion columns. Columns that would leak the lane are dropped."""
    lookup_df = materialize(labels_df.select(*TRACK_KEY, "lane_change"), "lane-labels")
    return attach(highway_df, lookup_df, TRACK_KEY).select(
        *FRAME_KEY, *HIGHWAY_MOTION, "lane_change"
    )


def label_vehicles(vehicles_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``label`` to a table with one row per vehicle."""
    return vehicles_df.join(
        labels_df.select(*TRACK_KEY, col("lane_change").alias("label")), list(TRACK_KEY)
    )


def build_vehicle_registry(highway_df: DataFrame) -> DataFrame:
    """Return one row per vehicle with its binary ``lane_change`` label and its ``merged_id``.

    The merged id is the track id plus the number of vehicles in all earlier recordings.
    """
    vehicles_df = add_row_numbers(flag_lane_changes(highway_df), TRACK_KEY, "position")
    offsets_df = vehicles_df.groupBy("recording_id").agg(
        F.min("position").alias("n_earlier")
    )
    merged_id = (col("track_id") + col("n_earlier")).alias("merged_id")
    return materialize(
        attach(vehicles_df, offsets_df, ["recording_id"]).select(
            *TRACK_KEY, merged_id, "lane_change"
        ),
        "register",
    )


def merge_recordings(highway_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Join the vehicle registry onto each row's key and motion columns."""
    return attach(highway_df, registry_df, TRACK_KEY).select(
        *FRAME_KEY, "merged_id", *HIGHWAY_MOTION, "lane_change"
    )


def find_merged_id_collisions(registry_df: DataFrame) -> DataFrame:
    """Find merged ids assigned to multiple vehicles, which happens when a recording's track ids have gaps."""
    return (
        registry_df.groupBy("merged_id")
        .agg(count("*").alias("n_vehicles"))
        .filter(col("n_vehicles") > 1)
    )


def build_vehicle_sequences(highway_df: DataFrame) -> DataFrame:
    """Collect each vehicle's motion over its ``n_frames`` frames into ``features``, with missing values as 0.

    Conflicting rows for a frame are deduplicated to the minimum before collecting, so a task holds
    no more of a vehicle's data than its output row. Models use ``build_vehicle_profiles`` instead.
    """
    motion_df = highway_df.select(
        *FRAME_KEY,
        array([finite_or_zero(name) for name in HIGHWAY_MOTION]).alias("motion"),
    )
    if find_hot_keys(motion_df, TRACK_KEY) is None:
        # With no hot keys, repartition by track so that both aggregations share one shuffle.
        motion_df = motion_df.repartition(*TRACK_KEY)
    frames_df = motion_df.groupBy(*FRAME_KEY).agg(F.min("motion").alias("motion"))
    sorted_motion = sort_array(collect_list(struct("frame", "motion")))["motion"]
    return frames_df.groupBy(*TRACK_KEY).agg(
        count("*").cast("int").alias("n_frames"), sorted_motion.alias("features")
    )


def build_padded_sequences(highway_df: DataFrame) -> DataFrame:
    """Return the output of ``build_vehicle_sequences`` in single precision, zero-padded to the longest sequence."""
    lengths_df = highway_df.groupBy(*TRACK_KEY).agg(
        count_distinct("frame").alias("n_frames")
    )
    max_length = lengths_df.agg(F.max("n_frames")).first()[0] or 0
    return build_vehicle_sequences(highway_df).withColumn(
        "features", pad_sequence("features", max_length, len(HIGHWAY_MOTION))
    )


def _profile_aggregates(name: str) -> dict[str, Column]:
    """Build a column's profile aggregates. ``drift`` uses a linear fit to limit the effect of a bad first or last frame."""
    duration = F.max("frame").cast("double") - F.min("frame")
    return {
        f"{name}_mean": avg(name),
        f"{name}_std": stddev_pop(name),
        f"{name}_range": F.max(name) - F.min(name),
        f"{name}_drift": regr_slope(name, "frame") * duration,
    }


def build_vehicle_profiles(highway_df: DataFrame) -> DataFrame:
    """Return one row per vehicle with the ``PROFILE_FEATURES``, aggregated from its motion columns only."""
    aggregates = [
        expr.alias(feature)
        for name in HIGHWAY_MOTION
        for feature, expr in _profile_aggregates(name).items()
    ]
    profiles_df = (
        nullify_non_finite(highway_df, HIGHWAY_MOTION)
        .groupBy(*TRACK_KEY)
        .agg(*aggregates)
    )
    # Express lateral motion relative to the direction of travel, so that both carriageways are comparable.
    travel_direction = signum("x_velocity_mean")
    return profiles_df.withColumns(
        {
            "sideways_drift": travel_direction * col("y_drift"),
            "sideways_speed": travel_direction * col("y_velocity_mean"),
        }
    )
