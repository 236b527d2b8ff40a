"""Queries on highway recordings: cleaning, lane-change labels, vehicle sequences and classifiers."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.functions.arrays import one_hot
from kinetrace.operators import cleaning, lanes
from kinetrace.operators.scaling import fit_minmax_scaler
from kinetrace.plans import highway as jobs
from kinetrace.queries.sql_parts import FRAME_COLUMNS, TRACK_COLUMNS, render_per_column
from kinetrace.queries.tables import highway_tracks, table_path
from kinetrace.schemas import (
    FRAME_KEY,
    HIGHWAY_MOTION,
    HIGHWAY_RATES,
    HIGHWAY_SCHEMA,
    NEIGHBOUR_IDS,
)
from kinetrace.sources.storage import new_scratch_path

_DOUBLE_COLUMNS = [
    field.name for field in HIGHWAY_SCHEMA if field.dataType.typeName() == "double"
]
_MOTION_COLUMNS = render_per_column("#", HIGHWAY_MOTION)
_FILLED_DISTINCT_SQL = f"""
SELECT DISTINCT * REPLACE (
    {render_per_column("CASE WHEN NOT isnan(#) THEN # ELSE 0 END AS #", _DOUBLE_COLUMNS)}, coalesce(lane_id, 0) AS lane_id)
FROM highway_tracks
"""


def clean_highway_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with 0, deduplicate and cast ids to integers, then write to CSV and read it back."""
    return jobs.clean_highway_tracks(
        spark,
        table_path(data_dir, "highway_tracks"),
        new_scratch_path(spark, "cleaned"),
    )


CLEAN_HIGHWAY_TRACKS_SQL = f"""
SELECT * REPLACE ({render_per_column("coalesce(try_cast(trunc(#) AS BIGINT), 0) AS #", NEIGHBOUR_IDS)}) FROM ({_FILLED_DISTINCT_SQL})
"""


def highway_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the recordings that need cleaning because of missing values or duplicate rows."""
    return cleaning.compute_quality_flags(highway_tracks(spark, data_dir))


HIGHWAY_QUALITY_FLAGS_SQL = f"""
SELECT recording_id, count(*) AS n_rows,
    bool_or(lane_id IS NULL OR {render_per_column("# IS NULL OR isnan(#)", _DOUBLE_COLUMNS, " OR ")}) AS has_missing,
    count(*) > any_value(n_distinct) AS has_duplicates
FROM highway_tracks
JOIN (SELECT recording_id, count(*) AS n_distinct FROM ({_FILLED_DISTINCT_SQL}) GROUP BY ALL) USING (recording_id)
GROUP BY recording_id
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the cleaned velocities and accelerations to [0, 1]."""
    highway_df = highway_tracks(spark, data_dir)
    # Duplicates do not affect the min or max, so fit without deduplicating to avoid a shuffle.
    scaler = fit_minmax_scaler(cleaning.fill_missing(highway_df), HIGHWAY_RATES)
    rates_df = cleaning.fill_and_deduplicate(highway_df).select(
        *FRAME_KEY, *HIGHWAY_RATES
    )
    return scaler.transform(cleaning.nullify_non_finite(rates_df, HIGHWAY_RATES))


MINMAX_SCALE_SQL = f"""
SELECT {FRAME_COLUMNS},
    {render_per_column("(# - min(#) OVER ()) / coalesce(nullif(max(#) OVER () - min(#) OVER (), 0), 1) AS #", HIGHWAY_RATES)}
FROM (SELECT {FRAME_COLUMNS}, {render_per_column("CASE WHEN isfinite(#) THEN # END AS #", HIGHWAY_RATES)} FROM ({_FILLED_DISTINCT_SQL}))
"""


def lane_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's first lane, last lane and lane-change direction: none (0), left (1) or right (2)."""
    return lanes.compute_lane_directions(highway_tracks(spark, data_dir))


LANE_CHANGE_DIRECTION_SQL = f"""
SELECT {TRACK_COLUMNS},
    first(lane_id ORDER BY frame, lane_id) FILTER (lane_id IS NOT NULL) AS first_lane,
    last(lane_id ORDER BY frame, lane_id) FILTER (lane_id IS NOT NULL) AS last_lane,
    CASE WHEN first_lane IS NOT DISTINCT FROM last_lane THEN 0
        WHEN first_lane < 3.5 AND last_lane < first_lane OR first_lane > 3.5 AND last_lane > first_lane THEN 1
        ELSE 2 END AS lane_change
FROM highway_tracks GROUP BY {TRACK_COLUMNS}
"""


def lane_change_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct lanes per vehicle and flag vehicles that used more than one."""
    return lanes.flag_lane_changes(highway_tracks(spark, data_dir))


LANE_CHANGE_ANY_SQL = f"""
SELECT {TRACK_COLUMNS}, count(DISTINCT lane_id) AS n_lanes, (n_lanes > 1)::INT AS lane_change
FROM highway_tracks GROUP BY {TRACK_COLUMNS}
"""


def lane_labelled_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the motion columns of each row, labelled with its vehicle's lane-change direction.

    Lane, neighbour and gap columns are excluded to prevent label leakage.
    """
    highway_df = highway_tracks(spark, data_dir)
    return lanes.label_frames(highway_df, lanes.compute_lane_directions(highway_df))


LANE_LABELLED_FRAMES_SQL = f"""
SELECT {FRAME_COLUMNS}, {_MOTION_COLUMNS}, lane_change FROM highway_tracks JOIN ({LANE_CHANGE_DIRECTION_SQL}) USING ({TRACK_COLUMNS})
"""


def merge_highway_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all recordings into one saved table with merged vehicle ids and a binary lane-change label."""
    return jobs.merge_highway_recordings(
        spark, table_path(data_dir, "highway_tracks"), new_scratch_path(spark, "merged")
    )


_MERGED_IDS_SQL = f"SELECT *, track_id + rank() OVER (ORDER BY recording_id) - 1 AS merged_id FROM ({LANE_CHANGE_ANY_SQL})"
MERGE_HIGHWAY_RECORDINGS_SQL = f"""
SELECT {FRAME_COLUMNS}, merged_id, {_MOTION_COLUMNS}, lane_change FROM highway_tracks JOIN ({_MERGED_IDS_SQL}) USING ({TRACK_COLUMNS})
"""


def shared_merged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id collisions: merged ids that would be assigned to more than one vehicle."""
    return lanes.find_merged_id_collisions(
        lanes.build_vehicle_registry(highway_tracks(spark, data_dir))
    )


SHARED_MERGED_IDS_SQL = f"SELECT merged_id, count(*) AS n_vehicles FROM ({_MERGED_IDS_SQL}) GROUP BY 1 HAVING n_vehicles > 1"


def track_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one motion sequence per vehicle, with its binary lane-change label."""
    highway_df = highway_tracks(spark, data_dir)
    return lanes.label_vehicles(
        lanes.build_vehicle_sequences(highway_df), lanes.flag_lane_changes(highway_df)
    )


_SEQUENCES_SQL = f"""
SELECT {TRACK_COLUMNS}, count(*)::INT AS n_frames, list(motion ORDER BY frame) AS features
FROM (
    SELECT {FRAME_COLUMNS}, min([{render_per_column("CASE WHEN isfinite(#) THEN # ELSE 0 END", HIGHWAY_MOTION)}]) AS motion
    FROM highway_tracks GROUP BY ALL)
GROUP BY ALL
"""
TRACK_SEQUENCES_SQL = f"""
SELECT {TRACK_COLUMNS}, n_frames, features, lane_change AS label
FROM ({_SEQUENCES_SQL}) JOIN ({LANE_CHANGE_ANY_SQL}) USING ({TRACK_COLUMNS})
"""


def padded_track_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's motion sequence, zero-padded to the maximum length, with its one-hot direction.

    Sequence models outside Spark expect this fixed shape. The output size scales with the longest sequence.
    """
    highway_df = highway_tracks(spark, data_dir)
    vehicles_df = lanes.label_vehicles(
        lanes.build_padded_sequences(highway_df),
        lanes.compute_lane_directions(highway_df),
    )
    return vehicles_df.withColumn("one_hot", one_hot("label", lanes.N_DIRECTIONS)).drop(
        "label"
    )


PADDED_TRACK_TENSORS_SQL = f"""
SELECT {TRACK_COLUMNS}, n_frames,
    list_resize(features, max(n_frames) OVER (), [0, 0, 0, 0, 0, 0]::DOUBLE[])::FLOAT[][] AS features,
    [lane_change = 0, lane_change = 1, lane_change = 2]::INT[] AS one_hot
FROM ({_SEQUENCES_SQL}) JOIN ({LANE_CHANGE_DIRECTION_SQL}) USING ({TRACK_COLUMNS})
"""


def lane_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on motion features and predict each vehicle's probabilities of no, left and right lane change."""
    highway_path = table_path(data_dir, "highway_tracks")
    return jobs.lane_direction_classifier(
        spark, highway_path, new_scratch_path(spark, "lane-direction")
    )


def lane_change_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on motion features and predict each vehicle's probability of having changed lane."""
    highway_path = table_path(data_dir, "highway_tracks")
    return jobs.lane_change_classifier(
        spark, highway_path, new_scratch_path(spark, "lane-change")
    )
