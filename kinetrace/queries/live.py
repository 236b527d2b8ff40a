"""Queries that replay the logged live feed as a stream and return the streaming job's final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinetrace.operators.features import UNSMOOTHED_FEATURES
from kinetrace.plans.features import scaled_unsmoothed_features
from kinetrace.queries.features import UNSCALED_FEATURES_SQL
from kinetrace.queries.sql_parts import (
    TRACK_WINDOW_CLAUSE,
    FRAME_COLUMNS,
    TRACK_COLUMNS,
    TURN_LABEL_EXPR,
    render_per_column,
    finite_or_null_sql,
    robust_scaling_sql,
)
from kinetrace.queries.tables import table_path, urban_tracks
from kinetrace.sources.storage import new_scratch_path
from kinetrace.streaming import history, latest, monitor, turns
from kinetrace.streaming.batches import read_batches


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *artifact_paths: str,
) -> str:
    """Run a streaming job until it has processed all available input, and return its output path."""
    output_path = new_scratch_path(spark, "live")
    job(
        spark,
        *artifact_paths,
        table_path(data_dir, "live_frames"),
        output_path,
        interval=None,
    ).awaitTermination()
    return output_path


_NON_NULL_KEYS_SQL = "SELECT * FROM live_frames WHERE recording_id IS NOT NULL AND track_id IS NOT NULL AND frame IS NOT NULL"
_IN_ORDER_FRAMES_SQL = f"""
SELECT * FROM ({_NON_NULL_KEYS_SQL}) QUALIFY coalesce(frame > max(frame) OVER (
    PARTITION BY {TRACK_COLUMNS} ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
"""
_ACCEPTED_FRAMES_SQL = f"""
SELECT *, coalesce(heading - lag(heading) OVER w, 0) AS heading_change
FROM (SELECT {FRAME_COLUMNS}, message_id, {finite_or_null_sql(["heading", "x_velocity", "y_velocity"])} FROM ({_IN_ORDER_FRAMES_SQL})) {TRACK_WINDOW_CLAUSE}
"""


def stream_latest_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each frame, including late arrivals and corrections."""
    return latest.read_latest_frames(
        spark, _run_streaming_job(spark, data_dir, latest.stream_latest_frames)
    )


STREAM_LATEST_FRAMES_SQL = f"""
SELECT * EXCLUDE (message_id, received_at), message_id, received_at FROM ({_NON_NULL_KEYS_SQL})
QUALIFY row_number() OVER (PARTITION BY {FRAME_COLUMNS} ORDER BY received_at DESC, message_id DESC) = 1
"""


def stream_turn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turn label of each frame that arrived in order.

    Emitted labels cannot be retracted, so late, duplicate and corrected frames are dropped and counted.
    """
    return read_batches(
        spark, f"{_run_streaming_job(spark, data_dir, turns.stream_turn_labels)}/labels"
    )


STREAM_TURN_LABELS_SQL = f"SELECT {FRAME_COLUMNS}, message_id, heading_change, {TURN_LABEL_EXPR} FROM ({_ACCEPTED_FRAMES_SQL})"


def stream_turn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turn flag and 21 features of each in-order frame, with the scaler fitted on historical data."""
    scaler_path = new_scratch_path(spark, "scaler")
    scaled_unsmoothed_features(urban_tracks(spark, data_dir))[1].save(
        spark, scaler_path
    )
    return turns.read_live_features(
        spark,
        _run_streaming_job(spark, data_dir, turns.stream_turn_features, scaler_path),
    )


_ARCHIVED_AND_LIVE_SQL = f"""
SELECT *, true AS archived FROM ({UNSCALED_FEATURES_SQL}) UNION ALL BY NAME
SELECT *, false AS archived FROM (WITH urban_tracks AS MATERIALIZED ({_IN_ORDER_FRAMES_SQL}) {UNSCALED_FEATURES_SQL})
"""
STREAM_TURN_FEATURES_SQL = f"""
SELECT {FRAME_COLUMNS}, turn_binary, {render_per_column("coalesce(#, 0) AS #", UNSMOOTHED_FEATURES)}
FROM ({robust_scaling_sql(_ARCHIVED_AND_LIVE_SQL, f"{FRAME_COLUMNS}, turn_binary, archived", UNSMOOTHED_FEATURES, "archived")})
WHERE NOT archived
"""


def stream_turn_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten-row sliding windows over the frames that arrived in order, each labelled by its last row."""
    return read_batches(
        spark,
        f"{_run_streaming_job(spark, data_dir, turns.stream_turn_windows)}/windows",
    )


STREAM_TURN_WINDOWS_SQL = f"""
SELECT {TRACK_COLUMNS}, frame AS end_frame,
    list([x_velocity, y_velocity, heading_change]) OVER (w ROWS 9 PRECEDING) AS features,
    (abs(heading_change) > 10)::INT AS label
FROM ({_ACCEPTED_FRAMES_SQL}) {TRACK_WINDOW_CLAUSE} QUALIFY row_number() OVER w >= 10
"""


def stream_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live window with its label and the saved turn detector's score."""
    output_path = _run_streaming_job(
        spark,
        data_dir,
        turns.stream_window_scores,
        table_path(data_dir, "turn_model_weights"),
    )
    return read_batches(spark, f"{output_path}/scores")


def monitor_turn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring report for the saved turn detector after processing the entire feed."""
    output_path = _run_streaming_job(
        spark,
        data_dir,
        monitor.monitor_turn_model,
        table_path(data_dir, "turn_model_weights"),
    )
    return spark.read.parquet(f"{output_path}/report")


def monitor_poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved turn detector's cumulative confusion counts and accuracy at each five-second poll."""
    output_path = _run_streaming_job(
        spark,
        data_dir,
        history.monitor_poll_history,
        table_path(data_dir, "turn_model_weights"),
    )
    return history.read_poll_history(spark, output_path)
