"""Streaming jobs that compute turn labels, features, windows and window scores from urban frames.

Each job monitors ``input_path``, maintains a Parquet table under ``output_path``, and resumes where it stopped when
restarted with the same output path. Dropped rows are counted in ``intake``, and rejected files are listed in ``rejected_files``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kinetrace.models.sequence import SequenceModel
from kinetrace.models.store import load_model, load_model_scaler
from kinetrace.operators.cleaning import fill_missing
from kinetrace.operators.features import (
    ROLLING_SIZE,
    UNSMOOTHED_FEATURES,
    UNSMOOTHED_SCHEMA,
    WINDOW_FEATURES,
    build_feature_steps,
    replace_infinite_features,
)
from kinetrace.operators.scaling import Scaler
from kinetrace.operators.sequences import WINDOW_KEY, WINDOW_LENGTH, sliding_windows
from kinetrace.operators.turns import TURN_THRESHOLD, heading_change, turn_labels
from kinetrace.schemas import FRAME_KEY, LIVE_SCHEMA, URBAN_MEASURES
from kinetrace.sources.storage import ZSTD_OPTIONS, materialize
from kinetrace.streaming.batches import (
    POLL_SECONDS,
    TRACK_PARTITION,
    BatchHandler,
    append_batch,
    read_partitioned,
    read_affected_partitions,
    replace_partitions,
    track_partition_id,
)
from kinetrace.streaming.feeds import build_live_rules, start_row_stream
from kinetrace.streaming.tracks import StatefulTrackProcessor


def stream_turn_labels(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    threshold: float = TURN_THRESHOLD,
    file_format: str = "parquet",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Label turns as frames arrive.

    Appends to ``labels`` and records each batch's accepted and dropped row counts in ``intake``.
    """

    def write_labels(df: DataFrame, batch_id: int) -> None:
        labels_df = df.select(
            *FRAME_KEY, "message_id", "heading_change", "turn_label", "turn_binary"
        )
        append_batch(labels_df, f"{output_path}/labels", batch_id)

    processor = StatefulTrackProcessor(
        [heading_change(), turn_labels(threshold)], ["heading"]
    )
    return _start_track_stream(
        spark,
        input_path,
        output_path,
        processor,
        write_labels,
        file_format=file_format,
        interval=interval,
    )


def stream_turn_features(
    spark: SparkSession,
    scaler_path: str,
    input_path: str,
    output_path: str,
    *,
    rolling_size: int = ROLLING_SIZE,
    file_format: str = "parquet",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Upsert live frames into ``features`` with their turn flag and the 21 features, scaled as in the batch jobs.

    Rolling statistics include following rows. A track's latest rows are written immediately, with statistics
    over the available rows, and are updated as more rows arrive.
    """
    scaler = Scaler.load(spark, scaler_path)
    if set(scaler.statistics) != set(UNSMOOTHED_FEATURES):
        raise ValueError(
            f"the scaler at {scaler_path} was not fitted on the 21 unsmoothed features"
        )

    def upsert_features(df: DataFrame, batch_id: int) -> None:
        scaled_df = fill_missing(
            scaler.transform(replace_infinite_features(df)), UNSMOOTHED_FEATURES
        )
        updates_df = materialize(
            scaled_df.select(*UNSMOOTHED_SCHEMA.names, track_partition_id()),
            "live-features",
            ZSTD_OPTIONS,
        )
        path = f"{output_path}/features"
        unchanged_df = read_affected_partitions(
            path, updates_df.schema, updates_df
        ).join(updates_df, list(FRAME_KEY), "left_anti")
        replace_partitions(
            unchanged_df.unionByName(updates_df), TRACK_PARTITION, path, batch_id
        )

    processor = StatefulTrackProcessor(
        build_feature_steps(rolling_size), URBAN_MEASURES, ahead=(rolling_size - 1) // 2
    )
    return _start_track_stream(
        spark,
        input_path,
        output_path,
        processor,
        upsert_features,
        file_format=file_format,
        interval=interval,
    )


def read_live_features(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the features table that ``stream_turn_features`` maintains under ``output_path``."""
    schema = StructType(list(UNSMOOTHED_SCHEMA)).add(TRACK_PARTITION, "string")
    return read_partitioned(spark, f"{output_path}/features", schema).drop(
        TRACK_PARTITION
    )


def stream_turn_windows(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    window_length: int = WINDOW_LENGTH,
    file_format: str = "parquet",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Append each track's sliding windows to ``windows`` as their last rows arrive."""

    def write_windows(df: DataFrame, batch_id: int) -> None:
        append_batch(
            _select_windows(df).drop("received_at"), f"{output_path}/windows", batch_id
        )

    processor = _build_window_processor(WINDOW_FEATURES, window_length)
    return _start_track_stream(
        spark,
        input_path,
        output_path,
        processor,
        write_windows,
        file_format=file_format,
        interval=interval,
    )


def stream_window_scores(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    file_format: str = "parquet",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Score each new window with a saved model and append it, with its label, to ``scores``."""
    model = load_live_model(spark, model_path, allow_blank=True)

    def write_scores(scored_df: DataFrame, batch_id: int) -> None:
        append_batch(scored_df, f"{output_path}/scores", batch_id)

    return start_scoring(
        spark,
        model,
        input_path,
        output_path,
        write_scores,
        file_format=file_format,
        interval=interval,
    )


def load_live_model(
    spark: SparkSession,
    path: str,
    window_length: int | None = None,
    *,
    allow_blank: bool = False,
) -> SequenceModel:
    """Load a sequence model that can score raw frames, optionally overriding its window length."""
    model = load_model(spark, path, allow_blank=allow_blank)
    supports_raw_frames = isinstance(model, SequenceModel) and set(model.features) <= {
        *LIVE_SCHEMA.names,
        "heading_change",
    }
    if not supports_raw_frames or load_model_scaler(spark, path):
        raise ValueError(
            f"the model at {path} needs engineered features, which live frames do not carry"
        )
    return model if window_length is None else model.with_length(window_length)


def get_required_measures(features: Sequence[str]) -> list[str]:
    """Return the raw frame columns required to build labelled windows of the given features."""
    return list(
        dict.fromkeys(
            ["heading", *(name for name in features if name != "heading_change")]
        )
    )


def start_scoring(
    spark: SparkSession,
    model: SequenceModel,
    input_path: str,
    output_path: str,
    handle: BatchHandler,
    **watching,
) -> StreamingQuery:
    """Score each batch's new windows and pass them to ``handle`` with ``label``, ``score`` and ``prediction``."""

    def score_batch(df: DataFrame, batch_id: int) -> None:
        handle(model.score(_select_windows(df)), batch_id)

    return _start_track_stream(
        spark,
        input_path,
        output_path,
        _build_window_processor(model.features, model.length),
        score_batch,
        **watching,
    )


def _build_window_processor(
    features: Sequence[str], length: int
) -> StatefulTrackProcessor:
    return StatefulTrackProcessor(
        [heading_change(), turn_labels(), sliding_windows(features, length)],
        get_required_measures(features),
    )


def _select_windows(df: DataFrame) -> DataFrame:
    windows_df = df.withColumnsRenamed({"frame": "end_frame", "turn_binary": "label"})
    return windows_df.select(*WINDOW_KEY, "received_at", "features", "label")


def _start_track_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    follower: StatefulTrackProcessor,
    handle: BatchHandler,
    **watching,
) -> StreamingQuery:
    rules = build_live_rules(follower.columns)
    return start_row_stream(
        spark,
        input_path,
        output_path,
        rules,
        follower.handler(output_path, handle),
        **watching,
    )
