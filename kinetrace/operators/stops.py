"""Per-frame pedestrian-stop labels, derived from manually annotated frame spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, lit, split, when

from kinetrace.functions.text import parse_track_id
from kinetrace.operators.ordering import running_max, add_running_aggregates
from kinetrace.operators.skew import attach, apply_with_skew_handling, range_bucket_id
from kinetrace.operators.tracks import (
    RECORDED_TRACK_SPEC,
    WindowStep,
    TrackSpec,
    apply_steps_chunked,
    apply_steps_unchunked,
)
from kinetrace.schemas import FRAME_KEY, TRACK_KEY
from kinetrace.sources.storage import materialize

STOP_FLAG = "stopped_before_pedestrian"


def explode_annotation_entries(annotations: DataFrame) -> DataFrame:
    """Explode comma-separated ``track_ids`` into one row per ``entry``; ``track_id`` is null for invalid ids."""
    entries = annotations.withColumn("entry", explode_outer(split("track_ids", ",")))
    track_id = parse_track_id(col("entry")).alias("track_id")
    return entries.select(
        "recording_id", track_id, "initial_frame", "ending_frame", "entry"
    )


def expand_annotations(annotations: DataFrame) -> DataFrame:
    """Return one span per listed track id. Bounds are left unchanged, even if null or reversed."""
    return (
        explode_annotation_entries(annotations)
        .filter(col("track_id").isNotNull())
        .drop("entry")
    )


def find_invalid_entries(
    annotations: DataFrame, frames: DataFrame | None = None
) -> DataFrame:
    """Return the invalid annotation entries, with the reason in ``problem``.

    Unknown track ids are only detected if ``frames`` is given.
    """
    entries = explode_annotation_entries(annotations)
    problem = (
        when(col("track_id").isNull(), "not_an_id")
        .when(
            col("initial_frame").isNull() | col("ending_frame").isNull(),
            "missing_bound",
        )
        .when(col("initial_frame") > col("ending_frame"), "reversed_bounds")
    )
    entries = entries.withColumn("problem", problem)
    invalid = entries.filter(col("problem").isNotNull())
    if frames is not None:
        tracks = materialize(frames.select(*TRACK_KEY).distinct(), "tracks")
        unmatched = attach(
            entries.filter(col("problem").isNull()), tracks, TRACK_KEY, "left_anti"
        )
        invalid = invalid.unionByName(
            unmatched.withColumn("problem", lit("unknown_track"))
        )
    return invalid.select(
        "recording_id", "entry", "initial_frame", "ending_frame", "problem"
    )


def label_stops(frames: DataFrame, annotations: DataFrame) -> DataFrame:
    """Every row, repeats included, with ``stopped_before_pedestrian``: 1 inside any span of its track.

    Tracks are dealt to tasks in ranges, so that a recording's rows come out together.
    """

    def label_regular_tracks(events: DataFrame) -> DataFrame:
        return _flag_frames_in_spans(events.repartitionByRange(*TRACK_KEY))

    def label_hot_tracks(events: DataFrame) -> DataFrame:
        # No sort order can spread duplicate rows across partitions, so label the distinct keys and join back.
        flagged = _flag_frames_in_spans(
            events.select(*FRAME_KEY, "_end").distinct(),
            range_bucket_id(events, "frame"),
        )
        stopped = materialize(flagged.filter(col(STOP_FLAG) == 1), "stopped-frames")
        frame_rows = events.filter(col("_end").isNull()).drop("_end")
        return attach(frame_rows, stopped, FRAME_KEY, "left").na.fill({STOP_FLAG: 0})

    return apply_with_skew_handling(
        _union_span_starts(frames, annotations),
        TRACK_KEY,
        ordinary=label_regular_tracks,
        hot=label_hot_tracks,
    )


def deduplicate_and_label_stops(
    frames: DataFrame,
    annotations: DataFrame,
    *steps: WindowStep,
    spec: TrackSpec = RECORDED_TRACK_SPEC
) -> DataFrame:
    """Deduplicate the frames, add the stop flag and apply ``steps``. Labelling and the steps share one shuffle."""

    def label_regular_tracks(events: DataFrame) -> DataFrame:
        return apply_steps_unchunked(_flag_frames_in_spans(events), *steps, spec=spec)

    def label_hot_tracks(events: DataFrame) -> DataFrame:
        flagged = _flag_frames_in_spans(
            events.dropDuplicates([*FRAME_KEY, "_end"]),
            range_bucket_id(events, "frame"),
        )
        return (
            apply_steps_chunked(materialize(flagged, "long-tracks"), *steps, spec=spec)
            if steps
            else flagged
        )

    return apply_with_skew_handling(
        _union_span_starts(frames, annotations),
        TRACK_KEY,
        ordinary=label_regular_tracks,
        hot=label_hot_tracks,
    )


def _union_span_starts(frames: DataFrame, annotations: DataFrame) -> DataFrame:
    """Union the frames with one marker row at the start of each span. Only markers have a non-null ``_end``."""
    spans = expand_annotations(annotations).filter(
        col("initial_frame") <= col("ending_frame")
    )
    span_starts = spans.select(
        *TRACK_KEY,
        col("initial_frame").alias("frame"),
        col("ending_frame").alias("_end")
    )
    return frames.unionByName(span_starts, allowMissingColumns=True)


def _flag_frames_in_spans(
    events: DataFrame, bucket_id: Column | None = None
) -> DataFrame:
    """Sort span starts and frames together, and flag frames at or before the running maximum of ``_end``.

    Unlike a range join, this avoids a per-track cross product of frames and spans.
    """
    events = events.withColumn("_is_frame", col("_end").isNull())
    with_max_end = add_running_aggregates(
        events,
        TRACK_KEY,
        ["frame", "_is_frame"],
        {"_end": running_max("_end")},
        bucket_id,
    )
    flag = when(col("_end") >= col("frame"), 1).otherwise(0)
    return (
        with_max_end.filter("_is_frame")
        .withColumn(STOP_FLAG, flag)
        .drop("_end", "_is_frame")
    )
