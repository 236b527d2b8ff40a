"""Turn labels derived from the heading change between a track's consecutive rows. Positive changes are to the left."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lag, when

from kinetrace.functions.numeric import lag_difference, finite_or_null, wrap_degrees
from kinetrace.operators.ordering import running_sum, add_running_aggregates
from kinetrace.operators.skew import apply_with_skew_handling, range_bucket_id
from kinetrace.operators.tracks import (
    RECORDED_TRACK_SPEC,
    WindowStep,
    TrackSpec,
    apply_steps_chunked,
    apply_track_steps,
    apply_steps_unchunked,
)

LEFT = "left_turn"
RIGHT = "right_turn"
STRAIGHT = "straight"
TURN_LABELS = (LEFT, RIGHT, STRAIGHT)

# Turn thresholds in degrees per row, for a single row and for the three-row moving average.
TURN_THRESHOLD = 10.0
SMOOTHED_TURN_THRESHOLD = 2.0


def heading_change(*, wrap: bool = False, absolute: bool = False) -> WindowStep:
    """Add ``heading_change``, which is 0 on a track's first row or when either heading is missing.

    Without ``wrap``, 359 followed by 1 is a change of -358 rather than 2. With ``absolute``, left
    and right turns are indistinguishable.
    """

    def apply(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn(
            "heading_change", lag_difference(finite_or_null("heading"), window)
        )
        change = wrap_degrees(col("heading_change")) if wrap else col("heading_change")
        return df.withColumn("heading_change", F.abs(change) if absolute else change)

    return WindowStep(apply, reach=1)


def turn_labels(threshold: float = TURN_THRESHOLD) -> WindowStep:
    """Add ``turn_label`` and the ``turn_binary`` flag based on ``heading_change``."""
    change = col("heading_change")
    label = (
        when(change > threshold, LEFT)
        .when(change < -threshold, RIGHT)
        .otherwise(STRAIGHT)
    )
    flag = (F.abs(change) > threshold).cast("int")
    return WindowStep(
        lambda df, _: df.withColumns({"turn_label": label, "turn_binary": flag})
    )


def smoothed_turn_flags(threshold: float = SMOOTHED_TURN_THRESHOLD) -> WindowStep:
    """Add the three-row moving average ``smooth_heading_change`` and ``is_turning``, which also detects gradual turns."""

    def apply(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn(
            "smooth_heading_change",
            avg("heading_change").over(window.rowsBetween(-1, 1)),
        )
        return df.withColumn(
            "is_turning", (F.abs("smooth_heading_change") > threshold).cast("int")
        )

    return WindowStep(apply, reach=1)


def label_turns(
    frames: DataFrame,
    threshold: float = TURN_THRESHOLD,
    *,
    wrap: bool = False,
    spec: TrackSpec = RECORDED_TRACK_SPEC
) -> DataFrame:
    """Deduplicate the frames and add ``heading_change``, ``turn_label`` and ``turn_binary``."""
    return apply_track_steps(
        frames, heading_change(wrap=wrap), turn_labels(threshold), spec=spec
    )


def _flag_segment_starts() -> WindowStep:
    def apply(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_same_segment = col("turn_binary").eqNullSafe(lag("turn_binary").over(window))
        return df.withColumn("starts_segment", (~is_same_segment).cast("int"))

    return WindowStep(apply, reach=1)


def number_turn_segments(
    frames: DataFrame,
    threshold: float = TURN_THRESHOLD,
    spec: TrackSpec = RECORDED_TRACK_SPEC,
) -> DataFrame:
    """Add ``in_turn`` and ``turn_segment``, a one-based index of each track's alternating straight and turning segments."""
    steps = heading_change(), turn_labels(threshold), _flag_segment_starts()
    aggregates = {"turn_segment": running_sum("starts_segment")}

    def segment_regular_tracks(df: DataFrame) -> DataFrame:
        return add_running_aggregates(
            apply_steps_unchunked(df, *steps, spec=spec),
            spec.key,
            spec.order,
            aggregates,
        )

    def segment_hot_tracks(df: DataFrame) -> DataFrame:
        bucket_id = range_bucket_id(df, spec.order[0])
        return add_running_aggregates(
            apply_steps_chunked(df, *steps, spec=spec),
            spec.key,
            spec.order,
            aggregates,
            bucket_id,
        )

    segmented = apply_with_skew_handling(
        frames, spec.key, ordinary=segment_regular_tracks, hot=segment_hot_tracks
    )
    return segmented.withColumn("in_turn", col("turn_binary") == 1).drop(
        "starts_segment"
    )


def summarise_turns(frames: DataFrame, threshold: float = TURN_THRESHOLD) -> DataFrame:
    """Count each recording's turning frames (total, left and right) and its straight or turning segments."""
    labelled = apply_track_steps(
        frames, heading_change(), turn_labels(threshold), _flag_segment_starts()
    )
    return labelled.groupBy("recording_id").agg(
        F.sum("turn_binary").alias("total_turns"),
        count_if(col("turn_label") == LEFT).alias("left_turns"),
        count_if(col("turn_label") == RIGHT).alias("right_turns"),
        F.sum("starts_segment").alias("turn_segments"),
    )
