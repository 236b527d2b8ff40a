"""Fixed-length sliding windows and non-overlapping blocks of track rows, used as input to sequence models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from kinetrace.functions.numeric import finite_or_null
from kinetrace.operators.features import WINDOW_FEATURES
from kinetrace.operators.tracks import (
    ROW_NO,
    WindowStep,
    apply_track_steps,
    row_number_step,
)
from kinetrace.operators.turns import heading_change, smoothed_turn_flags
from kinetrace.schemas import FRAME_KEY, TRACK_KEY

WINDOW_LENGTH = 10
TURN_WINDOW_STRIDE = 2

WINDOW_KEY = (*TRACK_KEY, "end_frame")
BLOCK_KEY = (*TRACK_KEY, "start_frame")


def _is_window_end(row_no_col: str, length: int, stride: int) -> Column:
    if length < 1 or stride < 1:
        raise ValueError("window length and stride must be at least 1")
    window_start = col(row_no_col) - (length - 1)
    return (window_start >= 0) & (window_start % stride == 0)


def sliding_windows(
    feature_cols: Sequence[str],
    length: int = WINDOW_LENGTH,
    stride: int = 1,
    *,
    as_is: bool = False,
    all_rows: bool = False,
) -> WindowStep:
    """Build a step that keeps each window's last row and adds the window's values as ``features``, oldest first.

    Non-finite values become null unless ``as_is`` is set. All other columns come from the last row.
    If ``all_rows`` is set, rows that do not end a window are also kept, with null ``features``.
    """
    is_window_end = _is_window_end(ROW_NO, length, stride)

    def apply(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        df = df.withColumn(
            "features",
            array([name if as_is else finite_or_null(name) for name in feature_cols]),
        )
        window_features = collect_list("features").over(
            track_window.rowsBetween(1 - length, 0)
        )
        df = df.withColumn("features", window_features)
        if all_rows:
            return df.withColumn("features", when(is_window_end, col("features")))
        return df.filter(is_window_end)

    return WindowStep(apply, reach=length - 1)


def blocks(
    feature_cols: Sequence[str],
    label_col: str,
    length: int = WINDOW_LENGTH,
    *,
    all_rows: bool = False,
) -> WindowStep:
    """Build a step for non-overlapping (tumbling) windows, taking ``start_frame`` and ``label`` from the first row."""
    window_step = sliding_windows(
        feature_cols, length, stride=length, all_rows=all_rows
    )

    def apply(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        first_row_cols = {"start_frame": "frame", "label": label_col}
        df = df.withColumns(
            {
                name: lag(source_col, length - 1).over(track_window)
                for name, source_col in first_row_cols.items()
            }
        )
        return window_step.apply(df, track_window)

    return WindowStep(apply, reach=window_step.reach)


def flagged_frames(
    frames_df: DataFrame, length: int = WINDOW_LENGTH, stride: int = TURN_WINDOW_STRIDE
) -> DataFrame:
    """Return each distinct frame's ``row_no`` and smoothed turn flag, plus ``features`` if it ends a window."""
    window_step = sliding_windows(WINDOW_FEATURES, length, stride, all_rows=True)
    flagged_df = apply_track_steps(
        frames_df,
        heading_change(),
        smoothed_turn_flags(),
        row_number_step(),
        window_step,
    )
    return flagged_df.select(*FRAME_KEY, "row_no", "is_turning", "features")


def build_turn_windows(flagged_df: DataFrame) -> DataFrame:
    """Extract windows from the output of ``flagged_frames``, labelling each with its last row's turn flag."""
    windows_df = flagged_df.filter(col("features").isNotNull())
    renamed_df = windows_df.withColumnsRenamed(
        {"frame": "end_frame", "is_turning": "label"}
    )
    return renamed_df.select(*WINDOW_KEY, "features", "label")


def turn_windows(
    frames_df: DataFrame, length: int = WINDOW_LENGTH, stride: int = TURN_WINDOW_STRIDE
) -> DataFrame:
    """Build windows of velocity and heading change, labelling each with its last row's smoothed turn flag."""
    return build_turn_windows(flagged_frames(frames_df, length, stride))


def turn_window_overview(
    frames_df: DataFrame, length: int = WINDOW_LENGTH, stride: int = TURN_WINDOW_STRIDE
) -> DataFrame:
    """Return a one-row summary of the size and class balance of ``turn_windows``, without building the windows."""
    return summarise_turn_windows(
        flagged_frames(frames_df, length, stride), length, stride
    )


def summarise_turn_windows(
    flagged_df: DataFrame, length: int = WINDOW_LENGTH, stride: int = TURN_WINDOW_STRIDE
) -> DataFrame:
    """Compute the ``turn_window_overview`` summary from the output of ``flagged_frames``."""
    row_no = col("row_no")
    is_turning = col("is_turning") == 1
    is_window_end = _is_window_end("row_no", length, stride)
    counts_df = flagged_df.agg(
        count_if(row_no == 0).alias("n_tracks"),
        count_if(row_no == length - 1).alias("n_long_tracks"),
        coalesce(F.max(row_no) + 1, lit(0)).alias("longest_track"),
        count("*").alias("n_frames"),
        count_if(is_turning).alias("n_turning_frames"),
        count_if(is_window_end).alias("n_windows"),
        count_if(is_window_end & is_turning).alias("n_turning_windows"),
    )
    return counts_df.withColumns(
        {
            "turning_frame_pct": try_divide(
                100.0 * col("n_turning_frames"), "n_frames"
            ),
            "turning_window_pct": try_divide(
                100.0 * col("n_turning_windows"), "n_windows"
            ),
        }
    )
