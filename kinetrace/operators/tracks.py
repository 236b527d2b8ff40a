"""Window computations over tracks in frame order, with skew handling for long tracks.

A ``WindowStep`` is a computation over neighbouring rows. ``apply_track_steps`` runs a chain of
steps with one shuffle and one sort. Hot tracks, those too long for one task, are split into chunks
that overlap by the steps' total window radius, so results stay correct at chunk boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    rank,
    row_number,
    sequence,
)

from kinetrace.operators.ordering import add_row_numbers
from kinetrace.operators.skew import max_group_rows, apply_with_skew_handling
from kinetrace.schemas import TRACK_KEY

ROW_NO = "_row_no"

# Bucketing column: a hash of the track key, or null if the track is too long for one task.
TRACK_HASH = "_track_hash"

_CHUNK_ID = "_section"


@dataclass(frozen=True)
class TrackSpec:
    """A track's key and ordering columns. All must be non-null; rows that match on all of them are duplicates."""

    key: tuple[str, ...] = TRACK_KEY
    order: tuple[str, ...] = ("frame",)

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.key, *self.order]

    def window(self, *extra_partition_cols: str) -> WindowSpec:
        """Return an ordered window partitioned by the track key and any extra columns."""
        return Window.partitionBy(*self.key, *extra_partition_cols).orderBy(*self.order)


RECORDED_TRACK_SPEC = TrackSpec()

# A recording can arrive in two files and a record can repeat within a file; neither case is deduplicated.
IMPORTED_TRACK_SPEC = TrackSpec(
    key=("file_name", *TRACK_KEY), order=("frame", "line_no")
)


def infer_track_spec(columns: Sequence[str]) -> TrackSpec:
    """Infer the track spec from a table's columns. Imported tables are identified by ``file_name``."""
    return IMPORTED_TRACK_SPEC if "file_name" in columns else RECORDED_TRACK_SPEC


@dataclass(frozen=True)
class WindowStep:
    """A window computation over a track that reads at most ``reach`` preceding and following rows.

    It may read ``ROW_NO``, the zero-based row number within the track. Only the last step of a
    chain may drop rows.
    """

    apply: Callable[[DataFrame, WindowSpec], DataFrame]
    reach: int = 0


def total_window_radius(steps: Sequence[WindowStep]) -> int:
    """Return how many rows on either side of a row can affect its result after all steps."""
    return sum(step.reach for step in steps)


def row_number_step(name: str = "row_no") -> WindowStep:
    """Return a step that adds the zero-based row number within each track as column ``name``."""
    return WindowStep(lambda df, _: df.withColumn(name, col(ROW_NO)))


def apply_track_steps(
    frames: DataFrame, *steps: WindowStep, spec: TrackSpec = RECORDED_TRACK_SPEC
) -> DataFrame:
    """Deduplicate the frames and apply the steps to each track in order.

    This eagerly runs a job over the key columns to detect hot tracks. If the input has a ``TRACK_HASH``
    column, that identifies hot tracks instead, and rows are processed in their existing buckets.
    """
    if TRACK_HASH in frames.columns:
        regular_result = apply_steps_unchunked(
            frames.filter(isnotnull(TRACK_HASH)), *steps, spec=spec
        )
        hot_frames = frames.filter(isnull(TRACK_HASH))
        return (
            regular_result
            if hot_frames.isEmpty()
            else regular_result.unionByName(
                apply_steps_chunked(hot_frames, *steps, spec=spec)
            )
        )
    return apply_with_skew_handling(
        frames,
        spec.key,
        ordinary=lambda df: apply_steps_unchunked(df, *steps, spec=spec),
        hot=lambda df: apply_steps_chunked(df, *steps, spec=spec),
    )


def apply_steps_unchunked(
    frames: DataFrame, *steps: WindowStep, spec: TrackSpec = RECORDED_TRACK_SPEC
) -> DataFrame:
    """Deduplicate and apply the steps to tracks that are known to fit in one task."""
    window = spec.window(TRACK_HASH) if TRACK_HASH in frames.columns else spec.window()
    # Duplicates are adjacent after sorting, so deduplication needs no extra shuffle.
    is_first = rank().over(window) == row_number().over(window)
    df = frames.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
    df = df.withColumn(ROW_NO, row_number().over(window).cast("bigint") - 1)
    return _apply_steps(steps, df, window).drop(ROW_NO)


def apply_steps_chunked(
    frames: DataFrame, *steps: WindowStep, spec: TrackSpec = RECORDED_TRACK_SPEC
) -> DataFrame:
    """Deduplicate and apply the steps to hot tracks. Rows near a chunk boundary are replicated to the adjacent chunk."""
    deduplicated = frames.dropDuplicates(spec.row_key)
    if not steps:
        return deduplicated
    radius = total_window_radius(steps)
    row_no = col(ROW_NO)
    chunk_size = max(max_group_rows(frames.sparkSession), radius)
    chunk_ids = sequence(
        floor(greatest(row_no - radius, lit(0)) / chunk_size),
        floor((row_no + radius) / chunk_size),
    )
    chunked = deduplicated.join(
        _compute_row_numbers(frames, spec), spec.row_key
    ).withColumn(_CHUNK_ID, explode(chunk_ids))
    is_primary_chunk = col(_CHUNK_ID) == floor(row_no / chunk_size)
    return (
        _apply_steps(steps, chunked, spec.window(_CHUNK_ID))
        .filter(is_primary_chunk)
        .drop(ROW_NO, _CHUNK_ID)
    )


def _apply_steps(
    steps: Sequence[WindowStep], df: DataFrame, window: WindowSpec
) -> DataFrame:
    for step in steps:
        df = step.apply(df, window)
    return df


def _compute_row_numbers(frames: DataFrame, spec: TrackSpec) -> DataFrame:
    """Return the distinct row keys with their per-track ``ROW_NO``, computed with a distributed sort."""
    keys = add_row_numbers(frames.select(spec.row_key).distinct(), spec.row_key, ROW_NO)
    hot_track_offsets = broadcast(
        keys.groupBy(*spec.key).agg(F.min(ROW_NO).alias("_first"))
    )
    row_no = (col(ROW_NO) - col("_first")).alias(ROW_NO)
    return keys.join(hot_track_offsets, list(spec.key)).select(*spec.row_key, row_no)
