"""Queries that clean, order and split the urban frames."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators import cleaning, splits
from kinetrace.operators.ordering import add_row_numbers
from kinetrace.operators.sequences import WINDOW_LENGTH
from kinetrace.plans import ingest
from kinetrace.queries.sql_parts import (
    DISTINCT_FRAMES_SQL,
    FRAME_COLUMNS,
    TRACK_COLUMNS,
    render_per_column,
)
from kinetrace.queries.tables import urban_path, urban_tracks
from kinetrace.schemas import FRAME_KEY, TRACK_KEY, URBAN_MEASURES, URBAN_SCHEMA
from kinetrace.sources.storage import new_scratch_path


def snapshot_urban_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single-precision snapshot of the frames, partitioned by recording, and read it back."""
    return ingest.snapshot_urban_tracks(
        spark, urban_path(data_dir), new_scratch_path(spark, "snapshot")
    )


SNAPSHOT_URBAN_TRACKS_SQL = f"""
SELECT * REPLACE ({render_per_column("coalesce(try_cast(# AS FLOAT), sign(#) * 'inf'::FLOAT) AS #", URBAN_MEASURES)})
FROM urban_tracks
"""


def sanitize_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace infinities with 0 and NaN with null, and clip extreme values so that scaling is safe."""
    return cleaning.replace_infinities(urban_tracks(spark, data_dir), URBAN_MEASURES)


_SANITIZE_TEMPLATE = "CASE WHEN isinf(#) THEN 0 WHEN isfinite(#) THEN greatest(-1e300, least(#, 1e300)) END AS #"
SANITIZE_NON_FINITE_SQL = f"SELECT * REPLACE ({render_per_column(_SANITIZE_TEMPLATE, URBAN_MEASURES)}) FROM urban_tracks"


def drop_short_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the frames and drop tracks shorter than the window length."""
    return cleaning.keep_long_tracks(urban_tracks(spark, data_dir), WINDOW_LENGTH)


DROP_SHORT_TRACKS_SQL = f"SELECT * FROM ({DISTINCT_FRAMES_SQL}) QUALIFY count(*) OVER (PARTITION BY {TRACK_COLUMNS}) >= 10"


def order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rows, including duplicates, in recording, track and frame order."""
    numbered_df = add_row_numbers(
        urban_tracks(spark, data_dir), FRAME_KEY, "row_position"
    )
    return numbered_df.select("row_position", *URBAN_SCHEMA.names)


ORDER_FRAMES_SQL = f"SELECT row_number() OVER (ORDER BY {FRAME_COLUMNS}) - 1 AS row_position, * FROM urban_tracks"


def slice_frames(
    spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return the distinct frames in a range of row positions, by default the last 20%."""
    sliced_df = splits.slice_rows(urban_tracks(spark, data_dir), FRAME_KEY, start, end)
    return sliced_df.select("row_position", *URBAN_SCHEMA.names)


SLICE_FRAMES_SQL = f"""
SELECT row_number() OVER (ORDER BY {FRAME_COLUMNS}) - 1 AS row_position, * FROM ({DISTINCT_FRAMES_SQL})
QUALIFY row_position >= 4 * count(*) OVER () // 5
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the distinct frames chronologically into 64% train, 16% validation and 20% test.

    Testing on the latest frames measures how well a model generalises beyond its training period.
    """
    frame_keys_df = urban_tracks(spark, data_dir).select(*FRAME_KEY).distinct()
    return splits.ordered_split_with_positions(
        frame_keys_df, splits.TIME_ORDER, validation_share=splits.HOLDOUT_FRACTION
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT {FRAME_COLUMNS}, row_position,
    CASE WHEN row_position < 4 * m // 5 THEN 'train' WHEN row_position < m THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT {FRAME_COLUMNS}, row_number() OVER (ORDER BY frame, {TRACK_COLUMNS}) - 1 AS row_position, 4 * count(*) OVER () // 5 AS m
    FROM ({DISTINCT_FRAMES_SQL}))
"""


def random_split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the distinct frames, holding out exactly 20% for testing. The split is reproducible.

    Adjacent frames can fall into different splits, so use ``random_split_tracks`` for models trained on windows.
    """
    return splits.assign_unit_splits(urban_tracks(spark, data_dir), FRAME_KEY)


def random_split_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split by track into 64% train, 16% validation and 20% test, to prevent leakage across splits."""
    return splits.assign_unit_splits(
        urban_tracks(spark, data_dir),
        TRACK_KEY,
        validation_share=splits.HOLDOUT_FRACTION,
    )
