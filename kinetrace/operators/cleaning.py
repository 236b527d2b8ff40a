"""Cleaning operators for missing values, infinities, duplicate rows and column types."""

from collections.abc import Sequence
from functools import reduce
from math import inf
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, row_number, signum, when

from kinetrace.functions.numeric import all_not_null, finite_or_null, is_missing
from kinetrace.operators.tracks import (
    RECORDED_TRACK_SPEC,
    ROW_NO,
    WindowStep,
    TrackSpec,
    apply_track_steps,
)
from kinetrace.schemas import ARRIVAL_ORDER, FRAME_KEY, NEIGHBOUR_IDS

MAX_MAGNITUDE = 1e300


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with 0 in the given columns, or in all numeric columns by default."""
    return df.na.fill(0, None if columns is None else list(columns))


def fill_and_deduplicate(df: DataFrame) -> DataFrame:
    """Fill missing values and then drop duplicate rows, so that null and 0 are treated as equal."""
    return fill_missing(df).dropDuplicates()


def truncate_ids(df: DataFrame, columns: Sequence[str] = NEIGHBOUR_IDS) -> DataFrame:
    """Cast float ids to bigint, truncating toward zero. Out-of-range ids become 0, which means "none"."""

    def is_in_bigint_range(name: str) -> Column:
        return (col(name) >= -(2.0**63)) & (col(name) < 2.0**63)

    return df.withColumns(
        {
            name: when(is_in_bigint_range(name), col(name).cast("bigint")).otherwise(0)
            for name in columns
        }
    )


def clean_tracks(highway_df: DataFrame) -> DataFrame:
    """Fill missing values, deduplicate and cast neighbour ids to integers in highway data."""
    return truncate_ids(fill_and_deduplicate(highway_df))


def compute_quality_flags(df: DataFrame, by: str = "recording_id") -> DataFrame:
    """Return each group's row count and whether cleaning would fill a value or drop a duplicate."""
    any_missing = reduce(or_, [is_missing(name) for name in df.columns])
    row_counts_df = (
        fill_missing(df.withColumn("has_missing", any_missing))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"), bool_or("has_missing").alias("has_missing"))
    )
    return row_counts_df.groupBy(by).agg(
        F.sum("copies").alias("n_rows"),
        bool_or("has_missing").alias("has_missing"),
        (F.max("copies") > 1).alias("has_duplicates"),
    )


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def replace_infinities(
    df: DataFrame, columns: Sequence[str], replacement: float = 0.0
) -> DataFrame:
    """Replace infinities and cap extreme magnitudes, so that scaling cannot overflow. NaN becomes null."""

    def sanitize(name: str) -> Column:
        value, magnitude = col(name), F.abs(name)
        capped = signum(value) * MAX_MAGNITUDE
        return (
            when(magnitude <= MAX_MAGNITUDE, value)
            .when(magnitude < inf, capped)
            .when(magnitude == inf, replacement)
        )

    return df.withColumns({name: sanitize(name) for name in columns})


def cast_doubles_to_float(df: DataFrame) -> DataFrame:
    """Cast every double column to float to halve its size. Ids and counters keep their types."""
    return df.withColumns(
        {
            name: col(name).cast("float")
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def get_latest_versions(messages_df: DataFrame) -> DataFrame:
    """Return the latest live message for each frame by arrival order, dropping messages with a null key.

    Messages are kept whole. Spark reduces each partition to the latest version of a frame before the shuffle.
    """
    latest_first_window = Window.partitionBy(*FRAME_KEY).orderBy(
        *map(desc, ARRIVAL_ORDER)
    )
    ranked_df = messages_df.filter(all_not_null(FRAME_KEY)).withColumn(
        "_age", row_number().over(latest_first_window)
    )
    return ranked_df.filter(col("_age") == 1).drop("_age")


def keep_long_tracks(
    frames_df: DataFrame, min_rows: int, spec: TrackSpec = RECORDED_TRACK_SPEC
) -> DataFrame:
    """Return the deduplicated rows of tracks that have at least ``min_rows`` distinct rows."""

    def filter_by_length(df: DataFrame, track_window: WindowSpec) -> DataFrame:
        max_row_no = F.max(ROW_NO).over(
            track_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return (
            df.withColumn("_is_long", max_row_no + 1 >= min_rows)
            .filter("_is_long")
            .drop("_is_long")
        )

    return apply_track_steps(
        frames_df, WindowStep(filter_by_length, reach=max(min_rows - 1, 0)), spec=spec
    )
