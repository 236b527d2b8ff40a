"""Summary statistics for many numeric columns in a single scan.

Values are unpivoted to one per row and grouped by column index. A wide aggregation with dozens of
expressions would give the same result, but its generated code is too large for the JVM to run efficiently.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    posexplode,
    stddev_pop,
    stddev_samp,
)

from kinetrace.functions.numeric import ColumnOrName, is_finite

_MAX_SAFE_TO_SQUARE = 1e100


class ColumnSummary(NamedTuple):
    """Summary statistics of a column's finite values. A statistic is None if there are too few values."""

    n_values: int = 0
    mean: float | None = None
    sample_std: float | None = None
    population_std: float | None = None
    low: float | None = None
    high: float | None = None


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *id_columns: ColumnOrName
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with its zero-based ``column`` index and the ``id_columns``."""
    values = array([col(name).cast("double") for name in columns])
    return df.select(*id_columns, posexplode(values).alias("column", "value")).filter(
        is_finite("value")
    )


def summarise_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    """Summarise each column. Columns whose squared values could overflow are rescaled in a second scan."""
    summaries = _compute_summaries(df, dict.fromkeys(columns, 1.0))
    max_magnitudes = {
        name: max(-summary.low, summary.high)
        for name, summary in summaries.items()
        if summary.n_values
    }
    scales = {
        name: magnitude
        for name, magnitude in max_magnitudes.items()
        if magnitude > _MAX_SAFE_TO_SQUARE
    }
    return summaries | _compute_summaries(df, scales) if scales else summaries


def _compute_summaries(
    df: DataFrame, scales: Mapping[str, float]
) -> dict[str, ColumnSummary]:
    columns = list(scales)
    scale = lit(list(scales.values()))[col("column")]
    moments = [
        agg_func(col("value") / scale) * scale
        for agg_func in (avg, stddev_samp, stddev_pop)
    ]
    aggregates = [count("value"), *moments, F.min("value"), F.max("value")]
    summaries = dict.fromkeys(columns, ColumnSummary())
    for index, *statistics in (
        unpivot_finite_values(df, columns).groupBy("column").agg(*aggregates).collect()
    ):
        summaries[columns[index]] = ColumnSummary(*statistics)
    return summaries
