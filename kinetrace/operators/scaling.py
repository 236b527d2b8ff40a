"""Feature scalers that are fitted on a DataFrame's finite values and can be saved and applied to other data.

MLlib's scalers are not used because they use the sample standard deviation, compute quantiles
without interpolation, map a constant column to 0.5, and cannot preserve nulls.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kinetrace.operators.columns import ColumnSummary, summarise_columns
from kinetrace.operators.quantiles import quantiles
from kinetrace.sources.tables import read_csv, create_small_df, write_csv

_SCHEMA = "column_name string, centre double, spread double"
_UNFITTED_STATS = (None, None)


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(value - centre) / spread``. Columns with no finite values at fit time become null."""

    statistics: Mapping[str, tuple[float | None, float | None]]

    def scale(self, name: str, value: Column) -> Column:
        """Scale ``value`` using the statistics fitted for column ``name``."""
        centre, spread = self.statistics[name]
        return (value.cast("double") - centre) / spread

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values. Nulls, NaNs and infinities are preserved."""
        return rows.withColumns(
            {name: self.scale(name, col(name)) for name in self.statistics}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the centre and spread of each fitted column."""
        return create_small_df(
            spark, [(name, *stats) for name, stats in self.statistics.items()], _SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as CSV so that the same scaling can be applied to new data."""
        write_csv(self.table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        return cls(
            {
                name: (centre, spread)
                for name, centre, spread in read_csv(spark, path, _SCHEMA).collect()
            }
        )


def fit_standard_scaler(rows: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler using the mean and population standard deviation. Constant columns are only centred."""
    return _fit_from_aggregates(
        rows, columns, lambda summary: (summary.mean, summary.population_std or 1.0)
    )


def fit_minmax_scaler(rows: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps the input to [0, 1] using its minimum and range. Constant columns map to 0."""
    return _fit_from_aggregates(
        rows, columns, lambda summary: (summary.low, summary.high - summary.low)
    )


def _fit_from_aggregates(
    rows: DataFrame,
    columns: Sequence[str],
    fit_fn: Callable[[ColumnSummary], tuple[float, float]],
) -> Scaler:
    statistics = dict.fromkeys(columns, _UNFITTED_STATS)
    for name, summary in summarise_columns(rows, columns).items():
        if summary.n_values:
            # Rounding error can give a constant column a non-zero standard deviation, so compare min and max instead.
            statistics[name] = (
                (summary.low, 1.0) if summary.low == summary.high else fit_fn(summary)
            )
    return Scaler(statistics)


def fit_robust_scaler(
    rows: DataFrame, columns: Sequence[str], *, exact: bool = True
) -> Scaler:
    """Fit a scaler using the median and interquartile range, which are robust to outliers."""
    return scaler_from_quartiles(quantiles(rows, columns, exact=exact))


def scaler_from_quartiles(quartiles: Mapping[str, Sequence[float] | None]) -> Scaler:
    """Build a robust scaler from precomputed quartiles. An interquartile range of zero is replaced with 1."""
    return Scaler(
        {
            name: (q[1], (q[2] - q[0]) or 1.0) if q else _UNFITTED_STATS
            for name, q in quartiles.items()
        }
    )
