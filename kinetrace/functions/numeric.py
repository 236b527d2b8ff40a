"""Numeric column expressions with explicit null and NaN handling."""

from collections.abc import Sequence
from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    isnotnull,
    isnull,
    lag,
    lit,
    reflect,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

ColumnOrName = Column | str

# Default seed for all random operations.
SEED = 42


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.abs(to_column(value).cast("double")) < inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), to_column(value))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return finite_or_null(value).otherwise(0.0)


def is_missing(value: ColumnOrName) -> Column:
    """Return true for null and NaN. Infinite values are not considered missing."""
    return isnull(value) | isnan(value)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Propagates nulls, which ``least`` and ``greatest`` would skip."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def lag_difference(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the difference from the previous row, or 0 for a partition's first row or if either value is null."""
    return coalesce(to_column(value) - lag(value).over(window), lit(0.0))


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle to [-180, 180). Angles already in range are unchanged, with no rounding error."""
    remainder = angle % 360.0
    return (
        when(remainder >= 180.0, remainder - 360.0)
        .when(remainder < -180.0, remainder + 360.0)
        .otherwise(remainder)
    )


def seeded_hash(seed: int, columns: Sequence[ColumnOrName]) -> Column:
    """Return a pseudorandom 64-bit hash of the seed and column values, deterministic across task retries."""
    return xxhash64(lit(seed), *columns)


def seeded_uniform(seed: int, columns: Sequence[ColumnOrName]) -> Column:
    """Map ``seeded_hash`` to a uniform value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, columns), 11) / float(2**53)


def f_test_p_value(
    statistic: Column, dof_between: Column, dof_within: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic with the given degrees of freedom.

    Uses the regularized beta function from Commons Math, which ships with Spark.
    """
    x = try_divide(dof_within, dof_within + dof_between * statistic)
    beta = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        x,
        dof_within / 2.0,
        dof_between / 2.0,
    )
    return when(x.isNotNull(), beta.cast("double"))
