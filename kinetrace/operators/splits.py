"""Exact-size train, validation and test splits that are independent of partitioning and row order.

Split boundaries are computed from the key columns alone, and each row is then compared against
them. The full rows are never sorted, shuffled or joined.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from kinetrace.functions.numeric import SEED, seeded_hash
from kinetrace.operators.ordering import before_position, add_row_numbers
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

HOLDOUT_FRACTION = 0.2
TIME_ORDER = ("frame", "recording_id", "track_id")

# By default, recordings whose id ends in one of these digits are held out for testing.
TEST_RECORDING_DIGITS = (0, 5, 6)


def in_split(*names: str) -> Column:
    """Return a predicate matching rows whose ``split`` is one of ``names``."""
    return col("split").isin(*names)


def train_or_test() -> Column:
    """Return the ``split`` column with validation rows relabelled as train."""
    return when(in_split(TEST), TEST).otherwise(TRAIN).alias("split")


def count_after_holdout(n_rows: int, holdout_share: float = HOLDOUT_FRACTION) -> int:
    """Return the row count after removing the holdout set, whose size is rounded up."""
    if not 0 <= holdout_share <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {holdout_share}")
    return n_rows - ceil(n_rows * Fraction(str(holdout_share)))


def recording_split(
    frames: DataFrame, test_recordings: Sequence[int] | None = None
) -> DataFrame:
    """Add a ``split`` column that holds out entire recordings for testing."""
    recording_id = col("recording_id")
    if test_recordings is None:
        is_test = F.abs(recording_id % 10).isin(*TEST_RECORDING_DIGITS)
    else:
        is_test = recording_id.isin(list(test_recordings))
    return frames.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _compute_split_boundaries(
    n_rows: int, test_share: float, validation_share: float
) -> tuple[int, int]:
    test_start = count_after_holdout(n_rows, test_share)
    return count_after_holdout(test_start, validation_share), test_start


def _split_name(is_train: Column, is_before_test: Column) -> Column:
    return when(is_train, TRAIN).when(is_before_test, VALIDATION).otherwise(TEST)


def ordered_split(
    df: DataFrame,
    order_cols: Sequence[str],
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = 0.0,
) -> Column:
    """Return a split expression that assigns train, validation and test in ``order_cols`` order.

    ``order_cols`` must uniquely identify the rows of ``df`` and are scanned several times. The
    expression can be applied to any DataFrame with those columns.
    """
    keys = df.select(*order_cols)
    n_keys = keys.count()
    boundaries = sorted(
        set(_compute_split_boundaries(n_keys, test_share, validation_share))
    )
    predicates = run_concurrently(
        df.sparkSession,
        *[partial(before_position, keys, boundary, n_keys) for boundary in boundaries],
    )
    return _split_name(predicates[0], predicates[-1])


def ordered_split_with_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``row_position`` and the same ``split`` that ``ordered_split`` would assign."""
    numbered = add_row_numbers(df, order_cols, "row_position")
    predicates = [
        col("row_position") < boundary
        for boundary in _compute_split_boundaries(
            numbered.count(), test_share, validation_share
        )
    ]
    return numbered.withColumn("split", _split_name(*predicates))


def slice_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return the rows at positions ``[start, end)`` with their ``row_position``. Defaults to the last 20%.

    Rows are deduplicated on ``order_cols``. Only the slice itself is sorted.
    """
    keys = materialize(df.select(*order_cols).distinct(), "keys")
    n_keys = keys.count()
    start = count_after_holdout(n_keys) if start is None else max(start, 0)
    end = n_keys if end is None else end
    sliced = df.filter(
        before_position(keys, end, n_keys) & ~before_position(keys, start, n_keys)
    )
    return add_row_numbers(
        sliced.dropDuplicates(list(order_cols)), order_cols, "row_position", start
    )


def random_split(
    df: DataFrame,
    unit_cols: Sequence[str],
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = 0.0,
    seed: int = SEED,
    *,
    among: Column | None = None,
) -> DataFrame:
    """Add a random ``split`` per sampling unit, such as a frame or track. Validation is a share of the non-test units.

    If ``among`` is given, only rows matching that predicate are reassigned; the rest keep their existing ``split``.
    """
    if among is None:
        return _draw(
            df,
            materialize(df.select(*unit_cols).distinct(), "units"),
            test_share,
            validation_share,
            seed,
        )
    units = materialize(df.filter(among).select(*unit_cols).distinct(), "units")
    assigned = _draw(
        df.withColumn("_kept", when(~among, col("split"))),
        units,
        test_share,
        validation_share,
        seed,
    )
    return assigned.withColumn("split", coalesce("_kept", "split")).drop("_kept")


def assign_unit_splits(
    df: DataFrame,
    unit_cols: Sequence[str],
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Return the same assignments as ``random_split``, with one row per sampling unit."""
    units = materialize(df.select(*unit_cols).distinct(), "units")
    return _draw(units, units, test_share, validation_share, seed)


def _draw(
    df: DataFrame,
    units: DataFrame,
    test_share: float,
    validation_share: float,
    seed: int,
) -> DataFrame:
    """Order the units pseudo-randomly by a seeded hash, then split by position to get exact sizes."""
    unit_hash = seeded_hash(seed, units.columns)
    split = ordered_split(
        units.withColumn("_draw", unit_hash),
        ("_draw", *units.columns),
        test_share,
        validation_share,
    )
    return df.withColumn("_draw", unit_hash).withColumn("split", split).drop("_draw")
