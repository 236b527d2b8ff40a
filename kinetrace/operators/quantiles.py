"""Exact and approximate quantiles for multiple columns at once.

Spark's ``percentile`` collects every distinct value in a single task, and ``percentile_approx`` merges
all partial sketches in a single task. This module instead counts values into ordered histogram cells,
and each subsequent pass splits only the cells that contain a target position. Exact quantiles take two
passes for millions of values and about three for a trillion. Approximate quantiles stop as soon as a
cell is small enough, which takes one or two passes at any scale.
"""

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log2,
    posexplode,
    signum,
    when,
)

from kinetrace.operators.columns import unpivot_finite_values
from kinetrace.sources.tables import create_small_df

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_TOLERANCE = Fraction(1, 1000)

CELLS_PER_OCTAVE = 64
CELLS_PER_SPLIT = 65_536

# The JVM does not JIT-compile methods over 8,000 bytes, and predicates for more columns would exceed that limit.
COLUMNS_PER_SCAN = 14

# Just below log2 of the smallest positive double.
_MIN_OCTAVE = -1075


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction] = QUARTILES,
    *,
    exact: bool = True,
    frequency: Column | None = None,
) -> dict[str, list[float] | None]:
    """Compute each column's quantiles over its finite values. Columns with no finite values map to None.

    An exact quantile ``q`` of ``n`` values is linearly interpolated at sorted position ``q * (n - 1)``.
    For pre-aggregated input, ``frequency`` is the number of values each row represents.
    """
    frequency = (lit(1) if frequency is None else frequency).alias("frequency")
    cells = _build_initial_cells(
        unpivot_finite_values(df, columns, frequency), probabilities
    )
    counts = {cell.column: cell.total for cell in cells}

    def has_converged(cell: Row) -> bool:
        return cell.low == cell.high or (
            not exact and cell.n - 1 <= RANK_TOLERANCE * (counts[cell.column] - 1)
        )

    values_by_position = {}
    while cells:
        for cell in filter(has_converged, cells):
            weight = Fraction(cell.position - cell.start, max(cell.n - 1, 1))
            values_by_position[cell.column, cell.position] = _interpolate(
                cell.low, cell.high, weight
            )
        cells = [cell for cell in cells if not has_converged(cell)]
        cells = cells and _split_cells(
            _filter_values_in_cells(df, columns, cells, frequency), cells
        )

    def compute_quantile(column_index: int, probability: Fraction) -> float:
        position = probability * (counts[column_index] - 1)
        return _interpolate(
            values_by_position[column_index, floor(position)],
            values_by_position[column_index, ceil(position)],
            position % 1,
        )

    return {
        name: (
            [
                compute_quantile(column_index, probability)
                for probability in probabilities
            ]
            if column_index in counts
            else None
        )
        for column_index, name in enumerate(columns)
    }


def _interpolate(low: float, high: float, weight: Fraction) -> float:
    """Interpolate linearly using exact arithmetic, so the result cannot overflow or fall outside the bounds."""
    return float(Fraction(low) + (Fraction(high) - Fraction(low)) * weight)


def _build_initial_cells(
    values_df: DataFrame, probabilities: Sequence[Fraction]
) -> list[Row]:
    """Bin values into log-scale cells, which need no prior knowledge of a column's range and are robust to outliers."""
    octaves = log2(F.abs("value")) - _MIN_OCTAVE
    cell_id = coalesce(F.floor(signum("value") * octaves * CELLS_PER_OCTAVE), lit(0))
    positions = [
        expr(f"((total - 1) * {q.numerator} + {rounding_offset}) div {q.denominator}")
        for q in probabilities
        for rounding_offset in (0, q.denominator - 1)
    ]
    cells_df = _count_by_cell(values_df.withColumn("start", lit(0)), cell_id)
    return _find_cells_for_positions(cells_df, array(positions))


def _filter_values_in_cells(
    df: DataFrame, columns: Sequence[str], cells: Sequence[Row], frequency: Column
) -> DataFrame:
    """Return the values within ``cells``. Other columns are pruned, and rows with no matching value are not exploded."""
    predicates = defaultdict(set)
    for cell in cells:
        predicates[cell.column].add(
            f"double(`{columns[cell.column]}`) BETWEEN {cell.low!r}D AND {cell.high!r}D"
        )

    def scan_columns(column_indices: list[int]) -> DataFrame:
        masked_exprs = [
            f"if({' OR '.join(sorted(predicates[index]))}, double(`{columns[index]}`), NULL)"
            for index in column_indices
        ]
        masked_df = df.select(
            frequency, expr(f"array({', '.join(masked_exprs)})").alias("values")
        )
        exploded_df = masked_df.select(
            "frequency",
            posexplode(when(array_max("values").isNotNull(), col("values"))),
        )
        column_index = lit(column_indices)[col("pos")].alias("column")
        return exploded_df.filter(col("col").isNotNull()).select(
            "frequency", column_index, col("col").alias("value")
        )

    scan_dfs = [
        scan_columns(list(predicates)[offset : offset + COLUMNS_PER_SCAN])
        for offset in range(0, len(predicates), COLUMNS_PER_SCAN)
    ]
    return reduce(DataFrame.union, scan_dfs)


def _split_cells(values_df: DataFrame, cells: Sequence[Row]) -> list[Row]:
    """Split cells into equal-width subcells, or into distinct values once they are small enough."""
    positions_by_cell = defaultdict(list)
    for cell in cells:
        positions_by_cell[cell.column, cell.start, cell.n, cell.low, cell.high].append(
            cell.position
        )
    # Small enough to broadcast: at most two cells per column and quantile.
    parents_df = broadcast(
        create_small_df(
            values_df.sparkSession,
            [(*parent, positions) for parent, positions in positions_by_cell.items()],
            "column int, start bigint, size bigint, least double, most double, positions array<bigint>",
        )
    )
    in_range_df = values_df.join(parents_df, "column").filter(
        col("value").between(col("least"), col("most"))
    )
    subcell_index = F.floor(
        (col("value") - col("least")) / (col("most") - col("least")) * CELLS_PER_SPLIT
    )
    cell = when(col("size") <= CELLS_PER_SPLIT, col("value")).otherwise(subcell_index)
    return _find_cells_for_positions(
        _count_by_cell(in_range_df, cell).join(parents_df, ["column", "start"]),
        col("positions"),
    )


def _count_by_cell(values_df: DataFrame, cell_id: Column) -> DataFrame:
    """Aggregate count, min and max per cell. ``start`` identifies the parent cell by its first sorted position."""
    return values_df.groupBy("column", "start", cell_id.alias("cell")).agg(
        F.sum("frequency").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_cells_for_positions(cells_df: DataFrame, positions: Column) -> list[Row]:
    """Collect the cell containing each target position, with ``start`` updated to that cell's first position."""
    parent_window = Window.partitionBy("column", "start")
    cell_start = (
        col("start") + F.sum("n").over(parent_window.orderBy("cell")) - col("n")
    )
    cells_df = cells_df.withColumns(
        {"total": F.sum("n").over(parent_window), "start": cell_start}
    )
    positions_in_cell = F.filter(
        array_distinct(positions),
        lambda p: (p >= col("start")) & (p < col("start") + col("n")),
    )
    return cells_df.select(
        "column",
        "total",
        "start",
        "n",
        "low",
        "high",
        explode(positions_in_cell).alias("position"),
    ).collect()
