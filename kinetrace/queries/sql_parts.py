"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable, Sequence

from kinetrace.schemas import URBAN_MEASURES

TRACK_COLUMNS = "recording_id, track_id"
FRAME_COLUMNS = "recording_id, track_id, frame"
TRACK_WINDOW_CLAUSE = "WINDOW w AS (PARTITION BY recording_id, track_id ORDER BY frame)"
RECORDING_SPLIT_EXPR = "CASE WHEN abs(recording_id % 10) IN (0, 5, 6) THEN 'test' ELSE 'train' END AS split"
TURN_LABEL_EXPR = """
    CASE WHEN heading_change > 10 THEN 'left_turn' WHEN heading_change < -10 THEN 'right_turn' ELSE 'straight' END
        AS turn_label,
    (abs(heading_change) > 10)::INT AS turn_binary"""


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``#`` with the column name, and join the results."""
    return separator.join(template.replace("#", name) for name in columns)


def finite_or_null_sql(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return render_per_column("CASE WHEN isfinite(#) THEN # END AS #", columns)


def unpivot_sql(
    source: str, columns: Iterable[str], passthrough_columns: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` of ``source`` to long format, including nulls."""
    return render_per_column(
        f"SELECT '#' AS column_name, #::DOUBLE AS value, {passthrough_columns} FROM {source}",
        columns,
        " UNION ALL ",
    )


def pad_with_nulls_sql(values_sql: str, columns: Iterable[str]) -> str:
    """Append one null row per column to a long-format query, so columns with no rows still form a group."""
    return f"({values_sql}) UNION ALL BY NAME SELECT unnest({list(columns)}) AS column_name"


def scaled(
    source: str,
    passthrough_columns: str,
    columns: Sequence[str],
    centre_expr: str,
    scale_expr: str,
    fit_condition: str,
) -> str:
    """Build SQL that centres and scales ``columns`` using statistics from the rows matching ``fit_condition``."""
    return f"""
    WITH unscaled AS MATERIALIZED ({source}),
    fit AS (
        SELECT {render_per_column(f"{centre_expr} AS #_centre, coalesce(nullif({scale_expr}, 0), 1) AS #_spread", columns)}
        FROM unscaled WHERE {fit_condition})
    SELECT {passthrough_columns}, {render_per_column("(# - (SELECT #_centre FROM fit)) / (SELECT #_spread FROM fit) AS #", columns)} FROM unscaled
    """


def robust_scaling_sql(
    source: str,
    passthrough_columns: str,
    columns: Sequence[str],
    fit_condition: str = "split = 'train'",
) -> str:
    """Build SQL that centres ``columns`` on the median and scales them by the interquartile range."""
    iqr_expr = "quantile_cont(#, 0.75) - quantile_cont(#, 0.25)"
    return scaled(
        source,
        passthrough_columns,
        columns,
        "quantile_cont(#, 0.5)",
        iqr_expr,
        fit_condition,
    )


LABEL_COUNT_AGGS = render_per_column(
    "count(*) FILTER (turn_label = '#') AS #", ("left_turn", "right_turn", "straight")
)
DISTINCT_FRAMES_SQL = f"SELECT DISTINCT ON ({FRAME_COLUMNS}) * FROM urban_tracks"
FINITE_FRAMES_SQL = f"SELECT * REPLACE ({finite_or_null_sql(URBAN_MEASURES)}) FROM ({DISTINCT_FRAMES_SQL})"
LABELLED_FRAMES_SQL = f"""
SELECT *, {TURN_LABEL_EXPR}
FROM (SELECT *, coalesce(heading - lag(heading) OVER w, 0) AS heading_change FROM ({FINITE_FRAMES_SQL}) {TRACK_WINDOW_CLAUSE})
"""
