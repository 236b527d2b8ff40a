"""Profiling queries for urban frames and their turn labels."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators import profiling
from kinetrace.operators.profiling import (
    LABEL_COMPARISON_COLUMNS,
    CORRELATION_COLUMNS,
    NUMERIC_COLUMNS,
)
from kinetrace.operators.turns import label_turns
from kinetrace.plans import turns as jobs
from kinetrace.queries.sql_parts import (
    LABEL_COUNT_AGGS,
    LABELLED_FRAMES_SQL,
    TRACK_COLUMNS,
    finite_or_null_sql,
    unpivot_sql,
    pad_with_nulls_sql,
)
from kinetrace.queries.tables import urban_path, urban_tracks
from kinetrace.schemas import URBAN_SCHEMA
from kinetrace.sources.storage import materialize

_LABELLED_CTE = f"WITH labelled AS MATERIALIZED ({LABELLED_FRAMES_SQL})"


def recording_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and tracks per recording and overall."""
    return profiling.recording_overview(urban_tracks(spark, data_dir))


RECORDING_OVERVIEW_SQL = f"""
SELECT if(grouping(recording_id) = 1, 'all', 'recording') AS scope, recording_id,
    count(*) AS n_rows, count(DISTINCT ({TRACK_COLUMNS})) AS n_tracks
FROM urban_tracks GROUP BY ROLLUP (recording_id)
"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, omitting columns that have none."""
    return profiling.missing_counts(urban_tracks(spark, data_dir))


MISSING_VALUE_COUNTS_SQL = f"""
SELECT column_name, count(*) AS n_missing FROM ({unpivot_sql("urban_tracks", URBAN_SCHEMA.names)})
WHERE value IS NULL OR isnan(value) GROUP BY column_name
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column.

    The raw table is profiled without deduplication, so duplicate rows are included.
    """
    return profiling.describe_columns(urban_tracks(spark, data_dir), NUMERIC_COLUMNS)


_STATISTICS_AGGS = """avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max"""
_NUMERIC_VALUES_SQL = pad_with_nulls_sql(
    unpivot_sql("urban_tracks", NUMERIC_COLUMNS), NUMERIC_COLUMNS
)
DESCRIBE_COLUMNS_SQL = f"""
SELECT column_name, count(value) AS n_values, {_STATISTICS_AGGS}
FROM (SELECT column_name, {finite_or_null_sql(["value"])} FROM ({_NUMERIC_VALUES_SQL}))
GROUP BY column_name
"""


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column using approximate quartiles with up to 0.1% relative rank error.

    This avoids the extra passes that exact quartiles need on very large tables. All other statistics are exact.
    """
    return profiling.describe_columns(
        urban_tracks(spark, data_dir), NUMERIC_COLUMNS, exact=False
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of position, heading, velocity and acceleration.

    Each pair uses all rows where both values are present, regardless of missing values in other columns.
    """
    return profiling.correlation_matrix(
        urban_tracks(spark, data_dir), CORRELATION_COLUMNS
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM urban_tracks WHERE isfinite({a}) AND isfinite({b})
    """ for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)


def turn_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turn label's count and share, showing the class imbalance that training must correct for."""
    return profiling.label_distribution(label_turns(urban_tracks(spark, data_dir)))


TURN_LABEL_DISTRIBUTION_SQL = f"""
SELECT turn_label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({LABELLED_FRAMES_SQL}) GROUP BY turn_label
"""


def turn_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by recording and turn label."""
    return profiling.label_crosstab(
        label_turns(urban_tracks(spark, data_dir)), "recording_id"
    )


TURN_LABEL_CROSSTAB_SQL = f"SELECT recording_id, {LABEL_COUNT_AGGS} FROM ({LABELLED_FRAMES_SQL}) GROUP BY recording_id"


def statistics_by_turn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of heading change and body-frame velocities per turn label."""
    return profiling.statistics_by_label(
        label_turns(urban_tracks(spark, data_dir)), LABEL_COMPARISON_COLUMNS
    )


_COMPARISON_VALUES_SQL = unpivot_sql("labelled", LABEL_COMPARISON_COLUMNS, "turn_label")
STATISTICS_BY_TURN_LABEL_SQL = f"""
{_LABELLED_CTE}
SELECT column_name, turn_label, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std
FROM ({_COMPARISON_VALUES_SQL}) GROUP BY ALL
"""


def anova_by_turn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of heading change and each body-frame velocity across turn labels.

    A large F statistic indicates that a column separates the labels and is a useful model feature.
    """
    return profiling.anova_by_label(
        label_turns(urban_tracks(spark, data_dir)), LABEL_COMPARISON_COLUMNS
    )


# This closed-form p-value is valid only when all three labels are present.
ANOVA_BY_TURN_LABEL_SQL = f"""
{_LABELLED_CTE}
SELECT column_name, count(value) AS n_values, count(DISTINCT turn_label) FILTER (value IS NOT NULL)::INT AS n_groups,
    sum((group_mean - grand_mean) ** 2) FILTER (value IS NOT NULL) / nullif(n_groups - 1, 0)
        / nullif(sum((value - group_mean) ** 2), 0) * (n_values - n_groups) AS f_statistic,
    (1 + 2 * f_statistic / (n_values - 3)) ** (-(n_values - 3) / 2) AS p_value
FROM (
    SELECT *, avg(value) OVER (PARTITION BY column_name, turn_label) AS group_mean,
        avg(value) OVER (PARTITION BY column_name) AS grand_mean
    FROM ({pad_with_nulls_sql(_COMPARISON_VALUES_SQL, LABEL_COMPARISON_COLUMNS)}))
GROUP BY column_name
"""


def histograms_by_turn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of heading change and seven motion measures per turn label."""
    bins = {"heading_change": profiling.HEADING_CHANGE_BINS} | dict.fromkeys(
        CORRELATION_COLUMNS
    )
    labelled_df = label_turns(urban_tracks(spark, data_dir)).select("turn_label", *bins)
    return profiling.histograms_by_label(materialize(labelled_df, "labelled"), bins)


HISTOGRAMS_BY_TURN_LABEL_SQL = f"""
{_LABELLED_CTE},
measured AS (
    SELECT *, min(value) OVER c AS lo, max(value) OVER c AS hi,
        if(column_name = 'heading_change', 50, ceil(log2(count(*) OVER c)) + 1) AS k
    FROM ({unpivot_sql("labelled", ["heading_change", *CORRELATION_COLUMNS], "turn_label")})
    WHERE value IS NOT NULL WINDOW c AS (PARTITION BY column_name)),
binned AS (SELECT *, if(lo = hi, 0, least(floor(k * (value - lo) / (hi - lo)), k - 1))::INT AS bin FROM measured)
SELECT column_name, bin, turn_label, lo + bin * (hi - lo) / k AS lower_edge,
    lo + (bin + 1) * (hi - lo) / k AS upper_edge, count(*) AS n_rows
FROM binned GROUP BY ALL
"""


def turn_labels_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count turn labels in 20 time bins of roughly equal row count."""
    return profiling.labels_over_time(label_turns(urban_tracks(spark, data_dir)))


TURN_LABELS_OVER_TIME_SQL = f"""
{_LABELLED_CTE},
sorted AS (SELECT frame::DOUBLE AS frame, row_number() OVER (ORDER BY frame) - 1 AS place FROM labelled),
places AS (SELECT i::INT AS bin, i * (SELECT max(place) FROM sorted) AS twentieths FROM range(21) t(i)),
edges AS (
    SELECT bin, a.frame + (b.frame - a.frame) * (twentieths % 20) / 20 AS edge
    FROM places JOIN sorted a ON a.place = twentieths // 20 JOIN sorted b ON b.place = (twentieths + 19) // 20),
bins AS (SELECT bin, edge AS lower_edge, lead(edge) OVER (ORDER BY bin) AS upper_edge FROM edges QUALIFY bin < 20)
SELECT bins.*, {LABEL_COUNT_AGGS}
FROM bins LEFT JOIN labelled ON (frame > lower_edge OR bin = 0) AND frame <= upper_edge GROUP BY ALL
"""


def turn_labels_over_time_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact turn label counts in 20 time bins whose edges have up to 0.1% relative rank error."""
    return profiling.labels_over_time(
        label_turns(urban_tracks(spark, data_dir)), exact=False
    )


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary report for turn-labelled frames, with one row per statistic."""
    return jobs.profile_report(spark, urban_path(data_dir))


_PROFILE_COLUMNS = (*NUMERIC_COLUMNS, "heading_change")
PROFILE_REPORT_SQL = f"""
{_LABELLED_CTE},
measured AS ({unpivot_sql("labelled", _PROFILE_COLUMNS)}),
size AS (SELECT count(*) AS n_rows, count(DISTINCT ({TRACK_COLUMNS})) AS n_tracks FROM labelled),
described AS (
    SELECT column_name, count(value)::DOUBLE AS count, {_STATISTICS_AGGS}
    FROM ({pad_with_nulls_sql("FROM measured", _PROFILE_COLUMNS)}) GROUP BY column_name)
SELECT 'overview' AS section, '' AS column_name, '' AS turn_label, statistic, value::DOUBLE AS value
FROM size UNPIVOT (value FOR statistic IN (n_rows, n_tracks))
UNION ALL SELECT 'describe', column_name, '', statistic, value
FROM described UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, std, min, p25, p50, p75, max))
UNION ALL SELECT 'missing', column_name, '', 'n_missing', count(*)
FROM measured WHERE value IS NULL GROUP BY column_name
UNION ALL SELECT 'by_label', column_name, turn_label, statistic, value
FROM ({STATISTICS_BY_TURN_LABEL_SQL}) UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, std))
UNION ALL SELECT 'anova', column_name, '', statistic, value
FROM ({ANOVA_BY_TURN_LABEL_SQL}) UNPIVOT INCLUDE NULLS (value FOR statistic IN (f_statistic, p_value))
"""
