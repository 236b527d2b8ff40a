"""Descriptive statistics and summary tables for exploratory plots. Non-finite values are ignored."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    get,
    isnull,
    least,
    lit,
    posexplode,
    signum,
    size,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from kinetrace.functions.numeric import (
    f_test_p_value,
    finite_or_null,
    is_finite,
    is_missing,
)
from kinetrace.operators.cleaning import nullify_non_finite
from kinetrace.operators.columns import unpivot_finite_values, summarise_columns
from kinetrace.operators.quantiles import quantiles
from kinetrace.operators.turns import TURN_LABELS
from kinetrace.schemas import TRACK_KEY, URBAN_MEASURES
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import create_small_df

NUMERIC_COLUMNS = ("frame", "track_lifetime", *URBAN_MEASURES)
CORRELATION_COLUMNS = (
    "x_center",
    "y_center",
    "heading",
    "x_velocity",
    "y_velocity",
    "x_acceleration",
    "y_acceleration",
)
LABEL_COMPARISON_COLUMNS = ("heading_change", "lon_velocity", "lat_velocity")

HEADING_CHANGE_BINS = 50
TIME_BINS = 20


def recording_overview(frames_df: DataFrame) -> DataFrame:
    """Count rows and tracks per recording, with a grand total row for all recordings."""
    tracks_df = frames_df.groupBy(*TRACK_KEY).count()
    count_exprs = coalesce(F.sum("count"), lit(0)).alias("n_rows"), count("*").alias(
        "n_tracks"
    )
    per_recording_df = (
        tracks_df.groupBy("recording_id")
        .agg(*count_exprs)
        .select(lit("recording").alias("scope"), "*")
    )
    return per_recording_df.unionByName(
        tracks_df.agg(lit("all").alias("scope"), *count_exprs), allowMissingColumns=True
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column, omitting columns that have none."""
    predicates = {
        name: is_missing(name) if dtype in ("float", "double") else isnull(name)
        for name, dtype in df.dtypes
    }
    counts_df = df.agg(
        *[count_if(predicate).alias(name) for name, predicate in predicates.items()]
    )
    return counts_df.unpivot([], df.columns, "column_name", "n_missing").filter(
        col("n_missing") > 0
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], *, exact: bool = True
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles. ``exact`` affects only the quartiles."""
    spark = df.sparkSession
    summaries, quartiles = run_concurrently(
        spark,
        lambda: summarise_columns(df, columns),
        lambda: quantiles(df, columns, exact=exact),
    )
    summary_rows = [
        (
            name,
            summary.n_values,
            summary.mean,
            summary.sample_std,
            summary.low,
            *(quartiles[name] or [None] * 3),
            summary.high,
        )
        for name, summary in summaries.items()
    ]
    stat_fields = [
        f"{name} double" for name in ("mean", "std", "min", "p25", "p50", "p75", "max")
    ]
    return create_small_df(
        spark,
        summary_rows,
        ", ".join(["column_name string", "n_values bigint", *stat_fields]),
    )


def _label_counts(label_col: str, classes: Sequence[str]) -> list[Column]:
    return [count_if(col(label_col) == value).alias(value) for value in classes]


def label_crosstab(
    df: DataFrame,
    group_col: str,
    label_col: str = "turn_label",
    classes: Sequence[str] = TURN_LABELS,
) -> DataFrame:
    """Return a crosstab with one row per value of ``group_col`` and one count column per class."""
    return df.groupBy(group_col).agg(*_label_counts(label_col, classes))


def label_distribution(
    df: DataFrame, label_col: str = "turn_label", classes: Sequence[str] = TURN_LABELS
) -> DataFrame:
    """Return the count and proportion of each class present in the data."""
    counts_df = df.agg(
        count(label_col).alias("total"), *_label_counts(label_col, classes)
    )
    observed_df = counts_df.unpivot("total", list(classes), label_col, "n_rows").filter(
        col("n_rows") > 0
    )
    return observed_df.select(
        label_col, "n_rows", (col("n_rows") / col("total")).alias("share")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using pairwise-complete rows."""
    pairs = list(combinations_with_replacement(columns, 2))
    left_values, right_values = (
        array([col(name).cast("double") for name in side]) for side in zip(*pairs)
    )
    exploded_df = df.withColumn("seconds", right_values).select(
        posexplode(left_values).alias("pair", "a"), "seconds"
    )
    complete_df = exploded_df.withColumn("b", get("seconds", col("pair"))).filter(
        is_finite("a") & is_finite("b")
    )

    # Rounding error can give a constant column a tiny non-zero variance, so compare min and max instead.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    pair_stats_df = complete_df.groupBy("pair").agg(
        count("*").alias("n_rows"), when(both_vary, coefficient).alias("r")
    )

    symmetric_pairs = {
        (pair_index, *names)
        for pair_index, pair in enumerate(pairs)
        for names in (pair, pair[::-1])
    }
    pairs_df = create_small_df(
        df.sparkSession,
        sorted(symmetric_pairs),
        "pair int, column_a string, column_b string",
    )
    correlation = when(col("column_a") == col("column_b"), signum("r")).otherwise(
        col("r")
    )
    matrix_df = pairs_df.join(pair_stats_df, "pair", "left").na.fill({"n_rows": 0})
    return matrix_df.select(
        "column_a", "column_b", "n_rows", correlation.alias("correlation")
    )


def _group_moments(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    return (
        df.withColumns({name: finite_or_null(name).cast("double") for name in columns})
        .unpivot(label_col, list(columns), "column_name", "value")
        .groupBy("column_name", label_col)
        .agg(
            count("value").alias("n_values"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
    )


def statistics_by_label(
    df: DataFrame, columns: Sequence[str], label_col: str = "turn_label"
) -> DataFrame:
    """Compute each column's count, mean and sample standard deviation per observed label."""
    return _group_moments(df, columns, label_col).drop("varies")


def anova_by_label(
    df: DataFrame, columns: Sequence[str], label_col: str = "turn_label"
) -> DataFrame:
    """Run a one-way ANOVA per column. The result is undefined with fewer than two groups or no within-group variance."""
    group_stats_df = _group_moments(df, columns, label_col).filter(col("n_values") > 0)
    pooled_df = group_stats_df.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        count("*").cast("int").alias("n_groups"),
        (F.sum(col("n_values") * col("mean")) / F.sum("n_values")).alias("grand_mean"),
        F.sum(when(col("varies"), (col("n_values") - 1) * col("std") ** 2)).alias(
            "within"
        ),
        collect_list(struct("n_values", "mean")).alias("one_per_label"),
    )
    ss_between = aggregate(
        "one_per_label",
        lit(0.0),
        lambda acc, group: acc
        + group["n_values"] * (group["mean"] - col("grand_mean")) ** 2,
    )
    dof_between = col("n_groups") - 1
    dof_within = col("n_values") - col("n_groups")
    f_statistic = try_divide(
        try_divide(ss_between, dof_between), try_divide("within", dof_within)
    )

    column_names_df = create_small_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    anova_df = column_names_df.join(pooled_df, "column_name", "left").na.fill(
        {"n_values": 0, "n_groups": 0}
    )
    anova_df = anova_df.select(
        "column_name", "n_values", "n_groups", f_statistic.alias("f_statistic")
    )
    return anova_df.withColumn(
        "p_value", f_test_p_value(col("f_statistic"), dof_between, dof_within)
    )


def _sturges_bins(n_values: int) -> int:
    """Return the bin count given by Sturges' rule: ``ceil(log2(n_values)) + 1``."""
    return (n_values - 1).bit_length() + 1


def histograms_by_label(
    df: DataFrame, bins: Mapping[str, int | None], label_col: str = "turn_label"
) -> DataFrame:
    """Compute per-label histograms over shared equal-width bins. A bin count of None selects Sturges' rule."""
    bin_specs = [
        (
            column_index,
            name,
            bins[name] or _sturges_bins(summary.n_values),
            summary.low,
            summary.high,
        )
        for column_index, (name, summary) in enumerate(
            summarise_columns(df, list(bins)).items()
        )
    ]
    schema = "column int, column_name string, n_bins int, low double, high double"
    bin_specs_df = broadcast(create_small_df(df.sparkSession, bin_specs, schema))

    values_df = unpivot_finite_values(df, list(bins), label_col)
    n_bins = col("n_bins")
    low = col("low")
    value_range = col("high") - col("low")
    bin_position = coalesce(
        try_divide(n_bins * (col("value") - low), value_range), lit(0.0)
    )
    binned_df = values_df.join(bin_specs_df, "column").withColumn(
        "bin", least(bin_position, n_bins - 1.0).cast("int")
    )
    counts_df = binned_df.groupBy("column", "bin", label_col).agg(
        count("*").alias("n_rows")
    )
    return counts_df.join(bin_specs_df, "column").select(
        "column_name",
        "bin",
        label_col,
        (low + col("bin") * value_range / n_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * value_range / n_bins).alias("upper_edge"),
        "n_rows",
    )


def labels_over_time(
    df: DataFrame,
    n_bins: int = TIME_BINS,
    *,
    exact: bool = True,
    label_col: str = "turn_label",
    classes: Sequence[str] = TURN_LABELS,
) -> DataFrame:
    """Count labels in roughly equal-frequency frame bins. Bins include their upper edge, so no frame is split."""
    per_frame_df = materialize(
        label_crosstab(df, "frame", label_col, classes), "labels-per-frame"
    )
    probabilities = [Fraction(edge_index, n_bins) for edge_index in range(n_bins + 1)]
    n_rows = sum(col(name) for name in classes)
    edges = (
        quantiles(
            per_frame_df, ["frame"], probabilities, exact=exact, frequency=n_rows
        )["frame"]
        or []
    )
    bins_df = create_small_df(
        df.sparkSession,
        zip(range(n_bins), edges, edges[1:]),
        "bin int, lower_edge double, upper_edge double",
    )
    bin_index = size(
        F.filter(
            lit(edges[1:-1]).cast("array<double>"), lambda edge: edge < col("frame")
        )
    )
    counts_df = per_frame_df.groupBy(bin_index.alias("bin")).agg(
        *[F.sum(name).alias(name) for name in classes]
    )
    return bins_df.join(counts_df, "bin", "left").na.fill(0, list(classes))


def _unpivot_report_section(
    section: str, df: DataFrame, stat_cols: Sequence[str]
) -> DataFrame:
    id_cols = ["section", "column_name", "turn_label"]
    df = df.withColumns(
        {"section": lit(section)}
        | {name: lit("") for name in id_cols[1:] if name not in df.columns}
    )
    wide_df = df.select(*id_cols, *[col(name).cast("double") for name in stat_cols])
    return wide_df.unpivot(id_cols, list(stat_cols), "statistic", "value")


def profile_report(labelled: DataFrame) -> DataFrame:
    """Build a long-format report of dataset size, column statistics, missing values, per-label statistics and ANOVA."""
    columns = [*NUMERIC_COLUMNS, "heading_change"]
    overview_df = recording_overview(labelled).filter(col("scope") == "all")
    summary_df = describe_columns(labelled, columns).withColumnRenamed(
        "n_values", "count"
    )
    sections = [
        _unpivot_report_section("overview", overview_df, ["n_rows", "n_tracks"]),
        _unpivot_report_section("describe", summary_df, summary_df.columns[1:]),
        _unpivot_report_section(
            "missing",
            missing_counts(nullify_non_finite(labelled.select(columns), columns)),
            ["n_missing"],
        ),
        _unpivot_report_section(
            "by_label",
            statistics_by_label(labelled, LABEL_COMPARISON_COLUMNS),
            ["mean", "std"],
        ),
        _unpivot_report_section(
            "anova",
            anova_by_label(labelled, LABEL_COMPARISON_COLUMNS),
            ["f_statistic", "p_value"],
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
