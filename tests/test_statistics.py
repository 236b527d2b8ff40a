"""Tests for quantiles, scalers and profiling against NumPy and hand-computed results."""

from fractions import Fraction
from math import ceil, floor, inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from kinetrace.operators import profiling, scaling
from kinetrace.operators.quantiles import COLUMNS_PER_SCAN, QUARTILES, quantiles
from kinetrace.plans import features as feature_jobs
from kinetrace.queries import features as feature_queries
from kinetrace.queries import profiling as profiling_queries
from kinetrace.queries.tables import urban_path, urban_tracks
from kinetrace.queries.turns import LABEL_TURNS_SQL
from tests.support import column, frames, run_sql, track

FRACTIONS = (Fraction(0), Fraction(1, 20), *QUARTILES, Fraction(1))


@pytest.fixture(scope="module")
def spreads():
    """Return columns whose distributions are edge cases for equal-width binning."""
    rng, size = np.random.default_rng(0), 90_001
    return {
        "normal": rng.normal(size=size),
        "huddled": 1e9 + rng.random(size) * 1e-3,
        "huddled_with_outlier": np.append(1000 + rng.random(size - 1) * 1e-9, 1001),
        "vast": rng.choice([-1, 1], size) * 10 ** rng.uniform(-320, 308, size),
        "tied": rng.choice([0.0, -0.0, 1.0, nan, inf], size),
    }


def assert_near_rank(value: float, values, fraction: float) -> None:
    sorted_values = np.sort(values[np.isfinite(values)])
    max_rank = len(sorted_values) - 1
    low = max(floor((fraction - 0.001) * max_rank), 0)
    high = min(ceil((fraction + 0.001) * max_rank), max_rank)
    assert sorted_values[low] - 1e-12 <= value <= sorted_values[high] + 1e-12


def test_exact_quantiles_match_numpy(spark, spreads):
    actual = quantiles(
        spark.createDataFrame(pa.table(spreads)), list(spreads), FRACTIONS
    )
    for name, values in spreads.items():
        assert actual[name] == list(
            np.quantile(values[np.isfinite(values)], np.array(FRACTIONS, float))
        ), name


def test_quantiles_handle_columns_across_multiple_scans(spark):
    values = np.random.default_rng(0).normal(100, size=(2 * COLUMNS_PER_SCAN + 1, 501))
    names = [f"c{i}" for i in range(len(values))]
    actual = quantiles(spark.createDataFrame(pa.table(list(values), names)), names)
    assert (
        list(actual.values())
        == np.quantile(values, [0.25, 0.5, 0.75], axis=1).T.tolist()
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, spreads):
    actual = quantiles(
        spark.createDataFrame(pa.table(spreads)), list(spreads), FRACTIONS, exact=False
    )
    for name, values in spreads.items():
        assert actual[name] == sorted(actual[name])
        assert [actual[name][0], actual[name][-1]] == list(
            np.sort(values[np.isfinite(values)])[[0, -1]]
        )
        for value, fraction in zip(actual[name], FRACTIONS):
            assert_near_rank(value, values, float(fraction))


def test_quantiles_apply_frequency_weights(spark):
    counts_df = spark.createDataFrame([(1.0, 3), (5.0, 1)], "value double, n bigint")
    assert quantiles(counts_df, ["value"], frequency=col("n")) == {"value": [1, 1, 2]}


@pytest.mark.parametrize(
    ("fit", "expected"),
    [
        (scaling.fit_standard_scaler, (4.25, 3.49106)),
        (scaling.fit_robust_scaler, (3, 3.75)),
        (scaling.fit_minmax_scaler, (1, 9)),
    ],
)
def test_scalers_fit_finite_values_and_round_trip(spark, output, fit, expected):
    df = frames(spark, track(heading=[1, 2, 4, 10, inf, nan], x_center=[0.1] * 6))
    scaler = fit(df, ["heading", "x_center", "y_center"])
    assert scaler.statistics["heading"] == pytest.approx(expected, abs=1e-5)

    scaler.save(spark, output)
    reloaded = scaling.Scaler.load(spark, output)
    assert reloaded == scaler
    assert set(reloaded.transform(df).select("x_center", "y_center").collect()) == {
        (0, None)
    }


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        ([(1, 2, 3), (2, 3, 4), (6, 7, 8)], (21, 0.001953125)),
        ([(0, 2), (2, 4)], (2, 1 - 0.5**0.5)),
        ([(0.1, 0.1, 0.1), (0.7, 0.7)], (None, None)),
        ([(1, 2, 3)], (None, None)),
    ],
)
def test_analysis_of_variance(spark, groups, expected):
    values = [
        (str(label), float(value))
        for label, group in enumerate(groups)
        for value in group
    ]
    result = profiling.anova_by_label(
        spark.createDataFrame(values, "turn_label string, x double"), ["x"]
    ).first()
    assert (result.f_statistic, result.p_value) == pytest.approx(expected)


def test_approximate_profile_is_exact_except_for_quartiles(spark, data_dir):
    actual = (
        profiling_queries.describe_columns_approx(spark, data_dir)
        .toPandas()
        .set_index("column_name")
    )
    exact = (
        run_sql(profiling_queries.DESCRIBE_COLUMNS_SQL, data_dir)
        .to_pandas()
        .set_index("column_name")
    )
    stat_columns = ["n_values", "mean", "std", "min", "max"]
    assert actual[stat_columns].to_numpy() == pytest.approx(
        exact.loc[actual.index, stat_columns].to_numpy()
    )
    raw_pdf = urban_tracks(spark, data_dir).toPandas()
    for name, row in actual.iterrows():
        for percentile in (25, 50, 75):
            assert_near_rank(
                row[f"p{percentile}"], raw_pdf[name].to_numpy(float), percentile / 100
            )


def test_approximate_time_bins_have_exact_counts(spark, data_dir):
    bins = (
        profiling_queries.turn_labels_over_time_approx(spark, data_dir)
        .orderBy("bin")
        .toPandas()
    )
    labels_pdf = run_sql(LABEL_TURNS_SQL, data_dir).to_pandas()
    inner_edges = bins["upper_edge"].to_numpy()[:-1]
    assert list(bins["lower_edge"]) == [labels_pdf["frame"].min(), *inner_edges]
    assert bins["upper_edge"].iloc[-1] == labels_pdf["frame"].max()
    for i, edge in enumerate(inner_edges, 1):
        assert_near_rank(edge, labels_pdf["frame"].to_numpy(), i / 20)
    for label, group in labels_pdf.groupby("turn_label"):
        assert list(bins[label]) == list(
            np.bincount(np.searchsorted(inner_edges, group["frame"]), minlength=20)
        )


def test_approximate_scaler_uses_reported_quartiles(spark, data_dir, output):
    fit_stats = feature_jobs.robust_scale_approx(
        spark, urban_path(data_dir), output
    ).collect()
    raw_pdf = run_sql(
        f"{feature_queries.KINEMATIC_FEATURES_SQL} ORDER BY 1, 2, 3", data_dir
    ).to_pandas()
    scaled_df = spark.read.parquet(f"{output}/scaled")
    scaler = scaling.Scaler.load(spark, f"{output}/scaler")
    assert len(fit_stats) == 6
    for name, n_values, *quartiles, scale in fit_stats:
        assert n_values == raw_pdf[name].count()
        assert (
            scaler.statistics[name]
            == (quartiles[1], scale)
            == (quartiles[1], (quartiles[2] - quartiles[0]) or 1)
        )
        for value, fraction in zip(quartiles, QUARTILES):
            assert_near_rank(value, raw_pdf[name].to_numpy(), float(fraction))
        expected = (raw_pdf[name] - quartiles[1]) / scale
        np.testing.assert_allclose(
            np.array(column(scaled_df, name), float), expected, atol=1e-9
        )


def test_standard_scaler_handles_extreme_outlier(spark):
    df = frames(spark, track(x_center=[0.0, 0.0, 0.0, 0.0, 1e200]))
    scaled_df = scaling.fit_standard_scaler(df, ["x_center"]).transform(df)
    assert column(scaled_df, "x_center") == pytest.approx([-0.5, -0.5, -0.5, -0.5, 2])


def test_correlations_use_pairwise_complete_rows(spark):
    df = frames(
        spark,
        track(
            x_center=[1.0, 2.0, 3.0, 9.0],
            y_center=[1.0, 3.0, 2.0, inf],
            heading=[5.0] * 4,
        ),
    )
    matrix_df = profiling.correlation_matrix(df, ["x_center", "y_center", "heading"])
    actual = {(a, b): tuple(stats) for a, b, *stats in matrix_df.collect()}
    assert len(actual) == 9
    assert (
        actual["x_center", "y_center"]
        == actual["y_center", "x_center"]
        == pytest.approx((3, 0.5))
    )
    assert actual["x_center", "x_center"] == pytest.approx((4, 1))
    assert actual["x_center", "heading"] == (4, None)


def test_histograms_share_bins_across_labels_and_include_max_in_last_bin(spark):
    values = [
        (0.0, "straight"),
        (1.9, "straight"),
        (2.0, "left_turn"),
        (6.0, "straight"),
        (None, "left_turn"),
    ]
    actual = profiling.histograms_by_label(
        spark.createDataFrame(values, "x double, turn_label string"), {"x": None}
    )
    assert sorted(actual.collect()) == [
        ("x", 0, "straight", 0, 2, 2),
        ("x", 1, "left_turn", 2, 4, 1),
        ("x", 2, "straight", 4, 6, 1),
    ]
