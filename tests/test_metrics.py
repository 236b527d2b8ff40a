"""Tests for classification metrics, curves and class weights."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kinetrace.operators import curves, metrics, weights
from kinetrace.operators.ordering import RANGE
from kinetrace.plans import reports
from kinetrace.queries import evaluation
from kinetrace.queries.tables import table_path
from kinetrace.schemas import BINARY_SCORE_SCHEMA, CLASS_SCORE_SCHEMA
from kinetrace.sources.tables import read_csv
from tests.support import compute_roc_auc, assert_same_rows, run_sql


@pytest.fixture
def tied(spark):
    rows = [(1, "m", 0, 0.1), (2, "m", 0, 0.5), (3, "m", 1, 0.5), (4, "m", 1, 0.9)]
    return metrics.prepare_binary_scores(
        spark.createDataFrame(rows, BINARY_SCORE_SCHEMA)
    )


def test_score_at_threshold_predicts_negative_class(tied):
    cells = (
        metrics.confusion_matrix(metrics.confusion_counts(tied))
        .drop("model_name")
        .collect()
    )
    assert sorted(cells) == [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 1)]


def test_auc_gives_half_credit_for_tied_scores(tied):
    assert curves.roc_auc(curves.count_by_threshold(tied)).first().auc == 0.875


def test_auc_across_range_partitions_matches_rank_formula(spark):
    scored_df = spark.range(150_000).selectExpr(
        "'m' AS model_name", "sin(id) / 2 + 0.5 AS score"
    )
    scored_df = scored_df.selectExpr("*", "int(score + cos(1e6 * score) > 1) AS label")
    counts_df = curves.count_by_threshold(scored_df)
    assert counts_df.select(RANGE).distinct().count() > 4
    assert curves.roc_auc(counts_df).first().auc == pytest.approx(
        compute_roc_auc(scored_df.toArrow().to_pandas()), abs=1e-12
    )


def test_auc_does_not_overflow_on_large_counts(spark):
    schema = f"model_name string, threshold double, positives bigint, negatives bigint, {RANGE} int"
    counts_df = spark.createDataFrame(
        [("m", 0.9, 3 * 10**12, 10**12, 0), ("m", 0.1, 10**12, 3 * 10**12, 1)], schema
    )
    assert curves.roc_auc(counts_df).first().auc == pytest.approx(0.75)


def test_class_weights():
    assert weights.balanced_weights({0: 8, 1: 2}) == {0: 0.625, 1: 2.5}
    assert weights.positive_weights({0: 8, 1: 2}) == {0: 1, 1: 2.5}
    assert weights.positive_weights({0: 8}) == {0: 1, 1: 1}


def max_tpr_at_fpr(scored_pdf: pd.DataFrame, max_fpr: float) -> float:
    """Return the highest true positive rate among thresholds with a false positive rate of at most `max_fpr`."""
    thresholds = np.unique(scored_pdf["score"])
    negatives, positives = (
        np.sort(scored_pdf["score"][scored_pdf["label"] == label]) for label in (0, 1)
    )
    fpr, tpr = (
        1 - np.searchsorted(scores, thresholds) / len(scores)
        for scores in (negatives, positives)
    )
    return tpr[fpr <= max_fpr].max(initial=0)


def test_approx_roc_curve_matches_exact_within_tolerance(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.1).astype(int)
    scores = 1 / (1 + np.exp(-rng.normal(labels * 1.5)))
    model_scores = {
        "smooth": scores,
        "tied": scores.round(1),
        "constant": scores * 0,
        "tiny": scores * 1e-12,
    }
    score_pdfs = {
        name: pd.DataFrame({"model_name": name, "label": labels, "score": score})
        for name, score in model_scores.items()
    }
    score_pdfs["few"] = pd.DataFrame(
        {
            "model_name": "few",
            "label": [0, 1, 0, 1, 0],
            "score": [0.1, 0.2, 0.3, 0.4, 0.4],
        }
    )
    single_class_pdf = score_pdfs["few"].assign(model_name="one-sided", label=1)

    scored_df = spark.createDataFrame(
        pa.table(pd.concat([*score_pdfs.values(), single_class_pdf]))
    )
    roc_pdf = curves.approx_roc_curve(scored_df).toPandas()
    assert set(roc_pdf["model_name"]) == set(score_pdfs)
    for name, curve in roc_pdf.sort_values("step").groupby("model_name"):
        assert list(curve["step"]) == list(range(101))
        assert curve["true_positive_rate"].is_monotonic_increasing
        assert curve["auc"].unique() == pytest.approx(
            [compute_roc_auc(score_pdfs[name])], abs=0.002
        )
        for point in curve.iloc[[0, 1, 2, 10, 33, 34, 50, 67, 99, 100]].itertuples():
            low, high = (
                max_tpr_at_fpr(score_pdfs[name], point.false_positive_rate + tol) + tol
                for tol in (-0.002, 0.002)
            )
            assert low <= point.true_positive_rate <= high


def test_compare_models_writes_reports_for_each_model(spark, odd_dir, output):
    reports.compare_models(spark, table_path(odd_dir, "binary_scores"), output)
    assert_same_rows(
        read_csv(spark, f"{output}/confusion_matrix"),
        run_sql(evaluation.CONFUSION_MATRIX_SQL, odd_dir),
    )
    assert_same_rows(
        read_csv(spark, f"{output}/class_report"),
        run_sql(evaluation.CLASSIFICATION_REPORT_SQL, odd_dir),
    )


def test_multiclass_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "m", 0, [0.8, 0.1, 0.1]),
        (2, "m", 1, [0.4, 0.4, 0.2]),
        (3, "m", 2, [0.0, 1.0, 0.0]),
        (4, "m", 3, [1.0]),
    ]
    scored_df = metrics.prepare_class_scores(
        spark.createDataFrame(rows, CLASS_SCORE_SCHEMA)
    )
    actual = metrics.multiclass_metrics(scored_df).first()
    assert actual[1:] == pytest.approx(
        (3, 1 / 3, -np.log([0.8, 0.4, 1e-7]).mean(), 1 / 2, 1 / 3, 0.4), rel=1e-6
    )


def test_approx_roc_query_returns_101_monotonic_points_and_near_exact_auc(
    spark, data_dir
):
    exact_aucs = {
        row.model_name: row.auc for row in evaluation.roc_auc(spark, data_dir).collect()
    }
    for name, curve in (
        evaluation.roc_curve_approx(spark, data_dir)
        .orderBy("step")
        .toPandas()
        .groupby("model_name")
    ):
        assert (
            curve["step"].tolist() == list(range(101))
            and curve["true_positive_rate"].is_monotonic_increasing
        )
        assert curve["auc"].to_numpy() == pytest.approx(exact_aucs.pop(name), abs=0.002)
    assert not exact_aucs
