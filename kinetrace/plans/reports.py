"""Evaluation reports for training jobs, and model comparison from score logs."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinetrace.operators import curves, metrics
from kinetrace.session import run_concurrently
from kinetrace.sources.tables import Paths, read_binary_scores, write_csv

# Report builders keyed by output subdirectory and grouped by their input table.
_SCORE_REPORTS = {
    "accuracy_and_loss": metrics.accuracy_and_loss,
    "metrics": metrics.multiclass_metrics,
}
_CONFUSION_REPORTS = {
    "confusion_matrix": metrics.confusion_matrix,
    "class_report": metrics.classification_report,
}
_THRESHOLD_REPORTS = {
    "roc_curve": curves.roc_curve,
    "roc_auc": curves.roc_auc,
    "precision_recall_curve": curves.precision_recall_curve,
    "comparison": curves.compare_models,
}

CLASS_REPORTS = ("confusion_matrix", "class_report")
ROC_REPORTS = ("roc_curve", "roc_auc")


def union_model_scores(scores_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the scored rows of several models, adding ``model_name`` as the first column."""
    model_dfs = [
        df.select(lit(name).alias("model_name"), "*")
        for name, df in scores_by_model.items()
    ]
    return reduce(DataFrame.unionByName, model_dfs)


def write_reports(
    scored: DataFrame, output_path: str, *report_names: str
) -> dict[str, DataFrame]:
    """Compute the named reports from ``scored`` and write them concurrently as CSV tables under ``output_path``."""
    threshold_counts = (
        curves.count_by_threshold(scored)
        if _THRESHOLD_REPORTS.keys() & report_names
        else None
    )
    confusion_counts = (
        metrics.confusion_counts(scored)
        if threshold_counts is None
        else curves.confusion_from_thresholds(threshold_counts)
    )
    report_groups = (
        (_SCORE_REPORTS, scored),
        (_CONFUSION_REPORTS, confusion_counts),
        (_THRESHOLD_REPORTS, threshold_counts),
    )
    report_builders = {
        name: partial(builder, source)
        for builders, source in report_groups
        for name, builder in builders.items()
    }

    def write_report(name: str) -> DataFrame:
        return write_csv(report_builders[name](), f"{output_path}/{name}")

    return dict(
        zip(
            report_names,
            run_concurrently(
                scored.sparkSession,
                *[partial(write_report, name) for name in report_names],
            ),
        )
    )


def compare_models(
    spark: SparkSession, input_path: Paths, output_path: str
) -> DataFrame:
    """Rank the binary classifiers in a score log by ROC AUC and report their other metrics.

    Writes ``comparison`` and each model's ``confusion_matrix`` and ``class_report``.
    """
    scored = metrics.prepare_binary_scores(read_binary_scores(spark, input_path))
    return write_reports(scored, output_path, "comparison", *CLASS_REPORTS)[
        "comparison"
    ]
