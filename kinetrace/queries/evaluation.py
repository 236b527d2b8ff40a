"""Queries that evaluate the models in the score logs.

Logged rows are deduplicated, and kept only if the label is a valid class and all probabilities are in [0, 1].
"""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators import curves, metrics
from kinetrace.plans import reports
from kinetrace.queries.sql_parts import render_per_column
from kinetrace.queries.tables import table_path
from kinetrace.sources.storage import new_scratch_path
from kinetrace.sources.tables import read_binary_scores, read_class_scores


def _load_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.prepare_binary_scores(
        read_binary_scores(spark, table_path(data_dir, "binary_scores"))
    )


# Filter NaN explicitly: DuckDB may evaluate the range predicate from Parquet statistics, which ignore NaN.
_BINARY_SCORES_SQL = """
SELECT DISTINCT *, (score > 0.5)::INT AS prediction, if(true_label = 1, score, 1 - score) AS p
FROM binary_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
"""


def _load_multiclass_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.prepare_class_scores(
        read_class_scores(spark, table_path(data_dir, "class_scores"))
    )


_MULTICLASS_SCORES_SQL = """
SELECT DISTINCT *, list_position(probabilities, list_max(probabilities)) - 1 AS prediction,
    probabilities[true_label + 1] AS p
FROM class_scores
WHERE true_label BETWEEN 0 AND len(probabilities) - 1
    AND len([x FOR x IN probabilities IF x BETWEEN 0 AND 1]) = len(probabilities)
"""
_ACCURACY_AND_LOSS_AGGS = """count(*) AS n_rows, avg((prediction = true_label)::INT) AS accuracy,
    avg(-ln(greatest(1e-7, least(p, 1 - 1e-7)))) AS log_loss"""


def _build_confusion_matrix_sql(scores_sql: str) -> str:
    return f"""
    WITH scored AS ({scores_sql}),
    classes AS (SELECT DISTINCT model_name, unnest([true_label, prediction]) AS class FROM scored),
    cells AS (
        SELECT model_name, a.class AS true_label, b.class AS prediction
        FROM classes a JOIN classes b USING (model_name))
    SELECT cells.*, count(sample_id) AS n_rows
    FROM cells LEFT JOIN scored USING (model_name, true_label, prediction) GROUP BY ALL
    """


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each binary model."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_load_binary_scores(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = _build_confusion_matrix_sql(_BINARY_SCORES_SQL)


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each lane model, using the most probable class as the prediction."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_load_multiclass_scores(spark, data_dir))
    )


MULTICLASS_CONFUSION_SQL = _build_confusion_matrix_sql(_MULTICLASS_SCORES_SQL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return metrics.classification_report(
        metrics.confusion_counts(_load_binary_scores(spark, data_dir))
    )


_METRIC_COLUMNS = ('"precision"', "recall", "f1")
CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT model_name, true_label::VARCHAR AS entry,
        coalesce(n_rows / nullif(predicted, 0), 0) AS "precision", coalesce(n_rows / nullif(actual, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, actual::BIGINT AS support
    FROM (
        SELECT *, sum(n_rows) OVER (PARTITION BY model_name, prediction) AS predicted,
            sum(n_rows) OVER (PARTITION BY model_name, true_label) AS actual
        FROM ({CONFUSION_MATRIX_SQL}))
    WHERE true_label = prediction)
SELECT * FROM classes
UNION ALL SELECT model_name, 'macro', {render_per_column("avg(#)", _METRIC_COLUMNS)}, sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', {render_per_column("sum(# * support) / sum(support)", _METRIC_COLUMNS)}, sum(support)::BIGINT
FROM classes GROUP BY model_name
"""


def accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary model's accuracy and mean cross-entropy."""
    return metrics.accuracy_and_loss(_load_binary_scores(spark, data_dir))


ACCURACY_AND_LOSS_SQL = f"SELECT model_name, {_ACCURACY_AND_LOSS_AGGS} FROM ({_BINARY_SCORES_SQL}) GROUP BY model_name"


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane model's accuracy, cross-entropy and thresholded micro-averaged precision, recall and F1."""
    return metrics.multiclass_metrics(_load_multiclass_scores(spark, data_dir))


MULTICLASS_METRICS_SQL = f"""
SELECT model_name, {_ACCURACY_AND_LOSS_AGGS},
    count(*) FILTER (p > 0.5) / (sum(len([x FOR x IN probabilities IF x > 0.5])) + 1e-7) AS "precision",
    count(*) FILTER (p > 0.5) / (count(*) + 1e-7) AS recall,
    2 * "precision" * recall / ("precision" + recall + 1e-7) AS f1
FROM ({_MULTICLASS_SCORES_SQL}) GROUP BY model_name
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary model's false and true positive rates at every distinct score threshold."""
    return curves.roc_curve(
        curves.count_by_threshold(_load_binary_scores(spark, data_dir))
    )


_CURVE_POINTS_SQL = f"""
SELECT model_name, threshold, pos, neg, row_number() OVER w - 1 AS point_no,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    nullif(sum(pos) OVER m, 0) AS all_pos, nullif(sum(neg) OVER m, 0) AS all_neg
FROM (
    SELECT model_name, score AS threshold, sum(true_label) AS pos, sum(1 - true_label) AS neg
    FROM ({_BINARY_SCORES_SQL}) GROUP BY ALL
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM ({_BINARY_SCORES_SQL}))
WINDOW m AS (PARTITION BY model_name), w AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
"""
ROC_CURVE_SQL = f"""
SELECT model_name, point_no, threshold, fp / all_neg AS false_positive_rate, tp / all_pos AS true_positive_rate
FROM ({_CURVE_POINTS_SQL})
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary model's precision and recall at every distinct score threshold."""
    return curves.precision_recall_curve(
        curves.count_by_threshold(_load_binary_scores(spark, data_dir))
    )


PRECISION_RECALL_CURVE_SQL = f"""
SELECT model_name, point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) AS "precision",
    if(point_no = 0, 0, tp / all_pos) AS recall
FROM ({_CURVE_POINTS_SQL})
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each binary model's ROC curve."""
    return curves.roc_auc(
        curves.count_by_threshold(_load_binary_scores(spark, data_dir))
    )


ROC_AUC_SQL = f"""
SELECT model_name, count(*) FILTER (true_label = 1) AS n_positive, count(*) FILTER (true_label = 0) AS n_negative,
    (sum(mid_rank * true_label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM ({_BINARY_SCORES_SQL}) WINDOW w AS (PARTITION BY model_name ORDER BY score))
GROUP BY model_name
"""


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point ROC curve and an approximate AUC for each binary model.

    The exact curve has one point per distinct score. This approximation is small enough to plot at any data
    volume and is within 0.001 of the exact curve.
    """
    return curves.approx_roc_curve(_load_binary_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all binary models, ranked by ROC AUC."""
    return reports.compare_models(
        spark,
        table_path(data_dir, "binary_scores"),
        new_scratch_path(spark, "comparison"),
    )


COMPARE_MODELS_SQL = f"""
SELECT model_name, count(*) AS n_rows, avg((prediction = true_label)::INT) AS accuracy,
    coalesce(avg(true_label) FILTER (prediction = 1), 0) AS "precision",
    coalesce(avg(prediction) FILTER (true_label = 1), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
    auc, (row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name))::INT AS model_rank
FROM ({_BINARY_SCORES_SQL}) JOIN ({ROC_AUC_SQL}) USING (model_name) GROUP BY model_name, auc
"""
