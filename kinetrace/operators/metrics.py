"""Classification metrics.

Scored rows have a ``label`` and either ``score``, the probability of class 1, or
``probabilities``, one per class. ``by`` lists the grouping columns; each group is evaluated separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    forall,
    get,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from kinetrace.functions.arrays import DECISION_THRESHOLD, argmax, predicted_class
from kinetrace.functions.numeric import clip, safe_divide

# Guards against log(0) and division by zero.
EPSILON = 1e-7

MODEL_KEY = ("model_name",)

_SAMPLE_KEY = ["model_name", "sample_id"]


def prepare_binary_scores(log_df: DataFrame) -> DataFrame:
    """Filter a score log to rows with a valid label and score, deduplicate them and add ``prediction``."""
    valid_df = log_df.filter(
        col("true_label").isin(0, 1) & col("score").between(0.0, 1.0)
    )
    deduplicated_df = valid_df.dropDuplicates(_SAMPLE_KEY).withColumnRenamed(
        "true_label", "label"
    )
    return deduplicated_df.withColumn("prediction", predicted_class("score"))


def prepare_class_scores(log_df: DataFrame) -> DataFrame:
    """Filter a log to rows with valid probabilities and an in-range label, deduplicate them and add ``prediction``."""
    has_valid_probabilities = forall("probabilities", lambda p: p.between(0.0, 1.0))
    valid_df = log_df.filter(
        has_valid_probabilities
        & col("true_label").between(0, size("probabilities") - 1)
    )
    deduplicated_df = valid_df.dropDuplicates(_SAMPLE_KEY).withColumnRenamed(
        "true_label", "label"
    )
    return deduplicated_df.withColumn("prediction", argmax("probabilities"))


def confusion_counts(scored: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Count ``n_rows`` per observed label and prediction, the input to confusion matrices and reports."""
    return scored.groupBy(*by, "label", "prediction").agg(count("*").alias("n_rows"))


def confusion_matrix(counts: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Expand confusion counts to a square matrix over the observed classes, filling empty cells with 0."""
    # Each group collects one entry per matrix cell, regardless of how many rows were scored.
    matrices_df = counts.groupBy(*by).agg(
        map_from_entries(
            collect_list(struct(array("label", "prediction"), "n_rows"))
        ).alias("cells"),
        array_union(collect_set("label"), collect_set("prediction")).alias("classes"),
    )
    class_pairs_df = matrices_df.withColumn(
        "true_label", explode("classes")
    ).withColumn("prediction", explode("classes"))
    n_rows = coalesce(
        try_element_at("cells", array("true_label", "prediction")), lit(0)
    )
    return class_pairs_df.select(
        *by, "true_label", "prediction", n_rows.alias("n_rows")
    )


def precision_recall_f1(
    true_positives: Column, n_predicted: Column, support: Column
) -> list[Column]:
    """Compute precision, recall and F1 for one class from its counts, treating 0/0 as 0."""
    return [
        safe_divide(true_positives, n_predicted).alias("precision"),
        safe_divide(true_positives, support).alias("recall"),
        safe_divide(2 * true_positives, n_predicted + support).alias("f1"),
    ]


def class_metrics(
    counts: DataFrame, by: Sequence[str] = MODEL_KEY, *extra_aggs: Column
) -> DataFrame:
    """Compute precision, recall, F1 and support for each ``class_label`` that occurs as a label or prediction.

    ``extra_aggs`` are additional aggregates over the confusion matrix cells in the class's row or column.
    """
    cells_df = counts.withColumn(
        "class_label", explode(array_distinct(array("label", "prediction")))
    )
    is_actual = col("label") == col("class_label")
    is_predicted = col("prediction") == col("class_label")
    true_positives, n_predicted, support = (
        sum_where(condition)
        for condition in (is_actual & is_predicted, is_predicted, is_actual)
    )
    metrics = precision_recall_f1(true_positives, n_predicted, support)
    return cells_df.groupBy(*by, "class_label").agg(
        *metrics, support.alias("support"), *extra_aggs
    )


def sum_where(condition: Column, count_column: str = "n_rows") -> Column:
    """Build an aggregate that sums ``count_column`` over the rows matching ``condition``."""
    return F.sum(when(condition, col(count_column)).otherwise(0))


def classification_report(
    counts: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Return one ``entry`` per class, plus the ``macro`` and support-``weighted`` averages."""
    class_entry = col("class_label").cast("string")
    entries_df = class_metrics(counts, by).select(
        "*", explode(array(class_entry, lit("macro"), lit("weighted"))).alias("entry")
    )
    weight = when(col("entry") == "weighted", col("support")).otherwise(1)
    means = [
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
        for name in ("precision", "recall", "f1")
    ]
    return entries_df.groupBy(*by, "entry").agg(
        *means, F.sum("support").alias("support")
    )


def _count_accuracy_loss_aggs(true_class_probability: Column) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        avg((col("label") == col("prediction")).cast("int")).alias("accuracy"),
        avg(-log(clip(true_class_probability, EPSILON, 1 - EPSILON))).alias("log_loss"),
    ]


def accuracy_and_loss(scored: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute accuracy and mean cross-entropy for binary scores."""
    true_class_probability = when(col("label") == 1, col("score")).otherwise(
        1 - col("score")
    )
    return scored.groupBy(*by).agg(*_count_accuracy_loss_aggs(true_class_probability))


def multiclass_metrics(scored: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute accuracy, cross-entropy and micro-averaged precision, recall and F1 from class probabilities.

    The micro averages count every probability above 0.5 as a positive prediction, so a row may predict no class.
    """
    true_class_probability = get("probabilities", col("label"))
    totals_df = scored.groupBy(*by).agg(
        *_count_accuracy_loss_aggs(true_class_probability),
        F.sum(size(F.filter("probabilities", lambda p: p > DECISION_THRESHOLD))).alias(
            "claims"
        ),
        count_if(true_class_probability > DECISION_THRESHOLD).alias("hits"),
    )
    precision = col("hits") / (col("claims") + EPSILON)
    recall = col("hits") / (col("n_rows") + EPSILON)
    f1 = 2 * precision * recall / (precision + recall + EPSILON)
    return totals_df.withColumns(
        {"precision": precision, "recall": recall, "f1": f1}
    ).drop("claims", "hits")
