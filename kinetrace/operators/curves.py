"""ROC curves, precision-recall curves and model comparison for binary scores.

Exact curves count rows per distinct score and then compute cumulative sums over range partitions,
so a model's scores never have to pass through a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    try_divide,
    when,
)

from kinetrace.functions.arrays import DECISION_THRESHOLD, predicted_class
from kinetrace.operators.metrics import MODEL_KEY, precision_recall_f1, sum_where
from kinetrace.operators.ordering import (
    RANGE,
    materialize_range_partitions,
    add_row_numbers,
    running_sum,
    add_running_aggregates,
)

CURVE_STEPS = 100
SKETCH_POINTS = 2_000
SKETCH_ACCURACY = 5_000


def count_by_threshold(
    scored_df: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Materialize the counts of ``positives`` and ``negatives`` per distinct score, the input to the exact curves."""
    counts = scored_df.groupBy(*by, col("score").alias("threshold")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    return materialize_range_partitions(counts, [*by, desc("threshold")])


def confusion_from_thresholds(
    counts: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Derive confusion counts from threshold counts, without rescanning the scores."""
    label_counts = posexplode(array("negatives", "positives")).alias("label", "n_rows")
    cells_df = counts.select(
        *by, label_counts, predicted_class("threshold").alias("prediction")
    ).filter(col("n_rows") > 0)
    return cells_df.groupBy(*by, "label", "prediction").agg(
        F.sum("n_rows").alias("n_rows")
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number the thresholds in descending order and add cumulative true and false positive counts."""
    running_totals = {
        "point_no": running_sum("point_no"),
        "true_positives": running_sum("positives"),
        "false_positives": running_sum("negatives"),
    }
    return add_running_aggregates(
        counts.withColumn("point_no", lit(1)),
        by,
        [desc("threshold")],
        running_totals,
        col(RANGE),
    )


def _class_totals() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def _build_curve(
    counts: DataFrame,
    by: Sequence[str],
    origin_rates: dict[str, Column],
    rates: dict[str, Column],
) -> DataFrame:
    """Build a curve with one point per threshold, plus point 0 for a threshold above every score."""
    # Replicate the class totals per range partition, so that the join has no hot key.
    group_totals = {
        name: F.sum(name).over(Window.partitionBy(*by))
        for name in ("n_positive", "n_negative")
    }
    totals_df = (
        counts.groupBy(*by, RANGE).agg(*_class_totals()).withColumns(group_totals)
    )
    points_df = (
        _with_cumulative_counts(counts, by)
        .join(totals_df, [*by, RANGE])
        .withColumns(rates)
    )
    origins_df = (
        totals_df.drop(RANGE)
        .distinct()
        .withColumns({"point_no": lit(0), "threshold": lit(None), **origin_rates})
    )
    columns = [*by, "point_no", "threshold", *rates]
    return points_df.select(columns).unionByName(origins_df.select(columns))


def roc_curve(counts: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute false and true positive rates at every threshold. A rate is null if its label never occurs."""

    def build_rates(
        false_positives: Column, true_positives: Column
    ) -> dict[str, Column]:
        return {
            "false_positive_rate": try_divide(false_positives, "n_negative"),
            "true_positive_rate": try_divide(true_positives, "n_positive"),
        }

    return _build_curve(
        counts,
        by,
        build_rates(lit(0), lit(0)),
        build_rates(col("false_positives"), col("true_positives")),
    )


def precision_recall_curve(
    counts: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute precision and recall at every threshold, starting from precision 1 at recall 0."""
    tp = col("true_positives")
    rates = {
        "precision": tp / (tp + col("false_positives")),
        "recall": try_divide(tp, "n_positive"),
    }
    return _build_curve(counts, by, {"precision": lit(1.0), "recall": lit(0.0)}, rates)


def _roc_auc() -> Column:
    """Build the AUC aggregate: the fraction of concordant positive-negative pairs, with ties counting half.

    Pair counts overflow 64 bits at a few billion rows, so they are summed as decimals.
    """
    decimal_type = "decimal(19,0)"
    doubled_concordant = F.sum(
        col("negatives").cast(decimal_type)
        * (2 * col("true_positives") - col("positives"))
    )
    n_pairs = F.sum("positives").cast(decimal_type) * F.sum("negatives")
    return try_divide(
        doubled_concordant.cast("double"), 2 * n_pairs.cast("double")
    ).alias("auc")


def roc_auc(counts: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute the exact area under the ROC curve, which is null unless both labels occur."""
    return (
        _with_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(*_class_totals(), _roc_auc())
    )


def compare_models(counts: DataFrame, model: str = "model_name") -> DataFrame:
    """Return one row of metrics per model, with ``model_rank`` 1 for the highest ROC AUC."""
    is_predicted_positive = col("threshold") > DECISION_THRESHOLD
    tp = sum_where(is_predicted_positive, "positives")
    fp = sum_where(is_predicted_positive, "negatives")
    n_rows = F.sum("positives") + F.sum("negatives")
    summary_df = (
        _with_cumulative_counts(counts, [model])
        .groupBy(model)
        .agg(
            n_rows.alias("n_rows"),
            ((tp + F.sum("negatives") - fp) / n_rows).alias("accuracy"),
            *precision_recall_f1(tp, tp + fp, F.sum("positives")),
            _roc_auc(),
        )
    )
    ranked_df = add_row_numbers(
        summary_df, [desc_nulls_last("auc"), model], "model_rank", start=1
    )
    return ranked_df.withColumn("model_rank", col("model_rank").cast("int"))


def approx_roc_curve(
    scored_df: DataFrame, by: Sequence[str] = MODEL_KEY, steps: int = CURVE_STEPS
) -> DataFrame:
    """Approximate the ROC curve at evenly spaced false positive rates, and its AUC, in one pass over the scores.

    Each label's scores are summarised by ``SKETCH_POINTS`` evenly spaced quantiles, which keeps the
    error in the rates and AUC within 0.001. Groups that lack either label produce no rows.
    """
    quantile_levels = expr(
        f"array({', '.join(f'{(i + 0.5) / SKETCH_POINTS}d' for i in range(SKETCH_POINTS))})"
    )
    sketches_df = scored_df.groupBy(*by, "label").agg(
        percentile_approx("score", quantile_levels, SKETCH_ACCURACY).alias("scores")
    )
    quantiles_df = sketches_df.select(*by, "label", explode("scores").alias("score"))
    counts = (
        quantiles_df.repartition(*by)
        .groupBy(*by, "score")
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - col("label")).alias("negatives"),
        )
    )

    # Each window partition has at most 2 * SKETCH_POINTS rows.
    group_window = Window.partitionBy(*by)
    score_desc_window = group_window.orderBy(desc("score"))
    counts = counts.withColumns(
        {
            "above": F.sum("positives").over(score_desc_window) - col("positives"),
            "reached": F.sum("negatives").over(score_desc_window),
            "n_points": F.sum(col("positives") + col("negatives")).over(group_window),
        }
    )
    concordant_pairs = col("negatives") * (col("above") + col("positives") / 2)
    counts = counts.withColumn(
        "auc", F.sum(concordant_pairs).over(group_window) / SKETCH_POINTS**2
    )

    # Each step takes the true positive rate just above the score that first exceeds its false positive rate.
    def count_steps_below(negatives: Column) -> Column:
        return ceil(negatives * steps / SKETCH_POINTS).cast("int")

    first_step = count_steps_below(col("reached") - col("negatives"))
    last_step = when(col("reached") == SKETCH_POINTS, steps).otherwise(
        count_steps_below(col("reached")) - 1
    )
    is_valid = (
        (col("n_points") == 2 * SKETCH_POINTS)
        & (col("negatives") > 0)
        & (first_step <= last_step)
    )
    curve_df = counts.filter(is_valid).withColumn(
        "step", explode(sequence(first_step, last_step))
    )
    return curve_df.select(
        *by,
        "step",
        (col("step") / steps).alias("false_positive_rate"),
        when(col("step") == steps, 1.0)
        .otherwise(col("above") / SKETCH_POINTS)
        .alias("true_positive_rate"),
        "auc",
    )
