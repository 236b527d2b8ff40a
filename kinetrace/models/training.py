"""Train the window classifier with class weights and early stopping.

The estimator is MLlib's gradient-boosted trees on the flattened window, and an epoch is one boosting round. Boosting
never modifies earlier trees, so the model after any epoch is a prefix of the ensemble. All prefixes are evaluated
in a single pass over the windows, and early stopping then determines how many trees to keep.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, log1p, posexplode

from kinetrace.functions.numeric import SEED
from kinetrace.models.sequence import BoostedWindowModel, window_vector
from kinetrace.models.trees import (
    BOOSTING_BINS,
    LEARNER_COLUMNS,
    MAX_FIT_ROWS,
    fit_learner,
)
from kinetrace.operators.splits import TRAIN, VALIDATION, in_split
from kinetrace.sources.tables import create_small_df

logger = logging.getLogger(__name__)

TREE_DEPTH = 4

HISTORY_SCHEMA = (
    "epoch int, n_train bigint, n_validation bigint, train_loss double, train_accuracy double, "
    "validation_loss double, validation_accuracy double, is_best boolean"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training stops after ``epochs``, or after ``patience`` consecutive epochs without a lower validation loss.
    Trees are fitted on up to roughly ``max_fit_rows`` training windows. Loss and accuracy are computed on all windows.
    """

    epochs: int = 10
    patience: int = 3
    learning_rate: float = 0.3
    max_fit_rows: int = MAX_FIT_ROWS
    seed: int = SEED

    def __post_init__(self):
        if self.epochs < 1 or self.patience < 1:
            raise ValueError("epochs and patience must be at least 1")


class EvalMetrics(NamedTuple):
    """Unweighted mean cross-entropy loss and accuracy for one split."""

    n_windows: int = 0
    loss: float | None = None
    accuracy: float | None = None


def train_sequence_model(
    windows: DataFrame,
    features: Sequence[str],
    length: int,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[BoostedWindowModel, DataFrame]:
    """Train a window classifier and return the best epoch's model with the per-epoch loss and accuracy history.

    ``windows`` must have key columns, ``features``, ``label``, ``weight`` and ``split``. Only the train split is used
    for fitting. The best epoch is chosen by validation loss, or by training loss if the validation split is empty.
    """
    spark = windows.sparkSession
    examples = (
        windows.filter(in_split(TRAIN, VALIDATION))
        .select("*", window_vector())
        .drop("features")
    )
    params = {
        "maxIter": config.epochs,
        "maxDepth": TREE_DEPTH,
        "maxBins": BOOSTING_BINS,
    }
    estimator = GBTClassifier(
        stepSize=config.learning_rate, seed=config.seed, **params, **LEARNER_COLUMNS
    )
    ensemble = fit_learner(
        estimator,
        examples.filter(in_split(TRAIN)),
        length * len(features),
        2,
        config.max_fit_rows,
    )

    metrics = _evaluate_per_epoch(ensemble, examples)
    history = []
    losses = []
    for epoch in range(1, config.epochs + 1):
        train, validation = (
            metrics.get((split, epoch), EvalMetrics()) for split in (TRAIN, VALIDATION)
        )
        logger.info(
            "epoch %d: training loss %s, validation loss %s",
            epoch,
            train.loss,
            validation.loss,
        )
        history.append(
            (epoch, train.n_windows, validation.n_windows, *train[1:], *validation[1:])
        )
        losses.append(validation.loss or train.loss or 0.0)
        best_epoch = 1 + losses.index(min(losses))
        if epoch - best_epoch >= config.patience:
            break
    history_df = create_small_df(
        spark, [(*row, row[0] == best_epoch) for row in history], HISTORY_SCHEMA
    )
    return (
        BoostedWindowModel(
            tuple(features), length, _truncate_ensemble(spark, ensemble, best_epoch)
        ),
        history_df,
    )


def _evaluate_per_epoch(
    ensemble: GBTClassificationModel, examples: DataFrame
) -> dict[tuple[str, int], EvalMetrics]:
    """Evaluate each prefix of the ensemble on each split, returning metrics keyed by ``(split, epoch)``."""
    tree_scores = []
    for index, (tree, weight) in enumerate(zip(ensemble.trees, ensemble.treeWeights)):
        examples = (
            tree.setFeaturesCol("_vector")
            .setPredictionCol(f"_tree{index}")
            .transform(examples)
        )
        tree_scores.append(weight * col(f"_tree{index}"))
    margins = examples.select(
        "split",
        "label",
        posexplode(array(*accumulate(tree_scores))).alias("place", "margin"),
    )
    # The log-odds of class 1 are twice the margin.
    loss = log1p(exp(-2 * col("margin") * (2 * col("label") - 1)))
    is_correct = (col("margin") > 0) == (col("label") == 1)
    # Round the loss so that floating-point noise from nondeterministic summation does not count as an improvement.
    metrics = margins.groupBy("split", "place").agg(
        count("*"), F.round(avg(loss), 10), avg(is_correct.cast("int"))
    )
    return {
        (split, index + 1): EvalMetrics(*values)
        for split, index, *values in metrics.collect()
    }


def _truncate_ensemble(
    spark: SparkSession, ensemble: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return an ensemble of the first ``n_trees`` trees. Only the JVM class has a constructor for this."""
    java_model = ensemble._java_obj
    java_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    truncated = GBTClassificationModel(
        java_class(
            ensemble.uid,
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
        )
    )
    return truncated.setFeaturesCol(ensemble.getFeaturesCol()).setPredictionCol(
        ensemble.getPredictionCol()
    )
