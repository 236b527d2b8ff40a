"""MLlib tree ensembles that classify single rows: gradient-boosted trees for frames, a random forest for vehicles.

Training takes one pass over the data per tree level, hundreds in total, so models are fitted on a sample of
bounded size. Class weights, scores and metrics are always computed on all rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit, transform

from kinetrace.functions.arrays import argmax, predicted_class
from kinetrace.functions.numeric import SEED, finite_or_zero, seeded_uniform
from kinetrace.operators.weights import count_classes, class_weight_column
from kinetrace.sources.storage import cached, get_checkpoint_dir

MAX_FIT_ROWS = 50_000
TASK_ROWS = 12_500

N_BOOSTED_TREES = 100
BOOSTING_DEPTH = 6
BOOSTING_RATE = 0.1
# Turns fall in the tails of the heading change distribution, where MLlib's default of 32 bins is too coarse.
BOOSTING_BINS = 64
# Without regularization, the first tree would fit a small dataset perfectly and later trees would just repeat it.
BOOSTING_VARIETY = {"featureSubsetStrategy": "0.5", "minInstancesPerNode": 5}

N_FOREST_TREES = 50
FOREST_DEPTH = 6

LEARNER_COLUMNS = {
    "featuresCol": "_vector",
    "labelCol": "label",
    "weightCol": "weight",
    "predictionCol": "_class",
}


def to_feature_vector(values: Column) -> Column:
    """Convert a numeric array to an MLlib feature vector, replacing null and non-finite values with 0."""
    return array_to_vector(
        transform(values.cast("array<double>"), finite_or_zero)
    ).alias("_vector")


def _vector(features: Sequence[str]) -> Column:
    return to_feature_vector(array([col(name).cast("double") for name in features]))


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble and its feature columns. Null and non-finite values are treated as 0."""

    ensemble: PipelineModel
    features: tuple[str, ...]
    n_classes: int

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add the class ``probabilities`` and the most likely class as ``prediction``."""
        transformed = self.ensemble.transform(rows.select("*", _vector(self.features)))
        classified = transformed.select(
            *rows.columns, vector_to_array("probability").alias("probabilities")
        )
        return classified.withColumn("prediction", argmax("probabilities"))

    def score(self, rows: DataFrame) -> DataFrame:
        """Classify rows with a binary model and also add ``score``, the probability of class 1."""
        scored = self.classify(rows).withColumn("score", col("probabilities")[1])
        return scored.withColumn("prediction", predicted_class("score"))


def train_boosted_trees(
    rows: DataFrame,
    features: Sequence[str],
    n_trees: int = N_BOOSTED_TREES,
    max_fit_rows: int = MAX_FIT_ROWS,
    seed: int = SEED,
) -> TreeModel:
    """Train a binary GBT classifier on rows with key columns, ``label`` and ``weight``. See ``fit_learner``."""
    params = {
        "maxIter": n_trees,
        "maxDepth": BOOSTING_DEPTH,
        "stepSize": BOOSTING_RATE,
        "maxBins": BOOSTING_BINS,
    }
    estimator = GBTClassifier(
        seed=seed, **params, **BOOSTING_VARIETY, **LEARNER_COLUMNS
    )
    return _fit_tree_model(estimator, rows, features, 2, max_fit_rows)


def train_forest(
    rows: DataFrame,
    features: Sequence[str],
    n_classes: int,
    seed: int = SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
    *,
    allow_empty: bool = False,
) -> TreeModel:
    """Train a random forest for ``n_classes`` classes on rows with key columns, ``label`` and ``weight``."""
    if not allow_empty and rows.isEmpty():
        raise ValueError("there are no rows to learn from")
    estimator = RandomForestClassifier(
        numTrees=N_FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        featureSubsetStrategy="onethird",
        seed=seed,
        **LEARNER_COLUMNS,
    )
    return _fit_tree_model(estimator, rows, features, n_classes, max_fit_rows)


def _fit_tree_model(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    n_classes: int,
    max_fit_rows: int,
) -> TreeModel:
    examples = rows.select(
        *(name for name in rows.columns if name not in features), _vector(features)
    )
    model = fit_learner(estimator, examples, len(features), n_classes, max_fit_rows)
    return TreeModel(PipelineModel([model]), tuple(features), n_classes)


def compute_sampling_rates(
    class_counts: Mapping[int, int], max_rows: int
) -> dict[int, float]:
    """Compute per-class sampling rates for a stratified sample of up to ``max_rows`` rows.

    Each class gets an equal quota, and any quota that a rare class cannot fill is redistributed to the others.
    """
    rates = {}
    for label in sorted(class_counts, key=class_counts.get):
        rates[label] = min(
            1.0, max_rows / (len(class_counts) - len(rates)) / class_counts[label]
        )
        max_rows -= rates[label] * class_counts[label]
    return rates


def fit_learner(
    estimator: Estimator,
    examples: DataFrame,
    n_features: int,
    n_classes: int,
    max_fit_rows: int,
) -> Transformer:
    """Fit an estimator on examples with key columns, a ``_vector`` of size ``n_features``, ``label`` and ``weight``.

    Up to roughly ``max_fit_rows`` examples are sampled by a hash of their keys. Weights are divided by the sampling
    rate to preserve each class's total weight. The sample's partitioning is independent of both the cluster and the
    input's storage layout. If there are no examples, the model predicts equal probabilities for all classes.
    """
    if max_fit_rows < 1:
        raise ValueError("max_fit_rows must be at least 1")
    spark = examples.sparkSession
    class_counts = count_classes(examples)
    rate = class_weight_column(compute_sampling_rates(class_counts, max_fit_rows))
    sample_key = seeded_uniform(
        estimator.getSeed(), [lit("fit"), *examples.drop("_vector", "weight").columns]
    )
    # Declaring the class count saves a pass over the data and preserves classes that are absent from it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    weight = (col("weight") / rate).alias("weight")
    sample = examples.filter(sample_key < rate).select(
        sample_key.alias("draw"), "_vector", label, weight
    )
    n_partitions = max(
        1, ceil(min(sum(class_counts.values()), max_fit_rows) / TASK_ROWS)
    )
    # Boosting truncates its growing lineage with checkpoints, so the SparkContext needs a checkpoint directory.
    get_checkpoint_dir(spark)
    # Checkpoint the sample too, so that losing an executor never triggers resampling from the full input.
    with cached(
        sample.repartition(n_partitions, "draw")
        .sortWithinPartitions("draw")
        .checkpoint()
    ) as train_df:
        if train_df.count():
            return estimator.fit(train_df)
    one_per_class = spark.range(n_classes, numPartitions=1).toDF("label")
    zero_vector = to_feature_vector(array_repeat(lit(0), n_features))
    return estimator.fit(
        one_per_class.select(zero_vector, label, lit(1.0).alias("weight"))
    )
