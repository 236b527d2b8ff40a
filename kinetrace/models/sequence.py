"""Classifiers for fixed-length windows: gradient-boosted trees and an externally trained recurrent network."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, flatten

from kinetrace.functions.arrays import predicted_class
from kinetrace.functions.numeric import finite_or_zero
from kinetrace.models import network
from kinetrace.models.trees import to_feature_vector
from kinetrace.operators.features import WINDOW_FEATURES
from kinetrace.operators.sequences import WINDOW_LENGTH, sliding_windows
from kinetrace.operators.tracks import WindowStep
from kinetrace.sources.tables import create_small_df

WEIGHT_SCHEMA = "tensor_name string, row_no int, col_no int, weight double"


def window_vector() -> Column:
    """Flatten the window in the ``features`` column into an MLlib feature vector, oldest row first."""
    return to_feature_vector(flatten("features"))


@dataclass(frozen=True)
class SequenceModel(ABC):
    """Base class for models that score windows of ``length`` rows of ``features``. Missing values are treated as 0."""

    features: tuple[str, ...]
    length: int

    @abstractmethod
    def with_probability(self, windows: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1 for the window in the ``features`` column."""

    def windows(self) -> WindowStep:
        """Return the step that builds this model's input windows from tracks."""
        return sliding_windows(self.features, self.length)

    def score(self, windows: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``score`` and ``prediction``."""
        scored = self.with_probability(windows, "score").drop("features")
        return scored.withColumn("prediction", predicted_class("score"))

    def with_length(self, length: int) -> "SequenceModel":
        """Return this model for the given window length, or raise ``ValueError`` if the length is unsupported."""
        if length != self.length:
            raise ValueError(f"this model only takes windows of {self.length} rows")
        return self


@dataclass(frozen=True)
class BoostedWindowModel(SequenceModel):
    """Gradient-boosted trees that take the flattened window as input."""

    ensemble: GBTClassificationModel

    def with_probability(self, windows: DataFrame, output_col: str) -> DataFrame:
        scored = self.ensemble.transform(windows.select("*", window_vector()))
        return scored.select(
            *windows.columns, vector_to_array("probability")[1].alias(output_col)
        )


@dataclass(frozen=True)
class RecurrentModel(SequenceModel):
    """An LSTM layer followed by a dense ReLU layer and a sigmoid output. Supports any window length."""

    weights: network.Weights

    def with_probability(self, windows: DataFrame, output_col: str) -> DataFrame:
        weights = self.weights
        shape = (self.length, len(self.features))

        @arrow_udf("double")
        def window_score(flat_windows: pa.Array) -> pa.Array:
            values = (
                flat_windows.flatten()
                .fill_null(0)
                .to_numpy()
                .reshape(len(flat_windows), *shape)
            )
            return pa.array(
                network.probability(weights, network.lstm_forward(weights, values))
            )

        return windows.withColumn(
            output_col, window_score(flatten("features").cast("array<double>"))
        )

    def with_length(self, length: int) -> "RecurrentModel":
        return replace(self, length=length)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with one row per matrix entry."""
        entries = [
            (name, *index, weight)
            for name, tensor in self.weights.items()
            for index, weight in np.ndenumerate(tensor)
        ]
        return create_small_df(spark, entries, WEIGHT_SCHEMA)

    @classmethod
    def from_weight_table(
        cls,
        weights_df: DataFrame,
        features: Sequence[str] = WINDOW_FEATURES,
        length: int = WINDOW_LENGTH,
        *,
        allow_blank: bool = False,
    ) -> "RecurrentModel":
        """Build a model from a table of matrix entries. Missing and non-finite weights default to 0.

        Only entries within the bounds of the network's matrices are collected. Raises ``ValueError`` if there are
        none, unless ``allow_blank`` is set.
        """
        shapes = network.get_weight_shapes(len(features))
        in_bounds = [
            (col("tensor_name") == name)
            & col("row_no").between(0, rows - 1)
            & col("col_no").between(0, cols - 1)
            for name, (rows, cols) in shapes.items()
        ]
        valid_df = weights_df.filter(reduce(or_, in_bounds)).select(
            "tensor_name", "row_no", "col_no", finite_or_zero("weight")
        )
        entries = valid_df.collect()
        if not entries and not allow_blank:
            raise ValueError("the weight table holds no cell of the network")
        weights = {name: np.zeros(shape) for name, shape in shapes.items()}
        for name, row_no, col_no, weight in entries:
            weights[name][row_no, col_no] = weight
        return cls(tuple(features), length, weights)
