"""Class weights that compensate for class imbalance during training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when


def count_classes(df: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Return the row count for each class present in ``df``."""
    return dict(df.groupBy(label_col).count().collect())


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return inverse-frequency weights that give each class the same total weight and a mean row weight of 1."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def positive_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return a weight of 1 for the negative class and the balanced binary weight for the positive class."""
    return {0: 1.0, 1: sum(counts.values()) / (2 * counts[1]) if counts.get(1) else 1.0}


def class_weight_column(
    weights: Mapping[int, float], label_col: str = "label"
) -> Column:
    """Return each row's class weight, defaulting to 1 for classes not in ``weights``."""
    cases = [
        when(col(label_col) == label, float(weight))
        for label, weight in weights.items()
    ]
    return coalesce(*cases, lit(1.0))
